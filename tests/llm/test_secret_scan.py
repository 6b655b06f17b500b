"""Test the secret scan against full-text regex searches. All credentials are fake and grant no access."""

import hashlib
import random
import re
import zlib

from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_checked_columns,
    documents,
    read_generated_texts,
    sha256,
    text_table,
    write_tables,
    format_spans,
)
from trailmart.llm import queries
from trailmart.llm.secret_scan import BASE58, BASE62, find_secrets, redact_secrets

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
FRAGMENTS = [
    "password",
    "PassWd",
    "secreToken",
    "api_key",
    "APIKEY",
    "to\u212aen",
    "=",
    ": ",
    '"',
    " ",
    "AKIA",
    "akia",
]
FRAGMENTS += ["0123456789ab", "ABCDEF012345", "f", "g", "é", "😀", "\n", "abc"]


def searched(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_base_n(number: int, alphabet: str, length: int) -> str:
    return "".join(
        alphabet[number // len(alphabet) ** power % len(alphabet)]
        for power in reversed(range(length))
    )


def test_spans_match_regex_reference(spark, data_root, tmp_path):
    rng = random.Random(1)
    texts = (
        ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(3000)]
        + read_generated_texts(data_root)
        + EDGE_CASE_TEXTS
    )
    texts += [
        "a" * 2_000_000,
        "é" * 3_000_000 + " token=abcdef",
        "token=token=abcdef",
        "token=token =abcdef",
    ]
    expected = [
        (
            n,
            *[sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS],
            sha256(format_spans(spans)),
            format_spans(spans),
        )
        for n, spans in enumerate(map(searched, texts))
    ]
    assert all(sum(row[col_index] for row in expected) > 20 for col_index in (1, 2, 3))
    result_df = queries.secret_spans(
        spark, write_tables(tmp_path, documents=text_table(texts))
    )
    assert_same_rows(result_df, expected)
    assert "Exchange" not in get_physical_plan(result_df)


def test_detects_only_tokens_with_valid_checksums(spark):
    body = "MadeUpForThisTestOnly" + "x" * 9
    body_with_checksum = body + encode_base_n(zlib.crc32(body.encode()), BASE62, 6)
    wallet_key = bytes.fromhex("0488ade4") + bytes(74)
    wallet_key += hashlib.sha256(hashlib.sha256(wallet_key).digest()).digest()[:4]
    tokens = {
        "github_token": "ghp_" + body_with_checksum,
        "npm_token": "npm_" + body_with_checksum,
        "wallet_key": encode_base_n(int.from_bytes(wallet_key), BASE58, 111),
        # Encodes a 32-byte key in which every byte is ASCII "B".
        "age_key": "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX",
    }
    texts = [f"é {token}." for token in tokens.values()] + [
        f"é {token[:-1]}Q." for token in tokens.values()
    ]
    actual = dict(
        collect_checked_columns(
            find_secrets(documents(spark, texts)), "doc_id", "secrets"
        )
    )
    expected = [
        [{"kind": kind, "start": 2, "end": 2 + len(token)}]
        for kind, token in tokens.items()
    ]
    assert actual == dict(enumerate(expected + [[]] * len(tokens)))


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [
        f'é token = "{"ab" * 20}", AKIA{"Z" * 16} end',
        "password: short",
        None,
        None,
    ]
    redacted = collect_checked_columns(
        redact_secrets(documents(spark, texts, [1, 2, None, None])), "doc_id", "text"
    )
    assert_same_rows(
        redacted,
        [
            (1, 'é [REDACTED]", [REDACTED] end'),
            (2, "password: short"),
            (None, ""),
            (None, ""),
        ],
    )


def test_handles_invalid_utf8_and_empty_input(spark):
    invalid_utf8_df = spark.sql(
        "SELECT concat(string(X'FF'), ' token=abcdef') AS text, 1 AS secrets"
    )
    assert_same_rows(
        find_secrets(invalid_utf8_df).select("secrets"),
        [([{"kind": "assign", "start": 2, "end": 14}],)],
    )
    assert collect_checked_columns(find_secrets(documents(spark, [])), "secrets") == []
