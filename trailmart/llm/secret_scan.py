"""Detect credentials with one Aho-Corasick keyword pass, regexes anchored at its hits, and checksum validation.

The automaton scans lowercased text with all hex digits mapped to a single character. A long hex string
therefore matches as a keyword too, and no regex ever has to search the full text.
"""

import hashlib
import re
import string
import zlib
from collections.abc import Callable, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from trailmart.llm.batches import BatchFunction, to_object_array, map_values
from trailmart.llm.columns import to_valid_text

# The Base62, Base58 and Bech32 alphabets in order of value, and the Bech32 checksum generator.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

_NORMALIZATION_TABLE = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"123456789abcdef", b"0" * 15))
)
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


class SecretRule(NamedTuple):
    """A detection rule for one kind of secret. Every valid match must start with a keyword (case-insensitive)."""

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    is_valid: Callable[[re.Match], bool]


def _number(digits: str, alphabet: str) -> int:
    return sum(
        alphabet.index(digit) * len(alphabet) ** power
        for power, digit in enumerate(reversed(digits))
    )


def _has_valid_crc32(match: re.Match) -> bool:
    return zlib.crc32(match["body"].encode()) == _number(match["check"], BASE62)


def _has_valid_base58_checksum(match: re.Match) -> bool:
    decoded = _number(match[0], BASE58).to_bytes(82)
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def _has_valid_bech32_checksum(match: re.Match) -> bool:
    prefix, _, data = match[0].lower().rpartition("1")
    values = [
        *(byte >> 5 for byte in prefix.encode()),
        0,
        *(byte & 31 for byte in prefix.encode()),
    ]
    checksum = 1
    for value in (*values, *map(BECH32.index, data)):
        high_bits = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(BECH32_GENERATOR):
            checksum ^= term * (high_bits >> bit & 1)
    return checksum == 1


_BODY_AND_CRC = r"(?P<body>[0-9A-Za-z]{30})(?P<check>[0-9A-Za-z]{6})"

# Secrets detected by pattern alone.
PATTERN_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    SecretRule(
        "access", ("AKIA",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20
    ),
    SecretRule("hex", ("0" * 24,), r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
)
# Published formats with a checksum, which rules out false positives such as placeholders.
CHECKSUM_RULES = (
    SecretRule(
        "github_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        "gh[pousr]_" + _BODY_AND_CRC,
        _has_valid_crc32,
    ),
    SecretRule("npm_token", ("npm_",), "npm_" + _BODY_AND_CRC, _has_valid_crc32),
    SecretRule(
        "wallet_key",
        ("xprv", "yprv", "zprv"),
        f"[xyz]prv[{BASE58}]{{107}}",
        _has_valid_base58_checksum,
    ),
    SecretRule(
        "age_key",
        ("AGE-SECRET-KEY-1",),
        f"AGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}",
        _has_valid_bech32_checksum,
    ),
)
RULES = PATTERN_RULES + CHECKSUM_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, text: str = "text"
) -> DataFrame:
    """Add a `secrets` array of (kind, start, end) spans, sorted by start and then by rule. Does not shuffle.

    Matches of one kind are leftmost and non-overlapping. A match that fails validation is dropped, and scanning
    resumes after it. Different kinds may overlap. A null or empty text has no spans. Each row is scanned in full
    and independently, so duplicate rows get equal results and empty input gives empty output.
    """

    def make_batch_function() -> BatchFunction:
        scan = _make_scanner(rules)
        return lambda texts: pa.array(
            [scan(doc_text) for doc_text in to_object_array(texts)], _SPANS_TYPE
        )

    spans = map_values(
        to_valid_text(text),
        "array<struct<kind: string, start: int, end: int>>",
        make_batch_function,
    )
    return docs.withColumn("secrets", spans)


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    text: str = "text",
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Replace the spans that `find_secrets` detects with `marker`, merging overlaps. A null text becomes empty."""

    def make_batch_function() -> BatchFunction:
        scan = _make_scanner(rules)

        def redact(doc_text: str) -> str:
            segments, position = [], 0
            for _, start, end in scan(doc_text):
                if start >= position:
                    segments.append(doc_text[position:start])
                position = max(position, end)
            return marker.join([*segments, doc_text[position:]])

        return lambda texts: pa.array(
            [redact(doc_text) for doc_text in to_object_array(texts)], pa.string()
        )

    return docs.withColumn(
        text, map_values(to_valid_text(text), "string", make_batch_function)
    )


def _normalize_text(text: str) -> str:
    """Normalize text for the automaton, emitting one ASCII character per code point to preserve offsets."""
    return text.encode("ascii", "replace").translate(_NORMALIZATION_TABLE).decode()


def _make_scanner(
    rules: Sequence[SecretRule],
) -> Callable[[str], list[tuple[str, int, int]]]:
    patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
    automaton = ahocorasick.Automaton()
    for rule_index, rule in enumerate(rules):
        # Truncate a rule's keywords to the same length so that hits are reported in order of start offset.
        length = min(map(len, rule.keywords))
        for keyword in {_normalize_text(keyword[:length]) for keyword in rule.keywords}:
            automaton.add_word(
                keyword, [*automaton.get(keyword, []), (rule_index, length)]
            )
    automaton.make_automaton()

    def scan(text: str) -> list[tuple[str, int, int]]:
        spans, resume_offsets = [], [0] * len(rules)
        for end_index, hits in automaton.iter(_normalize_text(text)):
            for rule_index, length in hits:
                start = end_index + 1 - length
                if start >= resume_offsets[rule_index] and (
                    match := patterns[rule_index].match(text, start)
                ):
                    resume_offsets[rule_index] = match.end()
                    if rules[rule_index].is_valid(match):
                        spans.append((start, rule_index, match.end()))
        return [
            (rules[rule_index].kind, start, end)
            for start, rule_index, end in sorted(spans)
        ]

    return scan
