"""Tests for PII detection against reference regexes and disclosure risk on hand-computed cases. All PII is synthetic."""

import math
import random
import re

import pytest

from tests.comparison import assert_same_rows, get_physical_plan, collect_rows
from tests.conditions import recording_plans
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
from trailmart.llm import pii, queries
from trailmart.llm.pii import Sanitizer


def passes_luhn(match: str) -> bool:
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", match))]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(re.findall("[0-9]", match)) <= 15,
    ),
}
FRAGMENTS = [
    "a@b.c",
    "@",
    "_",
    ".",
    "1.",
    "2.3",
    "255.",
    "256",
    "000000000001.",
    "4111 1111 1111 1111",
]
FRAGMENTS += ["+1 (555) ", "-", " ", "0100", "é", "😀", "٣", "x"]


def expected_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def expected_disclosure_spans(
    texts: list[str], max_disclosure: float
) -> list[tuple[int, int, int]]:
    """Return (text index, start, end) for each word to mask, using brute-force word-entity co-occurrence counts."""
    word_sets = [{word.lower() for word in re.findall(r"\w+", text)} for text in texts]
    entity_sets = [
        {text[start:end].lower() for _, start, end in expected_pii_spans(text)}
        for text in texts
    ]

    def discloses_entity(word: str, entity: str) -> bool:
        word_doc_freq = sum(word in words for words in word_sets)
        entity_doc_freq = sum(entity in entities for entities in entity_sets)
        joint_doc_freq = sum(
            word in words and entity in entities
            for words, entities in zip(word_sets, entity_sets)
        )
        pmi = math.log(joint_doc_freq * len(texts) / (word_doc_freq * entity_doc_freq))
        return pmi > 0 and pmi >= max_disclosure * math.log(
            len(texts) / entity_doc_freq
        )

    return [
        (n, *word.span())
        for n, text in enumerate(texts)
        for word in re.finditer(r"\w+", text)
        if not any(
            start < word.end() and word.start() < end
            for _, start, end in expected_pii_spans(text)
        )
        and any(discloses_entity(word[0].lower(), entity) for entity in entity_sets[n])
    ]


def sanitized_texts(spark, texts: list[str]) -> list[str]:
    return [
        text
        for _, text in sorted(
            collect_checked_columns(
                Sanitizer(documents(spark, texts)).sanitized(), "doc_id", "text"
            )
        )
    ]


def test_entities_match_reference_regexes_without_python_udfs(
    spark, data_root, tmp_path
):
    rng = random.Random(1)
    texts = (
        ["".join(rng.choices(FRAGMENTS, k=20)) for _ in range(2000)]
        + read_generated_texts(data_root)
        + EDGE_CASE_TEXTS
    )
    texts.append("é a@b.c " * 20_000)
    expected_spans = [expected_pii_spans(text) for text in texts]
    # Long repetitive inputs, on which regex backtracking would take hours or overflow the stack.
    texts += [
        "7" * 500_000 + " a@b.c",
        "1 " * 250_000 + "x 1.2.3.4",
        "a@b" + ".c" * 250_000,
    ]
    expected_spans += [
        [("email", 500_001, 500_006)],
        [("ip", 500_002, 500_009)],
        [("email", 0, 500_003)],
    ]
    expected = [
        (
            n,
            *[sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS],
            sha256(format_spans(spans)),
            format_spans(spans),
        )
        for n, spans in enumerate(expected_spans)
    ]
    assert all(
        sum(row[column_index] for row in expected) > 20 for column_index in (1, 2, 3, 4)
    )
    with recording_plans() as plans:
        result = queries.personal_data_spans(
            spark, write_tables(tmp_path, documents=text_table(texts))
        )
    rows = collect_rows(result)
    assert_same_rows(
        [(*row[:-1], re.sub(r"term:[\d:]+,?", "", row[-1]).strip(",")) for row in rows],
        expected,
    )
    assert all(any(row[1:5]) for row in rows if row[-1])
    assert not re.search(
        "Python|Arrow|Pandas|RDD", "".join(plans) + get_physical_plan(result)
    )


def test_generalizes_or_redacts_disclosing_terms(spark, as_if_huge):
    padding = "and " * 60
    expected_by_text = {
        # "Zorblat", "Quux" and "once" co-occur with only one email address. "Write" is common across the corpus.
        "Write Zorblat of Quux: z@mail.test once": "Write [REDACTED] of Town: [EMAIL] [REDACTED]",
        f"write Z@mail.test, of quux, ZORBLAT {padding}Zorblat": f"write [EMAIL], of Town, [REDACTED] {padding}[REDACTED]",
        # "Twin" occurs only in duplicates of one text. "Remote" co-occurs with only one IP; distance is irrelevant.
        "Twin 10.0.0.1": "[REDACTED] [IP]",
        f"Remote {padding}10.0.0.2": f"[REDACTED] {padding}[IP]",
        f"Remote {padding}10.0.0.2!": f"[REDACTED] {padding}[IP]!",
        "😀 +1 555 0100 1.2.3.4@mail.test.": "😀 [PHONE].",
        None: None,
    } | {
        f"write of town and land {n}": f"write of town and land {n}" for n in range(30)
    }
    expected_by_text |= {"land": "land", "hamlet": "hamlet"}
    texts = [*expected_by_text, "Twin 10.0.0.1"]
    taxonomy_rows = [
        ("QUUX", "Land"),
        ("quux", "Town"),
        ("quux", "Hamlet"),
        ("zorblat", "Unheard"),
        (None, "x"),
        ("x", None),
    ]
    taxonomy_df = spark.createDataFrame(taxonomy_rows, "term string, broader string")
    sanitizer = Sanitizer(documents(spark, texts), taxonomy=taxonomy_df)
    assert dict(
        collect_checked_columns(sanitizer.sanitized(), "doc_id", "text")
    ) == dict(enumerate(map(expected_by_text.get, texts)))
    spans = dict(collect_checked_columns(sanitizer.report(), "doc_id", "pii"))[0]
    expected = [("term", 6, 13), ("term", 17, 21), ("email", 23, 34), ("term", 35, 39)]
    assert [tuple(span.values()) for span in spans] == expected


def test_max_disclosure_is_fraction_of_entity_information_content(spark):
    # The email address is in 2 of 16 texts (3 bits). A term in 4 texts reveals 2 bits, and a term in 8 reveals 1 bit.
    texts = (
        ["half quarter a@b.test", "quarter half a@b.test"]
        + ["half quarter"] * 2
        + ["half"] * 4
        + [None] * 8
    )
    sanitized_df = Sanitizer(
        documents(spark, texts, [None] * 16), max_disclosure=0.66
    ).sanitized()
    expected = ["half [REDACTED] [EMAIL]", "[REDACTED] half [EMAIL]", *texts[2:]]
    assert_same_rows(
        collect_checked_columns(sanitized_df, "text"), [(text,) for text in expected]
    )


def test_masks_names_in_unique_and_duplicate_texts(spark):
    texts = ["ask Zorblat z@mail.test"] + ["ask Quux q@mail.test"] * 5 + ["ask"] * 30
    expected = ["ask [REDACTED] [EMAIL]"] * 6 + texts[6:]
    assert sanitized_texts(spark, texts) == expected


def test_masks_name_regardless_of_distance_from_entity(spark):
    bodies = ["and " * 20_000, "or " * 100]
    texts = [f"Zorblat {body}z@mail.test" for body in bodies] + ["and or"] * 30
    assert (
        sanitized_texts(spark, texts)
        == [f"[REDACTED] {body}[EMAIL]" for body in bodies] + texts[2:]
    )


def test_disclosure_considers_entities_beyond_the_nearest(spark):
    # "Zorblat" is always next to one of two frequent IP addresses, but discloses only the email address after them.
    texts = ["Zorblat 10.0.0.1 z@mail.test", "Zorblat 10.0.0.2 z@mail.test"] + [
        "10.0.0.1",
        "10.0.0.2",
    ] * 15
    assert (
        sanitized_texts(spark, texts) == ["[REDACTED] [IP] [EMAIL]"] * 2 + ["[IP]"] * 30
    )


@pytest.mark.parametrize("max_disclosure", [0.45, 0.9])
def test_disclosing_terms_match_brute_force(spark, as_if_huge, max_disclosure):
    rng = random.Random(2)
    people = [
        (f"Name{n}", f"name{n}@mail.test", f"10.0.0.{n % 7}", f"+1 555 010 01{n:02}")
        for n in range(40)
    ]
    texts = ["ΟΔΟΣ.Α a@b.test", "ΟΔΟΣ.Β", "ΟΔΟΣ.Γ"]
    for _ in range(80):
        parts = [
            part
            for person in rng.sample(people, rng.randint(0, 4))
            for part in person
            if rng.random() < 0.7
        ]
        parts += [f"word{int(rng.expovariate(0.1))}" for _ in range(6)] + ["and " * 60]
        texts += [", ".join(rng.sample(parts, len(parts)))] * rng.choice([1, 1, 1, 3])
    report_df = Sanitizer(
        documents(spark, texts), max_disclosure=max_disclosure
    ).report()
    spans = [
        (n, *span.values())
        for n, doc_spans in collect_checked_columns(report_df, "doc_id", "pii")
        for span in doc_spans
    ]
    expected = expected_disclosure_spans(texts, max_disclosure)
    assert len(expected) > 50
    assert_same_rows(
        [(n, start, end) for n, kind, start, end in spans if kind == "term"], expected
    )


def test_sanitizing_long_contact_list_scales_linearly(spark, monkeypatch):
    joined_dfs, original_pair_up = [], pii.pair_up
    monkeypatch.setattr(
        pii,
        "pair_up",
        lambda *args: joined_dfs.append(original_pair_up(*args)) or joined_dfs[-1],
    )
    contacts = " ".join(f"Name{n} box{n}@mail.test" for n in range(3000))
    assert sanitized_texts(spark, [contacts, "other"]) == [
        " ".join(["[REDACTED] [EMAIL]"] * 3000),
        "other",
    ]
    assert joined_dfs[0].count() < 3 * 3000


def test_handles_empty_table(spark):
    assert (
        collect_checked_columns(Sanitizer(documents(spark, [])).report(), "pii") == []
    )
