"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison. All texts are synthetic."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests import conditions
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.samples import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    collect_checked_columns,
    documents,
    random_text,
    text_table,
    write_tables,
)
from trailmart.llm import jaccard, link_counts, queries
from trailmart.llm.jaccard import JaccardJoin
from trailmart.sources.scratch import stored_rows

WIDTH, THRESHOLD = 2, Fraction(7, 10)


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    return {
        tuple(words[start : start + WIDTH])
        for start in range(max(len(words) - WIDTH + 1, bool(words)))
    }


def make_near_duplicate_texts() -> list[str]:
    """Generate near duplicates with small edits over a tiny vocabulary, so many pairs fall on each side of the threshold."""
    rng = random.Random(3)
    texts = [rng.choices("abcdefgh", k=rng.randint(1, 30)) for _ in range(25)]
    for _ in range(220):
        words = list(rng.choice(texts))
        edit_start = rng.randrange(len(words))
        words[edit_start : edit_start + rng.randint(0, 3)] = rng.choices(
            "abcdefghABCxyz", k=rng.randint(1, 3)
        )
        texts.append(words)
    return [rng.choice([" ", "\n", " \t"]).join(words) for words in texts]


TEXTS = [
    *make_near_duplicate_texts(),
    *EDGE_CASE_TEXTS,
    "",
    "é",
    "É",
    random_text(1, 60_000),
    random_text(1, 55_000),
] + ["same old text"] * 90
SHINGLE_SETS = [shingles(text) for text in TEXTS]
SIMILAR_PAIRS = {
    (a, b): len(SHINGLE_SETS[a] & SHINGLE_SETS[b])
    / len(SHINGLE_SETS[a] | SHINGLE_SETS[b])
    for a, b in combinations(range(len(SHINGLE_SETS)), 2)
    if (shared := len(SHINGLE_SETS[a] & SHINGLE_SETS[b]))
    and shared >= THRESHOLD * (len(SHINGLE_SETS[a]) + len(SHINGLE_SETS[b]) - shared)
}


def expected_component_ids() -> list[int]:
    component_ids = list(range(len(TEXTS)))
    while any(component_ids[a] != component_ids[b] for a, b in SIMILAR_PAIRS):
        for a, b in SIMILAR_PAIRS:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


@pytest.fixture(scope="module")
def joined(spark) -> JaccardJoin:
    return JaccardJoin(documents(spark, TEXTS), WIDTH, float(THRESHOLD))


def test_components_match_brute_force_on_large_table_path(spark, joined):
    component_ids = expected_component_ids()
    expected = [
        (n, len(SHINGLE_SETS[n]), component_id, component_ids.count(component_id))
        for n, component_id in enumerate(component_ids)
    ]
    with conditions.as_if_huge(spark):
        assert_same_rows(joined.components(), expected)


def test_deduplication_keeps_smallest_id_per_component(joined):
    expected = [(n, TEXTS[n]) for n in set(expected_component_ids())]
    assert_same_rows(
        collect_checked_columns(joined.deduplicated(), "doc_id", "text"), expected
    )


def test_finds_all_links_between_distinct_texts(joined):
    representative_ids = {TEXTS.index(text) for text in TEXTS}
    assert_same_rows(
        joined.links(),
        [
            (*pair, similarity)
            for pair, similarity in SIMILAR_PAIRS.items()
            if representative_ids.issuperset(pair)
        ],
    )


def test_link_counts_include_exact_duplicates(joined):
    expected = [
        (n, TEXTS.index(text or None), sum(n in pair for pair in SIMILAR_PAIRS))
        for n, text in enumerate(TEXTS)
    ]
    assert_same_rows(joined.link_counts(), expected)


def test_deduplication_scales_linearly_and_handles_null_and_duplicate_ids(
    spark, monkeypatch
):
    candidate_dfs = []
    original_verify = JaccardJoin._verify
    monkeypatch.setattr(
        JaccardJoin,
        "_verify",
        lambda self, pairs: candidate_dfs.append(pairs) or original_verify(self, pairs),
    )
    words = random_text(2, 200).split()
    near_duplicates = [
        " ".join([*words[: n % 200], f"edit{n}", *words[n % 200 + 1 :]])
        for n in range(1500)
    ]
    texts = [*near_duplicates, "twice", "twice", "unnamed", "unnamed", "half", "HALF"]
    ids = [*range(1500), 7, 7, None, None, None, 9]
    deduplicated_rows = collect_checked_columns(
        JaccardJoin(documents(spark, texts, ids)).deduplicated(), "doc_id", "text"
    )
    assert_same_rows(
        deduplicated_rows,
        [(0, near_duplicates[0]), (7, "twice"), (None, "unnamed"), (9, "HALF")],
    )
    assert sum(map(stored_rows, candidate_dfs)) < 5 * len(near_duplicates)


def test_handles_empty_table(spark):
    empty_join = JaccardJoin(documents(spark, []))
    assert (
        collect_rows(empty_join.components())
        == collect_rows(empty_join.links())
        == collect_checked_columns(empty_join.deduplicated(), "text")
        == []
    )


@given(st.sets(st.integers(0, 40)), st.sets(st.integers(0, 40)), st.integers(0, 4))
def test_suffix_filter_never_overestimates_hamming_distance(x, y, depth):
    bound = jaccard._hamming_lower_bound(
        np.array(sorted(x)), np.array(sorted(y)), depth
    )
    assert abs(len(x) - len(y)) <= bound <= len(x ^ y)


def test_generated_documents_match_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert_matches_sql(
        queries.near_duplicate_groups(spark, data_dir),
        "near_duplicate_groups",
        data_dir,
    )


def test_query_counts_all_links_in_near_duplicate_group(spark, tmp_path):
    near_duplicates = [f"{random_text(4, 100)} edit{n}" for n in range(20)]
    table = text_table(
        [*near_duplicates, near_duplicates[0], "alone", None], [*range(20), None, 3, 30]
    )
    groups_df = queries.near_duplicate_groups(
        spark, write_tables(tmp_path, documents=table)
    )
    expected = [(n, 0, 20) for n in [*range(20), None]] + [(3, 3, 0), (30, 30, 0)]
    assert_same_rows(groups_df.select("doc_id", "component_id", "n_links"), expected)


def test_counts_links_without_materializing_all_pairs(spark, monkeypatch):
    candidate_dfs = []
    original_verify = JaccardJoin._verify
    monkeypatch.setattr(
        JaccardJoin,
        "_verify",
        lambda self, pairs: candidate_dfs.append(pairs) or original_verify(self, pairs),
    )
    near_duplicates = [f"{random_text(4, 100)} edit{n}" for n in range(200)]
    report_df = JaccardJoin(documents(spark, near_duplicates)).report()
    assert_same_rows(
        report_df.select("doc_id", "component_id", "n_links"),
        [(n, 0, 199) for n in range(200)],
    )
    assert sum(map(stored_rows, candidate_dfs)) < 5 * len(near_duplicates)


def test_counts_links_in_components_spanning_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(link_counts, "BLOCK_SETS", 3)
    monkeypatch.setattr(link_counts, "STRIPE_SHINGLES", 7)
    words = [f"word{n}" for n in range(150)]
    overlapping_texts = [
        " ".join(words[start : start + 30]) for start in range(0, 120, 2)
    ]
    near_duplicates = [f"{overlapping_texts[0]} edit{n}" for n in range(50)]
    texts = [
        *make_near_duplicate_texts(),
        *overlapping_texts,
        *near_duplicates,
        *overlapping_texts[:9],
        *near_duplicates[:4],
    ]
    shingle_sets = [shingles(text) for text in texts]
    expected = [
        (n, sum(len(x & y) >= THRESHOLD * len(x | y) for y in shingle_sets) - 1)
        for n, x in enumerate(shingle_sets)
    ]
    counts_df = JaccardJoin(
        documents(spark, texts), WIDTH, float(THRESHOLD)
    ).link_counts()
    assert_same_rows(counts_df.select("doc_id", "n_links"), expected)
