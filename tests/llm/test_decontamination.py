"""Tests for benchmark decontamination against SQL that compares every n-gram. All texts and items are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, get_physical_plan
from tests.conditions import recording_plans
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    collect_checked_columns,
    documents,
    random_text,
    text_table,
    write_tables,
)
from trailmart.llm import decontamination, queries
from trailmart.llm.decontamination import Decontaminator


def benchmark(spark, texts, ids=None):
    return spark.createDataFrame(text_table(texts, ids, "item_id"))


def test_generated_documents_match_sql_without_python_udfs(spark, data_root):
    with recording_plans() as plans:
        result = queries.benchmark_overlap(spark, data_root / "sf0.001")
    assert_matches_sql(result, "benchmark_overlap", data_root / "sf0.001")
    assert not re.search(
        "Python|Arrow|Pandas|RDD", "".join(plans) + get_physical_plan(result)
    )
    [scan_plan] = [plan for plan in plans if "word_hashes" in plan]
    assert (
        "BroadcastHashJoin" in scan_plan
        and "Exchange hashpartitioning" not in scan_plan
    )


def test_short_overlapping_and_shared_ngrams_match_sql_across_scans(
    spark, tmp_path, monkeypatch, as_if_huge
):
    monkeypatch.setattr(decontamination, "HASHES_PER_SCAN", 25)
    rng = random.Random(2)

    def generate_text(n_words: int) -> str:
        return "".join(
            rng.choice("aAéÉ") + rng.choice([" ", ", ", "_", "\n", "\x00"])
            for _ in range(n_words)
        )

    items = [generate_text(length) for length in (4, 5, 6, 7, 8, 9, 10, 11, 14, 30)]
    texts = [
        generate_text(rng.randrange(30))
        + rng.choice(items)[rng.randrange(9) :]
        + generate_text(3)
        for _ in range(150)
    ]
    items += [items[8], items[0], "X", *EDGE_CASE_TEXTS]
    texts += texts[:1] * 80 + EDGE_CASE_TEXTS
    data_dir = write_tables(
        tmp_path,
        documents=text_table(texts),
        benchmark=text_table(items, key="item_id"),
    )
    assert_matches_sql(
        queries.benchmark_overlap(spark, data_dir), "benchmark_overlap", data_dir
    )


def test_removes_contaminated_passages_or_documents(spark):
    long_text = random_text(1, 300_000)
    texts = [
        "- One, two; THREE four! Keep this. one two three",
        "one two four",
        None,
        f"{long_text} two three four",
    ] * 2
    benchmark_df = benchmark(
        spark, ["one two three", "two three four", None], [5, None, 6]
    )
    decontaminator = Decontaminator(
        documents(spark, texts, [1, None, 3, 4] * 2), benchmark_df, window_words=3
    )
    expected_report = [
        (1, 9, 7, [5]),
        (None, 3, 0, []),
        (3, 0, 0, []),
        (4, 300_003, 3, []),
    ]
    assert_same_rows(
        collect_checked_columns(
            decontaminator.report(), "doc_id", "n_words", "n_hit", "item_ids"
        ),
        expected_report * 2,
    )
    assert_same_rows(
        collect_checked_columns(decontaminator.without_documents(), "doc_id", "text"),
        [(None, "one two four"), (3, None)] * 2,
    )
    expected_cleaned = [
        ("- […] Keep this. […] ",),
        ("one two four",),
        (None,),
        (f"{long_text} […] ",),
    ]
    assert_same_rows(
        collect_checked_columns(decontaminator.without_passages(), "text"),
        expected_cleaned * 2,
    )


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "_word_hashes",
        lambda words: F.transform(words, lambda word: F.length(word)),
    )
    decontaminator = Decontaminator(
        documents(spark, ["one two", "six ten"]), benchmark(spark, ["one two"])
    )
    assert collect_checked_columns(decontaminator.without_documents(), "text") == [
        ("six ten",)
    ]


@pytest.mark.parametrize(("texts", "items"), [([], ["one"]), (["one"], [])])
def test_handles_empty_corpus_or_benchmark(spark, texts, items):
    report_df = Decontaminator(
        documents(spark, texts), benchmark(spark, items)
    ).report()
    assert collect_checked_columns(report_df, "text", "n_hit") == [
        (text, 0) for text in texts
    ]
