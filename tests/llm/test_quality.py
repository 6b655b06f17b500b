"""Test text statistics against a Python reference and the label model against known accuracies. Texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_checked_columns,
    documents,
    read_generated_texts,
    random_text,
    text_table,
    write_tables,
)
from trailmart.llm import queries
from trailmart.llm.quality import BAD, LabelModel, QualityRule, score_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_statistics(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * num_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_statistics_match_python_reference(spark, data_root, tmp_path):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "A ", "é#\n", "\n", " \r\n", "<>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "b" * 3_000_000,
        random_text(1, 200_000) + " " + random_text(1, 50),
    ]
    texts += read_generated_texts(data_root)
    verdicts = collect_rows(
        queries.quality_verdicts(
            spark, write_tables(tmp_path, documents=text_table(texts))
        )
    )
    assert_same_rows(
        [row[:7] for row in verdicts],
        [(n, *expected_statistics(text)) for n, text in enumerate(texts)],
    )
    assert all(
        kept == (not failed and quality >= 0.5)
        for *_, failed, kept, quality in verdicts
    )


def test_verdicts_agree_with_unseen_labels(spark, data_root):
    labels = pq.read_table(data_root / "sf0.1" / "labels.parquet").to_pydict()
    base_passed_df = queries.quality_verdicts(spark, data_root / "sf0.1").filter(
        "NOT base_failed"
    )
    verdicts = dict(collect_rows(base_passed_df.select("doc_id", "kept")))
    confusion = Counter(
        (label, verdicts[n])
        for n, label in zip(labels["doc_id"], labels["quality"])
        if n in verdicts
    )
    assert (
        confusion[1, True] > 100 * confusion[1, False]
        and confusion[0, False] > 20 * confusion[0, True]
    )


def test_label_model_recovers_accuracies_and_downweights_noisy_rule(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.85, 0.75, 0.55])
    labels = np.where(rng.random(40_000) < 0.7, 1, -1)
    votes = (
        labels[:, None]
        * np.where(rng.random((40_000, 5)) < accuracies, 1, -1)
        * (rng.random((40_000, 5)) < 0.8)
    )
    votes_df = spark.createDataFrame(
        pa.table({"truth": labels} | {f"v{n}": votes[:, n] for n in range(5)})
    )
    model = LabelModel.fit(
        votes_df,
        [
            QualityRule(f"rule {n}", f"v{n}", good=(1, 1), tolerable=(0, 1))
            for n in range(5)
        ],
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert (
        model.accuracy_on_good
        == pytest.approx(accuracies, abs=0.02)
        == model.accuracy_on_bad
    )
    is_good = F.col("truth") == 1
    is_correct = [
        (verdict == is_good).cast("int")
        for verdict in (F.col("quality") >= 0.5, ~F.array_contains("votes", BAD))
    ]
    posterior_accuracy, all_rules_accuracy = (
        model.score(votes_df).agg(*map(F.avg, is_correct)).first()
    )
    assert posterior_accuracy > 0.94 and all_rules_accuracy < 0.65


def test_handles_null_ids_column_name_collisions_and_empty_input(spark):
    docs_df = documents(
        spark, [random_text(1, 90), random_text(1, 90), "$$$ " * 90], [None, None, 1]
    )
    scored = collect_checked_columns(
        score_quality(docs_df.withColumn("N_WORDS", F.lit("?"))),
        "doc_id",
        "n_words",
        "quality",
    )
    assert [(n, num_words, quality > 0.5) for n, num_words, quality in scored] == [
        (None, 90, True)
    ] * 2 + [(1, 90, False)]
    assert collect_checked_columns(score_quality(documents(spark, [])), "quality") == []
