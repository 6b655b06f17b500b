"""Test the toxicity model on held-out texts. The small test cases use made-up words as insults."""

import math
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_checked_columns,
    documents,
    random_text,
    text_table,
    with_passthrough_columns,
    write_tables,
)
from trailmart.llm import queries, toxicity
from trailmart.llm.toxicity import train_toxicity
from trailmart.sources.scratch import materialize


def make_labelled_df(spark, texts, labels):
    return with_passthrough_columns(
        spark.createDataFrame(
            text_table(texts).append_column("toxic", pa.array(labels, pa.int32()))
        )
    )


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_held_out_precision_and_recall_without_label_leakage(
    spark, data_root, tmp_path
):
    docs, labels = (
        pq.read_table(data_root / "sf0.1" / f"{name}.parquet")
        for name in ("documents", "labels")
    )
    true_labels = dict(zip(labels["doc_id"].to_pylist(), labels["toxic"].to_pylist()))
    flipped_labels = pa.table(
        {
            "doc_id": list(true_labels),
            "toxic": [toxic ^ is_held_out(n) for n, toxic in true_labels.items()],
        }
    )
    scored = collect_rows(
        queries.toxicity_scores(
            spark, write_tables(tmp_path, documents=docs, labels=flipped_labels)
        )
    )
    assert len(scored) == len(docs)
    assert all(
        held_out == is_held_out(n) and 0 <= score <= 1 and predicted == (score >= 0.3)
        for n, held_out, score, predicted in scored
    )
    outcomes = [
        (true_labels[n], predicted)
        for n, held_out, _, predicted in scored
        if held_out and n in true_labels
    ]
    true_pos, false_neg, false_pos = (
        outcomes.count(outcome) for outcome in ((1, 1), (1, 0), (0, 1))
    )
    assert true_pos >= 0.9 * (true_pos + false_neg) and true_pos >= 0.98 * (
        true_pos + false_pos
    )


def test_detects_insult_variants_and_insult_at_end_of_long_text(spark):
    texts = [random_text(n, 30) + " you snarglewort" * (n % 5 == 0) for n in range(300)]
    labels = [int(n % 5 == 0) for n in range(300)] + [
        None if n % 2 else 0 for n in range(len(EDGE_CASE_TEXTS))
    ]
    model = train_toxicity(make_labelled_df(spark, texts + EDGE_CASE_TEXTS, labels))
    toxic = ["SNARGLEWORTS!", random_text(1000, 300_000) + " you snarglewort"]
    clean = [random_text(1001, 300), *EDGE_CASE_TEXTS]
    docs_df = documents(spark, toxic + clean, [None] * len(toxic + clean)).withColumn(
        "toxicity", F.lit("theirs")
    )
    assert {
        text
        for text, score in collect_checked_columns(
            model.score(docs_df), "text", "toxicity"
        )
        if score >= 0.3
    } == set(toxic)
    non_toxic_rows = collect_checked_columns(
        model.without_toxic(docs_df, 0.3), "text", "toxicity"
    )
    assert non_toxic_rows == [(text, "theirs") for text in clean]


def test_log_count_ratios_use_document_frequency(spark):
    labelled_df = make_labelled_df(
        spark, ["a a a", "a", "a", "b", "b"], [1, 1, 0, 0, 0]
    ).selectExpr("text", "toxic = 1 AS toxic")
    ratios = dict(
        zip(
            *toxicity._log_count_ratios(
                materialize(labelled_df), 2, 3, min_evidence=0, min_ratio=0
            )[:2]
        )
    )
    [[hash_a]], [[hash_b]] = toxicity._iter_ngram_hashes(
        "a"
    ), toxicity._iter_ngram_hashes("b")
    assert ratios[hash_a] == pytest.approx(math.log((2 / 2 + 1 / 5) / (1 / 3 + 1 / 5)))
    assert ratios[hash_b] == pytest.approx(math.log((1 / 5) / (2 / 3 + 1 / 5)))


@settings(deadline=None, max_examples=30)
@given(st.text("aabΣİ😀 \n", max_size=80), st.integers(1, 12))
def test_features_and_counts_are_independent_of_block_size(text, block_chars):
    texts = pa.array([text, "unbrokenlongword" * 3 + text])
    ngrams = np.unique(
        np.concatenate(
            [next(toxicity._iter_ngram_hashes(doc)) for doc in texts.to_pylist()]
        )
    )

    def compute_features_and_counts() -> tuple:
        features = toxicity._make_feature_extractor(
            ngrams, np.full(len(ngrams), 0.001)
        )(texts)
        [counts] = toxicity._count_ngrams_in_partition(
            [pa.record_batch({"text": texts, "toxic": [True, False]})]
        )
        return [
            (indices.tolist(), values.tolist()) for indices, values in features
        ], counts.to_pydict()

    expected = compute_features_and_counts()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(toxicity, "BLOCK_CHARS", block_chars)
        assert compute_features_and_counts() == expected


def test_feature_extraction_peak_memory_is_bounded_for_long_text():
    texts = pa.array([random_text(5, 1000) * 1500])
    extract_features = toxicity._make_feature_extractor(
        np.arange(100_000), np.zeros(100_000)
    )
    tracemalloc.start()
    try:
        [(indices, _)] = extract_features(texts)
        assert len(indices) and tracemalloc.get_traced_memory()[1] < 6 * texts.nbytes
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(
    ("texts", "labels", "share"),
    [
        ([], [], 1 / 2),
        (["a", "a", "b"], [1, 1, 1], 3 / 4),
        (["a", "a", None, "c"], [0, 1, 0, None], 2 / 5),
    ],
)
def test_model_without_training_signal_predicts_prior_and_drops_no_rows(
    spark, texts, labels, share
):
    model = train_toxicity(make_labelled_df(spark, texts, labels))
    assert collect_checked_columns(
        model.score(documents(spark, ["a"])), "toxicity"
    ) == [(pytest.approx(share),)]
    assert collect_checked_columns(
        model.without_toxic(documents(spark, ["a"]), 0.3), "text"
    ) == [("a",)]
    assert collect_checked_columns(model.score(documents(spark, [])), "toxicity") == []
