"""End-to-end tests for the corpus pipeline. The texts, the toxic term and the password are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    collect_checked_columns,
    random_text,
    text_table,
    write_tables,
)
from trailmart.llm import bpe
from trailmart.llm.queries import VOCABULARY_FILE


def write_corpus(
    data_dir,
    texts: dict[int, str | None],
    toxic_labels: dict[int, int],
    benchmark_items: list[str],
) -> str:
    docs = text_table(list(texts.values()), list(texts))
    docs = docs.append_column(
        "n_chars", pa.array([len(text or "") for text in texts.values()], pa.int64())
    )
    for name in CONFLICTING_COLUMN_NAMES:
        docs = docs.append_column(name, pa.array([name] * len(texts), pa.string()))
    labels = pa.table(
        {
            "doc_id": pa.array(list(toxic_labels), pa.int64()),
            "toxic": pa.array(toxic_labels.values(), pa.int32()),
        }
    )
    return write_tables(
        data_dir,
        documents=docs,
        labels=labels,
        benchmark=text_table(benchmark_items, key="item_id"),
    )


@pytest.fixture
def given_to_stages(monkeypatch) -> list:
    """Capture the input DataFrame of each pipeline stage."""
    stage_inputs = []

    def with_input_capture(stage):
        return lambda spark, docs, sf_dir: stage_inputs.append(docs) or stage(
            spark, docs, sf_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, with_input_capture(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    return stage_inputs


def test_stages_drop_or_redact_expected_documents_and_preserve_clean_ones(
    spark, tmp_path, given_to_stages
):
    clean = {n: random_text(n, 80) for n in range(200)}
    toxic = {n: random_text(n, 80) + " snarglewort" for n in range(200, 250)}
    duplicates = {300: clean[0], 301: clean[0].upper(), 302: clean[1] + " and more"}
    contaminated = {
        310: f"{random_text(310, 50)} {random_text(999, 12).upper()} {random_text(311, 50)}"
    }
    edge_cases = {
        320: "the password=hunter22 is here",
        330: None,
        331: "",
        332: random_text(332, 50_000),
    }
    labels = {n: int(n in toxic) for n in range(0, 250, 2)}
    data_dir = write_corpus(
        tmp_path,
        clean | toxic | duplicates | contaminated | edge_cases,
        labels,
        [random_text(999, 30)],
    )

    tokens_df = corpus_pipeline.run(spark, data_dir)
    ids = [
        {doc_id for doc_id, in collect_checked_columns(docs, "doc_id")}
        for docs in given_to_stages
    ]
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        set(toxic),
        set(duplicates),
        set(contaminated),
        set(),
    ]
    assert all(docs.dtypes == given_to_stages[0].dtypes for docs in given_to_stages)
    decoded_df = bpe.decode(
        tokens_df, bpe.Vocabulary.from_rank_file(VOCABULARY_FILE)
    ).filter("round_trip")
    actual = collect_checked_columns(
        decoded_df.withColumn("text", F.col("decoded").cast("string")),
        "doc_id",
        "text",
        "n_chars",
    )
    expected = clean | edge_cases | {320: "the [REDACTED] is here", 330: ""}
    assert sorted(actual) == [(n, text, len(text)) for n, text in expected.items()]


def test_handles_empty_tables(spark, tmp_path):
    assert (
        collect_checked_columns(
            corpus_pipeline.run(spark, write_corpus(tmp_path, {}, {}, [])), "token_ids"
        )
        == []
    )
