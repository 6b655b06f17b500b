"""Tests for BPE token IDs against tiktoken and for lossless round trips. All texts are synthetic."""

import tracemalloc

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_checked_columns,
    documents,
    read_generated_texts,
    sha256,
    text_table,
    write_tables,
)
from trailmart.llm import bpe, queries

BYTES = [bytes([byte]) for byte in range(256)]


def reference_encoder(vocabulary: bpe.Vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    encoding = tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_token_ids_match_tiktoken_and_round_trip(
    spark, data_root, tmp_path, monkeypatch
):
    monkeypatch.setattr(bpe, "CACHE_BYTES", 1000)
    texts = [
        *read_generated_texts(data_root),
        *EDGE_CASE_TEXTS,
        "<|endoftext|> I'll  DON'T\t 12345 ½ \x1c\x85\u200b  \n\n x  ",
    ]
    texts += [
        "a" * 100_000,
        " " * 50_000,
        "".join(map(chr, range(0x3000))),
        "漢字" * 5000,
    ]
    encode = reference_encoder(bpe.Vocabulary.from_rank_file(queries.VOCABULARY_FILE))
    expected = [
        (
            n,
            len(ids := encode(text or "")),
            sha256(" ".join(map(str, ids))),
            sha256(text or ""),
        )
        for n, text in enumerate(texts)
    ]
    result = queries.token_digests(
        spark, write_tables(tmp_path, documents=text_table(texts))
    )
    assert_same_rows(result, expected)
    assert get_physical_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result)


@settings(deadline=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=4), unique=True, max_size=25),
    st.sets(st.text("abc", min_size=1, max_size=40), min_size=1),
    st.sampled_from([1, 1000]),
)
def test_rank_ties_merge_leftmost_pair_in_single_and_batch_encoding(
    merges, pieces, batch_threshold
):
    vocabulary = bpe.Vocabulary(BYTES + [merge.encode() for merge in merges])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bpe, "MANY_PIECES", batch_threshold)
        encoded = vocabulary.encode_pieces(pieces)
    ids = [memoryview(encoded[piece]).cast("i").tolist() for piece in pieces]
    assert ids == list(map(reference_encoder(vocabulary), pieces))


@settings(deadline=None)
@given(st.lists(st.text("aabs'1é😀  \n", max_size=30), max_size=5), st.integers(1, 12))
def test_block_encoding_matches_tiktoken_for_mixed_length_texts(texts, block_chars):
    vocabulary = bpe.Vocabulary(
        [*BYTES, b"aa", b"ab", b" a", b"'s", b"  ", b" \n", b"aab"]
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bpe, "BLOCK_CHARS", block_chars)
        patch.setattr(bpe, "CACHE_BYTES", 300)
        ids = bpe._make_encoder(vocabulary)(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(reference_encoder(vocabulary), texts))


def test_long_text_encoding_has_bounded_memory_overhead(monkeypatch):
    monkeypatch.setattr(bpe, "BLOCK_CHARS", 10_000)
    texts = pa.array([" ab" * 300_000])
    encode = bpe._make_encoder(bpe.Vocabulary([*BYTES, b"ab", b" ab"]))
    tracemalloc.start()
    try:
        assert (
            len(encode(texts).values) == 300_000
            and tracemalloc.get_traced_memory()[1] < 6 * texts.nbytes
        )
    finally:
        tracemalloc.stop()


def test_handles_column_conflicts_null_ids_and_empty_table(spark):
    vocabulary = bpe.Vocabulary([*BYTES, b"ab"])
    docs = documents(spark, ["abc", "abc", None], [None, None, 1]).withColumn(
        "token_ids", F.lit("theirs")
    )
    round_trip_rows = collect_checked_columns(
        bpe.decode(bpe.encode(docs, vocabulary), vocabulary), "token_ids", "decoded"
    )
    assert round_trip_rows == [([256, 99], b"abc"), ([256, 99], b"abc"), ([], b"")]
    null_tokens_df = spark.sql(
        "SELECT explode(array(NULL, array(256, NULL, 255))) AS token_ids"
    )
    assert collect_rows(bpe.decode(null_tokens_df, vocabulary).select("decoded")) == [
        (b"",),
        (b"ab\xff",),
    ]
    assert (
        collect_checked_columns(
            bpe.encode(documents(spark, []), vocabulary), "token_ids"
        )
        == []
    )


def test_rejects_vocabulary_with_missing_byte():
    with pytest.raises(ValueError, match="every single byte"):
        bpe.Vocabulary(BYTES[1:])
