"""Build the shingle set of each distinct text, sorted by ascending corpus frequency.

There are about as many shingles as words, too many to shuffle as rows. Texts are therefore hash-partitioned into
chunks. Each chunk pre-aggregates its shingle counts and sends them, packed, to the corresponding buckets.
Each bucket sums the counts and returns to each chunk the shingles it sent that occur more than once. Even a
shingle that appears in every text therefore costs only one entry per chunk.

Shingles are counted by a truncated hash, called a cell. A collision overestimates a shingle's frequency,
but does so equally for every text, and prefix filtering only requires a consistent global order.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmart.llm.batches import (
    Words,
    to_object_array,
    to_list_array,
    runs,
    sorted_unique,
)
from trailmart.llm.settings import shuffle_file_cleanup
from trailmart.operators.joins import task_count
from trailmart.sources import scratch

# Target bytes of input text per chunk, per shingle bucket and per task.
CHUNK_BYTES = 4 * 2**20
BUCKET_BYTES = 8 * 2**20
TASK_BYTES = 256 * 2**20
_PACKED_SCHEMA = "chunk long, bucket long, cells binary, counts binary"


def build_ordered_shingle_sets(
    texts: DataFrame, total_bytes: int, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Materialize one row (key, size, tokens, node) per distinct `key` in `texts` (key, text).

    `size` counts the distinct shingles of `shingle_words` words, and `node` is a unique row id. `tokens` holds the
    shingles that other texts may share, encoded as integers that sort rarest first. It is empty if a text has too
    few shared shingles to reach the threshold with any other, which is the case for nearly every text.
    """
    spark = texts.sparkSession
    n_tasks = max(task_count(spark), total_bytes // TASK_BYTES)
    n_chunks, n_buckets = (
        max(n_tasks, total_bytes // size) for size in (CHUNK_BYTES, BUCKET_BYTES)
    )
    n_cells = np.uint64(n_buckets << 32)

    def count_shingles(chunk: pa.Table) -> pa.Table:
        cells, counts = np.unique(
            np.concatenate(_shingle_sets(chunk, shingle_words)) % n_cells,
            return_counts=True,
        )
        bucket_ids = cells >> np.uint64(32)
        return _pack(
            np.full(len(cells), chunk["chunk"][0].as_py()),
            bucket_ids,
            runs(bucket_ids),
            cells,
            counts,
        )

    def sort_shingles(chunk: pa.Table, shared_counts: pa.Table) -> pa.Table:
        _, bucket_ids, cells, counts = _unpack(shared_counts.sort_by("bucket"))
        cells = np.append(
            bucket_ids.astype(np.uint64) << np.uint64(32) | cells, n_cells
        )
        # Counts that differ by about 25% or more get different ranks, which are stored above 56 bits of the hash.
        ranks = (3 * np.log2(counts)).astype(np.uint64) << np.uint64(56)
        sizes, tokens = [], []
        for shingles in _shingle_sets(chunk, shingle_words):
            text_cells = shingles % n_cells
            indices = cells.searchsorted(text_cells)
            shared = np.flatnonzero(cells[indices] == text_cells)
            if len(shared) < math.ceil(threshold * len(shingles)):
                shared = shared[:0]
            sizes.append(len(shingles))
            tokens.append(
                np.sort(ranks[indices[shared]] | shingles[shared] >> np.uint64(8)).view(
                    np.int64
                )
            )
        return pa.table(
            {
                "key": chunk["key"],
                "size": sizes,
                "tokens": to_list_array(tokens, np.int64),
            }
        )

    chunked = texts.mapInArrow(_deduplicate_within_partition, texts.schema)
    chunked = chunked.withColumn("chunk", F.pmod(F.xxhash64("key"), F.lit(n_chunks)))
    chunked = chunked.repartition(n_tasks, "chunk").dropDuplicates(["chunk", "key"])
    partial_counts = chunked.groupBy("chunk").applyInArrow(
        count_shingles, _PACKED_SCHEMA
    )
    totals = (
        partial_counts.repartition(n_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(_aggregate_bucket_counts, _PACKED_SCHEMA)
    )
    cogrouped = chunked.groupBy("chunk").cogroup(
        totals.repartition(n_tasks, "chunk").groupBy("chunk")
    )
    shingle_sets = cogrouped.applyInArrow(
        sort_shingles, "key binary, size long, tokens array<long>"
    )
    with shuffle_file_cleanup(spark):
        return scratch.materialize(
            shingle_sets.withColumn("node", F.monotonically_increasing_id())
        )


def _shingle_sets(chunk: pa.Table, shingle_words: int) -> list[np.ndarray]:
    words = Words.of(pc.ascii_lower(chunk["text"].combine_chunks()))
    return [sorted_unique(hashes) for hashes in words.window_hashes(shingle_words)]


def _deduplicate_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate by key within each partition, so that a heavily duplicated text does not skew its chunk."""
    seen = set()
    for batch in batches:
        index_by_key = {
            key: index
            for index, key in enumerate(to_object_array(batch["key"]))
            if key not in seen
        }
        seen.update(index_by_key)
        yield batch.take(pa.array(index_by_key.values(), pa.int64()))


def _aggregate_bucket_counts(bucket: pa.Table) -> pa.Table:
    """Return each chunk's cells that occur more than once in the corpus, with their total counts."""
    chunk_ids, bucket_ids, cells, counts = _unpack(bucket)
    indices = np.unique(cells, return_inverse=True)[1]
    totals = np.bincount(indices, counts)[indices].clip(max=np.iinfo(np.uint32).max)
    chunk_ids, bucket_ids, cells, totals = (
        values[totals > 1] for values in (chunk_ids, bucket_ids, cells, totals)
    )
    return _pack(chunk_ids, bucket_ids, runs(chunk_ids), cells, totals)


def _pack(
    chunk_ids: np.ndarray,
    bucket_ids: np.ndarray,
    groups: list[slice],
    cells: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    """Pack each group of entries into one row. Only a cell's low 32 bits are stored; the bucket id gives the rest."""
    starts = np.array([group.start for group in groups], np.int64)
    key_columns = [
        values[starts].astype(np.int64) for values in (chunk_ids, bucket_ids)
    ]
    packed_columns = [
        pa.array([values[group].tobytes() for group in groups], pa.binary())
        for values in (cells.astype(np.uint32), counts.astype(np.uint32))
    ]
    return pa.table(
        [*key_columns, *packed_columns], ["chunk", "bucket", "cells", "counts"]
    )


def _unpack(rows: pa.Table) -> list[np.ndarray]:
    """Unpack rows into arrays holding the chunk id, bucket id, cell and count of each entry."""
    n_entries = pc.binary_length(rows["cells"]).to_numpy() // 4
    key_columns = [
        np.repeat(rows[name].to_numpy().astype(np.uint32), n_entries)
        for name in ("chunk", "bucket")
    ]
    return key_columns + [
        np.frombuffer(b"".join(to_object_array(rows[name])), np.uint32)
        for name in ("cells", "counts")
    ]
