"""A blocked Bloom filter, built by an aggregation and probed inside tasks.

A key sets one bit in each of the eight words of one 64-byte block, so a probe costs one cache miss
(Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmart.llm.batches import map_values, replace_list_values

WORDS_PER_BLOCK = 8
BLOCK_BYTES = 8 * WORDS_PER_BLOCK
# About one false positive in a thousand probes.
BITS_PER_KEY = 16
MAX_BYTES = 128 * 2**20


class BlockedBloomFilter:
    """A broadcast summary of a table's `key` column that never misses a key.

    It takes at most `max_bytes`. More keys than fit only make false positives more frequent.
    """

    def __init__(self, keys: DataFrame, count: int, max_bytes: int = MAX_BYTES):
        # With an odd number of blocks, the choice of block depends on all bits of the hash.
        blocks = (
            max(min(count * BITS_PER_KEY // 8, max_bytes) // BLOCK_BYTES - 1, 0) | 1
        )
        words = [
            F.expr(f"bit_or(shiftleft(1L, int(shiftright(hash, {6 * n}) & 63)))")
            for n in range(WORDS_PER_BLOCK)
        ]
        hashes = keys.select(F.xxhash64("key").alias("hash"))
        filled = hashes.groupBy(F.pmod("hash", F.lit(blocks))).agg(*words).toArrow()
        bits = np.zeros((blocks, WORDS_PER_BLOCK), np.int64)
        for n in range(WORDS_PER_BLOCK):
            bits[filled[0].to_numpy(), n] = filled[n + 1].to_numpy()
        self._bits = keys.sparkSession.sparkContext.broadcast(bits)

    def might_contain(self, keys: Column) -> Column:
        """For an array of keys, an array that is false where a key is certainly absent."""
        shared = self._bits

        def probe(lists: pa.ListArray) -> pa.ListArray:
            hashes = np.asarray(lists.flatten())
            bits = shared.value
            wanted = (hashes[:, None] >> 6 * np.arange(WORDS_PER_BLOCK)) & 63
            return replace_list_values(
                lists, ((bits[hashes % len(bits)] >> wanted) & 1).all(axis=1)
            )

        return map_values(
            F.transform(keys, lambda key: F.xxhash64(key)),
            "array<boolean>",
            lambda: probe,
        )
