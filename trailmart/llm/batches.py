"""Helpers for processing Arrow batches of text on executors, a few megabytes at a time."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Target input size per batch function call, in text bytes or list elements. Working memory is a multiple of this.
SLICE_SIZE = 2 * 2**20
# Fibonacci hashing multiplier: the odd integer nearest to 2**64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

BatchFunction = Callable[[pa.Array], pa.Array]


def map_values(
    values: Column, result_type: str, make_batch_fn: Callable[[], BatchFunction]
) -> Column:
    """Apply a function to slices of a non-null string or array column. `make_batch_fn` creates it once per task."""

    @F.arrow_udf(result_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            yield from map(batch_fn, _split_into_slices(batch))

    # Mark the UDF nondeterministic so the optimizer does not inline it into every filter and column that uses it.
    return map_batches.asNondeterministic()(values)


def to_object_array(values: pa.Array) -> np.ndarray:
    """Convert Arrow strings or bytes to a NumPy object array, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False)


def to_list_array(arrays: Sequence[np.ndarray], element_type: type) -> pa.ListArray:
    """Build an Arrow list array with one list per NumPy array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, element_type), *arrays])
    )


def replace_list_values(
    lists: pa.ListArray, values: pa.Array | np.ndarray
) -> pa.ListArray:
    """Return a list array with its elements replaced by `values`, preserving each list's length."""
    offsets = np.asarray(lists.offsets)
    return pa.ListArray.from_arrays(offsets - offsets[0], values)


def runs(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(values)])
        if end > start
    ]


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts, split on ASCII whitespace."""

    counts: np.ndarray  # word count per text
    codes: (
        np.ndarray
    )  # `vocabulary` index of each word, flattened across texts in order
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split non-null texts into words and dictionary-encode them."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = np.asarray(pc.binary_length(tokens.flatten())) > 0
        counts = np.bincount(
            np.asarray(pc.list_parent_indices(tokens))[is_word], minlength=len(texts)
        )
        words = tokens.flatten().filter(is_word).dictionary_encode()
        return cls(counts, np.asarray(words.indices), words.dictionary)

    def window_hashes(self, ngram_size: int) -> list[np.ndarray]:
        """Return 64-bit word n-gram hashes per text. A text with too few words gets one hash, unless it has none."""
        vocab_bytes = to_object_array(self.vocabulary.cast(pa.binary()))
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        # Zero-pad each text so that n-grams never cross into the next text and short texts fill one n-gram.
        ends = np.cumsum(self.counts)
        padded = np.insert(word_hashes[self.codes], np.repeat(ends, ngram_size), 0)
        hashes = np.zeros(max(len(padded) - ngram_size, 0), np.uint64)
        for offset in range(ngram_size):
            hashes ^= padded[offset : offset + len(hashes)]
            hashes *= _MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        starts = ends - self.counts + ngram_size * np.arange(len(ends))
        ngram_counts = np.maximum(self.counts - ngram_size + 1, self.counts > 0)
        return [
            hashes[start : start + count]
            for start, count in zip(starts.tolist(), ngram_counts.tolist())
        ]


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values, with less overhead than `np.unique` on short arrays."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def _split_into_slices(values: pa.Array) -> list[pa.Array]:
    """Split an array into contiguous slices of about SLICE_SIZE, without splitting individual values."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return [
        values[part]
        for part in runs(np.cumsum(np.asarray(sizes), dtype=np.int64) // SLICE_SIZE)
    ]
