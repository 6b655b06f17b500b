"""Finding and removing benchmark passages in training texts, with built-in functions only.

The hashes of all the benchmark's word windows are broadcast. Every window of every text is looked up
among them while the corpus is scanned, without a shuffle. The few hits are then verified word for word.
"""

import functools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmart.llm.columns import (
    ascii_lower,
    let,
    text_hash,
    to_valid_text,
    unique_column_name,
    with_lookup_value,
)
from trailmart.operators.joins import lookup_join, materialize_if_expensive
from trailmart.sources.scratch import materialize, stored_rows

# Every ASCII character but digits and letters separates words.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD = f"[^{_SEPARATORS}]+"
GAP = f"[{_SEPARATORS}]*"
# Hashes in one broadcast. A benchmark with more is split, and the corpus is scanned once for each part.
HASHES_PER_SCAN = 4_000_000


class Decontaminator:
    """The benchmark passages in a corpus.

    Words are compared with A to Z lower-cased. A window is `window_words` consecutive words of a benchmark item
    (item_id, text); an item with fewer, but not none, is one window. A word of a document is hit if it lies in
    any occurrence of a window.

    A null text has no words, on either side. Rows with one item_id are one item. The windows of an item
    without an id still hit, but name no item. Documents are told apart by their text alone, so ids may be null
    or repeated. With an empty benchmark every document is clean, and an empty corpus gives no rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        window_words: int = 10,
        text: str = "text",
    ):
        self._text_name = text
        self._text = to_valid_text(text)
        docs = materialize_if_expensive(docs)
        windows = materialize(_benchmark_windows(benchmark, window_words))
        hits = lookup_join(
            _find_candidate_windows(docs.select(self._text.alias("text")), windows),
            windows,
            ["window"],
        )
        self._name = unique_column_name(docs)
        self._found = F.col(self._name)
        self._docs = with_lookup_value(
            docs, text_hash(self._text), _merge_hits_into_passages(hits), self._name
        )

    def report(self) -> DataFrame:
        """The documents with n_words, n_hit, item_ids and `passages`: start and end, in words, of each run of hits."""
        passages = F.coalesce(self._found["passages"], F.array())
        added = {
            "n_words": F.regexp_count(self._text, F.lit(WORD)).cast("long"),
            "n_hit": F.aggregate(
                passages,
                F.lit(0).cast("long"),
                lambda total, run: total + run["end"] - run["start"],
            ),
            "item_ids": F.coalesce(self._found["item_ids"], F.array()),
            "passages": passages,
        }
        return self._docs.withColumns(added).drop(self._name)

    def without_documents(self) -> DataFrame:
        """The documents that have no hit."""
        return self._docs.filter(self._found.isNull()).drop(self._name)

    def without_passages(self, marker: str = "[…] ") -> DataFrame:
        """All documents, with each passage and the separators after it replaced by a marker.

        The default marker is a word, so the words on its two sides cannot join into a new window.
        """
        passages = self._found["passages"]

        def rest(words: Column) -> Column:
            starts = F.array_prepend(passages["end"], 0)
            ends = F.array_append(passages["start"], F.size(words))
            kept = F.zip_with(
                starts,
                ends,
                lambda start, end: F.array_join(
                    F.slice(words, start + 1, end - start), ""
                ),
            )
            return F.concat(
                F.regexp_extract(self._text, f"^{GAP}", 0), F.array_join(kept, marker)
            )

        cleaned = let(F.regexp_extract_all(self._text, F.lit(WORD + GAP), 0), rest)
        text = F.when(self._found.isNull(), F.col(self._text_name)).otherwise(cleaned)
        return self._docs.withColumn(self._text_name, text).drop(self._name)


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(text), F.lit(WORD), 0)


def _word_hashes(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Each distinct `window`, as an array of words, and the item_ids that have it."""
    items = benchmark.select(
        "item_id", _tokenize(to_valid_text("text")).alias("words")
    ).filter(F.size("words") > 0)
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    windows = items.withColumn("start", F.explode(starts)).withColumn(
        "window", F.slice("words", "start", window_words)
    )
    return windows.groupBy("window").agg(F.collect_set("item_id").alias("item_ids"))


def _find_candidate_windows(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """The windows of the texts that hash like one of the benchmark's: the text's key, start and window."""
    hashes = materialize(
        windows.select(F.xxhash64(_word_hashes(F.col("window"))).alias("hash"))
    )
    widths = windows.agg(F.collect_set(F.size("window"))).first()[0]

    texts = texts.select(
        text_hash(F.col("text")).alias("key"), _tokenize(F.col("text")).alias("words")
    )
    texts = texts.withColumn("word_hashes", _word_hashes(F.col("words")))
    texts = texts.withColumn("width", F.explode(F.lit(widths).cast("array<int>")))
    last_start = F.size("words") - F.col("width")
    places = texts.withColumn(
        "start", F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    )
    places = places.withColumn(
        "hash", F.xxhash64(F.slice("word_hashes", F.col("start") + 1, "width"))
    )

    def scan(part: int, parts: int) -> DataFrame:
        suspects = places.join(
            F.broadcast(hashes.filter(F.pmod("hash", F.lit(parts)) == part)),
            "hash",
            "semi",
        )
        window = F.slice("words", F.col("start") + 1, "width")
        return materialize(suspects.select("key", "start", window.alias("window")))

    parts = max(math.ceil(stored_rows(hashes) / HASHES_PER_SCAN), 1)
    return functools.reduce(
        DataFrame.union, [scan(part, parts) for part in range(parts)]
    )


def _merge_hits_into_passages(hits: DataFrame) -> DataFrame:
    """Per text `key`, a `value` with its runs of hit words and its sorted item_ids."""

    def runs(places: Column) -> Column:
        starts = F.filter(
            places, lambda place, n: ~F.get(places, n - 1).eqNullSafe(place - 1)
        )
        lasts = F.filter(
            places, lambda place, n: ~F.get(places, n + 1).eqNullSafe(place + 1)
        )
        return F.zip_with(
            starts,
            lasts,
            lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
        )

    def union_of(arrays: Column) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))

    # Sets absorb a text's copies before the shuffle, and are bounded by the text and the benchmark.
    places = F.sequence("start", F.col("start") + F.size("window") - 1)
    texts = hits.groupBy("key").agg(
        union_of(places).alias("places"), union_of(F.col("item_ids")).alias("item_ids")
    )
    return texts.select(
        "key",
        F.struct(let(F.col("places"), runs).alias("passages"), "item_ids").alias(
            "value"
        ),
    )
