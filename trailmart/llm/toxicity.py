"""Toxicity classifier using character n-grams scaled by their naive Bayes log-count ratios.

Features are hashed within-word n-grams. Each is scaled by the log ratio of its frequency in toxic and clean texts,
then passed to logistic regression (Wang and Manning, "Baselines and Bigrams", ACL 2012). The unscaled feature value
is the log of the n-gram's excess over its expected count in a clean text of the same length. This keeps long
documents from scoring as toxic on incidental substring matches, without diluting the weight of an actual insult.
"""

import functools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailmart.llm.batches import (
    BatchFunction,
    to_object_array,
    to_list_array,
    map_values,
    sorted_unique,
    replace_list_values,
)
from trailmart.llm.columns import to_valid_text, unique_column_name
from trailmart.llm.settings import small_arrow_batches
from trailmart.sources import scratch

# The minimum n-gram length is 3. Short n-grams match spelling variants, and long ones distinguish similar words.
LONGEST_NGRAM = 10
HASH_BITS = 22
# Characters hashed per block, which limits the number of n-grams in memory.
BLOCK_CHARS = 2**18
# Target bytes of labelled text per n-gram counting task.
TASK_BYTES = 512 * 2**20
# Fibonacci hashing multiplier: the odd number nearest to 2**32 divided by the golden ratio.
_MULTIPLIER = np.uint32(0x9E3779B9)
# Newlines and all other code points below U+0020 are treated as spaces.
_SPACE = np.uint32(ord(" "))


@dataclass(frozen=True)
class ToxicityModel:
    """Up to 2**HASH_BITS hashed n-grams, with their per-character rates in clean text and their log-odds weights."""

    ngrams: np.ndarray
    clean_rates: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add `toxicity`, the probability that the text as a whole is toxic. Does not shuffle.

        The score depends only on the text, so identical texts score the same. Null or empty text uses only the bias.
        """
        return docs.withColumn("toxicity", self._chance(to_valid_text(text)))

    def without_toxic(
        self, docs: DataFrame, threshold: float, text: str = "text"
    ) -> DataFrame:
        """Keep rows scoring below `threshold`. A model with no n-grams cannot rank texts, so it keeps all rows."""
        if not len(self.ngrams):
            return docs
        score_col = unique_column_name(docs)
        return (
            docs.withColumn(score_col, self._chance(to_valid_text(text)))
            .filter(F.col(score_col) < threshold)
            .drop(score_col)
        )

    def _chance(self, text: Column) -> Column:
        ngrams = self.ngrams
        clean_rates = self.clean_rates
        weights = self.weights

        def init_task() -> BatchFunction:
            extract_features = _make_feature_extractor(ngrams, clean_rates)
            return lambda texts: pa.array(
                [
                    (weights[indices] * values).sum()
                    for indices, values in extract_features(texts)
                ]
            )

        return 1 / (1 + F.exp(-(map_values(text, "double", init_task) + self.bias)))


def train_toxicity(
    examples: DataFrame,
    text: str = "text",
    label: str = "toxic",
    min_evidence: float = 10.83,
    min_ratio: float = 1.0,
    l2_penalty: float = 10.0,
    max_iter: int = 40,
) -> ToxicityModel:
    """Train a model on all labelled texts. Both n-gram counting and model fitting are distributed.

    An n-gram is selected as a feature if its G statistic against the label is at least `min_evidence` (p = 0.001 by
    default) and its absolute log-count ratio is at least `min_ratio`. On a large corpus, the G-test alone would select
    every common n-gram with even a weak association. `l2_penalty` is relative to the summed log loss.

    Any nonzero label is toxic. Rows with a null label are dropped, and null text is treated as empty. Examples are
    deduplicated by text and label so that duplicates do not inflate significance. With no examples, a single class
    or no selected n-grams, the model predicts the smoothed fraction of toxic examples for every text.
    """
    is_toxic = F.col(label).cast("double") != 0
    examples = scratch.materialize(
        examples.select(to_valid_text(text), is_toxic)
        .toDF("text", "toxic")
        .dropna()
        .distinct()
    )
    total = scratch.stored_rows(examples)
    num_toxic, clean_chars = examples.selectExpr(
        "count_if(toxic)", "sum(if(toxic, 0, length(text) + 1))"
    ).first()
    model = ToxicityModel(
        np.empty(0, np.int64),
        np.empty(0),
        np.empty(0),
        math.log((num_toxic + 1) / (total - num_toxic + 1)),
    )
    if 0 < num_toxic < total:
        ngrams, ratios, clean_counts = _log_count_ratios(
            examples, num_toxic, total - num_toxic, min_evidence, min_ratio
        )
        if len(ngrams):
            clean_rates = clean_counts / clean_chars
            # Standardization would undo the log-count ratio scaling.
            estimator = LogisticRegression(
                regParam=l2_penalty / total, standardization=False, maxIter=max_iter
            )
            lr_model = estimator.fit(
                _scaled_features(examples, ngrams, clean_rates, ratios)
            )
            model = ToxicityModel(
                ngrams,
                clean_rates,
                lr_model.coefficients.toArray() * ratios,
                lr_model.intercept,
            )
    scratch.discard(examples)
    return model


def _iter_ngram_hashes(text: str) -> Iterator[np.ndarray]:
    """Yield one or more blocks of n-gram hashes for the lowercased, space-padded words, including duplicates."""
    padded = f" {text.lower()} "
    for start in range(0, len(padded), BLOCK_CHARS):
        yield _hash_block(padded[start : start + BLOCK_CHARS + LONGEST_NGRAM])


def _hash_block(block: str) -> np.ndarray:
    """Hash the n-grams that start in the first BLOCK_CHARS characters. The rest is overlap used to complete them."""
    code_points = np.maximum(
        np.frombuffer(block.encode("utf-32-le"), np.uint32), _SPACE
    )
    ends = np.flatnonzero(code_points[1 : BLOCK_CHARS + 1] != _SPACE) + 1
    hashes = (code_points[ends - 1] * _MULTIPLIER ^ code_points[ends]) * _MULTIPLIER
    hashes_by_length = []
    for _ in range(3, LONGEST_NGRAM + 1):
        ends += 1
        last_chars = code_points.take(ends)
        hashes_by_length.append(
            (hashes ^ hashes >> np.uint32(15) ^ last_chars) * _MULTIPLIER
        )
        extendable = np.flatnonzero(last_chars != _SPACE)
        ends = ends.take(extendable)
        hashes = hashes_by_length[-1].take(extendable)
    return np.concatenate(hashes_by_length) >> np.uint32(32 - HASH_BITS)


def _make_feature_extractor(
    ngrams: np.ndarray, clean_rates: np.ndarray
) -> Callable[[pa.Array], Iterator[tuple]]:
    """Build a function that yields each text's sparse features as (indices into `ngrams`, values)."""
    hash_to_index = np.full(2**HASH_BITS, -1, np.int32)
    hash_to_index[ngrams] = np.arange(len(ngrams))

    def extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for text in to_object_array(texts):
            index_blocks = map(hash_to_index.take, _iter_ngram_hashes(text))
            block_counts = (
                np.unique(block[block >= 0], return_counts=True)
                for block in index_blocks
            )
            indices, counts = functools.reduce(_merge_counts, block_counts)
            yield indices, np.maximum(
                np.log2((1 + counts) / (1 + clean_rates[indices] * len(text))), 0
            )

    return extract_features


def _merge_counts(left: tuple, right: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Merge two (unique values, counts) pairs, summing the counts for each value."""
    values, counts = map(np.concatenate, zip(left, right))
    unique_values, inverse = np.unique(values, return_inverse=True)
    return unique_values, np.bincount(inverse, counts)


def _count_ngrams_in_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    clean_counts, toxic_counts = counts = np.zeros((2, 2**HASH_BITS), np.int32)
    for batch in batches:
        for text, is_toxic in zip(
            to_object_array(batch["text"]), batch["toxic"].to_pylist()
        ):
            # NumPy increments a repeated index only once, so this computes document frequency.
            counts[int(is_toxic)][
                functools.reduce(_union, _iter_ngram_hashes(text))
            ] += 1
    seen = np.flatnonzero(clean_counts | toxic_counts)
    yield pa.record_batch(
        {"ngram": seen, "toxic": toxic_counts[seen], "clean": clean_counts[seen]}
    )


def _union(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return sorted_unique(np.concatenate([left, right]))


def _log_count_ratios(
    examples: DataFrame, toxic: int, clean: int, min_evidence: float, min_ratio: float
) -> list[np.ndarray]:
    """Return the selected n-grams, their toxic-to-clean log-count ratios and their clean document counts."""

    def log_likelihood(*counts: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / sum(counts))).otherwise(0.0)
            for count in counts
        )

    # Each task allocates a fixed-size count array regardless of input size, so use a few large partitions.
    num_partitions = max(
        examples.sparkSession.sparkContext.defaultParallelism,
        scratch.in_memory_bytes(examples) // TASK_BYTES,
    )
    partial_counts = examples.coalesce(num_partitions).mapInArrow(
        _count_ngrams_in_partition, "ngram long, toxic int, clean int"
    )
    counts = partial_counts.groupBy("ngram").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    conditional_ll = log_likelihood(toxic_count, clean_count) + log_likelihood(
        toxic - toxic_count, clean - clean_count
    )
    g_statistic = 2 * (
        conditional_ll - log_likelihood(F.lit(float(toxic)), F.lit(float(clean)))
    )
    # Split one pseudocount between the classes in proportion to their size, so a neutral n-gram has a log ratio of 0.
    smoothing = 1 / (toxic + clean)
    ratio = F.log((toxic_count / toxic + smoothing) / (clean_count / clean + smoothing))
    selected = counts.filter(
        (F.abs(ratio) >= min_ratio) & (g_statistic >= min_evidence)
    )
    selected = selected.select("ngram", ratio.alias("ratio"), "clean")
    with small_arrow_batches(examples.sparkSession):
        return [
            column.to_numpy() for column in selected.toArrow().sort_by("ngram").columns
        ]


def _scaled_features(
    examples: DataFrame, ngrams: np.ndarray, clean_rates: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    """Return `label` and a sparse `features` vector of n-gram values scaled by their log-count ratios."""

    def init_task() -> BatchFunction:
        extract_features = _make_feature_extractor(ngrams, clean_rates)

        def vectorize(texts: pa.Array) -> pa.Array:
            feature_indices, feature_values = zip(*extract_features(texts))
            indices = to_list_array(feature_indices, np.int32)
            values = replace_list_values(
                indices,
                ratios[np.concatenate(feature_indices)]
                * np.concatenate(feature_values),
            )
            return pa.StructArray.from_arrays([indices, values], ["indices", "values"])

        return vectorize

    entries = map_values(
        F.col("text"), "indices array<int>, values array<double>", init_task
    )
    features_df = examples.select(
        F.col("toxic").cast("double").alias("label"), entries.alias("entries")
    )
    # Write structs in Spark's sparse vector layout and read them back as VectorUDT to avoid building vectors in Python.
    vector_struct = F.struct(
        F.lit(0).cast("byte").alias("type"),
        F.lit(len(ngrams)).alias("size"),
        "entries.*",
    )
    features_path = scratch.new_scratch_path(examples.sparkSession, "features")
    with small_arrow_batches(examples.sparkSession):
        features_df.select("label", vector_struct.alias("features")).write.parquet(
            features_path
        )
    schema = StructType().add("label", "double").add("features", VectorUDT())
    return examples.sparkSession.read.schema(schema).parquet(features_path)
