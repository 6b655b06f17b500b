"""An exact self-join of documents on the Jaccard similarity of their word shingles.

With each set sorted by ascending shingle frequency, two similar sets must share a shingle in their prefixes.
Sets are joined on these prefixes, pruned by length, position and suffix, and each remaining pair is verified
once (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", WWW 2008).
"""

import functools
import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmart.llm.columns import (
    text_hash,
    to_valid_text,
    unique_column_name,
    with_lookup_value,
)
from trailmart.llm.link_counts import count_links_in_blocks, with_block_counts
from trailmart.llm.shingles import build_ordered_shingle_sets
from trailmart.operators.graph import symmetrize_edges, find_component_leaders
from trailmart.operators.joins import (
    lookup_join,
    pair_up,
    materialize_if_expensive,
    task_count,
)
from trailmart.operators.ranking import first_per_key
from trailmart.sources.scratch import materialize, stored_rows

# Recursion depth of the suffix filter: how many times two sets are bisected before a full comparison.
SUFFIX_FILTER_DEPTH = 2
# Per-row overhead added to the text size, so that a corpus of tiny texts still gets enough chunks.
ROW_BYTES = 64


class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A shingle is `shingle_words` consecutive
    words, or the whole text if it has fewer. Shingles are compared by 56-bit hashes.

    Null or blank text has no shingles and is never linked, even to exact duplicates. Every row counts as a
    document, even if its id is null or duplicated; a component's id is null only if all of its ids are null.
    Other columns are ignored. Empty input produces empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        doc_id: str = "doc_id",
        text: str = "text",
    ):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and a shingle needs a word"
            )
        self._docs = materialize_if_expensive(docs)
        self._id = F.col(doc_id)
        self._key = text_hash(to_valid_text(text))
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        row_size = F.octet_length(to_valid_text(text)) + ROW_BYTES
        self._members = materialize(
            self._docs.select(self._id, self._key, row_size).toDF(
                "doc_id", "key", "bytes"
            )
        )
        total_bytes = self._members.agg(F.sum("bytes")).first()[0] or 0
        texts = self._docs.select(self._key, to_valid_text(text)).toDF("key", "text")
        self._sets = build_ordered_shingle_sets(
            texts, total_bytes, shingle_words, self._threshold
        )

    def components(self) -> DataFrame:
        """Return doc_id, n_shingles, component_id (the component's smallest id) and component_size per document."""
        return self._per_document(self._grouped_texts)

    def report(self) -> DataFrame:
        """Return the `components` columns plus n_links, the number of other documents each one links to."""
        return self._per_document(
            self._grouped_texts.join(self._links_by_text(), "key"), "n_links"
        )

    def deduplicated(self) -> DataFrame:
        """Deduplicate the input, keeping one row with the smallest id per connected component."""
        canonical_docs = self._grouped_texts.filter(
            "size > 0 AND documents > 1"
        ).select("key", F.col("first").alias("value"))
        tmp_col = unique_column_name(self._docs)
        docs = with_lookup_value(self._docs, self._key, canonical_docs, tmp_col)
        canonical = F.col(tmp_col)
        matches = docs.filter(
            canonical.isNotNull()
            & canonical["doc_id"].eqNullSafe(self._id)
            & (canonical["key"] == self._key)
        )
        deduped = first_per_key(
            matches.select(canonical["key"].alias("key"), F.struct("*").alias("row")),
            ["key"],
            ["key"],
        )
        return (
            docs.filter(canonical.isNull()).union(deduped.select("row.*")).drop(tmp_col)
        )

    def links(self) -> DataFrame:
        """Return (left_id, right_id, jaccard) for each link between distinct texts, using each text's smallest id.

        Exact duplicates are not expanded, but a cluster of near-duplicates produces a link for most of its pairs.
        """
        links = self._all_links
        for side in ("src", "dst"):
            links = lookup_join(
                links,
                self._texts.select("node", "doc_id").toDF(side, f"{side}_id"),
                [side],
            )
        sorted_ids = F.array_sort(F.array("src_id", "dst_id"))
        return links.select(
            sorted_ids[0].alias("left_id"), sorted_ids[1].alias("right_id"), "jaccard"
        )

    def link_counts(self) -> DataFrame:
        """Return doc_id, text_id (the text's id in `links`) and n_links (including exact duplicates) per document."""
        return lookup_join(self._members, self._links_by_text(), ["key"]).select(
            "doc_id", "text_id", "n_links"
        )

    def _per_document(self, grouped_texts: DataFrame, *extra_cols: str) -> DataFrame:
        docs = lookup_join(self._members, grouped_texts, ["key"])
        has_words = F.col("size") > 0
        return docs.select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.when(has_words, F.col("first.doc_id"))
            .otherwise(F.col("doc_id"))
            .alias("component_id"),
            F.when(has_words, F.col("documents")).otherwise(1).alias("component_size"),
            *extra_cols,
        )

    def _links_by_text(self) -> DataFrame:
        """Return key, text_id and n_links for each distinct text."""
        texts = self._texts.join(self._partners, "node", "left")
        n_links = F.when(
            F.col("size") > 0, F.col("copies") - 1 + F.coalesce("n", F.lit(0))
        ).otherwise(0)
        return texts.select(
            "key", F.col("doc_id").alias("text_id"), n_links.alias("n_links")
        )

    @functools.cached_property
    def _texts(self) -> DataFrame:
        """One row per distinct text: key, node, size, smallest doc_id and document count (`copies`)."""
        text_counts = self._members.groupBy("key").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        )
        return materialize(self._sets.drop("tokens").join(text_counts, "key"))

    @functools.cached_property
    def _grouped_texts(self) -> DataFrame:
        """One row per distinct text: key, size, and its component's canonical document (`first`) and document count."""
        texts = lookup_join(self._texts, self._leaders, ["node"], "left")
        sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
        components = (
            texts.dropna(subset="leader")
            .groupBy("leader")
            .agg(F.min(sort_key), F.sum("copies"))
        )
        texts = lookup_join(
            texts, components.toDF("leader", "first", "documents"), ["leader"], "left"
        )
        component_cols = F.coalesce("first", sort_key).alias("first"), F.coalesce(
            "documents", "copies"
        ).alias("documents")
        return materialize(texts.select("key", "size", *component_cols))

    @functools.cached_property
    def _prefixes(self) -> DataFrame:
        """Inverted index with one row per prefix `token` of each set.

        `entry` holds the set's node, size and `rest`, the number of remaining tokens including this one.
        """
        n_shared = F.size("tokens")
        min_overlap = F.expr(
            f"(size * {self._threshold.numerator} - 1) div {self._threshold.denominator} + 1"
        )
        prefix = F.slice("tokens", 1, (n_shared - min_overlap + 1).cast("int"))
        sets = self._sets.filter(n_shared > 0).select(
            "node", "size", n_shared.alias("shared"), prefix.alias("prefix")
        )
        entry = F.struct(
            "node", "size", (F.col("shared") - F.col("place")).alias("rest")
        )
        tokens = sets.select(
            "node", "size", "shared", F.posexplode("prefix").alias("place", "token")
        )
        return materialize(tokens.select("token", entry.alias("entry")))

    @functools.cached_property
    def _all_links(self) -> DataFrame:
        matches = pair_up(
            self._prefixes, self._prefixes.toDF("token", "other"), ["token"]
        )
        return self._verify(
            materialize(self._candidates(matches.filter("entry.node < other.node")))
        )

    @functools.cached_property
    def _partners(self) -> DataFrame:
        """One row per linked text: node and n, the number of linked documents with a different text.

        Block-wise counting replicates each set to every block of its component. In large, sparse components,
        sets with few candidates therefore have their links enumerated instead.
        """
        members = with_block_counts(
            lookup_join(
                self._texts.select("node", "size", "copies"), self._leaders, ["node"]
            )
        )
        multi_block_members = members.filter("blocks > 1")
        counts = []
        if not multi_block_members.isEmpty():
            sparse_nodes, links = self._loosely_knit(multi_block_members)
            doc_counts = multi_block_members.select("node", "copies").toDF("dst", "n")
            counts.append(
                lookup_join(symmetrize_edges(links), doc_counts, ["dst"])
                .select("src", "n")
                .toDF("node", "n")
            )
            members = with_block_counts(
                lookup_join(members.drop("blocks"), sparse_nodes, ["node"], "anti")
            )
        sets = self._sets.filter(F.size("tokens") > 0).select("node", "tokens")
        counts.append(count_links_in_blocks(members, sets, self._threshold))
        return materialize(
            functools.reduce(DataFrame.union, counts)
            .groupBy("node")
            .agg(F.sum("n").alias("n"))
        )

    def _loosely_knit(self, members: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the sparsely connected nodes and all their links.

        A node is sparse if none of its prefix tokens has a frequency within the component above its block count.
        """
        join_keys = ["token", "leader"]
        postings = materialize(
            lookup_join(
                self._prefixes.withColumn("node", F.col("entry.node")),
                members,
                ["node"],
            )
        )
        hot_keys = (
            postings.groupBy(*join_keys, "blocks")
            .count()
            .filter("count > blocks")
            .select(*join_keys)
        )
        dense_nodes = (
            lookup_join(postings, hot_keys, join_keys, "semi").select("node").distinct()
        )
        sparse = materialize(
            lookup_join(postings, dense_nodes, ["node"], "anti").select(
                *join_keys, F.col("entry").alias("other")
            )
        )
        matches = pair_up(
            postings.select(*join_keys, "entry"), sparse, join_keys
        ).filter("entry.node != other.node")
        return sparse.select("other.node").distinct(), self._verify(
            materialize(self._candidates(matches))
        )

    @functools.cached_property
    def _leaders(self) -> DataFrame:
        """The node and component leader of each linked text, skipping comparisons between already connected texts.

        The first pass compares each set only with one representative set per prefix token. This takes linear
        time and connects near-duplicate clusters of any size. The second pass compares all pairs that share a
        prefix token but are still in different components, so no link that could merge two components is missed.
        """
        representative = F.max(
            F.struct(F.col("entry.rest") / F.col("entry.size"), "entry")
        )["entry"]
        representatives = self._prefixes.groupBy("token").agg(
            representative.alias("other"), F.count("*").alias("sets")
        )
        matches = lookup_join(
            self._prefixes, representatives.filter("sets > 1").drop("sets"), ["token"]
        )
        initial_pairs = materialize(
            self._candidates(matches.filter("entry.node != other.node"))
        )
        links = self._verify(initial_pairs)
        leaders = find_component_leaders(links)

        postings = lookup_join(
            self._prefixes.withColumn("node", F.col("entry.node")),
            leaders,
            ["node"],
            "left",
        )
        postings = postings.select(
            "token", "entry", F.coalesce("leader", "node").alias("group")
        )
        counts_by_token = postings.groupBy("token", "group").count().groupBy("token")
        token_stats = counts_by_token.agg(
            F.max_by("group", "count").alias("largest"), F.count("*").alias("groups")
        )
        postings = materialize(
            lookup_join(
                postings, token_stats.filter("groups > 1").drop("groups"), ["token"]
            )
        )
        # Every cross-component pair has a member outside the token's largest component, so skip pairs within it.
        minority_postings = (
            postings.filter("group != largest")
            .drop("largest")
            .toDF("token", "other", "other_group")
        )
        matches = pair_up(postings, minority_postings, ["token"]).filter(
            "group = largest OR group < other_group"
        )
        cross_links = self._verify(
            materialize(
                self._candidates(matches).join(initial_pairs, ["src", "dst"], "anti")
            )
        )
        return (
            find_component_leaders(links.union(cross_links))
            if stored_rows(cross_links)
            else leaders
        )

    def _candidates(self, matches: DataFrame) -> DataFrame:
        """Return the distinct (src, dst) pairs among the prefix matches that pass the length and positional filters.

        The positional filter assumes the matched token is the first one the sets share. A true match may fail it
        at a later token, but never at the first.
        """

        def get_min_max(field: str) -> tuple[Column, Column]:
            return F.least(f"entry.{field}", f"other.{field}"), F.greatest(
                f"entry.{field}", f"other.{field}"
            )

        numerator, denominator = self._threshold.as_integer_ratio()
        (min_size, max_size), (max_overlap, _) = get_min_max("size"), get_min_max(
            "rest"
        )
        length_filter = min_size * denominator >= max_size * numerator
        positional_filter = (
            max_overlap.cast("long") * (numerator + denominator)
            >= (min_size + max_size) * numerator
        )
        pairs = (
            matches.filter(length_filter & positional_filter)
            .select(*get_min_max("node"))
            .toDF("src", "dst")
        )
        return pairs.distinct().repartition(
            task_count(matches.sparkSession), "src", "dst"
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Materialize (src, dst, jaccard) for the pairs that meet the threshold. `pairs` must be materialized."""
        if not stored_rows(pairs):
            return materialize(pairs.withColumn("jaccard", F.lit(1.0)))
        overlap_ratio = self._threshold / (1 + self._threshold)

        @F.arrow_udf("double")
        def jaccard_udf(
            left: pa.Array, right: pa.Array, total_sizes: pa.Array
        ) -> pa.Array:
            rows = zip(
                _token_arrays(left), _token_arrays(right), total_sizes.to_pylist()
            )
            return pa.array(
                [
                    _jaccard_similarity(x, y, total, math.ceil(overlap_ratio * total))
                    for x, y, total in rows
                ],
                pa.float64(),
            )

        for side in ("src", "dst"):
            sets = self._sets.select("node", "size", "tokens").toDF(
                side, f"{side}_size", f"{side}_tokens"
            )
            pairs = lookup_join(
                pairs,
                lookup_join(sets, pairs.select(side).distinct(), [side], "semi"),
                [side],
            )
        jaccard = jaccard_udf.asNondeterministic()(
            "src_tokens", "dst_tokens", F.col("src_size") + F.col("dst_size")
        )
        return materialize(
            pairs.select("src", "dst", jaccard.alias("jaccard")).dropna()
        )


def _token_arrays(lists: pa.ListArray) -> list[np.ndarray]:
    offsets = np.asarray(lists.offsets)
    values = np.asarray(lists.values)
    return [values[start:end] for start, end in zip(offsets, offsets[1:])]


def _jaccard_similarity(
    x: np.ndarray, y: np.ndarray, total_size: int, min_overlap: int
) -> float | None:
    """Return the Jaccard similarity of two sets from the suffixes that can overlap, or None below `min_overlap`."""
    if (
        _hamming_lower_bound(x, y, SUFFIX_FILTER_DEPTH)
        > len(x) + len(y) - 2 * min_overlap
    ):
        return None
    overlap = np.count_nonzero(y.take(y.searchsorted(x), mode="clip") == x)
    return overlap / (total_size - overlap) if overlap >= min_overlap else None


def _hamming_lower_bound(x: np.ndarray, y: np.ndarray, depth: int) -> int:
    """Return a lower bound on the Hamming distance between two sorted sets, for the suffix filter.

    When both are split at a pivot token, the distance is at least the sum of the size differences on each side.
    """
    if not (depth and len(x) and len(y)):
        return abs(len(x) - len(y))
    mid = len(y) // 2
    split = int(x.searchsorted(y[mid]))
    pivot_found = int(split < len(x) and x[split] == y[mid])
    left_bound = _hamming_lower_bound(x[:split], y[:mid], depth - 1)
    return (
        left_bound
        + 1
        - pivot_found
        + _hamming_lower_bound(x[split + pivot_found :], y[mid + 1 :], depth - 1)
    )
