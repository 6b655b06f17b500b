"""Redact PII and the terms that could re-identify it, using only built-in Spark functions.

Protected entities are detected with regexes. Masking an entity is not enough if a term in the same text, such as a
rare name, occurs almost nowhere else. A term discloses the fraction PMI(entity; term) / IC(entity) of an entity's
information, and is generalised or redacted when that fraction is too high (Sánchez and Batet, "C-sanitized: A privacy
model for document redaction and sanitization", 2016). All probabilities are relative document frequencies.
"""

import functools
import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmart.llm.columns import (
    let,
    text_hash,
    to_valid_text,
    unique_column_name,
    with_lookup_value,
)
from trailmart.operators.joins import (
    lookup_join,
    pair_up,
    materialize_if_expensive,
    task_count,
)
from trailmart.sources.scratch import materialize

TERM = "term"
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"
REDACTION_MARKER = "[REDACTED]"
# Terms in more than this fraction of documents are looked up first to reduce shuffling. Results are unaffected.
COMMON_TERM_FRACTION = 1 / 5000


class EntityType(NamedTuple):
    """A type of PII, defined by a Java regex that never matches the empty string and a validator for its matches."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] = F.isnotnull


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_valid_ipv4(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_valid_card_number(match: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(match), F.lit("[0-9]"), 0), luhn_term
    )
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    return F.when(
        F.length(_extract_digits(match)).between(14, 19), passes_luhn
    ).otherwise(False)


# Possessive quantifiers and lookbehinds do not affect matches. They keep matching linear and avoid stack overflows.
ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    EntityType(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_valid_ipv4
    ),
    EntityType("card", r"[0-9](?:[ -]?[0-9])++", _is_valid_card_number),
    EntityType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(10, 15),
    ),
)


class Sanitizer:
    """Detect and redact PII in a corpus, along with the terms that disclose it.

    Matches of one kind are leftmost and non-overlapping, and those that fail validation are dropped. A term (a
    lowercased word) co-occurs with every entity in its text, regardless of distance. It is masked throughout a text
    if it discloses at least `max_disclosure` of any of them. Probabilities are not smoothed, so a word unique to one
    text discloses all of that text's entities. Words inside a mention are counted normally but get no separate span.
    Texts without entities are left unchanged.

    `taxonomy` (term, broader) provides generalisations, such as a region for a village. The most specific one that is
    common enough to stay below the disclosure limit is used, with ties broken by ascending sort order. Terms without
    a safe generalisation are redacted.

    A null text has no spans. Documents are keyed by text alone, so ids may be null or duplicated; every duplicate
    counts towards the probabilities. Taxonomy rows containing a null are ignored. Empty input gives empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        entities: Sequence[EntityType] = ENTITY_TYPES,
        taxonomy: DataFrame | None = None,
        max_disclosure: float = 0.9,
        text: str = "text",
    ):
        self._text_name = text
        self._text = to_valid_text(text)
        docs = materialize_if_expensive(docs)
        corpus = docs.select(self._text.alias("text"))
        spans = materialize(
            _flag_overlaps(_extract_mentions_and_terms(corpus, entities))
        )
        if taxonomy is None:
            taxonomy = corpus.select(
                F.col("text").alias("term"), F.col("text").alias("broader")
            ).filter(F.lit(False))
        disclosing = _find_disclosing_words(corpus, spans, taxonomy, max_disclosure)
        self._name = unique_column_name(docs)
        self._docs = with_lookup_value(
            docs, text_hash(self._text), _spans_by_text(spans, disclosing), self._name
        )

    def report(self) -> DataFrame:
        """Return the documents with a `pii` array of (kind, start, end) spans, sorted by start, then kind order."""
        spans = F.transform(
            self._name,
            lambda span: F.struct(
                *[span[f].alias(f) for f in ("kind", "start", "end")]
            ),
        )
        return self._docs.withColumn("pii", F.coalesce(spans, F.array())).drop(
            self._name
        )

    def sanitized(self) -> DataFrame:
        """Return the redacted documents, with entities replaced by placeholders such as `[EMAIL]`.

        Where spans overlap, only the first span's replacement is emitted.
        """
        spans = F.col(self._name)

        def replace_spans(characters: Column) -> Column:
            def slice_text(start: Column, end: Column) -> Column:
                return F.array_join(F.slice(characters, start + 1, end - start), "")

            def render_segment(span: Column) -> Column:
                segment = F.concat(
                    slice_text(span["covered"], span["start"]), span["replacement"]
                )
                return F.when(span["start"] >= span["covered"], segment)

            tail = slice_text(F.array_max(spans["end"]), F.size(characters))
            return F.concat(F.array_join(F.transform(spans, render_segment), ""), tail)

        text = F.when(spans.isNull(), F.col(self._text_name)).otherwise(
            let(F.split(self._text, ""), replace_spans)
        )
        return self._docs.withColumn(self._text_name, text).drop(self._name)


def _extract_mentions_and_terms(
    corpus: DataFrame, entities: Sequence[EntityType]
) -> DataFrame:
    """Extract valid entity mentions and words from each distinct text that contains an entity.

    Output columns: key, copies, kind, rank, start, end, value.
    """

    def find_all(entity: EntityType) -> Column:
        return F.regexp_extract_all("text", F.lit(entity.pattern), 0)

    has_entity = functools.reduce(
        operator.or_,
        [F.exists(find_all(entity), entity.is_valid) for entity in entities],
    )
    texts = corpus.filter(has_entity).groupBy("text").agg(F.count("*").alias("copies"))
    texts = texts.withColumn("key", text_hash(F.col("text"))).repartition(
        task_count(corpus.sparkSession), "key"
    )

    # Spark does not return match offsets, so compute each end offset as a running sum of gap and match lengths.
    kinds = [*entities, EntityType(TERM, TERM_PATTERN)]
    splits = [
        F.arrays_zip(
            F.split("text", kind.pattern).alias("gap"), find_all(kind).alias("match")
        )
        for kind in kinds
    ]
    spans = texts.select(
        "key", "copies", F.posexplode(F.array(*splits)).alias("rank", "cuts")
    )
    spans = spans.select(
        "key", "copies", "rank", F.posexplode("cuts").alias("place", "cut")
    )
    segment_length = F.length("cut.gap") + F.length("cut.match")
    spans = spans.select(
        "key", "copies", "rank", "place", "cut.match", segment_length.alias("step")
    )
    running_window = (
        Window.partitionBy("key", "rank")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    spans = spans.withColumn("end", F.sum("step").over(running_window).cast("int"))

    match, rank = F.col("match"), F.col("rank")
    is_valid = F.coalesce(
        *[
            F.when(rank == index, kind.is_valid(match))
            for index, kind in enumerate(kinds)
        ]
    )
    kind = F.lit([kind.kind for kind in kinds])[rank]
    start = F.col("end") - F.length(match)
    return spans.filter(match.isNotNull() & is_valid).select(
        "key",
        "copies",
        kind.alias("kind"),
        "rank",
        start.alias("start"),
        "end",
        F.lower(match).alias("value"),
    )


def _flag_overlaps(spans: DataFrame) -> DataFrame:
    """Add `in_mention`, which is true for entity mentions and for words that overlap one."""
    is_mention = F.col("kind") != TERM
    text_window = Window.partitionBy("key").rowsBetween(Window.unboundedPreceding, 0)
    last_end = F.max(F.when(is_mention, F.col("end"))).over(
        text_window.orderBy("start", "rank")
    )
    next_start = F.min(F.when(is_mention, F.col("start"))).over(
        text_window.orderBy(F.desc("start"), "rank")
    )
    return spans.withColumn(
        "in_mention", F.least(F.col("start") - last_end, next_start - F.col("end")) < 0
    )


def _entities_by_text(spans: DataFrame) -> DataFrame:
    """Return a materialized table of key, copies, entity and `with_entity` (the entity's document frequency).

    Entities that occur in exactly the same texts are disclosed by the same terms. `entity` is therefore a 64-bit hash
    of that set of texts, so a list of thousands of addresses that occur nowhere else collapses to a single row.
    """
    mentions = materialize(
        spans.filter(F.col("kind") != TERM).select("key", "copies", "value").distinct()
    )
    aggs = F.bit_xor(F.xxhash64("key")).alias("entity"), F.sum("copies").alias(
        "with_entity"
    )
    return materialize(
        lookup_join(mentions, mentions.groupBy("value").agg(*aggs), ["value"])
        .drop("value")
        .distinct()
    )


def _find_disclosing_words(
    corpus: DataFrame, spans: DataFrame, taxonomy: DataFrame, max_disclosure: float
) -> DataFrame:
    """Return the word spans to mask, each with its `replacement`."""
    words = spans.filter(F.col("kind") == TERM).withColumnRenamed("value", "term")
    taxonomy = (
        taxonomy.select(F.lower("term").alias("term"), "broader").dropna().distinct()
    )
    vocabulary = words.select("term").union(taxonomy.select(F.lower("broader")))
    doc_freqs = _document_frequencies(corpus, materialize(vocabulary.distinct()))
    n_docs = F.lit(float(corpus.count()))
    mentions = _entities_by_text(spans).withColumn(
        "limit", max_disclosure * F.log(n_docs / F.col("with_entity"))
    )

    def is_disclosing(cooccurrences: Column) -> Column:
        pmi = F.log(
            cooccurrences
            * n_docs
            / (F.col("with_term").cast("double") * F.col("with_entity"))
        )
        return (pmi > 0) & (pmi >= F.col("limit"))

    # Prune only pairs that cannot reach the limit: PMI is bounded by the term's information content, and the
    # co-occurrence count by the lower document frequency. A pair that can reach it is kept in all of its texts.
    words = _filter_informative_words(words, mentions, doc_freqs, n_docs)
    terms = words.select("key", "term", "with_term").distinct()
    candidates = materialize(
        pair_up(mentions, terms, ["key"]).filter(
            is_disclosing(F.least("with_term", "with_entity"))
        )
    )
    pairs = candidates.groupBy("entity", "term", "with_entity", "with_term", "limit")
    risky = (
        pairs.agg(F.sum("copies").alias("with_both"))
        .filter(is_disclosing(F.col("with_both")))
        .select("entity", "term")
    )
    masked = (
        lookup_join(candidates, risky, ["entity", "term"])
        .groupBy("key", "term")
        .agg(F.min("limit").alias("limit"))
    )

    # A term cannot disclose more than its own information content, so a broader term below the limit is safe.
    broader_terms = lookup_join(
        taxonomy.toDF("value", "broader").withColumn("term", F.lower("broader")),
        doc_freqs,
        ["term"],
    )
    replacements = lookup_join(
        masked.withColumnRenamed("term", "value"),
        broader_terms.drop("term"),
        ["value"],
        "left",
    )
    safe_term = F.when(
        F.log(n_docs / F.col("with_term")) < F.col("limit"),
        F.struct("with_term", "broader"),
    )
    replacement = F.coalesce(
        F.min(safe_term)["broader"], F.lit(REDACTION_MARKER)
    ).alias("replacement")
    context_words = (
        words.filter(~F.col("in_mention"))
        .withColumnRenamed("term", "value")
        .drop("with_term")
    )
    return lookup_join(
        context_words,
        replacements.groupBy("key", "value").agg(replacement),
        ["key", "value"],
    )


def _filter_informative_words(
    words: DataFrame, mentions: DataFrame, doc_freqs: DataFrame, n_docs: Column
) -> DataFrame:
    """Materialize the words whose information content reaches their text's lowest limit, adding `with_term`."""
    reaches_limit = F.log(n_docs / F.col("with_term")) >= F.col("limit")
    words = lookup_join(
        words,
        doc_freqs.filter(F.col("with_term") > COMMON_TERM_FRACTION * n_docs),
        ["term"],
        "left",
    )
    words = lookup_join(
        words, mentions.groupBy("key").agg(F.min("limit").alias("limit")), ["key"]
    )
    words = words.filter(F.col("with_term").isNull() | reaches_limit).drop("with_term")
    return materialize(
        lookup_join(words, doc_freqs, ["term"]).filter(reaches_limit).drop("limit")
    )


def _document_frequencies(corpus: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Materialize the document frequency (`with_term`) of each vocabulary `term` that occurs in the corpus."""
    words = F.transform(
        F.regexp_extract_all("text", F.lit(TERM_PATTERN), 0), lambda word: F.lower(word)
    )
    terms = corpus.select(F.explode(F.array_distinct(words)).alias("term"))
    counts = terms.groupBy("term").count().join(vocabulary, "term")
    return materialize(counts.toDF("term", "with_term"))


def _spans_by_text(all_spans: DataFrame, disclosing: DataFrame) -> DataFrame:
    """Collect the sorted spans for each text `key` into `value`. `covered` is the maximum end of preceding spans."""
    placeholder = F.concat(F.lit("["), F.upper("kind"), F.lit("]"))
    mentions = all_spans.filter(F.col("kind") != TERM).withColumn(
        "replacement", placeholder
    )
    spans = mentions.unionByName(disclosing)
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("start", "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn(
        "covered", F.coalesce(F.max("end").over(preceding_window), F.lit(0))
    )
    span = F.struct("start", "rank", "end", "kind", "replacement", "covered")
    return spans.groupBy("key").agg(F.sort_array(F.collect_list(span)).alias("value"))
