"""Named queries on the text tables. Each applies one operator to a whole table and reports counts and digests."""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmart.llm import bpe, pii, secret_scan, urls, warc
from trailmart.llm.chat import INSTRUCT_TEMPLATE, format_conversations
from trailmart.llm.decontamination import Decontaminator
from trailmart.llm.jaccard import JaccardJoin
from trailmart.llm.quality import LabelModel, with_text_statistics
from trailmart.llm.tables import labelled_texts, read_table
from trailmart.llm.toxicity import train_toxicity
from trailmart.llm.warc_writer import write_packages
from trailmart.sources import scratch

# Static allow/block rules as (host, path, verdict).
SITE_RULES = (
    ("com", "/", urls.ALLOW),
    ("example.com", "/en/", urls.BLOCK),
    ("www.example.com", "/en/", urls.ALLOW),
    ("net", "/es/", urls.BLOCK),
    ("net", "/fr/", urls.BLOCK),
)
TOXICITY_THRESHOLD = 0.3
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def url_verdicts(pages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Classify each page's URL as allowed or blocked using SITE_RULES, falling back to the blocklist."""
    rules = pages.sparkSession.createDataFrame(
        pa.table(list(zip(*SITE_RULES)), ["host", "path", "verdict"])
    )
    classified = urls.classify_urls(pages.select("page_id", "url"), rules, blocklist)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "canonical_url", "listed"
    )


def chat_digests(events: DataFrame) -> DataFrame:
    """Format a chat log, then parse each conversation's turns and loss-span text from the result and hash them."""

    def hash_conversation(conv_id: int | None, segments: Iterator[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for segment in segments:
            formatted_chars += len(segment["text"])
            for role, text in INSTRUCT_TEMPLATE.parse(segment["text"]):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in segment["loss_spans"]:
                loss_text = INSTRUCT_TEMPLATE.unescape(
                    segment["text"][span["start"] : span["end"]]
                )
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    def hash_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        segments = (segment for batch in batches for segment in batch.to_pylist())
        digests = (
            hash_conversation(*conversation)
            for conversation in groupby(segments, itemgetter("conv_id"))
        )
        while rows := list(islice(digests, 10_000)):
            ids, *other_columns = zip(*rows)
            yield pa.record_batch(
                [pa.array(ids, pa.int64()), *map(pa.array, other_columns)],
                list(output_schema),
            )

    output_schema = {
        "conv_id": "long",
        "n_turns": "long",
        "turns_sha256": "string",
        "loss_chars": "long",
        "loss_sha256": "string",
        "formatted_chars": "long",
    }
    # Hashing is order-dependent, so one task streams a conversation's segments in order without collecting them.
    formatted = format_conversations(events).repartition("conv_id")
    formatted = formatted.sortWithinPartitions(
        "conv_id", F.asc_nulls_last("block"), "piece"
    )
    return formatted.mapInArrow(
        hash_conversations, ", ".join(map(" ".join, output_schema.items()))
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count (Jaccard similarity >= 0.85 on 4-word shingles)."""
    return JaccardJoin(
        _texts(spark, data_dir), shingle_words=4, threshold=0.85
    ).report()


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each document."""
    scanned = secret_scan.find_secrets(_texts(spark, data_dir))
    return scanned.select(
        "doc_id",
        *_span_summary(
            F.col("secrets"), [rule.kind for rule in secret_scan.PATTERN_RULES]
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity probability, holding out the labels of 25% of documents from training."""
    docs = _texts(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_toxicity(
        labelled_texts(
            docs, read_table(spark, data_dir, "labels").filter(~is_held_out), "toxic"
        )
    )
    scored = model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), F.col("toxicity").alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the packages back, and report each record with the size and hash of its full payload."""
    packages = write_packages(
        read_table(spark, data_dir, "pages"),
        scratch.new_scratch_path(spark, "archives"),
    )
    payload = F.struct(
        F.length("payload").cast("long").alias("bytes"),
        F.sha1("payload").alias("digest"),
    )
    records = warc.read_records(warc.read_index(packages)).withColumn(
        "payload", payload
    )
    records = warc.resolve_revisits(
        records.select("record_id", "record_type", "refers_to", "page_id", "payload")
    )
    full_payload = F.when(
        F.col("record_type") == warc.REVISIT, F.col("original.payload")
    ).otherwise(F.col("payload"))
    payload_cols = full_payload["bytes"].alias("payload_bytes"), full_payload[
        "digest"
    ].alias("payload_digest")
    return records.select(
        "page_id",
        *payload_cols,
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap a benchmark passage, and which items they match."""
    report = Decontaminator(
        _texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).report()
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    summary_cols = F.size(item_ids).cast("long").alias("n_items"), _digest(
        item_ids, ","
    ).alias("items_sha256")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        *summary_cols,
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents to keep: those that are neither too short nor too repetitive and have quality >= 0.5."""
    statistics = scratch.materialize(
        with_text_statistics(_texts(spark, data_dir)).drop("text")
    )
    base_failed = F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    verdict_cols = (
        base_failed.alias("base_failed"),
        (~base_failed & (F.col("quality") >= 0.5)).alias("kept"),
        "quality",
    )
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return (
        LabelModel.fit(statistics)
        .score(statistics)
        .select("doc_id", *metric_cols, *verdict_cols)
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of PII, and of terms that disclose it, in each document."""
    report = pii.Sanitizer(_texts(spark, data_dir)).report()
    return report.select(
        "doc_id",
        *_span_summary(F.col("pii"), [entity.kind for entity in pii.ENTITY_TYPES]),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through the tokenizer, and hash the token ids and the decoded bytes."""
    vocabulary = bpe.Vocabulary.from_rank_file(VOCABULARY_FILE)
    return bpe.encode_and_decode(_texts(spark, data_dir), vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _digest(F.col("token_ids").cast("array<string>"), " ").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _digest(texts: Column, separator: str) -> Column:
    return F.sha2(F.concat_ws(separator, texts), 256)


def _span_summary(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Return a count per base kind, a hash of the base-kind spans, and all spans formatted as `kind:start:end`."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(span_array: Column) -> Column:
        return F.transform(
            span_array,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    counts = [
        F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in base_kinds
    ]
    base_digest = _digest(format_spans(filter_by_kind(*base_kinds)), ",")
    return [
        *counts,
        base_digest.alias("base_sha256"),
        F.concat_ws(",", format_spans(spans)).alias("spans"),
    ]
