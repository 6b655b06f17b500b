"""Turn raw documents into training tokens: drop toxic texts, near duplicates and benchmark leaks, mask secrets, tokenize.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Every stage except
the last preserves its input columns. Null texts are treated as empty and output as empty. Empty texts are not
deduplicated, other duplicate rows are reduced to one, and every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmart.llm import bpe
from trailmart.llm.columns import to_valid_text
from trailmart.llm.decontamination import Decontaminator
from trailmart.llm.jaccard import JaccardJoin
from trailmart.llm.queries import TOXICITY_THRESHOLD, VOCABULARY_FILE
from trailmart.llm.secret_scan import redact_secrets
from trailmart.llm.tables import labelled_texts, read_table
from trailmart.llm.toxicity import train_toxicity
from trailmart.sources import scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in `sf_dir`. An untrained model drops nothing."""
    training_df = labelled_texts(
        read_table(spark, sf_dir, "documents"),
        read_table(spark, sf_dir, "labels"),
        "toxic",
    )
    return train_toxicity(training_df).without_toxic(docs, TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest doc_id in each connected component, using Jaccard similarity >= 0.8 on five-word shingles."""
    return JaccardJoin(docs, shingle_words=5, threshold=0.8).deduplicated()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in `sf_dir`."""
    return Decontaminator(
        docs, read_table(spark, sf_dir, "benchmark")
    ).without_documents()


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker and recompute n_chars."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace text with token_ids and n_tokens. `round_trip` indicates whether the IDs decode back to the text."""
    vocabulary = bpe.Vocabulary.from_rank_file(VOCABULARY_FILE)
    tokens_df = bpe.encode_and_decode(docs, vocabulary).withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )
    return tokens_df.withColumn(
        "round_trip", F.col("decoded") == to_valid_text("text").cast("binary")
    ).drop("text", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = scratch.new_scratch_path(spark, name)
        with scratch.scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(output_path)
        docs = spark.read.schema(result.schema).parquet(output_path)
    return docs
