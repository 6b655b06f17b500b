"""Read the text tables in a data directory, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from trailmart.operators.joins import lookup_join


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table by name: documents, labels, benchmark, pages or conversations."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Return `text` and `label_col` for labelled documents. Conflicting labels produce one row per distinct label."""
    distinct_labels = labels.select("doc_id", label_col).dropna().distinct()
    return lookup_join(docs.select("doc_id", "text"), distinct_labels, ["doc_id"]).drop(
        "doc_id"
    )
