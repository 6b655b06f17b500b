"""Native Spark text expressions and helpers for adding columns without name collisions."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmart.functions.columns import ColumnOrName, column
from trailmart.operators.joins import lookup_join


def to_valid_text(value: ColumnOrName) -> Column:
    """Cast a column to valid UTF-8 text, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(column(value).cast("string"), F.lit("")))


def text_hash(text: Column) -> Column:
    """Return a 16-byte content hash. Results keyed by it need no unique ids and are shared by duplicate texts."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), func)[0]


def unique_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names, name = {name.lower() for name in df.columns}, "_work"
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    tmp_col = unique_column_name(df)
    df = df.withColumn(tmp_col, struct_col)
    return df.withColumns(
        {field: F.col(tmp_col)[field] for field in df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def with_lookup_value(
    df: DataFrame, key: Column, lookup_df: DataFrame, name: str
) -> DataFrame:
    """Left-join a lookup table on its unique `key` and add its `value` as column `name`, or null if unmatched.

    Skewed keys are salted by source partition id, which also spreads out identical rows.
    """
    packed = df.select(
        F.struct("*").alias("row"),
        key.alias("key"),
        F.spark_partition_id().alias("origin"),
    )
    joined = lookup_join(packed, lookup_df, ["key"], "left", salt="origin")
    passthrough_cols = [
        F.col("row")[c].alias(c) for c in df.columns if c.lower() != name.lower()
    ]
    return joined.select(*passthrough_cols, F.col("value").alias(name))
