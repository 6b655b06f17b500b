"""Readers for place lookup tables: typed Parquet and the manually maintained, semicolon-delimited city file."""

import csv
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailmart.functions.columns import quote_identifier
from trailmart.functions.geo import has_invalid_coordinates
from trailmart.sources import files
from trailmart.sources.schemas import PLACES_SCHEMA

# The column order for headerless files, and the columns that a header must include.
DEFAULT_HEADER = ["id", "city", "lat", "lng", "timezone"]
REQUIRED_COLUMNS = ("city", "lat", "lng")
CSV_OPTIONS = {"sep": ";", "quote": '"', "escape": '"'}
# A plain decimal number with either a point or a comma as the decimal separator.
DECIMAL_PATTERN = r"\A[+-]?(?:\d+[.,]?\d*|[.,]\d+)\z"


class CityFile(NamedTuple):
    """A parsed city file: valid rows, and rejected lines with their rejection reasons."""

    cities: DataFrame
    rejected: DataFrame


def read_places(
    spark: SparkSession, path: str, further_columns: bool = False
) -> DataFrame:
    """Read a Parquet lookup table with its declared schema, optionally including extra columns."""
    schema = StructType.fromDDL(PLACES_SCHEMA)
    extra_fields = (
        [
            field
            for field in spark.read.parquet(path).schema
            if _is_extra_column(field.name)
        ]
        if further_columns
        else []
    )
    return spark.read.schema(StructType([*schema, *extra_fields])).parquet(path)


def filter_valid_places(places: DataFrame) -> DataFrame:
    """Keep places that have a name and valid coordinates, as required for geocoding."""
    return places.filter(_rejection_reason().isNull())


def normalize_cities(places: DataFrame, further_columns: bool = False) -> DataFrame:
    """Keep valid places and rename columns to avoid collisions with event columns. Extra columns are not renamed."""
    return filter_valid_places(places).select(
        F.col("city").alias("city_name"),
        F.col("lat").alias("city_lat"),
        F.col("lng").alias("city_lon"),
        F.col("timezone").alias("city_timezone"),
        *[
            quote_identifier(name)
            for name in places.columns
            if further_columns and _is_extra_column(name)
        ],
    )


def read_city_file(
    spark: SparkSession, path: str, further_columns: bool = False
) -> CityFile:
    """Read the UTF-8 city file, resolving columns by header name.

    Raw lines are retained through validation so that rejected lines can be reported verbatim.
    Raises ValueError if the header is missing a required column. Extra columns are read as strings.
    """
    lines = (
        spark.read.text(path)
        .select(F.col("value").alias("line"))
        .filter(F.trim("line") != "")
    )
    header = _parse_header(lines)
    fields = F.from_csv(
        "line", ", ".join(f"field_{i} string" for i in range(len(header))), CSV_OPTIONS
    )

    def get_field(name: str) -> Column:
        return (
            F.col(f"fields.field_{header.index(name)}")
            if name in header
            else F.lit(None).cast("string")
        )

    normalized_values = F.array(
        *[F.lower(F.trim(get_field(name))) for name in REQUIRED_COLUMNS]
    )
    extra_cols = [
        get_field(name).alias(name)
        for name in dict.fromkeys(header)
        if name and _is_extra_column(name)
    ]
    required_cols = [
        get_field("city").alias("city"),
        *[_number(get_field(name)).alias(name) for name in ("lat", "lng")],
    ]
    records = lines.withColumn("fields", fields).filter(
        normalized_values != F.lit(list(REQUIRED_COLUMNS))
    )
    places = records.select(
        *required_cols, get_field("timezone").alias("timezone"), *extra_cols
    )
    rejected = records.select("line", *required_cols).select(
        "line", _rejection_reason().alias("reason")
    )
    return CityFile(
        normalize_cities(places, further_columns), rejected.dropna(subset="reason")
    )


def read_cities(
    spark: SparkSession, path: str, further_columns: bool = False
) -> DataFrame:
    """Read valid cities from Parquet or CSV. Parquet is detected by the extension of the path or its files."""
    if any(
        name.endswith(".parquet") for name in [path, *files.list_names(spark, path)]
    ):
        return normalize_cities(
            read_places(spark, path, further_columns), further_columns
        )
    return read_city_file(spark, path, further_columns).cities


def restore_city_file(lines: DataFrame, folder: str) -> None:
    """Restore a city file from archived, numbered lines as a single text file in a new folder."""
    lines.repartition(1).sortWithinPartitions("line_no").select("line").write.text(
        folder
    )


def _parse_header(lines: DataFrame) -> list[str]:
    """Parse column names from the first line, falling back to DEFAULT_HEADER only if none is recognised."""
    for first_row in lines.take(1):
        names = [
            name.strip().lower()
            for name in next(csv.reader([first_row.line], delimiter=";"))
        ]
        if set(re.findall(r"\w+", first_row.line.lower())) >= set(
            REQUIRED_COLUMNS
        ) or set(names) & set(DEFAULT_HEADER):
            if missing := [name for name in REQUIRED_COLUMNS if name not in names]:
                raise ValueError(
                    f"the city file's header {first_row.line!r} lacks the column {', '.join(missing)}"
                )
            return names
    return DEFAULT_HEADER


def _is_extra_column(name: str) -> bool:
    return name.lower() not in DEFAULT_HEADER


def _number(text: Column) -> Column:
    text = F.trim(text)
    return F.when(
        text.rlike(DECIMAL_PATTERN), F.translate(text, ",", ".").try_cast("double")
    )


def _rejection_reason() -> Column:
    return F.when(F.col("city").isNull(), "no_name").when(
        has_invalid_coordinates("lat", "lng"), "bad_point"
    )
