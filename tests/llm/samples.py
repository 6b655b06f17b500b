"""Sample data and test helpers for the text operators. All texts are synthetic."""

import hashlib
import random
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparison import DUCKDB_SETTINGS, assert_same_rows
from trailmart import plain_sql

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "x",
    "É é\u00a0É \x1c İ K 😀\x00 ẞ\u2028end",
    "...!?",
]
# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = "key value row origin keys hash size node words window start end count _work _WORK_ _part _parts a.b".split()
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed: int, n_words: int) -> str:
    """Generate sentences of random words that are unlikely to occur with any other seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 7)))
        for _ in range(n_words)
    ]
    return " ".join(word + "." * (index % 9 == 8) for index, word in enumerate(words))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def text_table(
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
    key: str = "doc_id",
) -> pa.Table:
    row_ids = range(len(texts)) if ids is None else ids
    return pa.table(
        {key: pa.array(row_ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create a DataFrame of doc_id and text, plus passthrough columns chosen to expose name and type conflicts."""
    return with_passthrough_columns(spark.createDataFrame(text_table(texts, ids)))


def with_passthrough_columns(df: DataFrame) -> DataFrame:
    passthrough_columns = [F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return df.coalesce(2).select(
        "*",
        *passthrough_columns,
        F.create_map(F.lit("a"), F.lit(1)).alias("attributes"),
    )


def collect_checked_columns(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns after asserting that column names are unique and passthrough columns are unchanged."""
    table = df.toArrow()
    assert len(set(table.column_names)) == len(table.column_names)
    assert all(
        set(table[name].to_pylist()) <= {name} for name in CONFLICTING_COLUMN_NAMES
    )
    return list(zip(*[table[name].to_pylist() for name in columns]))


def write_tables(data_dir: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_generated_texts(data_root: Path) -> list[str]:
    return pq.read_table(data_root / "sf0.01" / "documents.parquet")["text"].to_pylist()


def format_spans(spans: Iterable[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def assert_matches_sql(df: DataFrame, name: str, data_dir: Path | str) -> None:
    """Assert that the DataFrame has the same columns and rows as the named reference query run on `data_dir`."""
    with duckdb.connect(config=DUCKDB_SETTINGS) as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        expected = conn.execute(plain_sql.statement(name))
        assert df.columns == [column[0] for column in expected.description]
        assert_same_rows(df, expected.fetchall())
