"""Test stored tables with replayed, interrupted and out-of-order batches, and with compaction."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, collect_rows
from tests.conditions import track_rows_read
from trailmart.sources import manifest, tables
from trailmart.sources.tables import AppendTable, KeyedTable

SCHEMA = "key string, value bigint"


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.sql(
        f"VALUES {', '.join(map(repr, rows))}".replace("None", "NULL")
    ).selectExpr("string(col1) AS key", "bigint(col2) AS value")


def test_append_is_idempotent_per_batch(spark, frame, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), SCHEMA)
    assert_same_rows(table.read(), [])
    table.append(1, frame(("a", 1)))
    table.append(5, frame(("b", 2)))
    assert_same_rows(table.append(1, frame(("c", 3))), [("a", 1)])
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])
    assert_same_rows(table.read(through=4), [("a", 1)])
    with pytest.raises(ValueError, match="older"):
        table.append(3, frame(("d", 4)))


def test_partially_committed_batch_is_ignored_and_overwritten(spark, frame, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    table.append(0, frame(("kept", 0)))
    table.append(1, frame(("partial", 0)))
    manifest.files.write_text(spark, str(tmp_path / "_manifest-0.json"), '{"parts": [')
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert_same_rows(table.read(), [("kept", 0)])
    table.append(1, frame(("whole", 1)))
    assert_same_rows(table.read(), [("kept", 0), ("whole", 1)])


@pytest.mark.parametrize("max_parts", [2, 100])
def test_keyed_table_applies_changes_in_order(
    spark, frame, tmp_path, monkeypatch, max_parts
):
    monkeypatch.setattr(tables, "MAX_PARTS", max_parts)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(0, frame(("a", 1), ("b", 1), (None, 1)))
    table.upsert(1, frame(("a", 2), (None, 2), ("c", 2)))
    table.replace(2, old=table.read(), new=frame(("a", 2), ("c", 3)))
    assert_same_rows(table.upserted_in(2), [("c", 3)])
    assert_same_rows(table.read(through=1), [("a", 2), ("b", 1), ("c", 2), (None, 2)])
    table.upsert(3, frame(("b", 4)))
    table.upsert(1, frame(("a", 99)))
    assert_same_rows(table.read(), [("a", 2), ("b", 4), ("c", 3)])


def test_compaction_skips_large_batch_and_preserves_deletes(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PARTS", 3)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], F.length("key"))
    table.upsert(
        0,
        spark.range(20_000, numPartitions=1).selectExpr(
            "string(id) AS key", "id AS value"
        ),
    )
    initial_files = set(table.read().inputFiles())
    for batch_id in range(1, 8):
        table.merge(
            batch_id,
            frame((batch_id, 0)).withColumn(
                tables.DELETED_COLUMN, F.lit(batch_id % 2 == 1)
            ),
        )
    assert_same_rows(
        table.read().filter("value < 9"),
        [("0", 0), ("2", 0), ("4", 0), ("6", 0), ("8", 8)],
    )
    assert (
        initial_files < set(table.read().inputFiles())
        and len(table.read().inputFiles()) == 3
    )
    assert sum(path.is_dir() for path in tmp_path.iterdir()) == 5


def test_compaction_preserves_batches_and_directories_from_previous_runs(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PARTS", 2)
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    first_batch_df = table.append(0, frame(("a", 0)))
    monkeypatch.setattr(manifest, "_made_by_this_process", set())
    for batch_id in (1, 2, 7):
        table.append(batch_id, frame(("a", batch_id)))
    assert table.batches() == [0, 1, 2, 7] and table.read().count() == 4
    assert collect_rows(table.read_batch(1)) == [("a", 1)] and collect_rows(
        first_batch_df
    ) == [("a", 0)]


def test_cluster_filter_skips_non_matching_parquet_pages(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint", F.col("id") % 10_000)
    table.append(0, spark.range(200_000, numPartitions=2))
    with track_rows_read(spark) as get_rows_read:
        assert table.read(clusters=[3, 5000, 9999]).count() == 60
    assert get_rows_read() <= 10_000
    cluster_ids = list(range(0, 10_000, 7))
    assert table.read(clusters=cluster_ids).filter(
        (F.col("id") % 10_000 % 7) == 0
    ).count() == 20 * len(cluster_ids)
