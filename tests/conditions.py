"""Context managers for overriding settings and capturing query plans and metrics in tests."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.comparison import get_physical_plan
from trailmart.operators import joins, timeline


@contextmanager
def session_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Override Spark session settings and restore them on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths on small inputs by disabling broadcast joins and lowering the key skew thresholds."""
    with pytest.MonkeyPatch.context() as patch, session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        patch.setattr(joins, "BROADCAST_BYTES", 0)
        patch.setattr(joins, "LOOKUP_ROWS_PER_TASK", 20)
        patch.setattr(joins, "PAIRING_ROWS_PER_TASK", 3)
        patch.setattr(timeline, "MANY_ROWS", 22)
        patch.setattr(timeline, "SAMPLE_FRACTION", 1.0)
        yield


@contextmanager
def recording_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every Parquet write, including intermediate tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        return original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield plans


def track_rows_read(spark: SparkSession) -> AbstractContextManager[Callable[[], int]]:
    """Yield a function that uses stage metrics to count the rows read from files by this thread's jobs in the block."""
    return _track_stage_metric(spark, lambda stage: stage.inputRecords())


def track_rows_shuffled(
    spark: SparkSession,
) -> AbstractContextManager[Callable[[], int]]:
    """Like `track_rows_read`, but count shuffle write records."""
    return _track_stage_metric(spark, lambda stage: stage.shuffleWriteRecords())


def track_task_memory(spark: SparkSession) -> AbstractContextManager[Callable[[], int]]:
    """Like `track_rows_read`, but sum peak execution memory: the bytes used for sorts, joins and aggregations."""
    return _track_stage_metric(spark, lambda stage: stage.peakExecutionMemory())


@contextmanager
def _track_stage_metric(
    spark: SparkSession, metric: Callable
) -> Iterator[Callable[[], int]]:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex

    def get_total() -> int:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        store = sc._jsc.sc().statusStore()
        stage_ids = {
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group_id)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        return sum(
            metric(store.lastStageAttempt(stage_id))
            for stage_id in stage_ids
            if tracker.getStageInfo(stage_id)
        )

    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield get_total
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def with_row_counter(df: DataFrame, row_counter: Accumulator) -> DataFrame:
    """Return the rows unchanged, counting them in an accumulator on every evaluation, including sampling."""
    return df.mapInArrow(
        lambda batches: (row_counter.add(len(batch)) or batch for batch in batches),
        df.schema,
    )
