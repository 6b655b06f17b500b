"""Replay a stored event log into a live table to reproduce the streaming result."""

import math

from pyspark.sql import DataFrame, SparkSession

from trailmart.plans.incremental.log import IncrementalTable
from trailmart.sources import files, scratch
from trailmart.sources.events import read_events
from trailmart.streaming import runner

FILES_PER_BATCH = 4
# The files are read only once, so dictionary encoding is not worth the cost.
FAST_PARQUET_OPTIONS = {"parquet.enable.dictionary": "false"}


def replay(
    spark: SparkSession,
    log_path: str,
    table: IncrementalTable | runner.StreamingAggregate,
    batches: int = 3,
) -> DataFrame:
    """Stream the full nested event log into a new table in about `batches` micro-batches, and return its contents.

    A log with enough files is streamed in place. Otherwise it is first copied into several files, delivered in
    two groups: the stream stops after the first and then resumes from its checkpoint, as a scheduled job would.
    """

    def process_available_files(source_dir: str, total_files: int) -> None:
        events = runner.read_event_stream(
            spark, source_dir, math.ceil(total_files / batches)
        )
        runner.start(events, table, f"{folder}/checkpoint").awaitTermination()

    raw_events = read_events(spark, log_path)
    with scratch.scope(spark):
        folder = scratch.new_scratch_path(spark, "replay")
        if (num_log_files := len(raw_events.inputFiles())) >= batches:
            process_available_files(log_path, num_log_files)
        else:
            file_names = _split_into_files(
                raw_events, f"{folder}/waiting", batches * FILES_PER_BATCH
            )
            first_group_size = math.ceil(len(file_names) / batches)
            for file_group in (
                file_names[:first_group_size],
                file_names[first_group_size:],
            ):
                for name in file_group:
                    files.move(
                        spark, f"{folder}/waiting/{name}", f"{folder}/inbox/{name}"
                    )
                process_available_files(f"{folder}/inbox", len(file_names))
    return table.read()


def _split_into_files(
    raw_events: DataFrame, folder: str, target_num_files: int
) -> list[str]:
    """Copy the rows unchanged into several files without a shuffle, and return the file names in log order."""
    raw_events.write.options(
        maxRecordsPerFile=math.ceil(raw_events.count() / target_num_files),
        **FAST_PARQUET_OPTIONS,
    ).parquet(folder)
    return files.list_names(raw_events.sparkSession, folder)
