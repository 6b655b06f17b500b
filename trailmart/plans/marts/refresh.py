"""Daily refresh of all three marts as a single resumable Spark application."""

import datetime as dt
import functools
import hashlib
import logging
import threading
import time
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmart.concurrency import run_concurrently
from trailmart.functions.times import as_utc
from trailmart.operators.gazetteer import Gazetteer
from trailmart.plans.marts import builders
from trailmart.plans.marts.jobs import load_inputs
from trailmart.plans.marts.record import RunRecord
from trailmart.sources import files, schemas, scratch
from trailmart.sources.publish import require_disjoint_paths, write_table

log = logging.getLogger(__name__)

MART_SCHEMAS = {
    "user": schemas.USER_MART_SCHEMA,
    "zone": schemas.ZONE_MART_SCHEMA,
    "friend": schemas.FRIEND_MART_SCHEMA,
}
MAX_ATTEMPTS_PER_MART = 2
# Long enough that a transient outage does not exhaust both attempts.
RETRY_WAIT_SECONDS = 300.0

# Prepared events materialized by this process for incomplete runs, keyed by run record directory.
_prepared_events_cache: dict[str, DataFrame] = {}


@dataclass(frozen=True)
class RefreshPaths:
    """Input and output paths for a mart refresh."""

    events: str
    cities: str
    user_mart: str
    zone_mart: str
    friend_mart: str

    @property
    def marts(self) -> dict[str, str]:
        """Output paths keyed by mart name."""
        return {
            "user": self.user_mart,
            "zone": self.zone_mart,
            "friend": self.friend_mart,
        }


class MartRefresh:
    """A single refresh run, identified by its run time, paths and sampling settings.

    Rerunning with the same `record_path` resumes the run and skips marts already recorded as published.
    Without a `record_path`, the run record is private to this instance. Without a `seed`, one is derived from
    the run time, so each run draws its own sample and a resumed run reuses it.

    Prepared events are retained for later attempts until the run completes or the caller's `scratch.scope` exits.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: RefreshPaths,
        run_time: dt.datetime,
        sample: float = 1.0,
        record_path: str | None = None,
        seed: int | None = None,
        retry_wait_seconds: float = RETRY_WAIT_SECONDS,
    ):
        require_disjoint_paths(
            spark, [paths.events, paths.cities, record_path], list(paths.marts.values())
        )
        self._spark = spark
        self._paths = paths
        self._sample = float(sample)
        self._seed = int(as_utc(run_time).timestamp()) if seed is None else seed
        self._retry_wait_seconds = retry_wait_seconds
        self._builders = {
            "user": builders.user_mart,
            "zone": builders.zone_mart,
            "friend": functools.partial(builders.friend_mart, run_time=run_time),
        }
        config_hash = hashlib.sha256(
            repr((paths, self._sample, self._seed)).encode()
        ).hexdigest()[:12]
        record_root = record_path or scratch.new_scratch_path(spark, "runs")
        self._record_folder = (
            f"{record_root}/{as_utc(run_time):%Y%m%dT%H%M%S.%f}-{config_hash}"
        )
        self._record = RunRecord(spark, self._record_folder)

    def run(self, skip: Collection[str] = ()) -> None:
        """Run one attempt: publish the user mart, then concurrently publish the remaining marts not in `skip`."""
        attempt = self._record.begin_attempt()
        cached_prepare = functools.cache(self._prepare)
        prepare_lock = threading.Lock()
        with scratch.scope(self._spark) as retain:

            def get_inputs() -> tuple[DataFrame, Gazetteer]:
                with prepare_lock:
                    return cached_prepare(retain)

            steps = {
                mart: functools.partial(self._publish, mart, get_inputs, attempt)
                for mart in MART_SCHEMAS
            }
            steps.pop("user")()
            run_concurrently(
                self._spark, *[step for mart, step in steps.items() if mart not in skip]
            )
        if all(
            self._record.published_by(mart, path)
            for mart, path in self._paths.marts.items()
        ):
            self._discard_prepared()

    def control_totals(self) -> DataFrame:
        """Compute control totals for the published marts."""
        return control_totals({mart: self._read(mart) for mart in MART_SCHEMAS})

    def report(self) -> DataFrame:
        """Return each mart's row count and the attempt that published it. Call after the run completes."""
        counts = [
            self._read(mart).select(
                F.lit(mart).alias("mart"),
                F.count("*").alias("row_count"),
                F.lit(self._record.published_by(mart, path))
                .cast("int")
                .alias("attempt"),
            )
            for mart, path in self._paths.marts.items()
        ]
        return functools.reduce(DataFrame.union, counts)

    def _prepare(
        self, retain: Callable[[DataFrame], str]
    ) -> tuple[DataFrame, Gazetteer]:
        """Prepare events once per run, recomputing only if an input changes or the result is lost between attempts."""
        input_fingerprints = [
            files.fingerprint(self._spark, path)
            for path in (self._paths.events, self._paths.cities)
        ]
        events, gazetteer = load_inputs(
            self._spark,
            self._paths.events,
            self._paths.cities,
            self._sample,
            self._seed,
        )
        if (prepared_events := self._record.prepared_from(input_fingerprints)) is None:
            self._discard_prepared()
            prepared_events = _prepared_events_cache[self._record_folder] = (
                builders.prepare_events(events, gazetteer)
            )
            self._record.mark_prepared(
                retain(prepared_events), prepared_events.schema, input_fingerprints
            )
        return prepared_events, gazetteer

    def _discard_prepared(self) -> None:
        if self._record_folder in _prepared_events_cache:
            scratch.discard(_prepared_events_cache.pop(self._record_folder))

    def _publish(
        self,
        mart: str,
        get_inputs: Callable[[], tuple[DataFrame, Gazetteer]],
        attempt: int,
    ) -> None:
        path = self._paths.marts[mart]
        if self._record.published_by(mart, path):
            log.info("The %s mart of this run is already published", mart)
            return
        for retries_left in reversed(range(MAX_ATTEMPTS_PER_MART)):
            try:
                write_table(self._builders[mart](*get_inputs()), path)
                break
            except Exception:
                log.exception(
                    "The %s mart failed; %s",
                    mart,
                    "trying again" if retries_left else "giving up",
                )
                if not retries_left:
                    raise
                time.sleep(self._retry_wait_seconds)
        self._record.mark_published(mart, path, attempt)
        log.info("Published the %s mart to %s", mart, path)

    def _read(self, mart: str) -> DataFrame:
        return self._spark.read.schema(MART_SCHEMAS[mart]).parquet(
            self._paths.marts[mart]
        )


def control_totals(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and a total per mart and zone: city visits, events or distinct user_left values."""
    measures = {
        "user": ("act_city", F.sum(F.coalesce("travel_count", F.lit(0)))),
        "zone": (
            "zone_id",
            F.sum(
                F.col("week_message")
                + F.col("week_reaction")
                + F.col("week_subscription")
            ),
        ),
        "friend": ("zone_id", F.count_distinct("user_left")),
    }
    totals = [
        marts[mart]
        .groupBy(F.lit(mart).alias("mart"), F.col(zone_column).alias("zone_id"))
        .agg(F.count("*").alias("row_count"), total_expr.alias("total"))
        for mart, (zone_column, total_expr) in measures.items()
    ]
    return functools.reduce(DataFrame.union, totals)


def refresh_marts(
    spark: SparkSession,
    paths: RefreshPaths,
    run_time: dt.datetime,
    sample: float = 1.0,
    **options,
) -> DataFrame:
    """Run or resume a refresh and return its control totals. `options` are forwarded to `MartRefresh`."""
    refresh = MartRefresh(spark, paths, run_time, sample, **options)
    refresh.run()
    return refresh.control_totals()
