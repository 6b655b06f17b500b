"""Access to a folder of input tables with standard names."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from trailmart.operators.gazetteer import Gazetteer
from trailmart.sources import scratch
from trailmart.sources.cities import normalize_cities, read_places, restore_city_file
from trailmart.sources.events import flatten_events, read_events
from trailmart.sources.schemas import CITY_FILE_LINES_SCHEMA, ERASURES_SCHEMA


class Dataset:
    """Input tables for the named queries. Each table is loaded lazily on first access."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = str(folder).rstrip("/")
        self.events_path = self._path("geo_events")
        self.cities_path = self._path("geo_cities")

    @cached_property
    def raw_events(self) -> DataFrame:
        """The nested event log."""
        return read_events(self.spark, self.events_path)

    @cached_property
    def events(self) -> DataFrame:
        """The flattened event log."""
        return flatten_events(self.raw_events)

    @cached_property
    def deliveries(self) -> DataFrame:
        """Daily batches of nested events not yet merged into the log."""
        return read_events(self.spark, self._path("geo_deliveries"))

    @cached_property
    def erasures(self) -> DataFrame:
        """User data erasure (right to be forgotten) requests."""
        return self.spark.read.schema(ERASURES_SCHEMA).parquet(
            self._path("geo_erasures")
        )

    @cached_property
    def cities(self) -> DataFrame:
        """The current city lookup table, before normalization."""
        return read_places(self.spark, self.cities_path)

    @cached_property
    def gazetteer(self) -> Gazetteer:
        """A gazetteer for reverse geocoding, built from the current city lookup table."""
        return Gazetteer(normalize_cities(self.cities))

    @cached_property
    def localities(self) -> DataFrame:
        """The large lookup table of suburbs and villages."""
        return read_places(self.spark, self._path("geo_localities"))

    @cached_property
    def city_file_path(self) -> str:
        """Path to the next version of the city lookup table, restored from archived lines to a text file."""
        scratch_path = scratch.new_scratch_path(self.spark, "city-file")
        restore_city_file(
            self.spark.read.schema(CITY_FILE_LINES_SCHEMA).parquet(
                self._path("geo_city_lines")
            ),
            scratch_path,
        )
        return scratch_path

    def _path(self, table_name: str) -> str:
        return f"{self._folder}/{table_name}.parquet"
