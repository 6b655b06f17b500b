"""Persistent checkpoint state for resuming a mart refresh."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trailmart.sources import files

_PREPARED = "prepared-events"


class RunRecord:
    """Tracks a run's attempts and published marts as metadata files in a per-run directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def begin_attempt(self) -> int:
        """Record that the run is starting or resuming, and return the 1-based attempt number."""
        attempt = len(files.list_names(self._spark, f"{self._folder}/attempts")) + 1
        files.write_text(self._spark, f"{self._folder}/attempts/{attempt}", "")
        return attempt

    def mark_published(self, mart: str, path: str, attempt: int) -> None:
        """Record that a mart is fully written, along with its file manifest."""
        entry = {"attempt": attempt, "contents": self._contents(path)}
        files.write_text(self._spark, self._entry_path(mart), json.dumps(entry))

    def published_by(self, mart: str, path: str) -> int | None:
        """Return the attempt that published a mart, or None if it is unpublished or no longer matches its manifest."""
        if (entry := self._entry(mart)) is None or not files.exists(self._spark, path):
            return None
        return entry["attempt"] if entry["contents"] == self._contents(path) else None

    def mark_prepared(
        self, folder: str, schema: StructType, input_fingerprints: list[str]
    ) -> None:
        """Record the location, schema and input fingerprints of the fully written prepared events."""
        output_fingerprint = files.fingerprint(self._spark, folder)
        entry = {
            "folder": folder,
            "schema": schema.jsonValue(),
            "inputs": input_fingerprints,
            "contents": output_fingerprint,
        }
        files.write_text(self._spark, self._entry_path(_PREPARED), json.dumps(entry))

    def prepared_from(self, input_fingerprints: list[str]) -> DataFrame | None:
        """Return the prepared events for these input fingerprints, or None if they are missing or were modified."""
        entry = self._entry(_PREPARED)
        if (
            entry is None
            or entry["inputs"] != input_fingerprints
            or not files.exists(self._spark, entry["folder"])
        ):
            return None
        if entry["contents"] != files.fingerprint(self._spark, entry["folder"]):
            return None
        return self._spark.read.schema(StructType.fromJson(entry["schema"])).parquet(
            entry["folder"]
        )

    def _entry(self, name: str) -> dict | None:
        if not files.exists(self._spark, self._entry_path(name)):
            return None
        try:
            return json.loads(files.read_text(self._spark, self._entry_path(name)))
        except json.JSONDecodeError:
            return None

    def _contents(self, path: str) -> dict:
        return {
            "files": files.list_names(self._spark, path),
            "bytes": files.size_in_bytes(self._spark, path),
        }

    def _entry_path(self, name: str) -> str:
        return f"{self._folder}/{name}.json"
