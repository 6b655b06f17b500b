"""The manifest that lists a table's data folders. Writing the manifest commits a change."""

import contextlib
import json
import uuid
from collections.abc import Collection

from pyspark.sql import SparkSession

from trailmart.sources import files

_made_by_this_process: set[tuple[str, str]] = set()


class Manifest:
    """Lazily loaded JSON metadata for a folder. Assumes a single writer at a time.

    Commits alternate between two files, so an interrupted write leaves the previous version intact.
    """

    def __init__(self, spark: SparkSession, folder: str, **initial):
        self._spark = spark
        self._folder = folder
        self._initial = initial | {"version": 0}
        self._values: dict | None = None

    def __getitem__(self, name: str):
        return self._current()[name]

    def commit(self, **changes) -> None:
        """Atomically update the given values."""
        values = self._current() | changes | {"version": self["version"] + 1}
        # Invalidate the cache first: after a failed write, only the files show whether the commit took effect.
        self._values = None
        files.write_text(
            self._spark, self._file(values["version"] % 2), json.dumps(values)
        )
        self._values = values

    def new_name(self) -> str:
        """Generate a unique subfolder name. The subfolder is not part of the table until a commit references it."""
        _made_by_this_process.add((self._folder, name := uuid.uuid4().hex))
        return name

    def remove_unused(self, referenced: Collection[str]) -> None:
        """Delete unreferenced subfolders created by this process. Subfolders from earlier runs are never deleted."""
        for folder, name in list(_made_by_this_process):
            if folder == self._folder and name not in referenced:
                files.remove(self._spark, f"{folder}/{name}")
                _made_by_this_process.discard((folder, name))

    def unused(self, referenced: Collection[str]) -> list[str]:
        """Return the paths of all unreferenced subfolders."""
        return [
            f"{self._folder}/{name}"
            for name in files.list_names(self._spark, self._folder)
            if name not in referenced
        ]

    def _current(self) -> dict:
        if self._values is None:
            candidates = [self._initial]
            for path in filter(
                lambda path: files.exists(self._spark, path), map(self._file, (0, 1))
            ):
                with contextlib.suppress(json.JSONDecodeError):
                    candidates.append(json.loads(files.read_text(self._spark, path)))
            self._values = max(candidates, key=lambda values: values["version"])
        return self._values

    def _file(self, slot: int) -> str:
        return f"{self._folder}/_manifest-{slot}.json"
