"""A versioned commit log that tracks each job's committed output.

Datasets, streaming tables and models all write their files to a new folder and then add a commit
record here. If a job stops before committing, its output is not visible to readers. Each log
expects one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from functools import lru_cache
from typing import Any

from pyspark.sql import SparkSession

from touchline.storage.files import FileStore


class MissingVersionError(LookupError):
    """Raised when a table or model lacks the requested version or has never been written."""


@dataclass(frozen=True)
class Version:
    """A commit record with the data location, row count and writer-supplied metadata."""

    number: int
    operation: str
    committed_at: str
    location: str | None
    rows: int | None
    details: dict[str, Any]

    def summary(self) -> dict[str, Any]:
        """Return the version number, operation, commit time, row count and run tags."""
        return {
            "version": self.number,
            "operation": self.operation,
            "committed_at": self.committed_at,
            "rows": self.rows,
            **self.details.get("tags", {}),
        }


class VersionLog:
    """The commit log for one folder, with versions numbered consecutively from 1."""

    def __init__(self, spark: SparkSession, folder: str):
        self._records = FileStore(spark, f"{folder}/_versions")
        self.folder = self._records.uri().removesuffix("/_versions")
        # Cache records because they are immutable and streams read the recent ones in every batch.
        self._read = lru_cache(maxsize=256)(self._read_record)

    def new_location(self) -> str:
        """Return a unique folder path for a new version's files."""
        return f"{self.folder}/{uuid.uuid4().hex}"

    def commit(
        self,
        operation: str,
        location: str | None = None,
        rows: int | None = None,
        based_on: Version | None = None,
        **details: Any,
    ) -> Version:
        """Commit the next version.

        If the output was derived from `based_on`, the commit fails unless that version is still
        the latest. This optimistic concurrency check avoids overwriting intervening commits.
        """
        number = 1 + (based_on.number if based_on else self.count())
        version = Version(
            number, operation, datetime.now(UTC).isoformat(), location, rows, details
        )
        self._records.create_json(_version_file_name(version.number), asdict(version))
        return version

    def count(self) -> int:
        """Return the number of versions, using binary search to avoid listing a large log."""
        low, high = 0, 1
        while self._records.has_file(_version_file_name(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._records.has_file(_version_file_name(mid)):
                low = mid
            else:
                high = mid
        return low

    def get(self, number: int | None = None) -> Version:
        """Return the given version (the latest by default), or raise `MissingVersionError`."""
        return self._read(self.count() if number is None else number)

    def latest(self) -> Version | None:
        """Return the latest version, or None if the log is empty."""
        return next(self.newest_first(), None)

    def newest_first(self) -> Iterator[Version]:
        """Iterate lazily over all versions, from newest to oldest."""
        return map(self._read, range(self.count(), 0, -1))

    def _read_record(self, number: int) -> Version:
        if not self._records.has_file(_version_file_name(number)):
            raise MissingVersionError(f"{self.folder} has no version {number or 'yet'}")
        return Version(**self._records.read_json(_version_file_name(number)))


def _version_file_name(number: int) -> str:
    return f"{number:010d}.json"
