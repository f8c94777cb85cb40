"""Versioned Parquet datasets with atomic commits and time travel."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from touchline.functions import identifier, named, text
from touchline.operators.changes import detect_row_changes
from touchline.operators.lookup import lookup_join, prevent_broadcast
from touchline.operators.sieve import split_by_bloom_filter
from touchline.operators.stacking import union_by_name
from touchline.session import materialize
from touchline.storage.files import FileStore
from touchline.storage.versions import Version, VersionLog

# Timestamp of a row's last write. A change to this column alone doesn't trigger a rewrite.
PROCESSED_AT_COLUMN = "processed_at"
# Partition column for datasets partitioned by period.
PERIOD_COLUMN = "period_start"
# Subdirectory where an upsert stages the next version.
_STAGING_SUBDIR = "rows"


class DuplicateKeyError(ValueError):
    """Raised when incoming rows contain duplicate keys, which would make a merge ambiguous."""


class Partition(NamedTuple):
    """A directory containing the rows for one period, or all rows if `period` is None."""

    period: int | None
    location: str
    rows: int


class Dataset:
    """A directory of Parquet snapshots, where the latest commit is the current version.

    Spark's overwrite mode deletes the old files before writing the new ones. Here, a failed or
    interrupted write leaves the current version intact, and concurrent readers are unaffected.
    `tags` are recorded with every version this instance writes.

    If set, `period` is a non-null, low-cardinality integer expression to partition by. Upserts
    then reuse unchanged partitions from the previous version.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tags: Mapping[str, Any] | None = None,
        period: str | None = None,
    ):
        self.spark = spark
        self.versions = VersionLog(spark, folder)
        self._tags = dict(tags or {})
        self._period = period

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, defaulting to the current one."""
        snapshot = self.versions.get(version)
        return self._read(get_partitions(snapshot), get_schema(snapshot))

    def read_history(self) -> DataFrame:
        """Read all versions, prepending `version`, `operation`, `is_current` and `run_id`."""
        versions = list(self.versions.newest_first())
        return union_by_name(
            self.read(version.number).selectExpr(
                f"{version.number} AS version",
                f"{text(version.operation)} AS operation",
                f"{version is versions[0]} AS is_current",
                f"{text(version.details['tags'].get('run_id', ''))} AS run_id",
                "*",
            )
            for version in versions
        )

    def overwrite(self, rows: DataFrame, merge_schema: bool = False) -> Version:
        """Replace all rows.

        The schema is also replaced unless `merge_schema` is set, in which case new columns are
        appended and existing columns missing from `rows` are retained and read as null.
        """
        current = self.versions.latest() if merge_schema else None
        schema = (
            merge_schemas(get_schema(current), rows.schema) if current else rows.schema
        )
        return self._commit(
            "full", self._write(rows, self._period), schema, period=self._period
        )

    def adopt(self, location: str, schema: StructType, rows: int) -> Version:
        """Commit existing files in place as a full overwrite, exposing the columns in `schema`."""
        return self._commit("full", [Partition(None, location, rows)], schema)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        delete_missing: bool = False,
        lineage: Collection[str] = (),
        restamp: DataFrame | None = None,
    ) -> Version:
        """Merge `rows` into the dataset, updating rows that match on `keys` and inserting the rest.

        Existing rows with no match are retained unless `delete_missing` is set. Key matching is
        null-safe. Only partitions with inserts, updates or deletes are rewritten; within them,
        every matched row takes all incoming values, including `processed_at`. The first write to
        a dataset is a full load.

        The version's `changes` holds key counts by change type. Rows that differ only in `lineage`
        columns are rewritten but counted as unchanged. The same applies to otherwise unchanged
        rows that match `restamp`, a DataFrame with a subset of the key columns.

        Incoming rows are written once to a staging directory, and the changed partitions are then
        moved into the dataset. This avoids a full shuffle of either side.
        """
        current = self.versions.latest()
        if current is None:
            return self._create(rows, keys)
        schema, parts = merge_schemas(get_schema(current), rows.schema), get_partitions(
            current
        )
        period = current.details.get("period")
        staging = _StagedData(self.spark, self.versions.folder, schema, period)
        try:
            staging.add(rows)
            existing_rows = self._read(parts, schema)
            row_diffs = detect_row_changes(
                existing_rows,
                staging.read(),
                keys,
                lineage,
                [PROCESSED_AT_COLUMN],
                period,
            )
            changes = materialize(_detect_changes(row_diffs, keys, restamp))
            counts, changed_periods, carryover_periods = _summarize_changes(
                changes, delete_missing
            )
            if carryover_parts := [
                part
                for part in parts
                if part.period in changed_periods & carryover_periods
            ]:
                missing_keys = changes.filter("change = 'deleted'").select("key.*")
                _, candidate_rows = split_by_bloom_filter(
                    self._read(carryover_parts, schema), missing_keys
                )
                staging.add(
                    lookup_join(
                        candidate_rows,
                        prevent_broadcast(missing_keys),
                        keys,
                        how="semi",
                        match_nulls=True,
                    )
                )
            if changed_periods:
                parts = [part for part in parts if part.period not in changed_periods]
                parts += staging.keep(changed_periods, self.versions.new_location())
        finally:
            staging.folder.remove()
        metrics = _build_merge_metrics(current.rows, counts)
        return self._commit(
            "incremental", parts, schema, current, period=period, changes=metrics
        )

    def restore(self, version: int) -> Version:
        """Restore an earlier version by committing a new version that reuses its files."""
        snapshot = self.versions.get(version)
        inherited_details = {
            "period": snapshot.details.get("period"),
            "tags": snapshot.details["tags"],
        }
        return self._commit(
            "restore",
            get_partitions(snapshot),
            get_schema(snapshot),
            **inherited_details,
        )

    def superseded_locations(self, keep: int) -> set[str]:
        """Return directories unused by the latest `keep` versions, for retention cleanup."""
        if keep < 1:
            raise ValueError("The current version must be kept")
        version_locations = [
            {part.location for part in get_partitions(v)}
            for v in self.versions.newest_first()
        ]
        return (
            set().union(*version_locations[keep:]).difference(*version_locations[:keep])
        )

    def _create(self, rows: DataFrame, keys: Sequence[str]) -> Version:
        parts = self._write(rows, self._period)
        _require_unique_keys(self._read(parts, rows.schema).select(*keys))
        metrics = _build_merge_metrics(
            0, Counter(inserted=sum(part.rows for part in parts))
        )
        return self._commit(
            "full", parts, rows.schema, period=self._period, changes=metrics
        )

    def _read(self, parts: Iterable[Partition], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(part.location for part in parts)
        )

    def _write(self, rows: DataFrame, period: str | None) -> list[Partition]:
        location = self.versions.new_location()
        if period is None:
            return [Partition(None, location, add_files(self.spark, rows, location))]
        row_counts = write_partitions(
            rows.withColumn(PERIOD_COLUMN, expr(period)), location, PERIOD_COLUMN
        )
        return [
            Partition(value, f"{location}/{PERIOD_COLUMN}={value}", count)
            for value, count in row_counts.items()
        ]

    def _commit(
        self,
        operation: str,
        parts: Sequence[Partition],
        schema: StructType,
        based_on: Version | None = None,
        **details: Any,
    ) -> Version:
        tags = details.get("tags", {}) | self._tags
        details |= {"schema": schema.jsonValue(), "parts": parts, "tags": tags}
        location = None if details.get("period") else parts[0].location
        row_count = sum(part.rows for part in parts)
        version = self.versions.commit(
            operation, location, row_count, based_on, **details
        )
        self._committed(version)
        return version

    def _committed(self, version: Version) -> None:
        """Post-commit hook for subclasses that publish their versions elsewhere."""


class _StagedData:
    """Rows in a dataset's schema and partitioning, staged in a temp directory by its versions."""

    def __init__(
        self, spark: SparkSession, parent: str, schema: StructType, period: str | None
    ):
        self._spark = spark
        self._schema = schema
        self._period = period
        self.folder = FileStore(spark, parent).new_scratch_folder()
        self._location = f"{self.folder.path}/{_STAGING_SUBDIR}"

    def add(self, rows: DataFrame) -> None:
        """Append rows to the staging directory."""
        rows = conform_to_schema(rows, self._schema)
        partition_column = None
        if self._period:
            rows = rows.withColumn(PERIOD_COLUMN, expr(self._period))
            partition_column = PERIOD_COLUMN
        rows.write.parquet(
            self._location, "append", partition_column, compression="zstd"
        )

    def read(self) -> DataFrame:
        """Read the rows staged so far."""
        return self._spark.read.schema(self._schema).parquet(self._location)

    def keep(self, periods: Collection[int | None], location: str) -> list[Partition]:
        """Move the staged partitions for `periods` to a version's location."""
        if not self._period:
            row_count = self.read().count()
            self.folder.keep(_STAGING_SUBDIR, location)
            return [Partition(None, location, row_count)]
        staged_periods = self._spark.read.schema(f"{PERIOD_COLUMN} int").parquet(
            self._location
        )
        parts = []
        for value, row_count in sorted(
            staged_periods.groupBy(PERIOD_COLUMN).count().collect()
        ):
            if value in periods:
                parts.append(
                    Partition(value, f"{location}/{PERIOD_COLUMN}={value}", row_count)
                )
                self.folder.keep(
                    f"{_STAGING_SUBDIR}/{PERIOD_COLUMN}={value}", parts[-1].location
                )
        return parts


def get_schema(version: Version) -> StructType:
    """Return the dataset's schema at the given version."""
    return StructType.fromJson(version.details["schema"])


def get_partitions(version: Version) -> list[Partition]:
    """Return the dataset's partitions at the given version."""
    parts = version.details.get("parts", [(None, version.location, version.rows)])
    return [Partition(*part) for part in parts]


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns in `schema`, filling missing columns with nulls."""
    existing_columns = set(rows.columns)
    return rows.selectExpr(
        *(
            (
                identifier(field.name)
                if field.name in existing_columns
                else f"CAST(NULL AS {field.dataType.simpleString()}) AS {identifier(field.name)}"
            )
            for field in schema
        )
    )


def merge_schemas(old: StructType, new: StructType) -> StructType:
    """Append new columns to the old schema. Raise `TypeError` if a column's type has changed."""
    for field in new:
        if (
            field.name in old.names
            and old[field.name].simpleString() != field.simpleString()
        ):
            raise TypeError(
                f"{old[field.name].simpleString()} can't become {field.simpleString()}"
            )
    return StructType([*old, *(field for field in new if field.name not in old.names)])


def add_files(spark: SparkSession, rows: DataFrame, location: str) -> int:
    """Append `rows` to a directory and return its total row count from the Parquet footers."""
    rows.write.mode("append").parquet(location)
    return spark.read.schema(rows.schema).parquet(location).count()


def write_partitions(
    rows: DataFrame, location: str, partition_column: str
) -> dict[int, int]:
    """Write `rows` partitioned by an integer column and return the row count per partition."""
    rows.write.partitionBy(partition_column).parquet(location)
    written_rows = rows.sparkSession.read.schema(rows.schema).parquet(location)
    return dict(sorted(written_rows.groupBy(partition_column).count().collect()))


def _detect_changes(
    row_diffs: DataFrame, keys: Sequence[str], restamp: DataFrame | None
) -> DataFrame:
    """Filter `detect_row_changes` output to keys that changed or need a new `processed_at`.

    The `key` struct is populated only for missing and duplicate keys; the rest are just counted.
    """
    predicate = "change <> 'unchanged'"
    if restamp is not None:
        row_diffs = lookup_join(
            row_diffs, restamp.withColumn("restamp", lit(True)), restamp.columns
        )
        predicate += " OR restamp"
    key_expr = f"if(change IN ('deleted', 'repeated'), struct({', '.join(keys)}), NULL)"
    return row_diffs.filter(predicate).select("change", "periods", *named(key=key_expr))


def _summarize_changes(
    changes: DataFrame, delete_missing: bool
) -> tuple[Counter, set, set]:
    """Return counts by change type, changed periods, and periods with unmatched rows to retain."""
    counts = Counter()
    changed_periods = set()
    carryover_periods = set()
    for change_type, periods, count in (
        changes.groupBy("change", "periods").count().collect()
    ):
        if change_type == "deleted" and not delete_missing:
            carryover_periods.update(periods)
        else:
            counts[change_type] += count
            changed_periods.update(periods)
    if counts["repeated"]:
        duplicate_key = changes.filter("change = 'repeated'").select("key.*").first()
        raise DuplicateKeyError(
            f"Incoming rows repeat the key {duplicate_key.asDict()}"
        )
    return counts, changed_periods, carryover_periods


def _build_merge_metrics(previous_row_count: int, counts: Counter) -> dict[str, int]:
    metrics = {
        change_type: counts[change_type]
        for change_type in ("inserted", "updated", "deleted")
    }
    return metrics | {
        "unchanged": previous_row_count - counts["updated"] - counts["deleted"]
    }


def _require_unique_keys(keys: DataFrame) -> None:
    duplicates = (
        keys.groupBy(*keys.columns).agg(expr("count(*) AS _rows")).filter("_rows > 1")
    )
    duplicate_key = duplicates.drop("_rows").first()
    if duplicate_key is not None:
        raise DuplicateKeyError(
            f"Incoming rows repeat the key {duplicate_key.asDict()}"
        )
