"""Incrementally written catalog tables whose write cost scales with batch size, not table size."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from touchline.functions import identifier, text
from touchline.storage.catalog import Namespace, TableSpec
from touchline.storage.datasets import add_files, write_partitions, get_schema
from touchline.storage.versions import Version, VersionLog

# Compact a keyed table once its pending changes exceed this fraction of its rows or reach this
# number of batches. This keeps reads fast and the total rewrite cost proportional to the changes.
COMPACTION_RATIO_THRESHOLD = 0.25
COMPACTION_BATCH_THRESHOLD = 100

# Spark sets this local property on the micro-batch thread. The ID is persisted in the checkpoint.
_STREAM_ID_PROPERTY = "sql.streaming.queryId"


class AppendTable:
    """An append-only table partitioned by `_increment` (the commit's version number) and `_bucket`.

    `_bucket` is the hash of the spec's `bucket_key` modulo `buckets`, or 0 without a bucket key.
    After the first write, the bucket count is fixed and `schema` may be omitted.
    """

    def __init__(
        self,
        namespace: Namespace,
        spec: TableSpec,
        folder: str,
        schema: StructType | None = None,
        buckets: int = 1,
    ):
        self._namespace = namespace
        self._spec = spec
        self.name = namespace.qualify(spec.name)
        self.versions = VersionLog(namespace.spark, folder)
        self.schema = schema or get_schema(self.versions.get())
        latest = self.versions.latest()
        self._buckets = latest.details["bucket_count"] if latest else buckets
        partition_ddl = "_increment int, _bucket int"
        namespace.register(
            spec, self.schema, self.versions.folder, partitioned_by=partition_ddl
        )
        # Recover missing partitions: the catalog may be new, or the last writer may have stopped
        # right after a commit.
        partitions_df = namespace.spark.sql(f"SHOW PARTITIONS {self.name}")
        last_attached = partitions_df.selectExpr(
            "max(int(regexp_substr(partition, '[0-9]+')))"
        ).first()[0]
        self._attach(
            map(
                self.versions.get,
                range((last_attached or 0) + 1, self.versions.count() + 1),
            )
        )

    def read(self) -> DataFrame:
        """Return all rows written so far."""
        return self._namespace.read(self._spec.name).drop("_increment", "_bucket")

    def append_once(
        self, df: DataFrame, batch_id: int, stored_at: str | None = None
    ) -> None:
        """Append a micro-batch idempotently, skipping the write if it is replayed after a restart.

        Only one stream may write to the table. A stream with a different checkpoint is rejected
        because its batch IDs start over.
        """
        latest = self.versions.latest()
        last_batch_id = latest.details["batch_id"] if latest else -1
        if batch_id < last_batch_id or (
            latest and latest.details["stream_id"] != self._stream_id()
        ):
            raise RuntimeError(
                f"{self.name} is at batch {last_batch_id} of stream {latest.details['stream_id']} but"
                f" was sent batch {batch_id} of {self._stream_id()}: it has lost its checkpoint"
            )
        if batch_id > last_batch_id:
            self.append(df, batch_id, stored_at=stored_at)
        else:
            # A stateful stream commits its state only when the batch is fully consumed.
            df.write.format("noop").mode("append").save()

    def append(
        self,
        df: DataFrame,
        batch_id: int = -1,
        operation: str = "append",
        stored_at: str | None = None,
    ) -> Version:
        """Append rows atomically.

        If `df` is the content of the folder `stored_at`, an unbucketed table registers that
        folder as a partition instead of copying the data.
        """
        location = self.versions.new_location()
        if self._spec.bucket_key:
            bucket = pmod(xxhash64(self._spec.bucket_key), lit(self._buckets)).cast(
                "int"
            )
            bucketed_df = df.withColumn("_bucket", bucket).hint("rebalance", "_bucket")
            row_counts = write_partitions(bucketed_df, location, "_bucket")
        elif stored_at and (count := df.count()):
            location, row_counts = stored_at, {0: count}
        else:
            row_counts = {0: add_files(self._namespace.spark, df, location)}
        version = self.versions.commit(
            operation,
            location,
            sum(row_counts.values()),
            batch_id=batch_id,
            stream_id=self._stream_id(),
            schema=self.schema.jsonValue(),
            bucket_count=self._buckets,
            buckets=list(row_counts),
        )
        self._attach([version])
        return version

    def _stream_id(self) -> str | None:
        return self._namespace.spark.sparkContext.getLocalProperty(_STREAM_ID_PROPERTY)

    def _attach(self, versions: Iterable[Version]) -> None:
        subfolder = "/_bucket={}" if self._spec.bucket_key else ""
        partition_clauses = " ".join(
            f"PARTITION (_increment = {version.number}, _bucket = {bucket})"
            f" LOCATION {text(version.location + subfolder.format(bucket))}"
            for version in versions
            for bucket in version.details["buckets"]
        )
        if partition_clauses:
            self._namespace.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_clauses}"
            )


class KeyedTable:
    """A merge-on-read table with one row per key, maintained by upserting micro-batches.

    Batches are appended to the change log `<name>_changes`. Readers use the view `<name>`, which
    merges pending changes into the latest snapshot. Change records follow `schema`, including
    the tombstone flag `removed`, which is true when the key is deleted.
    """

    def __init__(
        self,
        namespace: Namespace,
        spec: TableSpec,
        folder: str,
        schema: StructType | None = None,
        buckets: int = 1,
    ):
        self._namespace = namespace
        self._spec = spec
        log_spec = replace(spec, name=f"{spec.name}_changes", keys=(), layer="changes")
        self._log = AppendTable(namespace, log_spec, folder, schema, buckets)
        self._columns = ", ".join(
            identifier(c) for c in self._log.schema.names if c != "removed"
        )
        self.versions = self._log.versions
        self._replace_view()

    def read(
        self, before_batch: int | None = None, buckets: Sequence[int] | None = None
    ) -> DataFrame:
        """Return the current state, or the state before a batch, optionally filtered by bucket."""
        return self._namespace.spark.sql(
            self._query(self._increments(before_batch), buckets)
        )

    def changes(self, batch_id: int) -> DataFrame:
        """Return the change records of a committed batch."""
        log_df = self._namespace.spark.table(self._log.name)
        batch_df = log_df.filter(f"_increment = {self._appended(batch_id).number}")
        return batch_df.drop("_increment", "_bucket")

    def changed_buckets(self, batch_id: int) -> list[int]:
        """Return the buckets that a committed batch wrote to."""
        return self._appended(batch_id).details["buckets"]

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch idempotently. Keys must be unique within the batch."""
        self._log.append_once(changes_df, batch_id)
        snapshot, *pending = self._increments()
        pending_row_count = sum(version.rows for version in pending)
        if (
            pending_row_count > COMPACTION_RATIO_THRESHOLD * snapshot.rows
            or len(pending) >= COMPACTION_BATCH_THRESHOLD
        ):
            self._log.append(
                self.read().selectExpr("*", "false AS removed"), batch_id, "compact"
            )
        self._replace_view()

    def superseded_locations(self) -> set[str]:
        """Return the folders no longer needed for reads or for replaying the last batch."""
        versions = list(self.versions.newest_first())
        retained = self._increments(versions[0].details["batch_id"]) if versions else []
        return {
            v.location for v in versions if retained and v.number < retained[0].number
        }

    def _increments(self, before_batch: int | None = None) -> list[Version]:
        """Return the latest snapshot, then subsequent batches. The first batch is a snapshot."""
        increments = []
        for version in self.versions.newest_first():
            if before_batch is None or version.details["batch_id"] < before_batch:
                increments.append(version)
                if version.operation == "compact":
                    break
        return increments[::-1]

    def _appended(self, batch_id: int) -> Version:
        return next(
            version
            for version in self.versions.newest_first()
            if version.operation == "append" and version.details["batch_id"] == batch_id
        )

    def _query(
        self, increments: list[Version], buckets: Sequence[int] | None = None
    ) -> str:
        bucket_list = ", ".join(map(str, buckets or ["NULL"]))
        bucket_filter = "true" if buckets is None else f"_bucket IN ({bucket_list})"
        log_sql = f"SELECT * FROM {self._log.name} WHERE {bucket_filter}"
        first, last = (
            (increments[0].number, increments[-1].number) if increments else (0, 0)
        )
        snapshot_sql = f"{log_sql} AND _increment = {first} AND NOT removed"
        if first == last:
            return f"SELECT {self._columns} FROM ({snapshot_sql})"
        keys = self._spec.keys
        return f"""
            WITH pending AS (
                {log_sql} AND _increment > {first} AND _increment <= {last}
            ), aged AS (
                SELECT *,
                       row_number() OVER (PARTITION BY {", ".join(keys)} ORDER BY _increment DESC)
                           AS _age
                FROM pending
            )
            SELECT {self._columns} FROM ({snapshot_sql}) AS base
            LEFT ANTI JOIN pending ON {" AND ".join(f"base.{k} <=> pending.{k}" for k in keys)}
            UNION ALL
            SELECT {self._columns} FROM aged WHERE _age = 1 AND NOT removed
        """

    def _replace_view(self) -> None:
        query = self._query(self._increments())
        self._namespace.create_view(self._spec.name, query, self._spec.comment)
