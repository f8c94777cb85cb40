"""Register stored datasets as catalog tables and views, with comments and properties."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from touchline.functions import identifier, text
from touchline.storage.datasets import (
    PERIOD_COLUMN,
    Dataset,
    Partition,
    get_partitions,
    get_schema,
)
from touchline.storage.versions import Version


@dataclass(frozen=True)
class TableSpec:
    """Catalog metadata for a table. `columns` maps column names to descriptions.

    If `partition_date` is set, the table is partitioned by periods of that date column. If
    `bucket_key` is set, a table appended to in batches is partitioned by a hash of that column.
    """

    name: str
    layer: str
    comment: str
    keys: Sequence[str] = ()
    time_key: str | None = None
    columns: Mapping[str, str] = field(default_factory=dict)
    properties: Mapping[str, str] = field(default_factory=dict)
    partition_date: str | None = None
    bucket_key: str | None = None

    def all_properties(self) -> dict[str, str]:
        """Return the layer and keys as table properties, merged with the custom properties."""
        base_properties = {
            "layer": self.layer,
            "keys": ",".join(self.keys),
            "time_key": self.time_key,
        }
        return {name: value for name, value in base_properties.items() if value} | dict(
            self.properties
        )


class Namespace:
    """A schema in a catalog. Every table created through it inherits the shared `properties`."""

    def __init__(
        self,
        spark: SparkSession,
        catalog: str,
        schema: str,
        location: str,
        properties: Mapping[str, str],
    ):
        self.spark = spark
        self.name = identifier(catalog, schema)
        self._catalog, self._schema = catalog, schema
        self._location = location
        self._properties = dict(properties)

    def qualify(self, name: str) -> str:
        """Return the quoted, fully qualified name of a table or view in this schema."""
        return f"{self.name}.{identifier(name)}"

    def read(self, name: str) -> DataFrame:
        """Read a table or view through the catalog."""
        return self.spark.table(self.qualify(name))

    def has(self, name: str) -> bool:
        """Return whether the table or view exists."""
        return self.spark.catalog.tableExists(self.qualify(name))

    def names(self) -> list[str]:
        """List the tables and views in this schema, or return an empty list if it doesn't exist."""
        if not self.spark.catalog.databaseExists(self.name):
            return []
        tables = self.spark.sql(f"SHOW TABLES IN {self.name}").collect()
        return sorted(row.tableName for row in tables if not row.isTemporary)

    def properties_of(self, name: str) -> dict[str, str]:
        """Return a table's properties from the catalog."""
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.qualify(name)}").collect()
        )

    def comment_of(self, name: str) -> str | None:
        """Return the catalog comment for a table or view."""
        return self.spark.catalog.getTable(self.qualify(name)).description

    def create_view(self, name: str, query: str, comment: str) -> None:
        """Create or replace a view over tables in this schema."""
        view = self.qualify(name)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} COMMENT {text(comment)} AS {query}"
        )

    def register(
        self,
        spec: TableSpec,
        schema: StructType,
        location: str,
        tags: Mapping[str, Any] | None = None,
        partitioned_by: str = "",
    ) -> None:
        """Point an external table at a Parquet directory, creating the schema and table if missing.

        An existing table's location changes in a single catalog update. The table is dropped and
        recreated, preserving its properties, only if columns were removed or changed type.
        `partitioned_by` declares additional columns to partition by, as DDL.
        """
        table = self.qualify(spec.name)
        partition_columns = (
            StructType.fromDDL(partitioned_by).names if partitioned_by else []
        )
        properties = self._properties | spec.all_properties() | dict(tags or {})
        if self.has(spec.name):
            if self.spark.catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(f"{table} exists and is not an external table")
            existing_schema = self.spark.table(table).drop(*partition_columns).schema
            if (
                existing_schema.simpleString()
                == StructType(schema.fields[: len(existing_schema)]).simpleString()
            ):
                self._switch(spec, existing_schema, schema, location, properties)
                return
            properties = self.properties_of(spec.name) | properties
            self.spark.sql(f"DROP TABLE {table}")

        self._create_schema()
        partition_clause = (
            f"PARTITIONED BY ({partitioned_by})" if partitioned_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE {table} ({_columns(schema.fields, spec)}) USING parquet {partition_clause} "
            f"LOCATION {text(location)} COMMENT {text(spec.comment)} "
            f"TBLPROPERTIES ({_format_properties(properties)})"
        )

    def register_periods(
        self,
        spec: TableSpec,
        schema: StructType,
        folder: str,
        partitions: Sequence[Partition],
        tags: Mapping[str, Any],
    ) -> None:
        """Atomically publish the given partitions, one per period.

        The catalog can't relocate multiple partitions in one update. Instead, every directory ever
        written is registered as a partition of a backing table in `<schema>_files`, and readers
        query a view of the current ones. Filters on the period column still prune partitions.
        """
        backing_namespace = Namespace(
            self.spark, self._catalog, f"{self._schema}_files", self._location, {}
        )
        backing_namespace.register(
            spec, schema, folder, partitioned_by=f"{PERIOD_COLUMN} int, _write string"
        )
        table = backing_namespace.qualify(spec.name)
        view = self.qualify(spec.name)
        partition_values = {
            part: (part.period, text(part.location.split("/")[-2]))
            for part in partitions
        }
        partition_clauses = " ".join(
            f"PARTITION ({PERIOD_COLUMN} = {period}, _write = {write_id}) LOCATION {text(part.location)}"
            for part, (period, write_id) in partition_values.items()
        )
        if partition_clauses:
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition_clauses}")

        properties = self._properties | spec.all_properties() | dict(tags)
        if self.has(spec.name):
            existing_properties = self.properties_of(spec.name).items()
            properties = {
                k: v for k, v in existing_properties if not k.startswith("view.")
            } | properties
            if self.spark.catalog.getTable(view).tableType == "EXTERNAL":
                self.spark.sql(f"DROP TABLE {view}")
        column_names = [*schema.names, PERIOD_COLUMN]
        predicates = (
            f"{PERIOD_COLUMN} = {period} AND _write = {write_id}"
            for period, write_id in partition_values.values()
        )
        self._create_schema()
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} "
            f"({', '.join(identifier(name) + _format_comment_clause(name, spec) for name in column_names)}) "
            f"COMMENT {text(spec.comment)} TBLPROPERTIES ({_format_properties(properties)}) "
            f"AS SELECT {', '.join(map(identifier, column_names))} FROM {table} "
            f"WHERE {' OR '.join(predicates) or 'false'}"
        )

    def _create_schema(self) -> None:
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.name} LOCATION {text(self._location)}"
        )

    def _switch(
        self,
        spec: TableSpec,
        existing_schema: StructType,
        schema: StructType,
        location: str,
        properties: Mapping[str, Any],
    ) -> None:
        alter_table = f"ALTER TABLE {self.qualify(spec.name)}"
        if new_fields := schema.fields[len(existing_schema) :]:
            self.spark.sql(f"{alter_table} ADD COLUMNS ({_columns(new_fields, spec)})")
        self.spark.sql(f"{alter_table} SET LOCATION {text(location)}")
        table_properties = {**properties, "comment": spec.comment}
        self.spark.sql(
            f"{alter_table} SET TBLPROPERTIES ({_format_properties(table_properties)})"
        )
        for column in existing_schema:
            comment = spec.columns.get(column.name)
            if comment and comment != column.metadata.get("comment"):
                self.spark.sql(
                    f"{alter_table} ALTER {identifier(column.name)} COMMENT {text(comment)}"
                )


class Table(Dataset):
    """A dataset that publishes each new version to the catalog."""

    def __init__(
        self,
        namespace: Namespace,
        spec: TableSpec,
        folder: str,
        tags: Mapping[str, Any] | None = None,
        partition_years: int = 1,
    ):
        start_year_expr = (
            f"year({spec.partition_date}) div {partition_years} * {partition_years}"
        )
        period_expr = (
            f"int(coalesce({start_year_expr}, 0))" if spec.partition_date else None
        )
        super().__init__(namespace.spark, folder, tags, period_expr)
        self._namespace = namespace
        self._spec = spec

    def publish(self) -> None:
        """Publish the current version to the catalog after a write that skipped publishing."""
        self._committed(self.versions.get())

    def _committed(self, version: Version) -> None:
        spec = self._spec
        schema = get_schema(version)
        tags = version.summary()
        if version.location:
            self._namespace.register(spec, schema, version.location, tags)
        else:
            folder = self.versions.folder
            self._namespace.register_periods(
                spec, schema, folder, get_partitions(version), tags
            )


def _columns(fields: Sequence[StructField], spec: TableSpec) -> str:
    return ", ".join(
        f"{identifier(column.name)} {column.dataType.simpleString()}{_format_comment_clause(column.name, spec)}"
        for column in fields
    )


def _format_comment_clause(column: str, spec: TableSpec) -> str:
    return f" COMMENT {text(spec.columns[column])}" if column in spec.columns else ""


def _format_properties(properties: Mapping[str, Any]) -> str:
    return ", ".join(
        f"{text(name)} = {text('' if value is None else value)}"
        for name, value in properties.items()
    )
