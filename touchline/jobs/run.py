"""Run context for one or more jobs: run ID, storage access and stage status records."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from touchline.config import JobConfig
from touchline.functions import instant, named
from touchline.plans.freshness import freshness
from touchline.session import get_shared_dir
from touchline.sources.tables import TableReader
from touchline.storage.catalog import Namespace, Table, TableSpec
from touchline.storage.datasets import Dataset
from touchline.storage.increments import AppendTable, KeyedTable
from touchline.storage.versions import VersionLog

log = logging.getLogger(__name__)

SUCCESS = "SUCCESS"
FAILED = "FAILED"
SKIPPED = "SKIPPED"


@dataclass(frozen=True)
class StageStatus:
    """Stage result reported to the orchestrator. `violations` lists the reasons for a failure."""

    run_id: str
    stage: str
    status: str
    rows_in: int | None = None
    rows_out: int | None = None
    violations: list[str] = field(default_factory=list)
    details: dict[str, Any] = field(default_factory=dict)

    @property
    def succeeded(self) -> bool:
        """Whether the stage succeeded, allowing downstream stages to run."""
        return self.status == SUCCESS


class Run:
    """Execution context for jobs. To resume a stopped run, pass its `run_id` again."""

    def __init__(
        self,
        spark: SparkSession,
        config: JobConfig,
        run_id: str | None = None,
        now: datetime | None = None,
    ):
        self.spark = spark
        self.config = config
        self.run_id = run_id or uuid.uuid4().hex
        self.now = (now or datetime.now(UTC)).astimezone(UTC)
        self.catalog = Namespace(
            spark,
            config.catalog,
            f"{config.schema}_{config.environment}",
            self.folder("catalog"),
            {"environment": config.environment},
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Run:
        """Create a dev run with a new schema and a new root in the cluster's shared directory."""
        name = f"touchline_{uuid.uuid4().hex[:12]}"
        return cls(
            spark, JobConfig(root=f"{get_shared_dir(spark)}/{name}", schema=name)
        )

    def folder(self, *parts: str) -> str:
        """Return a directory path under `<root>/<environment>`."""
        return "/".join([self.config.root.rstrip("/"), self.config.environment, *parts])

    def dataset(self, layer: str, name: str) -> Dataset:
        """Return a stored dataset. Writing to it does not update the catalog."""
        return Dataset(self.spark, self.folder(layer, name), self._tags())

    def table(self, spec: TableSpec, **tags: Any) -> Table:
        """Return a stored dataset that is published as a catalog table."""
        folder = self.folder(spec.layer, spec.name)
        return Table(
            self.catalog, spec, folder, self._tags() | tags, self.config.partition_years
        )

    def append_table(
        self, spec: TableSpec, schema: StructType | None = None
    ) -> AppendTable:
        """Return an append-only catalog table. `schema` is required for a new table."""
        folder = self.folder(spec.layer, spec.name)
        return AppendTable(
            self.catalog, spec, folder, schema, self.config.stream_buckets
        )

    def keyed_table(
        self, spec: TableSpec, schema: StructType | None = None
    ) -> KeyedTable:
        """Return a catalog table for streaming upserts. `schema` is required for a new table."""
        folder = self.folder(spec.layer, spec.name)
        return KeyedTable(
            self.catalog, spec, folder, schema, self.config.stream_buckets
        )

    def reader(self, layer: str) -> TableReader:
        """Return a function that reads the current version of a dataset in `layer` by name."""
        return lambda name: self.dataset(layer, name).read()

    def stamped(self, df: DataFrame) -> DataFrame:
        """Add the run timestamp as a `processed_at` column."""
        return df.select("*", *named(processed_at=instant(self.now)))

    def check_freshness(self, source: str, df: DataFrame, loaded_at: str) -> Row:
        """Return a source's `staleness_hours` and the `action` to take in this environment."""
        config = self.config
        freshness_df = freshness(
            df, loaded_at, [self.now], [config.environment], config.freshness_hours
        )
        result = freshness_df.select("staleness_hours", "action").first()
        if result.action != "proceed":
            log.warning(
                "%s is empty or stale: %s hours old", source, result.staleness_hours
            )
        return result

    def finish(
        self,
        stage: str,
        rows_in: int | None = None,
        rows_out: int | None = None,
        violations: Sequence[str] = (),
        **details: Any,
    ) -> StageStatus:
        """Record a stage's final status. Any violation marks it as failed."""
        status = FAILED if violations else SUCCESS
        return self._emit(
            StageStatus(
                self.run_id, stage, status, rows_in, rows_out, list(violations), details
            )
        )

    def skip(self, stage: str) -> StageStatus:
        """Record that a stage was skipped because an upstream stage failed."""
        return self._emit(StageStatus(self.run_id, stage, SKIPPED))

    def last_status(self, stage: str) -> StageStatus | None:
        """Return a stage's latest status record across all runs."""
        record = self._status_log(stage).latest()
        return StageStatus(**record.details) if record else None

    def _emit(self, status: StageStatus) -> StageStatus:
        self._status_log(status.stage).commit("status", **asdict(status))
        log.log(
            logging.INFO if status.succeeded else logging.ERROR,
            json.dumps(asdict(status)),
        )
        return status

    def _status_log(self, stage: str) -> VersionLog:
        return VersionLog(self.spark, self.folder("status", stage))

    def _tags(self) -> dict[str, Any]:
        mode = self.config.refresh_mode
        return {
            "run_id": self.run_id,
            "run_time": self.now.isoformat(),
            "refresh_mode": mode,
        }


Stages = Mapping[str, Callable[[Run], StageStatus]]


def run_stages(run: Run, stages: Stages) -> list[StageStatus]:
    """Run stages in order, each only if all previous stages succeeded.

    A resumed run starts at its first incomplete stage. An exception is recorded as a stage
    failure and then re-raised.
    """
    statuses: list[StageStatus] = []
    resuming = True
    for stage, job in stages.items():
        last_status = run.last_status(stage) if resuming else None
        resuming = (
            last_status is not None
            and last_status.run_id == run.run_id
            and last_status.succeeded
        )
        if resuming:
            statuses.append(last_status)
        elif all(status.succeeded for status in statuses):
            try:
                statuses.append(job(run))
            except Exception as error:
                run.finish(stage, violations=[f"error: {type(error).__name__}"])
                raise
        else:
            statuses.append(run.skip(stage))
    return statuses


def format_failed_checks(report_df: DataFrame) -> list[str]:
    """Format each failed row of a check report as 'dataset.check: observed'."""
    failures = report_df.filter("NOT passed").drop("passed").collect()
    return sorted(f"{'.'.join(names)}: {observed}" for *names, observed in failures)
