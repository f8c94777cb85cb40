"""Configuration shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass

ENVIRONMENTS = ("dev", "staging", "prod")
REFRESH_MODES = ("full", "incremental")
FRESHNESS_HOURS = 168


@dataclass(frozen=True)
class JobConfig:
    """Storage, catalog and refresh settings for a job.

    root: shared storage directory for datasets, models, stream checkpoints and status records.
    environment: each has its own subdirectory and schema; only prod fails on stale sources.
    catalog, schema: tables are published as `<catalog>.<schema>_<environment>.<table>`.
    refresh_mode: whether the match gold tables are overwritten or upserted by key.
    freshness_hours: maximum age of a stage's source before it is considered stale.
    partition_years: number of years per partition in match-level tables.
    stream_buckets: number of hash partitions for the results stored by the form stream.
    """

    root: str
    environment: str = "dev"
    catalog: str = "spark_catalog"
    schema: str = "football"
    refresh_mode: str = "full"
    freshness_hours: int = FRESHNESS_HOURS
    partition_years: int = 10
    stream_buckets: int = 16

    def __post_init__(self) -> None:
        if self.environment not in ENVIRONMENTS:
            raise ValueError(f"environment must be one of {ENVIRONMENTS}")
        if self.refresh_mode not in REFRESH_MODES:
            raise ValueError(f"refresh_mode must be one of {REFRESH_MODES}")
        if self.freshness_hours < 0:
            raise ValueError("freshness_hours must not be negative")
        if min(self.partition_years, self.stream_buckets) < 1:
            raise ValueError("partition_years and stream_buckets must be positive")
