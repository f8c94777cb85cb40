"""Look-back window functions that stay parallel under key skew.

A plain window sorts each key's rows in one task. `History` does that for ordinary keys, and
range-partitions each hot key into consecutive slices processed by different tasks. The state a
slice needs from earlier slices (a total, a last value, a few trailing rows) is small and is carried
over exactly, so the result never depends on the slice boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, explode, spark_partition_id, xxhash64

from touchline.functions import named
from touchline.operators.lookup import lookup_join
from touchline.operators.stacking import union_by_name
from touchline.session import materialize

HOT_KEY_ROWS_SETTING = "spark.touchline.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
# Slices are hash-partitioned across tasks, which balances load only if there are many of them.
MIN_SLICES_PER_KEY = 4
MAX_SLICES_PER_PARTITION = 8

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class History:
    """Rows ordered per key, with window aggregates that cover preceding rows only.

    `ordinary` and `sliced` hold the rows of ordinary and hot keys, with the aggregates added so
    far. `stored_slices` holds the materialized hot-key rows without those aggregates.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    ordinary: DataFrame
    sliced: DataFrame | None = None
    stored_slices: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> History:
        """Build a history of `df` per key, sorted by `order`, which should be unique within a key.

        Eagerly counts rows per key. Keys above `spark.touchline.hotKeyRows` are sliced, at most
        as many as there are shuffle partitions: any further key fits an average-sized partition.
        """
        conf = df.sparkSession.conf
        num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
        hot_key_threshold = int(
            conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
        )

        key_hash = xxhash64(*keys)
        hot_keys_df = (
            df.groupBy(key_hash).count().filter(f"count > {hot_key_threshold}")
        )
        hot_key_counts = dict(hot_keys_df.orderBy(desc("count")).take(num_partitions))
        if not hot_key_counts:
            return cls(tuple(keys), tuple(order), df)

        is_hot = key_hash.isin(*hot_key_counts)
        target_slices = (
            MIN_SLICES_PER_KEY
            * sum(hot_key_counts.values())
            // max(hot_key_threshold, 1)
        )
        num_slices = min(target_slices, MAX_SLICES_PER_PARTITION * num_partitions)
        partitioned_df = df.filter(is_hot).repartitionByRange(num_slices, *keys, *order)
        # Range bounds are sampled, so materialize the slice IDs before anything relies on them.
        sliced_df = materialize(
            partitioned_df.withColumn("_slice", spark_partition_id())
        )
        return cls(tuple(keys), tuple(order), df.filter(~is_hot), sliced_df, sliced_df)

    @property
    def rows(self) -> DataFrame:
        """The input rows with all the columns added so far."""
        if self.sliced is None:
            return self.ordinary
        return self.ordinary.unionByName(self.sliced.drop("_slice"))

    def running(
        self,
        totals: Mapping[str, str] | None = None,
        latest: Mapping[str, str] | None = None,
    ) -> History:
        """Add running aggregates over all preceding rows of the key.

        `totals` are sums of expressions, 0 in a key's first row. `latest` are the most recent
        non-null values of expressions, or null if there is none yet.
        """
        totals, latest = totals or {}, latest or {}
        key_window = _window_clause(self.keys, self.order, _PRECEDING_ROWS_FRAME)
        return replace(
            self,
            ordinary=self.ordinary.select(
                "*", *named(**_running_aggregates(totals, latest, key_window))
            ),
            sliced=(
                None if self.sliced is None else self._running_in_slices(totals, latest)
            ),
        )

    def trailing(self, sums: Mapping[str, tuple[str, int]]) -> History:
        """Add rolling sums over preceding rows, each given as (expression, window size in rows).

        The sums are null in a key's first row. Expressions may reference only the input columns.
        """

        def add_rolling_sums(df: DataFrame, keys: Sequence[str]) -> DataFrame:
            columns = {
                name: f"sum({expr}) "
                + _window_clause(
                    keys,
                    self.order,
                    f"ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING",
                )
                for name, (expr, window_size) in sums.items()
            }
            return df.select("*", *named(**columns))

        sliced_df = None
        if self.sliced is not None:
            padded_df = self._with_lead_in(
                max(window_size for _, window_size in sums.values())
            )
            sliced_df = (
                add_rolling_sums(padded_df, self._slice_keys)
                .filter("NOT _lead_in")
                .drop("_lead_in")
            )
        return replace(
            self, ordinary=add_rolling_sums(self.ordinary, self.keys), sliced=sliced_df
        )

    def rows_in_force(self, cutoff_condition: str) -> DataFrame:
        """Return `rows`, excluding those superseded by a next row that meets `cutoff_condition`.

        An as-of lookup after the cutoff gives the same result as on the full history. The last
        row of a slice is always kept, since its successor is in another task.
        """

        def drop_superseded(df: DataFrame, keys: Sequence[str]) -> DataFrame:
            flagged_df = df.select(
                "*",
                *named(
                    _over=f"lead({cutoff_condition}) {_window_clause(keys, self.order)}"
                ),
            )
            return flagged_df.filter("_over IS NOT TRUE").drop("_over")

        sliced_df = (
            None
            if self.sliced is None
            else drop_superseded(self.sliced, self._slice_keys)
        )
        return replace(
            self, ordinary=drop_superseded(self.ordinary, self.keys), sliced=sliced_df
        ).rows

    @property
    def _slice_keys(self) -> tuple[str, ...]:
        return (*self.keys, "_slice")

    def _running_in_slices(
        self, totals: Mapping[str, str], latest: Mapping[str, str]
    ) -> DataFrame:
        """Compute running aggregates per slice, seeded with the final state of earlier slices."""
        sort_key = f"struct({', '.join(self.order)})"
        slice_aggs_df = self.sliced.groupBy(*self._slice_keys).agg(
            *named(**{name: f"sum({expr})" for name, expr in totals.items()}),
            *named(
                **{
                    name: f"max_by({expr}, {sort_key}) FILTER (WHERE {expr} IS NOT NULL)"
                    for name, expr in latest.items()
                }
            ),
        )
        opening_exprs = _running_aggregates(
            {f"_opening_{name}": name for name in totals},
            {f"_opening_{name}": name for name in latest},
            _window_clause(self.keys, ["_slice"], _PRECEDING_ROWS_FRAME),
        )
        opening_state_df = slice_aggs_df.select(
            *self._slice_keys, *named(**opening_exprs)
        )

        local_exprs = _running_aggregates(
            totals,
            latest,
            _window_clause(self._slice_keys, self.order, _PRECEDING_ROWS_FRAME),
        )
        running_exprs = {
            name: f"{local_exprs[name]} + _opening_{name}" for name in totals
        }
        running_exprs |= {
            name: f"coalesce({local_exprs[name]}, _opening_{name})" for name in latest
        }
        # Safe to broadcast: one row per key and slice, bounded by the shuffle partition count.
        joined_df = lookup_join(
            self.sliced, broadcast(opening_state_df), self._slice_keys, match_nulls=True
        )
        return joined_df.select(*self.sliced.columns, *named(**running_exprs))

    def _with_lead_in(self, lookback: int) -> DataFrame:
        """Pad each slice with copies of the preceding `lookback` rows, flagged as `_lead_in`."""
        descending_order = [f"{column} DESC" for column in self.order]
        reverse_row_number = (
            f"row_number() {_window_clause(self._slice_keys, descending_order)}"
        )
        stored_df = self.stored_slices
        tails_df = stored_df.select("*", *named(_from_end=reverse_row_number)).filter(
            f"_from_end <= {lookback}"
        )

        following_window = _window_clause(
            self.keys, self.order, f"ROWS BETWEEN 1 FOLLOWING AND {lookback} FOLLOWING"
        )
        overlap_df = (
            tails_df.select(
                "*",
                *named(
                    _readers=f"array_remove(collect_set(_slice) {following_window}, _slice)"
                ),
            )
            .withColumn("_slice", explode("_readers"))
            .select(*stored_df.columns, *named(_lead_in="true"))
        )
        return union_by_name(
            [self.sliced.select("*", *named(_lead_in="false")), overlap_df]
        )


def _window_clause(keys: Sequence[str], order: Sequence[str], frame: str = "") -> str:
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)} {frame})"


def _running_aggregates(
    totals: Mapping[str, str], latest: Mapping[str, str], window: str
) -> dict[str, str]:
    sums = {name: f"coalesce(sum({expr}) {window}, 0)" for name, expr in totals.items()}
    return sums | {
        name: f"last({expr}, true) {window}" for name, expr in latest.items()
    }
