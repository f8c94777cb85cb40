"""Point-in-time (as-of) joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from touchline.functions import named
from touchline.operators.history import History
from touchline.operators.stacking import union_by_name


def asof_join(
    probes_df: DataFrame,
    facts_df: DataFrame,
    keys: Sequence[str],
    probe_time: str,
    fact_time: str,
    tie_break: str,
    inclusive: bool = True,
) -> DataFrame:
    """Add to each probe row the non-key columns of its key's latest fact as of `probe_time`.

    Facts at exactly the probe time match only if `inclusive`. Ties on time go to the greatest
    `tie_break`. All probe rows are kept; those with a null key or time, or with no matching fact,
    get nulls. Apart from the join keys, the two sides must not share column names.

    Probes and facts are unioned into one timeline per key and the last fact is forward-filled, so
    cost scales with their combined row count. A join would pair each probe with every earlier fact.
    """
    fact_columns = ", ".join(
        column for column in facts_df.columns if column not in keys
    )
    not_null_condition = " AND ".join(
        f"{column} IS NOT NULL" for column in (*keys, fact_time)
    )
    fact_events_df = facts_df.filter(not_null_condition).select(
        *keys,
        *named(
            _time=fact_time, _turn="0", _tie=tie_break, _fact=f"struct({fact_columns})"
        ),
    )
    # The hash orders probes with the same key and time, so they can also be range-partitioned.
    probe_events_df = probes_df.select(
        "*",
        *named(
            _time=probe_time,
            _turn="1" if inclusive else "-1",
            _spread=f"xxhash64({', '.join(probes_df.columns)})",
        ),
    )
    timeline = History.of(
        union_by_name([probe_events_df, fact_events_df]),
        keys,
        order=["_time", "_turn", "_tie", "_spread"],
    )
    filled_df = timeline.running(latest={"_found": "_fact"}).rows.filter("_turn <> 0")
    return filled_df.select(*probes_df.columns, "_found.*")
