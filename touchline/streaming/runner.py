"""Helpers for starting streaming queries that write micro-batches to tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from touchline.jobs.run import Run
from touchline.storage.catalog import TableSpec

# Without a watermark, state grows with the number of keys, so it must be stored on disk.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    run: Run,
    target: TableSpec,
    rows: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new and updated `rows` to `write_batch`.

    With a trigger `interval` such as '1 minute', the query runs until stopped; otherwise it
    processes the available data and terminates. The checkpoint is stored in the `target` table's
    folder so that the two stay in sync when moved or restored.
    """
    writer = (
        rows.writeStream.outputMode("update")
        .option(
            "checkpointLocation", run.folder(target.layer, target.name, "_checkpoint")
        )
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .foreachBatch(write_batch)
    )
    # A query copies the session config when it starts, so the defaults can be unset afterwards.
    conf = run.spark.conf
    missing_keys = [key for key in STATE_STORE_DEFAULTS if conf.get(key, None) is None]
    try:
        for key in missing_keys:
            conf.set(key, STATE_STORE_DEFAULTS[key])
        return writer.start()
    finally:
        for key in missing_keys:
            conf.unset(key)


def start_upserts(
    run: Run, target: TableSpec, changes_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert a streaming aggregation into a keyed table, deleting rows marked `removed`."""
    if "removed" not in changes_df.columns:
        changes_df = changes_df.selectExpr("*", "false AS removed")
    return start(
        run,
        target,
        changes_df,
        run.keyed_table(target, changes_df.schema).upsert,
        interval,
    )
