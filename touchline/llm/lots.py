"""Salt the document shuffle key so that a hot id or duplicated row cannot overload one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct, xxhash64

from touchline.functions import named
from touchline.llm.frames import filter_by_keys

LOT_ROWS = 4096


def with_salt(rows: DataFrame) -> DataFrame:
    """Add a salt column `lot` to (`doc_id`, `text`) rows, with at most `LOT_ROWS` per id and salt.

    Ids with at most `LOT_ROWS` rows get salt 0; null counts as an id. Hot ids are salted with a
    hash of the text. Exact duplicates are indistinguishable, so they are counted and regenerated in
    chunks, each with its own salt. Unlike a random salt, this is deterministic regardless of input
    partitioning or task retries.
    """
    key = struct("doc_id")
    default_salt = lit(0).cast("long")
    hot_keys = rows.groupBy("doc_id").count().filter(f"count > {LOT_ROWS}").select(key)
    if hot_keys.isEmpty():
        return rows.withColumn("lot", default_salt)

    # Without an explicit partition count, Spark would coalesce these few rows into one task
    # before the explode.
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_rows = (
        filter_by_keys(rows, key, hot_keys, "semi")
        .groupBy("doc_id", "text")
        .agg(*named(copies="count(*)"))
        .select("*", *named(dealt=f"explode(sequence(0, copies - 1, {LOT_ROWS}))"))
        .withColumn("lot", xxhash64("text", "dealt"))
        .repartition(n_partitions, "doc_id", "lot")
        .select(
            "*", *named(copy=f"explode(sequence(1, least(copies - dealt, {LOT_ROWS})))")
        )
        .select("doc_id", "text", "lot")
    )
    return (
        filter_by_keys(rows, key, hot_keys, "anti")
        .withColumn("lot", default_salt)
        .unionByName(salted_rows)
    )
