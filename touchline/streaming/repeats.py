"""Streaming deduplication."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on the non-null column `key`, however late duplicates arrive.

    Spark's streaming deduplication shuffles every duplicate to the task that owns the key. Each
    Arrow batch is therefore deduplicated before the shuffle, so a producer that keeps resending
    one row can't overload that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch[key].to_numpy(zero_copy_only=False), return_index=True
            )
            yield (
                batch
                if len(first_indices) == batch.num_rows
                else batch.take(first_indices)
            )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )
