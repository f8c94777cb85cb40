"""Store token ids in seekable Zstandard shards with random access to individual documents.

A shard has one frame per document, holding its token ids as little-endian 16-bit integers, or
32-bit if the vocabulary requires it. The shard metadata records that dtype and the document ids.
A Parquet manifest lists the shards and their token offsets in the corpus.

Every task attempt writes unique file names, and only shards in the manifest are committed. The
manifest is written last, so lost executors and speculative tasks can leave orphan files behind
but never an incorrect or partial corpus.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.functions import named
from touchline.llm.frames import quoted_col, map_blocks, clean_text_col
from touchline.llm.lots import with_salt
from touchline.llm.seekable import FrameReader, FrameWriter
from touchline.llm.tokens import TOKEN_BLOCK_BYTES, TokenizerConfig
from touchline.operators.asof import asof_join
from touchline.operators.history import History
from touchline.operators.lookup import lookup_join
from touchline.session import materialize, distribute_library
from touchline.storage.files import FileStore

MAX_SHARD_TOKENS = 64 * 1024**2
MAX_SHARD_DOCUMENTS = 256 * 1024
READ_BATCH_TOKENS = 1024**2

SHARD_DDL = "part int, shard int, file string, first_id long, last_id long, n_documents long, n_tokens long"
DOCUMENT_DDL = "doc_id long, start long, n_tokens long, ids binary"

Document = tuple[int | None, np.ndarray]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_config: TokenizerConfig,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_tokens: int = MAX_SHARD_TOKENS,
    level: int = 1,
) -> DataFrame:
    """Write tokenized documents in ascending document id order and return the shard manifest.

    `folder` must be accessible to both Spark and pyarrow, and must not already contain a manifest.
    A null or empty text produces only the EOS token, and no text is truncated. Null ids sort
    first. Rows with duplicate ids are all written, ordered by text, or by salt first if the id has
    thousands of rows. Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if FileStore(spark, folder).has_folder("manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    folder = FileStore(spark, folder).uri()

    def write_shards(blocks: Iterator[pa.RecordBatch]) -> Iterator[list[list]]:
        dtype = "<u2" if tokenizer_config.largest_id() < 2**16 else "<u4"
        documents = tokenizer_config.documents(blocks)
        partition_id = TaskContext.get().partitionId()
        for shard_id, first_doc in enumerate(documents):
            file = (
                f"tokens-{partition_id:06d}-{shard_id:04d}-{uuid.uuid4().hex[:12]}.zst"
            )
            remaining_docs = chain([first_doc], documents)
            shard_stats = _write_shard(
                folder, file, remaining_docs, dtype, shard_tokens, level
            )
            yield [[value] for value in (partition_id, shard_id, file, *shard_stats)]

    input_df = docs.select(
        quoted_col(id_col).cast("long").alias("doc_id"),
        clean_text_col(text_col).alias("text"),
    )
    # Keep the text out of the range partitioning keys, which Spark samples to the driver.
    partitioned_df = with_salt(input_df).repartitionByRange("doc_id", "lot")
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "lot", "text")
    shards = materialize(
        map_blocks(sorted_df, write_shards, SHARD_DDL, TOKEN_BLOCK_BYTES)
    )
    shard_history = History.of(
        shards.withColumn("corpus", lit(0)), ["corpus"], ["part", "shard"]
    )
    shard_history.running({"start": "n_tokens"}).rows.drop("corpus").write.parquet(
        f"{folder}/manifest"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard with its document id range and `start`, its global token offset."""
    return spark.read.schema(f"{SHARD_DDL}, start long").parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, requested_ids: DataFrame | None = None
) -> DataFrame:
    """Read all documents, or only those listed in the `doc_id` column of `requested_ids`.

    Returns `doc_id`, `start` (the global token offset), `n_tokens` and `ids`, as little-endian
    unsigned 32-bit integers. Only the requested frames are fetched, and a checksum mismatch fails
    the read. Null, unknown and duplicate entries in `requested_ids` are ignored.
    """
    distribute_library(spark)
    folder = FileStore(spark, folder).uri()
    manifest = read_manifest(spark, folder)
    arrow_schema = to_arrow_schema(StructType.fromDDL(DOCUMENT_DDL))

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            for columns in _read_shard(
                folder, shard["file"], shard["start"], shard.get("wanted")
            ):
                yield pa.record_batch(columns, schema=arrow_schema)

    shards = (
        manifest
        if requested_ids is None
        else _find_shards_for_ids(requested_ids, manifest)
    )
    # Set the partition count explicitly, or Spark would coalesce the few small rows into one task.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return shards.repartition(n_partitions).mapInArrow(read_shards, DOCUMENT_DDL)


def _find_shards_for_ids(requested_ids: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the shards whose range covers a requested id, with those ids in bounded-size lists."""
    ids = (
        requested_ids.select(*named(corpus="0", doc_id="CAST(doc_id AS long)"))
        .dropna()
        .distinct()
    )
    shards = manifest.select("file", "start", "first_id", "last_id")
    # An id can be in the last shard whose `first_id` is lower, or in any shard that starts with it.
    lower_bounds = shards.select(
        "*", *named(corpus="0", begin=f"coalesce(first_id, {-(2**63)}L)")
    )
    asof_matches = asof_join(
        ids, lower_bounds, ["corpus"], "doc_id", "begin", "start", inclusive=False
    )
    first_id_matches = lookup_join(
        shards, ids.select("doc_id"), {"doc_id": "first_id"}, how="semi"
    )
    matches = (
        asof_matches.where("doc_id <= last_id")
        .select("file", "start", "doc_id")
        .union(first_id_matches.select("file", "start", "first_id"))
    )
    bucket_counts = matches.groupBy("file").agg(
        *named(lists=f"ceil(count(*) / {MAX_SHARD_DOCUMENTS})")
    )
    return (
        lookup_join(matches, bucket_counts, ["file"])
        .groupBy("file", "start", *named(list="pmod(xxhash64(doc_id), lists)"))
        .agg(*named(wanted="collect_list(doc_id)"))
    )


def _write_shard(
    folder: str,
    file: str,
    documents: Iterable[Document],
    dtype: str,
    max_tokens: int,
    level: int,
) -> tuple[int | None, int | None, int, int]:
    """Fill one shard; return its first and last document ids, document count and token count."""
    fs, path = _resolve_filesystem(folder)
    fs.create_dir(path)
    doc_ids, n_tokens = [], 0
    with fs.open_output_stream(
        f"{path}/{file}", compression=None, buffer_size=2**20
    ) as out:
        writer = FrameWriter(out, level)
        for doc_id, token_ids in documents:
            writer.add(token_ids.astype(dtype).tobytes())
            doc_ids.append(doc_id)
            n_tokens += len(token_ids)
            if n_tokens >= max_tokens or len(doc_ids) >= MAX_SHARD_DOCUMENTS:
                break
        writer.finish(json.dumps({"dtype": dtype, "doc_ids": doc_ids}).encode())
    return doc_ids[0], doc_ids[-1], len(doc_ids), n_tokens


def _read_shard(
    folder: str, file: str, shard_offset: int, requested_ids: list[int] | None
) -> Iterator[list]:
    fs, path = _resolve_filesystem(folder)
    with fs.open_input_file(f"{path}/{file}") as source:
        reader = FrameReader(source)
        metadata = json.loads(reader.note())
        doc_ids = pa.array(metadata["doc_ids"], pa.int64())
        dtype = np.dtype(metadata["dtype"])
        lengths = reader.sizes[: len(doc_ids)] // dtype.itemsize
        offsets = shard_offset + np.cumsum(lengths) - lengths
        id_filter = None if requested_ids is None else set(requested_ids)
        selected_frames = np.flatnonzero(
            [id_filter is None or doc_id in id_filter for doc_id in metadata["doc_ids"]]
        )
        batch_ids = np.cumsum(lengths[selected_frames]) // READ_BATCH_TOKENS
        for frames in np.split(selected_frames, np.flatnonzero(np.diff(batch_ids)) + 1):
            token_ids = [
                np.frombuffer(reader.frame(i), dtype).astype("<u4").tobytes()
                for i in frames
            ]
            yield [doc_ids.take(frames), offsets[frames], lengths[frames], token_ids]


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Return the filesystem and path for a Spark URI, adding the percent-encoding pyarrow needs."""
    return FileSystem.from_uri(quote(folder, safe=":/@"))
