"""Read source CSV files as typed rows with an explicit schema, or as raw numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchline.functions import named
from touchline.operators.history import History
from touchline.operators.lookup import lookup_join
from touchline.session import materialize

# Upstream CSV format: comma-delimited, optional double quotes, backslash escapes and ISO dates.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "dateFormat": "yyyy-MM-dd",
    "enableDateTimeParsingFallback": "false",
}


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multiline: bool = False
) -> DataFrame:
    """Read CSV files with a header using `schema`. Values aren't trimmed; empty fields become null.

    Fields are mapped by position, so the read fails if a header doesn't list the schema's columns
    in order, a line has the wrong number of fields, or a value can't be parsed.
    Set `multiline` if quoted fields may contain line breaks; this prevents Spark from splitting a
    file across tasks.
    """
    reader = spark.read.schema(schema).options(**CSV_OPTIONS, mode="FAILFAST")
    return reader.csv(path, header=True, enforceSchema=False, multiLine=multiline)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of the files under `path` into the `match_csv_lines` table schema.

    `delivered_at` is the file's modification time. `line_id` is unique and increases with file
    name and line number. Large files are read in parallel blocks. Line numbers are derived from
    cumulative line counts per block, so only those counts need to be sorted.
    """
    raw_lines = materialize(
        spark.read.text(path).select(
            *named(
                source_file="_metadata.file_path",
                delivered_at="_metadata.file_modification_time",
                block="_metadata.file_block_start",
                serial="monotonically_increasing_id()",
                line_text="value",
            )
        )
    )
    block_counts = raw_lines.groupBy("source_file", "block").agg(
        *named(lines="count(*)", last_serial="max(serial)", delivery="0")
    )
    ordered_blocks = History.of(
        materialize(block_counts), ["delivery"], ["source_file", "block"]
    )
    block_end_offsets = ordered_blocks.running({"earlier_lines": "lines"}).rows.select(
        "source_file",
        "block",
        "last_serial",
        *named(
            last_line_no="sum(lines) OVER (PARTITION BY source_file ORDER BY block)",
            last_line_id="earlier_lines + lines",
        ),
    )
    return lookup_join(
        raw_lines, block_end_offsets, ["source_file", "block"]
    ).selectExpr(
        "last_line_id - (last_serial - serial) AS line_id",
        "source_file",
        "int(last_line_no - (last_serial - serial)) AS line_no",
        "delivered_at",
        "line_text",
    )
