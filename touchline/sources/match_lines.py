"""Parsing, quarantine and header drift detection for raw match CSV lines.

Input rows originate from the `match_csv_lines` source. All functions except `write_landing_rows`
and `detect_header_drift` support both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, from_csv, inline
from pyspark.sql.types import LongType, StringType, StructType

from touchline.functions import first_match, named, text
from touchline.sources.csv_files import CSV_OPTIONS
from touchline.sources.schemas import MATCH_FILE_SCHEMA, SCHEMAS

MATCH_COLUMNS = tuple(MATCH_FILE_SCHEMA.names)
BRONZE_COLUMNS = (
    "line_id",
    *MATCH_COLUMNS,
    "ingested_at",
    "source_file",
    "batch_id",
    "row_hash",
)
WELL_FORMED_PARTITION = "malformed=false"
# Schema of ingested match versions. `line_id` identifies the source CSV line, if there was one.
HISTORY_SCHEMA = (
    StructType(list(SCHEMAS["match_records"]))
    .add("line_id", LongType())
    .add("row_hash", StringType())
)

_FIELD_PATTERN = r'(?:"(?:[^"\\]++|\\.)*+")?+[^,]*+'
# Spark's CSV parser aborts the whole job on a line with more fields than this.
_PARSER_FIELD_LIMIT = 20_480


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Filter out header lines and blank lines."""
    return lines.filter("line_no > 1 AND trim(line_text) <> ''")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into typed match columns and add a `malformed` flag.

    Fields map to columns by position. A line is malformed if it has the wrong number of fields
    or an unparseable number or date; its other fields keep their values.
    """
    schema_ddl = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in MATCH_FILE_SCHEMA
    )
    options = {**CSV_OPTIONS, "columnNameOfCorruptRecord": "_corrupt"}
    fields = from_csv(
        _truncate_extra_fields("line_text"), f"{schema_ddl}, _corrupt string", options
    )
    # Use a generator to parse each line once. With a projection, every filter would re-parse it.
    parsed_lines = filter_data_lines(lines).select("*", inline(array(fields)))
    year_out_of_range = "coalesce(year(match_date) NOT BETWEEN 1 AND 9999, false)"
    return parsed_lines.withColumns(
        {
            "malformed": expr(f"_corrupt IS NOT NULL OR {year_out_of_range}"),
            "match_date": expr(f"if({year_out_of_range}, NULL, match_date)"),
        }
    ).drop("_corrupt")


def filter_well_formed(parsed_lines: DataFrame) -> DataFrame:
    """Return the parsed lines that conform to the match schema."""
    return parsed_lines.filter("NOT malformed")


def build_landing_rows(parsed_lines: DataFrame, batch_id: str) -> DataFrame:
    """Prepare parsed lines for storage by adding lineage columns and a row hash. The raw text is
    retained only for malformed lines.

    Nulls are hashed as empty strings to preserve field positions, so rows that differ only in
    which field is null get different hashes.
    """
    hash_inputs = ", ".join(
        f"coalesce(string({column}), '')" for column in MATCH_COLUMNS
    )
    return parsed_lines.select(
        *("line_id", "source_file", "line_no", "malformed", *MATCH_COLUMNS),
        *named(
            ingested_at="delivered_at",
            batch_id=text(batch_id),
            row_hash=f"md5(concat_ws('|', {hash_inputs}))",
            line_text="if(malformed, line_text, NULL)",
        ),
    )


def write_landing_rows(rows: DataFrame, location: str) -> DataFrame:
    """Write landing rows and read them back. Well-formed rows go to `WELL_FORMED_PARTITION`."""
    rows.write.partitionBy("malformed").parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def build_bronze_rows(parsed_lines: DataFrame, batch_id: str) -> DataFrame:
    """Return the well-formed lines with their original values, lineage columns and row hash."""
    return filter_well_formed(build_landing_rows(parsed_lines, batch_id)).select(
        *BRONZE_COLUMNS
    )


def build_quarantine_rows(parsed_lines: DataFrame) -> DataFrame:
    """Return the raw text of each malformed line with its source file and line number."""
    return parsed_lines.filter("malformed").selectExpr(
        "line_id", "source_file", "line_no", "line_text AS corrupt_record"
    )


def detect_header_drift(lines: DataFrame) -> DataFrame:
    """Check each file's header against the match schema for missing, extra or reordered columns.

    Fields map to columns by position, so header drift means values may be in the wrong columns.
    """
    first_lines = (
        lines.filter("line_no = 1")
        .groupBy("source_file")
        .agg(*named(header="min_by(line_text, line_id)"))
    )
    headers = (
        lines.select("source_file").distinct().join(first_lines, "source_file", "left")
    )
    header_fields = (
        f"regexp_extract_all(concat(',', header), {text(f',({_FIELD_PATTERN})')})"
    )
    unquoted = r"""if(name RLIKE '^".*"$',
                      regexp_replace(substr(name, 2, length(name) - 2), r'\\(["\\])', '$1'),
                      name)"""
    header_diffs = headers.select(
        "source_file",
        *named(
            expected=f"array({', '.join(map(text, MATCH_COLUMNS))})",
            found=f"if(header <> '', transform({header_fields}, name -> {unquoted}), array())",
            missing="array_except(expected, found)",
            extra="array_except(found, expected)",
            reordered="array_intersect(found, expected) <> array_intersect(expected, found)",
        ),
    )
    matches_schema = "size(missing) = 0 AND size(extra) = 0 AND NOT reordered"
    return header_diffs.select(
        "source_file",
        *named(
            missing_columns="array_join(sort_array(missing), ',')",
            extra_columns="array_join(sort_array(extra), ',')",
            reordered="reordered",
            status=first_match({"PASS": matches_schema}, otherwise="WARN"),
        ),
    )


def _truncate_extra_fields(line_column: str) -> Column:
    """Truncate very long lines to the match fields plus one extra field.

    One extra field is enough to flag the line as malformed, and the rest map to no column.
    """
    leading_fields_pattern = (
        f"(?s)^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{len(MATCH_COLUMNS)}}}"
    )
    return expr(
        f"if(octet_length({line_column}) < {_PARSER_FIELD_LIMIT}, {line_column},"
        f" regexp_extract({line_column}, {text(leading_fields_pattern)}, 0))"
    )
