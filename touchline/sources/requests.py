"""Parse the JSON payloads of logged scoring requests to the outcome model.

Payloads are parsed with Python's `json` in Arrow batches because Spark's built-in JSON functions
can't validate them: they ignore trailing text, and return null for long strings and deeply nested
fields as well as for syntax errors.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from touchline.functions import first_match, named
from touchline.session import distribute_library

RECORDS_FIELD = "dataframe_records"


def parse_records(requests: DataFrame, features: Sequence[str] = ()) -> DataFrame:
    """Replace `payload` with `records`, which holds an array of `features` values per record.

    Features that aren't JSON numbers become null. `records` is null if the payload is malformed:
    null, invalid JSON or missing the records array. For duplicate keys, the last value is used.
    There is no size limit, but nesting too deep to parse (thousands of levels) raises an error.
    """
    distribute_library(requests.sparkSession)

    def parse_payloads(payloads: pa.Array) -> pa.Array:
        records = [_records(payload.as_py(), features) for payload in payloads]
        return pa.array(records, pa.list_(pa.list_(pa.float64())))

    records = arrow_udf(parse_payloads, "array<array<double>>")(
        col("payload").cast("binary")
    )
    return requests.withColumn("records", records).drop("payload")


def explode_records(parsed_requests: DataFrame, features: Sequence[str]) -> DataFrame:
    """Explode `parse_records` output to one row per record: `record_no`, `features` and `status`.

    The status is 'scored' if every feature is a JSON number, else 'invalid'. A malformed payload
    produces one row with `record_no` 0 and status 'malformed'; an empty array produces no rows.
    """
    passthrough_columns = parsed_requests.drop("records").columns
    exploded_records = parsed_requests.selectExpr(
        *passthrough_columns,
        "posexplode(coalesce(records, array(NULL))) AS (position, record)",
    )
    status_conditions = {
        "malformed": "record IS NULL",
        "invalid": "exists(record, value -> value IS NULL)",
    }
    return exploded_records.select(
        *passthrough_columns,
        *named(record_no="if(record IS NULL, 0, position + 1)"),
        *named(**{name: f"record[{i}]" for i, name in enumerate(features)}),
        *named(status=first_match(status_conditions, otherwise="scored")),
    )


def extract_request_records(requests: DataFrame, features: Sequence[str]) -> DataFrame:
    """Parse raw request payloads and explode them to one row per record."""
    return explode_records(parse_records(requests, features), features)


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


_STRICT_JSON_DECODER = json.JSONDecoder(
    parse_int=float, parse_constant=_reject_json_constant
)


def _records(
    payload: bytes | None, features: Sequence[str]
) -> list[list[float | None]] | None:
    try:
        body = _STRICT_JSON_DECODER.decode((payload or b"").decode())
    except ValueError:
        return None
    records = body.get(RECORDS_FIELD) if isinstance(body, dict) else None
    if not isinstance(records, list):
        return None
    record_dicts = (record if isinstance(record, dict) else {} for record in records)
    return [
        [v if isinstance(v, float) else None for v in map(r.get, features)]
        for r in record_dicts
    ]
