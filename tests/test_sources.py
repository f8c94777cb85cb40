"""Test parsing of CSV lines, CSV files and request payloads. All malformed input is synthetic."""

from __future__ import annotations

import hashlib
from datetime import date

import pytest

from tests.support import (
    HEADER,
    INGESTED_AT,
    index_by_key,
    csv_line,
    make_delivery,
    match,
    table,
    to_sorted_tuples,
)
from touchline.sources import match_lines
from touchline.sources.csv_files import read_lines
from touchline.sources.requests import extract_request_records
from touchline.sources.schemas import SCHEMAS


def make_match_line(**overrides) -> str:
    return csv_line({**match("M1", "A", "B", 2, 1), "key_id": 1, **overrides})


WELL_FORMED_LINES = {
    "plain": make_match_line(),
    "quoted comma and escapes": make_match_line(
        stadium_name=r'"Bowl, \"The Kettle\" \\ East"'
    ),
    "all empty": "," * 36,
    "implausible score": make_match_line(home_team_score=-99),
    "largest key": make_match_line(key_id=2**63 - 1),
    "many commas inside quotes": make_match_line(stadium_name='"' + "," * 30_000 + '"'),
}
MALFORMED_LINES = {
    "cut short": make_match_line()[:30],
    "one field too many": make_match_line() + ",",
    "unquoted comma": make_match_line(stadium_name="Bowl, East"),
    "header again": HEADER,
    "word for a number": make_match_line(home_team_score="two"),
    "fraction": make_match_line(home_team_score="1.5"),
    "overflow": make_match_line(extra_time=2**31),
    "impossible date": make_match_line(match_date="2001-02-29"),
    "other date format": make_match_line(match_date="2001-2-3"),
    "five-digit year": make_match_line(match_date="+12001-02-03"),
    "tab only": "\t",
    "thousands of fields": "," * 30_000,
}


@pytest.fixture(scope="module")
def parsed(spark):
    lines = make_delivery(
        [*WELL_FORMED_LINES.values(), "", "   ", *MALFORMED_LINES.values()]
    )
    return match_lines.parse_lines(table(spark, "match_csv_lines", lines))


def test_declared_schemas_match_parquet_schemas(spark, test_data):
    for name, schema in SCHEMAS.items():
        assert (
            spark.read.parquet(str(test_data / "sf0.001" / f"{name}.parquet")).schema
            == schema
        )


def test_every_data_line_is_either_loaded_or_quarantined_unchanged(parsed):
    quarantined = match_lines.build_quarantine_rows(parsed).orderBy("line_no").collect()
    assert [row.corrupt_record for row in quarantined] == list(MALFORMED_LINES.values())
    assert match_lines.build_bronze_rows(parsed, "batch").count() == len(
        WELL_FORMED_LINES
    )


def test_bronze_rows_have_typed_columns_and_lineage_metadata(parsed):
    plain_row, quoted_row, empty_row, *_, long_row = (
        match_lines.build_bronze_rows(parsed, "b").sort("line_id").collect()
    )
    assert (plain_row.match_date, plain_row.home_team_score, plain_row.draw) == (
        date(2000, 1, 1),
        2,
        None,
    )
    assert (plain_row.source_file, plain_row.batch_id) == ("a.csv", "b")
    assert plain_row.ingested_at.timestamp() == INGESTED_AT.timestamp()
    assert quoted_row.stadium_name == 'Bowl, "The Kettle" \\ East'
    assert long_row.stadium_name == "," * 30_000
    for row, name in ((plain_row, "plain"), (empty_row, "all empty")):
        assert (
            row.row_hash
            == hashlib.md5(
                WELL_FORMED_LINES[name].replace(",", "|").encode()
            ).hexdigest()
        )


def test_malformed_lines_retain_parseable_fields(parsed):
    row = index_by_key(parsed, "line_text")[MALFORMED_LINES["word for a number"]]
    assert (row.match_id, row.home_team_score, row.away_team_score) == ("M1", None, 1)


def test_detects_header_drift(spark):
    headers = {
        "same": HEADER,
        "quoted": HEADER.replace("match_id", '"match_id"'),
        "repeated": HEADER + ",key_id",
        "swapped": HEADER.replace("stadium_name,city_name", "city_name,stadium_name"),
        "renamed": HEADER.replace(",result,", ',Result,"a,b", draw,'),
        "blank": "",
        "absent": None,
    }
    lines = [
        row
        for file, header in headers.items()
        for row in make_delivery(["x"], file, header)
    ]
    drift = index_by_key(
        match_lines.detect_header_drift(table(spark, "match_csv_lines", lines)),
        "source_file",
    )
    all_columns = ",".join(sorted(HEADER.split(",")))
    assert {file: row[1:] for file, row in drift.items()} == {
        "same": ("", "", False, "PASS"),
        "quoted": ("", "", False, "PASS"),
        "repeated": ("", "", False, "PASS"),
        "swapped": ("", "", True, "WARN"),
        "renamed": ("result", " draw,Result,a,b", False, "WARN"),
        "blank": (all_columns, "", False, "WARN"),
        "absent": (all_columns, "", False, "WARN"),
    }


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": 300, "spark.sql.files.openCostInBytes": 0}
    )
    contents = {
        "a.csv": [f"a{n}" * (n % 4) for n in range(400)],
        "b.csv": ["one", "two"],
    }
    for name, file_lines in contents.items():
        (tmp_path / name).write_text("\n".join(file_lines) + "\n")
    lines = read_lines(spark, str(tmp_path)).orderBy("line_id").collect()
    assert [(row.source_file[-5:], row.line_no, row.line_text) for row in lines] == [
        (name, n, text)
        for name, file_lines in contents.items()
        for n, text in enumerate(file_lines, start=1)
    ]
    assert len({row.line_id for row in lines}) == len(lines)


MALFORMED_PAYLOAD_ROWS = [(0, None, None, "malformed")]
PAYLOAD_CASES = [
    (
        '{"dataframe_records": [{"b": 2e0, "a": 1, "note": "x"}]}',
        [(1, 1.0, 2.0, "scored")],
    ),
    (
        '{"dataframe_records": [{"a": "1", "b": 2}, {"a": true, "b": null}, {"A": 1, "b": 0.1}]}',
        [
            (1, None, 2.0, "invalid"),
            (2, None, None, "invalid"),
            (3, None, 0.1, "invalid"),
        ],
    ),
    (
        r'{"dataframe_records": [null, 3, "{\"a\": 1, \"b\": 2}"]}',
        [(n, None, None, "invalid") for n in (1, 2, 3)],
    ),
    ('{"dataframe_records": []}', []),
    (None, MALFORMED_PAYLOAD_ROWS),
    ("", MALFORMED_PAYLOAD_ROWS),
    ('{"dataframe_records": [{"a": 1, "b"', MALFORMED_PAYLOAD_ROWS),
    ('{"dataframe_records": [{"a": 1, "b": 2}', MALFORMED_PAYLOAD_ROWS),
    ('{"dataframe_records": []} and more', MALFORMED_PAYLOAD_ROWS),
    ('{"dataframe_records": []}]', MALFORMED_PAYLOAD_ROWS),
    ("{'dataframe_records': []}", MALFORMED_PAYLOAD_ROWS),
    ('{"dataframe_records": {"a": 1, "b": 2}}', MALFORMED_PAYLOAD_ROWS),
    ('[{"dataframe_records": []}]', MALFORMED_PAYLOAD_ROWS),
    ('{"inputs": [{"a": 1, "b": 2}]}', MALFORMED_PAYLOAD_ROWS),
    ('{"dataframe_records": [{"a": NaN, "b": 2}]}', MALFORMED_PAYLOAD_ROWS),
    (
        '{"dataframe_records": [{"a": 1e999, "b": -0}]}',
        [(1, float("inf"), 0.0, "scored")],
    ),
]


def test_request_records_accept_only_json_numbers(spark):
    request_rows = [
        {"request_id": n, "payload": payload}
        for n, (payload, _) in enumerate(PAYLOAD_CASES)
    ]
    records_df = extract_request_records(
        table(spark, "scoring_requests", request_rows), ["a", "b"]
    )
    assert to_sorted_tuples(
        records_df, "request_id", "record_no", "a", "b", "status"
    ) == [(n, *row) for n, (_, rows) in enumerate(PAYLOAD_CASES) for row in rows]
