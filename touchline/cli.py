"""Run Touchline's jobs, streams and queries.

Jobs print one JSON status record per stage, and exit with code 1 unless all of them succeeded.
"""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields

from touchline.config import ENVIRONMENTS, REFRESH_MODES, JobConfig
from touchline.jobs import deliveries, match, outcome, player, team
from touchline.jobs.match_tables import BRONZE, GOLD
from touchline.jobs.run import Run, Stages, StageStatus, run_stages
from touchline.queries.catalogue import QUERIES
from touchline.session import build_session
from touchline.sources.csv_files import read_lines
from touchline.sources.tables import DEFAULT_BATCH_BYTES, read_table, read_table_stream
from touchline.storage.versions import MissingVersionError
from touchline.streaming import cards, matches, requests

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")

# Each stream with the source table that it follows.
STREAMS = {
    "bronze": ("match_csv_lines", matches.start_bronze_ingest),
    "silver": ("match_records", matches.start_silver_upsert),
    "form": ("match_records", matches.start_team_form),
    "cards": ("bookings", cards.start_team_cards),
    "scoring": ("scoring_requests", requests.start_request_scoring),
    "usage": ("scoring_requests", requests.start_request_usage),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        return args.command(args)
    except MissingVersionError as error:
        log.error("%s", error)
        return 1


def _matches(args: argparse.Namespace) -> int:
    """Take delivered match CSV files through bronze, silver and gold."""
    run = _create_run(args)
    return _run_layers(
        run, match.stages(lambda: read_lines(run.spark, args.source)), args.only
    )


def _deliver(args: argparse.Namespace) -> int:
    """Add further match CSV files to those loaded, and bring silver and gold up to date."""
    run = _create_run(args)
    first_load = run.table(BRONZE)
    if first_load.versions.count():
        deliveries.get_or_create_history(run, first_load.read())
    return _report_statuses(
        [deliveries.apply_delivery(run, read_lines(run.spark, args.source))]
    )


def _teams(args: argparse.Namespace) -> int:
    """Take the team CSV sources through bronze, silver and gold."""
    return _run_layers(
        _create_run(args), team.stages(args.source, args.multiline), args.only
    )


def _players(args: argparse.Namespace) -> int:
    """Take the player CSV sources through bronze, silver and gold."""
    run = _create_run(args)
    stages = player.build_stages(args.source, args.multiline)
    if args.repair:
        repairing = player.build_repair_stages(run.reader("bronze"))
        stages = {"player_bronze": stages["player_bronze"], **repairing}
    return _run_layers(run, stages, args.only)


def _train(args: argparse.Namespace) -> int:
    """Train the outcome model on the published match features and store a new version."""
    train = outcome.train_boosted_model if args.boosted else outcome.train_model
    return _report_statuses([train(_create_run(args))])


def _tune(args: argparse.Namespace) -> int:
    """Search the outcome model's settings and store the winner as a new version."""
    return _report_statuses([outcome.tune_model(_create_run(args))])


def _score(args: argparse.Namespace) -> int:
    """Answer the logged scoring requests and add the answers to the inference log."""
    run = _create_run(args)
    calls = read_table(run.spark, args.data_dir, "scoring_requests")
    return _report_statuses([outcome.score_requests(run, calls, args.model_version)])


def _drift(args: argparse.Namespace) -> int:
    """Measure how far each day's logged requests lie from the model's training data."""
    run = _create_run(args)
    calls = read_table(run.spark, args.data_dir, "scoring_requests")
    return _report_statuses([outcome.monitor_drift(run, calls)])


def _stream(args: argparse.Namespace) -> int:
    """Keep a live table current from a source table."""
    run = _create_run(args)
    source, start = STREAMS[args.name]
    options = {"model_version": args.model_version} if args.name == "scoring" else {}
    rows = read_table_stream(run.spark, args.data_dir, source, args.batch_bytes)
    start(run, rows, interval=args.interval, **options).awaitTermination()
    return 0


def _history(args: argparse.Namespace) -> int:
    """List the versions of a match gold table, newest first."""
    for version in _create_run(args).table(GOLD[args.table]).versions.newest_first():
        print(json.dumps(version.summary()))
    return 0


def _restore(args: argparse.Namespace) -> int:
    """Make an earlier version of a match gold table the current one."""
    print(
        json.dumps(
            _create_run(args).table(GOLD[args.table]).restore(args.version).summary()
        )
    )
    return 0


def _query(args: argparse.Namespace) -> int:
    """Run a ready-made query, and show its first rows or write all of them."""
    rows = QUERIES[args.name](build_session(), args.data_dir)
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(truncate=False)
    return 0


def _queries(args: argparse.Namespace) -> int:
    """List the ready-made queries."""
    for name, query in QUERIES.items():
        print(f"{name:32}{query.__doc__.splitlines()[0]}")
    return 0


def _create_run(args: argparse.Namespace) -> Run:
    settings = {field.name: getattr(args, field.name) for field in fields(JobConfig)}
    run = Run(build_session(), JobConfig(**settings), args.run_id)
    log.info("Run id: %s", run.run_id)
    return run


def _run_layers(run: Run, stages: Stages, only: str | None) -> int:
    chosen = {name: job for name, job in stages.items() if name.endswith(only or "")}
    return _report_statuses(run_stages(run, chosen))


def _report_statuses(statuses: Sequence[StageStatus]) -> int:
    for status in statuses:
        print(json.dumps(asdict(status)))
    return 0 if all(status.succeeded for status in statuses) else 1


def _build_job_options_parser() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument(
        "--root", required=True, help="folder on shared storage for all output"
    )
    options.add_argument(
        "--environment", choices=ENVIRONMENTS, default=JobConfig.environment
    )
    options.add_argument("--catalog", default=JobConfig.catalog)
    options.add_argument(
        "--schema", default=JobConfig.schema, help="the environment is appended"
    )
    options.add_argument(
        "--refresh-mode", choices=REFRESH_MODES, default=JobConfig.refresh_mode
    )
    options.add_argument(
        "--freshness-hours", type=int, default=JobConfig.freshness_hours
    )
    options.add_argument(
        "--partition-years", type=int, default=JobConfig.partition_years
    )
    options.add_argument("--stream-buckets", type=int, default=JobConfig.stream_buckets)
    options.add_argument("--run-id", help="repeat the id of a stopped run to resume it")
    return options


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="touchline", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, job: bool = True) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
            parents=[_build_job_options_parser()] if job else [],
        )
        added.set_defaults(command=command)
        return added

    for command in (_matches, _teams, _players):
        layered = add(command)
        layered.add_argument("source", help="folder of CSV files")
        layered.add_argument("--only", choices=LAYERS, help="run just this layer")
        if command is not _matches:
            layered.add_argument(
                "--multiline", action="store_true", help="fields hold line breaks"
            )
        if command is _players:
            layered.add_argument(
                "--repair", action="store_true", help="repair the events first"
            )
    add(_deliver).add_argument("source", help="folder of CSV files")
    add(_train).add_argument(
        "--boosted", action="store_true", help="boosted trees, not a forest"
    )
    add(_tune)

    score = add(_score)
    stream = add(_stream)
    query = add(_query, job=False)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--interval", help="such as '1 minute'; by default, catch up and stop"
    )
    stream.add_argument(
        "--batch-bytes",
        type=int,
        default=DEFAULT_BATCH_BYTES,
        help="input per micro-batch",
    )
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("--output", help="new folder for the result as Parquet")
    for reading in (score, add(_drift), stream, query):
        reading.add_argument(
            "data_dir", help="folder of source tables, each <name>.parquet"
        )
    for scoring in (score, stream):
        scoring.add_argument("--model-version", type=int, help="by default the latest")
    add(_queries, job=False)

    history, restore = add(_history), add(_restore)
    for versioned in (history, restore):
        versioned.add_argument("table", choices=GOLD)
    restore.add_argument("version", type=int)
    return parser
