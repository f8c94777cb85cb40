"""Apply a text operator to a folder of corpus tables: `python -m touchline.llm NAME FOLDER`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from touchline.llm import queries
from touchline.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and either show its first rows or write the full result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="touchline.llm",
        epilog="\n".join(
            f"{name:28}{query.__doc__}" for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=QUERIES, metavar="name")
    parser.add_argument("data_dir", help="folder of corpus tables, each <name>.parquet")
    parser.add_argument("--output", help="new folder for the result as Parquet")
    args = parser.parse_args(argv)
    result_df = QUERIES[args.name](build_session(), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
