"""Apply one corpus operator to a directory of tables: ``python -m moodline.llm QUERY DATA_DIR OUTPUT_DIR``."""

from __future__ import annotations

import argparse
import inspect

from moodline.llm import queries
from moodline.session import build_session
from moodline.sources.files import Location
from moodline.sources.stored import VersionedOutput


def main() -> None:
    """Run the selected query and write its result to the output directory as a new version."""
    parser = argparse.ArgumentParser(
        prog="moodline.llm", description="Apply one corpus operator to a whole table."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "data_dir", help="the folder that holds the tables as NAME.parquet"
            )
            subparser.add_argument(
                "output_dir",
                help="the folder to which the result is added as a new version",
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args()
    with build_session(f"moodline {args.query.__name__}") as spark:
        VersionedOutput(Location(spark, args.output_dir)).write(
            args.query(spark, args.data_dir)
        )


if __name__ == "__main__":
    main()
