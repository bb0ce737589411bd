"""A retail sales warehouse on Spark, from CSV deliveries to reports.

An address is a folder on any file system that Spark can reach, or db:<name> for the database that
the settings spark.tillhouse.<name>.* describe.
"""

from __future__ import annotations

import json
import logging
import os
import sys
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from tillhouse import commands
from tillhouse.catalog import discover_queries
from tillhouse.errors import JobError
from tillhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        report = args.run(build_session(), args)
    except (JobError, FileNotFoundError) as error:
        print(f"tillhouse: {error}", file=sys.stderr)
        return 1
    if report is not None:
        print(json.dumps(report, indent=2))
    return 0


def build_parser() -> ArgumentParser:
    layout = {"formatter_class": RawDescriptionHelpFormatter}
    parser = ArgumentParser(prog="tillhouse", description=__doc__, **layout)
    subcommands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, **addresses: str) -> ArgumentParser:
        summary = run.__doc__
        added = subcommands.add_parser(
            run.__name__, help=summary, description=summary, **layout
        )
        added.set_defaults(run=run)
        for name, meaning in addresses.items():
            _add_location_argument(added, name, meaning)
        return added

    deliveries = "folder of CSV files, or of folders of them"
    load = command(commands.load, source=deliveries, target="where the wide table goes")
    strict = {
        "action": "store_true",
        "help": "fail, and write nothing, if any folder is rejected",
    }
    on_bad_records = load.add_mutually_exclusive_group()
    on_bad_records.add_argument("--strict", **strict)
    on_bad_records.add_argument(
        "--quarantine",
        action="store_true",
        help="set invalid records aside instead of rejecting their folder",
    )

    command(commands.star, source="holds the wide table", target="where the star goes")
    command(commands.reports, source="holds the star", target="where the reports go")

    refresh = command(commands.refresh, source=deliveries, target="where the tables go")
    refresh.add_argument(
        "--star-target", help="another place for the star and the reports"
    )
    refresh.add_argument("--report-target", help="another place for the reports")
    refresh.add_argument(
        "--journal", help="folder that records progress; by default the target"
    )
    refresh.add_argument(
        "--afresh", action="store_true", help="don't resume an unfinished refresh"
    )
    refresh.add_argument("--strict", **strict)

    merge = command(
        commands.merge, source="holds the new wide table", target="the warehouse"
    )
    merge.add_argument(
        "--batch", help="a name for these rows; by default their content tells"
    )

    publish = command(
        commands.publish, source="holds the reports or star", target="the warehouse"
    )
    publish.add_argument(
        "shape", choices=[*commands.REPORT_DATA_MODELS, commands.SALES_GRAPH]
    )

    transfer = command(
        commands.transfer, source="holds the tables", target="where they go"
    )
    transfer.add_argument("tables", nargs="+", choices=commands.TABLES, metavar="table")
    transfer.add_argument(
        "--append", action="store_true", help="add to prepared tables"
    )

    stream = command(
        commands.stream, source="folder where files arrive", target="the warehouse"
    )
    stream.add_argument("job", choices=[*commands.STREAMS, commands.NEW_CUSTOMERS])
    stream.add_argument(
        "--every", help="keep watching at an interval such as '1 minute'"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--known", help=f"holds the customers known to {commands.NEW_CUSTOMERS}"
    )

    compact = command(commands.compact, target="the warehouse")
    compact.add_argument(
        "--folders", type=int, default=100, help="how many a table may keep"
    )

    command(commands.tables, source="the warehouse")

    query = command(commands.query, source="holds the tables that the query reads")
    query.epilog = f"queries:\n{commands.format_query_list()}"
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("--output", help="new folder for the result")
    query.add_argument(
        "--keep-in", help="warehouse for the tables that the query builds"
    )
    query.add_argument("--rows", type=int, default=20, help="how many rows to show")
    return parser


def _add_location_argument(parser: ArgumentParser, name: str, meaning: str) -> None:
    variable = f"TILLHOUSE_{name.upper()}"
    default = os.environ.get(variable)
    parser.add_argument(
        f"--{name}",
        default=default,
        required=not default,
        help=f"{meaning} (or ${variable})",
    )
