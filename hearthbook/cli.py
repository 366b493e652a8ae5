"""CLI for running jobs against a persistent warehouse, or queries against a directory of tables."""

import datetime
import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from hearthbook import commands
from hearthbook.queries.catalog import all_queries
from hearthbook.session import build_session
from hearthbook.sources.bank_csv import DEFAULT_READ_OPTIONS


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then write its result to Parquet or show the first rows."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hearthbook").setLevel(logging.INFO)
    result = options.command(
        SparkSession.getActiveSession() or build_session(), options
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _build_parent_parser(name: str, help_text: str, **kwargs) -> ArgumentParser:
    """Build a single-argument parent parser that subcommands can share."""
    parser = ArgumentParser(add_help=False)
    parser.add_argument(name, help=help_text, **kwargs)
    return parser


def _build_command_arguments() -> dict[Callable, list[ArgumentParser]]:
    """Map each warehouse command to the parent parsers that define its arguments."""
    export_args = [
        _build_parent_parser("folder", "folder of bank CSV exports"),
        _build_parent_parser(
            "--title-lines",
            "lines before the header",
            type=int,
            default=DEFAULT_READ_OPTIONS.skip_head,
        ),
        _build_parent_parser(
            "--footer-lines",
            "lines after the records",
            type=int,
            default=DEFAULT_READ_OPTIONS.skip_foot,
        ),
    ]
    sheet_args = [
        _build_parent_parser("folder", "folder with one CSV file per sheet"),
        _build_parent_parser("--owners", "Parquet table of account owners"),
    ]
    as_of = _build_parent_parser(
        "--as-of",
        "date for changed rows; today by default",
        type=datetime.date.fromisoformat,
    )
    loan_args = [
        _build_parent_parser(
            "--loan-account",
            "exact name of the account whose credits are transfers",
            required=True,
        ),
        as_of,
    ]
    rules = _build_parent_parser("--rules", "Parquet table of rules", required=True)
    table = _build_parent_parser("table", "a name such as mart.transactions")
    aliases = _build_parent_parser("--aliases", "Parquet table of renamed labels")
    staged = _build_parent_parser(
        "--staged", "Parquet table of staged bank rows", required=True
    )
    target = _build_parent_parser("--to", "new folder for the CSV files", required=True)
    return {
        commands.init: [
            _build_parent_parser(
                "--taxonomy",
                "CSV file with the header subcategory,category",
                required=True,
            ),
            _build_parent_parser(
                "--ledger", "Parquet ledger to start from; it is read in place"
            ),
            _build_parent_parser(
                "--stats", "Parquet table of stored totals to start from"
            ),
        ],
        commands.profile_exports: export_args,
        commands.archive_exports: [
            *export_args,
            _build_parent_parser("--archive", "archive folder", required=True),
        ],
        commands.load_exports: export_args,
        commands.watch_exports: [
            *export_args,
            _build_parent_parser(
                "--interval", "keep looking this often, such as '5 minutes'"
            ),
        ],
        commands.load_staged: [
            staged,
            _build_parent_parser(
                "--policy",
                "how to treat known transactions",
                choices=commands.LOAD_POLICIES,
                default="new",
            ),
        ],
        commands.load_sheets: [*sheet_args, *loan_args, aliases],
        commands.review_sheets: [*sheet_args, target],
        commands.load_review: [
            _build_parent_parser("folder", "edited review file, or a folder of them"),
            aliases,
        ],
        commands.reconcile: [
            staged,
            _build_parent_parser(
                "--history", "Parquet table of hand-edited history", required=True
            ),
            _build_parent_parser(
                "--run-id", "name of this run; give it again to resume", required=True
            ),
        ],
        commands.correct_loans: loan_args,
        commands.apply_rules: [rules],
        commands.clean_ledger: [rules, aliases],
        commands.refresh_stats: [],
        commands.export_ledger: [target],
        commands.import_ledger: [
            _build_parent_parser("folder", "folder of edited ledger exports"),
            as_of,
        ],
        commands.old_versions: [
            table,
            _build_parent_parser(
                "--keep", "earlier states to spare", type=int, default=1
            ),
        ],
        commands.report: [
            _build_parent_parser(
                "name", "which report", choices=commands.LEDGER_REPORTS
            )
        ],
        commands.profile: [
            table,
            _build_parent_parser(
                "--order-by", "columns that order the rows", nargs="+", required=True
            ),
        ],
        commands.show: [
            table,
            _build_parent_parser(
                "--where", "SQL condition on the rows", default="true"
            ),
        ],
    }


def _build_parser() -> ArgumentParser:
    warehouse_args = [
        _build_parent_parser(
            "--warehouse", "root folder of the stored tables", required=True
        ),
        _build_parent_parser(
            "--catalog-prefix",
            "also publish the tables as views in schemas with this prefix",
        ),
    ]
    args_by_command = {
        command: [*command_args, *warehouse_args]
        for command, command_args in _build_command_arguments().items()
    }
    args_by_command[commands.query] = [
        _build_parent_parser(
            "name", "one of: %(choices)s", choices=sorted(all_queries()), metavar="NAME"
        ),
        _build_parent_parser("--data", "folder of input tables", required=True),
    ]
    output = _build_parent_parser(
        "--output", "new folder for the whole result, as Parquet"
    )

    parser = ArgumentParser(
        prog="hearthbook", description="Household transaction ledgers on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, command_args in args_by_command.items():
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=[*command_args, output]
        )
        subparser.set_defaults(command=command)
    return parser
