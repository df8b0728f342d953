"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import json
import logging
import sys
import typing
from collections.abc import Collection, Sequence
from pathlib import Path
from types import UnionType

from revtrail.catalog import Job, all_jobs
from revtrail.functions.columns import MissingColumnError
from revtrail.session import build_session
from revtrail.sources.csv_records import UnreadableCsvError
from revtrail.sources.database import Database
from revtrail.sources.tables import Source
from revtrail.sources.workspace import delete_staged_tables, write_table


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("revtrail").setLevel(logging.INFO)
    job = all_jobs()[args.job]
    spark = build_session(args.master)
    try:
        result_df = job(
            spark,
            _build_source(args),
            **{name: getattr(args, name) for name in _get_job_parameters(job)},
        )
        if args.result:
            result_df = write_table(
                result_df, f"{args.result.rstrip('/')}/{args.job}.parquet"
            )
        if args.show:
            result_df.show(args.show)
    except (
        MissingColumnError,
        UnreadableCsvError,
        FileExistsError,
        FileNotFoundError,
    ) as error:
        print(f"revtrail: {error}", file=sys.stderr)
        return 1
    finally:
        delete_staged_tables(spark)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="revtrail", description="Field-level audit trails on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        if (
            typing.get_origin(inspect.signature(job).parameters["source"].annotation)
            is Sequence
        ):
            subparser.add_argument(
                "source", nargs="+", help="folders of saved CSV histories, oldest first"
            )
        else:
            subparser.add_argument(
                "source",
                help="a folder of Parquet extracts or of saved CSV files, or a JDBC address",
            )
        for parameter in _get_job_parameters(job).values():
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_get_argument_options(parameter),
            )
        common_group = subparser.add_argument_group("options of every job")
        common_group.add_argument(
            "--result",
            metavar="FOLDER",
            help="also save the result there, as JOB.parquet",
        )
        common_group.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print (default: 20)",
        )
        common_group.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        common_group.add_argument(
            "--database-settings",
            metavar="FILE",
            type=Path,
            help="JSON with the options (credentials), table_names and connections of a JDBC source",
        )
    return parser


def _get_job_parameters(job: Job) -> dict[str, inspect.Parameter]:
    return dict(list(inspect.signature(job).parameters.items())[2:])


def _get_argument_options(parameter: inspect.Parameter) -> dict[str, object]:
    """Derive ``add_argument`` options from a parameter's annotation, using the first member of a union."""
    kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    arg_type = _first_union_member(parameter.annotation)
    if arg_type is bool:
        return {**kwargs, "action": argparse.BooleanOptionalAction}
    if typing.get_origin(arg_type) in (Sequence, Collection):
        return {
            **kwargs,
            "nargs": "*",
            "type": _first_union_member(typing.get_args(arg_type)[0]),
        }
    return {**kwargs, "type": arg_type}


def _first_union_member(annotation: object) -> object:
    return (
        typing.get_args(annotation)[0]
        if isinstance(annotation, UnionType)
        else annotation
    )


def _build_source(args: argparse.Namespace) -> Source | list[str]:
    if isinstance(args.source, list) or not args.source.startswith("jdbc:"):
        return args.source
    settings = (
        json.loads(args.database_settings.read_text()) if args.database_settings else {}
    )
    return Database(args.source, **settings)
