"""Run a job on a directory of ERP extracts. Job parameters are exposed as command-line options."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date

from saleslake.catalog import discover_jobs
from saleslake.plans.marts.backlog import SORT_ORDERS
from saleslake.plans.marts.selection import (
    ON_TIME,
    OVERDUE,
    UPCOMING,
    URGENT,
    Selection,
)
from saleslake.session import build_session
from saleslake.sources.exports import export_csv, export_parquet

_SELECTION_FIELDS = dataclasses.fields(Selection)

_HELP = {
    "out_dir": "the lake to write to; without it, a new folder in spark.checkpoint.dir",
    "today": "the day to report for, as yyyy-mm-dd like all days; by default the current day",
    "cut_offs": "first replay a load as of each of these days",
    "strict": "fail if a data test fails",
    "dashboards": "then refresh the dashboards from the new facts",
    "start_date": "only documents dated from this day",
    "end_date": "only documents dated up to this day",
    "customers": "only these customer names",
    "items": "only these item names",
    "delivery_status": "only lines with this status, one of: %(choices)s",
    "min_value": "only lines or documents worth at least this much",
    "search": "only documents whose id contains this text",
    "sort_by": "one of: %(choices)s",
    "look_back_days": "also reload the orders of this many days up to the high-water mark",
    "filters_dir": "the folder that holds the saved selections, if that is not the input folder",
    "horizon": "the number of days to forecast; by default %(default)s",
    "files_per_batch": "the most input files in one micro-batch; by default a limit on bytes",
}
_CHOICES = {
    "delivery_status": [ON_TIME, OVERDUE, UPCOMING, URGENT],
    "sort_by": list(SORT_ORDERS),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line and print or export its result."""
    options = vars(build_parser().parse_args(argv))
    job, parquet, csv, n_rows = [
        options.pop(name) for name in ("job", "parquet", "csv", "rows")
    ]
    if "selection" in inspect.signature(job).parameters:
        options["selection"] = Selection(
            *[options.pop(field.name) for field in _SELECTION_FIELDS]
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("saleslake").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if parquet:
        export_parquet(result_df, parquet)
    elif csv:
        export_csv(result_df, csv)
    else:
        result_df.show(n_rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="saleslake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(discover_jobs().items()):
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.split("\n\n")[0], description=doc
        )
        _add_job_options(subparser, job)
        output_group = subparser.add_mutually_exclusive_group()
        output_group.add_argument(
            "--parquet", metavar="FOLDER", help="save the result as Parquet"
        )
        output_group.add_argument(
            "--csv", metavar="FOLDER", help="save the result as CSV"
        )
        output_group.add_argument(
            "--rows", type=int, default=20, help="or print this many rows"
        )
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.set_defaults(job=job)
    parser.add_argument(
        "data_dir", help="the folder of the extracts or, for a report, a lake"
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        if parameter.annotation is Selection:
            for field in _SELECTION_FIELDS:
                _add_option(parser, field.name, field.type, field.default)
        else:
            _add_option(parser, parameter.name, parameter.annotation, parameter.default)


def _add_option(
    parser: argparse.ArgumentParser, name: str, type_: object, default: object
) -> None:
    flag = f"--{name.replace('_', '-')}"
    if type_ is bool:
        parser.add_argument(flag, action="store_true", help=_HELP.get(name))
        return
    # Default to a single load as of today, which is what a scheduled run needs.
    default = {"today": date.today(), "cut_offs": ()}.get(name, default)
    element_type = (typing.get_args(type_) or [type_])[0]
    parser.add_argument(
        flag,
        type=(
            element_type.fromisoformat
            if issubclass(element_type, date)
            else element_type
        ),
        nargs="*" if typing.get_origin(type_) is Sequence else None,
        default=default,
        choices=_CHOICES.get(name),
        metavar=name.upper(),
        help=_HELP.get(name, "by default %(default)s" if default else None),
    )
