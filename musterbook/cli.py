"""Command-line interface: ``python -m musterbook JOB SOURCE [options]``."""

import argparse
import csv
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from musterbook.functions.dates import MonthDay
from musterbook.history import (
    adjustments,
    careers,
    changes,
    identity,
    merges,
    timelines,
)
from musterbook.models import (
    attrition,
    funding_segments,
    pay_equity,
    projection,
    rank_from_name,
)
from musterbook.plans import steps
from musterbook.publishing import (
    backfill,
    editions,
    export,
    fetch,
    intake,
    off_cycle,
    release,
    revisions,
    runs,
    seals,
    tables,
)
from musterbook.quality import (
    definitions,
    file_gaps,
    outputs,
    quarantine,
    reconcile,
    sources,
)
from musterbook.reports import (
    academic,
    bridges,
    estimates,
    funding,
    headcount,
    org_tree,
)
from musterbook.session import build_session
from musterbook.sources.csv_files import write_csv
from musterbook.streaming import actions, charges, hires

_JOB_MODULES = (
    runs,
    editions,
    seals,
    revisions,
    off_cycle,
    backfill,
    tables,
    fetch,
    intake,
    export,
    release,
    steps,
    headcount,
    academic,
    funding,
    bridges,
    estimates,
    org_tree,
    sources,
    file_gaps,
    quarantine,
    outputs,
    definitions,
    reconcile,
    merges,
    changes,
    adjustments,
    timelines,
    careers,
    identity,
    actions,
    charges,
    hires,
    projection,
    pay_equity,
    attrition,
    rank_from_name,
    funding_segments,
)


def month_and_day(text: str) -> MonthDay:
    """Parse an ``MM-DD`` string such as ``11-01``."""
    month, day = map(int, text.split("-"))
    return month, day


def json_file(path: str) -> dict:
    """Load options from a JSON file, which keeps passwords off the command line."""
    return json.loads(Path(path).read_text(encoding="utf-8"))


def secret_file(path: str) -> bytes:
    """Read a secret from a file, stripping trailing newlines."""
    return Path(path).read_bytes().rstrip(b"\r\n")


def calendar_file(path: str) -> list[tuple]:
    """Read a CSV file with the columns ``cyear``, ``as_of``, ``org_cyear`` and, optionally, ``personnel_cyear``."""
    reader = csv.DictReader(Path(path).read_text(encoding="utf-8-sig").splitlines())
    return [
        (row["cyear"], row["as_of"], row["org_cyear"], row.get("personnel_cyear"))
        for row in reader
    ]


# argparse settings for each supported job parameter.
_OPTIONS = {
    "target": {
        "help": "folder for the job's stored tables; by default a new one in spark.checkpoint.dir"
    },
    "years": {"type": int, "nargs": "+", "help": "extract years to work on"},
    "year": {"type": int, "help": "extract year to add; by default the newest"},
    "day": {
        "type": month_and_day,
        "metavar": "MM-DD",
        "help": "day of each extract's year; by default 10-01",
    },
    "detailed": {
        "action": "store_true",
        "help": "add the status name and the derived rank to the positions",
    },
    "connection": {
        "type": json_file,
        "metavar": "FILE",
        "help": "JSON file of JDBC options, such as user and driver",
    },
    "areas": {
        "type": json_file,
        "metavar": "FILE",
        "help": "JSON file of each year's personnel area and org area",
    },
    "calendar": {
        "type": calendar_file,
        "metavar": "FILE",
        "help": "CSV file of each year's day and extracts",
    },
    "destination": {"help": "JDBC URL of the reporting database, or a folder"},
    "set_aside": {
        "action": "store_true",
        "help": "load the rows that fit, instead of stopping at those that do not",
    },
    "secret": {
        "type": secret_file,
        "metavar": "FILE",
        "help": "file with the secret behind the pseudonyms",
    },
    "k": {
        "type": int,
        "help": "fewest rows that may share a combination of traits; by default 5",
    },
    "buckets": {"type": int, "help": "buckets per table; by default one per 256 MB"},
    "distinct": {"action": "store_true", "help": "list equal rows once"},
    "earlier": {
        "help": "folder of the earlier publication, or JDBC URL of the reporting database"
    },
    "since": {
        "type": int,
        "help": "edition to compare with; by default the one before the current",
    },
    "edition": {"type": int, "help": "number of the edition to check or to restore"},
    "max_loss": {
        "type": float,
        "metavar": "SHARE",
        "help": "hold the edition back if a table's year loses more rows",
    },
    "catalogs": {"help": "folder that holds the fund master; by default the source"},
    "files_per_batch": {"type": int, "help": "arriving files to take per batch"},
    "count": {"type": int, "help": "funds to list per org"},
    "size": {"type": int, "help": "appointments to draw per year and category"},
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public function that takes ``spark``, ``source`` and named options."""

    def is_job(func: Callable) -> bool:
        argspec = inspect.getfullargspec(func)
        return argspec.args[:2] == ["spark", "source"] and not argspec.varargs

    return {
        name: func
        for module in _JOB_MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and is_job(func)
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="musterbook", description="Yearly workforce census tables and reports."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("source", help="folder to read")
        for option, parameter in inspect.signature(job).parameters.items():
            if option in _OPTIONS:
                flag = f"--{option.replace('_', '-')}"
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    flag,
                    required=required,
                    default=argparse.SUPPRESS,
                    **_OPTIONS[option],
                )
        output_group = subparser.add_mutually_exclusive_group()
        output_group.add_argument(
            "--parquet", metavar="FOLDER", help="save the job's result to a new folder"
        )
        output_group.add_argument(
            "--csv",
            metavar="FOLDER",
            help="save the job's result to a new folder, as CSV",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then write its result or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    parquet_dir = options.pop("parquet")
    csv_dir = options.pop("csv")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("musterbook").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if parquet_dir:
        result_df.write.parquet(parquet_dir)
    elif csv_dir:
        write_csv(result_df, csv_dir)
    else:
        result_df.show(truncate=False)
