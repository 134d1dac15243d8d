"""Command-line entry point: ``python -m musterbook.llm REPORT CORPUS [--parquet FOLDER]``."""

import argparse
import inspect
from collections.abc import Sequence

from musterbook.llm import queries
from musterbook.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one operator over a corpus folder, and save its report or show the first rows."""
    parser = argparse.ArgumentParser(
        prog="musterbook.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(title="reports", metavar="REPORT", required=True)
    for report in queries.REPORTS:
        description = inspect.getdoc(report).replace("``", "")
        subparser = subparsers.add_parser(
            report.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(report=report)
        subparser.add_argument("source", help="corpus folder to read")
        subparser.add_argument(
            "--parquet", metavar="FOLDER", help="save the report to a new folder"
        )
        if "target" in inspect.signature(report).parameters:
            subparser.add_argument(
                "--target", help="new folder for the files that are written"
            )

    options = vars(parser.parse_args(argv))
    report = options.pop("report")
    parquet_path = options.pop("parquet")
    result = report(build_session(), **options)
    if parquet_path:
        result.write.parquet(parquet_path)
    else:
        result.show(truncate=False)


if __name__ == "__main__":
    main()
