"""Run one corpus operator on a data folder and save its report as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from slabworks.llm.queries import REPORTS
from slabworks.runtime import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected report."""
    parser = ArgumentParser(prog="slabworks.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for report in REPORTS:
        subparser = subparsers.add_parser(report.__name__, help=report.__doc__)
        subparser.set_defaults(report=report)
        subparser.add_argument(
            "input", help="folder with documents, pages or embeddings"
        )
        subparser.add_argument("output", help="a new folder for the report")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.report(spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
