"""Run a corpus query on a folder of tables: `python -m chaintally.llm QUERY --data FOLDER --target FOLDER`."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from chaintally.llm.queries import QUERIES
from chaintally.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="python -m chaintally.llm",
        description="Prepare a text corpus for training.",
    )
    commands = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        command = commands.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        command.add_argument("--data", required=True, help="the folder of input tables")
        command.add_argument(
            "--target",
            required=True,
            help="a new folder for the result, which is Parquet",
        )
        command.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(
        SparkSession.getActiveSession() or build_session(), args.data
    ).write.parquet(args.target)


if __name__ == "__main__":
    main()
