"""Run one corpus query: `python -m duewatch.llm QUERY --data FOLDER`."""

import argparse
import inspect
from collections.abc import Sequence

from duewatch.llm.queries import QUERIES
from duewatch.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="duewatch.llm", description="Run one query over a folder of corpus tables."
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(query).replace("%", "%%")
        )
        subparser.add_argument(
            "--data",
            required=True,
            help="folder of the tables documents, pages and benchmark",
        )
        subparser.add_argument(
            "--output", help="new Parquet folder for the result; by default it is shown"
        )
    args = parser.parse_args(argv)
    result_df = QUERIES[args.query](build_session(), args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
