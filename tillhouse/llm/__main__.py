"""Command-line entry point for the built-in corpus jobs: `python -m tillhouse.llm --help`."""

import argparse
import inspect
from collections.abc import Sequence

from tillhouse.llm import queries
from tillhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillhouse.llm", description=queries.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        if job.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=job.__doc__.replace("%", "%%"), description=job.__doc__
            )
            subparser.add_argument(
                "--data", required=True, help="the folder with the Parquet tables"
            )
            subparser.add_argument(
                "--output",
                required=True,
                help="a new folder for the result, as Parquet",
            )
            subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
