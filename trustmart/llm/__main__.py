"""Run one of the training-data queries: ``python -m trustmart.llm <query> --data <folder> --output <folder>``."""

import argparse

from trustmart.llm import queries
from trustmart.registry import public_functions
from trustmart.session import get_session

if __name__ == "__main__":
    available = public_functions(queries)
    parser = argparse.ArgumentParser(prog="trustmart.llm", description=queries.__doc__)
    parser.add_argument("query", choices=sorted(available))
    parser.add_argument("--data", required=True, help="folder of Parquet input tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )
    args = parser.parse_args()
    options = dict(setting.split("=", 1) for setting in args.set)
    available[args.query](get_session(), args.data, **options).write.parquet(
        args.output
    )
