"""Run one of the corpus queries on a corpus folder and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from trunkline.llm import queries
from trunkline.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {
        name: query
        for name, query in inspect.getmembers(queries, inspect.isfunction)
        if query.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser(prog="trunkline.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet and, where needed, labels and benchmark",
    )
    parser.add_argument("output", help="new Parquet folder for the result")
    arguments = parser.parse_args(argv)
    queries_by_name[arguments.query](build_session(), arguments.data_dir).write.parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()
