"""Run a corpus query on a directory of Parquet tables."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from oresift.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query in a Spark session configured by the environment."""
    queries_by_name = {
        name: func
        for name, func in inspect.getmembers(queries, inspect.isfunction)
        if list(inspect.signature(func).parameters) == ["spark", "data_dir"]
    }
    parser = argparse.ArgumentParser(
        prog="oresift.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}\n    {inspect.getdoc(query)}"
            for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=queries_by_name, metavar="name", help="one of the queries below"
    )
    parser.add_argument("data_dir", help="folder of the input tables")
    parser.add_argument("output", help="new folder for the result")
    options = parser.parse_args(argv)
    spark = SparkSession.builder.appName("oresift").getOrCreate()
    queries_by_name[options.name](spark, options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
