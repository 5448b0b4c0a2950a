"""Command-line interface for the end-to-end jobs and predefined queries."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from oresift.jobs import itemsets, ratings, survey
from oresift.operators.factors.model import AlsSettings
from oresift.plans import factors, ingest, mining, neighbors, profiles, salaries
from oresift.plans import ratings as rating_plans
from oresift.sources.editions import current_version_path

_PLAN_MODULES = (salaries, profiles, ingest, rating_plans, neighbors, factors, mining)


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the plan modules, keyed by name."""
    return {
        name: func
        for module in _PLAN_MODULES
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
    }


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "")


def _print_output_path(spark: SparkSession, path: str | None) -> None:
    if path:
        print(f"Written to {current_version_path(spark, path)}", file=sys.stderr)


def _run_survey_job(spark: SparkSession, options: argparse.Namespace) -> None:
    options.job(spark, options.input, options.output, multi_line=options.multi_line)


def _run_factors(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = AlsSettings(
        **{name: getattr(options, name) for name in vars(AlsSettings())}
    )
    result = ratings.predict_with_factors(
        spark, options.train, options.test, options.output, settings
    )
    _print_output_path(spark, options.output)
    print(*result.report, sep="\n")


def _run_neighbors(spark: SparkSession, options: argparse.Namespace) -> None:
    result = ratings.predict_with_neighbors(
        spark, options.train, options.test, options.output
    )
    _print_output_path(spark, options.output)
    print(*result.report, sep="\n")


def _run_dense_core(spark: SparkSession, options: argparse.Namespace) -> None:
    ratings.cut_out_dense_core(
        spark, options.input, options.output, options.min_items, options.min_raters
    )
    _print_output_path(spark, options.output)


def _run_itemsets(spark: SparkSession, options: argparse.Namespace) -> None:
    itemsets.report_frequent_itemsets(
        spark,
        options.input,
        options.support,
        options.output,
        single_file=options.single_file,
    )
    _print_output_path(spark, options.output)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = available_queries()[options.name]
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    result = query(
        spark,
        options.data_dir,
        **({"output_dir": options.tables} if accepts_output_dir else {}),
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="oresift", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    for name, job in (
        ("country-counts", survey.report_country_counts),
        ("salary-stats", survey.report_salary_stats),
        ("partition-layouts", survey.report_partition_layouts),
    ):
        command = commands.add_parser(name, help=_get_docstring_summary(job))
        command.add_argument("input", help="CSV files with a header")
        command.add_argument("output", help="folder to which the report is added")
        command.add_argument(
            "--multi-line",
            action="store_true",
            help="quoted answers may hold line breaks",
        )
        command.set_defaults(run=_run_survey_job, job=job)

    als = commands.add_parser(
        "als", help=_get_docstring_summary(ratings.predict_with_factors)
    )
    user_cf = commands.add_parser(
        "user-cf", help=_get_docstring_summary(ratings.predict_with_neighbors)
    )
    for command, handler in ((als, _run_factors), (user_cf, _run_neighbors)):
        command.add_argument("train", help="user,item,rating lines to learn from")
        command.add_argument("test", help="user,item,rating lines to predict")
        command.add_argument(
            "output",
            nargs="?",
            help="folder in which the sorted predictions are published",
        )
        command.set_defaults(run=handler)
    for name, default in vars(AlsSettings()).items():
        arg_type = int if default is None else type(default)
        als.add_argument(
            f"--{name}", type=arg_type, default=default, help=f"default: {default}"
        )

    command = commands.add_parser(
        "dense-core", help=_get_docstring_summary(ratings.cut_out_dense_core)
    )
    command.add_argument("input", help="user,item,rating lines")
    command.add_argument(
        "output", help="folder in which the rating files are published"
    )
    command.add_argument(
        "--min-items",
        type=int,
        default=10,
        help="least number of items per user; default: 10",
    )
    command.add_argument(
        "--min-raters",
        type=int,
        default=10,
        help="least number of users per item; default: 10",
    )
    command.set_defaults(run=_run_dense_core)

    command = commands.add_parser(
        "itemsets", help="Write the report of all frequent itemsets."
    )
    command.add_argument("input", help="basket_id,item lines")
    command.add_argument(
        "support", type=float, help="least number of baskets that must hold a set"
    )
    command.add_argument("output", help="folder in which the report is published")
    command.add_argument(
        "--single-file",
        action="store_true",
        help="let one task write the report, however large",
    )
    command.set_defaults(run=_run_itemsets)

    queries = available_queries()
    command = commands.add_parser(
        "query",
        help="Run a ready-made query on a folder of Parquet tables.",
        epilog="\n".join(
            f"{name}\n    {_get_docstring_summary(query)}"
            for name, query in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    command.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    command.add_argument("data_dir", help="folder of the input tables")
    command.add_argument(
        "output",
        nargs="?",
        help="new folder for the result; without it a few rows are shown",
    )
    command.add_argument(
        "--tables", help="where the query keeps the tables or the model that it writes"
    )
    command.set_defaults(run=_run_query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in a Spark session configured by the environment."""
    options = _build_parser().parse_args(argv)
    options.run(SparkSession.builder.appName("oresift").getOrCreate(), options)
