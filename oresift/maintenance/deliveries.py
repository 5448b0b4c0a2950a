"""Exactly-once ingestion of delivered text files into a store.

A delivery is a DataFrame of ``file_name``, ``line_no`` and ``line_text``, as returned by
:func:`oresift.sources.lines.read_lines`. Files are identified by name and must be delivered in full.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oresift.operators.relational import skew_join
from oresift.sources.basket_files import parse_basket_lines
from oresift.sources.rating_files import parse_rating_lines
from oresift.sources.store import Change, Merge, Store, Table
from oresift.sources.survey_files import SURVEY_RECORD_FIELDS, parse_survey_lines
from oresift.sources.tables import LINES_SCHEMA

LOADED_FILES = Table("loaded_files", "file_name string")
QUARANTINE = Table("quarantine", f"{LINES_SCHEMA}, problem string")

_SOURCE_SCHEMA = "file_name string, line_no bigint"


@dataclass(frozen=True)
class FileFormat:
    """A file type's target table, and a parser that adds the table's columns, or a ``problem``, to each line."""

    table: Table
    parse: Callable[[DataFrame], DataFrame]


SURVEY_FILES = FileFormat(
    Table(
        "responses",
        ", ".join(
            [_SOURCE_SCHEMA, *(f"{name} string" for name in SURVEY_RECORD_FIELDS)]
        ),
    ),
    parse_survey_lines,
)
RATING_FILES = FileFormat(
    Table(
        "ratings", f"{_SOURCE_SCHEMA}, user_id string, item_id string, rating double"
    ),
    parse_rating_lines,
)
BASKET_FILES = FileFormat(
    Table("pairs", f"{_SOURCE_SCHEMA}, basket_id string, item string"),
    parse_basket_lines,
)


def apply_new_files(
    store: Store,
    lines: DataFrame,
    build_changes: Callable[[DataFrame], Sequence[Change]],
) -> None:
    """Apply ``build_changes`` to the lines of files not yet loaded, and commit the result along with the file names."""
    if store.has(LOADED_FILES):
        lines = skew_join(lines, store.read(LOADED_FILES), "file_name", "left_anti")
        if lines.isEmpty():
            return
    store.commit(
        *build_changes(lines), Merge(LOADED_FILES, lines.select("file_name").distinct())
    )


def load_files(store: Store, lines: DataFrame, file_format: FileFormat) -> None:
    """Load the valid lines of new files into the format's table, and quarantine the invalid lines unchanged."""

    def route_lines(new_lines: DataFrame) -> list[Change]:
        parsed_df = file_format.parse(new_lines)
        is_valid = F.col("problem").isNull()
        return [
            Merge(file_format.table, parsed_df.filter(is_valid)),
            Merge(QUARANTINE, parsed_df.filter(~is_valid)),
        ]

    apply_new_files(store, lines, route_lines)
