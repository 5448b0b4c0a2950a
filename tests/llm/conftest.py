"""Fixtures for building small test corpora."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pytest
from pyspark.sql import DataFrame

from tests.llm.made_up import DOCUMENTS_SCHEMA

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "band block bytes carried cohort count digest hub host key label length license low node number piece row score "
    "shard shingles signature spans start text_hash token weight window words"
).split()


@pytest.fixture(scope="session")
def corpus(table) -> Callable[..., DataFrame]:
    """Create a DataFrame with extra columns whose names collide with the operators' internal columns."""

    def create_corpus(
        rows: Iterable[Sequence], schema: str = DOCUMENTS_SCHEMA
    ) -> DataFrame:
        df = table(rows, schema)
        return df.selectExpr(
            "*",
            *(
                f"'clash' AS `{name}`"
                for name in CONFLICTING_COLUMN_NAMES
                if name not in df.columns
            ),
        )

    return create_corpus
