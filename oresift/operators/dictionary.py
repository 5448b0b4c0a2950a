"""Dictionary encoding of string ids as collision-free 32-bit codes.

Ids are hashed into a fixed number of buckets (the ``lane`` column) and numbered within each, which spreads the work
across tasks and makes the codes depend only on the set of ids. Bucket ``b`` uses ``b``, ``b + NUM_BUCKETS`` and so on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oresift.functions.numbers import INT_MAX, hash_bucket
from oresift.functions.text import string_hash
from oresift.operators.relational import skew_join

NUM_BUCKETS = 1024

# Maps each kind of id to its (id column, code column).
COLUMNS_BY_KIND = {"user": ("user_id", "user_code"), "item": ("item_id", "item_code")}


def id_counts(df: DataFrame) -> DataFrame:
    """Count the rows per non-null user and item id, returning ``kind``, ``id`` and ``n_rows``."""
    ids = df.select(
        *(
            F.col(id_column).alias(kind)
            for kind, (id_column, _) in COLUMNS_BY_KIND.items()
        )
    )
    occurrences = ids.unpivot([], list(COLUMNS_BY_KIND), "kind", "id").filter(
        F.col("id").isNotNull()
    )
    return occurrences.groupBy("kind", "id").agg(F.count("*").alias("n_rows"))


def _with_bucket(ids: DataFrame) -> DataFrame:
    return ids.withColumn("lane", hash_bucket(NUM_BUCKETS, "id"))


def _next_code(offset: Column) -> Column:
    row_number = (
        F.row_number()
        .over(Window.partitionBy("kind", "lane").orderBy("id"))
        .cast("bigint")
    )
    code = (offset + row_number - 1) * NUM_BUCKETS + F.col("lane")
    return (
        F.when(code > INT_MAX, F.raise_error("Too many ids for 32-bit codes"))
        .otherwise(code)
        .cast("int")
    )


def assign_codes(ids: DataFrame) -> DataFrame:
    """Add a ``code`` column to rows that are unique by ``kind`` and ``id``."""
    return _with_bucket(ids).withColumn("code", _next_code(F.lit(0))).drop("lane")


def assign_new_codes(ids: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return the ids missing from the dictionary, each assigned an unused ``code``."""
    offsets = dictionary.groupBy(
        "kind", (F.col("code") % NUM_BUCKETS).alias("lane")
    ).agg(F.count("*").alias("taken"))
    new_ids = _with_bucket(ids.join(dictionary, ["kind", "id"], "left_anti"))
    code = _next_code(F.coalesce("taken", F.lit(0)))
    return (
        new_ids.join(offsets, ["kind", "lane"], "left")
        .withColumn("code", code)
        .drop("lane", "taken")
    )


def _mapping_for_kind(dictionary: DataFrame, kind: str) -> DataFrame:
    return (
        dictionary.filter(F.col("kind") == kind)
        .select("id", "code")
        .toDF(*COLUMNS_BY_KIND[kind])
    )


def encode(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace ``user_id`` and ``item_id`` with their codes. Rows with an unknown id are dropped."""
    for kind, (id_column, _) in COLUMNS_BY_KIND.items():
        df = skew_join(df, _mapping_for_kind(dictionary, kind), id_column).drop(
            id_column
        )
    return df


def decode(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Look up and add the original ids for ``user_code`` and ``item_code``."""
    for kind, (_, code_column) in COLUMNS_BY_KIND.items():
        df = skew_join(df, _mapping_for_kind(dictionary, kind), code_column)
    return df


def hash_collisions(ids: DataFrame) -> DataFrame:
    """Return each id's 32-bit string ``hash_code`` and the number of ids of the same kind with that hash."""
    hashed = ids.select("kind", "id", string_hash(F.col("id")).alias("hash_code"))
    hash_counts = hashed.groupBy("kind", "hash_code").agg(
        F.count("*").alias("n_sharing")
    )
    return skew_join(hashed, hash_counts, ["kind", "hash_code"], null_safe=True)
