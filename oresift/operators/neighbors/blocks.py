"""Partition the search for users with co-rated items into tasks of bounded size.

A self-join of the ratings on the item shuffles one row per pair of raters, which is quadratic for an item that
everybody rates. Two optimisations avoid this without dropping any pairs.

*Withhold each user's hottest item.* A correlation needs two co-rated items, so such users also match on an item
other than their most popular one. If a user's most popular item is hot, the rating goes to a separate ``withheld``
rater list for that item. Users on that list are compared only with the item's regular list, never with each other.
The rating is attached to the user's other ratings in ``top_items`` and ``top_ratings``, and is added back once two
users with the same top item match on another item. Given :class:`Hubs`, users withhold several items in this way,
and pairs that share no other item are handled by :mod:`oresift.operators.neighbors.classes`.

*Shuffle rater lists instead of pairs.* Users are assigned integer codes and grouped into blocks, and an item's rater
list is sent, as packed arrays, once to each block that needs it. Pairs are generated only inside the task, which
immediately drops those with too few common items. The replicated lists dominate the shuffle, so they are sorted and
compressed. When there are many blocks, they are balanced and filled by community, so most raters of an item share one copy.
While the lists are built, user and item ids are replaced with keys from :mod:`oresift.operators.keys`.

A user whose workload alone exceeds the block limits is listed as ``oversized`` and compared using regular joins. So is
a user whose target items have so few raters that looking them up is cheaper than comparing with all overlapping users.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oresift.functions.numbers import ceil_div, hash_bucket
from oresift.operators.graph.communities import user_communities, with_community
from oresift.operators.keys import KeyEncoder, choose_key_encoder
from oresift.operators.neighbors import kernel
from oresift.operators.partitioning import (
    apply_to_blocks,
    count_blocks,
    count_tasks,
    assign_blocks,
)
from oresift.operators.ratings import PAIR_KEY
from oresift.operators.relational import skew_join, union_all
from oresift.runtime import materialize, materialize_with_metrics

# Pickle the kernel by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(kernel)

_PARTY_SIZE = 128

# Up to this many full blocks, replicating the rater lists is cheaper than community detection.
_MOST_HASHED_BLOCKS = 16

# A user's longest rater lists are the most expensive to replicate, so this many of them determine the user's community.
_DECIDING_LISTS = 6

# Spread the pages of a long list over up to this many buckets (``lane``), so no single task replicates it to all blocks.
_MOST_LANES = 256

# ``monotonically_increasing_id`` stores the row number within a partition in this many low bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class BlockLimits:
    """Limits that trade memory per task against shuffle volume. They never affect results.

    An item with more than ``crowded_raters`` raters is hot: it is withheld and its list is split into pages of that size.
    ``meetings`` limits the comparisons per block, i.e. the total length of the rater lists its users request. A user who
    alone exceeds that, or requests more than ``lists_per_user`` lists, is oversized. One joined row is assumed to cost
    ``join_cost`` comparisons. Joins shuffle every rating, so users switch to them only if the savings exceed this cost
    by a full block of work. In a top-k neighbour search, a user withholds up to ``hubs_per_user`` items.
    """

    crowded_raters: int = 1_000
    meetings: int = 4_000_000
    lists_per_user: int = 50_000
    join_cost: int = 20
    hubs_per_user: int = 8


@dataclass(frozen=True)
class ItemPopularity:
    """Rater counts per item. ``crowded_meetings`` is the number of rater pairs on all hot items except the hottest."""

    items: DataFrame
    most_raters: int
    crowded_meetings: float
    n_crowded: int
    n_ratings: int


def count_raters(ratings: DataFrame, limits: BlockLimits) -> ItemPopularity:
    """Count the raters of every item in a single pass."""
    n_raters = F.col("n_raters")
    comparisons = F.when(n_raters > limits.crowded_raters, F.pow(n_raters, 2))
    items, metrics = materialize_with_metrics(
        ratings.groupBy("item_id").agg(F.count("*").alias("n_raters")),
        "popularity",
        most=F.max(n_raters),
        meetings=F.sum(comparisons) - F.max(comparisons),
        n_crowded=F.count(comparisons),
        n_ratings=F.sum(n_raters),
    )
    return ItemPopularity(
        items,
        *(
            metrics[name] or 0
            for name in ("most", "meetings", "n_crowded", "n_ratings")
        ),
    )


@dataclass(frozen=True)
class Hubs:
    """Hub items, which have more than ``bar`` raters, and the class ``members``: users who rated several hubs.

    Each member has their hub ratings (``tops``), their class's rating signature (``shape``) and ``class_id``, and a
    ``position`` within the class, ordered by user id.
    """

    bar: int
    members: DataFrame


@dataclass(frozen=True)
class BlockLayout:
    """The rows to shuffle (``sent``) with their destination ``blocks``, the user codes, and any oversized users.

    A row with only an item is a rater list page, a row with only a user is a block member, and a row with both is a
    target, flagged ``withheld`` if its item is a hub. ``codes`` maps ``user_id`` to an order-preserving ``code``.
    Rows identify users by code and items by key; ``name`` holds the user id of a member or the item id of a target.
    If ``clustered``, blocks are assigned by community, so a member's neighbours tend to be in the same block.
    """

    sent: DataFrame
    n_blocks: int
    codes: DataFrame
    oversized: DataFrame | None
    clustered: bool

    @property
    def rows(self) -> DataFrame:
        """The rows exploded to one per destination ``block``."""
        return self.sent.withColumn("block", F.explode("blocks")).drop("blocks")

    def run(
        self,
        block_fn: Callable[[kernel.Block], Iterator[pa.RecordBatch]],
        schema: str,
        min_common: int,
        skip_zeros: bool,
    ) -> DataFrame:
        """Apply ``block_fn`` to each block and return the rows it yields."""

        def run_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block = kernel.Block(pa.Table.from_batches(batches), min_common, skip_zeros)
            # Arrow's pool would retain the memory used for unpacking, and NumPy, which does the rest, cannot reuse it.
            pa.default_memory_pool().release_unused()
            yield from block_fn(block)

        n_tasks = count_tasks(self.sent.sparkSession, self.n_blocks)
        return apply_to_blocks(self.sent, n_tasks, run_block, schema, rising=["raters"])


def _smallest_int_type(max_value: int) -> str:
    """Return the smallest Spark integer type that can hold ``max_value``."""
    bits = {"tinyint": 7, "smallint": 15, "int": 31, "bigint": 63}
    return next(name for name in bits if max_value < 2 ** bits[name])


def _with_codes(users: DataFrame) -> DataFrame:
    """Add a ``code`` column that numbers the users consecutively in ``user_id`` order."""
    users = materialize(
        users.orderBy("user_id").withColumn("code", F.monotonically_increasing_id()),
        "users",
    )
    partition_id = F.shiftright("code", _ROW_BITS).cast("int")
    partition_sizes = dict(users.groupBy(partition_id).count().collect())
    offsets = list(
        itertools.accumulate(
            (
                partition_sizes.get(i, 0)
                for i in range(max(partition_sizes, default=0) + 1)
            ),
            initial=0,
        )
    )
    code = F.array(*map(F.lit, offsets))[partition_id] + F.col("code") % 2**_ROW_BITS
    return users.withColumn("code", code.cast(_smallest_int_type(offsets[-1])))


def _estimate_work(
    ratings: DataFrame, counted: ItemPopularity, hubs: Hubs | None
) -> DataFrame:
    """Estimate the comparisons (``meetings``) over all rated items and assign a ``party`` per user hash (``node``).

    A party is a small group of users with the same longest rater list. They are co-located, so the list is sent only
    once. Hubs and the most popular item carry no signal for this grouping. Both values only affect partitioning,
    so the ratings are shuffled as hashes; a hash collision just overestimates the workload of the users involved.
    """
    n_raters = F.col("n_raters")
    item_hash = F.xxhash64("item_id").alias("item")
    group_key = F.hash("item", hash_bucket(ceil_div(n_raters, _PARTY_SIZE), "node"))
    is_informative = n_raters <= (hubs.bar if hubs else counted.most_raters - 1)
    edges = ratings.select(F.hash("user_id").alias("node"), item_hash)
    return (
        skew_join(edges, counted.items.select(item_hash, n_raters), "item")
        .groupBy("node")
        .agg(
            F.sum(n_raters).alias("meetings"),
            F.max_by(group_key, F.when(is_informative, n_raters).otherwise(0)).alias(
                "party"
            ),
        )
    )


def _assign_user_codes(
    ratings: DataFrame, counted: ItemPopularity, hot_items: DataFrame, hubs: Hubs | None
) -> DataFrame:
    """Return each user's ``code``, top items, comparisons on all other items (``meetings``) and ``party``."""
    top_entries = F.array(F.max(F.struct("n_raters", "item_id", "rating"))).alias(
        "tops"
    )
    users = (
        ratings.groupBy("user_id")
        .agg(F.count("*").alias("n_lists"))
        .join(
            skew_join(ratings, hot_items, "item_id")
            .groupBy("user_id")
            .agg(top_entries),
            "user_id",
            "left",
        )
        .withColumns({"tops": F.coalesce("tops", F.array()), "node": F.hash("user_id")})
        .join(_estimate_work(ratings, counted, hubs), "node")
    )
    if hubs:
        hub_ratings = hubs.members.select("user_id", F.col("tops").alias("several"))
        users = users.join(hub_ratings, "user_id", "left").withColumn(
            "tops", F.coalesce("several", "tops")
        )
    users = users.select(
        "user_id",
        F.col("tops.item_id").alias("top_items"),
        F.col("tops.rating").alias("top_ratings"),
        F.aggregate(
            "tops.n_raters", F.col("meetings"), lambda acc, n_raters: acc - n_raters
        ).alias("meetings"),
        "n_lists",
        "party",
    )
    return _with_codes(users)


def _with_workloads(
    users: DataFrame, popularity: DataFrame, targets: DataFrame
) -> DataFrame:
    """Add the regular rater lists of each user's top items and targets to their workload, and compute ``n_voters``."""
    top_items = users.select("user_id", F.explode("top_items").alias("item_id"))
    list_lengths = popularity.unionByName(
        top_items.select("item_id", F.lit(-1).alias("n_raters"))
    )
    list_lengths = list_lengths.groupBy("item_id").agg(
        F.sum("n_raters").alias("length"), F.max("n_raters").alias("n_raters")
    )
    extra_work = top_items.unionByName(
        targets.withColumn("is_target", F.lit(True)), allowMissingColumns=True
    )
    extra_work = skew_join(extra_work, list_lengths, "item_id").groupBy("user_id")
    extra_work = extra_work.agg(
        F.sum("length").alias("more_meetings"),
        F.count("*").alias("more_n_lists"),
        F.sum(F.when(F.col("is_target"), F.col("n_raters"))).alias("n_voters"),
    )
    totals = {
        name: F.col(name) + F.coalesce(f"more_{name}", F.lit(0))
        for name in ("meetings", "n_lists")
    }
    return (
        users.join(extra_work, "user_id", "left")
        .withColumns(totals)
        .select(*users.columns, "n_voters")
    )


def _assign_blocks_by_community(
    members: DataFrame, ratings: DataFrame, n_comparisons: int, n_blocks: int
) -> DataFrame:
    """Assign each member a ``block`` in community order, balancing the number of comparisons across blocks."""
    community_members = with_community(
        members, "user_id", user_communities(ratings, _DECIDING_LISTS)
    )
    sort_cols = ["community", "party", "code"]
    assignments = assign_blocks(
        community_members.select(*sort_cols, "meetings"),
        sort_cols,
        F.col("meetings"),
        n_comparisons,
        n_blocks,
    )
    member_details = members.select("user_id", "code", "top_items", "top_ratings")
    return materialize(
        member_details.join(assignments.select("code", "block"), "code"), "members"
    )


def _encode_ids(df: DataFrame, key: KeyEncoder) -> DataFrame:
    """Replace the id columns that are present with ``user_key`` and ``item_key``, and encode the ids in ``top_items``."""
    key_cols = {
        name.replace("_id", "_key"): key(F.col(name))
        for name in PAIR_KEY
        if name in df.columns
    }
    top_item_cols = (
        {"top_items": F.transform("top_items", key)}
        if "top_items" in df.columns
        else {}
    )
    return df.withColumns(key_cols | top_item_cols).drop(*PAIR_KEY)


def _pack_ratings(name: str, ratings: Column) -> list[Column]:
    """Encode each rating as one byte, storing those that a byte cannot represent exactly in ``odd_<name>``."""

    def is_unpackable(rating: Column) -> Column:
        return (F.abs(2 * rating) >= kernel.ODD_RATING) | (
            F.rint(2 * rating) != 2 * rating
        )

    packed = F.transform(
        ratings,
        lambda x: F.when(is_unpackable(x), kernel.ODD_RATING)
        .otherwise(2 * x)
        .cast("tinyint"),
    )
    return [packed.alias(name), F.filter(ratings, is_unpackable).alias(f"odd_{name}")]


def _pack_top_items(df: DataFrame, n_crowded: int) -> DataFrame:
    """Dictionary-encode each row's ``top_items``, with the indices in ``top_places``, and pack its ``top_ratings``."""
    deduplicated = df.withColumnRenamed("top_items", "repeated").withColumn(
        "top_items", F.array_distinct("repeated")
    )
    indices = F.transform(
        "repeated",
        lambda item: (F.array_position("top_items", item) - 1).cast(
            _smallest_int_type(n_crowded)
        ),
    )
    other_cols = (name for name in df.columns if name != "top_ratings")
    return deduplicated.select(
        *other_cols,
        indices.alias("top_places"),
        *_pack_ratings("top_ratings", F.col("top_ratings")),
    )


def _build_rater_pages(
    requests: DataFrame, users: DataFrame, hot_items: DataFrame, n_crowded: int
) -> DataFrame:
    """Build the paginated rater lists, with one array per rater attribute.

    ``requests`` holds the ratings and the targets, whose rating is null. Short lists include the ``blocks`` that need them.
    """
    n_top_items = (
        F.size("top_items").cast(_smallest_int_type(n_crowded)).alias("n_tops")
    )
    entry = F.when(
        F.isnotnull("rating"),
        F.struct("code", "rating", n_top_items, "top_items", "top_ratings"),
    )
    block = F.when(F.isnull("n_pages"), F.col("block"))
    page = F.coalesce(hash_bucket(F.col("n_pages"), "code"), F.lit(0))
    group_keys = ["item_key", "withheld", "page"]
    # Repartition before aggregating: on a large table a task holds few raters per item, so rows are smaller than partial lists.
    pages = (
        skew_join(skew_join(requests, users, "user_key"), hot_items, "item_key", "left")
        .withColumns({"withheld": _is_excluded(), "page": page})
        .repartition(*group_keys)
        .groupBy(*group_keys)
        .agg(
            F.sort_array(F.collect_list(entry)).alias("entries"),
            F.collect_set(block).alias("blocks"),
        )
        .filter(F.size("entries") > 0)
        .select(
            "blocks",
            "item_key",
            "withheld",
            (F.col("page") % _MOST_LANES).alias("lane"),
            F.col("entries.code").alias("raters"),
            *_pack_ratings("ratings", F.col("entries.rating")),
            "entries.n_tops",
            *(
                F.flatten(f"entries.{name}").alias(name)
                for name in ("top_items", "top_ratings")
            ),
        )
    )
    return _pack_top_items(pages, n_crowded)


def _is_excluded() -> Column:
    return F.array_contains("top_items", F.col("item_key"))


def _required_buckets(
    requests: DataFrame, members: DataFrame, hot_items: DataFrame
) -> DataFrame:
    """Return the hot-item list buckets that each block needs. A withheld list is needed only by raters not on it."""
    withheld_flags = F.when(F.col("needs_both"), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    bucket = F.explode(
        F.sequence(F.lit(0), F.least("n_pages", F.lit(_MOST_LANES)) - 1)
    ).alias("lane")
    return (
        skew_join(skew_join(requests, hot_items, "item_key"), members, "user_key")
        .groupBy("item_key", "n_pages", "block")
        .agg(F.bool_or(F.isnotnull("rating") & ~_is_excluded()).alias("needs_both"))
        .withColumn("withheld", F.explode(withheld_flags))
        .select("block", "item_key", "withheld", bucket)
    )


def _union_with_empty_arrays(parts: list[DataFrame]) -> DataFrame:
    """Union ``parts``, defaulting missing arrays to empty: Spark converts runs of null arrays to Arrow in quadratic time."""
    dtypes = {name: dtype for df in parts for name, dtype in df.dtypes}
    defaults = {
        name: (F.array() if dtype.startswith("array") else F.lit(None)).cast(dtype)
        for name, dtype in dtypes.items()
    }
    return union_all(
        df.withColumns(
            {name: defaults[name] for name in dtypes if name not in df.columns}
        )
        for df in parts
    )


def lay_out_blocks(
    ratings: DataFrame,
    limits: BlockLimits,
    wanted: DataFrame | None = None,
    targets: DataFrame | None = None,
    hubs: Hubs | None = None,
    counted: ItemPopularity | None = None,
    voters: DataFrame | None = None,
) -> BlockLayout:
    """Partition the ``wanted`` users (default: all) into blocks, with the rater lists of their items and ``targets``.

    For an item in ``voters``, only the users listed there contribute to predictions. They are sent as an extra page of
    that item, with ``withheld`` set to null.
    """
    lookup_cost = (
        F.coalesce("n_voters", F.lit(0)) * F.col("n_lists") * float(limits.join_cost)
    )
    join_savings = (
        F.lit(0)
        if targets is None
        else F.greatest(F.col("meetings") - lookup_cost, F.lit(0))
    )
    targets = (ratings.limit(0) if targets is None else targets).select(*PAIR_KEY)
    counted = counted or count_raters(ratings, limits)
    popularity = counted.items
    n_raters = F.col("n_raters")
    n_pages = ceil_div(n_raters, limits.crowded_raters).alias("n_pages")
    is_hub = (n_raters > hubs.bar if hubs else F.lit(False)).alias("is_hub")
    hot_items = popularity.filter(n_raters > limits.crowded_raters).select(
        "item_id", n_raters, n_pages, is_hub
    )
    hot_items = (
        materialize(hot_items, "long-lists")
        if counted.n_crowded
        else hot_items.limit(0)
    )
    users = _assign_user_codes(ratings, counted, hot_items, hubs)

    workloads = _with_workloads(users, popularity, targets)
    if wanted is not None:
        workloads = workloads.join(
            wanted.select("user_id").distinct(), "user_id", "left_semi"
        )
    fits_in_block = (F.col("meetings") <= limits.meetings) & (
        F.col("n_lists") <= limits.lists_per_user
    )
    workloads, metrics = materialize_with_metrics(
        workloads,
        "workloads",
        meetings=F.sum(F.when(fits_in_block, F.col("meetings"))),
        needed_meetings=F.sum(
            F.when(fits_in_block & (join_savings == 0), F.col("meetings"))
        ),
        saving=F.sum(F.when(fits_in_block, join_savings)),
        has_oversized=F.bool_or(~fits_in_block),
    )
    if (
        metrics["has_oversized"]
        or (metrics["saving"] or 0)
        > limits.meetings + limits.join_cost * counted.n_ratings
    ):
        fits_in_block &= join_savings == 0
        metrics |= {"meetings": metrics["needed_meetings"], "has_oversized": True}
    n_blocks = count_blocks(ratings.sparkSession, metrics["meetings"], limits.meetings)
    clustered = (metrics["meetings"] or 0) > _MOST_HASHED_BLOCKS * limits.meetings
    if clustered:
        members = _assign_blocks_by_community(
            workloads.filter(fits_in_block), ratings, metrics["meetings"], n_blocks
        )
    else:
        members = workloads.filter(fits_in_block).withColumn(
            "block", hash_bucket(n_blocks, "party")
        )

    encoder = choose_key_encoder(
        users.select("user_id"),
        popularity.select("item_id").union(targets.select("item_id")).distinct(),
    )
    requests = _encode_ids(
        ratings.select(*PAIR_KEY, "rating").unionByName(
            targets, allowMissingColumns=True
        ),
        encoder,
    )
    target_rows = skew_join(
        targets, members.select("user_id", "code", "block"), "user_id"
    )
    target_rows = _encode_ids(target_rows.withColumn("name", F.col("item_id")), encoder)
    hot_items = _encode_ids(hot_items, encoder)
    members = _encode_ids(members.withColumn("name", F.col("user_id")), encoder)
    users_with_blocks = _encode_ids(users, encoder).join(
        members.select("code", "block"), "code", "left"
    )
    pages = _build_rater_pages(
        requests, users_with_blocks, hot_items, counted.n_crowded
    )
    pages = skew_join(
        pages,
        _required_buckets(requests, members, hot_items),
        ["item_key", "withheld", "lane"],
        "left",
    )
    destination_blocks = F.when(F.isnull("block"), F.col("blocks")).otherwise(
        F.array("block")
    )
    pages = (
        pages.withColumn("blocks", destination_blocks)
        .filter(F.size("blocks") > 0)
        .drop("lane", "block")
    )
    member_rows = _pack_top_items(
        members.select("block", "name", "code", "top_items", "top_ratings"),
        counted.n_crowded,
    )
    target_rows = skew_join(target_rows, hot_items, "item_key", "left")
    parts = [
        member_rows,
        target_rows.select(
            "block", "name", "code", "item_key", F.col("is_hub").alias("withheld")
        ),
    ]
    if voters is not None:
        voter_lists = _encode_ids(skew_join(voters, users, "user_id"), encoder).groupBy(
            "item_key"
        )
        voter_lists = voter_lists.agg(F.collect_list("code").alias("raters"))
        parts.append(
            skew_join(
                target_rows.select("block", "item_key").distinct(),
                voter_lists,
                "item_key",
            )
        )
    return BlockLayout(
        _union_with_empty_arrays(
            [
                pages,
                *(
                    part.withColumn("blocks", F.array("block")).drop("block")
                    for part in parts
                ),
            ]
        ),
        n_blocks,
        users.select("user_id", "code"),
        (
            workloads.filter(~fits_in_block).select("user_id")
            if metrics["has_oversized"]
            else None
        ),
        clustered,
    )
