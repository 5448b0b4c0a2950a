"""Per-task kernel that processes one block of users with sparse matrix products on NumPy arrays.

:mod:`oresift.operators.neighbors.blocks` assigns users and rater lists to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Relative tolerance: a variance or covariance below this fraction of its input sums is floating-point error.
NOISE = 1e-13

# Users are processed in small batches so that the working arrays fit in the CPU cache.
_MEETINGS_PER_STEP = 100_000

# Ratings are encoded as half-star counts. This sentinel marks a rating stored separately at full precision.
ODD_RATING = 127

Columns = dict[str, np.ndarray]


def _dictionary_encode(*columns: pa.ChunkedArray) -> tuple[pa.Array, list[np.ndarray]]:
    """Return a shared sorted dictionary and each column's indices into it, using -1 for null."""
    encoded = pa.concat_arrays(
        [column.combine_chunks() for column in columns]
    ).dictionary_encode()
    order = pc.sort_indices(encoded.dictionary)
    ranks = np.append(np.argsort(order.to_numpy()), -1)
    indices = ranks[encoded.indices.fill_null(-1).to_numpy()]
    return encoded.dictionary.take(order), np.split(
        indices, np.cumsum([len(column) for column in columns[:-1]])
    )


def _names(keys: pa.Array, table: pa.Table, key_column: str) -> pa.Array:
    """Look up each key in ``key_column`` and return the matching ``name``, or null if there is none."""
    lookup = table.select([key_column, "name"]).drop_null()
    return (
        lookup["name"]
        .take(pc.index_in(keys, lookup[key_column].combine_chunks()))
        .combine_chunks()
    )


def _take(columns: Columns, selection: np.ndarray | slice) -> Columns:
    return {name: values[selection] for name, values in columns.items()}


def _expand_requests(requests: Columns) -> tuple[np.ndarray, np.ndarray]:
    """Explode requests into aligned arrays of request indices and rater list entry indices."""
    lengths = requests["length"]
    offsets = requests["start"] - (np.cumsum(lengths) - lengths)
    return np.repeat(np.arange(len(lengths)), lengths), np.arange(
        lengths.sum()
    ) + np.repeat(offsets, lengths)


def _places(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within consecutive segments of the given lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of equal non-negative values."""
    starts = np.flatnonzero(np.diff(sorted_values, prepend=-1))
    return starts, np.diff(starts, append=len(sorted_values))


def _unpack_ratings(table: pa.Table, name: str) -> np.ndarray:
    half_stars = pc.list_flatten(table[name]).to_numpy()
    ratings = half_stars / 2
    ratings[half_stars == ODD_RATING] = pc.list_flatten(table[f"odd_{name}"]).to_numpy()
    return ratings


def _correlate(pair: np.ndarray, x: np.ndarray, y: np.ndarray) -> Columns:
    n = np.bincount(pair)
    sum_x, sum_y, sum_xx, sum_yy, sum_xy = (
        np.bincount(pair, term) for term in (x, y, x * x, y * y, x * y)
    )
    variance_x = n * sum_xx - sum_x * sum_x
    variance_y = n * sum_yy - sum_y * sum_y
    covariance = n * sum_xy - sum_x * sum_y
    is_defined = (
        (variance_x > NOISE * n * sum_xx)
        & (variance_y > NOISE * n * sum_yy)
        & (np.abs(covariance) > NOISE * n * np.sqrt(sum_xx * sum_yy))
    )
    weight = np.zeros(len(n))
    weight[is_defined] = covariance[is_defined] / np.sqrt(
        variance_x[is_defined] * variance_y[is_defined]
    )
    return {"n_common": n, "neighbor_mean": sum_y / n, "weight": np.clip(weight, -1, 1)}


class Block:
    """A block's member users, their targets and the rater lists they need, encoded as integer arrays.

    A *request* consists of a member, an item and the range of rater list entries to scan for that item.
    """

    def __init__(self, table: pa.Table, min_common: int, skip_zeros: bool):
        self.min_common = min_common
        self.skip_zeros = skip_zeros
        is_list = table["code"].is_null()
        is_allowlist = table["withheld"].is_null()
        pages = table.filter(pc.and_not(is_list, is_allowlist))
        pages = pages.sort_by([("item_key", "ascending"), ("withheld", "ascending")])
        user_rows = table.filter(table["code"].is_valid())
        allowlists = table.filter(pc.and_(is_list, is_allowlist))
        top_rows = pa.concat_tables([pages, user_rows])
        members = user_rows.filter(user_rows["item_key"].is_null())

        self.codes, (self.rater, member, voter) = _dictionary_encode(
            pc.list_flatten(pages["raters"]),
            user_rows["code"],
            pc.list_flatten(allowlists["raters"]),
        )
        item_keys, (page_item, top_item, target_item, self.roll_item) = (
            _dictionary_encode(
                pages["item_key"],
                pc.list_flatten(top_rows["top_items"]),
                user_rows["item_key"],
                allowlists["item_key"],
            )
        )
        n_voters = pc.list_value_length(allowlists["raters"]).to_numpy()
        self.enrolled = np.sort(
            np.repeat(self.roll_item, n_voters) * len(self.codes) + voter
        )
        self.user_ids = _names(self.codes, members, "code")
        self.item_ids = _names(item_keys, user_rows, "item_key")
        self.codes = self.codes.cast(pa.int64())
        self.rating = _unpack_ratings(pages, "ratings")
        self.is_hub = np.zeros(len(self.item_ids), bool)
        self.is_hub[target_item[user_rows["withheld"].fill_null(False).to_numpy()]] = (
            True
        )

        n_items, n_indices = (
            pc.list_value_length(top_rows[name]).to_numpy()
            for name in ("top_items", "top_places")
        )
        item_offsets = np.repeat(np.cumsum(n_items) - n_items, n_indices)
        top_item = top_item[
            item_offsets + pc.list_flatten(top_rows["top_places"]).to_numpy()
        ]

        # Build two matrices with one row per user: the withheld items, padded with -1, and their ratings.
        n_withheld = np.append(
            pc.list_flatten(pages["n_tops"]),
            pc.list_value_length(user_rows["top_items"]),
        )
        nonempty = np.flatnonzero(n_withheld)
        n_withheld = n_withheld[nonempty].astype(np.int64)
        slots = np.repeat(np.append(self.rater, member)[nonempty], n_withheld), _places(
            n_withheld
        )
        shape = len(self.codes), n_withheld.max(initial=0)
        self.top_item = np.full(shape, -1)
        self.top_rating = np.zeros(shape)
        self.top_item[slots], self.top_rating[slots] = top_item, _unpack_ratings(
            top_rows, "top_ratings"
        )

        # Item i has two adjacent rater lists: regular entries in list 2i and withheld entries in list 2i + 1.
        page_list = 2 * page_item + pages["withheld"].to_numpy()
        page_start = np.append(
            0, np.cumsum(pc.list_value_length(pages["raters"]).to_numpy())
        )
        self.list_start = page_start[
            np.searchsorted(page_list, np.arange(2 * len(self.item_ids) + 1))
        ]

        # Most entries belong to non-members, so look up the list index for member entries only.
        is_member = self.user_ids.is_valid().to_numpy(zero_copy_only=False)
        member_entry = np.flatnonzero(is_member[self.rater])
        member_list = page_list[np.searchsorted(page_start, member_entry, "right") - 1]
        member_entry = member_entry[member_list % 2 == 0]
        member_list = member_list[member_list % 2 == 0]
        withheld_slots = np.nonzero(is_member[:, None] & (self.top_item >= 0))
        self.rated = self._requests(
            np.append(self.rater[member_entry], withheld_slots[0]),
            np.append(member_list // 2, self.top_item[withheld_slots]),
            n_lists=np.repeat([2, 1], [len(member_entry), len(withheld_slots[0])]),
            rating=np.append(
                self.rating[member_entry], self.top_rating[withheld_slots]
            ),
        )
        self.targets = self._requests(
            member[target_item >= 0], target_item[target_item >= 0], n_lists=1
        )

    def similarities(
        self, decimals: int, rank_by: Sequence[str], k: int | None, mirrored: bool
    ) -> Iterator[pa.RecordBatch]:
        """Yield each member's similarities to other users, optionally limited to the top ``k`` by ``rank_by``.

        Every neighbour has a code; ``neighbor_id`` is set only for members of this block.
        """
        for rated, _ in self._steps():
            pairs = self._compare(rated, mirrored)
            pairs = _take(pairs, pairs["user_id"] != pairs["neighbor_code"])
            scaled = pairs["weight"] * 10**decimals
            pairs["weight"] = np.trunc(scaled + np.copysign(0.5, scaled)) / 10**decimals
            if k is not None:
                order = np.lexsort(
                    [*(-pairs[name] for name in reversed(rank_by)), pairs["user_id"]]
                )
                pairs = _take(
                    pairs, order[_places(_find_runs(pairs["user_id"])[1]) < k]
                )
            yield self._decode(pairs | {"neighbor_id": pairs["neighbor_code"]})

    def votes(self) -> Iterator[pa.RecordBatch]:
        """Yield the neighbours' ratings of each target item, along with their similarity to the member."""
        return map(self._decode, self._votes())

    def tallies(self) -> Iterator[pa.RecordBatch]:
        """Sum the votes per target. For hub items, subtract the same votes weighted on withheld items alone."""
        for votes in self._votes():
            baseline_votes = self._by_tops(_take(votes, self.is_hub[votes["item_id"]]))
            sign = np.repeat(
                [1, -1], [len(votes["weight"]), len(baseline_votes["weight"])]
            )
            net = {name: np.append(votes[name], baseline_votes[name]) for name in votes}

            keys, target = np.unique(
                net["user_id"] * len(self.item_ids) + net["item_id"],
                return_inverse=True,
            )
            sums = dict(
                zip(("user_id", "item_id"), np.divmod(keys, len(self.item_ids)))
            )
            terms = {
                "n_overlapping": sign,
                "n_weighted": sign * (net["weight"] != 0),
                "numerator": sign
                * net["weight"]
                * np.where(net["weight"], net["rating"] - net["neighbor_mean"], 0),
                "denominator": sign * np.abs(net["weight"]),
            }
            sums |= {
                name: np.bincount(target, term).astype(term.dtype)
                for name, term in terms.items()
            }
            yield self._decode(sums)

    def _votes(self) -> Iterator[Columns]:
        """Yield votes from each item's regular rater list and from the neighbours' withheld ratings.

        A listed rater not already paired with the member may still share hub items with them. Such votes are
        excluded when the target item is itself a hub.
        """
        n_users = len(self.codes)
        n_items = len(self.item_ids)
        for rated, targets in self._steps():
            pairs = self._compare(rated)
            user = pairs["user_id"]
            neighbor = pairs["neighbor_code"]

            target, entry = _expand_requests(targets)
            pair_keys = user * n_users + neighbor
            probe_keys = targets["user"][target] * n_users + self.rater[entry]
            pair = np.searchsorted(pair_keys, probe_keys)
            matched = np.append(pair_keys, -1)[pair] == probe_keys

            top_pair, slot = np.nonzero(self.top_item[neighbor] >= 0)
            top_item = self.top_item[neighbor[top_pair], slot]
            top_rating = self.top_rating[neighbor[top_pair], slot]
            is_target = np.isin(
                user[top_pair] * n_items + top_item,
                targets["user"] * n_items + targets["item"],
            )

            votes = _take(pairs, np.append(pair[matched], top_pair[is_target]))
            votes["item_id"] = np.append(
                targets["item"][target[matched]], top_item[is_target]
            )
            votes["rating"] = np.append(
                self.rating[entry[matched]], top_rating[is_target]
            )
            if self.top_item.shape[1] >= self.min_common:
                unmatched = ~matched & ~self.is_hub[targets["item"][target]]
                requests = _take(targets, target[unmatched])
                entry = entry[unmatched]
                raters = {
                    "neighbor_code": self.rater[entry],
                    "rating": self.rating[entry],
                }
                extra_votes = self._by_tops(
                    {"user_id": requests["user"], "item_id": requests["item"], **raters}
                )
                votes = {
                    name: np.append(votes[name], extra_votes[name]) for name in votes
                }
            yield self._admitted(votes)

    def _admitted(self, votes: Columns) -> Columns:
        """Filter votes by each item's voter allowlist. Items without an allowlist keep all their votes."""
        keys = votes["item_id"] * len(self.codes) + votes["neighbor_code"]
        is_allowed = np.searchsorted(self.enrolled, keys, "right") > np.searchsorted(
            self.enrolled, keys
        )
        return _take(votes, is_allowed | ~np.isin(votes["item_id"], self.roll_item))

    def _by_tops(self, votes: Columns) -> Columns:
        """Weight votes on shared withheld items alone, keeping pairs with at least ``min_common`` of them."""
        shared = self._shared_tops(votes["user_id"], votes["neighbor_code"])
        vote_indices, pair = np.unique(shared["pair"], return_inverse=True)
        votes = _take(votes, vote_indices) | _correlate(pair, shared["x"], shared["y"])
        return _take(votes, votes["n_common"] >= self.min_common)

    def _requests(
        self,
        user: np.ndarray,
        item: np.ndarray,
        n_lists: np.ndarray | int,
        **extra: np.ndarray,
    ) -> Columns:
        start = self.list_start[2 * item]
        end = self.list_start[2 * item + n_lists]
        return _take(
            {
                "user": user,
                "item": item,
                "start": start,
                "length": end - start,
                **extra,
            },
            np.argsort(user),
        )

    def _steps(self) -> Iterator[list[Columns]]:
        """Yield batches of rated-item requests and target requests, never splitting a member across batches."""
        request_sets = self.rated, self.targets
        cost = sum(
            np.bincount(requests["user"], requests["length"], len(self.codes))
            for requests in request_sets
        )
        first_users, n_users = _find_runs(
            (np.cumsum(cost) - cost) // _MEETINGS_PER_STEP
        )
        for bounds in zip(first_users, first_users + n_users):
            yield [
                _take(requests, slice(*np.searchsorted(requests["user"], bounds)))
                for requests in request_sets
            ]

    def _compare(self, rated: Columns, mirrored: bool = False) -> Columns:
        """Correlate pairs with at least ``min_common`` common items, sorted by user and neighbour.

        If ``mirrored``, swap the roles: zero filtering and ``neighbor_mean`` use the member's ratings.
        """
        request, entry = _expand_requests(rated)
        if self.skip_zeros:
            is_nonzero = (
                rated["rating"][request] if mirrored else self.rating[entry]
            ) != 0
            request = request[is_nonzero]
            entry = entry[is_nonzero]
        pair_keys = rated["user"][request] * len(self.codes) + self.rater[entry]
        order = np.argsort(pair_keys)
        starts, n_matches = _find_runs(pair_keys[order])
        user = rated["user"][request[order[starts]]]
        neighbor = self.rater[entry[order[starts]]]

        shared = self._shared_tops(user, neighbor, mirrored)
        eligible = (
            n_matches + np.bincount(shared["pair"], minlength=len(user))
            >= self.min_common
        )
        matches = order[np.repeat(eligible, n_matches)]
        shared = _take(shared, eligible[shared["pair"]])
        user = user[eligible]
        neighbor = neighbor[eligible]

        pair = np.append(
            np.repeat(np.arange(len(user)), n_matches[eligible]),
            np.cumsum(eligible)[shared["pair"]] - 1,
        )
        x = np.append(rated["rating"][request[matches]], shared["x"])
        y = np.append(self.rating[entry[matches]], shared["y"])
        return {
            "user_id": user,
            "neighbor_code": neighbor,
            **_correlate(pair, *((y, x) if mirrored else (x, y))),
        }

    def _shared_tops(
        self, user: np.ndarray, neighbor: np.ndarray, mirrored: bool = False
    ) -> Columns:
        """Return ratings ``x`` and ``y`` of items withheld for both users of a ``pair``, honouring ``skip_zeros``."""
        user_items = self.top_item[user, :, None]
        neighbor_items = self.top_item[neighbor, None, :]
        pair, user_slot, neighbor_slot = np.nonzero(
            (user_items >= 0) & (user_items == neighbor_items)
        )
        shared = {
            "pair": pair,
            "x": self.top_rating[user[pair], user_slot],
            "y": self.top_rating[neighbor[pair], neighbor_slot],
        }
        return (
            _take(shared, shared["x" if mirrored else "y"] != 0)
            if self.skip_zeros
            else shared
        )

    def _decode(self, columns: Columns) -> pa.RecordBatch:
        user_lookups = dict.fromkeys(("user_id", "neighbor_id"), self.user_ids)
        lookups = {
            **user_lookups,
            "neighbor_code": self.codes,
            "item_id": self.item_ids,
        }
        return pa.record_batch(
            {
                name: lookups[name].take(values) if name in lookups else values
                for name, values in columns.items()
            }
        )


def top_deviations(edges: pa.Table, tolerance: float) -> pa.Table:
    """Return each user's top ``n_wanted`` neighbour-rated items by weighted ``deviation``.

    Each edge holds a user and one neighbour's ``item_codes`` and ``ratings``. Ties within ``tolerance`` are all kept.
    """
    user_ids, [edge_user] = _dictionary_encode(edges["user_id"])
    item_codes, [item] = _dictionary_encode(pc.list_flatten(edges["item_codes"]))
    edge = np.repeat(
        np.arange(len(edges)), pc.list_value_length(edges["item_codes"]).to_numpy()
    )
    weight = edges["weight"].to_numpy()[edge]
    centred = (
        pc.list_flatten(edges["ratings"]).to_numpy()
        - edges["neighbor_mean"].to_numpy()[edge]
    )

    pair_keys, pair = np.unique(
        edge_user[edge] * len(item_codes) + item, return_inverse=True
    )
    deviation = np.bincount(pair, weight * centred) / np.bincount(pair, weight)
    user, item = np.divmod(pair_keys, len(item_codes))

    limits = np.zeros(len(user_ids), np.int64)
    limits[edge_user] = edges["n_wanted"].to_numpy()
    by_user = np.split(deviation, _find_runs(user)[0][1:])
    thresholds = np.array(
        [np.sort(deviations)[-n:][0] for deviations, n in zip(by_user, limits)]
    )
    mask = deviation >= thresholds[user] - tolerance
    return pa.table(
        {
            "user_id": user_ids.take(user[mask]),
            "item_code": item_codes.take(item[mask]),
            "deviation": deviation[mask],
        }
    )
