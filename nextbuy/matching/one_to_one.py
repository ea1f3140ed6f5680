"""Greedy matching without replacement: closest pairs first, each point used at most once.

The result is equivalent to scanning all pairs in order of rounded squared distance, left id and
right id, and accepting a pair whenever both points are unmatched. Spark computes it in passes over
the unmatched points:

1. Left points with identical vectors form a group. Oversized groups (``is_crowd``), which are too
   large to bid with all members, are paired by rank with the right points they are certain to win.
2. Each group builds a list of its nearest right points.
3. Groups bid for the points on their lists until none is outbid (deferred acceptance). If a list
   turns out too short, it is extended and bidding continues.

A pass stops after step 1 if no oversized group remains, so that the other groups search and bid
only once. If there is an oversized group, or a list that is too short at its maximum length, only
the pairs ordered before the first one that group could affect are final; the next pass handles the
rest. The first unmatched pair is always final, so the passes converge to the exact matching.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    least,
    lit,
    log2,
    size,
    sort_array,
    struct,
)

from nextbuy.matching.bidding import run_deferred_acceptance
from nextbuy.matching.crowds import match_duplicate_groups
from nextbuy.matching.free_points import UnmatchedPoints
from nextbuy.matching.neighbors import DEFAULT_SIZES, SearchSizes, search
from nextbuy.matching.sweep import search_for_few
from nextbuy.operators.joins import anti_join, semi_join, union_all
from nextbuy.workspace import materialize

_LIST_GROWTH_FACTOR = 8

# Lists are extended between batches of rounds, so the long tail of small rounds runs only once.
_ROUNDS_PER_BATCH = 6


@dataclass(frozen=True)
class PassSizes:
    """Size limits for one matching pass. None of these changes the result.

    A group bids with at most ``queue`` members. Its neighbour list starts with ``spare`` extra
    candidates, which can grow to ``max_spare`` if needed.
    """

    queue: int = 1000
    spare: int = 16
    max_spare: int = 1024
    search: SearchSizes = DEFAULT_SIZES


def match_one_to_one(
    left: DataFrame, right: DataFrame, sizes: PassSizes | None = None
) -> DataFrame:
    """Return each left point with a unique ``right`` and ``distance``, or nulls if none remain."""
    sizes = sizes or PassSizes()
    null_right = lit(None).cast(right.schema["id"].dataType).alias("right")
    unmatched_left = UnmatchedPoints.of(left, sizes.queue)
    unmatched_right = UnmatchedPoints.of(
        right, _neighbor_list_length(sizes.queue, max(sizes.spare, sizes.max_spare))
    )
    matches = []
    while not unmatched_left.is_empty():
        if matches:
            unmatched_right = unmatched_right.without(
                matches[-1].select(col("right").alias("id"))
            )
        if unmatched_right.is_empty():
            break
        matches.append(materialize(_one_pass(unmatched_left, unmatched_right, sizes)))
        unmatched_left = unmatched_left.without(
            matches[-1].select(col("left").alias("id"))
        )
    unmatched_df = unmatched_left.members(unmatched_left.groups, []).select(
        col("id").alias("left"), null_right, lit(None).cast("double").alias("distance")
    )
    return union_all([unmatched_df, *matches])


def _one_pass(
    left: UnmatchedPoints, right: UnmatchedPoints, sizes: PassSizes
) -> DataFrame:
    if left.groups.filter("is_crowd").isEmpty():
        return _match_by_bidding(left.groups, right.groups, sizes)
    pairs = materialize(_match_duplicates(left, right, sizes))
    remaining = left.crowded.join(
        pairs.select(col("left").alias("id")), "id", "left_anti"
    )
    if (
        remaining.groupBy("vector")
        .count()
        .filter(col("count") >= sizes.queue)
        .isEmpty()
    ):
        return pairs
    return pairs.union(_match_by_bidding(left.groups, right.groups, sizes)).distinct()


def _match_duplicates(
    left: UnmatchedPoints, right: UnmatchedPoints, sizes: PassSizes
) -> DataFrame:
    def add_neighbors(
        candidates: UnmatchedPoints, name: str, groups: DataFrame
    ) -> DataFrame:
        query_cols = {
            "queue": F.slice("queue", 1, sizes.queue),
            "spare": lit(sizes.spare),
        }
        max_neighbors = _neighbor_list_length(sizes.queue, sizes.spare)
        groups = groups.withColumns(query_cols)
        return _with_neighbor_lists(
            search_for_few, groups, candidates.groups, max_neighbors, sizes.search, name
        )

    list_builders = partial(add_neighbors, right, "wishes"), partial(
        add_neighbors, left, "suitors"
    )
    return match_duplicate_groups(left, right, *list_builders, sizes.search).distinct()


def _match_by_bidding(
    left_groups: DataFrame, right_groups: DataFrame, sizes: PassSizes
) -> DataFrame:
    """Run deferred acceptance and return the pairs that are final.

    A pair is final if neither an oversized group's non-bidding members nor the points beyond the
    end of a neighbour list could change it.
    """

    def add_preferences(search_fn: Callable, groups: DataFrame) -> DataFrame:
        max_neighbors = _neighbor_list_length(
            *groups.agg(F.max(size("queue")), F.max("spare")).first()
        )
        points = right_groups.select(
            explode(F.slice("queue", 1, max_neighbors)).alias("id"), "vector"
        )
        return _with_neighbor_lists(
            search_fn, groups, points, max_neighbors, sizes.search, "wishes"
        )

    [n_members] = left_groups.agg(F.sum(size("queue"))).first()
    preferences = add_preferences(
        search, left_groups.withColumn("spare", lit(sizes.spare))
    )
    bids = None
    while True:
        bids = run_deferred_acceptance(preferences, bids, _ROUNDS_PER_BATCH)
        accepted = bids.filter("right IS NOT NULL")
        unmatched = bids.filter("right IS NULL")
        truncated = preferences.filter("is_partial").drop("wishes", "is_partial")
        exhausted = materialize(semi_join(truncated, unmatched.select("bid.id"), "id"))
        extendable = exhausted.filter(col("spare") < sizes.max_spare)
        if not extendable.isEmpty():
            new_spare = least(
                _LIST_GROWTH_FACTOR * col("spare") + 1, lit(sizes.max_spare)
            )
            extended = add_preferences(
                search_for_few, extendable.withColumn("spare", new_spare)
            )
            preferences = materialize(
                anti_join(preferences, extendable, "id").unionByName(extended)
            )
            bids = accepted
        elif bids.agg(F.sum("bid.n_members")).first()[0] == n_members:
            break

    pairs = accepted.select("right", "bid.*")
    sort_key = struct("remoteness", "left")
    exhausted_bids = unmatched.select("bid.*").join(exhausted, "id", "left_semi")
    oversized_group_pairs = pairs.join(
        left_groups.filter("is_crowd"), "id", "left_semi"
    )
    group_cutoffs = (
        oversized_group_pairs.groupBy("id")
        .agg(F.max(sort_key).alias("last"))
        .select("last")
    )
    [cutoff] = (
        group_cutoffs.union(exhausted_bids.select(sort_key)).agg(F.min("last")).first()
    )
    if cutoff:
        cutoff_key = struct(*map(lit, cutoff)).cast(
            group_cutoffs.schema["last"].dataType
        )
        pairs = pairs.filter(sort_key <= cutoff_key)
    return pairs.select("left", "right", "distance")


def _with_neighbor_lists(
    search_fn: Callable,
    groups: DataFrame,
    candidates: DataFrame,
    most_wanted: int,
    sizes: SearchSizes,
    name: str,
) -> DataFrame:
    """Add a sorted list of each group's nearest ``candidates`` and an ``is_partial`` flag.

    The list length is the queue length plus the group's ``spare``, at most ``most_wanted``. Queue
    lengths are rounded up to a power of two so that tasks handle few distinct list lengths.
    """
    n_neighbors = F.pow(2, ceil(log2(size("queue") - 0.25))) + col("spare")
    neighbors = search_fn(
        groups.withColumn("wanted", n_neighbors), candidates, most_wanted, sizes=sizes
    )
    sorted_neighbors = sort_array(
        collect_list(struct("remoteness", "right", "distance"))
    )
    lists = neighbors.groupBy(col("left").alias("id")).agg(sorted_neighbors.alias(name))
    return materialize(
        groups.join(lists, "id").withColumn("is_partial", size(name) == n_neighbors)
    )


def _neighbor_list_length(n_members: int, spare: int) -> int:
    return (1 << (n_members - 1).bit_length()) + spare
