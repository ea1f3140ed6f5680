"""Bulk matching without replacement for groups with many identical points.

A *duplicate group* (flagged ``is_crowd``) is guaranteed every right point closer than its first
contested candidate, meaning one that another left group is at least as close to. Its members are
assigned those points in order.

*Large groups*, the biggest duplicate groups, get an extra step: each right point is assigned to its
nearest large group, up to the distance at which a smaller group, a tie, or the surplus of a fully
matched large group could affect the result. The number of passes therefore scales with the number
of large groups rather than their size.

Groups tied for exactly the same right points, with nothing closer on either side, form a *tie
block*. Its members and those points are paired in id order, as for a single duplicate group.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    element_at,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    size,
    when,
)

from nextbuy.matching.free_points import UnmatchedPoints
from nextbuy.matching.neighbors import SearchSizes, search
from nextbuy.operators.joins import left_join_all, semi_join
from nextbuy.operators.ranking import with_rank
from nextbuy.workspace import materialize

_ASSIGNMENT_COLUMNS = ["crowd", "remoteness", "distance"]
_PAIR_COLUMNS = ["left", "right", "distance"]

# Groups above this multiple of the queue size would need too many passes using preference lists.
_LARGE_GROUP_QUEUE_FACTOR = 4


def match_duplicate_groups(
    left: UnmatchedPoints,
    right: UnmatchedPoints,
    with_left_prefs: Callable[[DataFrame], DataFrame],
    with_right_prefs: Callable[[DataFrame], DataFrame],
    sizes: SearchSizes,
) -> DataFrame:
    """Return the guaranteed pairs for all ``left`` duplicate groups. A pair may appear twice.

    ``with_left_prefs`` adds to each left group a preference list of its nearest right groups, and
    ``with_right_prefs`` does the reverse. Only duplicate groups and nearby groups are queried.
    """
    left_prefs = with_left_prefs(left.groups.filter("is_crowd"))
    right_prefs = with_right_prefs(_get_listed_candidates(right.groups, left_prefs))
    duplicate_groups = left_prefs.withColumnRenamed("id", "crowd")
    members = _rank_group_members(left, duplicate_groups, ["crowd"], "left")
    counts = members.groupBy("crowd").agg(count("*").alias("n_members"))
    large_groups = materialize(
        counts.filter(col("n_members") > _LARGE_GROUP_QUEUE_FACTOR * left.queue)
    )

    def rank_by_distance(assigned_groups: DataFrame) -> DataFrame:
        groups = assigned_groups.join(right.groups, "id")
        return _rank_group_members(
            right, groups, assigned_groups.drop("id").columns, "right", "remoteness"
        )

    def pair_with_members(ranked_points: DataFrame) -> DataFrame:
        return members.join(ranked_points, ["crowd", "n"]).select(_PAIR_COLUMNS)

    uncontested = rank_by_distance(
        _get_uncontested_candidates(duplicate_groups, right_prefs).select(
            "id", *_ASSIGNMENT_COLUMNS
        )
    )
    last_members = large_groups.withColumnRenamed("n_members", "n")
    if last_members.join(uncontested, ["crowd", "n"], "left_anti").isEmpty():
        return pair_with_members(uncontested)
    assignments = rank_by_distance(
        _assign_to_large_groups(large_groups, left.groups, right.groups, sizes)
    )
    surplus = assignments.join(large_groups, "crowd").filter("n > n_members")
    guaranteed = assignments.filter(
        col("remoteness") < _min_or_inf(surplus, "runner_up")
    )
    pairs = pair_with_members(uncontested.union(guaranteed.select(uncontested.columns)))
    top_candidates = right_prefs.filter("is_favourite")
    tied_ids = _with_nearest_ties(top_candidates, "suitors").select(
        explode("tied.right").alias("id")
    )
    tied_small_groups = semi_join(left.groups.filter("NOT is_crowd"), tied_ids, "id")
    if not tied_small_groups.isEmpty():
        left_prefs = left_prefs.unionByName(with_left_prefs(tied_small_groups))
    ties = materialize(_find_tie_blocks(left_prefs, top_candidates))
    return (
        pairs if ties.isEmpty() else pairs.union(_match_tie_blocks(left, right, ties))
    )


def _get_listed_candidates(right_groups: DataFrame, left_prefs: DataFrame) -> DataFrame:
    """Return the right groups listed in ``left_prefs``, flagging the nearest as ``is_favourite``.

    Only flagged groups can be in a tie block. For the rest, only the two nearest left groups
    matter, so their queues are truncated to two ids.
    """
    candidates = left_prefs.select(
        col("wishes")[0]["remoteness"].alias("least"), inline("wishes")
    )
    is_nearest = bool_or(col("remoteness") == col("least")).alias("is_favourite")
    candidate_flags = candidates.groupBy(col("right").alias("id")).agg(is_nearest)
    queue = when(col("is_favourite"), col("queue")).otherwise(F.slice("queue", 1, 2))
    listed_groups = semi_join(right_groups, candidate_flags, "id").join(
        candidate_flags, "id"
    )
    return materialize(listed_groups.withColumn("queue", queue))


def _rank_group_members(
    side: UnmatchedPoints,
    groups: DataFrame,
    columns: list[str],
    id_column: str,
    *order_by: str,
) -> DataFrame:
    """Return the groups' member ids as ``id_column``, with their rank ``n`` within each ``crowd``."""
    members = materialize(
        side.members(groups, columns).withColumnRenamed("id", id_column)
    )
    return with_rank(members, [*order_by, id_column], "n", ["crowd"])


def _find_tie_blocks(left_prefs: DataFrame, right_prefs: DataFrame) -> DataFrame:
    """Return the group pairs of every tie block that contains a duplicate group.

    ``seeker`` is the left group, ``offer`` the right group and ``crowd`` the block id. The lengths
    of the two sides' preference lists bound the number of groups in a block.
    """
    block_keys = ["remoteness", "offers"]
    left_ties = _with_nearest_ties(left_prefs, "wishes").withColumn(
        "offers", col("tied.right")
    )
    right_ties = _with_nearest_ties(right_prefs, "suitors").withColumn(
        "n_seekers", size("tied")
    )
    blocks = (
        left_ties.groupBy(*block_keys)
        .agg(
            count("*").alias("n_seekers"),
            expr("min(id) FILTER (WHERE is_crowd) AS crowd"),
        )
        .filter("n_seekers > 1 AND crowd IS NOT NULL")
        .withColumn("id", explode("offers"))
        .join(right_ties, ["id", "remoteness", "n_seekers"], "left_semi")
        .groupBy(*block_keys, "crowd")
        .agg(count("*").alias("n_undisputed"))
        .filter(col("n_undisputed") == size("offers"))
    )
    ties = left_ties.join(blocks, block_keys).select("crowd", "id", inline("tied"))
    return ties.withColumnsRenamed({"id": "seeker", "right": "offer"})


def _with_nearest_ties(groups: DataFrame, prefs_column: str) -> DataFrame:
    """Add each preference list's minimum ``remoteness`` and the entries ``tied`` at that value.

    Drops groups whose truncated list may not include all the ties.
    """
    return (
        groups.withColumn("remoteness", col(prefs_column)[0]["remoteness"])
        .withColumn(
            "tied",
            F.filter(prefs_column, lambda x: x["remoteness"] == col("remoteness")),
        )
        .filter(~col("is_partial") | (size("tied") < size(prefs_column)))
    )


def _match_tie_blocks(
    left: UnmatchedPoints, right: UnmatchedPoints, ties: DataFrame
) -> DataFrame:
    def rank_by_id(
        side: UnmatchedPoints, group_column: str, id_column: str
    ) -> DataFrame:
        block_groups = (
            ties.select("crowd", group_column)
            .distinct()
            .withColumn("id", col(group_column))
        )
        return _rank_group_members(
            side,
            block_groups.join(side.groups, "id"),
            ["crowd", group_column],
            id_column,
        )

    pairs = rank_by_id(left, "seeker", "left").join(
        rank_by_id(right, "offer", "right"), ["crowd", "n"]
    )
    return pairs.join(ties, ["crowd", "seeker", "offer"]).select(_PAIR_COLUMNS)


def _assign_to_large_groups(
    large_groups: DataFrame,
    left_groups: DataFrame,
    right_groups: DataFrame,
    sizes: SearchSizes,
) -> DataFrame:
    """Assign right groups to their nearest large group, stopping before the first contested one."""
    large_group_ids = large_groups.select(col("crowd").alias("id"))

    def find_nearest(how: str, k: int) -> DataFrame:
        queries = right_groups.withColumn("wanted", lit(k))
        hits = search(
            queries, left_groups.join(large_group_ids, "id", how), k, sizes=sizes
        )
        return materialize(hits.withColumnsRenamed({"left": "id", "right": "crowd"}))

    nearest_large = find_nearest("left_semi", 2)
    runners_up = nearest_large.filter("rank = 2").select(
        "id", col("remoteness").alias("runner_up")
    )
    nearest_other = find_nearest("left_anti", 1).select(
        "id", col("remoteness").alias("rival")
    )
    candidates = materialize(
        left_join_all(
            nearest_large.filter("rank = 1"), [runners_up, nearest_other], "id"
        )
    )
    cutoff = _min_or_inf(
        candidates.filter("least(rival, runner_up) <= remoteness"), "remoteness"
    )
    return candidates.filter(col("remoteness") < cutoff).select(
        "id", *_ASSIGNMENT_COLUMNS, "runner_up"
    )


def _min_or_inf(df: DataFrame, column: str) -> float:
    return df.agg(coalesce(F.min(column), lit(math.inf))).first()[0]


def _get_uncontested_candidates(
    duplicate_groups: DataFrame, right_prefs: DataFrame
) -> DataFrame:
    """Return each group's candidates before the first that another group is at least as close to."""
    first = col("suitors")[0]
    second = get("suitors", 1)
    has_unique_nearest = second.isNull() | (second["remoteness"] > first["remoteness"])
    owners = right_prefs.select(
        "id", when(has_unique_nearest, first["right"]).alias("owner")
    )
    list_end = when(col("is_partial"), element_at("wishes", -1)["remoteness"])
    candidates = duplicate_groups.select(
        "crowd", list_end.alias("end"), inline("wishes")
    )
    contested_distance = when(~col("owner").eqNullSafe(col("crowd")), col("remoteness"))
    cutoff = F.min(least(contested_distance, "end", lit(math.inf))).over(
        Window.partitionBy("crowd")
    )
    return (
        candidates.withColumnRenamed("right", "id")
        .join(owners, "id")
        .withColumn("stop", cutoff)
        .filter(col("remoteness") < col("stop"))
    )
