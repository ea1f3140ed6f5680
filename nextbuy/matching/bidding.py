"""Stable matching by deferred acceptance (Gale and Shapley, 1962), implemented with joins.

The members of a left group bid, in id order, for the nearest right points that would accept them.
Each right point keeps its best bid, ordered by ``remoteness`` (rounded squared distance) and left
id. An outbid group bids again, further down its preference list. Both sides rank pairs in the same
order, so the stable matching is unique and equals greedy matching by ascending distance.

A *bid* holds ``remoteness``, the member as ``left``, ``distance``, and the group's ``id``. When a
preference list is exhausted, the remaining members share a placeholder bid with a null ``right``,
so that every member is accounted for.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    broadcast,
    col,
    collect_list,
    element_at,
    explode,
    first,
    get,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from nextbuy.functions.rows import alias_columns
from nextbuy.operators.joins import semi_join
from nextbuy.workspace import materialize

_MAX_BROADCAST_KEYS = 500_000


def run_deferred_acceptance(
    preferences: DataFrame, bids: DataFrame | None = None, max_rounds: int | None = None
) -> DataFrame:
    """Return the winning ``bid`` for each ``right`` point at convergence or after ``max_rounds``.

    ``preferences`` has one row per group: its ``id``, members (``queue``) and ranked candidates
    (``wishes``). Pass existing ``bids`` to resume from them; they stay valid even if they were made
    with shorter preference lists. A round with few active groups shuffles and materializes only
    their preference lists and the bids for points on those lists.
    """
    preferences = preferences.select("id", "queue", "wishes")
    bidders = (
        preferences
        if bids is None
        else materialize(_filter_outbid_groups(preferences, bids))
    )
    if bids is None:
        candidate = col("wishes")[0]
        bids = preferences.select(
            candidate["right"].alias("right"), _build_bid(candidate, lit(0), 1)
        ).filter("false")
    for n_rounds in itertools.count(1):
        n_members, n_candidates = bidders.agg(
            F.sum(size("queue")), F.sum(size("wishes"))
        ).first()
        if not n_members:
            break
        if n_candidates > _MAX_BROADCAST_KEYS and n_rounds > 1:
            # Otherwise Spark joins each round's bids separately and can fail to align the results.
            bids = materialize(_select_earliest_bids(bids))
        candidate_ids = _broadcast_if_small(
            bidders.select(explode("wishes.right").alias("right")), n_candidates
        )
        current_bids = _select_earliest_bids(
            bids.join(candidate_ids, "right", "left_semi")
        )
        round_bids = materialize(
            current_bids.union(_generate_bids(bidders, current_bids))
        )
        bids = bids.union(round_bids)
        if n_rounds == max_rounds:
            break

        # Each new bid is rejected or displaces at most one other, so n_members bounds the losses.
        point_bids = round_bids.filter("right IS NOT NULL")
        submitted, accepted = (
            df.select("right", "bid.id")
            for df in (point_bids, _select_earliest_bids(point_bids))
        )
        outbid_ids = submitted.join(accepted, ["right", "id"], "left_anti").select("id")
        bidders = materialize(
            preferences.join(
                _broadcast_if_small(outbid_ids, n_members), "id", "left_semi"
            )
        )
    return materialize(_select_earliest_bids(bids))


def _select_earliest_bids(bids: DataFrame) -> DataFrame:
    """Return the best bid for each right point and the best placeholder bid for each group."""
    grouped = bids.groupBy("right", when(col("right").isNull(), col("bid.id")))
    return grouped.agg(F.min("bid").alias("bid")).select("right", "bid")


def _broadcast_if_small(keys: DataFrame, row_count_bound: int) -> DataFrame:
    return broadcast(keys) if row_count_bound <= _MAX_BROADCAST_KEYS else keys


def _filter_outbid_groups(preferences: DataFrame, bids: DataFrame) -> DataFrame:
    """Return the preference lists of groups whose existing bids do not cover all their members."""
    group_sizes = preferences.select("id", size("queue").alias("n_open"))
    deltas = group_sizes.union(bids.select("bid.id", -col("bid.n_members")))
    outbid_groups = (
        deltas.groupBy("id").agg(F.sum("n_open").alias("n_open")).filter("n_open > 0")
    )
    return semi_join(preferences, materialize(outbid_groups), "id")


def _generate_bids(preferences: DataFrame, current_bids: DataFrame) -> DataFrame:
    """Assign each group's candidates to its members in order, skipping any with a better bid."""
    candidates = preferences.select(
        "id", "queue", posexplode("wishes").alias("place", "wish")
    )
    queue_on_first_row = when(col("place") == 0, col("queue")).alias("queue")
    sorted_candidates = sort_array(
        collect_list(struct("remoteness", "right", "distance", "bid"))
    )
    preferences_with_bids = (
        candidates.select("id", queue_on_first_row, "wish.*")
        .join(current_bids, "right", "left")
        .groupBy("id")
        .agg(
            first("queue", ignorenulls=True).alias("queue"),
            sorted_candidates.alias("wishes"),
        )
    )

    def append_if_winning(acc: Column, candidate: Column) -> Column:
        member = get("queue", size(acc))
        new_bid = struct(
            *alias_columns({"remoteness": candidate["remoteness"], "left": member})
        )
        current_bid = struct(
            *[candidate["bid"][name].alias(name) for name in ("remoteness", "left")]
        )
        is_winning = member.isNotNull() & (
            candidate["bid"].isNull() | (new_bid <= current_bid)
        )
        return when(is_winning, array_append(acc, candidate)).otherwise(acc)

    def build_bid_row(candidate: Column, place: Column) -> Column:
        return struct(
            candidate["right"].alias("right"), _build_bid(candidate, place, 1)
        )

    last_candidate = element_at("wishes", -1)
    n_unmatched = size("queue") - size("won")
    null_right = when(lit(False), last_candidate["right"]).alias("right")
    placeholder_bid = struct(
        null_right, _build_bid(last_candidate, size("won"), n_unmatched)
    )
    empty_array = F.slice(array_append("wishes", last_candidate), 1, 0)
    return (
        preferences_with_bids.withColumn(
            "won", aggregate("wishes", empty_array, append_if_winning)
        )
        .select(inline(array_append(transform("won", build_bid_row), placeholder_bid)))
        .filter(col("bid.n_members") > 0)
    )


def _build_bid(candidate: Column, place: Column, n_members: Column | int) -> Column:
    fields = {
        "remoteness": candidate["remoteness"],
        "left": get("queue", place),
        "distance": candidate["distance"],
        "id": col("id"),
        "n_members": n_members,
    }
    return struct(*alias_columns(fields)).alias("bid")
