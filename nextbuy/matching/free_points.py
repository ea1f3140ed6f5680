"""Tracking of one side's unmatched points during matching without replacement."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
)

from nextbuy.matching.neighbors import first_copies
from nextbuy.operators.joins import union_all
from nextbuy.workspace import materialize


@dataclass(frozen=True)
class UnmatchedPoints:
    """Unmatched points, grouped by vector once and reused across passes.

    ``groups`` has one row per ``vector``, with a ``queue`` of its lowest ids and the lowest as its
    ``id``. A group with a full queue is flagged ``is_crowd``, and all its points are in ``crowded``.
    """

    groups: DataFrame
    crowded: DataFrame
    queue: int

    @classmethod
    def of(
        cls, points: DataFrame, queue: int, *existing_groups: DataFrame
    ) -> UnmatchedPoints:
        """Group the points by vector and append any ``existing_groups`` of other vectors."""
        points = materialize(points)
        new_groups = (
            first_copies(points, queue)
            .groupBy("vector")
            .agg(sort_array(collect_list("id")).alias("queue"))
            .withColumns({"id": col("queue")[0], "is_crowd": size("queue") == queue})
        )
        groups = materialize(union_all([new_groups, *existing_groups]))
        duplicate_groups = groups.filter("is_crowd").select("vector")
        if duplicate_groups.isEmpty():
            return cls(groups, points.limit(0), queue)
        duplicate_points = _join_salted(points, duplicate_groups, queue, "left_semi")
        return cls(groups, materialize(duplicate_points.select("id", "vector")), queue)

    def is_empty(self) -> bool:
        return self.groups.isEmpty()

    def without(self, matched_ids: DataFrame) -> UnmatchedPoints:
        """Return the points not in ``matched_ids``, without regrouping unchanged small groups.

        Members are matched in id order, so a group has changed only if its own id was matched.
        """
        small_groups = self.groups.filter("NOT is_crowd")
        changed, unchanged = (
            small_groups.join(matched_ids, "id", how)
            for how in ("left_semi", "left_anti")
        )
        to_regroup = changed.select(explode("queue").alias("id"), "vector").unionByName(
            self.crowded
        )
        return UnmatchedPoints.of(
            to_regroup.join(matched_ids, "id", "left_anti"), self.queue, unchanged
        )

    def members(self, groups: DataFrame, columns: list[str]) -> DataFrame:
        """Expand ``groups`` to one row per member, with its ``id`` and the group's ``columns``."""
        small_group_members = groups.filter("NOT is_crowd").select(
            *columns, explode("queue").alias("id")
        )
        duplicate_groups = groups.filter("is_crowd").select(*columns, "vector")
        duplicate_group_members = _join_salted(
            self.crowded, duplicate_groups, self.queue, "inner"
        )
        return small_group_members.union(duplicate_group_members.select(*columns, "id"))


def _join_salted(
    points: DataFrame, groups: DataFrame, n_salts: int, how: str
) -> DataFrame:
    """Join on ``vector``, salting the key to spread skewed groups across tasks."""
    salts = explode(sequence(lit(0), lit(n_salts - 1)))
    salted = points.withColumn("salt", pmod(F.hash("id"), lit(n_salts)))
    return salted.join(groups.withColumn("salt", salts), ["vector", "salt"], how)
