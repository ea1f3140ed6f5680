"""Prefix filtering to split large groups of similar but non-matching sets, such as templated pages.

With elements sorted rarest first within a group, two sets can only match if enough of both remains
at their first shared element to reach the similarity threshold (Xiao, Wang, Lin and Yu, 2008).
Other pairs need not be compared. The filter runs in linear time and has no false negatives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, greatest, least, row_number, size

from nextbuy.llm.batches import disable_broadcast
from nextbuy.llm.components import connected_components
from nextbuy.workspace import stored

# Prevents floating-point error from excluding a pair that is exactly at the threshold.
_EPSILON = 1e-6


def find_candidate_groups(sets: DataFrame, threshold: float) -> DataFrame:
    """Return the ``node`` and new ``group`` of each set with a candidate match in its group.

    ``sets`` has columns ``group``, ``node`` and ``elements`` (distinct 64-bit values). Each node
    belongs to exactly one group.
    """
    element_key = col("element").bitwiseXOR(col("group"))
    exploded = stored(
        sets.withColumn("size", size("elements"))
        .withColumn("element", explode("elements"))
        .select("node", "size", element_key.alias("element"))
    )
    shared_counts = stored(exploded.groupBy("element").count().filter("count > 1"))
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "element")
    prefixes = stored(
        exploded.join(disable_broadcast(shared_counts), "element")
        .withColumn("remaining", row_number().over(frequency_window) + _EPSILON)
        .filter(col("remaining") >= threshold * col("size"))
    )

    def can_match(other_size_column: str) -> Column:
        total_size = col("size") + col(other_size_column)
        return col("remaining") * (1 + threshold) >= threshold * total_size

    # The smaller set in a matching pair also meets the overlap bound for a set of its own size.
    prefix_index = stored(
        prefixes.filter(can_match("size"))
        .groupBy("element")
        .agg(F.min("size").alias("least_size"), F.min("node").alias("host"))
    )
    pairs = prefixes.join(disable_broadcast(prefix_index), "element").filter(
        can_match("least_size")
    )
    edge_columns = greatest("node", "host").alias("node"), least("node", "host").alias(
        "root"
    )
    components = connected_components(
        pairs.filter("node != host").select(*edge_columns).distinct()
    )
    roots = (
        components.select("root").distinct().select(col("root").alias("node"), "root")
    )
    return components.union(roots).withColumnRenamed("root", "group")
