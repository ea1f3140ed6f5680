"""Distributed row numbering, either globally or within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from nextbuy.config import CUSTOMER_KEY
from nextbuy.functions.rows import array_literal
from nextbuy.workspace import materialize


def with_rank(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number per ``within`` group; ``order_by`` must end in a unique key.

    A plain window would sort each group in a single task. Instead, rows are range-partitioned,
    numbered within each partition, and offset by their group's row count in preceding partitions.
    The ``within`` columns must not be null.
    """
    sorted_df = materialize(
        df.repartitionByRange(*within, *order_by)
        .sortWithinPartitions(*within, *order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_df.groupBy("_slice", *within).agg(
        count("*").alias("_size"), F.min("_row").alias("_first")
    )
    # Each group has at most one stats row per partition, which bounds the window and the collect.
    if within:
        running_total = F.sum("_size").over(
            Window.partitionBy(*within).orderBy("_slice")
        )
        offsets = partition_stats.withColumn(
            "_shift", running_total - col("_size") - col("_first")
        )
        sorted_df = sorted_df.join(offsets, ["_slice", *within])
        offset = col("_shift")
    else:
        offsets, n_preceding = {}, 0
        for partition_id, size, first_row_id in sorted(partition_stats.collect()):
            offsets[partition_id], n_preceding = (
                n_preceding - first_row_id,
                n_preceding + size,
            )
        partition_offsets = [
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
        offset = array_literal(partition_offsets, "bigint")[col("_slice")]
    return sorted_df.select(*df.columns, (col("_row") + offset + 1).alias(name))


def stratified_folds(
    df: DataFrame, key: str = CUSTOMER_KEY, label: str = "label", n_folds: int = 5
) -> DataFrame:
    """Add a 0-based ``fold`` column; fold sizes differ by at most one, per label and overall.

    Rows are assigned round-robin in key hash order, so folds depend only on keys and labels.
    """
    if n_folds < 2:
        raise ValueError(f"at least two folds are needed, not {n_folds}")
    hashed = df.withColumn("_hash", xxhash64(key))
    ranked = with_rank(hashed, [label, "_hash", key], "_rank")
    return ranked.select(
        *df.columns, ((col("_rank") - 1) % n_folds).cast("int").alias("fold")
    )
