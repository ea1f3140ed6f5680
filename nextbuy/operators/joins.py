"""Joins on a customer key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from nextbuy.config import DEFAULTS, CUSTOMER_KEY
from nextbuy.functions.levels import threshold_score
from nextbuy.operators.bloom import BloomFilter
from nextbuy.workspace import materialize

MAX_BROADCAST_KEYS = 2_000_000

_N_SALTS = 256


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def left_join_all(
    base: DataFrame, others: Iterable[DataFrame], key: str = CUSTOMER_KEY
) -> DataFrame:
    """Left join each DataFrame onto ``base``; all joins share the same partitioning."""
    return reduce(lambda left, right: left.join(right, key, "left"), others, base)


def full_join_all(dfs: Sequence[DataFrame], key: str = CUSTOMER_KEY) -> DataFrame:
    """Full outer join DataFrames, dropping null keys. Keys must be unique within each input.

    Chained full joins would reshuffle the growing result at every step, because the coalesced
    join key is a new expression. A union followed by an aggregation shuffles each row once.
    """
    columns = [name for df in dfs for name in df.columns if name != key]
    duplicates = sorted({name for name in columns if columns.count(name) > 1})
    if duplicates:
        raise ValueError(
            f"columns found in more than one table: {', '.join(duplicates)}"
        )
    # Repartition first to skip a map-side aggregation that would have nothing to combine.
    unioned = union_all(dfs).filter(col(key).isNotNull()).repartition(key)
    if not columns:
        return unioned.distinct()
    return unioned.groupBy(key).agg(*[F.max(name).alias(name) for name in columns])


def full_join_copartitioned(
    dfs: Sequence[DataFrame], key: str = CUSTOMER_KEY
) -> DataFrame:
    """Like ``full_join_all``, but shuffle-free for inputs co-partitioned on a non-null key.

    Each input contributes the keys absent from all earlier inputs and is left joined to the later
    ones. Only left joins are used: a full join loses the partitioning, and Spark would push an
    anti join down below an event log's aggregation.
    """

    def exclude_seen_keys(df: DataFrame, previous_df: DataFrame) -> DataFrame:
        seen = previous_df.select(key, lit(True).alias("_seen"))
        return df.join(seen, key, "left").filter(col("_seen").isNull()).drop("_seen")

    return union_all(
        left_join_all(reduce(exclude_seen_keys, dfs[:i], df), dfs[i + 1 :], key)
        for i, df in enumerate(dfs)
    )


def salt_of(column: str) -> Column:
    """Hash a column to one of a fixed number of salts, used to spread the rows of a hot key."""
    return pmod(xxhash64(column), lit(_N_SALTS))


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, by: str, how: str
) -> DataFrame:
    """Run an inner or left join salted on column ``by`` to spread skewed keys across tasks.

    Each ``lookup`` row is replicated only for the salts its key has, so rare keys cost no extra.
    """
    salted = df.withColumn("_salt", salt_of(by))
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "_salt"], how).drop("_salt")


def semi_join(df: DataFrame, members: DataFrame, key: str = CUSTOMER_KEY) -> DataFrame:
    """Return the rows whose key is in ``members``, preserving duplicates."""
    return _filter_by_membership(df, members, key, "left_semi")


def anti_join(df: DataFrame, members: DataFrame, key: str = CUSTOMER_KEY) -> DataFrame:
    """Return the rows whose key is null or not in ``members``, preserving duplicates."""
    return _filter_by_membership(df, members, key, "left_anti")


def attach_predictions(
    template: DataFrame, predictions: DataFrame, key: str = CUSTOMER_KEY
) -> DataFrame:
    """Overwrite template columns with those in ``predictions`` by key; unmatched rows get null."""
    value_cols = [name for name in predictions.columns if name != key]
    unknown_cols = [name for name in value_cols if name not in template.columns]
    if unknown_cols:
        raise ValueError(f"the template has no column {', '.join(unknown_cols)}")
    return (
        template.drop(*value_cols)
        .join(predictions, key, "left")
        .select(template.columns)
    )


def fill_template(
    template: DataFrame,
    scores: DataFrame,
    column: str,
    threshold: float = DEFAULTS.threshold,
    key: str = CUSTOMER_KEY,
) -> DataFrame:
    """Set one template column to whether each customer's ``score`` is above the threshold."""
    prediction = threshold_score(col("score"), threshold).alias(column)
    return attach_predictions(template, scores.select(key, prediction), key)


def _filter_by_membership(
    df: DataFrame, members: DataFrame, key: str, how: str
) -> DataFrame:
    """Run a semi or anti join, shuffling as few rows as possible.

    ``members`` is counted and broadcast if small. Otherwise a broadcast Bloom filter rules out
    nearly all non-matching rows map-side. Only the remaining candidates are shuffled, and
    ``members`` is materialized so that Spark can split the skewed partition of a hot key.
    """
    members = members.select(key)
    n_members = members.count()
    if n_members <= MAX_BROADCAST_KEYS:
        return df.join(broadcast(members), key, how).select(df.columns)

    # Keys that compare equal after type coercion must also hash to the same value.
    types_match = df.schema[key].dataType == members.schema[key].dataType
    key_col = col(key) if types_match else col(key).cast("double")
    members = materialize(members.distinct())
    bloom = BloomFilter.of(members, key_col, n_members)
    joined = (
        bloom.possible(df, key_col)
        .join(members.hint("merge"), key, how)
        .select(df.columns)
    )
    return joined if how == "left_semi" else joined.union(bloom.impossible(df, key_col))
