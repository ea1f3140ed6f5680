"""Incremental table maintenance: snapshot backfills, delivery merges and last-activity upserts."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, greatest, lit, when

from nextbuy.config import (
    DEFAULTS,
    CUSTOMER_KEY,
    PRODUCT_LOGS,
    TRUST_LOG,
    EventLog,
    Windows,
)
from nextbuy.functions.rows import alias_columns
from nextbuy.operators import snapshots
from nextbuy.operators.joins import union_all
from nextbuy.operators.profiles import last_day_column
from nextbuy.sources import folders
from nextbuy.sources.keyed_table import KeyedTable
from nextbuy.sources.schemas import LOAD_DAY_COLUMN
from nextbuy.workspace import materialize

# First valid day number; 0 and negative days are sentinel values for "unknown".
FIRST_DAY = 1

_HAS_LABEL = "_HAS_LABEL"

# Sentinel keys used in place of a load day in the merge metadata.
_ALL_DAYS, _UNKNOWN_DAY = "all", "unknown"


def backfill_snapshots(
    events: DataFrame,
    cutoffs: Sequence[int],
    folder: str,
    labelled_through: int | None = DEFAULTS.training_cutoff,
    rewrite: bool = False,
    log: EventLog = TRUST_LOG,
    windows: Windows = DEFAULTS.windows,
) -> DataFrame:
    """Write one snapshot partition per cutoff and return the requested snapshots.

    Completed partitions are skipped so that an interrupted run can resume, unless they lack a
    label that is now available or ``rewrite`` is set. Partitions for other cutoffs are never
    modified. Fails if the folder was initialized with a different log or different windows.
    """
    spark = events.sparkSession
    folders.pin_folder_parameters(spark, folder, {"log": log.table, **asdict(windows)})
    partition_paths = {
        cutoff: f"{folder}/cutoff={cutoff}" for cutoff in sorted(cutoffs)
    }
    labelled_cutoffs = [
        c
        for c in partition_paths
        if labelled_through is not None and c <= labelled_through
    ]

    def is_up_to_date(cutoff: int) -> bool:
        path = partition_paths[cutoff]
        is_label_missing = cutoff in labelled_cutoffs and not folders.read_json(
            spark, f"{path}/{_HAS_LABEL}"
        )
        return folders.is_complete(spark, path) and not is_label_missing

    for batch in snapshots.cutoff_batches(
        [c for c in partition_paths if rewrite or not is_up_to_date(c)]
    ):
        batch_df = snapshots.snapshot_features(
            events, batch, labelled_through, log, windows
        )
        writer = batch_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("cutoff").parquet(folder)
        for cutoff in batch:
            folders.write_json(
                spark,
                f"{partition_paths[cutoff]}/{_HAS_LABEL}",
                cutoff in labelled_cutoffs,
            )
            folders.mark_complete(spark, partition_paths[cutoff])
    schema = snapshots.snapshot_features(
        events, cutoffs[:1], labelled_through, log, windows
    ).schema
    stored_df = (
        spark.read.schema(schema).parquet(folder).filter(col("cutoff").isin(*cutoffs))
    )
    label = when(col("cutoff").isin(labelled_cutoffs), col("label"))
    return stored_df.withColumn("label", label).select(schema.names)


@dataclass(frozen=True)
class IncrementalSnapshot:
    """Features for one cutoff, updated incrementally from numbered event batches (deliveries).

    The table stores sums and counts instead of rounded means, so a merge does not reread earlier
    deliveries and exactly matches a full recompute. The table's metadata tracks the merged row
    counts by delivery ID and load day.
    """

    table: KeyedTable
    cutoff: int = DEFAULTS.scoring_cutoff
    log: EventLog = TRUST_LOG
    windows: Windows = DEFAULTS.windows

    def merge(self, events: DataFrame, delivery_id: int) -> None:
        """Merge a delivery into the customer totals, unless it is empty or already merged."""
        merged_counts = self._merged()
        if str(delivery_id) not in merged_counts:
            n_rows = events.count()
            new_counts = {str(delivery_id): {_ALL_DAYS: n_rows}} if n_rows else {}
            self._add(events, delivery_id, merged_counts | new_counts)

    def catch_up(self, history: DataFrame, delivery_expr: Column) -> None:
        """Merge new load days from a growing log; ``delivery_expr`` maps them to delivery IDs.

        If the row count of a merged load day has changed, its new rows cannot be identified, so
        the table is rebuilt. A rebuild requires the full history and raises ValueError without it.
        """
        load_day = coalesce(col(LOAD_DAY_COLUMN).cast("string"), lit(_UNKNOWN_DAY))
        source_counts = defaultdict(dict)
        merged_counts = self._merged()
        for delivery_id, day, n_rows in sorted(
            history.groupBy(delivery_expr, load_day).count().collect()
        ):
            source_counts[str(delivery_id)][day] = n_rows
        count_pairs = [
            (n_rows, source_counts.get(delivery_id, {}).get(day))
            for delivery_id, day_counts in merged_counts.items()
            for day, n_rows in day_counts.items()
        ]
        if any(n_source not in (n_merged, None) for n_merged, n_source in count_pairs):
            if not all(n_source for _, n_source in count_pairs):
                raise ValueError(
                    "a merged load day has changed, and others have left the log"
                )
            delivery_totals = [
                self._totals(history.filter(delivery_expr == int(n)), int(n))
                for n in source_counts
            ]
            self.table.replace(
                self._combined(delivery_totals), "rebuilt", source_counts
            )
            return

        if not source_counts and not self.table.exists():
            self.table.replace(self._totals(history, 0), "start")
        for delivery_id, day_counts in source_counts.items():
            merged_days = merged_counts.get(delivery_id, {})
            if day_counts.keys() - merged_days.keys() and _ALL_DAYS not in merged_days:
                merged_counts[delivery_id] = merged_days | day_counts
                self._add(
                    history.filter(
                        _load_day_filter(day_counts.keys() - merged_days.keys())
                    ),
                    int(delivery_id),
                    merged_counts,
                )

    def features(self) -> DataFrame:
        """Return each active customer's current features and first and last delivery IDs."""
        feature_exprs = snapshots.features_from_totals(
            self.cutoff, self.log, self.windows
        )
        stored_df = self.table.read()
        return stored_df.select(
            self.log.key,
            *alias_columns(feature_exprs),
            "first_delivery",
            "last_delivery",
        )

    def _merged(self) -> dict[str, dict[str, int]]:
        parameters = {
            "log": self.log.table,
            "cutoff": self.cutoff,
            **asdict(self.windows),
        }
        folders.pin_folder_parameters(self.table.spark, self.table.folder, parameters)
        return self.table.record()

    def _totals(self, events: DataFrame, delivery_id: int) -> DataFrame:
        totals = snapshots.lookback_totals(events, self.cutoff, self.log, self.windows)
        return totals.select(
            "*",
            *alias_columns(
                {"first_delivery": delivery_id, "last_delivery": delivery_id}
            ),
        )

    def _add(self, events: DataFrame, delivery_id: int, merged_counts: dict) -> None:
        totals = self._totals(events, delivery_id)
        if self.table.exists():
            totals = materialize(totals)
            totals = self._combined([totals, self.table.lookup(totals)])
        self.table.upsert(totals, f"delivery-{delivery_id}", merged_counts)

    def _combined(self, totals: list[DataFrame]) -> DataFrame:
        return (
            union_all(totals)
            .groupBy(self.log.key)
            .agg(
                *snapshots.merge_totals_exprs(self.log, self.windows),
                F.min("first_delivery").alias("first_delivery"),
                F.max("last_delivery").alias("last_delivery"),
            )
        )


def _load_day_filter(days: Collection[str]) -> Column:
    """Build a predicate on the raw load day column so it can be pushed down to the file scan."""
    in_days = col(LOAD_DAY_COLUMN).isin(
        [int(day) for day in days if day != _UNKNOWN_DAY]
    )
    return in_days | col(LOAD_DAY_COLUMN).isNull() if _UNKNOWN_DAY in days else in_days


def last_event_days(
    events: DataFrame, end_day: int, log: EventLog, output_column: str
) -> DataFrame:
    """Return each customer's latest event day and ``n_events`` over valid days up to ``end_day``.

    ``events`` may be a streaming DataFrame.
    """
    return (
        snapshots.filter_day_range(events, log.day, FIRST_DAY, end_day)
        .filter(col(log.key).isNotNull())
        .groupBy(log.key)
        .agg(F.max(log.day).alias(output_column), count("*").alias("n_events"))
    )


def upsert_recent_activity(
    table: KeyedTable, logs: Mapping[str, DataFrame], end_day: int
) -> DataFrame:
    """Upsert newer last-activity days from the product logs, writing only new or changed rows.

    Returns the updated table, with ``row_change`` marking each row inserted, updated or unchanged.
    """
    stored_df = table.read()
    day_columns = {product: last_day_column(product) for product in logs}
    product_last_days = [
        last_event_days(events, end_day, PRODUCT_LOGS[product], f"_{product}").drop(
            "n_events"
        )
        for product, events in logs.items()
    ]
    latest_df = (
        union_all(product_last_days)
        .groupBy(CUSTOMER_KEY)
        .agg(*[F.max(f"_{p}").alias(f"_{p}") for p in logs])
    )
    update_exprs = {
        column: greatest(column, f"_{product}")
        for product, column in day_columns.items()
    }
    row_change = (
        when(col("_stored").isNull(), "inserted")
        .when(
            array(*update_exprs.values()).eqNullSafe(array(*update_exprs)), "unchanged"
        )
        .otherwise("updated")
    )
    merged_df = materialize(
        stored_df.withColumn("_stored", lit(True))
        .join(latest_df, CUSTOMER_KEY, "full")
        .withColumn("row_change", row_change)
        .withColumns(update_exprs)
        .select(*stored_df.columns, "row_change")
    )
    changed_df = merged_df.filter(col("row_change") != "unchanged").drop("row_change")
    table.upsert(changed_df, f"through-{end_day}")
    return merged_df
