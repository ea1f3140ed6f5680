"""Features and counts updated incrementally from a transaction stream."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit

from nextbuy.config import DEFAULTS, CUSTOMER_KEY, FlowConfig
from nextbuy.functions.aggregates import count_non_missing
from nextbuy.functions.days import period_start
from nextbuy.functions.levels import presence_flag
from nextbuy.functions.rows import alias_columns
from nextbuy.operators.profiles import last_day_column
from nextbuy.operators.snapshots import active_snapshot
from nextbuy.operators.upkeep import last_event_days
from nextbuy.sources.schemas import LOAD_DAY_COLUMN
from nextbuy.streaming.base import UpsertJob


@dataclass(frozen=True)
class LookbackFeatures(UpsertJob):
    """Maintains each active customer's transaction features as of the scoring cutoff."""

    config: FlowConfig = DEFAULTS

    def _parameters(self) -> dict[str, object]:
        return self.config.parameters(
            "product", "scoring_cutoff", "lookback_days", "bucket_days"
        )

    def _aggregate(self, stream: DataFrame) -> DataFrame:
        config = self.config
        return active_snapshot(
            stream, config.scoring_cutoff, config.log, config.windows
        )

    def _applies_in_one_pass(self) -> bool:
        return True


@dataclass(frozen=True)
class PeriodCounts(UpsertJob):
    """Counts transactions and exact distinct buyers per period and cohort (target or control).

    Totals are stored per period and customer, so the distinct count is just a row count.
    If the log has no amount column, every row counts as having an amount. If it has no load day
    column, no row counts as late.
    """

    targets: DataFrame
    config: FlowConfig = DEFAULTS

    key = ("period_start", CUSTOMER_KEY)

    def read(self) -> DataFrame:
        aggregations = {
            "n_txns": F.sum("n_txns"),
            "n_amounts": F.sum("n_amounts"),
            "n_customers": count("*"),
            "n_late": F.sum("n_late"),
        }
        start_day = col("period_start").try_cast("int").alias("period_start")
        return (
            self.table.read()
            .groupBy(start_day, "cohort")
            .agg(*alias_columns(aggregations))
        )

    def _parameters(self) -> dict[str, object]:
        return self.config.parameters("product", "observation_start", "bucket_days")

    def _aggregate(self, stream: DataFrame) -> DataFrame:
        log = self.config.log
        period_days = self.config.windows.bucket_days
        start_day = period_start(
            col(log.day), self.config.observation_start, period_days
        )
        is_late = (
            col(LOAD_DAY_COLUMN) >= start_day + period_days
            if LOAD_DAY_COLUMN in stream.columns
            else lit(False)
        )
        aggregations = {
            "n_txns": count("*"),
            "n_amounts": (
                count_non_missing(col(log.amount)) if log.amount else count("*")
            ),
            "n_late": count_if(is_late),
        }
        valid_df = stream.dropna(subset=[CUSTOMER_KEY, log.day])
        return valid_df.groupBy(start_day.alias("period_start"), CUSTOMER_KEY).agg(
            *alias_columns(aggregations)
        )

    def _begin(self, totals: DataFrame) -> None:
        cohort = lit("target").alias("cohort")
        self._side_table("targets").replace(
            self.targets.select(CUSTOMER_KEY, cohort), "start"
        )
        self.table.replace(totals.select("*", cohort), "start")

    def _applies_in_one_pass(self) -> bool:
        # An empty table means the initial backfill, where pruning target buckets is not worthwhile.
        return self.table.is_empty()

    def _apply(self, totals: DataFrame, tag: str) -> None:
        # Avoid a self-join of the batch, which would miss the cache and update the state twice.
        cohort_df = self._side_table("targets").lookup(
            totals, attach=True, prune=totals.is_cached
        )
        # This only shuffles after a broadcast join; other joins already partition by customer.
        self.table.upsert(
            cohort_df.repartition(CUSTOMER_KEY).fillna({"cohort": "control"}), tag
        )


@dataclass(frozen=True)
class LastPurchaseDay(UpsertJob):
    """Tracks each customer's last purchase day, which starts from ``recent`` and never decreases."""

    recent: DataFrame
    config: FlowConfig = DEFAULTS

    @property
    def _day(self) -> str:
        return last_day_column(self.config.product)

    def read(self) -> DataFrame:
        purchase_flag = presence_flag(col(self._day)).alias(
            f"had_{self.config.product}"
        )
        return self.table.read().select(
            CUSTOMER_KEY, self._day, purchase_flag, "n_new_txns"
        )

    def _parameters(self) -> dict[str, object]:
        return self.config.parameters("product", "scoring_cutoff")

    def _aggregate(self, stream: DataFrame) -> DataFrame:
        return last_event_days(
            stream, self.config.scoring_cutoff, self.config.log, "streamed_day"
        )

    def _begin(self, totals: DataFrame) -> None:
        initial_count = lit(0).cast("bigint").alias("n_new_txns")
        self.table.replace(
            self.recent.select(CUSTOMER_KEY, self._day, initial_count), "start"
        )

    def _apply(self, totals: DataFrame, tag: str) -> None:
        updates_df = totals.join(
            self.table.lookup(totals), CUSTOMER_KEY, "left"
        ).select(
            CUSTOMER_KEY,
            greatest(self._day, "streamed_day").alias(self._day),
            col("n_events").alias("n_new_txns"),
        )
        self.table.upsert(updates_df, tag)
