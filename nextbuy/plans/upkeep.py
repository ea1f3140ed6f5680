"""Jobs that incrementally update stored tables. Reruns resume from the state in ``output``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from nextbuy.config import DEFAULTS, PRODUCT_LOGS, FlowConfig
from nextbuy.operators import upkeep
from nextbuy.plans.snapshots import (
    PRODUCT_EVENTS_SQL,
    SNAPSHOT_FEATURES_SQL,
    TRUST_SNAPSHOTS_SQL,
)
from nextbuy.sources.keyed_table import KeyedTable
from nextbuy.sources.schemas import LOAD_DAY_COLUMN
from nextbuy.sources.tables import (
    DataDir,
    read_log,
    read_log_with_load_days,
    read_logs,
    read_table,
)
from nextbuy.workspace import resolve_output_folder

WEEKLY_CUTOFFS = tuple(range(9481, 9566, 7))


def snapshot_backfill(
    spark: SparkSession,
    data_dir: DataDir,
    config: FlowConfig = DEFAULTS,
    output: str | None = None,
    cutoffs: Sequence[int] = WEEKLY_CUTOFFS,
    rewrite: bool = False,
) -> DataFrame:
    """Backfill features and labels for the cutoffs missing from the stored snapshot history."""
    events = read_log(spark, data_dir, config)
    history_dir = resolve_output_folder(spark, output, "history")
    return upkeep.backfill_snapshots(
        events,
        cutoffs,
        history_dir,
        config.training_cutoff,
        rewrite,
        config.log,
        config.windows,
    )


WEEKLY_SNAPSHOTS_SQL = f"""
WITH cutoffs AS (SELECT range::INT AS cutoff FROM range(9481, 9566, 7)) {TRUST_SNAPSHOTS_SQL}
"""


def incremental_snapshot_merge(
    spark: SparkSession,
    data_dir: DataDir,
    config: FlowConfig = DEFAULTS,
    output: str | None = None,
    delivery: int | None = None,
) -> DataFrame:
    """Merge transaction batches into the stored features for the scoring cutoff.

    If ``delivery`` is set, the log in ``data_dir`` is a single new batch with that ID. Otherwise,
    it is the full history, split by load day at the two cutoffs into batches 1, 2 and 3.
    Rerunning after data has been appended to the log merges the new load days.
    """
    table = KeyedTable(spark, resolve_output_folder(spark, output, "features"))
    snapshot = upkeep.IncrementalSnapshot(
        table, config.scoring_cutoff, config.log, config.windows
    )
    if delivery is None:
        load_day, (training_cutoff, scoring_cutoff) = (
            col(LOAD_DAY_COLUMN),
            config.cutoffs,
        )
        batch_id = (
            when(load_day > scoring_cutoff, 3)
            .when(load_day > training_cutoff, 2)
            .otherwise(1)
        )
        snapshot.catch_up(read_log_with_load_days(spark, data_dir, config), batch_id)
    else:
        snapshot.merge(read_log(spark, data_dir, config), delivery)
    return snapshot.features()


MERGED_DELIVERIES_SQL = f"""
SELECT * EXCLUDE (cutoff, label) FROM ({SNAPSHOT_FEATURES_SQL}) JOIN (
    SELECT cust_no, min(delivery) AS first_delivery, max(delivery) AS last_delivery
    FROM (
        SELECT *, CASE WHEN load_dt > 9568 THEN 3 WHEN load_dt > 9537 THEN 2 ELSE 1 END AS delivery
        FROM trust_txns WHERE txn_dt BETWEEN 9479 AND 9568
    )
    GROUP BY cust_no
) USING (cust_no)
WHERE cutoff = 9568
"""


def recent_activity_upsert(
    spark: SparkSession,
    data_dir: DataDir,
    config: FlowConfig = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Upsert last transaction days as of the scoring cutoff into a copy of ``recent_activity``."""
    table = KeyedTable(spark, resolve_output_folder(spark, output, "recent-activity"))
    if not table.exists():
        table.replace(
            read_table(spark, data_dir, "recent_activity", config.text_keys), "start"
        )
    logs = read_logs(spark, data_dir, PRODUCT_LOGS, config.text_keys)
    return upkeep.upsert_recent_activity(table, logs, config.scoring_cutoff)


UPSERTED_RECENT_ACTIVITY_SQL = f"""
SELECT cust_no,
    greatest(r.cc_recent_dt, cc) AS cc_recent_dt, greatest(r.fx_recent_dt, fx) AS fx_recent_dt,
    greatest(r.ln_recent_dt, ln) AS ln_recent_dt, greatest(r.wm_recent_dt, wm) AS wm_recent_dt,
    CASE WHEN r.cust_no IS NULL THEN 'inserted'
        WHEN cc > coalesce(r.cc_recent_dt, 0) OR fx > coalesce(r.fx_recent_dt, 0)
            OR ln > coalesce(r.ln_recent_dt, 0) OR wm > coalesce(r.wm_recent_dt, 0) THEN 'updated'
        ELSE 'unchanged' END AS row_change
FROM recent_activity AS r FULL JOIN (
    SELECT cust_no,
        max(txn_dt) FILTER (product = 'cc') AS cc, max(txn_dt) FILTER (product = 'fx') AS fx,
        max(txn_dt) FILTER (product = 'ln') AS ln, max(txn_dt) FILTER (product = 'wm') AS wm
    FROM ({PRODUCT_EVENTS_SQL})
    WHERE cust_no IS NOT NULL AND txn_dt BETWEEN 1 AND 9568
    GROUP BY cust_no
) USING (cust_no)
"""
