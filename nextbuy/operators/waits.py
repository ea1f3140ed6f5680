"""Time-to-purchase analysis: repurchase intervals and page visit conversion.

Both use each customer's distinct days in a fixed range. These sets are partially aggregated before
the shuffle, and the range bounds their size regardless of a customer's event count.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    substring_index,
    transform,
    try_divide,
)

from nextbuy.config import CUSTOMER_KEY, PRODUCT_LOGS, WEB_LOG, EventLog
from nextbuy.functions.aggregates import safe_divide
from nextbuy.functions.rows import stack_rows
from nextbuy.operators.joins import salted_join, union_all
from nextbuy.operators.snapshots import filter_day_range
from nextbuy.workspace import materialize


def purchase_days(logs: Mapping[str, DataFrame], first: int, last: int) -> DataFrame:
    """Return each customer's sorted distinct purchase days in the range, one column per product."""
    purchases = union_all(
        _events_in_range(events, PRODUCT_LOGS[product], first, last).select(
            CUSTOMER_KEY, col("day").alias(product)
        )
        for product, events in logs.items()
    )
    return purchases.groupBy(CUSTOMER_KEY).agg(
        *[sort_array(collect_set(p)).alias(p) for p in logs]
    )


def repurchase_curve(
    logs: Mapping[str, DataFrame], first: int, last: int, max_wait: int | None = None
) -> DataFrame:
    """Estimate the cumulative repurchase probability by product and ``wait_days``.

    Each purchase day from ``first`` to ``last`` starts an interval that ends on the customer's next
    purchase day, or is right-censored at ``last``. ``n_closed`` and ``n_open`` count the completed
    and censored intervals of each duration, and ``n_at_risk`` those at least as long.
    ``repurchase_share`` is the Kaplan-Meier estimate, where censored intervals stay at risk while
    observed. Every duration from 1 to ``max_wait`` (default ``last - first``) has a row.
    """
    by_product = stack_rows(
        {"product": product, "days": col(product)} for product in logs
    )
    purchases = purchase_days(logs, first, last).select(by_product)
    next_day = get("days", col("place") + 1)
    is_closed = col("is_closed")
    intervals = purchases.select("*", posexplode("days").alias("place", "day")).select(
        "product",
        (coalesce(next_day, lit(last)) - col("day")).cast("int").alias("wait_days"),
        next_day.isNotNull().alias("is_closed"),
    )
    max_duration = max_wait or last - first
    duration_grid = purchases.sparkSession.range(
        1, max_duration + 1, numPartitions=1
    ).select(
        explode(lit(list(logs))).alias("product"),
        col("id").cast("int").alias("wait_days"),
    )
    asc_window = Window.partitionBy("product").orderBy("wait_days")
    desc_window = Window.partitionBy("product").orderBy(desc("wait_days"))
    survival_probability = F.product(1 - safe_divide(col("n_closed"), col("n_at_risk")))
    return (
        union_all([intervals, duration_grid])
        .groupBy("product", "wait_days")
        .agg(
            count_if(is_closed).alias("n_closed"), count_if(~is_closed).alias("n_open")
        )
        .withColumn(
            "n_at_risk", F.sum(col("n_closed") + col("n_open")).over(desc_window)
        )
        .filter(col("wait_days").between(1, max_duration))
        .select("product", "wait_days", "n_at_risk", "n_closed", "n_open")
        .withColumn("repurchase_share", 1 - survival_probability.over(asc_window))
    )


def visit_conversion(
    visits: DataFrame,
    logs: Mapping[str, DataFrame],
    first: int,
    last: int,
    horizon: int,
    url_column: str = "page_url",
    log: EventLog = WEB_LOG,
) -> DataFrame:
    """Compute the visit conversion rate and mean time to purchase by page and product.

    A page is a URL without its query string or fragment, and a visit is a distinct customer, page
    and day from ``first`` to ``last``. A visit converts if the customer buys in the next
    ``horizon`` days. ``lift`` is the page's conversion rate divided by the rate across all visits.
    """
    page = substring_index(substring_index(url_column, "?", 1), "#", 1)
    visitors = materialize(
        _events_in_range(
            visits.filter(col(url_column).isNotNull()),
            log,
            first,
            last,
            page.alias("page"),
        )
        .groupBy(CUSTOMER_KEY, "page")
        .agg(collect_set("day").alias("days"))
    )

    def get_conversion_lags(product: str) -> Column:
        def get_days_to_purchase(visit_day: Column) -> Column:
            return (
                get(F.filter(product, lambda purchase_day: purchase_day > visit_day), 0)
                - visit_day
            )

        return F.filter(
            transform("days", get_days_to_purchase), lambda lag: lag <= horizon
        )

    purchases = purchase_days(logs, first + 1, last + horizon)
    by_product = stack_rows(
        {"product": product, "waits": get_conversion_lags(product)} for product in logs
    )
    page_stats = materialize(
        salted_join(visitors, purchases, CUSTOMER_KEY, "page", "left")
        .select("page", size("days").alias("n_visits"), by_product)
        .groupBy("page", "product")
        .agg(
            F.sum("n_visits").alias("n_visits"),
            count("*").alias("n_visitors"),
            F.sum(size("waits")).alias("n_converted"),
            count_if(size("waits") > 0).alias("n_buyers"),
            F.sum(aggregate("waits", lit(0.0), lambda acc, x: acc + x)).alias("waited"),
        )
    )
    # One row per product, so small enough to broadcast.
    baseline_rates = page_stats.groupBy("product").agg(
        (F.sum("n_converted") / F.sum("n_visits")).alias("usual")
    )
    conversion_rate = col("n_converted") / col("n_visits")
    return page_stats.join(broadcast(baseline_rates), "product").select(
        *page_stats.drop("waited").columns,
        conversion_rate.alias("conversion_rate"),
        try_divide(conversion_rate, "usual").alias("lift"),
        try_divide("waited", "n_converted").alias("mean_wait_days"),
    )


def _events_in_range(
    events: DataFrame, log: EventLog, first: int, last: int, *extra_columns: Column
) -> DataFrame:
    """Select the customer key, ``day`` and extra columns of in-range events with a non-null key."""
    valid_events = filter_day_range(events, log.day, first, last).filter(
        col(log.key).isNotNull()
    )
    return valid_events.select(
        col(log.key).alias(CUSTOMER_KEY), col(log.day).alias("day"), *extra_columns
    )
