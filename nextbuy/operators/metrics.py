"""Classification metrics for DataFrames of binary labels and predictions or scores.

Each metric aggregates once to a small set of counts, then derives its ratios from them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    log,
    max_by,
    rint,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from nextbuy.config import DEFAULTS, CUSTOMER_KEY
from nextbuy.functions.aggregates import safe_divide, total
from nextbuy.functions.levels import flag, nan_to_null, threshold_score
from nextbuy.functions.rows import create_literal_df, alias_columns, stack_rows
from nextbuy.operators.joins import union_all
from nextbuy.operators.ranking import with_rank

# Maps each confusion matrix cell to its (label, prediction) pair.
_CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

_MIN_PROBABILITY = 1e-15


def count_positives(df: DataFrame, column: str = "prediction") -> int:
    """Count the rows where a binary column equals 1."""
    return df.filter(col(column) == 1).count()


def count_while_writing(
    df: DataFrame, write: Callable[[DataFrame], DataFrame], column: str = "prediction"
) -> tuple[DataFrame, int]:
    """Return the result of ``write`` and the number of positives observed during the write."""
    observation = Observation()
    written = write(
        df.observe(observation, count_if(col(column) == 1).alias("n_positives"))
    )
    return written, observation.get["n_positives"]


def confusion_matrix(
    df: DataFrame, label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """Count the customers in each confusion matrix cell, returning 0 for empty cells."""
    return df.agg(*_cell_counts(label, prediction)).select(
        stack_rows(
            {"label": actual, "prediction": predicted, "n_customers": col(cell)}
            for cell, (actual, predicted) in _CONFUSION_CELLS.items()
        )
    )


def classification_report(
    df: DataFrame,
    label: str = "label",
    prediction: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute per-class and averaged precision, recall, F1 and support; 0 on division by zero.

    If ``by`` is given, the five report rows are returned for each group.
    """
    rows = ({"report_row": name, **values} for name, values in _report_rows().items())
    return (
        df.groupBy(*by)
        .agg(*_cell_counts(label, prediction))
        .select(*by, stack_rows(rows))
    )


def precision_recall(
    df: DataFrame, label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """Return positive-class precision and recall in one row; null on division by zero."""
    return (
        df.agg(*_cell_counts(label, prediction))
        .select(*alias_columns(_positive_class_metrics()))
        .drop("f1_1")
    )


def evaluate_cohorts(
    scored: DataFrame, cohort: str = "cohort", threshold: float = DEFAULTS.threshold
) -> DataFrame:
    """Compute predicted buyers, confusion counts, class-1 metrics and accuracy per cohort."""
    return _cohort_counts(scored, cohort, threshold).select(
        cohort,
        "n_rows",
        (col("tp") + col("fp")).alias("n_predicted_buyers"),
        *_CONFUSION_CELLS,
        *alias_columns(_positive_class_metrics()),
        _report_rows()["micro"]["f1_score"].alias("accuracy"),
    )


def evaluation_report(
    scored: DataFrame, cohort: str = "cohort", threshold: float = DEFAULTS.threshold
) -> DataFrame:
    """Compute confusion counts, per-class metrics and averaged metrics for each cohort."""
    report = _report_rows()
    metrics = {
        **_positive_class_metrics(),
        "precision_0": report["0"]["precision_score"],
        "recall_0": report["0"]["recall_score"],
        "f1_0": report["0"]["f1_score"],
        "accuracy": report["micro"]["f1_score"],
        "macro_f1": report["macro"]["f1_score"],
        "weighted_f1": report["weighted"]["f1_score"],
    }
    return _cohort_counts(scored, cohort, threshold).select(
        cohort,
        "n_rows",
        report["1"]["support"].alias("n_positive"),
        *_CONFUSION_CELLS,
        *alias_columns(metrics),
    )


def f1_by(predictions: DataFrame, group: str, name: str = "f1_1") -> DataFrame:
    """Compute the positive-class F1 score for each group."""
    counts = predictions.groupBy(group).agg(*_cell_counts())
    return counts.select(group, _positive_class_metrics()["f1_1"].alias(name))


def with_f1(predictions: DataFrame, group: str, name: str = "f1_1") -> DataFrame:
    """Add each group's F1 to its rows; ``group`` must be low-cardinality, e.g. fold or model."""
    scores = broadcast(f1_by(predictions, group, name))
    return predictions.join(scores, group).select(*predictions.columns, name)


def loss_curve(
    scored: DataFrame,
    group_cols: Sequence[str],
    positive_weight: float = 1.0,
    threshold: float = DEFAULTS.threshold,
) -> DataFrame:
    """Compute class-weighted log loss and unweighted positive-class F1 for each group."""
    is_positive = col("label") == 1
    score = col("score")
    weight = when(is_positive, float(positive_weight)).otherwise(1.0)
    true_class_prob = when(is_positive, score).otherwise(1 - score)
    loss = -log(greatest(true_class_prob, lit(_MIN_PROBABILITY)))
    return (
        scored.withColumn("prediction", threshold_score(score, threshold))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_rows"),
            (F.sum(weight * loss) / F.sum(weight)).alias("log_loss"),
            *_cell_counts(),
        )
        .select(
            *group_cols,
            "n_rows",
            "log_loss",
            _positive_class_metrics()["f1_1"].alias("f1_1"),
        )
    )


def threshold_sweep(scored: DataFrame) -> DataFrame:
    """Compute positive-class metrics at thresholds from 0% to 100% in steps of 1%.

    ``is_best`` marks the lowest threshold with the highest F1. Customers are pre-aggregated by the
    highest threshold they exceed, so later steps handle a bounded number of rows at any input size.
    """
    score = nan_to_null(col("score"))
    is_positive = col("label") == 1
    nearest_pct = rint(least(greatest(score, lit(0.0)), lit(1.0)) * 100).cast("int")
    last_exceeded = nearest_pct - 1 + flag(score > nearest_pct / 100)
    histogram = scored.groupBy("label", last_exceeded.alias("last_exceeded")).count()
    placeholder_df = create_literal_df(scored.sparkSession, [{"count": 0}])
    above_threshold = col("threshold_pct") <= col("last_exceeded")
    n_customers = col("count")
    counts = {
        "n_predicted_buyers": total(when(above_threshold, n_customers)),
        "tp": total(when(above_threshold & is_positive, n_customers)),
        "fp": total(when(above_threshold & ~is_positive, n_customers)),
        "fn": total(when(~above_threshold & is_positive, n_customers)),
    }
    best_threshold = max_by("threshold_pct", struct("f1_1", -col("threshold_pct")))
    return (
        union_all([histogram, placeholder_df])
        .withColumn("threshold_pct", explode(sequence(lit(0), lit(100))))
        .groupBy("threshold_pct")
        .agg(*alias_columns(counts))
        .withColumns(_positive_class_metrics())
        .agg(
            sort_array(collect_list(struct("*"))).alias("rows"),
            best_threshold.alias("best"),
        )
        .select(inline("rows"), "best")
        .withColumn("is_best", col("threshold_pct") == col("best"))
        .drop("best")
    )


def score_band_lift(
    scored: DataFrame, n_bands: int = 10, key: str = CUSTOMER_KEY
) -> DataFrame:
    """Compute lift and cumulative recall for equal-sized score bands, highest scores first."""
    ranked = with_rank(
        scored.select(key, "score", "label"), [desc("score"), key], "rank"
    )
    n_buyers = count_if(col("label") == 1)
    total_customers, total_buyers = ranked.agg(count("*"), n_buyers).first()
    band = expr(f"int(1 + (rank - 1) * {n_bands} div {max(total_customers, 1)})").alias(
        "band"
    )
    bands = ranked.groupBy(band).agg(
        count("*").alias("n_customers"),
        n_buyers.alias("n_buyers"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )
    buy_rate = col("n_buyers") / col("n_customers")
    cumulative_bands = F.filter("bands", lambda x: x["band"] <= col("band"))
    cumulative_buyers = aggregate(
        cumulative_bands, lit(0).cast("bigint"), lambda acc, x: acc + x["n_buyers"]
    )
    metrics = {
        "buy_rate": buy_rate,
        "lift": try_divide(buy_rate, lit(total_buyers / max(total_customers, 1))),
        "cumulative_recall": try_divide(cumulative_buyers, lit(total_buyers)),
    }
    collected = bands.agg(sort_array(collect_list(struct("*"))).alias("bands"))
    return collected.select(inline("bands"), "bands").withColumns(metrics).drop("bands")


def _cell_counts(label: str = "label", prediction: str = "prediction") -> list[Column]:
    return [
        count_if((col(label) == actual) & (col(prediction) == predicted)).alias(cell)
        for cell, (actual, predicted) in _CONFUSION_CELLS.items()
    ]


def _cohort_counts(scored: DataFrame, cohort: str, threshold: float) -> DataFrame:
    predictions = scored.withColumn(
        "prediction", threshold_score(col("score"), threshold)
    )
    return predictions.groupBy(cohort).agg(count("*").alias("n_rows"), *_cell_counts())


def _positive_class_metrics() -> dict[str, Column]:
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    return {
        "precision_1": try_divide(tp, tp + fp),
        "recall_1": try_divide(tp, tp + fn),
        "f1_1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }


def _report_rows() -> dict[str, dict[str, Column]]:
    tn, fp, fn, tp = map(col, _CONFUSION_CELLS)
    n_negative, n_positive = tn + fp, fn + tp
    n_rows = n_negative + n_positive

    def compute_class_metrics(
        true_pos: Column, false_pos: Column, false_neg: Column
    ) -> list[Column]:
        return [
            safe_divide(true_pos, true_pos + false_pos),
            safe_divide(true_pos, true_pos + false_neg),
            safe_divide(2 * true_pos, 2 * true_pos + false_pos + false_neg),
        ]

    negative = compute_class_metrics(tn, fn, fp)
    positive = compute_class_metrics(tp, fp, fn)
    metric_pairs = list(zip(negative, positive))
    weighted = [
        safe_divide(a * n_negative + b * n_positive, n_rows) for a, b in metric_pairs
    ]
    rows = {
        "0": [*negative, n_negative],
        "1": [*positive, n_positive],
        "micro": [*[safe_divide(tn + tp, n_rows)] * 3, n_rows],
        "macro": [*[(a + b) / 2 for a, b in metric_pairs], n_rows],
        "weighted": [*weighted, n_rows],
    }
    columns = ("precision_score", "recall_score", "f1_score", "support")
    return {name: dict(zip(columns, values)) for name, values in rows.items()}
