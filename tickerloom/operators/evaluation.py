"""Binary classification metrics. Rows with a missing label or prediction are ignored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    floor,
    inline,
    lit,
    struct,
    try_divide,
)

# Maps each confusion matrix cell to its (label, prediction) pair.
_CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

_SCORE_BANDS = 2**16


def _accuracy() -> Column:
    tn, fp, fn, tp = map(col, _CONFUSION_CELLS)
    return try_divide(tn + tp, tn + fp + fn + tp)


def _confusion_counts() -> list[Column]:
    return [
        count_if((col("label") == label) & (col("prediction") == prediction)).alias(
            name
        )
        for name, (label, prediction) in _CONFUSION_CELLS.items()
    ]


def confusion_matrix(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the ``tn``, ``fp``, ``fn`` and ``tp`` counts and ``accuracy`` per group."""
    valid_predictions = predictions.dropna(subset=["label", "prediction"])
    return (
        valid_predictions.groupBy(*by)
        .agg(*_confusion_counts())
        .withColumn("accuracy", _accuracy())
    )


def classification_report(
    counts: DataFrame, by: Sequence[str], zero_division: float | None = 0.0
) -> DataFrame:
    """Compute per-class, macro and weighted precision, recall and F1 from ``confusion_matrix`` output.

    A metric whose denominator is zero is set to ``zero_division``.
    """
    return counts.select(*by, inline(_class_rows(zero_division)), "accuracy")


def model_report(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group with predictions: class counts, confusion matrix, ``classes`` and AUC.

    The predicted class counts include rows whose label is still unknown.
    """
    predicted_counts = [
        count_if(col("prediction") == label).alias(f"n_predicted_{name}")
        for label, name in enumerate(["fall", "rise"])
    ]
    counts = (
        predictions.dropna(subset="prediction")
        .groupBy(*by)
        .agg(*predicted_counts, *_confusion_counts())
    )
    metrics = counts.withColumns({"accuracy": _accuracy(), "classes": _class_rows()})
    return metrics.join(roc_auc(predictions, by), list(by), "left")


def _class_rows(zero_division: float | None = 0.0) -> Column:
    tn, fp, fn, tp = map(col, _CONFUSION_CELLS)
    n_fall, n_rise = tn + fp, fn + tp
    total = n_fall + n_rise
    fall = _class_scores(tn, tn + fn, n_fall, zero_division)
    rise = _class_scores(tp, tp + fp, n_rise, zero_division)
    rows = {
        "0": (fall, n_fall),
        "1": (rise, n_rise),
        "macro": ({name: (fall[name] + rise[name]) / 2 for name in fall}, total),
        "weighted": (
            {
                name: try_divide(fall[name] * n_fall + rise[name] * n_rise, total)
                for name in fall
            },
            total,
        ),
    }
    entries = [
        struct(
            lit(row_name).alias("report_row"),
            *[score.alias(name) for name, score in scores.items()],
            support.alias("support"),
        )
        for row_name, (scores, support) in rows.items()
    ]
    return array(*entries)


def _class_scores(
    tp: Column, n_predicted: Column, support: Column, zero_division: float | None
) -> dict[str, Column]:
    fractions = {
        "precision_score": (tp, n_predicted),
        "recall_score": (tp, support),
        "f1_score": (2 * tp, n_predicted + support),
    }
    return {
        name: coalesce(try_divide(*fraction), lit(zero_division))
        for name, fraction in fractions.items()
    }


def roc_auc(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC of ``prob_rise`` per group; null if either class is absent.

    AUC is the fraction of positive-negative (rise-fall) pairs in which the positive scores higher,
    with ties counting as half. One group may hold most of the table, so to avoid a single-partition
    sort, rows are counted per distinct score, and pairs are counted within narrow score bands and
    then across bands.
    """
    per_score = (
        predictions.dropna(subset=["label", "prob_rise"])
        .groupBy(*by, "prob_rise")
        .agg(
            count_if(col("label") == 1).alias("n_rise"),
            count_if(col("label") == 0).alias("n_fall"),
        )
        .withColumns(
            {
                "wins": col("n_rise") / 2 * col("n_fall"),
                "band": floor(col("prob_rise") * _SCORE_BANDS),
            }
        )
    )
    per_group = _merge_pair_counts(
        _merge_pair_counts(per_score, [*by, "band"], "prob_rise"), by, "band"
    )
    auc = try_divide(col("wins"), col("n_rise").cast("double") * col("n_fall"))
    return per_group.select(
        *by, "n_rise", "n_fall", auc.alias("auc"), (1 - auc).alias("auc_complement")
    )


def _merge_pair_counts(
    buckets: DataFrame, by: Sequence[str], order_by: str
) -> DataFrame:
    """Sum concordant pairs (``wins``) within each bucket and between its positives and lower buckets' negatives."""
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn(
            "falls_below",
            coalesce(F.sum("n_fall").over(preceding_window), lit(0)).cast("double"),
        )
        .groupBy(*by)
        .agg(
            F.sum("n_rise").alias("n_rise"),
            F.sum("n_fall").alias("n_fall"),
            F.sum(col("wins") + col("n_rise") * col("falls_below")).alias("wins"),
        )
    )
