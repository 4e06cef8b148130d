"""Binary classification metrics as distributed aggregates.

Confusion counts are four conditional counts in one aggregate; precision,
recall, F1 and accuracy are projections over them (class 1 only, 0 when
undefined). The exact ROC AUC is the Mann-Whitney pair share with ties worth
one half, computed from running negative counts per distinct score (see
``operators.ordered``), so no rows are sorted in one task and nothing is
collected. The scored rows are read once: they are reduced to one row per
distinct score, which is checkpointed and then sized, cut and summed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.operators.ordered import (
    DEFAULT_ROWS_PER_RANGE,
    bucketize,
    cut_points,
    range_count,
    running_counts,
)
from tabflow.session import checkpoint_root

DEC = "decimal(38,0)"
GROUP = "__group"


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_counts(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row ``tp, fp, fn, tn`` for class 1."""
    y = F.col(label).cast("int")
    p = F.col(prediction).cast("int")
    return df.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )


def with_rates(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and f1_score to a row of confusion counts.

    Accuracy is null without rows; the others are 0 when their denominator is 0.
    """
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    total = tp + fp + fn + tn
    return counts.select(
        "*",
        F.try_divide((tp + tn).cast("double"), total.cast("double")).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1_score"),
    )


def confusion_matrix(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Four rows ``actual, predicted, n``; empty cells are 0, not missing."""
    counts = confusion_counts(df, label, prediction)
    return counts.select(
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("n")),
                F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("n")),
                F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("n")),
                F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("n")),
            )
        ).alias("cell")
    ).select("cell.actual", "cell.predicted", "cell.n")


def _score_counts(
    df: DataFrame, label: str, score: str, prediction: str | None, rows_per_range: int
) -> DataFrame:
    """Running positive/negative counts per distinct score, plus confusion parts if a prediction is given."""
    y = F.col(label).cast("int")
    cols = [
        F.lit(0).alias(GROUP),
        F.col(score).cast("double").alias("score"),
        (y == 1).cast("long").alias("pos"),
        (y == 0).cast("long").alias("neg"),
    ]
    counts = ["pos", "neg"]
    if prediction is not None:
        p = F.col(prediction).cast("int")
        cols += [
            ((y == 1) & (p == 1)).cast("long").alias("tp"),
            ((y == 0) & (p == 1)).cast("long").alias("fp"),
            ((y == 1) & (p == 0)).cast("long").alias("fn"),
            ((y == 0) & (p == 0)).cast("long").alias("tn"),
        ]
        counts += ["tp", "fp", "fn", "tn"]
    rows = df.select(*cols).where(F.col("score").isNotNull() & ~F.isnan("score"))
    # One pass over the scored rows: counts per distinct score, checkpointed so
    # sizing the ranges and the running sums both read this small table.
    checkpoint_root(df.sparkSession)
    per_score = rows.groupBy(GROUP, "score").agg(*[F.sum(c).alias(c) for c in counts]).checkpoint(eager=True)
    splits = cut_points(per_score, ["score"], range_count(per_score.count(), rows_per_range))
    ranged = bucketize(per_score, splits).withColumnRenamed("score__range", "range")
    return running_counts(ranged, [GROUP], "score", "range", counts, broadcast_offsets=True)


def _auc_from_running(cum: DataFrame) -> Column:
    # Each positive at score s beats the negatives below s and ties half of those at s.
    pairs2 = F.sum(F.col("pos").cast(DEC) * (F.lit(2) * F.col("cum_neg") - F.col("neg")).cast(DEC))
    p = F.max("total_pos")
    n = F.max("total_neg")
    return (
        F.when(F.coalesce(n, F.lit(0)) == 0, F.lit(1.0))
        .when(F.coalesce(p, F.lit(0)) == 0, F.lit(0.0))
        .otherwise(pairs2.cast("double") / (F.lit(2.0) * p.cast("double") * n.cast("double")))
    )


def roc_auc(df: DataFrame, label: str, score: str, rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """Exact area under ROC: one row ``auc``.

    1.0 without negative rows, 0.0 without positive rows; invariant to any
    strictly increasing transform of the score and to row order.
    """
    cum = _score_counts(df, label, score, None, rows_per_range)
    return cum.agg(_auc_from_running(cum).alias("auc"))


def binary_metrics(
    df: DataFrame, label: str, prediction: str, score: str, rows_per_range: int = DEFAULT_ROWS_PER_RANGE
) -> DataFrame:
    """One row: confusion counts, accuracy, precision, recall, f1_score and exact auc.

    The counts ride along with the per-score aggregation, so one final
    aggregate yields everything.
    """
    cum = _score_counts(df, label, score, prediction, rows_per_range)
    counts = cum.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("tp", "fp", "fn", "tn")],
        _auc_from_running(cum).alias("auc"),
    )
    rates = with_rates(counts)
    return rates.select(
        "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1_score",
        "auc",
    )


def roc_curve(df: DataFrame, label: str, score: str, rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """One row per distinct score: ``threshold, tpr, fpr`` with rates of rows scoring at or above it."""
    cum = _score_counts(df, label, score, None, rows_per_range)
    pos_at_or_above = F.col("total_pos") - F.col("cum_pos") + F.col("pos")
    neg_at_or_above = F.col("total_neg") - F.col("cum_neg") + F.col("neg")
    return cum.select(
        F.col("score").alias("threshold"),
        F.try_divide(pos_at_or_above.cast("double"), F.col("total_pos").cast("double")).alias("tpr"),
        F.try_divide(neg_at_or_above.cast("double"), F.col("total_neg").cast("double")).alias("fpr"),
    )


def roc_auc_binned(df: DataFrame, label: str, score: str, n_bins: int = 1000, relative_error: float = 1e-4) -> DataFrame:
    """Approximate AUC from at most ``n_bins`` equi-depth score ranges: one row ``auc``.

    Rows in one range count as tied. The bin table has at most ``n_bins`` rows,
    so its running sums run in one small task.
    """
    y = F.col(label).cast("int")
    rows = df.select(
        F.col(score).cast("double").alias("score"),
        (y == 1).cast("long").alias("pos"),
        (y == 0).cast("long").alias("neg"),
    ).where(F.col("score").isNotNull() & ~F.isnan("score"))
    splits = cut_points(rows, ["score"], n_bins, relative_error)
    bins = (
        bucketize(rows, splits)
        .groupBy("score__range")
        .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    )
    below = Window.orderBy("score__range").rowsBetween(Window.unboundedPreceding, -1)
    ranked = bins.select("pos", "neg", F.coalesce(F.sum("neg").over(below), F.lit(0)).alias("neg_below"))
    pairs2 = F.sum(F.col("pos").cast(DEC) * (F.lit(2) * F.col("neg_below") + F.col("neg")).cast(DEC))
    p = F.sum("pos")
    n = F.sum("neg")
    auc = (
        F.when(F.coalesce(n, F.lit(0)) == 0, F.lit(1.0))
        .when(F.coalesce(p, F.lit(0)) == 0, F.lit(0.0))
        .otherwise(pairs2.cast("double") / (F.lit(2.0) * p.cast("double") * n.cast("double")))
    )
    return ranked.agg(auc.alias("auc"))
