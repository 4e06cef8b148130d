"""Quality of a scored table for every group of rows, to find groups a model serves badly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.operators.metrics import DEC, with_rates
from tabflow.operators.ordered import DEFAULT_ROWS_PER_RANGE, bucketize, cut_points, range_count, running_counts
from tabflow.session import checkpoint_root

ANY = "any"
CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def segment_metrics(
    scored: DataFrame, features: Sequence[str], label: str, prediction: str, score: str, rows_per_range: int = DEFAULT_ROWS_PER_RANGE
) -> DataFrame:
    """Counts, rates and exact AUC of every combination of one value, or any value, per feature.

    Groups are named like ``Sex=female``, or ``any``; null and empty values are one
    group. Rows are reduced to one per distinct score and group of single values
    before they are counted into the wider groups. The AUC is null where a class is
    missing. Labels, predictions and scores must not be null.
    """
    checkpoint_root(scored.sparkSession)
    names = [F.concat(F.lit(f"{name}="), F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(name) for name in features]
    cells = [F.count_if((F.col("label") == actual) & (F.col("guess") == guess)).alias(cell) for cell, (actual, guess) in CELLS.items()]
    rows = scored.select(*names, F.col(label).alias("label"), F.col(prediction).alias("guess"), F.col(score).cast("double").alias("score"))
    per_score = rows.groupBy(*features, "score").agg(*cells)
    for name in features:
        per_score = per_score.withColumn(name, F.explode(F.array(F.col(name), F.lit(ANY))))
    per_score = per_score.groupBy(*features, "score").agg(*[F.sum(cell).alias(cell) for cell in CELLS])
    per_score = per_score.withColumns({"pos": F.expr("tp + fn"), "neg": F.expr("fp + tn")}).checkpoint()

    splits = cut_points(per_score, ["score"], range_count(per_score.count(), rows_per_range))
    running = running_counts(bucketize(per_score, splits), features, "score", "score__range", [*CELLS, "pos", "neg"])
    # Each positive beats the negatives below its score and ties half of those at it.
    pairs = F.sum(F.col("pos").cast(DEC) * (2 * F.col("cum_neg") - F.col("neg")).cast(DEC)).cast("double")
    both = 2.0 * F.sum("pos").cast("double") * F.sum("neg").cast("double")
    counts = running.groupBy(*features).agg(
        F.sum(F.col("pos") + F.col("neg")).alias("n"),
        F.sum("pos").alias("positives"),
        *[F.sum(cell).alias(cell) for cell in CELLS],
        F.try_divide(pairs, both).alias("auc"),
    )
    return with_rates(counts).select(*features, "n", "positives", *CELLS, "accuracy", "precision", "recall", "f1_score", "auc")
