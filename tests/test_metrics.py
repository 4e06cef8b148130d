import random

import pytest
from pyspark.sql import functions as F

from tabflow.operators import metrics as M


def _scored(spark, pos, neg, threshold=0.5):
    rows = [(1, s) for s in pos] + [(0, s) for s in neg]
    df = spark.createDataFrame(rows, "label int, score double")
    return df.withColumn("prediction", (F.col("score") > threshold).cast("int"))


def test_small_fixture_counts_rates_and_auc(spark):
    df = _scored(spark, [0.9, 0.8, 0.6, 0.4, 0.3], [0.8, 0.4, 0.1])
    row = M.binary_metrics(df, "label", "prediction", "score").first()
    assert (row.tp, row.fp, row.fn, row.tn) == (3, 1, 2, 2)
    assert row.accuracy == pytest.approx(5 / 8)
    assert row.precision == pytest.approx(3 / 4)
    assert row.recall == pytest.approx(3 / 5)
    assert row.f1_score == pytest.approx(2 / 3)
    assert row.auc == pytest.approx(2 / 3)


@pytest.mark.parametrize(
    "counts, expected",
    [
        ((49, 8, 18, 70), (0.820690, 0.859649, 0.731343, 0.790323)),
        ((49, 5, 18, 73), (0.841379, 0.907407, 0.731343, 0.809917)),
        ((51, 9, 16, 69), (0.827586, 0.850000, 0.761194, 0.803150)),
    ],
)
def test_rates_of_recorded_runs(spark, counts, expected):
    tp, fp, fn, tn = counts
    rows = [(1, 1)] * tp + [(0, 1)] * fp + [(1, 0)] * fn + [(0, 0)] * tn
    df = spark.createDataFrame(rows, "label int, prediction int")
    row = M.with_rates(M.confusion_counts(df, "label", "prediction")).first()
    assert (row.accuracy, row.precision, row.recall, row.f1_score) == pytest.approx(expected, abs=1e-6)


def test_undefined_rates_are_zero_and_cells_never_missing(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "label int, prediction int")
    row = M.with_rates(M.confusion_counts(df, "label", "prediction")).first()
    assert (row.precision, row.recall, row.f1_score) == (0.0, 0.0, 0.0)
    cells = {(r.actual, r.predicted): r.n for r in M.confusion_matrix(df, "label", "prediction").collect()}
    assert cells == {(0, 0): 2, (0, 1): 0, (1, 0): 0, (1, 1): 0}


def _pair_auc(pos, neg):
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("rows_per_range", [1_000_000, 37, 5])
def test_exact_auc_equals_pair_counting_at_any_range_count(spark, rows_per_range):
    rng = random.Random(11)
    pos = [round(rng.random(), 1) for _ in range(120)]
    neg = [round(rng.random() * 0.8, 1) for _ in range(90)]
    df = _scored(spark, pos, neg)
    auc = M.roc_auc(df, "label", "score", rows_per_range=rows_per_range).first().auc
    assert auc == pytest.approx(_pair_auc(pos, neg), abs=1e-12)


def test_auc_without_one_class(spark):
    assert M.roc_auc(_scored(spark, [0.1, 0.2], []), "label", "score").first().auc == 1.0
    assert M.roc_auc(_scored(spark, [], [0.1, 0.2]), "label", "score").first().auc == 0.0


def test_roc_curve_rates_fall_with_threshold(spark):
    df = _scored(spark, [0.9, 0.8, 0.6, 0.4, 0.3], [0.8, 0.4, 0.1])
    points = sorted(M.roc_curve(df, "label", "score", rows_per_range=2).collect())
    assert (points[0].tpr, points[0].fpr) == (1.0, 1.0)
    assert all(a.tpr >= b.tpr and a.fpr >= b.fpr for a, b in zip(points, points[1:]))
    assert (points[-1].tpr, points[-1].fpr) == (0.2, 0.0)


def test_binned_auc_is_close_to_exact(spark):
    rng = random.Random(3)
    pos = [rng.gauss(1.0, 1.0) for _ in range(3000)]
    neg = [rng.gauss(0.0, 1.0) for _ in range(3000)]
    df = _scored(spark, pos, neg)
    exact = M.roc_auc(df, "label", "score").first().auc
    binned = M.roc_auc_binned(df, "label", "score", n_bins=1000).first().auc
    assert abs(binned - exact) <= 0.015 * exact
