"""Corrected probabilities against a plain isotonic fit, and on held-out passengers."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tabflow.operators.calibration import with_correction
from tabflow.plans.model_queries import calibrated_holdout


def _isotonic(shares, weights):
    """Pool neighbours until the means never decrease."""
    pools = []
    for share, weight in zip(shares, weights, strict=True):
        pools.append([share, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            (a, v, m), (b, w, n) = pools[-2:]
            pools[-2:] = [[(a * v + b * w) / (v + w), v + w, m + n]]
    return np.repeat([p[0] for p in pools], [p[2] for p in pools])


def test_correction_is_the_isotonic_fit(spark):
    rng = np.random.default_rng(4)
    seen = rng.integers(10, 90, 600) / 100
    labels = (rng.random(600) < seen**2).astype(int)
    rows = spark.createDataFrame(list(zip(seen.tolist(), labels.tolist(), strict=True)), "probability_1 double, label int")
    asked = np.linspace(0, 1, 173)
    table = spark.createDataFrame([(float(p),) for p in asked], "p double")
    table = table.select("p", array_to_vector(F.array(1 - F.col("p"), "p")).alias("probability"))
    found = {r.p: r.calibrated for r in with_correction(PipelineModel([]), rows, "label").transform(table).collect()}
    points, where = np.unique(seen, return_inverse=True)
    weights = np.bincount(where)
    fitted = _isotonic(np.bincount(where, labels) / weights, weights)
    assert [found[p] for p in asked.tolist()] == pytest.approx(np.interp(asked, points, fitted).tolist())


def test_held_out_shares_match(spark, sf001):
    rows = calibrated_holdout(spark, sf001).toPandas().sort_values("probability")
    assert rows.calibrated.between(0, 1).all() and (np.diff(rows.calibrated) >= -1e-12).all()
    assert abs(rows.calibrated.mean() - rows.Survived.mean()) <= 3 / np.sqrt(len(rows))
    errors = [((rows[c] - rows.Survived) ** 2).mean() for c in ("probability", "calibrated")]
    assert errors[1] <= errors[0] + 0.01
