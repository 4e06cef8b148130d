"""Correcting a forest's probabilities so that they match observed shares.

The correction is an isotonic regression on probabilities that were predicted for
rows the predicting model had not seen. It becomes the last stage of the model, so
that it is saved, loaded and applied with it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.operators.encoding import PASSENGER_FEATURES, FeatureSpec
from tabflow.operators.training import ForestParams, fit_model, scored, with_folds
from tabflow.session import checkpoint_root

CALIBRATED = "calibrated"


def unseen_probabilities(rows: DataFrame, spec: FeatureSpec, params: ForestParams, n_folds: int = 3) -> DataFrame:
    """Label and ``probability_1`` of every row, from a model fitted on the other folds."""
    folded = with_folds(rows, spec.key, n_folds)

    def score_fold(fold: int) -> DataFrame:
        model = fit_model(folded.where(F.col("fold") != fold), spec, params)
        return scored(model, folded.where(F.col("fold") == fold)).select(spec.label, "probability_1")

    with ThreadPoolExecutor(n_folds) as pool:
        return reduce(DataFrame.unionByName, pool.map(score_fold, range(n_folds)))


def with_correction(model: PipelineModel, probabilities: DataFrame, label: str) -> PipelineModel:
    """``model`` with a last stage that adds the column ``calibrated``.

    It never decreases as the probability grows, is linear between the given
    probabilities and level beyond them. Rows of equal probability are averaged
    first, which leaves the fit unchanged and the regression small.
    """
    checkpoint_root(probabilities.sparkSession)
    points = probabilities.groupBy("probability_1").agg(F.avg(label).alias("share"), F.count("*").cast("double").alias("weight")).checkpoint()
    regression = IsotonicRegression(featuresCol="probability_1", labelCol="share", weightCol="weight", predictionCol=CALIBRATED)
    correction = regression.fit(points).setFeaturesCol("probability").setFeatureIndex(1)
    return PipelineModel([*model.stages, correction])


def calibrate(
    model: PipelineModel, rows: DataFrame, spec: FeatureSpec = PASSENGER_FEATURES, params: ForestParams = ForestParams(), n_folds: int = 3
) -> PipelineModel:
    """Add a correction to a model that was fitted on ``rows`` with ``params``. Every fold needs rows."""
    return with_correction(model, unseen_probabilities(rows, spec, params, n_folds), spec.label)
