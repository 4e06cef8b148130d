"""Jobs over the daily passenger extracts as they were delivered."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.operators import training as TR
from tabflow.operators.extracts import current_rows, updated_predictions
from tabflow.operators.profiles import daily_profile
from tabflow.plans.model_queries import _train
from tabflow.plans.workspace import read_if_exists
from tabflow.session import path_join
from tabflow.sources.models import load_model, raw_rows_path
from tabflow.sources.tables import UNLABELLED_SCHEMA, read_table


def current_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per labelled passenger, so that outdated and redelivered rows don't count."""
    return current_rows(read_table(spark, data_dir, "passengers"), "PassengerId")


def extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of each day's extracts, so that a broken delivery is noticed before training."""
    labelled, unlabelled = (
        daily_profile(read_table(spark, data_dir, table)).select(F.lit(dataset).alias("dataset"), "day_start", "column", "rows", "missing", "distinct_values", "new_values", "median")
        for dataset, table in (("train", "passengers"), ("test", "passengers_new"))
    )
    return labelled.unionByName(unlabelled)


PREDICTIONS_SCHEMA = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in UNLABELLED_SCHEMA)}, prediction int, probability double"


def stored_predictions(spark: SparkSession, folder: str) -> tuple[int, DataFrame]:
    """The number of finished runs, and the predictions table that the last of them left (empty before the first)."""
    finished = read_if_exists(spark, path_join(folder, "finished"), "run int")
    last = finished.agg(F.max("run")).first()[0] if finished is not None else None
    if last is None:
        return 0, spark.createDataFrame([], PREDICTIONS_SCHEMA)
    return last, spark.read.schema(PREDICTIONS_SCHEMA).parquet(path_join(folder, f"run-{last}"))


def score_extract(spark: SparkSession, extract: DataFrame, model: PipelineModel, folder: str) -> DataFrame:
    """Take one or more extracts into the predictions table in ``folder`` and return the table.

    Each run writes a new copy of the table and then notes that it is finished, so
    one that fails leaves the last copy as it was, and can be started again.
    """

    def score(rows: DataFrame) -> DataFrame:
        return TR.scored(model, rows).withColumns({"prediction": F.col("prediction_1"), "probability": F.col("probability_1")})

    runs, before = stored_predictions(spark, folder)
    updated = updated_predictions(before, extract.select(*UNLABELLED_SCHEMA.names), score, "PassengerId")
    updated.write.mode("overwrite").parquet(path_join(folder, f"run-{runs + 1}"))
    spark.createDataFrame([(runs + 1,)], "run int").write.mode("append").parquet(path_join(folder, "finished"))
    return stored_predictions(spark, folder)[1]


def scored_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current prediction per unlabelled passenger: the backlog of extracts first, then the latest day's."""
    ws, _, _, outcome = _train(spark, data_dir, "score-extracts")
    model = load_model(raw_rows_path(outcome.model_path))
    extracts, folder = read_table(spark, data_dir, "passengers_new"), path_join(ws.root, "predictions")
    day = F.window("loaded_at", "1 day").start
    latest = extracts.agg(F.max("loaded_at").alias("loaded_at")).select(day.alias("day")).first()
    is_latest = F.coalesce(F.col("loaded_at") >= F.lit(latest.day if latest else None), F.lit(False))
    for extract in (extracts.where(~is_latest), extracts.where(is_latest)):
        predictions = score_extract(spark, extract, model, folder)
    return predictions.select("PassengerId", "loaded_at", "prediction", "probability")


CURRENT_PASSENGERS_SQL = """
SELECT * EXCLUDE (place) FROM (
  SELECT *, row_number() OVER (PARTITION BY PassengerId ORDER BY loaded_at DESC NULLS LAST,
    Survived NULLS FIRST, Pclass NULLS FIRST, Name NULLS FIRST, Sex NULLS FIRST, Age NULLS FIRST, SibSp NULLS FIRST,
    Parch NULLS FIRST, Ticket NULLS FIRST, Fare NULLS FIRST, Cabin NULLS FIRST, Embarked NULLS FIRST) AS place
  FROM passengers
) WHERE place = 1
"""
