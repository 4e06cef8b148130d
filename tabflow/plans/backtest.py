"""Replays of monthly retraining over past extracts.

Every month is scored by two models: one retrained on all earlier months, and
one that has seen the first month only. Each model prepares rows with the means
of its own training rows, so nothing leaks back from later months.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions.columns import utc_midnight
from tabflow.operators.encoding import PASSENGER_FEATURES, FeatureSpec
from tabflow.operators.prepare import fit_preparation, with_preparation
from tabflow.operators.training import fit_model, holdout_auc
from tabflow.plans.preparation import CONSTANT_FILLS, IMPUTED
from tabflow.session import new_run_folder
from tabflow.sources.tables import read_table

BACKTEST = "month_start timestamp, n_train bigint, n_test bigint, positives bigint, auc_retrained double, auc_first double"


def fit_on_raw(rows: DataFrame, spec: FeatureSpec = PASSENGER_FEATURES) -> PipelineModel:
    """A forest for raw rows, with fill values, categories and trees from ``rows`` alone."""
    preparation = fit_preparation(rows, IMPUTED, CONSTANT_FILLS)
    return with_preparation(preparation, fit_model(preparation.transform(rows), spec))


def backtest_retraining(
    labelled: DataFrame, folder: str, delivered: str = "loaded_at", spec: FeatureSpec = PASSENGER_FEATURES, parallelism: int = 4
) -> DataFrame:
    """One row per UTC month of delivery but the first: sizes, and the areas under ROC of both models.

    Keys that occur in an earlier month are not scored, as the retrained model knows
    them; rows without a delivery time take no part. The rows are stored in ``folder`` by month, so each fit reads only its months.
    """
    spark = labelled.sparkSession
    dated = labelled.where(F.col(delivered).isNotNull()).withColumn("month", utc_midnight(delivered, "month"))
    debut = dated.groupBy(spec.key).agg(F.min("month").alias("debut"))
    stored = dated.join(debut, spec.key).select(*dated.columns, (F.col("month") == F.col("debut")).alias("is_new"))
    stored.select("*", F.unix_seconds("month").alias("month_id")).write.partitionBy("month_id").parquet(folder)
    rows = spark.read.parquet(folder)
    sizes = rows.groupBy("month_id").agg(
        F.count("*").alias("rows"), F.count_if("is_new").alias("new"), F.count_if(F.col("is_new") & (F.col(spec.label) == 1)).alias("positives")
    )
    # One row per month.
    months = sorted(sizes.collect(), key=lambda r: r.month_id)
    if len(months) < 2:
        return spark.createDataFrame([], BACKTEST)
    first = fit_on_raw(rows.where(F.col("month_id") == months[0].month_id), spec)

    def replay(k: int) -> tuple:
        month = months[k]
        retrained = first if k == 1 else fit_on_raw(rows.where(F.col("month_id") < month.month_id), spec)
        unseen = rows.where((F.col("month_id") == month.month_id) & F.col("is_new"))
        aucs = (None, None)
        if month.new:
            known = holdout_auc(first, unseen, spec.label)
            aucs = (known if k == 1 else holdout_auc(retrained, unseen, spec.label), known)
        return (month.month_id, sum(m.rows for m in months[:k]), month.new, month.positives, *aucs)

    with ThreadPoolExecutor(parallelism) as pool:
        found = list(pool.map(replay, range(1, len(months))))
    schema = BACKTEST.replace("month_start timestamp", "month_id bigint")
    return spark.createDataFrame(found, schema).select(F.timestamp_seconds("month_id").alias("month_start"), *[c.split()[0] for c in schema.split(", ")[1:]])


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether monthly retraining would have paid off on the labelled extracts."""
    return backtest_retraining(read_table(spark, data_dir, "passengers"), new_run_folder(spark, "backtest"))
