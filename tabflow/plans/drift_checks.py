"""Drift checks between the labelled and unlabelled passenger tables.

The raw-table checks compare ``passengers`` (baseline) with ``passengers_new``
(current); the prepared checks compare the two sides of the preparation job,
which is what the model was trained on and what it will score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabflow.operators import binned_drift as B
from tabflow.operators import drift as D
from tabflow.plans.preparation import prepare_dataset
from tabflow.sources.tables import read_passengers

DRIFT_FEATURES = ("Age", "Fare", "Pclass")
ALL_NUMERIC_FEATURES = ("Pclass", "Age", "SibSp", "Parch", "Fare", "FamilySize", "IsSolo")
MODEL_NUMBERS = ("Age", "Fare", "Pclass", "FamilySize", "IsSolo")
MODEL_CATEGORIES = ("Sex", "Embarked", "Title")
QUANTILE_FEATURES = ("Age", "Fare")
QUANTILE_PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)

# Exact KS numerator per feature between the raw tables, for DuckDB. A value's
# cumulative count includes every row of that value on both sides.
RAW_KS_STATISTIC_SQL = """
WITH a AS (
  SELECT f.feature, f.v FROM passengers,
  LATERAL (VALUES ('Age', Age), ('Fare', Fare), ('Pclass', CAST(Pclass AS DOUBLE))) AS f(feature, v)
), b AS (
  SELECT f.feature, f.v FROM passengers_new,
  LATERAL (VALUES ('Age', Age), ('Fare', Fare), ('Pclass', CAST(Pclass AS DOUBLE))) AS f(feature, v)
), both_sides AS (
  SELECT feature, v, 1 AS ca, 0 AS cb FROM a WHERE v IS NOT NULL AND NOT isnan(v)
  UNION ALL
  SELECT feature, v, 0, 1 FROM b WHERE v IS NOT NULL AND NOT isnan(v)
), per_value AS (
  SELECT feature, v, sum(ca) AS ca, sum(cb) AS cb FROM both_sides GROUP BY feature, v
), cum AS (
  SELECT feature, v,
    sum(ca) OVER (PARTITION BY feature ORDER BY v) AS cum_a,
    sum(cb) OVER (PARTITION BY feature ORDER BY v) AS cum_b,
    sum(ca) OVER (PARTITION BY feature) AS n,
    sum(cb) OVER (PARTITION BY feature) AS m
  FROM per_value
)
SELECT feature, CAST(max(n) AS BIGINT) AS n, CAST(max(m) AS BIGINT) AS m,
  CAST(max(abs(cum_a * m - cum_b * n)) AS BIGINT) AS d_nm,
  CAST(max(abs(cum_a * m - cum_b * n)) AS DOUBLE) / (max(n) * max(m)) AS statistic
FROM cum GROUP BY feature
"""


def raw_ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact KS statistic of Age, Fare and Pclass: raw labelled vs raw unlabelled table."""
    labelled, unlabelled = read_passengers(spark, data_dir)
    return D.ks_statistic(labelled, unlabelled, DRIFT_FEATURES)


def raw_ks_statistic_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based KS statistic of Age, Fare and Pclass between the raw tables."""
    labelled, unlabelled = read_passengers(spark, data_dir)
    return D.ks_statistic_approx(labelled, unlabelled, DRIFT_FEATURES)


def pooled_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of Age and Fare over both raw tables, for range bucketing."""
    labelled, unlabelled = read_passengers(spark, data_dir)
    pooled = labelled.select(*QUANTILE_FEATURES).unionByName(unlabelled.select(*QUANTILE_FEATURES))
    return D.feature_quantiles(pooled, QUANTILE_FEATURES, QUANTILE_PROBABILITIES)


def prepared_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """KS test of Age, Fare and Pclass: prepared train side vs prepared test side."""
    prepared = prepare_dataset(*read_passengers(spark, data_dir))
    return D.drift_report(prepared.train, prepared.test, DRIFT_FEATURES)


def prepared_drift_all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """KS test of every numeric column shared by the prepared sides."""
    prepared = prepare_dataset(*read_passengers(spark, data_dir))
    return D.drift_report(prepared.train, prepared.test, ALL_NUMERIC_FEATURES)


def prepared_categorical_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of the model's categories: prepared train side vs prepared test side."""
    prepared = prepare_dataset(*read_passengers(spark, data_dir))
    return B.categorical_drift(prepared.train, prepared.test, MODEL_CATEGORIES)


def prepared_population_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability index of the model's numbers: prepared train side vs prepared test side."""
    prepared = prepare_dataset(*read_passengers(spark, data_dir))
    return B.population_stability(prepared.train, prepared.test, MODEL_NUMBERS)
