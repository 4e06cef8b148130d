from datetime import datetime

from pyspark.sql import functions as F

from tabflow.operators import registry as R
from tabflow.operators.ordered import ordered_positions
from tabflow.sources.tables import MODEL_VERSIONS_SCHEMA, RUN_METRICS_SCHEMA, SCORE_REQUESTS_SCHEMA

GOOD = '{"Pclass": 2, "Sex": "female", "Age": 41, "SibSp": 0, "Parch": 2, "Fare": 31.5, "Embarked": "C", "FamilySize": 3, "IsSolo": 0, "Title": "Dr"}'


def _requests(spark, rows):
    return spark.createDataFrame(rows, SCORE_REQUESTS_SCHEMA)


def _field_reads(counted):
    """How often the plan reads a field of a body."""
    return counted._jdf.queryExecution().optimizedPlan().toString().count("try_variant_get(")


def test_positions_follow_the_order(spark):
    df = spark.range(0, 500).select(((F.col("id") * 7919) % 500).alias("k"), (F.col("id") % 3).alias("tie"))
    rows = ordered_positions(df, ["tie", "k"]).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 501))
    assert [(r.tie, r.k) for r in rows] == sorted((r.tie, r.k) for r in rows)


def test_latest_version_compares_numbers(spark):
    at = datetime(2026, 1, 1)
    rows = [("m", "9", "p9", "r9", at, "READY"), ("m", "10", "p10", "r10", at, "FAILED_REGISTRATION"), ("m", "x", "px", "rx", at, "READY"), ("n", "bad", "p", "r", at, "READY")]
    versions = spark.createDataFrame(rows, MODEL_VERSIONS_SCHEMA)
    latest = {r.name: r for r in R.latest_versions(versions).collect()}
    assert set(latest) == {"m"} and latest["m"].version == 10 and latest["m"].source == "p10"
    assert R.next_version(versions, "m") == 11 and R.next_version(versions, "other") == 1


def test_leaderboard_ranks_ties_and_skips_nan(spark):
    at = datetime(2026, 1, 1)
    rows = [
        ("a", "auc", 0.9, 0, at), ("b", "auc", 0.9, 0, at), ("c", "auc", 0.8, 0, at),
        ("d", "auc", float("nan"), 0, at), ("c", "auc", 0.95, 1, datetime(2026, 1, 2)),
    ]
    board = {r.run_id: r.rank for r in R.run_leaderboard(spark.createDataFrame(rows, RUN_METRICS_SCHEMA)).collect()}
    assert board == {"c": 1, "a": 2, "b": 2, "d": None}
