"""Appending versions and run records to registry tables."""

from datetime import datetime

from tabflow.operators.registry import append_run, latest_source, register_version
from tabflow.sources.tables import MODEL_VERSIONS_SCHEMA


def test_versions_count_up_per_name(spark, scratch):
    table = f"{scratch}/versions"
    versions = spark.createDataFrame([], MODEL_VERSIONS_SCHEMA)
    seen = []
    for name, source in [("forest", "/m/1"), ("forest", "/m/2"), ("canary", "/m/3"), ("forest", "/m/4")]:
        row = register_version(spark, versions, table, name, source, run_id=source[-1]).first()
        seen.append((row["name"], row["version"]))
        versions = spark.read.schema(MODEL_VERSIONS_SCHEMA).parquet(table)
    assert seen == [("forest", "1"), ("forest", "2"), ("canary", "1"), ("forest", "3")]
    assert versions.count() == 4
    assert latest_source(versions, "forest") == "/m/4"
    assert latest_source(versions, "unknown") is None


def test_run_records_are_kept_side_by_side(spark, scratch):
    table = f"{scratch}/runs"
    start = datetime(2026, 1, 5)
    append_run(spark, table, "a", {"numTrees": 20}, {"auc": 0.8, "recall": None}, "/m/1", start)
    append_run(spark, table, "b", {"numTrees": 50}, {"auc": 1}, "/m/2", start)
    rows = {r["run_id"]: r for r in spark.read.parquet(table).collect()}
    assert set(rows) == {"a", "b"}
    assert rows["a"]["params"] == {"numTrees": "20"}
    assert rows["a"]["metrics"] == {"auc": 0.8, "recall": None}
    assert rows["b"]["metrics"] == {"auc": 1.0}
