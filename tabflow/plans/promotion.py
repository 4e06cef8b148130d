"""Comparison of a newly registered model with the one in use, before it is promoted."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tabflow.operators.encoding import PASSENGER_FEATURES, FeatureSpec
from tabflow.operators.registry import champion_below, latest_versions
from tabflow.plans.training_jobs import evaluate_holdout
from tabflow.sources.models import load_model

METRICS = ("n_holdout", "tp", "fp", "fn", "tn", "auc", "accuracy", "precision", "recall", "f1_score")
COMPARISON = (
    "role string, version string, n_holdout bigint, tp bigint, fp bigint, fn bigint, tn bigint, "
    "auc double, accuracy double, precision double, recall double, f1_score double, preferred boolean"
)


def compare_with_champion(
    spark: SparkSession, versions: DataFrame, name: str, holdout: DataFrame, spec: FeatureSpec = PASSENGER_FEATURES
) -> DataFrame:
    """The latest version of ``name`` and the READY version before it, both scored on ``holdout``.

    Both models are loaded from their registered sources; the registry is only read.
    ``preferred`` marks the greater area under ROC, the champion's if they are equal.
    Without a champion the challenger stands alone and is preferred.
    """
    latest = latest_versions(versions.where(versions.name == name)).first()
    if latest is None:
        raise LookupError(f"no registered version of {name}")
    champion = champion_below(versions, name, latest["version"])
    contenders = [("champion", *champion)] if champion else []
    contenders.append(("challenger", latest["version"], latest["source"]))
    holdout = holdout.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = [(role, str(version), evaluate_holdout(load_model(source), holdout, spec.label)) for role, version, source in contenders]
    finally:
        holdout.unpersist()
    best = max(found, key=lambda row: row[2]["auc"])  # the first of equals, so the champion
    rows = [(role, version, *(m[c] for c in METRICS), (role, version) == best[:2]) for role, version, m in found]
    return spark.createDataFrame(rows, COMPARISON)
