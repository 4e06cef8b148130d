"""Training jobs: tune, evaluate, save, log and register a forest; retrain on drift.

``train_and_evaluate`` refuses an empty table, splits off a keyed 20% holdout,
picks a (numTrees, maxDepth) point by 3-fold cross-validated AUC on the other
rows, refits it on all of them, scores the holdout (one aggregate gives the
confusion counts and the exact AUC), saves the model replacing the earlier
copy, appends a run record and registers the model as the next version of its
name. Given the fitted preparation, it also saves a variant of the model that takes
raw rows. The holdout is never seen by tuning or by the saved model.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabflow.operators import registry as R
from tabflow.operators.drift import drift_report
from tabflow.operators.encoding import PASSENGER_FEATURES, FeatureSpec
from tabflow.operators.metrics import binary_metrics
from tabflow.operators.prepare import FittedPreparation, require_rows, with_preparation
from tabflow.operators.training import (
    FOREST_SEED,
    GRID,
    ForestParams,
    GridResult,
    best_point,
    cross_validate,
    fit_model,
    keyed_split,
    scored,
)
from tabflow.plans.preparation import PreparedTables, prepare_dataset
from tabflow.plans.workspace import Workspace, read_if_exists, registry_view
from tabflow.sources.models import raw_rows_path, save_model

MODEL_NAME = "survival_rf"

TRAINING_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("num_trees", T.IntegerType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("n_holdout", T.LongType()),
        T.StructField("tp", T.LongType()),
        T.StructField("fp", T.LongType()),
        T.StructField("fn", T.LongType()),
        T.StructField("tn", T.LongType()),
        T.StructField("auc", T.DoubleType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("precision", T.DoubleType()),
        T.StructField("recall", T.DoubleType()),
        T.StructField("f1_score", T.DoubleType()),
    ]
)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("statistic", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("detail", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)


@dataclass(frozen=True)
class TrainingOutcome:
    result: dict
    model: PipelineModel
    model_path: str
    run_id: str
    grid: list[GridResult]

    def as_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([tuple(self.result[f] for f in TRAINING_RESULT_SCHEMA.names)], TRAINING_RESULT_SCHEMA)


def evaluate_holdout(model: PipelineModel, holdout: DataFrame, label: str) -> dict:
    """Confusion counts, rates and exact AUC of the model on the holdout, in one aggregate."""
    row = binary_metrics(scored(model, holdout), label, "prediction_1", "probability_1").first()
    out = row.asDict()
    out["n_holdout"] = out["tp"] + out["fp"] + out["fn"] + out["tn"]
    return out


def train_and_evaluate(
    train_side: DataFrame,
    ws: Workspace,
    versions: DataFrame | None = None,
    spec: FeatureSpec = PASSENGER_FEATURES,
    grid: Sequence[tuple[int, int]] = GRID,
    n_folds: int = 3,
    seed: int = FOREST_SEED,
    model_name: str = MODEL_NAME,
    parallelism: int | None = None,
    preparation: FittedPreparation | None = None,
) -> TrainingOutcome:
    """Tune, evaluate, save, log and register; see the module docstring."""
    spark = train_side.sparkSession
    started_at = datetime.now()
    require_rows(train_side, "prepared training data")
    fit_rows, holdout = keyed_split(train_side, spec.key)
    results = cross_validate(fit_rows, spec, grid, n_folds, seed, parallelism)
    best = best_point(results)
    model = fit_model(fit_rows, spec, ForestParams(best.num_trees, best.max_depth, seed))
    metrics = evaluate_holdout(model, holdout, spec.label)
    result = {"num_trees": best.num_trees, "max_depth": best.max_depth, **metrics}
    model_path = save_model(model, ws.model(model_name))
    if preparation is not None:
        save_model(with_preparation(preparation, model), raw_rows_path(model_path))
    run_id = uuid.uuid4().hex
    R.append_run(
        spark,
        ws.runs,
        run_id,
        {"numTrees": best.num_trees, "maxDepth": best.max_depth},
        {k: result[k] for k in R.METRIC_KEYS},
        model_path,
        started_at,
    )
    R.register_version(spark, registry_view(spark, ws, versions), ws.registry, model_name, model_path, run_id)
    return TrainingOutcome(result, model, model_path, run_id, results)


def append_events(spark: SparkSession, ws: Workspace, rows: list[tuple]) -> None:
    """Append drift/retraining events ``(event, feature, statistic, p_value, outcome[, detail])``,
    each stamped with the time it is written."""
    if not rows:
        return
    now = datetime.now()
    padded = [(*r, None, now) if len(r) == 5 else (*r, now) for r in rows]
    spark.createDataFrame(padded, EVENT_SCHEMA).write.mode("append").parquet(ws.events)


@dataclass(frozen=True)
class RetrainOutcome:
    prepared: PreparedTables
    training: TrainingOutcome


def retrain(
    labelled: DataFrame,
    unlabelled: DataFrame,
    ws: Workspace,
    versions: DataFrame | None = None,
    log_failure: bool = True,
    **training_options,
) -> RetrainOutcome:
    """Prepare (writing both sides), then train and register; the first failing step stops the job.

    With ``log_failure`` a failure is recorded in the event log (outcome
    ``'failed'``, the step and error as detail), then re-raised. No version is
    registered unless training finished.
    """
    spark = labelled.sparkSession
    step = "prepare"
    try:
        prepared = prepare_dataset(labelled, unlabelled, out_dir=ws.prepared)
        step = "train"
        training = train_and_evaluate(
            prepared.train, ws, versions, preparation=prepared.preparation, **training_options
        )
    except Exception as exc:
        if log_failure:
            detail = f"{step}: {type(exc).__name__}: {exc}"
            append_events(spark, ws, [("retrain", None, None, None, "failed", detail)])
        raise
    return RetrainOutcome(prepared, training)


@dataclass(frozen=True)
class DriftRetrainOutcome:
    report: list[dict]
    retrained: bool
    retraining: RetrainOutcome | None


def retrain_on_drift(
    prepared: PreparedTables,
    labelled: DataFrame,
    unlabelled: DataFrame,
    ws: Workspace,
    versions: DataFrame | None = None,
    features: Sequence[str] = ("Age", "Fare", "Pclass"),
    alpha: float = 0.05,
    **training_options,
) -> DriftRetrainOutcome:
    """Test each feature for drift; retrain at most once when any drifted; log every step.

    Appends one 'test' event per feature, one 'alert' per drifted feature and,
    when retraining ran, one 'retrain' event with its outcome. A failed
    retraining is logged and raised.
    """
    spark = labelled.sparkSession
    report = [r.asDict() for r in drift_report(prepared.train, prepared.test, features, alpha).collect()]
    order = {f: i for i, f in enumerate(features)}
    report.sort(key=lambda r: order[r["feature"]])
    events = [("test", r["feature"], r["statistic"], r["p_value"], None) for r in report]
    events += [("alert", r["feature"], None, None, None) for r in report if r["drifted"]]
    append_events(spark, ws, events)
    if not any(r["drifted"] for r in report):
        return DriftRetrainOutcome(report, False, None)
    try:
        outcome = retrain(labelled, unlabelled, ws, versions, log_failure=False, **training_options)
    except Exception as exc:
        append_events(spark, ws, [("retrain", None, None, None, "failed", f"{type(exc).__name__}: {exc}")])
        raise
    append_events(spark, ws, [("retrain", None, None, None, "succeeded")])
    return DriftRetrainOutcome(report, True, outcome)


def drift_outcome_frame(spark: SparkSession, outcome: DriftRetrainOutcome) -> DataFrame:
    """The report rows with ``retrained`` added."""
    schema = "feature string, n bigint, m bigint, statistic double, p_value double, drifted boolean, retrained boolean"
    return spark.createDataFrame(
        [
            (r["feature"], r["n"], r["m"], r["statistic"], r["p_value"], r["drifted"], outcome.retrained)
            for r in outcome.report
        ],
        schema,
    )


def added_versions(spark: SparkSession, ws: Workspace) -> int:
    """How many versions this workspace registered."""
    appended = read_if_exists(spark, ws.registry)
    return 0 if appended is None else appended.count()


def event_rows(spark: SparkSession, ws: Workspace) -> DataFrame:
    """The event log without its clock column."""
    events = read_if_exists(spark, ws.events, EVENT_SCHEMA)
    if events is None:
        events = spark.createDataFrame([], EVENT_SCHEMA)
    return events.select("event", "feature", "statistic", "p_value", "outcome")

