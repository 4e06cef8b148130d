"""Training, registration, retraining and scoring jobs on the passenger tables, with small forests."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tabflow.operators import encoding as E
from tabflow.operators import training as TR
from tabflow.operators.registry import champion_below
from tabflow.plans import training_jobs as J
from tabflow.plans.extracts import score_extract
from tabflow.plans.promotion import compare_with_champion
from tabflow.plans.workspace import Workspace, read_if_exists, registry_view
from tabflow.session import path_join
from tabflow.sources.models import load_latest, load_model, raw_rows_path
from tabflow.sources.tables import MODEL_VERSIONS_SCHEMA, read_passengers

SMALL = {"grid": ((3, 3), (4, 4)), "n_folds": 2}


@pytest.fixture(scope="module")
def retrained(spark, sf001):
    ws = Workspace.fresh(spark, "test-retrain")
    labelled, unlabelled = read_passengers(spark, sf001)
    return ws, [J.retrain(labelled, unlabelled, ws, **SMALL) for _ in range(2)]


def test_each_retraining_registers_the_next_version(spark, retrained):
    ws, outcomes = retrained
    versions = {r.version: r.run_id for r in registry_view(spark, ws).collect()}
    assert versions == {"1": outcomes[0].training.run_id, "2": outcomes[1].training.run_id}
    assert spark.read.parquet(ws.runs).count() == 2
    first, second = (o.training.result for o in outcomes)
    assert first == second and first["tp"] + first["fp"] + first["fn"] + first["tn"] == first["n_holdout"]
    assert (first["num_trees"], first["max_depth"]) in SMALL["grid"] and first["auc"] >= 0.75


def test_raw_rows_score_like_prepared_ones(spark, sf001, retrained):
    _, outcomes = retrained
    path = outcomes[1].training.model_path
    raw_model, raw = load_model(raw_rows_path(path)), read_passengers(spark, sf001)[1]

    def scores(model, rows):
        return sorted((r.PassengerId, r.probability_1) for r in TR.scored(model, rows).collect())

    whole = scores(raw_model, raw)
    assert whole == scores(load_model(path), outcomes[1].prepared.test)
    gaps = raw.where("Age is null or Fare is null or Name is null").orderBy("PassengerId").limit(3).collect()
    for row in gaps:
        alone = scores(raw_model, spark.createDataFrame([row], raw.schema))
        assert alone[0] in whole


def test_failed_retraining_is_logged_and_registers_nothing(spark, sf001):
    ws = Workspace.fresh(spark, "test-failure")
    labelled, unlabelled = read_passengers(spark, sf001)
    with pytest.raises(Exception, match="Age"):
        J.retrain(labelled.withColumn("Age", F.lit(None).cast("double")), unlabelled.withColumn("Age", F.lit(None).cast("double")), ws)
    assert read_if_exists(spark, ws.registry) is None
    logged = spark.read.parquet(ws.events).collect()
    assert [(r.event, r.outcome, r.detail.split(":")[0]) for r in logged] == [("retrain", "failed", "prepare")]


def test_drift_retrains_once_and_logs_every_step(spark, sf001, retrained):
    _, outcomes = retrained
    prepared, (labelled, unlabelled) = outcomes[1].prepared, read_passengers(spark, sf001)
    ws = Workspace.fresh(spark, "test-drift")
    outcome = J.retrain_on_drift(prepared, labelled, unlabelled, ws, **SMALL)
    drifted = [r["feature"] for r in outcome.report if r["drifted"]]
    assert len(drifted) > 1 and outcome.retrained and J.added_versions(spark, ws) == 1
    events = [(r.event, r.feature, r.outcome) for r in J.event_rows(spark, ws).collect()]
    expected = [("test", f, None) for f in ("Age", "Fare", "Pclass")] + [("alert", f, None) for f in drifted]
    assert sorted(events, key=str) == sorted([*expected, ("retrain", None, "succeeded")], key=str)
    report = J.drift_outcome_frame(spark, outcome).collect()
    assert [r.feature for r in report] == ["Age", "Fare", "Pclass"] and all(r.retrained for r in report)


def test_without_drift_nothing_is_retrained(spark, sf001, retrained):
    _, outcomes = retrained
    same = outcomes[1].prepared
    ws = Workspace.fresh(spark, "test-calm")
    calm = J.retrain_on_drift(J.PreparedTables(same.train, same.train, same.preparation), *read_passengers(spark, sf001), ws)
    assert not calm.retrained and J.added_versions(spark, ws) == 0
    assert {r.event for r in J.event_rows(spark, ws).collect()} == {"test"}


def test_failed_retraining_after_drift_is_logged_and_raised(spark, sf001, retrained):
    _, outcomes = retrained
    ws = Workspace.fresh(spark, "test-drift-failure")
    labelled, unlabelled = read_passengers(spark, sf001)
    with pytest.raises(Exception, match="empty"):
        J.retrain_on_drift(outcomes[1].prepared, labelled.limit(0), unlabelled, ws)
    assert ("retrain", "failed") in {(r.event, r.outcome) for r in J.event_rows(spark, ws).collect()}


def test_champion_is_the_ready_version_before_the_challenger(spark, retrained):
    ws, outcomes = retrained
    now = datetime(2026, 1, 5)
    others = [("survival_rf", "9", "nowhere", "r9", now, "READY"), ("survival_rf", "10", "nowhere", "r10", now, "PENDING_REGISTRATION")]
    table = spark.createDataFrame(others, MODEL_VERSIONS_SCHEMA)
    assert champion_below(table, "survival_rf", 11) == (9, "nowhere")
    assert champion_below(table, "survival_rf", 9) is None
    holdout = TR.keyed_split(outcomes[1].prepared.train, "PassengerId")[1]
    champion, challenger = compare_with_champion(spark, registry_view(spark, ws), "survival_rf", holdout).collect()
    assert (champion.version, challenger.version) == ("1", "2")
    assert (champion.preferred, challenger.preferred) == (True, False)  # the same model twice
    assert challenger.auc == outcomes[1].training.result["auc"] and challenger.tp == outcomes[1].training.result["tp"]


def test_unreadable_registered_model_gives_way_to_the_fallback(spark, retrained):
    _, outcomes = retrained
    path = outcomes[1].training.model_path
    broken = spark.createDataFrame([("m", "1", "/no/such/model", "r", datetime(2026, 1, 5), "READY")], MODEL_VERSIONS_SCHEMA)
    loaded = load_latest(broken, "m", lambda: path)
    assert (loaded.path, loaded.from_registry) == (path, False)
    assert not load_latest(broken, "unknown", path).from_registry


def test_assembled_vector_is_numbers_then_one_hot_blocks(spark):
    columns = "PassengerId long, Sex string, Embarked string, Title string, Age double, Fare double, Pclass int, FamilySize int, IsSolo int"
    rows = [(1, "f", "S", "Mr", 30.5, 7.25, 3, 2, 0), (2, "f", "C", "Mr", 4.0, 0.0, 1, 1, 1), (3, "m", "C", "Mr", 5.0, 1.0, 1, 1, 1)]
    model = E.fit_encoders(spark.createDataFrame(rows, columns))
    unseen = (9, "x", "", None, 1.0, 2.0, 2, 3, 0)
    found = {r.PassengerId: r.features for r in E.assembled_features(model, spark.createDataFrame([*rows, unseen], columns)).collect()}
    assert found[1] == [30.5, 7.25, 3.0, 2.0, 0.0, 1.0, 0.0, 0.0, 1.0, 1.0]
    assert found[9] == [1.0, 2.0, 2.0, 3.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]


def test_failed_trial_does_not_stop_the_sweep(retrained):
    _, outcomes = retrained
    fit_rows, holdout = TR.keyed_split(outcomes[1].prepared.train, "PassengerId")
    failed, fine = TR.holdout_sweep(fit_rows, holdout, configs=((0, 3), (3, 3)))
    assert failed.auc is None and failed.error and failed.runtime_sec >= 0
    assert fine.error is None and fine.auc >= 0.7


def test_best_point_prefers_the_smaller_forest_among_equals():
    points = [TR.GridResult(30, 6, [0.8, 0.9]), TR.GridResult(15, 12, [0.9, 0.8]), TR.GridResult(15, 6, [0.8, 0.8])]
    assert TR.best_point(points) == points[1]


def test_extracts_in_any_order_leave_the_same_predictions(spark, sf001, scratch, retrained):
    model = load_model(raw_rows_path(retrained[1][1].training.model_path))
    raw = read_passengers(spark, sf001)[1]
    early = F.col("loaded_at") < F.lit(datetime(2026, 2, 1))

    def after(name, *extracts):
        for extract in extracts:
            table = score_extract(spark, extract, model, path_join(scratch, name))
        return sorted(map(str, table.collect()))

    once = after("once", raw)
    assert once == after("parts", raw.where(~early), raw.where(early), raw.where(~early))
    assert len(once) == raw.select("PassengerId").distinct().count()
