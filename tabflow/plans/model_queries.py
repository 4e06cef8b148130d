"""Model-building steps over a folder of passenger tables, each taking ``(spark, data_dir)``.

Every job run writes into a fresh workspace under the session's checkpoint
folder, so runs never see each other's models, run records or versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabflow.operators import encoding as E
from tabflow.operators import registry as R
from tabflow.operators import training as TR
from tabflow.operators.calibration import calibrate
from tabflow.operators.segments import segment_metrics
from tabflow.plans import training_jobs as J
from tabflow.plans.preparation import prepare_dataset, prepare_from_folder
from tabflow.plans.workspace import Workspace
from tabflow.sources.csv import read_csv, report_path, write_single_csv
from tabflow.sources.models import load_model, raw_rows_path, save_model
from tabflow.sources.tables import read_passengers, read_table

SPEC = E.PASSENGER_FEATURES


def _prepared(spark: SparkSession, data_dir: str):
    return prepare_dataset(*read_passengers(spark, data_dir))


def holdout_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled row's keyed hash bucket and side (``holdout`` from bucket 80)."""
    df = TR.with_holdout(read_table(spark, data_dir, "passengers"), SPEC.key)
    return df.select("PassengerId", "bucket", "side")


def keyless_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled rows without their key, each drawn for the holdout on its own."""
    return TR.with_random_side(read_table(spark, data_dir, "passengers")).drop(SPEC.key)


def fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validation fold (0-2) of every labelled row outside the holdout."""
    fit_rows, _ = TR.keyed_split(read_table(spark, data_dir, "passengers"), SPEC.key)
    return TR.with_folds(fit_rows, SPEC.key).select("PassengerId", "fold")


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of every Sex, Embarked and Title category in the prepared training rows."""
    return E.vocabulary_table(_prepared(spark, data_dir).train, SPEC)


def one_hot_test_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category indexes and one-hot blocks of the prepared test rows, vocabularies from training rows."""
    prepared = _prepared(spark, data_dir)
    encoders = E.fit_encoders(prepared.train, SPEC)
    return E.encoded_columns(encoders, prepared.test, SPEC)


def assembled_test_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The assembled feature vector of every prepared test row."""
    prepared = _prepared(spark, data_dir)
    encoders = E.fit_encoders(prepared.train, SPEC)
    return E.assembled_features(encoders, prepared.test, SPEC)


def _fit_on_training_rows(spark: SparkSession, data_dir: str, params: TR.ForestParams = TR.ForestParams()):
    prepared = _prepared(spark, data_dir)
    fit_rows, holdout = TR.keyed_split(prepared.train, SPEC.key)
    model = TR.fit_model(fit_rows, SPEC, params)
    return prepared, fit_rows, holdout, model


def forest_fit_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 15-tree, depth-6 forest fitted outside the holdout: its size and holdout AUC."""
    _, _, holdout, model = _fit_on_training_rows(spark, data_dir)
    forest = model.stages[-1]
    auc = TR.holdout_auc(model, holdout, SPEC.label)
    return spark.createDataFrame(
        [(forest.getNumTrees, forest.getOrDefault("maxDepth"), forest.numFeatures, auc)],
        "num_trees int, max_depth int, num_features int, auc double",
    )


def full_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary sizes and holdout AUC of encoders and forest fitted together outside the holdout."""
    _, _, holdout, model = _fit_on_training_rows(spark, data_dir)
    sizes = [len(v) for v in E.vocabularies(model)]
    auc = TR.holdout_auc(model, holdout, SPEC.label)
    return spark.createDataFrame(
        [(*sizes, len(SPEC.numeric) + sum(sizes), auc)],
        "n_sex int, n_embarked int, n_title int, num_features int, auc double",
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every assembled feature slot in the fitted forest."""
    _, _, _, model = _fit_on_training_rows(spark, data_dir)
    names = E.feature_names(model, SPEC)
    weights = TR.feature_importances(model)
    return spark.createDataFrame(
        list(zip(range(len(names)), names, weights)), "position int, feature string, importance double"
    )


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 probability and prediction of the fitted model on every holdout row."""
    _, _, holdout, model = _fit_on_training_rows(spark, data_dir)
    return TR.scored(model, holdout).select(
        "PassengerId",
        F.col("Survived").cast("int").alias("Survived"),
        F.col("probability_1").alias("probability"),
        F.col("prediction_1").alias("prediction"),
    )


def calibrated_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout probabilities before and after a correction that is saved with the model."""
    _, fit_rows, holdout, model = _fit_on_training_rows(spark, data_dir)
    path = save_model(calibrate(model, fit_rows, SPEC), Workspace.fresh(spark, "calibrated").model("survival_rf"))
    return TR.scored(load_model(path), holdout).select(
        "PassengerId", F.col("Survived").cast("int").alias("Survived"), F.col("probability_1").alias("probability"), "calibrated"
    )


def holdout_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout quality for every group of passengers by sex, class and port."""
    _, _, holdout, model = _fit_on_training_rows(spark, data_dir)
    return segment_metrics(TR.scored(model, holdout), ["Sex", "Pclass", "Embarked"], SPEC.label, "prediction_1", "probability_1")


def grid_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold and mean 3-fold AUC of the four grid points, on rows outside the holdout."""
    fit_rows, _ = TR.keyed_split(_prepared(spark, data_dir).train, SPEC.key)
    results = TR.cross_validate(fit_rows, SPEC)
    return spark.createDataFrame(
        [(r.num_trees, r.max_depth, r.fold_auc, r.mean_auc) for r in results],
        "num_trees int, max_depth int, fold_auc array<double>, mean_auc double",
    )


def best_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best grid point refitted outside the holdout, with its CV and holdout AUC."""
    fit_rows, holdout = TR.keyed_split(_prepared(spark, data_dir).train, SPEC.key)
    best = TR.best_point(TR.cross_validate(fit_rows, SPEC))
    model = TR.fit_model(fit_rows, SPEC, TR.ForestParams(best.num_trees, best.max_depth))
    auc = TR.holdout_auc(model, holdout, SPEC.label)
    return spark.createDataFrame(
        [(best.num_trees, best.max_depth, best.mean_auc, auc)],
        "num_trees int, max_depth int, cv_auc double, holdout_auc double",
    )


SWEEP_SCHEMA = T.StructType(
    [
        T.StructField("num_trees", T.IntegerType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("auc", T.DoubleType()),
        T.StructField("runtime_sec", T.DoubleType()),
        T.StructField("error", T.StringType()),
    ]
)


def forest_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout AUC and wall time of each sweep configuration, written as one CSV report."""
    ws = Workspace.fresh(spark, "sweep")
    fit_rows, holdout = TR.keyed_split(_prepared(spark, data_dir).train, SPEC.key)
    rows = TR.holdout_sweep(fit_rows, holdout, SPEC)
    report = spark.createDataFrame(
        [(r.num_trees, r.max_depth, r.auc, r.runtime_sec, r.error) for r in rows], SWEEP_SCHEMA
    )
    write_single_csv(report, report_path(ws.reports, "resource_optimization_results"))
    return report


def _train(spark: SparkSession, data_dir: str, label: str):
    ws = Workspace.fresh(spark, label)
    prepared = prepare_from_folder(spark, data_dir, ws.prepared)
    versions = read_table(spark, data_dir, "model_versions")
    outcome = J.train_and_evaluate(prepared.train, ws, versions, preparation=prepared.preparation)
    return ws, prepared, versions, outcome


def trained_and_evaluated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole training job: chosen point, holdout confusion counts and metrics."""
    _, _, _, outcome = _train(spark, data_dir, "train")
    return outcome.as_frame(spark)


def batch_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prepared test row scored by the model the training job saved."""
    _, prepared, _, outcome = _train(spark, data_dir, "score-batch")
    return _predictions(load_model(outcome.model_path), prepared.test)


def _predictions(model, rows: DataFrame) -> DataFrame:
    return TR.scored(model, rows).select(
        "PassengerId",
        F.col("prediction_1").alias("prediction"),
        F.col("probability_1").alias("probability"),
    )


def raw_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unlabelled row as delivered, scored by a trained model that prepares it itself."""
    _, _, _, outcome = _train(spark, data_dir, "score-raw")
    return _predictions(load_model(raw_rows_path(outcome.model_path)), read_table(spark, data_dir, "passengers_new"))


def retrained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare, then train and register one new version; the job's row with ``step = 'trained'``."""
    ws = Workspace.fresh(spark, "retrain")
    labelled, unlabelled = read_passengers(spark, data_dir)
    versions = read_table(spark, data_dir, "model_versions")
    outcome = J.retrain(labelled, unlabelled, ws, versions)
    return outcome.training.as_frame(spark).select(F.lit("trained").alias("step"), "*")


def _drift_retrain(spark: SparkSession, data_dir: str):
    ws = Workspace.fresh(spark, "drift-retrain")
    labelled, unlabelled = read_passengers(spark, data_dir)
    versions = read_table(spark, data_dir, "model_versions")
    prepared = prepare_dataset(labelled, unlabelled)
    outcome = J.retrain_on_drift(prepared, labelled, unlabelled, ws, versions)
    return ws, outcome


def drift_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift report of Age, Fare and Pclass, retraining once if any drifted."""
    _, outcome = _drift_retrain(spark, data_dir)
    return J.drift_outcome_frame(spark, outcome)


def drift_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events one drift-and-retrain run appended to its log, without the clock column."""
    ws, _ = _drift_retrain(spark, data_dir)
    return J.event_rows(spark, ws)


def latest_registered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model name, the numerically highest version with its source, run and status."""
    return R.latest_versions(read_table(spark, data_dir, "model_versions"))


def latest_version_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest versions written as one headered CSV file, read back with declared types."""
    ws = Workspace.fresh(spark, "report")
    rows = latest_registered(spark, data_dir)
    path = write_single_csv(rows, report_path(ws.reports, "latest_versions"), order_by=["name"])
    return read_csv(spark, path, LATEST_VERSION_SCHEMA, keep_space=True)


LATEST_VERSION_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)


def registered_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and register it as the next version of ``survival_rf``; the appended row."""
    ws, _, versions, outcome = _train(spark, data_dir, "register")
    appended = spark.read.parquet(ws.registry)
    return appended.where(F.col("run_id") == outcome.run_id).select("name", "version", "source", "run_id", "status")


def run_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run record the training job appended."""
    ws, _, _, outcome = _train(spark, data_dir, "run-log")
    return spark.read.parquet(ws.runs).where(F.col("run_id") == outcome.run_id)


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs ranked by their latest logged AUC."""
    return R.run_leaderboard(read_table(spark, data_dir, "run_metrics"))


def versions_with_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered version with its run's settings and latest AUC."""
    return R.version_metrics(
        read_table(spark, data_dir, "model_versions"),
        read_table(spark, data_dir, "run_params"),
        read_table(spark, data_dir, "run_metrics"),
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-side category values the training side never had, with their row counts."""
    prepared = _prepared(spark, data_dir)

    def cells(df: DataFrame) -> DataFrame:
        return df.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in SPEC.categorical])).alias(
                "cell"
            )
        ).select("cell.column", "cell.value").where(F.col("value").isNotNull() & (F.col("value") != ""))

    test_counts = cells(prepared.test).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    train_values = cells(prepared.train).select("column", "value").distinct()
    return test_counts.join(train_values, ["column", "value"], "left_anti")



# ---------------------------------------------------------------------------
# Reference SQL for DuckDB over the same tables (views named after the tables).
# ---------------------------------------------------------------------------

def _bucket_sql(salt: str, modulus: int) -> str:
    return f"CAST(('0x' || substr(md5('{salt}:' || PassengerId::VARCHAR), 1, 8))::BIGINT % {modulus} AS INTEGER)"


HOLDOUT_ASSIGNMENT_SQL = f"""
SELECT PassengerId, {_bucket_sql(TR.HOLDOUT_SEED, 100)} AS bucket,
  CASE WHEN {_bucket_sql(TR.HOLDOUT_SEED, 100)} >= {TR.HOLDOUT_FROM} THEN 'holdout' ELSE 'train' END AS side
FROM passengers
"""

FOLD_ASSIGNMENT_SQL = f"""
SELECT PassengerId, {_bucket_sql(TR.FOLD_SALT, 3)} AS fold FROM passengers
WHERE {_bucket_sql(TR.HOLDOUT_SEED, 100)} < {TR.HOLDOUT_FROM}
"""


def _prepared_sql() -> str:
    from tabflow.plans.preparation import PREPARED_SQL

    return PREPARED_SQL


CATEGORY_VOCABULARY_SQL = f"""
WITH t AS (SELECT * FROM ({_prepared_sql()}) p WHERE dataset = 'train'),
cells AS (
  SELECT 'Sex' AS "column", nullif(Sex, '') AS category FROM t
  UNION ALL SELECT 'Embarked', nullif(Embarked, '') FROM t
  UNION ALL SELECT 'Title', nullif(Title, '') FROM t
),
counts AS (SELECT "column", category, count(*) AS n_rows FROM cells GROUP BY "column", category),
known AS (
  SELECT "column", category,
    CAST(row_number() OVER (PARTITION BY "column" ORDER BY n_rows DESC, category ASC) - 1 AS INTEGER) AS idx, n_rows
  FROM counts WHERE category IS NOT NULL
),
cols AS (SELECT * FROM (VALUES ('Sex'), ('Embarked'), ('Title')) AS v("column"))
SELECT "column", category, idx, n_rows FROM known
UNION ALL
SELECT c."column", CAST(NULL AS VARCHAR),
  CAST((SELECT count(*) FROM known k WHERE k."column" = c."column") AS INTEGER),
  coalesce((SELECT n_rows FROM counts x WHERE x."column" = c."column" AND x.category IS NULL), 0)
FROM cols c
"""

UNSEEN_CATEGORIES_SQL = f"""
WITH p AS ({_prepared_sql()}),
cells AS (
  SELECT dataset, 'Sex' AS "column", Sex AS value FROM p
  UNION ALL SELECT dataset, 'Embarked', Embarked FROM p
  UNION ALL SELECT dataset, 'Title', Title FROM p
)
SELECT "column", value, count(*) AS n_rows FROM cells c
WHERE dataset = 'test' AND value IS NOT NULL AND value <> ''
  AND NOT EXISTS (SELECT 1 FROM cells t WHERE t.dataset = 'train' AND t."column" = c."column" AND t.value = c.value)
GROUP BY "column", value
"""

LATEST_REGISTERED_SQL = r"""
SELECT name, version, source, run_id, status FROM (
  SELECT name, CAST(trim(version) AS BIGINT) AS version, source, run_id, status,
    row_number() OVER (PARTITION BY name ORDER BY CAST(trim(version) AS BIGINT) DESC, created_at DESC, source ASC) AS rn
  FROM model_versions WHERE regexp_full_match(version, '\s*[0-9]+\s*')
) WHERE rn = 1
"""

_LATEST_METRICS = """
SELECT run_id, key, value FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, key ORDER BY logged_at DESC, step DESC, value DESC) AS rn
  FROM (SELECT DISTINCT * FROM run_metrics WHERE key IN ('auc', 'accuracy', 'precision', 'recall', 'f1_score'))
) WHERE rn = 1
"""

LEADERBOARD_SQL = f"""
WITH w AS (
  SELECT run_id,
    max(value) FILTER (WHERE key = 'auc') AS auc, max(value) FILTER (WHERE key = 'accuracy') AS accuracy,
    max(value) FILTER (WHERE key = 'precision') AS precision, max(value) FILTER (WHERE key = 'recall') AS recall,
    max(value) FILTER (WHERE key = 'f1_score') AS f1_score
  FROM ({_LATEST_METRICS}) l GROUP BY run_id
)
SELECT run_id, auc, accuracy, precision, recall, f1_score,
  CASE WHEN auc IS NULL OR isnan(auc) THEN NULL
       ELSE CAST(1 + (SELECT count(*) FROM w w2 WHERE w2.auc > w.auc AND NOT isnan(w2.auc)) AS INTEGER) END AS rank
FROM w
"""

VERSIONS_WITH_METRICS_SQL = rf"""
WITH v AS (
  SELECT name, version, run_id, status FROM (
    SELECT *, row_number() OVER (PARTITION BY name, version ORDER BY created_at DESC, run_id DESC, status DESC) AS rn
    FROM model_versions
  ) WHERE rn = 1
),
p AS (
  SELECT run_id,
    max(CASE WHEN key = 'numTrees' AND regexp_full_match(value, '\s*[0-9]+\s*') THEN CAST(trim(value) AS INTEGER) END) AS num_trees,
    max(CASE WHEN key = 'maxDepth' AND regexp_full_match(value, '\s*[0-9]+\s*') THEN CAST(trim(value) AS INTEGER) END) AS max_depth
  FROM run_params GROUP BY run_id
),
a AS (SELECT run_id, value AS auc FROM ({_LATEST_METRICS}) l WHERE key = 'auc')
SELECT v.name, v.version, v.run_id, v.status, p.num_trees, p.max_depth, a.auc
FROM v LEFT JOIN p ON v.run_id = p.run_id LEFT JOIN a ON v.run_id = a.run_id
"""
