"""Random forest training, keyed splits, cross-validation and holdout sweeps.

Splits are keyed: a row's side and fold come from an MD5 hash of its key, so
every copy of a key lands on the same side, reruns reproduce the split, and the
result never depends on partitioning. A forest's bootstrap depends on the
order of rows in each partition, so fitting rows are first laid out by key in a
fixed number of partitions; together with a fixed seed that makes a fit
repeatable.

Cross-validation fits (fold, grid point) pairs concurrently from a thread pool,
fewer at a time if the table is large -- each fit is a set of Spark jobs, so the
cluster runs them side by side -- and scores each held-out fold with the exact
distributed AUC.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Model, Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.functions.columns import holdout_side, keyed_bucket
from tabflow.operators.encoding import PASSENGER_FEATURES, FeatureSpec, encoder_stages, fit_encoders
from tabflow.operators.metrics import roc_auc

HOLDOUT_SEED = 42
HOLDOUT_FROM = 80
FOLD_SALT = "fold"
FOREST_SEED = 7
# Grid and sweep points: (numTrees, maxDepth).
GRID = ((15, 6), (15, 12), (30, 6), (30, 12))
SWEEP = ((10, 5), (20, 10))


@dataclass(frozen=True)
class ForestParams:
    num_trees: int = 15
    max_depth: int = 6
    seed: int = FOREST_SEED


def with_holdout(df: DataFrame, key: str, seed: int = HOLDOUT_SEED, holdout_from: int = HOLDOUT_FROM) -> DataFrame:
    """Add ``bucket`` (0-99) and ``side`` (``'train'`` or ``'holdout'``) from a keyed hash."""
    return df.withColumn("bucket", keyed_bucket(key, seed)).withColumn("side", holdout_side("bucket", holdout_from))


def keyed_split(df: DataFrame, key: str, seed: int = HOLDOUT_SEED, holdout_from: int = HOLDOUT_FROM):
    """``(fitting rows, holdout rows)`` of a keyed hash split, about 80/20."""
    bucket = keyed_bucket(key, seed)
    return df.where(bucket < holdout_from), df.where(bucket >= holdout_from)


def with_random_side(stored: DataFrame, seed: int = HOLDOUT_SEED, holdout_share: float = 0.2) -> DataFrame:
    """Add ``side`` to a stored Parquet table without a key, drawn for each row on its own.

    The draw hashes the row's file and its place there, not its values. So equal
    rows are drawn separately, and a rerun on the same files gives the same sides
    however the scan is cut. ``stored`` must read the files directly.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    draw = F.pmod(place, F.lit(1 << 40)) / F.lit(float(1 << 40))
    return stored.select("*", F.when(draw < holdout_share, F.lit("holdout")).otherwise(F.lit("train")).alias("side"))


def with_folds(df: DataFrame, key: str, n_folds: int = 3, salt: str = FOLD_SALT) -> DataFrame:
    """Add ``fold`` in ``0..n_folds-1`` from a hash of the key salted apart from the holdout split."""
    return df.withColumn("fold", keyed_bucket(key, salt, n_folds))


#: Each task that splits tree nodes fills statistics for every open node, so small partitions cost more than they spread.
ROWS_PER_PARTITION = 500_000
#: Rows that the forests of a cross-validation keep in memory together; each forest keeps its own copy of its rows.
ROWS_AT_ONCE = 8_000_000


def stable_layout(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Rows hashed by key into 8 partitions, or more from 8 x ROWS_PER_PARTITION rows, and sorted inside each one.

    The layout depends on the rows alone, so a seeded fit gives the same forest on
    any number of cores.
    """
    n = partitions or max(8, -(-df.count() // ROWS_PER_PARTITION))
    return df.repartition(n, key).sortWithinPartitions(key, *[c for c in df.columns if c != key])


def forest(spec: FeatureSpec, params: ForestParams) -> RandomForestClassifier:
    """Binary forest: Gini, 32 bins, bootstrap at rate 1, automatic feature subsets, no weights."""
    return RandomForestClassifier(
        labelCol=spec.label,
        featuresCol="features",
        numTrees=params.num_trees,
        maxDepth=params.max_depth,
        seed=params.seed,
        impurity="gini",
        maxBins=32,
        subsamplingRate=1.0,
        bootstrap=True,
        featureSubsetStrategy="auto",
        minInstancesPerNode=1,
        minInfoGain=0.0,
    )


def model_pipeline(spec: FeatureSpec = PASSENGER_FEATURES, params: ForestParams = ForestParams()) -> Pipeline:
    """Encoders and forest as one estimator, so vocabularies come from the fitting rows only."""
    return Pipeline(stages=[*encoder_stages(spec), forest(spec, params)])


def fit_model(
    df: DataFrame,
    spec: FeatureSpec = PASSENGER_FEATURES,
    params: ForestParams = ForestParams(),
    partitions: int | None = None,
) -> PipelineModel:
    """Fit encoders and forest on ``df`` with a repeatable row layout, which is stored as both read it several times."""
    rows = stable_layout(df, spec.key, partitions).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return model_pipeline(spec, params).fit(rows)
    finally:
        rows.unpersist()


def encoded_rows(encoders: PipelineModel, df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """The feature vectors and labels of ``df``, stored in its order and partitions."""
    return encoders.transform(df).select("features", spec.label).persist(StorageLevel.MEMORY_AND_DISK)


def class1_probability(predictions: DataFrame) -> DataFrame:
    """Add ``probability_1`` (class-1 probability) and an integer ``prediction_1``."""
    p1 = vector_to_array(F.col("probability")).getItem(1)
    return predictions.withColumn("probability_1", p1).withColumn(
        "prediction_1", F.when(p1 > 0.5, F.lit(1)).otherwise(F.lit(0))
    )


def scored(model: Model, df: DataFrame) -> DataFrame:
    """``df`` scored by ``model`` with ``probability_1`` and ``prediction_1``."""
    return class1_probability(model.transform(df))


def holdout_auc(model: Model, df: DataFrame, label: str) -> float:
    """Exact AUC of the class-1 probability against ``label`` on ``df``."""
    return float(roc_auc(scored(model, df), label, "probability_1").first()["auc"])


@dataclass(frozen=True)
class GridResult:
    num_trees: int
    max_depth: int
    fold_auc: list[float]

    @property
    def mean_auc(self) -> float:
        return sum(self.fold_auc) / len(self.fold_auc)


def fits_at_once(rows: int, fits: int) -> int:
    """How many forests of ``rows`` rows to fit side by side: up to 16, but only two if they are large.

    The second one keeps the cluster busy between the steps of the first.
    """
    return max(1, min(fits, 16, max(2, ROWS_AT_ONCE // max(rows, 1))))


def cross_validate(
    df: DataFrame,
    spec: FeatureSpec = PASSENGER_FEATURES,
    grid: Sequence[tuple[int, int]] = GRID,
    n_folds: int = 3,
    seed: int = FOREST_SEED,
    parallelism: int | None = None,
    partitions: int | None = None,
) -> list[GridResult]:
    """Per-fold AUC of every grid point; each fit sees the other folds only.

    Folds come from the key, so copies of a key share a fold. Encoders depend on
    the fold alone: they are fitted once for each, and all grid points share the
    rows they encode, which are stored until the fold is done. ``parallelism`` of the
    ``len(grid) * n_folds`` forests are fitted concurrently, by default as many as
    ``fits_at_once`` allows, and no more folds are open than these need.
    """
    folded = stable_layout(with_folds(df, spec.key, n_folds), spec.key, partitions).persist(
        StorageLevel.MEMORY_AND_DISK
    )

    def fold_aucs(f):
        encoders = fit_encoders(folded.where(F.col("fold") != f), spec)
        sides = [encoded_rows(encoders, folded.where(side), spec) for side in (F.col("fold") != f, F.col("fold") == f)]
        try:
            return list(fits.map(lambda point: auc(point, *sides), grid))
        finally:
            for rows in sides:
                rows.unpersist()

    def auc(point, fit_rows, held_out):
        model = forest(spec, ForestParams(*point, seed)).fit(fit_rows)
        return holdout_auc(model, held_out, spec.label)

    try:
        at_once = parallelism or fits_at_once(folded.count(), len(grid) * n_folds)
        open_folds = min(n_folds, -(-at_once // len(grid)))
        with ThreadPoolExecutor(at_once) as fits, ThreadPoolExecutor(open_folds) as folds:
            by_fold = list(folds.map(fold_aucs, range(n_folds)))
    finally:
        folded.unpersist()
    return [GridResult(t, d, [aucs[g] for aucs in by_fold]) for g, (t, d) in enumerate(grid)]


def best_point(results: Sequence[GridResult]) -> GridResult:
    """Highest mean AUC; ties go to fewer trees, then smaller depth."""
    return sorted(results, key=lambda r: (-r.mean_auc, r.num_trees, r.max_depth))[0]


@dataclass(frozen=True)
class SweepResult:
    num_trees: int
    max_depth: int
    auc: float | None
    runtime_sec: float
    error: str | None


def holdout_sweep(
    fit_rows: DataFrame,
    holdout_rows: DataFrame,
    spec: FeatureSpec = PASSENGER_FEATURES,
    configs: Sequence[tuple[int, int]] = SWEEP,
    seed: int = FOREST_SEED,
) -> list[SweepResult]:
    """Holdout AUC and seconds from fit start to evaluation end per configuration.

    A failing configuration yields a row with its error and does not stop the others.
    """
    fit_rows = stable_layout(fit_rows, spec.key).persist(StorageLevel.MEMORY_AND_DISK)
    holdout_rows = holdout_rows.persist(StorageLevel.MEMORY_AND_DISK)
    out: list[SweepResult] = []
    try:
        for trees, depth in configs:
            start = time.perf_counter()
            try:
                model = model_pipeline(spec, ForestParams(trees, depth, seed)).fit(fit_rows)
                auc = holdout_auc(model, holdout_rows, spec.label)
                out.append(SweepResult(trees, depth, auc, time.perf_counter() - start, None))
            except Exception as exc:  # a failed trial becomes a row, the sweep goes on
                out.append(SweepResult(trees, depth, None, time.perf_counter() - start, f"{type(exc).__name__}: {exc}"))
    finally:
        fit_rows.unpersist()
        holdout_rows.unpersist()
    return out


def feature_importances(model: PipelineModel) -> list[float]:
    """Importance of every slot of the assembled vector (sums to 1)."""
    return [float(v) for v in model.stages[-1].featureImportances.toArray()]
