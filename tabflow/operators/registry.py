"""Run records and the model registry as plain tables.

The training job appends one row per run to a run table and one row per model
to a versions table; scoring jobs read the versions table to find the model to
load. Version numbers are text, compared as numbers ('10' above '9').

Appends are not transactions: keep one writer per model name, and save the
model before appending its version row.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabflow.sources.tables import MODEL_VERSIONS_SCHEMA

WHOLE_NUMBER = r"^\s*[0-9]+\s*$"
METRIC_KEYS = ("auc", "accuracy", "precision", "recall", "f1_score")

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("params", T.MapType(T.StringType(), T.StringType())),
        T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("model_path", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
    ]
)


def whole_number(text: Column) -> Column:
    """The text read as a whole number (surrounding white space allowed), else null."""
    return F.when(text.rlike(WHOLE_NUMBER), F.trim(text).try_cast("bigint"))


def latest_versions(versions: DataFrame) -> DataFrame:
    """Per name, the row with the numerically highest version: ``name, version, source, run_id, status``.

    Ties on (name, version) go to the latest created_at, then the smallest
    source. Versions that are not whole numbers are ignored. It is one
    aggregate of a struct minimum, so it combines partially before the shuffle.
    """
    v = whole_number(F.col("version"))
    pick = F.min(
        F.struct(
            (-v).alias("neg_version"),
            (-F.unix_micros("created_at")).alias("neg_created"),
            F.col("source").alias("source"),
            F.col("run_id").alias("run_id"),
            F.col("status").alias("status"),
        )
    ).alias("pick")
    return (
        versions.where(v.isNotNull())
        .groupBy("name")
        .agg(pick)
        .select(
            "name",
            (-F.col("pick.neg_version")).alias("version"),
            F.col("pick.source").alias("source"),
            F.col("pick.run_id").alias("run_id"),
            F.col("pick.status").alias("status"),
        )
    )


def latest_source(versions: DataFrame, name: str) -> str | None:
    """The source path of the latest version of ``name``, or None when it has none."""
    row = latest_versions(versions.where(F.col("name") == F.lit(name))).first()
    return None if row is None else row["source"]


def champion_below(versions: DataFrame, name: str, challenger: int) -> tuple[int, str] | None:
    """Version number and source of the READY version of ``name`` with the highest number below ``challenger``."""
    ready = versions.where((F.col("name") == name) & (F.col("status") == "READY"))
    row = latest_versions(ready.where(whole_number(F.col("version")) < challenger)).first()
    return None if row is None else (row["version"], row["source"])


def next_version(versions: DataFrame, name: str) -> int:
    """1 + the highest whole-number version of ``name``, or 1."""
    row = versions.where(F.col("name") == F.lit(name)).agg(F.max(whole_number(F.col("version"))).alias("v")).first()
    return 1 if row is None or row["v"] is None else int(row["v"]) + 1


def register_version(
    spark: SparkSession,
    versions: DataFrame,
    registry_path: str,
    name: str,
    source: str,
    run_id: str,
    status: str = "READY",
    created_at: datetime | None = None,
) -> DataFrame:
    """Append the next version of ``name`` to the table at ``registry_path``; return the new row."""
    version = next_version(versions, name)
    row = spark.createDataFrame(
        [(name, str(version), source, run_id, created_at or datetime.now(), status)], MODEL_VERSIONS_SCHEMA
    )
    row.write.mode("append").parquet(registry_path)
    return row.select("name", "version", "source", "run_id", "status")


def append_run(
    spark: SparkSession,
    runs_path: str,
    run_id: str,
    params: Mapping[str, object],
    metrics: Mapping[str, float],
    model_path: str,
    started_at: datetime,
) -> DataFrame:
    """Append one run record (params as whole-number text, metrics as doubles); return it."""
    row = spark.createDataFrame(
        [
            (
                run_id,
                {k: str(v) for k, v in params.items()},
                {k: (None if v is None else float(v)) for k, v in metrics.items()},
                model_path,
                started_at,
            )
        ],
        RUN_LOG_SCHEMA,
    )
    row.write.mode("append").parquet(runs_path)
    return row


def latest_metric_values(run_metrics: DataFrame) -> DataFrame:
    """The latest value per ``(run_id, key)``: greatest logged_at, then step, then value."""
    latest = F.max(F.struct("logged_at", "step", "value")).alias("latest")
    return run_metrics.groupBy("run_id", "key").agg(latest).select("run_id", "key", F.col("latest.value").alias("value"))


def run_leaderboard(run_metrics: DataFrame) -> DataFrame:
    """Runs ranked by their latest AUC, with their other latest metrics.

    rank = 1 + the number of runs with a strictly higher non-NaN auc; null when
    the run's auc is null or NaN. The ranking window sees one row per run.
    """
    latest = latest_metric_values(run_metrics.where(F.col("key").isin(*METRIC_KEYS)))
    wide = latest.groupBy("run_id").agg(
        *[F.max(F.when(F.col("key") == k, F.col("value"))).alias(k) for k in METRIC_KEYS]
    )
    rankable = F.col("auc").isNotNull() & ~F.isnan("auc")
    ranked = wide.withColumn("auc_key", F.when(rankable, F.col("auc")))
    order = Window.partitionBy(F.col("auc_key").isNull()).orderBy(F.col("auc_key").desc())
    return ranked.select(
        "run_id",
        *METRIC_KEYS,
        F.when(rankable, F.rank().over(order)).cast("int").alias("rank"),
    )


def version_metrics(model_versions: DataFrame, run_params: DataFrame, run_metrics: DataFrame) -> DataFrame:
    """Each (name, version) with its run's numTrees, maxDepth and latest auc.

    Repeated (name, version) rows resolve to the latest created_at. Parameter
    text that is not a whole number (such as a method description) gives null.
    """
    pick = F.max(F.struct("created_at", "run_id", "status")).alias("pick")
    versions = model_versions.groupBy("name", "version").agg(pick).select(
        "name", "version", F.col("pick.run_id").alias("run_id"), F.col("pick.status").alias("status")
    )
    params = run_params.groupBy("run_id").agg(
        F.max(F.when(F.col("key") == "numTrees", whole_number(F.col("value")))).alias("num_trees"),
        F.max(F.when(F.col("key") == "maxDepth", whole_number(F.col("value")))).alias("max_depth"),
    )
    auc = latest_metric_values(run_metrics.where(F.col("key") == "auc")).select("run_id", F.col("value").alias("auc"))
    return (
        versions.join(params, "run_id", "left")
        .join(auc, "run_id", "left")
        .select(
            "name",
            "version",
            "run_id",
            "status",
            F.col("num_trees").try_cast("int").alias("num_trees"),
            F.col("max_depth").try_cast("int").alias("max_depth"),
            "auc",
        )
    )
