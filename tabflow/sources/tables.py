"""Declared schemas of the input tables and readers that apply them.

Reading with a declared schema skips inference and makes a changed upstream
type fail at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tabflow.session import path_join

PASSENGERS_SCHEMA = T.StructType(
    [
        T.StructField("PassengerId", T.LongType()),
        T.StructField("Survived", T.IntegerType()),
        T.StructField("Pclass", T.IntegerType()),
        T.StructField("Name", T.StringType()),
        T.StructField("Sex", T.StringType()),
        T.StructField("Age", T.DoubleType()),
        T.StructField("SibSp", T.IntegerType()),
        T.StructField("Parch", T.IntegerType()),
        T.StructField("Ticket", T.StringType()),
        T.StructField("Fare", T.DoubleType()),
        T.StructField("Cabin", T.StringType()),
        T.StructField("Embarked", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

UNLABELLED_SCHEMA = T.StructType([f for f in PASSENGERS_SCHEMA.fields if f.name != "Survived"])

SCORE_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("client", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

MODEL_VERSIONS_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]
)

RUN_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("step", T.LongType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

RUN_PARAMS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

SCHEMAS = {
    "passengers": PASSENGERS_SCHEMA,
    "passengers_new": UNLABELLED_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
    "model_versions": MODEL_VERSIONS_SCHEMA,
    "run_metrics": RUN_METRICS_SCHEMA,
    "run_params": RUN_PARAMS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (``<name>.parquet``) inside ``data_dir``."""
    return path_join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_passengers(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The labelled and the unlabelled raw passenger tables."""
    return read_table(spark, data_dir, "passengers"), read_table(spark, data_dir, "passengers_new")
