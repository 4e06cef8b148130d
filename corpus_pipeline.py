"""The training-corpus pipeline: filter, remove duplicates, mix and pack documents.

Each stage is a function of (spark, docs, data_dir) that returns the documents it
keeps; the last one returns the packed pieces. run() writes each stage's result
to the session's shared folder and reads it again for the next one, so a lost
executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabflow.llm.exact_copies import without_exact_copies
from tabflow.llm.mixing import mix_sources
from tabflow.llm.near_duplicates import without_near_duplicates
from tabflow.llm.packing import pack_documents
from tabflow.llm.quality import good_documents
from tabflow.llm.queries import MIX_LEVELS, MIX_WEIGHTS, kept_for_learning
from tabflow.session import new_run_folder, path_join

#: Share of the words that mixing may keep; what it drops comes from the sources
#: that have most beyond their weight.
MIX_SHARE = 0.8


def quality_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    labels = spark.read.parquet(path_join(data_dir, "labels.parquet"))
    return good_documents(docs, labels, kept_for_learning(3, 1))


def exact_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return without_exact_copies(docs)


def near_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return without_near_duplicates(docs)


def mixing_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mix_sources(docs, MIX_LEVELS, MIX_WEIGHTS, share=MIX_SHARE, max_epochs=1).drop("mix_epoch")


def packing_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pack_documents(docs)


STAGES = [
    ("quality classifier", quality_stage),
    ("exact dedup", exact_stage),
    ("near-duplicate removal", near_stage),
    ("mixing sources", mixing_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the documents of a folder of tables through all stages."""
    docs = spark.read.parquet(path_join(data_dir, "documents.parquet"))
    folder = new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = path_join(folder, str(number))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
