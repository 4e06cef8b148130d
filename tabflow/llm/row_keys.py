"""Telling rows apart where ids are null or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.session import new_run_folder


def with_row_key(docs: DataFrame, id_column: str) -> tuple[DataFrame, str]:
    """The rows and the name of a column that differs in all of them.

    That is the id if every row has one of its own. Otherwise the rows are numbered
    in the order of their ids, null last, and stored with their numbers, which so
    stay the same however often the rows are read.
    """
    ids = docs.groupBy(F.col(id_column).alias("id")).agg(F.count("*").alias("rows"))
    if ids.where("rows > 1 or id is null").isEmpty():
        return docs, id_column
    key = "row"
    while key in docs.columns:
        key += "_"
    path = new_run_folder(docs.sparkSession, "numbered-rows")
    # Rows that share an id are told apart by where they were read, which spreads them over the sort.
    ordered = docs.withColumn(key, F.monotonically_increasing_id()).orderBy(F.col(id_column).asc_nulls_last(), key)
    ordered.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path), key
