"""Exact duplicates through a stateful stream.

Documents pass by as digests of their normalised text. For every digest ever seen
the stream keeps the smallest document id, where that document's content lies and
how many copies came by. This keyed state is a table on shared disk and never
expires: each micro-batch adds one row per digest that it met, and a replayed
batch replaces its own rows. Wherever a digest was met again, the full texts are
compared, so equal digests of different texts don't merge documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm.row_keys import with_row_key
from tabflow.session import new_run_folder, path_join


def normalised(text: Column) -> Column:
    """The text with every run of white space made one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def first_copies(spark: SparkSession, arrivals: str, folder: str) -> DataFrame:
    """Stream the arrivals table and return what is known of each digest.

    `folder` holds the stream's progress and state. A later call with the same
    two folders only reads files added to the arrivals since, and judges them
    against everything seen before.
    """
    state = path_join(folder, "state")

    def add(batch: DataFrame, number: int) -> None:
        first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "file"))
        met = batch.groupBy("digest").agg(first.alias("first"), F.count("*").alias("copies"))
        met.write.mode("overwrite").parquet(path_join(state, f"batch={number}"))

    stream = spark.readStream.schema(spark.read.parquet(arrivals).schema).parquet(arrivals)
    query = (
        stream.writeStream.foreachBatch(add)
        .option("checkpointLocation", path_join(folder, "progress"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    known = spark.read.parquet(state).groupBy("digest").agg(F.min("first").alias("first"), F.sum("copies").alias("copies"))
    return known.select("digest", F.col("first.id").alias("keep_id"), F.col("first.file").alias("file"), "copies")


def exact_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Find documents whose texts are equal up to the amount of white space.

    Returns a row per document: the id, keep_id (the smallest id of its group,
    which stays), group_size, kept, text_sha256 of the normalised text and
    keep_file, the input file that holds the first text of that digest. Null
    and empty texts are equal. Of rows with a null id, none stays unless the
    whole group has none; rows that repeat an id and text are all marked as
    kept if that id stays. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "exact-copies")
    texts = docs.select(F.col(id_column).alias("id"), normalised(F.col(text_column)).alias("text"), F.input_file_name().alias("file"))
    arrivals = path_join(folder, "arrivals")
    hashed = texts.select("id", "file", digest(F.col("text")).alias("digest"), F.sha2("text", 256).alias("sha256"))
    if digest is sha256:
        hashed = hashed.withColumn("sha256", F.lit(None).cast("string"))
    hashed.write.parquet(arrivals)
    known = first_copies(spark, arrivals, folder).checkpoint()

    decided = spark.read.parquet(arrivals).join(known, "digest")
    mixed = _different_texts(texts.withColumn("digest", digest(F.col("text"))), path_join(folder, "different"))
    if not mixed.isEmpty():
        # Groups whose digest stands for several texts: take the texts themselves.
        exact = texts.withColumn("digest", digest(F.col("text"))).join(mixed, "digest", "left_semi")
        exact = exact.groupBy("text").agg(F.min("id").alias("least"), F.count("*").alias("size"))
        exact = exact.select(F.sha2("text", 256).alias("sha256"), "least", "size")
        decided = (
            decided.join(mixed.withColumn("mixed", F.lit(True)), "digest", "left")
            .join(exact, "sha256", "left")
            .withColumn("keep_id", F.when(F.col("mixed"), F.col("least")).otherwise(F.col("keep_id")))
            .withColumn("copies", F.when(F.col("mixed"), F.col("size")).otherwise(F.col("copies")))
        )
    return decided.select(
        F.col("id").alias(id_column),
        "keep_id",
        F.col("copies").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.coalesce("sha256", F.lower(F.hex("digest"))).alias("text_sha256"),
        known["file"].alias("keep_file"),
    )


def _different_texts(texts: DataFrame, path: str) -> DataFrame:
    """Digests that stand for more than one text, found by comparing the full texts.

    Texts of a digest are all equal if the smallest equals the greatest. Both are
    taken within each input partition first, so that a text with very many copies
    is not gathered in one task.
    """
    ends = texts.groupBy("digest").agg(F.min("text").alias("least"), F.max("text").alias("greatest"))
    ends.where("least != greatest").select("digest").write.parquet(path)
    return texts.sparkSession.read.parquet(path)


def without_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows left when one of each group of equal texts stays, that with the smallest id.

    Rows are judged one by one, also where ids are null or repeated.
    """
    rows, key = with_row_key(docs, id_column)
    dropped = exact_copies(rows, key, text_column).where("not kept").select(key)
    return rows.join(dropped, key, "left_anti").select(docs.columns)
