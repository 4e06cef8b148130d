"""Merging daily extracts: which of several delivered rows of a key is the current one.

Rows are compared whole under a total order, so the outcome of a merge doesn't
depend on how many extracts are merged at once or in which order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.operators.prepare import union_by_name


def recency(columns: list[str], delivered: str) -> Column:
    """A struct that is smallest for the current row.

    The latest ``delivered`` comes first, null last. Ties go to the row that sorts
    first when its columns are compared one after another: null before any value,
    NaN after all numbers, text by code point.
    """
    latest_first = -F.unix_micros(delivered)
    return F.struct(F.col(delivered).isNull().alias("undated"), latest_first.alias("age"), F.struct(*columns).alias("row"))


def current_rows(delivered_rows: DataFrame, key: str, delivered: str = "loaded_at") -> DataFrame:
    """One row per key: the one delivered last, all of its columns taken unchanged.

    It is a struct minimum, which combines before the shuffle, so a key with very
    many rows is no hotter than others. Rows without a key count as one key.
    """
    rest = [c for c in delivered_rows.columns if c != key]
    picked = delivered_rows.groupBy(key).agg(F.min(recency(rest, delivered)).alias("picked"))
    return picked.select(key, "picked.row.*").select(*delivered_rows.columns)


def merge_extract(current: DataFrame, extract: DataFrame, key: str, delivered: str = "loaded_at") -> DataFrame:
    """The current rows after one more extract; merging an extract again changes nothing."""
    return current_rows(union_by_name(current, extract), key, delivered)


PREDICTED = ("prediction", "probability")


def updated_predictions(
    before: DataFrame, extract: DataFrame, score: Callable[[DataFrame], DataFrame], key: str, delivered: str = "loaded_at"
) -> DataFrame:
    """The predictions table after one more extract: each key's current row with its prediction and probability.

    ``before`` is the table so far, a row per key. ``score`` adds both scores to the
    rows of the extract's columns that it is given: those of keys that are new or
    whose current row differs in more than ``delivered``. All others keep their scores.
    """
    facts = [c for c in extract.columns if c not in (key, delivered)]
    rest = [c for c in extract.columns if c != key]
    known = F.struct(F.struct(*facts).alias("facts"), *PREDICTED)
    merged = union_by_name(before, extract).groupBy(key).agg(
        F.min(recency(rest, delivered)).alias("picked"),
        F.max(F.when(F.col(PREDICTED[0]).isNotNull(), known)).alias("known"),  # one row per key has scores
    )
    current = merged.select(key, "picked.row.*", "known")
    same = F.col("known.facts").eqNullSafe(F.struct(*facts))
    kept = current.where(same).select(*extract.columns, *[F.col(f"known.{c}").alias(c) for c in PREDICTED])
    fresh = score(current.where(~same).select(*extract.columns))
    return kept.unionByName(fresh.select(*extract.columns, *PREDICTED))
