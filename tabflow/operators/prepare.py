"""Preparation operators: tag, stack, derive, impute, fill, drop and split.

Each takes and returns a DataFrame and never collects rows. The one value that
reaches the driver is the one-row aggregate of column means.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark import keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.functions.columns import (
    empty_to_null,
    extract_title,
    family_size,
    finite_or_null,
    solo_flag,
)


class EmptyInputError(ValueError):
    """Raised when a job is asked to work on a table without rows or values."""


def tag_dataset(df: DataFrame, tag: str, column: str = "dataset") -> DataFrame:
    """Add a constant origin column, e.g. ``'train'`` or ``'test'``."""
    return df.withColumn(column, F.lit(tag))


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Stack tables by column name, keeping duplicates and padding missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def stack_tagged(tables: Mapping[str, DataFrame], column: str = "dataset") -> DataFrame:
    """Tag every table with its key and stack them by name."""
    return union_by_name(*(tag_dataset(df, tag, column) for tag, df in tables.items()))


def add_derived_fields(df: DataFrame) -> DataFrame:
    """FamilySize, IsSolo and Title from SibSp, Parch and Name."""
    return (
        df.withColumn("FamilySize", family_size("SibSp", "Parch"))
        .withColumn("IsSolo", solo_flag("FamilySize"))
        .withColumn("Title", extract_title("Name"))
    )


def column_means(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """One row: ``mean_<c>`` over non-null, non-NaN values and ``n_<c>`` counting them.

    One aggregate computes every column, with partial aggregation before the
    shuffle, so the cost is one scan whatever the number of columns.
    """
    exprs: list[Column] = []
    for c in columns:
        v = finite_or_null(F.col(c).cast("double"))
        exprs += [F.avg(v).alias(f"mean_{c}"), F.count(v).alias(f"n_{c}")]
    return df.agg(*exprs)


def fit_means(df: DataFrame, columns: Iterable[str]) -> dict[str, float]:
    """Means of ``columns`` as Python floats; a column without values is an error."""
    columns = list(columns)
    row = column_means(df, columns).first()
    means: dict[str, float] = {}
    for c in columns:
        mean = row[f"mean_{c}"]
        if mean is None:
            raise EmptyInputError(f"cannot impute {c}: it has no non-null, non-NaN values to average")
        means[c] = float(mean)
    return means


def fill_with_values(df: DataFrame, values: Mapping[str, float]) -> DataFrame:
    """Replace null and NaN by the given value, keeping each column's type."""
    types = dict(df.dtypes)
    out = df
    for c, value in values.items():
        col = F.col(c)
        missing = col.isNull()
        if types[c] in ("double", "float"):
            missing = missing | F.isnan(col)
        out = out.withColumn(c, F.when(missing, F.lit(value)).otherwise(col).cast(types[c]))
    return out


def impute_mean(df: DataFrame, columns: Iterable[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Fill null and NaN with column means taken from ``fit_on`` (default: ``df`` itself)."""
    columns = list(columns)
    return fill_with_values(df, fit_means(df if fit_on is None else fit_on, columns))


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls by fixed literals; every non-null value, even ``''``, is kept."""
    out = df
    for c, value in values.items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(value)))
    return out


def fill_blank(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls and empty strings by fixed literals."""
    out = df
    for c, value in values.items():
        out = out.withColumn(c, F.coalesce(empty_to_null(c), F.lit(value)))
    return out


def fill_sentinel(df: DataFrame, column: str, sentinel: str = "Unknown") -> DataFrame:
    """Mark a missing text value explicitly, e.g. a null Cabin as ``'Unknown'``."""
    return fill_constant(df, {column: sentinel})


class FittedPreparation(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """What preparation learnt from its fitting rows, as a pipeline stage that is saved with a model.

    Adds the derived fields and fills ``means`` (null and NaN) and ``constants``
    (null and ``''``). Other rows get the same values later, one at a time or
    all at once, without the fitting rows.
    """

    means = Param(Params._dummy(), "means", "number that replaces null and NaN, by column", TypeConverters.identity)
    constants = Param(Params._dummy(), "constants", "text that replaces null and '', by column", TypeConverters.identity)

    @keyword_only
    def __init__(self, *, means: Mapping[str, float] | None = None, constants: Mapping[str, str] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        filled = fill_with_values(add_derived_fields(dataset), self.getOrDefault(self.means))
        return fill_blank(filled, self.getOrDefault(self.constants))


def fit_preparation(
    df: DataFrame, mean_columns: Iterable[str], constants: Mapping[str, str]
) -> FittedPreparation:
    """Take the means of ``df``; a column without values is an error."""
    return FittedPreparation(means=fit_means(df, mean_columns), constants=dict(constants))


def with_preparation(preparation: FittedPreparation, model: PipelineModel) -> PipelineModel:
    """``model`` for raw rows: they are prepared first, with the values of the training rows."""
    return PipelineModel(stages=[preparation, *model.stages])


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Remove the named columns and keep all others in order."""
    return df.drop(*columns)


def split_by_tag(df: DataFrame, tag: str, column: str = "dataset", drop: Iterable[str] = ()) -> DataFrame:
    """Rows carrying ``tag``, without the tag column and any other columns in ``drop``."""
    return df.where(F.col(column) == F.lit(tag)).drop(column, *drop)


def require_rows(df: DataFrame, what: str = "prepared data") -> DataFrame:
    """One row with ``n_rows``; raises when ``df`` is empty.

    ``isEmpty`` stops at the first row, so the guard costs far less than a count.
    """
    if df.isEmpty():
        raise EmptyInputError(f"{what} is empty; refusing to train on no rows")
    return df.agg(F.count(F.lit(1)).alias("n_rows"))
