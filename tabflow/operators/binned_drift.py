"""Drift tests on counts: chi-square for categories, population stability for numbers.

Both reduce each side to counts per category or bin, with partial aggregation
before the shuffle, so a category that holds most rows costs no more than others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.functions.columns import empty_to_null, finite_or_null
from tabflow.functions.stats import chi_square_pvalue
from tabflow.session import share_package

#: Shares below this count as this, so that an empty bin gives a finite index.
LEAST_SHARE = 0.0001


def _cells(df: DataFrame, values: dict[str, Column], side: int) -> DataFrame:
    """Long rows (feature, value, side) without nulls."""
    pairs = F.array(*[F.struct(F.lit(name).alias("feature"), value.alias("value")) for name, value in values.items()])
    long = df.select(F.explode(pairs).alias("cell")).select("cell.feature", "cell.value", F.lit(side).alias("side"))
    return long.where(F.col("value").isNotNull())


def _counts(baseline: DataFrame, current: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Rows of both sides per (feature, value): ``a`` in the baseline, ``b`` in the current table."""
    cells = _cells(baseline, values, 0).unionByName(_cells(current, values, 1))
    return cells.groupBy("feature", "value").agg(F.count_if(F.col("side") == 0).alias("a"), F.count_if(F.col("side") == 1).alias("b"))


def _totals(counts: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature the size of both sides, 0 if there is no value; one row per feature."""
    names = counts.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    sizes = counts.groupBy("feature").agg(F.sum("a").alias("n"), F.sum("b").alias("m"), F.count("*").alias("values"))
    return names.join(sizes, "feature", "left").na.fill(0)


def categorical_drift(baseline: DataFrame, current: DataFrame, features: Sequence[str], alpha: float = 0.05) -> DataFrame:
    """Chi-square test per text column of whether both sides have the same category shares.

    Null and ``''`` are dropped, other values compared exactly. Returns ``feature,
    n, m, categories, statistic, p_value, drifted``; n and m are the sides' sizes.
    With an empty side or one category there is no test: null, and not drifted.
    """
    share_package(baseline.sparkSession)
    counts = _counts(baseline, current, {f: empty_to_null(f) for f in features})
    totals = _totals(counts, features)
    n, m, a, b = (F.col(c).cast("double") for c in ("n", "m", "a", "b"))
    # Both sides' (observed - expected)^2 / expected, summed, come to this per category.
    parts = counts.join(F.broadcast(totals), "feature").where("n > 0 and m > 0")
    statistics = parts.groupBy("feature").agg(F.sum((a * m - b * n) ** 2 / ((a + b) * n * m)).alias("statistic"))
    tested = totals.join(statistics, "feature", "left").select(
        "feature", "n", "m", F.col("values").alias("categories"), F.when(F.col("values") > 1, F.col("statistic")).alias("statistic")
    )
    return tested.withColumn("p_value", chi_square_pvalue(F.col("statistic"), F.col("categories") - 1)).withColumn(
        "drifted", F.coalesce(F.col("p_value") < alpha, F.lit(False))
    )


def population_stability(
    baseline: DataFrame, current: DataFrame, features: Sequence[str], bins: int = 10, accuracy: int = 10_000
) -> DataFrame:
    """Population stability index per numeric column over bins cut at quantiles of the baseline.

    Returns ``feature, n, m, edges, psi``. An edge is a baseline value whose rank is
    within n / accuracy of its quantile, and the last value of its bin; shares per
    bin are exact. Null and NaN are dropped; an empty side gives a null psi.
    """
    numbers = {f: finite_or_null(F.col(f).cast("double")) for f in features}
    shares = F.array(*[F.lit(k / bins) for k in range(1, bins)])
    cuts = baseline.agg(*[F.array_sort(F.array_distinct(F.percentile_approx(v, shares, accuracy))).alias(f) for f, v in numbers.items()])
    edges = {f: list(found or []) for f, found in cuts.first().asDict().items()}

    def bin_of(feature: str) -> Column:
        return sum((F.when(numbers[feature] > edge, 1).otherwise(0) for edge in edges[feature]), F.when(numbers[feature].isNotNull(), 0))

    counts = _counts(baseline, current, {f: bin_of(f) for f in features})
    totals = _totals(counts, features)
    before, now = (F.greatest(F.try_divide(x, total), F.lit(LEAST_SHARE)) for x, total in (("a", "n"), ("b", "m")))
    parts = counts.join(F.broadcast(totals), "feature").where("n > 0 and m > 0")
    found = parts.groupBy("feature").agg(F.sum((now - before) * F.log(now / before)).alias("psi"))
    rows = [(f, [float(e) for e in edges[f]]) for f in features]
    named = baseline.sparkSession.createDataFrame(rows, "feature string, edges array<double>")
    return named.join(totals, "feature").join(found, "feature", "left").select("feature", "n", "m", "edges", "psi")
