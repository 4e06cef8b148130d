"""Daily column profiles of delivered extracts, to notice a broken delivery.

Rows are first reduced to one per distinct (column, day, value), which combines
before the shuffle, so a value that fills much of a column is no hotter than
others. All figures come from that table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from tabflow.operators.ordered import DEFAULT_ROWS_PER_RANGE, bucketize, cut_points, range_count, running_counts
from tabflow.session import checkpoint_root

DAY_MICROS = 86_400_000_000


def utc_day(moment: str) -> Column:
    """The first midnight of the timestamp's UTC day, whatever the session's time zone."""
    return F.timestamp_micros(F.unix_micros(moment) - F.pmod(F.unix_micros(moment), F.lit(DAY_MICROS)))


def _cell(field: StructField) -> Column:
    """A column's name, its value as text (null where missing) and as a number."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, NumericType):
        # Adding zero makes -0.0 and 0.0 one value.
        value = F.when(~F.isnan(value.cast("double")), value + F.lit(0).cast(field.dataType))
        number = value.cast("double")
    else:
        value = F.when(F.trim(value.cast("string")) != "", value)
        number = F.lit(None).cast("double")
    return F.struct(F.lit(field.name).alias("column"), value.cast("string").alias("value"), number.alias("number"))


def _medians(per_value: DataFrame, columns: list[str], rows_per_range: int) -> DataFrame:
    """Per column and day the smallest number with at least half of the numbers at or below it."""
    numbers = per_value.where("number is not null")
    wide = {name: f"number_{k}" for k, name in enumerate(columns)}
    numbers = numbers.select("*", *[F.when(F.col("column") == name, F.col("number")).alias(alias) for name, alias in wide.items()])
    aliases = list(wide.values())
    ranged = bucketize(numbers, cut_points(numbers, aliases, range_count(per_value.count(), rows_per_range)))
    beyond = F.when(F.col("number") > 0, 2**31 - 1).otherwise(-1)  # infinite values have no range of their own
    ranged = ranged.withColumn("range", F.coalesce(*[f"{alias}__range" for alias in aliases], beyond))
    running = running_counts(ranged, ["column", "day_start"], "number", "range", ["n"])
    half = F.when(2 * F.col("cum_n") >= F.col("total_n"), F.col("number"))
    return running.groupBy("column", "day_start").agg(F.min(half).alias("median"))


def daily_profile(extract: DataFrame, delivered: str = "loaded_at", rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """One row per column and UTC day of delivery.

    Returns column, day_start, rows, missing (null, NaN, or text that is empty or
    only spaces), distinct_values, new_values (those that no earlier day has) and
    median, which is null for text. Text is compared exactly. Rows without a time
    of delivery belong to no day and are left out.
    """
    checkpoint_root(extract.sparkSession)
    fields = [field for field in extract.schema if field.name != delivered]
    cells = extract.where(F.col(delivered).isNotNull()).select(utc_day(delivered).alias("day_start"), F.inline(F.array(*map(_cell, fields))))
    per_value = cells.groupBy("column", "day_start", "value").agg(F.count("*").alias("n"), F.max("number").alias("number")).checkpoint()

    profile = per_value.groupBy("column", "day_start").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("missing"),
        F.count("value").alias("distinct_values"),
    )
    first_seen = per_value.where("value is not null").groupBy("column", "value").agg(F.min("day_start").alias("day_start"))
    new_values = first_seen.groupBy("column", "day_start").agg(F.count("*").alias("new_values"))
    profile = profile.join(new_values, ["column", "day_start"], "left").withColumn("new_values", F.coalesce("new_values", F.lit(0)))
    numeric = [field.name for field in fields if isinstance(field.dataType, NumericType)]
    if not numeric:
        return profile.withColumn("median", F.lit(None).cast("double"))
    return profile.join(_medians(per_value, numeric, rows_per_range), ["column", "day_start"], "left")
