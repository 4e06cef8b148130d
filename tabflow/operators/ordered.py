"""Running counts over ordered values, without putting a whole column in one task.

Exact KS statistics, exact ROC AUC and ROC curves all need, for every distinct
value, how many rows of each class lie at or below it. A window ordered by the
value and partitioned only by feature would pull a whole column into one task.
Instead:

1. Cut each column into equi-depth ranges with approximate quantiles. The cut
   points are a small list (one number per range) and only affect balance,
   never the answer.
2. Assign ranges with ``Bucketizer`` (binary search per row, in the JVM).
3. Count rows per ``(keys, range, value)`` -- partial aggregation collapses
   heavy ties such as an imputed mean before the shuffle.
4. Total each range, take running offsets over that small table, and join them
   back.
5. Add running sums inside ``(keys, range)``.

The number of ranges grows with the data (about ``rows_per_range`` rows each),
so a range stays a task-sized piece at any scale.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabflow.functions.columns import finite_or_null

DEFAULT_ROWS_PER_RANGE = 1_000_000
MIN_RANGES = 1


def range_count(n_rows: int, rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> int:
    """How many ranges to cut ``n_rows`` values into."""
    return max(MIN_RANGES, math.ceil(max(n_rows, 1) / rows_per_range))


def cut_points(
    df: DataFrame, columns: Sequence[str], n_ranges: int, relative_error: float | None = None
) -> dict[str, list[float]]:
    """Strictly increasing ``Bucketizer`` splits per column, from approximate quantiles.

    Null and NaN are ignored. The result holds at most ``n_ranges + 1`` numbers
    per column, so it is safe to bring to the driver whatever the table size.
    """
    if relative_error is None:
        relative_error = min(0.01, 0.25 / n_ranges)
    probs = [i / n_ranges for i in range(1, n_ranges)]
    clean = df.select(*[finite_or_null(F.col(c).cast("double")).alias(c) for c in columns])
    quantiles = clean.approxQuantile(list(columns), probs, relative_error) if probs else [[] for _ in columns]
    splits: dict[str, list[float]] = {}
    for c, qs in zip(columns, quantiles):
        inner = sorted({float(q) for q in qs if q is not None and math.isfinite(q)})
        splits[c] = [-math.inf, *inner, math.inf]
    return splits


def bucketize(df: DataFrame, splits: Mapping[str, list[float]], suffix: str = "__range") -> DataFrame:
    """Add ``<column><suffix>`` with the range index of every column in ``splits``.

    NaN and null values get a null range (they are dropped by the callers).
    """
    columns = list(splits)
    prepared = df
    for c in columns:
        prepared = prepared.withColumn(c, finite_or_null(F.col(c).cast("double")))
    # Bucketizer needs at least one inner cut; a single range is simply range 0.
    cut = [c for c in columns if len(splits[c]) > 2]
    out = prepared
    if cut:
        out = Bucketizer(
            splitsArray=[splits[c] for c in cut],
            inputCols=cut,
            outputCols=[f"{c}{suffix}" for c in cut],
            handleInvalid="keep",
        ).transform(prepared)
    for c in columns:
        o = f"{c}{suffix}"
        index = F.col(o).cast("int") if c in cut else F.lit(0)
        out = out.withColumn(o, F.when(F.col(c).isNull(), F.lit(None)).otherwise(index))
    return out


def running_counts(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    range_col: str,
    counts: Sequence[str],
    broadcast_offsets: bool = False,
) -> DataFrame:
    """One row per distinct ``(keys, value)`` with the counts at the value and ``cum_<c>`` at or below it.

    ``range_col`` must be non-decreasing in ``value`` within each key group.
    Also returns ``total_<c>`` per key group. ``broadcast_offsets`` may be set
    when the number of key groups is fixed (e.g. a list of features), because
    the offsets table then has a proven bound of groups x ranges rows.
    """
    keys = list(keys)
    sums = [F.sum(c).alias(c) for c in counts]
    per_value = df.groupBy(*keys, range_col, value).agg(*sums)

    per_range = per_value.groupBy(*keys, range_col).agg(*sums)
    before = Window.partitionBy(*keys).orderBy(range_col).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = per_range.select(
        *keys,
        range_col,
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"offset_{c}") for c in counts],
        *[F.sum(c).over(whole).alias(f"total_{c}") for c in counts],
    )
    if broadcast_offsets:
        offsets = F.broadcast(offsets)

    upto = Window.partitionBy(*keys, range_col).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    running = per_value.select(
        *keys, range_col, value, *counts, *[F.sum(c).over(upto).alias(f"run_{c}") for c in counts]
    )
    joined = running.join(offsets, on=[*keys, range_col], how="inner")
    return joined.select(
        *keys,
        value,
        *counts,
        *[(F.col(f"offset_{c}") + F.col(f"run_{c}")).alias(f"cum_{c}") for c in counts],
        *[F.col(f"total_{c}") for c in counts],
    )


def unpivot_values(
    df: DataFrame, columns: Iterable[str], suffix: str = "__range", extra: Sequence[str] = ()
) -> DataFrame:
    """Long ``(feature, value, range)`` rows from bucketized wide columns, nulls dropped."""
    columns = list(columns)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("feature"), F.col(c).alias("value"), F.col(f"{c}{suffix}").alias("range"))
                for c in columns
            ]
        )
    ).alias("kv")
    return (
        df.select(*extra, stacked)
        .select(*extra, "kv.feature", "kv.value", "kv.range")
        .where(F.col("value").isNotNull())
    )


def ordered_positions(df: DataFrame, order_by: Sequence[str], name: str = "position") -> DataFrame:
    """Number rows 1..N in the order of ``order_by`` without a single-partition window.

    The sort range-partitions on the whole key (so a hot leading value is split
    by the later ones); each row takes its partition id and its index inside
    the partition, the result is checkpointed so both uses below see the same
    layout, and per-partition row counts (one small row per partition) give
    each partition its offset.
    """
    from tabflow.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    local_bits = 33
    laid_out = (
        df.orderBy(*order_by)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << local_bits) - 1)))
        .checkpoint(eager=True)
    )
    sizes = laid_out.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"))
    return (
        laid_out.join(F.broadcast(offsets), "__part")
        .withColumn(name, F.col("__offset") + F.col("__local") + F.lit(1))
        .drop("__part", "__local", "__offset")
    )
