"""Column expressions for derived passenger fields and keyed hashing.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and runs next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A title is a run of ASCII letters right after a space and right before a full
# stop. The dot is a character class: in a Spark SQL literal a backslash escape
# would be lost and the dot would match any character.
TITLE_PATTERN = " ([A-Za-z]+)[.]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def family_size(sibsp: str | Column = "SibSp", parch: str | Column = "Parch") -> Column:
    """Siblings/spouses plus parents/children plus the passenger; null if either is."""
    return _col(sibsp) + _col(parch) + F.lit(1)


def solo_flag(size: str | Column = "FamilySize") -> Column:
    """1 for a party of one, otherwise 0 (a null size also gives 0)."""
    return F.when(_col(size) == 1, F.lit(1)).otherwise(F.lit(0)).cast("int")


def extract_title(name: str | Column = "Name") -> Column:
    """The honorific of a name such as ``'Doe, Dr. A'``: ``''`` without one, null for null."""
    return F.regexp_extract(_col(name), TITLE_PATTERN, 1)


def finite_or_null(c: str | Column) -> Column:
    """The value with NaN turned into null, so aggregates skip both."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def empty_to_null(c: str | Column) -> Column:
    """Text with ``''`` turned into null."""
    return F.nullif(_col(c), F.lit(""))


def keyed_bucket(key: str | Column, salt: str | int, modulus: int = 100) -> Column:
    """Stable hash bucket of a key: the first 8 hex digits of md5('<salt>:<key>') mod ``modulus``.

    It depends only on the key, never on row order or partitioning, so every
    copy of a key lands in the same bucket and a rerun reproduces the split.
    """
    digest = F.md5(F.concat(F.lit(f"{salt}:"), _col(key).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(modulus)).cast("int")


def holdout_side(bucket: str | Column, holdout_from: int = 80) -> Column:
    """``'holdout'`` for buckets at or above ``holdout_from``, else ``'train'``."""
    return F.when(_col(bucket) >= holdout_from, F.lit("holdout")).otherwise(F.lit("train"))


def utc_midnight(moment: str | Column, unit: str = "day") -> Column:
    """The start of the UTC day or month that holds a timestamp, whatever the session's time zone."""
    epoch = F.lit("1970-01-01").cast("date")
    day = F.date_add(epoch, F.floor(F.unix_micros(_col(moment)) / F.lit(86_400_000_000)).cast("int"))
    first = day if unit == "day" else F.trunc(day, unit)
    return F.timestamp_seconds(F.date_diff(first, epoch).cast("bigint") * 86_400)
