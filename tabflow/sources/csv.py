"""CSV tables: headered part-file folders, folders of independently written parts,
and single-file reports.

Files are written as they are. Tables are read back with the white space around
text gone and ``''`` as null, so that `` female`` and ``female`` are one category;
reports can be read with ``keep_space``. A file's header is checked by name against
the declared or inferred schema (``enforceSchema=False``), so a file whose columns
were reordered fails instead of silently swapping values.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabflow.session import path_join

# Microseconds in the timestamp format, so timestamps survive a write and read.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
WHITE_SPACE = " \t\n\x0b\f\r"


def write_csv(df: DataFrame, path: str, **options: str) -> str:
    """Write headered CSV part files (one header line per part), replacing earlier output."""
    df.write.mode("overwrite").options(**{**CSV_OPTIONS, **options}).csv(path)
    return path


def _reader(spark: SparkSession, keep_space: bool, options: dict[str, str]):
    space = "false" if keep_space else "true"
    outer = {"ignoreLeadingWhiteSpace": space, "ignoreTrailingWhiteSpace": space}
    return spark.read.options(**{**CSV_OPTIONS, **outer, "enforceSchema": "false", "mode": "FAILFAST", **options})


def _trimmed(df: DataFrame) -> DataFrame:
    """Text without outer white space, which the CSV reader keeps inside quotes; ``''`` becomes null."""
    return df.select(
        *[
            F.nullif(F.trim(F.col(f"`{f.name}`"), F.lit(WHITE_SPACE)), F.lit("")).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def read_csv(
    spark: SparkSession, path: str | list[str], schema: T.StructType, keep_space: bool = False, **options: str
) -> DataFrame:
    """Read a headered CSV file or folder with a declared schema; headers must match it by name."""
    table = _reader(spark, keep_space, options).schema(schema).csv(path)
    return table if keep_space else _trimmed(table)


def read_inferred_csv(spark: SparkSession, path: str | list[str], **options: str) -> DataFrame:
    """Read a headered CSV table whose column types follow from its values, at the cost of one more pass."""
    return _trimmed(_reader(spark, False, {"inferSchema": "true", **options}).csv(path))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def list_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """Paths of the files directly in ``folder`` whose name ends with ``suffix``."""
    fs, hpath, _ = _fs(spark, folder)
    return sorted(
        st.getPath().toString()
        for st in fs.listStatus(hpath)
        if st.isFile() and st.getPath().getName().endswith(suffix)
    )


def file_header(spark: SparkSession, path: str) -> list[str]:
    """Column names on the first line of a CSV file; only that line is read."""
    fs, hpath, jvm = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()
    if not line:
        return []
    return [c.strip().strip('"') for c in line.lstrip("\ufeff").split(",")]


def read_csv_parts(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Every data row of every ``*.csv`` file in ``folder``, aligned by header name.

    Part files may order their columns differently or lack some; each file is
    read with its own header, missing columns become null, and files that do
    not end in ``.csv`` (``_SUCCESS``, ``.crc``) are ignored. Files sharing a
    header layout are read together in one scan.
    """
    by_layout: dict[tuple[str, ...], list[str]] = {}
    for path in list_files(spark, folder, ".csv"):
        by_layout.setdefault(tuple(file_header(spark, path)), []).append(path)
    fields = {f.name: f for f in schema.fields}
    frames = []
    for header, paths in by_layout.items():
        unknown = [c for c in header if c not in fields]
        if unknown:
            raise ValueError(f"CSV header has columns outside the schema: {unknown}")
        part_schema = T.StructType([fields[c] for c in header])
        part = read_csv(spark, paths, part_schema)
        frames.append(part.select(*[F.col(c) if c in header else F.lit(None).cast(fields[c].dataType).alias(c) for c in fields]))
    if not frames:
        return spark.createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_single_csv(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> str:
    """Write ``df`` as exactly one headered CSV file at ``path`` (no index column), replacing it.

    Rows are written by one task (the file is sequential) after an optional
    distributed sort; the part file then replaces the target in one atomic
    rename, and the staging folder this call created is removed.
    """
    spark = df.sparkSession
    staging = f"{path}.staging-{uuid.uuid4().hex[:12]}"
    ordered = df.orderBy(*order_by) if order_by else df
    ordered.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(staging)
    fs, target, jvm = _fs(spark, path)
    parts = list_files(spark, staging, ".csv")
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    parent = target.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    # An atomic rename that replaces an earlier report in one step.
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        target.toUri(), spark.sparkContext._jsc.hadoopConfiguration()
    )
    rename_opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    rename_opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(jvm.org.apache.hadoop.fs.Path(parts[0]), target, rename_opts)
    fs.delete(jvm.org.apache.hadoop.fs.Path(staging), True)
    return path


def report_path(folder: str, name: str) -> str:
    return path_join(folder, f"{name}.csv")
