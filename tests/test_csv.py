"""CSV tables: round trips, parts with their own headers, and single-file reports."""

from pathlib import Path

import pytest
from pyspark.sql import types as T

from tabflow.sources.csv import read_csv, read_csv_parts, read_inferred_csv, write_csv, write_single_csv

SCHEMA = T.StructType().add("id", "long").add("name", "string").add("fare", "double")
ROWS = [(1, " padded ", 7.25), (2, 'with "quotes", and a comma', None), (3, None, 0.0), (4, "Señor\ttab ", 1e-9)]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rows_survive_part_files_without_outer_white_space(spark, scratch):
    rows = [*ROWS, (5, " Poe, Miss. A ", 1.5), (6, "  ", 2.0)]
    path = write_csv(spark.createDataFrame(rows, SCHEMA).repartition(3), f"{scratch}/table")
    trimmed = [(i, (name or "").strip() or None, fare) for i, name, fare in rows]
    assert _rows(read_csv(spark, path, SCHEMA)) == trimmed
    assert _rows(read_csv(spark, path, SCHEMA, keep_space=True)) == rows


def test_types_follow_from_the_values(spark, scratch):
    Path(scratch, "a.csv").write_text('when,fare,id,name\n2026-01-05T10:00:00.123456Z, 7,1," x, y "\n,NaN,2,\n')
    table = read_inferred_csv(spark, scratch)
    assert dict(table.dtypes) == {"when": "timestamp", "fare": "double", "id": "int", "name": "string"}
    assert [(r.id, r.name) for r in table.orderBy("id").collect()] == [(1, "x, y"), (2, None)]


def test_report_is_one_file_and_replaces_the_last(spark, scratch):
    path = f"{scratch}/reports/latest.csv"
    write_single_csv(spark.createDataFrame(ROWS[:1], SCHEMA), path)
    write_single_csv(spark.createDataFrame(ROWS, SCHEMA).repartition(3), path, order_by=["id"])
    assert Path(path).is_file()
    assert [tuple(r) for r in read_csv(spark, path, SCHEMA, keep_space=True).collect()] == ROWS
    assert [p.name for p in Path(path).parent.iterdir() if not p.name.startswith(".")] == ["latest.csv"]


def test_swapped_header_is_refused(spark, scratch):
    Path(scratch, "swapped.csv").write_text("id,fare,name\n1,7.25,a\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv(spark, f"{scratch}/swapped.csv", SCHEMA).collect()


def test_parts_are_aligned_by_their_own_headers(spark, scratch):
    Path(scratch, "a.csv").write_text("id,name,fare\n1,a,1.5\n")
    Path(scratch, "b.csv").write_text("fare,id\n2.5,2\n")
    Path(scratch, "c.csv").write_text("id,name,fare\n")
    Path(scratch, "notes.txt").write_text("not a part\n")
    assert _rows(read_csv_parts(spark, scratch, SCHEMA)) == [(1, "a", 1.5), (2, None, 2.5)]


def test_part_with_an_unknown_column_is_refused(spark, scratch):
    Path(scratch, "a.csv").write_text("id,colour\n1,red\n")
    with pytest.raises(ValueError, match="colour"):
        read_csv_parts(spark, scratch, SCHEMA)
