import math

import pytest
from pyspark.sql import functions as F

from tabflow.functions.columns import extract_title, family_size, keyed_bucket, solo_flag
from tabflow.operators import prepare as P
from tabflow.plans.preparation import prepare_dataset
from tabflow.sources.tables import read_passengers


def test_title_extraction_cases(spark):
    # Made-up names covering the title rule's edge cases.
    rows = [
        ("Doe, Dr. A. B", "Dr"),
        ("Van Doe, Dr. A", "Dr"),
        ("Roe, the Dean. of X", "Dean"),
        ("none", ""),
        ("Dr. Lead", ""),
        ("Poe, Señor. Q", ""),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "name string, expected string")
    got = df.select(extract_title("name").alias("t"), "expected").collect()
    assert [r.t for r in got] == [r.expected for r in got]


def test_family_size_and_solo_flag_with_nulls(spark):
    df = spark.createDataFrame([(0, 0), (1, 2), (None, 1), (0, None)], "s int, p int")
    got = df.select(family_size("s", "p").alias("f"), solo_flag(family_size("s", "p")).alias("solo")).collect()
    assert [(r.f, r.solo) for r in got] == [(1, 1), (4, 0), (None, 0), (None, 0)]


def test_keyed_split_matches_published_bucket_counts(spark, sf001):
    orders = spark.read.parquet(f"{sf001}/orders.parquet")
    holdout = orders.where(keyed_bucket("o_orderkey", 42) >= 80)
    row = holdout.agg(F.count(F.lit(1)).alias("n"), F.sum("o_orderkey").alias("s")).first()
    assert (row.n, row.s) == (3028, 22572432)


def test_mean_imputation_keeps_column_types(spark):
    ints = spark.createDataFrame([(1,), (None,), (2,)], "v int")
    assert [r.v for r in P.impute_mean(ints, ["v"]).collect()] == [1, 1, 2]
    doubles = spark.createDataFrame([(1.0,), (None,), (float("nan"),)], "v double")
    assert [r.v for r in P.impute_mean(doubles, ["v"]).collect()] == [1.0, 1.0, 1.0]


def test_mean_of_empty_column_is_an_error(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "v double")
    with pytest.raises(P.EmptyInputError):
        P.impute_mean(df, ["v"])


def test_fill_constant_keeps_empty_strings_and_blank_fill_does_not(spark):
    df = spark.createDataFrame([(None,), ("",), ("s",)], "e string")
    assert [r.e for r in P.fill_constant(df, {"e": "S"}).collect()] == ["S", "", "s"]
    assert [r.e for r in P.fill_blank(df, {"e": "S"}).collect()] == ["S", "S", "s"]


def test_union_by_name_pads_missing_columns(spark):
    a = spark.createDataFrame([(1, 0)], "id long, label int")
    b = spark.createDataFrame([(2,)], "id long")
    rows = sorted(P.union_by_name(a, b).collect())
    assert [tuple(r) for r in rows] == [(1, 0), (2, None)]


def test_require_rows_refuses_empty_tables(spark):
    with pytest.raises(P.EmptyInputError):
        P.require_rows(spark.createDataFrame([], "id long"))
    assert P.require_rows(spark.range(3)).first().n_rows == 3


def test_prepared_tables_on_dirty_rows(spark, odd):
    labelled, unlabelled = read_passengers(spark, odd)
    prepared = prepare_dataset(labelled, unlabelled)
    train, test = prepared.train, prepared.test
    assert train.count() == labelled.count() and test.count() == unlabelled.count()
    assert "Survived" not in test.columns and "Name" not in train.columns
    bad = train.where(F.col("Age").isNull() | F.isnan("Age") | F.col("Embarked").isNull() | (F.col("Embarked") == ""))
    assert bad.count() == 0
    means = P.fit_means(P.union_by_name(labelled, unlabelled), ["Age"])
    assert math.isfinite(means["Age"])
