"""Current rows of merged extracts, keyless splits, CSV preparation, backtests and drift on counts."""

import itertools
import math
import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from tabflow.operators.binned_drift import categorical_drift, population_stability
from tabflow.operators.extracts import current_rows, merge_extract, updated_predictions
from tabflow.operators.training import with_random_side
from tabflow.plans.backtest import backtest_retraining
from tabflow.plans.preparation import prepare_csv, prepare_dataset
from tabflow.sources.tables import read_passengers
from tabflow.streaming.dedup import spaced

NAN = float("nan")


def _text(rows):
    return sorted(map(str, map(tuple, rows)))


def test_any_order_of_merging_gives_the_same_current_rows(spark):
    day = datetime(2026, 1, 5)
    extracts = [
        [(1, 5.0, "a", day), (2, None, "b", day), (3, NAN, "c", day), (4, 1.0, "z", None)],
        [(1, None, "a", day + timedelta(days=1)), (2, 4.0, "b", day), (3, 2.0, "c", day)],
        [(1, 7.0, "é", day), (1, 5.0, "a", day), (4, 1.0, "y", None), (5, NAN, None, day)],
    ]
    tables = [spark.createDataFrame(rows, "id long, age double, name string, loaded_at timestamp") for rows in extracts]
    expected = _text([(1, None, "a", day + timedelta(days=1)), (2, None, "b", day), (3, 2.0, "c", day), (4, 1.0, "y", None), (5, NAN, None, day)])
    for order in itertools.permutations(tables):
        merged = current_rows(order[0], "id")
        for extract in [*order[1:], order[0]]:
            merged = merge_extract(merged, extract, "id")
        assert _text(merged.collect()) == expected


def test_only_new_and_changed_rows_are_scored_again(spark):
    day, later = datetime(2026, 1, 5), datetime(2026, 1, 6)
    columns = "id long, age double, name string, loaded_at timestamp"
    nothing = spark.createDataFrame([], f"{columns}, prediction int, probability double")

    def run(before, rows, probability):
        score = lambda df: df.withColumns({"prediction": F.lit(1), "probability": F.lit(probability)})
        return updated_predictions(before, spark.createDataFrame(rows, columns), score, "id")

    first = run(nothing, [(1, NAN, "a", day), (2, None, "b", day), (3, 1.0, "c", later), (4, 1.0, "d", day), (4, 1.0, "d", day)], 0.1)
    second = run(first, [(1, NAN, "a", later), (2, 5.0, "b", later), (3, 9.0, "old", day), (5, 1.0, None, later)], 0.2)
    found = {r.id: (r.name, r.loaded_at, r.probability) for r in second.collect()}
    assert found == {1: ("a", later, 0.1), 2: ("b", later, 0.2), 3: ("c", later, 0.1), 4: ("d", day, 0.1), 5: (None, later, 0.2)}
    assert second.count() == 5


def test_rows_without_a_key_are_drawn_one_by_one(spark, scratch):
    spark.range(20_000).select(F.lit("same").alias("v")).repartition(4).write.parquet(f"{scratch}/rows")

    def sides(seed=42):
        stored = spark.read.parquet(f"{scratch}/rows")
        return with_random_side(stored.select("v", F.col("_metadata.file_name").alias("f"), F.col("_metadata.row_index").alias("i")), seed)

    first = {(r.f, r.i): r.side for r in sides().collect()}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        assert {(r.f, r.i): r.side for r in sides().collect()} == first
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {(r.f, r.i): r.side for r in sides(43).collect()} != first
    assert abs(Counter(first.values())["holdout"] - 4000) <= 2.5 * math.sqrt(20_000)


def test_csv_extracts_prepare_like_tables(spark, odd, scratch):
    labelled, unlabelled = read_passengers(spark, odd)
    text = [F.nullif(F.trim(c), F.lit("")).alias(c) if kind == "string" else c for c, kind in labelled.dtypes]
    clean = labelled.select(text)
    options = {"header": "true", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "quote": '"', "escape": '"'}
    padded = [F.concat(F.lit(" "), c, F.lit("  ")).alias(c) if kind == "string" else F.col(c) for c, kind in reversed(clean.dtypes)]
    clean.select(padded).write.options(**options, ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").csv(f"{scratch}/raw")
    unlabelled.write.options(**options).csv(f"{scratch}/new")
    found = prepare_csv(spark, f"{scratch}/raw", f"{scratch}/new", f"{scratch}/out").train
    expected = prepare_dataset(clean, unlabelled).train.withColumn("Title", F.nullif("Title", F.lit("")))
    assert found.dtypes == expected.dtypes
    assert _text(found.collect()) == _text(expected.collect())


def test_backtest_counts_and_leaves_known_passengers_out(spark, sf001, scratch):
    labelled = read_passengers(spark, sf001)[0]
    rows = [(r.PassengerId, (r.loaded_at.year, r.loaded_at.month), r.Survived) for r in labelled.collect()]
    debut = {}
    for key, month, _ in rows:
        debut[key] = min(month, debut.get(key, month))
    expected = []
    for month in sorted({m for _, m, _ in rows})[1:]:
        new = [s for key, m, s in rows if m == month == debut[key]]
        expected.append((month, sum(m < month for _, m, _ in rows), len(new), sum(new)))
    found = backtest_retraining(labelled, f"{scratch}/months").orderBy("month_start").collect()
    assert [((r.month_start.year, r.month_start.month), r.n_train, r.n_test, r.positives) for r in found] == expected
    assert found[0].auc_retrained == found[0].auc_first
    assert all(min(r.auc_retrained, r.auc_first) >= 0.7 for r in found if r.n_test >= 1000)


def test_categorical_drift_by_hand(spark):
    def table(values):
        return spark.createDataFrame([(v, "one") for v in values], "c string, d string")

    before, now = table(["a"] * 30 + ["b"] * 10 + [None, ""]), table(["a"] * 10 + ["b"] * 10 + ["B"] * 5)
    found = {r.feature: r for r in categorical_drift(before, now, ["c", "d"]).collect()}
    a = np.array([30, 10, 0]), np.array([10, 10, 5])
    shares = (a[0] + a[1]) / 65
    statistic = sum(((side - shares * side.sum()) ** 2 / (shares * side.sum())).sum() for side in a)
    r = found["c"]
    assert (r.n, r.m, r.categories, r.drifted) == (40, 25, 3, True)
    assert r.statistic == pytest.approx(statistic) and r.p_value == pytest.approx(math.exp(-statistic / 2))
    assert (found["d"].categories, found["d"].statistic, found["d"].drifted) == (1, None, False)
    empty = categorical_drift(before, now.limit(0), ["c"]).first()
    assert (empty.n, empty.m, empty.statistic, empty.p_value, empty.drifted) == (40, 0, None, None, False)


def test_population_stability_follows_from_its_edges(spark):
    rng = random.Random(3)
    sides = [[rng.gauss(0, 1) for _ in range(3000)] + [0.0] * 1500, [rng.gauss(0.3, 2) for _ in range(2000)] + [NAN, None]]
    before, now = (spark.createDataFrame([(v,) for v in side], "v double") for side in sides)
    r = population_stability(before, now, ["v"]).first()
    values = [np.array([v for v in side if v is not None and not math.isnan(v)]) for side in sides]
    shares = [np.maximum(np.bincount(np.searchsorted(r.edges, v), minlength=len(r.edges) + 1) / len(v), 0.0001) for v in values]
    assert (r.n, r.m) == (4500, 2000) and r.edges == sorted(set(r.edges)) and 0.0 in r.edges
    assert r.psi == pytest.approx(float(((shares[1] - shares[0]) * np.log(shares[1] / shares[0])).sum()))
    none = population_stability(before.limit(0), now, ["v"]).first()
    assert (none.n, none.edges, none.psi) == (0, [], None)


def test_spaced_copies_in_pieces_equal_a_sequential_pass():
    rng = np.random.default_rng(8)
    for _ in range(200):
        n = int(rng.integers(1, 60))
        ids, times, kept = rng.integers(0, 4, n), rng.integers(0, 40, n), rng.random(n) < 0.1
        order = np.lexsort((kept, times, ids))
        ids, times, kept = ids[order], times[order], kept[order]
        last, expected = {}, []
        for i, t, k in zip(ids.tolist(), times.tolist(), kept.tolist(), strict=True):
            keep = k or i not in last or t - last[i] > 5
            if keep:
                last[i] = t
            expected.append(keep)
        found, carried = [], None
        for piece in np.split(np.arange(n), np.sort(rng.integers(0, n + 1, 3))):
            if len(piece):
                keep = spaced(ids[piece], times[piece], kept[piece], 5, carried)
                if keep.any():
                    final = piece[np.flatnonzero(keep)[-1]]
                    carried = (int(ids[final]), int(times[final]))
                found += keep.tolist()
        assert found == expected
