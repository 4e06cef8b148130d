"""Daily column profiles and metrics per group, against plain versions in Python."""

import itertools
import math
import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta

import pytest

from tabflow.operators.profiles import daily_profile
from tabflow.operators.segments import segment_metrics
from tabflow.plans.extracts import extract_profile
from tabflow.plans.model_queries import holdout_segments
from tabflow.sources.tables import read_table

NUMBERS = {"PassengerId", "Survived", "Pclass", "Age", "SibSp", "Parch", "Fare", "fare", "id"}


def _missing(value):
    return value is None or (isinstance(value, float) and math.isnan(value)) or (isinstance(value, str) and not value.strip(" "))


def _plain_profile(rows, columns, days):
    """Per (column, day): rows, missing, distinct and new values, median."""
    out = {}
    for k, column in enumerate(columns):
        by_day, seen = defaultdict(list), set()
        for row, day in zip(rows, days, strict=True):
            by_day[day].append(row[k])
        for day in sorted(by_day):
            values = sorted(v for v in by_day[day] if not _missing(v))
            median = float(values[(len(values) - 1) // 2]) if values and column in NUMBERS else None
            out[column, day] = (len(by_day[day]), len(by_day[day]) - len(values), len(set(values)), len(set(values) - seen), median)
            seen |= set(values)
    return out


def _found(profile):
    return {(r.column, r.day): (r.rows, r.missing, r.distinct_values, r.new_values, r.median) for r in profile.selectExpr("*", "unix_micros(day_start) div 86400000000 day").collect()}


@pytest.mark.parametrize("rows_per_range", [20, 1_000_000])
def test_daily_profile(spark, rows_per_range):
    rng = random.Random(5)
    fares = [0.0, -0.0, 1.5, 7.25, float("nan"), None, float("inf"), -3.0, *(rng.random() for _ in range(40))]
    names = ["a", "A", " a", "", "  ", None, "\t", "é"]
    start = datetime(2026, 1, 5, tzinfo=UTC)
    rows = [(rng.randrange(90), rng.choice(fares), rng.choice(names), start + timedelta(hours=rng.randrange(96))) for _ in range(500)]
    table = spark.createDataFrame([*rows, (1, 1.0, "undated", None)], "id long, fare double, name string, loaded_at timestamp")
    days = [int(r[3].timestamp()) // 86400 for r in rows]
    assert _found(daily_profile(table, rows_per_range=rows_per_range)) == _plain_profile([r[:3] for r in rows], ["id", "fare", "name"], days)
    assert daily_profile(table.limit(0)).count() == 0
    assert {r.median for r in daily_profile(table.select("name", "loaded_at")).collect()} == {None}


def test_profile_of_stored_extracts(spark, odd):
    found = extract_profile(spark, odd)
    for dataset, name in (("train", "passengers"), ("test", "passengers_new")):
        table = read_table(spark, odd, name)
        columns = [c for c in table.columns if c != "loaded_at"]
        rows = table.selectExpr(*columns, "unix_micros(loaded_at) div 86400000000 day").where("day is not null").collect()
        assert _found(found.where(found.dataset == dataset)) == _plain_profile([r[:-1] for r in rows], columns, [r.day for r in rows])


def test_segment_metrics(spark):
    rng = random.Random(6)
    rows = [(rng.choice(["m", "f", "", None, "F"]), rng.randint(1, 3), rng.randint(0, 1), rng.randint(0, 9) / 9) for _ in range(400)]
    rows = [(sex, cls, 1 if cls == 3 and sex == "F" else label, score, int(score > 0.5)) for sex, cls, label, score in rows]
    table = spark.createDataFrame(rows, "sex string, class int, label int, score double, guess int")
    found = {(r.sex, r["class"]): r for r in segment_metrics(table, ["sex", "class"], "label", "guess", "score", rows_per_range=7).collect()}
    groups = defaultdict(list)
    for row in rows:
        for key in itertools.product((f"sex={row[0] or ''}", "any"), (f"class={row[1]}", "any")):
            groups[key].append(row)
    assert found.keys() == groups.keys()
    for key, members in groups.items():
        positive, negative = ([r[3] for r in members if r[2] == label] for label in (1, 0))
        wins = sum((p > n) + (p == n) / 2 for p in positive for n in negative)
        hits = sum(r[2] == r[4] for r in members)
        row = found[key]
        assert (row.n, row.positives, row.tp + row.tn, row.tp + row.fn) == (len(members), len(positive), hits, len(positive))
        assert row.accuracy == pytest.approx(hits / len(members))
        assert row.auc == (pytest.approx(wins / len(positive) / len(negative)) if positive and negative else None)


def test_the_whole_holdout_is_a_group(spark, sf001):
    rows = holdout_segments(spark, sf001).collect()
    whole = next(r for r in rows if (r.Sex, r.Pclass, r.Embarked) == ("any",) * 3)
    assert whole.auc >= 0.75
    assert sum(r.n for r in rows if r.Pclass != "any" and (r.Sex, r.Embarked) == ("any", "any")) == whole.n
