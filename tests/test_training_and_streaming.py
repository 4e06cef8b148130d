from datetime import datetime, timedelta
from threading import Lock

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer

from tabflow.operators import encoding as E
from tabflow.operators import training as TR
from tabflow.plans.preparation import prepare_dataset
from tabflow.sources.tables import SCORE_REQUESTS_SCHEMA, read_passengers


def test_vocabulary_table_matches_the_fitted_indexer(spark, odd):
    train = prepare_dataset(*read_passengers(spark, odd)).train
    table = E.vocabulary_table(train).collect()
    model = E.fit_encoders(train)
    for column, labels in zip(E.PASSENGER_FEATURES.categorical, E.vocabularies(model)):
        rows = sorted((r.idx, r.category) for r in table if r.column == column)
        assert [c for _, c in rows] == [*labels, None]


def test_one_hot_unknown_slot_is_all_zeros(spark):
    def rows(values):
        return spark.createDataFrame(
            [(i, v, "S", "Mr", 1.0, 1.0, 1, 1, 1) for i, v in enumerate(values)],
            "PassengerId long, Sex string, Embarked string, Title string, Age double, Fare double, "
            "Pclass int, FamilySize int, IsSolo int",
        )

    model = E.fit_encoders(rows(["b", "b", "a", "a", "c"]))
    got = {tuple(r.sex_vec): r.sex_idx for r in E.encoded_columns(model, rows(["a", "b", "c", "z", None])).collect()}
    assert got == {(1.0, 0.0, 0.0): 0, (0.0, 1.0, 0.0): 1, (0.0, 0.0, 1.0): 2, (0.0, 0.0, 0.0): 3}


def test_forest_clears_the_quality_floor(spark, sf001):
    train = prepare_dataset(*read_passengers(spark, sf001)).train
    fit_rows, holdout = TR.keyed_split(train, "PassengerId")
    model = TR.fit_model(fit_rows)
    assert TR.holdout_auc(model, holdout, "Survived") >= 0.75
    assert abs(sum(TR.feature_importances(model)) - 1.0) < 1e-9


def _prepared_passengers(spark):
    return spark.range(90).selectExpr(
        "id AS PassengerId", "cast(id % 2 AS int) AS Survived", "if(id % 3 = 0, 'female', 'male') AS Sex", "'S' AS Embarked",
        "'Mr' AS Title", "cast(id % 2 * 50 AS double) AS Age", "10.0D AS Fare", "1 AS Pclass", "1 AS FamilySize", "1 AS IsSolo",
    )


def test_grid_points_share_the_encoders_of_a_fold(spark, monkeypatch):
    rows = _prepared_passengers(spark)
    fitted, fit = [], StringIndexer._fit
    monkeypatch.setattr(StringIndexer, "_fit", lambda self, df: fitted.append(1) or fit(self, df))
    results = TR.cross_validate(rows, grid=((2, 2), (10, 3)))
    assert len(fitted) == 3
    assert results[1].fold_auc == [1.0, 1.0, 1.0]


def test_large_tables_are_cross_validated_two_forests_at_a_time(spark, monkeypatch):
    rows, grid = _prepared_passengers(spark), ((1, 1), (2, 2), (10, 3))
    expected = TR.cross_validate(rows, grid=grid)
    running, most, lock, fit = [], [], Lock(), RandomForestClassifier._fit

    def counted(self, df):
        with lock:
            running.append(1)
            most.append(len(running))
        try:
            return fit(self, df)
        finally:
            with lock:
                running.pop()

    monkeypatch.setattr(RandomForestClassifier, "_fit", counted)
    monkeypatch.setattr(TR, "ROWS_AT_ONCE", 100, raising=False)
    assert TR.cross_validate(rows, grid=grid) == expected
    assert len(most) == 9 and max(most) <= 2


def test_a_million_rows_are_fitted_in_few_partitions(spark):
    laid_out = TR.stable_layout(spark.range(1_000_000), "id")
    assert laid_out.rdd.getNumPartitions() == 8


def _land(requests, folder, n_files):
    """Write the requests as files of ascending arrival time, and return the folder."""
    rows = sorted(requests.collect(), key=lambda r: r.received_at)
    size = -(-len(rows) // n_files)
    for start in range(0, len(rows), size):
        part = requests.sparkSession.createDataFrame(rows[start : start + size], SCORE_REQUESTS_SCHEMA)
        part.coalesce(1).write.mode("append").parquet(folder)
    return folder


def _made_up_requests(spark):
    # Made-up request stream: retries two minutes apart, a verbatim redelivery
    # and a copy arriving more than an hour after the first.
    t0 = datetime(2026, 1, 5, 10, 0, 0)
    body = '{"Pclass": 2, "Sex": "female", "Age": 41, "SibSp": 0, "Parch": 2, "Fare": 31.5, "Embarked": "C", "FamilySize": 3, "IsSolo": 0, "Title": "Dr"}'
    rows = []
    for i in range(40):
        sent = t0 + timedelta(minutes=7 * i)
        rows.append((i, f"kiosk-{i % 3}", sent, sent + timedelta(seconds=1), body))
        if i % 4 == 0:
            rows.append((i, f"kiosk-{i % 3}", sent, sent + timedelta(minutes=2), body))
        if i % 5 == 0:
            rows.append((i, f"kiosk-{i % 3}", sent, sent + timedelta(seconds=1), body))
        if i % 9 == 0:
            rows.append((i, f"kiosk-{i % 3}", sent, sent + timedelta(minutes=75), body))
    return spark.createDataFrame(rows, SCORE_REQUESTS_SCHEMA)
