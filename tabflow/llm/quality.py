"""A quality classifier over simple statistics of a document.

Random Fourier features approximate a Gaussian kernel over the standardised
statistics. Ridge weights come from normal equations whose sums are formed in
each partition and then added up, so that no task or driver holds the training
rows. Isotonic regression turns the ridge scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from tabflow.llm.words import blocks
from tabflow.session import checkpoint_root, share_package

FEATURES = 256
#: Score bins for calibration; each holds two counts.
BINS = 2000

_CLASSES = {
    "letters": b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ" + bytes(range(128, 256)),
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,;:'\"()-?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "exclamations": b"!",
    "pipes": b"|",
    "lines": b"\n",
}
STATISTICS = 6 + len(_CLASSES)


def statistics(column: pa.Array) -> np.ndarray:
    """One row of statistics per text; null counts as empty."""
    tables = np.zeros((len(_CLASSES), 256), dtype=np.uint8)
    for k, members in enumerate(_CLASSES.values()):
        tables[k, list(members)] = 1
    found = [np.zeros((0, STATISTICS))]
    for block in blocks(column):
        size = np.diff(block.texts)
        words = np.diff(block.bounds)
        counts = []
        for table in tables:
            running = np.concatenate([[0], np.cumsum(table[block.data], dtype=np.int64)])
            counts.append(np.diff(running[block.texts]) / np.maximum(size, 1))
        long = np.concatenate([[0], np.cumsum(np.minimum(block.ends - block.starts, 50))])
        distinct, common = [], []
        for start, end in zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist(), strict=True):
            _, times = np.unique(block.hashes[start:end], return_counts=True)
            distinct.append(len(times))
            common.append(times.max(initial=0))
        per_word = np.maximum(words, 1)
        columns = [
            np.log1p(size),
            np.log1p(words),
            np.diff(long[block.bounds]) / per_word,
            np.array(distinct) / per_word,
            np.log1p(distinct),
            np.array(common) / per_word,
            *counts,
        ]
        found.append(np.stack(columns, axis=1))
    return np.concatenate(found)


def text_statistics(text: Column) -> Column:
    """The statistics of a text column as an array of doubles."""

    @pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series(list(statistics(pa.array(texts, pa.large_string()))))

    return measure(text)


@dataclass(frozen=True)
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    edges: np.ndarray
    chances: np.ndarray

    def features(self, values: np.ndarray) -> np.ndarray:
        """Random Fourier features of rows of statistics, and a constant."""
        z = np.clip((values - self.centre) / self.scale, -8, 8)
        waves = np.sqrt(2 / FEATURES) * np.cos(z @ self.frequencies + self.phases)
        return np.concatenate([waves, np.ones((len(values), 1))], axis=1)

    def raw(self, values: np.ndarray) -> np.ndarray:
        return self.features(values) @ self.weights

    def probability(self, statistics: Column) -> Column:
        """The chance that a document with these statistics is good."""

        @pandas_udf("double")
        def score(rows: pd.Series) -> pd.Series:
            if rows.empty:
                return pd.Series(dtype="float64")
            return pd.Series(np.interp(self.raw(np.stack(rows.to_list())), self.edges, self.chances))

        return score(statistics)


def isotonic(totals: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """The non-decreasing shares closest to positives / totals, by pooling neighbours."""
    pools: list[list[float]] = []
    for total, positive in zip(totals.tolist(), positives.tolist(), strict=True):
        pools.append([total, positive, 1])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    # One more row of each label keeps the chances off 0 and 1.
    return np.concatenate([np.full(int(n), (positive + 0.5) / (total + 1)) for total, positive, n in pools])


def fit_quality(labelled: DataFrame, ridge: float = 1e-3, width: float = 4.0, seed: int = 5) -> QualityModel:
    """Fit on rows of (statistics, label), where label is 0 or 1.

    Rows with a null in either column are left out. Without any rows every
    document gets a chance of 0.5.
    """
    share_package(labelled.sparkSession)
    labelled = labelled.where("statistics is not null and label in (0, 1)")
    moments = labelled.select([F.col("statistics")[k].alias(f"s{k}") for k in range(STATISTICS)]).agg(
        *[f(f"s{k}") for f in (F.avg, F.stddev_pop) for k in range(STATISTICS)]
    )
    found = np.array([x or 0.0 for x in moments.first()], dtype=float).reshape(2, STATISTICS)
    rng = np.random.default_rng(seed)
    size = FEATURES + 1
    model = QualityModel(
        found[0],
        np.where(found[1] > 1e-9, found[1], 1.0),
        rng.normal(size=(STATISTICS, FEATURES)) / width,
        rng.uniform(0, 2 * np.pi, FEATURES),
        np.zeros(size),
        np.array([0.0, 1.0]),
        np.array([0.5, 0.5]),
    )

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, size + 1))
        for batch in batches:
            rows = model.features(np.stack(batch.column("statistics").to_pandas().to_list())) if len(batch) else np.zeros((0, size))
            labels = batch.column("label").to_numpy(zero_copy_only=False).astype(float)
            sums += rows.T @ np.column_stack([rows, labels])
        if sums.any():
            yield pa.RecordBatch.from_pydict({"line": np.arange(size, dtype=np.int32), "sums": list(sums)})

    def total(table: pa.Table) -> pa.Table:
        lines = np.stack(table.column("sums").to_pandas().to_list()).sum(axis=0)
        return pa.table({"line": table.column("line")[:1], "sums": [lines]}, pa.schema([("line", pa.int32()), ("sums", pa.list_(pa.float64()))]))

    schema = "line int, sums array<double>"
    sums = labelled.select("statistics", F.col("label").cast("double")).mapInArrow(partial_sums, schema)
    lines = sums.groupBy("line").applyInArrow(total, schema).collect()
    if not lines:
        return model
    system = np.array([line.sums for line in sorted(lines)])
    rows = system[-1, size - 1]
    weights = np.linalg.solve(system[:, :size] + ridge * rows * np.diag([1.0] * FEATURES + [0.0]) / FEATURES + 1e-9 * np.eye(size), system[:, size])
    model = QualityModel(model.centre, model.scale, model.frequencies, model.phases, weights, model.edges, model.chances)

    @pandas_udf("int")
    def score_bin(values: pd.Series) -> pd.Series:
        raw = model.raw(np.stack(values.to_list())) if len(values) else np.zeros(0)
        return pd.Series(np.clip((raw + 0.5) * BINS / 2, 0, BINS - 1).astype(np.int32))

    bins = labelled.groupBy(score_bin("statistics").alias("bin")).agg(F.count("*").alias("n"), F.sum("label").alias("good"))
    counts = bins.toPandas().sort_values("bin")
    chances = isotonic(counts["n"].to_numpy(float), counts["good"].to_numpy(float))
    edges = (counts["bin"].to_numpy(float) + 0.5) * 2 / BINS - 0.5
    return QualityModel(model.centre, model.scale, model.frequencies, model.phases, weights, edges, chances)


def quality_scores(docs: DataFrame, labels: DataFrame, learn_from: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every document from 0 to 1, higher for good ones.

    `labels` has the id and quality (0 or 1); only rows where `learn_from`, an
    expression on the id, holds are learnt from. Returns the id, score and
    predicted (1 from a score of 0.5). Null and empty texts are scored by their
    statistics, which are those of a text without words. Rows with a null or
    repeated id are scored like any other; other columns are ignored.
    """
    share_package(docs.sparkSession)
    checkpoint_root(docs.sparkSession)
    measured = docs.select(F.col(id_column), text_statistics(F.col(text_column)).alias("statistics")).checkpoint()
    marks = labels.where(learn_from).select(F.col(id_column), F.col("quality").alias("label"))
    model = fit_quality(measured.join(marks, id_column))
    scored = measured.select(id_column, model.probability(F.col("statistics")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame, learn_from: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that the classifier accepts, with all their columns."""
    share_package(docs.sparkSession)
    marks = labels.where(learn_from).select(F.col(id_column), F.col("quality").alias("label"))
    measured = docs.select(F.col(id_column), text_statistics(F.col(text_column)).alias("statistics"))
    checkpoint_root(docs.sparkSession)
    model = fit_quality(measured.join(marks, id_column).checkpoint())
    return docs.where(model.probability(text_statistics(F.col(text_column))) >= 0.5)
