"""The search among labelled examples against cosines of whole vectors."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabflow.llm import toxicity
from tabflow.llm.toxicity import ExampleIndex, fit_toxicity, term_counts, toxicity_scores, unit_vector


def _texts(rng: random.Random, count: int) -> list[str]:
    """Made-up prose; few words are frequent and many are rare."""
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(3000)]
    return [" ".join(words[int(3000 * rng.random() ** 4)] for _ in range(rng.randint(0, 80))) for _ in range(count)]


@pytest.mark.parametrize("frequent", [1, 40, 100_000])
def test_nearest_examples_are_exact(monkeypatch, frequent):
    monkeypatch.setattr(toxicity, "FREQUENT", frequent)
    texts = _texts(random.Random(2), 900)
    texts[5] = texts[6]
    rows = list(term_counts(pa.array(texts)))
    terms, df = np.unique(np.concatenate([r[0] for r in rows[:700]]), return_counts=True)
    idf = np.log(701 / df)
    vectors = [unit_vector(terms, idf, *row[:2]) for row in rows]
    whole = np.zeros((900, len(terms)))
    for k, (at, weights) in enumerate(vectors):
        whole[k, at] = weights
    cosines = whole @ whole[:700].T
    found = ExampleIndex.of(terms, idf, vectors[:700]).nearest(vectors)
    for k, (examples, scores) in enumerate(found):
        best = np.sort(cosines[k][cosines[k] > 2e-5])[::-1][: toxicity.NEIGHBOURS]
        assert np.allclose(scores, best, atol=3e-5)
        assert np.allclose(cosines[k][examples], scores, atol=3e-5)


def test_a_copy_of_a_toxic_example_is_toxic_whatever_its_words():
    texts = _texts(random.Random(8), 600)
    labels = np.array([k % 10 == 0 for k in range(600)], dtype=int)
    model = fit_toxicity(np.arange(600), pa.array(texts), labels, 0.1)
    copied = [k for k in range(0, 600, 10) if len(texts[k].split()) > 20]
    for k, (_, evidence) in zip(copied, model.score(list(term_counts(pa.array([texts[k] for k in copied])))), strict=True):
        assert evidence[0] == k


def test_odd_rows_and_clashing_columns(spark):
    rows = [(k, text, "x", "y") for k, text in enumerate([*_texts(random.Random(1), 60), None, "", " "])] + [(None, "abc", "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic string, score string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(62)] + [(3, 0), (4, None)], "doc_id long, toxic int")
    scored = toxicity_scores(docs, labels, F.lit(True)).collect()
    assert len(scored) == 64 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scored)
    assert not next(r for r in scored if r.doc_id == 61).evidence
    unlabelled = toxicity_scores(docs, labels.where("toxic = 0"), F.lit(True)).collect()
    assert {r.score for r in unlabelled} == {0.0}
    assert toxicity_scores(docs.limit(0), labels, F.lit(True)).count() == 0
