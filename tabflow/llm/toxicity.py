"""Toxicity by the nearest labelled examples.

Texts are TF-IDF vectors over words and word beginnings, so that inflected and
decorated forms count too. Terms that tell toxic from other examples weigh more.
An inverted index holds every term of the examples. Rare terms are summed first;
for frequent ones the index keeps the largest weight in each block of examples, and
a block whose bound can't beat the neighbours found so far is skipped, which leaves
the result exact. The neighbours vote by cosine similarity, and
isotonic regression on the examples' own votes turns votes into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.quality import isotonic
from tabflow.llm.words import blocks
from tabflow.session import share_package

#: Lengths in bytes of the word beginnings that count as terms.
BEGINNINGS = (4, 5, 6, 7)
#: Terms in fewer examples than this, or less telling than this many standard
#: deviations, have only the share PLAIN of their weight.
LEAST_EXAMPLES, LEAST_DEVIATIONS, PLAIN = 8, 6.0, 0.1
#: Terms that have a weight for every example instead of postings.
FREQUENT = 1024
BLOCK = 256
#: Texts that are searched for together.
SEARCHED = 128
NEIGHBOURS = 15

_NOT_LETTER = np.ones(256, dtype=bool)
_NOT_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


def term_counts(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """For each text its distinct terms, their counts and its number of words."""
    for block in blocks(column, _NOT_LETTER):
        owner = np.repeat(np.arange(len(block.bounds) - 1), np.diff(block.bounds))
        terms, owners = [block.hashes], [owner]
        for size in BEGINNINGS:
            long = np.flatnonzero(block.ends - block.starts > size)
            terms.append(block.hash_slices(block.starts[long], block.starts[long] + size))
            owners.append(owner[long])
        terms, owners = np.concatenate(terms), np.concatenate(owners)
        order = np.argsort(owners, kind="stable")
        cuts = np.searchsorted(owners[order], np.arange(len(block.bounds)))
        terms = terms[order]
        words = np.diff(block.bounds).tolist()
        for k, (start, end) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)):
            yield *np.unique(terms[start:end], return_counts=True), words[k]


@dataclass(frozen=True)
class ExampleIndex:
    """Unit vectors of examples by term, in blocks of BLOCK examples.

    terms: sorted hashes; idf: their weights; row: a frequent term's row in `table`,
    else -1. The other terms have postings: from starts[t] to starts[t + 1] the
    examples that hold term t, and its weights there. `table` has a frequent term's
    weight in every example, and `bounds` the largest in each block.
    """

    terms: np.ndarray
    idf: np.ndarray
    row: np.ndarray
    starts: np.ndarray
    examples: np.ndarray
    weights: np.ndarray
    table: np.ndarray
    bounds: np.ndarray
    size: int

    @classmethod
    def of(cls, terms: np.ndarray, idf: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]]) -> ExampleIndex:
        lengths = [len(at) for at, _ in vectors]
        at, weights = (np.concatenate(part) for part in zip(*vectors, strict=True))
        examples = np.repeat(np.arange(len(vectors), dtype=np.int32), lengths)
        df = np.bincount(at, minlength=len(terms))
        frequent = np.sort(np.argsort(-df, kind="stable")[:FREQUENT])
        row = np.full(len(terms), -1)
        row[frequent] = np.arange(len(frequent))
        table = np.zeros((len(frequent), -(-len(vectors) // BLOCK) * BLOCK), dtype=np.float32)
        dense = row[at] >= 0
        table[row[at[dense]], examples[dense]] = weights[dense]
        at, examples, weights = at[~dense], examples[~dense], weights[~dense]
        order = np.argsort(at, kind="stable")
        starts = np.searchsorted(at[order], np.arange(len(terms) + 1))
        bounds = table.reshape(len(frequent), -1, BLOCK).max(axis=2)
        return cls(terms, idf, row, starts, examples[order], weights[order].astype(np.float32), table, bounds, len(vectors))

    def nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]], leave_out: list[int] | None = None) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each vector the examples with the largest cosine above 0, nearest first, and their cosines."""
        sums = np.zeros((len(vectors), self.table.shape[1]), dtype=np.float32)
        frequent = np.zeros((len(vectors), len(self.table)), dtype=np.float32)
        for k, (at, weights) in enumerate(vectors):
            row = self.row[at]
            frequent[k, row[row >= 0]] = weights[row >= 0]
            at, weights = at[row < 0], weights[row < 0]
            lengths = self.starts[at + 1] - self.starts[at]
            places = np.repeat(self.starts[at + 1] - np.cumsum(lengths), lengths) + np.arange(lengths.sum())
            sums[k] = np.bincount(self.examples[places], np.repeat(weights, lengths) * self.weights[places], minlength=sums.shape[1])
            if leave_out:
                sums[k, leave_out[k]] = -2
        # Weights are positive, so what is summed so far is a lower bound of each cosine.
        count = min(NEIGHBOURS, self.size)
        least = np.partition(sums, -count, axis=1)[:, -count] - 1e-5
        limits = sums.reshape(len(vectors), -1, BLOCK).max(axis=2) + frequent @ self.bounds
        for block in range(limits.shape[1]):
            part = slice(block * BLOCK, (block + 1) * BLOCK)
            open_ = np.flatnonzero(limits[:, block] >= least)
            sums[open_, part] += frequent[open_] @ self.table[:, part]
        found = []
        for row, bound in zip(sums, np.partition(sums, -count, axis=1)[:, -count], strict=True):
            best = np.flatnonzero(row >= max(bound - 1e-5, 1e-5))
            scores = np.round(row[best].astype(float), 5)
            order = np.lexsort((best, -scores))[:count]
            found.append((best[order], np.minimum(scores[order], 1)))
        return found


@dataclass(frozen=True)
class ToxicityModel:
    """`edges` and `chances` turn votes into probabilities; texts that share no term
    with an example have the chance `plain`."""

    index: ExampleIndex | None
    labels: np.ndarray
    ids: np.ndarray
    edges: np.ndarray
    chances: np.ndarray
    plain: float

    def score(self, rows: list[tuple[np.ndarray, np.ndarray, int]]) -> Iterator[tuple[float, list[int]]]:
        """The probability and the nearest examples of each text, given its terms."""
        if self.index is None:
            yield from ((self.plain, []) for _ in rows)
            return
        vectors = [unit_vector(self.index.terms, self.index.idf, *row[:2]) for row in rows]
        for found, cosines in self.index.nearest(vectors):
            if len(found):
                yield float(np.interp(vote(self.labels, found, cosines), self.edges, self.chances)), self.ids[found[:5]].tolist()
            else:
                yield self.plain, []


def unit_vector(terms: np.ndarray, idf: np.ndarray, found: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and TF-IDF weights of a text's terms, with length 1. Unknown terms count as nothing."""
    at = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
    known = terms[at] == found
    weights = (1 + np.log(counts[known])) * idf[at[known]]
    return at[known], weights / max(np.linalg.norm(weights), 1e-12)


def vote(labels: np.ndarray, found: np.ndarray, cosines: np.ndarray) -> float:
    closeness = 1 / (1.02 - cosines)
    return float(closeness @ labels[found] / closeness.sum())


def term_weights(df: np.ndarray, toxic_df: np.ndarray, examples: int, toxic: int) -> np.ndarray:
    """IDF, times PLAIN for terms that don't tell toxic examples from others."""
    overall = toxic / examples
    deviations = (toxic_df / df - overall) * np.sqrt(df / (overall * (1 - overall)))
    return np.log((examples + 1) / df) * np.where((df >= LEAST_EXAMPLES) & (deviations >= LEAST_DEVIATIONS), 1.0, PLAIN)


def fit_toxicity(ids: np.ndarray, texts: pa.Array, labels: np.ndarray, share: float) -> ToxicityModel:
    """Index examples with labels 0 and 1; `share` is the share of label 1 among all rows."""
    labels = labels.astype(float)
    toxic, other = labels.sum(), len(labels) - labels.sum()
    rows = list(term_counts(texts)) if toxic and other else []
    if not sum(len(row[0]) for row in rows):
        return ToxicityModel(None, labels, ids, np.array([0.0]), np.array([share]), share)
    terms, where = np.unique(np.concatenate([r[0] for r in rows]), return_inverse=True)
    of = np.repeat(labels, [len(r[0]) for r in rows])
    idf = term_weights(np.bincount(where), np.bincount(where, of), len(labels), int(toxic))
    vectors = [unit_vector(terms, idf, *row[:2]) for row in rows]
    index = ExampleIndex.of(terms, idf, vectors)

    class_weight = np.where(labels == 1, share / toxic, (1 - share) / other)
    votes = np.full(len(labels), -1.0)
    for start in range(0, len(labels), SEARCHED):
        these = range(start, min(start + SEARCHED, len(labels)))
        for k, (found, cosines) in zip(these, index.nearest([vectors[k] for k in these], list(these)), strict=True):
            if len(found):
                votes[k] = vote(labels, found, cosines)
    marked = votes >= 0
    plain = float((class_weight * labels)[~marked].sum() / class_weight[~marked].sum()) if (~marked).any() else share
    if not marked.any():
        return ToxicityModel(index, labels, ids, np.array([0.0]), np.array([share]), plain)
    edges, place = np.unique(np.round(votes[marked], 2), return_inverse=True)
    totals = np.bincount(place, class_weight[marked] * len(labels))
    positives = np.bincount(place, (class_weight * labels)[marked] * len(labels))
    return ToxicityModel(index, labels, ids, edges, isotonic(totals, positives), plain)


def toxicity_scores(
    docs: DataFrame,
    labels: DataFrame,
    learn_from: Column,
    examples: int = 4000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score every document from 0 to 1, higher for toxic ones.

    `labels` has the id and toxic (0 or 1); only rows where `learn_from`, an
    expression on the id, holds are learnt from. At most `examples` documents of
    each label are indexed, picked by a hash of their id. Returns the id, score,
    predicted (1 from a score of 0.5) and evidence, the ids of the nearest
    examples.

    Null and empty texts, and others that share no term with an example, get the
    chance that such documents have among the examples, and no evidence. Without
    examples of both labels every document gets the share of toxic ones. Rows with a
    null or repeated id are scored like any other, and an id with several labels is an
    example of each; other columns are ignored.
    """
    spark = docs.sparkSession
    share_package(spark)
    marks = labels.where(learn_from & F.col("toxic").isin(0, 1)).select(id_column, "toxic")
    share = marks.agg(F.avg("toxic")).first()[0] or 0.0
    picked = [
        marks.where(F.col("toxic") == label).orderBy(F.xxhash64(id_column, F.lit(3)), id_column).limit(examples) for label in (0, 1)
    ]
    chosen = F.broadcast(picked[0].unionByName(picked[1]))
    texts = docs.select(id_column, F.col(text_column).alias("text"))
    sample = texts.join(chosen, id_column).toArrow().sort_by(id_column)
    model = fit_toxicity(
        sample.column(id_column).to_numpy(), sample.column("text").combine_chunks(), sample.column("toxic").to_numpy(), float(share)
    )
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            ids, counted, at = batch.column("id"), term_counts(batch.column("text")), 0
            while rows := list(islice(counted, SEARCHED)):
                scores, evidence = zip(*known.score(rows), strict=True)
                columns = [ids.slice(at, len(rows)), pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "score", "evidence"])
                at += len(rows)

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    scored = rows.mapInArrow(score, "id long, score double, evidence array<long>")
    return scored.select(F.col("id").alias(id_column), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
