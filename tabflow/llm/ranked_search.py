"""Ranked lexical search turned round: documents stream past an index of the queries.

The queries (items) are few and the documents many. So the inverted index is
built over the items' terms and broadcast, and every document's term counts run
through it once. Each task keeps a bounded heap of the best documents per item;
the heaps are merged at the end. Documents are neither indexed nor shuffled.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabflow.llm.words import Block, blocks
from tabflow.session import share_package

#: Bytes between terms: ASCII other than digits and letters.
BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Text of the items that are searched for in one pass over the documents.
ITEM_TEXT = 32_000_000
#: Scores held at once, as documents x items.
CELLS = 1 << 22
#: Words this long may share a hash by design of their letters, so their bytes are compared.
LONG_WORD = 1024
NO_ID = (1 << 63) - 1

COUNTS = "term long, documents long"
FOUND = "item long, doc_id long, score long"


@dataclass(frozen=True)
class ItemIndex:
    """Postings of term t lie at starts[t] to starts[t + 1]: the item and how often it holds the term."""

    hashes: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    times: np.ndarray
    long_words: dict[int, bytes]
    size: int

    @classmethod
    def of(cls, texts: list[str | None]) -> "ItemIndex":
        hashes, items, long_words, first = [], [], {}, 0
        for block in blocks(pa.array(texts, pa.large_string()), BETWEEN):
            hashes.append(block.hashes)
            items.append(first + np.repeat(np.arange(len(block.bounds) - 1), np.diff(block.bounds)))
            first += len(block.bounds) - 1
            for k in np.flatnonzero(block.ends - block.starts >= LONG_WORD):
                long_words[int(block.hashes[k])] = _word(block, k)
        found, codes = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]), return_inverse=True)
        owners = np.concatenate([np.zeros(0, np.int64), *items])
        pairs, times = np.unique(codes * len(texts) + owners, return_counts=True)
        terms = pairs // max(len(texts), 1)
        return cls(found, np.searchsorted(terms, np.arange(len(found) + 1)), pairs % max(len(texts), 1), times, long_words, len(texts))

    def counts(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For the block's texts: text, term and number of occurrences of every term that an item holds."""
        if not len(self.hashes):
            return (np.zeros(0, np.int64),) * 3
        place = np.minimum(np.searchsorted(self.hashes, block.hashes), len(self.hashes) - 1)
        hit = self.hashes[place] == block.hashes
        for k in np.flatnonzero(hit & (block.ends - block.starts >= LONG_WORD)):
            hit[k] = self.long_words.get(int(block.hashes[k])) == _word(block, k)
        texts = np.repeat(np.arange(len(block.bounds) - 1), np.diff(block.bounds))
        pairs, times = np.unique(texts[hit] * len(self.hashes) + place[hit], return_counts=True)
        return pairs // len(self.hashes), pairs % len(self.hashes), times


def _word(block: Block, k: int) -> bytes:
    return block.data[block.starts[k] : block.ends[k]].tobytes().lower()


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that `holding` of the documents have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class _Heaps:
    """The best documents per item: high scores first, then small ids."""

    def __init__(self, items: int, best: int) -> None:
        self.best = best
        self.heaps: list[list[tuple[int, int]]] = [[] for _ in range(items)]
        self.least = np.ones(items)  # a score must reach this to enter

    def update(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Offer documents with their scores, one row per document and one column per item."""
        for row, item in zip(*np.nonzero(scores >= self.least), strict=True):
            heap, entry = self.heaps[item], (int(scores[row, item]), -int(ids[row]))
            if len(heap) < self.best:
                heapq.heappush(heap, entry)
            elif entry > heap[0]:
                heapq.heapreplace(heap, entry)
            if len(heap) == self.best:
                self.least[item] = heap[0][0]

    def rows(self) -> pa.RecordBatch:
        found = [(item, -key, score) for item, heap in enumerate(self.heaps) for score, key in heap]
        columns = list(zip(*found, strict=True)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "doc_id", "score"])


def _counter(shared):
    """Per task: documents holding each term, then documents with terms (-1) and their terms in all (-2)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        holding, documents, length = np.zeros(len(index.hashes), np.int64), 0, 0
        for batch in batches:
            for block in blocks(batch.column("text"), BETWEEN):
                documents += int(np.count_nonzero(np.diff(block.bounds)))
                length += len(block.hashes)
                holding += np.bincount(index.counts(block)[1], minlength=len(holding))
        seen = np.flatnonzero(holding)
        columns = [np.concatenate([seen, [-1, -2]]), np.concatenate([holding[seen], [documents, length]])]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["term", "documents"])

    return count


def _searcher(shared, weights, documents: int, length: int, best: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, weight = shared.value, weights.value
        heaps = _Heaps(index.size, best)
        at_once = max(1, CELLS // max(index.size, 1))
        for batch in batches:
            ids, first = batch.column("doc_id").fill_null(NO_ID).to_numpy(), 0
            for block in blocks(batch.column("text"), BETWEEN):
                sizes = np.diff(block.bounds)
                # Python's whole numbers, as sizes x documents may pass 64 bits.
                norms = np.array([25 + 75 * n * documents // max(length, 1) for n in sizes.tolist()], dtype=np.int64)
                texts, terms, times = index.counts(block)
                gains = weight[terms] * (1_000_000_000 * times // (1000 * times + 8 * norms[texts]))
                for start in range(0, len(sizes), at_once):
                    low, high = np.searchsorted(texts, [start, start + at_once])
                    rows = min(at_once, len(sizes) - start)
                    scores = _scores(index, texts[low:high] - start, terms[low:high], gains[low:high], rows)
                    heaps.update(ids[first + start : first + start + rows], scores)
                first += len(sizes)
        yield heaps.rows()

    return search


def _scores(index: ItemIndex, texts: np.ndarray, terms: np.ndarray, gains: np.ndarray, rows: int) -> np.ndarray:
    """Sums of gains over each item's terms. They are whole numbers below 2**53, which doubles add exactly."""
    sizes = index.starts[terms + 1] - index.starts[terms]
    ends = np.cumsum(sizes)
    postings = np.repeat(index.starts[terms] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
    cells = np.repeat(texts, sizes) * index.size + index.items[postings]
    added = np.repeat(gains, sizes) * index.times[postings]
    return np.bincount(cells, weights=added, minlength=rows * index.size).reshape(rows, index.size)


def search_items(
    docs: DataFrame,
    items: DataFrame,
    best: int = 10,
    id_column: str = "doc_id",
    item_column: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """The `best` documents for each item by term frequency and rarity, as in BM25.

    Terms are runs of digits, letters and characters beyond ASCII; A-Z are
    lower-cased. Returns the item's id, rank from 1, the document's id and score;
    equal scores go to the smaller id, null last, and scores of 0 are left out. Each
    row of `docs` is a document, also where ids repeat; null and empty texts have no
    terms. Of items that share an id the smallest text is searched for; items
    without an id or terms find nothing. Other columns are ignored.

    The documents are read twice for each part of the items of about 32 MB of text:
    once to count documents per term, once to score.
    """
    spark = docs.sparkSession
    share_package(spark)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    wanted = items.where(F.col(item_column).isNotNull()).groupBy(F.col(item_column).cast("long").alias("id"))
    wanted = wanted.agg(F.min(text_column).alias("text")).where("text is not null")
    parts = 1 + (wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_TEXT

    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for part in range(parts):
        asked = wanted.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).orderBy("id").collect()
        index = spark.sparkContext.broadcast(ItemIndex.of([r.text for r in asked]))
        counted = texts.select("text").mapInArrow(_counter(index), COUNTS).groupBy("term").agg(F.sum("documents").alias("documents"))
        holding = {r.term: r.documents for r in counted.collect()}  # a row per term of the items
        documents, length = holding.get(-1, 0), holding.get(-2, 0)
        weights = np.array([term_weight(documents, holding.get(t, 0)) for t in range(len(index.value.hashes))], dtype=np.int64)
        search = _searcher(index, spark.sparkContext.broadcast(weights), documents, length, best)
        names = spark.createDataFrame([(k, r.id) for k, r in enumerate(asked)], "item long, item_id long")
        found = found.unionByName(texts.mapInArrow(search, FOUND).join(F.broadcast(names), "item").drop("item"))

    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    doc_id = F.when(F.col("doc_id") != NO_ID, F.col("doc_id"))
    return ranked.select(F.col("item_id").alias(item_column), "rank", doc_id.alias(id_column), "score")
