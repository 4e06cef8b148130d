"""A bigram language model whose counts live in a log-frequency Bloom filter.

A count is held as the number of steps of factor STEP by which it exceeds the
least count kept, and each step is one more entry of the n-gram in the filter. So
the filter is asked for the first step, then the next, until one is missing. Word
pairs and single words are in the filter from a count that is a fixed fraction of
all tokens, which bounds the filter's size whatever the corpus has.

The rarer ones count as well. Texts are stored in chunks, and each chunk asks for
the counts of its own distinct words and pairs. These come back exactly, in the
order in which the chunk asked, so neither they nor their places need be joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.mixing import count_words
from tabflow.llm.words import Block, blocks, mix, text_bytes
from tabflow.session import checkpoint_root, share_package

STEP = 1.5
#: Bits per entry and hash functions; about one absent n-gram in 1,000 seems present.
BITS, HASHES = 14, 10
#: At most this many n-grams of each length are in the filter, as each needs so large
#: a share of all tokens. Rarer ones are counted exactly.
FILTERED = 32_000_000
#: Share of a probability that comes from the word pair.
PAIR_SHARE = 0.1
#: Bytes of text in a chunk, whose n-grams are counted together, and tokens a task adds up.
CHUNK, COUNTED = 1 << 24, 4_000_000
#: Bytes of text that are scored together.
SCORED = 1 << 20

START, END = np.uint64(0x5354415254), np.uint64(0x454E44)
_FIRST, _SECOND = np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB)


def tokens(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The block's tokens with an end after each text, the token before each, and the texts' bounds."""
    words = np.insert(block.hashes, block.bounds[1:], END)
    bounds = block.bounds + np.arange(len(block.bounds))
    before = np.empty_like(words)
    before[1:] = words[:-1]
    before[bounds[:-1]] = START
    return words, before, bounds


def pairs(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(before * _FIRST + words * _SECOND)


def _positions(first: np.ndarray, second: np.ndarray, step: int, probe: int, sizes: np.ndarray) -> np.ndarray:
    """Bits of the n-grams' probes for a step, in segments of so many bits."""
    spread = (first + np.uint64(step * HASHES + probe) * second) & np.uint64(0xFFFFFFFF)
    return (spread * sizes) >> np.uint64(32)


def _segments(ngrams: np.ndarray, number: int) -> np.ndarray:
    """The segment of each n-gram, which rises with its hash."""
    return ((ngrams >> np.uint64(32)) * np.uint64(number) >> np.uint64(32)).astype(np.int64)


def _halves(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return ngrams & np.uint64(0xFFFFFFFF), (ngrams * _FIRST) >> np.uint64(32) | np.uint64(1)


def filter_segment(ngrams: np.ndarray, counts: np.ndarray, least: int) -> bytes:
    """Encode the quantised counts, all of them `least` or more."""
    steps = np.floor(np.log(counts / least) / np.log(STEP) + 1e-9).astype(np.int64) + 1
    size = np.uint64(max(64, -(-int(steps.sum()) * BITS // 8) * 8))
    bits = np.zeros(int(size), dtype=np.uint8)
    for step in range(int(steps.max(initial=0))):
        present = _halves(ngrams[steps > step])
        for probe in range(HASHES):
            bits[_positions(*present, step, probe, size)] = 1
    return np.packbits(bits, bitorder="little").tobytes()


@dataclass(frozen=True)
class CountFilter:
    """Segments of a log-frequency Bloom filter; an n-gram's hash picks its segment."""

    least: int
    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, segments: dict[int, bytes], number: int, least: int) -> CountFilter:
        parts = [segments.get(k, b"\0" * 8) for k in range(number)]
        lengths = np.array([len(p) for p in parts], dtype=np.uint64)
        return cls(least, np.frombuffer(b"".join(parts), np.uint8), (np.cumsum(lengths) - lengths) * np.uint64(8), lengths * np.uint64(8))

    def steps(self, ngrams: np.ndarray) -> np.ndarray:
        """How many steps of each n-gram's count are present; 0 for an absent one."""
        codes, distinct = pd.factorize(ngrams)
        found = np.zeros(len(distinct), dtype=np.int16)
        segment = _segments(distinct, len(self.starts))
        rows = (*_halves(distinct), self.starts[segment], self.sizes[segment])
        left, step = np.arange(len(distinct)), 0
        while len(left):
            for probe in range(HASHES):
                first, second, starts, sizes = rows
                at = (starts + _positions(first, second, step, probe, sizes)).view(np.int64)
                present = np.flatnonzero(self.data[at >> 3] >> (at & 7).astype(np.uint8) & 1)
                rows, left = tuple(part[present] for part in rows), left[present]
            step += 1
            found[left] = step
        return found[codes]

    def at_least(self, steps: np.ndarray) -> np.ndarray:
        return self.least * STEP ** (steps - 1.0)


def _packed(texts: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, texts.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(texts)
    return sink.getvalue().to_pybytes()


def _unpacked(texts: bytes) -> pa.Table:
    return pa.ipc.open_stream(texts).read_all().combine_chunks()


CHUNKS = "chunk long, learnt boolean, texts binary"


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack ids and texts into chunks, those to learn from apart from the others."""
    chunk = TaskContext.get().partitionId() << 33
    held: dict[bool, list[pa.RecordBatch]] = {True: [], False: []}

    def packed(learnt: bool) -> pa.RecordBatch:
        texts = pa.Table.from_batches(held[learnt]).combine_chunks().to_batches()[0]
        held[learnt] = []
        return pa.RecordBatch.from_arrays([pa.array([x]) for x in (chunk, learnt, _packed(texts))], ["chunk", "learnt", "texts"])

    size = {True: 0, False: 0}
    for batch in batches:
        for learnt in held:
            texts = batch.filter(pc.equal(batch.column("learnt"), learnt)).select(["id", "text"])
            if not len(texts):
                continue
            offsets = text_bytes(texts.column("text"))[1]
            cuts = np.flatnonzero(np.diff((offsets[:-1] - offsets[0]) // CHUNK)) + 1
            for first, last in zip([0, *cuts], [*cuts, len(texts)], strict=True):
                held[learnt].append(texts.slice(first, last - first))
                size[learnt] += int(offsets[last] - offsets[first])
                if size[learnt] >= CHUNK:
                    yield packed(learnt)
                    chunk, size[learnt] = chunk + 1, 0
    for learnt in held:
        if held[learnt]:
            yield packed(learnt)
            chunk += 1


def _ngrams(block_tokens: list[tuple[np.ndarray, np.ndarray, np.ndarray]], length: int) -> np.ndarray:
    return np.concatenate([words if length == 1 else pairs(before, words) for words, before, _ in block_tokens])


def _planes(values: np.ndarray) -> bytes:
    """First bytes of all values, then second ones and so on: sorted or small values shrink when shuffled."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _from_planes(parts: list[bytes], kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.concatenate([np.frombuffer(part, np.uint8).reshape(size, -1).T.copy().view(kind).ravel() for part in parts])


ASKED = "chunk long, length int, segment int, ngrams binary, counts binary"


def _counter(segments: int):
    """Deal each chunk's distinct words (length 1) and pairs (length 2), in order, to segments."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, learnt, texts in zip(*batch.columns, strict=True):
                own = [tokens(block) for block in blocks(_unpacked(texts.as_buffer()).column("text"))]
                for length in (1, 2):
                    keys, counts = np.unique(_ngrams(own, length), return_counts=True)
                    counts = counts.astype(np.uint32) if learnt.as_py() else np.zeros(len(keys), np.uint32)
                    present, begins = np.unique(_segments(keys, segments), return_index=True)
                    dealt = [pa.array([_planes(x) for x in np.split(part, begins[1:])], pa.binary()) for part in (keys, counts)]
                    same = [pa.array(np.full(len(present), x, t)) for x, t in ((chunk.as_py(), np.int64), (length, np.int32))]
                    yield pa.RecordBatch.from_arrays([*same, pa.array(present.astype(np.int32)), *dealt], _names(ASKED))

    return count


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


COUNTED_ROWS = "chunk long, length int, segment int, kinds long, data binary"


def _answer_type(length: int, total: int, least: int) -> np.dtype:
    return np.min_scalar_type(total if length == 1 else least)


def _adder(total: int, least: int):
    """Add up a segment's counts. Returns its part of the filter, without a chunk, and each
    chunk's counts: exact ones of words, and of pairs up to `least`, from where the filter knows them."""

    def add(asked: pa.Table) -> pa.Table:
        length, segment = asked.column("length")[0].as_py(), asked.column("segment")[0].as_py()
        keys, counts = (_from_planes(asked.column(name).to_pylist(), kind) for name, kind in (("ngrams", np.uint64), ("counts", np.uint32)))
        order = np.argsort(keys)
        ordered = keys[order]
        begins = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        sums = np.add.reduceat(counts[order], begins, dtype=np.int64)
        often = sums >= least
        encoded = filter_segment(ordered[begins[often]], sums[often], least)

        known = sums if length == 1 else np.minimum(sums, least)
        answers = np.empty(len(keys), _answer_type(length, total, least))
        answers[order] = np.repeat(known.astype(answers.dtype), np.diff(begins, append=len(keys)))
        ends = np.cumsum(pc.binary_length(asked.column("ngrams")).to_numpy()) // 8
        data = [encoded, *(part.tobytes() for part in np.split(answers, ends[:-1]))]
        rows = len(data)
        columns = [[None, *asked.column("chunk").to_pylist()], [length] * rows, [segment] * rows, [int(np.count_nonzero(sums)), *[0] * (rows - 1)], data]
        kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary())
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], _names(COUNTED_ROWS))

    return add


def text_scores(docs: DataFrame, learn_from: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The log10 probability of every text under a model of the chosen documents.

    Learns from the rows where `learn_from` holds and scores all. Tokens are
    words (runs without white space, A-Z in lower case) and an end after each
    text, also after a null or empty one. Returns the id, n_tokens, n_known
    (tokens that occur in the training texts), train_tokens, base_score (single
    words with one added to each count) and score.

    With N training tokens of V kinds, a word seen c times has the chance
    c / (N + V) on its own and all unseen words together V / (N + V). A share of
    PAIR_SHARE comes from the pair with the word before: its count over that
    word's. Where the filter holds the pair, this is the lower bound of its
    quantised count over the upper bound of that word's. As in the base score,
    every unseen word counts as the one unknown word.

    Every row is scored, with a null or repeated id too; other columns are ignored.
    """
    spark = docs.sparkSession
    share_package(spark)
    checkpoint_root(spark)
    learnt = F.coalesce(learn_from, F.lit(False))
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), learnt.alias("learnt"))
    # Stored, as a chunk must hold the same texts when it asks and when it is answered.
    chunks = texts.mapInArrow(_chunks, CHUNKS).checkpoint()
    sizes = {r.learnt: r.size for r in texts.groupBy("learnt").agg(F.sum(count_words(F.col("text")) + 1).alias("size")).collect()}
    total = sizes.get(True, 0)
    segments, least = max(1, -(-sum(sizes.values()) // COUNTED)), max(2, -(-total // FILTERED))

    asked = chunks.mapInArrow(_counter(segments), ASKED)
    counted = asked.groupBy("length", "segment").applyInArrow(_adder(total, least), COUNTED_ROWS).checkpoint()
    parts = counted.where("chunk is null")
    kinds = parts.where("length = 1").agg(F.sum("kinds")).first()[0] or 0
    filters = [
        CountFilter.of({r.segment: bytes(r.data) for r in parts.where(F.col("length") == n).select("segment", "data").toLocalIterator()}, segments, least)
        for n in (1, 2)
    ]
    shared = spark.sparkContext.broadcast(filters)
    model = Scorer(total, kinds, least)

    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        return model.scores(_unpacked(chunk.column("texts")[0].as_buffer()), answers, *shared.value)

    answers = counted.where("chunk is not null").select("chunk", "length", "segment", "data")
    scored = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(score, SCORES)
    return scored.select(
        F.col("id").alias(id_column), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score"
    )


SCORES = "id long, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class Scorer:
    """Scores the texts of a chunk, given the counts it asked for."""

    total: int
    kinds: int
    least: int

    def scores(self, texts: pa.Table, answers: pa.Table, singles: CountFilter, doubles: CountFilter) -> pa.Table:
        own = [tokens(block) for block in blocks(texts.column("text"), size=SCORED)]
        counts = [self._counts(own, answers, length) for length in (1, 2)]
        scored, at = [], 0
        for words, before, bounds in own:
            here = slice(at, at + len(words))
            scored.append(self._block(words, before, bounds, counts[0][here], counts[1][here], singles, doubles))
            at += len(words)
        return pa.table([texts.column("id"), *(np.concatenate(column) for column in zip(*scored, strict=True))], _names(SCORES))

    def _counts(self, own: list, answers: pa.Table, length: int) -> np.ndarray:
        """The count of each token, or of its pair, from the answers to the chunk's distinct ones."""
        _, codes = np.unique(_ngrams(own, length), return_inverse=True)
        data = answers.filter(pc.equal(answers.column("length"), length)).sort_by("segment").column("data").to_pylist()
        return np.frombuffer(b"".join(data), _answer_type(length, self.total, self.least))[codes]

    def _block(self, words, before, bounds, count, paired, singles: CountFilter, doubles: CountFilter) -> tuple[np.ndarray, ...]:
        first, end = bounds[:-1], bounds[1:] - 1
        count = count.astype(np.int64)
        # The start of a text is no token, but comes as often as its end.
        context = np.empty_like(count)
        context[1:] = count[:-1]
        context[first] = count[end]
        share = np.where(paired > 0, paired / np.maximum(context, 1), 0.0)
        often = np.flatnonzero(paired == self.least)
        steps = singles.steps(np.where(before[often] == START, END, before[often]))
        share[often] = np.minimum(doubles.at_least(doubles.steps(pairs(before[often], words[often]))) / singles.at_least(steps + 1), 1)

        size = max(self.total + self.kinds, 1)
        alone = np.where(count > 0, count, max(self.kinds, 1)) / size
        score = np.log10(PAIR_SHARE * share + (1 - PAIR_SHARE) * alone)
        base = np.log10((count + 1) / (self.total + self.kinds + 1))
        return np.diff(bounds), *(np.add.reduceat(x, first) for x in ((count > 0).astype(np.int64), base, score))
