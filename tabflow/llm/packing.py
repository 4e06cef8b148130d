"""Packing documents into training sequences of a fixed length.

The tokens of the documents stay in order and are cut into windows of at most
`length` tokens. Dynamic programming picks the cuts: a window costs its padding,
and a cut costs nothing between documents, a little after a sentence and more
inside one. With f(i) the least cost up to boundary i, a window from i to j
costs length - (j - i) + penalty(j), so the best i minimises f(i) + i over the
boundaries that are near enough; a monotone queue keeps that minimum at hand.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.token_ids import word_tokenizer
from tabflow.session import share_package

PIECES = "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
SENTENCE_ENDS = ".!?…。！？"
#: Costs of a cut, in tokens of padding.
AFTER_SENTENCE, INSIDE_SENTENCE = 4, 64
#: Inside a sentence, cuts are considered at multiples of this many tokens.
STEP = 32
#: Tokens that are planned at once; the last window is planned again with what follows.
PLANNED = 1 << 20


def best_cuts(boundaries: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """The indexes of the boundaries at which to cut, the first and last included.

    Boundaries are ascending token positions, neighbours at most `length` apart.
    """
    at, penalty = boundaries.tolist(), penalties.tolist()
    came_from = [0] * len(at)
    queue = deque([(at[0], 0, at[0])])  # (f(i) + i, index, position), ascending in all three
    for j in range(1, len(at)):
        here = at[j]
        while queue[0][2] < here - length:
            queue.popleft()
        least, came_from[j], _ = queue[0]
        key = least + length + penalty[j]  # f(j) + position of j
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j, here))
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(came_from[cuts[-1]])
    return cuts[::-1]


def powers_of_two(size: int) -> list[int]:
    """The powers of two that add up to size, largest first."""
    return [1 << k for k in reversed(range(size.bit_length())) if size >> k & 1]


class _Packer:
    """Collects documents, cuts their tokens into windows and lists the pieces."""

    def __init__(self, length: int, sentence_ends: np.ndarray, first_sequence: int) -> None:
        self.length, self.sentence_ends, self.sequence = length, sentence_ends, first_sequence
        self.waiting: list[tuple[int | None, np.ndarray, int, int]] = []  # id, tokens, tokens before them, tokens in all
        self.size = 0

    def add(self, doc_id: int | None, tokens: np.ndarray) -> None:
        self.waiting.append((doc_id, tokens, 0, len(tokens)))
        self.size += len(tokens)

    def pack(self, last: bool) -> Iterator[tuple]:
        """Pieces of all full windows; with `last` those of the remainder too."""
        if not self.waiting:
            return
        tokens = np.concatenate([piece[1] for piece in self.waiting])
        ends = np.cumsum([len(piece[1]) for piece in self.waiting])
        boundaries, penalties = self._boundaries(tokens, ends)
        windows = boundaries[best_cuts(boundaries, penalties, self.length)].tolist()
        if last:
            rest = windows[-1] - windows[-2]
            parts = powers_of_two(rest)
            # A sequence whose length is a power of two needs no padding.
            if (len(parts) - 1) * INSIDE_SENTENCE < self.length - rest:
                windows[-1:] = (windows[-2] + np.cumsum(parts)).tolist()
        else:
            windows.pop()
        yield from self._pieces(windows, ends)
        done = windows[-1]
        kept, begin = [], 0
        for (doc_id, own, before, total), end in zip(self.waiting, ends.tolist(), strict=True):
            if end > done:
                skip = max(done - begin, 0)
                kept.append((doc_id, own[skip:], before + skip, total))
            begin = end
        self.waiting, self.size = kept, len(tokens) - done

    def _boundaries(self, tokens: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        penalties = np.full(len(tokens) + 1, -1, dtype=np.int64)
        penalties[STEP::STEP] = INSIDE_SENTENCE
        penalties[np.flatnonzero(self.sentence_ends[tokens]) + 1] = AFTER_SENTENCE
        penalties[ends] = penalties[0] = 0
        boundaries = np.flatnonzero(penalties >= 0)
        return boundaries, penalties[boundaries]

    def _pieces(self, windows: list[int], ends: np.ndarray) -> Iterator[tuple]:
        doc, begin = 0, 0
        for start, end in zip(windows, windows[1:], strict=False):
            at = start
            while at < end:
                doc_id, own, before, total = self.waiting[doc]
                until = min(end, int(ends[doc]))
                piece = own[at - begin : until - begin]
                yield doc_id, before + at - begin, until - at, zlib.crc32(piece.tobytes()), total, self.sequence, at - start
                at = until
                if at == ends[doc]:
                    begin, doc = at, doc + 1
            self.sequence += 1


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    end_id: int = 2,
    length: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cut the token stream of the documents into sequences of at most `length`.

    Each document is its token ids followed by end_id; a null or empty text is
    end_id alone. The result has a row per piece of a document: its id, start
    (tokens of the document before the piece), length, ids_crc32 (of the ids as
    little-endian 32-bit integers), doc_tokens (length of the whole document),
    sequence_id and offset in the sequence. Sequences shorter than `length` are
    meant to be padded to it, unless their length is a power of two.

    Documents are packed where they lie, in ascending order of id within each
    partition, so nothing is shuffled; a partition wastes less than one sequence.
    Rows with a null or repeated id are packed like any other row. The tokenizer
    file defaults to word_bpe_49k.json in the folder named by TOKENIZER_DIR; only
    Spark's driver reads it.
    """
    share_package(docs.sparkSession)
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(definition.value)
        vocabulary = words.tokenizer.get_vocab()
        ends = np.zeros(max(*vocabulary.values(), end_id) + 1, dtype=bool)
        ends[[i for token, i in vocabulary.items() if token.removesuffix("</w>").endswith(tuple(SENTENCE_ENDS))]] = True
        packer = _Packer(length, ends, TaskContext.get().partitionId() << 33)
        end = np.array([end_id], dtype="<u4")
        for batch in batches:
            for doc_id, ids in zip(batch.column("id").to_pylist(), words.encode(batch.column("text")), strict=True):
                packer.add(doc_id, np.concatenate([ids, end]))
                if packer.size >= PLANNED:
                    yield _batch(packer.pack(last=False))
        yield _batch(packer.pack(last=True))

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.sortWithinPartitions("id", "text").mapInArrow(pack, PIECES).withColumnRenamed("id", id_column)


def _batch(pieces: Iterator[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in PIECES.split(", ")]
    columns = list(zip(*pieces, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names)
