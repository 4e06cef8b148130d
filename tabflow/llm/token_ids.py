"""Token ids of texts under a BPE tokenizer that splits texts at white space.

Such a tokenizer gives a word the same ids wherever it stands. So each worker
remembers the ids of the words it has met and asks the tokenizer for new ones
only; the ids of whole texts are then gathered with numpy.
"""

from __future__ import annotations

import json
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from tabflow.llm.words import Block, blocks

#: Bounds of what a worker holds: words whose ids it remembers, and words it looks up at once.
MAX_WORDS = 250_000
WORDS_AT_ONCE = 250_000


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


BYTE_LETTERS = _byte_letters()


class WordTokenizer:
    """A byte-level BPE tokenizer that lower-cases and splits words by a pattern,
    with a bounded memory of words and of the pieces they consist of."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in parts["added_tokens"]) or "(?!)")
        split = next(p for p in parts["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.split = regex.compile(split["pattern"]["Regex"])
        self.words: dict[int, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def word(self, word: str) -> bytes:
        """The word's ids as little-endian 32-bit integers."""
        # The lower case of a sigma depends on its place; what can't be printed may count as white space.
        if not word.isprintable() or "Σ" in word or self.special.search(word):
            return _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if not word.isascii():
            word = unicodedata.normalize("NFC", word)
        word = word.lower()
        if word.isalpha():
            return self.piece(word)
        return b"".join(map(self.piece, self.split.findall(word)))

    def piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            if len(self.pieces) >= MAX_WORDS:
                self.pieces.clear()
            letters = piece if piece.isascii() else piece.encode().decode("latin-1").translate(BYTE_LETTERS)
            ids = self.pieces[piece] = _packed([token.id for token in self.tokenizer.model.tokenize(letters)])
        return ids

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; none for a null or empty one."""
        held: list[Block] = []
        for block in blocks(column):
            held.append(block)
            if sum(len(b.hashes) for b in held) >= WORDS_AT_ONCE:
                yield from self._encode(held)
                held = []
        yield from self._encode(held)

    def _encode(self, held: list[Block]) -> Iterator[np.ndarray]:
        if not held:
            return
        codes, distinct = pd.factorize(np.concatenate([b.hashes for b in held]))
        first = np.empty(len(distinct), dtype=np.int64)
        first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
        edges = np.cumsum([0, *(len(b.hashes) for b in held)])
        found = [self.words.get(h) for h in distinct.tolist()]
        if len(self.words) >= MAX_WORDS:
            self.words.clear()
        new = [k for k, ids in enumerate(found) if ids is None]
        at = np.searchsorted(edges, first[new], side="right") - 1
        for k, b, word in zip(new, at.tolist(), (first[new] - edges[at]).tolist(), strict=True):
            text = held[b].data[held[b].starts[word] : held[b].ends[word]].tobytes().decode()
            found[k] = self.words[int(distinct[k])] = self.word(text)
        ids = np.frombuffer(b"".join(found), dtype="<u4")
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
        begins = np.cumsum(sizes) - sizes
        lengths = sizes[codes]
        stops = np.concatenate([[0], np.cumsum(lengths)])
        out = ids[np.repeat(begins[codes] - stops[:-1], lengths) + np.arange(stops[-1])]
        for block, edge in zip(held, edges, strict=False):
            cuts = stops[edge + block.bounds].tolist()
            for start, end in zip(cuts, cuts[1:], strict=False):
                yield out[start:end]


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


_loaded: dict[str, WordTokenizer] = {}


def word_tokenizer(definition: str) -> WordTokenizer:
    """The worker's tokenizer for a definition, kept between tasks."""
    if definition not in _loaded:
        _loaded.clear()
        _loaded[definition] = WordTokenizer(definition)
    return _loaded[definition]
