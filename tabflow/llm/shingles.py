"""Distinct word shingles of texts as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tabflow.llm.words import blocks, mix

_PLACES = 0xD6E8FEB86659FD93


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text its set of `width`-word shingles, sorted.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    places = [np.uint64(pow(_PLACES, k + 1, 1 << 64)) for k in range(width)]
    for block in blocks(column):
        words, bounds = block.hashes, block.bounds
        full = np.zeros(max(len(words) - width + 1, 0), dtype=np.uint64)
        for k, place in enumerate(places):
            full += words[k : k + len(full)] * place
        full = mix(full)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if end - start >= width:
                yield np.unique(full[start : end - width + 1])
            elif end > start:
                short = sum(int(w) * int(p) for w, p in zip(words[start:end], places, strict=False))
                yield mix(np.array([(short + end - start) % (1 << 64)], dtype=np.uint64))
            else:
                yield full[:0]
