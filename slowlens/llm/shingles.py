"""Word shingles of whole texts, hashed to 64 bits, a batch of texts at a time.

Words are runs of characters other than ASCII white space; A-Z count as a-z.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from slowlens.llm.common import mix64, seeds, utf8_buffers

WORDS_PER_SHINGLE = 5

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE = seeds(256, start=0)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_BYTE[_IS_SPACE] = 0
_PLACE = seeds(WORDS_PER_SHINGLE, start=1000) | np.uint64(1)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of all texts in order, and where each text's words start."""
    data, text_starts = utf8_buffers(texts)
    space = _IS_SPACE[data]
    begins = ~space
    begins[1:] &= space[:-1]
    firsts = text_starts[:-1][text_starts[:-1] < len(data)]
    begins[firsts] = ~space[firsts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data, begins = data[starts[0] :], begins[starts[0] :]
    place = np.arange(len(data)) - (starts - starts[0])[np.cumsum(begins) - 1]
    weight = seeds(int(np.diff(starts, append=starts[0] + len(data)).max()), start=2000) | np.uint64(1)
    sums = np.add.reduceat(_BYTE[data] * weight[place], starts - starts[0])
    return mix64(sums), np.searchsorted(starts, text_starts)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct five-word shingles.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    words, bounds = word_hashes(texts)
    n = WORDS_PER_SHINGLE
    rolled = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for i in range(n):
        rolled += words[i : i + len(rolled)] * _PLACE[i]
    rolled = mix64(rolled)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= n:
            sets.append(np.unique(rolled[a : b - n + 1]))
        elif b > a:
            sets.append(mix64(np.sum(words[a:b] * _PLACE[: b - a], keepdims=True) + np.uint64(b - a)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
