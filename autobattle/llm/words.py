"""Hashes of words and word shingles for whole batches of texts, with numpy.

A word is a maximal run of characters other than ASCII white space, compared
in lower case.  All hashes are the same on every machine and in every run.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = (0x100000001B3, 0x9DDFEA08EB382D69, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit affects every output bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(n: int) -> np.ndarray:
    out = np.full(max(n, 1), _BASE)
    out[0] = 1
    return np.multiply.accumulate(out)


class Words:
    """The words of a batch of texts, one after the other.

    ``hashes`` has one value per word, ``starts`` and ``stops`` its byte range
    in ``data``, and words ``offsets[i]:offsets[i + 1]`` belong to text ``i``.
    """

    def __init__(self, texts):
        parts = [(t or "").lower().encode("utf-8", "surrogatepass") for t in texts]
        self.data = np.frombuffer(b"\n".join(parts) + b"\n", dtype=np.uint8)
        space = (self.data == 32) | ((self.data >= 9) & (self.data <= 13))
        edge = np.flatnonzero(space[1:] != space[:-1]) + 1
        if not space[0]:
            edge = np.concatenate([[0], edge])
        self.starts, self.stops = edge[0::2][: len(edge) // 2], edge[1::2]
        text_starts = np.cumsum([0] + [len(p) + 1 for p in parts])
        self.text_bytes = text_starts
        self.offsets = np.searchsorted(self.starts, text_starts)
        self.hashes = self._hash()

    def _hash(self) -> np.ndarray:
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        lengths = self.stops - self.starts
        first = np.cumsum(lengths) - lengths
        place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
        letters = self.data[np.repeat(self.starts, lengths) + place].astype(np.uint64)
        letters += np.uint64(1)
        letters *= _powers(int(lengths.max()))[place]
        return mix(np.add.reduceat(letters, first))


def shingles(words: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the offsets of each text's runs.

    A text with fewer words has one shingle of all its words; a text without
    words has none.
    """
    n = len(words)
    lengths = np.diff(offsets)
    left = np.repeat(offsets[1:], lengths) - np.arange(n)
    total = np.zeros(n, np.uint64)
    for j in range(size):
        part = np.zeros(n, np.uint64)
        part[: n - j] = words[j:] * np.uint64(_STEP[j % len(_STEP)] + 2 * (j // len(_STEP)))
        total += np.where(left > j, part, np.uint64(0))
    is_first = np.zeros(n, bool)
    is_first[offsets[:-1][lengths > 0]] = True
    keep = (left >= size) | is_first
    counts = np.where(lengths > 0, np.maximum(lengths - size + 1, 1), 0)
    return mix(total[keep]), np.concatenate([[0], np.cumsum(counts)])


def numbered(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Make repeated values of a text distinct by numbering their occurrences.

    The set of the results stands for the multiset of the inputs: the overlap
    of two such sets is the sum of the smaller counts.
    """
    owner = np.repeat(mix(np.arange(len(offsets) - 1)), np.diff(offsets))
    own = values ^ owner
    order = np.argsort(own)
    own, v = own[order], values[order]
    at = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]])[: len(v)])
    count = np.arange(len(v)) - np.repeat(at, np.diff(np.append(at, len(v))))
    out = np.empty_like(values)
    out[order] = np.where(count > 0, mix(v + count.astype(np.uint64) * _BASE), v)
    return out
