"""Digests of texts by their least probable byte windows.

The rarity of a window is that of its entropy: how seldom windows of that
entropy occur in the corpus.  Of every run of neighbouring windows the rarest
one gets a vote, windows with several votes are the text's features, and
these go into a chain of Bloom filters, each holding a limited number.  The
likeness of two digests is the overlap of their filters' bits, beyond what
chance gives, as a share of the most that could overlap.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autobattle.llm.words import mix

WINDOW = 16
RUN = 24
VOTES = 6
FILTER_BYTES = 256
FILTER_FEATURES = 128
HASHES = 5
LEVELS = 256
SHORT_BYTES = 128  # of such texts, every window is a feature
BYTES_AT_ONCE = 200_000

#: Steps of n * log2(n), as integers so that sums are exact in any order.
_TERMS = np.array([round(2**16 * n * math.log2(n)) if n else 0 for n in range(WINDOW + 1)], np.int64)
_STEPS = np.diff(_TERMS, prepend=0)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The entropy of each window of ``WINDOW`` bytes, as a level from 0 to ``LEVELS - 1``."""
    n = len(data) - WINDOW + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    before = np.ones(len(data), np.uint8)  # equal bytes among this one and those before it in a window
    after = np.ones(len(data), np.uint8)
    for d in range(1, WINDOW):
        same = data[d:] == data[:-d]
        before[d:] += same
        after[:-d] += same
    change = _STEPS[before[WINDOW:]] - _STEPS[after[: n - 1]]
    first = _TERMS[np.bincount(data[:WINDOW])].sum()
    total = np.cumsum(np.concatenate([[first], change]))
    return ((_TERMS[WINDOW] - total) * (LEVELS - 1)) // _TERMS[WINDOW]


def _joined(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Texts as bytes, several in one array, with their offsets; short ones are padded to one window."""
    parts, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        parts.append(data.ljust(WINDOW, b"\0") if data else b"")
        size += len(parts[-1])
        if size > BYTES_AT_ONCE:
            yield np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)])
            parts, size = [], 0
    if parts:
        yield np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)])


def _whole(offsets: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` windows lie within one text."""
    whole = np.ones(n, bool)
    for stop in offsets[1:-1]:
        whole[max(0, stop - WINDOW + 1) : stop] = False
    return whole


def entropy_rarity(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Rank of each entropy level, rarest first, from the windows of all texts.

    Levels that no text has are the rarest; equal counts rank by level.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for data, offsets in _joined(batch["text"].to_pylist()):
                levels = entropy_levels(data)
                total += np.bincount(levels[_whole(offsets, len(levels))], minlength=LEVELS)
        yield pa.RecordBatch.from_pydict({"level": pa.array(np.arange(LEVELS)), "n": pa.array(total)})

    rows = docs.select(F.col(text_col).alias("text")).mapInArrow(counted, "level long, n long").groupBy("level").agg(F.sum("n")).collect()
    counts = np.zeros(LEVELS, np.int64)
    for level, n in rows:
        counts[level] = n
    rank = np.empty(LEVELS, np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(LEVELS)
    return rank


def _features(data: np.ndarray, offsets: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where features start, and to which text each belongs."""
    levels = entropy_levels(data)
    n = len(levels)
    place = np.arange(n)
    value = np.where(_whole(offsets, n), rarity[levels], LEVELS) * 2**32 + place
    least, width = value.copy(), 1
    while width < RUN:  # least of the next RUN windows, doubling
        step = min(width, RUN - width)
        if step < n:
            least[: n - step] = np.minimum(least[: n - step], least[step:])
        width += step
    own = np.searchsorted(offsets, place, side="right") - 1
    last = offsets[1:][own] - WINDOW
    full = place + RUN - 1 <= last
    votes = np.bincount(least[full] % 2**32, minlength=n)
    chosen = (votes >= VOTES) & (value < LEVELS * 2**32)
    lengths = np.diff(offsets)
    chosen |= (lengths <= SHORT_BYTES)[own] & (value < LEVELS * 2**32)
    # A text in which no window wins often has its rarest one.
    bare = np.flatnonzero((lengths > 0) & (np.bincount(own[chosen], minlength=len(lengths)) == 0))
    for i in bare:
        chosen[offsets[i] + np.argmin(value[offsets[i] : offsets[i + 1] - WINDOW + 1])] = True
    found = np.flatnonzero(chosen)
    return found, own[found]


def _filters(data: np.ndarray, offsets: np.ndarray, rarity: np.ndarray) -> list[bytes]:
    texts = len(offsets) - 1
    if not len(data):
        return [b""] * texts
    at, own = _features(data, offsets, rarity)
    windows = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[at]
    hashed = np.zeros(len(at), np.uint64)
    for part in np.ascontiguousarray(windows).view(np.uint64).T:
        hashed = mix(hashed ^ part)
    # Bits are distinct windows' only; each filter takes the next features in the order of the text.
    first = np.searchsorted(own, np.arange(texts + 1))
    number = (np.arange(len(at)) - first[own]) // FILTER_FEATURES
    chains = -(-np.diff(first) // FILTER_FEATURES)
    starts = np.concatenate([[0], np.cumsum(chains)])
    bits = np.zeros((starts[-1], FILTER_BYTES * 8), np.uint8)
    for j in range(HASHES):
        bits[starts[own] + number, (hashed >> np.uint64(11 * j)) % np.uint64(FILTER_BYTES * 8)] = 1
    packed = np.packbits(bits, axis=1)
    return [packed[a:b].tobytes() for a, b in zip(starts, starts[1:])]


def fingerprints(texts: list[str | None], rarity: np.ndarray) -> list[str]:
    """The digest of each text, in base64; equal texts have equal ones, an empty or null text has ``""``."""
    out = []
    for data, offsets in _joined(texts):
        out += [base64.b64encode(x).decode() for x in _filters(data, offsets, rarity)]
    return out


def likeness(left: str, right: str) -> float:
    """From 0 to 1: every filter of the digest with fewer is matched to its best one of the other.

    Digests of empty texts are like each other and like no other.
    """
    if left == right:
        return 1.0
    if not left or not right:
        return 0.0
    a, b = (
        np.unpackbits(np.frombuffer(base64.b64decode(x), np.uint8).reshape(-1, FILTER_BYTES), axis=1).astype(np.float32)
        for x in (left, right)
    )
    if len(a) > len(b):
        a, b = b, a
    ones_a, ones_b = a.sum(axis=1)[:, None], b.sum(axis=1)[None, :]
    most = np.minimum(ones_a, ones_b)
    chance = ones_a * ones_b / (FILTER_BYTES * 8)
    shared = np.clip((a @ b.T - chance) / np.maximum(most - chance, 1), 0, 1)
    return float(np.average(shared.max(axis=1), weights=ones_a[:, 0]))


def fingerprint_documents(docs: DataFrame, rarity: np.ndarray, text_col: str = "text", to: str = "fingerprint") -> DataFrame:
    """Add the digest of every text; all rows and columns stay, and a column named ``to`` is replaced."""

    @F.pandas_udf("string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(fingerprints(texts.tolist(), rarity), dtype=object)

    return docs.withColumn(to, digest(F.col(text_col)))
