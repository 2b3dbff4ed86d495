"""Pack tokenised documents into training sequences of a fixed length.

Documents fall into classes by their number of tokens, so a plan for all of
them needs only the count of each length: it is made on the driver from at
most ``capacity`` numbers, whatever the size of the corpus.  Single lengths,
pairs and triples that exactly fill a gap are used first, as often as their
counts allow, and what is left goes where it fits best.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from struct import pack
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from autobattle.session import materialize

CAPACITY = 4096
END_OF_TEXT = 1
CACHED_WORDS = 1_000_000
ROWS_PER_SHARE = 1_000_000


class _Remembered(dict):
    """Results of ``find`` by argument; those found first are kept, up to a limit.

    Subclasses hold all that ``find`` needs and nothing that leads back to them, so
    that the memory is free as soon as the last user is gone.
    """

    def find(self, key):
        raise NotImplementedError

    def __missing__(self, key):
        found = self.find(key)
        if len(self) < CACHED_WORDS:
            self[key] = found
        return found


class _Runs(_Remembered):
    """Ids of runs of letters or punctuation, by the BPE model alone."""

    def __init__(self, model):
        super().__init__()
        self.model = model
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        self.letters = {b: 256 + i for i, b in enumerate(others)}  # how byte-level BPE writes unprintable bytes

    def find(self, run: str) -> bytes:
        if not run.isascii():
            run = run.encode().decode("latin-1").translate(self.letters)
        return pack("<%dI" % len(found := [t.id for t in self.model.tokenize(run)]), *found)


class _Words(_Remembered):
    """Ids of words between spaces."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.runs = tokenizer, _Runs(tokenizer.model)

    def find(self, word: str) -> bytes:
        stem = word.rstrip(".,;:!?")
        if stem.isalpha():
            low = stem.lower()
            if stem.isascii() or (
                "\u03a3" not in stem and "\u0130" not in stem and is_normalized("NFC", stem) and is_normalized("NFC", low)
            ):
                tail = word[len(stem) :]
                return self.runs[low] + self.runs[tail] if tail else self.runs[low]
        found = self.tokenizer.encode(word, add_special_tokens=False).ids
        return pack("<%dI" % len(found), *found)


class WordEncoder:
    """Token ids of texts, as little-endian unsigned 32-bit bytes, word by word.

    For byte-level BPE tokenizers that lower the case, drop white space and take
    runs of letters and of punctuation apart.  A word is encoded once and then
    remembered.  Plain words go straight to the BPE model; all others, such as
    those with digits or combining marks, go through the whole tokenizer.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.words = _Words(Tokenizer.from_str(definition))

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = CAPACITY, end_id: int = END_OF_TEXT, with_ids: bool = False) -> DataFrame:
    """Tokenise every whole text and cut those longer than ``capacity``.

    One row per piece: ``(id, piece, start, length, ids_crc32)`` and, on
    request, the token ``ids``.  A null text counts as empty and consists of
    the end token only.  The tokenizer's definition, a file of the driver, is
    sent to the tasks.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                rows, cuts = [], []
                for i, text in enumerate(part["text"].to_pylist()):
                    ids = encoder.encode(text or "") + end
                    for k, start in enumerate(range(0, len(ids), 4 * capacity)):
                        cut = ids[start : start + 4 * capacity]
                        rows.append((i, k, start // 4, len(cut) // 4, zlib.crc32(cut)))
                        cuts.append(cut)
                row, piece, start, length, crc = (np.array(x, np.int64) for x in zip(*rows))
                out = {
                    "id": part["id"].take(pa.array(row)), "piece": pa.array(piece.astype(np.int32)),
                    "start": pa.array(start), "length": pa.array(length), "ids_crc32": pa.array(crc),
                }
                if with_ids:
                    ends = np.concatenate([[0], np.cumsum(length)])
                    values = np.frombuffer(b"".join(cuts), "<u4").astype(np.int32)
                    out["ids"] = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))
                yield pa.RecordBatch.from_pydict(out)

    schema = "id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(pieces, schema).withColumnRenamed("id", id_col)


class _Lengths:
    """Which lengths are left, as the bits of a number, to look up sums of up to three."""

    def __init__(self, counts: Mapping[int, int]):
        self.left = Counter({k: n for k, n in counts.items() if n > 0})
        self.bits = sum(1 << k for k in self.left)

    def take(self, lengths: Counter, times: int) -> None:
        for k, n in lengths.items():
            self.left[k] -= n * times
            if not self.left[k]:
                del self.left[k]
                self.bits ^= 1 << k

    def largest(self, at_most: int) -> int:
        return (self.bits & ((2 << at_most) - 1)).bit_length() - 1 if at_most > 0 else -1

    def _enough(self, chosen: Counter, more: tuple[int, ...]) -> bool:
        return all(self.left[k] >= n for k, n in (chosen + Counter(more)).items())

    def filling(self, gap: int, chosen: Counter) -> tuple[int, ...] | None:
        """One, two or three lengths that add up to ``gap``, the fewest and largest first."""
        if self.bits >> gap & 1 and self._enough(chosen, (gap,)):
            return (gap,)
        backwards = int(bin(self.bits & ((2 << gap) - 1))[2:].zfill(gap + 1)[::-1], 2)  # bit k: gap - k is left
        if pair := self._pair(gap, self.bits & backwards, chosen):
            return pair
        first = self.largest(gap - 2)
        while first * 3 >= gap:
            rest = gap - first
            found = self._pair(rest, self.bits & (backwards >> first) & ((2 << rest) - 1), chosen, (first,))
            if found:
                return found
            first = self.largest(first - 1)
        return None

    def _pair(self, gap: int, both: int, chosen: Counter, more: tuple[int, ...] = ()) -> tuple[int, ...] | None:
        while both and (a := both.bit_length() - 1) * 2 >= gap:
            if a < gap and self._enough(chosen, (*more, a, gap - a)):
                return (*more, a, gap - a)
            both ^= 1 << a
        return None


def packing_plan(counts: Mapping[int, int], capacity: int = CAPACITY) -> list[tuple[dict[int, int], int]]:
    """Patterns of lengths and how many sequences follow each: ``({length: pieces}, sequences)``.

    Starts from the longest length left.  The gap is filled exactly by one to
    three lengths if possible; else the longest that fits goes in first.  Each
    pattern is repeated as often as the counts allow, which uses up a length,
    so the plan's size depends on ``capacity``, not on the counts.
    """
    lengths, plan = _Lengths(counts), []
    while lengths.left:
        chosen, gap = Counter(), capacity
        while gap:
            if chosen and (fill := lengths.filling(gap, chosen)):
                chosen.update(fill)
                break
            k = lengths.largest(gap)
            while k > 0 and lengths.left[k] <= chosen[k]:
                k = lengths.largest(k - 1)
            if k <= 0:
                break
            chosen[k] += 1
            gap -= k
        times = min(lengths.left[k] // n for k, n in chosen.items())
        lengths.take(chosen, times)
        plan.append((dict(chosen), times))
    return plan


def pack_pieces(pieces: DataFrame, id_col: str = "doc_id", capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of ``length`` 1 to ``capacity``.

    Pieces of one length are numbered over all tasks in shares, so no task gets
    a whole length, however common.  Pieces lie in their sequence without gaps.
    """
    per_length = pieces.groupBy("length").count().collect()  # at most ``capacity`` rows
    counts = {r["length"]: r["count"] for r in per_length}
    if any(not 0 < k <= capacity for k in counts):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    runs, used, base = [], Counter(), 0
    for pattern, times in packing_plan(counts, capacity):
        offset = 0
        for k, n in pattern.items():
            runs.append((k, used[k], n, base, offset))
            used[k] += n * times
            offset += k * n
        base += times
    table = np.array(sorted(runs), np.int64).reshape(-1, 5)
    spark = pieces.sparkSession
    plan = spark.sparkContext.broadcast(table)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        runs = plan.value
        wanted = length.to_numpy() * 2**44 + number.to_numpy()
        found = runs[np.searchsorted(runs[:, 0] * 2**44 + runs[:, 1], wanted, side="right") - 1]
        turn, slot = np.divmod(number.to_numpy() - found[:, 1], found[:, 2])
        return pd.DataFrame({"sequence_id": found[:, 3] + turn, "offset": found[:, 4] + slot * found[:, 0]})

    shares = 1 + sum(counts.values()) // ROWS_PER_SHARE
    shared = pieces.withColumn("_share", F.pmod(F.xxhash64(id_col, "piece", "start"), F.lit(shares)))
    before = (
        shared.groupBy("length", "_share").count()
        .withColumn("_before", F.sum("count").over(Window.partitionBy("length").orderBy("_share")) - F.col("count"))
        .drop("count")
    )
    numbered = shared.withColumn("_row", F.row_number().over(Window.partitionBy("length", "_share").orderBy(id_col, "piece")))
    return (
        numbered.join(before, ["length", "_share"])
        .withColumn("_place", place("length", F.col("_row") - 1 + F.col("_before")))
        .select(*pieces.columns, "_place.sequence_id", "_place.offset")
    )


def packed_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                     capacity: int = CAPACITY, end_id: int = END_OF_TEXT) -> DataFrame:
    """Tokenise and pack: :func:`token_pieces`, stored once, with the places that :func:`pack_pieces` gives.

    The token ``ids`` of a ``sequence_id``, in the order of ``offset``, are one
    training sequence.  A document given twice is packed twice, at two places.
    """
    pieces = materialize(token_pieces(docs, tokenizer_path, id_col, text_col, capacity, end_id, with_ids=True), "token-pieces")
    return pack_pieces(pieces, id_col, capacity)
