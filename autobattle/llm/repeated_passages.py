"""Passages that repeat across documents, found by MinHash over paragraphs.

A paragraph is a run of words between two breaks, and breaks depend on the
words around them only, not on line ends: a passage pasted into the middle of
a line is cut as in every other document.  Paragraphs that agree on a band of
their MinHash signature are joined, checked against the exact Jaccard
similarity of their five-word shingles and grouped by connected components.
Of each group one paragraph stays.  Neighbouring removals form a passage, which
then grows over the words on both sides as long as the whole of it stays
similar to the copy that is left.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from autobattle.llm.linking import shared_keys, similar_classes
from autobattle.llm.marks import among, bitmap, marked
from autobattle.llm.words import SHINGLE_WORDS, Words, mix, shingles
from autobattle.session import materialize

SIMILARITY = 0.8
RECALL = 0.95
BREAK_REACH = 6
PASSAGE_WORDS = 16
AROUND = 64  # words compared on each side of a run of equal paragraphs
IN_STEP = 4
CHANGES = [(1, 1), (1, 0), (0, 1), (2, 2), (2, 1), (1, 2), (2, 0), (0, 2)]
TEXTS_AT_ONCE = 200
MARKS = 2**27
ID_MARKS = 2**25
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def bands_for(threshold: float, recall: float, rows: int = 1) -> int:
    """How many bands of ``rows`` MinHash values let a pair at the threshold meet with probability ``recall``.

    A pair of similarity ``s`` meets with probability ``1 - (1 - s**rows)**bands``.
    Unrelated paragraphs hardly ever share five words in a row, so one row is
    selective enough and needs the fewest keys.
    """
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows)))


def paragraph_breaks(hashes: np.ndarray, offsets: np.ndarray, reach: int = BREAK_REACH) -> np.ndarray:
    """Where paragraphs start: at each text's first word and wherever the hash of
    two words is below all others within ``reach`` words of the same text."""
    n = len(hashes)
    own = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    value = hashes.copy()
    value[:-1] = mix(hashes[:-1] + (hashes[1:] << np.uint64(1)))
    start = np.zeros(n, bool)
    start[offsets[:-1][np.diff(offsets) > 0]] = True
    least = np.ones(n, bool)
    for d in range(1, min(reach, n - 1) + 1):
        same = own[d:] == own[:-d]
        least[d:] &= ~same | (value[d:] < value[:-d])
        least[:-d] &= ~same | (value[:-d] < value[d:])
    return np.flatnonzero(start | least)


class Paragraphs:
    """The paragraphs of a batch of texts, with their shingles and band keys."""

    def __init__(self, texts: list[str | None], bands: int):
        words = Words(texts)
        starts = paragraph_breaks(words.hashes, words.offsets)
        stops = np.append(starts, len(words.hashes))
        self.owner = np.searchsorted(words.offsets, starts, side="right") - 1
        self.first_word = (starts - words.offsets[self.owner]).astype(np.int32)
        self.words = np.diff(stops).astype(np.int32)
        self.values, self.offsets = shingles(words.hashes, stops)
        # A band's key is the least hash under its own hash function.
        self.keys = [
            np.minimum.reduceat(mix(self.values + seed), self.offsets[:-1]) if len(starts) else self.values
            for seed in mix(np.arange(1, bands + 1))
        ]


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


def _all_keys(batches: Iterator[pa.RecordBatch], bands: int) -> Iterator[pa.RecordBatch]:
    for part in _split(batches):
        keys = Paragraphs(part["text"].to_pylist(), bands).keys
        yield pa.record_batch([pa.array(np.concatenate(keys).view(np.int64))], names=["key"])


def _paragraphs(batches: Iterator[pa.RecordBatch], bands: int, shared: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The paragraphs that have one of the ``shared`` keys, a bitmap."""
    for part in _split(batches):
        found = Paragraphs(part["text"].to_pylist(), bands)
        kept = np.zeros(len(found.owner), bool)
        for keys in found.keys:
            kept |= marked(shared, keys)
        values = (found.values >> np.uint64(32)).astype(np.uint32).view(np.int32)
        rows = pa.record_batch(
            [
                part["id"].take(pa.array(found.owner)),
                pa.array(found.first_word),
                pa.array(found.words),
                pa.ListArray.from_arrays(pa.array(found.offsets, pa.int32()), pa.array(values)),
                *(pa.array(keys.view(np.int64)) for keys in found.keys),
            ],
            names=["doc", "first_word", "words", "elements", *(f"k{b}" for b in range(bands))],
        )
        yield rows.filter(pa.array(kept))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = SIMILARITY,
                      recall: float = RECALL, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Passages to remove so that each is left once: ``(id, first_word, words, kept_id)``.

    ``first_word`` counts the document's words from 0, and ``kept_id`` is the
    document whose copy stays, which can be the same one.  Runs of under
    ``passage_words`` repeated words are left alone.  Null texts, texts without
    words and rows with a null id have no passages.  A row that repeats an id
    must repeat its text too, and counts as the same document.
    """
    bands = bands_for(threshold, recall)
    names = [f"k{b}" for b in range(bands)]
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    repeated_keys = texts.mapInArrow(lambda x: _all_keys(x, bands), "key long").groupBy("key").count().where("count > 1")
    wanted = docs.sparkSession.sparkContext.broadcast(bitmap(repeated_keys.select("key"), MARKS))
    paragraphs = materialize(
        texts.mapInArrow(
            lambda x: _paragraphs(x, bands, wanted.value),
            "doc long, first_word int, words int, elements array<int>, " + ", ".join(f"{k} long" for k in names),
        ).select(F.monotonically_increasing_id().alias("id"), "doc", "first_word", "words",
                 F.array_distinct("elements").alias("elements"), *names),
        "paragraphs",
    )
    copies = paragraphs.select("id", F.xxhash64("elements").alias("h1"), F.hash("elements").alias("h2"), *names)
    distinct = materialize(
        copies.groupBy("h1", "h2").agg(F.min("id").alias("original"), F.count("*").alias("copies"), *(F.min(k).alias(k) for k in names)),
        "distinct-paragraphs",
    )
    keys = distinct.select(F.col("original").alias("id"), F.explode(F.array(*names)).alias("key"))
    shared = materialize(shared_keys(keys), "paragraph-keys")
    alike = materialize(
        paragraphs.select("id", "elements").join(shared.select("id").distinct(), "id", "left_semi"), "paragraphs-alike"
    )
    near = materialize(similar_classes(shared, alike, threshold), "paragraph-classes")
    grouped = distinct.join(near.withColumnRenamed("id", "original"), "original", "left").where("copies > 1 or component is not null")
    classes = (
        copies.select("id", "h1", "h2").join(grouped.select("h1", "h2", F.coalesce("component", "original").alias("component")), ["h1", "h2"])
        .select("id", "component")
    )
    places = paragraphs.select("id", "doc", "first_word", "words")
    kept = places.select(F.col("id").alias("component"), F.col("doc").alias("kept"), F.col("first_word").alias("kept_word"))
    # The same place of a repeated row is not another copy.
    repeated = classes.where("id != component").join(kept, "component").join(places, "id").where("doc != kept or first_word != kept_word")
    runs = materialize(_joined_runs(repeated), "paragraph-runs")
    spans = _extended(runs, texts, threshold)
    by_place = Window.partitionBy("doc").orderBy("first_word", "stop")
    reached = F.max("stop").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("new", F.coalesce(reached < F.col("first_word"), F.lit(True)))
        .withColumn("run", F.sum(F.col("new").cast("int")).over(by_place.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc", "run")
        .agg(F.min("first_word").alias("first_word"), F.max("stop").alias("stop"), F.min("kept").alias("kept_id"))
        .select(F.col("doc").alias(id_col), "first_word", (F.col("stop") - F.col("first_word")).alias("words"), "kept_id")
        .where(F.col("words") >= passage_words)
    )


def _joined_runs(repeated: DataFrame) -> DataFrame:
    """``(doc, first_word, stop, kept, kept_word, kept_stop)``: neighbouring paragraphs that are neighbours in the kept copy too."""
    shift = F.col("first_word") - F.col("kept_word")
    by_place = Window.partitionBy("doc", "kept", "shift").orderBy("first_word")
    return (
        repeated.select("doc", "first_word", "words", "kept", shift.alias("shift")).distinct()
        .withColumn("new", F.coalesce(F.lag(F.col("first_word") + F.col("words")).over(by_place) != F.col("first_word"), F.lit(True)))
        .withColumn("run", F.sum(F.col("new").cast("int")).over(by_place))
        .groupBy("doc", "kept", "shift", "run")
        .agg(F.min("first_word").alias("first_word"), F.max(F.col("first_word") + F.col("words")).alias("stop"))
        .select("doc", "first_word", "stop", "kept", (F.col("first_word") - F.col("shift")).alias("kept_word"),
                (F.col("stop") - F.col("shift")).alias("kept_stop"))
    )


def _extended(runs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """``(doc, first_word, stop, kept)``: the runs with the words around them that their kept copy has too.

    A run ends where a paragraph differs, which can be due to a single word.
    The words on both sides are compared one by one, and the passage grows over
    changed words as long as the whole of it stays similar to the kept one.
    """
    ends = [("doc", "first_word", -1), ("doc", "stop", 1), ("kept", "kept_word", -1), ("kept", "kept_stop", 1)]
    wanted = None
    for doc, place, side in ends:
        part = runs.select(F.col(doc).alias("id"), F.struct(F.col(place).alias("place"), F.lit(side).alias("side")).alias("end"))
        wanted = part if wanted is None else wanted.union(part)
    wanted = wanted.groupBy("id").agg(F.collect_set("end").alias("ends"))
    needed = texts.where(among("id", runs.select("doc").union(runs.select("kept")), ID_MARKS))
    around = materialize(
        needed.dropDuplicates(["id"]).join(wanted, "id").mapInArrow(_words_around, "id long, place int, side int, near array<int>"),
        "words-around",
    )
    for i, (doc, place, side) in enumerate(ends):
        near = around.where(F.col("side") == side).select(F.col("id").alias(doc), F.col("place").alias(place), F.col("near").alias(f"near{i}"))
        runs = runs.join(near, [doc, place])
    return runs.select("doc", "first_word", "stop", "kept", *(f"near{i}" for i in range(4))).mapInArrow(
        lambda batches: _grown(batches, threshold), "doc long, first_word int, stop int, kept long"
    )


def _words_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashed words before (side -1, nearest first) or after (side 1) each wanted place."""
    for part in _split(batches):
        words = Words(part["text"].to_pylist())
        hashes = (words.hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)
        rows = []
        for i, (doc, ends) in enumerate(zip(part["id"].to_pylist(), part["ends"].to_pylist())):
            own = hashes[words.offsets[i] : words.offsets[i + 1]]
            for end in ends:
                at = end["place"]
                near = own[max(at - AROUND, 0) : at][::-1] if end["side"] < 0 else own[at : at + AROUND]
                rows.append((doc, at, end["side"], near))
        if rows:
            types = pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int32())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["id", "place", "side", "near"])


def common_words(own: list[int], kept: list[int]) -> list[tuple[int, int]]:
    """How far two lists of words agree from their start: ``(words of own, changes so far)`` before each change and at the end.

    A change is up to two words replaced, added or left out; ``IN_STEP`` equal words must follow it.
    """
    i = j = changes = 0
    reached = []
    while True:
        while i < len(own) and j < len(kept) and own[i] == kept[j]:
            i, j = i + 1, j + 1
        reached.append((i, changes))
        for a, b in CHANGES:
            after = own[i + a : i + a + IN_STEP]
            if len(after) == IN_STEP and after == kept[j + b : j + b + IN_STEP]:
                i, j, changes = i + a, j + b, changes + max(a, b)
                break
        else:
            return reached


def _grown(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first, stop = (batch[c].to_numpy().copy() for c in ("first_word", "stop"))
        sides = zip(*(batch[f"near{i}"].to_pylist() for i in range(4)))
        for row, (before, after, kept_before, kept_after) in enumerate(sides):
            words = int(stop[row] - first[row])
            left, right = max(
                (
                    (a, b)
                    for a, left_changes in common_words(before, kept_before)
                    for b, right_changes in common_words(after, kept_after)
                    if still_similar(words + a + b, left_changes + right_changes, threshold)
                ),
                key=sum,
            )
            first[row] -= left
            stop[row] += right
        yield pa.record_batch([batch["doc"], pa.array(first), pa.array(stop), batch["kept"]], names=["doc", "first_word", "stop", "kept"])


def still_similar(words: int, changes: int, threshold: float) -> bool:
    """Whether passages of that many words reach the threshold: a changed word is in five shingles of each at most."""
    shingled, changed = words - SHINGLE_WORDS + 1, changes * SHINGLE_WORDS
    return changes == 0 or shingled - changed >= threshold * (shingled + changed)


def _without(text: str | None, passages) -> str | None:
    if text is None or passages is None:
        return text
    spans = [(m.start(), m.end()) for m in WORD.finditer(text)]
    out, at = [], 0
    for first, words in sorted((p["first_word"], p["words"]) for p in passages):
        out.append(text[at : spans[first][0]])
        at = spans[first + words - 1][1]
    return "".join([*out, text[at:]])


def remove_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with each of the ``passages`` cut out of its text; all rows and columns stay.

    Most documents without passages are not moved.
    """
    cut = F.udf(_without, "string")
    spans = materialize(passages.groupBy(id_col).agg(F.collect_list(F.struct("first_word", "words")).alias("_passages")), "passages")
    touched = among(id_col, spans, ID_MARKS)
    # Each of the two Python functions has a worker process of its own.  A merge join puts them
    # into different tasks, so that no task needs the memory of two.
    spans = spans.hint("merge")
    ids, texts = docs.columns, F.when(F.col("_passages").isNull(), F.col(text_col)).otherwise(cut(F.col(text_col), F.col("_passages")))
    changed = docs.where(touched).join(spans, id_col, "left").select(*(texts.alias(c) if c == text_col else F.col(c) for c in ids))
    return changed.union(docs.where(~touched))
