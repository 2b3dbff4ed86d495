"""Near-duplicate documents by dart-throwing weighted MinHash.

A document is a weighted set: its five-word shingles, weighted by how often
they occur.  Every (shingle, unit of weight) is a region at which an endless,
hashed sequence of darts arrives in time; each dart falls on one of the
signature's coordinates, which keeps its earliest dart.  Two documents agree
on a coordinate with the probability of their weighted Jaccard similarity,
and a signature costs time in proportion to the document, not to document
times coordinates.  Coordinates are joined in bands, and pairs that meet are
checked against the exact similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autobattle.llm.linking import shared_keys, similar_classes
from autobattle.llm.marks import bitmap, marked
from autobattle.llm.words import Words, mix, numbered, shingles
from autobattle.session import materialize

BANDS = 24
BAND_ROWS = 5
SIMILARITY = 0.8
TEXTS_AT_ONCE = 200
DARTS_AT_ONCE = 4096
MARKS = 2**24


def dart_signatures(regions: np.ndarray, offsets: np.ndarray, coordinates: int,
                    cover: np.ndarray | None = None) -> np.ndarray:
    """Signatures of the sets whose unit regions are ``regions[offsets[i]:offsets[i + 1]]``.

    ``cover`` is the covered part of each region, from 0 to 1 (default 1): a
    dart also has a height in its region and misses if that is not covered.
    An empty set has the signature 0.
    """
    n = len(offsets) - 1
    owner = np.repeat(np.arange(n), np.diff(offsets))
    cover = np.ones(len(regions)) if cover is None else cover
    weight = np.bincount(owner, cover, minlength=n)
    signature = np.zeros(n * coordinates, np.uint64)
    earliest = np.full(n * coordinates, np.inf)
    open_sets = weight > 0
    # Until this time, all coordinates are hit with a probability near 1.
    until = coordinates * (np.log(coordinates) + 2) / np.where(open_sets, weight, 1)
    while open_sets.any():
        at = np.flatnonzero(open_sets[owner])
        region, whose, part, time = regions[at], owner[at], cover[at], np.zeros(len(at))
        hits = []
        turn = 0
        while len(region):
            # A region of a small set gets hundreds of darts: the fewer regions are left, the more turns are taken at once.
            turns = np.arange(turn + 1, turn + 1 + max(1, DARTS_AT_ONCE // len(region)), dtype=np.uint64)[:, None]
            turn += len(turns)
            darts = mix(region + turns * np.uint64(0xD1342543DE82EF95))
            times = np.log1p((darts >> np.uint64(11)) * -(2.0**-53))
            times[0] = time - times[0]
            np.subtract.accumulate(times, out=times)
            live = times <= until[whose]
            hit = np.flatnonzero(live)
            dart, thrower = darts.ravel()[hit], hit % len(region)
            spot = mix(dart ^ np.uint64(0xA0761D6478BD642F))
            slot = whose[thrower] * coordinates + (spot % np.uint64(coordinates)).astype(np.int64)
            under = (spot >> np.uint64(40)) * 2.0**-24 < part[thrower]
            hits.append((slot[under], times.ravel()[hit][under], dart[under]))
            on = np.flatnonzero(live[-1])
            region, whose, part, time = region[on], whose[on], part[on], times[-1][on]
        slot, time, dart = (np.concatenate(x) for x in zip(*hits))
        np.minimum.at(earliest, slot, time)
        first = time == earliest[slot]
        signature[slot[first]] = dart[first]
        open_sets &= np.isinf(earliest.reshape(n, coordinates)).any(axis=1)
        until = until * 2
    return signature.reshape(n, coordinates)


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band of a signature matrix, different in every band."""
    rows = signature.reshape(len(signature), bands, -1)
    keys = np.broadcast_to(mix(np.arange(1, bands + 1)), rows.shape[:2]).copy()
    for j in range(rows.shape[2]):
        keys = mix(keys + rows[:, :, j])
    return keys


def _sets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts)
    found, offsets = shingles(words.hashes, words.offsets)
    return numbered(found, offsets), offsets


def _signed(batches: Iterator[pa.RecordBatch], bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(at, TEXTS_AT_ONCE)
            regions, offsets = _sets(part["text"].to_pylist())
            keys = band_keys(dart_signatures(regions, offsets, bands * rows), bands).view(np.int64)
            none = np.diff(offsets) == 0
            yield pa.record_batch(
                [part["id"], part["h1"], part["h2"], *(pa.array(keys[:, b], mask=none) for b in range(bands))],
                names=["id", "h1", "h2", *(f"k{b}" for b in range(bands))],
            )


def _elements_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``(id, elements)`` of the documents in ``ids``: their weighted shingles as distinct numbers.

    The bitmap leaves out most other documents before anything is moved; the join
    then removes those that only share a hash.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(bitmap(ids.select(F.xxhash64("id")), MARKS))

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(marked(wanted.value, batch["hash"].to_numpy())))
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                values, offsets = _sets(part["text"].to_pylist())
                values = (values >> np.uint64(32)).astype(np.uint32).view(np.int32)
                yield pa.record_batch(
                    [part["id"], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))],
                    names=["id", "elements"],
                )

    found = docs.where("id is not null and text is not null").select("id", "text", F.xxhash64("id").alias("hash"))
    return found.mapInArrow(elements, "id long, elements array<int>").join(ids, "id", "left_semi")


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           threshold: float = SIMILARITY, bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """One row per document: its id and ``duplicate_class``, the least id of its class.

    Documents are in one class if equal texts or links of similarity
    ``threshold`` or more connect them.  A text of under five words is one
    shingle.  Texts without words are like equal texts only, and a null text is
    like none.  Rows that repeat an id count as one document; a null id has a
    null class.  Other columns are ignored.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    names = [f"k{b}" for b in range(bands)]
    signed = materialize(
        source.where("text is not null and id is not null")
        .select("id", "text", F.xxhash64("text").alias("h1"), F.hash("text").alias("h2"))
        .mapInArrow(lambda x: _signed(x, bands, band_rows), "id long, h1 long, h2 int, " + ", ".join(f"{k} long" for k in names)),
        "signatures",
    )
    texts = materialize(
        signed.groupBy("h1", "h2").agg(F.min("id").alias("original"), *(F.min(k).alias(k) for k in names)), "texts"
    )
    keys = texts.where("k0 is not null").select(F.col("original").alias("id"), F.explode(F.array(*names)).alias("key"))
    shared = materialize(shared_keys(keys), "band-keys")
    elements = materialize(_elements_of(source, shared.select("id").distinct()), "shingles")
    classes = similar_classes(shared, elements, threshold)
    copies = signed.select("id", "h1", "h2").join(texts.select("h1", "h2", "original"), ["h1", "h2"])
    found = (
        copies.join(classes.withColumnRenamed("id", "original"), "original", "left")
        .groupBy("id").agg(F.min(F.coalesce("component", "original")).alias("found"))
    )
    return (
        source.select("id").distinct().join(found, "id", "left")
        .select(F.col("id").alias(id_col), F.coalesce("found", "id").alias("duplicate_class"))
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         threshold: float = SIMILARITY) -> DataFrame:
    """The documents without near duplicates: of each class, the one of the least id stays.

    All columns stay.  Rows with a null id stay.  Of rows with equal id and text
    one stays; only rows whose id repeats are moved for that.
    """
    classes = near_duplicate_classes(docs, id_col, text_col, threshold)
    dropped = classes.where(F.col(id_col) != F.col("duplicate_class")).select(id_col)
    again = docs.where(F.col(id_col).isNotNull()).groupBy(id_col).count().where("count > 1").select(id_col)
    kept = docs.join(dropped, id_col, "left_anti").select(docs.columns)
    once = kept.join(again, id_col, "left_semi").dropDuplicates([id_col, text_col])
    return kept.join(again, id_col, "left_anti").select(docs.columns).union(once.select(docs.columns))
