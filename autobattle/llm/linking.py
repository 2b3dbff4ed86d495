"""Join similar items that share a key, and number the groups they form.

Items are longs with a set of elements each; two items are similar if the
Jaccard similarity of their sets reaches a threshold.  The groups are those
that all similar pairs with a common key form, but most pairs need no
comparison: items that others already connect are left out, and so are most
pairs that are not similar.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autobattle.llm.words import mix
from autobattle.session import materialize

NARROWER = 6  # steps of a round
WORTHWHILE = 0.1  # part of the open items that a round must join for another one to follow
FEW = 64  # a key with fewer items needs no finer ones
SHORT = 64  # sets of up to so many elements are found by their rarest ones
SKETCH_BITS = 1024
MISSED = 1e-4  # probability of missing a link in one of the last steps


def jaccard(left: str, right: str):
    """Jaccard similarity of two array columns that hold no value twice."""
    both = F.size(F.array_intersect(left, right))
    return both / (F.size(left) + F.size(right) - both)


def shared_keys(keys: DataFrame) -> DataFrame:
    """The ``(key, id)`` rows whose key has at least two items, with its count ``n``."""
    counts = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    return keys.join(counts, "key").select("key", "id", "n")


def _least_hash(seed: int) -> Column:
    """The least hash of an item's elements under the seed's own hash function."""
    return F.array_min(F.transform("elements", lambda x: F.xxhash64(x, F.lit(seed))))


def similar_classes(shared: DataFrame, elements: DataFrame, threshold: float) -> DataFrame:
    """Groups of similar items, ``(id, component)`` as from :func:`components`; items like no other are left out.

    ``shared`` has ``(key, id, n)``, see :func:`shared_keys`; ``elements`` has
    ``(id, elements)``.  Two items are linked if they share a key and are similar.

    Rounds of comparisons with leaders join most items.  A key is open while its
    items are in several groups, and all of them stay in it.  Once a round joins
    few of the open items, :func:`_remaining_links` compares the rest with each
    other, whatever the rounds found.
    """
    reach = shared.groupBy("id").agg(F.sum("n").alias("reach"))
    rest = shared.join(reach, "id").withColumn("component", F.col("id"))
    classes, turn = None, 0
    while True:
        links = materialize(_leader_links(rest, elements, threshold, turn), "links-to-leaders")
        joined = links.select("b").distinct().count()
        if joined:
            known = links if classes is None else links.union(classes.select("id", "component"))
            classes = materialize(components(known), "classes")
            rest = rest.drop("component").join(classes, "id", "left").withColumn("component", F.coalesce("component", "id"))
        groups = rest.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"))
        # The items of a key of two have met.
        rest = materialize(rest.where("n > 2").join(groups.where("least != most").select("key"), "key", "left_semi"), "open-keys")
        left = rest.select("id").distinct()
        n_left = left.count()
        if n_left:
            elements = materialize(elements.join(left, "id", "left_semi"), "elements-left")
            if joined > WORTHWHILE * n_left:
                turn += 1
                continue
            links = materialize(_remaining_links(rest, elements, threshold), "remaining-links")
            classes = components(links if classes is None else links.union(classes.select("id", "component")))
        return links.select(F.col("a").alias("id"), F.col("b").alias("component")) if classes is None else classes


def _leader_links(rest: DataFrame, elements: DataFrame, threshold: float, turn: int) -> DataFrame:
    """Links ``(a, b)`` of leaders to items of other groups.

    The first leader of a key is the item that meets the most others over all its
    keys: of an original and its edited copies that is the original, which is
    nearer to every copy than the copies are to each other.  Later ones are drawn
    by hash.  Each key is also narrowed step by step by a least hash of the items'
    elements, and every narrower key has a leader too: similar items stay together
    with a probability of their similarity, and unlike ones part.
    """
    parts = [_least_hash(h) for h in range(turn * NARROWER + 1, (turn + 1) * NARROWER + 1)]
    crowded = rest.where("n > 2").join(elements.select("id", F.array(*parts).alias("parts")), "id")
    groups = [F.xxhash64("key", F.slice("parts", 1, j)) for j in range(NARROWER + 1)]
    order = F.xxhash64("id", F.lit(turn)) if turn else F.col("reach")
    members = materialize(
        crowded.select("id", "component", order.alias("rank"), F.explode(F.array(*groups)).alias("key"))
        .union(rest.where("n = 2").select("id", "component", order, "key")),
        "shared-keys",
    )
    leaders = members.groupBy("key").agg(
        F.max(F.struct("rank", (-F.col("id")).alias("id"), "component")).alias("top"), F.count("*").alias("n")
    ).where("n > 1").select("key", (-F.col("top.id")).alias("leader"), F.col("top.component").alias("of"))
    met = members.join(leaders, "key").where("component != of").select(F.col("leader").alias("a"), F.col("id").alias("b"))
    return _similar(met.distinct(), elements, threshold)


def _similar(pairs: DataFrame, elements: DataFrame, threshold: float) -> DataFrame:
    """The ``(a, b)`` pairs whose similarity reaches the threshold."""
    return (
        pairs.join(elements.select(F.col("id").alias("b"), F.col("elements").alias("of_b")), "b")
        .join(elements.select(F.col("id").alias("a"), F.col("elements").alias("of_a")), "a")
        .where(jaccard("of_a", "of_b") >= threshold).select("a", "b")
    )


def _remaining_links(rest: DataFrame, elements: DataFrame, threshold: float) -> DataFrame:
    """Links ``(a, b)`` between items of different groups that share an open key.

    Two items that both have more than ``SHORT * threshold`` elements meet by
    :func:`_long_links`, two with ``SHORT`` or fewer by :func:`_short_links`; similar
    items are always near enough in size for one of them.
    """
    size = F.size("elements")
    long = elements.where(size > SHORT * threshold)
    links = _short_links(rest, elements.where(size <= SHORT), threshold)
    if not long.isEmpty():
        links = links.union(_long_links(rest.join(long.select("id"), "id", "left_semi"), long, threshold)).distinct()
    # Items can meet without a common key.
    keys = rest.groupBy("id").agg(F.collect_set("key").alias("keys"))
    links = links.join(keys.select(F.col("id").alias("a"), F.col("keys").alias("keys_a")), "a").join(keys.withColumnRenamed("id", "b"), "b")
    return links.where(F.arrays_overlap("keys_a", "keys")).select("a", "b")


def _short_links(rest: DataFrame, elements: DataFrame, threshold: float) -> DataFrame:
    """All links ``(a, b)`` between items of different groups, found by their rarest elements.

    A similar set lacks at most ``1 - threshold`` of an item's elements.  So among one more
    than that of the rarest elements of both items, there is a common one.
    """
    groups = rest.select("id", "component").distinct()
    members = elements.join(groups, "id").select("id", "component", F.explode("elements").alias("key"))
    counts = members.groupBy("key").agg(F.count("*").alias("n"), (F.min("component") != F.max("component")).alias("mixed"))
    ordered = members.join(counts, "key").groupBy("id", "component").agg(
        F.sort_array(F.collect_list(F.struct("n", "key", "mixed"))).alias("rarest")
    )
    needed = F.size("rarest") - F.ceil(F.size("rarest") * threshold - 1e-9).cast("int") + 1
    keyed = materialize(
        ordered.select("id", "component", F.inline(F.slice("rarest", 1, needed))).where("mixed").select("id", "component", "key"),
        "rarest-elements",
    )
    near = F.least(F.size("elements"), F.size("b_elements")) >= threshold * F.greatest(F.size("elements"), F.size("b_elements")) - 1e-9
    return _meetings(keyed, elements, near & (jaccard("elements", "b_elements") >= threshold))


def _long_links(rest: DataFrame, elements: DataFrame, threshold: float) -> DataFrame:
    """Links ``(a, b)`` between items of different groups, found by their keys.

    The items of a small key meet each other.  Items whose key has ``n`` items,
    ``FEW`` or more, meet if they also agree on one of many finer keys, each of
    several least hashes.  The larger ``n``, the more hashes make a finer key, so
    items of similarity ``threshold ** 2`` or less meet about ``n ** 1.5`` times
    and not ``n ** 2`` times.  Of two items that meet, first short sketches are
    compared, then the sets.  Either step misses a link with probability ``MISSED``.
    """
    level = F.floor(F.log("n") / math.log(FEW) + 1e-9).cast("int")
    placed = rest.select("id", "component", "key", level.alias("level"))
    few = placed.where("level = 0").select("id", "component", F.xxhash64("key").alias("key"))
    many = placed.where("level > 0").groupBy("id").agg(F.first("component").alias("component"), F.collect_set("level").alias("levels"))
    finer = many.join(elements, "id").select("id", "component", "levels", "elements").mapInArrow(
        lambda batches: _finer_keys(batches, threshold), "id long, component long, key long"
    )
    keyed = materialize(few.union(finer), "finer-keys")
    parts = [f"s{i}" for i in range(SKETCH_BITS // 64)]
    sketches = elements.select("id", "elements").mapInArrow(_sketches, "id long, " + ", ".join(f"{s} long" for s in parts))
    apart = sum((F.bit_count(F.col(s).bitwiseXOR(F.col("b_" + s))) for s in parts), F.lit(0))
    return _similar(_meetings(keyed, sketches, apart <= _most_apart(threshold)), elements, threshold)


def _meetings(keyed: DataFrame, details: DataFrame, alike: Column) -> DataFrame:
    """Pairs ``(a, b)`` of items ``(id, component, key)`` of different groups that share a key and are ``alike``.

    ``alike`` compares the columns of ``details``, which the second item has with the prefix ``b_``.
    """
    # Most items of a key are often in one group already: only the others look for partners.
    mixed = keyed.groupBy("key").agg(F.mode("component").alias("main"), F.count_distinct("component").alias("groups")).where("groups > 1")
    mixed = materialize(keyed.join(mixed.drop("groups"), "key").join(details, "id"), "mixed-keys")
    other = mixed.select("key", *(F.col(c).alias("b_" + c) for c in mixed.columns if c not in ("key", "main")))
    apart = F.expr("component != b_component and (b_component = main or id < b_id)")
    met = mixed.where("component != main").join(other, (mixed["key"] == other["key"]) & apart & alike)
    return met.select(F.least("id", "b_id").alias("a"), F.greatest("id", "b_id").alias("b")).distinct()


def finer_bands(level: int, threshold: float) -> tuple[int, int]:
    """Number of finer keys, and of least hashes in each, for keys of ``FEW ** level`` items or more."""
    rows = max(1, round(level * math.log(FEW) / (-2 * math.log(threshold))))
    return math.ceil(math.log(MISSED) / math.log(1 - threshold**rows)), rows


def _most_apart(threshold: float) -> int:
    """In how many bits the sketches of similar sets differ at most: each differs with half the chance of a least hash."""
    chance = (1 - threshold) / 2
    spread = math.sqrt(SKETCH_BITS * chance * (1 - chance))
    return math.ceil(SKETCH_BITS * chance - NormalDist().inv_cdf(MISSED) * spread)


class LeastHashes:
    """``count`` random hash functions; a set is known by its least value under each."""

    def __init__(self, count: int, seed: int):
        self.factor, self.start = np.random.default_rng(seed).integers(0, 2**32, (2, count), np.uint32)
        self.factor |= np.uint32(1)

    def of(self, members: np.ndarray) -> np.ndarray:
        least = np.full(len(self.start), 2**32 - 1, np.uint32)
        for at in range(0, len(members), 256):
            np.minimum(least, (members[at : at + 256, None] * self.factor + self.start).min(axis=0), out=least)
        return least


def _finer_keys(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """A row for each item and finer key, for each of the item's levels."""
    hashes = {}
    for batch in batches:
        for item, component, levels, members in zip(*(batch[c] for c in ("id", "component", "levels", "elements"))):
            for level in levels.as_py():
                bands, rows = finer_bands(level, threshold)
                if level not in hashes:
                    hashes[level] = LeastHashes(bands * rows, level)
                keys = mix(np.arange(bands) + (level << 32))
                for least in hashes[level].of(members.values.to_numpy().astype(np.uint32)).reshape(bands, rows).T:
                    keys = mix(keys + least)
                yield pa.record_batch(
                    [pa.repeat(item, bands), pa.repeat(component, bands), pa.array(keys.view(np.int64))],
                    names=["id", "component", "key"],
                )


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One bit of each of ``SKETCH_BITS`` least hashes, packed into longs."""
    hashes = LeastHashes(SKETCH_BITS, 0)
    for batch in batches:
        bits = [mix(hashes.of(members.values.to_numpy().astype(np.uint32))) & np.uint64(1) for members in batch["elements"]]
        if bits:
            packed = np.packbits(np.array(bits, np.uint8), axis=1).view(np.int64)
            yield pa.record_batch([batch["id"], *map(pa.array, packed.T.copy())], names=["id", *(f"s{i}" for i in range(packed.shape[1]))])


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``(a, b)`` links: ``(id, component)``, its least id.

    Alternates two steps until the links stay as they are: every item's larger
    neighbours, then its smaller ones, are linked to its least neighbour.  Each
    step is a grouped minimum and a join, so an item with very many links is
    split over tasks.
    """
    edges = materialize(
        links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"
    )
    state = _digest(edges)
    while state[0]:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = materialize(large, "links")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(small.union(least.select("u", "m")).distinct(), "links")
        before, state = state, _digest(edges)
        if state == before:
            break
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct()
    )


def _digest(edges: DataFrame) -> tuple[int, int]:
    """Count and order-free checksum, to see whether a step changed anything."""
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return int(row[0]), int(row[1] or 0)
