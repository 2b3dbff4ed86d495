"""Ranked word search for many queries at once, sharing work between them.

Queries have words in common.  Before any document is scored, pairs of words
(and of earlier pairs) that several queries hold are merged, the most shared
first.  The merges form a graph: each one is a partial score that every query
above it uses.  For a batch of documents each partial score is added up once,
and a query's score is the sum of the few nodes that cover its words.

Two passes read the documents.  The first counts words, and stores for each
document its length and the counts of words that some query holds.  The second
scores from these stored counts.  Each task keeps the best documents of every
query, so that only those are shuffled.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from autobattle.session import materialize

# A word: letters and digits, and everything outside ASCII.  Each byte of a UTF-8 text in lower case, or a space between words.
LOWER_OR_SPACE = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else ord(" ") for b in range(256))
# Queries scored in one pass over the documents; their words are sent to every task.
QUERY_BLOCK = 2048
# Words of a query that may enter shared sets, the most shared first.  Others are added singly.
SHARED_WORDS = 64
# Numbers held at once for the partial scores of a batch of documents.
CELLS = 4_000_000


def words_of(text: str | None) -> list[str]:
    """The words of a text; only A-Z are lower-cased."""
    # Bytes are translated many times faster than the characters of a text that is not all ASCII.
    spaced = (text or "").encode("utf-8", "surrogatepass").translate(LOWER_OR_SPACE).decode("utf-8", "surrogatepass")
    return [word for word in spaced.split(" ") if word]


@dataclass(frozen=True)
class SharingPlan:
    """How the scores of words add up to those of queries.

    Nodes ``0 .. words - 1`` are words.  ``levels`` holds ``(left, right)``
    arrays of earlier nodes whose sums are the next nodes, level by level.
    ``covers`` holds each query's nodes, which cover each of its words once.
    """

    words: int
    levels: list[tuple[np.ndarray, np.ndarray]]
    covers: list[np.ndarray]

    @property
    def nodes(self) -> int:
        return self.words + sum(len(left) for left, _ in self.levels)

    def additions(self) -> int:
        """Additions that one document costs."""
        return self.nodes - self.words + sum(len(c) - 1 for c in self.covers if len(c))

    def sums(self, scores: np.ndarray) -> np.ndarray:
        """Query scores ``(queries, documents)`` from word scores ``(words, documents)``."""
        nodes = np.empty((self.nodes, scores.shape[1]), np.int64)
        nodes[: self.words] = scores
        at = self.words
        for left, right in self.levels:
            np.add(nodes[left], nodes[right], out=nodes[at : at + len(left)])
            at += len(left)
        return np.stack([nodes[c].sum(axis=0) for c in self.covers])


def share_sums(queries: list[set[int]], words: int) -> SharingPlan:
    """Merge the pair of nodes that most queries hold, until no two queries share one."""
    held = Counter(w for q in queries for w in q)
    covers = [set(q) for q in queries]
    open_nodes = [set(heapq.nsmallest(SHARED_WORDS, (w for w in q if held[w] > 1), key=lambda w: (-held[w], w))) for q in queries]
    users: dict[tuple[int, int], set[int]] = defaultdict(set)
    for i, nodes in enumerate(open_nodes):
        for pair in combinations(sorted(nodes), 2):
            users[pair].add(i)
    queue = [(-len(who), pair) for pair, who in users.items() if len(who) > 1]
    heapq.heapify(queue)
    merged: list[tuple[int, int]] = []
    while queue:
        count, pair = heapq.heappop(queue)
        who = users.get(pair, set())
        if len(who) != -count:  # other merges took some of its users
            if len(who) > 1:
                heapq.heappush(queue, (-len(who), pair))
            continue
        node = words + len(merged)
        merged.append(pair)
        grown = set()
        for i in sorted(who):
            for old in pair:
                open_nodes[i].discard(old)
                covers[i].discard(old)
                for other in open_nodes[i]:
                    users[min(old, other), max(old, other)].discard(i)
            for other in open_nodes[i]:
                users[other, node].add(i)
                grown.add((other, node))
            open_nodes[i].add(node)
            covers[i].add(node)
        del users[pair]
        for new in grown:
            if len(users[new]) > 1:
                heapq.heappush(queue, (-len(users[new]), new))

    level = dict.fromkeys(range(words), 0)
    for i, (left, right) in enumerate(merged):
        level[words + i] = 1 + max(level[left], level[right])
    order = sorted(range(words, words + len(merged)), key=lambda n: (level[n], n))
    place = dict(zip(order, range(words, words + len(merged)))) | {w: w for w in range(words)}
    by_level = defaultdict(list)
    for n in order:
        by_level[level[n]].append([place[m] for m in merged[n - words]])
    levels = [tuple(np.array(by_level[k], np.int64).T) for k in sorted(by_level)]
    return SharingPlan(words, levels, [np.array(sorted(place[n] for n in c), np.int64) for c in covers])


def _count_words(docs: DataFrame, vocabulary: dict[str, int]) -> DataFrame:
    """``(doc_id, n, words, counts)``: a document's length and its counts of known words."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths, words, counts = [], [], []
            for text in batch["text"]:
                found = words_of(text)
                known = Counter(map(vocabulary.get, found))
                known.pop(None, None)
                lengths.append(len(found))
                words.append(list(known))
                counts.append(list(known.values()))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n": lengths, "words": words, "counts": counts})

    return docs.mapInPandas(count, "doc_id long, n long, words array<int>, counts array<long>")


class _Best:
    """The ``k`` best documents of each query so far."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = np.zeros((queries, k), np.int64)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        # A document that only equals the last place may still have the smaller id.
        better = (scores >= self.scores[:, -1:]) & (scores > 0)
        for q in np.flatnonzero(better.any(axis=1)):
            new = better[q]
            s, i = np.concatenate([self.scores[q], scores[q, new]]), np.concatenate([self.ids[q], ids[new]])
            top = np.lexsort((i, -s))[: self.k]
            self.scores[q], self.ids[q] = s[top], i[top]

    def rows(self, query_ids: np.ndarray) -> pd.DataFrame:
        q, place = np.nonzero(self.scores)
        return pd.DataFrame({"query_id": query_ids[q], "doc_id": self.ids[q, place], "score": self.scores[q, place]})


def _search_block(docs: DataFrame, queries: dict[int, set[str]], k: int) -> DataFrame:
    vocabulary = {w: i for i, w in enumerate(sorted(set().union(*queries.values())))}
    counted = materialize(_count_words(docs, vocabulary), "word-counts")
    totals = counted.agg(F.count(F.when(F.col("n") > 0, 1)).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
    held = counted.select(F.explode("words").alias("word")).groupBy("word").count().collect()  # one row per word of a query
    df = np.zeros(len(vocabulary), np.int64)
    for r in held:
        df[r["word"]] = r["count"]
    weights = np.array([math.floor(1000 * math.log((2 * totals["docs"] + 2) / (2 * int(d) + 1))) for d in df], np.int64)
    plan = share_sums([{vocabulary[w] for w in q} for q in queries.values()], len(vocabulary))
    query_ids = np.array(list(queries), np.int64)
    n_docs, n_words = int(totals["docs"]), int(totals["words"])
    rows = max(1, CELLS // (plan.nodes + len(queries)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = _Best(len(query_ids), k)
        for whole in batches:
            whole = whole[whole["words"].map(len) > 0]
            for at in range(0, len(whole), rows):
                batch = whole.iloc[at : at + rows]
                word = np.concatenate(batch["words"].to_numpy())
                tf = np.concatenate(batch["counts"].to_numpy())
                doc = np.repeat(np.arange(len(batch)), batch["words"].map(len))
                length = 10 + 90 * batch["n"].to_numpy() * n_docs // n_words
                scores = np.zeros((plan.words, len(batch)), np.int64)
                scores[word, doc] = weights[word] * (1_000_000_000 * tf // (1000 * tf + 8 * length[doc]))
                best.add(plan.sums(scores), batch["doc_id"].to_numpy())
        yield best.rows(query_ids)

    return counted.mapInPandas(score, "query_id long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Each query's ``k`` best documents: ``(query_id, rank, doc_id, score)``.

    ``docs`` has ``(doc_id long, text)`` and ``queries`` has ``(query_id long, text)``;
    other columns are ignored.  A word's weight grows with its rarity, its
    count in a document saturates, and long documents are damped (BM25 with
    k1 = 0.8 and b = 0.9, in whole numbers so that sums don't depend on order).

    Only documents that score above 0 are returned, ties by the smaller id.
    Null and empty texts hold no words.  Rows with a null id are left out.
    Every other row of ``docs`` counts as a document, repeated ones too.
    Query rows of one id are one query with the words of all of them.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Queries are handled in blocks: no task and not the driver ever holds more than one block.
    ids = queries.where(F.col("query_id").isNotNull() & F.col("text").isNotNull()).select(F.col("query_id").cast("long").alias("query_id"), "text")
    last, found = None, None
    while True:
        later = ids if last is None else ids.where(F.col("query_id") > last)
        block = [r["query_id"] for r in later.select("query_id").distinct().orderBy("query_id").limit(QUERY_BLOCK).collect()]
        if not block:
            break
        last = block[-1]
        words: dict[int, set[str]] = defaultdict(set)
        for r in later.where(F.col("query_id") <= last).toLocalIterator():
            words[r["query_id"]].update(words_of(r["text"]))
        asked = {i: w for i, w in sorted(words.items()) if w}
        if asked:
            part = _search_block(docs, asked, k)
            found = part if found is None else found.union(part)
    if found is None:
        return docs.sparkSession.createDataFrame([], "query_id long, rank int, doc_id long, score long")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return found.select("query_id", F.row_number().over(by_score).alias("rank"), "doc_id", "score").where(F.col("rank") <= k)
