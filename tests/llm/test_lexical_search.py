"""Word search against a plain restatement of the score, and the sharing of sums."""

import math
import random
import re
from collections import Counter

import numpy as np

from autobattle.llm import jobs
from autobattle.llm.lexical_search import search, share_sums, words_of
from autobattle.sources.tables import read_table


def best_by_hand(docs, queries, k=10):
    counted = [(i, Counter(words_of(t))) for i, t in docs]
    lengths = [sum(c.values()) for _, c in counted]
    n_docs, n_words = sum(n > 0 for n in lengths), sum(lengths)
    held = Counter(w for _, c in counted for w in c)
    rows = set()
    for query, text in queries:
        scores = []
        for (i, c), n in zip(counted, lengths):
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1)))
                * (1_000_000_000 * c[w] // (1000 * c[w] + 8 * (10 + 90 * n * n_docs // n_words)))
                for w in set(words_of(text)) if c[w]
            )
            if score > 0:
                scores.append((-score, i))
        rows |= {(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return rows


def test_words_lower_only_ascii():
    assert words_of("Été, ÉTÉ x_Y2 Z") == ["Été", "ÉtÉ", "x", "y2 z"]
    assert words_of(None) == words_of("") == words_of(" ,.\n") == []


def test_words_are_runs_of_letters_digits_and_all_outside_ascii():
    rng = random.Random(5)
    letters = [*map(chr, range(128)), *"\x85\xa0İßΣ\u2003\u2028\ud800\U0001f600"]
    text = "".join(rng.choices(letters, k=20_000))
    lowered = "".join(c.lower() if c.isascii() else c for c in text)
    assert words_of(text) == re.findall(r"(?:[a-z0-9]|[^\x00-\x7f])+", lowered)


def test_shared_sums_equal_plain_ones_with_fewer_additions():
    rng = random.Random(2)
    queries = [set(rng.sample(range(30), 12)) for _ in range(40)] + [set(range(12)), set(range(12)), {29}]
    plan = share_sums(queries, 30)
    scores = np.array([[rng.randrange(10**12) for _ in range(7)] for _ in range(30)])
    assert (plan.sums(scores) == np.stack([scores[sorted(q)].sum(axis=0) for q in queries])).all()
    assert plan.additions() < 0.7 * sum(len(q) - 1 for q in queries)


def test_search_equals_scores_by_hand(spark):
    rng = random.Random(3)
    words = ["ash", "Bo", "cy", "drake", "Élan", "fern", "g7"]
    docs = [(i, " ".join(rng.choices(words, range(7, 0, -1), k=rng.choice([1, 5, 40])))) for i in range(300)]
    docs += [(400, None), (401, ""), (402, "bo " * 100_000), (403, "fern"), (404, "fern"), (403, "fern")]
    queries = [(1, "fern BO"), (2, "Élan g7 ash cy"), (3, "unknown"), (4, None), (5, "fern")]
    table = spark.createDataFrame([*[(i, t, 0, "x") for i, t in docs], (None, "fern", 0, "x")], "doc_id long, text string, score long, words string")
    asked = spark.createDataFrame([*queries, (None, "fern")], "query_id long, text string")
    got = [tuple(r) for r in search(table, asked).collect()]
    assert len(got) == len(set(got)) and set(got) == best_by_hand(docs, queries)
    assert search(table.limit(0), asked).collect() == []
    assert search(table, asked.limit(0)).collect() == []


def test_benchmark_items_find_their_documents(spark, tiny_dir):
    docs, items = (read_table(spark, tiny_dir, t) for t in ("documents", "benchmark"))
    want = best_by_hand([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert {tuple(r) for r in jobs.search_benchmark(spark, tiny_dir).collect()} == want
