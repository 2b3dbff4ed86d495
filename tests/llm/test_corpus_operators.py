"""Corpus operators on small rows, odd ones included, against plain restatements."""

import datetime as dt
import gc
import os
import random
import weakref
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from autobattle.llm import fingerprints, licenses, linking, mixing, near_duplicates, packing, quality, repeated_passages, revisits, topk, url_filter
from autobattle.llm.marks import among
from autobattle.llm.words import mix

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
# The extra columns have names that the operators use themselves.
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, size string, key string, score string"


def made_up_text(seed, words=60):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    base = made_up_text(1)
    words = base.split()
    texts = [
        base, base, " ".join([*words[:-1], "changed"]), made_up_text(2), "", None, "one two", "word " * 30_000,
        made_up_text(3) + "\n" + made_up_text(9, 55), "start " + made_up_text(9, 55) + " end " + made_up_text(4), "one two",
    ]
    rows = [(i, t, None, None if i % 4 == 3 else f"s{i % 3}", None, "x", None, "k", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_near_duplicate_classes(spark, docs):
    found = {r.doc_id: r.duplicate_class for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 9, 10: 6}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 5, 6, 7, 8, 9]


def test_classes_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(8)
    sets = {}
    for i in range(300):  # copies of 3 absent originals, each pair near the threshold
        whole = np.arange(100) + 1000 * (i % 3)
        whole[rng.choice(100, 6 + i % 3, replace=False)] = rng.integers(10_000, 10**9, 6 + i % 3)
        sets[i] = {int(x) for x in whole}
    keys = [(k, i) for i in sets for k in {i % 7, 7 + i % 2}]
    elements = spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], "id bigint, elements array<int>")
    shared = linking.shared_keys(spark.createDataFrame(keys, "key bigint, id bigint"))
    found = {r.id: r.component for r in linking.similar_classes(shared, elements, 0.8).collect()}
    least = {i: i for i in sets}
    for _ in sets:
        before = dict(least)
        for a in sets:
            for b in range(a):
                if (a % 7 == b % 7 or a % 2 == b % 2) and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
        if before == least:
            break
    assert {i: found.get(i, i) for i in sets} == least
    assert 3 < len(set(least.values())) < 250


def test_dart_signatures_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(5)
    shared, left, right = (rng.integers(0, 2**63, n).astype(np.uint64) for n in (600, 200, 200))
    a, b = np.concatenate([shared, left]), np.concatenate([shared, right])
    found = near_duplicates.dart_signatures(np.concatenate([a, b]), np.array([0, 800, 1600]), 2000)
    assert abs((found[0] == found[1]).mean() - 0.6) < 0.05


def test_dart_signatures_keep_the_earliest_dart_of_each_coordinate(monkeypatch):
    rng = np.random.default_rng(6)
    sizes, coordinates = [1, 0, 3, 200, 1, 6000], 24
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    regions = rng.integers(0, 2**63, offsets[-1]).astype(np.uint64)
    calls = []
    monkeypatch.setattr(near_duplicates, "mix", lambda values: calls.append(len(values)) or mix(values))
    found = near_duplicates.dart_signatures(regions, offsets, coordinates)
    assert len(calls) < 100  # the single regions alone get hundreds of darts
    for size, start, signature in zip(sizes, offsets, found):
        earliest = {}
        for region in regions[start : start + size]:
            darts = mix(region + np.arange(1, 4000 // size + 20, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
            spots = mix(darts ^ np.uint64(0xA0761D6478BD642F)) % np.uint64(coordinates)
            for time, dart, spot in zip(np.cumsum(-np.log1p((darts >> np.uint64(11)) * -(2.0**-53))), darts, spots):
                earliest[int(spot)] = min(earliest.get(int(spot), (np.inf, 0)), (time, dart))
        assert list(signature) == ([earliest[i][1] for i in range(coordinates)] if size else [0] * coordinates)


def test_repeated_passages_are_left_once(spark, docs):
    passages = repeated_passages.repeated_passages(docs)
    pairs = {(r.doc_id, r.kept_id) for r in passages.collect()}
    assert {8, 9} in [set(p) for p in pairs]
    assert not {3, 4, 5, 6, 10} & {d for d, _ in pairs}
    cut = repeated_passages.remove_passages(docs, passages)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    passage = " ".join(made_up_text(9, 55).split()[15:40])
    assert sum(passage in (r.text or "") for r in cut.collect()) == 1


def test_a_repeated_row_keeps_its_text_once(spark):
    text = made_up_text(20)
    rows = spark.createDataFrame([(1, text), (1, text), (2, made_up_text(21)), (None, text), (None, text)], "doc_id bigint, text string")
    passages = repeated_passages.repeated_passages(rows)
    assert passages.count() == 0
    assert [r.text for r in repeated_passages.remove_passages(rows, passages).where("doc_id = 1").collect()] == [text, text]
    kept = near_duplicates.drop_near_duplicates(rows)
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "2", "None", "None"]


def test_packing_fills_sequences_without_gaps(spark, docs):
    pieces = packing.token_pieces(docs, TOKENIZER, capacity=64, with_ids=True)
    from tokenizers import Tokenizer

    tokenizer, ids = Tokenizer.from_file(TOKENIZER), defaultdict(list)
    for r in pieces.orderBy("doc_id", "piece").collect():
        assert r.start == len(ids[r.doc_id])
        ids[r.doc_id] += r.ids
    assert ids == {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1] for r in docs.collect()}
    places = defaultdict(list)
    for r in packing.packed_documents(docs, TOKENIZER, capacity=64).collect():
        assert r.ids == ids[r.doc_id][r.start : r.start + r.length]
        places[r.sequence_id].append((r.offset, r.length))
    for rows in places.values():
        end = 0
        for offset, length in sorted(rows):
            assert offset == end
            end += length
        assert end <= 64


def test_no_task_cuts_passages_with_two_python_workers(spark, docs):
    passages = spark.createDataFrame([(0, 1, 2)], "doc_id long, first_word int, words int")
    cut = repeated_passages.remove_passages(docs, passages)
    plan = cut._jdf.queryExecution().sparkPlan().toString()
    above, below = plan.index("BatchEvalPython"), plan.index("ArrowEvalPython")
    assert above < plan.index("SortMergeJoin") < below
    assert "Broadcast" not in plan
    texts = {r.doc_id: r.text for r in cut.collect()}
    words = made_up_text(1).split()
    assert texts == {r.doc_id: r.text for r in docs.collect()} | {0: words[0] + "  " + " ".join(words[3:])}


def test_the_memory_of_an_encoder_is_free_once_it_is_not_used():
    with open(TOKENIZER, encoding="utf-8") as f:
        encoder = packing.WordEncoder(f.read())
    assert encoder.encode("some words, some more")
    gc.disable()  # workers live on between tasks, and may not collect garbage for long
    try:
        words = weakref.ref(encoder.words)
        del encoder
        assert words() is None
    finally:
        gc.enable()


def test_packing_plan_uses_every_piece_once():
    counts = {4096: 3, 4000: 5, 96: 2, 50: 3, 46: 3, 700: 1000, 1: 7}
    used = Counter()
    for pattern, times in packing.packing_plan(counts):
        assert sum(k * n for k, n in pattern.items()) <= 4096
        used.update({k: n * times for k, n in pattern.items()})
    assert used == counts


def test_mix_meets_its_targets_and_agrees_with_itself(spark, docs):
    rows = mixing.mix_sources(docs).collect()
    sizes, taken, target = Counter(), Counter(), {}
    sources = {r.doc_id: r.source for r in docs.collect()}
    for r in rows:
        sizes[sources[r.doc_id]] += r.size
        taken[sources[r.doc_id]] += r.taken
        target[sources[r.doc_id]] = r.target
        assert r.taken <= 2 * r.size
    assert abs(sum(target.values()) - 1.5 * sum(sizes.values())) < 1
    assert all(target[s] <= 2 * sizes[s] + 1e-6 for s in sizes)
    assert sorted(map(tuple, mixing.mix_sources(docs).collect())) == sorted(map(tuple, rows))
    assert mixing.mixed_documents(docs).count() == sum(r.copies for r in rows)


def test_fingerprints_tell_likeness():
    texts = [made_up_text(1, 300), made_up_text(1, 150) + " " + made_up_text(2, 150), made_up_text(3, 300), "", None, "a", "x" * 50_000]
    rarity = np.arange(fingerprints.LEVELS)[::-1].copy()
    found = fingerprints.fingerprints(texts, rarity)
    assert found == [fingerprints.fingerprints([t], rarity)[0] for t in texts]
    near = fingerprints.likeness
    assert near(found[0], found[0]) == 1 and near(found[3], found[4]) == 1 and near(found[0], found[3]) == 0
    assert near(found[0], found[1]) > 0.3 > near(found[0], found[2])


def test_quality_model_learns_and_pairs_sum_in_linear_time(spark):
    good = [made_up_text(i, 40) for i in range(150)]
    bad = [made_up_text(i, 40).upper().replace(" ", "!! ") for i in range(150)]
    rows = spark.createDataFrame([(t, 1) for t in good[:100]] + [(t, 0) for t in bad[:100]] + [(None, None)], "text string, quality int")
    model = quality.fit_quality_model(rows)
    held = quality.score_quality(spark.createDataFrame([(t,) for t in good[100:] + bad[100:]] + [(None,), ("",)], "text string"), model)
    scores = {r.text: r.score for r in held.collect()}
    assert all(scores[t] > 0.5 for t in good[100:]) and all(scores[t] < 0.5 for t in bad[100:]) and scores[None] == scores[""]
    x = quality.Features([good[0]])
    v = model.v[x.index] * x.value[:, None]
    pairs = sum(float(v[i] @ v[j]) for i in range(len(v)) for j in range(i))
    total = 1 / (1 + np.exp(-(model.b + float(model.w[x.index] @ x.value) + pairs)))
    assert abs(total - model.probability(x)[0]) < 1e-3
    assert quality.fit_quality_model(rows.limit(0)) is None


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=40)]) for i in range(300)] + [(400, None), (401, [None] * 40), (402, [float("nan")] * 40)]
    rows[7] = (7, rows[8][1])
    vectors = topk.whole_vectors(spark.createDataFrame(rows, "v bigint, x array<float>"), "v", "x", 1024).cache()
    found = {(r.query_id, r["rank"]): (r.id, r.score) for r in topk.nearest(vectors, vectors.where("id % 50 = 0"), 5).collect()}
    whole = {r.id: np.array(r.vector) for r in vectors.collect()}
    assert len(whole) == 300
    for q in range(0, 300, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        assert [found[q, n + 1] for n in range(5)] == [(i, -s) for s, i in best]


def test_repeated_vectors_take_one_place(spark):
    rows = [(i, [i, 1]) for i in range(9)]
    vectors = spark.createDataFrame(rows + rows[:5] + [(8, [7, 9])], "id bigint, vector array<bigint>")
    found = topk.nearest(vectors, vectors.where("id < 2"), 4).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r["rank"], r.id, r.score) for r in found] == [
        (0, 1, 8, 9), (0, 2, 1, 1), (0, 3, 2, 1), (0, 4, 3, 1), (1, 1, 8, 16), (1, 2, 7, 8), (1, 3, 6, 7), (1, 4, 5, 6),
    ]


def test_url_rules_and_parts(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    rows = ["http://A.example.NET/en/1?q", "https://b.net/x#y", "http://example.net", "http://casino-king.example.org/play", None, "no url"]
    urls = spark.createDataFrame(list(enumerate(rows)), "page_id bigint, url string")
    model = url_filter.fit_url_model(url_filter.labelled_urls(spark))
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(urls, rules, model, "page_id", "url").collect()}
    assert found[0] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert found[1] == ("b.net", "/x", "net/", "block")
    assert found[2][:3] == ("example.net", "", None)
    assert found[3][2:] == (None, "block")
    assert found[4][:3] == found[5][:3] == ("", "", None)


def test_licenses_are_stated_or_inherited(spark):
    files = spark.createDataFrame([
        ("a/LICENSE", "Text.\nReleased under the MIT License."), ("a/b/c/x.txt", "plain words"), ("a/b/y.txt", "Licensed under the Apache License, Version 2.0."),
        ("z/x.txt", "this is the version of a work"), ("q.txt", None), (None, "x"),
    ], "path string, text string")
    found = {r.path: (r.license, r.stated_in) for r in licenses.file_licenses(files).collect()}
    assert found == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/b/c/x.txt": ("MIT", "a/LICENSE"), "a/b/y.txt": ("Apache-2.0", "a/b/y.txt"),
        "z/x.txt": (None, None), "q.txt": (None, None), None: (None, None),
    }


def test_revisits_take_the_latest_earlier_response(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    rows = [
        (1, "http://www.a.org/x?b=1&a=2", day(1), 200, {"ETag": "v1", "Content-Type": "text/html", "Date": "1"}),
        (2, "https://A.org/x/?a=2&b=1&utm_source=z#t", day(3), 304, {"etag": "W/v1", "Content-Type": "no", "Date": "3"}),
        (3, "http://a.org/x?a=2&b=1", day(3), 200, {"ETag": "v2"}), (4, "http://a.org/x?a=2&b=1", day(4), 304, {"ETag": "v1"}),
        (5, "http://b.org/", day(4), 304, None), (6, None, day(4), 304, {}), (7, "http://a.org/x", None, 304, {}),
    ]
    captures = spark.createDataFrame(rows, "record_id bigint, url string, captured_at timestamp, status int, headers map<string,string>")
    found = {r.record_id: r for r in revisits.resolve_revisits(captures).collect()}
    assert {i: (r.response_id, r.state) for i, r in found.items()} == {
        2: (1, "resolved"), 4: (3, "changed"), 5: (None, "missing"), 6: (None, "missing"), 7: (None, "missing"),
    }
    assert dict(found[2].headers) == {"content-type": "text/html", "date": "3", "etag": "W/v1"}


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    assert near_duplicates.near_duplicate_classes(none).count() == 0
    assert repeated_passages.repeated_passages(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert packing.packed_documents(none, TOKENIZER).count() == 0


def test_large_groups_need_few_comparisons_and_lose_no_link(spark, monkeypatch):
    """One key holds many sets of similarity 0.6 or so, and a few pairs of similar ones."""
    compared = []

    def similar(pairs, elements, threshold):
        compared.append(pairs.count())
        return exact(pairs, elements, threshold)

    exact = linking._similar
    monkeypatch.setattr(linking, "_similar", similar)
    draw = random.Random(5)
    for n in (100, 500):
        sets = [[x if draw.random() < 0.77 else 1000 * (i + 1) + x for x in range(150)] for i in range(n)]
        sets += [[-x - 1 if x % 15 == 0 else y for x, y in enumerate(s)] for s in sets[:20]]
        elements = spark.createDataFrame([(i, [hash((x, 7)) % 2**31 for x in s]) for i, s in enumerate(sets)], "id long, elements array<int>")
        rest = elements.select(F.lit(1).alias("key"), "id", F.lit(len(sets)).alias("n"), F.col("id").alias("component"))
        links = {(r.a, r.b) for r in linking._remaining_links(rest, elements, 0.8).collect()}
        assert links == {(i, n + i) for i in range(20)}
    assert compared[1] < 5 * max(compared[0], 20)


def test_short_sets_of_a_large_group_need_few_keys(spark, monkeypatch):
    """5,000 sets of nine share one key and one element; twenty pairs of them are similar."""
    stored = []

    def materialize(df, name):
        out = write(df, name)
        stored.append(out.count())
        return out

    write = linking.materialize
    monkeypatch.setattr(linking, "materialize", materialize)
    n = 5000
    sets = [[0, *range(8 * i + 1, 8 * i + 9)] for i in range(n)]
    sets += [[*s[:8], -s[8]] for s in sets[:20]]
    elements = spark.createDataFrame(list(enumerate(sets)), "id long, elements array<int>")
    rest = elements.select(F.lit(1).alias("key"), "id", F.lit(len(sets)).alias("n"), F.col("id").alias("component"))
    assert {(r.a, r.b) for r in linking._remaining_links(rest, elements, 0.8).collect()} == {(i, n + i) for i in range(20)}
    assert sum(stored) < 10 * n


def test_near_copies_of_short_passages_are_found_whole(spark):
    """55 made-up words, repeated in another document with one of them changed."""
    rows = []
    for i in range(150):
        passage = made_up_text(1000 + i, 55).split()
        changed = [*passage]
        changed[(7 * i) % 55] = "changed"
        rows += [(2 * i, " ".join([made_up_text(3000 + i, 40), *passage, made_up_text(4000 + i, 40)]))]
        rows += [(2 * i + 1, " ".join([made_up_text(5000 + i, 30), *changed, made_up_text(6000 + i, 30)]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_passages.repeated_passages(docs).collect()
    cut, outside = defaultdict(int), 0
    for r in found:
        start = 30 if r.doc_id % 2 else 40
        inside = min(r.first_word + r.words, start + 55) - max(r.first_word, start)
        cut[r.doc_id // 2] += inside
        outside += r.words - inside
    assert len(cut) >= 0.9 * 150
    assert sum(cut.values()) >= 0.9 * 150 * 55
    assert outside < 0.01 * 150 * 55  # a similar paragraph can start a word or two early


def test_passages_grow_over_few_changes_only():
    assert repeated_passages.common_words([1, 2, 3, 9, 4, 5, 6, 7], [1, 2, 3, 8, 4, 5, 6, 7, 0]) == [(3, 0), (8, 1)]
    assert repeated_passages.common_words([9, 4, 5, 6, 7], [4, 5, 6, 7]) == [(0, 0), (5, 1)]
    assert repeated_passages.common_words([], [1]) == [(0, 0)]
    assert repeated_passages.still_similar(55, 1, 0.8) and not repeated_passages.still_similar(40, 1, 0.8)


def test_a_bitmap_of_ids_leaves_out_most_other_rows(spark):
    wanted = spark.createDataFrame([(i * 97,) for i in range(20)], "id bigint")
    found = spark.range(5000).withColumnRenamed("id", "doc_id").where(among("doc_id", wanted, 2**20))
    ids = {r.doc_id for r in found.collect()}
    assert {i * 97 for i in range(20)} <= ids and len(ids) < 40
