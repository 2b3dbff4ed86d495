"""The jobs over whole tables on small tables with odd rows."""

import datetime as dt
import hashlib
import zlib

import pytest

from autobattle.llm import jobs, revisits, topk

# Made-up documents; one has no id, one no text.
TEXTS = {5: "first text of all", 2: None, 9: "é" * 7 + " tail", 11: "", 30: "short", 31: "a longer text than the one before it, by far"}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = [(i, t, "en", "a") for i, t in TEXTS.items()] + [(None, "text without an id", None, None)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, i % 2) for i in TEXTS] + [(None, 1), (31, None)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_edited_texts_borrow_from_the_next_document(spark, tables):
    ids = sorted(TEXTS)
    want = {}
    for i, following in zip(ids, [*ids[1:], ids[0]]):
        text, after = TEXTS[i] or "", TEXTS[following] or ""
        edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        want[i] = (len(text), hashlib.sha256(edited.encode()).hexdigest())
    rows = jobs.compare_fingerprints(spark, tables).collect()
    assert len(rows) == len(want) and {r.doc_id: (r.n_chars, r.edited_sha256) for r in rows} == want
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows)


def test_every_document_is_scored_and_a_quarter_held_out(spark, tables):
    rows = jobs.score_documents(spark, tables).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in rows) == sorted([(False, i) for i in TEXTS] + [(True, 0)])
    for r in rows:
        assert r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7)


def test_mix_puts_its_own_columns_first(spark, tables):
    mixed = jobs.mix_documents(spark, tables)
    assert mixed.columns[:5] == ["doc_id", "size", "source_size", "target", "taken"]
    assert mixed.count() == len(TEXTS) + 1


def test_empty_vectors_take_no_part(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, []), (3, [0.5, 0.5])], "id long, x array<double>")
    vectors = topk.whole_vectors(table, "id", "x", 2)
    assert [(r.query_id, r.id, r.score) for r in topk.nearest(vectors, vectors.where("id = 1"), 5).collect()] == [(1, 3, 6)]


def test_repeated_later_responses_answer_no_revisit(spark):
    def day(n):
        return dt.datetime(2026, 1, n)

    rows = [(1, "http://a.org/", day(3), 304, {}), *[(2, "http://a.org/", day(5), 200, {"ETag": "v"})] * 2, (3, "http://a.org/", day(6), 304, {"ETag": "x", "etag": "v"})]
    captures = spark.createDataFrame(rows, "record_id bigint, url string, captured_at timestamp, status int, headers map<string,string>")
    found = {r.record_id: (r.response_id, r.state, [tuple(h) for h in r.headers]) for r in revisits.resolve_revisits(captures.repartition(4)).collect()}
    assert found == {1: (None, "missing", []), 3: (2, "resolved", [("etag", "v")])}
