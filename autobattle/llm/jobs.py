"""Jobs that apply the corpus operators to whole tables of a folder."""

from __future__ import annotations

import hashlib
import math
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from autobattle.llm import fingerprints, lexical_search, mixing, near_duplicates, packing, quality, repeated_passages, topk, url_filter
from autobattle.session import materialize
from autobattle.sources.tables import read_table

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
GOOD_SCORE = 0.7
VECTOR_SCALE = 1024
NEIGHBOURS = 10


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page's URL by the rules, else by a model of labelled URLs."""
    model = url_filter.fit_url_model(url_filter.labelled_urls(spark))
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES, model, "page_id", "url")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, kept from training to measure models."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def quality_model(spark: SparkSession, tables_dir: str) -> quality.FactorisationMachine | None:
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", "quality")
    return quality.fit_quality_model(read_table(spark, tables_dir, "documents").select("doc_id", "text").join(labels, "doc_id"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality, marking those whose labels the model never saw."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality_model(spark, tables_dir))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def document_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(read_table(spark, tables_dir, "documents"))


def document_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage that an earlier kept copy makes superfluous."""
    return repeated_passages.repeated_passages(read_table(spark, tables_dir, "documents"))


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return packing.packed_documents(read_table(spark, tables_dir, "documents"), os.path.join(folder, "word_bpe_49k.json")).drop("ids")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = materialize(topk.whole_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", VECTOR_SCALE), "vectors")
    found = topk.nearest(vectors, vectors.where("id % 100 = 0"), NEIGHBOURS)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def search_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    items = read_table(spark, tables_dir, "benchmark").select(F.col("item_id").alias("query_id"), "text")
    return lexical_search.search(read_table(spark, tables_dir, "documents"), items).withColumnRenamed("query_id", "item_id")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def _in_id_order(docs: DataFrame) -> DataFrame:
    """``(part, borrowed, doc_id, text)``, sorted within tasks so that each document's next one follows it.

    Ids are cut into ranges, and texts move once, to their range.  Each range also
    borrows the first document of the next one; the last borrows the very first.
    """
    spark = docs.sparkSession
    ids = docs.select(F.col("doc_id").cast("double").alias("id"), "doc_id")
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = ids.approxQuantile("id", [i / ranges for i in range(1, ranges)], 0.2 / ranges)
    ranged = Bucketizer(splits=[-math.inf, *sorted(set(cuts or [0.0])), math.inf], inputCol="id", outputCol="range")
    first = {r["range"]: r["id"] for r in ranged.transform(ids).groupBy("range").agg(F.min("doc_id").alias("id")).collect()}
    order = sorted(first)
    before = spark.createDataFrame(
        [(first[r], int(order[i - 1])) for i, r in enumerate(order)], "first long, range_before int"
    )  # one row per range
    texts = ranged.transform(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("doc_id").cast("double").alias("id")))
    own = texts.select(F.col("range").cast("int").alias("part"), F.lit(0).alias("borrowed"), "doc_id", "text")
    edges = texts.where(F.col("doc_id").isin(list(first.values()))).join(F.broadcast(before), F.col("doc_id") == F.col("first"))
    edges = edges.select(F.col("range_before").alias("part"), F.lit(1).alias("borrowed"), "doc_id", "text")
    return own.union(edges).repartition("part").sortWithinPartitions("part", "borrowed", "doc_id")


def compare_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every text and an edited copy, whose second half is the start of the next document.

    ``near_edited`` and ``near_next`` say how like a text's fingerprint is to its
    edited copy's and to the next document's.  Rows without an id have no next one and are left out.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text").where(F.col("doc_id").isNotNull())
    rarity = fingerprints.entropy_rarity(docs)

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for whole in batches:
            for at in range(0, len(whole), 200):
                batch = whole.iloc[at : at + 200]
                rows = batch.assign(fingerprint=fingerprints.fingerprints(batch["text"].tolist(), rarity))
                rows = rows if last is None else pd.concat([last, rows], ignore_index=True)
                last = rows.tail(1)
                after = rows.shift(-1)
                paired = ((rows["part"] == after["part"]) & (rows["borrowed"] == 0)).to_numpy()
                rows, after = rows[paired], after[paired]
                edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(rows["text"], after["text"])]
                digests = fingerprints.fingerprints(edited, rarity)
                yield pd.DataFrame({
                    "doc_id": rows["doc_id"].to_numpy(), "n_chars": [len(t) for t in rows["text"]],
                    "edited_sha256": [hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited],
                    "fingerprint": rows["fingerprint"].to_numpy(), "edited_fingerprint": digests,
                    "near_edited": list(map(fingerprints.likeness, rows["fingerprint"], digests)),
                    "near_next": list(map(fingerprints.likeness, rows["fingerprint"], after["fingerprint"])),
                })

    return _in_id_order(docs).mapInPandas(
        compared,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )
