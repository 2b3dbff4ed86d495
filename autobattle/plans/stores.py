"""Maintenance jobs that write tables: upserts, incremental statistics, refreshes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from autobattle.operators import boards as board_ops
from autobattle.operators.documents import boards_of, parse_documents
from autobattle.session import materialize, new_work_path
from autobattle.sources.table_store import TableStore, day_batches
from autobattle.sources.tables import read_table

DOCUMENT_STORE_SCHEMA = "region string, match_id string, fetched_at timestamp, first_fetched_at timestamp, landings bigint"
TEXTS_SCHEMA = "region string, match_id string, fetched_at timestamp, value string"
SUMMONER_STORE_SCHEMA = (
    "region string, puuid string, summoner_id string, name string, summoner_level int, "
    "revision_date timestamp, fetched_at timestamp, name_fetched_at timestamp, fetches bigint"
)
UNIT_STATS_SCHEMA = "character string, rarity int, tier int, placement_sum bigint, n bigint, avg_placement double"
COUNTED_BOARDS_SCHEMA = "match_id string, placement int, units array<struct<character_id:string,rarity:int,tier:int>>"

# Digests of the landed rows that a store has taken in.
APPLIED_ROWS_SCHEMA = "landed_row bigint"


def new_rows(store: TableStore, rows: DataFrame) -> DataFrame:
    """The rows that no earlier batch of the store held, with their digest ``landed_row``.

    A row equal to one applied before is a replay, whatever else arrives with
    it.  Equal rows that land together all count.
    """
    return rows.withColumn("landed_row", F.xxhash64(*rows.columns)).join(store.read("applied"), "landed_row", "left_anti")


def _present(s: Column, value: Column) -> Column:
    """``value`` when the store side of a full outer join has the key, else NULL."""
    return F.when(s.isNotNull(), value)


def merge_document_batch(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert landings into the one-row-per-(region, match_id) table of current documents.

    The latest non-NULL landing wins; the first fetch time and the landing
    count accumulate.  NULL values never create or replace a document.
    """
    incoming = (
        batch.where(F.col("value").isNotNull())
        .groupBy("region", "match_id")
        .agg(
            F.max("fetched_at").alias("b_latest"),
            F.min("fetched_at").alias("b_first"),
            F.count(F.lit(1)).alias("b_landings"),
        )
    )
    return current.join(incoming, ["region", "match_id"], "full_outer").select(
        "region",
        "match_id",
        F.greatest("fetched_at", "b_latest").alias("fetched_at"),
        F.least("first_fetched_at", "b_first").alias("first_fetched_at"),
        (F.coalesce("landings", F.lit(0)) + F.coalesce("b_landings", F.lit(0))).cast("bigint").alias("landings"),
    )


def current_documents(store: TableStore) -> DataFrame:
    """One row per document of the store, with the text of its latest landing."""
    texts = store.read("texts").select("region", "match_id", "fetched_at", "value", F.lit(None).cast("timestamp").alias("first_fetched_at"), F.lit(None).cast("bigint").alias("landings"))
    rows = texts.unionByName(store.read("documents").withColumn("value", F.lit(None).cast("string")))
    # Grouping brings a text to its document in one move, also if a key is null.
    found = rows.groupBy("region", "match_id", "fetched_at").agg(
        F.max("first_fetched_at").alias("first_fetched_at"), F.max("value").alias("value"), F.max("landings").alias("landings")
    )
    return found.where("landings is not null")


def merge_match_documents_into(spark: SparkSession, match_documents: DataFrame, store_path: str) -> DataFrame:
    """Apply landings not seen before in daily batches, oldest first, and return the store.

    A batch rewrites the keyed table of documents without their texts, and only
    adds the texts that landed with it.
    """
    store = TableStore(
        spark, store_path, replace={"documents": DOCUMENT_STORE_SCHEMA}, append={"texts": TEXTS_SCHEMA, "applied": APPLIED_ROWS_SCHEMA}
    )
    for batch_id, batch in day_batches(new_rows(store, match_documents), "fetched_at", "document-landings"):
        store.apply(batch_id, lambda t, b=batch: {
            "documents": merge_document_batch(t["documents"], b),
            "texts": b.where("value is not null").select("region", "match_id", "fetched_at", "value"),
            "applied": b.select("landed_row"),
        })
    return current_documents(store)


def merge_match_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed documents upserted day by day into a fresh store."""
    docs = read_table(spark, tables_dir, "match_documents")
    return merge_match_documents_into(spark, docs, new_work_path(spark, "match-document-store"))


def merge_summoner_batch(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert player fetches into the one-row-per-(region, puuid) player table."""
    incoming = batch.groupBy("region", "puuid").agg(
        F.max(F.struct("fetched_at", "summoner_id", "summoner_level", "revision_date")).alias("b_latest"),
        F.max(F.when(F.col("name").isNotNull(), F.struct(F.col("fetched_at"), F.col("name")))).alias("b_name"),
        F.count(F.lit(1)).alias("b_fetches"),
    )
    s = current.select(
        "region",
        "puuid",
        F.struct("fetched_at", "summoner_id", "summoner_level", "revision_date").alias("s_latest"),
        _present(F.col("name_fetched_at"), F.struct(F.col("name_fetched_at").alias("fetched_at"), F.col("name"))).alias(
            "s_name"
        ),
        F.col("fetches").alias("s_fetches"),
    )
    merged = s.join(incoming, ["region", "puuid"], "full_outer").select(
        "region",
        "puuid",
        F.greatest("s_latest", "b_latest").alias("latest"),
        F.greatest("s_name", "b_name").alias("named"),
        (F.coalesce("s_fetches", F.lit(0)) + F.coalesce("b_fetches", F.lit(0))).alias("fetches"),
    )
    return merged.select(
        "region",
        "puuid",
        "latest.summoner_id",
        F.col("named.name").alias("name"),
        "latest.summoner_level",
        "latest.revision_date",
        "latest.fetched_at",
        F.col("named.fetched_at").alias("name_fetched_at"),
        F.col("fetches").cast("bigint"),
    )


def upsert_summoners_into(spark: SparkSession, summoners: DataFrame, store_path: str, by_day: bool = False) -> DataFrame:
    """Merge player fetches not seen before into the keyed player table and return it.

    The merge keeps the latest fetch per key, so it gives the same table as
    merging row by row in fetch order.  The fetches arrive as one batch, or
    with ``by_day`` as one batch per UTC fetch day.
    """
    store = TableStore(
        spark, store_path, replace={"summoners": SUMMONER_STORE_SCHEMA}, append={"applied": APPLIED_ROWS_SCHEMA}
    )
    rows = new_rows(store, summoners)
    if by_day:
        batches = day_batches(rows, "fetched_at", "player-fetches")
    else:
        rows = materialize(rows, "player-fetches")
        n, checksum = rows.agg(F.count("*"), F.sum(F.col("landed_row").cast("decimal(38,0)"))).first()
        batches = [(f"{n}-{checksum}", rows)] if n else []
    for batch_id, batch in batches:
        store.apply(batch_id, lambda t, b=batch: {
            "summoners": merge_summoner_batch(t["summoners"], b), "applied": b.select("landed_row")
        })
    return store.read("summoners").drop("name_fetched_at")


def upsert_summoners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current record per player from repeated fetches."""
    summoners = read_table(spark, tables_dir, "summoners")
    return upsert_summoners_into(spark, summoners, new_work_path(spark, "summoner-store"))


def merge_unit_stats(current: DataFrame, delta: DataFrame) -> DataFrame:
    """Add partial (placement_sum, n) per unit into the stored statistics."""
    d = delta.select("character", "rarity", "tier", F.col("placement_sum").alias("d_sum"), F.col("n").alias("d_n"))
    s = current.select("character", "rarity", "tier", F.col("placement_sum").alias("s_sum"), F.col("n").alias("s_n"))
    key = ["character", "rarity", "tier"]
    # Null-safe keys: a unit statistic never has NULL key parts, but the
    # join must not split a key if one ever does.
    joined = s.join(d, [s[k].eqNullSafe(d[k]) for k in key], "full_outer").select(
        *[F.coalesce(s[k], d[k]).alias(k) for k in key],
        (F.coalesce("s_sum", F.lit(0)) + F.coalesce("d_sum", F.lit(0))).alias("placement_sum"),
        (F.coalesce("s_n", F.lit(0)) + F.coalesce("d_n", F.lit(0))).alias("n"),
    )
    return joined.select(
        *key,
        F.col("placement_sum").cast("bigint"),
        F.col("n").cast("bigint"),
        (F.col("placement_sum") / F.col("n")).alias("avg_placement"),
    )


def incremental_unit_stats_into(spark: SparkSession, history_lines: DataFrame, store_path: str) -> DataFrame:
    """Maintain unit statistics over daily batches of history lines.

    A board key counted in an earlier batch is never counted again.  The
    store holds the counted boards (append-only: each batch adds only the
    keys it newly counts) and the statistics, committed together per batch.
    """
    store = TableStore(
        spark, store_path, replace={"stats": UNIT_STATS_SCHEMA},
        append={"counted": COUNTED_BOARDS_SCHEMA, "applied": APPLIED_ROWS_SCHEMA},
    )
    # All days are parsed at once: a single day is too little work for a cluster, and its boards are far smaller than its text.
    parsed = parse_documents(new_rows(store, history_lines))
    match = F.struct(F.col("doc.match_id").alias("match_id"), boards_of(F.col("doc.participants")).alias("boards"))
    arrivals = parsed.select("crawled_at", "landed_row", F.when(F.col("error").isNull(), match).alias("match"))
    for batch_id, batch in day_batches(arrivals, "crawled_at", "history-arrivals"):
        store.apply(batch_id, lambda t, b=batch: count_new_boards(t, b) | {"applied": b.select("landed_row")})
    return store.read("stats")


def count_new_boards(tables: dict[str, DataFrame], batch: DataFrame) -> dict[str, DataFrame]:
    """One batch step: boards of keys never counted before, and the new statistics."""
    boards = board_ops.dedup_boards(batch.select("match.match_id", F.inline("match.boards")))
    counted = tables["counted"].select("match_id", "placement")
    new = boards.join(counted, ["match_id", "placement"], "left_anti").select("match_id", "placement", "units")
    # The new boards feed two outputs; storing them once keeps them from
    # being recomputed for the second one.
    new = materialize(new, "new-boards")
    delta = board_ops.unit_avg_placement(board_ops.explode_units(new))
    return {"counted": new, "stats": merge_unit_stats(tables["stats"], delta)}


def incremental_unit_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit statistics maintained batch by batch as history files arrive."""
    lines = read_table(spark, tables_dir, "history_lines")
    return incremental_unit_stats_into(spark, lines, new_work_path(spark, "incremental-unit-stats"))


# Reference SQL (DuckDB dialect) for the final state of the keyed stores.
CURRENT_DOCUMENTS_SQL = """
SELECT region, match_id, MAX(fetched_at) AS fetched_at, MIN(fetched_at) AS first_fetched_at,
       arg_max(value, fetched_at) AS value, COUNT(*) AS landings
FROM match_documents WHERE value IS NOT NULL
GROUP BY region, match_id
"""

CURRENT_PLAYERS_SQL = """
SELECT region, puuid,
       arg_max(summoner_id, fetched_at) AS summoner_id,
       arg_max(name, fetched_at) FILTER (WHERE name IS NOT NULL) AS name,
       arg_max(summoner_level, fetched_at) AS summoner_level,
       arg_max(revision_date, fetched_at) AS revision_date,
       MAX(fetched_at) AS fetched_at,
       COUNT(*) AS fetches
FROM summoners GROUP BY region, puuid
"""
