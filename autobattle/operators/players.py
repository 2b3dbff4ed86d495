"""Players, their match lists and the landed documents of their matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def recent_matches(match_lists: DataFrame, count: int = 25, start: int = 0) -> DataFrame:
    """Each player's newest matches: ranks ``start+1 .. start+count``.

    Repeated listings count once.  Ranking is by ``match_seq`` descending,
    then ``match_id``.  The rank filter lets Spark cut each player's rows to
    the page size before the shuffle, so a player listed in many pages does
    not land whole in one task.
    """
    distinct = match_lists.select("region", "puuid", "match_id", "match_seq").distinct()
    w = Window.partitionBy("region", "puuid").orderBy(F.col("match_seq").desc(), F.col("match_id").asc())
    ranked = distinct.select("*", F.row_number().over(w).alias("rank"))
    return ranked.where((F.col("rank") > start) & (F.col("rank") <= start + count)).select(
        "region", "puuid", "match_id", "match_seq", F.col("rank").cast("int").alias("rank")
    )


def latest_documents(match_documents: DataFrame) -> DataFrame:
    """The latest non-NULL landing per (region, match_id): value and fetched_at."""
    latest = (
        match_documents.where(F.col("value").isNotNull())
        .groupBy("region", "match_id")
        .agg(F.max(F.struct("fetched_at", "value")).alias("_latest"))
    )
    return latest.select("region", "match_id", "_latest.fetched_at", "_latest.value")


def attach_match_documents(pairs: DataFrame, match_documents: DataFrame) -> DataFrame:
    """Join (region, ..., match_id) rows to the latest landed document of the match.

    Landings are first narrowed to the listed ids with a semi-join on the
    same keys the latest-landing aggregate groups by, so the documents are
    shuffled once and only the needed ones reach the aggregate (a ladder
    page needs a small share of all landed documents).
    """
    wanted = pairs.select("region", "match_id").distinct()
    needed = match_documents.join(wanted, ["region", "match_id"], "left_semi")
    docs = latest_documents(needed).select("region", "match_id", "value")
    return pairs.join(docs, ["region", "match_id"], "inner")


def current_names(summoners: DataFrame) -> DataFrame:
    """Each player's current name: that of the latest fetch with a non-NULL name."""
    named = summoners.where(F.col("name").isNotNull())
    return named.groupBy("region", "puuid").agg(F.max_by("name", "fetched_at").alias("name"))


def lookup_players_by_name(lookups: DataFrame, summoners: DataFrame) -> DataFrame:
    """Requests by (region, name) with the players whose current name equals it."""
    requests = lookups.groupBy("region", "name").agg(F.count(F.lit(1)).alias("requests"))
    found = requests.join(current_names(summoners), ["region", "name"], "left")
    return found.select(
        "region", "name", "puuid", F.col("puuid").isNotNull().alias("found"), "requests"
    )


def summoner_name_history(summoners: DataFrame) -> DataFrame:
    """One row per unbroken run of the same name in a player's fetches."""
    named = summoners.where(F.col("name").isNotNull()).select("region", "puuid", "name", "fetched_at")
    w = Window.partitionBy("region", "puuid").orderBy("fetched_at")
    flagged = named.select(
        "*",
        F.when(F.lag("name").over(w).eqNullSafe(F.col("name")), 0).otherwise(1).alias("_new_run"),
    )
    runs = flagged.select("*", F.sum("_new_run").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_run"))
    return runs.groupBy("region", "puuid", "_run").agg(
        F.first("name").alias("name"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count(F.lit(1)).alias("fetches"),
    ).select("region", "puuid", "name", "first_seen", "last_seen", "fetches")


def history_depth(match_lists: DataFrame) -> DataFrame:
    """Per player: distinct matches, listings, fetches, match_seq span, last fetch."""
    return match_lists.groupBy("region", "puuid").agg(
        F.countDistinct("match_id").alias("matches"),
        F.count(F.lit(1)).alias("listings"),
        F.countDistinct("fetched_at").alias("fetches"),
        F.max("match_seq").alias("newest_seq"),
        F.min("match_seq").alias("oldest_seq"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def missing_documents(match_lists: DataFrame, match_documents: DataFrame) -> DataFrame:
    """Listed match ids with no non-NULL landed document."""
    listed = match_lists.groupBy("region", "match_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.countDistinct("puuid").alias("players"),
        F.min("fetched_at").alias("first_listed"),
    )
    landed = match_documents.where(F.col("value").isNotNull()).select("region", "match_id").distinct()
    return listed.join(landed, ["region", "match_id"], "left_anti")


def uncrawled_players(parsed: DataFrame, match_lists: DataFrame, summoners: DataFrame) -> DataFrame:
    """Players seen in landed matches whose own match list was never fetched, per region.

    ``parsed`` holds documents with their own match id; other defects don't matter.
    """
    seen = parsed.select(
        "region",
        F.explode("doc.participant_ids").alias("puuid"),
        F.col("doc.match_id").alias("match_id"),
        F.col("doc.game_datetime").alias("game_datetime"),
    ).where(F.col("puuid").isNotNull())
    players = seen.groupBy("region", "puuid").agg(
        F.countDistinct("match_id").alias("matches"), F.timestamp_millis(F.max("game_datetime")).alias("last_game")
    )
    listed = match_lists.select("region", "puuid").distinct()
    known = summoners.select("region", "puuid", F.lit(True).alias("known")).distinct()
    new = players.join(listed, ["region", "puuid"], "left_anti").join(known, ["region", "puuid"], "left")
    return new.select("region", "puuid", "matches", "last_game", F.coalesce("known", F.lit(False)).alias("known"))


def game_reports(found: DataFrame, matches: DataFrame, count: int = 20) -> DataFrame:
    """The newest games of each found player: placement, level and board in each.

    ``found`` has region, name and puuid (NULL if the name finds nobody), and
    ``matches`` each match once, with its participants.  Games are ranked by time,
    newest first and unknown times last, then by match id.  A row without a
    player or without games stays, with NULLs.  A puuid that is in a match twice
    counts with its better placement, then its least units list.
    """
    asked = found.where(F.col("puuid").isNotNull()).select("puuid").distinct()
    seats = matches.select("match_id", "game_datetime", F.explode("participants").alias("p")).select(
        F.col("p.puuid").alias("puuid"), "match_id", "game_datetime", F.struct("p.placement", "p.units", "p.level").alias("seat")
    )
    games = seats.join(asked, "puuid", "left_semi").groupBy("puuid", "match_id", "game_datetime").agg(F.min("seat").alias("seat"))
    newest = Window.partitionBy("puuid").orderBy(F.col("game_datetime").desc_nulls_last(), "match_id")
    ranked = games.select("*", F.row_number().over(newest).alias("rank")).where(F.col("rank") <= count)
    return found.select("region", "name", "puuid").join(ranked, "puuid", "left").select(
        "region",
        "name",
        "puuid",
        "match_id",
        "rank",
        F.timestamp_millis("game_datetime").alias("game_time"),
        "seat.placement",
        "seat.level",
        "seat.units",
    )
