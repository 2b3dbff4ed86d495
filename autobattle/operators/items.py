"""Units with the items they hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from autobattle.functions.units import character_name
from autobattle.operators.boards import drop_empty_boards, least_board_per_key
from autobattle.operators.documents import valid_documents


def _item_numbers(items: Column) -> Column:
    """The integers of an items list; other values, and a missing list, count as none."""
    numbers = F.transform(items, lambda i: F.when(F.schema_of_variant(i) == "BIGINT", F.try_variant_get(i, "$", "bigint")))
    return F.coalesce(F.filter(numbers, lambda n: n.isNotNull()), F.array().cast("array<bigint>"))


def boards_with_items(parsed: DataFrame) -> DataFrame:
    """One non-empty board per (match_id, placement), with ``items``: each unit's item numbers.

    ``parsed`` holds documents parsed with their items.  The copy with the least
    units list wins, as for all boards; among equal ones that with the least items.
    """
    docs = valid_documents(parsed).select(F.col("doc.match_id").alias("match_id"), F.explode("doc.participants").alias("p"))
    boards = docs.select(
        "match_id",
        F.col("p.placement").alias("placement"),
        F.transform("p.units", lambda u: F.struct(u["character_id"].alias("character_id"), u["rarity"].alias("rarity"), u["tier"].alias("tier"))).alias("units"),
        F.transform("p.units", lambda u: _item_numbers(u["items"])).alias("items"),
    )
    return least_board_per_key(drop_empty_boards(boards), carry=["items"])


def item_stats(boards: DataFrame) -> DataFrame:
    """Mean placement of each character by item held, beside its mean over all its units.

    Every unit gives one row without an item for the character's own mean, and one
    per different item; both are counted in the same aggregation.
    """
    units = boards.select("placement", F.explode(F.arrays_zip("units", "items")).alias("u"))
    held = F.concat(F.array(F.lit(None).cast("bigint")), F.array_distinct("u.items"))
    rows = units.select("placement", character_name(F.col("u.units.character_id")).alias("character"), F.explode(held).alias("item"))
    stats = rows.groupBy("character", "item").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("placement").alias("avg_placement"),
        F.avg(F.when(F.col("placement") <= 4, 1.0).otherwise(0.0)).alias("top_four_share"),
    )
    # One row per character and item from here on.
    own = F.max(F.when(F.col("item").isNull(), F.col("avg_placement"))).over(Window.partitionBy("character"))
    return stats.withColumn("character_avg_placement", own).where(F.col("item").isNotNull())
