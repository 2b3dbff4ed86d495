"""Mix sources to target weights by Pareto order sampling.

Every source gets a target in words.  Its documents are first taken as many
whole times as fit into the target; the rest is a sample without replacement
of unequal probabilities: documents rank by the odds of a random number over
the odds of their inclusion, and the first are taken until the words suffice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autobattle.session import materialize

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
SEED = 20
RANK_BITS, STEP_BITS = 52, 13


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _source_key(source: Column) -> Column:
    """Orders sources by code point, null last, and never is null."""
    return F.when(source.isNull(), "1").otherwise(F.concat(F.lit("0"), source.cast("string")))


def _rank(doc_id: Column, size: Column, seed: int) -> Column:
    """Random odds over inclusion odds, as a whole number of ``RANK_BITS`` bits that keeps their order.

    The inclusion odds are in proportion to a document's size.  Short documents
    so tend to rank last, near the cut, where they fill the target closely.
    """
    u = (F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(2**RANK_BITS)) + 0.5) / 2**RANK_BITS
    odds = u / (1 - u) / F.greatest(size, F.lit(1))
    return F.floor(odds / (1 + odds) * (2**RANK_BITS - 1)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   most_copies: float = MOST_COPIES) -> DataFrame:
    """Add ``target`` to ``(key, source_size)``, one row per source.

    The targets sum to ``total_share`` of all sizes and follow the weights, which
    repeat in the order of the keys.  None exceeds ``most_copies`` times its
    source; what that leaves over goes to the others by weight.  So a target is
    the lesser of its limit and weight times a common level, and the level is the
    first that fits when sources fill up in the order of limit over weight.
    """
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    place = F.row_number().over(Window.orderBy("key")) - 1
    limited = sizes.withColumn("weight", F.element_at(cycle, (place % len(weights) + 1).cast("int"))).withColumn(
        "most", F.col("source_size") * float(most_copies)
    )
    filling = Window.orderBy(F.col("most") / F.col("weight"), "key")
    up_to = filling.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    onwards = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * total_share - F.sum("most").over(up_to) + F.col("most")) / F.sum("weight").over(onwards)
    return (
        limited.withColumn("level", level)
        .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(F.col("most") / F.col("weight"), "key", "level"))).over(everything)["level"])
        .withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))))
        .select("key", "source_size", "target")
    )


def _sampling_cuts(ranked: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source the number of ``whole`` copies and the rank ``cut`` up to which one more is taken.

    The cut is found digit by digit: the words per leading digits of the rank,
    summed in the tasks, show in which digits the target is reached.  No task sees
    a whole source in order.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = targets.withColumn("whole", whole).withColumn("need", F.col("target") - F.col("whole") * F.col("source_size"))
    state = materialize(state.withColumn("digits", F.lit(0).cast("long")), "mix-targets")
    for shift in range(RANK_BITS - STEP_BITS, -1, -STEP_BITS):
        near = ranked.join(state.select("key", "need", "digits"), "key").where(F.shiftright("rank", shift + STEP_BITS) == F.col("digits"))
        sums = near.groupBy("key", F.shiftright("rank", shift).alias("next")).agg(F.sum("size").alias("words"), F.first("need").alias("need"))
        running = sums.withColumn("sum", F.sum("words").over(Window.partitionBy("key").orderBy("next")))
        reached = running.where("sum >= need").groupBy("key").agg(F.min(F.struct("next", "sum", "words")).alias("at"))
        state = materialize(
            state.join(reached, "key", "left").select(
                "key", "source_size", "target", "whole",
                (F.col("need") - F.col("at.sum") + F.col("at.words")).alias("need"), F.col("at.next").alias("digits"), F.col("at.words").alias("words"),
            ),
            "mix-targets",
        )
    closer = F.when(F.col("need") * 2 > F.col("words"), F.col("digits")).otherwise(F.col("digits") - 1)
    return state.select("key", "source_size", "target", "whole", F.coalesce(closer, F.lit(2**RANK_BITS)).alias("cut"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE, most_copies: int = MOST_COPIES,
                seed: int = SEED) -> DataFrame:
    """How often the mix takes each document.

    One row per row of ``docs``: its id, ``size`` in words, ``source_size``,
    ``target``, ``taken``, the words it adds, and ``copies``.  Documents without a
    source form one of their own.  Rows of equal id and size share their fate, and
    the same input always gives the same mix.
    """
    return _with_copies(docs, id_col, source_col, text_col, weights, total_share, most_copies, seed, False)


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                    weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE, most_copies: int = MOST_COPIES,
                    seed: int = SEED) -> DataFrame:
    """The mix itself: every row of ``docs``, with all its columns, as often as :func:`mix_sources` takes it."""
    mixed = _with_copies(docs, id_col, source_col, text_col, weights, total_share, most_copies, seed, True)
    return mixed.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def _with_copies(docs, id_col, source_col, text_col, weights, total_share, most_copies, seed, whole_rows: bool) -> DataFrame:
    size = word_count(F.col(text_col))
    narrow = docs.select(F.col(id_col).alias("id"), _source_key(F.col(source_col)).alias("key"), size.alias("size"),
                         *([F.struct(*docs.columns).alias("doc")] if whole_rows else []))
    narrow = narrow.withColumn("rank", _rank(F.col("id"), F.col("size"), seed))
    ranked = materialize(narrow.select("id", "key", "size", "rank"), "mix-sizes")
    sizes = ranked.groupBy("key").agg(F.sum("size").alias("source_size"))
    cuts = _sampling_cuts(ranked, source_targets(sizes, weights, total_share, most_copies))
    copies = (F.col("whole") + (F.col("rank") <= F.col("cut")).cast("int")).cast("int")
    joined = (narrow if whole_rows else ranked).join(cuts, "key").withColumn("copies", F.least(copies, F.lit(int(most_copies))))
    if whole_rows:
        return joined
    return joined.select(F.col("id").alias(id_col), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
