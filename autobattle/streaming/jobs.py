"""Structured Streaming jobs over arriving history lines and match documents.

History lines and documents land as Parquet files in a folder; each job
reads new files as they arrive, notes its progress (and the document job its
state) under ``checkpoint`` and commits its output tables through a
:class:`~autobattle.sources.table_store.TableStore`, whose batch log makes a
replayed micro-batch a no-op.  A restart with the same checkpoint and output
folders therefore neither loses nor double-counts rows.

Board jobs run in two steps, so every document is parsed once:

1. ``start_typed_history``: parse each line into typed fields and write them
   to a file sink partitioned by ``status`` (``valid`` / ``defective``,
   with the reason), which sets defective lines aside.
2. ``start_board_updates``: compare the boards of the valid typed lines with
   the least units list of each key so far; when a key's board changes, append
   the new board to a change table and move the unit statistics by the
   difference between the old and the new board.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from autobattle.operators import boards as board_ops
from autobattle.operators.documents import parse_documents
from autobattle.plans.stores import UNIT_STATS_SCHEMA, merge_unit_stats
from autobattle.session import materialize
from autobattle.sources.table_store import TableStore
from autobattle.streaming import state_functions

# Ship the per-key state functions to the Python workers by value, so the
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(state_functions)

HISTORY_LINE_SCHEMA = "file_name string, crawled_at timestamp, line_no int, value string"
MATCH_DOCUMENT_ROW_SCHEMA = "match_id string, region string, fetched_at timestamp, value string"
BOARD_CHANGE_SCHEMA = "match_id string, placement int, units array<struct<character_id:string,rarity:int,tier:int>>"
DOCUMENT_SCHEMA = MATCH_DOCUMENT_ROW_SCHEMA
VERSION_LINES_SCHEMA = "window_start timestamp, file_name string, crawled_at timestamp, lines bigint"
MICROS_PER_HOUR = 3_600_000_000


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def read_landing(spark: SparkSession, path: str, schema: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``path``, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


# --- step 1: typed lines -------------------------------------------------------------


def start_typed_history(lines: DataFrame, typed_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Parse streamed history lines once into typed rows, defects set aside."""
    parsed = parse_documents(lines).select(
        "file_name",
        "crawled_at",
        "line_no",
        "error",
        "doc",
        F.when(F.col("error").isNull(), F.lit("valid")).otherwise(F.lit("defective")).alias("status"),
    )
    writer = (
        parsed.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("status")
        .outputMode("append")
    )
    return _trigger(writer, available_now).start(typed_path)


def read_typed_history(spark: SparkSession, typed_path: str, streaming: bool = True) -> DataFrame:
    if streaming:
        sample = spark.read.parquet(typed_path)
        return spark.readStream.schema(sample.schema).parquet(typed_path)
    return spark.read.parquet(typed_path)


def defective_lines(spark: SparkSession, typed_path: str) -> DataFrame:
    """The lines set aside by step 1, with their reason."""
    typed = spark.read.parquet(typed_path)
    return typed.where(F.col("status") == "defective").select(
        "file_name", "crawled_at", "line_no", F.col("error").alias("reason")
    )


# --- step 2: boards and statistics ----------------------------------------------------


def board_store(spark: SparkSession, out: str) -> TableStore:
    return TableStore(
        spark, f"{out}/tables", replace={"stats": UNIT_STATS_SCHEMA}, append={"board_changes": BOARD_CHANGE_SCHEMA}
    )


def _batch_key(checkpoint: str, batch_id: int) -> str:
    """A commit id unique to one stream: its checkpoint location and batch number.

    Micro-batch numbers restart from zero for a new checkpoint, so the
    number alone could collide with batches of an earlier stream that wrote
    to the same output folder.
    """
    return f"{checkpoint.rstrip('/')}#{batch_id}"


def board_changes(boards: DataFrame, known: DataFrame) -> DataFrame:
    """The boards of new or lesser units than the ``known`` ones of their key, with the latter as ``old_units``."""
    new = board_ops.least_board_per_key(boards)
    old = board_ops.least_board_per_key(known).withColumnRenamed("units", "old_units")
    same = [new[k].eqNullSafe(old[k]) for k in board_ops.BOARD_KEY]
    return new.join(old, same, "left").where("old_units is null or units < old_units").select(new["match_id"], new["placement"], "old_units", "units")


def _apply_board_changes(store: TableStore, checkpoint: str):
    def apply(boards: DataFrame, batch_id: int) -> None:
        def step(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
            typed = materialize(board_changes(boards, tables["board_changes"]), "board-changes")
            added = board_ops.explode_units(typed.select("match_id", "placement", "units")).select(
                "character", "rarity", "tier", F.col("placement").cast("bigint").alias("p"), F.lit(1).alias("c")
            )
            removed = board_ops.explode_units(
                typed.where(F.col("old_units").isNotNull()).select("match_id", "placement", F.col("old_units").alias("units"))
            ).select("character", "rarity", "tier", (-F.col("placement").cast("bigint")).alias("p"), F.lit(-1).alias("c"))
            delta = added.unionByName(removed).groupBy("character", "rarity", "tier").agg(
                F.sum("p").alias("placement_sum"), F.sum("c").alias("n")
            )
            stats = merge_unit_stats(tables["stats"], delta).where(F.col("n") > 0)
            return {"board_changes": typed.select("match_id", "placement", "units"), "stats": stats}

        store.apply(_batch_key(checkpoint, batch_id), step)

    return apply


def start_board_updates(typed: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the least board per key and the unit statistics current."""
    boards = board_ops.drop_empty_boards(
        typed.where(F.col("error").isNull()).select(
            F.col("doc.match_id").alias("match_id"),
            F.inline(F.transform("doc.participants", lambda p: F.struct(p["placement"].alias("placement"), p["units"].alias("units")))),
        )
    )
    store = board_store(typed.sparkSession, out)
    writer = boards.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_apply_board_changes(store, checkpoint))
    return _trigger(writer, available_now).start()


def current_boards(spark: SparkSession, out: str) -> DataFrame:
    """The least board per key: boards only ever change to a lesser one."""
    changes = board_store(spark, out).read("board_changes")
    best = changes.groupBy("match_id", "placement").agg(F.min("units").alias("units"))
    return best.select("match_id", "placement", "units", F.size("units").alias("n_units"))


def current_unit_stats(spark: SparkSession, out: str) -> DataFrame:
    return board_store(spark, out).read("stats")


# --- documents --------------------------------------------------------------------------


def document_store(spark: SparkSession, out: str) -> TableStore:
    return TableStore(spark, f"{out}/tables", append={"documents": DOCUMENT_SCHEMA})


def start_document_dedup(documents: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Emit each (region, match_id) once, with its earliest non-NULL landing.

    Each micro-batch appends only keys never emitted before (plus, for a
    landing older than the one emitted, a correction), so the output grows
    with the number of distinct documents, not with landings.
    """
    firsts = (
        documents.where(F.col("value").isNotNull())
        .select("region", "match_id", "fetched_at", "value")
        .groupBy("region", "match_id")
        .applyInPandasWithState(
            state_functions.first_landing, DOCUMENT_SCHEMA.replace("match_id string, region string", "region string, match_id string"),
            "emitted_at timestamp", "append", GroupStateTimeout.NoTimeout,
        )
    )
    store = document_store(documents.sparkSession, out)

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.apply(
            _batch_key(checkpoint, batch_id),
            lambda tables: {"documents": batch.select("match_id", "region", "fetched_at", "value")},
        )

    writer = firsts.writeStream.option("checkpointLocation", checkpoint).outputMode("append").foreachBatch(apply)
    return _trigger(writer, available_now).start()


def emitted_documents(spark: SparkSession, out: str) -> DataFrame:
    """One row per key: the earliest emitted landing (corrections included)."""
    emitted = document_store(spark, out).read("documents")
    first = emitted.groupBy("region", "match_id").agg(F.min(F.struct("fetched_at", "value")).alias("f"))
    return first.select("region", "match_id", "f.fetched_at", "f.value")


# --- hourly counts ----------------------------------------------------------------------


def counts_store(spark: SparkSession, out: str) -> TableStore:
    return TableStore(spark, f"{out}/tables", append={"versions": VERSION_LINES_SCHEMA})


def start_hourly_counts(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Exact hourly line, version and file counts on crawled_at, late rows included.

    Each micro-batch adds its lines per file version, so the lines of a busy hour
    are counted where they are read and not brought together.
    """
    store = counts_store(lines.sparkSession, out)
    hour = F.timestamp_micros(F.floor(F.unix_micros("crawled_at") / MICROS_PER_HOUR) * MICROS_PER_HOUR)
    dated = lines.select(hour.alias("window_start"), "file_name", "crawled_at")

    def apply(batch: DataFrame, batch_id: int) -> None:
        versions = batch.groupBy("window_start", "file_name", "crawled_at").agg(F.count("*").alias("lines"))
        store.apply(_batch_key(checkpoint, batch_id), lambda tables: {"versions": versions})

    writer = dated.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    return _trigger(writer, available_now).start()


def hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    """One row per hour; a version or file that came in several micro-batches counts once."""
    versions = counts_store(spark, out).read("versions").groupBy("window_start", "file_name", "crawled_at").agg(F.sum("lines").alias("lines"))
    files = versions.groupBy("window_start", "file_name").agg(F.sum("lines").alias("lines"), F.count("*").alias("versions"))
    return files.groupBy("window_start").agg(F.sum("lines").alias("lines"), F.sum("versions").alias("versions"), F.count("*").alias("files"))
