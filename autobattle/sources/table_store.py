"""Named Parquet tables updated together in idempotent batches.

Every applied batch writes one part per table under a fresh folder
``<path>/tables/<name>/version=<n>-<token>`` and then appends
``(batch_id, n, token)`` to the commit log ``<path>/_log``.  The log is the
source of truth:

* a batch already in the log is skipped, so re-applying it (a restarted job
  or a replayed micro-batch) changes nothing;
* a part written by an attempt that never reached the log is simply never
  read; a new attempt writes under a new token, so nothing is overwritten
  or removed.

A *replace* table is rewritten whole by each batch (Parquet has no in-place
MERGE; callers keep such tables to one row per key).  An *append* table only
receives the rows a batch adds, so a batch costs work in proportion to the
batch, not to the table; reading it unions the committed parts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autobattle.functions.time import utc_day_of_timestamp
from autobattle.session import new_work_path

LOG_SCHEMA = "batch_id string, version bigint, token string"


class TableStore:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        replace: Mapping[str, str] | None = None,
        append: Mapping[str, str] | None = None,
    ):
        """``replace`` and ``append`` map table names to DDL schemas."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.replace_tables = dict(replace or {})
        self.append_tables = dict(append or {})
        self._committed: dict[str, int] | None = None
        self._tokens: dict[int, str] = {}

    # -- commit log -------------------------------------------------------------

    def committed(self) -> dict[str, int]:
        """Applied batch ids and their versions; one small row per batch.

        Read once per store object, then kept in step with its own commits.
        """
        if self._committed is None:
            try:
                log = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/_log").collect()
            except Exception as err:
                if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                    raise
                log = []
            self._committed = {r.batch_id: r.version for r in log}
            self._tokens = {r.version: r.token for r in log}
        return dict(self._committed)

    def version(self) -> int:
        versions = self.committed().values()
        return max(versions) if versions else 0

    # -- reading ----------------------------------------------------------------

    def _part(self, name: str, version: int, token: str | None = None) -> str:
        token = token if token is not None else self._tokens[version]
        return f"{self.path}/tables/{name}/version={version}-{token}"

    def read(self, name: str) -> DataFrame:
        """A table as of the last committed batch (empty before any)."""
        if name in self.replace_tables:
            schema = self.replace_tables[name]
            v = self.version()
            if v == 0:
                return self.spark.createDataFrame([], schema)
            return self.spark.read.schema(schema).parquet(self._part(name, v))
        schema = self.append_tables[name]
        versions = sorted(self.committed().values())
        if not versions:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[self._part(name, v) for v in versions])

    def tables(self) -> dict[str, DataFrame]:
        return {n: self.read(n) for n in [*self.replace_tables, *self.append_tables]}

    # -- writing ----------------------------------------------------------------

    def apply(self, batch_id: str, step: Callable[[dict[str, DataFrame]], Mapping[str, DataFrame]]) -> bool:
        """Apply one batch and commit it; skip it if it was applied before.

        ``step`` receives the current tables and returns, for every replace
        table, its new content and, for every append table, the rows to add.
        Returns True when the batch was applied now.
        """
        committed = self.committed()
        if batch_id in committed:
            return False
        new_version = (max(committed.values()) if committed else 0) + 1
        token = uuid.uuid4().hex[:12]
        outputs = step(self.tables())
        for name in [*self.replace_tables, *self.append_tables]:
            outputs[name].write.parquet(self._part(name, new_version, token))
        self.spark.createDataFrame([(batch_id, new_version, token)], LOG_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(f"{self.path}/_log")
        self._committed[batch_id] = new_version
        self._tokens[new_version] = token
        return True


def day_batches(df: DataFrame, ts_col: str, name: str = "daily-batches") -> list[tuple[str, DataFrame]]:
    """Split ``df`` into one batch per UTC day of ``ts_col``, oldest first.

    The input is written once under the work root, partitioned by day, so
    each batch reads only its own partition instead of scanning and
    filtering the whole input once per day.  Returns ``(batch_id, rows)``
    pairs; the list has one entry per day, so it is small whatever the data
    size.  A batch id names the day and its rows' count and checksum, so rows
    that arrive late for a day make a new batch.
    """
    spark = df.sparkSession
    day = F.concat(F.lit("d"), F.date_format(utc_day_of_timestamp(F.col(ts_col)), "yyyyMMdd"))
    path = new_work_path(spark, name)
    dated = df.select("*", day.alias("_day"), F.xxhash64(*df.columns).alias("_sum"))
    # A day's rows are brought together first, so that it gets a few files of even size.
    dated.hint("rebalance", F.col("_day")).write.partitionBy("_day").parquet(path)
    staged = spark.read.schema(dated.schema).parquet(path)  # without rows, no schema could be inferred
    days = staged.groupBy("_day").agg(F.count("*").alias("n"), F.sum(F.col("_sum").cast("decimal(38,0)")).alias("sum"))
    return [
        (f"{r._day}-{r.n}-{r.sum}", staged.where(F.col("_day") == r._day).drop("_day", "_sum"))
        for r in sorted(days.collect(), key=lambda r: r._day)
    ]
