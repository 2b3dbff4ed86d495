"""Text outputs partitioned into one folder per file, and reading them back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_partitioned_lines(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    order_cols: Sequence[str] = (),
    value_col: str = "value",
    dynamic: bool = True,
    spread_by: Sequence[str] = (),
) -> None:
    """Write ``value_col`` as text lines, one output folder per partition value.

    Rows of one partition go to one task, in ``order_cols`` order, so each
    output holds exactly one file whose lines follow that order.  A partition
    too large for one task is dealt out by ``spread_by`` columns as well; its
    folder then holds several files, each in order.  With
    ``dynamic`` overwrite only the partitions present in ``df`` are replaced;
    all others survive the write.
    """
    parts = list(partition_cols)
    ordered = df.repartition(*parts, *spread_by).sortWithinPartitions(*parts, *order_cols)
    writer = ordered.select(*parts, F.col(value_col).alias("value")).write
    if dynamic:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*parts).text(path)


def read_partitioned_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text outputs back as ``(<partition columns>, line_no, value)``.

    Each file is read whole, so line numbers are exact positions in the file.
    Partition values keep their text form except integer-looking ones.
    """
    files = spark.read.text(path, wholetext=True)
    parts = [c for c in files.columns if c != "value"]
    lines = files.select(
        *parts,
        F.col("_metadata.file_path").alias("_file"),
        F.split(F.regexp_replace("value", r"\n\z", ""), "\n").alias("_lines"),
        (F.length("value") == 0).alias("_empty_file"),
    )
    # An empty file holds no lines at all.
    exploded = lines.where(~F.col("_empty_file")).select(*parts, F.posexplode("_lines").alias("pos", "value"))
    return exploded.select(*parts, (F.col("pos") + 1).cast("int").alias("line_no"), "value")
