"""Folders of text files read as ``(file_name, line_no, line)`` rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_files(spark: SparkSession, path: str, base: str | None = None) -> DataFrame:
    """Every line of every file under ``path`` (a folder or a glob).

    Each file is read whole, so ``line_no`` is the exact 1-based position of
    the line in its file, with no ordering across tasks.  ``file_name`` is
    the file's path, made relative to ``base`` when given.  A final line
    break does not start an extra empty line.
    """
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value"),
    )
    if base is not None:
        prefix = base.rstrip("/") + "/"
        name = F.col("file_name")
        files = files.withColumn(
            "file_name",
            F.when(name.startswith(prefix), F.substring(name, len(prefix) + 1, 1 << 30))
            .when(name.startswith("file:" + prefix), F.substring(name, len(prefix) + 6, 1 << 30))
            .otherwise(name),
        )
    lines = files.where(F.length("value") > 0).select(
        "file_name", "modified_at", F.posexplode(F.split(F.regexp_replace("value", r"\n\z", ""), "\n")).alias("pos", "line")
    )
    return lines.select("file_name", "modified_at", (F.col("pos") + 1).cast("int").alias("line_no"), "line")
