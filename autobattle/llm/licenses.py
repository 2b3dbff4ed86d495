"""Find the licence of every file of a source tree, with Spark expressions only.

Each line of a file is compared with known licence notices by the cosine of
their TF-IDF vectors.  A file without a notice of its own inherits the licence
of the nearest directory above it that has a licence file.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from autobattle.session import materialize

THRESHOLD = 0.6
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying|copyright|notice)(\.[a-z]+)?$"

#: Short notices by licence, as authors put them into files.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    ),
    "MIT": ("Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "Creative Commons Attribution-NonCommercial 4.0 International License."),
    "proprietary": ("All rights reserved.",),
}


def terms_of(text: Column) -> Column:
    """Lower-case runs of letters, digits, dots and hyphens, without marks at their ends."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.\-]+|[.\-]+(?=[^\p{L}\p{N}]|$)"), lambda t: t != "")


def _notices(spark: SparkSession, notices) -> DataFrame:
    rows = [(name, i, text) for name, texts in sorted(notices.items()) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "license string, notice int, text string").select(
        "license", "notice", F.explode(terms_of(F.col("text"))).alias("term")
    )


def license_lines(files: DataFrame, path_col: str = "path", text_col: str = "text", notices=NOTICES,
                  threshold: float = THRESHOLD) -> DataFrame:
    """Lines that state a licence: ``(path, line, license, score)``, the best notice for each.

    Inverse document frequencies come from all lines of all files; words that no
    notice has weigh like the commonest.  A line can only reach the threshold with
    one of a notice's telling terms, so that other lines are left out early.
    """
    spark = files.sparkSession
    used = _notices(spark, notices).groupBy("license", "notice", "term").agg(F.count("*").alias("times"))
    words = sorted({r["term"] for r in used.select("term").distinct().collect()})  # bounded by the notices
    lines = files.select(F.col(path_col).alias("path"), F.posexplode(F.split(F.col(text_col), "\n")).alias("line", "text")).where("text != ''")
    known = F.array(*map(F.lit, words))
    counted = lines.select(F.array_intersect(terms_of(F.col("text")), known).alias("terms")).select(F.explode_outer("terms").alias("term"), F.lit(1).alias("one"))
    found = {r["term"]: r["n"] for r in counted.groupBy("term").agg(F.count("*").alias("n")).collect()}  # at most one row per known word
    total = sum(found.values())
    idf = {w: math.log((1 + total) / (1 + min(found.get(w, 0), total))) + 1 for w in words}

    weights: dict[tuple[str, int], dict[str, float]] = {}
    for r in used.collect():
        weights.setdefault((r["license"], r["notice"]), {})[r["term"]] = r["times"] * idf[r["term"]]
    telling, rows = set(), []
    for (name, number), terms in sorted(weights.items()):
        length = math.sqrt(sum(w * w for w in terms.values()))
        rest = length
        for term, w in sorted(terms.items(), key=lambda x: (-x[1], x[0])):
            if rest >= threshold * length:
                telling.add(term)
            rest = math.sqrt(max(0.0, rest * rest - w * w))
            rows.append((name, number, term, w / length))
    templates = spark.createDataFrame(rows, "license string, notice int, term string, share double")
    frequencies = spark.createDataFrame(list(idf.items()), "term string, idf double")

    likely = lines.select("path", "line", terms_of(F.col("text")).alias("terms")).where(
        F.arrays_overlap("terms", F.array(*map(F.lit, sorted(telling))))
    )
    vectors = (
        likely.select("path", "line", F.explode("terms").alias("term")).groupBy("path", "line", "term").count()
        .join(frequencies, "term", "left").withColumn("weight", F.col("count") * F.coalesce("idf", F.lit(1.0)))
    )
    vectors = materialize(vectors.select("path", "line", "term", "weight"), "license-terms")
    lengths = vectors.groupBy("path", "line").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    return (
        vectors.join(templates, "term").groupBy("path", "line", "license", "notice").agg(F.sum(F.col("weight") * F.col("share")).alias("dot"))
        .join(lengths, ["path", "line"]).withColumn("score", F.col("dot") / F.col("length")).where(F.col("score") >= threshold)
        .groupBy("path", "line").agg(F.max(F.struct("score", "license")).alias("best"))
        .select("path", "line", "best.license", "best.score")
    )


def _parents(path: Column) -> Column:
    """All directories above a path, the root ``''`` first."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, 1, n), "/"))


def file_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text", notices=NOTICES,
                  threshold: float = THRESHOLD) -> DataFrame:
    """One row per path: ``license``, its ``score``, and ``stated_in``, the path that states it.

    A file's own best line counts first, then the licence file in the nearest
    directory above.  All three are null if there is neither; a null path inherits
    nothing, and a null text states nothing.  Rows that repeat a path count as one.
    """
    best = F.max(F.struct("score", "license")).alias("best")
    stated = materialize(license_lines(files, path_col, text_col, notices, threshold).groupBy("path").agg(best), "stated-licenses")
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    governing = (
        stated.where(F.col("path").rlike(LICENSE_FILE)).groupBy(folder.alias("above"))
        .agg(F.min(F.struct("path", "best")).alias("from"))
    )
    paths = files.select(F.col(path_col).alias("path")).distinct()
    folders = paths.where("path is not null").select(folder.alias("folder")).distinct()
    inherited = (
        folders.withColumn("above", F.explode(_parents(F.concat("folder", F.lit("/"))))).join(governing, "above")
        .groupBy("folder").agg(F.max_by("from", F.length("above")).alias("from"))
    )
    own = F.col("best").isNotNull()
    return (
        paths.withColumn("folder", folder).join(stated, "path", "left").join(inherited, "folder", "left")
        .select(
            F.col("path").alias(path_col),
            F.coalesce("best.license", "from.best.license").alias("license"),
            F.coalesce("best.score", "from.best.score").alias("score"),
            F.when(own, F.col("path")).otherwise(F.col("from.path")).alias("stated_in"),
        )
    )
