"""Least-squares line fits, in one pass over the points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_line(points: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """One row: n, x_bar, y_bar, slope and intercept of y on x.

    Pairs with a NULL are skipped.  Means are NULL without points; slope and
    intercept are NULL without points or when every x is equal.  All five
    come from one aggregation, so the input is scanned once.
    """
    return points.agg(
        F.regr_count(F.col(y), F.col(x)).alias("n"),
        F.regr_avgx(F.col(y), F.col(x)).alias("x_bar"),
        F.regr_avgy(F.col(y), F.col(x)).alias("y_bar"),
        F.regr_slope(F.col(y), F.col(x)).alias("slope"),
        F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
    ).select(
        F.col("n").cast("bigint").alias("n"), "x_bar", "y_bar", "slope", "intercept"
    )
