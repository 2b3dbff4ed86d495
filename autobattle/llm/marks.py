"""A bitmap of hashed longs that leaves out most rows before they are moved.

The bitmap has a fixed size however many values it holds, so it can be sent to
every task.  A marked value may still be a chance hit: an exact join follows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_A_PART = 32768  # of Spark's bitmap functions


def bitmap(hashes: DataFrame, bits: int) -> np.ndarray:
    """The packed bitmap of a column of 64-bit hashes; ``bits`` is a power of two, 32768 at least."""
    place = F.col(hashes.columns[0]).bitwiseAND(F.lit(bits - 1)) + 1
    parts = hashes.select(place.alias("at")).groupBy(F.bitmap_bucket_number("at").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("marks")
    )
    out = np.zeros((bits // BITS_A_PART, BITS_A_PART // 8), np.uint8)
    for part, marks in parts.toLocalIterator():
        out[part - 1] = np.frombuffer(marks, np.uint8)
    return out.reshape(-1)


def marked(packed: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the 64-bit ``hashes`` are marked."""
    at = hashes.view(np.uint64) & np.uint64(len(packed) * 8 - 1)
    return (packed[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def among(id_col: str, ids: DataFrame, bits: int) -> Column:
    """Whether a row's ``id_col``, a whole number, is marked in a bitmap of ``ids``: true for all of them and few others."""
    packed = ids.sparkSession.sparkContext.broadcast(bitmap(ids.select(F.xxhash64(F.col(ids.columns[0]).cast("long"))), bits))

    def found(hashes: pd.Series) -> pd.Series:
        return pd.Series(marked(packed.value, hashes.to_numpy()))

    return F.pandas_udf(found, "boolean")(F.xxhash64(F.col(id_col).cast("long")))
