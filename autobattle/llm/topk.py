"""Exact nearest vectors by inner product, with columnar branch and bound.

Vectors lie in blocks, one contiguous row per dimension.  A query's scores
grow a few dimensions at a time over a whole block, and after each step the
candidates whose score can no longer reach the query's k-th best are dropped:
what the remaining dimensions can add is at most the product of the two
remaining lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 16_384
QUERY_ROWS = 1024
STEP = 16


def _columns(vectors: pd.Series) -> np.ndarray:
    return np.ascontiguousarray(np.stack(vectors.to_numpy()).astype(np.float64).T)


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, block: np.ndarray, ids: np.ndarray, k: int,
                  step: int = STEP) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best of a block for each query: query rows, block rows and scores.

    ``queries`` and ``block`` hold one dimension per row and whole numbers
    whose products add up exactly.  Ties go to the smaller id, and a vector is
    no candidate for the query of its own id.
    """
    dims, n = block.shape
    # The query's heaviest dimensions come first where all queries share an order: by total weight.
    order = np.argsort(-np.abs(queries).sum(axis=1), kind="stable")
    queries, block = queries[order], block[order]
    cuts = list(range(step, dims, step))
    left_q = {c: np.sqrt((queries[c:] ** 2).sum(axis=0)) for c in cuts}
    left_b = {c: np.sqrt((block[c:] ** 2).sum(axis=0)) for c in cuts}
    first = queries[:step].T @ block[:step]
    rows, found, scores = [], [], []
    for q in range(queries.shape[1]):
        alive, score = np.flatnonzero(ids != query_ids[q]), None
        score = first[q, alive]
        for c in cuts:
            if len(alive) > k:
                rest = left_q[c][q] * left_b[c][alive]
                least = np.partition(score - rest, len(alive) - k)[len(alive) - k]
                keep = score + rest >= least - 1  # 1: room for rounding of the lengths
                if not keep.all():
                    alive, score = alive[keep], score[keep]
            stop = min(c + step, dims)
            score = score + queries[c:stop, q] @ (block[c:stop] if len(alive) == n else block[c:stop, alive])
        if len(alive) > k:
            worst = np.partition(score, len(alive) - k)[len(alive) - k]
            keep = score >= worst
            alive, score = alive[keep], score[keep]
        top = np.lexsort((ids[alive], -score))[:k]
        rows.append(np.full(len(top), q))
        found.append(alive[top])
        scores.append(score[top])
    return np.concatenate(rows), np.concatenate(found), np.concatenate(scores)


def _one_per_id(rows: list) -> pd.DataFrame:
    found = pd.DataFrame(list(rows))
    if found["id"].duplicated().any():
        found = found.assign(order=found["vector"].map(tuple)).sort_values(["id", "order"]).drop_duplicates("id")
    return found


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Each query's ``k`` vectors of highest inner product: ``(query_id, rank, id, score)``.

    Both tables have ``(id long, vector array<long>)``; all vectors have the
    same length and no nulls.  Fewer than ``k`` candidates are all returned.
    Rows that repeat an id count as one, in both tables; if their vectors differ,
    the least one counts.
    Queries travel to the blocks of vectors, in blocks themselves: a task holds
    one block of each, and the vectors are moved once.
    """
    rows = vectors.count()
    blocks = 1 + rows // BLOCK_ROWS
    query_blocks = 1 + queries.count() // QUERY_ROWS
    packed = (
        vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
        .groupBy("block").agg(F.collect_list(F.struct("id", "vector")).alias("rows"))
    )
    asked = (
        queries.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(query_blocks)))
        .groupBy("part").agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows, asked in zip(batch["rows"], batch["queries"]):
                rows, asked = _one_per_id(rows), _one_per_id(asked)  # equal ids are in one block
                q, b, score = best_in_block(
                    _columns(asked["vector"]), asked["id"].to_numpy(), _columns(rows["vector"]), rows["id"].to_numpy(), k
                )
                yield pd.DataFrame({"query_id": asked["id"].to_numpy()[q], "id": rows["id"].to_numpy()[b], "score": score.astype(np.int64)})

    found = packed.join(asked, "block").select("rows", "queries").mapInPandas(search, "query_id long, id long, score long")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
    )


def whole_vectors(table: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``(id, vector)`` with every component ``x`` as ``floor(scale * x)``.

    Leaves out null and empty vectors and those with a null or non-finite component.
    """
    x = F.col(vector_col).cast("array<double>")
    fine = (F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return table.where(fine & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector")
    )
