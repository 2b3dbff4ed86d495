"""Groups of characters that are often fielded together.

A group that is frequent over all boards is just as frequent in at least one
block of them.  So the groups frequent in some block are found first, then
counted over all boards: two passes whatever the size of a group, without a
shuffle of boards and without ever listing the groups of a single board.

Inside a block, a group's boards are those of the group without its last
character, narrowed to the boards that field that character too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Boards looked at together.  Small blocks would find chance groups.
BLOCK_BOARDS = 50_000


def _blocks(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """Whole blocks of at least ``rows`` rows; a short rest joins the last one."""
    held, size, full = [], 0, None
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= rows:
            if full is not None:
                yield full
            full, held, size = pd.concat(held), [], 0
    rest = [part for part in (full, *held) if part is not None and len(part)]
    if rest:
        yield pd.concat(rest)


def _grow(
    fielding: np.ndarray, boards: np.ndarray, wanted: Callable[[tuple[int, ...], int], bool], group: tuple[int, ...] = ()
) -> Iterator[tuple[tuple[int, ...], np.ndarray]]:
    """Every wanted group that extends ``group``, with the boards that field it, depth first."""
    for character in range(group[-1] + 1 if group else 0, len(fielding)):
        both = boards[fielding[character, boards]]
        longer = (*group, character)
        if wanted(longer, len(both)):
            yield longer, both
            yield from _grow(fielding, both, wanted, longer)


def _fielding(block: pd.DataFrame, place: dict[str, int]) -> np.ndarray:
    """``[character, board]``: whether the board fields the character."""
    fielding = np.zeros((len(place), len(block)), bool)
    for board, characters in enumerate(block["characters"]):
        fielding[[place[c] for c in characters if c in place], board] = True
    return fielding


def frequent_groups(boards: DataFrame, percent: int = 1, least_size: int = 3) -> DataFrame:
    """Groups of ``least_size`` or more characters fielded by at least ``percent`` % of the boards.

    ``boards`` has ``placement`` and ``characters``, an array of distinct names, and is
    read three times, so it should be stored.  Columns: ``characters`` (in
    code-point order), ``size``, ``boards``, ``avg_placement`` and ``top_four_share``.

    What is gathered on the way, characters and groups, is bounded by the share
    that a group must reach, not by the number of boards.
    """
    total = boards.count()
    fielded = boards.select(F.explode("characters").alias("character")).groupBy("character").count()
    names = sorted(r["character"] for r in fielded.where(F.col("count") * 100 >= percent * total).collect())
    place = {name: i for i, name in enumerate(names)}
    # No more partitions than whole blocks.
    blocks = boards.select("placement", "characters").coalesce(1 + total // BLOCK_BOARDS)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _blocks(batches, BLOCK_BOARDS):
            found = _grow(_fielding(block, place), np.arange(len(block)), lambda _, n: n > 0 and n * 100 >= percent * len(block))
            yield pd.DataFrame({"members": [list(group) for group, _ in found]})

    candidates = {tuple(r["members"]) for r in blocks.mapInPandas(find, "members array<int>").distinct().toLocalIterator()}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _blocks(batches, BLOCK_BOARDS):
            placement = block["placement"].to_numpy()
            rows = [
                ([names[c] for c in group], len(who), int(placement[who].sum()), int((placement[who] <= 4).sum()))
                for group, who in _grow(_fielding(block, place), np.arange(len(block)), lambda group, n: n > 0 and group in candidates)
                if len(group) >= least_size
            ]
            yield pd.DataFrame(rows, columns=["characters", "boards", "placements", "top_four"])

    counted = blocks.mapInPandas(count, "characters array<string>, boards long, placements long, top_four long")
    sums = counted.groupBy("characters").agg(*[F.sum(c).alias(c) for c in ("boards", "placements", "top_four")])
    return sums.where(F.col("boards") * 100 >= percent * F.lit(total)).select(
        "characters",
        F.size("characters").alias("size"),
        "boards",
        (F.col("placements") / F.col("boards")).alias("avg_placement"),
        (F.col("top_four") / F.col("boards")).alias("top_four_share"),
    )
