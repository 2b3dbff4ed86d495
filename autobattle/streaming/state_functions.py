"""Per-key state transitions for the streaming jobs (run inside Spark tasks).

Each function receives the new rows of one key in a micro-batch as pandas
frames plus the key's state, and returns the rows to emit.  They hold only
a key's own state, never a whole table.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd


def first_landing(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Emit a document key's earliest landing when the key is first seen.

    The state keeps the fetch time emitted.  Landings normally arrive in
    fetch order, so later ones emit nothing; should an earlier landing
    arrive late, it is emitted once as a correction and readers take the
    earliest emitted row per key.
    """
    best = None
    for pdf in frames:
        if len(pdf) == 0:
            continue
        row = pdf.sort_values("fetched_at", kind="stable").iloc[0]
        if best is None or row["fetched_at"] < best["fetched_at"]:
            best = row
    if best is None:
        return
    at = pd.Timestamp(best["fetched_at"])
    if state.exists and pd.Timestamp(state.get[0]) <= at:
        return
    state.update((at.to_pydatetime(),))
    yield pd.DataFrame(
        {"region": [key[0]], "match_id": [key[1]], "fetched_at": [best["fetched_at"]], "value": [best["value"]]}
    )
