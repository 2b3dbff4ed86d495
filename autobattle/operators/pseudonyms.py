"""Match documents that name neither players nor matches, for sharing.

Pseudonyms are keyed hashes: equal ids get equal pseudonyms everywhere, and
only someone with the secret can tell which id belongs to which.
"""

from __future__ import annotations

import hashlib
import hmac
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autobattle.functions.barrier import evaluate_once
from autobattle.functions.literal_text import to_strict_json

DOCUMENTS_AT_ONCE = 100


def pseudonym(secret: bytes, kind: str, name: str) -> str:
    """The pseudonym of a ``kind`` of id, 64 hex digits."""
    return hmac.new(secret, f"{kind}:{name}".encode("utf-8", "surrogatepass"), hashlib.sha256).hexdigest()


def without_names(document: dict, secret: bytes) -> dict:
    """``document`` with pseudonyms for its string ids and no display names; whatever else it holds stays."""
    metadata, info = document.get("metadata"), document.get("info")
    if isinstance(metadata, dict):
        if isinstance(metadata.get("match_id"), str):
            metadata["match_id"] = pseudonym(secret, "match", metadata["match_id"])
        if isinstance(metadata.get("participants"), list):
            metadata["participants"] = [pseudonym(secret, "player", p) if isinstance(p, str) else p for p in metadata["participants"]]
    participants = info.get("participants") if isinstance(info, dict) else None
    for player in participants if isinstance(participants, list) else []:
        if isinstance(player, dict):
            if isinstance(player.get("puuid"), str):
                player["puuid"] = pseudonym(secret, "player", player["puuid"])
            if "display_name" in player:
                player["display_name"] = None
    return document


def _renamed(batches: Iterator[pa.RecordBatch], secret: bytes) -> Iterator[pa.RecordBatch]:
    """The batches in small parts, as a document takes many times its text's memory while it is rewritten."""
    for batch in batches:
        for at in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
            part = batch.slice(at, DOCUMENTS_AT_ONCE)
            ids = [None if m is None else pseudonym(secret, "match", m) for m in part["match_id"].to_pylist()]
            values = [json.dumps(without_names(json.loads(v.as_py()), secret)) for v in part["value"]]
            yield pa.record_batch(
                [pa.array(ids, pa.string()), part["region"], part["fetched_at"], pa.array(values, pa.string())],
                names=["match_id", "region", "fetched_at", "value"],
            )


def anonymous_documents(landed: DataFrame, secret: bytes) -> DataFrame:
    """``(match_id, region, fetched_at, value)`` of the landed documents that can be read, without names.

    Rows whose ``value`` is not a whole JSON object or Python dump of a dict are
    left out; repeated rows stay.  A null ``match_id`` stays null.
    """
    read = evaluate_once(landed.select("match_id", "region", "fetched_at", "value"), document=to_strict_json(F.col("value")))
    readable = read.where(F.col("document").startswith("{")).select("match_id", "region", "fetched_at", F.col("document").alias("value"))
    return readable.mapInArrow(
        lambda batches: _renamed(batches, secret), "match_id string, region string, fetched_at timestamp, value string"
    )
