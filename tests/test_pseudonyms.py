"""Published match documents name nobody and keep every statistic."""

import json

import pyarrow as pa

from autobattle.operators import pseudonyms
from autobattle.plans import boards

SECRET = b"made up for this test"


def test_many_documents_are_renamed_in_small_parts():
    n = 1050
    batch = pa.record_batch({"match_id": [f"m{i}" for i in range(n)], "region": ["na1"] * n, "fetched_at": [0] * n,
                             "value": [f'{{"number": {i}}}' for i in range(n)]})
    parts = list(pseudonyms._renamed(iter([batch]), SECRET))
    assert max(p.num_rows for p in parts) <= 100
    assert [json.loads(v)["number"] for p in parts for v in p["value"].to_pylist()] == list(range(n))
