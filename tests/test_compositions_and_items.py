"""Frequent compositions and item statistics against plain restatements."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pandas as pd
import pytest

from autobattle.operators import compositions
from autobattle.operators.compositions import frequent_groups
from autobattle.operators.documents import parse_documents
from autobattle.operators.items import boards_with_items, item_stats
from autobattle.plans import boards as jobs
from autobattle.schemas import UNITS_WITH_ITEMS, wrapped_document
from autobattle.sources.tables import read_table
from tests import brute


def groups_by_hand(boards, percent=1):
    """{characters: (boards, placement sum, top four)} over [(placement, characters)]."""
    found = defaultdict(lambda: [0, 0, 0])
    for placement, characters in boards:
        names = sorted(set(characters))
        for size in range(3, len(names) + 1):
            for group in combinations(names, size):
                f = found[group]
                f[0] += 1
                f[1] += placement
                f[2] += placement <= 4
    return {g: tuple(f) for g, f in found.items() if f[0] * 100 >= percent * len(boards)}


def as_dict(rows):
    out = {tuple(r.characters): (r.boards, round(r.avg_placement * r.boards), round(r.top_four_share * r.boards)) for r in rows}
    assert len(out) == len(rows) and all(r["size"] == len(r.characters) for r in rows)
    return out


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_frequent_compositions(spark, request, tables):
    path = request.getfixturevalue(tables)
    values = [r.value for r in read_table(spark, path, "match_documents").collect()]
    boards = [(placement, [brute.short_name(u[0]) for u in units]) for (_, placement), units in brute.dedup(values).items()]
    assert as_dict(jobs.frequent_compositions(spark, path).collect()) == groups_by_hand(boards)


def test_groups_found_in_blocks_are_those_of_all_boards(spark, monkeypatch):
    monkeypatch.setattr(compositions, "BLOCK_BOARDS", 60)
    rng = random.Random(4)
    boards = [(rng.randint(1, 8), rng.sample("abcdefghij", rng.choice([0, 1, 4, 7]))) for _ in range(700)]
    boards += [(2, list("vwxyz"))] * 7  # exactly 1% with the rest, all in one place
    table = spark.createDataFrame([(p, c, 0) for p, c in boards], "placement int, characters array<string>, size int").repartition(5)
    assert as_dict(frequent_groups(table, percent=5).collect()) == groups_by_hand(boards, 5)
    assert frequent_groups(table.limit(0)).collect() == []


def test_a_short_rest_joins_the_last_block():
    batches = [pd.DataFrame({"x": range(n)}) for n in (4, 4, 4, 3)]
    assert [len(b) for b in compositions._blocks(iter(batches), 5)] == [8, 7]
    assert list(compositions._blocks(iter([]), 5)) == []


def test_unit_item_stats(spark, odd_dir):
    best = {}
    for r in read_table(spark, odd_dir, "match_documents").collect():
        reason, doc = brute.classify(r.value)
        for p in [] if reason else doc["info"]["participants"]:
            if p["units"]:
                board = ([(u["character_id"], u["rarity"], u["tier"]) for u in p["units"]], [brute.item_numbers(u) for u in p["units"]])
                key = (doc["metadata"]["match_id"], p["placement"])
                best[key] = min(best.get(key, board), board)
    held, fielded = defaultdict(list), defaultdict(list)
    for (_, placement), (units, items) in best.items():
        for (character, _, _), numbers in zip(units, items):
            name = brute.short_name(character)
            fielded[name].append(placement)
            for item in set(numbers):
                held[name, item].append(placement)
    rows = jobs.unit_item_stats(spark, odd_dir).collect()
    assert Counter((r.character, r.item) for r in rows) == Counter(held.keys())
    for r in rows:
        places, own = held[r.character, r.item], fielded[r.character]
        assert r.n == len(places)
        assert r.avg_placement == pytest.approx(sum(places) / len(places))
        assert r.top_four_share == pytest.approx(sum(p <= 4 for p in places) / len(places))
        assert r.character_avg_placement == pytest.approx(sum(own) / len(own))


def test_items_of_other_types_are_ignored(spark):
    # A made-up document with odd item lists; the second copy of the board has lesser items.
    unit = "{'character_id': 'S1_Ash', 'rarity': 0, 'tier': 1, 'items': %s}"
    text = "{'metadata': {'match_id': 'M'}, 'info': {'participants': [{'placement': %d, 'units': [%s]}]}}"
    items = ["[7, 7, 'x', 2.5, None, True, 9]", "[7, 3]", "None"]
    documents = [text % (1, unit % items[0]), text % (1, unit % items[1]), text % (5, unit % items[2] + ", " + unit % items[0])]
    table = spark.createDataFrame([(d,) for d in documents], "value string")
    rows = item_stats(boards_with_items(parse_documents(table, schema=wrapped_document(UNITS_WITH_ITEMS)))).collect()
    assert {(r.item, r.n, r.avg_placement) for r in rows} == {(7, 2, 3.0), (3, 1, 1.0), (9, 1, 5.0)}
