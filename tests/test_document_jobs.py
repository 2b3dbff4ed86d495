"""Jobs over landed documents, row by row, against plain restatements."""

import json
from collections import Counter, defaultdict

import pytest

from autobattle.plans import crawl, outputs, predictions, regression
from autobattle.sources.tables import read_table
from tests import brute


@pytest.fixture(scope="module")
def landed(spark, odd_dir):
    """(landing, defect, document) of every landed document."""
    return [(r, *brute.classify(r.value)) for r in read_table(spark, odd_dir, "match_documents").collect()]


def same_json(text):
    """One form for equal JSON: sorted keys, and 8.0 as 8."""
    return json.dumps(json.loads(text, parse_float=lambda n: int(float(n)) if float(n).is_integer() else float(n)), sort_keys=True)


def units_of(units):
    return tuple((u["character_id"], u["rarity"], u["tier"]) for u in units)


def test_placement_by_level(spark, odd_dir, landed):
    latest = {}
    for r, reason, doc in landed:
        for p in [] if reason else doc["info"]["participants"]:
            key = doc["metadata"]["match_id"], p.get("puuid")
            if key not in latest or r.fetched_at > latest[key][0]:
                latest[key] = (r.fetched_at, p)
    levels = defaultdict(list)
    for _, p in latest.values():
        if brute.is_int(p.get("level")):
            levels[p["level"]].append((p["placement"], len(p["units"])))
    rows = regression.placement_by_level(spark, odd_dir).collect()
    assert {r.level: r.participants for r in rows} == {level: len(ps) for level, ps in levels.items()}
    for r in rows:
        places, sizes = zip(*levels[r.level])
        assert (r.avg_placement, r.avg_units) == pytest.approx((sum(places) / len(places), sum(sizes) / len(sizes)))
        assert r.top_four_share == pytest.approx(sum(p <= 4 for p in places) / len(places))


def history_stats(spark, tables):
    return brute.unit_stats(brute.dedup(r.value for r in read_table(spark, tables, "history_lines").collect()))


def test_join_board_stats(spark, odd_dir):
    stats = history_stats(spark, odd_dir)
    want = Counter()
    for r in read_table(spark, odd_dir, "user_boards").collect():
        slot = brute.user_slot(r.line)
        for (character, rarity, tier), (total, n) in stats.items():
            if slot == (character, tier):
                want[r.file_name, r.line_no, character, tier, rarity, round(total / n, 9), brute.pick(brute.W, rarity)] += 1
    rows = predictions.join_board_stats(spark, odd_dir).collect()
    assert want == Counter((r.board_id, r.line_no, r.character, r.tier, r.rarity, round(r.avg_placement, 9), r.weight) for r in rows)


def test_refreshed_unit_stats(spark, odd_dir):
    rows = outputs.refresh_unit_stats(spark, odd_dir).collect()
    assert {(r.character, r.rarity, r.tier): (r.placement_sum, r.n) for r in rows} == history_stats(spark, odd_dir)


def test_player_histories(spark, odd_dir):
    latest = {}
    for r in read_table(spark, odd_dir, "match_documents").where("value is not null").collect():
        key = r.region, r.match_id
        latest[key] = max(latest.get(key, (r.fetched_at, r.value)), (r.fetched_at, r.value))
    listed = defaultdict(set)
    for r in read_table(spark, odd_dir, "match_lists").collect():
        listed[r.region, r.puuid].add((-r.match_seq, r.match_id))
    want = set()
    for region, summoner, puuid in {(r.region, r.summoner_id, r.puuid) for r in read_table(spark, odd_dir, "summoners").collect()}:
        for rank, (_, match) in enumerate(sorted(listed[region, puuid])[:20], 1):
            if (region, match) in latest:
                want.add((region, summoner, puuid, match, rank, latest[region, match][1]))
    rows = [tuple(r) for r in crawl.player_histories(spark, odd_dir).collect()]
    assert len(rows) == len(want) and set(rows) == want
