"""Player reports, the crawl's next players and ratings against plain restatements."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from autobattle.learning.ratings import rate_players
from autobattle.plans import crawl, learning
from autobattle.sources.tables import read_table
from tests import brute


def landings(spark, tables):
    return read_table(spark, tables, "match_documents").where("value is not null").collect()


def millis(ts):
    return None if ts is None else round(ts.timestamp() * 1000)


def test_player_game_reports(spark, odd_dir):
    path = odd_dir
    games = defaultdict(list)
    for mid, doc in brute.latest_matches(landings(spark, path)).items():
        seats = {}
        for p in doc["info"]["participants"]:
            level = p.get("level") if brute.is_int(p.get("level")) else None
            seat = (p["placement"], [(u["character_id"], u["rarity"], u["tier"]) for u in p["units"]], level)
            if p.get("puuid") is not None and (p["puuid"] not in seats or seat[:2] < seats[p["puuid"]][:2]):
                seats[p["puuid"]] = seat
        time = doc["info"].get("game_datetime")
        for puuid, seat in seats.items():
            games[puuid].append((time is None, -(time or 0), mid, time, seat))
    want = Counter()
    for r in crawl.lookup_players_by_name(spark, path).collect():
        newest = sorted(games.get(r.puuid, []), key=lambda g: g[:3])[:20]
        for rank, (_, _, mid, time, (placement, units, level)) in enumerate(newest, 1):
            want[r.region, r.name, r.puuid, mid, rank, time, placement, level, tuple(units)] += 1
        if not newest:
            want[r.region, r.name, r.puuid, None, None, None, None, None, None] += 1
    rows = crawl.player_game_reports(spark, path).collect()
    assert want == Counter(
        (r.region, r.name, r.puuid, r.match_id, r.rank, millis(r.game_time), r.placement, r.level, None if r.units is None else tuple(map(tuple, r.units)))
        for r in rows
    )


def test_uncrawled_players(spark, odd_dir):
    path = odd_dir
    matches, times = defaultdict(set), defaultdict(list)
    for r in landings(spark, path):
        reason, doc = brute.classify(r.value)
        if reason in ("empty", "unparseable", "no_match_id"):
            continue
        info = doc.get("info") if isinstance(doc.get("info"), dict) else {}
        for puuid in doc["metadata"].get("participants") or []:
            if puuid is not None:
                matches[r.region, puuid].add(doc["metadata"]["match_id"])
                times[r.region, puuid] += [t for t in [info.get("game_datetime")] if brute.is_int(t)]
    listed = {(r.region, r.puuid) for r in read_table(spark, path, "match_lists").collect()}
    known = {(r.region, r.puuid) for r in read_table(spark, path, "summoners").collect()}
    want = {(*k, len(m), max(times[k], default=None), k in known) for k, m in matches.items() if k not in listed}
    rows = crawl.uncrawled_players(spark, path).collect()
    assert len(rows) == len(want)
    assert {(r.region, r.puuid, r.matches, millis(r.last_game), r.known) for r in rows} == want


def exact_ratings(matches):
    """{puuid: (rating, matches, duels, wins)} by Newton's method over [(match_id, [(puuid, placement)])]."""
    players, winners, losers, played = {}, [], [], defaultdict(set)
    for mid, seats in matches:
        for a, x in seats:
            for b, y in seats:
                if a is not None and b is not None and a != b and x < y:
                    winners.append(players.setdefault(a, len(players)))
                    losers.append(players.setdefault(b, len(players)))
                    played[a].add(mid)
                    played[b].add(mid)
    n, s = len(players), np.zeros(len(players))
    won, lost = np.bincount(winners, minlength=n), np.bincount(losers, minlength=n)
    for _ in range(30):
        surprise = 1 / (1 + np.exp(s[winners] - s[losers]))
        slope = np.bincount(winners, surprise, n) - np.bincount(losers, surprise, n) - s
        curve, weight = np.eye(n), surprise * (1 - surprise)
        for i, j, sign in ((winners, winners, 1), (losers, losers, 1), (winners, losers, -1), (losers, winners, -1)):
            np.add.at(curve, (i, j), sign * weight)
        s = s + np.linalg.solve(curve, slope)
    return {p: (1500 + 173.7178 * s[i], len(played[p]), won[i] + lost[i], won[i]) for p, i in players.items()}


def same_ratings(rows, want):
    assert {r.puuid: (r.matches, r.duels, r.wins) for r in rows} == {p: tuple(w[1:]) for p, w in want.items()}
    assert len(rows) == len(want)
    for r in rows:
        assert r.rating == pytest.approx(want[r.puuid][0], abs=1e-3)


def test_ratings_equal_the_exact_solution(spark, odd_dir):
    docs = brute.latest_matches(landings(spark, odd_dir))
    matches = [(mid, [(p.get("puuid"), p["placement"]) for p in doc["info"]["participants"]]) for mid, doc in docs.items()]
    same_ratings(learning.rate_players(spark, odd_dir).collect(), exact_ratings(matches))


def test_ratings_of_odd_matches(spark):
    # One player wins everything, one is in a match twice, one has no id, and two never meet the others.
    matches = [
        ("a", [("best", 1), ("x", 2), ("y", 3), (None, 4)]), ("b", [("best", 1), ("x", 2), ("x", 5), ("y", 2)]),
        ("c", [("best", 1), ("y", 1)]), ("d", [("p", 8), ("q", 1)]), ("e", [("alone", 1)]), ("f", []),
    ]
    table = spark.createDataFrame(
        [(m, [(p, place, 7) for p, place in seats]) for m, seats in matches],
        "match_id string, participants array<struct<puuid: string, placement: int, level: int>>",
    )
    same_ratings(rate_players(table).collect(), exact_ratings(matches))
    assert rate_players(table.limit(0)).collect() == []
