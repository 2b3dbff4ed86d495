import datetime as dt
import json
from collections import defaultdict
from itertools import combinations

import pytest

from autobattle.plans import approx, boards, predictions, regression
from autobattle.sources.tables import read_table
from tests import brute


@pytest.fixture(scope="module")
def landed(spark, odd_dir):
    """Valid landed documents as (row, doc) pairs."""
    out = []
    for r in read_table(spark, odd_dir, "match_documents").collect():
        reason, doc = brute.classify(r.value)
        if reason is None:
            out.append((r, doc))
    return out


@pytest.fixture(scope="module")
def landed_boards(landed):
    """{(match_id, placement): (units, region, version, set, datetime)} keeping the least units."""
    best = {}
    for r, doc in landed:
        info = doc["info"]
        for placement, units in brute.boards_of(doc):
            if not units:
                continue
            k = (doc["metadata"]["match_id"], placement)
            cand = (units, r.region, info.get("game_version"), info.get("set_number"), info.get("game_datetime"))
            if k not in best or cand < best[k]:
                best[k] = cand
    return best


@pytest.fixture(scope="module")
def participants(landed):
    """{(match_id, puuid): participant of the latest landing}."""
    latest = {}
    for r, doc in landed:
        for p in doc["info"]["participants"]:
            k = (doc["metadata"]["match_id"], p.get("puuid"))
            if k not in latest or r.fetched_at > latest[k][0]:
                latest[k] = (r.fetched_at, p, doc["info"].get("game_datetime"))
    return latest


def test_unit_stats_by_region_and_patch(spark, odd_dir, landed_boards):
    for job, idx, col in ((boards.unit_stats_by_region, 1, "region"), (boards.unit_stats_by_patch, 2, "game_version")):
        want = defaultdict(lambda: [0, 0])
        for (mid, placement), b in landed_boards.items():
            for cid, r, t in b[0]:
                a = want[(b[idx], brute.short_name(cid), r, t)]
                a[0] += placement
                a[1] += 1
        got = {(row[col], row.character, row.rarity, row.tier): [row.placement_sum, row.n] for row in job(spark, odd_dir).collect()}
        assert got == dict(want)


def test_character_reports(spark, odd_dir, landed_boards):
    occ = defaultdict(list)
    fielded = defaultdict(set)
    for key, b in landed_boards.items():
        for cid, _, _ in b[0]:
            occ[brute.short_name(cid)].append(key[1])
            fielded[brute.short_name(cid)].add(key)
    got = {r.character: r for r in boards.character_stats(spark, odd_dir).collect()}
    assert set(got) == set(occ)
    for c, ps in occ.items():
        assert got[c].n == len(ps) and got[c].boards == len(fielded[c])
        assert got[c].avg_placement == pytest.approx(sum(ps) / len(ps))
        assert got[c].top_four_share == pytest.approx(sum(p <= 4 for p in ps) / len(ps))
    hist = {(r.character, r.placement): (r.occurrences, r.share) for r in boards.placement_histogram_per_unit(spark, odd_dir).collect()}
    for c, ps in occ.items():
        for p in set(ps):
            assert hist[(c, p)][0] == ps.count(p)
            assert hist[(c, p)][1] == pytest.approx(ps.count(p) / len(ps))


def test_pick_rate_and_pairs(spark, odd_dir, landed_boards):
    set_boards = defaultdict(int)
    picks = defaultdict(int)
    pairs = defaultdict(list)
    for (mid, placement), b in landed_boards.items():
        set_boards[b[3]] += 1
        chars = sorted({brute.short_name(c) for c, _, _ in b[0]})
        for c in chars:
            picks[(b[3], c)] += 1
        for a, c in combinations(chars, 2):
            pairs[(a, c)].append(placement)
    got = {(r.set_number, r.character): (r.boards, r.set_boards) for r in boards.unit_pick_rate(spark, odd_dir).collect()}
    assert got == {k: (v, set_boards[k[0]]) for k, v in picks.items()}
    got_pairs = {(r.character_a, r.character_b): (r.boards, r.avg_placement) for r in boards.unit_pair_stats(spark, odd_dir).collect()}
    assert set(got_pairs) == set(pairs)
    for k, ps in pairs.items():
        assert got_pairs[k][0] == len(ps) and got_pairs[k][1] == pytest.approx(sum(ps) / len(ps))


def test_pick_rates_of_copies_and_unknown_sets(spark, tmp_path):
    def match(match_id, set_number, *boards):  # made up for the test
        players = [{"placement": i, "units": [{"character_id": c, "rarity": 1, "tier": 1} for c in b]} for i, b in enumerate(boards, 1)]
        return (json.dumps({"metadata": {"match_id": match_id}, "info": {"set_number": set_number, "participants": players}}),)

    rows = [match("a", 5, ["T_Ash", "T_Ash", "U_Ash"], ["T_Bo"], []), match("b", None, ["T_Ash"]), match("c", 6, ["T_Bo", "T_Ash"]), (None,), ("",)]
    rows += [rows[0], match("a", 5, ["T_Ash", "T_Cy"]), match("c", None, ["T_Bo", "T_Ash"])]
    spark.createDataFrame(rows, "value string").write.parquet(str(tmp_path / "match_documents.parquet"))
    # Of two equal boards, one without a set counts.
    assert {tuple(r) for r in boards.unit_pick_rate(spark, str(tmp_path)).collect()} == {(5, "Ash", 1, 2, 0.5), (5, "Bo", 1, 2, 0.5)}


def test_top_units_and_top_four(spark, odd_dir, landed_boards):
    stats = defaultdict(list)
    for (mid, placement), b in landed_boards.items():
        for cid, r, t in b[0]:
            stats[(brute.short_name(cid), r, t)].append(placement)
    rows = boards.unit_top_four_rate(spark, odd_dir).collect()
    assert {(r.character, r.rarity, r.tier): (r.n, r.top_four, r.wins) for r in rows} == {
        k: (len(v), sum(p <= 4 for p in v), sum(p == 1 for p in v)) for k, v in stats.items()
    }
    ranked = sorted(
        ((sum(v) / len(v), -len(v), k) for k, v in stats.items() if len(v) >= 30),
    )[:10]
    got = [(r.rank, (r.character, r.rarity, r.tier)) for r in boards.top_units(spark, odd_dir).orderBy("rank").collect()]
    assert got == [(i + 1, k) for i, (_, _, k) in enumerate(ranked)]


def test_board_sizes(spark, odd_dir, landed):
    best = {}
    for r, doc in landed:
        for placement, units in brute.boards_of(doc):
            k = (doc["metadata"]["match_id"], placement)
            cand = (len(units) == 0, units)
            if k not in best or cand < best[k]:
                best[k] = cand
    per = defaultdict(list)
    for (mid, placement), (_, units) in best.items():
        per[placement].append(len(units))
    got = {r.placement: r for r in boards.board_size_by_placement(spark, odd_dir).collect()}
    for p, sizes in per.items():
        assert got[p].boards == len(sizes)
        assert got[p].avg_units == pytest.approx(sum(sizes) / len(sizes))
        assert got[p].empty_share == pytest.approx(sum(s == 0 for s in sizes) / len(sizes))


def test_participant_reports(spark, odd_dir, participants):
    pts = [(p.get("level"), p["placement"]) for _, p, _ in participants.values() if brute.is_int(p.get("level"))]
    fit = regression.fit_placement_on_level(spark, odd_dir).collect()[0]
    n = len(pts)
    xb = sum(x for x, _ in pts) / n
    yb = sum(y for _, y in pts) / n
    sxx = sum((x - xb) ** 2 for x, _ in pts)
    slope = sum((x - xb) * (y - yb) for x, y in pts) / sxx
    assert fit.n == n and fit.slope == pytest.approx(slope) and fit.intercept == pytest.approx(yb - slope * xb)
    per = defaultdict(list)
    for (mid, puuid), (_, p, when) in participants.items():
        per[puuid].append((mid, p["placement"], when))
    got = {r.puuid: r for r in regression.player_avg_placement(spark, odd_dir).collect()}
    for puuid, ms in per.items():
        g = got[puuid]
        assert g.matches == len({m for m, _, _ in ms})
        assert g.avg_placement == pytest.approx(sum(p for _, p, _ in ms) / len(ms))
        first = dt.datetime.fromtimestamp(min(w for _, _, w in ms) / 1000, dt.timezone.utc).replace(tzinfo=None)
        assert g.first_game == first


def test_score_and_backtest(spark, odd_dir):
    values = [r.value for r in read_table(spark, odd_dir, "history_lines").collect()]
    best = brute.dedup(values)
    stats = brute.unit_stats(best)
    got = {(r.match_id, r.placement): r for r in predictions.score_past_boards(spark, odd_dir).collect()}
    assert set(got) == set(best)
    for k, units in best.items():
        rows, pred = brute.predict([(brute.short_name(c), t) for c, _, t in units], stats)
        assert got[k].matched_rows == rows
        assert got[k].predicted_placement == pytest.approx(pred)
    bt = predictions.backtest_predictions(spark, odd_dir).collect()
    assert all(r.predicted <= r.boards for r in bt)


def test_approximations_and_sample(spark, odd_dir, small_dir):
    values = [r.value for r in read_table(spark, small_dir, "history_lines").collect()]
    best = brute.dedup(values)
    occ = defaultdict(list)
    for (mid, placement), units in best.items():
        for cid, r, t in units:
            occ[(brute.short_name(cid), r, t)].append(placement)
    for r in approx.approx_unit_median_placement(spark, small_dir).collect():
        ps = occ[(r.character, r.rarity, r.tier)]
        assert r.n == len(ps)
        assert sum(p < r.median_placement for p in ps) <= 0.51 * len(ps)
        assert sum(p <= r.median_placement for p in ps) >= 0.49 * len(ps)
    a = {(r.match_id, r.placement) for r in approx.sample_boards(spark, small_dir, 0.3, 7).collect()}
    b = {(r.match_id, r.placement) for r in approx.sample_boards(spark, small_dir, 0.3, 7).collect()}
    assert a == b and a <= set(best)
    n = len(best)
    assert abs(len(a) - 0.3 * n) <= 4 * (n * 0.3 * 0.7) ** 0.5
    assert approx.sample_boards(spark, small_dir, 1.0, 7).count() == n


def test_augment_statistics(spark, odd_dir, participants):
    per = defaultdict(list)
    for _, p, _ in participants.values():
        for a in set(p.get("augments") or []):
            if a is not None:
                per[a].append(p["placement"])
    got = {r.augment: r for r in regression.augment_avg_placement(spark, odd_dir).collect()}
    assert set(got) == set(per)
    for a, ps in per.items():
        assert got[a].picks == len(ps)
        assert got[a].avg_placement == pytest.approx(sum(ps) / len(ps))


def test_distinct_player_estimates(spark, odd_dir, landed):
    players = defaultdict(set)
    matches = defaultdict(set)
    for r, doc in landed:
        matches[r.region].add(doc["metadata"]["match_id"])
        players[r.region].update(p.get("puuid") for p in doc["info"]["participants"] if p.get("puuid") is not None)
    got = {r.region: r for r in approx.approx_distinct_players(spark, odd_dir).collect()}
    assert set(got) == {g for g, ps in players.items() if ps}
    for region, r in got.items():
        exact = len(players[region])
        assert abs(r.players_estimate - exact) <= 0.05 * exact
        assert r.matches == len(matches[region])
    top = approx.approx_top_units(spark, odd_dir).orderBy("rank").collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    assert all(a.count_estimate >= b.count_estimate for a, b in zip(top, top[1:]))


def test_synergy_lift(spark, odd_dir, landed_boards):
    alone = defaultdict(list)
    together = defaultdict(list)
    for (mid, placement), b in landed_boards.items():
        chars = sorted({brute.short_name(c) for c, _, _ in b[0]})
        for c in chars:
            alone[c].append(placement)
        for a, c in combinations(chars, 2):
            together[(a, c)].append(placement)
    got = {(r.character_a, r.character_b): r for r in boards.unit_synergy_lift(spark, odd_dir).collect()}
    assert set(got) == set(together)
    for (a, c), ps in together.items():
        want = sum(ps) / len(ps) - (sum(alone[a]) / len(alone[a]) + sum(alone[c]) / len(alone[c])) / 2
        assert got[(a, c)].lift == pytest.approx(want)
        assert got[(a, c)].boards == len(ps)
