"""Suggested units, region runs and strength predictions against plain restatements."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from autobattle.learning.strengths import fit_unit_strengths, ranking_slopes
from autobattle.operators.suggestions import suggest_units
from autobattle.plans import crawl, learning, predictions
from autobattle.sources.tables import read_table
from tests import brute

CUTOFF = 1_773_619_200_000  # 2026-03-16 00:00 UTC


def user_boards(spark, tables):
    boards = defaultdict(list)
    for r in read_table(spark, tables, "user_boards").collect():
        slot = brute.user_slot(r.line)
        boards[r.file_name] += [slot] if slot else []
    return boards


def boards_with_info(spark, tables):
    """{(match_id, placement): (units, set number, game time)} of the least copies."""
    best = {}
    for r in read_table(spark, tables, "match_documents").collect():
        reason, doc = brute.classify(r.value)
        for placement, units in [] if reason else brute.boards_of(doc):
            if units:
                key, info = (doc["metadata"]["match_id"], placement), doc["info"]
                copy = (units, info.get("set_number"), info.get("game_datetime"))
                if key not in best or copy[0] < best[key][0]:
                    best[key] = copy
    return best


def weighted_sums(slots, stats):
    num = den = 0.0
    for character, tier in slots:
        for (c, r, t), (total, n) in stats.items():
            weight = brute.effective_weight(r, t) if (c, t) == (character, tier) else None
            if weight is not None:
                num += total / n * weight
                den += weight
    return num, den


def test_suggest_next_units(spark, odd_dir):
    path = odd_dir
    boards = boards_with_info(spark, path)
    stats = brute.unit_stats({k: b[0] for k, b in boards.items()})
    newest = max(b[1] for b in boards.values() if b[1] is not None)
    seen = Counter((brute.short_name(c), t) for units, number, _ in boards.values() if number == newest for c, _, t in units)
    tried = {unit: weighted_sums([unit], stats) for unit, n in seen.items() if n >= 30}
    assert tried
    got = defaultdict(list)
    for r in predictions.suggest_next_units(spark, path).orderBy("board_id", "rank").collect():
        got[r.board_id].append(r)
    for board, slots in user_boards(spark, path).items():
        num, den = weighted_sums(slots, stats)
        options = sorted(
            (round((num + n) / (den + d), 6), c, t) for (c, t), (n, d) in tried.items() if den + d and c not in {s[0] for s in slots}
        )[:3]
        rows = got.pop(board, [])
        assert [r["rank"] for r in rows] == list(range(1, len(options) + 1))
        assert [r.new_placement for r in rows] == pytest.approx([o[0] for o in options], abs=2e-6)
        assert [(r.character, r.tier) for r in rows] == [o[1:] for o in options]
        assert all((r.current_placement is None) if not den else r.current_placement == pytest.approx(num / den) for r in rows)
    assert not got


def test_no_candidates_give_no_suggestions(spark):
    slots = spark.createDataFrame([("b", "Ash", 1)], "board_id string, character string, tier int")
    stats = spark.createDataFrame([("Ash", 1, 0, 4.0)], "character string, tier int, rarity int, avg_placement double")
    assert suggest_units(slots, stats, stats.select("character", "tier").limit(0)).collect() == []
    assert suggest_units(slots, stats, stats.select("character", "tier")).collect() == []  # already on the board


def test_predict_from_region_ladder(spark, odd_dir):
    path = odd_dir
    newest = {}
    for r in read_table(spark, path, "ladder_snapshots").collect():
        newest[r.region] = max(newest.get(r.region, (r.fetched_at, r.snapshot_id)), (r.fetched_at, r.snapshot_id))
    documents = defaultdict(set)
    for r in crawl.ladder_histories(spark, path).collect():
        if r.snapshot_id == newest[r.region][1]:
            documents[r.region].add(r.value)
    want = {}
    for region in newest:
        valid = [brute.classify(v) for v in documents[region]]
        matches = len({doc["metadata"]["match_id"] for reason, doc in valid if reason is None})
        stats = brute.unit_stats(brute.dedup(documents[region]))
        for board, slots in user_boards(spark, path).items():
            want[region, board] = (matches, *brute.predict(slots, stats))
    got = {(r.region, r.board_id): tuple(r)[2:] for r in predictions.predict_from_region_ladder(spark, path).collect()}
    assert set(got) == set(want)
    for key, row in want.items():
        assert got[key] == pytest.approx(row)
    some = sorted(newest)[0]
    alone = predictions.predict_from_region_ladder(spark, path, [some, "nowhere"]).collect()
    assert {r.region for r in alone} == {some, "nowhere"}
    for r in alone:
        assert tuple(r)[2:] == (pytest.approx(want[r.region, r.board_id]) if r.region == some else (0, 0, None))


def test_strength_predictions_cover_user_boards_and_later_games(spark, small_dir):
    boards = boards_with_info(spark, small_dir)
    rows = learning.predict_with_unit_strengths(spark, small_dir).collect()
    later = {k: b for k, b in boards.items() if b[2] is not None and b[2] >= CUTOFF}
    earlier = {k: b[0] for k, b in boards.items() if b[2] is not None and b[2] < CUTOFF}
    users = user_boards(spark, small_dir)
    assert Counter((r.kind, r.board_id, r.placement) for r in rows) == Counter(
        [("user", b, None) for b in users] + [("game", *k) for k in later]
    )
    all_stats, early_stats = brute.unit_stats({k: b[0] for k, b in boards.items()}), brute.unit_stats(earlier)
    for r in rows:
        stats = all_stats if r.kind == "user" else early_stats
        slots = users[r.board_id] if r.kind == "user" else [(brute.short_name(c), t) for c, _, t in later[r.board_id, r.placement][0]]
        average = brute.predict(slots, stats)[1]
        assert r.average_prediction == (None if average is None else pytest.approx(average))
        known = {(c, t) for c, _, t in stats}
        assert (r.strength_prediction is None) == (not known & set(slots))
        assert r.strength_prediction is None or 1 <= r.strength_prediction <= 8


def test_strengths_predict_later_games_better_than_averages(spark, test_data_root):
    out = learning.predict_with_unit_strengths(spark, f"{test_data_root}/sf0.1").where("kind = 'game'")
    strength, average = out.agg(
        F.avg(F.abs(F.col("strength_prediction") - F.col("placement"))), F.avg(F.abs(F.col("average_prediction") - F.col("placement")))
    ).first()
    assert strength <= 1.7 and strength < average


def test_slopes_are_those_of_the_likelihood():
    rng = np.random.default_rng(3)
    fielded, sizes = rng.integers(0, 3, (4, 5, 6)).astype(float), np.array([5, 3, 1, 4])
    for match, size in enumerate(sizes):
        fielded[match, size:] = 0
    at = rng.normal(size=6)

    def likelihood(strengths):
        scores = [fielded[m, :size] @ strengths for m, size in enumerate(sizes)]
        return sum(s[k] - np.log(np.exp(s[k:]).sum()) for s in scores for k in range(len(s)))

    value, gradient, curvature = ranking_slopes(fielded, sizes, at)
    assert value == pytest.approx(likelihood(at))
    steps = np.eye(6) * 1e-5
    assert gradient == pytest.approx([(likelihood(at + e) - likelihood(at - e)) / 2e-5 for e in steps], abs=1e-6)
    slopes = [(ranking_slopes(fielded, sizes, at + e)[1] - ranking_slopes(fielded, sizes, at - e)[1]) / 2e-5 for e in steps]
    assert curvature == pytest.approx(-np.array(slopes), abs=1e-6)


def test_fitted_strengths_leave_no_slope(spark):
    ash, bo = ("S1_Ash", 0, 1), ("S1_Bo", 0, 2)
    boards = [("m", 1, [ash, ash]), ("m", 2, [bo]), ("m", 3, []), ("n", 1, [bo]), ("n", 2, [ash]), ("o", 1, [ash])]
    table = spark.createDataFrame(boards, "match_id string, placement int, units array<struct<character_id: string, rarity: int, tier: int>>")
    fitted = {r.character: r for r in fit_unit_strengths(table).collect()}
    assert {c: r.n for c, r in fitted.items()} == {"Ash": 4, "Bo": 2}
    fielded = np.array([[[2, 0], [0, 1], [0, 0]], [[0, 1], [1, 0], [0, 0]], [[1, 0], [0, 0], [0, 0]]], float)
    strengths = np.array([fitted["Ash"].strength, fitted["Bo"].strength])
    assert ranking_slopes(fielded, np.array([3, 2, 1]), strengths)[1] == pytest.approx(strengths, abs=1e-5)
    assert fit_unit_strengths(table.limit(0)).collect() == []
