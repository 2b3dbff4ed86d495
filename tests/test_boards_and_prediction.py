import math

import pytest
from pyspark.sql import functions as F

from autobattle.functions.formatting import format_breakdown_line
from autobattle.functions.weights import ALTERNATE_WEIGHTS, DEFAULT_WEIGHTS
from autobattle.operators import boards as ops
from autobattle.operators.documents import parse_documents
from autobattle.operators.prediction import predict_boards, unit_effective_weights
from autobattle.plans import boards as board_jobs
from autobattle.plans import predictions as jobs
from autobattle.sources.tables import read_table
from tests import brute

# A made-up two-match history: the first document appears in two files,
# one board is empty, a unit is fielded twice and ids share a short name.
GOLDEN_LINES = [
    "{'metadata': {'match_id': 'NA1_1', 'participants': ['P1', 'P2', 'P3', 'P4']}, 'info': {'participants': "
    "[{'placement': 1, 'units': [{'character_id': 'S1_Ash', 'items': [7], 'rarity': 0, 'tier': 2}, "
    "{'character_id': 'S1_Bo', 'rarity': 4, 'tier': 2}, {'character_id': 'S1_Drake_Blue', 'rarity': 7, 'tier': 1}]}, "
    "{'placement': 2, 'units': [{'character_id': 'S1_Ash', 'rarity': 0, 'tier': 2}, {'character_id': 'S1_Ash', "
    "'rarity': 0, 'tier': 2}, {'character_id': 'S1_Cy', 'rarity': 2, 'tier': 3}]}, {'placement': 3, 'units': []}, "
    "{'placement': 4, 'units': [{'character_id': 'S1_Bo', 'rarity': 4, 'tier': 1}, {'character_id': 'S1_Drake_Red', "
    "'rarity': 5, 'tier': 1}]}]}}",
    "{'metadata': {'match_id': 'NA1_2', 'participants': ['P1', 'P5', 'P6']}, 'info': {'participants': "
    "[{'placement': 1, 'units': [{'character_id': 'S1_Bo', 'rarity': 4, 'tier': 2}, {'character_id': 'S1_Cy', "
    "'rarity': 2, 'tier': 3}]}, {'placement': 5, 'units': [{'character_id': 'S2_Ash', 'rarity': 0, 'tier': 2}]}, "
    "{'placement': 8, 'units': [{'character_id': 'S1_Ash', 'rarity': 0, 'tier': 1}, {'character_id': 'S1_Bo', "
    "'rarity': 4, 'tier': 2}]}]}}",
]

GOLDEN_BOARDS = {
    "plain": [("Ash", 2), ("Bo", 2), ("Cy", 3)],
    "repeated": [("Ash", 2), ("Ash", 2), ("Bo", 2)],
    "fanout": [("Drake", 1)],
    "partial": [("Ash", 2), ("Nobody", 1)],
    "unknown": [("Nobody", 1)],
}
GOLDEN_PREDICTIONS = {
    "plain": (3, 2.499355),
    "repeated": (3, 2.850069),
    "fanout": (2, 2.583034),
    "partial": (1, 2.5),
    "unknown": (0, None),
}


@pytest.fixture(scope="module")
def golden_stats(spark):
    lines = spark.createDataFrame(
        [("f1", 1, GOLDEN_LINES[0]), ("f1", 2, GOLDEN_LINES[1]), ("f2", 1, GOLDEN_LINES[0])],
        "file_name string, line_no int, value string",
    )
    boards = ops.dedup_boards(ops.document_boards(parse_documents(lines)))
    return ops.unit_avg_placement(ops.explode_units(boards))


def test_golden_statistics(golden_stats):
    got = {(r.character, r.rarity, r.tier): (r.placement_sum, r.n) for r in golden_stats.collect()}
    assert got == {
        ("Ash", 0, 1): (8, 1), ("Ash", 0, 2): (10, 4), ("Bo", 4, 1): (4, 1), ("Bo", 4, 2): (10, 3),
        ("Cy", 2, 3): (3, 2), ("Drake", 5, 1): (4, 1), ("Drake", 7, 1): (1, 1),
    }


@pytest.mark.parametrize("partitions", [1, 8])
def test_golden_predictions(spark, golden_stats, partitions):
    slots = spark.createDataFrame(
        [(b, i, c, t) for b, s in GOLDEN_BOARDS.items() for i, (c, t) in enumerate(s)],
        "board_id string, line_no int, character string, tier int",
    ).repartition(partitions)
    got = {r.board_id: (r.matched_rows, r.predicted_placement) for r in predict_boards(slots, golden_stats).collect()}
    for board, (rows, pred) in GOLDEN_PREDICTIONS.items():
        assert got[board][0] == rows
        assert (got[board][1] is None) if pred is None else got[board][1] == pytest.approx(pred, abs=1e-6)


def test_dedup_boards_keep_the_least_list(spark, odd_dir):
    values = [r.value for r in read_table(spark, odd_dir, "history_lines").collect()]
    want = brute.dedup(values)
    got = {
        (r.match_id, r.placement): [(u.character_id, u.rarity, u.tier) for u in r.units]
        for r in board_jobs.dedup_boards(spark, odd_dir).collect()
    }
    assert got == want


def test_unit_statistics_and_order(spark, odd_dir):
    values = [r.value for r in read_table(spark, odd_dir, "history_lines").collect()]
    want = brute.unit_stats(brute.dedup(values))
    rows = board_jobs.sorted_unit_stats(spark, odd_dir).collect()
    got = {(r.character, r.rarity, r.tier): (r.placement_sum, r.n) for r in rows}
    assert got == want
    keys = [(r.character.encode("utf-8"), r.tier, r.rarity) for r in sorted(rows, key=lambda r: r.ord)]
    assert keys == sorted(keys)
    assert [r.ord for r in sorted(rows, key=lambda r: r.ord)] == list(range(1, len(rows) + 1))


@pytest.mark.parametrize("alternate", [False, True])
def test_predictions_match_python(spark, odd_dir, alternate):
    values = [r.value for r in read_table(spark, odd_dir, "history_lines").collect()]
    stats = brute.unit_stats(brute.dedup(values))
    slots = {}
    for r in read_table(spark, odd_dir, "user_boards").collect():
        s = brute.user_slot(r.line)
        slots.setdefault(r.file_name, [])
        if s:
            slots[r.file_name].append(s)
    job = jobs.alternate_factors if alternate else jobs.predict_from_histories
    got = {r.board_id: (r.matched_rows, r.predicted_placement) for r in job(spark, odd_dir).collect()}
    assert set(got) == set(slots)
    for board, s in slots.items():
        rows, pred = brute.predict(s, stats, alternate)
        assert got[board][0] == rows
        if pred is None:
            assert got[board][1] is None
        else:
            assert got[board][1] == pytest.approx(pred, rel=1e-12)


def test_weight_tables_on_a_full_grid(spark):
    grid = spark.range(-1, 9).select(F.col("id").cast("int").alias("rarity")).crossJoin(
        spark.range(-1, 5).select(F.col("id").cast("int").alias("tier"))
    ).select("*", F.lit("X").alias("character"), F.lit(3.0).alias("avg_placement"))
    for weights, alternate in ((DEFAULT_WEIGHTS, False), (ALTERNATE_WEIGHTS, True)):
        rows = grid.select(
            "rarity", "tier", weights.effective_weight(F.col("rarity"), F.col("tier")).alias("w")
        ).collect()
        for r in rows:
            want = brute.effective_weight(r.rarity, r.tier, alternate)
            assert (r.w is None) if want is None else r.w == pytest.approx(want, rel=1e-12)
    eff = unit_effective_weights(grid).where("rarity = 8 or tier = -1").collect()
    assert all(r.effective_weight is None and r.weighted_placement is None for r in eff)


def test_breakdown_line_rounding(spark):
    df = spark.createDataFrame(
        [("Bo", 2, 4, 10 / 3, 1.774), ("Cy", 3, 2, 1.015625, 1.0), ("Dy", 1, 9, 2.0, None)],
        "c string, t int, r int, a double, w double",
    )
    rows = df.select(format_breakdown_line(F.col("c"), F.col("t"), F.col("r"), F.col("a"), F.col("w")).alias("l"))
    assert [r.l for r in rows.collect()] == ["Bo, 2, 4, 3.33333, 1.77400", "Cy, 3, 2, 1.01563, 1.00000", None]


def test_predict_from_board_lines_matches_python(spark, small_dir):
    lines = read_table(spark, small_dir, "board_lines").collect()
    best = {}
    for r in lines:
        bare = r.line.replace('"', "").replace("(", "").replace(")", "")
        while bare.endswith(", "):
            bare = bare[:-2]
        parts = bare.split(", ")
        if len(parts) < 2 or not parts[1].lstrip("+-").isdigit():
            continue
        units, bad = [], False
        for tok in parts[2:]:
            f = tok.split(",")
            if len(f) < 3 or not f[1].lstrip("+-").isdigit() or not f[2].lstrip("+-").isdigit() or brute.short_name(f[0]) is None:
                bad = True
                break
            units.append((f[0], int(f[1]), int(f[2])))
        if bad or not units:
            continue
        k = (parts[0], int(parts[1]))
        if k not in best or units < best[k]:
            best[k] = units
    stats = brute.unit_stats(best)
    got = {(r.character, r.rarity, r.tier): (r.placement_sum, r.n) for r in jobs.board_line_unit_stats(spark, small_dir).collect()}
    assert got == stats
    preds = {r.board_id: r for r in jobs.predict_from_board_lines(spark, small_dir).collect()}
    slots = {}
    for r in read_table(spark, small_dir, "user_boards").collect():
        s = brute.user_slot(r.line)
        slots.setdefault(r.file_name, [])
        if s:
            slots[r.file_name].append(s)
    for board, s in slots.items():
        rows, pred = brute.predict(s, stats)
        assert preds[board].matched_rows == rows
        got = preds[board].predicted_placement
        assert (got is None) if pred is None else math.isclose(got, pred, rel_tol=1e-12)


def test_five_places_round_from_the_exact_binary_value(spark):
    import random
    from decimal import ROUND_HALF_UP, Decimal

    from autobattle.functions.formatting import five_places

    rng = random.Random(5)
    values = [1.015625, 2.675, 1.005, 3.333335, 2.500005, 4.123455, 7.654325, 0.000005, 0.0, 8.0, 1.77400]
    values += [rng.uniform(0, 9) for _ in range(2000)]
    values += [round(rng.uniform(0, 9), 6) for _ in range(2000)]
    values += [-v for v in values[:50]]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in df.select("x", five_places(F.col("x")).alias("s")).collect():
        d = Decimal(r.x)
        q = (abs(d)).quantize(Decimal("0.00001"), ROUND_HALF_UP)
        want = ("-" if d < 0 and q != 0 else "") + str(q)
        assert r.s == want, r.x
