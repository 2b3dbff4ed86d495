"""Property tests: invariants that must hold for any input, on generated rows."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from autobattle.functions.weights import Weights
from autobattle.operators import boards as ops
from autobattle.operators.prediction import predict_boards
from autobattle.operators.regression import fit_line
from autobattle.sources.board_files import format_board_line, parse_board_line, parse_unit_tokens

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Generated ids look like real ones but are made up for the test; they avoid
# the separators of the line format.
NAME = st.text(alphabet=st.sampled_from("AbcdeKa'lorZé"), min_size=1, max_size=6)
UNIT = st.tuples(NAME.map(lambda n: f"S11_{n}"), st.integers(-1, 8), st.integers(0, 4))
BOARD = st.tuples(st.integers(1, 8), st.lists(UNIT, max_size=9))
UNITS_TYPE = "array<struct<character_id:string,rarity:int,tier:int>>"


@SETTINGS
@given(st.lists(BOARD, min_size=1, max_size=40))
def test_board_lines_parse_back_to_their_boards(spark, boards):
    rows = [(f"NA1_{i}", placement, units) for i, (placement, units) in enumerate(boards)]
    df = spark.createDataFrame(rows, f"match_id string, placement int, units {UNITS_TYPE}")
    lines = df.select(
        F.lit("f").alias("file_name"),
        F.col("placement").alias("line_no"),
        format_board_line(F.col("match_id"), F.col("placement"), F.col("units")).alias("line"),
        F.col("match_id").alias("want_id"),
        F.col("units").alias("want_units"),
    )
    back = parse_unit_tokens(parse_board_line(lines)).collect()
    for r in back:
        assert not r.has_error
        assert r.match_id == r.want_id
        assert [tuple(u) for u in r.units] == [tuple(u) for u in r.want_units]


@SETTINGS
@given(
    st.lists(st.tuples(NAME, st.integers(0, 7), st.integers(0, 3), st.floats(1, 8)), min_size=1, max_size=30),
    st.lists(st.tuples(NAME, st.integers(0, 3)), min_size=1, max_size=12),
    st.floats(0.01, 100),
)
def test_prediction_lies_within_matched_averages_and_ignores_weight_scale(spark, stats, slots, scale):
    unique = {(c, r, t): a for c, r, t, a in stats}
    stats = [(c, r, t, a) for (c, r, t), a in unique.items()]
    stats_df = spark.createDataFrame(stats, "character string, rarity int, tier int, avg_placement double")
    slot_df = spark.createDataFrame(
        [("b", i, c, t) for i, (c, t) in enumerate(slots)], "board_id string, line_no int, character string, tier int"
    )
    base = Weights()
    scaled = Weights(rarity_weights=tuple(w * scale for w in base.rarity_weights))
    p1 = predict_boards(slot_df, stats_df, weights=base).collect()[0]
    p2 = predict_boards(slot_df, stats_df, weights=scaled).collect()[0]
    matched = [a for c, r, t, a in stats for sc, st_ in slots if c == sc and t == st_ and t > 0]
    if p1.predicted_placement is None:
        assert p2.predicted_placement is None
        return
    assert min(matched) - 1e-9 <= p1.predicted_placement <= max(matched) + 1e-9
    assert math.isclose(p1.predicted_placement, p2.predicted_placement, rel_tol=1e-9)


@SETTINGS
@given(st.floats(-50, 50), st.floats(-5, 5), st.lists(st.integers(-20, 20), min_size=2, max_size=40, unique=True))
def test_line_fit_recovers_an_exact_line(spark, a, b, xs):
    df = spark.createDataFrame([(float(x), a + b * x) for x in xs], "x double, y double")
    fit = fit_line(df).collect()[0]
    assert fit.n == len(xs)
    assert math.isclose(fit.slope, b, rel_tol=1e-6, abs_tol=1e-6)
    assert math.isclose(fit.intercept, a, rel_tol=1e-6, abs_tol=1e-5)


@SETTINGS
@given(st.lists(BOARD, min_size=1, max_size=30), st.integers(1, 3), st.integers(1, 7))
def test_deduplication_ignores_copies_and_partitioning(spark, boards, copies, partitions):
    rows = [(f"NA1_{i % 5}", placement, units) for i, (placement, units) in enumerate(boards)]
    df = spark.createDataFrame(rows, f"match_id string, placement int, units {UNITS_TYPE}")
    once = {(r.match_id, r.placement, tuple(map(tuple, r.units))) for r in ops.dedup_boards(df).collect()}
    many = df
    for _ in range(copies - 1):
        many = many.unionByName(df)
    again = {
        (r.match_id, r.placement, tuple(map(tuple, r.units)))
        for r in ops.dedup_boards(many.repartition(partitions)).collect()
    }
    assert once == again
    want = {}
    for mid, placement, units in rows:
        if units and ((mid, placement) not in want or units < want[(mid, placement)]):
            want[(mid, placement)] = units
    assert once == {(m, p, tuple(u)) for (m, p), u in want.items()}
