import pytest
from pyspark.sql import functions as F

from autobattle.operators.regression import fit_line
from autobattle.sources.board_files import format_board_line, parse_board_line, parse_unit_tokens
from autobattle.sources.point_files import scan_xy_pairs
from autobattle.sources.user_boards import scan_user_board


def test_board_lines(spark):
    # Made-up board lines for the test, including deliberately broken ones.
    rows = [
        ("f", 1, '"NA1_1", 1, ("S1_Ash",0,2), ("S1_Bo",4,2)'),
        ("f", 2, '"NA1_1", 3, '),
        ("f", 3, '"NA1_1", x, ("S1_Ash",0,2)'),
        ("f", 4, '"NA1_1", 2, ("S1_Ash",0,x)'),
        ("f", 5, '"NA1_1", 2, ("Ash",0,1)'),
        ("f", 6, '"NA1_1", 2, ("S1_Ash",0)'),
        ("f", 7, '"NA1_1", 4, ("S1_Ash",-1,4,9), ("S1_Ash",-1,4,9)'),
        ("f", 8, '"NA1_1"'),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    split = {r.line_no: r for r in parse_board_line(lines).collect()}
    assert (split[1].match_id, split[1].placement, split[1].tokens) == ("NA1_1", 1, ["S1_Ash,0,2", "S1_Bo,4,2"])
    assert (split[2].tokens, split[2].error) == ([], None)
    assert split[3].error is not None and split[3].match_id is None and split[3].tokens is None
    assert split[8].error is not None
    typed = {r.line_no: r for r in parse_unit_tokens(parse_board_line(lines)).collect()}
    assert [tuple(u) for u in typed[1].units] == [("S1_Ash", 0, 2), ("S1_Bo", 4, 2)]
    assert typed[2].units == [] and not typed[2].has_error
    for bad in (3, 4, 5, 6, 8):
        assert typed[bad].has_error and typed[bad].units is None and typed[bad].placement is None
    assert [tuple(u) for u in typed[7].units] == [("S1_Ash", -1, 4)] * 2


def test_board_line_round_trip(spark):
    boards = spark.createDataFrame(
        [("NA1_1", 1, [("S1_Ash", 0, 2), ("S1_Ka'i", 4, 2)]), ("NA1_1", 3, [])],
        "match_id string, placement int, units array<struct<character_id:string,rarity:int,tier:int>>",
    )
    lines = boards.select(
        F.lit("f").alias("file_name"), F.col("placement").alias("line_no"),
        format_board_line(F.col("match_id"), F.col("placement"), F.col("units")).alias("line"),
    )
    assert [r.line for r in lines.orderBy("line_no").collect()] == [
        '"NA1_1", 1, ("S1_Ash",0,2), ("S1_Ka\'i",4,2)',
        '"NA1_1", 3, ',
    ]
    back = parse_unit_tokens(parse_board_line(lines)).orderBy("line_no").collect()
    assert [[tuple(u) for u in r.units] for r in back] == [[("S1_Ash", 0, 2), ("S1_Ka'i", 4, 2)], []]


def test_user_board_slots(spark):
    # Made-up user slots for the test, including malformed lines.
    rows = ["Wyrm, 2", "wyrm, 2", " Golem, 3", "Golem,  1 ", "Golem, 2, 0", "Golem,2", "", "Golem, x",
            "Golem, ", "Golem , 2", "Golem, 0", "Golem, 4"]
    df = spark.createDataFrame([("b", i + 1, line) for i, line in enumerate(rows)], "file_name string, line_no int, line string")
    got = [(r.character, r.tier, r.valid) for r in scan_user_board(df).orderBy("line_no").collect()]
    assert got == [
        ("Wyrm", 2, True), ("wyrm", 2, True), (" Golem", 3, True), ("Golem", 1, True), ("Golem", 2, True),
        (None, None, False), (None, None, False), (None, None, False), (None, None, False),
        ("Golem ", 2, True), ("Golem", 0, True), ("Golem", 4, True),
    ]


def test_points_and_line_fit(spark):
    # Made-up point lines for the test, including lines that are not points.
    rows = ["1, 2", "2.0, 4.0", "3e0, 5", " 4 ,  4 ", "5, 5, 9", "x, y", "", "6,3", "nan, 1", "7, ", "inf, 2"]
    df = spark.createDataFrame([("p", i + 1, line) for i, line in enumerate(rows)], "file_name string, line_no int, line string")
    pts = scan_xy_pairs(df)
    assert [r.valid for r in pts.orderBy("line_no").collect()] == [True] * 5 + [False] * 6
    fit = fit_line(pts).collect()[0]
    assert (fit.n, fit.x_bar, fit.y_bar) == (5, 3.0, 4.0)
    assert fit.slope == pytest.approx(0.6) and fit.intercept == pytest.approx(2.2)


@pytest.mark.parametrize("rows", [[], ["3, 1"], ["3, 1", "3, 2"]])
def test_line_fit_without_spread_in_x(spark, rows):
    df = spark.createDataFrame([("p", i, r) for i, r in enumerate(rows)], "file_name string, line_no int, line string")
    fit = fit_line(scan_xy_pairs(df)).collect()[0]
    assert fit.n == len(rows)
    assert fit.slope is None and fit.intercept is None
    assert (fit.x_bar is None) == (len(rows) == 0)
