import json

import pytest
from pyspark.sql import functions as F

from autobattle.functions.literal_text import to_strict_json
from autobattle.operators.documents import parse_documents
from autobattle.sources.history_files import scan_match_history
from autobattle.sources.tables import read_table
from tests import brute


@pytest.mark.parametrize("table", ["history_lines", "match_documents"])
@pytest.mark.parametrize("folder", ["odd", "small"])
def test_defect_reasons_match_a_python_parser(spark, odd_dir, small_dir, table, folder):
    tables = odd_dir if folder == "odd" else small_dir
    parsed = parse_documents(read_table(spark, tables, table)).select(
        "value", "error", F.col("doc.match_id").alias("mid"), F.col("doc.participants").alias("parts")
    )
    rows = parsed.collect()
    assert rows
    for r in rows:
        reason, doc = brute.classify(r.value)
        assert r.error == reason, (r.value or "")[:200]
        if reason is None:
            assert r.mid == doc["metadata"]["match_id"]
            got = [(p.placement, [(u.character_id, u.rarity, u.tier) for u in p.units]) for p in r.parts]
            assert got == brute.boards_of(doc)


def test_edge_documents(spark):
    # Made-up documents for the test: apostrophes, True/None, \xa0 escapes,
    # a quoted "True", truncation, and each kind of defect.
    ok = ("{'metadata': {'match_id': 'NA1_9', 'participants': ['p']}, 'info': {'is_ranked': True, "
          "'participants': [{'display_name': \"Ka'vel: True\", 'partner_group_id': None, 'placement': 2, "
          "'units': [{'character_id': 'S11_Ka\\'vel', 'rarity': 1, 'tier': 2, 'name': 'a\\xa0b'}]}]}}")
    rows = [
        (ok,),
        ('{"metadata": {"match_id": "NA1_8"}, "info": {"participants": [{"placement": 1, "units": []}]}}',),
        (ok[:60],),
        ("{}",),
        ("   ",),
        (None,),
        ("{'metadata': {'match_id': 'X'}, 'info': {}}",),
        ("{'metadata': {'match_id': 'X'}, 'info': {'participants': [{'placement': None, 'units': []}]}}",),
        ("{'metadata': {'match_id': 'X'}, 'info': {'participants': [{'placement': 1, 'units': "
         "[{'character_id': 'S11_A', 'rarity': 'x', 'tier': 1}]}]}}",),
        ("{'metadata': {'match_id': 'X'}, 'info': {'participants': [{'placement': 1, 'units': "
         "[{'character_id': 'Ash', 'rarity': 1, 'tier': 1}]}]}}",),
        ("{'metadata': {'match_id': 'X'}, 'info': {'participants': [{'placement': 1, 'units': "
         "[{'character_id': 'S1_', 'rarity': 1, 'tier': 1}]}]}}",),
        ("{'metadata': {'match_id': 'X'}, 'info': {'participants': [{'placement': 1, 'units': "
         "[{'character_id': 'S1_A', 'rarity': -1, 'tier': 4}]}]}}",),
    ]
    df = spark.createDataFrame(rows, "value string")
    got = parse_documents(df).select("error", F.col("doc.participants").alias("p")).collect()
    reasons = [r.error for r in got]
    assert reasons == [None, None, "unparseable", "no_match_id", "empty", "empty", "no_participants",
                       "bad_participant", "bad_unit", "bad_unit", "bad_unit", None]
    unit = got[0].p[0].units[0]
    assert unit.character_id == "S11_Ka'vel"
    assert [brute.classify(r[0])[0] for r in rows] == reasons


def test_normalized_text_is_strict_json_of_the_same_tree(spark, odd_dir):
    lines = read_table(spark, odd_dir, "history_lines")
    rows = lines.select("value", to_strict_json(F.col("value")).alias("json")).collect()
    for r in rows:
        reason, doc = brute.classify(r.value)
        if reason in ("empty", "unparseable"):
            assert r.json is None
        else:
            assert json.loads(r.json) == doc


def test_file_names_give_region_and_position(spark):
    df = spark.createDataFrame(
        [("crawl_1/na1player12_match_history.txt",), ("single/na1_challenger_match_history_1.txt",)],
        "file_name string",
    ).selectExpr("*", "current_timestamp() crawled_at", "1 line_no", "'' value")
    rows = scan_match_history(df).collect()
    assert (rows[0].region, rows[0].position) == ("na1", 12)
    assert (rows[1].region, rows[1].position) == (None, None)


def test_python_escapes_become_the_same_characters(spark):
    # Made-up values for the test: a non-printable astral character, an
    # escaped backslash before a U, BMP and Latin-1 escapes, and a control byte.
    trees = [
        {"a": "x\U000e0001y\U0001F600", "b": "\\U000e0001", "c": "​\xa0", "d": True, "e": None},
        {"a": "\U000e0001" * 2 + "\x07", "b": ["it's", 'say "hi"']},
    ]
    df = spark.createDataFrame([(repr(t),) for t in trees], "v string")
    got = [json.loads(r.j) for r in df.select(to_strict_json(F.col("v")).alias("j")).collect()]
    assert got == trees
