"""Checks on physical plans: the work stays in the JVM and is done once."""

import pytest

from autobattle.plans import boards, crawl, predictions


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        predictions.predict_from_histories,
        predictions.predict_placement,
        boards.dedup_boards,
        boards.unit_pair_stats,
    ],
)
def test_documents_are_parsed_once_without_python(spark, tiny_dir, job):
    plan = plan_text(job(spark, tiny_dir))
    assert plan.count("from_json") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Cartesian" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_deduplication_combines_before_the_shuffle(spark, tiny_dir):
    plan = plan_text(boards.dedup_boards(spark, tiny_dir))
    assert "partial_min" in plan


def test_pick_rates_read_the_unique_boards_once(spark, tiny_dir):
    assert plan_text(boards.unit_pick_rate(spark, tiny_dir)).count("partial_min") == 1


def test_scans_read_only_needed_columns(spark, tiny_dir):
    plan = plan_text(predictions.predict_from_histories(spark, tiny_dir))
    assert "ReadSchema: struct<value:string>" in plan or "struct<value:string>" in plan
    depth = plan_text(crawl.history_depth(spark, tiny_dir))
    assert "struct<puuid:string,region:string,match_id:string,match_seq:bigint,fetched_at:timestamp" in depth


def test_recent_matches_limit_each_player_before_the_shuffle(spark, tiny_dir):
    plan = plan_text(crawl.recent_matches(spark, tiny_dir))
    assert "WindowGroupLimit" in plan
