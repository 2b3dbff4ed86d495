import datetime as dt
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from autobattle.plans import outputs, predictions, stores
from autobattle.sources.table_store import TableStore
from autobattle.sources.tables import read_table
from autobattle.sources.text_sink import read_partitioned_lines, write_partitioned_lines
from tests import brute


def fresh(name):
    return tempfile.mkdtemp(prefix=f"autobattle-{name}-")


def test_document_store_matches_python_and_is_idempotent(spark, odd_dir):
    docs = read_table(spark, odd_dir, "match_documents")
    path = fresh("docs")
    got = {(r.region, r.match_id): tuple(r)[2:] for r in stores.merge_match_documents_into(spark, docs, path).collect()}
    acc = {}
    for r in docs.collect():
        if r.value is None:
            continue
        k = (r.region, r.match_id)
        latest, first, n = acc.get(k, ((r.fetched_at, r.value), r.fetched_at, 0))
        acc[k] = (max(latest, (r.fetched_at, r.value)), min(first, r.fetched_at), n + 1)
    assert got == {k: (l[0], f, l[1], n) for k, (l, f, n) in acc.items()}
    again = {(r.region, r.match_id): tuple(r)[2:] for r in stores.merge_match_documents_into(spark, docs, path).collect()}
    assert again == got


def test_summoner_upsert(spark, odd_dir):
    summ = read_table(spark, odd_dir, "summoners")
    path = fresh("summoners")
    got = {(r.region, r.puuid): r for r in stores.upsert_summoners_into(spark, summ, path).collect()}
    per = defaultdict(list)
    for r in summ.collect():
        per[(r.region, r.puuid)].append(r)
    assert set(got) == set(per)
    for k, rs in per.items():
        last = max(rs, key=lambda r: r.fetched_at)
        named = [r for r in rs if r.name is not None]
        name = max(named, key=lambda r: r.fetched_at).name if named else None
        g = got[k]
        assert (g.summoner_id, g.summoner_level, g.revision_date, g.fetched_at, g.name, g.fetches) == (
            last.summoner_id, last.summoner_level, last.revision_date, last.fetched_at, name, len(rs)
        )
    again = stores.upsert_summoners_into(spark, summ, path).collect()
    assert {(r.region, r.puuid): r for r in again} == got


def test_incremental_statistics_count_each_key_from_its_first_batch(spark, odd_dir):
    lines = read_table(spark, odd_dir, "history_lines")
    rows = lines.collect()
    by_day = defaultdict(list)
    for r in rows:
        by_day[r.crawled_at.date()].append(r.value)
    counted = {}
    for day in sorted(by_day):
        for k, units in brute.dedup(by_day[day]).items():
            counted.setdefault(k, units)
    want = brute.unit_stats(counted)
    path = fresh("incremental")
    got = {(r.character, r.rarity, r.tier): (r.placement_sum, r.n)
           for r in stores.incremental_unit_stats_into(spark, lines, path).collect()}
    assert got == want
    assert {(r.character, r.rarity, r.tier): (r.placement_sum, r.n)
            for r in stores.incremental_unit_stats_into(spark, lines, path).collect()} == want


def test_days_of_history_hold_parsed_boards_and_no_text(spark, odd_dir, monkeypatch):
    split = []

    def day_batches(df, *args):
        split.append(df.columns)
        return batches(df, *args)

    batches = stores.day_batches
    monkeypatch.setattr(stores, "day_batches", day_batches)
    stores.incremental_unit_stats_into(spark, read_table(spark, odd_dir, "history_lines"), fresh("parsed-days"))
    assert split == [["crawled_at", "landed_row", "match"]]


def test_replayed_batch_changes_nothing(spark):
    store = TableStore(spark, fresh("store"), replace={"t": "k int, v int"}, append={"log": "k int"})
    add = spark.createDataFrame([(1, 1)], "k int, v int")
    def step(t):
        return {"t": t["t"].unionByName(add), "log": add.select("k")}

    assert store.apply("b1", step)
    assert not store.apply("b1", step)
    reopened = TableStore(spark, store.path, replace={"t": "k int, v int"}, append={"log": "k int"})
    assert not reopened.apply("b1", step)
    assert reopened.read("t").count() == 1 and reopened.read("log").count() == 1


def test_dynamic_overwrite_keeps_untouched_partitions(spark):
    path = fresh("sink")
    first = spark.createDataFrame([("na1", 1, 1, "a"), ("na1", 2, 1, "b")], "region string, position int, line_no int, value string")
    write_partitioned_lines(first, path, ["region", "position"], ["line_no"])
    second = spark.createDataFrame([("na1", 2, 1, "c"), ("na1", 2, 2, "")], "region string, position int, line_no int, value string")
    write_partitioned_lines(second, path, ["region", "position"], ["line_no"])
    back = {(r.region, r.position, r.line_no): r.value for r in read_partitioned_lines(spark, path).collect()}
    assert back == {("na1", 1, 1): "a", ("na1", 2, 1): "c", ("na1", 2, 2): ""}


def test_history_sink_keeps_the_latest_version(spark, odd_dir):
    lines = read_table(spark, odd_dir, "history_lines")
    got = outputs.sink_match_history_to(spark, lines, fresh("history"))
    latest = {}
    rows = lines.collect()
    for r in rows:
        if "player" not in r.file_name.rsplit("/", 1)[-1]:
            continue
        base = r.file_name.rsplit("/", 1)[-1]
        region, pos = base.split("player")[0], int(base.split("player")[1].split("_")[0])
        k = (region, pos)
        if k not in latest or r.crawled_at > latest[k]:
            latest[k] = r.crawled_at
    want = set()
    for r in rows:
        base = r.file_name.rsplit("/", 1)[-1]
        if "player" not in base:
            continue
        k = (base.split("player")[0], int(base.split("player")[1].split("_")[0]))
        if r.crawled_at == latest[k]:
            want.add((k[0], k[1], r.line_no, r.value))
    assert {tuple(r) for r in got.collect()} == want


def test_flatten_fails_on_defects_unless_skipping(spark, odd_dir):
    lines = read_table(spark, odd_dir, "history_lines")
    with pytest.raises(outputs.DefectiveInputError):
        outputs.flatten_histories_to(spark, lines, fresh("flat"), on_error="raise")
    out = fresh("flat")
    boards = outputs.flatten_histories_to(spark, lines, out, on_error="skip")
    defects = spark.read.parquet(f"{out}/defects")
    distinct_rows = lines.dropDuplicates(["file_name", "crawled_at", "line_no"]).collect()
    want_boards = sum(
        len(brute.boards_of(doc)) for doc in (brute.classify(r.value)[1] for r in distinct_rows
                                              if brute.classify(r.value)[0] is None)
    )
    assert boards.count() == want_boards
    assert defects.count() == sum(1 for r in distinct_rows if brute.classify(r.value)[0])
    files = spark.read.text(f"{out}/board_files")
    assert files.count() == want_boards
    assert boards.where(F.col("line").endswith(", ") != (F.size("units") == 0)).count() == 0


def test_resumed_ladder_crawl_keeps_earlier_positions(spark, small_dir):
    path = fresh("ladder")
    full = outputs.ladder_histories_to(spark, small_dir, path, start_from=1)
    first = {(r.snapshot_id, r.region, r.position, r.line_no): r.value for r in read_partitioned_lines(spark, path).collect()}
    resumed = outputs.ladder_histories_to(spark, small_dir, path, start_from=5)
    assert resumed.agg(F.min("position")).collect()[0][0] >= 5
    again = {(r.snapshot_id, r.region, r.position, r.line_no): r.value for r in read_partitioned_lines(spark, path).collect()}
    assert again == first
    # Each output holds its player's documents newest first.
    ranked = {(r.snapshot_id, r.region, r.position, r.rank): r.value for r in full.collect()}
    for (snap, region, pos, line_no), value in first.items():
        assert ranked[(snap, region, pos, line_no)] == value


def test_main_job_stores_statistics_and_defects(spark, odd_dir):
    lines = read_table(spark, odd_dir, "history_lines")
    boards = read_table(spark, odd_dir, "user_boards")
    with pytest.raises(outputs.DefectiveInputError):
        outputs.predict_from_histories_job(spark, lines, boards, fresh("main"), on_error="raise")
    out = fresh("main")
    preds = outputs.predict_from_histories_job(spark, lines, boards, out, on_error="skip")
    want = {tuple(r) for r in predictions.predict_from_histories(spark, odd_dir).collect()}
    assert {tuple(r) for r in preds.collect()} == want
    assert spark.read.parquet(f"{out}/unit_stats").count() > 0
    assert spark.read.parquet(f"{out}/defects").count() == sum(
        1 for r in lines.collect() if brute.classify(r.value)[0]
    )


def test_text_folders_round_trip(spark, small_dir, tmp_path):
    from autobattle.plans import board_files

    lines = read_table(spark, small_dir, "history_lines")
    folder = fresh("board-files") + "/files"
    outputs.sink_board_lines_to(spark, lines, folder)
    users = str(tmp_path / "users")
    for r in read_table(spark, small_dir, "user_boards").collect():
        path = tmp_path / "users" / r.file_name
        path.parent.mkdir(parents=True, exist_ok=True)
        with open(path, "a", encoding="utf-8") as f:
            f.write(r.line + "\n")
    got = {r.board_id: (r.matched_rows, r.predicted_placement)
           for r in board_files.predict_from_board_files(spark, folder, users).collect()}
    rows = read_table(spark, small_dir, "user_boards").orderBy("file_name", "line_no").collect()
    assert set(got) == {r.file_name for r in rows}
    histories = str(tmp_path / "histories")
    for r in lines.dropDuplicates(["file_name", "crawled_at", "line_no"]).orderBy("line_no").collect():
        path = tmp_path / "histories" / f"{r.crawled_at:%Y%m%d%H%M%S%f}" / r.file_name
        path.parent.mkdir(parents=True, exist_ok=True)
        with open(path, "a", encoding="utf-8") as f:
            f.write(r.value + "\n")
    flat = outputs.flatten_history_files(spark, histories, fresh("flat-files"), on_error="skip")
    want = outputs.flatten_histories_to(spark, lines, fresh("flat-table"), on_error="skip")
    assert flat.count() == want.count()
    assert {r.line for r in flat.collect()} == {r.line for r in want.collect()}


def test_rows_that_arrive_late_for_an_applied_day_enter_the_document_store(spark):
    schema = "match_id string, region string, fetched_at timestamp, value string"
    early = [("NA1_1", "na1", dt.datetime(2026, 1, 5, 1), "{}")]
    late = [("NA1_2", "na1", dt.datetime(2026, 1, 5, 2), "{}"), ("NA1_1", "na1", dt.datetime(2026, 1, 5, 3), "{'a': 1}")]
    path = fresh("late-documents")
    for rows, want in ((early, {"NA1_1": 1}), (early + late, {"NA1_1": 2, "NA1_2": 1}), (early + late, {"NA1_1": 2, "NA1_2": 1})):
        got = stores.merge_match_documents_into(spark, spark.createDataFrame(rows, schema), path)
        assert {r.match_id: r.landings for r in got.collect()} == want


def test_a_second_landing_of_player_fetches_updates_the_store(spark):
    schema = ("puuid string, region string, summoner_id string, name string, summoner_level int, "
              "revision_date timestamp, fetched_at timestamp")
    day = dt.datetime(2026, 1, 5)
    old, new = ("p", "na1", "s", "Old", 30, day, day), ("p", "na1", "s", "New", 31, day, day + dt.timedelta(days=1))
    path = fresh("later-fetches")
    for rows, want in (([old], ("Old", 1)), ([new], ("New", 2)), ([old, new], ("New", 2))):
        got = stores.upsert_summoners_into(spark, spark.createDataFrame(rows, schema), path).collect()
        assert [(r.name, r.fetches) for r in got] == [want]


def test_late_history_lines_are_counted_once(spark, odd_dir):
    lines = read_table(spark, odd_dir, "history_lines")
    first = lines.where("line_no % 2 = 0")
    path = fresh("late-lines")
    stores.incremental_unit_stats_into(spark, first, path)
    both = stores.incremental_unit_stats_into(spark, lines, path)
    whole = stores.incremental_unit_stats_into(spark, lines, fresh("all-lines"))
    assert both.agg({"n": "sum"}).first()[0] == whole.agg({"n": "sum"}).first()[0]


def test_a_batch_of_documents_stores_only_its_own_texts(spark):
    schema = "match_id string, region string, fetched_at timestamp, value string"
    rows = [(f"NA1_{i}", "na1", dt.datetime(2026, 1, 5 + i), "{}") for i in range(3)]
    path = fresh("document-texts")
    assert stores.merge_match_documents_into(spark, spark.createDataFrame(rows, schema), path).count() == 3
    assert spark.read.parquet(f"{path}/tables/texts").count() == 3
    assert "value" not in spark.read.parquet(f"{path}/tables/documents").columns


def test_history_lines_are_moved_once_for_their_files(spark, capsys):
    lines = spark.createDataFrame([("na1", 1, dt.datetime(2026, 1, 5), 1, "a")], "region string, position int, crawled_at timestamp, line_no int, value string")
    outputs.latest_version_lines(lines, ["region", "position"]).repartition("region", "position").explain()
    assert capsys.readouterr().out.count("Exchange") == 1
