import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from autobattle.operators import ladder, players
from autobattle.plans import crawl as jobs
from autobattle.sources.tables import read_table


def test_positions_and_resume(spark):
    # Made-up ladder snapshot and player ids for the test.
    snaps = spark.createDataFrame(
        [(1, "na1", [("S9", 10), ("S2", 30), ("S5", None)])],
        "snapshot_id bigint, region string, entries array<struct<summonerId:string, leaguePoints:int>>",
    ).select("*", F.current_timestamp().alias("fetched_at"))
    pos = ladder.ladder_positions(snaps)
    assert [(r.position, r.summoner_id, r.league_points) for r in pos.orderBy("position").collect()] == [
        (1, "S9", 10), (2, "S2", 30), (3, "S5", None)
    ]
    resumed = ladder.resume_from_position(pos, 2)
    assert [(r.position, r.summoner_id) for r in resumed.orderBy("position").collect()] == [(2, "S2"), (3, "S5")]
    assert ladder.resume_from_position(pos, 4).count() == 0
    players_df = spark.createDataFrame([("na1", "S2", "P2"), ("na1", "S2", "P2"), ("na1", "S5", "P5")],
                                       "region string, summoner_id string, puuid string")
    resolved = ladder.resolve_player_ids(resumed, players_df)
    assert sorted((r.position, r.puuid) for r in resolved.collect()) == [(2, "P2"), (3, "P5")]
    assert [r.summoner_id for r in ladder.unresolved_entries(pos, players_df).collect()] == ["S9"]


def test_recent_matches_match_python(spark, odd_dir):
    rows = read_table(spark, odd_dir, "match_lists").collect()
    per = defaultdict(set)
    for r in rows:
        per[(r.region, r.puuid)].add((r.match_id, r.match_seq))
    for count, start in ((25, 0), (5, 2)):
        want = set()
        for (region, puuid), ms in per.items():
            ranked = sorted(ms, key=lambda m: (-m[1], m[0]))
            for i, (mid, seq) in enumerate(ranked[start:start + count]):
                want.add((region, puuid, mid, seq, start + i + 1))
        got = {tuple(r) for r in jobs.recent_matches(spark, odd_dir, count, start).collect()}
        assert got == want


def test_latest_documents_and_missing(spark, odd_dir):
    docs = read_table(spark, odd_dir, "match_documents").collect()
    latest = {}
    for r in docs:
        if r.value is None:
            continue
        k = (r.region, r.match_id)
        if k not in latest or r.fetched_at > latest[k][0]:
            latest[k] = (r.fetched_at, r.value)
    lists = read_table(spark, odd_dir, "match_lists").collect()
    pairs = {(r.region, r.puuid, r.match_id) for r in lists}
    want = {(g, p, m, latest[(g, m)][1]) for g, p, m in pairs if (g, m) in latest}
    got = {tuple(r) for r in jobs.attach_match_documents(spark, odd_dir).collect()}
    assert got == want
    missing = {(r.region, r.match_id) for r in jobs.missing_documents(spark, odd_dir).collect()}
    assert missing == {(g, m) for g, _, m in pairs if (g, m) not in latest}


def test_name_lookups_and_history(spark, odd_dir):
    summ = read_table(spark, odd_dir, "summoners").collect()
    current = {}
    for r in summ:
        if r.name is None:
            continue
        k = (r.region, r.puuid)
        if k not in current or r.fetched_at > current[k][0]:
            current[k] = (r.fetched_at, r.name)
    got = jobs.lookup_players_by_name(spark, odd_dir).collect()
    reqs = defaultdict(int)
    for r in read_table(spark, odd_dir, "name_lookups").collect():
        reqs[(r.region, r.name)] += 1
    want = set()
    for (region, name), n in reqs.items():
        found = [p for (g, p), (_, nm) in current.items() if g == region and nm == name]
        want |= {(region, name, p, True, n) for p in found} or {(region, name, None, False, n)}
    assert {tuple(r) for r in got} == want
    runs = defaultdict(list)
    for r in sorted((r for r in summ if r.name is not None), key=lambda r: r.fetched_at):
        seq = runs[(r.region, r.puuid)]
        if seq and seq[-1][0] == r.name:
            seq[-1][2] = r.fetched_at
            seq[-1][3] += 1
        else:
            seq.append([r.name, r.fetched_at, r.fetched_at, 1])
    want_runs = {(g, p, n, a, b, c) for (g, p), seq in runs.items() for n, a, b, c in seq}
    assert {tuple(r) for r in jobs.summoner_name_history(spark, odd_dir).collect()} == want_runs


def test_ladder_movement(spark):
    # Made-up snapshots for the test: a repeated id, a new id, another region.
    rows = [
        (1, "na1", "2026-01-01 00:00:00", [("A", 10), ("B", 20), ("A", 5)]),
        (2, "na1", "2026-01-02 00:00:00", [("B", 25), ("A", 12), ("C", 1)]),
        (3, "kr", "2026-01-02 00:00:00", [("A", 1)]),
    ]
    snaps = spark.createDataFrame(
        rows, "snapshot_id bigint, region string, ts string, entries array<struct<summonerId:string, leaguePoints:int>>"
    ).select("snapshot_id", "region", F.to_timestamp("ts").alias("fetched_at"), "entries")
    got = {(r.snapshot_id, r.position): tuple(r)[3:] for r in ladder.ladder_movement(snaps).collect()}
    assert got[(2, 1)] == ("B", 2, 20, 1, 5)
    assert got[(2, 2)] == ("A", 1, 10, -1, 2)
    assert got[(2, 3)] == ("C", None, None, None, None)
    assert got[(1, 1)] == ("A", None, None, None, None)
    assert got[(3, 1)] == ("A", None, None, None, None)


def test_players_recent_count_limit(spark, odd_dir):
    got = players.recent_matches(read_table(spark, odd_dir, "match_lists"), 20, 0)
    assert got.groupBy("region", "puuid").count().where("count > 20").count() == 0


def test_resume_beyond_every_ladder_is_empty(spark, small_dir):
    assert jobs.resume_from_position(spark, small_dir, 138).count() == 0
    assert jobs.resume_from_position(spark, small_dir, 2).agg(F.min("position")).collect()[0][0] == 2


def test_snapshots_of_one_instant_share_their_previous_snapshot(spark):
    schema = ("snapshot_id bigint, region string, fetched_at timestamp, tier string, "
              "entries array<struct<summonerId:string,leaguePoints:int,wins:int,losses:int>>")
    first, second = dt.datetime(2026, 1, 5), dt.datetime(2026, 1, 6)
    rows = [(1, "na1", first, "T", [("a", 10, 1, 1)]), (2, "na1", second, "T", [("a", 15, 1, 1)]), (3, "na1", second, "T", [("a", 12, 1, 1)])]
    got = ladder.ladder_movement(spark.createDataFrame(rows, schema)).collect()
    assert {r.snapshot_id: r.points_change for r in got} == {1: None, 2: 5, 3: 2}
