from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.landed import bundle, landed, match, move
from touchline.operators import loads as ld
from touchline.operators.warehouse import conform
from touchline.plans import load_jobs
from touchline.schemas import TABLE_SCHEMAS
from touchline.sources import payloads as pl
from touchline.sources.warehouse import Warehouse


@pytest.fixture
def w(spark, odd):
    return Warehouse(spark, odd)


def _bag(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def _empty(spark, name):
    return spark.createDataFrame([], TABLE_SCHEMAS[name])


def test_fixtures_load_keeps_creation_times_and_stamps_the_file(spark):
    name = "fixtures_league_39_season_2023.json"
    first = landed(spark, (1, name, pl.FIXTURES, {"response": [match(1, (1, "Red"), (2, "Blue")), match(2, (2, "Blue"), (1, "Red"))]}))
    later = landed(spark, (2, name, pl.FIXTURES, {"response": [match(1, (1, "Red Town"), (2, "Blue"), (3, 0))]}))
    once = ld.load_fixtures(_empty(spark, "fixtures"), _empty(spark, "teams"), _empty(spark, "run_events"), first)
    twice = ld.load_fixtures(once.main, once.teams, once.run_events, later)
    cols = ("fixture_id", "home_goals", "source_name", "raw_payload_path", "created_at", "updated_at")
    one, two = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    assert sorted(map(tuple, twice.main.select(*cols).collect())) == [
        (1, 3, "live_feed", f"landing/02/{name}", one, two),
        (2, None, "live_feed", f"landing/01/{name}", one, one),
    ]
    assert sorted(map(tuple, twice.teams.select("id", "name").collect())) == [(1, "Red Town"), (2, "Blue")]


def test_transfer_load_replaces_the_season_and_takes_the_last_name(spark):
    files = landed(
        spark,
        (2, "transfers_league_39_season_2022.json", pl.TRANSFERS, bundle(move((5, "D. Mover"), "2022-07-01", "Loan", (1, "Old FC"), (2, "Blue")))),
        (3, "transfers_league_39_season_2023.json", pl.TRANSFERS, bundle(move((5, "D. Mover"), "2023-07-01", "€ 2K", (1, "New FC"), (2, "Blue")))),
    )
    stored = spark.createDataFrame(
        [(9, "2023", "live_feed"), (9, "2023", "replay"), (9, "2021", "live_feed")], "player_id long, season string, source_name string")
    stored = conform(stored, TABLE_SCHEMAS["transfers"])
    got = ld.load_transfers(stored, _empty(spark, "teams"), _empty(spark, "players"), _empty(spark, "run_events"), files)
    assert _bag(got.main, ["player_id", "season", "source_name", "fee_amount"]) == Counter([
        (9, "2023", "replay", None), (9, "2021", "live_feed", None), (5, "2022", "live_feed", None), (5, "2023", "live_feed", 2000)])
    assert _bag(got.teams, ["id", "name"]) == Counter([(1, "New FC"), (2, "Blue")])


def test_loading_lineups_twice_equals_once(w):
    once = ld.load_lineups(w.fixture_lineups, w.players, w.run_events, w.fixtures, w.teams, w.payloads)
    twice = ld.load_lineups(once.main, once.players, w.run_events, w.fixtures, w.teams, w.payloads)
    assert _bag(twice.main, ld.LINEUP_COLS) == _bag(once.main, ld.LINEUP_COLS)


@pytest.mark.parametrize("job, table, cols", [
    (load_jobs.load_fixtures, "fixtures", ld.FIXTURE_COLS), (load_jobs.load_transfers, "transfers", ld.TRANSFER_LOAD_COLS)])
def test_published_tables_have_the_declared_types(spark, odd, job, table, cols):
    declared = dict(_empty(spark, table).dtypes)
    assert dict(job(spark, odd).dtypes) == {c: declared[c] for c in cols}


def test_lineup_load_reports_its_outcomes(spark):
    good = {"response": [{"team": {"id": 1}, "startXI": [{"player": {"id": 7, "name": "Seven"}}]}]}
    bodies = {1: good, 2: "{broken", 3: good, 4: {"errors": {"rateLimit": "Too many requests"}}}
    files = landed(spark, *((n, f"lineups_fixture_{n}.json", pl.LINEUPS, body) for n, body in bodies.items()))
    files = files.withColumn("fixture_id", pl.file_keys(F.col("path"))["fixture_id"])
    stored = conform(spark.createDataFrame([(3, 7)], "fixture_id long, player_id long"), TABLE_SCHEMAS["fixture_lineups"])
    got = ld.load_lineups(stored, *(_empty(spark, t) for t in ("players", "run_events", "fixtures", "teams")), files)
    assert got.outcomes.collect()[0].asDict() == {
        "requested": 4, "cache_hits": 1, "fetched": 3, "succeeded": 1, "failed": 2, "remaining": 0, "failed_ids": [2, 4]}
