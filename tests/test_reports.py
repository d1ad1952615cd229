"""Reports over small tables with results worked out by hand; all clubs, players and moves are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.landed import landed, match
from touchline.operators import flatten as fl
from touchline.operators import reports as rp
from touchline.plans import report_jobs
from touchline.sources import payloads as pl


@pytest.fixture(scope="module")
def fixtures(spark):
    rows = [
        (1, 39, "2023", 1, 2, 2, 0, dt.datetime(2023, 8, 1, 23)),
        (2, 39, "2023", 2, 1, 1, 1, dt.datetime(2023, 9, 1)),
        (3, 39, "2023", 3, 1, None, 1, dt.datetime(2023, 10, 1)),
        (4, 39, "2023", 1, 4, 0, 0, None),
        (5, None, None, 1, None, 5, 0, dt.datetime(2024, 1, 1)),
    ]
    return spark.createDataFrame(
        rows, "fixture_id long, league_id long, season string, home_team_id long, away_team_id long, "
        "home_goals long, away_goals long, date_utc timestamp_ntz").selectExpr(
        "*", "'R' as round", "cast(null as string) as match_result")


@pytest.fixture(scope="module")
def lineups(spark):
    rows = [
        (1, 7, 1, "starting_xi"), (1, 7, 1, "substitutes"), (1, 8, 1, "substitutes"), (2, 7, 1, "\tStarting XI"),
        (2, 9, 1, None), (2, None, 1, "starting"), (3, 7, 1, "starting"), (4, 8, 1, "startXI"), (4, 7, None, "starting"),
        (99, 7, 1, "bench"),
    ]
    return spark.createDataFrame(rows, "fixture_id long, player_id long, team_id long, lineup_type string")


def rows(df, *columns):
    return {tuple(r) for r in (df.select(*columns) if columns else df).collect()}


def test_league_table_shares_places_and_lists_clubs_without_a_score(spark, fixtures):
    teams = spark.createDataFrame([(1, "Red"), (2, "Blue")], "id long, name string")
    assert rows(rp.league_table(fixtures, teams)) == {
        (39, "2023", 1, "Red", 1, 3, 1, 2, 0, 3, 1, 2, 5),
        (39, "2023", 4, None, 2, 1, 0, 1, 0, 0, 0, 0, 1),
        (39, "2023", 2, "Blue", 3, 2, 0, 1, 1, 1, 3, -2, 1),
        (39, "2023", 3, None, 4, 0, 0, 0, 0, 0, 0, 0, 0),
        (None, None, 1, "Red", 1, 1, 1, 0, 0, 5, 0, 5, 3),
    }
    level = fixtures.where("fixture_id = 4").unionByName(fixtures.where("fixture_id = 3"))
    assert rows(rp.league_table(level, teams), "team_id", "position") == {(1, 1), (4, 1), (3, 3)}


def test_player_win_impact_counts_started_benched_and_absent(spark, fixtures, lineups):
    players = spark.createDataFrame([(7, "Seven")], "id long, name string")
    assert rows(rp.player_win_impact(lineups, fixtures, players)) == {
        ("2023", 1, 7, "Seven", 2, 0, 1, 1, 0, 50.0, 0.0),
        ("2023", 1, 8, None, 0, 2, 1, 0, 1, None, 33.333333),
        ("2023", 1, 9, None, 0, 1, 2, 0, 1, None, 33.333333),
    }


def test_signing_playing_time_ends_with_the_next_move(spark, fixtures, lineups):
    moves = [
        (7, "2023-08-01", 1, 5), (7, "2023-08-01", 1, 9), (7, "2023-10-01", 50, None), (8, "2023-08-02", 1, None),
        (9, "2023-13-01", 1, 3), (9, None, 1, 3), (None, "2023-08-01", 1, 3),
    ]
    transfers = spark.createDataFrame(moves, "player_id long, transfer_date string, to_team_id long, fee_amount long")
    day = dt.date
    assert rows(rp.signing_playing_time(transfers, fixtures, lineups)) == {
        (7, day(2023, 8, 1), 1, 9, day(2023, 10, 1), 2, 2, day(2023, 8, 1)),
        (8, day(2023, 8, 2), 1, None, None, 0, 0, None),
    }


def test_repeated_reports_and_what_they_add_to_fees(spark):
    moves = [
        (1, "2023-08-01", 1, None, 5, "a"), (1, "2023-08-01", 1, None, 9, "b"), (1, "2023-08-01", 1, None, None, None),
        (2, "2023-08-01", 1, 2, None, "a"), (2, "2023-08-01", 1, 2, None, "a"), (3, "2023-08-01", 1, 2, 4, "a"),
        (None, "2023-08-01", 1, 2, 4, "a"), (None, "2023-08-01", 1, 2, 4, "a"),
    ]
    columns = "player_id long, transfer_date string, from_team_id long, to_team_id long, fee_amount long, source_name string"
    assert rows(rp.repeated_transfer_reports(spark.createDataFrame(moves, columns))) == {
        (1, "2023-08-01", 1, None, 3, 2, 5, 9, True, 5), (2, "2023-08-01", 1, 2, 2, 1, None, None, False, 0)}


def test_lineup_labels_keep_their_spelling(fixtures, lineups):
    got = rows(rp.lineup_type_profile(lineups, fixtures))
    assert got == {
        ("2023", "starting_xi", "starting_xi", 1), ("2023", "substitutes", "substitutes", 2),
        ("2023", "\tStarting XI", "starting_xi", 1), ("2023", None, None, 1), ("2023", "starting", "starting_xi", 3),
        ("2023", "startXI", "starting_xi", 1), (None, "bench", None, 1)}


def test_quarantined_files_are_counted_per_landing(spark):
    name = "fixtures_league_39_season_2023.json"
    limited = {"errors": {"rateLimit": "Too many requests"}, "response": []}
    files = landed(
        spark, (1, name, pl.FIXTURES, "{broken"), (1, "other.json", pl.FIXTURES, "{}]"), (2, name, pl.FIXTURES, limited),
        (2, "good.json", pl.FIXTURES, {"response": [match(1, (1, "Red"), (2, "Blue"))]}))
    assert rows(rp.quarantine_summary(files)) == {(pl.FIXTURES, "01", "malformed", 2), (pl.FIXTURES, "02", "rate_limited", 1)}


def test_corrections_name_the_last_file_and_vanish_after_the_load(spark):
    name = "fixtures_league_39_season_2023.json"
    red, blue = (1, "Red"), (2, "Blue")

    def feed(*files):
        return fl.flatten_fixtures(landed(spark, *files), keep_landing=True, loadable_only=True)

    first = (1, name, pl.FIXTURES, {"response": [match(1, red, blue)]})
    later = (2, name, pl.FIXTURES, {"response": [match(1, red, blue, (3, 0), "2023-08-13T14:00:00+00:00"), match(2, red, blue)]})
    changed = rows(rp.fixture_corrections(feed(first), feed(first, later)), "column_name", "stored_value", "feed_value", "path")
    path = f"landing/02/{name}"
    assert {c for c in changed if c[0] in ("date_utc", "home_goals", "match_result")} == {
        ("date_utc", "2023-08-12T14:00:00", "2023-08-13T14:00:00", path), ("home_goals", None, "3", path),
        ("match_result", None, "home_win", path)}
    assert rp.fixture_corrections(feed(later), feed(first, later)).isEmpty()


@pytest.mark.parametrize("job", [
    report_jobs.league_table, report_jobs.player_win_impact, report_jobs.signing_playing_time,
    report_jobs.repeated_transfer_reports, report_jobs.lineup_type_profile, report_jobs.quarantine_summary,
    report_jobs.fixture_corrections])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reports_over_whole_tables_have_rows(spark, request, job, folder):
    assert not job(spark, request.getfixturevalue(folder)).isEmpty()
