from __future__ import annotations

import datetime as dt

from tests.landed import bundle, landed, match, move
from touchline.operators import flatten as fl
from touchline.operators import warehouse as wh
from touchline.sources import payloads as pl

SEASON = "fixtures_league_39_season_2023.json"
LINEUP = "lineups_fixture_7.json"
MOVES = "transfers_league_39_season_2023.json"


def _rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_only_one_whole_json_value_is_loadable(spark):
    good = '{"response": [{"fixture": {"id": 1}}]}'
    bodies = {
        good: ("ok", 1),
        f" {good}\n": ("ok", 1),
        f"{good} <html>error": ("malformed", None),
        f"{good}{good}": ("malformed", None),
        f"{good}, 1": ("malformed", None),
        f"{good}]": ("malformed", None),
        '{"response": [1, 2': ("malformed", None),
        '{"a": 1, "a": 2}': ("malformed", None),
        "": ("malformed", None),
        "[]": ("empty", 0),
        '{"errors": {"rateLimit": "slow down"}, "response": []}': ("rate_limited", 0),
    }
    files = landed(spark, *((i + 1, SEASON, pl.FIXTURES, body) for i, body in enumerate(bodies)))
    got = {r["path"]: (r["outcome"], r["n_items"]) for r in pl.classify_payloads(files).collect()}
    assert [got[p] for p in sorted(got)] == list(bodies.values())
    assert fl.flatten_fixtures(files, loadable_only=True).count() == 2


def test_a_transfer_file_must_hold_a_bundle(spark):
    files = landed(spark, (1, MOVES, pl.TRANSFERS, {"response": [{"player": {"id": 1}}]}))
    assert _rows(pl.classify_payloads(files), "outcome", "n_items") == [("empty", 0)]


def test_fixture_objects_become_typed_rows(spark):
    odd = match(" 12 ", (1, "Red Town"), ("2", "Blue City"), (2.0, "1"), "2023-08-12T16:30:00+02:00")
    files = landed(spark, (1, SEASON, pl.FIXTURES, {"response": [odd, "not an object"]}))
    cols = ("fixture_id", "season", "date_utc", "home_team_id", "away_team_id", "away_team_name", "home_goals", "away_goals", "match_result")
    kickoff = dt.datetime(2023, 8, 12, 14, 30)
    assert (12, "2023", kickoff, 1, 2, "Blue City", 2, 1, "home_win") in _rows(fl.flatten_fixtures(files), *cols)


def test_both_lineup_envelopes_give_player_rows(spark):
    listed = {"response": [{
        "team": {"id": 1, "name": "Red Town"}, "formation": "4-4-2",
        "startXI": [{"player": {"id": 10, "name": "A. Keeper", "number": 1, "pos": "G", "grid": "1:1"}}],
        "substitutes": [{"player": {"id": 11, "name": "B. Bench", "number": 12, "pos": "D", "grid": None}}],
    }]}
    keyed = {"api": {"lineUps": {"home": {
        "Formation": "4-3-3", "startXIPlayers": [{"playerId": 20, "name": "C. Wing"}], "substitutesPlayers": [],
    }}}}
    files = landed(spark, (1, LINEUP, pl.LINEUPS, listed), (2, "lineups_fixture_8.json", pl.LINEUPS, keyed))
    got = _rows(fl.flatten_lineups(files), "fixture_id", "team_id", "player_id", "player_name", "formation", "lineup_type")
    assert got == [
        (7, 1, 10, "A. Keeper", "4-4-2", "starting_xi"),
        (7, 1, 11, "B. Bench", "4-4-2", "substitutes"),
        (8, None, 20, "C. Wing", "4-3-3", "starting_xi"),
    ]


def test_moves_are_flattened_and_reported_once(spark):
    red, blue = (1, "Red Town"), (2, "Blue City")
    files = landed(spark, (1, MOVES, pl.TRANSFERS, bundle(
        move((5, "D. Mover"), "2023-07-01", "€ 4.1 M", red, blue),
        move((5, "Dan Mover"), "2023-07-01", "€ 4.1 M", red, blue),
        move((6, "E. Old"), "2022-01-31", "Loan", blue, red),
        move((7, "F. Undated"), "2023-07-01T99:99", "Loan", blue, red),
    )))
    flat = fl.flatten_transfers(files, keep_landing=True)
    assert _rows(flat, "player_id", "season", "transfer_period", "fee_amount") == [
        (5, "2023", "Summer", 4_099_999), (5, "2023", "Summer", 4_099_999), (6, "2021", "Winter", None), (7, None, None, None),
    ]
    assert _rows(wh.dedupe_transfers(flat), "player_id", "player_name", "first_pos") == [(5, "Dan Mover", 0)]
