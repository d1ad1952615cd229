"""Form, strength, contradictions and the request plan, with results worked out by hand; all clubs and matches are made up."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from touchline.operators import contradictions, dashboard, form, selection
from touchline.plans import market_jobs, publish_jobs, report_jobs
from touchline.sources.versions import VersionedWarehouse
from touchline.sources.warehouse import Warehouse

DAY = dt.date
MATCH = (
    "fixture_id long, league_id long, season string, date_utc timestamp_ntz, status_short string, home_team_id long, "
    "away_team_id long, home_goals long, away_goals long, home_team_winner int, away_team_winner int, match_result string, "
    "halftime_home_goals long, halftime_away_goals long")
LISTED = "fixture_id long, team_id long, player_id long, lineup_type string"


def match(number, day, home, away, goals=(None, None), flags=(None, None), result=None, halftime=(None, None), **other):
    when = dt.datetime(2023, 8, 1, 15) + dt.timedelta(days=day) if day is not None else None
    return (number, other.get("league", 39), other.get("season", "2023"), when, other.get("status", "FT"),
            home, away, *goals, *flags, result, *halftime)


def rows(df):
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_form_counts_only_what_was_known_before_kickoff(spark):
    fixtures = spark.createDataFrame([
        match(1, 0, 1, 2, (2, 0)), match(2, 3, 3, 1, (1, 1)), match(3, 3, 1, 4, (0, 4)), match(4, 5, 1, 2),
        match(5, 6, 2, 1, (None, 1)), match(6, 7, 1, 1, (1, 0)), match(7, None, 1, 2, (9, 9)), match(8, 10, 1, None, (0, 0)),
    ], MATCH)
    lineups = spark.createDataFrame([
        (1, 1, 7, "starting"), (3, 1, 7, " Starting XI"), (3, 1, 8, "starting_xi"), (3, 1, 8, "starting_xi"), (3, 1, 9, "substitutes"),
        (4, 1, 8, "starting"), (4, 1, 9, "starting"), (4, 1, None, "starting"), (8, 1, 6, "starting"),
    ], LISTED)
    first = (None, 0, None, None, None, None)
    assert rows(form.prematch_form(fixtures, lineups)) == {
        (1, 1, *first), (1, 2, *first), (2, 3, *first), (3, 4, *first),
        (2, 1, 3, 1, 3, 2, 0, None), (3, 1, 3, 1, 3, 2, 0, 1),  # both on day 3: neither counts for the other
        (4, 1, 2, 3, 4, 3, 5, 1), (4, 2, 5, 1, 0, 0, 2, None), (5, 1, 3, 3, 4, 3, 5, None), (5, 2, 6, 1, 0, 0, 2, None),
        (8, 1, 7, 3, 4, 3, 5, 0)}


def test_form_looks_back_five_matches(spark):
    fixtures = spark.createDataFrame([match(i, i, 1, 100 + i, (i, 0)) for i in range(1, 9)] + [match(9, 20, 1, 2)], MATCH)
    found = form.prematch_form(fixtures, spark.createDataFrame([], LISTED)).where("team_id = 1")
    assert {r["fixture_id"]: r["form_goals_for"] for r in found.collect()} == {
        1: None, 2: 1, 3: 3, 4: 6, 5: 10, 6: 15, 7: 20, 8: 25, 9: 30}


def solved(matches, turns=3000):
    """Attack and defence of every club of one season, by working out its equations one club at a time."""
    home, away = (sum(m[k] for m in matches) / len(matches) for k in (2, 3))
    sides = [(h, a, hg, ag, home, away) for h, a, hg, ag in matches] + [(a, h, ag, hg, away, home) for h, a, hg, ag in matches]
    clubs = defaultdict(list)
    for own, other, scored, conceded, base, other_base in sides:
        clubs[own].append((other, scored, conceded, base, other_base))
    attack, defence = dict.fromkeys(clubs, 1.0), dict.fromkeys(clubs, 1.0)
    for _ in range(turns):
        for club, met in clubs.items():
            attack[club] = (sum(m[1] for m in met) + 10) / (10 + sum(m[3] * defence[m[0]] for m in met))
        for club, met in clubs.items():
            defence[club] = (sum(m[2] for m in met) + 10) / (10 + sum(m[4] * attack[m[0]] for m in met))
    return {club: (attack[club], defence[club]) for club in clubs}


def test_strengths_fulfil_their_equations(spark, odd):
    seasons = defaultdict(list)
    for r in Warehouse(spark, odd).fixtures.collect():
        clubs, goals = (r["home_team_id"], r["away_team_id"]), (r["home_goals"], r["away_goals"])
        if None not in clubs + goals and clubs[0] != clubs[1]:
            seasons[r["season"]].append(clubs + goals)
    wanted = {(season, club): values for season, matches in seasons.items() for club, values in solved(matches).items()}
    found = {(r["season"], r["team_id"]): (r["attack"], r["defence"]) for r in report_jobs.club_strength(spark, odd).collect()}
    assert found.keys() == wanted.keys()
    for key, values in wanted.items():
        assert found[key] == pytest.approx(values, rel=5e-4)


def test_expected_goals_balance_over_all_formations(spark, odd):
    found = report_jobs.formation_effect(spark, odd).collect()
    total = {c: sum(r[c] for r in found) for c in found[0].asDict() if c != "team_formation"}
    assert total["goals_for"] == total["goals_against"] > 0
    assert total["expected_goals_for"] == pytest.approx(total["expected_goals_against"])


def test_contradictions_within_a_match(spark):
    fixtures = spark.createDataFrame([
        match(1, 0, 1, 2, (2, 0), (1, 0), "home_win", (1, 0)),
        match(2, 0, 3, 1, (1, 1), (None, None), None, (2, None)),
        match(3, 9, 1, 2, (0, 1), (1, None), "away_win"),
        match(4, 0, 1, 2, (None, 1)), match(5, 20, 1, None, (0, 0), result="draw")], MATCH)
    listed = [(3, 1, i, "starting") for i in range(12)] + [(3, 1, 0, "starting"), (3, 2, 5, "substitutes"), (3, 8, None, None)]
    listed += [(1, 1, i, "starting") for i in range(11)] + [(1, 1, 50, None), (5, 8, 1, None), (99, 1, 1, None), (99, 2, 1, None)]
    found = contradictions.match_contradictions(fixtures, spark.createDataFrame(listed, LISTED))
    assert rows(found) == {
        ("result", 2, None, None), ("halftime", 2, None, None), ("winner", 3, None, None), ("same_day", 1, 1, None),
        ("same_day", 2, 1, None), ("starters", 3, 1, None), ("two_clubs", 3, None, 5), ("foreign_club", 3, 8, None)}


def test_lineups_that_transfers_contradict(spark):
    fixtures = spark.createDataFrame([match(1, 9, 1, 2), match(2, None, 1, 2)], MATCH)
    listed = spark.createDataFrame([(f, 1, p, None) for f in (1, 2) for p in range(1, 9)] + [(1, None, 1, None)], LISTED)
    moves = [
        (1, "2023-08-05", 1, 2),                              # left before the match of 10 August
        (2, "2023-08-05", 1, 2), (2, "2023-08-10", 2, 1),     # came back that day
        (3, "2023-08-10", 1, 2),                              # left on the day itself
        (4, "2023-09-01", None, 1),                           # joined later
        (5, "2023-08-20", 1, 3), (5, "2023-09-01", 3, 1),     # was there, left and came back
        (6, "2023-08-05 10:00", 1, 2), (6, "2023-02-30", 1, 2), (None, "2023-08-05", 1, 2),
        (7, "2023-08-01", 2, 1), (7, "2023-08-05", 1, 2), (7, "2023-08-05", 1, 2),
    ]
    transfers = spark.createDataFrame(moves, "player_id long, transfer_date string, from_team_id long, to_team_id long")
    day = DAY(2023, 8, 10)
    assert rows(contradictions.lineup_transfer_conflicts(listed, fixtures, transfers)) == {
        (1, 1, 1, day, "already_left", DAY(2023, 8, 5)), (1, 1, 4, day, "not_yet_joined", DAY(2023, 9, 1)),
        (1, 1, 7, day, "already_left", DAY(2023, 8, 5))}


def test_requests_are_planned_in_order_within_the_daily_allowance(spark):
    fixtures = spark.createDataFrame([
        match(1, 5, 1, 2, (1, 0)), match(2, None, 2, 3, (1, 0), season="2022"), match(3, 1, 1, 2, (1, None)),
        match(4, 1, 5, 6, status="CANC", season="2021"), match(5, 90, 1, 2, season="2022"), match(6, 2, 1, 3, (0, 0)),
    ], MATCH)
    events = [
        (1, "a", "fixtures", "error", 39, "2020"), (2, "b", "transfers", "error", 39, "2023"), (3, "b", "transfers", "success", 39, "2023"),
        (4, "c", "transfers", "success", 39, "2021"), (5, "c", "transfers", "running", 39, "2021"), (6, "d", "transfers", "cache_hit", 39, "2022")]
    ledger = spark.createDataFrame(events, "seq long, run_key string, endpoint string, status string, league_id long, season string")
    ledger = ledger.selectExpr(
        "*", "'x' run_type", "0 fetched_from_api", "0 cache_hit", "0L records_written", "'' error_message",
        "timestamp_ntz'2023-09-01' started_at", "timestamp_ntz'2023-09-01' completed_at", "timestamp_ntz'2023-09-01' ingested_at")
    lineups = spark.createDataFrame([(6, 1, 1, None)], LISTED)
    none = (None, None)
    assert sorted(rows(selection.request_schedule(fixtures, lineups, ledger, daily=2))) == [
        (1, 1, "fixtures", 39, "2020", *none), (2, 1, "fixtures", 39, "2023", *none),
        (3, 2, "transfers", *none, 5, None), (4, 2, "transfers", *none, 6, None),
        (5, 3, "fixtures/lineups", *none, None, 2), (6, 3, "fixtures/lineups", *none, None, 1)]
    later = selection.request_schedule(fixtures, lineups, ledger, as_of=dt.datetime(2024, 1, 1))
    assert [r["season"] for r in later.orderBy("position").collect()][:3] == ["2020", "2022", "2023"]


def test_dashboard_figures_equal_those_of_filtered_transfers(spark, odd, tmp_path):
    flat = [r.asDict() for r in market_jobs.transfers_flat(spark, odd).collect()]
    wanted = Counter()
    for r in flat:
        for mask in range(16):
            choice = tuple(r[name] if mask >> i & 1 else None for i, name in enumerate(dashboard.FILTERS))
            if all(choice[i] for i in range(4) if mask >> i & 1):
                wanted[choice] += 1
    figures = publish_jobs.build_transfer_dashboard(spark, odd, str(tmp_path)).collect()
    assert {tuple(r)[:4]: r["transfers"] for r in figures} == wanted and len(figures) == len(wanted)

    w = VersionedWarehouse(spark, str(tmp_path), odd)
    for name in ("daily_timeline", "direction_breakdown"):
        shown = w.read(name).groupBy("choice").sum("transfers").collect()
        assert {tuple(r[0]): r[1] for r in shown} == wanted
    everything = "choice.season is null and choice.transfer_period is null and choice.movement_direction is null and choice.transfer_type is null"
    for name, job in (("net_spend_by_club", market_jobs.net_spend_by_club), ("top_deals", market_jobs.top_deals),
                      ("type_mix_by_club", market_jobs.transfer_type_mix_by_club)):
        single = job(spark, odd)
        shown = w.read(name).where(everything).select(*single.columns)
        assert Counter(map(tuple, shown.collect())) == Counter(map(tuple, single.collect()))


def test_dashboard_of_no_transfers_has_its_total(spark, odd):
    flat = market_jobs.transfers_flat(spark, odd).where("false")
    assert [tuple(r) for r in dashboard.headline_figures(flat).select(*dashboard.FILTERS, *dashboard.FIGURES).collect()] == [
        (None, None, None, None, 0, 0, 0, 0, 0.0)]


def test_ratings_do_not_pass_through_the_driver(spark, odd):
    plans = []

    def stage(df, name):
        if name.startswith("ratings"):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df.localCheckpoint()

    form.rate_clubs(Warehouse(spark, odd).fixtures, stage)
    assert plans and not any("Broadcast" in plan for plan in plans)
