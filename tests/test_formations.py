from __future__ import annotations

import pytest

from tests.compare import assert_same
from touchline.operators import formations_sql as sql
from touchline.plans import formation_jobs as jobs

CASES = [
    ("modal_formation", sql.MODAL_FORMATION),
    ("team_fixture_perspective", sql.TEAM_FIXTURE_PERSPECTIVE),
    ("fixture_formations_primary", sql.FIXTURE_FORMATIONS_PRIMARY),
    ("starting_formations", sql.STARTING_FORMATIONS),
    ("formation_usage_full", sql.FORMATION_USAGE_FULL),
    ("formation_usage_primary", sql.FORMATION_USAGE_PRIMARY),
    ("formation_usage_by_season", sql.FORMATION_USAGE_BY_SEASON),
    ("formation_matchups", sql.FORMATION_MATCHUPS),
    ("formation_matchup_summary", sql.FORMATION_MATCHUP_SUMMARY),
    ("formation_matchups_by_season", sql.FORMATION_MATCHUPS_BY_SEASON),
    ("label_team_results", sql.LABEL_TEAM_RESULTS),
    ("label_match_results", sql.LABEL_MATCH_RESULTS),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, query):
    tables = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, tables), tables, query) >= 0


def test_season_split_adds_up_to_the_overall_summary(spark, sf001):
    by_season = jobs.formation_matchups_by_season(spark, sf001)
    overall = jobs.formation_matchup_summary(spark, sf001)
    summed = by_season.groupBy("team_formation", "opponent_formation").sum("matches", "wins", "draws", "losses")
    got = {(r[0], r[1]): tuple(r[2:]) for r in summed.collect()}
    want = {(r["team_formation"], r["opponent_formation"]): (r["matches"], r["wins"], r["draws"], r["losses"])
            for r in overall.collect()}
    assert got == want


def test_wins_of_a_pair_are_losses_of_its_mirror(spark, odd):
    rows = {(r["season"], r["team_formation"], r["opponent_formation"]): r
            for r in jobs.formation_matchups_by_season(spark, odd).collect()}
    for (season, a, b), r in rows.items():
        mirror = rows[(season, b, a)]
        assert r["wins"] == mirror["losses"] and r["goals_for"] == mirror["goals_against"]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_models_from_formation_counts_equal_models_from_rows(spark, request, folder):
    from collections import Counter

    from touchline.operators import formations as fm
    from touchline.sources.warehouse import Warehouse

    w = Warehouse(spark, request.getfixturevalue(folder))
    counts = fm.formation_counts(w.fixture_lineups)
    for build in (fm.fixture_formations_primary, fm.starting_formations, fm.formation_usage_full,
                  fm.formation_matchups):
        from_rows = Counter(map(tuple, build(w.fixture_lineups, w.fixtures, w.teams).collect()))
        from_counts = Counter(map(tuple, build(counts, w.fixtures, w.teams).collect()))
        assert from_rows == from_counts, build.__name__
    assert Counter(map(tuple, fm.modal_formation(counts).collect())) == Counter(
        map(tuple, fm.modal_formation(w.fixture_lineups).collect()))
