from __future__ import annotations

import pytest

from tests.compare import assert_same, duck_rows
from touchline.operators import audit_sql as sql
from touchline.plans import audit_jobs as jobs

CASES = [
    ("run_ledger", sql.RUN_LEDGER),
    ("audit_table_counts", sql.AUDIT_TABLE_COUNTS),
    ("audit_lineup_coverage", sql.AUDIT_LINEUP_COVERAGE),
    ("audit_side_coverage", sql.AUDIT_SIDE_COVERAGE),
    ("audit_formation_quality", sql.AUDIT_FORMATION_QUALITY),
    ("audit_top_formations", sql.AUDIT_TOP_FORMATIONS),
    ("audit_player_quality", sql.AUDIT_PLAYER_QUALITY),
    ("audit_runs_by_status", sql.AUDIT_RUNS_BY_STATUS),
    ("audit_runs_by_endpoint", sql.AUDIT_RUNS_BY_ENDPOINT),
    ("audit_recent_failures", sql.AUDIT_RECENT_FAILURES),
    ("audit_warehouse", sql.AUDIT_WAREHOUSE),
    ("profile_transfers", sql.PROFILE_TRANSFERS),
    ("constraint_violations", sql.CONSTRAINT_VIOLATIONS),
    ("first_n_fixtures", sql.FIRST_N_FIXTURES),
    ("fixtures_by_round", sql.FIXTURES_BY_ROUND),
    ("fixtures_by_team", sql.FIXTURES_BY_TEAM),
    ("resolve_team_names", sql.RESOLVE_TEAM_NAMES),
    ("fixtures_refresh_plan", sql.FIXTURES_REFRESH_PLAN),
    ("lineups_refresh_plan", sql.LINEUPS_REFRESH_PLAN),
    ("fixture_worklist", sql.FIXTURE_WORKLIST),
    ("unprocessed_fixtures", sql.UNPROCESSED_FIXTURES),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, query):
    tables = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, tables), tables, query) >= 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_player_estimates_within_five_percent(spark, request, folder):
    tables = request.getfixturevalue(folder)
    est = {r[0]: (r[1], r[2]) for r in jobs.approx_distinct_players_by_season(spark, tables).collect()}
    _, exact = duck_rows(tables, sql.APPROX_DISTINCT_PLAYERS_BY_SEASON)
    assert set(est) == {r[0] for r in exact}
    for season, lineup_players, transfer_players in exact:
        assert abs(est[season][0] - lineup_players) <= 0.05 * lineup_players
        assert abs(est[season][1] - transfer_players) <= 0.05 * transfer_players


def test_distinct_player_estimates_keep_seasons_without_player_ids(spark):
    from touchline.operators.audit import approx_distinct_players_by_season

    # made-up rows: season 2020 has only NULL player ids; one transfer has no season
    lin = spark.createDataFrame([(1, None), (2, 7), (2, 8), (2, 7)], "fixture_id bigint, player_id bigint")
    fx = spark.createDataFrame([(1, "2020"), (2, "2021")], "fixture_id bigint, season string")
    tr = spark.createDataFrame([("2020", None), ("2021", 5), (None, 6)], "season string, player_id bigint")
    got = {r[0]: (r[1], r[2]) for r in approx_distinct_players_by_season(lin, fx, tr).collect()}
    assert got == {"2020": (0, 0), "2021": (2, 1), None: (0, 1)}
