from __future__ import annotations

import pytest

from tests.compare import assert_same
from touchline.operators import market_sql as sql
from touchline.plans import market_jobs as jobs

CASES = [
    ("assign_season_and_window", sql.ASSIGN_SEASON_AND_WINDOW),
    ("add_calendar_buckets", sql.ADD_CALENDAR_BUCKETS),
    ("canonical_transfer_types", sql.CANONICAL_TRANSFER_TYPES),
    ("label_fees", sql.LABEL_FEES),
    ("attach_names", sql.ATTACH_NAMES),
    ("season_teams", sql.SEASON_TEAMS),
    ("movement_direction", sql.MOVEMENT_DIRECTION),
    ("transfers_flat", sql.TRANSFERS_FLAT),
    ("transfer_measures", sql.TRANSFER_MEASURES),
    ("transfer_kpis", sql.TRANSFER_KPIS),
    ("transfer_flow_kpis", sql.TRANSFER_FLOW_KPIS),
    ("daily_transfer_timeline", sql.DAILY_TRANSFER_TIMELINE),
    ("monthly_transfer_timeline", sql.MONTHLY_TRANSFER_TIMELINE),
    ("direction_breakdown", sql.DIRECTION_BREAKDOWN),
    ("net_spend_by_club", sql.NET_SPEND_BY_CLUB),
    ("transfer_type_counts", sql.TRANSFER_TYPE_COUNTS),
    ("transfer_type_mix_by_club", sql.TRANSFER_TYPE_MIX_BY_CLUB),
    ("top_deals", sql.TOP_DEALS),
    ("deals_by_key", sql.DEALS_BY_KEY),
    ("top_deals_dense_rank", sql.TOP_DEALS_DENSE_RANK),
    ("club_activity_balance", sql.CLUB_ACTIVITY_BALANCE),
    ("market_callouts", sql.MARKET_CALLOUTS),
    ("filter_domains", sql.FILTER_DOMAINS),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, query):
    tables = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, tables), tables, query) >= 0


def test_fee_quantiles_within_stated_rank_error(spark, sf001):
    groups = {}
    flat = jobs.transfers_flat(spark, sf001).where("fee_amount_numeric IS NOT NULL")
    for r in flat.select("season", "movement_direction", "fee_amount_numeric").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    got = jobs.approx_fee_quantiles(spark, sf001).collect()
    assert {(r["season"], r["movement_direction"]) for r in got} == set(groups)
    for r in got:
        fees = sorted(groups[(r["season"], r["movement_direction"])])
        n = len(fees)
        assert r["n"] == n
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.9, "p90")):
            positions = [i + 1 for i, f in enumerate(fees) if f == r[name]]
            assert positions, (name, r[name])
            assert min(abs(p - q * n) for p in positions) <= max(1.0, 0.01 * n) + 1
