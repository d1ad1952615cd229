"""Worked examples of the value rules, and properties of the read models and their plans."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from touchline.functions.dates import season_of, valid_date, week_label, window_of
from touchline.functions.fees import fee_from_text, fee_label
from touchline.functions.labels import canonical_transfer_type, match_result
from touchline.operators import formations as fm
from touchline.operators import market as mk
from touchline.plans import audit_jobs, formation_jobs, market_jobs
from touchline.sources.warehouse import Warehouse


def _one_col(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {ddl}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_fee_text_examples(spark):
    texts = ["€4.1M", "Loan 6 months", "1,5M", "€ 850K", "€250k", "999", "", "Free", None, "12.5m fee"]
    # doubles truncate (4.1M is 4,099,999); any digit makes a fee; commas are dropped before reading
    assert _one_col(spark, texts, "string", fee_from_text) == [
        4_099_999, 6_000_000, 15_000_000, 850_000, 250_000, 999, None, None, None, 12_500_000]


def test_fee_label_examples(spark):
    fees = [16_500_000, 850_000, 999, 1_000_000, 1_250_000, 1_350_000, None, 0]
    # one decimal, ties to even on the exact binary value: 1.25 stays 1.2, 1.35 (just above) goes to 1.4
    assert _one_col(spark, fees, "bigint", fee_label) == [
        "€ 16.5M", "€ 850K", "€ 999", "€ 1M", "€ 1.2M", "€ 1.4M", "", "€ 0"]


def test_season_window_and_week_examples(spark):
    days = ["2023-06-15", "2023-07-01", "2023-09-30", "2023-10-01", "2024-01-15", "2024-05-31",
            "2023-01-01", "2023-01-02", "2024-01-01", "2023-12-31", "2023-02-30", "15/07/2023", None]
    df = spark.createDataFrame([(d,) for d in days], "t string").select(valid_date(F.col("t")).alias("d"))
    got = [tuple(r) for r in df.select(season_of(F.col("d")), window_of(F.col("d")), week_label(F.col("d"))).collect()]
    assert got == [
        ("2022", "Summer", "2023-W24"), ("2023", "Summer", "2023-W26"), ("2023", "Summer", "2023-W39"),
        ("2023", "Winter", "2023-W39"), ("2023", "Winter", "2024-W03"), ("2023", "Winter", "2024-W22"),
        # weeks start on Monday; days before the year's first Monday are week 00
        ("2022", "Winter", "2023-W00"), ("2022", "Winter", "2023-W01"), ("2023", "Winter", "2024-W01"),
        ("2023", "Winter", "2023-W52"),
        # impossible days and other formats have no date
        (None, None, None), (None, None, None), (None, None, None),
    ]


def test_label_examples(spark):
    df = spark.createDataFrame([(2, 1), (1, 1), (0, 3), (None, 1)], "h bigint, a bigint")
    assert [r[0] for r in df.select(match_result(F.col("h"), F.col("a"))).collect()] == [
        "home_win", "draw", "away_win", None]
    types = [" back from loan ", "N/A", "-", None, "", "Free agent", "free transfer", "Loan", "\tTransfer"]
    assert _one_col(spark, types, "string", canonical_transfer_type) == [
        "Return from loan", "Unknown", "Unknown", "Unknown", "Unknown", "Free", "Free", "Loan", "\tTransfer"]


def _bag(df):
    return Counter(map(tuple, df.collect()))


def test_matchups_have_two_mirrored_rows_per_fixture(spark, sf001):
    m = formation_jobs.formation_matchups(spark, sf001)
    per_fixture = m.groupBy("fixture_id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("team_id").alias("t"))
    assert per_fixture.where((F.col("n") != 2) | (F.col("t") != 2)).count() == 0


def test_flat_transfer_table_keeps_every_row(spark, odd):
    w = Warehouse(spark, odd)
    assert market_jobs.transfers_flat(spark, odd).count() == w.transfers.count()


def test_results_survive_repartitioning(spark, sf001):
    w = Warehouse(spark, sf001)
    few = fm.formation_matchup_summary(fm.mirrored_matchups(w.fixture_lineups.repartition(3), w.fixtures))
    many = fm.formation_matchup_summary(
        fm.mirrored_matchups(w.fixture_lineups.repartition(29, "player_id"), w.fixtures.repartition(7)))
    assert _bag(few) == _bag(many)
    flat_few = mk.transfers_flat(w.transfers.repartition(2), w.players, w.teams, w.fixtures)
    flat_many = mk.transfers_flat(w.transfers.repartition(17), w.players.repartition(5), w.teams, w.fixtures)
    assert _bag(flat_few) == _bag(flat_many)


def test_plans_run_without_python_and_without_cartesian_products(spark, sf001):
    jobs = [formation_jobs.formation_matchup_summary, formation_jobs.fixture_formations_primary,
            formation_jobs.starting_formations, formation_jobs.formation_usage_full,
            market_jobs.transfers_flat, market_jobs.net_spend_by_club, market_jobs.transfer_type_mix_by_club,
            audit_jobs.audit_warehouse, audit_jobs.constraint_violations, audit_jobs.run_ledger]
    for job in jobs:
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                     "CartesianProduct"):
            assert node not in plan, (job.__name__, node)
