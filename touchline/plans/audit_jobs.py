"""Audit, ledger and selection jobs over a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import audit as au
from touchline.operators import selection as se
from touchline.sources.versions import VersionedWarehouse
from touchline.sources.warehouse import Warehouse


def run_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.run_ledger(Warehouse(spark, tables_dir).run_events)


def audit_table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return au.audit_table_counts(w.teams, w.players, w.fixtures, w.fixture_lineups, au.run_ledger(w.run_events))


def audit_lineup_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return au.audit_lineup_coverage(w.fixtures, w.fixture_lineups)


def audit_side_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return au.audit_side_coverage(w.fixtures, w.fixture_lineups)


def audit_formation_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.audit_formation_quality(Warehouse(spark, tables_dir).fixture_lineups)


def audit_top_formations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return au.audit_top_formations(Warehouse(spark, tables_dir).fixture_lineups, k)


def audit_player_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.audit_player_quality(Warehouse(spark, tables_dir).fixture_lineups)


def audit_runs_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.audit_runs_by_status(run_ledger(spark, tables_dir))


def audit_runs_by_endpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.audit_runs_by_endpoint(run_ledger(spark, tables_dir))


def audit_recent_failures(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    return au.audit_recent_failures(run_ledger(spark, tables_dir), n)


def audit_warehouse_report(spark: SparkSession, tables_dir: str) -> au.AuditReport:
    w = Warehouse(spark, tables_dir)
    return au.audit_warehouse(w.teams, w.players, w.fixtures, w.fixture_lineups, w.run_events)


def audit_warehouse(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish the whole audit, its figures and its ranked lists, in place of the last one; returns the figures."""
    w = VersionedWarehouse.at(spark, tables_dir, "audit", root)
    for name, rows in vars(audit_warehouse_report(spark, tables_dir)).items():
        w.retire(name)
        w.put(name, rows)
    w.publish()
    return w.read("metrics")


def profile_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.profile_transfers(Warehouse(spark, tables_dir).transfers)


def approx_distinct_players_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return au.approx_distinct_players_by_season(w.fixture_lineups, w.fixtures, w.transfers)


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return au.constraint_violations(w.teams, w.players, w.fixtures, w.fixture_lineups, w.transfers)


def first_n_fixtures(spark: SparkSession, tables_dir: str, season: str | None = None, n: int = 10) -> DataFrame:
    return se.first_n_fixtures(Warehouse(spark, tables_dir).fixtures, season, n)


def fixtures_by_round(spark: SparkSession, tables_dir: str, season: str | None = None,
                      round_value: str = "Regular Season - 1") -> DataFrame:
    return se.fixtures_by_round(Warehouse(spark, tables_dir).fixtures, season, round_value)


def fixtures_by_team(spark: SparkSession, tables_dir: str, season: str | None = None,
                     team_id: int | None = None, team_name: str | None = None) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return se.fixtures_by_team(w.fixtures, w.teams, season, team_id, team_name)


def resolve_team_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.resolve_team_names(Warehouse(spark, tables_dir).teams)


def fixtures_refresh_plan(spark: SparkSession, tables_dir: str, force: bool = False) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return se.fixtures_refresh_plan(w.run_events, w.fixtures, force)


def lineups_refresh_plan(spark: SparkSession, tables_dir: str, force: bool = False) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return se.lineups_refresh_plan(w.fixtures, w.fixture_lineups, force)


def fixture_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.fixture_worklist(Warehouse(spark, tables_dir).payloads)


def unprocessed_fixtures(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return se.unprocessed_fixtures(se.fixture_worklist(w.payloads), w.run_events)
