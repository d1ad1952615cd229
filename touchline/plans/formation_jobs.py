"""Formation read models over a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import formations as fm
from touchline.sources.warehouse import Warehouse


def modal_formation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fm.modal_formation(Warehouse(spark, tables_dir).fixture_lineups)


def team_fixture_perspective(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    seen = fm.team_fixture_perspective(fm.fixture_team_pairs(w.fixture_lineups), w.fixtures)
    return seen.select("fixture_id", "team_id", "is_home", "opponent_team_id", "goals_for", "goals_against")


def fixture_formations_primary(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return fm.fixture_formations_primary(w.fixture_lineups, w.fixtures, w.teams)


def starting_formations(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return fm.starting_formations(w.fixture_lineups, w.fixtures, w.teams)


def formation_usage_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return fm.formation_usage_full(w.fixture_lineups, w.fixtures, w.teams)


def formation_usage_primary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fm.formation_usage_primary(fixture_formations_primary(spark, tables_dir))


def formation_usage_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fm.formation_usage_by_season(fixture_formations_primary(spark, tables_dir))


def formation_matchups(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return fm.formation_matchups(w.fixture_lineups, w.fixtures, w.teams)


def formation_matchup_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return fm.formation_matchup_summary(fm.mirrored_matchups(w.fixture_lineups, w.fixtures))


def formation_matchups_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The formation-against-formation summary per season, to follow how shape match-ups change."""
    w = Warehouse(spark, tables_dir)
    return fm.formation_matchup_summary(fm.mirrored_matchups(w.fixture_lineups, w.fixtures), by=["season"])


def label_team_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fm.label_team_results(Warehouse(spark, tables_dir).fixtures)


def label_match_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fm.label_match_results(Warehouse(spark, tables_dir).fixtures)
