"""Season and feed reports over a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import contradictions as cn
from touchline.operators import flatten as fl
from touchline.operators import form
from touchline.operators import reports as rp
from touchline.operators import selection as se
from touchline.session import run_folder
from touchline.sources.publish import stager
from touchline.sources.warehouse import Warehouse


def league_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return rp.league_table(w.fixtures, w.teams)


def player_win_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return rp.player_win_impact(w.fixture_lineups, w.fixtures, w.players)


def signing_playing_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return rp.signing_playing_time(w.transfers, w.fixtures, w.fixture_lineups)


def repeated_transfer_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.repeated_transfer_reports(Warehouse(spark, tables_dir).transfers)


def lineup_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return rp.lineup_type_profile(w.fixture_lineups, w.fixtures)


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.quarantine_summary(Warehouse(spark, tables_dir).payloads)


def fixture_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return rp.fixture_corrections(w.fixtures, fl.flatten_fixtures(w.payloads, keep_landing=True, loadable_only=True))


def match_contradictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return cn.match_contradictions(w.fixtures, w.fixture_lineups)


def lineup_transfer_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return cn.lineup_transfer_conflicts(w.fixture_lineups, w.fixtures, w.transfers)


def prematch_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return form.prematch_form(w.fixtures, w.fixture_lineups)


def club_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return form.club_strength(w.fixtures, w.teams, stager(spark, run_folder(spark, "club_strength")))


def formation_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return form.formation_effect(w.fixture_lineups, w.fixtures, stager(spark, run_folder(spark, "formation_effect")))


def request_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return se.request_schedule(w.fixtures, w.fixture_lineups, w.run_events)
