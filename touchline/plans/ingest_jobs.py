"""Jobs over the landing area of raw feed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import flatten as fl
from touchline.operators import selection as se
from touchline.operators import warehouse as wh
from touchline.session import run_folder
from touchline.sources import payloads as pl
from touchline.sources.publish import stager
from touchline.sources.warehouse import Warehouse


def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Warehouse(spark, tables_dir).payloads


def scan_raw_payloads(spark: SparkSession, tables_dir: str, endpoint: str = pl.FIXTURES,
                      league_id: int | None = None, season: str | None = None,
                      fixture_id: int | None = None) -> DataFrame:
    return pl.scan_raw_payloads(_payloads(spark, tables_dir), endpoint, league_id, season, fixture_id)


def classify_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify every landed file and append the failures, bodies included, to a quarantine table."""
    payloads = _payloads(spark, tables_dir)
    folder = run_folder(spark, "quarantine")
    # Bodies are parsed once: the outcomes are stored, and both results are read from them.
    outcomes = stager(spark, f"{folder}/_stage")(pl.file_outcomes(payloads), "outcomes")
    pl.quarantine_with_bodies(payloads, outcomes).write.mode("append").partitionBy("endpoint").parquet(
        f"{folder}/quarantine")
    return outcomes.select("path", "endpoint", "outcome", "n_items")


def archive_raw_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the archive partitioned by endpoint and return its rows as written."""
    target = run_folder(spark, "archive")
    pl.write_archive(_payloads(spark, tables_dir), target)
    return spark.read.parquet(target).select(
        "archive_path", "endpoint", "path", "landed_at", "outcome", "body")


def replay_transfer_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.replay_transfer_bundle(_payloads(spark, tables_dir))


def flatten_fixtures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.flatten_fixtures(_payloads(spark, tables_dir))


def clean_integer_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.clean_integer_columns(_payloads(spark, tables_dir))


def clean_flag_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.clean_flag_columns(_payloads(spark, tables_dir))


def parse_kickoff_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.parse_kickoff_times(_payloads(spark, tables_dir))


def flatten_lineups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.flatten_lineups(_payloads(spark, tables_dir))


def flatten_keyed_lineups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.flatten_keyed_lineups(_payloads(spark, tables_dir))


def resolve_player_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.resolve_player_fields(_payloads(spark, tables_dir))


def flatten_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.flatten_transfers(_payloads(spark, tables_dir))


def extract_transfer_fees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.extract_transfer_fees(_payloads(spark, tables_dir))


def split_type_and_fee(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.split_type_and_fee(_payloads(spark, tables_dir))


def lineups_with_landing(payloads: DataFrame) -> DataFrame:
    landing = payloads.select(F.col("path").alias("__p"), "landed_at")
    flat = fl.flatten_lineups(payloads)
    return flat.join(landing, flat["path"] == landing["__p"], "left").drop("__p")


def teams_from_fixtures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh.teams_from_fixtures(fl.flatten_fixtures(_payloads(spark, tables_dir), keep_landing=True))


def players_from_lineups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh.players_from_lineups(lineups_with_landing(_payloads(spark, tables_dir)))


def dedupe_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh.dedupe_transfers(fl.flatten_transfers(_payloads(spark, tables_dir), keep_landing=True))


def dimensions_from_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh.dimensions_from_transfers(dedupe_transfers(spark, tables_dir))


def resolve_lineup_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    resolved = wh.resolve_lineup_teams(fl.flatten_lineups(w.payloads), w.fixtures, w.teams)
    return resolved.select("path", "team_pos", "player_pos", "resolved_team_id")


def load_outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    lineup_files = pl.with_outcome(w.payloads.where(F.col("endpoint") == F.lit(pl.LINEUPS))).select(
        "fixture_id", "landed_at", "path", "outcome")
    return se.load_outcome_summary(se.fixture_worklist(w.payloads), lineup_files, w.fixture_lineups)
