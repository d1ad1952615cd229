"""Load jobs: landed files of a warehouse folder applied to its tables.

Each job continues from the version of the warehouse that its last run published, rewrites
only the folders its files change, and publishes the next version with one switch (see
``touchline.sources.versions``). The merges below publish nothing and return the next state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import flatten as fl
from touchline.operators import loads as ld
from touchline.operators import warehouse as wh
from touchline.sources import payloads as pl
from touchline.sources.versions import VersionedWarehouse, part_name
from touchline.sources.warehouse import Warehouse


def _keep(w: VersionedWarehouse, result: ld.LoadResult, endpoint: str) -> None:
    """What every load writes beside its main table; quarantine holds the failures of an endpoint's last load."""
    if result.teams is not None:
        w.put("teams", result.teams)
    if result.players is not None:
        w.put("players", result.players)
    w.put("run_events", result.run_events)
    part = endpoint.replace("/", "-")
    w.retire("quarantine", w.parts("quarantine", {part}))
    w.put("quarantine", result.quarantine, F.lit(part))


def apply_fixtures(w: VersionedWarehouse, payloads: DataFrame) -> None:
    """Merge fixture files; only seasons that hold one of their matches are rewritten."""

    def stored(matches: DataFrame) -> DataFrame:
        return w.take("fixtures", w.holding("fixtures", matches, "fixture_id"))

    result = ld.load_fixtures(stored, w.take("teams"), w.read("run_events"), payloads, stage=w.stage)
    w.put("fixtures", result.main, F.col("season"))
    _keep(w, result, pl.FIXTURES)


def apply_lineups(w: VersionedWarehouse, payloads: DataFrame) -> None:
    """Merge lineup files; only folders that hold one of their matches are rewritten, by season of the match."""

    def stored(matches: DataFrame) -> DataFrame:
        return w.take("fixture_lineups", w.holding("fixture_lineups", matches, "fixture_id"))

    files = payloads.where(F.col("endpoint") == F.lit(pl.LINEUPS))
    result = ld.load_lineups(
        stored, w.take("players"), w.read("run_events"), w.read("fixtures"), w.read("teams"), files, stage=w.stage)
    seasons = w.read("fixtures").select("fixture_id", F.col("season").alias("__season"))
    w.put("fixture_lineups", result.main.join(seasons, "fixture_id", "left"), F.col("__season"))
    _keep(w, result, pl.LINEUPS)
    w.retire("lineup_outcomes")
    w.put("lineup_outcomes", result.outcomes)


def apply_transfers(w: VersionedWarehouse, payloads: DataFrame) -> None:
    """Replace the seasons that a loadable transfer bundle covers; other seasons are not read."""

    def stored(seasons: DataFrame) -> DataFrame:
        loaded = {row[0] for row in seasons.select(part_name(F.col("season"))).distinct().collect()}
        return w.take("transfers", w.parts("transfers", loaded))

    result = ld.load_transfers(
        stored, w.take("teams"), w.take("players"), w.read("run_events"), payloads, stage=w.stage)
    w.put("transfers", result.main, F.col("season"))
    _keep(w, result, pl.TRANSFERS)


def load_fixtures(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    w = VersionedWarehouse.at(spark, tables_dir, "load_fixtures", root)
    apply_fixtures(w, Warehouse(spark, tables_dir).payloads)
    w.publish()
    return w.read("fixtures").select(*ld.FIXTURE_COLS)


def load_lineups(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    w = VersionedWarehouse.at(spark, tables_dir, "load_lineups", root)
    apply_lineups(w, Warehouse(spark, tables_dir).payloads)
    w.publish()
    return w.read("fixture_lineups").select(*ld.LINEUP_COLS)


def load_transfers(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    w = VersionedWarehouse.at(spark, tables_dir, "load_transfers", root)
    apply_transfers(w, Warehouse(spark, tables_dir).payloads)
    w.publish()
    return w.read("transfers").select(*ld.TRANSFER_LOAD_COLS)


def _fixture_rows(w: Warehouse) -> DataFrame:
    return fl.flatten_fixtures(w.payloads, keep_landing=True, loadable_only=True)


def upsert_fixtures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next state of ``fixtures`` after merging the matches of every landed fixture file (not published)."""
    w = Warehouse(spark, tables_dir)
    return ld.upsert_fixtures(w.fixtures, _fixture_rows(w))


def upsert_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next state of ``teams`` after merging the clubs named by every landed fixture file (not published)."""
    w = Warehouse(spark, tables_dir)
    return ld.upsert_teams(w.teams, _fixture_rows(w))


def upsert_lineups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next state of ``fixture_lineups`` after merging every landed lineup file (not published)."""
    w = Warehouse(spark, tables_dir)
    return ld.upsert_lineups(w.fixture_lineups, ld.lineup_batch(w.payloads, w.fixtures, w.teams))


def upsert_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next state of ``players`` after merging the players of every landed lineup file (not published)."""
    w = Warehouse(spark, tables_dir)
    return ld.upsert_players(w.players, ld.lineup_batch(w.payloads, w.fixtures, w.teams))


def _transfer_moves(w: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Deduplicated moves of the latest loadable bundle of each (league, season), and those seasons."""
    transfer_files = w.payloads.where(F.col("endpoint") == F.lit(pl.TRANSFERS))
    loadable = ld.latest_transfer_files(pl.file_outcomes(transfer_files)).where(F.col("outcome").isin("ok", "empty"))
    latest = w.payloads.join(loadable.select("path"), "path", "left_semi")
    moves = wh.dedupe_transfers(fl.flatten_transfers(latest, keep_landing=True))
    return moves.join(loadable.select("path", "landed_at"), "path"), loadable.select(F.col("file_season").alias("season"))


def upsert_transfer_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clubs and players after adding those named by the loadable transfer bundles: kind, id, name."""
    w = Warehouse(spark, tables_dir)
    deduped, _ = _transfer_moves(w)
    teams, players = ld.upsert_transfer_dimensions(w.teams, w.players, deduped)
    return teams.select(F.lit("team").alias("kind"), "id", "name").unionByName(
        players.select(F.lit("player").alias("kind"), "id", "name"))


def replace_transfer_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next state of ``transfers`` with each loaded season of the live feed replaced (not published)."""
    w = Warehouse(spark, tables_dir)
    deduped, seasons = _transfer_moves(w)
    return ld.replace_transfer_partition(w.transfers, deduped, seasons)
