"""Jobs that publish read models and exports, and that rebuild or conform the warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import dashboard
from touchline.operators import formations as fm
from touchline.operators import loads as ld
from touchline.operators import market as mk
from touchline.operators.loads import Stage
from touchline.plans.load_jobs import apply_fixtures, apply_lineups, apply_transfers
from touchline.schemas import TABLE_SCHEMAS
from touchline.session import run_folder
from touchline.sources import files
from touchline.sources import payloads as pl
from touchline.sources.versions import VersionedWarehouse
from touchline.sources.warehouse import Warehouse


def write_formation_models(fixtures: DataFrame, lineups: DataFrame, teams: DataFrame, out: str, stage: Stage) -> DataFrame:
    """Write the six formation read models and the cleaned fixtures to ``out`` as JSON Lines; returns the matchup summary.

    The lineup table is aggregated once. Models that others are built from are staged.
    """
    counts = stage(fm.formation_counts(lineups), "formation_counts")
    primary = stage(fm.fixture_formations_primary(counts, fixtures, teams), "fixture_formations_primary")
    matchups = stage(fm.formation_matchups(counts, fixtures, teams), "formation_matchups")
    summary = stage(fm.formation_matchup_summary(matchups), "formation_matchup_summary")
    models = {
        "fixtures": fixtures.select(*ld.FIXTURE_COLS),
        "fixture_formations_primary": primary,
        "starting_formations": fm.starting_formations(counts, fixtures, teams),
        "formation_usage_full": fm.formation_usage_full(counts, fixtures, teams),
        "formation_usage_primary": fm.formation_usage_primary(primary),
        "formation_matchups": matchups,
        "formation_matchup_summary": summary,
    }
    for name, rows in models.items():
        files.write_json_lines(rows, f"{out}/{name}")
    return summary


def build_formation_read_models(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Recompute the formation read models and publish them in place of their last version; returns the matchup summary.

    With ``target``, they are written to that folder instead.
    """
    w = VersionedWarehouse.at(spark, tables_dir, "formation_models")
    out = target or w.export_folder("formation_models")
    tables = Warehouse(spark, tables_dir)
    summary = write_formation_models(tables.fixtures, tables.fixture_lineups, tables.teams, out, w.stage)
    if target is None:
        w.publish()
    return summary


def export_transfers_csv(spark: SparkSession, tables_dir: str, season: str | None = None,
                         target: str | None = None) -> DataFrame:
    """Write the flat transfer table as one CSV file and return its rows."""
    w = Warehouse(spark, tables_dir)
    flat = mk.transfers_flat(w.transfers, w.players, w.teams, w.fixtures, season=season)
    files.write_transfers_csv(flat, target or run_folder(spark, "transfers_csv"))
    return flat


def build_transfer_dashboard(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish the transfer dashboard for every choice of its filters in place of the last one; returns the headline figures.

    The tables are ``figures``, ``filter_choices`` and one for each chart; all change at once.
    """
    w = VersionedWarehouse.at(spark, tables_dir, "transfer_dashboard", root)
    t = Warehouse(spark, tables_dir)
    flat = w.stage(mk.transfers_flat(t.transfers, t.players, t.teams, t.fixtures), "transfers_flat")
    tables = {"figures": dashboard.headline_figures(flat), "filter_choices": mk.filter_domains(flat), **dashboard.charts(flat)}
    for name, rows in tables.items():
        w.retire(name)
        w.put(name, rows)
    w.publish()
    return w.read("figures").select(*dashboard.FILTERS, *dashboard.FIGURES)


def scan_transfers_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export all seasons to CSV, then read the file back as the dashboard does."""
    target = run_folder(spark, "transfers_csv")
    export_transfers_csv(spark, tables_dir, target=target)
    return files.scan_transfers_csv(spark, target)


CONFORMED = ("fixture_lineups", "transfers", "run_events")


def conform_table_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring stored tables to the current schema and report each column of the result.

    The next version of the warehouse names the current columns; files that lack one are
    read with NULLs, and a table that doesn't exist yet has no files, so no rows are
    written. The report gives per table and column its type, whether it had to be added,
    and how many values it holds (0 for an added column).
    """
    w = VersionedWarehouse.at(spark, tables_dir, "conform_table_schema")
    report = None
    for name in CONFORMED:
        stored = w.stored_columns(name)
        w.conform(name, TABLE_SCHEMAS[name])
        conformed = w.read(name)
        counts = conformed.agg(*[F.count(F.col(c)).alias(c) for c in conformed.columns])
        part = counts.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.lit(t).alias("data_type"),
                     F.lit(c not in stored).alias("added"), F.col(c).alias("non_null_values"))
            for c, t in conformed.dtypes
        ])))
        report = part if report is None else report.unionByName(part)
    w.publish()
    return report


def rebuild_warehouse_from_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every landed file, then replay the archive through the three loads into an empty warehouse.

    Fixtures load first (lineups resolve clubs against them), then lineups,
    then transfers; within each load files apply in landing order. Returns the
    row count of every rebuilt table.
    """
    root = run_folder(spark, "rebuild")
    pl.write_archive(Warehouse(spark, tables_dir).payloads, f"{root}/archive")
    archived = spark.read.parquet(f"{root}/archive").select("path", "endpoint", "landed_at", "body")
    keys = pl.file_keys(F.col("path"))
    payloads = archived.select(
        "path", "endpoint", keys["league_id"].alias("league_id"), keys["season"].alias("season"),
        keys["fixture_id"].alias("fixture_id"), "landed_at", "body")
    w = VersionedWarehouse(spark, f"{root}/warehouse", f"{root}/nothing")
    for apply in LOADS:
        apply(w, payloads)
    w.publish()
    counts = [w.read(name).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"))
              for name in (*REPORTED, "run_events")]
    return reduce(DataFrame.unionByName, counts)


#: The loads in the order that later ones build on earlier ones.
LOADS = (apply_fixtures, apply_lineups, apply_transfers)
REPORTED = ("teams", "players", "fixtures", "fixture_lineups", "transfers")


def _row_counts(w: VersionedWarehouse, landed: DataFrame) -> DataFrame:
    """Per reported table: its rows, and those that came from a landed file."""
    origins = reduce(DataFrame.unionByName, [
        w.read(name).groupBy("raw_payload_path").agg(F.count(F.lit(1)).alias("n")).withColumn("table_name", F.lit(name))
        for name in REPORTED])
    paths = landed.select(F.col("path").alias("raw_payload_path"), F.lit(True).alias("landed")).distinct()
    return origins.join(paths, "raw_payload_path", "left").groupBy("table_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("landed"), F.col("n"))).alias("landed"))


def refresh_warehouse(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Bring the warehouse up to date from everything that has landed and publish it as its next version.

    The three loads build on each other, and the read models and the transfer CSV are made
    from their tables. All of it becomes visible at once, at ``root`` or at the lasting place
    of this job, where the next refresh starts; one that stops on the way changes nothing.
    Returns per table its rows before and after, and those that came from a landed file.
    """
    w = VersionedWarehouse.at(spark, tables_dir, "warehouse", root)
    payloads = Warehouse(spark, tables_dir).payloads
    before = w.stage(_row_counts(w, payloads), "rows_before")
    for apply in LOADS:
        apply(w, payloads)
    fixtures, teams = w.read("fixtures"), w.read("teams")
    write_formation_models(fixtures, w.read("fixture_lineups"), teams, w.export_folder("formation_models"), w.stage)
    flat = mk.transfers_flat(w.read("transfers"), w.read("players"), teams, fixtures)
    files.write_transfers_csv(flat, w.export_folder("transfers_csv"))
    after = _row_counts(w, payloads)
    names = spark.createDataFrame([(name,) for name in REPORTED], "table_name string")
    report = names.join(before.select("table_name", F.col("rows").alias("rows_before")), "table_name", "left").join(
        after.select("table_name", F.col("rows").alias("rows_after"), F.col("landed").alias("rows_loaded")), "table_name", "left")
    report = w.stage(report.na.fill(0), "report")
    w.publish()
    return report
