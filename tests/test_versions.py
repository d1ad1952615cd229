"""The versioned warehouse and the jobs that publish to it; all files and rows are made up."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.landed import bundle, landed, match, move
from touchline.plans import audit_jobs, load_jobs, publish_jobs
from touchline.schemas import TABLE_SCHEMAS
from touchline.session import run_folder
from touchline.sources import payloads as pl
from touchline.sources.versions import PublishedMeanwhile, VersionedWarehouse

COUNTS = ("table_name", "rows_before", "rows_after", "rows_loaded")


def _bag(df, *cols):
    return Counter(map(tuple, (df.select(*cols) if cols else df).collect()))


def _write(files, folder):
    files.write.mode("overwrite").parquet(f"{folder}/payloads.parquet")


@pytest.fixture
def tables(spark):
    """A folder of tables with two seasons of matches, an empty text as season, and two landed files."""
    folder = run_folder(spark, "tables")
    rows = [(1, "2022", "Red"), (2, "2023", "Blue"), (3, "", "Grey"), (4, None, "Grey")]
    fixtures = spark.createDataFrame(rows, "fixture_id long, season string, home_team_name string")
    for name, rows in {"fixtures": fixtures, "transfers": spark.createDataFrame([(5, "")], "player_id long, season string")}.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    _write(landed(
        spark,
        (1, "fixtures_league_39_season_2023.json", pl.FIXTURES, {"response": [match(2, (1, "Red"), (2, "Blue"), (1, 0))]}),
        (1, "transfers_league_39_season_2023.json", pl.TRANSFERS, bundle(move((5, "D. Mover"), "2023-07-01", "Loan", (1, "Red"), (2, "Blue")))),
        (1, "lineups_fixture_2.json", pl.LINEUPS, {"response": [{"team": {"id": 1}, "startXI": [{"player": {"id": 7, "name": "Seven"}}]}]}),
        (1, "lineups_fixture_1.json", pl.LINEUPS, "{broken"),
    ), folder)
    return folder


def test_a_load_rewrites_only_the_season_it_changes(spark, tables):
    root = run_folder(spark, "warehouse")
    load_jobs.load_fixtures(spark, tables, root)
    first = VersionedWarehouse(spark, root, tables)
    load_jobs.load_fixtures(spark, tables, root)
    second = VersionedWarehouse(spark, root, tables)
    changed = set(first.folders("fixtures")) ^ set(second.folders("fixtures"))
    assert {f.rsplit("/", 1)[1] for f in changed} == {"part=2023"} and len(first.folders("fixtures")) == 4
    expected = Counter([(1, "2022", "Red"), (2, "2023", "Red"), (3, "", "Grey"), (4, None, "Grey")])
    assert _bag(second.read("fixtures"), "fixture_id", "season", "home_team_name") == expected


def test_refreshing_twice_changes_only_what_was_there_before(spark, tables):
    root = run_folder(spark, "warehouse")
    expected = [("fixture_lineups", 0, 1, 1), ("fixtures", 4, 4, 1), ("players", 0, 2, 2), ("teams", 0, 2, 2), ("transfers", 1, 2, 1)]
    assert sorted(map(tuple, publish_jobs.refresh_warehouse(spark, tables, root).select(*COUNTS).collect())) == expected
    again = sorted(map(tuple, publish_jobs.refresh_warehouse(spark, tables, root).select(*COUNTS).collect()))
    assert again == [(name, after, after, loaded) for name, _, after, loaded in expected]
    w = VersionedWarehouse(spark, root, tables)
    assert w.number == 2 and w.read("transfers").where("season = ''").count() == 1
    assert w.read("quarantine").select("path").collect() == [("landing/01/lineups_fixture_1.json",)]
    assert spark.read.json(f"{w.exported('formation_models')}/fixtures").count() == 4
    assert spark.read.csv(w.exported("transfers_csv"), header=True).count() == 2
    assert w.read("lineup_outcomes").select("requested", "succeeded", "failed").count() == 1


@pytest.mark.parametrize("stopped_at", ["players", "transfers"])
def test_a_refresh_that_stops_changes_nothing(spark, tables, monkeypatch, stopped_at):
    root = run_folder(spark, "warehouse")
    load_jobs.load_fixtures(spark, tables, root)
    before = VersionedWarehouse(spark, root, tables)
    put = VersionedWarehouse.put

    def stop(self, table, *args):
        put(self, table, *args)
        if table == stopped_at:
            raise InterruptedError(table)

    with monkeypatch.context() as patched:
        patched.setattr(VersionedWarehouse, "put", stop)
        with pytest.raises(InterruptedError):
            publish_jobs.refresh_warehouse(spark, tables, root)
    assert VersionedWarehouse(spark, root, tables).state == before.state
    assert load_jobs.load_transfers(spark, tables, root).count() == 2


def test_of_two_runs_only_one_publishes(spark, tables):
    root = run_folder(spark, "warehouse")
    one, other = (VersionedWarehouse(spark, root, tables) for _ in range(2))
    one.publish()
    with pytest.raises(PublishedMeanwhile):
        other.publish()


def test_a_column_is_added_without_writing_rows(spark, tables):
    w = VersionedWarehouse(spark, run_folder(spark, "warehouse"), tables)
    folders = w.folders("fixtures")
    w.conform("fixtures", TABLE_SCHEMAS["fixtures"] + ", weather string")
    assert w.folders("fixtures") == folders and "weather" not in w.stored_columns("fixtures")
    assert w.read("fixtures").where(F.col("weather").isNull()).count() == 4


def test_the_audit_is_published_with_its_lists(spark, odd):
    root = run_folder(spark, "audit")
    metrics = audit_jobs.audit_warehouse(spark, odd, root)
    w, report = VersionedWarehouse(spark, root, odd), audit_jobs.audit_warehouse_report(spark, odd)
    assert _bag(metrics) == _bag(report.metrics)
    for name in ("top_formations", "runs_by_status", "runs_by_endpoint", "recent_failures"):
        assert _bag(w.read(name)) == _bag(getattr(report, name)) and w.read(name).count()
