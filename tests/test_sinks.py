from __future__ import annotations

import csv
import glob
import io
import os
from collections import Counter

from pyspark.sql import functions as F

from touchline.functions.dates import valid_date
from touchline.operators import market as mk
from touchline.plans import publish_jobs
from touchline.session import run_folder
from touchline.sources import files
from touchline.sources.warehouse import Warehouse


def test_csv_round_trip_equals_flat_table(spark, odd):
    w = Warehouse(spark, odd)
    flat = mk.transfers_flat(w.transfers, w.players, w.teams, w.fixtures)
    target = run_folder(spark, "csv-test")
    files.write_transfers_csv(flat, target)
    parts = glob.glob(os.path.join(target, "part-*.csv"))
    assert len(parts) == 1
    raw = open(parts[0], "rb").read()
    assert raw.startswith(b"season,transfer_period,transfer_date,") and b"\r\n" in raw
    back = files.scan_transfers_csv(spark, target)

    def cell(c):
        t = F.trim(F.col(c))
        return F.when(t != "", t)

    expected = flat.select(
        cell("season").try_cast("int").alias("season"),
        *[cell(c).alias(c) if c not in ("transfer_date", "player_id", "from_team_id", "to_team_id",
                                        "fee_amount_numeric") else
          (valid_date(cell(c)) if c == "transfer_date" else F.col(c)).alias(c)
          for c in files.CSV_COLUMNS[1:]])
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, expected.collect()))


def test_csv_file_rows_are_in_dashboard_order(spark, sf001):
    w = Warehouse(spark, sf001)
    flat = mk.transfers_flat(w.transfers, w.players, w.teams, w.fixtures)
    target = run_folder(spark, "csv-order-test")
    files.write_transfers_csv(flat, target)
    parts = glob.glob(os.path.join(target, "part-*.csv"))
    assert len(parts) == 1
    text = open(parts[0], encoding="utf-8", newline="").read()
    rows = list(csv.reader(io.StringIO(text)))
    header, body = rows[0], rows[1:]
    assert header == files.CSV_COLUMNS and len(body) == flat.count()
    # NULL and '' are both written empty; NULL sorts first, so empty-first order is what the file must show
    keys = [tuple(r[header.index(c)] for c in ("season", "player_name", "from_team_name", "to_team_name"))
            for r in body]
    assert keys == sorted(keys)


def test_read_models_written_as_json_lines(spark, sf001):
    target = run_folder(spark, "models-test")
    summary = publish_jobs.build_formation_read_models(spark, sf001, target=target)
    assert summary.count() > 0
    for name in ("fixtures", "fixture_formations_primary", "starting_formations", "formation_usage_full",
                 "formation_usage_primary", "formation_matchups", "formation_matchup_summary"):
        assert glob.glob(os.path.join(target, name, "part-*.json")), name
    line = open(glob.glob(os.path.join(target, "formation_matchups", "part-*.json"))[0]).readline()
    assert '"date_utc":"' in line and line.count("Z\"") >= 1


def test_published_models_equal_direct_computation(spark, odd):
    from touchline.plans import formation_jobs

    target = run_folder(spark, "models-equal-test")
    summary = publish_jobs.build_formation_read_models(spark, odd, target=target)
    direct = formation_jobs.formation_matchup_summary(spark, odd)
    assert Counter(map(tuple, summary.collect())) == Counter(map(tuple, direct.select(*summary.columns).collect()))
    usage_direct = formation_jobs.formation_usage_primary(spark, odd)
    usage = spark.read.schema(usage_direct.schema).json(os.path.join(target, "formation_usage_primary"))
    assert Counter(map(tuple, usage.collect())) == Counter(map(tuple, usage_direct.collect()))


def test_conform_adds_missing_columns_of_older_tables(spark, odd):
    from touchline.plans import publish_jobs as pj

    # older versions of the conformed tables, made for the test by dropping columns of the real ones
    older = run_folder(spark, "older-tables")
    dropped = {"fixture_lineups": ["grid", "lineup_type"], "transfers": ["source_name"], "run_events": ["cache_hit"]}
    for name in pj.CONFORMED:
        table = spark.read.parquet(os.path.join(odd, f"{name}.parquet"))
        table.drop(*dropped.get(name, [])).write.parquet(os.path.join(older, f"{name}.parquet"))
    report = {(r["table_name"], r["column_name"]): (r["added"], r["non_null_values"])
              for r in pj.conform_table_schema(spark, older).collect()}
    for name in pj.CONFORMED:
        table = spark.read.parquet(os.path.join(odd, f"{name}.parquet"))
        for column in table.columns:
            if (name, column) not in report:
                continue
            added, values = report[(name, column)]
            if column in dropped.get(name, []):
                assert added and values == 0, (name, column)
            else:
                assert not added and values == table.where(F.col(column).isNotNull()).count(), (name, column)


def test_conforming_creates_absent_tables(spark, odd, tmp_path):
    for name in ("fixture_lineups", "run_events"):
        spark.read.parquet(os.path.join(odd, f"{name}.parquet")).limit(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    report = publish_jobs.conform_table_schema(spark, str(tmp_path)).where("table_name = 'transfers'").collect()
    assert len(report) == 15
    assert all(r["added"] and r["non_null_values"] == 0 for r in report)
