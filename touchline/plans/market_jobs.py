"""Transfer-market jobs over a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import market as mk
from touchline.sources.warehouse import Warehouse


def transfers_flat(spark: SparkSession, tables_dir: str, season: str | None = None) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return mk.transfers_flat(w.transfers, w.players, w.teams, w.fixtures, season=season)


def _measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mk.transfer_measures(transfers_flat(spark, tables_dir))


def assign_season_and_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mk.assign_season_and_window(Warehouse(spark, tables_dir).transfers)


def add_calendar_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mk.add_calendar_buckets(Warehouse(spark, tables_dir).transfers)


def canonical_transfer_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mk.canonical_transfer_types(Warehouse(spark, tables_dir).transfers)


def label_fees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mk.label_fees(Warehouse(spark, tables_dir).transfers)


def attach_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return mk.attach_names(w.transfers, w.players, w.teams)


def season_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mk.season_teams(Warehouse(spark, tables_dir).fixtures)


def movement_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return mk.movement_direction(w.transfers, w.fixtures)


def filter_transfers(spark: SparkSession, tables_dir: str, **choices) -> DataFrame:
    return mk.filter_transfers(transfers_flat(spark, tables_dir), **choices)


def cross_filter_transfers(spark: SparkSession, tables_dir: str, dates=None, clubs=None, types=None) -> DataFrame:
    return mk.cross_filter_transfers(transfers_flat(spark, tables_dir), dates=dates, clubs=clubs, types=types)


def transfer_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _measures(spark, tables_dir)


def transfer_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mk.transfer_kpis(transfers_flat(spark, tables_dir))


def transfer_flow_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mk.transfer_flow_kpis(transfers_flat(spark, tables_dir))


def daily_transfer_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mk.daily_transfer_timeline(transfers_flat(spark, tables_dir))


def monthly_transfer_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mk.monthly_transfer_timeline(transfers_flat(spark, tables_dir))


def direction_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mk.direction_breakdown(transfers_flat(spark, tables_dir))


def net_spend_by_club(spark: SparkSession, tables_dir: str, top: int | None = None) -> DataFrame:
    return mk.net_spend_by_club(_measures(spark, tables_dir), top=top)


def transfer_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mk.transfer_type_counts(transfers_flat(spark, tables_dir))


def transfer_type_mix_by_club(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mk.transfer_type_mix_by_club(_measures(spark, tables_dir))


def top_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mk.top_deals(transfers_flat(spark, tables_dir))


def deals_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mk.deals_by_key(transfers_flat(spark, tables_dir))


def top_deals_dense_rank(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return mk.top_deals_dense_rank(transfers_flat(spark, tables_dir), n=n)


def club_activity_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mk.club_activity_balance(_measures(spark, tables_dir))


def market_callouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    flat = transfers_flat(spark, tables_dir)
    return mk.market_callouts(mk.transfer_measures(flat), flat)


def filter_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mk.filter_domains(transfers_flat(spark, tables_dir))


def approx_fee_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mk.approx_fee_quantiles(transfers_flat(spark, tables_dir))
