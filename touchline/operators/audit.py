"""Data-quality audit of the warehouse and the ingestion run ledger.

Each figure is a DataFrame. One-row figures are global aggregates (partial
aggregation in every task, then one tiny merge); several of them are combined
by cross joins of one-row frames, which cost nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.dates import valid_date
from touchline.operators.ranking import top_n

LEDGER_STATE = [
    "endpoint", "run_type", "status", "league_id", "season", "fetched_from_api", "cache_hit",
    "records_written", "error_message", "started_at", "completed_at",
]


def run_ledger(run_events: DataFrame) -> DataFrame:
    """Latest state of every run key: the state of its highest-seq event, NULLs included.

    ``first_seq`` (the key's first insertion) orders keys as newest; a run
    that stopped keeps status 'running'.
    """
    latest = F.max_by(F.struct(*[F.col(c) for c in LEDGER_STATE]), F.col("seq"))
    folded = run_events.groupBy("run_key").agg(
        latest.alias("s"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
    return folded.select("run_key", *[F.col(f"s.{c}").alias(c) for c in LEDGER_STATE], "first_seq", "last_seq")


def fixture_id_from_run_key(run_key: Column) -> Column:
    """The digits after 'fixture_id=' in a run key, or NULL."""
    digits = F.regexp_extract(run_key, r"fixture_id=([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def audit_table_counts(teams: DataFrame, players: DataFrame, fixtures: DataFrame,
                       lineups: DataFrame, ledger: DataFrame) -> DataFrame:
    parts = [("teams", teams), ("players", players), ("fixtures", fixtures),
             ("fixture_lineups", lineups), ("ingestion_runs", ledger)]
    out = None
    for name, df in parts:
        one = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        out = one if out is None else out.unionByName(one)
    return out


def audit_lineup_coverage(fixtures: DataFrame, lineups: DataFrame) -> DataFrame:
    lin = lineups.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("fixture_id").alias("covered"))
    fx = fixtures.agg(F.count(F.lit(1)).alias("n_fixtures"))
    return lin.crossJoin(fx).select(
        F.col("covered").alias("covered_fixtures"),
        F.greatest(F.lit(0), F.col("n_fixtures") - F.col("covered")).cast("bigint").alias("uncovered_fixtures"),
        F.when(F.col("covered") > 0, F.col("n_rows") / F.col("covered")).otherwise(F.lit(0.0))
        .alias("rows_per_covered_fixture"),
    )


def side_flags(fixtures: DataFrame, lineups: DataFrame) -> DataFrame:
    """Per fixtures row: whether its home club and its away club have lineup rows."""
    pairs = lineups.where(F.col("team_id").isNotNull()).select("fixture_id", "team_id").distinct()
    home = pairs.select(F.col("fixture_id").alias("__hf"), F.col("team_id").alias("__ht"), F.lit(True).alias("has_home"))
    away = pairs.select(F.col("fixture_id").alias("__af"), F.col("team_id").alias("__at"), F.lit(True).alias("has_away"))
    fx = fixtures.select("fixture_id", "home_team_id", "away_team_id")
    joined = (
        fx.join(home, (F.col("fixture_id") == F.col("__hf")) & (F.col("home_team_id") == F.col("__ht")), "left")
        .join(away, (F.col("fixture_id") == F.col("__af")) & (F.col("away_team_id") == F.col("__at")), "left")
    )
    return joined.select(
        "fixture_id",
        F.coalesce(F.col("has_home"), F.lit(False)).alias("has_home"),
        F.coalesce(F.col("has_away"), F.lit(False)).alias("has_away"),
    )


def audit_side_coverage(fixtures: DataFrame, lineups: DataFrame) -> DataFrame:
    flags = side_flags(fixtures, lineups)
    return flags.agg(
        F.count_if(F.col("has_home") & F.col("has_away")).alias("both_sides_fixtures"),
        F.count_if(F.col("has_home") != F.col("has_away")).alias("one_side_fixtures"),
    )


def audit_formation_quality(lineups: DataFrame) -> DataFrame:
    starting = F.when(F.col("formation").isNotNull() & (F.col("lineup_type") == "starting_xi"), F.col("fixture_id"))
    return lineups.agg(
        F.count_distinct("formation").alias("distinct_formations"),
        F.count_if(F.col("formation").isNull()).alias("rows_without_formation"),
        F.count_distinct(starting).alias("fixtures_with_starting_formation"),
    )


def audit_top_formations(lineups: DataFrame, k: int = 10) -> DataFrame:
    counts = lineups.where(F.col("formation").isNotNull()).groupBy("formation").agg(
        F.count(F.lit(1)).alias("rows"))
    return top_n(counts, [F.col("rows").desc(), F.col("formation").asc()], k)


def audit_player_quality(lineups: DataFrame) -> DataFrame:
    return lineups.agg(
        F.count_if(F.col("player_id").isNull()).alias("rows_without_player_id"),
        F.count_distinct("player_id").alias("distinct_players"),
    )


def audit_runs_by_status(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("status").agg(F.count(F.lit(1)).alias("runs"))


def audit_runs_by_endpoint(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("endpoint", "run_type").agg(F.count(F.lit(1)).alias("runs"))


def audit_recent_failures(ledger: DataFrame, n: int = 50) -> DataFrame:
    """Fixture ids of the newest ``n`` error runs, newest first, each once.

    The limit applies to runs before ids are extracted, so fewer than ``n``
    rows may result.
    """
    errors = ledger.where(F.col("status") == "error").select("run_key", "first_seq")
    newest = top_n(errors, [F.col("first_seq").desc()], n, name="pos")
    ids = newest.select(fixture_id_from_run_key(F.col("run_key")).alias("fixture_id"), "pos").where(
        F.col("fixture_id").isNotNull())
    first = ids.groupBy("fixture_id").agg(F.min("pos").alias("pos"))
    return first.select("fixture_id", F.row_number().over(Window.orderBy("pos")).cast("bigint").alias("ord"))


def profile_transfers(transfers: DataFrame) -> DataFrame:
    d = valid_date(F.col("transfer_date"))
    return transfers.groupBy("season").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(d).alias("first_date"),
        F.max(d).alias("last_date"),
        F.count_if(F.col("fee_amount").isNull()).alias("rows_without_fee"),
        F.count_if(F.col("from_team_id").isNull()).alias("rows_without_origin"),
        F.count_if(F.col("to_team_id").isNull()).alias("rows_without_destination"),
        F.count_distinct("player_id").alias("distinct_players"),
    )


def approx_distinct_players_by_season(lineups: DataFrame, fixtures: DataFrame, transfers: DataFrame,
                                      lg_config_k: int = 12) -> DataFrame:
    """Distinct players per season in lineups and in transfers, estimated with mergeable HLL sketches.

    Lineup rows are first folded into one sketch per fixture (combined map-side),
    so the join that finds each fixture's season carries one sketch per match
    instead of every lineup row; the per-fixture sketches are then unioned per
    season. With ``lg_config_k`` 12 the relative standard error is about 1.6%,
    so an estimate lies within 5% of the exact count far more often than 95%
    of the time (small counts are exact). NULL ids are skipped, so a season
    whose rows all lack a player id is listed with 0.
    """
    per_fixture = lineups.groupBy("fixture_id").agg(
        F.hll_sketch_agg("player_id", lg_config_k).alias("sketch"))
    seasons = fixtures.select("fixture_id", "season")
    lin = (
        per_fixture.join(seasons, "fixture_id", "inner")
        .groupBy("season").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("lineup_players"))
    )
    tr = transfers.groupBy("season").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("player_id", lg_config_k)).alias("transfer_players"))
    joined = lin.alias("l").join(tr.alias("t"), F.col("l.season").eqNullSafe(F.col("t.season")), "full")
    return joined.select(
        F.coalesce(F.col("l.season"), F.col("t.season")).alias("season"),
        F.coalesce(F.col("lineup_players"), F.lit(0)).cast("bigint").alias("lineup_players"),
        F.coalesce(F.col("transfer_players"), F.lit(0)).cast("bigint").alias("transfer_players"),
    )


#: Columns that name a row of each table; the first one is required.
UNIQUE = {
    "teams": ["id"], "players": ["id"], "fixtures": ["fixture_id"],
    "fixture_lineups": ["fixture_id", "player_id", "team_id"],
}
#: Columns that point to the row of another table: table, column, table pointed to.
FOREIGN = [
    ("fixtures", "home_team_id", "teams"), ("fixtures", "away_team_id", "teams"),
    ("fixture_lineups", "team_id", "teams"), ("transfers", "from_team_id", "teams"),
    ("transfers", "to_team_id", "teams"), ("fixture_lineups", "player_id", "players"),
    ("transfers", "player_id", "players"), ("fixture_lineups", "fixture_id", "fixtures"),
]
_KEY = ["key_0", "key_1", "key_2"]


def _keys(table: str, rows: DataFrame) -> DataFrame:
    """The keys that each row holds, its own and those of other tables: the table named, the use and the values."""
    held = [(table, "own", UNIQUE[table])] if table in UNIQUE else []
    held += [(parent, f"{child}.{column}", [column]) for child, column, parent in FOREIGN if child == table]
    return rows.select(F.inline(F.array(*[
        F.struct(F.lit(named).alias("named"), F.lit(use).alias("use"), *[
            (F.col(columns[i]) if i < len(columns) else F.lit(None).cast("bigint")).alias(key) for i, key in enumerate(_KEY)])
        for named, use, columns in held])))


def constraint_violations(teams: DataFrame, players: DataFrame, fixtures: DataFrame,
                          lineups: DataFrame, transfers: DataFrame) -> DataFrame:
    """Every broken constraint: orphan foreign keys, repeated unique keys and NULL required keys.

    Each table is read once. Rows and the keys that point to them are counted together
    under the same key, in every task first, so one shuffle of distinct keys checks all.
    """
    tables = {"teams": teams, "players": players, "fixtures": fixtures, "fixture_lineups": lineups, "transfers": transfers}
    keys = reduce(DataFrame.unionByName, [_keys(name, rows) for name, rows in tables.items()])
    uses = ["own", *[f"{child}.{column}" for child, column, _ in FOREIGN]]
    counted = keys.groupBy("named", *_KEY).agg(*[F.count_if(F.col("use") == use).alias(use) for use in uses])

    def found(broken: Column, table: str, kind: str, columns: list[str], use: str) -> Column:
        text = F.concat_ws("|", *[F.coalesce(F.col(key).cast("string"), F.lit("NULL")) for key, _ in zip(_KEY, columns)])
        n = F.col(f"`{use}`")
        return F.when(broken & (n > 0), F.struct(
            F.lit(table).alias("table_name"), F.lit(kind).alias("kind"), F.lit(",".join(columns)).alias("columns"),
            text.alias("key_value"), n.alias("n")))

    missing = F.col("key_0").isNull()
    findings = [found(~missing & (F.col("own") == 0), child, "orphan", [column], f"{child}.{column}")
                for child, column, _ in FOREIGN]
    for table, columns in UNIQUE.items():
        own = F.col("named") == table
        findings.append(found(own & (F.col("own") > 1), table, "duplicate", columns, "own"))
        if len(columns) == 1:
            findings.append(found(own & missing, table, "null_key", columns, "own"))
    # A line-up without a match counts as pointing to no match, whatever its player and club.
    findings.append(found(missing, "fixture_lineups", "null_key", ["fixture_id"], "fixture_lineups.fixture_id"))
    return counted.select(F.inline(F.array_compact(F.array(*findings))))


@dataclass
class AuditReport:
    """Every audit figure: one metric table plus the ranked lists."""

    metrics: DataFrame
    top_formations: DataFrame
    runs_by_status: DataFrame
    runs_by_endpoint: DataFrame
    recent_failures: DataFrame


def audit_warehouse(teams: DataFrame, players: DataFrame, fixtures: DataFrame, lineups: DataFrame,
                    run_events: DataFrame, top_formations: int = 10, recent_error_runs: int = 50) -> AuditReport:
    """The whole audit. ``metrics`` has one (metric, value) row per figure, value as double."""
    ledger = run_ledger(run_events)
    counts = audit_table_counts(teams, players, fixtures, lineups, ledger).select(
        F.concat(F.lit("table_rows_"), F.col("table_name")).alias("metric"), F.col("rows").cast("double").alias("value"))
    wide = (
        audit_lineup_coverage(fixtures, lineups).select(
            F.col("covered_fixtures").alias("lineup_covered_fixtures"),
            F.col("uncovered_fixtures").alias("lineup_uncovered_fixtures"),
            F.col("rows_per_covered_fixture").alias("lineup_rows_per_covered_fixture"))
        .crossJoin(audit_side_coverage(fixtures, lineups))
        .crossJoin(audit_formation_quality(lineups))
        .crossJoin(audit_player_quality(lineups))
    )
    figures = [c for c in wide.columns]
    long = wide.select(*[F.col(c).cast("double").alias(c) for c in figures]).unpivot([], figures, "metric", "value")
    return AuditReport(
        metrics=counts.unionByName(long),
        top_formations=audit_top_formations(lineups, top_formations),
        runs_by_status=audit_runs_by_status(ledger),
        runs_by_endpoint=audit_runs_by_endpoint(ledger),
        recent_failures=audit_recent_failures(ledger, recent_error_runs),
    )
