"""Choosing work: fixture selections, club-name resolution, refresh plans and work lists."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.audit import fixture_id_from_run_key, run_ledger
from touchline.operators.ranking import global_row_number, top_n

#: Requests that the feed answers in a day.
DAILY_REQUESTS = 100


def kickoff_order() -> list:
    """Kickoff order: date with NULL first, then fixture id."""
    return [F.col("date_utc").asc_nulls_first(), F.col("fixture_id").asc()]


def latest_season(fixtures: DataFrame) -> DataFrame:
    """One row holding the latest season present, as a lazily joined default."""
    return fixtures.agg(F.max("season").alias("__season"))


def _season_rows(fixtures: DataFrame, season: str | None) -> DataFrame:
    if season is not None:
        return fixtures.where(F.col("season") == F.lit(season))
    return fixtures.join(latest_season(fixtures), F.col("season") == F.col("__season"), "left_semi")


def first_n_fixtures(fixtures: DataFrame, season: str | None = None, n: int = 10) -> DataFrame:
    """The first ``n`` matches of a season by kickoff (NULL dates first), then id. ``n`` <= 0 gives none."""
    rows = _season_rows(fixtures, season).select("fixture_id", "date_utc")
    return top_n(rows, kickoff_order(), n)


def fixtures_by_round(fixtures: DataFrame, season: str | None = None,
                      round_value: str = "Regular Season - 1") -> DataFrame:
    """Matches of one round of one season (both compared exactly) in kickoff order."""
    rows = _season_rows(fixtures, season).where(F.col("round") == F.lit(round_value)).select("fixture_id", "date_utc")
    return global_row_number(rows, kickoff_order(), "rank").withColumn("rank", F.col("rank").cast("int"))


def resolve_team_names(teams: DataFrame) -> DataFrame:
    """Each distinct club name (exact text) with how many clubs carry it: resolved when exactly one."""
    grouped = teams.where(F.col("name").isNotNull()).groupBy("name").agg(
        F.count(F.lit(1)).alias("matches"), F.min("id").alias("__id"))
    return grouped.select(
        "name", "matches",
        F.when(F.col("matches") == 1, F.lit("resolved")).otherwise(F.lit("ambiguous")).alias("status"),
        F.when(F.col("matches") == 1, F.col("__id")).alias("team_id"),
    )


class TeamNameError(ValueError):
    """A club name that matches no club or several."""


def resolve_team_id(teams: DataFrame, team_name: str) -> int:
    """The id of the one club with exactly this name; raises when none or several match."""
    found = teams.where(F.col("name") == F.lit(team_name)).select("id").limit(2).collect()
    if len(found) != 1:
        state = "missing" if not found else "ambiguous"
        raise TeamNameError(f"club name {team_name!r} is {state}")
    return found[0][0]


def busiest_club(fixtures: DataFrame) -> DataFrame:
    """One row: the club with the most home and away fixtures (smallest id on ties)."""
    clubs = fixtures.select(F.explode(F.array("home_team_id", "away_team_id")).alias("team_id")).where(
        F.col("team_id").isNotNull())
    counted = clubs.groupBy("team_id").agg(F.count(F.lit(1)).alias("n"))
    return counted.agg(F.min(F.struct((-F.col("n")).alias("k"), F.col("team_id").alias("t"))).alias("m")).select(
        F.col("m.t").alias("__team"))


def fixtures_by_team(fixtures: DataFrame, teams: DataFrame, season: str | None = None,
                     team_id: int | None = None, team_name: str | None = None) -> DataFrame:
    """A club's home and away matches of a season in kickoff order; an id wins over a name.

    Without either, the club with the most fixtures of that season is used.
    """
    rows = _season_rows(fixtures, season)
    if team_id is None and team_name is not None:
        team_id = resolve_team_id(teams, team_name)
    if team_id is not None:
        club = rows.sparkSession.range(1).select(F.lit(team_id).cast("bigint").alias("__team"))
    else:
        club = busiest_club(rows)
    picked = rows.crossJoin(club).where(
        (F.col("home_team_id") == F.col("__team")) | (F.col("away_team_id") == F.col("__team")))
    side = F.when(F.col("home_team_id") == F.col("__team"), F.lit("home")).otherwise(F.lit("away"))
    # A club can play in every league, so its matches are numbered without a single-task window.
    ranked = global_row_number(picked.select("fixture_id", "date_utc", side.alias("side")), kickoff_order(), "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def fixtures_refresh_plan(run_events: DataFrame, fixtures: DataFrame, force: bool = False) -> DataFrame:
    """Per requested (league, season): stored match count and whether the feed must be fetched."""
    requests = run_events.where(
        (F.col("endpoint") == "fixtures") & F.col("league_id").isNotNull() & F.col("season").isNotNull()
    ).select("league_id", "season").distinct()
    cached = fixtures.groupBy("league_id", "season").agg(F.count(F.lit(1)).alias("cached_fixture_count"))
    plan = requests.join(cached, ["league_id", "season"], "left").withColumn(
        "cached_fixture_count", F.coalesce(F.col("cached_fixture_count"), F.lit(0)).cast("bigint"))
    return plan.withColumn("should_fetch", (F.col("cached_fixture_count") == 0) | F.lit(force))


def lineups_refresh_plan(fixtures: DataFrame, lineups: DataFrame, force: bool = False) -> DataFrame:
    """Per stored match: stored lineup rows (one row counts as cached) and whether to fetch."""
    cached = lineups.groupBy("fixture_id").agg(F.count(F.lit(1)).alias("cached_lineup_rows"))
    plan = fixtures.select("fixture_id").join(cached, "fixture_id", "left").withColumn(
        "cached_lineup_rows", F.coalesce(F.col("cached_lineup_rows"), F.lit(0)).cast("bigint"))
    return plan.withColumn("should_fetch", (F.col("cached_lineup_rows") == 0) | F.lit(force))


def fixture_worklist(payloads: DataFrame) -> DataFrame:
    """Requested fixture ids, blanks and repeats removed, in order of first request.

    Requests are the lineup files in landing order (landed_at, then path).
    Each id keeps its earliest request; the ids are then numbered across all
    partitions without a single-task window.
    """
    requests = payloads.where((F.col("endpoint") == "fixtures/lineups") & F.col("fixture_id").isNotNull())
    first = requests.groupBy("fixture_id").agg(
        F.min(F.struct(F.col("landed_at"), F.col("path"))).alias("first"))
    numbered = global_row_number(
        first, [F.col("first.landed_at").asc_nulls_first(), F.col("first.path").asc_nulls_first()], "ord")
    return numbered.select("fixture_id", F.col("ord").cast("bigint").alias("ord"))


def processed_fixture_ids(run_events: DataFrame) -> DataFrame:
    """Fixture ids that a lineup run has finished, failures included."""
    ledger = run_ledger(run_events)
    done = ledger.where(
        (F.col("endpoint") == "fixtures/lineups") & F.col("status").isin("success", "error", "cache_hit"))
    return done.select(fixture_id_from_run_key(F.col("run_key")).alias("fixture_id")).where(
        F.col("fixture_id").isNotNull()).distinct()


def unprocessed_fixtures(worklist: DataFrame, run_events: DataFrame) -> DataFrame:
    return worklist.join(processed_fixture_ids(run_events), "fixture_id", "left_anti")


def load_outcome_summary(worklist: DataFrame, classified: DataFrame, lineups: DataFrame,
                         max_failed_ids: int = 50) -> DataFrame:
    """Outcome of a lineup load: requested, cache hits, fetched, succeeded, failed, failed ids, remaining.

    A request with stored lineup rows is a cache hit; any other takes the
    outcome of its latest landed file (landed_at, then path). ``classified``
    holds the lineup files with fixture_id, landed_at, path and outcome.
    """
    stored = lineups.select("fixture_id").where(F.col("fixture_id").isNotNull()).distinct().withColumn(
        "__cached", F.lit(True))
    latest = classified.where(F.col("fixture_id").isNotNull()).groupBy("fixture_id").agg(
        F.max_by("outcome", F.struct("landed_at", "path")).alias("outcome"))
    req = (
        worklist.join(stored, "fixture_id", "left").join(latest, "fixture_id", "left")
        .withColumn("__cached", F.coalesce(F.col("__cached"), F.lit(False)))
    )
    fetched = ~F.col("__cached") & F.col("outcome").isNotNull()
    ok = fetched & F.col("outcome").isin("ok", "empty")
    bad = fetched & F.col("outcome").isin("rate_limited", "malformed")
    counts = req.agg(
        F.count(F.lit(1)).alias("requested"),
        F.count_if(F.col("__cached")).alias("cache_hits"),
        F.count_if(fetched).alias("fetched"),
        F.count_if(ok).alias("succeeded"),
        F.count_if(bad).alias("failed"),
    )
    # At most max_failed_ids rows reach the list: a proven bound.
    first_failed = top_n(req.where(bad).select("fixture_id", "ord"), [F.col("ord").asc()], max_failed_ids, "__r")
    ids = first_failed.agg(
        F.transform(F.array_sort(F.collect_list(F.struct("ord", "fixture_id"))), lambda s: s["fixture_id"])
        .alias("failed_ids"))
    return counts.crossJoin(ids).select(
        "requested", "cache_hits", "fetched", "succeeded", "failed",
        (F.col("requested") - F.col("cache_hits") - F.col("succeeded") - F.col("failed")).alias("remaining"),
        F.coalesce(F.col("failed_ids"), F.array().cast("array<bigint>")).alias("failed_ids"),
    )


def request_schedule(fixtures: DataFrame, lineups: DataFrame, run_events: DataFrame, as_of: dt.datetime | None = None,
                     daily: int = DAILY_REQUESTS) -> DataFrame:
    """The feed requests still needed, in the order to send them, and the day on which each fits the daily allowance.

    First seasons that were never stored or lack results of matches before ``as_of`` (by
    default the latest entry of the ledger), then clubs of seasons without loaded transfers,
    then played matches without line-ups.
    """
    known = fixtures.where("league_id is not null and season is not null")
    now = run_events.agg(F.max("ingested_at").alias("now")) if as_of is None else (
        run_events.sparkSession.range(1).select(F.lit(as_of).cast("timestamp_ntz").alias("now")))
    due = known.where("(home_goals is null or away_goals is null) and not status_short <=> 'CANC'")
    overdue = due.join(F.broadcast(now), F.col("date_utc") < F.col("now"), "left_semi")  # one row
    absent = fixtures_refresh_plan(run_events, fixtures).where("should_fetch")
    seasons = overdue.select("league_id", "season").union(absent.select("league_id", "season")).distinct()

    loaded = run_ledger(run_events).where("endpoint = 'transfers' and status in ('success', 'cache_hit')").select(
        "league_id", "season").distinct()
    clubs = known.join(loaded, ["league_id", "season"], "left_anti").select(
        F.explode(F.array("home_team_id", "away_team_id")).alias("team_id")).where("team_id is not null").distinct()

    played = fixtures.where("home_goals is not null and away_goals is not null").select("fixture_id", "date_utc")
    matches = played.join(lineups.select("fixture_id").distinct(), "fixture_id", "left_anti")

    parts = [(1, "fixtures", seasons), (2, "transfers", clubs), (3, "fixtures/lineups", matches)]
    needed = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        rows.withColumns({"step": F.lit(step), "endpoint": F.lit(endpoint)}) for step, endpoint, rows in parts])
    order = [F.col(c).asc_nulls_first() for c in ("step", "season", "league_id", "team_id", "date_utc", "fixture_id")]
    placed = global_row_number(needed, order, "position")
    return placed.select(
        F.col("position").cast("bigint").alias("position"), F.ceil(F.col("position") / daily).alias("day"),
        "endpoint", "league_id", "season", "team_id", "fixture_id")
