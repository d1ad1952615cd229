"""Stored values that can't all be true: within a match, and between line-ups and transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.dates import valid_date
from touchline.functions.labels import match_result
from touchline.operators.reports import starts_match

ELEVEN = 11


def _finding(rows: DataFrame, kind: str, team: str | None = None, player: str | None = None) -> DataFrame:
    def known(name: str | None):
        return F.col(name) if name else F.lit(None).cast("bigint")

    return rows.select(F.lit(kind).alias("kind"), "fixture_id", known(team).alias("team_id"), known(player).alias("player_id"))


def match_contradictions(fixtures: DataFrame, lineups: DataFrame) -> DataFrame:
    """Every contradiction within a stored match, each once, with the club or player that it concerns.

    result: the stored result isn't that of the goals. winner: a winner flag contradicts them.
    halftime: more goals at half-time than in the end. same_day: the club played twice that day.
    starters: more than eleven players started. foreign_club: a line-up of a club that didn't
    play. two_clubs: a player is listed for both. What is unknown contradicts nothing, except a result.
    """
    home, away = F.col("home_goals"), F.col("away_goals")
    home_won, away_won = F.col("home_team_winner"), F.col("away_team_winner")
    wrong_flag = ((home > away) & ((home_won == 0) | (away_won == 1))) | ((away > home) & ((away_won == 0) | (home_won == 1)))
    checks = {
        "result": ~F.col("match_result").eqNullSafe(match_result(home, away)),
        "winner": wrong_flag,
        "halftime": (F.col("halftime_home_goals") > home) | (F.col("halftime_away_goals") > away),
    }
    kinds = F.array_compact(F.array(*[F.when(broken, kind) for kind, broken in checks.items()]))
    none = F.lit(None).cast("bigint")
    by_value = fixtures.select(F.explode(kinds).alias("kind"), "fixture_id", none.alias("team_id"), none.alias("player_id"))

    days = fixtures.where("home_goals is not null and away_goals is not null and date_utc is not null").select(
        "fixture_id", F.to_date("date_utc").alias("day"), F.explode(F.array("home_team_id", "away_team_id")).alias("team_id"))
    days = days.where("team_id is not null").distinct()
    twice = days.withColumn("n", F.count("*").over(Window.partitionBy("team_id", "day"))).where("n > 1")

    listed = lineups.groupBy("fixture_id", "team_id", "player_id").agg(F.max(starts_match(F.col("lineup_type"))).alias("starts"))
    listed = listed.where("team_id is not null")
    clubs = fixtures.select("fixture_id", "home_team_id", "away_team_id").distinct()
    sides = listed.groupBy("fixture_id", "team_id").agg(
        F.count_if(F.col("starts") & F.col("player_id").isNotNull()).alias("starters")).join(clubs, "fixture_id")
    both = listed.where("player_id is not null").groupBy("fixture_id", "player_id").agg(F.count("*").alias("n")).where("n > 1")
    found = (
        by_value.unionByName(_finding(twice, "same_day", "team_id"))
        .unionByName(_finding(sides.where(F.col("starters") > ELEVEN), "starters", "team_id"))
        .unionByName(_finding(sides.where("team_id != home_team_id and team_id != away_team_id"), "foreign_club", "team_id"))
        .unionByName(_finding(both.join(clubs, "fixture_id", "left_semi"), "two_clubs", player="player_id"))
    )
    return found.distinct()


def lineup_transfer_conflicts(lineups: DataFrame, fixtures: DataFrame, transfers: DataFrame) -> DataFrame:
    """Players listed for a club that, by the stored transfers, they had already left or not yet joined.

    A move on the day of the match settles nothing against the player: who joins that day
    may play, and so may who leaves.
    """
    dates = fixtures.select("fixture_id", F.to_date("date_utc").alias("match_day")).where("match_day is not null")
    listed = lineups.select("fixture_id", "team_id", "player_id").where(
        "team_id is not null and player_id is not null").distinct().join(dates.distinct(), "fixture_id")

    day = F.when(F.length("transfer_date") == 10, valid_date(F.col("transfer_date")))
    ends = F.array(
        F.struct(F.col("to_team_id").alias("team_id"), F.lit(True).alias("joins")),
        F.struct(F.col("from_team_id").alias("team_id"), F.lit(False).alias("joins")))
    moves = transfers.select("player_id", day.alias("day"), F.inline(ends)).where(
        "player_id is not null and team_id is not null and day is not null").distinct()

    joins, day, match_day = F.col("joins"), F.col("day"), F.col("match_day")
    around = listed.join(moves, ["player_id", "team_id"]).groupBy("fixture_id", "team_id", "player_id", "match_day").agg(
        F.max(F.when(joins & (day <= match_day), day)).alias("joined"),
        F.max(F.when(~joins & (day < match_day), day)).alias("left"),
        F.min(F.when(joins & (day > match_day), day)).alias("joins_later"),
        F.min(F.when(~joins & (day >= match_day), day)).alias("leaves_later"))
    gone = F.col("left").isNotNull() & (F.col("joined").isNull() | (F.col("joined") < F.col("left")))
    early = (F.col("left").isNull() & F.col("joined").isNull() & F.col("joins_later").isNotNull()
             & (F.col("leaves_later").isNull() | (F.col("leaves_later") > F.col("joins_later"))))
    return around.where(gone | early).select(
        "fixture_id", "team_id", "player_id", "match_day",
        F.when(gone, "already_left").otherwise("not_yet_joined").alias("conflict"),
        F.when(gone, F.col("left")).otherwise(F.col("joins_later")).alias("transfer_date"))
