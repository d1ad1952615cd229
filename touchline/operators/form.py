"""Form and strength of clubs: what was known before a match, ratings that allow for opponents, and what formations add."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.formations import mirrored_matchups
from touchline.operators.loads import Stage
from touchline.operators.reports import starts_match

#: How many earlier matches make up a club's form.
FORM = 5
#: Every club's ratings start with the weight of this many goals at the average of 1.
PRIOR = 10.0


def club_sides(fixtures: DataFrame, *columns: str) -> DataFrame:
    """One row per known club of each match against another club: both goal counts from its view, and ``columns``."""
    def side(own: str, other: str) -> Column:
        return F.struct(
            F.col(f"{own}_team_id").alias("team_id"), F.col(f"{other}_team_id").alias("opponent_team_id"),
            F.lit(own == "home").alias("is_home"),
            F.col(f"{own}_goals").alias("own"), F.col(f"{other}_goals").alias("other"))

    others = fixtures.where("home_team_id is null or away_team_id is null or home_team_id != away_team_id")
    return others.select(*columns, F.inline(F.array(side("home", "away"), side("away", "home")))).where("team_id is not null")


def prematch_form(fixtures: DataFrame, lineups: DataFrame) -> DataFrame:
    """What was known of both clubs before every match: rest, the form of the latest five matches, unchanged starters.

    A club's matches are first gathered per kickoff time, so the ordered window over a
    club is as long as the calendar, however many matches it plays.
    """
    sides = club_sides(fixtures.where("date_utc is not null"), "fixture_id", "date_utc")
    known = F.col("own").isNotNull() & F.col("other").isNotNull()
    at_once = Window.partitionBy("team_id", "date_utc").orderBy(known.desc(), F.desc("fixture_id"))
    match = F.struct("date_utc", "fixture_id", "own", "other")
    times = sides.withColumn("nth", F.row_number().over(at_once)).groupBy("team_id", "date_utc").agg(
        F.collect_list(F.when(known & (F.col("nth") <= FORM), match)).alias("met"))

    club = Window.partitionBy("team_id").orderBy("date_utc")
    recent = F.flatten(F.collect_list("met").over(club.rowsBetween(1 - FORM, 0)))
    played = times.where(F.size("met") > 0).select(
        "team_id", "date_utc", F.slice(F.sort_array(recent, asc=False), 1, FORM).alias("latest"))
    before = times.join(played, ["team_id", "date_utc"], "left").select(
        "team_id", "date_utc",
        F.last("latest", ignorenulls=True).over(club.rowsBetween(Window.unboundedPreceding, -1)).alias("form"))

    starters = lineups.where(
        F.col("team_id").isNotNull() & F.col("player_id").isNotNull() & starts_match(F.col("lineup_type"))
    ).groupBy("fixture_id", "team_id").agg(F.collect_set("player_id").alias("starters"))
    last = F.get("form", F.lit(0))
    rows = sides.select("fixture_id", "team_id", "date_utc").join(before, ["team_id", "date_utc"]).withColumn(
        "last_id", last["fixture_id"])
    rows = rows.join(starters, ["fixture_id", "team_id"], "left").join(
        starters.select(F.col("fixture_id").alias("last_id"), "team_id", F.col("starters").alias("last_starters")),
        ["last_id", "team_id"], "left")

    def total(value) -> Column:
        return F.aggregate("form", F.lit(0).cast("bigint"), lambda sum_, m: sum_ + value(m))

    points = total(lambda m: F.when(m["own"] > m["other"], 3).when(m["own"] == m["other"], 1).otherwise(0))
    return rows.select(
        "fixture_id", "team_id",
        F.datediff(F.to_date("date_utc"), F.to_date(last["date_utc"])).alias("rest_days"),
        F.coalesce(F.size("form"), F.lit(0)).alias("form_matches"),
        points.alias("form_points"),
        total(lambda m: m["own"]).alias("form_goals_for"),
        total(lambda m: m["other"]).alias("form_goals_against"),
        F.size(F.array_intersect("starters", "last_starters")).cast("bigint").alias("starters_kept"))


def _period() -> Column:
    """The season as a join key; matches without one share a key of their own."""
    return F.coalesce(F.concat(F.lit("season "), F.col("season")), F.lit(""))


def rate_clubs(fixtures: DataFrame, stage: Stage, precision: float = 1e-5, sweeps: int = 3) -> DataFrame:
    """Attack and defence of every club and season, with the season's mean goals at home and away.

    A club's attack is its goals over those that an average attack would have scored
    against the same defences, and the other way round. Both follow from each other, so
    they are worked out in turns until no value moves by more than ``precision``. What
    repeats in every turn is one row per pair of clubs; ``stage`` writes the values down
    after every few ``sweeps``, which keeps plans short and survives lost executors.
    The joins of a turn are merges: broadcasts would take all ratings through the driver
    again and again.
    """
    counted = club_sides(fixtures, "season").where(
        "opponent_team_id is not null and own is not null and other is not null").withColumn("period", _period())
    bases = counted.where("is_home").groupBy("period").agg(F.avg("own").alias("home_base"), F.avg("other").alias("away_base"))
    pairs = counted.groupBy("period", "season", "team_id", "opponent_team_id").agg(
        F.count("*").alias("matches"), F.count_if("is_home").alias("at_home"),
        F.sum("own").alias("own"), F.sum("other").alias("other")).join(bases, "period")
    home, away = F.col("at_home"), F.col("matches") - F.col("at_home")
    pairs = stage(pairs.withColumns({
        "usual_for": home * F.col("home_base") + away * F.col("away_base"),
        "usual_against": home * F.col("away_base") + away * F.col("home_base")}), "club_pairs")
    clubs = stage(pairs.groupBy("period", "season", "team_id", "home_base", "away_base").agg(
        F.sum("matches").alias("matches"), F.sum("own").alias("goals_for"), F.sum("other").alias("goals_against")), "clubs")

    def answer(rated: DataFrame, usual: str, faced: str, goals: str, name: str) -> DataFrame:
        """``rated`` with ``name`` worked out anew from the ``faced`` values of the opponents."""
        opponents = rated.select("period", F.col("team_id").alias("opponent_team_id"), F.col(faced).alias("faced"))
        expected = pairs.join(opponents.hint("merge"), ["period", "opponent_team_id"]).groupBy("period", "team_id").agg(
            F.sum(F.col(usual) * F.col("faced")).alias("expected"))
        value = (F.col(goals) + PRIOR) / (F.col("expected") + PRIOR)
        return rated.drop(name).join(expected.hint("merge"), ["period", "team_id"]).withColumn(name, value).drop("expected")

    rated = clubs.withColumns({"attack": F.lit(1.0), "defence": F.lit(1.0)})
    for turn in count():
        for _ in range(sweeps):
            rated = rated.withColumn("earlier", F.col("defence"))
            rated = answer(rated, "usual_for", "defence", "goals_for", "attack")
            rated = answer(rated, "usual_against", "attack", "goals_against", "defence")
        rated = stage(rated, f"ratings-{turn}")
        if rated.where(F.abs(F.col("defence") / F.col("earlier") - 1) > precision).isEmpty():
            return rated.drop("earlier")


def club_strength(fixtures: DataFrame, teams: DataFrame, stage: Stage) -> DataFrame:
    """Attack and defence of every club per season, about 1 on average; a low defence is good."""
    names = teams.select(F.col("id").alias("team_id"), F.col("name").alias("team_name"))
    return rate_clubs(fixtures, stage).join(names, "team_id", "left").select(
        "season", "team_id", "team_name", "matches", "goals_for", "goals_against", "attack", "defence")


def formation_effect(lineups: DataFrame, fixtures: DataFrame, stage: Stage) -> DataFrame:
    """Goals for and against with each starting formation, beside those that the clubs' strength explains."""
    rated = rate_clubs(fixtures, stage)
    rows = mirrored_matchups(lineups, fixtures).where("team_id != opponent_team_id").withColumn("period", _period())
    own = rated.select("period", "team_id", "attack", "defence", "home_base", "away_base")
    other = rated.select("period", F.col("team_id").alias("opponent_team_id"),
                         F.col("attack").alias("other_attack"), F.col("defence").alias("other_defence"))
    base = F.when(F.col("is_home"), F.col("home_base")).otherwise(F.col("away_base"))
    other_base = F.when(F.col("is_home"), F.col("away_base")).otherwise(F.col("home_base"))
    return rows.join(own, ["period", "team_id"]).join(other, ["period", "opponent_team_id"]).groupBy("team_formation").agg(
        F.count("*").alias("matches"),
        F.sum("goals_for").alias("goals_for"),
        F.sum(base * F.col("attack") * F.col("other_defence")).alias("expected_goals_for"),
        F.sum("goals_against").alias("goals_against"),
        F.sum(other_base * F.col("other_attack") * F.col("defence")).alias("expected_goals_against"))
