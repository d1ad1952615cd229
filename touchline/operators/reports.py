"""Season reports: standings, players' effect and playing time, and checks of what the feed reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.dates import valid_date
from touchline.functions.values import strip_all
from touchline.operators import warehouse as wh
from touchline.operators.formations import fixture_team_pairs, team_fixture_perspective
from touchline.operators.loads import FIXTURE_COLS
from touchline.sources import payloads as pl


def starts_match(lineup_type: Column) -> Column:
    """Whether a lineup label stands for the starting eleven; a missing label doesn't."""
    return F.coalesce(F.lower(strip_all(lineup_type)).startswith("starting"), F.lit(False))


def canonical_lineup_type(lineup_type: Column) -> Column:
    """'starting_xi' or 'substitutes' for the labels that feeds use for them; NULL for any other."""
    label = F.lower(strip_all(lineup_type))
    return F.when(label.startswith("starting") | label.isin("startxi", "startxiplayers"), "starting_xi").when(
        label.isin("substitutes", "substitute", "substitutesplayers"), "substitutes")


def league_table(fixtures: DataFrame, teams: DataFrame) -> DataFrame:
    """Standings of every league and season from the goals of its matches; equal clubs share a place.

    Clubs without a match whose score is known are listed with zeros.
    """
    sides = fixtures.select("league_id", "season", F.inline(F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("home_goals").alias("own"), F.col("away_goals").alias("other")),
        F.struct(F.col("away_team_id").alias("team_id"), F.col("away_goals").alias("own"), F.col("home_goals").alias("other")),
    ))).where("team_id is not null")
    known = F.col("own").isNotNull() & F.col("other").isNotNull()

    def goals(column: str) -> Column:
        return F.coalesce(F.sum(F.when(known, F.col(column))), F.lit(0))

    totals = sides.groupBy("league_id", "season", "team_id").agg(
        F.count_if(known).alias("played"),
        F.count_if(F.col("own") > F.col("other")).alias("wins"),
        F.count_if(F.col("own") == F.col("other")).alias("draws"),
        F.count_if(F.col("own") < F.col("other")).alias("losses"),
        goals("own").alias("goals_for"),
        goals("other").alias("goals_against"),
    )
    totals = totals.withColumns({
        "goal_difference": F.col("goals_for") - F.col("goals_against"), "points": 3 * F.col("wins") + F.col("draws")})
    best_first = [F.desc(c) for c in ("points", "goal_difference", "goals_for")]
    placed = totals.withColumn("position", F.rank().over(Window.partitionBy("league_id", "season").orderBy(*best_first)))
    names = teams.select(F.col("id").alias("team_id"), F.col("name").alias("team_name"))
    return placed.join(names, "team_id", "left").select(
        "league_id", "season", "team_id", "team_name", "position", "played", "wins", "draws", "losses",
        "goals_for", "goals_against", "goal_difference", "points")


def player_win_impact(lineups: DataFrame, fixtures: DataFrame, players: DataFrame) -> DataFrame:
    """Each club's win rate with a player in the starting line-up and without, per season.

    Only matches with a known score and lineup rows of the club count. A player
    who is listed but doesn't start was benched; one who isn't listed was absent.
    """
    matches = team_fixture_perspective(fixture_team_pairs(lineups), fixtures).where(
        "goals_for is not null and goals_against is not null").select(
        "fixture_id", "team_id", "season", (F.col("goals_for") > F.col("goals_against")).cast("int").alias("won"))
    totals = matches.groupBy("season", "team_id").agg(F.count("*").alias("matches"), F.sum("won").alias("wins"))
    listed = lineups.where("player_id is not null and team_id is not null").groupBy(
        "fixture_id", "team_id", "player_id").agg(F.max(starts_match(F.col("lineup_type"))).alias("starts"))
    per_player = listed.join(matches, ["fixture_id", "team_id"]).groupBy("season", "team_id", "player_id").agg(
        F.count_if("starts").alias("started"),
        F.count_if(~F.col("starts")).alias("benched"),
        F.count_if(F.col("starts") & (F.col("won") == 1)).alias("wins_started"),
    )
    both = per_player.alias("p").join(totals.alias("t"), wh.null_safe_key(["season", "team_id"], "p", "t")).select(
        "p.*", (F.col("matches") - F.col("started") - F.col("benched")).alias("absent"),
        (F.col("wins") - F.col("wins_started")).alias("wins_other"))

    def rate(wins: str, count: Column) -> Column:
        return F.round(F.when(count > 0, F.col(wins) / count * 100), 6)

    names = players.select(F.col("id").alias("player_id"), F.col("name").alias("player_name"))
    return both.join(names, "player_id", "left").select(
        "season", "team_id", "player_id", "player_name", "started", "benched", "absent", "wins_started", "wins_other",
        rate("wins_started", F.col("started")).alias("win_rate_started"),
        rate("wins_other", F.col("benched") + F.col("absent")).alias("win_rate_other"))


def signing_playing_time(transfers: DataFrame, fixtures: DataFrame, lineups: DataFrame) -> DataFrame:
    """How often each signing was listed and started for the new club before the player's next move.

    Signings of clubs without any match are left out; those that never appear
    stay, with zeros. A stay lasts from the day of the move to the day before the next.
    """
    day = F.when(F.length("transfer_date") == 10, valid_date(F.col("transfer_date")))
    moves = transfers.select("player_id", "to_team_id", "fee_amount", day.alias("day")).where(
        "player_id is not null and day is not null")
    days = moves.select("player_id", "day").distinct()
    stays = days.withColumn("stay_end", F.lead("day").over(Window.partitionBy("player_id").orderBy("day")))
    clubs = fixtures.select(F.explode(F.array("home_team_id", "away_team_id")).alias("to_team_id")).distinct()
    signings = moves.where("to_team_id is not null").groupBy("player_id", "day", "to_team_id").agg(
        F.max("fee_amount").alias("fee_amount")).join(clubs, "to_team_id", "left_semi").join(stays, ["player_id", "day"])

    listed = lineups.where("player_id is not null and team_id is not null").groupBy(
        "fixture_id", "player_id", F.col("team_id").alias("to_team_id")).agg(
        F.max(starts_match(F.col("lineup_type"))).alias("starts"))
    dates = fixtures.select("fixture_id", F.to_date("date_utc").alias("match_day")).where("match_day is not null")
    played = listed.join(dates, "fixture_id")
    during = (F.col("match_day") >= F.col("day")) & (F.col("stay_end").isNull() | (F.col("match_day") < F.col("stay_end")))
    seen = signings.join(played, ["player_id", "to_team_id"]).where(during).groupBy("player_id", "day", "to_team_id").agg(
        F.count("*").alias("listed"), F.count_if("starts").alias("started"), F.min("match_day").alias("first_match"))
    return signings.join(seen, ["player_id", "day", "to_team_id"], "left").select(
        "player_id", F.col("day").alias("transfer_date"), "to_team_id", "fee_amount", "stay_end",
        F.coalesce("listed", F.lit(0)).alias("matches_listed"),
        F.coalesce("started", F.lit(0)).alias("matches_started"), "first_match")


def repeated_transfer_reports(transfers: DataFrame) -> DataFrame:
    """Moves that more than one row reports, and by how much the repeats inflate fee totals."""
    move = ["player_id", "transfer_date", "from_team_id", "to_team_id"]
    return (
        transfers.where("player_id is not null and transfer_date is not null").groupBy(*move)
        .agg(
            F.count("*").alias("reports"),
            F.count_distinct("source_name").alias("sources"),
            F.min("fee_amount").alias("lowest_fee"),
            F.max("fee_amount").alias("highest_fee"),
            F.coalesce(F.min("fee_amount") < F.max("fee_amount"), F.lit(False)).alias("fees_conflict"),
            F.coalesce(F.sum("fee_amount") - F.max("fee_amount"), F.lit(0)).alias("excess_fee"),
        )
        .where("reports > 1")
    )


def lineup_type_profile(lineups: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Lineup rows per season and label, to watch how the feed's labels drift."""
    per_match = lineups.groupBy("fixture_id", "lineup_type").agg(F.count("*").alias("n"))
    return per_match.join(fixtures.select("fixture_id", "season"), "fixture_id", "left").groupBy(
        "season", "lineup_type").agg(F.sum("n").alias("lineup_rows")).select(
        "season", "lineup_type", canonical_lineup_type(F.col("lineup_type")).alias("canonical_type"), "lineup_rows")


def quarantine_summary(payloads: DataFrame) -> DataFrame:
    """Files that can't be loaded, counted per endpoint, landing folder and outcome."""
    folders = F.split("path", "/")
    landing = F.when(F.size(folders) > 2, F.try_element_at(folders, F.lit(-2)))
    failed = pl.classify_payloads(payloads).where(F.col("outcome").isin(*pl.QUARANTINED))
    return failed.groupBy("endpoint", landing.alias("landing"), "outcome").agg(F.count("*").alias("files"))


def fixture_corrections(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Every stored value of a match that loading ``feed`` would change, with the file it comes from.

    ``feed`` holds flattened fixture rows with landed_at, path and pos; the
    last mention of a match counts, as in the load.
    """
    last = wh.last_per_key(feed.where("fixture_id is not null"), ["fixture_id"], ["landed_at", "path", "pos"],
                           [*FIXTURE_COLS, "path"])

    def text(side: str, column: str) -> Column:
        value = F.col(f"{side}.{column}")
        return F.date_format(value, "yyyy-MM-dd'T'HH:mm:ss") if column == "date_utc" else value.cast("string")

    values = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), text("s", c).alias("stored_value"), text("f", c).alias("feed_value"),
            (~F.col(f"s.{c}").eqNullSafe(F.col(f"f.{c}"))).alias("changed"))
        for c in FIXTURE_COLS if c != "fixture_id"
    ])
    both = stored.alias("s").join(last.alias("f"), F.col("s.fixture_id") == F.col("f.fixture_id"))
    return both.select("s.fixture_id", "f.path", F.inline(values)).where("changed").select(
        "fixture_id", "column_name", "stored_value", "feed_value", "path")
