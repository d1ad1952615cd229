"""Formation analytics: which shape each club used, against which shape, with what result.

All builders take the warehouse tables as DataFrames and return DataFrames.
Player rows are collapsed to one row per (fixture, club) before any join, so
the joins to fixtures and teams run on match-sized data, not lineup-sized.
Joins to ``fixtures`` and ``teams`` are plain equi-joins: Spark's size
statistics and adaptive execution decide at run time whether a side is small
enough to broadcast, so nothing is broadcast on assumption.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.values import strip_all
from touchline.functions.fees import round_half_even
from touchline.functions.labels import match_result, result_flag, team_result

STARTING_TYPES = ("starting", "starting_xi")


def formation_counts(lineups: DataFrame) -> DataFrame:
    """Lineup rows per (fixture, club, formation, lineup type), NULLs kept as groups.

    Every formation model only filters, de-duplicates or counts on these four
    columns, so this table (one row per side and shape, not per player) can be
    passed wherever lineup rows are expected; its ``n_rows`` weighs each row.
    A job that builds several models aggregates the largest table once.
    """
    return lineups.groupBy("fixture_id", "team_id", "formation", "lineup_type").agg(
        F.count(F.lit(1)).alias("n_rows"))


def _row_weight(lineups: DataFrame) -> Column:
    return F.col("n_rows") if "n_rows" in lineups.columns else F.lit(1)


def modal_formation(lineups: DataFrame) -> DataFrame:
    """Per (fixture, non-NULL club): the formation on most player rows.

    Every row counts, repeats and all lineup types included. Among ties a NULL
    formation wins, then the smallest text by code point; text is compared
    exactly. Two small aggregations: rows per formation (combined map-side),
    then the winner per (fixture, club) as the minimum of a sort key.
    ``lineups`` may be lineup rows or ``formation_counts`` of them.
    """
    counts = (
        lineups.where(F.col("team_id").isNotNull())
        .groupBy("fixture_id", "team_id", "formation")
        .agg(F.sum(_row_weight(lineups)).cast("bigint").alias("n_rows"))
    )
    best = counts.groupBy("fixture_id", "team_id").agg(
        F.min(F.struct(
            (-F.col("n_rows")).alias("neg_rows"),
            F.col("formation").isNotNull().alias("has_formation"),
            F.col("formation").alias("formation"),
        )).alias("best")
    )
    return best.select(
        "fixture_id", "team_id",
        F.col("best.formation").alias("formation"),
        (-F.col("best.neg_rows")).alias("n_rows"),
    )


def team_fixture_perspective(pairs: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Give each (fixture, club) its side, opponent and goals for and against.

    Home is tested first; fixtures that are unknown and clubs on neither side
    are dropped. ``pairs`` must hold ``fixture_id`` and ``team_id``; its other
    columns are kept. Adds season, round, date_utc and the stored match_result.
    """
    fx = fixtures.select(
        "fixture_id", "season", "round", "date_utc", "home_team_id", "away_team_id",
        "home_goals", "away_goals", "match_result",
    )
    joined = pairs.join(fx, "fixture_id", "inner")
    is_home = F.col("team_id") == F.col("home_team_id")
    is_away = F.col("team_id") == F.col("away_team_id")
    return (
        joined.where(F.coalesce(is_home, F.lit(False)) | F.coalesce(is_away, F.lit(False)))
        .withColumn("is_home", F.coalesce(is_home, F.lit(False)))
        .withColumns({
            "opponent_team_id": F.when(F.col("is_home"), F.col("away_team_id")).otherwise(F.col("home_team_id")),
            "goals_for": F.when(F.col("is_home"), F.col("home_goals")).otherwise(F.col("away_goals")),
            "goals_against": F.when(F.col("is_home"), F.col("away_goals")).otherwise(F.col("home_goals")),
        })
        .drop("home_team_id", "away_team_id", "home_goals", "away_goals")
    )


def _team_names(teams: DataFrame, id_col: str, name_col: str) -> DataFrame:
    return teams.select(F.col("id").alias(id_col), F.col("name").alias(name_col))


def _with_names(df: DataFrame, teams: DataFrame, opponent: bool = True) -> DataFrame:
    out = df.join(_team_names(teams, "team_id", "team_name"), "team_id", "left")
    if opponent:
        out = out.join(_team_names(teams, "opponent_team_id", "opponent_team_name"), "opponent_team_id", "left")
    return out


def fixture_team_pairs(lineups: DataFrame) -> DataFrame:
    """Distinct (fixture, club) pairs that have lineup rows, club known."""
    return lineups.where(F.col("team_id").isNotNull()).select("fixture_id", "team_id").distinct()


def fixture_formations_primary(lineups: DataFrame, fixtures: DataFrame, teams: DataFrame) -> DataFrame:
    """Each club side's primary (modal) formation with match details, opponent and goals.

    The modal formation is taken over all lineup rows, so a NULL formation can
    be primary. ``match_result`` is the fixture's stored result.
    """
    seen = team_fixture_perspective(modal_formation(lineups), fixtures)
    return _with_names(seen, teams).select(
        "fixture_id", "season", "round", "date_utc", "team_id", "team_name",
        "opponent_team_id", "opponent_team_name", "formation", "match_result",
        "goals_for", "goals_against",
    )


def starter_rows(lineups: DataFrame) -> DataFrame:
    """Rows typed exactly 'starting' or 'starting_xi'.

    Only when no row of the whole table has such a type, rows whose type,
    trimmed and lower-cased, starts with 'starting' are used instead. The
    decision is a one-row aggregate joined lazily, so nothing is collected.
    """
    exact = F.col("lineup_type").isin(*STARTING_TYPES)
    loose = F.lower(strip_all(F.col("lineup_type"))).startswith("starting")
    flag = lineups.agg(F.coalesce(F.max(exact.cast("int")), F.lit(0)).alias("__has_exact"))
    return (
        lineups.crossJoin(flag)
        .where(F.when(F.col("__has_exact") == 1, exact).otherwise(F.coalesce(loose, F.lit(False))))
        .drop("__has_exact")
    )


def starting_formations(lineups: DataFrame, fixtures: DataFrame, teams: DataFrame) -> DataFrame:
    """Each club's distinct starting formations per match, with goals and the stored match result."""
    distinct = (
        starter_rows(lineups)
        .where(F.col("team_id").isNotNull() & F.col("formation").isNotNull())
        .select("fixture_id", "team_id", "formation")
        .distinct()
    )
    seen = team_fixture_perspective(distinct, fixtures)
    return _with_names(seen, teams, opponent=False).select(
        "fixture_id", "team_id", "team_name", "formation", "match_result", "goals_for", "goals_against",
    )


def formation_usage_full(lineups: DataFrame, fixtures: DataFrame, teams: DataFrame) -> DataFrame:
    """Per club and formation: decided matches in which it appeared on any lineup row.

    Only fixtures whose stored result is home_win, away_win or draw count.
    Wins and losses follow the stored result and the club's side.
    """
    distinct = (
        lineups.where(F.col("team_id").isNotNull() & F.col("formation").isNotNull())
        .select("fixture_id", "team_id", "formation")
        .distinct()
    )
    seen = team_fixture_perspective(distinct, fixtures).where(
        F.col("match_result").isin("home_win", "away_win", "draw")
    )
    won = (F.col("is_home") & (F.col("match_result") == "home_win")) | (
        ~F.col("is_home") & (F.col("match_result") == "away_win"))
    lost = (F.col("is_home") & (F.col("match_result") == "away_win")) | (
        ~F.col("is_home") & (F.col("match_result") == "home_win"))
    usage = seen.groupBy("team_id", "formation").agg(
        F.count(F.lit(1)).alias("appearances"),
        F.count_if(won).alias("wins"),
        F.count_if(F.col("match_result") == "draw").alias("draws"),
        F.count_if(lost).alias("losses"),
        F.sum(F.coalesce(F.col("goals_for"), F.lit(0))).alias("goals_for"),
        F.sum(F.coalesce(F.col("goals_against"), F.lit(0))).alias("goals_against"),
    )
    return _with_names(usage, teams, opponent=False).select(
        "team_id", "team_name", "formation", "appearances", "wins", "draws", "losses",
        "goals_for", "goals_against",
    )


def _result_counts(gf: str = "goals_for", ga: str = "goals_against") -> list:
    return [
        F.sum(result_flag(F.col(gf) > F.col(ga))).cast("bigint").alias("wins"),
        F.sum(result_flag(F.col(gf) == F.col(ga))).cast("bigint").alias("draws"),
        F.sum(result_flag(F.col(gf) < F.col(ga))).cast("bigint").alias("losses"),
    ]


def formation_usage_primary(primary: DataFrame) -> DataFrame:
    """Group primary formations by club and formation (NULL is a group of its own).

    Unplayed matches count in ``matches_with_formation`` but add no win, draw
    or loss; a lone known score still adds its goals. ``win_rate`` is a
    percentage rounded to 6 places.
    """
    grouped = primary.groupBy("team_id", "team_name", "formation").agg(
        F.count(F.lit(1)).alias("matches_with_formation"),
        *_result_counts(),
        F.sum(F.coalesce(F.col("goals_for"), F.lit(0))).alias("goals_for"),
        F.sum(F.coalesce(F.col("goals_against"), F.lit(0))).alias("goals_against"),
    )
    return grouped.select(
        "team_id", "team_name", "formation", "matches_with_formation", "wins", "draws", "losses",
        "goals_for", "goals_against",
        round_half_even(F.col("wins") / F.col("matches_with_formation") * F.lit(100.0)).alias("win_rate"),
    )


def formation_usage_by_season(primary: DataFrame) -> DataFrame:
    """Per season and primary formation: club sides using it, distinct clubs, results and win rate."""
    grouped = primary.where(F.col("formation").isNotNull()).groupBy("season", "formation").agg(
        F.count(F.lit(1)).alias("sides"),
        F.count_distinct("team_id").alias("clubs"),
        *_result_counts(),
    )
    return grouped.select(
        "season", "formation", "sides", "clubs", "wins", "draws", "losses",
        round_half_even(F.col("wins") / F.col("sides") * F.lit(100.0)).alias("win_rate"),
    )


def formation_matchups(lineups: DataFrame, fixtures: DataFrame, teams: DataFrame) -> DataFrame:
    """Both clubs' starting formations in every decided match, one mirrored row per club.

    Formations are the modal non-NULL formation of rows typed exactly
    'starting' or 'starting_xi'. A fixture needs a formation for both its home
    and away club and both scores. ``match_result`` is from the row's club;
    ``fixture_match_result`` is the stored result.
    """
    return _with_names(mirrored_matchups(lineups, fixtures), teams).select(
        "fixture_id", "season", "round", "date_utc", "team_id", "team_name", "team_formation",
        "opponent_team_id", "opponent_team_name", "opponent_formation", "match_result",
        "goals_for", "goals_against", "fixture_match_result",
    )


def mirrored_matchups(lineups: DataFrame, fixtures: DataFrame) -> DataFrame:
    """The matchup rows without club names: what the summary needs, with no join to ``teams``."""
    starters = lineups.where(
        F.col("formation").isNotNull() & F.col("lineup_type").isin(*STARTING_TYPES)
    )
    modal = modal_formation(starters).select("fixture_id", "team_id", "formation")
    fx = fixtures.where(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()).select(
        "fixture_id", "season", "round", "date_utc", "home_team_id", "away_team_id",
        "home_goals", "away_goals", "match_result",
    )
    home = modal.select(
        "fixture_id", F.col("team_id").alias("home_team_id"), F.col("formation").alias("home_formation"))
    away = modal.select(
        "fixture_id", F.col("team_id").alias("away_team_id"), F.col("formation").alias("away_formation"))
    paired = fx.join(home, ["fixture_id", "home_team_id"], "inner").join(
        away, ["fixture_id", "away_team_id"], "inner")
    views = F.array(
        F.struct(
            F.lit(True).alias("is_home"),
            F.col("home_team_id").alias("team_id"), F.col("home_formation").alias("team_formation"),
            F.col("away_team_id").alias("opponent_team_id"), F.col("away_formation").alias("opponent_formation"),
            F.col("home_goals").alias("goals_for"), F.col("away_goals").alias("goals_against"),
        ),
        F.struct(
            F.lit(False).alias("is_home"),
            F.col("away_team_id").alias("team_id"), F.col("away_formation").alias("team_formation"),
            F.col("home_team_id").alias("opponent_team_id"), F.col("home_formation").alias("opponent_formation"),
            F.col("away_goals").alias("goals_for"), F.col("home_goals").alias("goals_against"),
        ),
    )
    return paired.select(
        "fixture_id", "season", "round", "date_utc",
        F.col("match_result").alias("fixture_match_result"),
        F.inline(views),
    ).withColumn("match_result", team_result(F.col("goals_for"), F.col("goals_against")))


def formation_matchup_summary(matchups: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Every formation against every other: matches, results, goals, win rate and goal averages.

    A match between two equal shapes counts twice in its cell. Rates are
    rounded to 6 places, ties to even on the exact binary value. ``by`` adds
    leading grouping columns of the matchup rows (for example ``season``).
    """
    by = list(by or [])
    grouped = matchups.groupBy(*by, "team_formation", "opponent_formation").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("match_result") == "win").alias("wins"),
        F.count_if(F.col("match_result") == "draw").alias("draws"),
        F.count_if(F.col("match_result") == "loss").alias("losses"),
        F.sum("goals_for").alias("goals_for"),
        F.sum("goals_against").alias("goals_against"),
    )
    m = F.col("matches")
    return grouped.select(
        *by, "team_formation", "opponent_formation", "matches", "wins", "draws", "losses",
        "goals_for", "goals_against",
        round_half_even(F.col("wins") / m * F.lit(100.0)).alias("win_rate"),
        round_half_even(F.col("goals_for") / m).alias("average_goals_for"),
        round_half_even(F.col("goals_against") / m).alias("average_goals_against"),
    )


def label_team_results(fixtures: DataFrame) -> DataFrame:
    """Two rows per match, home and away, with win/draw/loss flags and label from that club's view."""
    sides = F.array(
        F.struct(F.lit("home").alias("side"), F.col("home_team_id").alias("team_id"),
                 F.col("home_goals").alias("goals_for"), F.col("away_goals").alias("goals_against")),
        F.struct(F.lit("away").alias("side"), F.col("away_team_id").alias("team_id"),
                 F.col("away_goals").alias("goals_for"), F.col("home_goals").alias("goals_against")),
    )
    gf, ga = F.col("goals_for"), F.col("goals_against")
    return fixtures.select("fixture_id", F.inline(sides)).select(
        "fixture_id", "side", "team_id", "goals_for", "goals_against",
        result_flag(gf > ga).alias("wins"),
        result_flag(gf == ga).alias("draws"),
        result_flag(gf < ga).alias("losses"),
        team_result(gf, ga).alias("result"),
    )


def label_match_results(fixtures: DataFrame) -> DataFrame:
    """Each match's result from its goals alone, beside the stored result."""
    return fixtures.select(
        "fixture_id", "home_goals", "away_goals", "match_result",
        match_result(F.col("home_goals"), F.col("away_goals")).alias("match_result_derived"),
    )
