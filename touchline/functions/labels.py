"""Result and category labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.values import strip_all


def match_result(home_goals: Column, away_goals: Column) -> Column:
    """'home_win', 'away_win' or 'draw' from the goals alone; NULL if either score is missing."""
    return (
        F.when(home_goals > away_goals, F.lit("home_win"))
        .when(home_goals < away_goals, F.lit("away_win"))
        .when(home_goals == away_goals, F.lit("draw"))
    )


def team_result(goals_for: Column, goals_against: Column) -> Column:
    """'win', 'draw' or 'loss' from one club's viewpoint; NULL if either score is missing."""
    return (
        F.when(goals_for > goals_against, F.lit("win"))
        .when(goals_for < goals_against, F.lit("loss"))
        .when(goals_for == goals_against, F.lit("draw"))
    )


def result_flag(cond: Column) -> Column:
    """1 when the comparison holds, 0 when it does not or a score is missing."""
    return F.coalesce(cond.cast("int"), F.lit(0))


def canonical_transfer_type(in_out: Column) -> Column:
    """Dashboard transfer type: Unknown, Return from loan, Free, or the stored label unchanged."""
    key = F.lower(strip_all(F.coalesce(in_out, F.lit(""))))
    return (
        F.when(key.isin("", "-", "n/a"), F.lit("Unknown"))
        .when(key == "back from loan", F.lit("Return from loan"))
        .when(key.isin("free transfer", "free agent"), F.lit("Free"))
        .otherwise(in_out)
    )
