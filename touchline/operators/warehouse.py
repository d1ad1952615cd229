"""Warehouse maintenance: dimensions derived from feeds, deduplication, team resolution and keyed merges.

Order-dependent winners ("last mention wins") are decided with ``max_by`` /
``min_by`` over an explicit order key built from (landing time, path,
positions), never from row order, so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.ranking import row_number_within
from touchline.schemas import column_names


def teams_from_fixtures(flat_fixtures: DataFrame, origin: bool = False) -> DataFrame:
    """One (id, name) per club named by fixture files; the last mention wins, away after home.

    ``flat_fixtures`` needs landed_at, path and pos beside the team columns.
    With ``origin`` the winning file's path and landing time follow.
    """
    mentions = flat_fixtures.select(
        "landed_at", "path", "pos",
        F.inline(F.array(
            F.struct(F.lit(0).alias("slot"), F.col("home_team_id").alias("id"), F.col("home_team_name").alias("name")),
            F.struct(F.lit(1).alias("slot"), F.col("away_team_id").alias("id"), F.col("away_team_name").alias("name")),
        )),
    ).where(F.col("id").isNotNull())
    order = F.struct("landed_at", "path", "pos", "slot")
    named = mentions.groupBy("id").agg(F.max_by(F.struct("name", "path", "landed_at"), order).alias("w"))
    return named.select("id", "w.name", *(["w.path", "w.landed_at"] if origin else []))


def players_from_lineups(flat_lineups: DataFrame, origin: bool = False) -> DataFrame:
    """One (id, name, position) per player: first entry within a file, the last file across files.

    ``flat_lineups`` needs landed_at beside the flattened lineup columns.
    """
    rows = flat_lineups.where(F.col("player_id").isNotNull())
    order = F.struct(F.col("landed_at"), F.col("path"), (-F.col("team_pos")).alias("t"), (-F.col("player_pos")).alias("p"))
    best = rows.groupBy("player_id").agg(
        F.max_by(F.struct(F.col("player_name").alias("name"), F.col("player_position").alias("position"), "path", "landed_at"), order)
        .alias("w"))
    more = ["w.path", "w.landed_at"] if origin else []
    return best.select(F.col("player_id").alias("id"), "w.name", "w.position", *more)


DEDUPE_KEY = ["season", "transfer_date", "player_id", "from_team_id", "to_team_id", "in_out", "fee_amount"]


def dedupe_transfers(flat_transfers: DataFrame) -> DataFrame:
    """Per file: rows of the file's own season, one per move key (NULL equal to NULL).

    Names come from the key's last row in payload order; ``first_pos`` is the
    0-based rank of the key's first row among the kept rows of its file,
    numbered by range so that one very large file never lands in one task.
    ``flat_transfers`` needs file_season beside the flattened columns.
    """
    kept = flat_transfers.where(F.col("season") == F.col("file_season"))
    positions = [F.col("item_pos"), F.col("entry_pos"), F.col("move_pos")]
    numbered = row_number_within(kept, ["path"], positions, "__row").withColumn("__row", F.col("__row") - 1)
    order = F.struct("item_pos", "entry_pos", "move_pos")
    grouped = numbered.groupBy("path", *DEDUPE_KEY).agg(
        F.max_by(F.struct("player_name", "from_team_name", "to_team_name"), order).alias("names"),
        F.min("__row").cast("bigint").alias("first_pos"),
    )
    return grouped.select(
        "path", *DEDUPE_KEY, "names.player_name", "names.from_team_name", "names.to_team_name", "first_pos")


def dimensions_from_transfers(deduped: DataFrame) -> DataFrame:
    """Clubs and players named by each loaded transfer file; the first mention wins.

    Each row mentions its player, then its origin club, then its destination club.
    """
    mentions = deduped.select(
        "path", "first_pos",
        F.inline(F.array(
            F.struct(F.lit(0).alias("slot"), F.lit("player").alias("kind"), F.col("player_id").alias("id"),
                     F.col("player_name").alias("name")),
            F.struct(F.lit(1).alias("slot"), F.lit("team").alias("kind"), F.col("from_team_id").alias("id"),
                     F.col("from_team_name").alias("name")),
            F.struct(F.lit(2).alias("slot"), F.lit("team").alias("kind"), F.col("to_team_id").alias("id"),
                     F.col("to_team_name").alias("name")),
        )),
    ).where(F.col("id").isNotNull())
    return mentions.groupBy("path", "kind", "id").agg(
        F.min_by("name", F.struct("first_pos", "slot")).alias("name"))


def resolve_lineup_teams(flat_lineups: DataFrame, fixtures: DataFrame, teams: DataFrame) -> DataFrame:
    """The club of every flattened lineup row: its id, else its side, else an exact name match.

    A known side is final even when the fixture's id for it is NULL. Names are
    the clubs' names in ``teams``, not the names stored on the fixture.
    """
    # Club names are attached per fixture first, so the club-keyed joins (where one club can be
    # very frequent) run on fixture-sized data and lineup rows take a single join on fixture_id.
    names = teams.select("id", "name")
    fx = (
        fixtures.select(F.col("fixture_id").alias("__fid"), "home_team_id", "away_team_id")
        .join(names.select(F.col("id").alias("__hid"), F.col("name").alias("__home_name")),
              F.col("home_team_id") == F.col("__hid"), "left")
        .join(names.select(F.col("id").alias("__aid"), F.col("name").alias("__away_name")),
              F.col("away_team_id") == F.col("__aid"), "left")
    )
    joined = flat_lineups.join(fx, F.col("fixture_id") == F.col("__fid"), "left")
    resolved = (
        F.when(F.col("team_id").isNotNull(), F.col("team_id"))
        .when(F.col("team_side") == "home", F.col("home_team_id"))
        .when(F.col("team_side") == "away", F.col("away_team_id"))
        .when(F.col("team_name") == F.col("__home_name"), F.col("home_team_id"))
        .when(F.col("team_name") == F.col("__away_name"), F.col("away_team_id"))
    )
    return joined.withColumn("resolved_team_id", resolved).drop(
        "__fid", "home_team_id", "away_team_id", "__hid", "__home_name", "__aid", "__away_name")


def null_safe_key(cols: list[str], left: str, right: str) -> Column:
    cond = None
    for c in cols:
        part = F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
        cond = part if cond is None else cond & part
    return cond


def keyed_merge(stored: DataFrame, batch: DataFrame, key: list[str], columns: list[str],
                keep_from_stored: list[str] | None = None) -> DataFrame:
    """Merge ``batch`` into ``stored`` by ``key`` (NULL equal to NULL): batch rows replace stored ones.

    ``batch`` must be unique on ``key``. A NULL in the batch overwrites the
    stored value. Columns in ``keep_from_stored`` keep a stored value when
    the key has one (for example attributes the feed never carries). Stored
    rows are only filtered against the batch keys (a broadcast when the batch
    is small); stored rows without a batch key pass through unchanged.
    """
    keep_from_stored = keep_from_stored or []
    untouched = stored.alias("s").join(batch.alias("b"), null_safe_key(key, "s", "b"), "left_anti").select(*columns)
    if keep_from_stored:
        # Only stored rows whose key is in the batch can lend values: the aggregation stays batch-sized.
        touched = stored.alias("s").join(batch.alias("b"), null_safe_key(key, "s", "b"), "left_semi")
        kept = touched.select(*key, *keep_from_stored)
        prior = F.struct(*[F.col(c) for c in keep_from_stored])
        kept = kept.groupBy(*key).agg(F.max(prior).alias("__kept"))
        upd = batch.alias("b").join(kept.alias("k"), null_safe_key(key, "b", "k"), "left")
        updated = upd.select(*[
            F.coalesce(F.col(f"k.__kept.{c}"), F.col(f"b.{c}")).alias(c) if c in keep_from_stored else F.col(f"b.{c}").alias(c)
            for c in columns
        ])
    else:
        updated = batch.select(*columns)
    return untouched.unionByName(updated)


def last_per_key(rows: DataFrame, key: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """One row per key (NULL equal to NULL): the row with the greatest ``order``."""
    best = rows.groupBy(*key).agg(F.max_by(F.struct(*columns), F.struct(*order)).alias("__w"))
    return best.select(*[F.col(f"__w.{c}").alias(c) for c in columns])


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Bring a stored table to the declared schema: missing columns added as NULL, types cast, order fixed."""
    out = df
    parts = [p.strip().split(" ", 1) for p in ddl.split(",")]
    for name, typ in parts:
        if name not in out.columns:
            out = out.withColumn(name, F.lit(None).cast(typ))
        else:
            out = out.withColumn(name, F.col(name).cast(typ))
    return out.select(*column_names(ddl))
