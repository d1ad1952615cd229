"""The three loads as DataFrame jobs: landed files in, next state of the warehouse tables out.

Each load reads the stored tables and the landed files, and returns the new
tables plus the run events it appends. Nothing here writes; publishing is a
separate step (``touchline.sources.publish``), so a load can be re-run, tested
and replayed. Every winner rule is an explicit order over (landed_at, path,
positions), and every merge is keyed and null-safe, so loading the same files
twice gives the same tables.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.dates import valid_date, window_of
from touchline.operators import flatten as fl
from touchline.operators import warehouse as wh
from touchline.operators.ranking import global_row_number
from touchline.operators.selection import fixture_worklist, load_outcome_summary
from touchline.schemas import (
    FIXTURES_COLUMNS, LINEAGE, LINEUPS_COLUMNS, PLAYERS_COLUMNS, RUN_EVENTS_SCHEMA, TEAMS_COLUMNS,
    column_names,
)
from touchline.sources import payloads as pl

FIXTURE_COLS = column_names(FIXTURES_COLUMNS)
LINEUP_COLS = column_names(LINEUPS_COLUMNS)
TEAM_COLS = column_names(TEAMS_COLUMNS)
PLAYER_COLS = column_names(PLAYERS_COLUMNS)
EVENT_COLS = column_names(RUN_EVENTS_SCHEMA)
TRANSFER_LOAD_COLS = [
    "season", "transfer_period", "transfer_date", "player_id", "player_name", "from_team_id", "to_team_id",
    "in_out", "fee_amount", "source_name",
]


LINEAGE_COLS = column_names(LINEAGE)


def stamped(rows: DataFrame, source_name: str = "live_feed") -> DataFrame:
    """``rows`` (with path and landed_at) with the lineage of a load from that file; merges keep older creation times."""
    times = {c: F.col("landed_at") for c in LINEAGE_COLS[2:]}
    return rows.withColumns({"source_name": F.lit(source_name), "raw_payload_path": F.col("path"), **times})


Stage = Callable[[DataFrame, str], DataFrame]

#: A stored table, or a function that gives those of its rows that a batch may change.
Stored = DataFrame | Callable[[DataFrame], DataFrame]


def _met(stored: Stored, batch: DataFrame) -> DataFrame:
    return stored if isinstance(stored, DataFrame) else stored(batch)


def _as_is(df: DataFrame, name: str) -> DataFrame:
    return df


@dataclass
class LoadResult:
    """Next state of the tables a load touches, the run events it appends and, for lineups, a summary of outcomes."""

    main: DataFrame
    teams: DataFrame | None
    players: DataFrame | None
    run_events: DataFrame
    quarantine: DataFrame
    outcomes: DataFrame | None = None


def _file_events(files: DataFrame, stored_events: DataFrame, endpoint: str, run_type: str,
                 key: Column, source_name: str) -> DataFrame:
    """A 'running' and a final event for every applied or failed file, numbered after the stored ledger.

    ``files`` holds path, landed_at, file_league_id, file_season, outcome and
    records_written. Failed files end as 'error' with the outcome as message.
    """
    base_seq = stored_events.agg(F.coalesce(F.max("seq"), F.lit(0)).alias("__base"))
    failed = F.col("outcome").isin(*pl.QUARANTINED)
    events = files.select(
        "landed_at", "path", key.alias("run_key"), "file_league_id", "file_season", "records_written",
        F.inline(F.array(
            F.struct(F.lit(0).alias("step"), F.lit("running").alias("status"),
                     F.lit(None).cast("string").alias("error_message"), F.lit(False).alias("final")),
            F.struct(F.lit(1).alias("step"),
                     F.when(failed, F.lit("error")).otherwise(F.lit("success")).alias("status"),
                     F.when(failed, F.concat(F.lit("payload "), F.col("outcome"))).alias("error_message"),
                     F.lit(True).alias("final")),
        )),
    )
    numbered = global_row_number(events, [F.col("landed_at"), F.col("path"), F.col("step")], "__n")
    return numbered.crossJoin(base_seq).select(
        (F.col("__base") + F.col("__n")).cast("bigint").alias("seq"),
        "run_key",
        F.lit(endpoint).alias("endpoint"),
        F.lit(run_type).alias("run_type"),
        "status",
        F.col("file_league_id").alias("league_id"),
        F.col("file_season").alias("season"),
        F.lit(1).alias("fetched_from_api"),
        F.lit(0).alias("cache_hit"),
        F.when(F.col("final") & (F.col("status") == "success"), F.col("records_written")).cast("bigint")
        .alias("records_written"),
        "error_message",
        F.col("landed_at").alias("started_at"),
        F.when(F.col("final"), F.col("landed_at")).alias("completed_at"),
        F.lit(source_name).alias("source_name"),
        F.col("landed_at").alias("ingested_at"),
    )


def _null(name: str) -> Column:
    return F.lit(None).cast("string").alias(name)


def upsert_fixtures(stored_fixtures: DataFrame, flat: DataFrame) -> DataFrame:
    """Matches merged by fixture id: the last mention in (landed_at, path, pos) order wins every column.

    ``flat`` is flattened fixture rows with landed_at, path and pos. Objects
    without a fixture id are not loaded; a NULL in a loaded column overwrites.
    """
    loaded = flat.where(F.col("fixture_id").isNotNull())
    batch = wh.last_per_key(loaded, ["fixture_id"], ["landed_at", "path", "pos"],
                            [*FIXTURE_COLS, "path", "landed_at"])
    return wh.keyed_merge(stored_fixtures, stamped(batch), ["fixture_id"], [*FIXTURE_COLS, *LINEAGE_COLS], ["created_at"])


def upsert_teams(stored_teams: DataFrame, flat: DataFrame) -> DataFrame:
    """Clubs named by fixture files merged by id; name, short name and country are overwritten.

    The feed carries no short name or country, so a merged club has them NULL.
    """
    clubs = wh.teams_from_fixtures(flat, origin=True).select("*", _null("short_name"), _null("country"))
    return wh.keyed_merge(stored_teams, stamped(clubs), ["id"], [*TEAM_COLS, *LINEAGE_COLS], ["created_at"])


def upsert_lineups(stored_lineups: DataFrame, rows: DataFrame) -> DataFrame:
    """Lineup rows merged by (fixture, player, club), NULL equal to NULL; rows without a player id are dropped.

    ``rows`` is resolved flattened lineup rows with landed_at and positions;
    the last row of a key in (landed_at, path, team_pos, player_pos) order wins.
    Stored rows are never deleted.
    """
    shaped = rows.where(F.col("player_id").isNotNull()).select(
        "landed_at", "path", "team_pos", "player_pos", "fixture_id", "player_id", "team_id",
        F.col("player_number").alias("shirt_number"), "team_side", F.col("player_position").alias("position"),
        "formation", "player_name", "grid", "lineup_type")
    batch = wh.last_per_key(shaped, ["fixture_id", "player_id", "team_id"],
                            ["landed_at", "path", "team_pos", "player_pos"], [*LINEUP_COLS, "path", "landed_at"])
    return wh.keyed_merge(stored_lineups, stamped(batch), ["fixture_id", "player_id", "team_id"],
                          [*LINEUP_COLS, *LINEAGE_COLS], ["created_at"])


def upsert_players(stored_players: DataFrame, rows: DataFrame) -> DataFrame:
    """Players named by lineup rows merged by id: name and position overwritten, nationality and short position kept."""
    people = wh.players_from_lineups(rows.where(F.col("player_id").isNotNull()), origin=True).select(
        "*", _null("nationality"), _null("short_position"))
    return wh.keyed_merge(stored_players, stamped(people), ["id"], [*PLAYER_COLS, *LINEAGE_COLS],
                          keep_from_stored=["nationality", "short_position", "created_at"])


def latest_transfer_files(outcomes: DataFrame) -> DataFrame:
    """Per (league, season) named by transfer file names: the latest landed file and its outcome."""
    latest = outcomes.groupBy("file_league_id", "file_season").agg(
        F.max_by(F.struct("path", "outcome", "landed_at"), F.struct("landed_at", "path")).alias("f"))
    return latest.select("file_league_id", "file_season", "f.path", "f.outcome", "f.landed_at")


def replace_transfer_partition(stored_transfers: DataFrame, deduped: DataFrame, seasons: DataFrame,
                               source_name: str = "live_feed") -> DataFrame:
    """Stored transfers with every loaded (season, source) replaced by the deduplicated moves, even by none.

    ``deduped`` has the landing time of each move's file; ``seasons`` holds the loaded
    seasons (one row each); rows of other seasons or other sources stay as they are.
    """
    new_rows = stamped(deduped, source_name).select(
        "season", window_of(valid_date(F.col("transfer_date"))).alias("transfer_period"), "transfer_date",
        "player_id", "player_name", "from_team_id", "to_team_id", "in_out", "fee_amount",
        *LINEAGE_COLS)
    # One row per loaded season: bounded by the seasons present, safe to broadcast.
    loaded = F.broadcast(seasons.select("season").distinct().withColumn("__loaded", F.lit(True)))
    flagged = stored_transfers.join(loaded, "season", "left")
    kept = flagged.where(
        ~(F.coalesce(F.col("__loaded"), F.lit(False))
          & F.coalesce(F.col("source_name") == F.lit(source_name), F.lit(False)))
    ).select(*new_rows.columns)
    return kept.unionByName(new_rows)


def upsert_transfer_dimensions(stored_teams: DataFrame, stored_players: DataFrame,
                               deduped: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clubs and players named by loaded transfer files, added or renamed before their transfers load.

    The first mention in a file wins, and across files the last landed one; a
    matched id changes only its name, every other attribute is kept.
    """
    dims = wh.dimensions_from_transfers(deduped).join(deduped.select("path", "landed_at").distinct(), "path")
    last = F.max_by(F.struct("name", "path", "landed_at"), F.struct("landed_at", "path"))
    named = stamped(dims.groupBy("kind", "id").agg(last.alias("w")).select("kind", "id", "w.*"))
    clubs = named.where(F.col("kind") == "team").select("*", _null("short_name"), _null("country"))
    people = named.where(F.col("kind") == "player").select(
        "*", _null("nationality"), _null("position"), _null("short_position"))
    teams = wh.keyed_merge(stored_teams, clubs, ["id"], [*TEAM_COLS, *LINEAGE_COLS],
                           keep_from_stored=["short_name", "country", "created_at"])
    players = wh.keyed_merge(stored_players, people, ["id"], [*PLAYER_COLS, *LINEAGE_COLS],
                             keep_from_stored=["nationality", "position", "short_position", "created_at"])
    return teams, players


def load_fixtures(stored_fixtures: Stored, stored_teams: DataFrame, stored_events: DataFrame,
                  payloads: DataFrame, source_name: str = "live_feed", stage: Stage | None = None) -> LoadResult:
    """Apply landed fixture files: clubs and matches merged by key, the last mention winning.

    Files apply in (landed_at, path) order and objects in response order; a
    NULL in a loaded column overwrites the stored value; objects with a NULL
    fixture id are not loaded; rate-limited and malformed files go to quarantine.
    ``stage`` stores the flattened rows and file outcomes once for all outputs.
    If ``stored_fixtures`` is a function of (fixture_id), only its rows are merged and returned.
    """
    stage = stage or _as_is
    flat = stage(fl.flatten_fixtures(payloads, keep_landing=True, loadable_only=True), "fixture_rows")
    fixtures = upsert_fixtures(_met(stored_fixtures, flat.select("fixture_id")), flat)
    teams = upsert_teams(stored_teams, flat)

    fixture_files = payloads.where(F.col("endpoint") == F.lit(pl.FIXTURES))
    classified = stage(pl.file_outcomes(fixture_files), "fixture_files")
    club_counts = (
        flat.select("path", F.explode(F.array("home_team_id", "away_team_id")).alias("id"))
        .where(F.col("id").isNotNull()).distinct().groupBy("path").agg(F.count(F.lit(1)).alias("__clubs"))
    )
    per_file = flat.groupBy("path").agg(F.count_distinct("fixture_id").alias("__fixtures")).join(
        club_counts, "path", "left").select(
        "path", (F.col("__fixtures") + F.coalesce(F.col("__clubs"), F.lit(0))).cast("bigint").alias("records_written"))
    files = classified.select("path", "landed_at", "file_league_id", "file_season", "outcome").join(
        per_file, "path", "left").withColumn("records_written", F.coalesce(F.col("records_written"), F.lit(0)))
    key = F.format_string("%s:fixtures:fixtures:league_id=%s:season=%s:status=ALL", F.lit(source_name),
                          F.col("file_league_id").cast("string"), F.col("file_season"))
    events = _file_events(files, stored_events, pl.FIXTURES, "fixtures", key, source_name)
    return LoadResult(fixtures, teams, None, events, pl.quarantine_with_bodies(fixture_files, classified))


def lineup_batch(payloads: DataFrame, fixtures: DataFrame, teams: DataFrame) -> DataFrame:
    """Flattened rows of usable lineup files with resolved clubs, landing time and NULL ids dropped."""
    landing = payloads.select(F.col("path").alias("__p"), "landed_at")
    flat = fl.flatten_lineups(payloads)
    flat = flat.join(landing, flat["path"] == landing["__p"], "left").drop("__p")
    resolved = wh.resolve_lineup_teams(flat, fixtures, teams)
    return resolved.withColumn("team_id", F.col("resolved_team_id")).drop("resolved_team_id")


def load_lineups(stored_lineups: Stored, stored_players: DataFrame, stored_events: DataFrame,
                 fixtures: DataFrame, teams: DataFrame, payloads: DataFrame,
                 source_name: str = "live_feed", stage: Stage | None = None) -> LoadResult:
    """Apply landed lineup files: rows merged by (fixture, player, club), NULL equal to NULL.

    The last applied row of a key wins (a player listed as starter and then
    substitute ends as substitutes); stored rows are never deleted; a failing
    file only fails itself. ``stage`` stores the resolved rows and file
    outcomes once for all outputs. If ``stored_lineups`` is a function of (fixture_id),
    only its rows are merged and returned.
    """
    stage = stage or _as_is
    stored_lineups = _met(stored_lineups, payloads.select(pl.file_keys(F.col("path"))["fixture_id"].alias("fixture_id")))
    rows = stage(lineup_batch(payloads, fixtures, teams), "lineup_rows")
    with_player = rows.where(F.col("player_id").isNotNull())
    lineups = upsert_lineups(stored_lineups, rows)
    players = upsert_players(stored_players, rows)

    lineup_files = payloads.where(F.col("endpoint") == F.lit(pl.LINEUPS))
    classified = stage(pl.file_outcomes(lineup_files), "lineup_files")
    per_file = with_player.groupBy("path").agg(
        (F.count_distinct("player_id") + F.count(F.lit(1))).cast("bigint").alias("records_written"))
    files = classified.select("path", "landed_at", "file_fixture_id", "outcome").join(
        per_file, "path", "left").select(
        "path", "landed_at", F.lit(None).cast("bigint").alias("file_league_id"),
        F.lit(None).cast("string").alias("file_season"), "outcome", "file_fixture_id",
        F.coalesce(F.col("records_written"), F.lit(0)).alias("records_written"))
    key = F.format_string("%s:fixtures/lineups:fixture_lineups:fixture_id=%s", F.lit(source_name),
                          F.col("file_fixture_id").cast("string"))
    events = _file_events(files, stored_events, pl.LINEUPS, "fixture_lineups", key, source_name)
    outcomes = load_outcome_summary(fixture_worklist(payloads), classified, stored_lineups)
    return LoadResult(lineups, None, players, events, pl.quarantine_with_bodies(lineup_files, classified), outcomes)


def load_transfers(stored_transfers: Stored, stored_teams: DataFrame, stored_players: DataFrame,
                   stored_events: DataFrame, payloads: DataFrame, source_name: str = "live_feed",
                   stage: Stage | None = None) -> LoadResult:
    """Replace whole seasons of transfers from the latest landed bundle of each (league, season).

    A bundle with any rate-limited item (or a malformed one) loads nothing for
    its season. Rows of other seasons than the file's are dropped, moves are
    deduplicated, clubs and players are added first, and the season's stored
    rows from ``source_name`` are replaced, even by none. ``stage`` stores
    the deduplicated moves and file outcomes once for all outputs. If ``stored_transfers``
    is a function of (season), only its rows are replaced and returned.
    """
    stage = stage or _as_is
    transfer_files = payloads.where(F.col("endpoint") == F.lit(pl.TRANSFERS))
    classified = stage(pl.file_outcomes(transfer_files), "transfer_files")
    chosen = latest_transfer_files(classified)
    loadable = chosen.where(F.col("outcome").isin("ok", "empty"))

    # Superseded bundles leave before they are parsed.
    latest = payloads.join(loadable.select("path"), "path", "left_semi")
    deduped = wh.dedupe_transfers(fl.flatten_transfers(latest, keep_landing=True))
    deduped = stage(deduped.join(loadable.select("path", "landed_at"), "path"), "transfer_moves")
    seasons = loadable.select(F.col("file_season").alias("season")).distinct()
    transfers = replace_transfer_partition(_met(stored_transfers, seasons), deduped, seasons, source_name)
    teams, players = upsert_transfer_dimensions(stored_teams, stored_players, deduped)

    per_file = deduped.groupBy("path").agg(F.count(F.lit(1)).cast("bigint").alias("records_written"))
    files = chosen.join(per_file, "path", "left").withColumn(
        "records_written", F.coalesce(F.col("records_written"), F.lit(0)))
    key = F.format_string("%s:transfers:transfers:league_id=%s:season=%s", F.lit(source_name),
                          F.col("file_league_id").cast("string"), F.col("file_season"))
    events = _file_events(files, stored_events, pl.TRANSFERS, "transfers", key, source_name)
    return LoadResult(transfers, teams, players, events, pl.quarantine_with_bodies(transfer_files, classified))
