"""Flattening the three nested feeds into typed rows.

Bodies are parsed once into Variants and exploded with their positions, so
every output row carries (path, positions) and the order rules that depend on
payload order stay exact. Wrong-shaped or missing branches give NULL; nothing
raises on dirty input. All of it is built-in expressions inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.dates import iso_utc_text, parse_iso_utc, season_of, valid_date, window_of
from touchline.functions.fees import fee_from_text
from touchline.functions.labels import match_result
from touchline.functions.values import (
    clean_flag, clean_int, is_object, is_string, json_text, strip_all, truthy, variant_text, vget, vtype,
    with_first_truthy,
)
from touchline.sources.payloads import FIXTURES, LINEUPS, TRANSFERS, parsed, rate_limited, with_outcome


def explode_with_pos(df: DataFrame, keep: list, array: Column, pos: str, value: str) -> DataFrame:
    """Rows of ``df`` repeated per element of ``array`` with its 0-based position.

    Built on posexplode_outer plus a filter on the position, so Spark infers
    no filter on the array expression itself: such a filter would be pushed
    below the parse and evaluate the whole body a second time.
    """
    out = df.select(*keep, F.posexplode_outer(array).alias(pos, value))
    return out.where(F.col(pos).isNotNull()).withColumn(pos, F.col(pos).cast("int"))


# ---------------------------------------------------------------- fixtures


def fixture_items(payloads: DataFrame, loadable_only: bool = False) -> DataFrame:
    """One row per object in a fixtures file's response array: path, pos, item, root.

    With ``loadable_only``, files whose root carries a truthy errors.rateLimit give no rows.
    """
    p = parsed(payloads, FIXTURES)
    response = F.try_variant_get(F.col("v"), "$.response", "array<variant>")
    if loadable_only:
        response = F.when(~rate_limited(F.col("v")), response)
    items = explode_with_pos(
        p, ["path", "landed_at", "file_league_id", "file_season", F.col("v").alias("root")], response, "pos", "item")
    return items.where(is_object(F.col("item")))


def _text(item: Column, path: str) -> Column:
    return variant_text(vget(item, path))


def _int(item: Column, path: str) -> Column:
    return clean_int(vget(item, path))


def _season(item: Column, root: Column) -> Column:
    """league.season as text when the key exists (even if null), else parameters.season."""
    league = vget(item, "$.league")
    own = vget(league, "$.season")
    fallback = variant_text(vget(root, "$.parameters.season"))
    return F.when(is_object(league) & own.isNotNull(), variant_text(own)).otherwise(fallback)


def fixture_columns(item: Column, root: Column) -> dict[str, Column]:
    """The 32 typed fixture columns of one match object, in table order."""
    raw_date = F.when(is_string(vget(item, "$.fixture.date")), _text(item, "$.fixture.date"))
    home_goals = _int(item, "$.goals.home")
    away_goals = _int(item, "$.goals.away")
    cols = {
        "fixture_id": _int(item, "$.fixture.id"),
        "league_id": _int(item, "$.league.id"),
        "season": _season(item, root),
        "league_name": _text(item, "$.league.name"),
        "round": _text(item, "$.league.round"),
        "date_utc": parse_iso_utc(raw_date),
        "timestamp": _int(item, "$.fixture.timestamp"),
        "timezone": _text(item, "$.fixture.timezone"),
        "referee": _text(item, "$.fixture.referee"),
        "status_long": _text(item, "$.fixture.status.long"),
        "status_short": _text(item, "$.fixture.status.short"),
        "elapsed_minutes": _int(item, "$.fixture.status.elapsed"),
        "venue_id": _int(item, "$.fixture.venue.id"),
        "venue_name": _text(item, "$.fixture.venue.name"),
        "venue_city": _text(item, "$.fixture.venue.city"),
        "home_team_id": _int(item, "$.teams.home.id"),
        "home_team_name": _text(item, "$.teams.home.name"),
        "away_team_id": _int(item, "$.teams.away.id"),
        "away_team_name": _text(item, "$.teams.away.name"),
        "home_team_winner": clean_flag(vget(item, "$.teams.home.winner")),
        "away_team_winner": clean_flag(vget(item, "$.teams.away.winner")),
        "home_goals": home_goals,
        "away_goals": away_goals,
    }
    for phase in ("halftime", "fulltime", "extratime", "penalty"):
        cols[f"{phase}_home_goals"] = _int(item, f"$.score.{phase}.home")
        cols[f"{phase}_away_goals"] = _int(item, f"$.score.{phase}.away")
    cols["match_result"] = match_result(home_goals, away_goals)
    return cols


def flatten_fixtures(payloads: DataFrame, keep_landing: bool = False, loadable_only: bool = False) -> DataFrame:
    """One typed 32-column row per match object of every fixtures file (path, pos first)."""
    items = fixture_items(payloads, loadable_only)
    cols = fixture_columns(F.col("item"), F.col("root"))
    extra = ["landed_at", "file_league_id", "file_season"] if keep_landing else []
    return items.select("path", "pos", *extra, *[c.alias(n) for n, c in cols.items()])


def clean_integer_columns(payloads: DataFrame) -> DataFrame:
    item = F.col("item")
    return fixture_items(payloads).select(
        "path", "pos",
        _int(item, "$.fixture.id").alias("fixture_id"),
        _int(item, "$.goals.home").alias("home_goals"),
        _int(item, "$.goals.away").alias("away_goals"),
        _int(item, "$.fixture.status.elapsed").alias("elapsed_minutes"),
    )


def clean_flag_columns(payloads: DataFrame) -> DataFrame:
    item = F.col("item")
    return fixture_items(payloads).select(
        "path", "pos",
        clean_flag(vget(item, "$.teams.home.winner")).alias("home_team_winner"),
        clean_flag(vget(item, "$.teams.away.winner")).alias("away_team_winner"),
    )


def parse_kickoff_times(payloads: DataFrame) -> DataFrame:
    item = F.col("item")
    raw = F.when(is_string(vget(item, "$.fixture.date")), _text(item, "$.fixture.date"))
    return fixture_items(payloads).select(
        "path", "pos", raw.alias("raw_date"), parse_iso_utc(raw).alias("date_utc"),
    ).withColumn("iso_text", iso_utc_text(F.col("date_utc")))


# ---------------------------------------------------------------- lineups

LINEUP_COLUMNS = [
    "path", "fixture_id", "team_pos", "player_pos", "team_id", "team_name", "team_side", "formation",
    "lineup_type", "player_id", "player_name", "player_number", "player_position", "grid",
]


def _lineup_files(payloads: DataFrame) -> DataFrame:
    """Lineup files classified ok or empty (failures never reach the flattener)."""
    c = with_outcome(payloads.where(F.col("endpoint") == F.lit(LINEUPS)))
    return c.withColumn("usable", F.col("outcome").isin("ok", "empty"))


def _side_from_key(key: Column) -> Column:
    k = F.lower(strip_all(key))
    return F.when(k.isin("home", "away"), k)


def _tagged(lst: Column, label: str) -> Column:
    arr = F.coalesce(F.try_variant_get(lst, "$", "array<variant>"), F.array().cast("array<variant>"))
    return F.transform(arr, lambda e: F.struct(F.lit(label).alias("lineup_type"), e.alias("entry")))


def _team_rows(teams: DataFrame) -> DataFrame:
    """Team-level fields of each team object and its tagged player entries (starters, then substitutes)."""
    team = F.col("team")
    picked = with_first_truthy(teams, {
        "nested_name": [vget(team, "$.team.name"), vget(team, "$.team.full_name")],
        "fallback_name": [vget(team, "$.team_name"), vget(team, "$.name")],
        "formation_v": [vget(team, "$.formation"), vget(team, "$.Formation")],
        "starters": [vget(team, "$.startXI"), vget(team, "$.startXIPlayers")],
        "subs": [vget(team, "$.substitutes"), vget(team, "$.substitute"), vget(team, "$.substitutesPlayers")],
    })
    nested_name = F.col("nested_name")
    name = F.when(nested_name.isNotNull() & ~F.is_variant_null(nested_name), nested_name).otherwise(
        F.col("fallback_name"))
    inner_key = vget(team, "$.team_key")
    inner_side = F.when(is_string(inner_key), _side_from_key(variant_text(inner_key)))
    has_inner_key = inner_key.isNotNull() & ~F.is_variant_null(inner_key)
    return picked.select(
        "path", "fixture_id", "team_pos",
        clean_int(vget(team, "$.team.id")).alias("team_id"),
        variant_text(name).alias("team_name"),
        F.when(has_inner_key, inner_side).otherwise(F.col("map_side")).alias("team_side"),
        variant_text(F.col("formation_v")).alias("formation"),
        F.concat(_tagged(F.col("starters"), "starting_xi"), _tagged(F.col("subs"), "substitutes")).alias("entries"),
    )


def player_aliases(entry: Column) -> dict[str, list[Column]]:
    """Alias spellings of each player field, in the order the feed is read; the first truthy one wins."""
    player = vget(entry, "$.player")
    return {
        "player_id": [vget(entry, "$.id"), vget(entry, "$.player_id"), vget(entry, "$.player.id"),
                      vget(entry, "$.playerId"), vget(entry, "$.playerID")],
        "player_name": [F.when(is_string(player), player), vget(entry, "$.player.name"),
                        vget(entry, "$.player.full_name"), vget(entry, "$.name"), vget(entry, "$.playerName")],
        "player_number": [vget(entry, "$.number"), vget(entry, "$.shirtNumber"), vget(entry, "$.shirt_number"),
                          vget(entry, "$.player.number")],
        "player_position": [vget(entry, "$.position"), vget(entry, "$.player_position"), vget(entry, "$.pos"),
                            vget(entry, "$.player.pos")],
        "grid": [vget(entry, "$.grid"), vget(entry, "$.coordinates"), vget(entry, "$.player.grid")],
    }


def _explode_players(teams: DataFrame) -> DataFrame:
    """teams (path, fixture_id, team_pos, team, map_side) -> one row per object entry, numbered over both lists."""
    rows = explode_with_pos(
        _team_rows(teams),
        ["path", "fixture_id", F.col("team_pos").cast("int").alias("team_pos"), "team_id", "team_name",
         "team_side", "formation"],
        F.col("entries"), "player_pos", "tagged",
    ).select(
        "path", "fixture_id", "team_pos", "player_pos", "team_id",
        "team_name", "team_side", "formation", F.col("tagged.lineup_type").alias("lineup_type"),
        F.col("tagged.entry").alias("entry"),
    ).where(is_object(F.col("entry")))
    picked = with_first_truthy(rows, player_aliases(F.col("entry")))
    return picked.select(
        "path", "fixture_id", "team_pos", "player_pos", "team_id", "team_name", "team_side", "formation",
        "lineup_type",
        clean_int(F.col("player_id"), F.col("player_id__t")).alias("player_id"),
        variant_text(F.col("player_name")).alias("player_name"),
        clean_int(F.col("player_number"), F.col("player_number__t")).alias("player_number"),
        variant_text(F.col("player_position")).alias("player_position"),
        json_text(F.col("grid")).alias("grid"),
    )


def _keyed_teams(files: DataFrame) -> DataFrame:
    """Map entries of api.lineups / api.lineUps, in the file's own key order."""
    api = vget(F.col("v"), "$.api")
    first = vget(api, "$.lineups")
    use_first = truthy(first)
    chosen = F.when(use_first, first).otherwise(vget(api, "$.lineUps"))
    wanted = (F.col("usable") & F.try_variant_get(F.col("v"), "$.response", "array<variant>").isNull()
              & is_object(chosen))
    keyed = files.select("path", "file_fixture_id", "body", wanted.alias("wanted"), use_first.alias("use_first"))
    api_text = F.from_json(F.col("body"), "map<string,string>")["api"]
    lineups_text = F.from_json(api_text, "map<string,string>")
    chosen_text = F.when(F.col("use_first"), lineups_text["lineups"]).otherwise(lineups_text["lineUps"])
    entries = keyed.select(
        "path", F.col("file_fixture_id").alias("fixture_id"),
        F.posexplode_outer(F.when(F.col("wanted"), F.from_json(chosen_text, "map<string,string>"))).alias(
            "team_pos", "map_key", "team_text"),
    ).where(F.col("team_pos").isNotNull())
    return entries.select(
        "path", "fixture_id", "team_pos", F.try_parse_json(F.col("team_text")).alias("team"),
        _side_from_key(F.col("map_key")).alias("map_side"),
    ).where(is_object(F.col("team")))


def _all_teams(files: DataFrame) -> DataFrame:
    """Team objects of both envelopes in one pass over the files.

    A file whose ``response`` is an array uses the list envelope; otherwise the
    keyed map at api.lineups / api.lineUps is read in its own key order. Both
    become one array of (team, map_side) per file and a single explode, so each
    body is parsed and classified once.
    """
    v = F.col("v")
    response = F.try_variant_get(v, "$.response", "array<variant>")
    listed = F.transform(response, lambda t: F.struct(
        t.alias("team"), F.lit(None).cast("string").alias("map_side")))
    api = vget(v, "$.api")
    first = vget(api, "$.lineups")
    use_first = truthy(first)
    chosen = F.when(use_first, first).otherwise(vget(api, "$.lineUps"))
    lineups_text = F.from_json(F.from_json(F.col("body"), "map<string,string>")["api"], "map<string,string>")
    chosen_text = F.when(use_first, lineups_text["lineups"]).otherwise(lineups_text["lineUps"])
    keyed = F.transform(F.map_entries(F.from_json(chosen_text, "map<string,string>")), lambda e: F.struct(
        F.try_parse_json(e["value"]).alias("team"), _side_from_key(e["key"]).alias("map_side")))
    teams = (
        F.when(F.col("usable") & response.isNotNull(), listed)
        .when(F.col("usable") & is_object(chosen), keyed)
    )
    rows = explode_with_pos(files, ["path", F.col("file_fixture_id").alias("fixture_id")], teams, "team_pos", "t")
    return rows.select(
        "path", "fixture_id", "team_pos", F.col("t.team").alias("team"), F.col("t.map_side").alias("map_side"),
    ).where(is_object(F.col("team")))


def flatten_lineups(payloads: DataFrame) -> DataFrame:
    """One row per listed player of every usable lineup file, list and keyed envelopes alike."""
    return _explode_players(_all_teams(_lineup_files(payloads))).select(*LINEUP_COLUMNS)


def flatten_keyed_lineups(payloads: DataFrame) -> DataFrame:
    """Player rows of lineup files in the older keyed envelope only."""
    return _explode_players(_keyed_teams(_lineup_files(payloads))).select(*LINEUP_COLUMNS)


def resolve_player_fields(payloads: DataFrame) -> DataFrame:
    return flatten_lineups(payloads).select(
        "path", "team_pos", "player_pos", "player_id", "player_name", "player_number", "player_position", "grid")


# ---------------------------------------------------------------- transfers


def bundle_entries(payloads: DataFrame) -> DataFrame:
    """One row per entry of an item's payload.response in every transfers bundle."""
    p = parsed(payloads, TRANSFERS)
    items = explode_with_pos(
        p, ["path", "landed_at", "file_league_id", "file_season"],
        F.try_variant_get(F.col("v"), "$", "array<variant>"), "item_pos", "item",
    ).where(is_object(F.col("item")))
    return explode_with_pos(
        items, ["path", "landed_at", "file_league_id", "file_season", "item_pos",
                clean_int(vget(F.col("item"), "$.team_id")).alias("team_id")],
        F.try_variant_get(F.col("item"), "$.payload.response", "array<variant>"), "entry_pos", "entry")


def replay_transfer_bundle(payloads: DataFrame) -> DataFrame:
    """Saved bundles listed entry by entry: the item's club, the entry's player and its move count."""
    e = bundle_entries(payloads)
    moves = F.try_variant_get(F.col("entry"), "$.transfers", "array<variant>")
    return e.select(
        "path", "item_pos", "entry_pos", "team_id",
        clean_int(vget(F.col("entry"), "$.player.id")).alias("player_id"),
        F.coalesce(F.array_size(moves), F.lit(0)).cast("int").alias("n_moves"),
    )


def transfer_moves(payloads: DataFrame) -> DataFrame:
    """One row per move object of every object entry: path, item_pos, entry_pos, move_pos, entry, move."""
    e = bundle_entries(payloads).where(is_object(F.col("entry")))
    moves = explode_with_pos(
        e, ["path", "landed_at", "file_league_id", "file_season", "item_pos", "entry_pos", "entry"],
        F.try_variant_get(F.col("entry"), "$.transfers", "array<variant>"), "move_pos", "move")
    return moves.where(is_object(F.col("move")))


def _type_fee(move: Column) -> tuple[Column, Column]:
    """(in_out, fee_amount) from a move's overloaded type field."""
    raw = vget(move, "$.type")
    text = F.when(is_string(raw), strip_all(F.try_variant_get(raw, "$", "string")))
    fee = fee_from_text(text)
    usable = text.isNotNull() & (text != "")
    in_out = F.when(usable, F.when(fee.isNotNull(), F.lit("Transfer")).otherwise(text))
    return in_out, F.when(usable, fee)


def flatten_transfers(payloads: DataFrame, keep_landing: bool = False) -> DataFrame:
    """One typed row per player move in the landed bundles, not deduplicated."""
    m = transfer_moves(payloads)
    move, entry = F.col("move"), F.col("entry")
    date_v = vget(move, "$.date")
    date_text = variant_text(date_v)
    d = valid_date(F.when(is_string(date_v), date_text))
    in_out, fee = _type_fee(move)
    player = F.when(is_object(vget(entry, "$.player")), vget(entry, "$.player"))
    team_in = F.when(is_object(vget(move, "$.teams.in")), vget(move, "$.teams.in"))
    team_out = F.when(is_object(vget(move, "$.teams.out")), vget(move, "$.teams.out"))
    extra = ["landed_at", "file_league_id", "file_season"] if keep_landing else []
    return m.select(
        "path", "item_pos", "entry_pos", "move_pos", *extra,
        season_of(d).alias("season"), window_of(d).alias("transfer_period"),
        date_text.alias("transfer_date"),
        clean_int(vget(player, "$.id")).alias("player_id"),
        variant_text(vget(player, "$.name")).alias("player_name"),
        clean_int(vget(team_out, "$.id")).alias("from_team_id"),
        variant_text(vget(team_out, "$.name")).alias("from_team_name"),
        clean_int(vget(team_in, "$.id")).alias("to_team_id"),
        variant_text(vget(team_in, "$.name")).alias("to_team_name"),
        in_out.alias("in_out"), fee.alias("fee_amount"),
    )


def extract_transfer_fees(payloads: DataFrame) -> DataFrame:
    """The euro amount read from every raw transfer type (JSON integers taken as they are)."""
    m = transfer_moves(payloads)
    raw = vget(F.col("move"), "$.type")
    t = vtype(raw)
    raw_text = F.when(is_string(raw), F.try_variant_get(raw, "$", "string"))
    fee = (
        F.when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(raw, "$", "bigint"))
        .when(is_string(raw), fee_from_text(raw_text))
    )
    return m.select("path", "item_pos", "entry_pos", "move_pos", raw_text.alias("raw_type"), fee.alias("fee"))


def split_type_and_fee(payloads: DataFrame) -> DataFrame:
    m = transfer_moves(payloads)
    in_out, fee = _type_fee(F.col("move"))
    return m.select("path", "item_pos", "entry_pos", "move_pos", in_out.alias("in_out"), fee.alias("fee_amount"))
