"""Declared schemas of the warehouse tables and the raw landing area.

Every read declares its columns; nothing is inferred. Each warehouse table
also carries the lineage columns listed in ``LINEAGE``.
"""

from __future__ import annotations

LINEAGE = (
    "source_name string, raw_payload_path string, ingested_at timestamp_ntz, "
    "last_refreshed_at timestamp_ntz, created_at timestamp_ntz, updated_at timestamp_ntz"
)

TEAMS_COLUMNS = "id bigint, name string, short_name string, country string"

PLAYERS_COLUMNS = "id bigint, name string, nationality string, position string, short_position string"

FIXTURES_COLUMNS = (
    "fixture_id bigint, league_id bigint, season string, league_name string, round string, "
    "date_utc timestamp_ntz, timestamp bigint, timezone string, referee string, status_long string, "
    "status_short string, elapsed_minutes bigint, venue_id bigint, venue_name string, venue_city string, "
    "home_team_id bigint, home_team_name string, away_team_id bigint, away_team_name string, "
    "home_team_winner int, away_team_winner int, home_goals bigint, away_goals bigint, "
    "halftime_home_goals bigint, halftime_away_goals bigint, fulltime_home_goals bigint, "
    "fulltime_away_goals bigint, extratime_home_goals bigint, extratime_away_goals bigint, "
    "penalty_home_goals bigint, penalty_away_goals bigint, match_result string"
)

LINEUPS_COLUMNS = (
    "fixture_id bigint, player_id bigint, team_id bigint, shirt_number bigint, team_side string, "
    "position string, formation string, player_name string, grid string, lineup_type string"
)

TRANSFERS_COLUMNS = (
    "player_id bigint, player_name string, from_team_id bigint, to_team_id bigint, fee_amount bigint, "
    "season string, transfer_period string, transfer_date string, in_out string"
)

RUN_EVENTS_SCHEMA = (
    "seq bigint, run_key string, endpoint string, run_type string, status string, league_id bigint, "
    "season string, fetched_from_api int, cache_hit int, records_written bigint, error_message string, "
    "started_at timestamp_ntz, completed_at timestamp_ntz, source_name string, ingested_at timestamp_ntz"
)

PAYLOADS_SCHEMA = (
    "path string, endpoint string, league_id bigint, season string, fixture_id bigint, "
    "landed_at timestamp_ntz, body string"
)

TABLE_SCHEMAS = {
    "teams": f"{TEAMS_COLUMNS}, {LINEAGE}",
    "players": f"{PLAYERS_COLUMNS}, {LINEAGE}",
    "fixtures": f"{FIXTURES_COLUMNS}, {LINEAGE}",
    "fixture_lineups": f"{LINEUPS_COLUMNS}, {LINEAGE}",
    "transfers": f"{TRANSFERS_COLUMNS}, {LINEAGE}",
    "run_events": RUN_EVENTS_SCHEMA,
    "payloads": PAYLOADS_SCHEMA,
}


def column_names(ddl: str) -> list[str]:
    return [part.strip().split(" ")[0] for part in ddl.split(",")]
