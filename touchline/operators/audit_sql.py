"""Reference SQL (DuckDB dialect) for the audit, the run ledger and the work selections."""

_VALID_DATE = (
    "CASE WHEN regexp_matches(transfer_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$') "
    "THEN try_cast(substr(transfer_date, 1, 10) AS DATE) END"
)

RUN_LEDGER = """
SELECT run_key, endpoint, run_type, status, league_id, season, fetched_from_api, cache_hit, records_written,
       error_message, started_at, completed_at, first_seq, last_seq
FROM (SELECT *, row_number() OVER (PARTITION BY run_key ORDER BY seq DESC) AS rn,
             min(seq) OVER (PARTITION BY run_key) AS first_seq, max(seq) OVER (PARTITION BY run_key) AS last_seq
      FROM run_events)
WHERE rn = 1
"""

_WITH_LEDGER = "WITH ledger AS (" + RUN_LEDGER + ") "

AUDIT_TABLE_COUNTS = _WITH_LEDGER + """
SELECT 'teams' AS table_name, (SELECT count(*) FROM teams) AS rows
UNION ALL SELECT 'players', (SELECT count(*) FROM players)
UNION ALL SELECT 'fixtures', (SELECT count(*) FROM fixtures)
UNION ALL SELECT 'fixture_lineups', (SELECT count(*) FROM fixture_lineups)
UNION ALL SELECT 'ingestion_runs', (SELECT count(*) FROM ledger)
"""

AUDIT_LINEUP_COVERAGE = """
SELECT covered AS covered_fixtures, CAST(greatest(0, total - covered) AS BIGINT) AS uncovered_fixtures,
       CASE WHEN covered > 0 THEN n_rows / covered ELSE 0.0 END AS rows_per_covered_fixture
FROM (SELECT count(DISTINCT fixture_id) AS covered, count(*) AS n_rows FROM fixture_lineups),
     (SELECT count(*) AS total FROM fixtures)
"""

AUDIT_SIDE_COVERAGE = """
WITH flags AS (
    SELECT EXISTS (SELECT 1 FROM fixture_lineups l WHERE l.fixture_id = f.fixture_id AND l.team_id = f.home_team_id) AS has_home,
           EXISTS (SELECT 1 FROM fixture_lineups l WHERE l.fixture_id = f.fixture_id AND l.team_id = f.away_team_id) AS has_away
    FROM fixtures f)
SELECT count(*) FILTER (WHERE has_home AND has_away) AS both_sides_fixtures,
       count(*) FILTER (WHERE has_home <> has_away) AS one_side_fixtures
FROM flags
"""

AUDIT_FORMATION_QUALITY = """
SELECT count(DISTINCT formation) AS distinct_formations,
       count(*) FILTER (WHERE formation IS NULL) AS rows_without_formation,
       count(DISTINCT fixture_id) FILTER (WHERE formation IS NOT NULL AND lineup_type = 'starting_xi') AS fixtures_with_starting_formation
FROM fixture_lineups
"""

AUDIT_TOP_FORMATIONS = """
SELECT formation, rows, CAST(row_number() OVER (ORDER BY rows DESC, formation) AS INTEGER) AS rank
FROM (SELECT formation, count(*) AS rows FROM fixture_lineups WHERE formation IS NOT NULL GROUP BY formation)
ORDER BY rank LIMIT 10
"""

AUDIT_PLAYER_QUALITY = """
SELECT count(*) FILTER (WHERE player_id IS NULL) AS rows_without_player_id, count(DISTINCT player_id) AS distinct_players
FROM fixture_lineups
"""

AUDIT_RUNS_BY_STATUS = _WITH_LEDGER + "SELECT status, count(*) AS runs FROM ledger GROUP BY status"

AUDIT_RUNS_BY_ENDPOINT = _WITH_LEDGER + "SELECT endpoint, run_type, count(*) AS runs FROM ledger GROUP BY endpoint, run_type"

AUDIT_RECENT_FAILURES = _WITH_LEDGER + """,
newest AS (SELECT run_key, row_number() OVER (ORDER BY first_seq DESC) AS pos FROM ledger
           WHERE status = 'error' ORDER BY first_seq DESC LIMIT 50),
ids AS (SELECT try_cast(nullif(regexp_extract(run_key, 'fixture_id=([0-9]+)', 1), '') AS BIGINT) AS fixture_id, pos FROM newest)
SELECT fixture_id, row_number() OVER (ORDER BY min(pos)) AS ord FROM ids WHERE fixture_id IS NOT NULL GROUP BY fixture_id
"""

PROFILE_TRANSFERS = f"""
SELECT season, count(*) AS rows, min(d) AS first_date, max(d) AS last_date,
       count(*) FILTER (WHERE fee_amount IS NULL) AS rows_without_fee,
       count(*) FILTER (WHERE from_team_id IS NULL) AS rows_without_origin,
       count(*) FILTER (WHERE to_team_id IS NULL) AS rows_without_destination,
       count(DISTINCT player_id) AS distinct_players
FROM (SELECT *, {_VALID_DATE} AS d FROM transfers) GROUP BY season
"""

APPROX_DISTINCT_PLAYERS_BY_SEASON = """
WITH l AS (SELECT f.season, count(DISTINCT l.player_id) AS lineup_players
           FROM fixture_lineups l JOIN fixtures f ON f.fixture_id = l.fixture_id GROUP BY f.season),
     t AS (SELECT season, count(DISTINCT player_id) AS transfer_players FROM transfers GROUP BY season)
SELECT coalesce(l.season, t.season) AS season, coalesce(lineup_players, 0) AS lineup_players,
       coalesce(transfer_players, 0) AS transfer_players
FROM l FULL OUTER JOIN t ON l.season IS NOT DISTINCT FROM t.season
"""

_ORPHAN = """SELECT '{t}' AS table_name, 'orphan' AS kind, '{c}' AS columns, CAST({c} AS VARCHAR) AS key_value, count(*) AS n
FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL) GROUP BY {c}"""

_DUP = """SELECT '{t}' AS table_name, 'duplicate' AS kind, '{cols}' AS columns, {key} AS key_value, count(*) AS n
FROM {t} GROUP BY {cols} HAVING count(*) > 1"""

_NULL = """SELECT '{t}' AS table_name, 'null_key' AS kind, '{c}' AS columns, 'NULL' AS key_value, count(*) AS n
FROM {t} WHERE {c} IS NULL HAVING count(*) > 0"""


def _key(cols):
    return " || '|' || ".join(f"coalesce(CAST({c} AS VARCHAR), 'NULL')" for c in cols)


CONSTRAINT_VIOLATIONS = "\nUNION ALL\n".join(
    [_ORPHAN.format(t=t, c=c, p=p, pk=pk) for t, c, p, pk in [
        ("fixtures", "home_team_id", "teams", "id"), ("fixtures", "away_team_id", "teams", "id"),
        ("fixture_lineups", "team_id", "teams", "id"), ("transfers", "from_team_id", "teams", "id"),
        ("transfers", "to_team_id", "teams", "id"), ("fixture_lineups", "player_id", "players", "id"),
        ("transfers", "player_id", "players", "id"), ("fixture_lineups", "fixture_id", "fixtures", "fixture_id"),
    ]]
    + [_DUP.format(t=t, cols=",".join(cols), key=_key(cols)) for t, cols in [
        ("teams", ["id"]), ("players", ["id"]), ("fixtures", ["fixture_id"]),
        ("fixture_lineups", ["fixture_id", "player_id", "team_id"]),
    ]]
    + [_NULL.format(t=t, c=c) for t, c in [
        ("teams", "id"), ("players", "id"), ("fixtures", "fixture_id"), ("fixture_lineups", "fixture_id"),
    ]]
)

AUDIT_WAREHOUSE = _WITH_LEDGER + """,
cov AS (""" + AUDIT_LINEUP_COVERAGE + """), side AS (""" + AUDIT_SIDE_COVERAGE + """),
fq AS (""" + AUDIT_FORMATION_QUALITY + """), pq AS (""" + AUDIT_PLAYER_QUALITY + """)
SELECT 'table_rows_teams' AS metric, CAST((SELECT count(*) FROM teams) AS DOUBLE) AS value
UNION ALL SELECT 'table_rows_players', (SELECT count(*) FROM players)
UNION ALL SELECT 'table_rows_fixtures', (SELECT count(*) FROM fixtures)
UNION ALL SELECT 'table_rows_fixture_lineups', (SELECT count(*) FROM fixture_lineups)
UNION ALL SELECT 'table_rows_ingestion_runs', (SELECT count(*) FROM ledger)
UNION ALL SELECT 'lineup_covered_fixtures', covered_fixtures FROM cov
UNION ALL SELECT 'lineup_uncovered_fixtures', uncovered_fixtures FROM cov
UNION ALL SELECT 'lineup_rows_per_covered_fixture', rows_per_covered_fixture FROM cov
UNION ALL SELECT 'both_sides_fixtures', both_sides_fixtures FROM side
UNION ALL SELECT 'one_side_fixtures', one_side_fixtures FROM side
UNION ALL SELECT 'distinct_formations', distinct_formations FROM fq
UNION ALL SELECT 'rows_without_formation', rows_without_formation FROM fq
UNION ALL SELECT 'fixtures_with_starting_formation', fixtures_with_starting_formation FROM fq
UNION ALL SELECT 'rows_without_player_id', rows_without_player_id FROM pq
UNION ALL SELECT 'distinct_players', distinct_players FROM pq
"""

_LATEST = "(SELECT max(season) FROM fixtures)"

FIRST_N_FIXTURES = f"""
SELECT fixture_id, date_utc, CAST(row_number() OVER (ORDER BY date_utc NULLS FIRST, fixture_id) AS INTEGER) AS rank
FROM fixtures WHERE season = {_LATEST} ORDER BY rank LIMIT 10
"""

FIXTURES_BY_ROUND = f"""
SELECT fixture_id, date_utc, CAST(row_number() OVER (ORDER BY date_utc NULLS FIRST, fixture_id) AS INTEGER) AS rank
FROM fixtures WHERE season = {_LATEST} AND round = 'Regular Season - 1'
"""

FIXTURES_BY_TEAM = f"""
WITH rows AS (SELECT * FROM fixtures WHERE season = {_LATEST}),
clubs AS (SELECT team_id, count(*) AS n FROM (SELECT home_team_id AS team_id FROM rows UNION ALL SELECT away_team_id FROM rows)
          WHERE team_id IS NOT NULL GROUP BY team_id),
club AS (SELECT team_id FROM clubs ORDER BY n DESC, team_id LIMIT 1)
SELECT fixture_id, date_utc, CASE WHEN home_team_id = club.team_id THEN 'home' ELSE 'away' END AS side,
       CAST(row_number() OVER (ORDER BY date_utc NULLS FIRST, fixture_id) AS INTEGER) AS rank
FROM rows, club WHERE home_team_id = club.team_id OR away_team_id = club.team_id
"""

RESOLVE_TEAM_NAMES = """
SELECT name, count(*) AS matches, CASE WHEN count(*) = 1 THEN 'resolved' ELSE 'ambiguous' END AS status,
       CASE WHEN count(*) = 1 THEN min(id) END AS team_id
FROM teams WHERE name IS NOT NULL GROUP BY name
"""

FIXTURES_REFRESH_PLAN = """
WITH requests AS (SELECT DISTINCT league_id, season FROM run_events
                  WHERE endpoint = 'fixtures' AND league_id IS NOT NULL AND season IS NOT NULL),
cached AS (SELECT league_id, season, count(*) AS n FROM fixtures GROUP BY league_id, season)
SELECT r.league_id, r.season, coalesce(c.n, 0) AS cached_fixture_count, coalesce(c.n, 0) = 0 AS should_fetch
FROM requests r LEFT JOIN cached c ON c.league_id = r.league_id AND c.season = r.season
"""

LINEUPS_REFRESH_PLAN = """
SELECT f.fixture_id, coalesce(c.n, 0) AS cached_lineup_rows, coalesce(c.n, 0) = 0 AS should_fetch
FROM fixtures f LEFT JOIN (SELECT fixture_id, count(*) AS n FROM fixture_lineups GROUP BY fixture_id) c
ON c.fixture_id = f.fixture_id
"""

FIXTURE_WORKLIST = """
WITH req AS (SELECT fixture_id, row_number() OVER (ORDER BY landed_at, path) AS pos FROM payloads
             WHERE endpoint = 'fixtures/lineups')
SELECT fixture_id, row_number() OVER (ORDER BY min(pos)) AS ord FROM req WHERE fixture_id IS NOT NULL GROUP BY fixture_id
"""

UNPROCESSED_FIXTURES = "WITH worklist AS (" + FIXTURE_WORKLIST + "), ledger AS (" + RUN_LEDGER + """)
SELECT w.fixture_id, w.ord FROM worklist w
WHERE w.fixture_id NOT IN (
    SELECT try_cast(nullif(regexp_extract(run_key, 'fixture_id=([0-9]+)', 1), '') AS BIGINT) FROM ledger
    WHERE endpoint = 'fixtures/lineups' AND status IN ('success', 'error', 'cache_hit')
      AND regexp_extract(run_key, 'fixture_id=([0-9]+)', 1) <> '')
"""
