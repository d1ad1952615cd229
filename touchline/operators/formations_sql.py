"""Reference SQL (DuckDB dialect) for the formation read models.

Each constant states, independently of the DataFrame code, what one read
model returns over the warehouse tables registered as views under their own
names. The tests run both and compare.
"""

_MODAL = """
modal_counts AS (
    SELECT fixture_id, team_id, formation, count(*) AS n
    FROM fixture_lineups WHERE team_id IS NOT NULL
    GROUP BY fixture_id, team_id, formation
),
modal AS (
    SELECT fixture_id, team_id, formation, n AS n_rows FROM (
        SELECT *, row_number() OVER (PARTITION BY fixture_id, team_id
                                     ORDER BY n DESC, formation ASC NULLS FIRST) AS rn
        FROM modal_counts) WHERE rn = 1
)
"""

_PERSPECTIVE = """
SELECT p.*, f.season, f.round, f.date_utc, f.match_result,
       (p.team_id = f.home_team_id) IS TRUE AS is_home,
       CASE WHEN (p.team_id = f.home_team_id) IS TRUE THEN f.away_team_id ELSE f.home_team_id END AS opponent_team_id,
       CASE WHEN (p.team_id = f.home_team_id) IS TRUE THEN f.home_goals ELSE f.away_goals END AS goals_for,
       CASE WHEN (p.team_id = f.home_team_id) IS TRUE THEN f.away_goals ELSE f.home_goals END AS goals_against
FROM {pairs} p JOIN fixtures f ON p.fixture_id = f.fixture_id
WHERE (p.team_id = f.home_team_id) IS TRUE OR (p.team_id = f.away_team_id) IS TRUE
"""

MODAL_FORMATION = "WITH " + _MODAL + "SELECT fixture_id, team_id, formation, n_rows FROM modal"

TEAM_FIXTURE_PERSPECTIVE = (
    "WITH pairs AS (SELECT DISTINCT fixture_id, team_id FROM fixture_lineups WHERE team_id IS NOT NULL), "
    "seen AS (" + _PERSPECTIVE.format(pairs="pairs") + ") "
    "SELECT fixture_id, team_id, is_home, opponent_team_id, goals_for, goals_against FROM seen"
)

FIXTURE_FORMATIONS_PRIMARY = (
    "WITH " + _MODAL + ", seen AS (" + _PERSPECTIVE.format(pairs="modal") + ") "
    """SELECT s.fixture_id, s.season, s.round, s.date_utc, s.team_id, t.name AS team_name,
              s.opponent_team_id, o.name AS opponent_team_name, s.formation, s.match_result,
              s.goals_for, s.goals_against
       FROM seen s LEFT JOIN teams t ON t.id = s.team_id LEFT JOIN teams o ON o.id = s.opponent_team_id"""
)

STARTING_FORMATIONS = (
    """WITH flag AS (SELECT count(*) FILTER (WHERE lineup_type IN ('starting', 'starting_xi')) > 0 AS has_exact
                     FROM fixture_lineups),
       starters AS (
           SELECT DISTINCT l.fixture_id, l.team_id, l.formation FROM fixture_lineups l, flag
           WHERE l.team_id IS NOT NULL AND l.formation IS NOT NULL
             AND CASE WHEN flag.has_exact THEN l.lineup_type IN ('starting', 'starting_xi')
                      ELSE coalesce(starts_with(lower(trim(l.lineup_type)), 'starting'), false) END),
       seen AS (""" + _PERSPECTIVE.format(pairs="starters") + """)
       SELECT s.fixture_id, s.team_id, t.name AS team_name, s.formation, s.match_result,
              s.goals_for, s.goals_against
       FROM seen s LEFT JOIN teams t ON t.id = s.team_id"""
)

FORMATION_USAGE_FULL = (
    """WITH used AS (SELECT DISTINCT fixture_id, team_id, formation FROM fixture_lineups
                     WHERE team_id IS NOT NULL AND formation IS NOT NULL),
       seen AS (""" + _PERSPECTIVE.format(pairs="used") + """),
       usage AS (
           SELECT team_id, formation, count(*) AS appearances,
                  count(*) FILTER (WHERE (is_home AND match_result = 'home_win') OR (NOT is_home AND match_result = 'away_win')) AS wins,
                  count(*) FILTER (WHERE match_result = 'draw') AS draws,
                  count(*) FILTER (WHERE (is_home AND match_result = 'away_win') OR (NOT is_home AND match_result = 'home_win')) AS losses,
                  CAST(sum(coalesce(goals_for, 0)) AS BIGINT) AS goals_for,
                  CAST(sum(coalesce(goals_against, 0)) AS BIGINT) AS goals_against
           FROM seen WHERE match_result IN ('home_win', 'away_win', 'draw')
           GROUP BY team_id, formation)
       SELECT u.team_id, t.name AS team_name, u.formation, u.appearances, u.wins, u.draws, u.losses,
              u.goals_for, u.goals_against
       FROM usage u LEFT JOIN teams t ON t.id = u.team_id"""
)

FORMATION_USAGE_PRIMARY = (
    "WITH primary_rows AS (" + FIXTURE_FORMATIONS_PRIMARY + ") "
    """SELECT team_id, team_name, formation, count(*) AS matches_with_formation,
              count(*) FILTER (WHERE goals_for > goals_against) AS wins,
              count(*) FILTER (WHERE goals_for = goals_against) AS draws,
              count(*) FILTER (WHERE goals_for < goals_against) AS losses,
              CAST(sum(coalesce(goals_for, 0)) AS BIGINT) AS goals_for,
              CAST(sum(coalesce(goals_against, 0)) AS BIGINT) AS goals_against,
              CAST(printf('%.6f', (count(*) FILTER (WHERE goals_for > goals_against)) / count(*) * 100.0) AS DOUBLE) AS win_rate
       FROM primary_rows GROUP BY team_id, team_name, formation"""
)

FORMATION_USAGE_BY_SEASON = (
    "WITH primary_rows AS (" + FIXTURE_FORMATIONS_PRIMARY + ") "
    """SELECT season, formation, count(*) AS sides, count(DISTINCT team_id) AS clubs,
              count(*) FILTER (WHERE goals_for > goals_against) AS wins,
              count(*) FILTER (WHERE goals_for = goals_against) AS draws,
              count(*) FILTER (WHERE goals_for < goals_against) AS losses,
              CAST(printf('%.6f', (count(*) FILTER (WHERE goals_for > goals_against)) / count(*) * 100.0) AS DOUBLE) AS win_rate
       FROM primary_rows WHERE formation IS NOT NULL GROUP BY season, formation"""
)

FORMATION_MATCHUPS = """
WITH counts AS (
    SELECT fixture_id, team_id, formation, count(*) AS n FROM fixture_lineups
    WHERE team_id IS NOT NULL AND formation IS NOT NULL AND lineup_type IN ('starting', 'starting_xi')
    GROUP BY fixture_id, team_id, formation),
modal AS (
    SELECT fixture_id, team_id, formation FROM (
        SELECT *, row_number() OVER (PARTITION BY fixture_id, team_id ORDER BY n DESC, formation) AS rn
        FROM counts) WHERE rn = 1),
paired AS (
    SELECT f.fixture_id, f.season, f.round, f.date_utc, f.match_result, f.home_team_id, f.away_team_id,
           f.home_goals, f.away_goals, h.formation AS home_formation, a.formation AS away_formation
    FROM fixtures f
    JOIN modal h ON h.fixture_id = f.fixture_id AND h.team_id = f.home_team_id
    JOIN modal a ON a.fixture_id = f.fixture_id AND a.team_id = f.away_team_id
    WHERE f.home_goals IS NOT NULL AND f.away_goals IS NOT NULL),
views AS (
    SELECT fixture_id, season, round, date_utc, home_team_id AS team_id, home_formation AS team_formation,
           away_team_id AS opponent_team_id, away_formation AS opponent_formation,
           home_goals AS goals_for, away_goals AS goals_against, match_result AS fixture_match_result
    FROM paired
    UNION ALL
    SELECT fixture_id, season, round, date_utc, away_team_id, away_formation, home_team_id, home_formation,
           away_goals, home_goals, match_result
    FROM paired)
SELECT v.fixture_id, v.season, v.round, v.date_utc, v.team_id, t.name AS team_name, v.team_formation,
       v.opponent_team_id, o.name AS opponent_team_name, v.opponent_formation,
       CASE WHEN v.goals_for > v.goals_against THEN 'win'
            WHEN v.goals_for < v.goals_against THEN 'loss' ELSE 'draw' END AS match_result,
       v.goals_for, v.goals_against, v.fixture_match_result
FROM views v LEFT JOIN teams t ON t.id = v.team_id LEFT JOIN teams o ON o.id = v.opponent_team_id
"""

FORMATION_MATCHUP_SUMMARY = (
    "WITH m AS (" + FORMATION_MATCHUPS + ") "
    """SELECT team_formation, opponent_formation, count(*) AS matches,
              count(*) FILTER (WHERE match_result = 'win') AS wins,
              count(*) FILTER (WHERE match_result = 'draw') AS draws,
              count(*) FILTER (WHERE match_result = 'loss') AS losses,
              CAST(sum(goals_for) AS BIGINT) AS goals_for,
              CAST(sum(goals_against) AS BIGINT) AS goals_against,
              CAST(printf('%.6f', (count(*) FILTER (WHERE match_result = 'win')) / count(*) * 100.0) AS DOUBLE) AS win_rate,
              CAST(printf('%.6f', sum(goals_for) / count(*)) AS DOUBLE) AS average_goals_for,
              CAST(printf('%.6f', sum(goals_against) / count(*)) AS DOUBLE) AS average_goals_against
       FROM m GROUP BY team_formation, opponent_formation"""
)

# The matchup summary with the season as a leading grouping column.
FORMATION_MATCHUPS_BY_SEASON = (
    "WITH m AS (" + FORMATION_MATCHUPS + ") "
    """SELECT season, team_formation, opponent_formation, count(*) AS matches,
              count(*) FILTER (WHERE match_result = 'win') AS wins,
              count(*) FILTER (WHERE match_result = 'draw') AS draws,
              count(*) FILTER (WHERE match_result = 'loss') AS losses,
              CAST(sum(goals_for) AS BIGINT) AS goals_for,
              CAST(sum(goals_against) AS BIGINT) AS goals_against,
              CAST(printf('%.6f', (count(*) FILTER (WHERE match_result = 'win')) / count(*) * 100.0) AS DOUBLE) AS win_rate,
              CAST(printf('%.6f', sum(goals_for) / count(*)) AS DOUBLE) AS average_goals_for,
              CAST(printf('%.6f', sum(goals_against) / count(*)) AS DOUBLE) AS average_goals_against
       FROM m GROUP BY season, team_formation, opponent_formation"""
)

LABEL_TEAM_RESULTS = """
SELECT fixture_id, side, team_id, goals_for, goals_against,
       CAST(coalesce(goals_for > goals_against, false) AS INTEGER) AS wins,
       CAST(coalesce(goals_for = goals_against, false) AS INTEGER) AS draws,
       CAST(coalesce(goals_for < goals_against, false) AS INTEGER) AS losses,
       CASE WHEN goals_for > goals_against THEN 'win' WHEN goals_for < goals_against THEN 'loss'
            WHEN goals_for = goals_against THEN 'draw' END AS result
FROM (
    SELECT fixture_id, 'home' AS side, home_team_id AS team_id, home_goals AS goals_for, away_goals AS goals_against FROM fixtures
    UNION ALL
    SELECT fixture_id, 'away', away_team_id, away_goals, home_goals FROM fixtures)
"""

LABEL_MATCH_RESULTS = """
SELECT fixture_id, home_goals, away_goals, match_result,
       CASE WHEN home_goals > away_goals THEN 'home_win' WHEN home_goals < away_goals THEN 'away_win'
            WHEN home_goals = away_goals THEN 'draw' END AS match_result_derived
FROM fixtures
"""
