"""Reference SQL (DuckDB dialect) for the transfer-market results.

``FLAT`` restates the 16-column dashboard table; the measures read it as a
common table expression.
"""

_VALID_DATE = (
    "CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]+)?)?(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)?)?$') "
    "THEN try_cast(substr({c}, 1, 10) AS DATE) END"
)

_FEE_LABEL = """CASE WHEN {f} IS NULL THEN ''
     WHEN {f} >= 1000000 THEN '€ ' || rtrim(rtrim(printf('%.1f', CAST({f} AS DOUBLE) / 1000000.0), '0'), '.') || 'M'
     WHEN {f} >= 1000 THEN '€ ' || rtrim(rtrim(printf('%.1f', CAST({f} AS DOUBLE) / 1000.0), '0'), '.') || 'K'
     ELSE '€ ' || CAST({f} AS VARCHAR) END"""

# Labels of the feed and the type each stands for; all others stand for themselves.
_KINDS = """(VALUES ('', 'Unknown'), ('-', 'Unknown'), ('n/a', 'Unknown'), ('back from loan', 'Return from loan'),
    ('free agent', 'Free'), ('free transfer', 'Free')) AS kinds(label, kind)
    ON kinds.label = coalesce(lower(trim(t.in_out, ' \t\n\r')), '')"""

ASSIGN_SEASON_AND_WINDOW = f"""
SELECT transfer_date,
       CAST(CASE WHEN month(d) >= 7 THEN year(d) ELSE year(d) - 1 END AS VARCHAR) AS season,
       CASE WHEN d IS NULL THEN NULL WHEN month(d) BETWEEN 6 AND 9 THEN 'Summer' ELSE 'Winter' END AS "window"
FROM (SELECT transfer_date, {_VALID_DATE.format(c='transfer_date')} AS d FROM transfers)
"""

ADD_CALENDAR_BUCKETS = f"""
SELECT transfer_date, strftime(d, '%Y-%m') AS transfer_month,
       CASE WHEN d IS NOT NULL THEN strftime(d, '%Y') || '-W' || strftime(d, '%W') END AS transfer_week,
       dayname(d) AS transfer_day_of_week
FROM (SELECT transfer_date, {_VALID_DATE.format(c='transfer_date')} AS d FROM transfers)
"""

CANONICAL_TRANSFER_TYPES = f"SELECT in_out, coalesce(kind, in_out) AS transfer_type FROM transfers t LEFT JOIN {_KINDS}"

LABEL_FEES = f"SELECT fee_amount, {_FEE_LABEL.format(f='fee_amount')} AS label FROM transfers"

ATTACH_NAMES = """
SELECT t.player_id, t.player_name, p.name AS player_name_current, t.from_team_id, o.name AS from_team_name,
       t.to_team_id, d.name AS to_team_name
FROM transfers t LEFT JOIN players p ON p.id = t.player_id
LEFT JOIN teams o ON o.id = t.from_team_id LEFT JOIN teams d ON d.id = t.to_team_id
"""

SEASON_TEAMS = """
SELECT DISTINCT season, team_id FROM (
    SELECT season, home_team_id AS team_id FROM fixtures UNION ALL SELECT season, away_team_id FROM fixtures)
WHERE team_id IS NOT NULL
"""

# Both ends of a move with their membership in its season.
_MEMBERS = """LEFT JOIN members origin ON origin.season = t.season AND origin.team_id = t.from_team_id
    LEFT JOIN members destination ON destination.season = t.season AND destination.team_id = t.to_team_id"""

_DIRECTION = """CASE WHEN origin.team_id IS NOT NULL AND destination.team_id IS NOT NULL THEN 'Internal PL'
         WHEN destination.team_id IS NOT NULL THEN 'Incoming to PL'
         WHEN origin.team_id IS NOT NULL THEN 'Outgoing from PL'
         ELSE 'External/Unknown' END AS movement_direction"""

MOVEMENT_DIRECTION = (
    "WITH members AS (" + SEASON_TEAMS + ") "
    "SELECT t.season, t.from_team_id, t.to_team_id, " + _DIRECTION + " FROM transfers t " + _MEMBERS
)

FLAT = (
    "WITH members AS (" + SEASON_TEAMS + "), "
    "base AS (SELECT *, " + _VALID_DATE.format(c="transfer_date") + " AS d FROM transfers) "
    """SELECT t.season, t.transfer_period, t.transfer_date, strftime(t.d, '%Y-%m') AS transfer_month,
              CASE WHEN t.d IS NOT NULL THEN strftime(t.d, '%Y') || '-W' || strftime(t.d, '%W') END AS transfer_week,
              dayname(t.d) AS transfer_day_of_week,
              t.player_id, p.name AS player_name, t.from_team_id, o.name AS from_team_name,
              t.to_team_id, dt.name AS to_team_name,
              coalesce(kind, t.in_out) AS transfer_type, """
    + _DIRECTION + ", t.fee_amount AS fee_amount_numeric, " + _FEE_LABEL.format(f="t.fee_amount") + " AS fee_amount "
    """FROM base t LEFT JOIN players p ON p.id = t.player_id
       LEFT JOIN teams o ON o.id = t.from_team_id LEFT JOIN teams dt ON dt.id = t.to_team_id LEFT JOIN """
    + _KINDS + " " + _MEMBERS
)

_WITH_FLAT = "WITH flat AS (" + FLAT + ") "

TRANSFERS_FLAT = FLAT

_MEASURES = """measures AS (
    SELECT *, CASE WHEN movement_direction IN ('Incoming to PL', 'Internal PL') THEN to_team_name ELSE from_team_name END AS club,
           1 AS transfer_count,
           CASE WHEN fee_amount_numeric IS NOT NULL THEN 1 ELSE 0 END AS known_fee_flag,
           CASE WHEN movement_direction = 'Internal PL' THEN 1 ELSE 0 END AS internal_flag,
           CASE WHEN movement_direction IN ('Incoming to PL', 'Internal PL') THEN 1 ELSE 0 END AS incoming_count,
           CASE WHEN movement_direction IN ('Outgoing from PL', 'Internal PL') THEN 1 ELSE 0 END AS outgoing_count,
           CASE WHEN movement_direction IN ('Incoming to PL', 'Internal PL') THEN coalesce(fee_amount_numeric, 0) ELSE 0 END AS incoming_fee,
           CASE WHEN movement_direction IN ('Outgoing from PL', 'Internal PL') THEN coalesce(fee_amount_numeric, 0) ELSE 0 END AS outgoing_fee,
           coalesce(fee_amount_numeric, 0) AS known_fee_sum
    FROM flat)"""

TRANSFER_MEASURES = (
    _WITH_FLAT + ", " + _MEASURES + """
    SELECT season, transfer_period, transfer_date, transfer_month, transfer_week, transfer_day_of_week,
           player_id, player_name, from_team_id, from_team_name, to_team_id, to_team_name, transfer_type,
           movement_direction, fee_amount_numeric, fee_amount, club, transfer_count, known_fee_flag,
           internal_flag, incoming_count, outgoing_count, CAST(incoming_fee AS BIGINT) AS incoming_fee,
           CAST(outgoing_fee AS BIGINT) AS outgoing_fee, CAST(incoming_fee - outgoing_fee AS BIGINT) AS net_spend,
           CAST(known_fee_sum AS BIGINT) AS known_fee_sum
    FROM measures"""
)

TRANSFER_KPIS = _WITH_FLAT + """
SELECT count(*) AS transfers, count(fee_amount_numeric) AS known_fee_transfers,
       CAST(coalesce(sum(fee_amount_numeric), 0) AS BIGINT) AS total_known_fees,
       count(*) FILTER (WHERE movement_direction = 'Internal PL') AS internal_transfers,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE movement_direction = 'Internal PL')) / count(*) * 100.0 ELSE 0.0 END AS internal_share
FROM flat"""

TRANSFER_FLOW_KPIS = _WITH_FLAT + """
SELECT avg(fee_amount_numeric) AS average_known_fee,
       count(*) FILTER (WHERE movement_direction = 'Incoming to PL') AS incoming,
       count(*) FILTER (WHERE movement_direction = 'Outgoing from PL') AS outgoing,
       count(*) FILTER (WHERE movement_direction = 'Internal PL') AS internal
FROM flat"""

DAILY_TRANSFER_TIMELINE = _WITH_FLAT + """
SELECT transfer_date, movement_direction, count(*) AS transfers FROM flat GROUP BY transfer_date, movement_direction"""

MONTHLY_TRANSFER_TIMELINE = _WITH_FLAT + """
SELECT transfer_month, transfer_period, count(*) AS transfers FROM flat GROUP BY transfer_month, transfer_period"""

DIRECTION_BREAKDOWN = _WITH_FLAT + """
SELECT movement_direction, count(*) AS transfers,
       count(*) / (SELECT count(*) FROM flat) * 100.0 AS percent_of_total,
       CAST(coalesce(sum(fee_amount_numeric), 0) AS BIGINT) AS known_fees
FROM flat GROUP BY movement_direction"""

NET_SPEND_BY_CLUB = _WITH_FLAT + ", " + _MEASURES + """
SELECT club, CAST(sum(incoming_fee) AS BIGINT) AS incoming_fee, CAST(sum(outgoing_fee) AS BIGINT) AS outgoing_fee,
       CAST(sum(incoming_fee - outgoing_fee) AS BIGINT) AS net_spend,
       CAST(row_number() OVER (ORDER BY sum(incoming_fee - outgoing_fee) DESC, club) AS INTEGER) AS rank
FROM measures WHERE club IS NOT NULL AND club <> '' GROUP BY club"""

TRANSFER_TYPE_COUNTS = _WITH_FLAT + "SELECT transfer_type, count(*) AS transfers FROM flat GROUP BY transfer_type"

TRANSFER_TYPE_MIX_BY_CLUB = _WITH_FLAT + ", " + _MEASURES + """
SELECT club, transfer_type, count(*) AS transfers,
       count(*) / sum(count(*)) OVER (PARTITION BY club) * 100.0 AS percent_of_club
FROM measures WHERE club IS NOT NULL AND club <> '' GROUP BY club, transfer_type"""

TOP_DEALS = _WITH_FLAT + """
SELECT *, CAST(row_number() OVER (ORDER BY fee_amount_numeric DESC, season NULLS FIRST, player_name NULLS FIRST,
       from_team_name NULLS FIRST, to_team_name NULLS FIRST, transfer_period NULLS FIRST, transfer_date NULLS FIRST,
       transfer_month NULLS FIRST, transfer_week NULLS FIRST, transfer_day_of_week NULLS FIRST, player_id NULLS FIRST,
       from_team_id NULLS FIRST, to_team_id NULLS FIRST, transfer_type NULLS FIRST, movement_direction NULLS FIRST,
       fee_amount NULLS FIRST) AS INTEGER) AS rank
FROM flat WHERE fee_amount_numeric IS NOT NULL
ORDER BY rank LIMIT 15"""

DEALS_BY_KEY = _WITH_FLAT + """
SELECT deal_key, CAST(sum(fee_amount_numeric) AS BIGINT) AS total_fee, count(*) AS deals,
       CAST(row_number() OVER (ORDER BY sum(fee_amount_numeric) DESC, deal_key NULLS FIRST) AS INTEGER) AS rank
FROM (SELECT CAST(player_id AS VARCHAR) || '|' || CAST(from_team_id AS VARCHAR) || '|' || CAST(to_team_id AS VARCHAR)
             || '|' || transfer_date AS deal_key, fee_amount_numeric
      FROM flat WHERE fee_amount_numeric IS NOT NULL)
GROUP BY deal_key"""

TOP_DEALS_DENSE_RANK = _WITH_FLAT + """
SELECT * FROM (
    SELECT player_name, from_team_name, to_team_name, transfer_date, fee_amount,
           CAST(sum(fee_amount_numeric) AS BIGINT) AS total_fee,
           CAST(dense_rank() OVER (ORDER BY sum(fee_amount_numeric) DESC) AS INTEGER) AS deal_rank
    FROM flat WHERE fee_amount_numeric IS NOT NULL
    GROUP BY player_name, from_team_name, to_team_name, transfer_date, fee_amount)
WHERE deal_rank <= 20"""

CLUB_ACTIVITY_BALANCE = _WITH_FLAT + ", " + _MEASURES + """
SELECT club, incoming, outgoing, fees, least(greatest(sqrt(fees / 2000000.0), 4.0), 18.0) AS bubble_size
FROM (SELECT club, CAST(sum(incoming_count) AS BIGINT) AS incoming, CAST(sum(outgoing_count) AS BIGINT) AS outgoing,
             CAST(sum(known_fee_sum) AS BIGINT) AS fees
      FROM measures WHERE club IS NOT NULL AND club <> '' GROUP BY club)
ORDER BY fees DESC, club LIMIT 20"""

MARKET_CALLOUTS = _WITH_FLAT + ", " + _MEASURES + """,
spend AS (SELECT club, CAST(sum(incoming_fee - outgoing_fee) AS BIGINT) AS net_spend
          FROM measures WHERE club IS NOT NULL AND club <> '' GROUP BY club),
days AS (SELECT transfer_date, count(*) AS n FROM flat WHERE transfer_date IS NOT NULL GROUP BY transfer_date)
SELECT * FROM (SELECT 'largest_net_spender' AS callout, club AS subject, net_spend AS value FROM spend
               ORDER BY net_spend DESC, club LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'largest_net_seller', club, net_spend FROM spend ORDER BY net_spend, club LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'busiest_date', transfer_date, n FROM days ORDER BY n DESC, transfer_date LIMIT 1)"""

FILTER_DOMAINS = _WITH_FLAT + """
SELECT field, value, CAST(row_number() OVER (PARTITION BY field ORDER BY value) AS INTEGER) AS ord FROM (
    SELECT DISTINCT 'season' AS field, season AS value FROM flat
    UNION SELECT 'transfer_period', transfer_period FROM flat
    UNION SELECT 'movement_direction', movement_direction FROM flat
    UNION SELECT 'transfer_type', transfer_type FROM flat)
WHERE value IS NOT NULL AND value <> ''"""
