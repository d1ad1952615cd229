"""Transfer market: the flat dashboard table and the measures derived from it.

``transfers_flat`` joins each stored transfer to current names, its movement
direction and calendar labels in one plan. The measures below all read that
table (optionally narrowed by ``filter_transfers``). Dimension joins are
plain equi-joins: Spark broadcasts a side only when its measured size is under
the broadcast threshold, and otherwise shuffles; the season membership table
is distinct on its key, so joining it never multiplies rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.dates import (
    month_label, season_of, valid_date, week_label, weekday_name, window_of,
)
from touchline.functions.fees import fee_label
from touchline.functions.labels import canonical_transfer_type
from touchline.operators.ranking import global_row_number, top_n

INTERNAL = "Internal PL"
INCOMING = "Incoming to PL"
OUTGOING = "Outgoing from PL"
EXTERNAL = "External/Unknown"

FLAT_COLUMNS = [
    "season", "transfer_period", "transfer_date", "transfer_month", "transfer_week",
    "transfer_day_of_week", "player_id", "player_name", "from_team_id", "from_team_name",
    "to_team_id", "to_team_name", "transfer_type", "movement_direction", "fee_amount_numeric",
    "fee_amount",
]


def assign_season_and_window(transfers: DataFrame) -> DataFrame:
    """Season and transfer window of each stored transfer from its date text."""
    d = valid_date(F.col("transfer_date"))
    return transfers.select(
        "transfer_date", season_of(d).alias("season"), window_of(d).alias("window"))


def calendar_columns(date_text: Column) -> dict[str, Column]:
    d = valid_date(date_text)
    return {
        "transfer_month": month_label(d),
        "transfer_week": week_label(d),
        "transfer_day_of_week": weekday_name(d),
    }


def add_calendar_buckets(transfers: DataFrame) -> DataFrame:
    """Month, Monday-based week and weekday labels of each stored transfer."""
    cols = calendar_columns(F.col("transfer_date"))
    return transfers.select("transfer_date", *[c.alias(n) for n, c in cols.items()])


def canonical_transfer_types(transfers: DataFrame) -> DataFrame:
    return transfers.select("in_out", canonical_transfer_type(F.col("in_out")).alias("transfer_type"))


def label_fees(transfers: DataFrame) -> DataFrame:
    return transfers.select("fee_amount", fee_label(F.col("fee_amount")).alias("label"))


def attach_names(transfers: DataFrame, players: DataFrame, teams: DataFrame) -> DataFrame:
    """Current player and club names from the dimensions; unmatched ids keep their row with NULL names."""
    out = (
        transfers.select("player_id", "player_name", "from_team_id", "to_team_id")
        .join(players.select(F.col("id").alias("player_id"), F.col("name").alias("player_name_current")),
              "player_id", "left")
        .join(teams.select(F.col("id").alias("from_team_id"), F.col("name").alias("from_team_name")),
              "from_team_id", "left")
        .join(teams.select(F.col("id").alias("to_team_id"), F.col("name").alias("to_team_name")),
              "to_team_id", "left")
    )
    return out.select("player_id", "player_name", "player_name_current", "from_team_id",
                      "from_team_name", "to_team_id", "to_team_name")


def season_teams(fixtures: DataFrame) -> DataFrame:
    """Distinct (season, club) of every home or away club of a season's fixtures: one scan, one shuffle."""
    return (
        fixtures.select("season", F.explode(F.array("home_team_id", "away_team_id")).alias("team_id"))
        .where(F.col("team_id").isNotNull())
        .distinct()
    )


def with_movement_direction(transfers: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Add ``movement_direction`` by club membership in the transfer's season (any league)."""
    members = season_teams(fixtures)
    origin = members.select(F.col("season").alias("__s1"), F.col("team_id").alias("__o"),
                            F.lit(True).alias("__from_member"))
    dest = members.select(F.col("season").alias("__s2"), F.col("team_id").alias("__d"),
                          F.lit(True).alias("__to_member"))
    joined = (
        transfers.join(origin, (F.col("season") == F.col("__s1")) & (F.col("from_team_id") == F.col("__o")), "left")
        .join(dest, (F.col("season") == F.col("__s2")) & (F.col("to_team_id") == F.col("__d")), "left")
    )
    f = F.coalesce(F.col("__from_member"), F.lit(False))
    t = F.coalesce(F.col("__to_member"), F.lit(False))
    direction = (
        F.when(f & t, F.lit(INTERNAL)).when(t, F.lit(INCOMING)).when(f, F.lit(OUTGOING))
        .otherwise(F.lit(EXTERNAL))
    )
    return joined.withColumn("movement_direction", direction).drop(
        "__s1", "__o", "__from_member", "__s2", "__d", "__to_member")


def movement_direction(transfers: DataFrame, fixtures: DataFrame) -> DataFrame:
    return with_movement_direction(
        transfers.select("season", "from_team_id", "to_team_id"), fixtures)


def transfers_flat(transfers: DataFrame, players: DataFrame, teams: DataFrame, fixtures: DataFrame,
                   season: str | None = None) -> DataFrame:
    """The 16-column flat transfer table of the dashboard, one row per stored transfer.

    Names come from the dimensions (the stored name is ignored), the type is
    the canonical type, the fee is kept as a number and as a short label.
    """
    t = transfers
    if season is not None:
        t = t.where(F.col("season") == F.lit(season))
    t = t.select("season", "transfer_period", "transfer_date", "player_id", "from_team_id",
                 "to_team_id", "in_out", "fee_amount")
    t = with_movement_direction(t, fixtures)
    t = (
        t.join(players.select(F.col("id").alias("player_id"), F.col("name").alias("player_name")),
               "player_id", "left")
        .join(teams.select(F.col("id").alias("from_team_id"), F.col("name").alias("from_team_name")),
              "from_team_id", "left")
        .join(teams.select(F.col("id").alias("to_team_id"), F.col("name").alias("to_team_name")),
              "to_team_id", "left")
    )
    cal = calendar_columns(F.col("transfer_date"))
    return t.select(
        "season", "transfer_period", "transfer_date",
        cal["transfer_month"].alias("transfer_month"),
        cal["transfer_week"].alias("transfer_week"),
        cal["transfer_day_of_week"].alias("transfer_day_of_week"),
        "player_id", "player_name", "from_team_id", "from_team_name", "to_team_id", "to_team_name",
        canonical_transfer_type(F.col("in_out")).alias("transfer_type"),
        "movement_direction",
        F.col("fee_amount").alias("fee_amount_numeric"),
        fee_label(F.col("fee_amount")).alias("fee_amount"),
    )


def _in_set(col: str, values: Iterable[str] | None) -> Column | None:
    if values is None:
        return None
    return F.col(col).isin(list(values))


def filter_transfers(flat: DataFrame, season=None, transfer_period=None, movement_direction=None,
                     transfer_type=None, transfer_month=None, club=None,
                     date_from: str | None = None, date_to: str | None = None) -> DataFrame:
    """Keep rows matching every given choice (each a set of values); an absent choice keeps all.

    ``club`` matches the origin or destination name; the date range is
    inclusive and applies to valid dates only. NULL never matches.
    """
    conds = [
        _in_set("season", season), _in_set("transfer_period", transfer_period),
        _in_set("movement_direction", movement_direction), _in_set("transfer_type", transfer_type),
        _in_set("transfer_month", transfer_month),
    ]
    if club is not None:
        clubs = list(club)
        conds.append(F.col("from_team_name").isin(clubs) | F.col("to_team_name").isin(clubs))
    if date_from is not None or date_to is not None:
        d = valid_date(F.col("transfer_date"))
        if date_from is not None:
            conds.append(d >= F.lit(date_from).cast("date"))
        if date_to is not None:
            conds.append(d <= F.lit(date_to).cast("date"))
    out = flat
    for c in conds:
        if c is not None:
            out = out.where(F.coalesce(c, F.lit(False)))
    return out


def club_of() -> Column:
    """The club a transfer is credited to: the destination for incoming and internal moves, else the origin."""
    return F.when(F.col("movement_direction").isin(INCOMING, INTERNAL), F.col("to_team_name")).otherwise(
        F.col("from_team_name"))


def cross_filter_transfers(flat: DataFrame, dates=None, clubs=None, types=None) -> DataFrame:
    """Keep rows whose date, club and type are in the selection made in another chart.

    Each selection is a list of values or a one-column DataFrame of them (then
    it is applied as a semi-join, so large selections stay distributed).
    """
    out = flat
    for values, col in ((dates, F.col("transfer_date")), (clubs, club_of()), (types, F.col("transfer_type"))):
        if values is None:
            continue
        if isinstance(values, DataFrame):
            sel = values.select(values.columns[0]).distinct().withColumnRenamed(values.columns[0], "__sel")
            out = out.withColumn("__key", col).join(sel, F.col("__key") == F.col("__sel"), "left_semi").drop("__key")
        else:
            out = out.where(F.coalesce(col.isin(list(values)), F.lit(False)))
    return out


def transfer_measures(flat: DataFrame) -> DataFrame:
    """Per-transfer dashboard measures from the club's viewpoint.

    An internal move counts as both incoming and outgoing for the buying club,
    so its net spend is zero: this is the dashboard's measure, not accounting
    net spend.
    """
    d = F.col("movement_direction")
    fee = F.coalesce(F.col("fee_amount_numeric"), F.lit(0)).cast("bigint")
    incoming = d.isin(INCOMING, INTERNAL)
    outgoing = d.isin(OUTGOING, INTERNAL)
    inc_fee = F.when(incoming, fee).otherwise(F.lit(0).cast("bigint"))
    out_fee = F.when(outgoing, fee).otherwise(F.lit(0).cast("bigint"))
    return flat.select(
        *FLAT_COLUMNS,
        club_of().alias("club"),
        F.lit(1).alias("transfer_count"),
        F.when(F.col("fee_amount_numeric").isNotNull(), 1).otherwise(0).alias("known_fee_flag"),
        F.when(d == INTERNAL, 1).otherwise(0).alias("internal_flag"),
        F.when(incoming, 1).otherwise(0).alias("incoming_count"),
        F.when(outgoing, 1).otherwise(0).alias("outgoing_count"),
        inc_fee.alias("incoming_fee"),
        out_fee.alias("outgoing_fee"),
        (inc_fee - out_fee).alias("net_spend"),
        fee.alias("known_fee_sum"),
    )


def transfer_kpis(flat: DataFrame) -> DataFrame:
    """Headline figures in one row, even for empty input."""
    agg = flat.agg(
        F.count(F.lit(1)).alias("transfers"),
        F.count("fee_amount_numeric").alias("known_fee_transfers"),
        F.coalesce(F.sum("fee_amount_numeric"), F.lit(0)).cast("bigint").alias("total_known_fees"),
        F.count_if(F.col("movement_direction") == INTERNAL).alias("internal_transfers"),
    )
    return agg.withColumn(
        "internal_share",
        F.when(F.col("transfers") > 0, F.col("internal_transfers") / F.col("transfers") * F.lit(100.0))
        .otherwise(F.lit(0.0)),
    )


def transfer_flow_kpis(flat: DataFrame) -> DataFrame:
    d = F.col("movement_direction")
    return flat.agg(
        F.avg(F.col("fee_amount_numeric").cast("double")).alias("average_known_fee"),
        F.count_if(d == INCOMING).alias("incoming"),
        F.count_if(d == OUTGOING).alias("outgoing"),
        F.count_if(d == INTERNAL).alias("internal"),
    )


def daily_transfer_timeline(flat: DataFrame) -> DataFrame:
    return flat.groupBy("transfer_date", "movement_direction").agg(F.count(F.lit(1)).alias("transfers"))


def monthly_transfer_timeline(flat: DataFrame) -> DataFrame:
    return flat.groupBy("transfer_month", "transfer_period").agg(F.count(F.lit(1)).alias("transfers"))


def direction_breakdown(flat: DataFrame) -> DataFrame:
    """Rows and known fees per direction and its share of all rows (at most four groups)."""
    grouped = flat.groupBy("movement_direction").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.coalesce(F.sum("fee_amount_numeric"), F.lit(0)).cast("bigint").alias("known_fees"),
    )
    total = F.sum("transfers").over(Window.partitionBy())
    return grouped.select(
        "movement_direction", "transfers",
        (F.col("transfers") / total * F.lit(100.0)).alias("percent_of_total"),
        "known_fees",
    )


def _named_clubs(measures: DataFrame) -> DataFrame:
    return measures.where(F.col("club").isNotNull() & (F.col("club") != ""))


def net_spend_by_club(measures: DataFrame, top: int | None = None) -> DataFrame:
    """Clubs by net spend (incoming minus outgoing fees), grouped by name, ranked descending."""
    grouped = _named_clubs(measures).groupBy("club").agg(
        F.sum("incoming_fee").cast("bigint").alias("incoming_fee"),
        F.sum("outgoing_fee").cast("bigint").alias("outgoing_fee"),
        F.sum("net_spend").cast("bigint").alias("net_spend"),
    )
    order = [F.col("net_spend").desc(), F.col("club").asc()]
    if top is not None:
        return top_n(grouped, order, top)
    return global_row_number(grouped, order).withColumn("rank", F.col("rank").cast("int"))


def transfer_type_counts(flat: DataFrame) -> DataFrame:
    return flat.groupBy("transfer_type").agg(F.count(F.lit(1)).alias("transfers"))


def transfer_type_mix_by_club(measures: DataFrame) -> DataFrame:
    grouped = _named_clubs(measures).groupBy("club", "transfer_type").agg(F.count(F.lit(1)).alias("transfers"))
    club_total = F.sum("transfers").over(Window.partitionBy("club"))
    return grouped.select(
        "club", "transfer_type", "transfers",
        (F.col("transfers") / club_total * F.lit(100.0)).alias("percent_of_club"),
    )


def full_order(first: list[Column]) -> list[Column]:
    """``first``, then season, names and every remaining flat column ascending, NULL first."""
    named = ["season", "player_name", "from_team_name", "to_team_name"]
    rest = [c for c in FLAT_COLUMNS if c not in named and c != "fee_amount_numeric"]
    return first + [F.col(c).asc_nulls_first() for c in named + rest]


def top_deals(flat: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` known-fee transfers with the highest fee; ties broken by every other column."""
    known = flat.where(F.col("fee_amount_numeric").isNotNull())
    return top_n(known, full_order([F.col("fee_amount_numeric").desc()]), n)


def deals_by_key(flat: DataFrame) -> DataFrame:
    """Known fees summed per deal key (player|origin|destination|date), ranked by total fee."""
    key = F.concat(
        F.col("player_id").cast("string"), F.lit("|"), F.col("from_team_id").cast("string"), F.lit("|"),
        F.col("to_team_id").cast("string"), F.lit("|"), F.col("transfer_date"),
    )
    grouped = (
        flat.where(F.col("fee_amount_numeric").isNotNull())
        .groupBy(key.alias("deal_key"))
        .agg(F.sum("fee_amount_numeric").cast("bigint").alias("total_fee"), F.count(F.lit(1)).alias("deals"))
    )
    ranked = global_row_number(grouped, [F.col("total_fee").desc(), F.col("deal_key").asc_nulls_first()])
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def top_deals_dense_rank(flat: DataFrame, n: int = 20) -> DataFrame:
    """Deals whose summed known fee is among the ``n`` highest distinct totals (ties may exceed ``n`` rows)."""
    if not 5 <= n <= 50:
        raise ValueError("n must be between 5 and 50")
    keys = ["player_name", "from_team_name", "to_team_name", "transfer_date", "fee_amount"]
    deals = (
        flat.where(F.col("fee_amount_numeric").isNotNull())
        .groupBy(*keys)
        .agg(F.sum("fee_amount_numeric").cast("bigint").alias("total_fee"))
    )
    # At most n distinct totals: a proven bound, so broadcasting them is safe.
    totals = deals.select("total_fee").distinct().orderBy(F.col("total_fee").desc()).limit(n)
    ranked_totals = totals.withColumn(
        "deal_rank", F.row_number().over(Window.orderBy(F.col("total_fee").desc())).cast("int"))
    return deals.join(F.broadcast(ranked_totals), "total_fee", "inner").select(*keys, "total_fee", "deal_rank")


def club_activity_balance(measures: DataFrame, n: int = 20) -> DataFrame:
    """Per club: incoming and outgoing counts and fee volume; the top ``n`` by fees with a bubble size."""
    grouped = _named_clubs(measures).groupBy("club").agg(
        F.sum("incoming_count").cast("bigint").alias("incoming"),
        F.sum("outgoing_count").cast("bigint").alias("outgoing"),
        F.sum("known_fee_sum").cast("bigint").alias("fees"),
    )
    head = top_n(grouped, [F.col("fees").desc(), F.col("club").asc()], n)
    size = F.least(F.greatest(F.sqrt(F.col("fees") / F.lit(2_000_000.0)), F.lit(4.0)), F.lit(18.0))
    return head.select("club", "incoming", "outgoing", "fees", size.alias("bubble_size"))


def market_callouts(measures: DataFrame, flat: DataFrame) -> DataFrame:
    """Largest net spender, largest net seller and busiest date; a callout without candidates is absent."""
    spend = _named_clubs(measures).groupBy("club").agg(F.sum("net_spend").cast("bigint").alias("net_spend"))
    spender = spend.agg(F.min(F.struct((-F.col("net_spend")).alias("k"), F.col("club").alias("club"))).alias("m")).select(
        F.lit("largest_net_spender").alias("callout"), F.col("m.club").alias("subject"),
        (-F.col("m.k")).alias("value"))
    seller = spend.agg(F.min(F.struct(F.col("net_spend").alias("k"), F.col("club").alias("club"))).alias("m")).select(
        F.lit("largest_net_seller").alias("callout"), F.col("m.club").alias("subject"),
        F.col("m.k").alias("value"))
    days = flat.where(F.col("transfer_date").isNotNull()).groupBy("transfer_date").agg(
        F.count(F.lit(1)).alias("n"))
    busiest = days.agg(F.min(F.struct((-F.col("n")).alias("k"), F.col("transfer_date").alias("d"))).alias("m")).select(
        F.lit("busiest_date").alias("callout"), F.col("m.d").alias("subject"),
        (-F.col("m.k")).alias("value"))
    return spender.unionByName(seller).unionByName(busiest).where(F.col("subject").isNotNull()).select(
        "callout", "subject", F.col("value").cast("bigint").alias("value"))


def filter_domains(flat: DataFrame) -> DataFrame:
    """Sorted distinct non-empty values offered by each dashboard filter."""
    fields = ["season", "transfer_period", "movement_direction", "transfer_type"]
    values = (
        flat.select(*fields)
        .unpivot([], fields, "field", "value")
        .where(F.col("value").isNotNull() & (F.col("value") != ""))
        .distinct()
    )
    return values.withColumn(
        "ord", F.row_number().over(Window.partitionBy("field").orderBy("value")).cast("int"))


def approx_fee_quantiles(flat: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Fee quartiles per season and direction from a mergeable quantile sketch.

    With ``accuracy`` 10,000 the rank error is at most n / 10,000, and every
    estimate is a fee present in the group.
    """
    known = flat.where(F.col("fee_amount_numeric").isNotNull())
    q = F.percentile_approx("fee_amount_numeric", [0.25, 0.5, 0.9], accuracy)
    grouped = known.groupBy("season", "movement_direction").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"))
    return grouped.select(
        "season", "movement_direction", "n",
        F.col("q")[0].cast("bigint").alias("p25"),
        F.col("q")[1].cast("bigint").alias("p50"),
        F.col("q")[2].cast("bigint").alias("p90"),
    )
