"""The transfer dashboard for every choice of its filters, so that a page needs no transfer rows.

A choice sets each filter to one of its values or, as NULL, to all. Rows are first summed
per combination of filter values; only those sums are then counted towards every choice
that they match, so the sixteenfold copies never reach the transfers themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators import market as mk
from touchline.operators.ranking import row_number_within

FILTERS = ["season", "transfer_period", "movement_direction", "transfer_type"]
FIGURES = ["transfers", "known_fee_transfers", "total_known_fees", "internal_transfers", "internal_share"]


def for_every_choice(rows: DataFrame) -> DataFrame:
    """``rows`` once for each choice that they match, named by the struct ``choice``; a missing or empty value matches only 'all'."""
    for name in FILTERS:
        both = F.array(F.lit(None).cast("string"), F.col(name))
        either = F.when(F.col(name) != "", both).otherwise(F.slice(both, 1, 1))
        rows = rows.withColumn(f"chosen_{name}", F.explode(either))
    choice = F.struct(*[F.col(f"chosen_{name}").alias(name) for name in FILTERS])
    return rows.withColumn("choice", choice).drop(*[f"chosen_{name}" for name in FILTERS])


def _sums(rows: DataFrame, shown: list[str], sums: dict) -> DataFrame:
    """``sums`` per choice and ``shown`` columns."""
    small = rows.groupBy(*dict.fromkeys([*FILTERS, *shown])).agg(*[value.alias(name) for name, value in sums.items()])
    return for_every_choice(small).groupBy("choice", *shown).agg(*[F.sum(name).alias(name) for name in sums])


def headline_figures(flat: DataFrame) -> DataFrame:
    """The headline figures of :func:`market.transfer_kpis` per choice; that of everything is always there."""
    sums = _sums(flat, [], {
        "transfers": F.count(F.lit(1)), "known_fee_transfers": F.count("fee_amount_numeric"),
        "total_known_fees": F.coalesce(F.sum("fee_amount_numeric"), F.lit(0)),
        "internal_transfers": F.count_if(F.col("movement_direction") == mk.INTERNAL)})
    share = (F.col("internal_transfers") / F.col("transfers") * F.lit(100.0)).alias("internal_share")
    chosen = sums.select("choice.*", *sums.columns[1:], share)
    everything = mk.transfer_kpis(flat).withColumns({name: F.lit(None).cast("string") for name in FILTERS})
    return chosen.where(F.coalesce(*FILTERS).isNotNull()).unionByName(everything)


def charts(flat: DataFrame, deals: int = 15) -> dict[str, DataFrame]:
    """The dashboard's charts by name, each per choice."""
    measures = mk.transfer_measures(flat).where("club != ''")
    count = {"transfers": F.count(F.lit(1))}

    directions = _sums(flat, ["movement_direction"], {
        **count, "known_fees": F.coalesce(F.sum("fee_amount_numeric"), F.lit(0))})
    spend = _sums(measures, ["club"], {name: F.sum(name) for name in ("incoming_fee", "outgoing_fee", "net_spend")})
    types = _sums(measures, ["club", "transfer_type"], count)

    def percent(*within: str):
        return F.col("transfers") / F.sum("transfers").over(Window.partitionBy(*within)) * F.lit(100.0)

    best = Window.partitionBy("choice").orderBy(*mk.full_order([F.desc("fee_amount_numeric")]))
    known = for_every_choice(flat.where("fee_amount_numeric is not null"))
    return {
        "daily_timeline": _sums(flat, ["transfer_date", "movement_direction"], count),
        "direction_breakdown": directions.withColumn("percent_of_total", percent("choice")),
        "net_spend_by_club": row_number_within(spend, ["choice"], [F.desc("net_spend"), F.asc("club")]),
        "type_mix_by_club": types.withColumn("percent_of_club", percent("choice", "club")),
        # Each task keeps only its own best rows of a choice before they meet.
        "top_deals": known.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= deals),
    }
