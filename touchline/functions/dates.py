"""Date and time expressions: ISO parsing, seasons, windows and calendar labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, optionally followed by a time of day and a zone.
_ISO_DATE_PREFIX = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?\z"
)

# yyyy-MM-dd then 'T' or a space, HH:mm[:ss[.fraction]], then optionally 'Z' or ±HH:mm.
_ISO_DATETIME = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"([T ]([0-9]{2}:[0-9]{2})(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)


def valid_date(text: Column) -> Column:
    """The calendar date of ISO text ``yyyy-MM-dd[time]``; NULL for any other text or an impossible day."""
    return F.when(text.rlike(_ISO_DATE_PREFIX), F.substring(text, 1, 10).try_cast("date"))


def season_of(d: Column) -> Column:
    """Season named by its starting year: July onward belongs to that year, earlier months to the one before."""
    return F.when(F.month(d) >= 7, F.year(d)).otherwise(F.year(d) - 1).cast("string")


def window_of(d: Column) -> Column:
    """Transfer window: June to September is Summer, every other month Winter."""
    return F.when(d.isNull(), F.lit(None).cast("string")).when(
        F.month(d).between(6, 9), F.lit("Summer")).otherwise(F.lit("Winter"))


def month_label(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM")


def week_label(d: Column) -> Column:
    """Year, '-W' and a Monday-based week number 00-53 (not ISO weeks).

    Week = floor((day_of_year + 6 - k) / 7) with k = 0 for Monday .. 6 for Sunday,
    so days before the first Monday of the year fall in week 00.
    """
    k = F.weekday(d)
    week = F.floor((F.dayofyear(d) + F.lit(6) - k) / F.lit(7))
    return F.when(d.isNotNull(), F.concat(F.year(d).cast("string"), F.lit("-W"), F.lpad(week.cast("string"), 2, "0")))


def weekday_name(d: Column) -> Column:
    return F.date_format(d, "EEEE")


def parse_iso_utc(text: Column) -> Column:
    """ISO-8601 date-time text to a naive UTC timestamp; NULL when the text is not a valid ISO date-time.

    A missing time means midnight, a missing zone means UTC, and an offset is converted to UTC.
    """
    ok = text.rlike(_ISO_DATETIME)
    day = F.regexp_extract(text, _ISO_DATETIME, 1)
    rest = F.regexp_extract(text, _ISO_DATETIME, 2)
    zone = F.regexp_extract(text, _ISO_DATETIME, 6)
    hm = F.regexp_extract(text, _ISO_DATETIME, 3)
    sec = F.regexp_extract(text, _ISO_DATETIME, 4)
    local_text = F.concat(
        day, F.lit(" "),
        F.when(rest == "", F.lit("00:00")).otherwise(hm),
        F.when(sec == "", F.lit(":00")).otherwise(sec),
    )
    local_ts = F.when(day.try_cast("date").isNotNull(), local_text.try_cast("timestamp_ntz"))
    offset_minutes = F.when(
        zone.rlike(r"^[+-]"),
        (F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 5, 2).cast("int"))
        * F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1)),
    ).otherwise(F.lit(0))
    utc = local_ts - F.make_dt_interval(F.lit(0), F.lit(0), offset_minutes)
    return F.when(ok, utc)


def iso_utc_text(ts: Column) -> Column:
    """Naive UTC timestamp to ``yyyy-MM-dd'T'HH:mm:ss'Z'``."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")
