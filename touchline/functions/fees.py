"""Transfer fee expressions: reading an amount out of text and short euro labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.values import strip_all

# First number (digits, optional decimals) and an optional million/thousand suffix after any white space.
_FEE_PATTERN = r"(?U)([0-9]+(?:\.[0-9]+)?)\s*([MKmk]?)"


def fee_from_text(text: Column) -> Column:
    """Euro amount named in free text, or NULL.

    Commas are dropped, the first number is taken with an optional M or K
    suffix, scaled as a double and truncated toward zero (so '4.1M' is
    4,099,999). Currency and other words are ignored.
    """
    cleaned = F.replace(strip_all(text), F.lit(","), F.lit(""))
    number = F.regexp_extract(cleaned, _FEE_PATTERN, 1)
    suffix = F.lower(F.regexp_extract(cleaned, _FEE_PATTERN, 2))
    scale = F.when(suffix == "m", F.lit(1_000_000.0)).when(suffix == "k", F.lit(1_000.0)).otherwise(F.lit(1.0))
    amount = number.try_cast("double") * scale
    return F.when(number != "", amount.try_cast("bigint"))


def decimal_text(x: Column, pattern: str) -> Column:
    """A double as text with a DecimalFormat pattern, rounding half to even on its exact binary value."""
    return F.call_function("format_number", x, F.lit(pattern))


def round_half_even(x: Column, places: int = 6) -> Column:
    """Round a double to ``places`` decimals, ties to even on the exact binary value."""
    return decimal_text(x.cast("double"), "0." + "#" * places).cast("double")


def fee_label(fee: Column) -> Column:
    """Short euro label: '€ 16.5M', '€ 850K', '€ 999'; '' for a missing fee.

    The quotient is rounded to one decimal, ties to even on its exact binary
    value, and a trailing '.0' is dropped.
    """
    amount = fee.cast("double")
    return (
        F.when(fee.isNull(), F.lit(""))
        .when(fee >= 1_000_000, F.concat(F.lit("€ "), decimal_text(amount / F.lit(1_000_000.0), "0.#"), F.lit("M")))
        .when(fee >= 1_000, F.concat(F.lit("€ "), decimal_text(amount / F.lit(1_000.0), "0.#"), F.lit("K")))
        .otherwise(F.concat(F.lit("€ "), fee.cast("string")))
    )
