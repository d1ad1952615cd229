"""Quality rules: a table of thresholds compiled into one Spark projection.

Each rule bounds one measure of a text (its length, symbols, stop words or
lines). All measures and all verdicts are built-in column expressions, so the
whole table is judged in a single scan without a shuffle.

Defined results: a null or empty text has no words and is rejected; a text
shorter than a window has no repeated window; extra columns pass through, and
a column that has the name of a result column is replaced.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.columns import SPACES, fresh, let, words

SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from has in is it of on or that the this to was were what with you "
    "auf das dem den der des die ein eine für ist mit nicht sich und von zu "
    "au avec dans de des du elle en est et il la le les pour que qui sur un une "
    "como con del el es las lo los no para por se su una y"
).split()


class Rule(NamedTuple):
    """Keep a text if ``least <= measure <= most``; None leaves that side open."""

    name: str
    measure: str
    least: float | None
    most: float | None


#: The production thresholds. Measures are those that :func:`measures` names.
RULES = (
    Rule("length", "n_words", 20, None),
    Rule("word_length", "chars_per_word", 2.0, 15.0),
    Rule("symbols", "symbols_per_word", None, 0.25),
    Rule("stop_words", "stop_word_ratio", 0.03, None),
    Rule("repeated_lines", "dup_line_ratio", None, 0.5),
    Rule("repeated_words", "repeat_word_ratio", None, 0.3),
)


def repeated_window_words(tokens: Column, width: int = 8) -> Column:
    """How many of ``tokens`` lie in a window of ``width`` tokens that occurs at least twice.

    Windows are compared by 64-bit hashes of their tokens' hashes. Only a text
    that has equal windows pays for finding their places.
    """
    hashes = F.transform(tokens, lambda w: F.xxhash64(w))

    def window(h: Column, first: Column, i: Column) -> Column:
        return F.when(i <= F.size(h) - width, F.xxhash64(first, *(F.get(h, i + k) for k in range(1, width))))

    windows = let(hashes, lambda h: F.filter(F.transform(h, lambda x, i: window(h, x, i)), lambda x: x.isNotNull()))

    def covered(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        starts = let(
            ordered,
            lambda s: F.sort_array(
                F.transform(
                    F.filter(s, lambda x, i: (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"])),
                    lambda x: x["at"],
                )
            ),
        )
        gaps = let(starts, lambda s: F.transform(s, lambda x, i: F.least(F.lit(width), F.get(s, i + 1) - x)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    repeated = let(
        windows, lambda v: F.when(F.size(F.array_distinct(v)) == F.size(v), 0).otherwise(covered(v))
    )
    return F.when(F.size(tokens) < width, 0).otherwise(repeated)


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts and ratios that rules may bound."""
    tokens, lines = fresh(docs.columns, "tokens", "lines")
    has_word = f"[^{SPACES}]"
    staged = docs.withColumns(
        {
            tokens: words(F.col(text)),
            lines: F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1), lambda x: x.rlike(has_word)),
        }
    )
    counted = staged.withColumns(
        {
            "n_words": F.size(tokens).cast("long"),
            "word_chars": F.length(F.array_join(tokens, "")).cast("long"),
            "n_symbols": F.length(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), f"[^{SYMBOLS}]+", "")).cast("long"),
            "n_lines": F.size(lines).cast("long"),
            "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
            "n_repeat_words": repeated_window_words(F.col(tokens)).cast("long"),
            "n_stop_words": F.size(F.filter(tokens, lambda w: F.lower(w).isin(STOP_WORDS))).cast("long"),
        }
    ).drop(tokens, lines)

    def share(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    return counted.withColumns(
        {
            "chars_per_word": share("word_chars", "n_words"),
            "symbols_per_word": share("n_symbols", "n_words"),
            "stop_word_ratio": share("n_stop_words", "n_words"),
            "dup_line_ratio": share("n_dup_lines", "n_lines"),
            "repeat_word_ratio": share("n_repeat_words", "n_words"),
        }
    )


def _broken(rule: Rule) -> Column:
    value, broken = F.col(rule.measure), F.lit(False)
    if rule.least is not None:
        broken = broken | (value < rule.least)
    if rule.most is not None:
        broken = broken | (value > rule.most)
    return broken


def judge(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with all measures, ``failed_rules`` (names, in the table's order) and ``kept``."""
    failed = F.filter(
        F.array(*(F.when(_broken(r), F.lit(r.name)) for r in rules)) if rules else F.array().cast("array<string>"),
        lambda x: x.isNotNull(),
    )
    return measures(docs, text).withColumn("failed_rules", failed).withColumn("kept", F.size("failed_rules") == 0)
