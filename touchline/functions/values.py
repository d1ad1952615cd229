"""Cleaning loosely typed values: integers, flags, text and JSON aliases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Surrounding white space as Python's str.strip() sees it (tabs and new lines included).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_all(col: Column) -> Column:
    """Remove every kind of surrounding white space, not only blanks."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def vtype(v: Column) -> Column:
    """The JSON type name of a Variant value (BIGINT, STRING, OBJECT<...>, ...)."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(vtype(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(vtype(v).startswith("ARRAY"), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(vtype(v) == "STRING", F.lit(False))


def vget(v: Column, path: str, type_name: str = "variant") -> Column:
    """Value at a JSON path, NULL when the path is missing or has another shape."""
    return F.try_variant_get(v, path, type_name)


def clean_int(v: Column, t: Column | None = None) -> Column:
    """A Variant value as a clean integer.

    JSON integers are kept, decimals and floats truncate toward zero, booleans
    give 1/0, and text counts only when it is an optionally signed integer once
    surrounding white space is removed. Anything else is NULL. ``t`` is the
    value's type name when it is already known.
    """
    t = vtype(v) if t is None else t
    text = strip_all(F.try_variant_get(v, "$", "string"))
    return (
        F.when(t == "STRING",
               F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint")))
        .when(t.startswith("OBJECT") | t.startswith("ARRAY"), F.lit(None).cast("bigint"))
        .otherwise(F.try_variant_get(v, "$", "bigint"))
    )


def clean_flag(v: Column) -> Column:
    """A Variant winner flag as 1, 0 or NULL.

    Booleans map directly, numbers are true when non-zero, and text (trimmed and
    lower-cased) accepts true/1/yes/y and false/0/no/n. Everything else is NULL.
    """
    t = vtype(v)
    text = F.lower(strip_all(F.try_variant_get(v, "$", "string")))
    number = F.try_variant_get(v, "$", "double")
    return (
        F.when(t == "BOOLEAN", F.try_variant_get(v, "$", "boolean").cast("int"))
        .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
              | t.startswith("DECIMAL"),
              F.when(number != 0, F.lit(1)).otherwise(F.lit(0)))
        .when(t == "STRING",
              F.when(text.isin("true", "1", "yes", "y"), F.lit(1))
              .when(text.isin("false", "0", "no", "n"), F.lit(0)))
        .cast("int")
    )


def truthy(v: Column, t: Column | None = None) -> Column:
    """Python truthiness of a Variant value: null, 0, false, '' and empty containers are false."""
    t = vtype(v) if t is None else t
    return F.coalesce(
        F.when(v.isNull() | F.is_variant_null(v), F.lit(False))
        .when(t == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
        .when(t == "STRING", F.length(F.try_variant_get(v, "$", "string")) > 0)
        .when(t.startswith("OBJECT"), t != "OBJECT<>")
        .when(t.startswith("ARRAY"), F.array_size(F.try_variant_get(v, "$", "array<variant>")) > 0)
        .otherwise(F.try_variant_get(v, "$", "double") != 0),
        F.lit(False),
    )


def truthy_of_columns(value: str, type_name: str) -> Column:
    """``truthy`` for a Variant column ``value`` whose type name is column ``type_name``.

    The same rule as ``truthy`` written as one SQL expression over two named
    columns, so a job that tests dozens of aliases builds each test with a
    single call instead of one per sub-expression.
    """
    v, t = f"`{value}`", f"`{type_name}`"
    return F.expr(
        f"coalesce(CASE WHEN {v} IS NULL OR is_variant_null({v}) THEN false "
        f"WHEN {t} = 'BOOLEAN' THEN try_variant_get({v}, '$', 'boolean') "
        f"WHEN {t} = 'STRING' THEN length(try_variant_get({v}, '$', 'string')) > 0 "
        f"WHEN startswith({t}, 'OBJECT') THEN {t} != 'OBJECT<>' "
        f"WHEN startswith({t}, 'ARRAY') THEN array_size(try_variant_get({v}, '$', 'array<variant>')) > 0 "
        f"ELSE try_variant_get({v}, '$', 'double') != 0 END, false)"
    )


def with_first_truthy(df: DataFrame, targets: dict[str, list[Column]]) -> DataFrame:
    """Add, per target, the first truthy of its alias Variants and that value's type (``<target>__t``).

    The aliases are extracted, typed and tested in separate projections so
    each Variant path is read once and the generated code stays small.
    """
    alias_cols, names = [], {}
    for target, aliases in targets.items():
        for i, c in enumerate(aliases):
            n = f"__{target}_{i}"
            alias_cols.append(c.alias(n))
            names.setdefault(target, []).append(n)
    every = [n for ns in names.values() for n in ns]
    staged = df.select("*", *alias_cols)
    staged = staged.select("*", *[vtype(F.col(n)).alias(n + "_t") for n in every])
    staged = staged.select("*", *[truthy_of_columns(n, n + "_t").alias(n + "_k") for n in every])
    picks = []
    for target, ns in names.items():
        value, typ = F.col(ns[-1]), F.col(ns[-1] + "_t")
        for n in reversed(ns[:-1]):
            value = F.when(F.col(n + "_k"), F.col(n)).otherwise(value)
            typ = F.when(F.col(n + "_k"), F.col(n + "_t")).otherwise(typ)
        picks += [value.alias(target), typ.alias(target + "__t")]
    return staged.select(*df.columns, *picks)


def variant_text(v: Column) -> Column:
    """A Variant as text: strings as they are, other scalars in JSON form, NULL for JSON null."""
    return F.when(~F.is_variant_null(v), F.try_variant_get(v, "$", "string"))


def json_text(v: Column) -> Column:
    """Objects and arrays as compact JSON (keys sorted); strings and scalars as text."""
    t = vtype(v)
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
        .when(t.startswith("OBJECT") | t.startswith("ARRAY"), F.to_json(v))
        .otherwise(F.try_variant_get(v, "$", "string"))
    )
