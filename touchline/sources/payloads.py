"""The landing area of raw feed files: scanning, parsing, classifying, archiving, quarantine.

Each landed file is one row (path, endpoint, landed_at, body). A body is
parsed once into a Variant; a body that is not one valid JSON value, or that
repeats a key inside an object, parses to NULL and is classified malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.values import is_array, is_object, truthy, vget

FIXTURES = "fixtures"
LINEUPS = "fixtures/lineups"
TRANSFERS = "transfers"

_SEASON_FILE = r"^(?:fixtures|transfers)_league_(-?[0-9]+)_season_([0-9]+)\.json$"
_LINEUP_FILE = r"^lineups_fixture_(-?[0-9]+)\.json$"


def file_name(path: Column) -> Column:
    """Text after the last '/' of a path."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def file_keys(path: Column) -> dict[str, Column]:
    """League, season and fixture id named by a landed file's name (NULL where the name lacks them)."""
    name = file_name(path)
    league = F.regexp_extract(name, _SEASON_FILE, 1)
    season = F.regexp_extract(name, _SEASON_FILE, 2)
    fixture = F.regexp_extract(name, _LINEUP_FILE, 1)
    return {
        "league_id": F.when(league != "", league.try_cast("bigint")),
        "season": F.when(season != "", season),
        "fixture_id": F.when(fixture != "", fixture.try_cast("bigint")),
    }


def landed_rows(files: DataFrame, landing: str) -> DataFrame:
    """Rows of the payloads table for files (path, content) below the folder ``landing``.

    Endpoint and keys come from the file's name, the landing time from the name of its
    folder; each is NULL where the name doesn't tell.
    """
    path = F.substr("path", F.lit(len(landing.rstrip("/")) + 2))
    name, keys = file_name(path), file_keys(path)
    folder = F.regexp_extract(path, r"([^/]*)/[^/]*$", 1)
    endpoint = (
        F.when(name.startswith("fixtures_league_"), FIXTURES)
        .when(name.startswith("transfers_league_"), TRANSFERS)
        .when(name.startswith("lineups_fixture_"), LINEUPS)
    )
    landed_at = F.try_to_timestamp(folder, F.lit("yyyy-MM-dd'T'HH-mm-ss")).cast("timestamp_ntz")
    return files.select(
        path.alias("path"), endpoint.alias("endpoint"), *(column.alias(key) for key, column in keys.items()),
        landed_at.alias("landed_at"), F.col("content").cast("string").alias("body"))


def scan_raw_payloads(payloads: DataFrame, endpoint: str, league_id: int | None = None,
                      season: str | None = None, fixture_id: int | None = None) -> DataFrame:
    """Landed files of one endpoint whose file-name keys match every given parameter."""
    keys = file_keys(F.col("path"))
    out = payloads.where(F.col("endpoint") == F.lit(endpoint)).select(
        "path", "endpoint", keys["league_id"].alias("league_id"), keys["season"].alias("season"),
        keys["fixture_id"].alias("fixture_id"), "landed_at", "body")
    if league_id is not None:
        out = out.where(F.col("league_id") == F.lit(league_id))
    if season is not None:
        out = out.where(F.col("season") == F.lit(str(season)))
    if fixture_id is not None:
        out = out.where(F.col("fixture_id") == F.lit(fixture_id))
    return out


def with_value(rows: DataFrame) -> DataFrame:
    """``rows`` with the body parsed as Variant ``v``; NULL unless it is exactly one JSON value.

    The parser stops after the first value, so the body is read as the first
    element of an array whose second one must still be where it was put.
    """
    read = rows.withColumn("__read", F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(',"~end"]'))))
    items = F.try_variant_get("__read", "$", "array<variant>")
    whole = (F.size(items) == 2) & (F.try_variant_get("__read", "$[1]", "string") == "~end")
    return read.withColumn("v", F.when(whole, F.try_variant_get("__read", "$[0]", "variant"))).drop("__read")


def parsed(payloads: DataFrame, endpoint: str | None = None) -> DataFrame:
    """Landed files with their file-name keys and the body parsed as Variant ``v`` (NULL if malformed)."""
    rows = payloads if endpoint is None else payloads.where(F.col("endpoint") == F.lit(endpoint))
    keys = file_keys(F.col("path"))
    return with_value(rows).select(
        "path", "endpoint", "landed_at",
        keys["league_id"].alias("file_league_id"), keys["season"].alias("file_season"),
        keys["fixture_id"].alias("file_fixture_id"), "v",
    )


def rate_limited(obj: Column) -> Column:
    """True when ``obj`` is an object whose ``errors`` is an object with a truthy ``rateLimit``."""
    errors = vget(obj, "$.errors")
    return is_object(obj) & is_object(errors) & truthy(vget(errors, "$.rateLimit"))


def _keyed_lineups(v: Column) -> Column:
    """The keyed lineup map at api.lineups (or api.lineUps when the first is falsy)."""
    api = vget(v, "$.api")
    first = vget(api, "$.lineups")
    return F.when(truthy(first), first).otherwise(vget(api, "$.lineUps"))


def _array_len(v: Column, path: str) -> Column:
    return F.array_size(F.try_variant_get(v, path, "array<variant>"))


def classify_column(endpoint: Column, v: Column) -> tuple[Column, Column]:
    """(outcome, n_items) of one parsed landed file.

    outcome is malformed, rate_limited, empty or ok; n_items counts the
    top-level response items (for transfer bundles, summed over items).
    """
    bundle_items = F.try_variant_get(v, "$", "array<variant>")
    object_items = F.filter(bundle_items, lambda it: is_object(it))
    bundle_rate_limited = F.exists(object_items, lambda it: rate_limited(vget(it, "$.payload")))
    bundle_n = F.aggregate(
        object_items, F.lit(0).cast("bigint"),
        lambda acc, it: acc + F.coalesce(_array_len(it, "$.payload.response"), F.lit(0)).cast("bigint"))
    keyed = _keyed_lineups(v)
    keyed_n = F.when(is_object(keyed), F.size(F.try_variant_get(keyed, "$", "map<string,variant>")))
    n_items = (
        F.when(v.isNull(), F.lit(None).cast("bigint"))
        .when(endpoint == TRANSFERS, F.when(is_array(v), bundle_n).otherwise(F.lit(0).cast("bigint")))
        .when(is_array(vget(v, "$.response")), _array_len(v, "$.response").cast("bigint"))
        .when(endpoint == LINEUPS, F.coalesce(keyed_n, F.lit(0)).cast("bigint"))
        .otherwise(F.lit(0).cast("bigint"))
    )
    limited = rate_limited(v) | ((endpoint == TRANSFERS) & F.coalesce(bundle_rate_limited, F.lit(False)))
    outcome = (
        F.when(v.isNull(), F.lit("malformed"))
        .when(limited, F.lit("rate_limited"))
        .when(n_items == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    return outcome, n_items


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Every landed file as ok, empty, rate_limited or malformed, with its response item count."""
    p = parsed(payloads)
    outcome, n_items = classify_column(F.col("endpoint"), F.col("v"))
    return p.select("path", "endpoint", outcome.alias("outcome"), n_items.alias("n_items"))


def with_outcome(payloads: DataFrame) -> DataFrame:
    """Landed files with outcome, n_items, parsed body ``v`` and the original columns kept."""
    keys = file_keys(F.col("path"))
    p = with_value(payloads).select(
        "*",
        keys["league_id"].alias("file_league_id"), keys["season"].alias("file_season"),
        keys["fixture_id"].alias("file_fixture_id"),
    )
    outcome, n_items = classify_column(F.col("endpoint"), F.col("v"))
    return p.withColumns({"outcome": outcome, "n_items": n_items})


QUARANTINED = ("malformed", "rate_limited")


def file_outcomes(payloads: DataFrame) -> DataFrame:
    """One small row per landed file: keys, landing time, outcome and item count, without the body."""
    return with_outcome(payloads).drop("v", "body")


def quarantine_with_bodies(payloads: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The quarantined files of ``outcomes`` with their bodies taken back from ``payloads``.

    Only failed paths are joined, so the bodies read again are those of the
    files that are kept for inspection, not the whole landing area.
    """
    failed = outcomes.where(F.col("outcome").isin(*QUARANTINED)).select("path", "outcome", "n_items")
    return payloads.select("path", "endpoint", "landed_at", "body").join(failed, "path", "inner").select(
        "path", "endpoint", "landed_at", "outcome", "n_items", "body")


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Files that must not be loaded, with their bodies, for inspection and replay."""
    return classified.where(F.col("outcome").isin(*QUARANTINED)).select(
        "path", "endpoint", "landed_at", "outcome", "n_items", "body")


def archive_path(endpoint: Column, path: Column, landed_at: Column) -> Column:
    """endpoint with '/' as '_', '/', the file name, '@', and the landing time yyyyMMdd'T'HHmmss."""
    return F.concat(
        F.replace(endpoint, F.lit("/"), F.lit("_")), F.lit("/"), file_name(path), F.lit("@"),
        F.date_format(landed_at, "yyyyMMdd'T'HHmmss"),
    )


def archive_raw_payloads(payloads: DataFrame) -> DataFrame:
    """Every landed file, failed ones included, keyed for replay; bodies unchanged."""
    c = with_outcome(payloads)
    return c.select(
        archive_path(F.col("endpoint"), F.col("path"), F.col("landed_at")).alias("archive_path"),
        "endpoint", "path", "landed_at", "outcome", "body")


def write_archive(payloads: DataFrame, target: str) -> DataFrame:
    """Write the archive partitioned by endpoint; rewriting the same files gives the same archive."""
    archived = archive_raw_payloads(payloads)
    (archived.withColumn("endpoint_part", F.replace(F.col("endpoint"), F.lit("/"), F.lit("_")))
     .write.mode("overwrite").partitionBy("endpoint_part").parquet(target))
    return archived
