"""File sinks and sources: the dashboard CSV and JSON Lines read models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from touchline.functions.dates import iso_utc_text, valid_date

CSV_COLUMNS = [
    "season", "transfer_period", "transfer_date", "transfer_month", "transfer_week", "transfer_day_of_week",
    "player_id", "player_name", "from_team_id", "from_team_name", "to_team_id", "to_team_name",
    "transfer_type", "movement_direction", "fee_amount_numeric", "fee_amount",
]

# The dialect of a plain spreadsheet CSV: quotes only when needed, doubled inner quotes,
# CRLF line ends, NULL as an empty field, white space kept as it is.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "lineSep": "\r\n",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_transfers_csv(flat: DataFrame, target: str) -> str:
    """Write the flat transfer rows as one CSV file with a header, sorted for the dashboard.

    Rows are ordered by season, player, origin and destination name, then
    every other column (NULL first). One file is the interchange format the
    dashboard reads, so one task must write it; the sort itself runs in
    parallel and is checkpointed first (partitions keep their range order), so
    that task only streams rows that are already in order.
    """
    order = [F.col(c).asc_nulls_first() for c in
             ["season", "player_name", "from_team_name", "to_team_name"]
             + [c for c in CSV_COLUMNS if c not in ("season", "player_name", "from_team_name", "to_team_name")]]
    ordered = flat.select(*CSV_COLUMNS).orderBy(*order).checkpoint(eager=True)
    ordered.coalesce(1).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(target)
    return target


def scan_transfers_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the exported transfer CSV back into typed columns, as the dashboard does.

    Every cell is trimmed; empty cells are NULL; ids and fees are integers,
    season an int and the date a date (NULL when invalid).
    """
    raw = spark.read.options(header="true", quote='"', escape='"', multiLine="true").schema(
        ", ".join(f"{c} string" for c in CSV_COLUMNS)).csv(path)

    def cell(c: str):
        t = F.trim(F.col(c))
        return F.when(t != "", t)

    ints = {"player_id", "from_team_id", "to_team_id", "fee_amount_numeric"}
    cols = []
    for c in CSV_COLUMNS:
        if c == "season":
            cols.append(cell(c).try_cast("int").alias(c))
        elif c == "transfer_date":
            cols.append(valid_date(cell(c)).alias(c))
        elif c in ints:
            cols.append(cell(c).try_cast("bigint").alias(c))
        else:
            cols.append(cell(c).alias(c))
    return raw.select(*cols)


def write_json_lines(df: DataFrame, target: str) -> None:
    """Write a read model as JSON Lines with explicit nulls and timestamps as ISO-8601 UTC text.

    The folder is replaced as a whole, so readers never see two versions mixed.
    """
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (TimestampNTZType, TimestampType)):
            cols.append(iso_utc_text(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, DateType):
            cols.append(F.date_format(F.col(f.name), "yyyy-MM-dd").alias(f.name))
        else:
            cols.append(F.col(f.name))
    df.select(*cols).write.mode("overwrite").option("ignoreNullFields", "false").json(target)
