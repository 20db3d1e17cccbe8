"""Data checks over the stored tables: key violations, counts, status mix, freshness and coverage."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions.text import blank_to_null
from flightlens.session import in_utc


STORED_TABLES = ["airports", "flights", "weather_snapshots", "predictions", "cascade_links"]

# Flight data younger than this is fresh enough to skip a start-up poll.
FRESH_WINDOW = timedelta(hours=20)


def _key_violations(rule: str, df: DataFrame, key: list[str]) -> DataFrame:
    """Key values held by more than one row (a NULL key value always counts), and their rows."""
    has_null = F.lit(False)
    for k in key:
        has_null = has_null | F.col(k).isNull()
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.max(has_null).alias("null_key"))
    bad = per_key.where((F.col("n") > 1) | F.col("null_key"))
    return bad.agg(F.count(F.lit(1)).alias("bad_keys"), F.sum("n").alias("bad_rows")).select(
        F.lit(rule).alias("rule"), F.col("bad_keys").cast("long"),
        F.coalesce(F.col("bad_rows"), F.lit(0)).cast("long").alias("bad_rows"))


def _dangling(rule: str, df: DataFrame, column: str, codes: DataFrame) -> DataFrame:
    """Distinct non-NULL values with no airport row, and the rows holding them."""
    per_value = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    missing = per_value.join(codes, per_value[column] == codes["_code"], "left_anti")
    return missing.agg(F.count(F.lit(1)).alias("bad_keys"), F.sum("n").alias("bad_rows")).select(
        F.lit(rule).alias("rule"), F.col("bad_keys").cast("long"),
        F.coalesce(F.col("bad_rows"), F.lit(0)).cast("long").alias("bad_rows"))


def check_keys(airports: DataFrame, flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Seven rows: violations of each primary, unique and foreign key of the stored tables.

    Foreign-key values are counted per distinct value first, so the anti join
    against the airport codes sees one row per code, not one per flight.
    """
    codes = airports.select(F.col("code").alias("_code")).where(F.col("_code").isNotNull())
    unique_rows = flights.where(F.col("flight_number").isNotNull() & F.col("scheduled_departure").isNotNull())
    parts = [
        _key_violations("airports_pk", airports, ["code"]),
        _key_violations("flights_pk", flights, ["id"]),
        _key_violations("weather_pk", weather, ["id"]),
        _key_violations("flights_unique", unique_rows, ["flight_number", "scheduled_departure"]),
        _dangling("flights_origin_fk", flights, "origin", codes),
        _dangling("flights_destination_fk", flights, "destination", codes),
        _dangling("weather_airport_fk", weather, "airport_code", codes),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_counts(spark: SparkSession, tables: dict[str, DataFrame | None]) -> DataFrame:
    """Row counts of the five stored tables, 0 for a table that does not exist.

    Each count is a global aggregate; Spark answers it from Parquet footers
    where it can, without reading column data.
    """
    parts = []
    for name in STORED_TABLES:
        df = tables.get(name)
        if df is None:
            parts.append(spark.createDataFrame([(name, 0)], "table_name string, row_count bigint"))
        else:
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), F.col("row_count").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def verify_data(spark: SparkSession, tables: dict[str, DataFrame | None]) -> DataFrame:
    """The routine data check: table counts, flight status mix and unnamed airport codes."""
    counts = table_counts(spark, tables).select(
        F.lit("count").alias("check"), F.col("table_name").alias("item"), F.col("row_count").alias("value"))
    statuses = tables["flights"].groupBy("status").agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("status").alias("check"), F.col("status").alias("item"), F.col("value").cast("long"))
    stubs = tables["airports"].where(F.col("name").isNull()).select(
        F.lit("stub").alias("check"), F.col("code").alias("item"), F.lit(1).cast("long").alias("value"))
    return counts.unionByName(statuses).unionByName(stubs)


def data_freshness(flights: DataFrame, as_of: datetime, window: timedelta = FRESH_WINDOW) -> DataFrame:
    """Latest fetch time, its age at ``as_of`` in seconds, and whether it is within the window."""
    latest = flights.agg(F.max("fetched_at").alias("latest_fetched_at"))
    age = (F.unix_micros(F.lit(in_utc(as_of)).cast("timestamp")) - F.unix_micros(F.col("latest_fetched_at"))) / F.lit(1e6)
    return latest.select(
        "latest_fetched_at",
        age.alias("age_seconds"),
        F.coalesce(age < F.lit(window.total_seconds()), F.lit(False)).alias("fresh"),
    )


def aircraft_coverage(flights: DataFrame) -> DataFrame:
    """All rows, rows carrying an aircraft id, and distinct aircraft (exact)."""
    return flights.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count("aircraft_icao24").alias("rows_with_aircraft"),
        F.count_distinct("aircraft_icao24").alias("distinct_aircraft"),
    ).select(*[F.col(c).cast("long") for c in ["total_rows", "rows_with_aircraft", "distinct_aircraft"]])


FEED_FIELDS = ["flight_number", "airline", "origin", "destination", "scheduled_departure", "actual_departure",
               "scheduled_arrival", "actual_arrival", "aircraft_registration", "aircraft_icao24", "status"]


def missing_data(polls: DataFrame, normalized: DataFrame) -> DataFrame:
    """How much of each field the flight feed lacks, day by day, beside that day's failed polls.

    Fields missing on a day with failed polls point to the feed; without, to the code that
    reads it. ``normalized`` are the records of ``polls`` with their ``polled_at``. Blank text
    and the number ``UNKNOWN`` count as missing. Every day with a response has a row for
    each field, also if it brought no records.
    """
    day = F.to_date("polled_at").alias("poll_date")
    texts = {name for name, kind in normalized.dtypes if kind == "string"}

    def missing(name: str) -> Column:
        value = blank_to_null(F.col(name)) if name in texts else F.col(name)
        return value.isNull() | (value == "UNKNOWN" if name == "flight_number" else F.lit(False))

    counted = [F.count_if(missing(name)).alias(name) for name in FEED_FIELDS]
    records = normalized.groupBy(day).agg(F.count(F.lit(1)).alias("records"), *counted)
    failed = F.count_distinct(F.when(F.col("error").isNotNull(), F.col("poll_id"))).alias("failed_polls")
    days = polls.groupBy(day).agg(failed).join(records, "poll_date", "left").na.fill(0)
    fields = F.explode(F.array(*[F.struct(F.lit(n).alias("field"), F.col(n).alias("missing")) for n in FEED_FIELDS]))
    return days.select("poll_date", fields.alias("of"), "records", "failed_polls").select(
        "poll_date", "of.field", "records", "of.missing", "failed_polls")
