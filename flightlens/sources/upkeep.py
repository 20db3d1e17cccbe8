"""Keeping the stored tables current: flight upsert, weather append, time repairs and schema drift.

The stored tables are Parquet folders partitioned by date.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlens.functions.numbering import number_sorted
from flightlens.functions.sketch import key_sketch, split_by_sketch
from flightlens.functions.times import floor_minutes_between
from flightlens.session import checkpoint_dir
from flightlens.sources.tables import FLIGHT_COLUMNS, FLIGHTS_SCHEMA, WEATHER_COLUMNS

FLIGHT_KEY = ["flight_number", "scheduled_departure"]
# On a key already stored: these keep their first value, even NULL ...
KEEP_FIRST = ["id", "airline", "origin", "destination", "scheduled_arrival", "aircraft_registration"]
# ... these take the latest value, even NULL ...
TAKE_LAST = ["actual_departure", "actual_arrival", "status", "delay_minutes", "fetched_at"]
# ... and the aircraft id takes the latest non-NULL value.
TAKE_LAST_PRESENT = ["aircraft_icao24"]

FLIGHT_TIME_COLUMNS = ["scheduled_departure", "actual_departure", "scheduled_arrival", "actual_arrival", "fetched_at"]
PARTITION_COLUMN = "part_date"
# Stored times before this instant were written as station-local clocks labelled UTC.
LOCAL_CLOCK_BEFORE = datetime(2026, 2, 9, tzinfo=timezone.utc)


def apply_order() -> Column:
    """Order in which feed records apply: landing time, poll, page offset, position in the page."""
    return F.struct("landed_at", "poll_id", "page_offset", "position")


def flight_updates(normalized_valid: DataFrame) -> DataFrame:
    """Feed rows ready to merge: stored columns (no id yet), fetch time = poll time, and apply order.

    Needs the normalized rows joined with their poll's ``landed_at``,
    ``polled_at`` and ``page_offset``.
    """
    return normalized_valid.select(
        F.lit(None).cast("long").alias("id"),
        *[c for c in FLIGHT_COLUMNS if c not in ("id", "fetched_at")],
        F.col("polled_at").alias("fetched_at"),
        apply_order().alias("_ord"),
    )


def merge_flights(current: DataFrame, updates: DataFrame, first_new_id: int) -> DataFrame:
    """Fold a batch of updates into the stored rows by ``(flight_number, scheduled_departure)``.

    The updates of one key become a single change first. It then changes every
    stored row of that key, or adds a row where there is none. A NULL departure
    time never matches, so each such update adds a row. New rows get ids from
    ``first_new_id`` upward in apply order. ``updates`` is read twice. Only stored rows
    that a sketch of the changed keys lets through are shuffled for the merge.
    """
    checkpoint_dir(current.sparkSession)
    first = [c for c in KEEP_FIRST if c != "id"]
    present = F.when(F.col("aircraft_icao24").isNotNull(), F.col("_ord"))
    changes = (
        updates.where(F.col("scheduled_departure").isNotNull())
        .groupBy(*FLIGHT_KEY)
        .agg(
            F.min_by(F.struct(*first), F.col("_ord")).alias("_first"),
            F.max_by(F.struct(*TAKE_LAST), F.col("_ord")).alias("_last"),
            F.max_by(F.col("aircraft_icao24"), present).alias("aircraft_icao24"),
            F.min("_ord").alias("_ord"),
        )
        .select(*FLIGHT_KEY, "_first.*", "_last.*", "aircraft_icao24", "_ord")
        .checkpoint()
    )

    def merged(c: str) -> Column:
        stored, change = F.col(f"stored.{c}"), F.col(f"change.{c}")
        if c in TAKE_LAST:
            return F.when(F.col("change._ord").isNotNull(), change).otherwise(stored).alias(c)
        return (F.coalesce(change, stored) if c in TAKE_LAST_PRESENT else stored).alias(c)

    possible, untouched = split_by_sketch(current, key_sketch(changes, FLIGHT_KEY), FLIGHT_KEY)
    kept = possible.alias("stored").join(
        changes.alias("change"), [F.col(f"stored.{c}") == F.col(f"change.{c}") for c in FLIGHT_KEY], "left")
    added = changes.join(possible.select(*FLIGHT_KEY), FLIGHT_KEY, "left_anti").unionByName(
        updates.where(F.col("scheduled_departure").isNull()).drop("id"))
    return kept.select(*[merged(c) for c in FLIGHT_COLUMNS]).unionByName(untouched.select(*FLIGHT_COLUMNS)).unionByName(
        with_new_ids(added, first_new_id).select(*FLIGHT_COLUMNS))


def with_new_ids(rows: DataFrame, first_new_id: int) -> DataFrame:
    """Give rows consecutive ids from ``first_new_id`` in apply order (parallel numbering)."""
    order = [F.col("_ord").asc(), F.col("flight_number").asc_nulls_last()]
    return number_sorted(rows, order, name="id").withColumn("id", F.col("id") + F.lit(int(first_new_id) - 1))


def next_id(table: DataFrame) -> int:
    """One past the largest stored id (1 for an empty table)."""
    top = table.agg(F.max("id")).first()[0]
    return int(top or 0) + 1


def new_weather_rows(readings: DataFrame, first_new_id: int) -> DataFrame:
    """Readings of good responses as stored rows.

    The id is the poll id offset past the highest stored id: unique because
    each poll gives one reading, and reproducible by a batch or a stream.
    """
    return readings.select(
        (F.col("poll_id") + F.lit(int(first_new_id) - 1)).cast("long").alias("id"),
        *[c for c in WEATHER_COLUMNS if c != "id"])


def retag_timestamps(table: DataFrame, columns: list[str] = FLIGHT_TIME_COLUMNS) -> DataFrame:
    """Zone-less wall clocks become the UTC instants with the same clock, whatever the session zone.

    Wall-clock arithmetic against the epoch's wall clock avoids any session
    zone; NULL stays NULL.
    """
    out = table
    for c in columns:
        micros = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', CAST(`{c}` AS TIMESTAMP_NTZ))")
        out = out.withColumn(c, F.timestamp_micros(micros))
    return out


def read_conformed(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read flight files of several schema generations under the current schema; missing columns are NULL."""
    return spark.read.schema(FLIGHTS_SCHEMA).parquet(*paths).select(*FLIGHT_COLUMNS)


def airport_zones(records: DataFrame, zone_names: list[str]) -> DataFrame:
    """Per airport code, the valid IANA zone the feed names most often (ties to the lowest name)."""
    pairs = records.select(F.explode(F.array(
        F.struct(F.col("dep_iata").alias("code"), F.col("dep_timezone").alias("zone")),
        F.struct(F.col("arr_iata").alias("code"), F.col("arr_timezone").alias("zone")),
    )).alias("p")).select("p.*").where(F.col("code").isNotNull() & F.col("zone").isin(*zone_names))
    counts = pairs.groupBy("code", "zone").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("code").agg(F.min_by("zone", F.struct((-F.col("n")).alias("n"), F.col("zone"))).alias("zone"))


def backfill_timezones(flights: DataFrame, zones: DataFrame, before: datetime = LOCAL_CLOCK_BEFORE) -> DataFrame:
    """Repair history stored as local clocks labelled UTC, each time in its own airport's zone.

    Departure times use the origin's zone, arrival times the destination's.
    A time whose airport has no zone stays; ``repaired`` is false when either
    airport lacks a zone, and NULL for rows not due for repair. All other
    columns of ``flights`` are carried along.
    """
    oz = zones.select(F.col("code").alias("_oc"), F.col("zone").alias("_oz"))
    dz = zones.select(F.col("code").alias("_dc"), F.col("zone").alias("_dz"))
    joined = (
        flights.join(oz, flights["origin"] == oz["_oc"], "left")
        .join(dz, flights["destination"] == dz["_dc"], "left")
    )
    due = F.coalesce(F.col("scheduled_departure") < F.lit(before).cast("timestamp"), F.lit(False))

    def fix(c: str, zone: str) -> Column:
        local = F.to_utc_timestamp(F.col(c), F.coalesce(F.col(zone), F.lit("UTC")))
        return F.when(due & F.col(zone).isNotNull(), local).otherwise(F.col(c))

    fixed = joined.withColumns({
        "scheduled_departure": fix("scheduled_departure", "_oz"),
        "actual_departure": fix("actual_departure", "_oz"),
        "scheduled_arrival": fix("scheduled_arrival", "_dz"),
        "actual_arrival": fix("actual_arrival", "_dz"),
        "repaired": F.when(due, F.col("_oz").isNotNull() & F.col("_dz").isNotNull()),
        "_due": due,
    })
    delay = floor_minutes_between(F.col("scheduled_departure"), F.col("actual_departure"))
    return fixed.withColumn(
        "delay_minutes", F.when(F.col("_due"), delay).otherwise(F.col("delay_minutes"))
    ).select(*flights.columns, "repaired")


def with_partition(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumn(PARTITION_COLUMN, F.to_date(F.col(time_col)))


def _by_partition(df: DataFrame, time_col: str) -> DataFrame:
    """Rows grouped into tasks by date; Spark splits dates that are too large for one task."""
    return with_partition(df, time_col).hint("rebalance", F.col(PARTITION_COLUMN))


def write_partitioned(df: DataFrame, path: str, time_col: str, mode: str = "overwrite") -> None:
    """Write a table partitioned by the date of ``time_col`` (NULL dates in their own partition)."""
    _by_partition(df, time_col).write.mode(mode).partitionBy(PARTITION_COLUMN).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a date-partitioned table under its schema (an empty table reads as no rows)."""
    stored = T.StructType(schema.fields + [T.StructField(PARTITION_COLUMN, T.DateType())])
    return spark.read.schema(stored).parquet(path).select(*[f.name for f in schema.fields])
