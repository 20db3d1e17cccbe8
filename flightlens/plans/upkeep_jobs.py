"""Jobs that update stored tables: flight upsert, weather append, zone backfill, retagging and schema drift.

Each job writes its results under a folder it is given, by default a new folder
under the shared checkpoint folder, and returns the resulting table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions.times import known_zone_names
from flightlens.session import ensure_utc, scratch_path
from flightlens.sources import feeds as fd
from flightlens.sources import upkeep as up
from flightlens.operators.airports import register_airports
from flightlens.sources.tables import FLIGHT_COLUMNS, FLIGHTS_SCHEMA, WEATHER_COLUMNS, WEATHER_SCHEMA, load_table
from flightlens.streaming.tables import write_records


def upsert_flights(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Merge every flight poll record into the stored flights; returns the whole table.

    Writes the merged flights and the airports with stubs for unseen codes, and
    beside them rejected rows with reasons and failed responses.
    """
    ensure_utc(spark)
    root = output_root or scratch_path(spark, "tables")
    polls, flights = load_table(spark, data_dir, "flight_polls"), load_table(spark, data_dir, "flights")
    fd.flight_poll_errors(polls).write.mode("overwrite").parquet(f"{root}/poll_errors")
    records = write_records(polls, f"{root}/flight_records", known_zone_names(spark))
    records.where(~F.col("valid")).write.mode("overwrite").parquet(f"{root}/flight_rejects")
    valid = records.where(F.col("valid"))
    register_airports(load_table(spark, data_dir, "airports"), valid).write.mode("overwrite").parquet(
        f"{root}/airports")
    merged = up.merge_flights(flights, up.flight_updates(valid), up.next_id(flights))
    up.write_partitioned(merged, f"{root}/flights", "scheduled_departure")
    return up.read_partitioned(spark, f"{root}/flights", FLIGHTS_SCHEMA)


def append_weather(spark: SparkSession, data_dir: str, table: str | None = None,
                   output_root: str | None = None) -> DataFrame:
    """Append one reading per distinct good weather response; returns the whole weather table.

    ``table`` is the weather table to append to. Without it the data folder's table
    is left alone, and the new readings go to a folder of their own and are
    returned together with it. Failed responses are written to
    ``weather_poll_errors`` with airport and reason.
    """
    ensure_utc(spark)
    root = output_root or scratch_path(spark, "tables")
    target = table or f"{root}/weather_snapshots"
    read = lambda path: spark.read.schema(WEATHER_SCHEMA).parquet(path).select(*WEATHER_COLUMNS)
    stored = read(table) if table else load_table(spark, data_dir, "weather_snapshots")
    polls = load_table(spark, data_dir, "weather_polls")
    fd.weather_poll_errors(polls).write.mode("append").parquet(f"{root}/weather_poll_errors")
    up.new_weather_rows(fd.normalize_weather(polls), up.next_id(stored)).write.mode("append").parquet(target)
    return read(target) if table else stored.unionByName(read(target))


def backfill_timezones(spark: SparkSession, data_dir: str, before: datetime = up.LOCAL_CLOCK_BEFORE,
                       output_root: str | None = None) -> DataFrame:
    """Repair early history stored as local clocks; writes the repaired table and the unrepaired rows."""
    ensure_utc(spark)
    records = fd.read_flight_feed(load_table(spark, data_dir, "flight_polls"))
    zones = up.airport_zones(records, known_zone_names(spark))
    root = output_root or scratch_path(spark, "tables")
    repaired = up.backfill_timezones(load_table(spark, data_dir, "flights"), zones, before)
    up.write_partitioned(repaired, f"{root}/flights_repaired", "scheduled_departure")
    out = up.read_partitioned(spark, f"{root}/flights_repaired", repaired.schema)
    out.where(F.col("repaired") == F.lit(False)).select("id", "origin", "destination").write.mode(
        "overwrite").parquet(f"{root}/flights_unrepaired")
    return out.select("id", "scheduled_departure", "actual_departure", "scheduled_arrival", "actual_arrival",
                      "delay_minutes", "repaired")


def retag_flights(spark: SparkSession, wall_clock_flights: DataFrame, output_path: str | None = None) -> DataFrame:
    """Retag zone-less flight times as UTC instants and write the retagged table."""
    ensure_utc(spark)
    path = output_path or scratch_path(spark, "flights_retagged")
    up.retag_timestamps(wall_clock_flights).select(*FLIGHT_COLUMNS).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*FLIGHT_COLUMNS)


def conformed_flights(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Flights from files of older and newer schema generations, read under the current schema."""
    ensure_utc(spark)
    return up.read_conformed(spark, paths)
