"""Listings of stored rows: flights, a flight by id, recent rows, airports and the status mix.

Every limited listing is a top-k (``TakeOrderedAndProject``): each task keeps
its own best ``k`` rows and only those reach the final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.functions.numbering import number_small
from flightlens.sources.tables import AIRPORT_COLUMNS, FLIGHT_COLUMNS


def _check_limit(limit: int) -> int:
    if not 1 <= int(limit) <= 500:
        raise ValueError("limit must be between 1 and 500")
    return int(limit)


def list_flights(
    flights: DataFrame, origin: str | None = None, status: str | None = None, limit: int = 50,
) -> DataFrame:
    """Raw flight rows, newest scheduled departure first, optionally by origin and status."""
    limit = _check_limit(limit)
    rows = flights
    if origin:
        if len(origin) != 3:
            raise ValueError("origin must be a 3-letter airport code")
        rows = rows.where(F.col("origin") == origin.upper())
    if status:
        rows = rows.where(F.col("status") == status)
    order = [F.col("scheduled_departure").desc_nulls_last(), F.col("id").asc()]
    top = rows.orderBy(*order).limit(limit)
    return number_small(top, order).select(F.col("position").cast("int"), *FLIGHT_COLUMNS)


def get_flight(flights: DataFrame, flight_id: int) -> DataFrame:
    """The flight row with this id, or no rows."""
    return flights.where(F.col("id") == F.lit(int(flight_id))).select(*FLIGHT_COLUMNS)


def recent_flights(flights: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most recently fetched flight rows (NULL fetch times first), by id on ties."""
    order = [F.col("fetched_at").desc_nulls_first(), F.col("id").asc()]
    top = flights.orderBy(*order).limit(int(n))
    return number_small(top, order).select(
        F.col("position").cast("int"), "id", "flight_number", "origin", "destination", "status",
        "scheduled_departure", "delay_minutes")


def recent_weather(weather: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` latest weather readings across all airports (NULL times first), by id on ties."""
    order = [F.col("recorded_at").desc_nulls_first(), F.col("id").asc()]
    top = weather.orderBy(*order).limit(int(n))
    return number_small(top, order).select(
        F.col("position").cast("int"), "id", "airport_code", "recorded_at", "temperature_c", "condition_code")


def recent_weather_per_airport(weather: DataFrame) -> DataFrame:
    """Each airport's latest reading: non-NULL times preferred, then latest, then lowest id.

    A grouped ``max_by`` with map-side partial aggregation, so the hub's larger
    share of readings is reduced in every task before the shuffle.
    """
    order = F.struct(
        F.col("recorded_at").isNotNull().alias("has_time"),
        F.col("recorded_at"),
        (-F.col("id")).alias("neg_id"),
    )
    latest = F.max_by(F.struct("id", "recorded_at", "temperature_c", "condition_code"), order)
    return weather.groupBy("airport_code").agg(latest.alias("_r")).select(
        "airport_code", "_r.id", "_r.recorded_at", "_r.temperature_c", "_r.condition_code")


def list_airports(airports: DataFrame) -> DataFrame:
    """Every airport row, by code."""
    return number_small(airports.select(*AIRPORT_COLUMNS), [F.col("code").asc()]).withColumn(
        "position", F.col("position").cast("int"))


def status_mix(flights: DataFrame) -> DataFrame:
    """Raw rows per status (NULL is a group), largest first."""
    counts = flights.groupBy("status").agg(F.count(F.lit(1)).alias("count"))
    out = number_small(counts, [F.col("count").desc(), F.col("status").asc_nulls_last()])
    return out.select("status", "count", F.col("position").cast("int"))
