"""As-of join of physical flights to weather readings at their origin.

Spark has no as-of join, so flights and readings of an airport are merged into one
time line, cut into buckets as wide as the tolerance. Within a bucket a window gives
each flight the last reading before it and the first one after it. The last reading of
a bucket is carried over to the next one, and the first to the one before, so no flight
misses a reading beyond the edge. Flights are shuffled once. The airport-and-bucket key
spreads the hub's large share of rows over many tasks, however long the history.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.operators.codeshares import PHYSICAL_KEY

WEATHER_TOLERANCE = timedelta(hours=3)
WEATHER_VALUES = ["temperature_c", "wind_speed_ms", "visibility_m", "precipitation_mm"]


def attach_nearest_weather(
    flights: DataFrame,
    weather: DataFrame,
    tolerance: timedelta = WEATHER_TOLERANCE,
    direction: str = "nearest",
    time_col: str = "scheduled_departure",
    airport_col: str = "origin",
    values: list[str] = WEATHER_VALUES,
) -> DataFrame:
    """Every row of ``flights`` plus ``weather_id`` and the ``values`` of its chosen reading.

    ``nearest``: the reading with the smallest absolute gap within the
    tolerance either side (inclusive), ties to the earlier reading, then the
    lower id. ``backward``: the latest reading at or before the time and no
    more than the tolerance before it, ties to the lower id. No candidate, a
    NULL airport or a NULL time gives NULLs; every row of ``flights`` is kept,
    repeated ones too. Readings without an id, airport or time are left out.
    """
    if direction not in ("nearest", "backward"):
        raise ValueError("direction must be 'nearest' or 'backward'")
    width = int(tolerance.total_seconds() * 1_000_000)
    if width <= 0:
        raise ValueError("tolerance must be positive")
    at, place = F.unix_micros(F.col(time_col)), F.col(airport_col)
    # Flights that can match nothing get scattered buckets, so that they don't all meet in one task.
    scattered = -1 - F.pmod(F.xxhash64(*flights.columns), F.lit(1024))
    bucket = F.when(place.isNotNull() & at.isNotNull(), F.floor(at / F.lit(width))).otherwise(scattered)
    probing = flights.select(place.alias("airport"), bucket.alias("bucket"), at.alias("at"), F.struct("*").alias("flight"))

    # Of readings at the same time the lower id wins, seen from either side.
    taken = F.unix_micros(F.col("recorded_at"))
    found = F.struct(F.col("id").alias("weather_id"), *values)
    readings = weather.dropna(subset=["id", "airport_code", "recorded_at"]).select(
        F.col("airport_code").alias("airport"), F.floor(taken / F.lit(width)).alias("bucket"), taken.alias("at"),
        F.struct(taken.alias("at"), (-F.col("id")).alias("order"), found.alias("found")).alias("earlier"),
        F.struct(taken.alias("at"), F.col("id").alias("order"), found.alias("found")).alias("later"))
    ends = readings.groupBy("airport", "bucket").agg(F.max("earlier").alias("earlier"), F.min("later").alias("later"))
    carried = ends.select("airport", (F.col("bucket") + 1).alias("bucket"), F.col("earlier.at").alias("at"), "earlier")
    line = probing.unionByName(readings, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    if direction == "nearest":
        back = ends.select("airport", (F.col("bucket") - 1).alias("bucket"), F.col("later.at").alias("at"), "later")
        line = line.unionByName(back, allowMissingColumns=True)

    # Ranges by time take in readings at the flight's own time.
    so_far = Window.partitionBy("airport", "bucket").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    line = line.withColumn("before", F.max("earlier").over(so_far.orderBy("at")))
    before = F.when(F.col("at") - F.col("before.at") <= width, F.col("before"))
    pick = before["found"]
    if direction == "nearest":
        line = line.withColumn("after", F.min("later").over(so_far.orderBy(F.desc("at"))))
        after = F.when(F.col("after.at") - F.col("at") <= width, F.col("after"))
        closer = after["at"] - F.col("at") < F.col("at") - before["at"]
        pick = F.when(closer | before.isNull(), after["found"]).otherwise(before["found"])
    picked = line.where(F.col("flight").isNotNull()).select("flight", pick.alias("reading"))
    return picked.select("flight.*", "reading.*")


def nearest_weather(
    physical: DataFrame, weather: DataFrame, tolerance: timedelta = WEATHER_TOLERANCE, direction: str = "nearest",
) -> DataFrame:
    """Each physical flight's chosen origin reading: key, ``weather_id`` and four values."""
    left = physical.select(*PHYSICAL_KEY)
    return attach_nearest_weather(left, weather, tolerance, direction).select(
        *PHYSICAL_KEY, "weather_id", *WEATHER_VALUES)
