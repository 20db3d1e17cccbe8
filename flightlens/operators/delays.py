"""Departure delays: plausibility classes and the delay distribution summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.times import floor_minutes_between
from flightlens.operators.codeshares import PHYSICAL_KEY, collapse_codeshares, distinct_physical
from flightlens.operators.weather import attach_nearest_weather

# Plausible departure delay in minutes, inclusive; outside it a delay is a data error.
PLAUSIBLE_LOW = -60
PLAUSIBLE_HIGH = 720
# A flight leaving more than this many minutes late counts as delayed.
DELAYED_AFTER_MINUTES = 15

# A distribution needs more than this many plausible physical flights.
MIN_ROWS_FOR_STATS = 5


def delay_class(delay: Column, lo: int = PLAUSIBLE_LOW, hi: int = PLAUSIBLE_HIGH) -> Column:
    return (
        F.when(delay.isNull(), F.lit("missing"))
        .when(delay.between(lo, hi), F.lit("plausible"))
        .otherwise(F.lit("anomalous"))
    )


def flag_implausible_delays(flights: DataFrame, lo: int = PLAUSIBLE_LOW, hi: int = PLAUSIBLE_HIGH) -> DataFrame:
    """Each physical flight's delay as missing, plausible or anomalous."""
    return distinct_physical(flights).select(
        *PHYSICAL_KEY, "delay_minutes", delay_class(F.col("delay_minutes"), lo, hi).alias("delay_class"))


def round_half_even_ratio(total: Column, count: Column, places: int = 2) -> Column:
    """``total / count`` rounded half-to-even to ``places`` decimals, with exact integer arithmetic.

    Dividing first would round twice; here the quotient and remainder decide.
    """
    scale = 10 ** places
    scaled = total.cast("long") * F.lit(scale)
    n = count.cast("long")
    r = F.pmod(scaled, n)
    # (scaled - r) is an exact multiple of n; the double quotient is only rounded to it.
    q = F.round((scaled - r) / n).cast("long")
    up = F.when(r * 2 > n, F.lit(1)).when((r * 2 == n) & (F.pmod(q, F.lit(2)) == 1), F.lit(1)).otherwise(F.lit(0))
    return ((q + up).cast("double") / F.lit(float(scale)))


SUMMARY_COUNTS = [
    "physical_flights_total", "physical_flights_with_delay_data", "physical_flights_excluded_anomalous", "count",
]


def summarize_delays(
    physical: DataFrame,
    by: list[str],
    lo: int = PLAUSIBLE_LOW,
    hi: int = PLAUSIBLE_HIGH,
    min_rows: int = MIN_ROWS_FOR_STATS,
) -> DataFrame:
    """Delay distribution of physical flights for each value of the ``by`` columns.

    Counts cover all flights, the statistics only those with a plausible delay,
    and they are NULL unless there are more than ``min_rows``. The state of a
    group is tiny: counts, a sum, and the exact percentile's value histogram,
    bounded by the plausible range (781 values).
    """
    d = F.col("delay_minutes")
    plausible = d.between(lo, hi)
    kept = F.when(plausible, d)
    agg = physical.groupBy(*by).agg(
        F.count(F.lit(1)).alias("physical_flights_total"),
        F.count(d).alias("physical_flights_with_delay_data"),
        F.count_if(d.isNotNull() & ~plausible).alias("physical_flights_excluded_anomalous"),
        F.count_if(plausible).alias("count"),
        F.count_if(kept > DELAYED_AFTER_MINUTES).alias("delayed"),
        F.sum(kept.cast("long")).alias("_sum"),
        F.min(kept).alias("_min"),
        F.max(kept).alias("_max"),
        F.percentile(kept, [0.25, 0.5, 0.75]).alias("_q"),
    )
    stat = lambda c: F.when(F.col("count") > F.lit(min_rows), c)
    return agg.select(
        *by,
        *SUMMARY_COUNTS,
        "delayed",
        stat(round_half_even_ratio(F.col("_sum"), F.col("count"))).alias("mean_minutes"),
        stat(F.col("_min")).cast("int").alias("min_minutes"),
        stat(F.col("_q")[0]).cast("double").alias("p25_minutes"),
        stat(F.col("_q")[1]).cast("double").alias("median_minutes"),
        stat(F.col("_q")[2]).cast("double").alias("p75_minutes"),
        stat(F.col("_max")).cast("int").alias("max_minutes"),
    )


def delay_stats(
    flights: DataFrame,
    lo: int = PLAUSIBLE_LOW,
    hi: int = PLAUSIBLE_HIGH,
    min_rows: int = MIN_ROWS_FOR_STATS,
) -> DataFrame:
    """One-row summary of how late physical flights leave, each counted once."""
    summary = summarize_delays(distinct_physical(flights), [], lo, hi, min_rows)
    excluded = F.col("physical_flights_excluded_anomalous")
    anomaly_message = F.when(
        excluded > 0,
        F.format_string(
            f"%d physical flight(s) excluded as anomalous (delay outside {lo} to {hi} minutes).", excluded),
    )
    scarce_message = F.format_string(
        "Not enough plausible delay data yet for a meaningful distribution "
        f"(%d physical flights within plausible bounds; need more than {min_rows}). "
        "Revisit after more ingestion.",
        F.col("count"),
    )
    message = F.when(F.col("count") > min_rows, anomaly_message).otherwise(scarce_message)
    return summary.drop("delayed").withColumn("message", message)


def delay_by_weather(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Delays by the weather condition at the origin, read nearest to the scheduled departure.

    Flights without a reading, or with one that has no condition, share the NULL row.
    """
    read = attach_nearest_weather(distinct_physical(flights), weather, values=["condition_code"])
    return summarize_delays(read, ["condition_code"])


def delay_by_airline_route(flights: DataFrame) -> DataFrame:
    """Delays by operating airline and directed route, however few the flights."""
    physical = collapse_codeshares(flights)
    return summarize_delays(physical, ["airline_primary", "origin", "destination"], min_rows=0)


def departure_delay(flights: DataFrame) -> DataFrame:
    """Each stored flight's departure delay recomputed from its times, beside the stored value."""
    recomputed = floor_minutes_between(F.col("scheduled_departure"), F.col("actual_departure"))
    return flights.select(
        "id",
        recomputed.alias("delay_minutes"),
        F.col("delay_minutes").alias("stored_delay_minutes"),
        recomputed.eqNullSafe(F.col("delay_minutes")).alias("matches"),
    )
