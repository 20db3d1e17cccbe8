"""Codeshare collapse: one row per physical departure.

A departure sold under several flight numbers is stored once per number. The
rows share the physical key ``(scheduled_departure, actual_departure, origin,
destination)``; NULL key parts group together. Each collapse is one hash
aggregate on the key, with map-side partial aggregation, so a departure's
codeshares meet in one task no matter how many files they came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.functions.numbering import number_small
from flightlens.functions.text import blank_to_null

PHYSICAL_KEY = ["scheduled_departure", "actual_departure", "origin", "destination"]

# Columns the collapsed listing takes from the primary (alphabetically first) number.
PRIMARY_COLUMNS = [
    ("airline", "airline_primary"),
    ("scheduled_arrival", "scheduled_arrival"),
    ("actual_arrival", "actual_arrival"),
    ("status", "status"),
    ("delay_minutes", "delay_minutes"),
    ("aircraft_registration", "aircraft_registration"),
    ("aircraft_icao24", "aircraft_icao24"),
]


def _primary_order() -> F.Column:
    """Order of rows inside a physical flight: flight number in binary order, then id."""
    return F.struct(F.col("flight_number"), F.col("id"))


def collapse_codeshares(flights: DataFrame) -> DataFrame:
    """All physical flights: sorted numbers, their count and the primary row's details.

    The details come from the row with the lowest flight number (lowest id on a
    tie), NULLs included and never filled from partner rows.
    """
    primary = F.min_by(
        F.struct(*[F.col(src).alias(dst) for src, dst in PRIMARY_COLUMNS], F.col("id").alias("primary_id")),
        _primary_order(),
    )
    return (
        flights.groupBy(*PHYSICAL_KEY)
        .agg(
            F.array_join(F.sort_array(F.collect_list("flight_number")), ", ").alias("flight_numbers"),
            F.count(F.lit(1)).alias("num_codeshares"),
            primary.alias("_primary"),
        )
        .select(*PHYSICAL_KEY, "flight_numbers", "num_codeshares", "_primary.*")
    )


def newest_first() -> list[F.Column]:
    """Latest scheduled departure first (NULL last), then route and actual departure."""
    return [
        F.col("scheduled_departure").desc_nulls_last(),
        F.col("origin").asc_nulls_last(),
        F.col("destination").asc_nulls_last(),
        F.col("actual_departure").asc_nulls_last(),
    ]


def physical_flights(
    flights: DataFrame,
    origin: str | None = None,
    destination: str | None = None,
    limit: int = 50,
) -> DataFrame:
    """Newest physical flights, optionally on one route, numbered by position.

    Route codes are upper-cased and compared exactly; the filter is applied to
    raw rows before grouping, so it reaches the Parquet scan.
    """
    if not 1 <= int(limit) <= 500:
        raise ValueError("limit must be between 1 and 500")
    rows = flights
    if origin:
        rows = rows.where(F.col("origin") == origin.upper())
    if destination:
        rows = rows.where(F.col("destination") == destination.upper())
    top = collapse_codeshares(rows).orderBy(*newest_first()).limit(int(limit))
    out = number_small(top, newest_first())
    return out.select(
        F.col("position").cast("int"), *PHYSICAL_KEY, "flight_numbers", "num_codeshares",
        *[dst for _, dst in PRIMARY_COLUMNS],
    )


def distinct_physical(flights: DataFrame) -> DataFrame:
    """One row per physical key with its lowest flight number and that row's delay, even if NULL."""
    pick = F.min_by(F.struct("flight_number", "delay_minutes"), _primary_order())
    return (
        flights.groupBy(*PHYSICAL_KEY)
        .agg(pick.alias("_p"))
        .select(*PHYSICAL_KEY, "_p.flight_number", "_p.delay_minutes")
    )


def physical_flights_coalesced(flights: DataFrame, with_flight_id: bool = False) -> DataFrame:
    """Physical flights for modelling: per column, the first non-NULL value in flight-number order.

    With ``with_flight_id``, also the id of the primary row (lowest flight
    number, then id), which names the physical flight in predictions, and its aircraft.
    """

    def first_present(column: str) -> F.Column:
        return F.min_by(F.col(column), F.when(F.col(column).isNotNull(), _primary_order()))

    flight_id = F.min_by(F.col("id"), _primary_order()).alias("flight_id")
    extra = [flight_id, first_present("aircraft_icao24").alias("aircraft_icao24")] if with_flight_id else []
    return flights.groupBy(*PHYSICAL_KEY).agg(
        first_present("airline").alias("airline_primary"),
        first_present("scheduled_arrival").alias("scheduled_arrival"),
        first_present("status").alias("status"),
        first_present("delay_minutes").alias("delay_minutes"),
        *extra,
    )


def codeshare_partners(polls: DataFrame) -> DataFrame:
    """Which airlines sell seats on whose flights, and how many flights of its own each seller has.

    A seller without own flights in the feed may be a partner that was misread. A flight is
    its number and date, however many polls report it. Case and white space around codes
    don't matter; records without a code, number or date that they need are left out.
    """
    record = polls.where(F.col("error").isNull()).select(F.explode("data").alias("r"))
    clean = lambda path: F.upper(blank_to_null(F.col(path)))
    sold = F.col("r.flight.codeshared").isNotNull()
    flights = record.select(
        sold.alias("sold"),
        F.when(sold, clean("r.flight.codeshared.airline_iata")).alias("operating_airline"),
        clean("r.airline.iata").alias("marketing_airline"),
        F.when(sold, clean("r.flight.codeshared.flight_iata")).otherwise(clean("r.flight.iata")).alias("number"),
        blank_to_null(F.col("r.flight_date")).alias("flight_date"),
    ).dropna(subset=["marketing_airline", "number", "flight_date"]).distinct()
    shared = flights.where("sold AND operating_airline IS NOT NULL").groupBy("operating_airline", "marketing_airline")
    own = flights.where("NOT sold").groupBy("marketing_airline").agg(F.count(F.lit(1)).alias("marketing_own_flights"))
    return shared.agg(F.count(F.lit(1)).alias("shared_flights")).join(own, "marketing_airline", "left").select(
        "operating_airline", "marketing_airline", "shared_flights",
        F.coalesce("marketing_own_flights", F.lit(0)).cast("long").alias("marketing_own_flights"))
