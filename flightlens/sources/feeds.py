"""Raw poll responses: unnesting, failures, ordering and normalization to stored rows.

Flight responses hold a page of up to 100 records in a nested array; weather
responses hold one reading. A response delivered twice repeats its whole row,
so responses are deduplicated on ``poll_id`` before anything else. Failed
responses carry an error instead of data and are reported, not dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.numbering import number_sorted
from flightlens.functions.sketch import key_sketch, split_by_sketch
from flightlens.functions.times import floor_minutes_between, local_clock, local_to_utc, resolve_zone

RECORD_COLUMNS = [
    "poll_id", "position", "airport_code", "direction", "polled_at", "landed_at", "page_offset",
    "flight_status", "dep_iata", "dep_timezone", "dep_scheduled", "dep_actual",
    "arr_iata", "arr_timezone", "arr_scheduled", "arr_actual",
    "flight_iata", "flight_icao", "airline_name", "aircraft_registration", "aircraft_icao24",
]

# Statuses the stored table accepts (NULL also passes).
ALLOWED_STATUSES = ["scheduled", "active", "landed", "cancelled", "diverted", "incident"]

# Longest text each stored column holds, in characters.
MAX_LENGTHS = [
    ("flight_number", 10, "flight_number_too_long"),
    ("airline", 80, "airline_too_long"),
    ("origin", 4, "origin_too_long"),
    ("destination", 4, "destination_too_long"),
    ("aircraft_registration", 20, "registration_too_long"),
    ("aircraft_icao24", 10, "icao24_too_long"),
]


def distinct_polls(polls: DataFrame) -> DataFrame:
    """One row per ``poll_id``: a redelivered response repeats its whole row.

    Responses are large and seldom repeated. So the ids are counted first, and only
    responses whose id may occur again are sorted and shuffled.
    """
    repeated = polls.groupBy("poll_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    possible, single = split_by_sketch(polls, key_sketch(repeated, ["poll_id"]), ["poll_id"])
    return single.unionByName(possible.dropDuplicates(["poll_id"]))


def read_flight_feed(polls: DataFrame) -> DataFrame:
    """One raw record per element of each good response's ``data``, text as given.

    ``position`` is the element's 0-based index; an empty or NULL page yields
    nothing; a field inside a NULL block is NULL.
    """
    good = distinct_polls(polls.where(F.col("error").isNull()))
    return _records(good.select("*", F.posexplode("data").alias("position", "r")))


def read_responses(polls: DataFrame) -> DataFrame:
    """The records of ``read_flight_feed`` and, in the same pass, the failed responses.

    ``polls`` must be distinct. A failed response is a row with its ``error`` and no ``position``.
    """
    data = F.when(F.col("error").isNull(), F.col("data"))
    exploded = polls.select("*", F.posexplode_outer(data).alias("position", "r"))
    return _records(exploded.where(F.col("position").isNotNull() | F.col("error").isNotNull()), "error")


def _records(exploded: DataFrame, *keep: str) -> DataFrame:
    """Flat columns of the record ``r`` in each row, beside its response's own."""
    r = lambda path: F.col(f"r.{path}")
    return exploded.select(
        "poll_id", F.col("position").cast("int"), "airport_code", "direction", "polled_at", "landed_at",
        F.col("pagination.offset").cast("int").alias("page_offset"),
        r("flight_status").alias("flight_status"),
        r("departure.iata").alias("dep_iata"), r("departure.timezone").alias("dep_timezone"),
        r("departure.scheduled").alias("dep_scheduled"), r("departure.actual").alias("dep_actual"),
        r("arrival.iata").alias("arr_iata"), r("arrival.timezone").alias("arr_timezone"),
        r("arrival.scheduled").alias("arr_scheduled"), r("arrival.actual").alias("arr_actual"),
        r("flight.iata").alias("flight_iata"), r("flight.icao").alias("flight_icao"),
        r("airline.name").alias("airline_name"),
        r("aircraft.registration").alias("aircraft_registration"),
        r("aircraft.icao24").alias("aircraft_icao24"), *keep,
    )


def flight_poll_errors(polls: DataFrame) -> DataFrame:
    """Failed flight responses, once each, with the error as given."""
    return describe_errors(distinct_polls(polls.where(F.col("error").isNotNull())))


def describe_errors(failed: DataFrame) -> DataFrame:
    return failed.select(
        "poll_id", "airport_code", "direction", "polled_at",
        F.col("error.code").alias("error_code"), F.col("error.message").alias("error_message"))


def direction_rank(direction: Column) -> Column:
    """Departure polls come before arrival polls of the same airport and time."""
    return F.when(direction == "dep", F.lit(0)).when(direction == "arr", F.lit(1)).otherwise(F.lit(2))


def combine_feeds(records: DataFrame, tracked: DataFrame) -> DataFrame:
    """Records of tracked airports in the order that decides merge winners.

    Order: poll time, the airport's polling rank, departures before arrivals,
    page offset, position, poll id. Numbering is parallel.
    """
    ranks = tracked.select(F.col("code").alias("_code"), "poll_rank")
    kept = records.join(ranks, records["airport_code"] == ranks["_code"], "inner").drop("_code")
    order = [
        F.col("polled_at").asc_nulls_last(), F.col("poll_rank").asc_nulls_last(),
        direction_rank(F.col("direction")).asc(), F.col("page_offset").asc_nulls_last(),
        F.col("position").asc(), F.col("poll_id").asc(),
    ]
    numbered = number_sorted(kept.select("poll_id", "position", "airport_code", "direction", "polled_at",
                                         "poll_rank", "page_offset"), order, name="arrival_order")
    return numbered.select("poll_id", "position", "airport_code", "direction",
                           "arrival_order")


def _endpoints(zone_names: list[str]) -> Column:
    """The departure and arrival of a raw record, their times as UTC instants.

    One function converts both. Written out for every time, the conversions make a
    method so long that the JVM never compiles it and interprets it for each record.
    """
    def end(name: str, prefix: str) -> Column:
        texts = [F.col(f"{prefix}_{c}").alias(c) for c in ("timezone", "scheduled", "actual")]
        return F.struct(F.lit(name).alias("endpoint"), *texts)

    def read(e: Column) -> Column:
        iana, offset, _ = resolve_zone(e["timezone"], zone_names)
        clocks = [local_clock(e[c]).alias(c) for c in ("scheduled", "actual")]
        return F.struct(e["endpoint"].alias("endpoint"), e["timezone"].alias("timezone"), iana.alias("iana"),
                        offset.alias("offset"), *clocks)

    def convert(e: Column) -> Column:
        times = [local_to_utc(e[c], e["iana"], e["offset"]).alias(f"{c}_utc") for c in ("scheduled", "actual")]
        resolved = e["iana"].isNotNull() | e["offset"].isNotNull()
        return F.struct(e["endpoint"].alias("endpoint"), e["timezone"].alias("timezone"),
                        resolved.alias("zone_resolved"), *times)

    return F.transform(F.transform(F.array(end("departure", "dep"), end("arrival", "arr")), read), convert)


def localize_timestamps(records: DataFrame, zone_names: list[str]) -> DataFrame:
    """Each record's two endpoints with their times as UTC instants and whether the zone resolved."""
    return records.select("poll_id", "position", F.explode(_endpoints(zone_names)).alias("e")).select(
        "poll_id", "position", "e.*")


def _missing(c: Column) -> Column:
    return c.isNull() | (c == "")


def normalize_flight_records(records: DataFrame, zone_names: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed flight rows from raw records: flight number, UTC times and departure delay.

    The flight number is the IATA number, else the ICAO one, else ``UNKNOWN``
    (empty text counts as missing). Each block's times use that block's zone.
    ``keep`` names record columns (such as the poll's times) carried along.
    """
    number = (
        F.when(~_missing(F.col("flight_iata")), F.col("flight_iata"))
        .when(~_missing(F.col("flight_icao")), F.col("flight_icao"))
        .otherwise(F.lit("UNKNOWN"))
    )
    located = records.withColumn("_ends", _endpoints(zone_names))
    departure, arrival = F.get("_ends", F.lit(0)), F.get("_ends", F.lit(1))
    rows = located.select(
        "poll_id", "position", *keep,
        number.alias("flight_number"),
        F.col("airline_name").alias("airline"),
        F.col("dep_iata").alias("origin"),
        F.col("arr_iata").alias("destination"),
        departure["scheduled_utc"].alias("scheduled_departure"),
        departure["actual_utc"].alias("actual_departure"),
        arrival["scheduled_utc"].alias("scheduled_arrival"),
        arrival["actual_utc"].alias("actual_arrival"),
        "aircraft_registration", "aircraft_icao24",
        F.col("flight_status").alias("status"),
        (~departure["zone_resolved"] | ~arrival["zone_resolved"]).alias("zone_unresolved"),
    )
    return rows.withColumn(
        "delay_minutes", floor_minutes_between(F.col("scheduled_departure"), F.col("actual_departure"))
    ).select(
        "poll_id", "position", *keep, "flight_number", "airline", "origin", "destination", "scheduled_departure",
        "actual_departure", "scheduled_arrival", "actual_arrival", "aircraft_registration", "aircraft_icao24",
        "status", "delay_minutes", "zone_unresolved")


def rejection_reasons() -> Column:
    """Names of the stored table's rules a normalized row breaks, in a fixed order."""
    checks = [F.when(F.char_length(F.col(c)) > n, F.lit(name)) for c, n, name in MAX_LENGTHS]
    checks += [
        F.when(F.col("status").isNotNull() & ~F.col("status").isin(*ALLOWED_STATUSES), F.lit("status_not_allowed")),
        F.when(F.col("origin").isNull(), F.lit("origin_missing")),
        F.when(F.col("destination").isNull(), F.lit("destination_missing")),
        F.when(F.col("status").isNull(), F.lit("status_missing")),
    ]
    return F.array_compact(F.array(*checks))


def validate_flights(normalized: DataFrame) -> DataFrame:
    """Each normalized row with the rules it breaks; valid when it breaks none."""
    return normalized.select("poll_id", "position", rejection_reasons().alias("reasons")).select(
        "poll_id", "position", (F.size("reasons") == 0).alias("valid"), "reasons")


def with_validation(normalized: DataFrame) -> DataFrame:
    """Normalized rows carrying their rejection reasons and validity."""
    return normalized.withColumn("reasons", rejection_reasons()).withColumn("valid", F.size("reasons") == 0)


def normalize_weather(polls: DataFrame) -> DataFrame:
    """One typed reading per distinct good weather response (``cod`` 200).

    The reading time is ``dt`` in epoch seconds, else the poll time; missing
    rainfall is 0.0; the condition is the first element's ``main``.
    """
    good = distinct_polls(polls.where(F.col("cod") == 200))
    return good.select(
        "poll_id", "airport_code",
        F.coalesce(F.timestamp_seconds(F.col("dt")), F.col("polled_at")).alias("recorded_at"),
        F.col("main.temp").alias("temperature_c"),
        F.col("wind.speed").alias("wind_speed_ms"),
        F.col("visibility").alias("visibility_m"),
        F.coalesce(F.col("rain").getField("1h"), F.lit(0.0)).alias("precipitation_mm"),
        F.get(F.col("weather"), 0).getField("main").alias("condition_code"),
        F.col("polled_at").alias("fetched_at"),
    )


def weather_poll_errors(polls: DataFrame) -> DataFrame:
    """Failed weather responses (``cod`` other than 200), once each."""
    failed = distinct_polls(polls.where(F.col("cod") != 200))
    return failed.select("poll_id", "airport_code", "polled_at", "cod", "message")
