"""The airport dimension: stubs, enrichment from the public list, registration, directory and routes.

Spark chooses how to join lookups from the sizes it measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.numbering import number_small
from flightlens.functions.text import blank_to_null, matches_search, number_in
from flightlens.session import HUB
from flightlens.sources.tables import AIRPORT_COLUMNS

STUB_RULES = {
    "name_null": lambda: F.col("name").isNull(),
    "name_or_latitude_null": lambda: F.col("name").isNull() | F.col("latitude").isNull(),
    "name_blank": lambda: F.col("name").isNull() | (F.col("name") == ""),
}

# The hub's seed row: code, name, city, country, latitude, longitude.
HUB_SEED = ("DOH", "Hamad International Airport", "Doha", "Qatar", 25.2731, 51.6081)


def is_stub() -> F.Column:
    """A stub has no name or no latitude yet."""
    return STUB_RULES["name_or_latitude_null"]()


def is_named() -> F.Column:
    return F.col("name").isNotNull() & (F.col("name") != "")


def stub_airports(airports: DataFrame, rule: str = "name_null") -> DataFrame:
    """Codes of airports not yet enriched under one of the stub rules, by code."""
    if rule not in STUB_RULES:
        raise ValueError(f"unknown stub rule {rule!r}; use one of {sorted(STUB_RULES)}")
    stubs = airports.where(STUB_RULES[rule]()).select("code")
    return number_small(stubs, [F.col("code").asc()]).withColumn("position", F.col("position").cast("int"))


def enrich_airports(airports: DataFrame, lookup: DataFrame) -> DataFrame:
    """Fill stub rows from the lookup; every other row passes unchanged.

    A matched stub takes name, city and country (stripped, empty text as NULL)
    and latitude and longitude read as numbers (NULL when not a number), even
    when those are NULL. Code and hub flag never change, so a second run
    changes nothing.
    """
    fill = lookup.select(
        F.col("code").alias("_code"),
        blank_to_null(F.col("name")).alias("_name"),
        blank_to_null(F.col("city")).alias("_city"),
        blank_to_null(F.col("country")).alias("_country"),
        number_in(F.col("latitude_deg")).alias("_lat"),
        number_in(F.col("longitude_deg")).alias("_lon"),
    )
    joined = airports.join(fill, airports["code"] == fill["_code"], "left")
    hit = is_stub() & F.col("_code").isNotNull()
    pick = lambda new, old: F.when(hit, F.col(new)).otherwise(F.col(old))
    return joined.select(
        "code",
        pick("_name", "name").alias("name"),
        pick("_city", "city").alias("city"),
        pick("_country", "country").alias("country"),
        pick("_lat", "latitude").alias("latitude"),
        pick("_lon", "longitude").alias("longitude"),
        "is_hub",
    )


def enrichment_report(airports: DataFrame, lookup: DataFrame) -> DataFrame:
    """Two rows: stubs the lookup can fill ('matched') and those it cannot ('unmatched')."""
    stubs = airports.where(is_stub()).select("code")
    codes = lookup.select(F.col("code").alias("_code")).distinct()
    marked = stubs.join(codes, stubs["code"] == codes["_code"], "left").select(
        "code", F.when(F.col("_code").isNotNull(), F.lit("matched")).otherwise(F.lit("unmatched")).alias("outcome"))
    per_outcome = marked.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("count"), F.sort_array(F.collect_list("code")).alias("codes"))
    outcomes = marked.sparkSession.createDataFrame([("matched",), ("unmatched",)], "outcome string")
    return outcomes.join(per_outcome, "outcome", "left").select(
        "outcome",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        F.coalesce(F.col("codes"), F.array().cast("array<string>")).alias("codes"),
    )


def hub_routes(airports: DataFrame) -> DataFrame:
    """The hub paired with every named non-hub airport, with both ends' coordinates.

    The hub is the lowest code among named hub rows; it is found with one
    window over the named airports (a bounded dimension), so every spoke row
    carries it without a product of frames. No hub gives no rows.
    """
    named = airports.where(is_named())
    hub_struct = F.when(F.col("is_hub"), F.struct("code", "latitude", "longitude"))
    hub_order = F.when(F.col("is_hub"), F.col("code"))
    with_hub = named.withColumn("_h", F.min_by(hub_struct, hub_order).over(Window.partitionBy()))
    return with_hub.where(~F.col("is_hub") & F.col("_h").isNotNull()).select(
        F.col("_h.code").alias("hub_code"), F.col("_h.latitude").alias("hub_latitude"),
        F.col("_h.longitude").alias("hub_longitude"), "code", "latitude", "longitude")


def airport_directory(airports: DataFrame, query: str | None = None) -> DataFrame:
    """Named airports matching a free-text query over code, name, city and country; hub first, then by code."""
    rows = airports.where(is_named()).where(
        matches_search(query, F.col("code"), F.col("name"), F.col("city"), F.col("country")))
    out = number_small(rows.select(*AIRPORT_COLUMNS), [F.col("is_hub").desc_nulls_last(), F.col("code").asc()])
    return out.withColumn("position", F.col("position").cast("int"))


def airport_coverage(airports: DataFrame) -> DataFrame:
    """One row: all airports, named ones, and those not yet enriched."""
    return airports.agg(
        F.count(F.lit(1)).alias("total"), F.count_if(is_named()).alias("named"),
    ).select(
        F.col("total").cast("long"), F.col("named").cast("long"),
        (F.col("total") - F.col("named")).cast("long").alias("not_enriched"))


def register_airports(airports: DataFrame, flights: DataFrame, hub: str = HUB) -> DataFrame:
    """Airports plus a stub for every new non-empty origin or destination, and the hub seed if absent.

    Codes are deduplicated map-side before the anti join against the dimension,
    so the flight table is reduced to its distinct codes in each task.
    """
    spark = airports.sparkSession
    used = (
        flights.select(F.explode(F.array("origin", "destination")).alias("code"))
        .where(F.col("code").isNotNull() & (F.col("code") != ""))
        .distinct()
    )
    known = airports.select("code")
    new_codes = used.join(known, "code", "left_anti")
    seed = spark.createDataFrame([(hub,)], "code string").join(known, "code", "left_anti")
    stubs = new_codes.join(seed, "code", "left_anti").select(
        "code",
        F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("city"),
        F.lit(None).cast("string").alias("country"), F.lit(None).cast("double").alias("latitude"),
        F.lit(None).cast("double").alias("longitude"), F.lit(False).alias("is_hub"))
    attrs = HUB_SEED if hub == HUB_SEED[0] else (hub, None, None, None, None, None)
    hub_seed = seed.select(
        "code", F.lit(attrs[1]).cast("string").alias("name"), F.lit(attrs[2]).cast("string").alias("city"),
        F.lit(attrs[3]).cast("string").alias("country"), F.lit(attrs[4]).cast("double").alias("latitude"),
        F.lit(attrs[5]).cast("double").alias("longitude"), F.lit(True).alias("is_hub"))
    return airports.select(*AIRPORT_COLUMNS).unionByName(stubs).unionByName(hub_seed)
