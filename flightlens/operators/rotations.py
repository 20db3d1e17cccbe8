"""Aircraft rotations: same-aircraft arrival-to-departure links where a delay can cascade.

A link pairs an upstream row with a downstream row of the same aircraft, where
the downstream flight departs from the upstream flight's destination between
``min_turn`` and ``max_turn`` minutes after its scheduled arrival. The join is
an equi-join on (aircraft, airport, time bucket) with the exact window as a
residual filter, so one aircraft's long history at the hub never turns into a
quadratic pairing inside one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.numbering import number_small
from flightlens.operators.codeshares import physical_flights_coalesced
from flightlens.operators.delays import DELAYED_AFTER_MINUTES, PLAUSIBLE_HIGH, round_half_even_ratio
from flightlens.session import checkpoint_dir

MIN_TURN_MINUTES = 30
MAX_TURN_MINUTES = 360
MICROS_PER_MINUTE = 60_000_000


def _route(origin: Column, destination: Column) -> Column:
    """``origin->destination``, missing parts written as ``None``."""
    return F.concat(F.coalesce(origin, F.lit("None")), F.lit("->"), F.coalesce(destination, F.lit("None")))


def _turnarounds(flights: DataFrame, min_turn: int, max_turn: int) -> DataFrame:
    """Every same-aircraft link within the turnaround window, with both legs' details and its length in ``_gap``."""
    lo = int(min_turn) * MICROS_PER_MINUTE
    hi = int(max_turn) * MICROS_PER_MINUTE
    width = max(hi - lo, MICROS_PER_MINUTE)
    legs = flights.where(F.col("aircraft_icao24").isNotNull())
    arr_us = F.unix_micros(F.col("scheduled_arrival"))
    up = legs.where(F.col("destination").isNotNull() & F.col("scheduled_arrival").isNotNull()).select(
        F.col("aircraft_icao24").alias("u_aircraft"),
        F.col("destination").alias("u_airport"),
        F.col("id").alias("upstream_flight_id"),
        F.col("flight_number").alias("upstream_flight_number"),
        _route(F.col("origin"), F.col("destination")).alias("upstream_route"),
        F.col("scheduled_departure").alias("upstream_scheduled_departure"),
        F.col("scheduled_arrival").alias("upstream_scheduled_arrival"),
        F.col("delay_minutes").alias("upstream_delay_minutes"),
        arr_us.alias("_arr"),
        F.explode(F.sequence(F.floor((arr_us + lo) / F.lit(width)).cast("long"),
                             F.floor((arr_us + hi) / F.lit(width)).cast("long"))).alias("_bucket"),
    )
    dep_us = F.unix_micros(F.col("scheduled_departure"))
    down = legs.where(F.col("origin").isNotNull() & F.col("scheduled_departure").isNotNull()).select(
        F.col("aircraft_icao24"),
        F.col("origin").alias("d_airport"),
        F.col("id").alias("downstream_flight_id"),
        F.col("flight_number").alias("downstream_flight_number"),
        _route(F.col("origin"), F.col("destination")).alias("downstream_route"),
        F.col("scheduled_departure").alias("downstream_scheduled_departure"),
        F.col("delay_minutes").alias("downstream_delay_minutes"),
        dep_us.alias("_dep"),
        F.floor(dep_us / F.lit(width)).cast("long").alias("_dbucket"),
    )
    gap = F.col("_dep") - F.col("_arr")
    cond = (
        (up["u_aircraft"] == down["aircraft_icao24"])
        & (up["u_airport"] == down["d_airport"])
        & (up["_bucket"] == down["_dbucket"])
        & (gap >= F.lit(lo)) & (gap <= F.lit(hi))
        & (up["upstream_flight_id"] != down["downstream_flight_id"])
    )
    return up.join(down, cond, "inner").withColumn("_gap", gap)


def cascade_candidates(
    flights: DataFrame, min_turn: int = MIN_TURN_MINUTES, max_turn: int = MAX_TURN_MINUTES,
) -> DataFrame:
    """Every same-aircraft link within the turnaround window; codeshares multiply."""
    return _turnarounds(flights, min_turn, max_turn).select(
        "aircraft_icao24", "upstream_flight_id", "upstream_flight_number", "upstream_route",
        "upstream_scheduled_arrival", "upstream_delay_minutes", "downstream_flight_id",
        "downstream_flight_number", "downstream_route", "downstream_scheduled_departure",
        "downstream_delay_minutes",
        round_half_even_ratio(F.col("_gap"), F.lit(MICROS_PER_MINUTE), 1).alias("turnaround_minutes"),
    )


def next_legs(flights: DataFrame, min_turn: int = MIN_TURN_MINUTES, max_turn: int = MAX_TURN_MINUTES) -> DataFrame:
    """Each physical flight's next leg: the same aircraft's earliest later departure within the turnaround window."""
    legs = physical_flights_coalesced(flights, with_flight_id=True).select(
        "*", F.col("flight_id").alias("id"), F.lit(None).cast("string").alias("flight_number"))
    later = F.col("downstream_scheduled_departure") > F.col("upstream_scheduled_departure")
    leg = F.struct(
        F.col("downstream_flight_id").alias("next_id"), "aircraft_icao24",
        (F.col("_gap") / MICROS_PER_MINUTE).alias("turnaround_minutes"),
        F.col("downstream_delay_minutes").alias("observed_delay_minutes"))
    first = F.min_by(leg, F.struct("downstream_scheduled_departure", "downstream_flight_id"))
    return _turnarounds(legs, min_turn, max_turn).where(later).groupBy(
        F.col("upstream_flight_id").alias("leg_id")).agg(first.alias("leg")).select("leg_id", "leg.*")


def delay_propagation(
    flights: DataFrame, min_turn: int = MIN_TURN_MINUTES, max_turn: int = MAX_TURN_MINUTES,
) -> DataFrame:
    """Every leg that a delayed flight makes late, as its delay passes down the aircraft's legs.

    A turnaround longer than ``min_turn`` absorbs what exceeds it; the chain ends
    where nothing is left. ``jumps`` lead from each leg to the one 1, 2, 4, ... legs
    later. Each pass sends all legs reached so far over the jumps, which doubles the
    length of the chains, and joins the jumps with themselves. Absorbed time is added
    up in whole microseconds and only grows, so jumps that absorb any delay are dropped.
    """
    checkpoint_dir(flights.sparkSession)
    absorbed = F.round((F.col("turnaround_minutes") - min_turn) * MICROS_PER_MINUTE).cast("long")
    last = ["previous_flight_id", "aircraft_icao24", "turnaround_minutes", "observed_delay_minutes"]
    jumps = next_legs(flights, min_turn, max_turn).withColumns({"previous_flight_id": F.col("leg_id"), "absorbed": absorbed})
    jumps = jumps.select("leg_id", "next_id", "absorbed", *last).where(F.col("absorbed") < PLAUSIBLE_HIGH * MICROS_PER_MINUTE).checkpoint()
    late = F.col("delay_minutes").between(DELAYED_AFTER_MINUTES + 1, PLAUSIBLE_HIGH)
    sources = physical_flights_coalesced(flights, with_flight_id=True).where(late).select(
        F.col("flight_id").alias("source_flight_id"), F.col("delay_minutes").alias("source_delay_minutes"),
        F.lit(0).alias("step"), F.col("flight_id").alias("leg_id"), F.lit(0).cast("long").alias("so_far"))
    remaining = F.col("source_delay_minutes").cast("long") * MICROS_PER_MINUTE - F.col("so_far")
    reached, chains, length = sources.checkpoint(), None, 1
    while True:
        further = reached.join(jumps, "leg_id").select(
            "source_flight_id", "source_delay_minutes", (F.col("step") + length).alias("step"), F.col("next_id").alias("leg_id"),
            (F.col("so_far") + F.col("absorbed")).alias("so_far"), *last).where(remaining > 0).checkpoint()
        chains = further if chains is None else chains.union(further)
        if further.isEmpty():
            return chains.select(
                "source_flight_id", "step", F.col("leg_id").alias("affected_flight_id"), "aircraft_icao24", "source_delay_minutes",
                "turnaround_minutes", (remaining / MICROS_PER_MINUTE).alias("knock_on_minutes"), "observed_delay_minutes",
                "previous_flight_id")
        reached = reached.union(further.select(reached.columns))
        onward = jumps.select(F.col("leg_id").alias("next_id"), F.col("next_id").alias("end_id"), F.col("absorbed").alias("more"), *last)
        jumps = (
            jumps.drop(*last).join(onward, "next_id")
            .select("leg_id", F.col("end_id").alias("next_id"), (F.col("absorbed") + F.col("more")).alias("absorbed"), *last)
            .where(F.col("absorbed") < PLAUSIBLE_HIGH * MICROS_PER_MINUTE).checkpoint())
        length *= 2


def followed_links(chains: DataFrame) -> DataFrame:
    """The distinct links of delay chains in the shape of the ``cascade_links`` table, named by their first leg."""
    return chains.select("previous_flight_id", "aircraft_icao24", "affected_flight_id", "turnaround_minutes").distinct().select(
        F.col("previous_flight_id").alias("id"),
        F.lit(None).cast("string").alias("aircraft_registration"),
        "aircraft_icao24",
        F.col("previous_flight_id").alias("upstream_flight_id"),
        F.col("affected_flight_id").alias("downstream_flight_id"),
        F.col("turnaround_minutes").cast("int").alias("turnaround_minutes"),
    )


def cascade_summary(links: DataFrame) -> DataFrame:
    """Links in total, with both delays known, and missing at least one."""
    both = F.col("upstream_delay_minutes").isNotNull() & F.col("downstream_delay_minutes").isNotNull()
    return links.agg(F.count(F.lit(1)).alias("links"), F.count_if(both).alias("with_both_delays")).select(
        F.col("links").cast("long"), F.col("with_both_delays").cast("long"),
        (F.col("links") - F.col("with_both_delays")).cast("long").alias("missing_delay"))


def cascade_diagnostic(
    flights: DataFrame, min_turn: int = MIN_TURN_MINUTES, max_turn: int = MAX_TURN_MINUTES,
) -> DataFrame:
    """Aircraft coverage beside the link counts, in one row.

    The two one-row aggregates are stacked and folded into one row, so no
    product of frames is formed.
    """
    coverage = flights.agg(
        F.count("aircraft_icao24").alias("flights_with_aircraft"),
        F.count_distinct("aircraft_icao24").alias("distinct_aircraft"),
    ).select("*", F.lit(None).cast("long").alias("links"), F.lit(None).cast("long").alias("with_both_delays"))
    links = cascade_summary(cascade_candidates(flights, min_turn, max_turn)).select(
        F.lit(None).cast("long").alias("flights_with_aircraft"), F.lit(None).cast("long").alias("distinct_aircraft"),
        "links", "with_both_delays")
    one = coverage.unionByName(links).agg(*[F.max(c).alias(c) for c in
                                            ["flights_with_aircraft", "distinct_aircraft", "links", "with_both_delays"]])
    return one.select(
        F.col("flights_with_aircraft").cast("long"), F.col("distinct_aircraft").cast("long"),
        F.col("links").cast("long"), F.col("with_both_delays").cast("long").alias("links_with_both_delays"),
        (F.col("links") - F.col("with_both_delays")).cast("long").alias("links_missing_delay"))


def airports_to_track(flights: DataFrame, tracked: DataFrame) -> DataFrame:
    """Airports that are not polled yet, ranked by the broken rotations that touch them.

    An aircraft's next leg should start where its last one ended. Where it doesn't, legs
    between the two were never seen, and polling either airport could show them. Codeshares
    of one departure are one leg; rows without aircraft, time or airports are left out.
    """
    leg = ["aircraft_icao24", "scheduled_departure", "origin", "destination"]
    legs = flights.select(leg).dropna().distinct()
    in_order = Window.partitionBy("aircraft_icao24").orderBy("scheduled_departure", "origin", "destination")
    gaps = legs.withColumn("next_origin", F.lead("origin").over(in_order)).where("destination <> next_origin")
    touched = gaps.select("aircraft_icao24", F.explode(F.array("destination", "next_origin")).alias("airport"))
    counts = (
        touched.join(tracked.select(F.col("code").alias("airport")), "airport", "left_anti")
        .groupBy("airport", "aircraft_icao24")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("airport")
        .agg(F.sum("n").alias("gaps"), F.count(F.lit(1)).alias("aircraft"))
    )
    return number_small(counts, [F.desc("gaps"), F.asc("airport")], "rank").select("rank", "airport", "gaps", "aircraft")
