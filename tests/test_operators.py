"""Edge cases of the operators, on small rows built here."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from flightlens.model import features as feat
from flightlens.operators import board, codeshares, delays, quality, rotations, weather
from flightlens.operators.airports import enrich_airports
from flightlens.sources.reference import airport_lookup
from flightlens.sources.tables import AIRPORT_REFERENCE_SCHEMA
from tests import rows

T0 = datetime(2026, 3, 2, 12, 0)


def test_codeshare_collapse_takes_primary_row_or_first_present(spark):
    df = rows.flights(spark, [
        {"flight_number": "QR3", "airline": "Carrier Q", "scheduled_departure": T0, "origin": "DOH", "destination": "LHR"},
        {"flight_number": "AA1", "airline": None, "scheduled_departure": T0, "origin": "DOH", "destination": "LHR"},
        {"flight_number": "BA2", "airline": "Carrier B", "scheduled_departure": T0, "origin": "DOH", "destination": "LHR"},
    ])
    a1 = codeshares.collapse_codeshares(df).first()
    assert a1["flight_numbers"] == "AA1, BA2, QR3" and a1["num_codeshares"] == 3 and a1["airline_primary"] is None
    a3 = codeshares.physical_flights_coalesced(df).first()
    assert a3["airline_primary"] == "Carrier B"


def test_nine_numbers_on_one_departure_are_one_flight(spark):
    df = rows.flights(spark, [{"flight_number": f"N{i}", "scheduled_departure": T0, "origin": "DOH"} for i in range(9)])
    out = codeshares.physical_flights(df).collect()
    assert len(out) == 1 and out[0]["num_codeshares"] == 9 and out[0]["position"] == 1


def test_null_key_parts_group_together(spark):
    df = rows.flights(spark, [{"flight_number": "A1"}, {"flight_number": "B1"}])
    assert codeshares.distinct_physical(df).count() == 1


def _delays(spark, values):
    return rows.flights(spark, [
        {"flight_number": f"F{i}", "scheduled_departure": T0 + timedelta(minutes=i), "delay_minutes": v}
        for i, v in enumerate(values)])


def test_delay_summary_counts_and_quartiles(spark):
    r = delays.delay_stats(_delays(spark, [-847, -60, 0, 15, 16, 61, 720, 721, None])).first()
    assert (r["physical_flights_total"], r["physical_flights_with_delay_data"],
            r["physical_flights_excluded_anomalous"], r["count"]) == (9, 8, 2, 6)
    assert r["mean_minutes"] == 125.33 and r["min_minutes"] == -60 and r["max_minutes"] == 720
    assert (r["p25_minutes"], r["median_minutes"], r["p75_minutes"]) == (3.75, 15.5, 49.75)
    assert r["message"].startswith("2 physical flight(s) excluded as anomalous")


def test_delay_summary_needs_more_than_five_rows(spark):
    r = delays.delay_stats(_delays(spark, [-847, -60, 0, 15, 16, 61, 721, None])).first()
    assert r["count"] == 5 and r["mean_minutes"] is None and r["p25_minutes"] is None
    assert "(5 physical flights within plausible bounds; need more than 5)" in r["message"]
    empty = delays.delay_stats(_delays(spark, [])).first()
    assert empty["physical_flights_total"] == 0 and empty["count"] == 0


def test_mean_rounds_half_to_even_exactly(spark):
    # 203 / 200 = 1.015 exactly, which rounds to 1.02 (half to even).
    values = [2] * 3 + [1] * 197
    r = delays.delay_stats(_delays(spark, values)).first()
    assert r["mean_minutes"] == 1.02


def test_bands_and_labels(spark):
    df = _delays(spark, [15, 16, 60, 61, None])
    got = {r["delay_minutes"]: r["band"] for r in board.delay_bands(df).collect()}
    assert got == {15: "green", 16: "amber", 60: "amber", 61: "red", None: "neutral"}
    labels = {r["delay_minutes"]: r["is_delayed"] for r in feat.label_delays(
        codeshares.physical_flights_coalesced(df)).collect()}
    assert labels == {15: 0, 16: 1, 60: 1, 61: 1}


def test_hub_label_and_direction(spark):
    df = rows.flights(spark, [
        {"flight_number": "QR1", "origin": "DOH", "destination": "LHR", "scheduled_departure": datetime(2026, 3, 5, 4, 5)},
        {"flight_number": "QR2", "origin": "LHR", "destination": "DOH", "scheduled_departure": datetime(2026, 3, 5, 1),
         "scheduled_arrival": None},
    ])
    got = {r["origin"]: (r["direction"], r["label"]) for r in board.hub_events(df).collect()}
    assert got == {"DOH": ("DEP", "03 05 07:05 AST"), "LHR": ("ARR", "—")}


def test_freshness_boundary(spark):
    df = rows.flights(spark, [{"fetched_at": datetime(2026, 4, 1)}])
    fresh = quality.data_freshness(df, datetime(2026, 4, 1, 19, 59, 59)).first()
    stale = quality.data_freshness(df, datetime(2026, 4, 1, 20, 0, 0)).first()
    assert fresh["fresh"] is True and stale["fresh"] is False and stale["age_seconds"] == 72000.0
    empty = quality.data_freshness(df.limit(0), datetime(2026, 4, 1)).first()
    assert empty["fresh"] is False and empty["latest_fetched_at"] is None


def test_training_readiness_thresholds(spark):
    for n, verdict in [(9, "refuse"), (10, "warn"), (199, "warn"), (200, "ok")]:
        labeled = spark.range(n).select((F.col("id") % 2).cast("int").alias("is_delayed"))
        assert feat.training_readiness(labeled).first()["verdict"] == verdict


def test_nearest_weather_tie_goes_to_earlier_reading(spark):
    fl = codeshares.physical_flights_coalesced(rows.flights(spark, [
        {"origin": "DOH", "scheduled_departure": T0},
        {"flight_number": "B", "origin": "LHR", "scheduled_departure": T0},
        {"flight_number": "C", "origin": "CDG", "scheduled_departure": T0},
    ]))
    wx = rows.weather(spark, [
        {"airport_code": "DOH", "recorded_at": T0 - timedelta(hours=1), "temperature_c": 11.0},
        {"airport_code": "DOH", "recorded_at": T0 + timedelta(hours=1), "temperature_c": 13.0},
        {"airport_code": "LHR", "recorded_at": T0 + timedelta(hours=3), "temperature_c": 15.0},
        {"airport_code": "CDG", "recorded_at": T0 + timedelta(hours=3, seconds=1), "temperature_c": 16.0},
    ])
    got = {r["origin"]: r["temperature_c"] for r in weather.nearest_weather(fl, wx).collect()}
    assert got == {"DOH": 11.0, "LHR": 15.0, "CDG": None}
    back = {r["origin"]: r["temperature_c"] for r in weather.nearest_weather(fl, wx, direction="backward").collect()}
    assert back == {"DOH": 11.0, "LHR": None, "CDG": None}


@pytest.mark.parametrize("direction", ["nearest", "backward"])
def test_weather_of_every_flight_equals_brute_force(spark, direction):
    pick = random.Random(3)
    # Quarter hours on a few days give many ties and readings on the edges of the window.
    moment = lambda: None if pick.random() < 0.05 else T0 + timedelta(minutes=15 * pick.randrange(300))
    place = lambda: pick.choice(["DOH", "DOH", "LHR", "CDG", None])
    readings = [(i, place(), moment(), float(i)) for i in range(150)] + [(None, "DOH", T0, -1.0)]
    flights = [(place(), moment(), "own") for _ in range(300)] * 2
    fl = spark.createDataFrame(flights, "origin string, scheduled_departure timestamp, earlier string")
    wx = spark.createDataFrame(readings, "id long, airport_code string, recorded_at timestamp, temperature_c double")
    got = weather.attach_nearest_weather(fl, wx, direction=direction, values=["temperature_c"])

    def expected(origin, at):
        near = [(abs(at - r), r, i) for i, code, r, _ in readings
                if at and r and i is not None and origin and code == origin and abs(at - r) <= timedelta(hours=3)
                and (direction == "nearest" or r <= at)]
        return min(near)[2] if near else None

    key = lambda r: tuple((v is not None, v) for v in r)
    assert sorted((tuple(r) for r in got.drop("temperature_c").collect()), key=key) == sorted(
        ((o, t, e, expected(o, t)) for o, t, e in flights), key=key)
    assert got.where("weather_id <> temperature_c").isEmpty()


def test_turnaround_window_is_inclusive_and_codeshares_multiply(spark):
    arr = datetime(2026, 3, 2, 10, 0)
    items = [{"flight_number": "IN1", "aircraft_icao24": "ABC123", "origin": "LHR", "destination": "DOH",
              "scheduled_arrival": arr}]
    for i, m in enumerate([29, 30, 360, 361]):
        items.append({"flight_number": f"OUT{i}", "aircraft_icao24": "ABC123", "origin": "DOH", "destination": "CDG",
                      "scheduled_departure": arr + timedelta(minutes=m)})
    links = rotations.cascade_candidates(rows.flights(spark, items)).collect()
    assert sorted(r["turnaround_minutes"] for r in links) == [30.0, 360.0]
    items = [{"flight_number": f"IN{i}", "aircraft_icao24": "X", "origin": "LHR", "destination": "DOH",
              "scheduled_arrival": arr} for i in range(2)]
    items += [{"flight_number": f"OUT{i}", "aircraft_icao24": "X", "origin": "DOH", "destination": "CDG",
               "scheduled_departure": arr + timedelta(minutes=45)} for i in range(3)]
    assert rotations.cascade_candidates(rows.flights(spark, items)).count() == 6


def test_reference_list_last_line_wins_and_enrichment_is_idempotent(spark):
    cols = [f.name for f in AIRPORT_REFERENCE_SCHEMA.fields]

    def line(no, iata, name, city, country, lat, lon):
        d = dict.fromkeys(cols)
        d.update(line_no=no, iata_code=iata, name=name, municipality=city, iso_country=country,
                 latitude_deg=lat, longitude_deg=lon)
        return tuple(d[c] for c in cols)

    ref = spark.createDataFrame([
        line(1, " wdh ", "Old Name", "Windhoek", "NA", "1.0", "2.0"),
        line(2, "WDH\t", "Hosea Kutako", "", "NA", "-22.48", "17.47"),
        line(3, "-", "Dash", "x", "ZZ", "n/a", ""),
    ], AIRPORT_REFERENCE_SCHEMA)
    lookup = airport_lookup(ref)
    wdh = lookup.where(F.col("code") == "WDH").first()
    assert wdh["line_no"] == 2 and wdh["country"] == "NA" and wdh["city"] == ""
    ap = rows.airports(spark, [{"code": "WDH"}, {"code": "XXX"}, {"code": "DOH", "name": "Hub", "latitude": 1.0,
                                                                  "is_hub": True}])
    once = enrich_airports(ap, lookup)
    got = {r["code"]: r for r in once.collect()}
    assert got["WDH"]["name"] == "Hosea Kutako" and got["WDH"]["city"] is None and got["WDH"]["country"] == "NA"
    assert got["WDH"]["latitude"] == -22.48 and got["XXX"]["name"] is None and got["DOH"]["name"] == "Hub"
    twice = enrich_airports(once, lookup)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
