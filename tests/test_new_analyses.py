"""Delay breakdowns, propagation, forecasts and the regressor against values worked out by hand or with NumPy."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from flightlens.model import features as feat
from flightlens.model import regressor
from flightlens.operators import delays, forecast, quality, rotations
from flightlens.sources import feeds
from flightlens.sources.tables import FLIGHT_POLLS_SCHEMA
from tests import rows

T0 = datetime(2026, 3, 2, 8)


def _leg(i, start, minutes, route, delay=None, aircraft="ABC123", **more):
    at = T0 + timedelta(minutes=start)
    return {"id": i, "flight_number": f"QR{i}", "scheduled_departure": at, "scheduled_arrival": at + timedelta(minutes=minutes),
            "origin": route[0], "destination": route[1], "delay_minutes": delay, "aircraft_icao24": aircraft, **more}


def test_delays_by_weather_and_route_count_a_flight_once(spark):
    flights = rows.flights(spark, [
        _leg(1, 0, 60, "AB", 10, airline="Own"), {**_leg(2, 0, 60, "AB", 10, airline="Partner")},
        _leg(3, 5, 60, "AB", 21, airline="Own"), _leg(4, 9, 60, "AB", 900, airline="Own"), _leg(5, 7, 60, "BA", None)])
    weather = rows.weather(spark, [{"airport_code": "A", "recorded_at": T0, "condition_code": "Rain"},
                                   {"airport_code": "B", "recorded_at": T0, "condition_code": None}])
    found = {r.condition_code: r for r in delays.delay_by_weather(flights, weather).collect()}
    assert (found["Rain"].physical_flights_total, found["Rain"]["count"], found["Rain"].delayed) == (3, 2, 1)
    assert found["Rain"].mean_minutes is None and found[None].physical_flights_with_delay_data == 0
    routes = {(r.airline_primary, r.origin): r for r in delays.delay_by_airline_route(flights).collect()}
    own = routes["Own", "A"]
    assert (own.physical_flights_excluded_anomalous, own.mean_minutes, own.median_minutes, own.max_minutes) == (1, 15.5, 15.5, 21)
    assert routes[None, "B"].mean_minutes is None


def test_delay_passes_down_until_buffers_absorb_it(spark):
    flights = rows.flights(spark, [
        _leg(1, 0, 60, "AB", 60), _leg(2, 110, 60, "BC", 35), _leg(3, 250, 60, "CD", 0), _leg(4, 112, 60, "BD", 5),
        _leg(5, 1, 60, "AB", 200, aircraft="FFF000"), _leg(6, 91, 60, "BA", None, aircraft="FFF000")])
    found = [(r.source_flight_id, r.step, r.affected_flight_id, r.knock_on_minutes, r.observed_delay_minutes)
             for r in rotations.delay_propagation(flights).collect()]
    assert sorted(found) == [(1, 1, 2, 40.0, 35), (5, 1, 6, 200.0, None)]
    links = rotations.followed_links(rotations.delay_propagation(flights)).collect()
    assert {(r.upstream_flight_id, r.downstream_flight_id) for r in links} == {(1, 2), (5, 6)}


def test_long_chains_take_few_passes(spark, monkeypatch):
    # An aircraft that flies to and fro for 200 legs; each turnaround of 32 minutes absorbs two.
    flights = rows.flights(spark, [_leg(i + 1, 92 * i, 60, "AB" if i % 2 == 0 else "BA", {0: 401, 150: 16}.get(i, 0)) for i in range(200)])
    passes = []
    empty = type(flights).isEmpty
    monkeypatch.setattr(type(flights), "isEmpty", lambda self: passes.append(1) or empty(self))
    found = {(r.source_flight_id, r.step): (r.affected_flight_id, r.previous_flight_id, r.knock_on_minutes)
             for r in rotations.delay_propagation(flights).collect()}
    expected = {(1, n): (1 + n, n, 401.0 - 2 * n) for n in range(1, 200)} | {(151, n): (151 + n, 150 + n, 16.0 - 2 * n) for n in range(1, 8)}
    assert found == expected
    assert len(passes) == 9


def test_forecast_equals_least_squares(spark):
    pick = np.random.default_rng(1)
    made = [_leg(d + 1, 1440 * d, 60, "AB", int(pick.integers(-20, 90))) for d in range(45) if d % 9]
    made += [_leg(100 + d, 1440 * d, 60, "BA", 5) for d in range(10)]
    found = forecast.forecast_delays(rows.flights(spark, made), horizon=14).collect()
    days = np.array([d for d in range(45) if d % 9])
    design = lambda d: np.c_[(d[:, None] % 7 == np.arange(7)).astype(float), d]
    fitted = np.linalg.lstsq(design(days), np.array([m["delay_minutes"] for m in made[: len(days)]]), rcond=None)[0]
    ahead = np.arange(45, 59)
    assert np.allclose([r.forecast_minutes for r in sorted(found, key=lambda r: r.forecast_date) if r.origin == "A"], design(ahead) @ fitted)
    assert {(r.dates_used, r.forecast_minutes) for r in found if r.origin == "B"} == {(10, None)}


def test_regressor_equals_ridge_solution(spark):
    pick = np.random.default_rng(2)
    made = []
    for i in range(160):
        at = T0 + timedelta(hours=5 * i)
        rain = float(pick.integers(0, 4))
        delay = None if i % 20 == 0 else int(12 * rain + (9 if i % 3 else 0) + pick.normal(0, 8))
        made.append((at, None, ["DOH", "LHR", None][i % 3], "CDG", "Q" if i % 2 else None, i, delay, at.hour, at.weekday(),
                     int(at.weekday() > 4), None if i % 11 == 0 else float(pick.normal(20, 4)), 3.0, 9000, rain))
    frame = spark.createDataFrame(made, (
        "scheduled_departure timestamp, actual_departure timestamp, origin string, destination string, airline_primary string, "
        "flight_id long, delay_minutes int, scheduled_hour int, day_of_week int, is_weekend int, temperature_c double, "
        "wind_speed_ms double, visibility_m int, precipitation_mm double"))
    model, split = regressor.fit_delay_regressor(frame)
    got = model.transform(split).select("split", "delay_minutes", "predicted_delay_minutes", vector_to_array("features").alias("x")).collect()
    assert [sum(r.split == s for r in got) for s in ("test", "train", None)] == [46, 106, 8]
    train = [r for r in got if r.split == "train"]
    x, y = np.array([r.x for r in train]), np.array([r.delay_minutes for r in train], float)
    centred = x - x.mean(axis=0)
    b = np.linalg.solve(centred.T @ centred + np.eye(x.shape[1]), centred.T @ (y - y.mean()))
    expected = [y.mean() + (np.array(r.x) - x.mean(axis=0)) @ b for r in got]
    assert np.allclose([r.predicted_delay_minutes for r in got], expected, rtol=1e-5, atol=1e-4)
    error = regressor.test_error(model.transform(split)).first()
    assert error.rmse < error.baseline_rmse
    assert regressor.fit_delay_regressor(frame.limit(8)) is None


def test_medians_and_scores_by_hand(spark):
    values = [(float(v), v % 3) for v in range(1, 2001)] + [(None, None)]
    frame = spark.createDataFrame(values, "temperature_c double, day_of_week long").repartition(5)
    columns = ["temperature_c", "day_of_week"]
    assert feat.column_medians(frame, columns) == {"temperature_c": 1000.5, "day_of_week": 1.0}
    assert abs(feat.column_medians(frame, columns, approx=True)["temperature_c"] - 1000.5) <= 1
    z = feat.standardize(
        spark.createDataFrame([(6.0,)], "x double").select(*[F.col("x").alias(c) for c in feat.NUMERIC_FEATURES]),
        {c: 4.0 for c in feat.NUMERIC_FEATURES}, {c: 0.5 for c in feat.NUMERIC_FEATURES}).first()
    assert z.z_temperature_c == 4.0


def test_repair_of_local_clocks(spark):
    from flightlens.sources import upkeep

    zones = spark.createDataFrame([("A", "Asia/Qatar")], "code string, zone string")
    flights = rows.flights(spark, [
        {"origin": "A", "destination": "A", "scheduled_departure": datetime(2026, 2, 8, 10), "actual_departure": datetime(2026, 2, 8, 10, 7)},
        {"origin": "A", "destination": "B", "scheduled_departure": datetime(2026, 2, 8, 10), "scheduled_arrival": datetime(2026, 2, 8, 12)},
        {"origin": "A", "destination": "A", "scheduled_departure": datetime(2026, 2, 9), "delay_minutes": 3}])
    found = upkeep.backfill_timezones(flights, zones).orderBy("id").collect()
    assert [(r.scheduled_departure.hour, r.delay_minutes, r.repaired) for r in found] == [(7, 7, True), (7, None, False), (0, 3, None)]
    assert found[1].scheduled_arrival.hour == 12


def test_broken_rotations(spark):
    at = lambda hour: datetime(2026, 4, 1, hour)
    leg = lambda plane, hour, origin, destination: {
        "aircraft_icao24": plane, "scheduled_departure": at(hour), "origin": origin, "destination": destination}
    flights = rows.flights(spark, [
        leg("a", 1, "A", "B"), leg("a", 1, "A", "B"), leg("a", 5, "C", "A"), leg("a", 9, "A", "D"),
        leg("b", 1, "A", "B"), leg("b", 2, "D", "A"), leg(None, 3, "X", "Y"), leg("c", 1, "B", None)])
    tracked = spark.createDataFrame([("D",)], "code string")
    found = rotations.airports_to_track(flights, tracked).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(1, "B", 2, 2), (2, "C", 1, 1)]


def test_missing_fields_beside_failed_polls(spark):
    # Made-up poll responses: two good ones, one of them delivered twice, and a failed one on a day of its own.
    airport = ("DOH", "Asia/Qatar", "2026-04-10T10:00:00+00:00", None)
    record = lambda airline, icao24: ("active", airport, airport, (airline,), (None, None), (" ", icao24))
    poll = lambda i, day, error, data: (i, "DOH", "dep", datetime(2026, 4, day), datetime(2026, 4, day), error, (0,), data)
    polls = spark.createDataFrame([
        poll(1, 1, None, [record("Q", "abc"), record("\t", None)]), poll(1, 1, None, [record("Q", "abc"), record("\t", None)]),
        poll(2, 1, None, []), poll(3, 2, ("limit", "x"), None), poll(3, 2, ("limit", "x"), None)], FLIGHT_POLLS_SCHEMA)
    records = feeds.normalize_flight_records(feeds.read_flight_feed(polls), ["Asia/Qatar"], keep=("polled_at",))
    found = quality.missing_data(polls, records).collect()
    assert len(found) == 22 and {(r.poll_date.day, r.records, r.failed_polls) for r in found} == {(1, 2, 0), (2, 0, 1)}
    missing = {r.field: r.missing for r in found if r.poll_date.day == 1}
    assert missing == {
        "flight_number": 2, "airline": 1, "origin": 0, "destination": 0, "scheduled_departure": 0, "actual_departure": 2,
        "scheduled_arrival": 0, "actual_arrival": 2, "aircraft_registration": 2, "aircraft_icao24": 1, "status": 0}
