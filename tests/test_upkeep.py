"""Flight upsert rules, batch against stream, weather append, retagging and schema drift."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from flightlens.functions.times import known_zone_names
from flightlens.sources import upkeep as up
from flightlens.sources.tables import FLIGHT_POLLS_SCHEMA, FLIGHTS_SCHEMA
from flightlens.streaming import ingest
from flightlens.streaming.tables import StoredTables, apply_flight_polls
from tests import rows

SCHED = "2026-04-10T10:00:00+00:00"


def _record(status, airline=None, actual=None, icao24=None, scheduled=SCHED):
    dep = ("DOH", "Asia/Qatar", scheduled, actual)
    arr = ("LHR", "Europe/London", "2026-04-10T14:00:00+00:00", None)
    return (status, dep, arr, (airline,), ("QR1", "QTR1"), (None, icao24))


def _poll(poll_id, landed, records):
    t = datetime(2026, 4, 10, landed)
    return (poll_id, "DOH", "dep", t, t, None, (0,), records)


def _polls(spark, polls):
    return spark.createDataFrame(polls, FLIGHT_POLLS_SCHEMA)


def _tables(spark, root, flights=None):
    flights = flights if flights is not None else rows.flights(spark, []).limit(0)
    airports = rows.airports(spark, [{"code": "DOH", "name": "Hub", "is_hub": True}])
    return StoredTables(root).create(spark, flights, airports)


def _land(spark, landing, name, polls):
    _polls(spark, polls).coalesce(1).write.parquet(os.path.join(landing, name))


def test_three_polls_of_one_key(spark, tmp_path):
    # Made-up poll responses for one flight polled three times.
    polls = _polls(spark, [
        _poll(1, 1, [_record("scheduled")]),
        _poll(2, 2, [_record("active", "Carrier Q", "2026-04-10T10:20:00+00:00", "ABC123")]),
        _poll(3, 3, [_record("cancelled", "Carrier X")]),
        _poll(3, 3, [_record("cancelled", "Carrier X")]),
    ])
    tables = _tables(spark, str(tmp_path / "t"))
    apply_flight_polls(spark, tables, polls, 0, known_zone_names(spark))
    out = tables.flights(spark).collect()
    assert len(out) == 1
    r = out[0]
    assert r["airline"] is None and r["actual_departure"] is None and r["status"] == "cancelled"
    assert r["aircraft_icao24"] == "ABC123" and r["fetched_at"] == datetime(2026, 4, 10, 3)
    codes = {a["code"] for a in tables.airports(spark).collect()}
    assert codes == {"DOH", "LHR"}


def test_rows_without_departure_time_never_merge_and_replays_change_nothing(spark, tmp_path):
    polls = [_poll(1, 1, [_record("scheduled", scheduled=None)]), _poll(2, 2, [_record("scheduled", scheduled=None)])]
    tables = _tables(spark, str(tmp_path / "t"))
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    for name in "abc":
        _land(spark, landing, name, polls)
        ingest.ingest_flight_stream(spark, landing + "/*", tables, checkpoint)
        assert tables.flights(spark).count() == 2
    apply_flight_polls(spark, tables, _polls(spark, polls), 0, known_zone_names(spark))
    assert tables.flights(spark).count() == 2


def test_failed_responses_are_logged_and_add_no_flights(spark, tmp_path):
    # Made-up poll responses: the failed one has data all the same, the last one has none.
    failed = _poll(2, 2, [_record("landed")])
    polls = [_poll(1, 1, [_record("active")]), (*failed[:5], ("429", "too many"), *failed[6:]), _poll(3, 3, [])]
    tables = _tables(spark, str(tmp_path / "t"))
    apply_flight_polls(spark, tables, _polls(spark, polls), 0, known_zone_names(spark))
    assert [(r.status, r.fetched_at.hour) for r in tables.flights(spark).collect()] == [("active", 1)]
    errors = spark.read.parquet(str(tmp_path / "t/poll_errors")).collect()
    assert [(r.poll_id, r.error_code, r.error_message) for r in errors] == [(2, "429", "too many")]
    assert spark.read.parquet(str(tmp_path / "t/flight_rejects")).count() == 0


def test_stream_equals_batch(spark, tmp_path):
    polls = [_poll(i, i, [_record(s, a, act, ic)]) for i, (s, a, act, ic) in enumerate([
        ("scheduled", None, None, None), ("active", "Q", "2026-04-10T10:20:00+00:00", "ABC123"),
        ("landed", "X", "2026-04-10T10:25:00+00:00", None)], start=1)]
    polls.append(_poll(9, 9, [_record("landed", scheduled="2026-04-11T10:00:00+00:00")]))
    batch = _tables(spark, str(tmp_path / "batch"))
    apply_flight_polls(spark, batch, _polls(spark, polls), 0, known_zone_names(spark))
    live = _tables(spark, str(tmp_path / "live"))
    landing = str(tmp_path / "landing")
    checkpoint = str(tmp_path / "checkpoint")
    for i, p in enumerate(polls[:2]):
        _land(spark, landing, f"part{i}", [p])
    ingest.ingest_flight_stream(spark, landing + "/*", live, checkpoint)
    for i, p in enumerate(polls[2:] + polls[:1], start=2):
        _land(spark, landing, f"part{i}", [p])
    streamed = ingest.ingest_flight_stream(spark, landing + "/*", live, checkpoint)
    cols = [c for c in FLIGHTS_SCHEMA.fieldNames() if c != "id"]
    assert sorted(map(tuple, streamed.select(cols).collect())) == sorted(
        map(tuple, batch.flights(spark).select(cols).collect()))


def test_retag_keeps_wall_clock_in_any_session_zone(spark):
    df = rows.flights(spark, [{"scheduled_departure": datetime(2026, 2, 3, 10)}])
    ntz = df.withColumn("scheduled_departure", F.col("scheduled_departure").cast("timestamp_ntz"))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        out = up.retag_timestamps(ntz, ["scheduled_departure"]).select(
            F.unix_micros(F.col("scheduled_departure")).alias("t"))
        expected = int(datetime(2026, 2, 3, 10, tzinfo=timezone.utc).timestamp()) * 1_000_000
        assert out.first()["t"] == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_old_files_without_aircraft_column_read_as_null(spark, tmp_path):
    df = rows.flights(spark, [{"aircraft_icao24": "AAA111"}, {"flight_number": "B", "aircraft_icao24": "BBB222"}])
    df.where(F.col("id") == 1).drop("aircraft_icao24").write.parquet(str(tmp_path / "old"))
    df.where(F.col("id") == 2).write.parquet(str(tmp_path / "new"))
    got = {r["id"]: r["aircraft_icao24"] for r in up.read_conformed(spark, [str(tmp_path / "old"),
                                                                            str(tmp_path / "new")]).collect()}
    assert got == {1: None, 2: "BBB222"}
