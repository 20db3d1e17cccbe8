"""Feed parsing: station-local times, zones, flight numbers, delays, weather readings and validation."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from flightlens.functions.times import floor_minutes_between, known_zone_names, local_clock, local_to_utc, resolve_zone
from flightlens.sources import feeds as fd
from flightlens.sources.tables import FLIGHT_POLLS_SCHEMA, WEATHER_POLLS_SCHEMA

CASES = [
    ("2026-07-14T10:00:00+00:00", "Asia/Qatar", datetime(2026, 7, 14, 7, 0), True),
    ("2026-07-14T10:00:00+09:00", "Asia/Qatar", datetime(2026, 7, 14, 7, 0), True),
    ("2026-07-14T10:00:00Z", "+8", datetime(2026, 7, 14, 2, 0), True),
    ("2026-07-14T10:00:00Z", "-5", datetime(2026, 7, 14, 15, 0), True),
    ("2026-07-14T10:00:00Z", "+05:30", datetime(2026, 7, 14, 4, 30), True),
    ("2026-07-14T10:00:00Z", "+0530", datetime(2026, 7, 14, 4, 30), True),
    ("2026-07-14T10:00:00Z", "+530", datetime(2026, 7, 14, 4, 30), True),
    ("2026-07-14T10:00:00Z", " +03:00 ", datetime(2026, 7, 14, 7, 0), True),
    ("2026-07-14T10:00:00Z", None, datetime(2026, 7, 14, 10, 0), False),
    ("2026-07-14T10:00:00Z", "", datetime(2026, 7, 14, 10, 0), False),
    ("2026-07-14T10:00:00Z", "Mars/X", datetime(2026, 7, 14, 10, 0), False),
    ("2026-07-14T10:00:00Z", "PST", datetime(2026, 7, 14, 10, 0), False),
    ("2026-07-14T10:00:00Z", "AST", datetime(2026, 7, 14, 10, 0), False),
    ("2026-03-29T01:30:00Z", "Europe/London", datetime(2026, 3, 29, 1, 30), True),
    ("2026-10-25T01:30:00Z", "Europe/London", datetime(2026, 10, 25, 0, 30), True),
    ("2026-04-29", "Asia/Qatar", datetime(2026, 4, 28, 21, 0), True),
    (None, "Asia/Qatar", None, True),
    ("", "Asia/Qatar", None, True),
    ("junk", "Asia/Qatar", None, True),
    ("2026", "Asia/Qatar", None, True),
    ("2026-02-30T10:00:00+00:00", "Asia/Qatar", None, True),
]


def test_station_local_times(spark):
    df = spark.createDataFrame([(t, z) for t, z, _, _ in CASES], "text string, zone string")
    iana, offset, ok = resolve_zone(F.col("zone"), known_zone_names(spark))
    got = df.select(local_to_utc(local_clock(F.col("text")), iana, offset).alias("utc"), ok.alias("ok")).collect()
    for (text, zone, expected, resolved), row in zip(CASES, got):
        assert row["utc"] == expected, (text, zone, row["utc"])
        assert row["ok"] == resolved, (text, zone)


def test_delay_floors_toward_negative_infinity(spark):
    s = datetime(2026, 1, 1, 10, 0, 0)
    df = spark.createDataFrame(
        [(s, datetime(2026, 1, 1, 10, 0, 59)), (s, datetime(2026, 1, 1, 9, 59, 30)), (s, None)], "s timestamp, a timestamp")
    got = [r[0] for r in df.select(floor_minutes_between(F.col("s"), F.col("a"))).collect()]
    assert got == [0, -1, None]


def _records(spark, items):
    cols = fd.RECORD_COLUMNS
    rows = []
    for i, item in enumerate(items):
        base = {"poll_id": 1, "position": i, "airport_code": "DOH", "direction": "dep",
                "polled_at": datetime(2026, 4, 1), "landed_at": datetime(2026, 4, 1), "page_offset": 0}
        base.update(item)
        rows.append(tuple(base.get(c) for c in cols))
    schema = ", ".join(
        f"{c} {'bigint' if c == 'poll_id' else 'int' if c in ('position', 'page_offset') else 'timestamp' if c in ('polled_at', 'landed_at') else 'string'}"
        for c in cols)
    return spark.createDataFrame(rows, schema)


def test_flight_number_falls_back_to_icao_then_unknown(spark):
    recs = _records(spark, [
        {"flight_iata": "", "flight_icao": "QTR1"},
        {"flight_iata": None, "flight_icao": None},
        {"flight_iata": "QR1", "flight_icao": "QTR1"},
    ])
    got = [r["flight_number"] for r in fd.normalize_flight_records(recs, known_zone_names(spark))
           .orderBy("position").collect()]
    assert got == ["QTR1", "UNKNOWN", "QR1"]


def test_each_block_uses_its_own_zone_and_delay_is_departure_only(spark):
    recs = _records(spark, [{
        "flight_iata": "QR1", "dep_iata": "DOH", "arr_iata": "LHR",
        "dep_timezone": "Asia/Qatar", "arr_timezone": "Europe/London",
        "dep_scheduled": "2026-07-14T10:00:00+00:00", "dep_actual": "2026-07-14T10:00:30+00:00",
        "arr_scheduled": "2026-07-14T15:00:00+00:00", "arr_actual": "2026-07-14T16:00:00+00:00",
        "flight_status": "active"}])
    row = fd.normalize_flight_records(recs, known_zone_names(spark)).first()
    assert row["scheduled_departure"] == datetime(2026, 7, 14, 7, 0)
    assert row["scheduled_arrival"] == datetime(2026, 7, 14, 14, 0)
    assert row["delay_minutes"] == 0
    assert row["zone_unresolved"] is False


def test_validation_reasons_in_order(spark):
    recs = _records(spark, [
        {"flight_iata": "QR12345678901", "dep_iata": None, "arr_iata": "LONGX", "flight_status": "boarding"},
        {"flight_iata": "QR1", "dep_iata": "doh", "arr_iata": "lhr", "flight_status": "landed"},
        {"flight_iata": "QR2", "dep_iata": "DOH", "arr_iata": "LHR", "flight_status": None},
    ])
    got = fd.validate_flights(fd.normalize_flight_records(recs, known_zone_names(spark))).orderBy("position").collect()
    assert got[0]["reasons"] == ["flight_number_too_long", "destination_too_long", "status_not_allowed",
                                 "origin_missing"]
    assert got[1]["valid"] is True and got[1]["reasons"] == []
    assert got[2]["reasons"] == ["status_missing"]


def test_weather_defaults(spark):
    rows = [
        (1, "DOH", datetime(2026, 4, 1, 12), 200, None, None, 9000, (30.0, None, None, None), (5.0, None), None, []),
        (2, "DOH", datetime(2026, 4, 1, 13), 200, None, 1775052000, 9000, (31.0, None, None, None), (5.0, None),
         (None,), [(800, "Clear", "clear sky")]),
        (2, "DOH", datetime(2026, 4, 1, 13), 200, None, 1775052000, 9000, (31.0, None, None, None), (5.0, None),
         (None,), [(800, "Clear", "clear sky")]),
        (3, "LHR", datetime(2026, 4, 1, 13), 429, "too many", None, None, None, None, None, None),
    ]
    polls = spark.createDataFrame(rows, WEATHER_POLLS_SCHEMA)
    got = {r["poll_id"]: r for r in fd.normalize_weather(polls).collect()}
    assert set(got) == {1, 2}
    assert got[1]["precipitation_mm"] == 0.0 and got[1]["condition_code"] is None
    assert got[1]["recorded_at"] == datetime(2026, 4, 1, 12)
    assert got[2]["condition_code"] == "Clear" and got[2]["recorded_at"] == datetime(2026, 4, 1, 14)
    errors = fd.weather_poll_errors(polls).collect()
    assert [(r["poll_id"], r["cod"]) for r in errors] == [(3, 429)]


@pytest.mark.parametrize("zone", ["+24", "+99:00"])
def test_offsets_of_a_day_or_more_are_unresolved(spark, zone):
    df = spark.createDataFrame([(zone,)], "zone string")
    _, offset, ok = resolve_zone(F.col("zone"), known_zone_names(spark))
    row = df.select(offset.alias("o"), ok.alias("ok")).first()
    assert row["o"] is None and row["ok"] is False


def test_only_repeated_responses_are_shuffled(spark):
    # Made-up ids in 5 partitions of 20; the last response is the first one delivered again.
    ids = spark.range(0, 100, 1, 5).select(F.when(F.col("id") == 99, 0).otherwise(F.col("id")).alias("poll_id"))
    found = fd.distinct_polls(ids).select("poll_id", F.spark_partition_id().alias("part")).collect()
    assert sorted(row.poll_id for row in found) == list(range(99))
    assert all(row.part == row.poll_id // 20 for row in found if row.poll_id)


def test_conversion_of_times_is_short_enough_to_be_compiled(spark):
    # The JVM interprets methods of more than 8,000 bytes, for every record.
    zones = known_zone_names(spark)
    records = fd.read_responses(spark.createDataFrame([], FLIGHT_POLLS_SCHEMA))
    debug = spark._jvm.org.apache.spark.sql.execution.debug.package
    for converted in (fd.normalize_flight_records(records, zones), fd.localize_timestamps(records, zones)):
        parts = debug.codegenStringSeq(converted.where("position >= 0")._jdf.queryExecution().executedPlan())
        assert all(parts.apply(i)._3().maxMethodCodeSize() <= 8000 for i in range(parts.size()))
