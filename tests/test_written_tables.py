"""Jobs that keep tables: what they write, appends that leave earlier files alone, and any kind of path."""

from __future__ import annotations

import os
import subprocess
import sys
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from flightlens.functions.text import number_in, strip_space
from flightlens.functions.times import known_zone_names, local_clock, local_to_utc, resolve_zone
from flightlens.plans import classifier_jobs, jobs, upkeep_jobs
from flightlens.sources.tables import PREDICTIONS_SCHEMA, WEATHER_POLLS_SCHEMA
from flightlens.streaming import ingest
from flightlens.streaming.tables import StoredTables
from tests import rows


def test_airports_and_report_are_written(spark, sf0001, tmp_path):
    enriched = jobs.enrich_airports(spark, sf0001, str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "airports")).count() == enriched.count() > 0
    outcomes = {r.outcome for r in spark.read.parquet(str(tmp_path / "enrichment_report")).collect()}
    assert outcomes == {"matched", "unmatched"}
    registered = jobs.register_airports(spark, sf0001, output_root=str(tmp_path / "more"))
    assert registered.count() > enriched.count()
    assert spark.read.parquet(str(tmp_path / "more/airports")).count() == registered.count()


def test_rejects_are_written_apart(spark, sf0001, tmp_path):
    verdicts = jobs.validate_flights(spark, sf0001, str(tmp_path))
    rejects = spark.read.parquet(str(tmp_path / "checked_flights/valid=false"))
    assert 0 < rejects.count() == verdicts.where("NOT valid").count()
    assert rejects.where(F.size("reasons") == 0).count() == 0 and "flight_number" in rejects.columns


def test_scores_are_appended_under_new_ids(spark, tmp_path):
    path = str(tmp_path / "predictions")
    scores = spark.createDataFrame(
        [(7, 0.5, 0, None, "v", datetime(2026, 6, 1)), (9, 0.1, 0, None, "v", datetime(2026, 6, 1))],
        "flight_id long, predicted_delay_probability double, predicted_class int, predicted_delay_minutes double, "
        "model_version string, predicted_at timestamp")
    classifier_jobs.append_predictions(scores, path)
    before = set(os.listdir(path))
    classifier_jobs.append_predictions(scores, path)
    stored = spark.read.schema(PREDICTIONS_SCHEMA).parquet(path).collect()
    assert before <= set(os.listdir(path))
    assert sorted(r.id for r in stored) == [1, 3, 4, 6] and [r.flight_id for r in stored].count(7) == 2


def test_weather_append_leaves_earlier_files_alone(spark, sf0001, tmp_path):
    table = str(tmp_path / "weather")
    spark.read.parquet(os.path.join(sf0001, "weather_snapshots.parquet")).write.parquet(table)
    files = {f: os.stat(os.path.join(table, f)).st_mtime_ns for f in os.listdir(table)}
    stored = spark.read.parquet(table).count()
    first = upkeep_jobs.append_weather(spark, sf0001, table, str(tmp_path / "log"))
    assert first.count() > stored and first.select("id").distinct().count() == first.count()
    kept = {f: os.stat(os.path.join(table, f)).st_mtime_ns for f in files if f.startswith("part")}
    assert kept.items() <= files.items()


def _weather_poll(poll_id, cod=200):
    # Made-up weather responses.
    at = datetime(2026, 4, 1, poll_id)
    return (poll_id, "DOH", at, cod, None, None, 9000, (20.5, 20.0, 40, 1000), (3.0, 90), None, [])


def test_weather_stream_appends_each_poll_once(spark, tmp_path):
    stored = rows.weather(spark, [{"id": 5, "recorded_at": datetime(2026, 3, 1)}])
    tables = StoredTables(str(tmp_path / "t")).create(spark, weather=stored)
    landing = str(tmp_path / "landing")
    for i, polls in enumerate([[1, 2, 2], [2, 3], [1, 4]]):
        made = [_weather_poll(p) for p in polls] + [_weather_poll(9, 500)]
        spark.createDataFrame(made, WEATHER_POLLS_SCHEMA).coalesce(1).write.parquet(f"{landing}/{i}")
        ingest.ingest_weather_stream(spark, f"{landing}/*", tables, str(tmp_path / "checkpoint"))
    assert sorted(r.id for r in tables.weather(spark).collect()) == [5, 6, 7, 8, 9]
    assert spark.read.parquet(tables.path("weather_poll_errors")).count() == 1
    # What earlier batches wrote is not read again: with its files unreadable, the next batch still knows its polls.
    for file in (tmp_path / "t/weather_snapshots/load=0").rglob("*.parquet"):
        (file.parent / f".{file.name}.crc").unlink(missing_ok=True)
        file.write_bytes(b"not a table")
    spark.createDataFrame([_weather_poll(2), _weather_poll(7)], WEATHER_POLLS_SCHEMA).coalesce(1).write.parquet(f"{landing}/3")
    ingest.ingest_weather_stream(spark, f"{landing}/*", tables, str(tmp_path / "checkpoint"))
    assert [r.id for r in spark.read.parquet(tables.path("weather_snapshots/load=3")).collect()] == [12]
    (tmp_path / "landing/broken").mkdir()
    (tmp_path / "landing/broken/part-0.parquet").write_bytes(b"not a table")
    with pytest.raises(Exception):
        ingest.ingest_weather_stream(spark, f"{landing}/*", tables, str(tmp_path / "checkpoint"))


@pytest.mark.parametrize("job", [jobs.table_counts, jobs.verify_data])
def test_uris_and_plain_paths_give_the_same(spark, sf0001, job):
    plain, uri = job(spark, sf0001).collect(), job(spark, f"file://{sf0001}").collect()
    assert sorted(map(str, plain)) == sorted(map(str, uri))
    assert any("predictions" in str(r) for r in plain)


def test_board_shows_older_matches(spark):
    flights = rows.flights(spark, [
        {"origin": "DOH", "destination": f"A{i}", "scheduled_departure": datetime(2026, 3, 1 + i // 24, i % 24),
         "status": "cancelled" if i == 0 else "landed"} for i in range(60)])
    from flightlens.operators.board import flight_board

    assert [r.destination for r in flight_board(flights, status="cancelled").collect()] == ["A0"]


def test_iso_forms_and_zones_of_the_feed(spark):
    forms = {"20260714T100000": "2026-07-14 10:00:00", "2026-07-14T10:00:00.1234567+00:00": "2026-07-14 10:00:00.123456",
             "20260714": "2026-07-14 00:00:00", "2026-07-14T1000": "2026-07-14 10:00:00", "202607141": None, "2026-13-01": None}
    frame = spark.createDataFrame([(k,) for k in forms], "t string")
    assert {r.t: r.c for r in frame.select("t", local_clock(F.col("t")).cast("string").alias("c")).collect()} == forms
    zones = spark.createDataFrame([("EST",), ("HST",), ("ROC",), ("Mars/Olympus",)], "z string")
    iana, offset, resolved = resolve_zone(F.col("z"), known_zone_names(spark))
    noon = F.lit("2026-07-14 12:00:00").cast("timestamp_ntz")
    found = zones.select("z", F.hour(local_to_utc(noon, iana, offset)), resolved).collect()
    assert [tuple(r) for r in found] == [("EST", 17, True), ("HST", 22, True), ("ROC", 4, True), ("Mars/Olympus", 12, False)]


def test_numbers_and_white_space(spark):
    texts = {" 25.2 ": 25.2, "-3": -3.0, "1e2": 100.0, "NaN": None, "Infinity": None, "25.2d": None, "": None, "n/a": None}
    frame = spark.createDataFrame([(k,) for k in texts], "t string")
    assert {r.t: r.n for r in frame.select("t", number_in(F.col("t")).alias("n")).collect()} == texts
    odd = spark.createDataFrame([("\u0085 x ",), ("\ufeffx",)], "t string")
    assert [r[0] for r in odd.select(strip_space(F.col("t"))).collect()] == ["x", "\ufeffx"]


def test_instants_do_not_move_with_the_drivers_zone():
    code = (
        "from flightlens.sources.upkeep import LOCAL_CLOCK_BEFORE as t; from flightlens.session import in_utc; "
        "from datetime import datetime; print(t.timestamp(), in_utc(datetime(2026, 2, 9)).timestamp())"
    )
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    said = subprocess.run([sys.executable, "-c", code], cwd=root, env=os.environ | {"TZ": "Asia/Qatar"}, capture_output=True, text=True)
    expected = datetime(2026, 2, 9, tzinfo=timezone.utc).timestamp()
    assert said.stdout.split() == [str(expected)] * 2
