"""A flight stream that is cut off anywhere and started again gives the tables of an unbroken run."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from flightlens.sources import upkeep as up
from flightlens.streaming import ingest
from flightlens.streaming import tables as st
from tests import rows
from tests.test_upkeep import _land, _poll, _record, _tables


def _batches():
    # Made-up poll responses; the second batch repeats a poll of the first.
    undated = [_record("scheduled", scheduled=None), _record("active", "Carrier", scheduled=None)]
    return [
        [_poll(1, 1, [_record("scheduled"), undated[0]]), _poll(2, 2, [undated[1]])],
        [_poll(2, 2, [undated[1]]), _poll(3, 3, [_record("landed"), *undated])],
    ]


def _state(spark, tables):
    return sorted(map(str, tables.flights(spark).collect())), sorted(map(str, tables.airports(spark).collect()))


def _stored(spark, root):
    return _tables(spark, root, rows.flights(spark, [{"id": 100, "scheduled_departure": datetime(2026, 4, 10, 7)}]))


def _run(spark, folder, tables):
    return ingest.ingest_flight_stream(spark, f"{folder}/landing/*", tables, f"{folder}/checkpoint")


@pytest.fixture(scope="module")
def unbroken(spark, tmp_path_factory):
    """The tables before the first batch and after each one."""
    root = tmp_path_factory.mktemp("unbroken")
    tables = _stored(spark, str(root / "t"))
    states = [_state(spark, tables)]
    for i, batch in enumerate(_batches()):
        _land(spark, f"{root}/landing", str(i), batch)
        _run(spark, root, tables)
        states.append(_state(spark, tables))
    return states


@pytest.mark.parametrize(("at", "broken"), [
    ("register_airports", 1), ("write_flights", 0), ("publish", 1), ("remove_folder", 0), ("remove_folder", 1)])
def test_restart_equals_unbroken_run(spark, tmp_path, monkeypatch, unbroken, at, broken):
    tables = _stored(spark, str(tmp_path / "t"))
    for i, batch in enumerate(_batches()):
        _land(spark, f"{tmp_path}/landing", str(i), batch)
        if i == broken:
            with monkeypatch.context() as patch:
                owner = st.StoredTables if hasattr(st.StoredTables, at) else st
                step = getattr(owner, at)

                def failing(*args):
                    if at == "write_flights":
                        step(*args)
                    raise RuntimeError("cut off")

                patch.setattr(owner, at, failing)
                with pytest.raises(Exception, match="cut off"):
                    _run(spark, tmp_path, tables)
            # A reader sees the tables before the batch or after it, never some of both.
            assert _state(spark, tables) == unbroken[i + (at == "remove_folder")]
        _run(spark, tmp_path, tables)
        assert _state(spark, tables) == unbroken[i + 1]
    ids = [r.id for r in tables.flights(spark).collect()]
    assert len(ids) == len(set(ids)) == 6


def test_superseded_folders_are_removed(spark, tmp_path):
    tables, made = _stored(spark, str(tmp_path / "t")), set()
    for i in range(4):
        _land(spark, f"{tmp_path}/landing", str(i), [_poll(i + 1, i + 1, [_record("active")])])
        before = tables.flights(spark)
        st.apply_flight_polls(
            spark, tables, spark.read.parquet(f"{tmp_path}/landing/{i}"), i, ["Asia/Qatar", "Europe/London"], made=made)
        assert before.count() == min(i, 1) + 1, "a reader of the last snapshot can finish"
    with_dates = {path.parent.name for path in (tmp_path / "t/flights").glob("*/part_date=*")}
    assert with_dates == {"start-0", "batch-2", "batch-3"}
    assert set(os.listdir(tmp_path / "t/airports")) - {"start-0"} == {"batch-2", "batch-3"}
    assert not [name for name in os.listdir(tmp_path / "t/_work") if not name.startswith(".")]


def test_stored_rows_never_merge_with_each_other(spark):
    # Two stored rows with one key, which only an update changes.
    same = {"flight_number": "QR1", "scheduled_departure": datetime(2026, 4, 10, 7)}
    stored = rows.flights(spark, [{**same, "id": 1, "status": "scheduled"}, {**same, "id": 2, "status": "active"}])
    none = stored.limit(0).withColumn("_ord", F.lit(1))
    assert up.merge_flights(stored, none, 3).count() == 2


def test_large_dates_are_written_by_several_tasks(spark, tmp_path):
    flights = spark.range(60_000).select(
        F.lit(datetime(2026, 4, 10)).alias("at"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "512k")
    try:
        up.write_partitioned(flights, str(tmp_path / "t"), "at")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(list((tmp_path / "t").glob("part_date=*"))) == 1
    assert len(list((tmp_path / "t").glob("part_date=*/*.parquet"))) > 1
