"""Folder layout of a live set of stored tables and the batch steps that update it.

Flights and airports are read through snapshots. ``root/_snapshots/N`` names the folder
of every departure date's flights and that of the airports. A batch writes new folders
beside those in use and then one new snapshot, which switches all readers at once: they
see the tables before the batch or after it, never a mixture. A batch cut off earlier
has changed nothing and is simply worked out again.

``root/weather_snapshots`` is partitioned by load and date. ``root/flight_rejects``,
``root/poll_errors`` and ``root/weather_poll_errors`` collect rejected rows and failed
responses by batch.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlens.operators.airports import register_airports
from flightlens.session import HUB, ensure_utc
from flightlens.sources import feeds as fd
from flightlens.sources import upkeep as up
from flightlens.sources.tables import (
    AIRPORT_COLUMNS, AIRPORTS_SCHEMA, FLIGHT_COLUMNS, FLIGHTS_SCHEMA, WEATHER_POLLS_SCHEMA,
    WEATHER_SCHEMA, find_paths, load_table, remove_folder,
)

#: Load that holds the readings a live table started with.
FIRST_LOAD = "stored"

_SNAPSHOT = "batch_id long, next_id long, folder string"


@dataclass(frozen=True)
class Snapshot:
    """What readers see: the folder of each date's flights and of the airports, relative to the root.

    ``batch_id`` is the last batch in it (-1 before the first), ``next_id`` the first free flight id.
    """

    number: int
    batch_id: int
    next_id: int
    flights: dict[str, str] = field(default_factory=dict)
    airports: str | None = None

    @property
    def folders(self) -> set[str]:
        return {*self.flights.values(), *([self.airports] if self.airports else [])}


def _date_folder(date) -> str:
    return f"{up.PARTITION_COLUMN}={date or '__HIVE_DEFAULT_PARTITION__'}"


@dataclass(frozen=True)
class StoredTables:
    """A live set of stored tables under one root folder. One stream of each kind may write to it."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def snapshot(self, spark: SparkSession) -> Snapshot:
        """The newest complete snapshot."""
        numbers = [int(path.split("/")[-2]) for path in find_paths(spark, self.path("_snapshots/*/_SUCCESS"))]
        if not numbers:
            return Snapshot(-1, -1, 1)
        rows = spark.read.schema(_SNAPSHOT).parquet(self.path(f"_snapshots/{max(numbers)}")).collect()
        flights = {r.folder.split("/")[-1]: r.folder for r in rows if r.folder and r.folder.startswith("flights/")}
        airports = next((r.folder for r in rows if r.folder and r.folder.startswith("airports/")), None)
        return Snapshot(max(numbers), rows[0].batch_id, rows[0].next_id, flights, airports)

    def publish(self, spark: SparkSession, snapshot: Snapshot) -> None:
        """Make a snapshot the current one; it counts once its last file, ``_SUCCESS``, is there."""
        rows = [(snapshot.batch_id, snapshot.next_id, name) for name in sorted(snapshot.folders) or [None]]
        spark.createDataFrame(rows, _SNAPSHOT).coalesce(1).write.mode("overwrite").parquet(
            self.path(f"_snapshots/{snapshot.number}"))

    def write_flights(self, spark: SparkSession, flights: DataFrame, version: str) -> dict[str, str]:
        """Write flights as a new version beside those in use; returns its folder for each date."""
        up.write_partitioned(flights, self.path(f"flights/{version}"), "scheduled_departure")
        dates = find_paths(spark, self.path(f"flights/{version}/{up.PARTITION_COLUMN}=*"))
        return {path.split("/")[-1]: "/".join(path.split("/")[-3:]) for path in dates}

    def read_flights(self, spark: SparkSession, snapshot: Snapshot, dates: list | None = None) -> DataFrame:
        """A snapshot's flights, of all departure dates or of some (``None`` for rows without one)."""
        names = snapshot.flights if dates is None else [name for name in map(_date_folder, dates) if name in snapshot.flights]
        if not names:
            return spark.createDataFrame([], FLIGHTS_SCHEMA)
        paths = [self.path(snapshot.flights[name]) for name in names]
        return spark.read.schema(FLIGHTS_SCHEMA).parquet(*paths).select(*FLIGHT_COLUMNS)

    def flights(self, spark: SparkSession) -> DataFrame:
        return self.read_flights(spark, self.snapshot(spark))

    def airports(self, spark: SparkSession) -> DataFrame:
        folder = self.snapshot(spark).airports
        return spark.read.schema(AIRPORTS_SCHEMA).parquet(self.path(folder)).select(*AIRPORT_COLUMNS)

    def weather_loads(self, spark: SparkSession) -> DataFrame:
        """Stored readings with the ``load`` that wrote them."""
        schema = T.StructType([*WEATHER_SCHEMA.fields, T.StructField("load", T.StringType())])
        return up.read_partitioned(spark, self.path("weather_snapshots"), schema)

    def weather(self, spark: SparkSession) -> DataFrame:
        return self.weather_loads(spark).drop("load")

    def create(self, spark: SparkSession, flights: DataFrame | None = None, airports: DataFrame | None = None,
               weather: DataFrame | None = None) -> StoredTables:
        """Write the first content of the tables; those not given are left as they are."""
        ensure_utc(spark)
        old = self.snapshot(spark)
        new = replace(old, number=old.number + 1)
        if flights is not None:
            folders = self.write_flights(spark, flights, f"start-{new.number}")
            new = replace(new, flights=folders, next_id=up.next_id(flights))
        if airports is not None:
            new = replace(new, airports=f"airports/start-{new.number}")
            airports.write.parquet(self.path(new.airports))
        if weather is not None:
            up.write_partitioned(weather, self.path(f"weather_snapshots/load={FIRST_LOAD}"), "recorded_at")
        if new.folders != old.folders:
            self.publish(spark, new)
        return self

    def initialize(self, spark: SparkSession, data_dir: str,
                   names: tuple[str, ...] = ("flights", "weather_snapshots", "airports")) -> StoredTables:
        """Copy stored tables of a data folder into this layout (flights and weather by date)."""
        flights, weather, airports = (
            load_table(spark, data_dir, name) if name in names else None
            for name in ("flights", "weather_snapshots", "airports"))
        return self.create(spark, flights, airports, weather)


#: What the merge needs of a record's response.
_OF_POLL = ("landed_at", "polled_at", "page_offset")


def _checked(records: DataFrame, folder: str, zone_names: list[str], *keep: str) -> DataFrame:
    """Normalize and check raw records once, store them in ``folder`` and read them back."""
    checked = fd.with_validation(fd.normalize_flight_records(records, zone_names, keep=(*_OF_POLL, *keep)))
    checked.write.mode("overwrite").parquet(folder)
    return records.sparkSession.read.schema(checked.schema).parquet(folder)


def write_records(polls: DataFrame, folder: str, zone_names: list[str]) -> DataFrame:
    """Normalize and check every record of the polls once, store them in ``folder`` and read them back."""
    return _checked(fd.read_flight_feed(polls), folder, zone_names)


def _landed(polls: DataFrame, schema: T.StructType, folder: str) -> DataFrame:
    """A stored copy of a micro-batch: its stream's state is updated by exactly one run of the batch."""
    polls.write.mode("overwrite").parquet(folder)
    return polls.sparkSession.read.schema(schema).parquet(folder)


def apply_flight_polls(
    spark: SparkSession, tables: StoredTables, polls: DataFrame, batch_id: int, zone_names: list[str],
    hub: str = HUB, made: set[str] | None = None, distinct: bool = False,
) -> None:
    """Apply one batch of flight poll responses to the stored tables, exactly once.

    ``polls`` must not repeat polls of earlier batches; ``distinct`` says that they do not
    repeat each other either. They are read once, as that updates the state of their stream.
    A batch that is in the current snapshot already is skipped. ``made`` collects the folders this run wrote; those that
    neither the current snapshot nor the one before names are removed again.
    """
    ensure_utc(spark)
    made = set() if made is None else made
    version, work = f"batch-{batch_id}", f"_work/flights-{batch_id}"
    made.add(work)
    of_response = ("airport_code", "direction", "error")
    fresh = polls if distinct else polls.dropDuplicates(["poll_id"])
    responses = _checked(fd.read_responses(fresh), tables.path(f"{work}/records"), zone_names, *of_response)
    old = tables.snapshot(spark)
    if old.batch_id >= batch_id:
        return
    fd.describe_errors(responses.where(F.col("error").isNotNull())).write.mode("overwrite").parquet(
        tables.path(f"poll_errors/batch_id={batch_id}"))
    records = responses.where(F.col("position").isNotNull()).drop(*of_response)
    records.where(~F.col("valid")).write.mode("overwrite").parquet(tables.path(f"flight_rejects/batch_id={batch_id}"))
    valid = records.where(F.col("valid"))
    airports = f"airports/{version}"
    register_airports(tables.airports(spark), valid, hub).write.mode("overwrite").parquet(tables.path(airports))

    updates = up.flight_updates(valid)
    touched = [r[0] for r in updates.select(F.to_date("scheduled_departure")).distinct().collect()]
    merged = up.merge_flights(tables.read_flights(spark, old, touched), updates, old.next_id)
    folders = tables.write_flights(spark, merged, version) if touched else {}
    new = Snapshot(old.number + 1, batch_id, old.next_id, old.flights | folders, airports)
    top = tables.read_flights(spark, replace(new, flights=folders)).agg(F.max("id")).first()[0]
    tables.publish(spark, replace(new, next_id=max(old.next_id, int(top or 0) + 1)))

    made |= {airports, *folders.values(), f"_snapshots/{new.number}"}
    in_use = new.folders | old.folders | {f"_snapshots/{number}" for number in (old.number, new.number)}
    for folder in made - in_use:
        remove_folder(spark, tables.path(folder))
        made.discard(folder)


def apply_weather_polls(
    spark: SparkSession, tables: StoredTables, polls: DataFrame, batch_id: int, first_id: int,
) -> None:
    """Append the readings of a batch of weather responses, which repeats no polls of earlier batches.

    A batch writes only its own load of the table and its own part of the error log, and
    replaces both when it is repeated. A reading's id is its poll's, counted from ``first_id``.
    """
    ensure_utc(spark)
    work = tables.path(f"_work/weather-{batch_id}")
    fresh = _landed(polls, WEATHER_POLLS_SCHEMA, work)
    readings = up.new_weather_rows(fd.normalize_weather(fresh), first_id)
    up.write_partitioned(readings, tables.path(f"weather_snapshots/load={batch_id}"), "recorded_at")
    fd.weather_poll_errors(fresh).write.mode("overwrite").parquet(tables.path(f"weather_poll_errors/load={batch_id}"))
    remove_folder(spark, work)
