"""Named jobs over a data folder of stored tables.

Each job reads only the tables it needs, pruned to the columns it uses. Jobs that
only read return a lazy DataFrame, except that numbering a large result and
learning feature statistics run Spark jobs at the call. Jobs that keep a table
write it under ``output_root``, by default a new folder under the shared
checkpoint folder, and return what they wrote.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions.times import known_zone_names
from flightlens.model import features as feat
from flightlens.operators import airports as ap
from flightlens.operators import board as bd
from flightlens.operators import codeshares as cs
from flightlens.operators import delays as dl
from flightlens.operators import forecast as fc
from flightlens.operators import listings as ls
from flightlens.operators import quality as qa
from flightlens.operators import rotations as rt
from flightlens.operators import weather as wx
from flightlens.session import HUB, checkpoint_dir, ensure_utc, scratch_path
from flightlens.sources import feeds as fd
from flightlens.sources.reference import airport_lookup
from flightlens.sources.tables import SOLD_FLIGHTS_SCHEMA, load_table, table_path


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return load_table(spark, data_dir, name)


def _written(df: DataFrame, root: str, name: str) -> DataFrame:
    df.write.mode("overwrite").parquet(f"{root}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{root}/{name}")


# Airports

def read_airport_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport lookup built from the public list: one current line per IATA code."""
    return airport_lookup(_t(spark, data_dir, "airport_reference"))


def stub_airports(spark: SparkSession, data_dir: str, rule: str = "name_null") -> DataFrame:
    return ap.stub_airports(_t(spark, data_dir, "airports"), rule)


def enrichment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ap.enrichment_report(_t(spark, data_dir, "airports"), read_airport_reference(spark, data_dir))


def enrich_airports(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Write the airports with their stubs filled in, and ``enrichment_report`` on which were matched."""
    root = output_root or scratch_path(spark, "tables")
    airports, lookup = _t(spark, data_dir, "airports"), read_airport_reference(spark, data_dir)
    _written(ap.enrichment_report(airports, lookup), root, "enrichment_report")
    return _written(ap.enrich_airports(airports, lookup), root, "airports")


def hub_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ap.hub_routes(_t(spark, data_dir, "airports"))


def list_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return ls.list_airports(_t(spark, data_dir, "airports"))


def airport_directory(spark: SparkSession, data_dir: str, query: str = "") -> DataFrame:
    return ap.airport_directory(_t(spark, data_dir, "airports"), query)


def airport_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return ap.airport_coverage(_t(spark, data_dir, "airports"))


def register_airports(spark: SparkSession, data_dir: str, hub: str = HUB,
                      output_root: str | None = None) -> DataFrame:
    """Write the airports with a stub for every code that only the flights know."""
    registered = ap.register_airports(_t(spark, data_dir, "airports"), _t(spark, data_dir, "flights"), hub)
    return _written(registered, output_root or scratch_path(spark, "tables"), "airports")


# Data checks

def _stored(spark: SparkSession, data_dir: str) -> dict[str, DataFrame | None]:
    ensure_utc(spark)
    return {
        name: (load_table(spark, data_dir, name) if table_path(spark, data_dir, name) else None)
        for name in qa.STORED_TABLES
    }


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.check_keys(_t(spark, data_dir, "airports"), _t(spark, data_dir, "flights"),
                         _t(spark, data_dir, "weather_snapshots"))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.table_counts(spark, _stored(spark, data_dir))


def verify_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.verify_data(spark, _stored(spark, data_dir))


def data_freshness(spark: SparkSession, data_dir: str, as_of: datetime | None = None,
                   window: timedelta = qa.FRESH_WINDOW) -> DataFrame:
    """Freshness at ``as_of``; by default the instant of the last fetch plus one hour."""
    flights = _t(spark, data_dir, "flights")
    if as_of is None:
        latest = flights.agg(F.max(F.unix_micros("fetched_at"))).first()[0]
        as_of = datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=latest or 0, hours=1)
    return qa.data_freshness(flights, as_of, window)


def status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ls.status_mix(_t(spark, data_dir, "flights"))


def recent_flights(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return ls.recent_flights(_t(spark, data_dir, "flights"), n)


def recent_weather(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return ls.recent_weather(_t(spark, data_dir, "weather_snapshots"), n)


def recent_weather_per_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return ls.recent_weather_per_airport(_t(spark, data_dir, "weather_snapshots"))


def aircraft_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.aircraft_coverage(_t(spark, data_dir, "flights"))


# Flights

def physical_flights(spark: SparkSession, data_dir: str, origin: str | None = None,
                     destination: str | None = None, limit: int = 50) -> DataFrame:
    return cs.physical_flights(_t(spark, data_dir, "flights"), origin, destination, limit)


def distinct_physical(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.distinct_physical(_t(spark, data_dir, "flights"))


def physical_flights_coalesced(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.physical_flights_coalesced(_t(spark, data_dir, "flights"))


def flag_implausible_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return dl.flag_implausible_delays(_t(spark, data_dir, "flights"))


def delay_stats(spark: SparkSession, data_dir: str, lo: int = dl.PLAUSIBLE_LOW, hi: int = dl.PLAUSIBLE_HIGH,
                min_rows: int = dl.MIN_ROWS_FOR_STATS) -> DataFrame:
    """How late physical departures leave: counts, mean, extremes and quartiles of plausible delays."""
    return dl.delay_stats(_t(spark, data_dir, "flights"), lo, hi, min_rows)


def delay_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return dl.delay_by_weather(_t(spark, data_dir, "flights"), _t(spark, data_dir, "weather_snapshots"))


def delay_by_airline_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return dl.delay_by_airline_route(_t(spark, data_dir, "flights"))


def departure_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return dl.departure_delay(_t(spark, data_dir, "flights"))


def get_flight(spark: SparkSession, data_dir: str, flight_id: int | None = None) -> DataFrame:
    """One flight by id; by default the lowest stored id."""
    flights = _t(spark, data_dir, "flights")
    if flight_id is None:
        flight_id = flights.agg(F.min("id")).first()[0]
        if flight_id is None:
            return flights.limit(0)
    return ls.get_flight(flights, flight_id)


def list_flights(spark: SparkSession, data_dir: str, origin: str | None = None, status: str | None = None,
                 limit: int = 50) -> DataFrame:
    return ls.list_flights(_t(spark, data_dir, "flights"), origin, status, limit)


# Board

def status_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return bd.status_options(_t(spark, data_dir, "flights"))


def hub_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return bd.hub_events(_t(spark, data_dir, "flights"))


def delay_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return bd.delay_bands(_t(spark, data_dir, "flights"))


def split_codeshares(spark: SparkSession, data_dir: str) -> DataFrame:
    return bd.split_codeshares(_t(spark, data_dir, "flights"))


def board_filter(spark: SparkSession, data_dir: str, direction: str = "all", status: str = "all",
                 query: str = "") -> DataFrame:
    return bd.board_filter(_t(spark, data_dir, "flights"), direction, status, query)


def flight_board(spark: SparkSession, data_dir: str, direction: str = "all", status: str = "all",
                 query: str = "", limit: int = 50) -> DataFrame:
    return bd.flight_board(_t(spark, data_dir, "flights"), direction, status, query, limit)


# Feeds

def read_flight_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.read_flight_feed(_t(spark, data_dir, "flight_polls"))


def flight_poll_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.flight_poll_errors(_t(spark, data_dir, "flight_polls"))


def codeshare_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which airlines sell seats on whose flights, from all polls."""
    path = table_path(spark, data_dir, "flight_polls")
    return cs.codeshare_partners(spark.read.schema(SOLD_FLIGHTS_SCHEMA).parquet(path))


def missing_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the flight feed lacks per day and field, beside the day's failed polls."""
    polls = _t(spark, data_dir, "flight_polls")
    records = fd.normalize_flight_records(fd.read_flight_feed(polls), known_zone_names(spark), keep=("polled_at",))
    return qa.missing_data(polls, records)


def localize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.localize_timestamps(read_flight_feed(spark, data_dir), known_zone_names(spark))


def normalize_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.normalize_flight_records(read_flight_feed(spark, data_dir), known_zone_names(spark))


def validate_flights(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Write normalized rows to ``checked_flights``, valid ones and rejects with reasons in folders of their own."""
    path = f"{output_root or scratch_path(spark, 'tables')}/checked_flights"
    checked = fd.with_validation(normalize_flight_records(spark, data_dir))
    checked.write.mode("overwrite").partitionBy("valid").parquet(path)
    return spark.read.schema(checked.schema).parquet(path).select("poll_id", "position", "valid", "reasons")


def combine_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.combine_feeds(read_flight_feed(spark, data_dir), _t(spark, data_dir, "tracked_airports"))


def normalize_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.normalize_weather(_t(spark, data_dir, "weather_polls"))


def weather_poll_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.weather_poll_errors(_t(spark, data_dir, "weather_polls"))


# Weather join and rotations

def nearest_weather(spark: SparkSession, data_dir: str, tolerance: timedelta = wx.WEATHER_TOLERANCE) -> DataFrame:
    physical = cs.physical_flights_coalesced(_t(spark, data_dir, "flights"))
    return wx.nearest_weather(physical, _t(spark, data_dir, "weather_snapshots"), tolerance, "nearest")


def nearest_weather_backward(spark: SparkSession, data_dir: str,
                             tolerance: timedelta = wx.WEATHER_TOLERANCE) -> DataFrame:
    physical = cs.physical_flights_coalesced(_t(spark, data_dir, "flights"))
    return wx.nearest_weather(physical, _t(spark, data_dir, "weather_snapshots"), tolerance, "backward")


def cascade_candidates(spark: SparkSession, data_dir: str, min_turn: int = rt.MIN_TURN_MINUTES,
                       max_turn: int = rt.MAX_TURN_MINUTES) -> DataFrame:
    return rt.cascade_candidates(_t(spark, data_dir, "flights"), min_turn, max_turn)


def airports_to_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports where polling would show most of the legs that aircraft rotations lack."""
    return rt.airports_to_track(_t(spark, data_dir, "flights"), _t(spark, data_dir, "tracked_airports"))


def cascade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.cascade_summary(cascade_candidates(spark, data_dir))


def cascade_diagnostic(spark: SparkSession, data_dir: str, min_turn: int = rt.MIN_TURN_MINUTES,
                       max_turn: int = rt.MAX_TURN_MINUTES) -> DataFrame:
    return rt.cascade_diagnostic(_t(spark, data_dir, "flights"), min_turn, max_turn)


def delay_propagation(spark: SparkSession, data_dir: str,
                      created_at: datetime = datetime(2026, 6, 1, tzinfo=timezone.utc),
                      output_root: str | None = None) -> DataFrame:
    """Trace delays down each aircraft's legs; writes the links followed to ``cascade_links``."""
    chains = rt.delay_propagation(_t(spark, data_dir, "flights"))
    links = rt.followed_links(chains).withColumn("created_at", F.lit(created_at).cast("timestamp"))
    _written(links, output_root or scratch_path(spark, "tables"), "cascade_links")
    return chains.drop("previous_flight_id")


def forecast_delays(spark: SparkSession, data_dir: str, horizon: int = 30) -> DataFrame:
    return fc.forecast_delays(_t(spark, data_dir, "flights"), horizon)


# Classifier features

def _coalesced(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.physical_flights_coalesced(_t(spark, data_dir, "flights"))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.calendar_features(_coalesced(spark, data_dir))


def label_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.label_delays(_coalesced(spark, data_dir))


def training_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.training_readiness(feat.label_delays(_coalesced(spark, data_dir)))


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.training_rows(_coalesced(spark, data_dir), _t(spark, data_dir, "weather_snapshots"))


def _stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training rows, computed once for all the statistics that are taken from them."""
    rows = training_rows(spark, data_dir)
    checkpoint_dir(spark)
    return rows.checkpoint()


def impute_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.impute_medians(_stored_rows(spark, data_dir)).drop("airline_primary")


def impute_medians_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.impute_medians(_stored_rows(spark, data_dir), approx=True).drop("airline_primary")


def stratified_split(spark: SparkSession, data_dir: str, share: float = feat.TEST_SHARE,
                     seed: int = feat.SPLIT_SEED) -> DataFrame:
    return feat.stratified_split(_stored_rows(spark, data_dir), share, seed).select(
        *cs.PHYSICAL_KEY, "is_delayed", "split")


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.one_hot_features(feat.stratified_split(_stored_rows(spark, data_dir)))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.standardize_features(feat.stratified_split(feat.impute_medians(_stored_rows(spark, data_dir))))
