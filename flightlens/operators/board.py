"""The hub board: direction, hub-local time labels, delay badges and codeshare splits.

All columns of the board derive from one codeshare collapse, so building the
board adds projections and filters but no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.numbering import number_small, number_sorted
from flightlens.functions.text import matches_search
from flightlens.operators.codeshares import PHYSICAL_KEY, collapse_codeshares, newest_first
from flightlens.session import HUB

# Hub display clock: UTC+3, written with the zone's abbreviation.
HUB_OFFSET_MINUTES = 180
HUB_LABEL_FORMAT = "MM dd HH:mm 'AST'"
NO_VALUE = "—"  # em dash, shown for a missing value or a flight not touching the hub

# Delay badges: at most 15 minutes is on time, up to 60 is moderate, beyond is severe.
ON_TIME_MAX = 15
MODERATE_MAX = 60


def with_hub_events(physical: DataFrame, hub: str = HUB, offset_minutes: int = HUB_OFFSET_MINUTES) -> DataFrame:
    """Add direction relative to the hub, the hub-side event time and its hub-local label."""
    origin_is_hub = F.col("origin") == F.lit(hub)
    dest_is_hub = F.col("destination") == F.lit(hub)
    direction = (
        F.when(F.coalesce(origin_is_hub, F.lit(False)), F.lit("DEP"))
        .when(F.coalesce(dest_is_hub, F.lit(False)), F.lit("ARR"))
        .otherwise(F.lit(NO_VALUE))
    )
    event_time = F.when(direction == "ARR", F.col("scheduled_arrival")).otherwise(F.col("scheduled_departure"))
    shifted = F.col("event_time") + F.make_dt_interval(mins=F.lit(offset_minutes))
    return (
        physical.withColumn("direction", direction)
        .withColumn("event_time", event_time)
        .withColumn("label", F.coalesce(F.date_format(shifted, HUB_LABEL_FORMAT), F.lit(NO_VALUE)))
    )


def hub_events(flights: DataFrame, hub: str = HUB, offset_minutes: int = HUB_OFFSET_MINUTES) -> DataFrame:
    """Every physical flight with its direction, hub-side event time and hub-local label."""
    return with_hub_events(collapse_codeshares(flights), hub, offset_minutes).select(
        *PHYSICAL_KEY, "direction", "event_time", "label")


def band_columns(delay: Column, status: Column) -> tuple[Column, Column]:
    """(band, badge text) of a delay: neutral shows the status, then green, amber or red."""
    minutes_text = F.concat(F.lit("+"), delay.cast("string"), F.lit("m"))
    band = (
        F.when(delay.isNull(), F.lit("neutral"))
        .when(delay <= ON_TIME_MAX, F.lit("green"))
        .when(delay <= MODERATE_MAX, F.lit("amber"))
        .otherwise(F.lit("red"))
    )
    label = (
        F.when(delay.isNull(), status)
        .when(delay <= ON_TIME_MAX, F.lit("On time"))
        .otherwise(minutes_text)
    )
    return band, label


def delay_bands(flights: DataFrame) -> DataFrame:
    """Every physical flight's delay badge."""
    band, label = band_columns(F.col("delay_minutes"), F.col("status"))
    return collapse_codeshares(flights).select(
        *PHYSICAL_KEY, "delay_minutes", band.alias("band"), label.alias("label"))


def split_columns(numbers: Column) -> tuple[Column, Column, Column]:
    """(primary number, partner numbers, partner count) of a ', '-joined number list."""
    pieces = F.transform(F.split(numbers, ","), lambda p: F.trim(p))
    partners = F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0)))
    return F.get(pieces, 0), partners, F.size(partners)


def split_codeshares(flights: DataFrame) -> DataFrame:
    """Every physical flight's primary number and its partners."""
    primary, partners, extra = split_columns(F.col("flight_numbers"))
    return collapse_codeshares(flights).select(
        *PHYSICAL_KEY, primary.alias("primary_number"), partners.alias("partner_numbers"),
        extra.cast("int").alias("extra_count"))


def status_options(flights: DataFrame) -> DataFrame:
    """Distinct statuses of physical flights, sorted, NULL last."""
    statuses = collapse_codeshares(flights).select("status").distinct()
    out = number_small(statuses, [F.col("status").asc_nulls_last()])
    return out.select("status", F.col("position").cast("int"))


def _board_rows(
    board: DataFrame, direction: str = "all", status: str = "all", query: str | None = None,
) -> DataFrame:
    rows = board
    if direction and direction != "all":
        rows = rows.where(F.col("direction") == F.lit(direction))
    if status and status != "all":
        rows = rows.where(F.col("status") == F.lit(status))
    return rows.where(matches_search(
        query, F.col("flight_numbers"), F.col("origin"), F.col("destination"), F.col("airline_primary")))


def board_order() -> list[Column]:
    """Earliest hub event first (NULL last), then numbers, route and departure times."""
    return [
        F.col("event_time").asc_nulls_last(),
        F.col("flight_numbers").asc_nulls_last(),
        F.col("origin").asc_nulls_last(),
        F.col("destination").asc_nulls_last(),
        F.col("actual_departure").asc_nulls_last(),
        F.col("scheduled_departure").asc_nulls_last(),
    ]


def board_filter(
    flights: DataFrame,
    direction: str = "all",
    status: str = "all",
    query: str | None = None,
    hub: str = HUB,
) -> DataFrame:
    """All physical flights passing the board's filters, earliest hub event first, numbered."""
    board = with_hub_events(collapse_codeshares(flights), hub)
    rows = _board_rows(board, direction, status, query)
    numbered = number_sorted(rows, board_order())
    return numbered.select(
        F.col("position").cast("int"), *PHYSICAL_KEY, "flight_numbers", "airline_primary", "status", "direction",
        "event_time", "label")


def flight_board(
    flights: DataFrame,
    direction: str = "all",
    status: str = "all",
    query: str | None = None,
    limit: int = 50,
    hub: str = HUB,
) -> DataFrame:
    """The hub board as shown: the newest ``limit`` physical flights that pass the filters, by event time.

    Each row carries direction, hub-local label, delay badge and codeshare split.
    """
    board = _board_rows(with_hub_events(collapse_codeshares(flights), hub), direction, status, query)
    newest = board.orderBy(*newest_first()).limit(int(limit))
    band, badge = band_columns(F.col("delay_minutes"), F.col("status"))
    primary, partners, extra = split_columns(F.col("flight_numbers"))
    rows = newest.select(
        *PHYSICAL_KEY, "flight_numbers", primary.alias("primary_number"), partners.alias("partner_numbers"),
        extra.cast("int").alias("extra_count"), "airline_primary", "status", "delay_minutes",
        band.alias("band"), badge.alias("badge"), "direction", "event_time", "label")
    out = number_small(rows, board_order())
    return out.select(F.col("position").cast("int"), *[c for c in rows.columns])
