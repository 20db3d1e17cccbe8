"""Builders of small frames with the stored tables' schemas."""

from __future__ import annotations

from datetime import datetime

from flightlens.sources.tables import AIRPORTS_SCHEMA, FLIGHTS_SCHEMA, WEATHER_SCHEMA


def _rows(schema, items: list[dict]) -> list[tuple]:
    return [tuple(item.get(f.name) for f in schema.fields) for item in items]


def flights(spark, items: list[dict]):
    filled = []
    for i, item in enumerate(items, start=1):
        row = {"id": i, "flight_number": f"XX{i}", "fetched_at": datetime(2026, 3, 1)}
        row.update(item)
        filled.append(row)
    return spark.createDataFrame(_rows(FLIGHTS_SCHEMA, filled), FLIGHTS_SCHEMA)


def weather(spark, items: list[dict]):
    filled = []
    for i, item in enumerate(items, start=1):
        row = {"id": i, "fetched_at": datetime(2026, 3, 1)}
        row.update(item)
        filled.append(row)
    return spark.createDataFrame(_rows(WEATHER_SCHEMA, filled), WEATHER_SCHEMA)


def airports(spark, items: list[dict]):
    filled = [{"is_hub": False, **item} for item in items]
    return spark.createDataFrame(_rows(AIRPORTS_SCHEMA, filled), AIRPORTS_SCHEMA)
