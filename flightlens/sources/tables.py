"""Schemas of the stored tables and scans that read them.

Every scan passes an explicit schema so that Parquet files written by older
versions (missing a later column) still load, and so that column pruning and
filter pushdown reach the file reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from flightlens.session import ensure_utc

FLIGHTS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("flight_number", T.StringType()),
    T.StructField("airline", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("scheduled_departure", T.TimestampType()),
    T.StructField("actual_departure", T.TimestampType()),
    T.StructField("scheduled_arrival", T.TimestampType()),
    T.StructField("actual_arrival", T.TimestampType()),
    T.StructField("aircraft_registration", T.StringType()),
    T.StructField("aircraft_icao24", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("delay_minutes", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
])

FLIGHT_COLUMNS = [f.name for f in FLIGHTS_SCHEMA.fields]

WEATHER_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("airport_code", T.StringType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("temperature_c", T.DoubleType()),
    T.StructField("wind_speed_ms", T.DoubleType()),
    T.StructField("visibility_m", T.IntegerType()),
    T.StructField("precipitation_mm", T.DoubleType()),
    T.StructField("condition_code", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

WEATHER_COLUMNS = [f.name for f in WEATHER_SCHEMA.fields]

AIRPORTS_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("is_hub", T.BooleanType()),
])

AIRPORT_COLUMNS = [f.name for f in AIRPORTS_SCHEMA.fields]

PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("flight_id", T.LongType()),
    T.StructField("predicted_delay_probability", T.DoubleType()),
    T.StructField("predicted_delay_minutes", T.DoubleType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("predicted_at", T.TimestampType()),
])

CASCADE_LINKS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("aircraft_registration", T.StringType()),
    T.StructField("aircraft_icao24", T.StringType()),
    T.StructField("upstream_flight_id", T.LongType()),
    T.StructField("downstream_flight_id", T.LongType()),
    T.StructField("turnaround_minutes", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
])

_ERROR = T.StructType([T.StructField("code", T.StringType()), T.StructField("message", T.StringType())])
_PAGINATION = T.StructType([T.StructField("offset", T.IntegerType())])
_ENDPOINT = T.StructType([
    T.StructField(n, T.StringType())
    for n in ["iata", "timezone", "scheduled", "actual"]
])
_RECORD = T.StructType([
    T.StructField("flight_status", T.StringType()),
    T.StructField("departure", _ENDPOINT),
    T.StructField("arrival", _ENDPOINT),
    T.StructField("airline", T.StructType([T.StructField("name", T.StringType())])),
    T.StructField("flight", T.StructType([T.StructField(n, T.StringType()) for n in ["iata", "icao"]])),
    T.StructField("aircraft", T.StructType([T.StructField(n, T.StringType()) for n in ["registration", "icao24"]])),
])

# Poll responses carry more fields; only these are read from the files.
FLIGHT_POLLS_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("airport_code", T.StringType()),
    T.StructField("direction", T.StringType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("error", _ERROR),
    T.StructField("pagination", _PAGINATION),
    T.StructField("data", T.ArrayType(_RECORD)),
])

def _texts(*names: str) -> T.StructType:
    return T.StructType([T.StructField(name, T.StringType()) for name in names])


#: What the flight polls say about who sells and who flies; the other fields are not read.
SOLD_FLIGHTS_SCHEMA = T.StructType([
    T.StructField("error", _ERROR),
    T.StructField("data", T.ArrayType(T.StructType([
        T.StructField("flight_date", T.StringType()),
        T.StructField("airline", _texts("iata")),
        T.StructField("flight", T.StructType([
            T.StructField("iata", T.StringType()),
            T.StructField("codeshared", _texts("airline_iata", "flight_iata")),
        ])),
    ]))),
])

WEATHER_POLLS_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("airport_code", T.StringType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("cod", T.IntegerType()),
    T.StructField("message", T.StringType()),
    T.StructField("dt", T.LongType()),
    T.StructField("visibility", T.IntegerType()),
    T.StructField("main", T.StructType([
        T.StructField("temp", T.DoubleType()),
        T.StructField("feels_like", T.DoubleType()),
        T.StructField("humidity", T.IntegerType()),
        T.StructField("pressure", T.IntegerType()),
    ])),
    T.StructField("wind", T.StructType([T.StructField("speed", T.DoubleType()), T.StructField("deg", T.IntegerType())])),
    T.StructField("rain", T.StructType([T.StructField("1h", T.DoubleType())])),
    T.StructField("weather", T.ArrayType(T.StructType([
        T.StructField("id", T.IntegerType()),
        T.StructField("main", T.StringType()),
        T.StructField("description", T.StringType()),
    ]))),
])

AIRPORT_REFERENCE_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType())]
    + [T.StructField(n, T.StringType()) for n in [
        "ident", "type", "name", "latitude_deg", "longitude_deg", "elevation_ft", "iso_country",
        "iso_region", "municipality", "iata_code", "keywords"]]
)

TRACKED_AIRPORTS_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("poll_rank", T.IntegerType()),
])

SCHEMAS = {
    "flights": FLIGHTS_SCHEMA,
    "weather_snapshots": WEATHER_SCHEMA,
    "airports": AIRPORTS_SCHEMA,
    "predictions": PREDICTIONS_SCHEMA,
    "cascade_links": CASCADE_LINKS_SCHEMA,
    "flight_polls": FLIGHT_POLLS_SCHEMA,
    "weather_polls": WEATHER_POLLS_SCHEMA,
    "airport_reference": AIRPORT_REFERENCE_SCHEMA,
    "tracked_airports": TRACKED_AIRPORTS_SCHEMA,
}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store Spark reads the path from."""
    jvm = spark.sparkContext._jvm
    where = jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the files and folders that match a glob pattern; none if its folder doesn't exist."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(where)
    return [status.getPath().toString() for status in found or []]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself has written in this run."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)


def table_path(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Location of a table in a data folder: ``<dir>/<name>.parquet``, else ``<dir>/<name>``, else None."""
    plain = f"{data_dir.rstrip('/')}/{name}"
    return next((path for path in (f"{plain}.parquet", plain) if path_exists(spark, path)), None)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table of a data folder under its declared schema."""
    ensure_utc(spark)
    path = table_path(spark, data_dir, name)
    if path is None:
        raise FileNotFoundError(f"no table {name} in {data_dir}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)
