"""Streaming ingestion: landed poll responses flow into the stored tables.

Both streams read landed files and apply each micro-batch with ``foreachBatch``.
The ids of polls seen so far are the stream's state, kept on the executors' disks and in
the checkpoint, so a batch looks up its own polls only, however many came before.
No watermark: a late poll is still applied. A batch repeated after a crash gives
what it would have given at first, and a poll delivered again changes nothing, so
a restart from the checkpoint goes on as if nothing had happened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from flightlens.functions.times import known_zone_names
from flightlens.session import HUB, ensure_utc
from flightlens.sources.tables import FLIGHT_POLLS_SCHEMA, WEATHER_POLLS_SCHEMA
from flightlens.sources.upkeep import next_id
from flightlens.streaming.tables import FIRST_LOAD, StoredTables, apply_flight_polls, apply_weather_polls


#: Keeps state in files rather than in memory, and checkpoints only what changed.
STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _start(
    spark: SparkSession, landing: str, schema: StructType, apply, checkpoint: str, max_files_per_trigger: int,
    available_now: bool, processing_time: str | None,
) -> StreamingQuery:
    source = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing)
    writer = source.dropDuplicates(["poll_id"]).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    when = {"availableNow": True} if available_now else {"processingTime": processing_time or "1 minute"}
    before = {key: spark.conf.get(key, None) for key in STATE}
    for key, value in STATE.items():
        spark.conf.set(key, value)
    try:
        return writer.trigger(**when).start()  # the stream keeps the settings it starts with
    finally:
        for key, value in before.items():
            spark.conf.set(key, value) if value is not None else spark.conf.unset(key)


def start_flight_stream(
    spark: SparkSession, landing: str, tables: StoredTables, checkpoint: str, max_files_per_trigger: int = 1,
    available_now: bool = True, processing_time: str | None = None, hub: str = HUB,
) -> StreamingQuery:
    """Start the flight ingestion stream over a landing folder of poll-response Parquet files."""
    ensure_utc(spark)
    zone_names, made = known_zone_names(spark), set()

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_flight_polls(batch.sparkSession, tables, batch, batch_id, zone_names, hub, made, distinct=True)

    return _start(spark, landing, FLIGHT_POLLS_SCHEMA, apply, checkpoint, max_files_per_trigger, available_now,
                  processing_time)


def start_weather_stream(
    spark: SparkSession, landing: str, tables: StoredTables, checkpoint: str, max_files_per_trigger: int = 1,
    available_now: bool = True, processing_time: str | None = None,
) -> StreamingQuery:
    """Start the weather ingestion stream, which appends readings and logs failed responses."""
    ensure_utc(spark)
    # The first load never changes, so this is the same number after every restart.
    first_id = next_id(tables.weather_loads(spark).where(F.col("load") == FIRST_LOAD))

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_weather_polls(batch.sparkSession, tables, batch, batch_id, first_id)

    return _start(spark, landing, WEATHER_POLLS_SCHEMA, apply, checkpoint, max_files_per_trigger, available_now,
                  processing_time)


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_flight_stream(
    spark: SparkSession, landing: str, tables: StoredTables, checkpoint: str, max_files_per_trigger: int = 1,
) -> DataFrame:
    """Consume everything landed so far (resuming from the checkpoint) and return the flights table."""
    _finish(start_flight_stream(spark, landing, tables, checkpoint, max_files_per_trigger))
    return tables.flights(spark)


def ingest_weather_stream(
    spark: SparkSession, landing: str, tables: StoredTables, checkpoint: str, max_files_per_trigger: int = 1,
) -> DataFrame:
    """Consume everything landed so far (resuming from the checkpoint) and return the weather table."""
    _finish(start_weather_stream(spark, landing, tables, checkpoint, max_files_per_trigger))
    return tables.weather(spark)
