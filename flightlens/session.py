"""Session settings every job relies on."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

HUB = "DOH"


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Fix the session time zone to UTC.

    Stored instants are UTC and several operators read wall clocks; a session in
    another zone would shift hours, weekdays and zone conversions.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def in_utc(instant: datetime) -> datetime:
    """The instant with its zone; one given without a zone is read as UTC, not in the driver's zone."""
    return instant if instant.tzinfo else instant.replace(tzinfo=timezone.utc)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    A cluster must name one. A local session without it gets a fresh scratch
    folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        value = tempfile.mkdtemp(prefix="flightlens-checkpoint-")
    sc.setCheckpointDir(value)
    return value


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder for intermediate tables under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"
