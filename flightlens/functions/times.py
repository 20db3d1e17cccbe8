"""Time text, station zones and delays as column expressions.

Feed times carry the station's local clock followed by an offset that is
wrong; the offset is dropped and the clock is read in the station's own zone.
The zone is an IANA name, else a fixed offset such as ``+8``, ``+0530`` or
``+05:30``; anything else leaves the clock read as UTC and is flagged as
unresolved. Everything stays in JVM expressions: unknown zone names are
screened against a fixed set first, because Spark throws on them.
"""

from __future__ import annotations

import functools
import zoneinfo

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Sign, one or two hour digits, then optionally ':' and two minute digits.
OFFSET_PATTERN = r"^([+-])([0-9]{1,2})(?::?([0-9]{2}))?$"

# ISO 8601 date, optionally followed by 'T' or a space and a clock of hours,
# minutes, seconds and a fraction, then an ignored offset or 'Z'. Dates and clocks
# without separators are given theirs first.
ISO_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[T ][0-9]{2}(?::[0-9]{2}(?::[0-9]{2}(?:[.,][0-9]+)?)?)?)?"
    r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2}(?::?[0-9]{2}(?:\.[0-9]+)?)?)?)?$"
)
# The date and clock part of text of that shape, to the microsecond.
ISO_CLOCK = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ][0-9:]+(?:[.,][0-9]{1,6})?)?)"
# The usual form: a full clock to the second, at a fixed place.
FULL_CLOCK = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:Z|[+-][0-9]{2}:[0-9]{2})?$"
UNSEPARATED = r"^[0-9]{8}(?:[T ]|$)|^[0-9-]+[T ][0-9]{4}"

# Zone names in use that the JVM knows differently or not at all.
RENAMED_ZONES = {"ROC": "Asia/Taipei"}
FIXED_ZONES = {"EST", "MST", "HST"}

MICROS_PER_MINUTE = 60_000_000


@functools.lru_cache(maxsize=1)
def _python_zones() -> frozenset[str]:
    return frozenset(zoneinfo.available_timezones())


def known_zone_names(spark: SparkSession | None = None) -> list[str]:
    """IANA zone names both Python's tz database and the JVM resolve.

    A bounded list (about 600 names), compiled into an ``IN`` set on the
    executors, so screening a zone costs a hash probe and no join.
    """
    names = set(_python_zones())
    jvm = getattr(getattr(spark, "sparkContext", None), "_jvm", None) if spark is not None else None
    if jvm is not None:
        try:
            names &= set(jvm.java.time.ZoneId.getAvailableZoneIds()) | FIXED_ZONES | set(RENAMED_ZONES)
        except Exception:
            pass
    return sorted(names)


def local_clock(text: Column) -> Column:
    """Naive local clock (``timestamp_ntz``) from ISO date or date-time text.

    Any offset or ``Z`` after the clock is ignored; a date alone is midnight;
    NULL, empty and malformed text (``junk``, ``2026``, impossible dates) is
    NULL. Text of the usual form needs one shape check and no extraction.
    """
    dated = F.regexp_replace(text, r"^([0-9]{4})([0-9]{2})([0-9]{2})(?=[T ]|$)", "$1-$2-$3")
    timed = F.regexp_replace(dated, r"^(.{10}[T ][0-9]{2})([0-9]{2})", "$1:$2")
    separated = F.regexp_replace(timed, r"^(.{10}[T ][0-9]{2}:[0-9]{2})([0-9]{2})", "$1:$2")
    iso = F.when(text.rlike(UNSEPARATED), separated).otherwise(text)
    clock = F.translate(F.regexp_extract(iso, ISO_CLOCK, 1), "T,", " .")
    usual = F.substring(text, 1, 19).try_cast("timestamp_ntz")
    return F.when(text.rlike(FULL_CLOCK), usual).when(iso.rlike(ISO_PATTERN), clock.try_cast("timestamp_ntz"))


def zone_offset_seconds(zone: Column) -> Column:
    """Fixed offset in seconds written as ``±H``, ``±HH``, ``±HHMM`` or ``±HH:MM``; NULL otherwise.

    Offsets of a day or more are not offsets and give NULL.
    """
    trimmed = F.trim(zone)
    matched = trimmed.rlike(OFFSET_PATTERN)
    sign = F.when(F.regexp_extract(trimmed, OFFSET_PATTERN, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.regexp_extract(trimmed, OFFSET_PATTERN, 2).try_cast("int")
    minutes_text = F.regexp_extract(trimmed, OFFSET_PATTERN, 3)
    minutes = F.when(minutes_text == "", F.lit(0)).otherwise(minutes_text.try_cast("int"))
    seconds = hours * 3600 + minutes * 60
    return F.when(matched & (seconds < 86400), sign * seconds)


def resolve_zone(zone: Column, zone_names: list[str]) -> tuple[Column, Column, Column]:
    """(IANA name or NULL, fixed offset seconds or NULL, resolved flag) of a zone column.

    The name is tried as written, then the trimmed text as an offset.
    """
    iana = F.when(zone.isin(*zone_names), zone)
    for old, new in RENAMED_ZONES.items():
        iana = F.when(zone == old, F.lit(new)).otherwise(iana)
    offset = F.when(iana.isNull(), zone_offset_seconds(zone))
    resolved = iana.isNotNull() | offset.isNotNull()
    return iana, offset, resolved


def local_to_utc(clock: Column, iana: Column, offset_seconds: Column) -> Column:
    """UTC instant of a naive local clock in an IANA zone or at a fixed offset.

    With neither, the clock is taken as UTC. Requires a UTC session, which every
    job sets: the wall clock is first carried as the same UTC instant.
    """
    as_utc_clock = clock.cast("timestamp")
    in_zone = F.to_utc_timestamp(as_utc_clock, F.coalesce(iana, F.lit("UTC")))
    shifted = F.timestamp_micros(F.unix_micros(as_utc_clock) - offset_seconds.cast("long") * 1_000_000)
    return F.when(iana.isNotNull(), in_zone).when(offset_seconds.isNotNull(), shifted).otherwise(as_utc_clock)


def floor_minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, floored toward negative infinity; NULL if either is NULL.

    30 seconds early is -1 and 59 seconds late is 0.
    """
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.floor(micros / F.lit(MICROS_PER_MINUTE)).cast("int")
