"""The public airport list, read as a lookup keyed by IATA code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.functions.text import strip_space


def airport_lookup(reference: DataFrame) -> DataFrame:
    """One current line per cleaned IATA code.

    The code is ``iata_code`` stripped of surrounding white space and upper-cased;
    blank codes are dropped; per code the highest ``line_no`` wins. A grouped
    ``max_by``, so duplicates collapse map-side before the shuffle.
    """
    code = F.upper(strip_space(F.col("iata_code")))
    line = F.struct(
        F.col("line_no"),
        strip_space(F.col("name")).alias("name"),
        strip_space(F.col("municipality")).alias("city"),
        strip_space(F.col("iso_country")).alias("country"),
        F.col("latitude_deg"),
        F.col("longitude_deg"),
    )
    return (
        reference.select(code.alias("code"), line.alias("_line"), F.col("line_no").alias("_order"))
        .where(F.col("code").isNotNull() & (F.col("code") != ""))
        .groupBy("code")
        .agg(F.max_by("_line", "_order").alias("_line"))
        .select("code", "_line.*")
    )
