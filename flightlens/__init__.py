"""Flight-delay analytics on Spark.

The package turns raw flight-status and weather poll responses into clean UTC
tables, keeps the stored tables up to date in batch or as streams, and runs the
analyses built on them: codeshare collapse, delay distributions, the hub board,
nearest-weather joins, aircraft rotation links and a delay classifier.

Every operator is a function from DataFrames to a DataFrame; the named jobs in
``flightlens.plans`` read the stored tables from a folder and compose them.
"""

from flightlens.session import ensure_utc

__all__ = ["ensure_utc"]
