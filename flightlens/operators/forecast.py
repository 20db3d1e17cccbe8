"""Daily delay forecasts per origin: a straight line over time plus an effect of the weekday.

Within a weekday the least-squares slope is that of the values around their
weekday's means, so the whole model follows from a few sums per origin and
weekday, and no origin's history has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.operators.codeshares import distinct_physical
from flightlens.operators.delays import PLAUSIBLE_HIGH, PLAUSIBLE_LOW

#: Dates with a value that an origin needs for a forecast: four weeks.
LEAST_DATES = 28


def daily_delays(flights: DataFrame) -> DataFrame:
    """Mean plausible delay per origin and UTC date of the scheduled departure."""
    plausible = F.col("delay_minutes").between(PLAUSIBLE_LOW, PLAUSIBLE_HIGH)
    return (
        distinct_physical(flights)
        .where(plausible & F.col("scheduled_departure").isNotNull())
        .groupBy("origin", F.to_date("scheduled_departure").alias("date"))
        .agg(F.avg("delay_minutes").alias("minutes"))
    )


def forecast_delays(flights: DataFrame, horizon: int = 30) -> DataFrame:
    """Each origin's expected delay on the ``horizon`` dates after the latest date of any origin.

    The forecast is NULL for an origin with too few dates, or none on that weekday.
    """
    daily = daily_delays(flights)
    last = daily.agg(F.max("date")).first()[0]
    day, y = F.datediff("date", F.lit("2000-01-01").cast("date")).cast("double"), F.col("minutes")
    weekdays = daily.groupBy("origin", F.weekday("date").alias("weekday")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(day).alias("day"), F.avg(y).alias("minutes"),
        F.covar_pop(day, y).alias("covariance"), F.var_pop(day).alias("variance"))
    origins = weekdays.groupBy("origin").agg(
        F.sum("n").alias("dates_used"),
        F.try_divide(F.sum(F.col("n") * F.col("covariance")), F.sum(F.col("n") * F.col("variance"))).alias("slope"),
        F.map_from_entries(F.collect_list(F.struct("weekday", F.struct("day", "minutes")))).alias("means"))
    ahead = F.transform(F.sequence(F.lit(1), F.lit(horizon)), lambda i: F.date_add(F.lit(last).cast("date"), i))
    dated = origins.withColumn("forecast_date", F.explode(ahead))
    mean = F.try_element_at("means", F.weekday("forecast_date"))
    at = F.datediff("forecast_date", F.lit("2000-01-01").cast("date"))
    value = mean["minutes"] + F.col("slope") * (at - mean["day"])
    return dated.select(
        "origin", "forecast_date", "dates_used",
        F.when(F.col("dates_used") >= LEAST_DATES, value).alias("forecast_minutes"))
