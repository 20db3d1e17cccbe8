"""Ridge regression of the departure delay in minutes, from what is known before departure.

Uses the classifier's features. The objective is ``|b|^2 + sum of squared errors``
over the training flights; predictions cover every flight, upcoming ones included.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.functions.numbering import number_sorted
from flightlens.model.classifier import feature_stages
from flightlens.model.features import REFUSE_BELOW, SPLIT_SEED, TEST_SHARE, column_medians, fill_medians
from flightlens.operators.codeshares import PHYSICAL_KEY
from flightlens.operators.delays import PLAUSIBLE_HIGH, PLAUSIBLE_LOW


def split_known(rows: DataFrame, share: float = TEST_SHARE, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``split``: 'test' for a fixed share of the flights with a plausible delay, 'train' for the
    others of these, NULL for the rest."""
    known = F.col("delay_minutes").between(PLAUSIBLE_LOW, PLAUSIBLE_HIGH)
    test = math.ceil(share * rows.where(known).count() - 1e-9)
    order = [
        F.coalesce(known, F.lit(False)).desc(), F.xxhash64(F.lit(seed), *PHYSICAL_KEY),
        *[F.col(c).asc_nulls_first() for c in PHYSICAL_KEY],
    ]
    split = F.when(known, F.when(F.col("_at") <= test, "test").otherwise("train"))
    return number_sorted(rows, order, name="_at").withColumn("split", split).drop("_at")


def fit_delay_regressor(rows: DataFrame) -> tuple[PipelineModel, DataFrame] | None:
    """The fitted model and the rows with their ``split``, or None with too few plausible delays to learn from."""
    split_rows = split_known(rows)
    known = split_rows.where(F.col("split").isNotNull())
    if known.count() < REFUSE_BELOW:
        return None
    medians = column_medians(known)
    stages = feature_stages(fill_medians(known, medians), medians)[0]
    train = PipelineModel(stages).transform(known.where("split = 'train'")).withColumn(
        "_label", F.col("delay_minutes").cast("double"))
    n, spread = train.agg(F.count(F.lit(1)), F.stddev_pop("_label")).first()
    # Spark divides errors by n and the penalty by the label's deviation.
    regression = LinearRegression(
        featuresCol="features", labelCol="_label", predictionCol="predicted_delay_minutes", regParam=(spread or 1.0) / n,
        standardization=False, maxIter=1000, tol=1e-10)
    return PipelineModel([*stages, regression.fit(train)]), split_rows


def test_error(predicted: DataFrame) -> DataFrame:
    """Root mean squared and mean absolute test error, beside always predicting the training mean."""
    mean = predicted.where("split = 'train'").agg(F.avg("delay_minutes")).first()[0]
    error = F.col("delay_minutes") - F.col("predicted_delay_minutes")
    return predicted.where("split = 'test'").agg(
        F.count(F.lit(1)).alias("test_size"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(F.pow(F.col("delay_minutes") - F.lit(mean), 2))).alias("baseline_rmse"),
        F.avg(F.abs(F.col("delay_minutes") - F.lit(mean))).alias("baseline_mae"),
    )
