"""Balanced, L2-regularized logistic regression of "departs more than 15 minutes late".

The fitted preprocessing (median fill, z-scores, category lists) and the model
form one Spark ML ``PipelineModel``: a ``SQLTransformer`` carries the fitted
statistics as literals, ``StringIndexerModel`` + ``OneHotEncoder`` encode the
categories learned from training rows, and two more ``SQLTransformer`` hold the
coefficients and give the log-odds of a delay. Saving the pipeline saves all of it as one versioned artifact.

The objective is ``0.5 |b|^2 + C * sum_i w_i logloss_i`` with class weights
``w_c = n / (2 n_c)`` and an unpenalized intercept. It is minimized by Newton
steps, each of which reads the training rows once.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.model.features import (
    CATEGORICAL_FEATURES, CATEGORY_PREFIX, NUMERIC_FEATURES, column_medians, stratified_split, train_categories,
    train_statistics, fill_medians,
)
from flightlens.session import in_utc

# Stand-in for a missing category inside the encoder; it sorts before all text.
NULL_CATEGORY = "\u0000"
NULL_LABEL = "<null>"
C = 1.0
# Log-odds that stand for certainty when all training rows are of one class.
CERTAIN = 30.0
# What the fit reads of a row: z-scores, then the place of each category in its list.
INPUTS = [*[f"z_{c}" for c in NUMERIC_FEATURES], *[f"{c}__idx" for c in CATEGORICAL_FEATURES]]


def _sql_literal(v: float) -> str:
    return f"CAST({float(v)!r} AS DOUBLE)"


def _prepare_statement(medians: dict[str, float], means: dict[str, float], devs: dict[str, float]) -> str:
    parts = ["*"]
    for c in NUMERIC_FEATURES:
        filled = f"coalesce(CAST(`{c}` AS DOUBLE), {_sql_literal(medians[c])})"
        parts.append(f"({filled} - {_sql_literal(means[c])}) / {_sql_literal(devs[c])} AS `z_{c}`")
    for c in CATEGORICAL_FEATURES:
        parts.append(f"coalesce(`{c}`, char(0)) AS `{c}__cat`")
    return f"SELECT {', '.join(parts)} FROM __THIS__"


def feature_names(categories: dict[str, list[str | None]]) -> list[str]:
    """Names of the model's inputs in vector order: seven z-scores, then the category blocks."""
    names = [f"z_{c}" for c in NUMERIC_FEATURES]
    for c in CATEGORICAL_FEATURES:
        names += [f"{CATEGORY_PREFIX[c]}={NULL_LABEL if v is None else v}" for v in categories[c]]
    return names


class DelayModel:
    """A fitted delay classifier: the Spark pipeline plus the statistics it embeds."""

    def __init__(self, pipeline: PipelineModel, categories: dict[str, list[str | None]], version: str):
        self.pipeline = pipeline
        self.categories = categories
        self.version = version

    def coefficients(self, spark) -> DataFrame:
        """One row per input feature and one for the intercept."""
        intercept, *values = self.pipeline.stages[-2].transform(spark.range(1)).first()["coefficients"]
        rows = list(zip([*feature_names(self.categories), "intercept"], [*values, intercept], strict=True))
        return spark.createDataFrame(rows, "feature string, coefficient double")

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted_delay_probability`` and ``predicted_class`` to feature rows."""
        scored = self.pipeline.transform(rows)
        out = scored.withColumn("predicted_delay_probability", 1 / (1 + F.exp(-F.col("log_odds")))).withColumn(
            "predicted_class", (F.col("predicted_delay_probability") > 0.5).cast("int"))
        drop = [c for c in scored.columns if c not in rows.columns]
        return out.drop(*drop)

    def save(self, path: str) -> str:
        """Write the artifact under ``path/<version>``; returns that location."""
        target = f"{path.rstrip('/')}/{self.version}"
        self.pipeline.write().overwrite().save(target)
        return target

    @classmethod
    def load(cls, location: str) -> "DelayModel":
        pipeline = PipelineModel.load(location)
        version = location.rstrip("/").rsplit("/", 1)[-1]
        categories = {}
        for stage in pipeline.stages:
            if isinstance(stage, StringIndexerModel):
                col = stage.getInputCol()[: -len("__cat")]
                categories[col] = [None if v == NULL_CATEGORY else v for v in stage.labels]
        return cls(pipeline, categories, version)


def feature_stages(split_rows: DataFrame, medians: dict[str, float]) -> tuple[list, dict[str, list[str | None]]]:
    """The fitted stages that turn raw feature rows into the vector ``features``, and the categories they know.

    ``split_rows`` have their medians filled in; statistics and categories come from
    the training part. The stages take raw rows, filled or not.
    """
    means, devs = train_statistics(split_rows)
    categories = train_categories(split_rows)
    prepare = SQLTransformer(statement=_prepare_statement(medians, means, devs))
    indexers = [
        StringIndexerModel.from_labels(
            [NULL_CATEGORY if v is None else v for v in categories[c]],
            inputCol=f"{c}__cat", outputCol=f"{c}__idx", handleInvalid="keep")
        for c in CATEGORICAL_FEATURES
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}__idx" for c in CATEGORICAL_FEATURES],
        outputCols=[f"{c}__vec" for c in CATEGORICAL_FEATURES], dropLast=True, handleInvalid="error")
    assembler = VectorAssembler(
        inputCols=[f"z_{c}" for c in NUMERIC_FEATURES] + [f"{c}__vec" for c in CATEGORICAL_FEATURES],
        outputCol="features")
    encoded = PipelineModel([prepare, *indexers]).transform(split_rows.where(F.col("split") == "train"))
    return [prepare, *indexers, encoder.fit(encoded), assembler], categories


def _log_odds(sizes: list[int]) -> str:
    """SQL for the log-odds, given a column ``coefficients``: intercept, z-scores, category blocks of these sizes."""
    parts, first = ["get(coefficients, 0)"], 1 + len(NUMERIC_FEATURES)
    parts += [f"`z_{c}` * get(coefficients, {i})" for i, c in enumerate(NUMERIC_FEATURES, 1)]
    for c, size in zip(CATEGORICAL_FEATURES, sizes, strict=True):
        parts.append(f"if(`{c}__idx` < {size}, get(coefficients, {first} + int(`{c}__idx`)), 0)")
        first += size
    return " + ".join(parts)


def _derivatives(rows: DataFrame, b: np.ndarray, sizes: list[int]) -> tuple[float, np.ndarray, np.ndarray]:
    """Value, gradient and Hessian at ``b`` of the summed weighted logloss, in one pass.

    Each task adds up its rows and passes on the entries that aren't zero.
    """
    wide, size = 1 + len(NUMERIC_FEATURES), len(b)
    blocks = wide + np.cumsum([0, *sizes[:-1]])

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        value, slope, bend = np.zeros(1), np.zeros(size), np.zeros((size, size))
        for batch in batches:
            late, weight, known = batch["is_delayed"].to_numpy(), batch["weight"].to_numpy(), batch.iloc[:, 2:].to_numpy(float)
            # A row's vector is its constant and z-scores, and 1 at the place of each category.
            n, scores, categories = len(batch), known[:, : wide - 1], known[:, wide - 1 :].astype(int)
            x = np.hstack([np.ones((n, 1)), scores, np.ones(categories.shape)])
            at = np.hstack([np.tile(np.arange(wide), (n, 1)), categories + blocks])
            odds = (x * b[at]).sum(axis=1)
            p = 1 / (1 + np.exp(-odds))
            value += (weight * (np.logaddexp(0, odds) - late * odds)).sum()
            np.add.at(slope, at, (weight * (p - late))[:, None] * x)
            np.add.at(bend, (at[:, :, None], at[:, None]), (weight * p * (1 - p))[:, None, None] * x[:, :, None] * x[:, None])
        entries = np.concatenate([value, slope, bend.ravel()])
        used = np.flatnonzero(entries)
        yield pd.DataFrame({"entry": used, "value": entries[used]})

    parts = rows.select("is_delayed", "weight", *INPUTS).mapInPandas(add_up, "entry long, value double")
    sums = parts.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
    entries = np.zeros(1 + size + size**2)
    entries[sums["entry"].to_numpy()] = sums["value"].to_numpy()
    return entries[0], entries[1 : 1 + size], entries[1 + size :].reshape(size, size)


def newton_fit(rows: DataFrame, sizes: list[int], tol: float = 1e-6) -> np.ndarray:
    """Coefficients that minimize ``0.5 |b|^2 + sum of weight * logloss``: intercept, z-scores, category blocks.

    ``rows`` hold the z-scores, category indexes, ``is_delayed`` (both classes) and ``weight``.
    Each step reads them once and solves for all coefficients on the driver, so memory
    there and in tasks grows with the square of the number of airports and airlines, not with rows. A
    step that raises the objective is halved. The last step is at most ``tol`` long; since
    each one squares the error, what remains is far smaller.
    """
    found = step = np.zeros(1 + len(NUMERIC_FEATURES) + sum(sizes))
    pull = np.ones(len(found))
    pull[0] = 0.0
    lowest = np.inf
    while True:
        tried = found - step
        value, slope, bend = _derivatives(rows, tried, sizes)
        value += 0.5 * (pull * tried**2).sum()
        if value > lowest * (1 + 1e-12):
            step = step / 2
            continue
        found, lowest = tried, value
        step = np.linalg.solve(bend + np.diag(pull), slope + pull * found)
        if np.abs(step).max() <= tol:
            return found - step


def fit_delay_model(
    rows: DataFrame, version: str = "delay-logreg-v1", approx_medians: bool = False,
) -> tuple[DelayModel, DataFrame]:
    """Fit the classifier on the training part of ``rows``.

    ``rows`` are raw feature rows (NULLs not yet filled). Medians come from all
    rows; split, means, deviations and categories from the training part.
    Returns the model and the rows with their ``split``.
    """
    medians = column_medians(rows, approx=approx_medians)
    split_rows = stratified_split(fill_medians(rows, medians))
    stages, categories = feature_stages(split_rows, medians)
    train = split_rows.where(F.col("split") == "train")
    counts = {r["is_delayed"]: r["count"] for r in train.groupBy("is_delayed").count().collect()}
    sizes = [len(categories[c]) for c in CATEGORICAL_FEATURES]
    if len(counts) > 1:
        weight = F.lit(C * sum(counts.values()) / 2) / F.when(F.col("is_delayed") == 1, counts[1]).otherwise(counts[0])
        weighted = PipelineModel(stages).transform(train).select("is_delayed", weight.alias("weight"), *INPUTS).cache()
        found = newton_fit(weighted, sizes)
        weighted.unpersist()
    else:
        found = np.zeros(1 + len(NUMERIC_FEATURES) + sum(sizes))
        found[0] = CERTAIN if 1 in counts else -CERTAIN
    values = ", ".join(f"{v!r}D" for v in found.tolist())
    solved = SQLTransformer(statement=f"SELECT *, array({values}) AS coefficients FROM __THIS__")
    odds = SQLTransformer(statement=f"SELECT *, {_log_odds(sizes)} AS log_odds FROM __THIS__")
    pipeline = PipelineModel(stages=[*stages, solved, odds])
    return DelayModel(pipeline, categories, version), split_rows


def score_flights(
    model: DelayModel, rows: DataFrame, predicted_at: _dt.datetime, model_version: str | None = None,
) -> DataFrame:
    """Scores in the shape of the predictions table; predicted minutes stay NULL."""
    scored = model.transform(rows)
    return scored.select(
        F.col("flight_id").cast("long"),
        F.col("predicted_delay_probability").cast("double"),
        F.col("predicted_class").cast("int"),
        F.lit(None).cast("double").alias("predicted_delay_minutes"),
        F.lit(model_version or model.version).alias("model_version"),
        F.lit(in_utc(predicted_at)).cast("timestamp").alias("predicted_at"),
    )


def accuracy_vs_baseline(scored_split: DataFrame) -> DataFrame:
    """Test accuracy beside always predicting the training majority (0 on a tie)."""
    is_train = F.col("split") == "train"
    is_test = F.col("split") == "test"
    stats = scored_split.agg(
        F.count_if(is_train & (F.col("is_delayed") == 1)).alias("train_1"),
        F.count_if(is_train & (F.col("is_delayed") == 0)).alias("train_0"),
        F.count_if(is_test).alias("test_size"),
        F.count_if(is_test & (F.col("predicted_class") == F.col("is_delayed"))).alias("right"),
        F.count_if(is_test & (F.col("is_delayed") == 1)).alias("test_1"),
        F.count_if(is_test & (F.col("is_delayed") == 0)).alias("test_0"),
    )
    majority = F.when(F.col("train_1") > F.col("train_0"), F.lit(1)).otherwise(F.lit(0))
    acc = F.try_divide(F.col("right").cast("double"), F.col("test_size").cast("double"))
    base = F.try_divide(F.when(majority == 1, F.col("test_1")).otherwise(F.col("test_0")).cast("double"),
                        F.col("test_size").cast("double"))
    return stats.select(
        F.col("test_size").cast("long"), majority.alias("majority_class"), acc.alias("accuracy"),
        base.alias("baseline_accuracy"), (acc < base).alias("model_worse"))


def confusion_matrix(scored_split: DataFrame) -> DataFrame:
    """Test rows per (actual, predicted) class pair, all four cells present."""
    test = scored_split.where(F.col("split") == "test")
    cells = test.agg(*[
        F.count_if((F.col("is_delayed") == a) & (F.col("predicted_class") == p)).alias(f"c{a}{p}")
        for a in (0, 1) for p in (0, 1)
    ])
    return cells.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(f"c{a}{p}").cast("long").alias("count"))
        for a in (0, 1) for p in (0, 1)
    ])).alias("cell")).select("cell.*")


def classification_report(scored_split: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and weighted means. 0/0 is 0."""
    test = scored_split.where(F.col("split") == "test")
    cells = test.agg(*[
        F.count_if((F.col("is_delayed") == a) & (F.col("predicted_class") == p)).alias(f"c{a}{p}")
        for a in (0, 1) for p in (0, 1)
    ])
    div = lambda a, b: F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))
    c = lambda a, p: F.col(f"c{a}{p}")
    total = c(0, 0) + c(0, 1) + c(1, 0) + c(1, 1)
    per = {}
    for k in (0, 1):
        other = 1 - k
        tp, fp, fn = c(k, k), c(other, k), c(k, other)
        p = div(tp, tp + fp)
        r = div(tp, tp + fn)
        f = div(p * 2 * r, p + r)
        per[k] = (p, r, f, tp + fn)
    acc = div(c(0, 0) + c(1, 1), total)
    w = lambda i: per[0][i] * per[0][3] + per[1][i] * per[1][3]
    rows = [
        F.struct(F.lit("0").alias("label"), per[0][0].alias("precision"), per[0][1].alias("recall"),
                 per[0][2].alias("f1"), per[0][3].cast("long").alias("support")),
        F.struct(F.lit("1").alias("label"), per[1][0].alias("precision"), per[1][1].alias("recall"),
                 per[1][2].alias("f1"), per[1][3].cast("long").alias("support")),
        F.struct(F.lit("accuracy").alias("label"), acc.alias("precision"), acc.alias("recall"),
                 acc.alias("f1"), total.cast("long").alias("support")),
        F.struct(F.lit("macro avg").alias("label"), ((per[0][0] + per[1][0]) / 2).alias("precision"),
                 ((per[0][1] + per[1][1]) / 2).alias("recall"), ((per[0][2] + per[1][2]) / 2).alias("f1"),
                 total.cast("long").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), div(w(0), total).alias("precision"),
                 div(w(1), total).alias("recall"), div(w(2), total).alias("f1"), total.cast("long").alias("support")),
    ]
    return cells.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
