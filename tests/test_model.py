"""Classifier pieces: medians, split quotas, encoding, the fitted objective, evaluation and persistence."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from flightlens.model import classifier as clf
from flightlens.model import features as feat

T0 = datetime(2026, 3, 1)


def _rows(spark, n=240, seed=7):
    """Made-up feature rows with a planted signal: rain and one origin make delays likelier."""
    rng = np.random.default_rng(seed)
    out = []
    for i in range(n):
        origin = ["DOH", "LHR", "CDG", None][i % 4]
        rain = float(rng.integers(0, 3))
        temp = None if i % 17 == 0 else float(rng.normal(25, 5))
        score = 1.2 * rain + (1.0 if origin == "LHR" else 0.0) - 1.5 + rng.normal(0, 1)
        sd = T0 + timedelta(hours=7 * i)
        out.append((sd, None, origin, "DST" if i % 3 else "XYZ", ["Q", "B", None][i % 3], sd.hour, sd.weekday(),
                    int(sd.weekday() >= 5), temp, 5.0 + (i % 7), 10000, rain, int(score > 0), 1000 + i))
    schema = ("scheduled_departure timestamp, actual_departure timestamp, origin string, destination string, "
              "airline_primary string, scheduled_hour int, day_of_week int, is_weekend int, temperature_c double, "
              "wind_speed_ms double, visibility_m int, precipitation_mm double, is_delayed int, flight_id bigint")
    return spark.createDataFrame(out, schema)


def test_interpolated_median(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,)], "temperature_c double")
    assert feat.column_medians(df, ["temperature_c"]) == {"temperature_c": 3.0}
    filled = feat.fill_medians(df, {"temperature_c": 3.0})
    assert sorted(r[0] for r in filled.collect()) == [1.0, 2.0, 3.0, 4.0, 10.0]


def test_split_quotas_largest_remainder():
    assert feat.split_quotas({1: 78, 0: 12}) == (27, {1: 23, 0: 4})
    assert feat.split_quotas({1: 5, 0: 1}) == (2, None)


def test_stratified_split_sizes_and_reproducibility(spark):
    rows = spark.range(90).select(
        (F.lit(T0).cast("timestamp") + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("scheduled_departure"),
        F.lit(None).cast("timestamp").alias("actual_departure"), F.lit("DOH").alias("origin"),
        F.lit("LHR").alias("destination"), F.when(F.col("id") < 78, 1).otherwise(0).alias("is_delayed"))
    a = feat.stratified_split(rows)
    test = a.where(F.col("split") == "test")
    assert test.count() == 27
    assert test.where(F.col("is_delayed") == 1).count() == 23
    b = feat.stratified_split(rows)
    key = ["scheduled_departure", "split"]
    assert sorted(map(tuple, a.select(key).collect())) == sorted(map(tuple, b.select(key).collect()))


def test_lowest_hashes_are_exact(spark):
    rows = spark.range(5000).select(F.col("id").alias("key"), (F.col("id") % 3).alias("kind"))
    rows = rows.union(rows.select(F.lit(None).cast("long"), F.lit(7).cast("long")))
    picked = feat.lowest_hashes(rows, "kind", {0: 1, 1: 700, 2: 1666, 7: 0}, feat.hash_counts(rows, "kind", ["key"], 5), ["key"], 5)
    found = {r.key for r in rows.where(picked).collect()}
    by_hash = [r for r in rows.orderBy(F.xxhash64(F.lit(5), "key")).collect()]
    assert found == {r.key for k, n in ((0, 1), (1, 700), (2, 1666)) for r in [r for r in by_hash if r.kind == k][:n]}
    plan = rows.where(picked)._jdf.queryExecution().toString()
    assert "Sort" not in plan and "Exchange" not in plan


def test_unseen_category_is_all_zeros(spark):
    rows = spark.createDataFrame(
        [("DOH", "train"), ("LHR", "train"), (None, "train"), ("CDG", "test")], "origin string, split string")
    cats = {"origin": [None, "DOH", "LHR"]}
    got = {r["origin"]: r["idx"] for r in feat.category_index(rows, "origin", cats["origin"], "idx").collect()}
    assert got == {None: 0, "DOH": 1, "LHR": 2, "CDG": None}


def _numpy_fit(x, y, w, c=1.0, iters=50):
    """Newton's method on 0.5|b|^2 + C sum w logloss with an unpenalized intercept."""
    xa = np.hstack([x, np.ones((x.shape[0], 1))])
    beta = np.zeros(xa.shape[1])
    pen = np.ones(xa.shape[1])
    pen[-1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xa @ beta))
        grad = pen * beta + c * xa.T @ (w * (p - y))
        hess = np.diag(pen) + c * (xa.T * (w * p * (1 - p))) @ xa
        beta -= np.linalg.solve(hess, grad)
    return beta[:-1], beta[-1]


def test_fit_matches_numpy_solution_of_the_objective(spark):
    rows = _rows(spark)
    model, split_rows = clf.fit_delay_model(rows)
    prep = PipelineModel(stages=model.pipeline.stages[:-2])
    train = prep.transform(split_rows.where(F.col("split") == "train")).select("features", "is_delayed").collect()
    x = np.array([r["features"].toArray() for r in train])
    y = np.array([float(r["is_delayed"]) for r in train])
    n, n1 = len(y), y.sum()
    w = np.where(y == 1, n / (2 * n1), n / (2 * (n - n1)))
    b, b0 = _numpy_fit(x, y, w)
    names, got = zip(*model.coefficients(spark).collect(), strict=True)
    assert np.allclose(got, [*b, b0], rtol=1e-8, atol=1e-10)
    assert names[:2] == ("z_scheduled_hour", "z_day_of_week") and names[-1] == "intercept"
    assert "origin=<null>" in names


def test_one_class_is_always_predicted(spark):
    for late in (0, 1):
        rows = _rows(spark, 40).withColumn("is_delayed", F.lit(late))
        model, _ = clf.fit_delay_model(rows)
        assert [r[0] for r in model.transform(rows).select("predicted_class").distinct().collect()] == [late]


def test_round_trip_scores_identically(spark, tmp_path):
    rows = _rows(spark)
    model, _ = clf.fit_delay_model(rows)
    a = {r["flight_id"]: r for r in clf.score_flights(model, rows, datetime(2026, 6, 1)).collect()}
    loaded = clf.DelayModel.load(model.save(str(tmp_path / "models")))
    b = {r["flight_id"]: r for r in clf.score_flights(loaded, rows, datetime(2026, 6, 1)).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k]["predicted_class"] == b[k]["predicted_class"]
        assert abs(a[k]["predicted_delay_probability"] - b[k]["predicted_delay_probability"]) <= 1e-12


def test_report_handles_a_class_never_predicted(spark):
    scored = spark.createDataFrame(
        [("test", 1, 1), ("test", 0, 1), ("test", 1, 1), ("train", 1, 0)], "split string, is_delayed int, predicted_class int")
    rep = {r["label"]: r for r in clf.classification_report(scored).collect()}
    assert rep["0"]["precision"] == 0.0 and rep["0"]["recall"] == 0.0 and rep["0"]["support"] == 1
    assert abs(rep["accuracy"]["precision"] - 2 / 3) < 1e-12
    cm = {(r["actual"], r["predicted"]): r["count"] for r in clf.confusion_matrix(scored).collect()}
    assert cm == {(0, 0): 0, (0, 1): 1, (1, 0): 0, (1, 1): 2}
    acc = clf.accuracy_vs_baseline(scored).first()
    assert acc["majority_class"] == 1 and acc["test_size"] == 3 and abs(acc["baseline_accuracy"] - 2 / 3) < 1e-12
