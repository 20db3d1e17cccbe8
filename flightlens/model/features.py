"""Feature table of the delay classifier.

One row per physical flight with a known delay: calendar features of the
scheduled departure, the nearest origin weather reading and the label
"delayed by more than 15 minutes". Statistics used to fill and scale features
(medians, means, deviations, category lists) are a few numbers per column and
are the only values brought to the driver.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.operators.codeshares import PHYSICAL_KEY
from flightlens.operators.delays import DELAYED_AFTER_MINUTES
from flightlens.operators.weather import WEATHER_TOLERANCE, attach_nearest_weather


CALENDAR_FEATURES = ["scheduled_hour", "day_of_week", "is_weekend"]
WEATHER_FEATURES = ["temperature_c", "wind_speed_ms", "visibility_m", "precipitation_mm"]
NUMERIC_FEATURES = CALENDAR_FEATURES + WEATHER_FEATURES
CATEGORICAL_FEATURES = ["origin", "destination", "airline_primary"]
CATEGORY_PREFIX = {"origin": "origin", "destination": "destination", "airline_primary": "airline"}

# Training volume: refuse below the first count, warn below the second.
REFUSE_BELOW = 10
WARN_BELOW = 200

TEST_SHARE = 0.3
SPLIT_SEED = 42


def with_calendar(physical: DataFrame) -> DataFrame:
    """Add UTC hour, weekday (Monday 0) and a Saturday/Sunday flag of the scheduled departure."""
    sd = F.col("scheduled_departure")
    return (
        physical.withColumn("scheduled_hour", F.hour(sd).cast("int"))
        .withColumn("day_of_week", F.weekday(sd).cast("int"))
        .withColumn("is_weekend", F.when(sd.isNotNull(), F.weekday(sd).isin(5, 6).cast("int")))
    )


def calendar_features(physical: DataFrame) -> DataFrame:
    return with_calendar(physical).select(*PHYSICAL_KEY, *CALENDAR_FEATURES)


def label_delays(physical: DataFrame, delayed_after: int = DELAYED_AFTER_MINUTES) -> DataFrame:
    """Physical flights with a known delay and their 0/1 label; no plausibility filter."""
    return physical.where(F.col("delay_minutes").isNotNull()).select(
        *PHYSICAL_KEY, "delay_minutes", (F.col("delay_minutes") > delayed_after).cast("int").alias("is_delayed"))


def training_readiness(labeled: DataFrame) -> DataFrame:
    """Labelled rows by class and a verdict: refuse (< 10), warn (< 200) or ok."""
    counts = labeled.agg(
        F.count(F.lit(1)).alias("labeled"),
        F.count_if(F.col("is_delayed") == 1).alias("delayed"),
        F.count_if(F.col("is_delayed") == 0).alias("on_time"),
    )
    verdict = (
        F.when(F.col("labeled") < REFUSE_BELOW, F.lit("refuse"))
        .when(F.col("labeled") < WARN_BELOW, F.lit("warn"))
        .otherwise(F.lit("ok"))
    )
    return counts.select(*[F.col(c).cast("long") for c in ["labeled", "delayed", "on_time"]], verdict.alias("verdict"))


def feature_rows(physical: DataFrame, weather: DataFrame, tolerance=WEATHER_TOLERANCE) -> DataFrame:
    """Features of every physical flight, with its ``flight_id`` and delay."""
    left = with_calendar(physical.select(*PHYSICAL_KEY, "airline_primary", "flight_id", "delay_minutes"))
    return attach_nearest_weather(left, weather, tolerance).drop("weather_id")


def modelling_rows(physical: DataFrame, weather: DataFrame, tolerance=WEATHER_TOLERANCE) -> DataFrame:
    """Labelled feature rows, keeping each flight's primary id as ``flight_id`` when present.

    Labels are filtered before the weather join so only labelled flights probe
    the readings.
    """
    labeled = physical.where(F.col("delay_minutes").isNotNull())
    base_cols = [*PHYSICAL_KEY, "airline_primary"] + (["flight_id"] if "flight_id" in physical.columns else [])
    left = with_calendar(labeled.select(
        *base_cols, (F.col("delay_minutes") > DELAYED_AFTER_MINUTES).cast("int").alias("is_delayed")))
    joined = attach_nearest_weather(left, weather, tolerance)
    return joined.select(
        *PHYSICAL_KEY, "airline_primary", *CALENDAR_FEATURES, *WEATHER_FEATURES, "is_delayed",
        *(["flight_id"] if "flight_id" in physical.columns else []))


def training_rows(physical: DataFrame, weather: DataFrame) -> DataFrame:
    return modelling_rows(physical.drop("flight_id") if "flight_id" in physical.columns else physical, weather)


def column_medians(rows: DataFrame, columns: list[str] = NUMERIC_FEATURES, approx: bool = False,
                   accuracy: int = 10_000) -> dict[str, float]:
    """Median of each column's non-NULL values (0.0 when it has none).

    Exact medians interpolate between the two middle values. The approximate form
    keeps a bounded sketch whose rank error is at most 1 / ``accuracy`` of the rows.
    The exact one starts from it: only values between two such estimates around
    the middle are counted one by one, so no task holds all distinct values.
    """
    if approx:
        aggs = [F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c) for c in columns]
    else:
        aggs = _exact_medians(rows, columns, accuracy)
    row = rows.agg(*aggs).first()
    return {c: (float(row[c]) if row[c] is not None else 0.0) for c in columns}


def _exact_medians(rows: DataFrame, columns: list[str], accuracy: int) -> list[F.Column]:
    near = [0.5 - 2 / accuracy, 0.5 + 2 / accuracy]
    ends = rows.agg(*[F.percentile_approx(F.col(c).cast("double"), near, accuracy).alias(c) for c in columns]).first()
    inside = {c: F.col(c).between(*ends[c]) for c in columns if ends[c]}
    counts = rows.agg(
        F.lit(0).alias("_"),
        *[F.count(c).alias(f"n_{c}") for c in inside],
        *[F.count_if(F.col(c) < ends[c][0]).alias(f"below_{c}") for c in inside],
        *[F.count_if(where).alias(f"in_{c}") for c, where in inside.items()],
    ).first()
    medians = []
    for c in columns:
        if c not in inside:
            medians.append(F.lit(None).cast("double").alias(c))
            continue
        n, below, within = counts[f"n_{c}"], counts[f"below_{c}"], counts[f"in_{c}"]
        middle = [(k - below) / max(within - 1, 1) for k in ((n - 1) // 2, n // 2)]
        both = F.percentile(F.when(inside[c], F.col(c).cast("double")), middle)
        medians.append(((both[0] + both[1]) / 2).alias(c))
    return medians


def fill_medians(rows: DataFrame, medians: dict[str, float]) -> DataFrame:
    """Replace NULLs of each numeric column with its median; the columns become doubles."""
    out = rows
    for c, m in medians.items():
        out = out.withColumn(c, F.coalesce(F.col(c).cast("double"), F.lit(float(m))))
    return out


def impute_medians(rows: DataFrame, approx: bool = False) -> DataFrame:
    return fill_medians(rows, column_medians(rows, approx=approx))


def split_quotas(class_counts: dict[int, int], share: float = TEST_SHARE) -> tuple[int, dict[int, int] | None]:
    """Test size and per-class test quotas (largest remainder, ties to the lower label).

    ``None`` quotas mean a class is too small to stratify.
    """
    n = sum(class_counts.values())
    test_n = math.ceil(share * n - 1e-9)
    if n == 0 or any(v < 2 for v in class_counts.values()) or len(class_counts) < 2:
        return test_n, None
    quotas = {c: (test_n * v) // n for c, v in class_counts.items()}
    remainders = sorted(class_counts, key=lambda c: (-((test_n * class_counts[c]) % n), c))
    for c in remainders[: test_n - sum(quotas.values())]:
        quotas[c] += 1
    return test_n, quotas


def hash_counts(rows: DataFrame, stratum: str, keys: list[str], seed: int) -> pd.DataFrame:
    """Rows in each ``stratum`` by the top 16 bits of their keys' seeded hash (``part``, in the hash's order)."""
    part = F.shiftright(F.xxhash64(F.lit(seed), *keys), 48).alias("part")
    counts = rows.groupBy(F.col(stratum).alias("stratum"), part).agg(F.count(F.lit(1)).alias("n"))
    return counts.toArrow().to_pandas().sort_values(["stratum", "part"])


def lowest_hashes(
    rows: DataFrame, stratum: str, quotas: dict[int, int], counts: pd.DataFrame, keys: list[str], seed: int,
) -> Column:
    """True for the ``quotas`` rows of each stratum whose keys have the lowest seeded hashes.

    ``counts`` (of ``hash_counts``) tell in which of 65,536 parts a stratum's quota is
    reached, and only that part is sorted to find the last row. The condition compares
    hashes, so ``rows`` are neither sorted nor shuffled. A second hash orders keys whose first
    is the same; rows that repeat a key are picked together.
    """
    hashes = F.xxhash64(F.lit(seed), *keys), F.xxhash64(F.lit(seed + 1), *keys)
    picked = F.lit(False)
    for value, quota in quotas.items():
        parts = counts[counts["stratum"] == value]
        if quota:
            reached = parts["n"].cumsum()
            at = int(reached.searchsorted(quota))
            inside = (F.col(stratum) == value) & (F.shiftright(hashes[0], 48) == int(parts["part"].iloc[at]))
            skip = quota - 1 - int(reached.iloc[at] - parts["n"].iloc[at])
            first, second = rows.where(inside).select(*hashes).toDF("a", "b").orderBy("a", "b").offset(skip).first()
            low = (hashes[0] < first) | ((hashes[0] == first) & (hashes[1] <= second))
            picked = picked | ((F.col(stratum) == value) & low)
    return picked


def stratified_split(rows: DataFrame, share: float = TEST_SHARE, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``split`` ('train' or 'test'): ceil(share n) test rows, class shares kept.

    The rows of each class with the lowest seeded hashes of the physical key go to test,
    up to its quota. The same seed and input give the same split.
    """
    counts = hash_counts(rows, "is_delayed", PHYSICAL_KEY, seed)
    test_n, quotas = split_quotas(counts.groupby("stratum")["n"].sum().to_dict(), share)
    if quotas is None:
        whole = counts.groupby("part", as_index=False)["n"].sum().assign(stratum=0)
        marked = rows.withColumn("_all", F.lit(0))
        is_test = lowest_hashes(marked, "_all", {0: test_n}, whole, PHYSICAL_KEY, seed)
        return marked.withColumn("split", F.when(is_test, "test").otherwise("train")).drop("_all")
    is_test = lowest_hashes(rows, "is_delayed", quotas, counts, PHYSICAL_KEY, seed)
    return rows.withColumn("split", F.when(is_test, "test").otherwise("train"))


def train_statistics(split_rows: DataFrame) -> tuple[dict[str, float], dict[str, float]]:
    """Training means and population deviations (0 taken as 1) of the numeric features."""
    train = split_rows.where(F.col("split") == "train")
    aggs = []
    for c in NUMERIC_FEATURES:
        aggs += [F.avg(F.col(c)).alias(f"m_{c}"), F.stddev_pop(F.col(c)).alias(f"s_{c}")]
    row = train.agg(*aggs).first()
    means = {c: float(row[f"m_{c}"] or 0.0) for c in NUMERIC_FEATURES}
    devs = {}
    for c in NUMERIC_FEATURES:
        s = row[f"s_{c}"]
        devs[c] = 1.0 if s is None or s == 0 or math.isnan(s) else float(s)
    return means, devs


def standardize(rows: DataFrame, means: dict[str, float], devs: dict[str, float]) -> DataFrame:
    out = rows
    for c in NUMERIC_FEATURES:
        out = out.withColumn(f"z_{c}", (F.col(c).cast("double") - F.lit(means[c])) / F.lit(devs[c]))
    return out


def standardize_features(split_rows: DataFrame) -> DataFrame:
    means, devs = train_statistics(split_rows)
    return standardize(split_rows, means, devs).select(*PHYSICAL_KEY, *[f"z_{c}" for c in NUMERIC_FEATURES])


def train_categories(split_rows: DataFrame) -> dict[str, list[str | None]]:
    """Per categorical column, the training values: NULL first, then binary order.

    Bounded by the airport and airline dimensions.
    """
    train = split_rows.where(F.col("split") == "train")
    out = {}
    for c in CATEGORICAL_FEATURES:
        values = [r[0] for r in train.select(c).distinct().collect()]
        has_null = any(v is None for v in values)
        named = sorted((v for v in values if v is not None), key=lambda s: s.encode("utf-8"))
        out[c] = ([None] if has_null else []) + named
    return out


def category_index(rows: DataFrame, column: str, categories: list[str | None], name: str) -> DataFrame:
    """Add the 0-based index of ``column`` among ``categories`` (NULL when unseen) via a broadcast lookup."""
    spark = rows.sparkSession
    lookup = spark.createDataFrame(
        [(v, i) for i, v in enumerate(categories)], f"_v string, {name} int")
    cond = rows[column].eqNullSafe(lookup["_v"])
    return rows.join(F.broadcast(lookup), cond, "left").drop("_v")


def one_hot_features(split_rows: DataFrame) -> DataFrame:
    cats = train_categories(split_rows)
    out = split_rows
    for c in CATEGORICAL_FEATURES:
        prefix = CATEGORY_PREFIX[c]
        out = category_index(out, c, cats[c], f"{prefix}_index").withColumn(
            f"{prefix}_size", F.lit(len(cats[c])).cast("int"))
    return out.select(*PHYSICAL_KEY, "origin_index", "destination_index", "airline_index",
                      "origin_size", "destination_size", "airline_size")
