"""Supervised models over silver trips, trained and scored with Spark ML.

Both models are gradient-boosted regression trees (pyspark.ml): training
aggregates split statistics across the partitions of the training rows, so
no sample of the data is gathered in one place, and scoring is a plain
projection over the test rows. Training rows are the trips picked up before
the split date, test rows those of the scored month. A fixed seed and a
fixed feature list make reruns give the same predictions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_COLUMNS, TripColumns

SPLIT_DATE = "2025-03-01"
TEST_END = "2025-04-01"
FIT_PARTITIONS = 64
FIT_PARTITION_ROWS = 1_000_000


def _split(silver: DataFrame, split_date: str, test_end: str):
    day = F.col("pickup_date")
    train = silver.filter(day < F.lit(split_date).cast("date"))
    test = silver.filter((day >= F.lit(split_date).cast("date")) & (day < F.lit(test_end).cast("date")))
    return train, test


def _fit_predict(train: DataFrame, test: DataFrame, features: list[str], label: str, out: str, key, params: dict):
    # The learner samples split points by row position, so rows get a fixed order in partitions set by their number alone.
    order = [*key, label, *features]
    partitions = max(FIT_PARTITIONS, train.count() // FIT_PARTITION_ROWS)
    train = train.repartition(partitions, *key).sortWithinPartitions(*order)
    assembler = VectorAssembler(inputCols=features, outputCol="_features", handleInvalid="keep")
    model = GBTRegressor(featuresCol="_features", labelCol=label, predictionCol="_prediction", seed=7, **params)
    fitted = Pipeline(stages=[assembler, model]).fit(train)
    scored = fitted.transform(test)
    return scored.select(*key, F.col("_prediction").alias(out))


def trip_duration_model(
    silver: DataFrame,
    split_date: str = SPLIT_DATE,
    test_end: str = TEST_END,
    cols: TripColumns = DEFAULT_COLUMNS,
    max_iter: int = 40,
    max_depth: int = 6,
) -> DataFrame:
    """Predicted trip_duration_minutes for each test trip, from route, time and distance."""
    feats = silver.select(
        *cols.key,
        F.col(cols.pickup_zone).cast("double").alias("f_pu"),
        F.col(cols.dropoff_zone).cast("double").alias("f_do"),
        F.col("pickup_hour").cast("double").alias("f_hour"),
        F.col("pickup_day_of_week").cast("double").alias("f_dow"),
        F.col(cols.distance).cast("double").alias("f_miles"),
        F.col("trip_duration_minutes").alias("label"),
        "pickup_date",
    )
    train, test = _split(feats, split_date, test_end)
    return _fit_predict(
        train,
        test,
        ["f_pu", "f_do", "f_hour", "f_dow", "f_miles"],
        "label",
        "predicted_minutes",
        list(cols.key),
        {"maxIter": max_iter, "maxDepth": max_depth, "maxBins": 64, "lossType": "absolute", "stepSize": 0.2},
    )


def fare_estimate_model(
    silver: DataFrame,
    split_date: str = SPLIT_DATE,
    test_end: str = TEST_END,
    cols: TripColumns = DEFAULT_COLUMNS,
    max_iter: int = 40,
    max_depth: int = 6,
) -> DataFrame:
    """Predicted fare_amount for each test trip, from distance, duration, rate code and hour.

    A missing rate code is its own value (-1), as the fare rules of unknown
    codes differ from every known one.
    """
    feats = silver.select(
        *cols.key,
        F.col(cols.distance).cast("double").alias("f_miles"),
        F.col("trip_duration_minutes").cast("double").alias("f_minutes"),
        F.coalesce(F.col(cols.rate_code).cast("double"), F.lit(-1.0)).alias("f_rate"),
        F.col("pickup_hour").cast("double").alias("f_hour"),
        F.col(cols.fare).alias("label"),
        "pickup_date",
    )
    train, test = _split(feats, split_date, test_end)
    return _fit_predict(
        train,
        test,
        ["f_miles", "f_minutes", "f_rate", "f_hour"],
        "label",
        "predicted_fare",
        list(cols.key),
        {"maxIter": max_iter, "maxDepth": max_depth, "maxBins": 64, "lossType": "absolute", "stepSize": 0.2},
    )


def demand_history_end(silver: DataFrame, min_share: float = 0.1) -> DataFrame:
    """One row: the last pickup date that carries a regular day's volume.

    Dates with fewer than min_share of the busiest day's trips (such as clock
    errors years ahead) are not taken as the end of the history.
    """
    days = silver.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("n"))
    return _history_end(days, min_share)


def _history_end(days: DataFrame, min_share: float) -> DataFrame:
    whole = Window.partitionBy()
    return (
        days.withColumn("_peak", F.max("n").over(whole))
        .filter(F.col("n") >= F.col("_peak") * F.lit(min_share))
        .agg(F.max("pickup_date").alias("last_date"))
    )


def zone_demand_forecast(
    silver: DataFrame,
    as_of: str | None = None,
    weeks: int = 4,
    recent_days: int = 7,
    cols: TripColumns = DEFAULT_COLUMNS,
) -> DataFrame:
    """Next-day pickups per zone and hour from the trip history.

    For day D (the day after the history ends, or after as_of) a zone's
    expected daily pickups blend the mean of the same weekday over the
    previous `weeks` weeks with the mean of the last `recent_days` days (days
    without trips count as zero). That volume is spread over the hours by the
    city-wide share of each hour on D's weekday, which rests on every zone's
    trips and so stays stable for quiet zones. One row per zone and hour seen
    in the history window. Counts are aggregated per (zone, date, hour)
    first, so the hot zone is a few thousand rows, not its trips.
    """
    counts = silver.groupBy(cols.pickup_zone, "pickup_date", "pickup_hour").agg(F.count(F.lit(1)).alias("n"))
    if as_of is None:
        end = demand_history_end(silver)
    else:
        end = silver.sparkSession.range(1).select(F.lit(as_of).cast("date").alias("last_date"))
    target = end.select(F.date_add("last_date", 1).alias("forecast_date"))
    window = _history_window(counts, target, max(weeks * 7, recent_days))
    ago = F.datediff("forecast_date", "pickup_date")
    same_weekday = (ago % 7 == 0) & (ago <= weeks * 7)
    recent = ago <= recent_days
    zone_day = window.groupBy("forecast_date", cols.pickup_zone).agg(
        (
            F.lit(0.5) * F.sum(F.when(same_weekday, F.col("n")).otherwise(0)) / F.lit(weeks)
            + F.lit(0.5) * F.sum(F.when(recent, F.col("n")).otherwise(0)) / F.lit(recent_days)
        ).alias("_daily")
    )
    by_hour = window.filter(same_weekday).groupBy("pickup_hour").agg(F.sum("n").alias("_h"))
    share = by_hour.select(
        "pickup_hour", (F.col("_h") / F.sum("_h").over(Window.partitionBy())).alias("_share")
    )
    cells = window.select(cols.pickup_zone, "pickup_hour").distinct()
    out = cells.join(zone_day, cols.pickup_zone).join(F.broadcast(share), "pickup_hour")
    return out.select(
        "forecast_date",
        cols.pickup_zone,
        F.col("pickup_hour").cast("int"),
        (F.col("_daily") * F.col("_share")).alias("forecast_pickups"),
    )


def _history_window(counts: DataFrame, target: DataFrame, days: int) -> DataFrame:
    """Counts of the `days` days before the forecast date.

    The target is a single row, so it is attached by its date range: the
    history dates are enumerated from it and equi-joined to the counts.
    """
    dates = target.select(
        "forecast_date",
        F.explode(F.sequence(F.date_sub("forecast_date", days), F.date_sub("forecast_date", 1))).alias("pickup_date"),
    )
    return counts.join(F.broadcast(dates), "pickup_date")


def _signed_log(c: str):
    x = F.col(c).cast("double")
    return F.signum(x) * F.log1p(F.abs(x))


def fare_anomaly_clusters(
    silver: DataFrame,
    k: int = 8,
    threshold_sd: float = 3.0,
    min_cluster_share: float = 0.001,
    cols: TripColumns = DEFAULT_COLUMNS,
) -> DataFrame:
    """Cluster trips by fare, distance, duration and speed; flag unusual fares.

    The four measures are taken on a signed log scale (so a few extreme
    values cannot pull the clusters), standardised and clustered with
    k-means (k clusters, fixed seed). A trip's anomaly score is its distance
    to its cluster's centre; it is flagged when the score exceeds the
    cluster's mean score by threshold_sd standard deviations, or when its
    cluster holds fewer than min_cluster_share of all trips (a handful of
    extreme trips can form a cluster of their own). This catches fares that
    are plausible on their own but not for the trip's distance and duration,
    which the fixed outlier rules do not test. The per-cluster statistics are
    k rows, attached with a broadcast.
    """
    feats = silver.select(
        *cols.key,
        cols.fare,
        cols.distance,
        "trip_duration_minutes",
        "average_speed_mph",
        _signed_log(cols.fare).alias("_l_fare"),
        _signed_log(cols.distance).alias("_l_miles"),
        _signed_log("trip_duration_minutes").alias("_l_minutes"),
        _signed_log("average_speed_mph").alias("_l_speed"),
    )
    assembler = VectorAssembler(
        inputCols=["_l_fare", "_l_miles", "_l_minutes", "_l_speed"],
        outputCol="_raw",
        handleInvalid="keep",
    )
    scaler = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="_x", predictionCol="cluster", k=k, seed=11, maxIter=30)
    # k-means passes over its input once per iteration; keep the features
    # (spilling to disk as needed) instead of recomputing them from silver.
    cached = feats.persist(StorageLevel.MEMORY_AND_DISK)
    fitted = Pipeline(stages=[assembler, scaler, kmeans]).fit(cached)
    cached.unpersist()
    centers = fitted.stages[-1].clusterCenters()
    spark = silver.sparkSession
    centre_rows = spark.createDataFrame(
        [(i, [float(v) for v in c]) for i, c in enumerate(centers)], "cluster int, _centre array<double>"
    )
    scored = fitted.transform(feats).withColumn("_xa", vector_to_array("_x"))
    scored = scored.join(F.broadcast(centre_rows), "cluster")
    score = F.sqrt(
        F.aggregate(
            F.zip_with("_xa", "_centre", lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, v: acc + v,
        )
    )
    scored = scored.withColumn("anomaly_score", score)
    stats = scored.groupBy("cluster").agg(
        F.avg("anomaly_score").alias("_mean"),
        F.stddev_samp("anomaly_score").alias("_sd"),
        F.count(F.lit(1)).alias("_size"),
    )
    stats = stats.withColumn("_share", F.col("_size") / F.sum("_size").over(Window.partitionBy()))
    far = F.coalesce(F.col("anomaly_score") > F.col("_mean") + F.lit(threshold_sd) * F.col("_sd"), F.lit(False))
    flagged = scored.join(F.broadcast(stats), "cluster").withColumn(
        "is_anomaly", far | (F.col("_share") < F.lit(min_cluster_share))
    )
    return flagged.select(
        *cols.key,
        cols.fare,
        cols.distance,
        "trip_duration_minutes",
        "average_speed_mph",
        F.col("cluster").cast("int"),
        "anomaly_score",
        "is_anomaly",
    )
