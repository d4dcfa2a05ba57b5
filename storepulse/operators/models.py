"""Learned and forecast analyses: store segments, an anomaly-flag classifier
and a daily sales forecast.

Features are built with DataFrame aggregations; models come from Spark MLlib,
which trains on the distributed frame (k-means and logistic regression run
as iterative Spark jobs, never on the driver). The forecast is a weekday
profile computed with grouped aggregations and joined onto generated dates.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions import (
    anomaly_flag,
    day_grain,
    normalize_store_id,
    numeric_temperature,
    parse_order_time,
)

SEGMENTS = 3
SEED = 42
TRAIN_SHARE_PERCENT = 80
FORECAST_DAYS = 30


def store_segment_features(base: DataFrame) -> DataFrame:
    """Per store: mean monthly sales and anomaly rate (anomalous rows per row)."""
    monthly = base.where(F.col("StoreID").isNotNull()).groupBy("StoreID", "order_month").agg(
        F.sum("SalesAmount").alias("sales"),
        F.sum(F.col("AnomalyFlag_Sales").cast("long")).alias("anomalies"),
        F.count(F.lit(1)).alias("rows"))
    return monthly.groupBy("StoreID").agg(
        F.avg(F.coalesce("sales", F.lit(0.0))).alias("avg_monthly_sales"),
        (F.sum("anomalies") / F.sum("rows")).alias("anomaly_rate"),
        F.count(F.lit(1)).alias("months"))


def store_kmeans_segments(base: DataFrame, k: int = SEGMENTS, seed: int = SEED) -> DataFrame:
    """Segment stores by sales level and anomaly rate with k-means on scaled features.

    Segments are numbered by ascending mean sales of their centre, so segment 0
    is the lowest-selling group whatever order k-means found them in.
    """
    # One row per store; kept in memory (and on disk if needed) for the iterations.
    features = store_segment_features(base).persist(StorageLevel.MEMORY_AND_DISK)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["avg_monthly_sales", "anomaly_rate"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="_cluster", k=k, seed=seed),
    ])
    model = pipeline.fit(features)
    assigned = model.transform(features)
    order = (assigned.groupBy("_cluster").agg(F.avg("avg_monthly_sales").alias("_level"))
             .withColumn("segment", F.row_number().over(Window.orderBy("_level", "_cluster")) - 1))
    return (assigned.join(order.select("_cluster", "segment"), "_cluster")
            .select("StoreID", "avg_monthly_sales", "anomaly_rate", "months",
                    F.col("segment").cast("int").alias("segment"),
                    vector_to_array("_features").alias("scaled_features"),
                    F.col("_cluster").alias("cluster")))


def flag_training_frame(readings: DataFrame) -> DataFrame:
    """Readings with the label (the 0/1 flag), the features and a stable split.

    Missing temperatures become 0 with an indicator column; the split takes
    each reading's hash, so it does not depend on partitioning or run.
    """
    key = F.xxhash64("OrderID", "DeviceType", "OrderTime", "DeviceID")
    temp = numeric_temperature("Temperature")
    return readings.select(
        "OrderID", "DeviceID", "OrderTime",
        F.coalesce("DeviceType", F.lit("(none)")).alias("device_type"),
        F.coalesce("DeviceStatus", F.lit("(none)")).alias("device_status"),
        F.coalesce(temp, F.lit(0.0)).alias("temperature"),
        F.when(temp.isNull(), 1.0).otherwise(0.0).alias("temperature_missing"),
        anomaly_flag("AnomalyFlag").cast("double").alias("label"),
        (F.pmod(key, F.lit(100)) < TRAIN_SHARE_PERCENT).alias("is_train"))


def anomaly_flag_classifier(readings: DataFrame) -> DataFrame:
    """Train a logistic regression on device type, temperature and status, and score
    all readings. ``is_train`` marks those it was trained on."""
    data = flag_training_frame(readings).persist(StorageLevel.MEMORY_AND_DISK)
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=["device_type", "device_status"],
                      outputCols=["_type_ix", "_status_ix"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["_type_ix", "_status_ix"], outputCols=["_type", "_status"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["_type", "_status", "temperature", "temperature_missing"],
                        outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="label", maxIter=50, regParam=0.001),
    ])
    model = pipeline.fit(data.where("is_train"))
    scored = model.transform(data)
    return scored.select("OrderID", "DeviceID", "OrderTime", "device_type", "device_status",
                         "temperature", F.col("label").cast("int").alias("label"),
                         F.col("prediction").cast("int").alias("prediction"),
                         vector_to_array("probability")[1].alias("probability"), "is_train")


def classifier_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of held-out scores."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label")
    return evaluator.evaluate(scored.select(F.col("probability").alias("probability"),
                                            F.col("label").cast("double").alias("label")))


def store_daily_sales(sales: DataFrame) -> DataFrame:
    """Daily sales per store from deduplicated sales (each sale once)."""
    t = sales.withColumn("_t", parse_order_time("OrderTime")).withColumn(
        "StoreID", normalize_store_id("StoreID")).where(
        F.col("_t").isNotNull() & F.col("StoreID").isNotNull())
    return t.groupBy("StoreID", day_grain("_t").alias("order_date")).agg(
        F.sum("SalesAmount").alias("sales"))


def store_daily_sales_forecast(daily: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Forecast each store's next ``days`` days of sales from all of its history.

    The forecast for a day is the store's mean sales on that weekday since its
    first day, counting days without sales as 0. Dates after each
    store's last day are generated with ``sequence``; all steps are grouped
    aggregations and equi-joins per store.
    """
    last = daily.groupBy("StoreID").agg(F.min("order_date").alias("first_day"), F.max("order_date").alias("last_day"))
    totals = daily.groupBy("StoreID", F.dayofweek("order_date").alias("weekday")).agg(
        F.sum(F.coalesce("sales", F.lit(0.0))).alias("_sum"))
    # How often the weekday occurs from the first day to the last.
    ahead = F.pmod(F.col("weekday") - F.dayofweek("first_day"), F.lit(7))
    times = F.floor((F.date_diff("last_day", "first_day") - ahead) / 7) + 1
    profile = totals.join(last, "StoreID").select("StoreID", "weekday", (F.col("_sum") / times).alias("_mean"))
    horizon = last.select("StoreID", F.explode(F.sequence(
        F.date_add("last_day", 1), F.date_add("last_day", days))).alias("forecast_date"))
    horizon = horizon.withColumn("weekday", F.dayofweek("forecast_date"))
    return (horizon.join(profile, ["StoreID", "weekday"], "left")
            .select("StoreID", "forecast_date",
                    F.coalesce("_mean", F.lit(0.0)).alias("forecast_sales")))
