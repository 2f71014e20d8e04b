"""Models learned from the cleaned items and order histories (Spark MLlib).

The classifiers are cross-fitted: rows are dealt into folds by a hash of
their order or customer, and each fold is scored by a model trained on the
others. So every row gets a score, and none from a model that has seen it.
Training is distributed: MLlib fits logistic regression and
k-means with tree aggregation over the partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginwatch.functions.text import fold
from marginwatch.operators import losses
from marginwatch.operators.reports import _customer_losses
from marginwatch.plans import common

FOLDS = 3
SEED = 7


def fold_number(key: str) -> F.Column:
    """Fold of a row, chosen by a hash of ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(FOLDS))


def _classifier(categorical: list[str], numeric: list[str]) -> Pipeline:
    stages = []
    if categorical:
        # One indexer for all columns counts their values in a single pass.
        stages.append(StringIndexer(
            inputCols=categorical, outputCols=[f"{c}_idx" for c in categorical], handleInvalid="keep"
        ))
        stages.append(OneHotEncoder(
            inputCols=[f"{c}_idx" for c in categorical], outputCols=[f"{c}_vec" for c in categorical],
            handleInvalid="keep",
        ))
    stages.append(VectorAssembler(
        inputCols=[f"{c}_vec" for c in categorical] + numeric, outputCol="features", handleInvalid="keep"
    ))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.01))
    return Pipeline(stages=stages)


def _fit_and_score(rows: DataFrame, key: str, categorical, numeric, keep: list[str]) -> DataFrame:
    """Score each row by a model trained on the other folds. The features are
    staged once, as every fit passes over them many times."""
    rows = rows.fillna(0.0, subset=list(numeric)).withColumn("_fold", fold_number(key))
    rows = common.staged(rows.sparkSession, rows, "model-features")
    parts = []
    for fold in range(FOLDS):
        others = rows.where(F.col("_fold") != fold)
        if others.isEmpty():
            others = rows
        if others.isEmpty():
            return rows.select(*keep, F.col("label").cast("int"), F.lit(0).alias("prediction"), F.lit(0.0).alias("score"))
        parts.append(_classifier(categorical, numeric).fit(others).transform(rows.where(F.col("_fold") == fold)))
    return reduce(DataFrame.union, parts).select(
        *keep,
        F.col("label").cast("int").alias("label"),
        F.col("prediction").cast("int").alias("prediction"),
        vector_to_array("probability")[1].alias("score"),
    )


def late_delivery_features(clean: DataFrame) -> DataFrame:
    """Item rows with attributes known at order time and the late label."""
    return clean.where(
        F.col("shipment_days_actual").isNotNull() & F.col("shipment_days_scheduled").isNotNull()
    ).select(
        "order_item_id",
        "order_id",
        (F.col("shipment_days_actual") > F.col("shipment_days_scheduled")).cast("double").alias("label"),
        fold("payment_type").alias("payment_type"),
        fold("seller_market").alias("seller_market"),
        fold("order_region").alias("order_region"),
        fold("customer_segment").alias("customer_segment"),
        fold("product_category").alias("product_category"),
        F.col("shipment_days_scheduled").cast("double").alias("days_scheduled"),
        F.col("order_item_quantity").cast("double").alias("quantity"),
        F.col("order_item_total").cast("double").alias("item_total"),
        F.col("order_item_discount_rate").cast("double").alias("discount_rate"),
        F.hour("order_ts").cast("double").alias("order_hour"),
        F.dayofweek("order_ts").cast("double").alias("order_weekday"),
    )


def late_delivery_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every item scored for shipping later than planned."""
    rows = late_delivery_features(common.cleaned(spark, base_dir))
    return _fit_and_score(
        rows, "order_id",
        ["payment_type", "seller_market", "order_region", "customer_segment", "product_category"],
        ["days_scheduled", "quantity", "item_total", "discount_rate", "order_hour", "order_weekday"],
        keep=["order_item_id", "order_id"],
    )


def fraud_order_features(clean: DataFrame) -> DataFrame:
    """One row per order id with payment, geography and size attributes and
    whether any item has the suspected-fraud status."""
    return (
        clean.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.max((fold("order_status") == "suspected_fraud").cast("double")).alias("label"),
            F.min(fold("payment_type")).alias("payment_type"),
            F.min(fold("seller_market")).alias("seller_market"),
            F.min(fold("order_region")).alias("order_region"),
            F.min(fold("order_country")).alias("order_country"),
            F.min(fold("customer_segment")).alias("customer_segment"),
            F.count(F.lit(1)).cast("double").alias("items"),
            F.sum("order_item_total").cast("double").alias("order_total"),
            F.avg("order_item_discount_rate").cast("double").alias("discount_rate"),
            F.min(F.hour("order_ts")).cast("double").alias("order_hour"),
        )
        .where(F.col("label").isNotNull())
    )


def fraud_order_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order scored for the suspected-fraud status."""
    rows = fraud_order_features(common.cleaned(spark, base_dir))
    return _fit_and_score(
        rows, "order_id",
        ["payment_type", "seller_market", "order_region", "order_country", "customer_segment"],
        ["items", "order_total", "discount_rate", "order_hour"],
        keep=["order_id"],
    )


CLUSTER_FEATURES = ["customer_profit", "losses", "profit_before_1", "profit_from_1", "orders_from_1"]


def customer_value_features(rollup: DataFrame) -> DataFrame:
    profile = losses.customer_loss_profile(rollup).where(F.col("customer_id").isNotNull())
    counts = _customer_losses(rollup).select("customer_id", "losses")
    return profile.join(counts, "customer_id").select(
        "customer_id",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in CLUSTER_FEATURES],
    )


def customer_value_clusters(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Customers grouped by k-means over standardised lifetime profit, loss
    count and profit before and from the first loss."""
    rows = customer_value_features(common.staged_rollup(spark, base_dir))
    rows = common.staged(spark, rows, "customer-features")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=CLUSTER_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=SEED),
    ])
    model = pipeline.fit(rows)
    return model.transform(rows).select("customer_id", F.col("cluster").cast("int"), *CLUSTER_FEATURES)


def next_order_features(rollup: DataFrame) -> DataFrame:
    """For every order after a customer's first: the history before it
    (orders, losses and profit so far) and whether it loses money. Built from the skew-safe ordered scan."""
    scanned = losses.history_scan(rollup)
    profit_cents = F.coalesce(F.col("_profit_cents"), F.lit(0))
    return scanned.where(F.col("seq") > 1).select(
        "customer_id",
        "order_id",
        F.coalesce(F.col("order_profit") < 0, F.lit(False)).cast("double").alias("label"),
        (F.col("seq") - 1).cast("double").alias("orders_before"),
        (F.col("run__loss") - F.coalesce(F.col("_loss"), F.lit(0))).cast("double").alias("losses_before"),
        ((F.coalesce(F.col("run__profit_cents"), F.lit(0)) - profit_cents) / 100.0).alias("profit_before"),
    )


def next_order_loss_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order after a customer's first scored for losing money, from the history before it."""
    rows = next_order_features(common.staged_rollup(spark, base_dir)).withColumn(
        "loss_rate_before", F.col("losses_before") / F.col("orders_before")
    )
    return _fit_and_score(
        rows, "customer_id", [],
        ["orders_before", "losses_before", "profit_before", "loss_rate_before"],
        keep=["customer_id", "order_id"],
    )
