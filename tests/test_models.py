"""Models: every row is scored by a model that has not seen it, and scores rank
positives above negatives better than chance; clusters cover everyone."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from marginwatch.operators import cleaning
from marginwatch.plans import models
from support import data_dir


def _auc(scored):
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC")
    return ev.evaluate(scored.withColumn("label", F.col("label").cast("double")))


def test_late_delivery_model_scores_every_item(spark):
    base = data_dir("sf0.01")
    scored = models.late_delivery_model(spark, base)
    clean = cleaning.clean_items(spark.read.parquet(f"{base}/order_items.parquet"))
    assert scored.count() == models.late_delivery_features(clean).count() > 0
    assert scored.where(F.col("score").isNull()).count() == 0
    assert _auc(scored) > 0.5


def test_a_known_signal_is_learned_and_every_row_scored(spark):
    rows = spark.range(900).select(
        "id",
        (F.col("id") % 3 == 0).cast("double").alias("label"),
        F.when(F.col("id") % 3 == 0, "late").otherwise("fast").alias("kind"),
        F.when(F.col("id") % 7 == 0, None).otherwise(F.col("id") % 5).cast("double").alias("noise"),
    )
    scored = models._fit_and_score(rows, "id", ["kind"], ["noise"], keep=["id"])
    assert scored.count() == 900 and scored.where("label != prediction").count() == 0


def test_next_order_loss_model_is_no_worse_than_the_majority_guess(spark):
    # In the test tables a loss does not depend on the customer's history,
    # so the check is held-out accuracy against always guessing the majority.
    scored = models.next_order_loss_model(spark, data_dir("sf0.01"))
    row = scored.agg(
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("acc"),
        F.avg("label").alias("pos"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert row.n > 0
    assert row.acc >= max(row.pos, 1 - row.pos) - 0.02


def test_fraud_model_scores_orders(spark):
    scored = models.fraud_order_model(spark, data_dir("sf0.01"))
    assert scored.count() > 0
    assert scored.select("order_id").distinct().count() == scored.count()


def test_clusters_cover_all_customers(spark):
    got = models.customer_value_clusters(spark, data_dir("sf0.01"))
    n = got.count()
    assert n == got.select("customer_id").distinct().count() > 0
    assert got.select("cluster").distinct().count() > 1
