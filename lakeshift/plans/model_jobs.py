"""A model on lake data: which orders end up cancelled.

Label: the order's current status in the replayed lake orders is
'cancelled' (case and blanks ignored).  Features are only what is known when
the order is placed, so no status change leaks in: amount, calendar position
of the order, the customer's tenure and contact details, whether the customer
reference is missing or dangling, and how many orders the customer placed
before.  The model is MLlib's distributed logistic regression with class
weights, since cancellations are rare.  Rows are split by a hash of the order id, so the
split is the same on every run and every cluster layout.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.operators.as_of import time_span
from lakeshift.operators.sequence import ordered_sequence
from lakeshift.plans import cdc_jobs
from lakeshift.session import run_folder

FEATURES = [
    "amount",
    "amount_missing",
    "order_month",
    "order_dow",
    "order_hour",
    "tenure_days",
    "customer_missing",
    "has_email",
    "has_phone",
    "customer_orders",
]
TEST_SHARE = 0.2
# Statuses of orders that are still open and can yet be cancelled.
OPEN_STATUSES = ["pending", "processing"]


def order_features(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per lake order: id, label, split and the feature columns.

    Of a customer's other orders only those placed before count.  They are
    counted by spans of time, so a customer with a very large share of the
    orders is spread over tasks.
    """
    people = customers.select(
        F.col("id").alias("customer_id"), F.col("created_at").alias("customer_since"), "email", "phone"
    )
    known = F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    line = ordered_sequence(orders.where(known), ["customer_id"], ["order_date", "id"], time_span(F.col("order_date")))
    counted = line.select(*orders.columns, (F.col("position") - 1).alias("customer_orders"))
    others = orders.where(~known).select("*", F.lit(0).cast("bigint").alias("customer_orders"))
    joined = counted.unionByName(others).join(people, "customer_id", "left")
    bucket = F.pmod(F.xxhash64("id"), F.lit(1000))
    return joined.select(
        "id",
        "customer_id",
        F.lower(F.trim(F.col("status"))).alias("status"),
        (F.lower(F.trim(F.col("status"))) == "cancelled").cast("double").alias("label"),
        F.when(bucket < int(TEST_SHARE * 1000), "test").otherwise("train").alias("split"),
        F.coalesce(F.col("total_amount").cast("double"), F.lit(0.0)).alias("amount"),
        F.col("total_amount").isNull().cast("double").alias("amount_missing"),
        F.coalesce(F.month("order_date"), F.lit(0)).cast("double").alias("order_month"),
        F.coalesce(F.dayofweek("order_date"), F.lit(0)).cast("double").alias("order_dow"),
        F.coalesce(F.hour("order_date"), F.lit(0)).cast("double").alias("order_hour"),
        F.coalesce(F.datediff("order_date", "customer_since"), F.lit(0)).cast("double").alias("tenure_days"),
        F.col("customer_since").isNull().cast("double").alias("customer_missing"),
        F.col("email").isNotNull().cast("double").alias("has_email"),
        F.col("phone").isNotNull().cast("double").alias("has_phone"),
        F.col("customer_orders").cast("double").alias("customer_orders"),
    ).filter(F.col("label").isNotNull())


def train(features: DataFrame, max_iter: int = 50) -> PipelineModel:
    """Fit scaler and class-weighted logistic regression on the training split."""
    train_rows = features.filter(F.col("split") == "train")
    stats = train_rows.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")).first()
    pos_share = (stats.pos or 0) / stats.n if stats.n else 0.0
    weighted = train_rows.withColumn(
        "weight",
        F.when(F.col("label") == 1.0, F.lit(0.5 / pos_share if pos_share else 1.0)).otherwise(
            F.lit(0.5 / (1 - pos_share) if pos_share < 1 else 1.0)
        ),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=max_iter),
        ]
    )
    return pipeline.fit(weighted)


def evaluate(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Per split: rows, cancellations, area under ROC, accuracy and the majority-class accuracy."""
    scored = model.transform(features)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC")
    spark = features.sparkSession
    rows = []
    for split in ("train", "test"):
        part = scored.filter(F.col("split") == split)
        s = part.agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("label").alias("pos"),
            F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"),
        ).first()
        area = auc.evaluate(part) if s.n and s.pos and s.pos < s.n else None
        base = max(s.pos, s.n - s.pos) / s.n if s.n else None
        rows.append((split, s.n, int(s.pos or 0), area, s.acc, base))
    return spark.createDataFrame(
        rows, "split string, orders bigint, cancelled bigint, auc double, accuracy double, majority_accuracy double"
    )


def order_cancellation_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the lake orders and report held-out quality.

    The features are written once to the lake's shared folder, so the
    training passes and the evaluation read them instead of replaying the
    change log again.  Open orders are left out, since nobody knows yet how
    they end.
    """
    path = f"{run_folder(spark, 'cancellation-features')}/features"
    order_features(
        cdc_jobs.sync_orders(spark, folder),
        cdc_jobs.sync_customers(spark, folder),
    ).write.parquet(path)
    features = spark.read.parquet(path).filter(~F.col("status").isin(OPEN_STATUSES))
    return evaluate(train(features), features)


def score_open_orders(features: DataFrame, max_iter: int = 50) -> DataFrame:
    """Fit on settled orders and score every open one.

    Open orders are left out of training, since their label is not known yet;
    every open order is scored, whichever split its id hashes to.  Scoring is
    a map-only pass over the features, so it grows with the orders without a
    shuffle.
    """
    is_open = F.col("status").isin(OPEN_STATUSES)
    model = train(features.filter(~is_open), max_iter)
    return (
        model.transform(features.filter(is_open))
        .select(
            "id",
            "customer_id",
            "status",
            vector_to_array("probability")[1].alias("cancel_probability"),
        )
    )


def order_cancellation_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellation probability for each open lake order, for downstream use."""
    path = f"{run_folder(spark, 'cancellation-scores')}/features"
    order_features(
        cdc_jobs.sync_orders(spark, folder),
        cdc_jobs.sync_customers(spark, folder),
    ).write.parquet(path)
    return score_open_orders(spark.read.parquet(path))
