"""How likely open orders are to be refunded, learned from orders whose time for a refund is over.

Most refunds come soon, so an order that has stood for weeks is safer than a new
one. Each past order is therefore looked at on one day of its window, chosen by
its id, and only if it was not refunded by then, as open orders are.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthclose.operators.orders import payment_currency, tag_flags
from monthclose.plans.orders import orders
from monthclose.session import new_run_dir

#: Days after its creation in which a refund counts.
WINDOW_DAYS = 60
#: What is known when an order is placed; refunds, and anything that comes with them, are left out.
NUMBERS = ["seen_days", "log_subtotal", "n_shipping_lines", "is_guest", "is_rever_tag", "is_hannun_tag", "is_mirakl_tag", "is_choose_tag"]
LABELS = ["country", "currency", "gateway", "weekday", "seen_week"]


def with_features(current: DataFrame) -> DataFrame:
    """One row per dated order that was not refunded yet when it was looked at.

    ``seen_days`` is its age then: for open orders (``is_open``) that at the time
    when the newest order was placed, for others a day within their window.
    ``refunded`` says whether a refund came later within the window.
    """
    latest = current.agg(F.max("created_at").alias("latest"))
    age = F.datediff("latest", "created_at")
    refund = "exists(refunds, r -> r.created_at >= created_at AND r.created_at < created_at + make_dt_interval({}))"
    return (
        current.where("created_at IS NOT NULL")
        .crossJoin(F.broadcast(latest))
        .withColumn("is_open", age < WINDOW_DAYS)
        .withColumn("seen_days", F.when(age < WINDOW_DAYS, age).otherwise(F.pmod(F.xxhash64("order_id"), F.lit(WINDOW_DAYS))).cast("int"))
        .where(f"NOT coalesce({refund.format('seen_days')}, false)")
        .select(
            "order_id",
            "created_at",
            "is_open",
            "seen_days",
            F.coalesce(F.expr(refund.format(WINDOW_DAYS)).cast("int"), F.lit(0)).cast("double").alias("refunded"),
            F.log1p(F.greatest(F.coalesce("subtotal", F.lit(0)), F.lit(0)).cast("double")).alias("log_subtotal"),
            F.coalesce(F.array_size("shipping_lines"), F.lit(0)).cast("double").alias("n_shipping_lines"),
            F.isnull("customer_id").cast("double").alias("is_guest"),
            *tag_flags(),
            F.coalesce("country_code", F.lit("none")).alias("country"),
            F.coalesce(payment_currency(), F.lit("none")).alias("currency"),
            F.coalesce(F.array_join(F.array_sort("payment_gateway_names"), "+"), F.lit("none")).alias("gateway"),
            F.dayofweek("created_at").cast("string").alias("weekday"),
            F.floor(F.col("seen_days") / 7).cast("string").alias("seen_week"),
        )
    )


def train(orders_past: DataFrame) -> PipelineModel:
    """A logistic regression over hashed features; its iterations aggregate on the executors."""
    hasher = FeatureHasher(inputCols=NUMBERS + LABELS, outputCol="features", numFeatures=1 << 12)
    return Pipeline(stages=[hasher, LogisticRegression(labelCol="refunded", regParam=0.01, maxIter=50)]).fit(orders_past)


def refund_chance(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``refund_chance`` from 0 to 1."""
    scored = model.transform(rows).withColumn("refund_chance", vector_to_array("probability")[1])
    return scored.drop("features", "rawPrediction", "probability", "prediction")


def refund_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance of a refund in the rest of its 60 days for every open order: younger than that and not refunded yet.

    Open means at the time when the newest order was placed. Learned from all older orders. Without refunded and unrefunded ones among
    them there is nothing to learn, and the chance is their plain refund rate
    (NULL if there are none).
    """
    path = os.path.join(new_run_dir(spark, "propensity"), "orders")
    with_features(orders(spark, data_dir)).write.parquet(path)
    rows = spark.read.parquet(path)
    past, now_open = rows.where("NOT is_open"), rows.where("is_open")
    rate = past.agg(F.avg("refunded")).first()[0]
    if rate is None or rate in (0.0, 1.0):
        scored = now_open.withColumn("refund_chance", F.lit(rate).cast("double"))
    else:
        scored = refund_chance(train(past), now_open)
    return scored.select("order_id", "created_at", F.col("seen_days").alias("age_days"), "refund_chance")
