"""Predicting whether an order ends returned, from its payment mix, amount and customer history.

One row per order id is built with aggregates only: the order's label (any of
its rows, after trimming and lower-casing, says ``returned``, the last
lifecycle stage), its payments per method and in total, and its customer's
history before the order's date: how many orders, what share of them ended
returned, and their mean value. Only earlier days count, so neither the order's
own label nor anything after it leaks into its features.

The history is skew-safe: orders are first aggregated per (customer, day), so
even a customer with a third of all orders has at most one row per day; a
running window over those days (one partition per customer, bounded by the
number of days) gives the totals before each day, which are joined back on
(customer, day). Orders without a customer or a date have no history.

A logistic regression (Spark ML: assembled, standardised features) is fitted
on a fixed 80% of orders, chosen by a hash of the order id so that reruns pick
the same ones, and every order is scored. ``evaluate`` reports the area under
the ROC curve on the held-out 20%.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.status import normalize_status
from martwright.schemas import DEFAULT_PAYMENT_METHODS
from martwright.sources import storage

HOLDOUT_BUCKETS = 5  # one bucket in five is held out
FEATURES = (
    *[f"{m}_share" for m in DEFAULT_PAYMENT_METHODS],
    "payment_count",
    "log_amount",
    "prior_orders",
    "prior_return_rate",
    "prior_mean_log_amount",
)


def order_examples(stg_orders: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """One row per order id: label, payment mix, amount and the customer's history before it."""
    orders = stg_orders.groupBy("order_id").agg(
        F.max("customer_id").alias("customer_id"),
        F.min("order_date").alias("order_date"),
        F.max((normalize_status("status") == "returned").cast("int")).alias("returned"),
    )
    payments = stg_payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.sum(F.col("amount").cast("double")).alias("paid"),
        *[
            F.sum(F.when(F.col("payment_method") == m, F.col("amount").cast("double"))).alias(f"{m}_paid")
            for m in DEFAULT_PAYMENT_METHODS
        ],
    )
    paid = F.coalesce(F.col("paid"), F.lit(0.0))
    per_order = orders.join(payments, "order_id", "left").select(
        "order_id",
        "customer_id",
        "order_date",
        F.coalesce(F.col("returned"), F.lit(0)).alias("returned"),
        *[
            F.when(paid > 0, F.coalesce(F.col(f"{m}_paid"), F.lit(0.0)) / paid).otherwise(0.0).alias(f"{m}_share")
            for m in DEFAULT_PAYMENT_METHODS
        ],
        F.coalesce(F.col("payment_count"), F.lit(0)).cast("double").alias("payment_count"),
        F.log1p(F.greatest(paid, F.lit(0.0))).alias("log_amount"),
    )
    per_day = (
        per_order.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id", "order_date")
        .agg(
            F.count(F.lit(1)).alias("day_orders"),
            F.sum("returned").alias("day_returned"),
            F.sum("log_amount").alias("day_log_amount"),
        )
    )
    earlier = Window.partitionBy("customer_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    history = per_day.select(
        "customer_id",
        "order_date",
        F.coalesce(F.sum("day_orders").over(earlier), F.lit(0)).alias("h_orders"),
        F.coalesce(F.sum("day_returned").over(earlier), F.lit(0)).alias("h_returned"),
        F.coalesce(F.sum("day_log_amount").over(earlier), F.lit(0.0)).alias("h_log_amount"),
    )
    with_history = per_order.join(history, ["customer_id", "order_date"], "left")
    prior = F.coalesce(F.col("h_orders"), F.lit(0))
    return with_history.select(
        "order_id",
        "customer_id",
        "returned",
        *[f"{m}_share" for m in DEFAULT_PAYMENT_METHODS],
        "payment_count",
        "log_amount",
        prior.cast("double").alias("prior_orders"),
        F.when(prior > 0, F.col("h_returned") / prior).otherwise(0.0).alias("prior_return_rate"),
        F.when(prior > 0, F.col("h_log_amount") / prior).otherwise(0.0).alias("prior_mean_log_amount"),
        (F.pmod(F.xxhash64("order_id"), F.lit(HOLDOUT_BUCKETS)) != 0).alias("in_training"),
    )


def fit(examples: DataFrame, reg_param: float = 0.01, max_iter: int = 100) -> PipelineModel:
    """Fit the scaler and the logistic regression on the training orders."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(
                featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter
            ),
        ]
    )
    training = examples.where("in_training").withColumn("label", F.col("returned").cast("double"))
    return pipeline.fit(training)


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Every order with its label, probability of ending returned and predicted class."""
    scored = model.transform(examples.withColumn("label", F.col("returned").cast("double")))
    return scored.select(
        "order_id",
        "customer_id",
        (F.col("returned") == 1).alias("returned"),
        vector_to_array("probability")[1].alias("return_probability"),
        (F.col("prediction") == 1.0).alias("predicted_returned"),
        "in_training",
    )


def evaluate(scored: DataFrame) -> float:
    """Area under the ROC curve of the held-out orders."""
    held_out = scored.where(~F.col("in_training")).select(
        F.col("returned").cast("double").alias("label"), F.col("return_probability").alias("score")
    )
    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(held_out)


def order_return_model(stg_orders: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Train on the fixed training orders and score every order."""
    # Stored, as scaling, fitting and scoring each read them again.
    location = storage.new_location(stg_orders.sparkSession, "order_examples")
    examples = storage.store(order_examples(stg_orders, stg_payments), location)
    return score(fit(examples), examples)
