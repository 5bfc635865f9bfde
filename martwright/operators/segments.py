"""Customer segments by order count, recency and lifetime value, found with k-means.

Each customer id with at least one order becomes one feature row: log of its
order count, days from its latest order to the latest order date of the whole
export, and log of its lifetime value (a customer's measures come from one
``groupBy``, which combines partially, so a customer with a third of all orders
costs no single task more than its share). The features are standardised and
clustered with Spark ML's k-means, which runs each iteration as one distributed
pass over the rows with the k centres broadcast. With ``tol=0`` it iterates
until no centre moves, which is when no assignment changes any more. If that takes
more than ``max_iter`` rounds the job fails; it never returns unsettled segments.

Segments are numbered by ascending mean lifetime value, so segment 0 is the
least valuable and the numbering does not depend on the random start.
Customers without orders, or whose orders all lack a date, get no segment (null).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.sources import storage

SEGMENTS = 4
MAX_ITER = 2000
SEED = 17
FEATURES = ("log_orders", "recency_days", "log_value")


def customer_features(customers: DataFrame) -> DataFrame:
    """One row per customer id of the customers mart: order count, recency in days and lifetime value."""
    per_customer = customers.groupBy("customer_id").agg(
        F.max("number_of_orders").alias("number_of_orders"),
        F.max("most_recent_order").alias("most_recent_order"),
        F.max("customer_lifetime_value").alias("lifetime_value"),
    )
    # One scalar: the latest order date of the export.
    as_of = per_customer.agg(F.max("most_recent_order")).first()[0]
    return per_customer.select(
        "customer_id",
        "number_of_orders",
        F.datediff(F.lit(as_of), "most_recent_order").alias("recency_days"),
        "lifetime_value",
    )


def customer_value_segments(
    customers: DataFrame, k: int = SEGMENTS, max_iter: int = MAX_ITER, seed: int = SEED
) -> DataFrame:
    """Each customer id with its measures and segment (0 = least valuable; null when not clusterable)."""
    # Stored, as scaling, every round of clustering and the result read them again.
    location = storage.new_location(customers.sparkSession, "customer_features")
    features = storage.store(customer_features(storage.store(customers, f"{location}/customers")), f"{location}/features")
    clusterable = features.where(
        (F.col("number_of_orders") > 0) & F.col("recency_days").isNotNull()
    ).select(
        "customer_id",
        F.log1p("number_of_orders").alias("log_orders"),
        F.col("recency_days").cast("double").alias("recency_days"),
        F.log1p(F.greatest(F.coalesce(F.col("lifetime_value").cast("double"), F.lit(0.0)), F.lit(0.0))).alias(
            "log_value"
        ),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, maxIter=max_iter, tol=0.0, seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(clusterable)
    if model.stages[-1].summary.numIter >= max_iter:
        raise RuntimeError(f"the segments have not settled after {max_iter} rounds; allow more")
    assigned = model.transform(clusterable).select("customer_id", "cluster", "log_value")
    # At most k rows: each cluster's rank by mean value becomes its segment number.
    means = assigned.groupBy("cluster").agg(F.avg("log_value").alias("mean_value")).collect()
    ranked = sorted(means, key=lambda r: (r.mean_value, r.cluster))
    mapping = F.create_map(*[F.lit(x) for i, r in enumerate(ranked) for x in (r.cluster, i)])
    labelled = assigned.select("customer_id", mapping[F.col("cluster")].cast("int").alias("segment"))
    return features.join(labelled, "customer_id", "left").select(
        "customer_id", "number_of_orders", "recency_days", "lifetime_value", "segment"
    )
