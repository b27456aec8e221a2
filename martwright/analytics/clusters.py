"""Customer clustering on recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    greatest,
    lit,
    log,
    log1p,
    rint,
    stddev_pop,
    struct,
    zeroifnull,
)

from martwright.operators.joins import COPIES_COLUMN, deduplicate_with_counts
from martwright.sources.stored import materialized

# Grid cell width in standard deviations, chosen to be small relative to a cluster's width.
_GRID_STEP = 0.05


def ordering_habits(orders: DataFrame, customers: DataFrame, today: date) -> DataFrame:
    """Compute `recency_days`, `order_count` and `total_spent` per customer.

    Orders with a null date or no matching customer are excluded.
    """
    return (
        orders.filter(col("order_date").isNotNull())
        .groupBy("customer_key")
        .agg(
            datediff(lit(today), F.max("order_date")).alias("recency_days"),
            count("*").alias("order_count"),
            zeroifnull(F.sum("total_price")).alias("total_spent"),
        )
        .join(customers.select("customer_key").distinct(), "customer_key")
    )


def assign_clusters(
    rfm_df: DataFrame, num_clusters: int = 5, num_runs: int = 2
) -> DataFrame:
    """Add a zero-based k-means `cluster` label to each customer.

    Counts and amounts are long-tailed, so they are log-transformed before all three features are
    standardized. Customers are binned into a fine grid and k-means is fitted on the weighted cells,
    so iteration cost is independent of the number of customers. The lowest-cost model of `num_runs`
    seeded runs is used to assign each customer to the nearest centroid.
    """
    features = [
        col("recency_days").cast("double"),
        log("order_count"),
        log1p(greatest("total_spent", lit(0))),
    ]
    scaled = _standardise_features(rfm_df, features)
    if not scaled:
        return rfm_df.withColumn("cluster", lit(0))
    cell = array(*[rint(feature / _GRID_STEP) * _GRID_STEP for feature in scaled])
    with materialized(
        rfm_df.sparkSession, deduplicate_with_counts(rfm_df, cell.alias("cell"))
    ) as cells:
        training_df = cells.withColumn("features", array_to_vector("cell"))
        kmeans = KMeans(
            k=num_clusters, tol=0.02, weightCol=COPIES_COLUMN, predictionCol="cluster"
        )
        models = [
            kmeans.fit(training_df, {kmeans.seed: seed}) for seed in range(num_runs)
        ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    features_df = rfm_df.withColumn("features", array_to_vector(array(*scaled)))
    return best_model.transform(features_df).drop("features")


def _standardise_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance, dropping constant features."""
    stats = [struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in features]
    return [
        (feature - mean) / stddev
        for feature, (mean, stddev, has_variance) in zip(
            features, df.agg(*stats).first()
        )
        if has_variance
    ]
