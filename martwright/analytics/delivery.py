"""Supplier delivery performance and late-delivery prediction for new line items."""

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    col,
    count,
    count_if,
    datediff,
    expr,
    floor,
    log,
    try_divide,
    when,
)

from martwright.functions.orders import is_late
from martwright.operators.joins import (
    COPIES_COLUMN,
    deduplicate_with_counts,
    join_lookup,
    union_all,
    row_weight,
)
from martwright.sources.stored import materialized
from martwright.sources.tables import create_local_df

# Prior weight in line items. Shrinks the late rate of low-volume suppliers toward the global rate.
_PRIOR_LINES = 30

_FEATURES = ["ship_mode", "order_priority", "promised_time", "supplier_risk"]


def compute_supplier_delay_stats(lines: DataFrame) -> DataFrame:
    """Compute the late-delivery rate and days late per supplier and ship mode.

    The rate excludes line items with a null receipt or commit date.
    """
    late_flag = expr(is_late("receipt_date", "commit_date"))
    days_late = when(late_flag, datediff("receipt_date", "commit_date"))
    return lines.groupBy("supplier_key", "ship_mode").agg(
        count("*").alias("line_count"),
        count(late_flag).alias("dated_count"),
        count_if(late_flag).alias("late_count"),
        try_divide(count_if(late_flag), count(late_flag)).alias("late_rate"),
        avg(days_late).alias("avg_days_late"),
        F.max(days_late).alias("max_days_late"),
    )


@dataclass(frozen=True)
class LateDeliveryModel:
    """Logistic regression that predicts late delivery from features available at order time.

    Inputs are `order_date`, `commit_date`, `ship_mode`, `order_priority` and `supplier_key`.
    Supplier cardinality is too high for one coefficient each, so suppliers are target-encoded
    through a separate lookup table.
    """

    regression: PipelineModel
    supplier_risks: DataFrame

    @classmethod
    def train(cls, training_items: DataFrame, path: str) -> "LateDeliveryModel":
        """Train on items with a non-null `is_late_delivery` and save the model to `path`.

        Identical examples are first aggregated into weighted rows, so the training set size depends
        on feature cardinality rather than on the number of line items.
        """
        spark = training_items.sparkSession
        labeled_items = training_items.filter(col("is_late_delivery").isNotNull())
        _aggregate_supplier_deliveries(labeled_items).write.parquet(f"{path}/suppliers")
        risks = _read_supplier_risks(spark, path)

        label = col("is_late_delivery").cast("double").alias("label")
        examples = deduplicate_with_counts(
            _with_features(labeled_items, risks), *_FEATURES, label
        )
        # Add-one smoothing keeps the fit finite when the training set is empty or has one class.
        smoothing_df = create_local_df(
            spark, [(0.0, 1), (1.0, 1)], f"label double, {COPIES_COLUMN} bigint"
        )
        stages = [
            FeatureHasher(
                inputCols=_FEATURES, outputCol="features", numFeatures=1 << 13
            ),
            LogisticRegression(
                weightCol=COPIES_COLUMN, regParam=0.001, maxIter=30, tol=1e-4
            ),
        ]
        with materialized(spark, union_all([examples, smoothing_df])) as training_df:
            regression = Pipeline(stages=stages).fit(training_df)
        regression.save(f"{path}/regression")
        return cls(regression, risks)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LateDeliveryModel":
        """Load the model that `train` saved to `path`."""
        return cls(
            PipelineModel.load(f"{path}/regression"), _read_supplier_risks(spark, path)
        )

    def score(self, items: DataFrame) -> DataFrame:
        """Add `late_probability`. Null or unseen feature values do not contribute to the score."""
        predictions = self.regression.transform(
            _with_features(items, self.supplier_risks)
        )
        late_probability = vector_to_array("probability")[1].alias("late_probability")
        return predictions.select(*items.columns, late_probability)


def _aggregate_supplier_deliveries(items: DataFrame) -> DataFrame:
    return items.groupBy("supplier_key").agg(
        F.sum(row_weight(items) * col("is_late_delivery").cast("int")).alias("late"),
        F.sum(row_weight(items)).alias("lines"),
    )


def _read_supplier_risks(spark: SparkSession, path: str) -> DataFrame:
    """Return each supplier's smoothed log odds of late delivery minus the global log odds."""
    schema = "supplier_key bigint, late bigint, lines bigint"
    supplier_counts = spark.read.schema(schema).parquet(f"{path}/suppliers")
    late_count, line_count = (
        supplier_counts.agg(F.sum("late"), F.sum("lines")).fillna(0).first()
    )
    global_rate = (late_count + 1) / (line_count + 2)
    smoothed_rate = (col("late") + _PRIOR_LINES * global_rate) / (
        col("lines") + _PRIOR_LINES
    )
    risk = log(smoothed_rate / (1 - smoothed_rate)) - math.log(
        global_rate / (1 - global_rate)
    )
    return supplier_counts.select(
        "supplier_key", F.round(risk, 1).alias("supplier_risk")
    )


def _with_features(items: DataFrame, supplier_risks: DataFrame) -> DataFrame:
    # Buckets widen with promised lead time: one day matters more at one week than at five weeks.
    lead_time_bucket = floor(asinh(datediff("commit_date", "order_date")) * 8).cast(
        "string"
    )
    items_with_risk = join_lookup(items, supplier_risks, "supplier_key", "left")
    return items_with_risk.withColumn("promised_time", lead_time_bucket)
