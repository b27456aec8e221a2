"""Business reporting queries that run against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.analytics import clusters, customers, delivery, products, revenue
from martwright.models.dataset import Dataset
from martwright.models.latest_orders import latest_orders
from martwright.models.marts import collapsed_items, priced_lines
from martwright.models.staging import stage_orders
from martwright.sources.files import work_folder
from martwright.sources.stored import new_scratch_table
from martwright.sources.tables import REPORT_TIME


def revenue_late_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report monthly revenue by load date to show restatements from late-arriving data."""
    data = Dataset(spark, sf_dir)
    return revenue.compute_restatements(data.stg_line_items, data.stg_orders)


def revenue_deduplicated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report monthly revenue after deduplicating orders, line items and customers."""
    data = Dataset(spark, sf_dir)
    current_orders = stage_orders(latest_orders(data.table("raw_orders")))
    return revenue.compute_deduplicated_revenue(
        data.stg_line_items, current_orders, data.customer_geography
    )


def revenue_by_historic_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report monthly revenue by customer segment as of the order date, ignoring later changes."""
    data = Dataset(spark, sf_dir)
    return revenue.compute_revenue_by_historic_segment(
        data.fct_orders, data.snap_customers
    )


def revenue_trend_forecast(
    spark: SparkSession,
    sf_dir: str,
    first_month: date = date(1997, 1, 1),
    months: int = 21,
) -> DataFrame:
    """Forecast next quarter's net revenue per region and segment from the monthly linear trend."""
    return revenue.forecast_revenue_trend(
        Dataset(spark, sf_dir).agg_monthly_revenue, first_month, months
    )


def brand_monthly_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report monthly sales by manufacturer and brand."""
    data = Dataset(spark, sf_dir)
    return products.compute_brand_revenue(
        data.stg_line_items, data.stg_orders, data.dim_parts
    )


def top_parts_by_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten parts by net revenue in each customer region."""
    data = Dataset(spark, sf_dir)
    return products.get_top_parts(
        data.stg_line_items, data.stg_orders, data.customer_geography, data.dim_parts
    )


def customer_cohorts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report monthly customer retention by first-order cohort."""
    data = Dataset(spark, sf_dir)
    return customers.compute_cohort_retention(data.stg_orders, data.stg_customers)


def approx_active_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate monthly and rolling three-month distinct ordering customers per region."""
    data = Dataset(spark, sf_dir)
    return customers.estimate_active_customers(data.stg_orders, data.customer_geography)


def segment_migration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report customer counts and balances by snapshot and market segment transition."""
    return customers.compute_segment_migration(Dataset(spark, sf_dir).snap_customers)


def customer_clusters(
    spark: SparkSession, sf_dir: str, today: date = REPORT_TIME.date()
) -> DataFrame:
    """Group customers into five clusters by recency, frequency and monetary value (RFM)."""
    data = Dataset(spark, sf_dir)
    rfm_table = new_scratch_table(spark, "ordering_habits")
    rfm_table.replace(
        clusters.ordering_habits(data.stg_orders, data.stg_customers, today)
    )
    return clusters.assign_clusters(rfm_table.read())


def supplier_late_delivery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the late-delivery rate and days late per supplier and ship mode."""
    return delivery.compute_supplier_delay_stats(Dataset(spark, sf_dir).stg_line_items)


def late_delivery_model(
    spark: SparkSession, sf_dir: str, cutoff: date = date(1998, 7, 1)
) -> DataFrame:
    """Train and save a model on line items ordered before `cutoff`; score those on or after it."""
    data = Dataset(spark, sf_dir)
    lines = data.stg_line_items
    headers = data.stg_orders.select("order_key", "order_date", "order_priority")
    is_training = col("order_date") < cutoff

    training_items = collapsed_items(
        lines, headers.filter(is_training), "order_date", "order_priority"
    )
    model = delivery.LateDeliveryModel.train(
        training_items, work_folder(spark, "late_delivery").path
    )
    predictions = model.score(
        priced_lines(lines.join(headers.filter(~is_training), "order_key"))
    )
    return predictions.select(
        "order_key", "line_number", "is_late_delivery", "late_probability"
    )
