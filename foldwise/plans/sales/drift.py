"""Weekly drift in sales, prices and forecast errors, relative to the first eight weeks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foldwise.operators.drift import weekly_error_drift, weekly_feature_drift
from foldwise.operators.series import DAYS_PER_WEEK
from foldwise.plans.sales.features import (
    SALES,
    deduplicate_daily_sales,
    get_observed_sales,
)
from foldwise.sources.tables import load_table

DRIFT_FEATURES = ("sales", "price")


def sales_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly Population Stability Index and alerts for sales and price across all series."""
    deduplicated = deduplicate_daily_sales(
        load_table(spark, data_dir, "daily_sales"), DRIFT_FEATURES
    )
    return weekly_feature_drift(deduplicated, SALES.day, DRIFT_FEATURES)


def sales_error_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly error of a seven-day moving average per category, with drift alerts."""
    observed = get_observed_sales(
        load_table(spark, data_dir, "daily_sales"), ["category", "sales"]
    )
    scored = observed.withColumn("error", col("sales") - SALES.mean(-DAYS_PER_WEEK, -1))
    return weekly_error_drift(
        scored.dropna(subset="error"), SALES.day, "error", ["category"]
    )
