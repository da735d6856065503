"""Lookahead bias audit of six candidate sales features, four of which leak future data."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide

from foldwise.operators.folds import HORIZON_DAYS, INITIAL_DAYS
from foldwise.operators.joins import join_lookup
from foldwise.operators.lookahead import audit_lookahead
from foldwise.operators.series import DAYS_PER_WEEK
from foldwise.plans.sales.features import ROW_KEY, SALES, deduplicate_daily_sales
from foldwise.plans.sales.folds import load_sales
from foldwise.workspace import materialize, materialize_parquet

OUTCOME_COLUMNS = ("sales", "price")


def candidate_features(days: DataFrame) -> DataFrame:
    """Build the series-level and category-level sales and price features to audit."""
    category_window = Window.partitionBy("category")
    history_window = category_window.orderBy(SALES.day).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Pre-aggregate by category and day to avoid sorting a large category.
    daily_totals = days.groupBy("category", SALES.day).agg(
        F.sum("sales").alias("total"), count("sales").alias("n")
    )
    windows = {"category_mean": category_window, "past_category_mean": history_window}
    means = (
        try_divide(F.sum("total").over(window), F.sum("n").over(window)).alias(name)
        for name, window in windows.items()
    )
    category_features = materialize(daily_totals.select("category", SALES.day, *means))
    full_series_window = SALES.days(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    series_features = days.select(
        *ROW_KEY,
        "category",
        SALES.mean(-DAYS_PER_WEEK, -1).alias("past_mean7"),
        SALES.mean(-3, 3).alias("centred_mean7"),
        col("price").alias("same_day_price"),
        avg("price").over(full_series_window).alias("overall_price"),
    )
    return join_lookup(
        series_features, category_features, ["category", SALES.day]
    ).drop("category")


def sales_lookahead_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each candidate feature's values that depend on future data, at four-weekly cutoffs."""
    daily_sales, span = load_sales(spark, data_dir)
    offsets = range(INITIAL_DAYS, (span.last - span.first).days + 1, HORIZON_DAYS)
    cutoffs = [span.first + timedelta(offset) for offset in offsets]
    deduplicated = materialize_parquet(
        deduplicate_daily_sales(daily_sales, ["category", *OUTCOME_COLUMNS]),
        "sales-days",
    )
    return audit_lookahead(
        deduplicated,
        candidate_features,
        [SALES.key],
        SALES.day,
        cutoffs,
        OUTCOME_COLUMNS,
    )
