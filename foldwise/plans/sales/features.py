"""Time series definition and point-in-time features for forecasting daily sales."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    lag,
    lower,
    trim,
    try_divide,
    unix_date,
    weekday,
    when,
)

from foldwise.functions.numeric import clip
from foldwise.operators.series import (
    DAYS_PER_WEEK,
    SeriesSpec,
    point_in_time_join,
    add_lag_features,
    expanding_target_encoding,
)
from foldwise.sources.tables import load_table
from foldwise.workspace import materialize

SALES = SeriesSpec(key="series_id", day="sales_date", value="sales")
ROW_KEY = (SALES.key, SALES.day)
NOTICE_COLUMNS = ("price", "promotion", "weather")

# Number of prior days with observed sales averaged to estimate a series' level.
LEVEL_WINDOW_DAYS = 28
# Number of prior same-weekday uplifts averaged to estimate a series' weekday effect.
SEASON_WEEKS = 12
WEATHER_CATEGORIES = ("sun", "cloud", "rain", "snow", "storm")

HISTORY_FEATURES = (
    "latest_uplift",
    "last_week_uplift",
    "recent_uplift",
    "weekday_uplift",
)
CALENDAR_FEATURES = ("holiday", *(f"weekday_{day}" for day in range(DAYS_PER_WEEK)))
BASE_FEATURES = HISTORY_FEATURES + CALENDAR_FEATURES
NOTICE_FEATURES = (
    "planned_promotion",
    "planned_price_change",
    *(f"expected_{kind}" for kind in WEATHER_CATEGORIES),
)


def deduplicate_daily_sales(
    daily_sales: DataFrame, columns: Sequence[str] = ("sales",)
) -> DataFrame:
    """Deduplicate by series and day, keeping only the key columns and ``columns``."""
    return daily_sales.select(*ROW_KEY, *columns).dropDuplicates(list(ROW_KEY))


def get_observed_sales(
    daily_sales: DataFrame, columns: Sequence[str] = ("sales",)
) -> DataFrame:
    """Drop rows with null sales, then apply :func:`deduplicate_daily_sales`."""
    return deduplicate_daily_sales(daily_sales.where(col("sales").isNotNull()), columns)


def join_notices_as_of(daily_sales: DataFrame, notices: DataFrame) -> DataFrame:
    """Add the ``notice`` that was published and in effect as of the start of each day."""
    return point_in_time_join(
        daily_sales, SALES, notices, ("notice_id", *NOTICE_COLUMNS)
    )


def sales_to_uplift(sales: Column) -> Column:
    """Normalize sales relative to ``level`` so high- and low-volume series are comparable."""
    return (sales - col("level")) / (F.abs("level") + 1)


def uplift_to_sales(uplift: Column) -> Column:
    """Convert uplift back to sales, inverting :func:`sales_to_uplift`."""
    return col("level") + uplift * (F.abs("level") + 1)


def with_base_features(observed: DataFrame) -> DataFrame:
    """Add ``level``, the ``BASE_FEATURES`` and the model target ``uplift``.

    Everything but the target is derived from earlier days or the calendar. On a series' first
    day, the level, target and history features are null. Uplifts are clipped to [-1, 1] to limit
    the influence of outliers on the fit.
    """
    series_window = Window.partitionBy(SALES.key).orderBy(unix_date(SALES.day))
    weekday_window = (
        SALES.same_weekday().orderBy(SALES.day).rowsBetween(-SEASON_WEEKS, -1)
    )
    sales_exprs = {
        "latest_uplift": lag("sales").over(series_window),
        "last_week_uplift": SALES.lag(DAYS_PER_WEEK),
        "recent_uplift": SALES.mean(-DAYS_PER_WEEK, -1),
        "uplift": col("sales"),
    }
    level = avg("sales").over(series_window.rowsBetween(-LEVEL_WINDOW_DAYS, -1))
    return (
        observed.withColumns(sales_exprs | {"level": level})
        .withColumns(
            {name: clip(sales_to_uplift(col(name)), -1.0, 1.0) for name in sales_exprs}
        )
        .withColumn("weekday_uplift", avg("uplift").over(weekday_window))
        .withColumns(
            {
                f"weekday_{n}": (weekday(SALES.day) == n).cast("int")
                for n in range(DAYS_PER_WEEK)
            }
        )
    )


def with_notice_features(daily_sales: DataFrame) -> DataFrame:
    """Replace ``notice`` and the observed ``price`` with the ``NOTICE_FEATURES``."""
    notice = col("notice")
    trailing_avg_price = avg("price").over(SALES.days(-LEVEL_WINDOW_DAYS, -1))
    # Planned prices and promotions carry forward; a weather forecast applies only on valid_from.
    weather = when(notice.valid_from == col(SALES.day), lower(trim(notice.weather)))
    return daily_sales.withColumns(
        {
            "planned_promotion": notice.promotion,
            "planned_price_change": clip(
                try_divide(notice.price, trailing_avg_price) - 1, -1.0, 1.0
            ),
            **{
                f"expected_{kind}": (weather == kind).cast("int")
                for kind in WEATHER_CATEGORIES
            },
        }
    ).drop("notice", "price")


def sales_past_only_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar-day lags and trailing seven-day statistics that exclude the current day."""
    deduplicated = deduplicate_daily_sales(load_table(spark, data_dir, "daily_sales"))
    return add_lag_features(deduplicated, SALES).drop("sales")


def sales_known_at_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the announced price, promotion and weather as of the start of each day."""
    row_keys = deduplicate_daily_sales(
        load_table(spark, data_dir, "daily_sales"), columns=()
    )
    known_cols = (col("notice")[name].alias(f"known_{name}") for name in NOTICE_COLUMNS)
    joined = join_notices_as_of(row_keys, load_table(spark, data_dir, "sales_notices"))
    return joined.select(*ROW_KEY, "notice.notice_id", *known_cols)


def sales_past_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each row's category using its mean sales on strictly earlier dates."""
    deduplicated = deduplicate_daily_sales(
        load_table(spark, data_dir, "daily_sales"), ["category", "sales"]
    )
    return expanding_target_encoding(
        materialize(deduplicated), "category", SALES.day, "sales"
    ).drop("sales")
