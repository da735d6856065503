"""Point-in-time features for daily time series, using only data known before each day began.

A series has at most one row per day, so the size of a window partition is bounded by the date
range, regardless of the number of series.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    greatest,
    lit,
    stddev_samp,
    struct,
    try_divide,
    unix_date,
    weekday,
)

from foldwise.operators.joins import join_lookup
from foldwise.workspace import materialize

DAYS_PER_WEEK = 7


@dataclass(frozen=True)
class SeriesSpec:
    """The key, date and value column names of a daily time series table."""

    key: str
    day: str
    value: str

    def days(self, start: int, end: int) -> WindowSpec:
        """Return a per-series range window between calendar-day offsets ``start`` and ``end``."""
        return (
            Window.partitionBy(self.key)
            .orderBy(unix_date(self.day))
            .rangeBetween(start, end)
        )

    def mean(self, start: int, end: int) -> Column:
        """Return the rolling mean over the :meth:`days` window."""
        return avg(self.value).over(self.days(start, end))

    def lag(self, days: int) -> Column:
        """Return the value exactly ``days`` calendar days earlier."""
        return F.max(self.value).over(self.days(-days, -days))

    def same_weekday(self) -> WindowSpec:
        """Return an unordered window partitioned by series and weekday."""
        return Window.partitionBy(self.key, weekday(self.day))

    def weekday_mean(self, weeks: int) -> Column:
        """Return the mean value on the same weekday over the previous ``weeks`` weeks."""
        window = self.same_weekday().orderBy(unix_date(self.day))
        return avg(self.value).over(
            window.rangeBetween(-DAYS_PER_WEEK * weeks, -DAYS_PER_WEEK)
        )


def add_lag_features(
    df: DataFrame, series: SeriesSpec, days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Add lags of 1 and ``days`` days, and the count, mean and stddev of the prior ``days`` days."""
    trailing_window = series.days(-days, -1)
    return df.withColumns(
        {
            "lag1": series.lag(1),
            f"lag{days}": series.lag(days),
            f"n{days}": count(series.value).over(trailing_window).cast("int"),
            f"mean{days}": avg(series.value).over(trailing_window),
            f"std{days}": stddev_samp(series.value).over(trailing_window),
        }
    )


def expanding_target_encoding(
    df: DataFrame, category_col: str, date_col: str, target_col: str
) -> DataFrame:
    """Add ``n_earlier`` and ``<category_col>_mean``, computed per category on strictly earlier days.

    Null is treated as a separate category. Running totals are computed on daily aggregates to
    avoid sorting a large category. ``df`` is read twice, so it should be materialized.
    """
    history_window = (
        Window.partitionBy(category_col)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_count = coalesce(F.sum("_count").over(history_window), lit(0))
    encoding = (
        df.groupBy(category_col, date_col)
        .agg(count(target_col).alias("_count"), F.sum(target_col).alias("_sum"))
        .select(
            category_col,
            date_col,
            prior_count.alias("n_earlier"),
            try_divide(F.sum("_sum").over(history_window), prior_count).alias(
                f"{category_col}_mean"
            ),
        )
    )
    return join_lookup(df, materialize(encoding), [category_col, date_col])


def point_in_time_join(
    df: DataFrame, series: SeriesSpec, notices: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add a ``notice`` struct with the ``columns`` of the notice in effect on each day.

    A notice takes effect on its ``valid_from`` date, but only applies to days that began after its
    ``known_at`` timestamp. Precedence is by latest ``valid_from``, then latest ``known_at``, then
    greatest ``columns``. Notices are deduplicated to one per series and day, which keeps frequent
    revisions cheap, then unioned with the series and forward-filled.
    """
    effective_date = greatest("valid_from", date_add(col("known_at").cast("date"), 1))
    changes = notices.groupBy(series.key, effective_date.alias(series.day)).agg(
        F.max(struct("valid_from", "known_at", *columns)).alias("_change")
    )
    expanding_window = series.days(Window.unboundedPreceding, Window.currentRow)
    return (
        df.unionByName(changes, allowMissingColumns=True)
        .withColumn("notice", F.max("_change").over(expanding_window))
        .where(col("_change").isNull())
        .drop("_change")
    )
