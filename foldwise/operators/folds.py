"""Calendar-based walk-forward folds. Folds are derived from a row's date, so no join is needed."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    stddev_pop,
    try_divide,
    when,
)

from foldwise.operators.splits import TRAIN, VAL

INITIAL_DAYS = 182
HORIZON_DAYS = 28
EPOCH = date(1970, 1, 1)


class DateSpan(NamedTuple):
    """The inclusive date range of a table."""

    first: date
    last: date

    @classmethod
    def of(cls, df: DataFrame, time_col: str) -> "DateSpan":
        """Return the range of a date or timestamp column; an empty table spans only ``EPOCH``."""
        first, last = df.agg(
            F.min(time_col).cast("date"), F.max(time_col).cast("date")
        ).first()
        return cls(first or EPOCH, last or EPOCH)

    def start_of_last(self, days: int) -> date:
        """Return the start date of the last ``days`` calendar days."""
        return self.last - timedelta(days - 1)

    def without_last(self, days: int) -> "DateSpan":
        """Return the span excluding the last ``days`` calendar days."""
        return DateSpan(self.first, self.last - timedelta(days))


@dataclass(frozen=True)
class FoldCalendar:
    """A schedule of ``count`` zero-indexed folds with cutoffs ``step`` days apart.

    A fold validates on the ``horizon`` days starting at its cutoff. It trains on the preceding
    ``window`` days (rolling folds), or on all earlier days if ``window`` is None (expanding folds).
    """

    first_cutoff: date
    count: int
    horizon: int = HORIZON_DAYS
    step: int = HORIZON_DAYS
    window: int | None = None

    def __post_init__(self) -> None:
        if self.step < self.horizon:
            raise ValueError(
                "step must be at least horizon, so that no row validates twice"
            )

    @classmethod
    def covering(
        cls,
        span: DateSpan,
        initial: int = INITIAL_DAYS,
        horizon: int = HORIZON_DAYS,
        step: int | None = None,
        rolling: bool = False,
    ) -> "FoldCalendar":
        """Build a calendar of all complete folds in ``span`` after ``initial`` training days."""
        step = step or horizon
        window = initial if rolling else None
        remaining_days = (span.last - span.first).days + 1 - initial - horizon
        num_folds = max(0, remaining_days // step + 1)
        return cls(span.first + timedelta(initial), num_folds, horizon, step, window)

    @property
    def cutoffs(self) -> list[date]:
        """The first validation day of every fold."""
        return [
            self.first_cutoff + timedelta(fold * self.step)
            for fold in range(self.count)
        ]

    def cutoff(self, fold: Column) -> Column:
        """Return the first validation day of ``fold``."""
        return date_add(lit(self.first_cutoff), fold * self.step)

    def period(self, day: Column) -> Column:
        """Return the number of whole steps from the first cutoff to ``day``.

        Days with a lower period index fall before this period's cutoff.
        """
        return floor(self._offset(day) / self.step).cast("int")

    def validation_fold(self, day: Column) -> Column:
        """Return the fold whose validation window contains ``day``, or null."""
        fold_exists = self.period(day).between(0, self.count - 1)
        return when(fold_exists & self._within_horizon(day), self.period(day))

    def training_rows(self, df: DataFrame, date_col: str, fold: int) -> DataFrame:
        """Return the training rows of ``fold``."""
        cutoff = self.cutoffs[fold]
        history_df = df.where(col(date_col) < cutoff)
        if self.window is None:
            return history_df
        return history_df.where(col(date_col) >= cutoff - timedelta(self.window))

    def validation_rows(self, df: DataFrame, date_col: str, fold: int) -> DataFrame:
        """Return the validation rows of ``fold``."""
        cutoff = self.cutoffs[fold]
        return df.where(
            col(date_col).between(cutoff, cutoff + timedelta(self.horizon - 1))
        )

    def assign(self, df: DataFrame, date_col: str) -> DataFrame:
        """Explode each row into one row per ``fold`` it belongs to, labelled with its ``split``."""
        day = col(date_col)
        period = self.period(col(date_col))
        earliest_fold = when(self._within_horizon(day), period).otherwise(period + 1)
        first_fold = greatest(earliest_fold, lit(0))
        last_fold = lit(self.count - 1)
        if self.window is not None:
            last_fold = least(last_fold, self.period(date_add(day, self.window)))
        return (
            df.where(first_fold <= last_fold)
            .withColumn("fold", explode(sequence(first_fold, last_fold)))
            .withColumn("split", when(col("fold") == period, VAL).otherwise(TRAIN))
        )

    def _offset(self, day: Column) -> Column:
        return datediff(day, lit(self.first_cutoff))

    def _within_horizon(self, day: Column) -> Column:
        return pmod(self._offset(day), self.step) < self.horizon


def impute_and_scale(folds_df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Mean-impute and standardise ``column`` per fold and group, using training statistics only.

    ``folds_df`` comes from :meth:`FoldCalendar.assign`, and ``by`` identifies one daily series, so
    group size is bounded by the calendar. Adds ``train_mean``, ``train_scale`` (1 for a constant),
    ``<column>_filled`` and ``<column>_scaled`` to both training and validation rows.
    """
    window = Window.partitionBy(*by, "fold")
    train_value = when(col("split") == TRAIN, col(column))
    is_constant = F.min(train_value).over(window) == F.max(train_value).over(window)
    mean = when(is_constant, F.min(train_value).over(window)).otherwise(
        avg(train_value).over(window)
    )
    scale = when(is_constant, 1.0).otherwise(stddev_pop(train_value).over(window))
    imputed = coalesce(column, "train_mean")
    return folds_df.withColumns({"train_mean": mean, "train_scale": scale}).withColumns(
        {
            f"{column}_filled": imputed,
            f"{column}_scaled": try_divide(imputed - col("train_mean"), "train_scale"),
        }
    )
