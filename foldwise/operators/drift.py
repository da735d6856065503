"""Drift monitoring for features and prediction errors against a baseline period."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    log,
    when,
)

from foldwise.functions.constants import nested_literal
from foldwise.functions.dates import period_start
from foldwise.functions.numeric import ceil_divide, total
from foldwise.operators.distribution import Distribution
from foldwise.operators.folds import DateSpan
from foldwise.operators.metrics import error_aggregates
from foldwise.operators.reshape import unpivot_columns
from foldwise.sources.files import read_records, write_records

BINS = 10
MIN_SHARE = 1e-6
PSI_ALERT_THRESHOLD = 0.2
BASELINE_WEEKS = 8
ERROR_ALERT_RATIO = 1.25


@dataclass(frozen=True)
class DriftBaseline:
    """Decile bin edges and bin proportions for each feature over a baseline period.

    A value's bin index is the number of edges strictly below it. Features with no baseline values
    have no edges and are excluded from comparisons.
    """

    features: list[str]
    edges: dict[str, list[float]]
    shares: dict[str, list[float]]

    @classmethod
    def fit(cls, baseline_df: DataFrame, features: Sequence[str]) -> "DriftBaseline":
        """Compute the exact deciles and bin proportions of each feature."""
        long_df = unpivot_columns(
            baseline_df, _cast_to_double(features), "feature", "value"
        )
        distribution = Distribution.of(long_df, col("value"), ["feature"])
        deciles_df = distribution.at_positions(
            lambda n: [ceil_divide(n * k, BINS) for k in range(1, BINS)]
        )
        edges = {row.feature: row["values"] for row in deciles_df.collect()}
        bin_counts = [
            F.sum(when(col("bin") == k, col("count")).otherwise(0)) for k in range(BINS)
        ]
        shares_df = (
            _with_bins(distribution.counts, edges)
            .groupBy("feature")
            .agg(array(*(bin_count / F.sum("count") for bin_count in bin_counts)))
        )
        return cls(list(features), edges, dict(shares_df.collect()))

    def compare(
        self, df: DataFrame, by: Sequence[str], threshold: float = PSI_ALERT_THRESHOLD
    ) -> DataFrame:
        """Compute the Population Stability Index ``psi`` and ``alert`` per feature and ``by``.

        Uses a single aggregation, so ``df`` may be a streaming DataFrame.
        """
        long_df = unpivot_columns(
            df, _cast_to_double(self.features), "feature", "value", keep=by
        )
        bin_counts = array(*(count_if(col("bin") == k) for k in range(BINS)))
        counts_df = (
            _with_bins(long_df, self.edges)
            .groupBy("feature", *by)
            .agg(count("*").alias("n"), bin_counts.alias("sizes"))
        )
        baseline = nested_literal(self.shares, "map<string, array<double>>")[
            col("feature")
        ]

        def psi_term(k: int) -> Column:
            actual = greatest(col("sizes")[k] / col("n"), lit(MIN_SHARE))
            expected = greatest(baseline[k], lit(MIN_SHARE))
            return (actual - expected) * log(actual / expected)

        psi = total(psi_term(k) for k in range(BINS))
        return counts_df.select("feature", *by, "n", psi.alias("psi")).withColumn(
            "alert", col("psi") > threshold
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the baseline as a single JSON record."""
        write_records(spark, [asdict(self)], path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DriftBaseline":
        """Load a baseline written by :meth:`save`."""
        return cls(**read_records(spark, path)[0])


def weekly_feature_drift(
    df: DataFrame,
    time_col: str,
    features: Sequence[str],
    baseline_weeks: int = BASELINE_WEEKS,
) -> DataFrame:
    """Compute each feature's PSI in every later week against the table's first calendar weeks."""
    first_day = DateSpan.of(df, time_col).first
    baseline_end = first_day + timedelta(
        weeks=baseline_weeks, days=-first_day.weekday()
    )
    # Compare the uncast column with a literal so both filters can be pushed down to skip files.
    in_baseline = col(time_col) < lit(baseline_end).cast(df.schema[time_col].dataType)
    current_df = df.where(~in_baseline).withColumn(
        "week_start", period_start(col(time_col), "week")
    )
    return DriftBaseline.fit(df.where(in_baseline), features).compare(
        current_df, ["week_start"]
    )


def weekly_error_drift(
    df: DataFrame,
    time_col: str,
    error_col: str,
    by: Sequence[str],
    baseline_weeks: int = BASELINE_WEEKS,
    alert_ratio: float = ERROR_ALERT_RATIO,
) -> DataFrame:
    """Compute weekly error metrics per group, using each group's first weeks as its baseline.

    Later weeks are flagged when their MAE exceeds ``alert_ratio`` times the baseline MAE.
    """
    week = col("week_start")
    window = Window.partitionBy(*by)
    in_baseline = datediff(week, F.min(week).over(window)) < 7 * baseline_weeks
    baseline_n = when(col("_in_baseline"), col("n"))
    baseline_mae = F.sum(baseline_n * col("mae")).over(window) / F.sum(baseline_n).over(
        window
    )
    exceeds_threshold = col("mae") > alert_ratio * col("baseline_mae")
    return (
        df.groupBy(*by, period_start(col(time_col), "week").alias("week_start"))
        .agg(*error_aggregates(col(error_col)))
        .withColumn("_in_baseline", in_baseline)
        .withColumn("baseline_mae", baseline_mae)
        .withColumn("alert", ~col("_in_baseline") & exceeds_threshold)
        .drop("_in_baseline")
    )


def _cast_to_double(features: Sequence[str]) -> dict[str, Column]:
    return {name: col(name).cast("double") for name in features}


def _with_bins(long_df: DataFrame, edges: dict[str, list[float]]) -> DataFrame:
    """Add a ``bin`` column, dropping null values and features without bin edges."""
    feature_edges = nested_literal(edges, "map<string, array<double>>")[col("feature")]
    bin_index = total(
        (feature_edges[k] < col("value")).cast("int") for k in range(BINS - 1)
    )
    can_bin = col("value").isNotNull() & feature_edges.isNotNull()
    return long_df.where(can_bin).withColumn("bin", bin_index)
