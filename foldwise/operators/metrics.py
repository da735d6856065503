"""Regression and classification metrics.

Metrics are grouped by the ``by`` columns (model, fold, week), so one pass scores many runs.
Rows are partially aggregated within each partition first, so large groups do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
    var_pop,
    var_samp,
    when,
)

from foldwise.functions.numeric import total, has_multiple_values


def error_aggregates(error: Column) -> list[Column]:
    """Return the ``n``, ``mae`` and ``rmse`` aggregates of ``error``, ignoring nulls."""
    return [
        count(error).alias("n"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
    ]


def regression_metrics(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``mae``, ``rmse`` and ``r2`` over rows where both values are non-null.

    ``r2`` is one minus the fraction of variance unexplained. It can be negative, and is null
    when the actual values are all equal.
    """
    error = col(actual).cast("double") - col(predicted)
    r2 = when(
        has_multiple_values(col(actual)), 1 - avg(error * error) / var_pop(actual)
    )
    return (
        df.where(error.isNotNull())
        .groupBy(*by)
        .agg(*error_aggregates(error), r2.alias("r2"))
    )


def add_cross_fold_stats(
    fold_metrics_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the unweighted mean and sample variance of ``mae`` and ``rmse`` to per-fold metrics."""
    window = Window.partitionBy(*by)
    return fold_metrics_df.withColumns(
        {
            f"{prefix}_{metric}": statistic(metric).over(window)
            for metric in ("mae", "rmse")
            for prefix, statistic in (("mean", avg), ("var", var_samp))
        }
    )


def confusion_matrix(
    df: DataFrame, num_classes: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return row counts ``n`` by ``label`` and ``predicted_label``, including zero counts."""
    return (
        _cell_counts(df, num_classes, by)
        .select(*by, posexplode("cells").alias("label", "counts"))
        .select(*by, "label", posexplode("counts").alias("predicted_label", "n"))
    )


def class_report(df: DataFrame, num_classes: int, by: Sequence[str] = ()) -> DataFrame:
    """Compute support, precision, recall and F1 per label; a zero denominator gives 0."""
    return _per_class_metrics(df, num_classes, by).drop("hits")


def classification_metrics(
    df: DataFrame, num_classes: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute accuracy, plus macro-averaged and support-weighted precision, recall and F1.

    Macro averages include only classes that occur in the true or predicted labels.
    """
    metric_cols = {"precision": "class_precision", "recall": "class_recall", "f1": "f1"}
    n = F.sum("support")
    return (
        _per_class_metrics(df, num_classes, by)
        .where(col("support") + col("n_predicted") > 0)
        .groupBy(*by)
        .agg(
            n.alias("n"),
            (F.sum("hits") / n).alias("accuracy"),
            *(
                avg(column).alias(f"macro_{name}")
                for name, column in metric_cols.items()
            ),
            *(
                (F.sum(col(column) * col("support")) / n).alias(f"weighted_{name}")
                for name, column in metric_cols.items()
            ),
        )
    )


def _cell_counts(df: DataFrame, num_classes: int, by: Sequence[str]) -> DataFrame:
    """Return one row per group, with its confusion matrix in ``cells[label][predicted_label]``."""
    cell_index = col("label") * num_classes + col("predicted_label")
    matrix_rows = [
        array(
            *(
                count_if(col("_cell") == row * num_classes + k)
                for k in range(num_classes)
            )
        )
        for row in range(num_classes)
    ]
    return (
        df.withColumn("_cell", cell_index)
        .groupBy(*by)
        .agg(array(*matrix_rows).alias("cells"))
    )


def _per_class_metrics(df: DataFrame, num_classes: int, by: Sequence[str]) -> DataFrame:
    cells, labels = col("cells"), range(num_classes)
    class_counts = [
        struct(
            lit(label).alias("label"),
            cells[label][label].alias("hits"),
            total(cells[label][other] for other in labels).alias("support"),
            total(cells[other][label] for other in labels).alias("n_predicted"),
        )
        for label in labels
    ]
    true_positives = col("hits")
    support = col("support")
    n_predicted = col("n_predicted")
    return (
        _cell_counts(df, num_classes, by)
        .select(*by, inline(array(*class_counts)))
        .withColumns(
            {
                "class_precision": _ratio(true_positives, n_predicted),
                "class_recall": _ratio(true_positives, support),
                "f1": _ratio(2 * true_positives, support + n_predicted),
            }
        )
    )


def _ratio(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
