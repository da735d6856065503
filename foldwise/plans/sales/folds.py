"""Time-based splits of daily sales: walk-forward folds, a final holdout and a leakage audit."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    date_add,
    lit,
    md5,
    substring,
    when,
)

from foldwise.operators.folds import DateSpan, FoldCalendar, impute_and_scale
from foldwise.operators.reshape import unpivot_columns, union_tables
from foldwise.operators.splits import SEED, TRAIN, VAL, audit_split, filter_splits
from foldwise.parallel import map_concurrently
from foldwise.plans.sales.features import ROW_KEY, SALES, deduplicate_daily_sales
from foldwise.sources.tables import load_table, store_table
from foldwise.workspace import materialize, new_scratch_path

HOLDOUT_DAYS = 28
AUDITED_VALIDATION_DAYS = 112
# The audited random split assigns 3 of 16 hash prefixes (about 20% of rows) to validation.
RANDOM_VALIDATION_DIGITS = ("0", "1", "2")


def load_sales(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DateSpan]:
    """Load the daily sales table and its date range across all series."""
    daily_sales = load_table(spark, data_dir, "daily_sales")
    return daily_sales, DateSpan.of(daily_sales, SALES.day)


def summarise_folds(daily_sales: DataFrame, calendar: FoldCalendar) -> DataFrame:
    """Return the train and validation row counts and date ranges per fold and series."""
    day = col(SALES.day)
    # These keys determine fold membership, so pre-aggregate on them before exploding by fold.
    membership_keys = [
        calendar.period(day),
        calendar.validation_fold(day),
        calendar.period(date_add(day, calendar.window or 0)),
    ]
    date_ranges = (
        daily_sales.repartition(SALES.key)
        .groupBy(SALES.key, *membership_keys)
        .agg(count("*").alias("n"), F.min(day).alias("first"), F.max(day).alias("last"))
        .select(SALES.key, "n", "first", "last")
    )

    def mask_by_split(split: str, column: str) -> Column:
        return when(col("split") == split, col(column))

    return (
        calendar.assign(date_ranges, "first")
        .groupBy("fold", SALES.key, calendar.cutoff(col("fold")).alias("cutoff"))
        .agg(
            F.sum(mask_by_split(TRAIN, "n").otherwise(0)).alias("n_train"),
            F.sum(mask_by_split(VAL, "n").otherwise(0)).alias("n_val"),
            F.min(mask_by_split(TRAIN, "first")).alias("train_first"),
            F.max(mask_by_split(TRAIN, "last")).alias("train_last"),
            F.min(mask_by_split(VAL, "first")).alias("val_first"),
            F.max(mask_by_split(VAL, "last")).alias("val_last"),
        )
    )


def preprocess_folds(
    daily_sales: DataFrame, calendar: FoldCalendar, output_dir: str
) -> DataFrame:
    """Impute and scale ``price`` with each fold's training statistics, and write both splits."""
    # Repartition by series before exploding by fold to keep the shuffle small.
    folds = calendar.assign(daily_sales.repartition(SALES.key), SALES.day)
    return store_table(
        impute_and_scale(folds, "price", [SALES.key]), f"{output_dir}/folds"
    )


def write_holdout_split(
    daily_sales: DataFrame, holdout_start: date, output_dir: str
) -> dict[str, DataFrame]:
    """Deduplicate and split the rows, overwriting the ``development`` and ``holdout`` tables."""
    deduplicated = daily_sales.dropDuplicates(list(ROW_KEY))
    is_holdout = col(SALES.day) >= holdout_start
    tables = {
        "development": deduplicated.where(~is_holdout),
        "holdout": deduplicated.where(is_holdout),
    }

    def write_split(name: str) -> DataFrame:
        return store_table(tables[name], f"{output_dir}/{name}", mode="overwrite")

    return dict(
        zip(tables, map_concurrently(deduplicated.sparkSession, write_split, tables))
    )


def sales_rolling_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row to every rolling fold (182 training, 28 validation days) that contains it."""
    daily_sales, span = load_sales(spark, data_dir)
    folds = FoldCalendar.covering(span, rolling=True).assign(
        deduplicate_daily_sales(daily_sales), SALES.day
    )
    return folds.select("fold", *ROW_KEY, "split", "sales")


def sales_expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a per-series summary of the expanding-window folds."""
    daily_sales, span = load_sales(spark, data_dir)
    return summarise_folds(
        deduplicate_daily_sales(daily_sales, columns=()), FoldCalendar.covering(span)
    )


def sales_fold_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation prices imputed and scaled with their fold's training statistics."""
    daily_sales, span = load_sales(spark, data_dir)
    calendar = FoldCalendar.covering(span, rolling=True)
    daily_prices = deduplicate_daily_sales(daily_sales, ["price"])
    folds = preprocess_folds(
        daily_prices, calendar, new_scratch_path(spark, "sales-folds")
    )
    return filter_splits(folds, VAL).drop("price", "split")


def sales_final_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the last 28 days and count each series' rows in the two output tables."""
    daily_sales, span = load_sales(spark, data_dir)
    holdout_start = span.start_of_last(HOLDOUT_DAYS)
    tables = write_holdout_split(
        daily_sales, holdout_start, new_scratch_path(spark, "sales-holdout")
    )
    combined = union_tables(
        table.withColumn("table", lit(name)) for name, table in tables.items()
    )
    development_date, holdout_date = (
        when(col("table") == name, col(SALES.day)) for name in tables
    )
    return combined.groupBy(SALES.key).agg(
        lit(holdout_start).alias("holdout_start"),
        count(development_date).alias("n_development"),
        count(holdout_date).alias("n_holdout"),
        F.max(development_date).alias("last_development"),
        F.min(holdout_date).alias("first_holdout"),
    )


def sales_split_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit random and chronological splits for temporal leakage in each series."""
    daily_sales, span = load_sales(spark, data_dir)
    digest = md5(concat_ws(":", lit(SEED), *ROW_KEY))
    val_conditions = {
        "random": substring(digest, 1, 1).isin(*RANDOM_VALIDATION_DIGITS),
        "chronological": col(SALES.day) >= span.start_of_last(AUDITED_VALIDATION_DAYS),
    }
    schemes = {
        name: when(is_val, VAL).otherwise(TRAIN)
        for name, is_val in val_conditions.items()
    }
    row_keys = materialize(deduplicate_daily_sales(daily_sales, columns=()))
    splits = unpivot_columns(row_keys, schemes, "scheme", "split", keep=ROW_KEY)
    return audit_split(splits, SALES.day, "split", by=["scheme", SALES.key])
