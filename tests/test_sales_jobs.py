import random
from datetime import datetime, time, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import lag, lead
from foldwise.operators.lookahead import audit_lookahead
from foldwise.plans.sales import backtests, folds, holdout_models, outlook, walk_forward
from foldwise.reporting import Reports
from foldwise.sources.tables import load_table
from tests.compare import assert_same_rows, to_pandas
from tests.tables import (
    FIRST_SALES_DAY,
    generate_sales,
    read_rows,
    make_sale,
    create_table_df,
)

KEY_COLUMNS = ["series_id", "sales_date"]


def read_observed_sales(data_dir):
    sales_pdf = pd.DataFrame(read_rows(data_dir, "daily_sales")).dropna(subset="sales")
    return sales_pdf.drop_duplicates(KEY_COLUMNS).sort_values(KEY_COLUMNS)[
        [*KEY_COLUMNS, "sales"]
    ]


def filter_last_four_weeks(sales_pdf):
    return sales_pdf[sales_pdf.sales_date > sales_pdf.sales_date.max() - timedelta(28)]


def test_walk_forward_beats_naive_baseline(spark, medium_data, tmp_path):
    inputs = (
        load_table(spark, medium_data, name)
        for name in ("daily_sales", "sales_notices")
    )
    result = to_pandas(walk_forward.walk_forward(*inputs, str(tmp_path)))

    observed = read_observed_sales(medium_data)
    observed["latest"] = observed.groupby("series_id").sales.shift()
    observed["fold"] = [
        ((day - FIRST_SALES_DAY).days - 182) // 28 for day in observed.sales_date
    ]
    observed = observed[observed.fold >= 0]
    observed.loc[filter_last_four_weeks(observed).index, "fold"] = -1
    assert_same_rows(
        result[[*KEY_COLUMNS, "fold", "sales"]],
        observed[[*KEY_COLUMNS, "fold", "sales"]],
    )
    assert np.isfinite(result.forecast).all()
    merged = result.merge(observed).dropna()
    assert (merged.sales - merged.forecast).abs().mean() < (
        merged.sales - merged.latest
    ).abs().mean()

    reports = Reports(spark, str(tmp_path))
    fold_report = to_pandas(reports.read("folds"))
    assert (fold_report.last_train_day < fold_report.cutoff).all() and set(
        fold_report.fold
    ) == set(result.fold)
    mae_by_method = (
        to_pandas(reports.read("fold_errors")).groupby("method").mean_mae.first()
    )
    assert set(mae_by_method.index) == {"model", "naive", "seasonal_naive", "trend"}
    assert mae_by_method.idxmin() == "model"


@pytest.mark.parametrize(
    ("job", "changed_day"),
    [
        (walk_forward.walk_forward, 190),
        (walk_forward.walk_forward, 235),
        (
            lambda sales_df, _, output_dir: holdout_models.forecast_ensemble(
                sales_df, output_dir
            ),
            235,
        ),
        (
            lambda sales_df, _, output_dir: holdout_models.forecast_quantiles(
                sales_df, output_dir
            ),
            235,
        ),
    ],
    ids=["fold", "holdout", "ensemble", "quantiles"],
)
def test_forecasts_do_not_leak_same_day_or_future_data(
    spark, tmp_path, job, changed_day
):
    cutoff = FIRST_SALES_DAY + timedelta(changed_day)
    rows = [*generate_sales(random.Random(1), 3, 250), make_sale(50, changed_day, 7.0)]
    overrides = {"sales": 9999.0, "price": 0.01, "promotion": 1, "weather": "storm"}
    perturbed_rows = [
        row | overrides if row["sales_date"] >= cutoff else row for row in rows
    ]
    midnight = datetime.combine(cutoff, time.min)
    notices = [
        {
            "notice_id": n,
            "series_id": 0,
            "promotion": n % 2,
            "valid_from": cutoff - timedelta(n),
        }
        | {"known_at": midnight - timedelta(1.1 * n)}
        for n in range(60)
    ]

    def forecast_through_cutoff(run_name, sales_rows, notice_rows):
        inputs = create_table_df(spark, "daily_sales", sales_rows), create_table_df(
            spark, "sales_notices", notice_rows
        )
        forecasts = to_pandas(job(*inputs, str(tmp_path / run_name)))
        return forecasts[forecasts.sales_date <= cutoff].drop(columns="sales")

    original_forecasts = forecast_through_cutoff("before", rows, notices[1:])
    assert_same_rows(
        forecast_through_cutoff("after", perturbed_rows, notices), original_forecasts
    )
    assert np.isfinite(
        original_forecasts[original_forecasts.series_id == 50].iloc[0, -1]
    )


def test_ensemble_beats_seasonal_forecast(spark, medium_data):
    result = to_pandas(holdout_models.sales_forecast_ensemble(spark, medium_data))
    assert_same_rows(
        result[[*KEY_COLUMNS, "sales"]],
        filter_last_four_weeks(read_observed_sales(medium_data)),
    )
    assert np.isfinite(result[["tree_forecast", "linear_forecast"]]).all(axis=None)
    member_forecasts = result[list(holdout_models.ENSEMBLE_MEMBERS)]
    assert list(result.ensemble) == pytest.approx(list(member_forecasts.mean(axis=1)))
    complete_rows = result.dropna()
    squared_errors = (
        complete_rows[["ensemble", "seasonal_forecast"]].sub(
            complete_rows.sales, axis=0
        )
        ** 2
    )
    assert squared_errors.ensemble.mean() < squared_errors.seasonal_forecast.mean()


def test_quantile_interval_coverage_is_near_90_percent(spark, medium_data):
    result = to_pandas(holdout_models.sales_quantile_regression(spark, medium_data))
    observed = read_observed_sales(medium_data)
    assert_same_rows(result[[*KEY_COLUMNS, "sales"]], filter_last_four_weeks(observed))
    assert result.q50.between(result.q05, result.q95).all()
    assert 0.85 < result.sales.between(result.q05, result.q95).mean() < 0.95
    train_median = observed.drop(filter_last_four_weeks(observed).index).sales.median()
    assert (result.sales - result.q50).abs().mean() < 0.7 * (
        result.sales - train_median
    ).abs().mean()


def test_bootstrap_bounds_approximate_exact_quantiles(spark, awkward_data):
    result = (
        backtests.sales_bootstrap_intervals(spark, awkward_data)
        .sort("series_id")
        .collect()
    )
    assert result == sorted(
        backtests.sales_bootstrap_intervals(spark, awkward_data).collect()
    )
    rows_by_series = {row.series_id: row for row in result}
    for series_id, series_pdf in read_observed_sales(awkward_data).groupby("series_id"):
        sales = series_pdf.set_index(
            pd.to_datetime(series_pdf.sales_date)
        ).sales.asfreq("D")
        residuals = sales.diff(7).dropna().astype(int)
        if len(residuals) < 20:
            continue
        row = rows_by_series.pop(series_id)
        assert row.n_residuals == len(residuals)
        assert row.forecast == pytest.approx(7 * sales[-7:].mean())
        residual_pmf = np.bincount(residuals - residuals.min()) / len(residuals)
        weekly_cdf = np.polynomial.polynomial.polypow(residual_pmf, 7).cumsum()
        min_total = row.forecast + 7 * residuals.min()
        quantiles = min_total + weekly_cdf.searchsorted([0.02, 0.08, 0.92, 0.98])
        assert (
            quantiles[0] <= row.lower_bound <= quantiles[1]
            and quantiles[2] <= row.upper_bound <= quantiles[3]
        )
    assert result and not rows_by_series


def test_rerun_overwrites_development_and_holdout_splits(spark, tmp_path):
    for num_days in (60, 40):
        sales_df = create_table_df(
            spark,
            "daily_sales",
            [make_sale(1, day, 1.0) for day in range(num_days)] * 2,
        )
        splits = folds.write_holdout_split(
            sales_df, FIRST_SALES_DAY + timedelta(num_days - 28), str(tmp_path)
        )
    assert (splits["development"].count(), splits["holdout"].count()) == (12, 28)


def test_sales_forecast_beats_baselines_with_expected_coverage(
    spark, medium_data, tmp_path
):
    sales_df = load_table(spark, medium_data, "daily_sales")
    result = to_pandas(outlook.forecast_sales(sales_df, str(tmp_path)))
    observed = read_observed_sales(medium_data)
    assert (result.lower_bound <= result.forecast).all()
    assert (result.forecast <= result.upper_bound).all()
    for origin, forecasts in result.groupby("origin"):
        recent_sales = observed[
            observed.sales_date.between(origin - timedelta(27), origin)
        ]
        mean_sales = recent_sales.groupby("series_id").sales.mean()
        assert forecasts.groupby("series_id").size().to_dict() == dict.fromkeys(
            mean_sales.index, 28
        )
        assert (
            forecasts.groupby("series_id")
            .forecast.mean()
            .rank()
            .corr(mean_sales.rank())
            > 0.8
        )

    backtest = result.dropna(subset="sales")
    reports = Reports(spark, str(tmp_path))
    latest_sales = (
        observed[observed.sales_date <= result.origin.min()]
        .groupby("series_id")
        .sales.last()
    )
    mae_by_model = to_pandas(reports.read("errors")).set_index("model").mae
    assert mae_by_model.forecast == pytest.approx(
        (backtest.sales - backtest.forecast).abs().mean()
    )
    assert mae_by_model.naive == pytest.approx(
        (backtest.sales - backtest.series_id.map(latest_sales)).abs().mean()
    )
    assert mae_by_model.idxmin() == "forecast" and len(mae_by_model) == 4
    assert 0.8 < reports.read("intervals").first().coverage < 0.97


def test_sales_forecast_ignores_future_data_and_overwrites_on_rerun(spark, tmp_path):
    def run_forecast(future_sales):
        rows = [
            make_sale(1, day, 10.0 + day % 7 if day < 50 else future_sales)
            for day in range(53)
        ]
        rows += [make_sale(2, 22, -4.0), make_sale(3, 21, 5.0), make_sale(4, 52, None)]
        sales_df = create_table_df(spark, "daily_sales", rows)
        return to_pandas(
            outlook.forecast_sales(sales_df, str(tmp_path), horizon=3, level=0.5)
        )

    first_run = run_forecast(10.0)
    second_run = run_forecast(900.0)
    backtest_forecasts = [
        pdf[pdf.origin == pdf.origin.min()] for pdf in (first_run, second_run)
    ]
    assert_same_rows(*(pdf.drop(columns="sales") for pdf in backtest_forecasts))
    assert sorted(backtest_forecasts[0].series_id) == [1, 1, 1, 2, 2, 2]
    latest_forecasts = second_run[second_run.origin == second_run.origin.max()].drop(
        columns="sales"
    )
    assert_same_rows(
        to_pandas(spark.read.parquet(str(tmp_path / "forecasts"))), latest_forecasts
    )


def test_sales_forecast_is_empty_for_empty_input(spark, empty_data):
    assert outlook.sales_forecast_job(spark, empty_data).isEmpty()


def test_lookahead_audit_detects_leakage_in_custom_feature_builder(spark):
    def build_features(df):
        window = Window.partitionBy("series_id").orderBy("sales_date")
        prev_sales = lag("sales").over(window)
        next_sales = lead("sales").over(window)
        return df.select(
            *KEY_COLUMNS,
            prev_sales.alias("before"),
            next_sales.alias("after"),
            "weather",
            "holiday"
        )

    rows = [make_sale(1, day, 1.0, weather="sun", holiday=1) for day in range(3)] + [
        make_sale(2, 1, 5.0)
    ]
    cutoffs = [FIRST_SALES_DAY + timedelta(day) for day in (1, 9)]
    sales_df = create_table_df(spark, "daily_sales", rows)
    masked_columns = ["sales", "weather"]
    audit_df = audit_lookahead(
        sales_df,
        build_features,
        KEY_COLUMNS[:1],
        KEY_COLUMNS[1],
        cutoffs,
        masked_columns,
    )
    assert sorted(audit_df.drop("cutoff").collect()) == [
        ("after", 2, 1, True),
        ("before", 2, 0, False),
        ("holiday", 2, 0, False),
        ("weather", 2, 1, True),
    ]
