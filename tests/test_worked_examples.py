"""Boundary-condition tests with small inputs and hand-computed expected results."""

from datetime import datetime, time, timedelta

from foldwise.operators import forecasting
from foldwise.operators.drift import weekly_error_drift
from foldwise.operators.folds import FoldCalendar
from foldwise.operators.series import expanding_target_encoding
from foldwise.plans.sales.drift import sales_error_drift
from foldwise.plans.sales.features import SALES, join_notices_as_of
from tests.tables import FIRST_SALES_DAY, make_sale, create_table_df, write_table


def day(offset):
    return FIRST_SALES_DAY + timedelta(offset)


def collect_sorted(df, *columns, by=("series_id", "sales_date")):
    rows = df.orderBy(*by).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def test_as_of_join_excludes_same_day_notices_published_at_midnight(spark):
    midnight = datetime.combine(day(2), time())
    publish_times = {1: midnight - timedelta(microseconds=1), 2: midnight, 3: midnight}
    notices = [
        {
            "notice_id": notice_id,
            "series_id": 1,
            "valid_from": day(2),
            "known_at": known_at,
        }
        for notice_id, known_at in publish_times.items()
    ]
    sales_df = create_table_df(
        spark, "daily_sales", [make_sale(1, offset, 0.0) for offset in (1, 2, 3)]
    )
    joined_df = join_notices_as_of(
        sales_df, create_table_df(spark, "sales_notices", notices)
    )
    assert collect_sorted(joined_df, "notice.notice_id") == [None, 1, 3]


def test_target_encoding_excludes_all_same_day_rows(spark):
    rows = [
        *(
            make_sale(1, offset, value, category="a")
            for offset, value in enumerate([2.0, None, 50.0])
        ),
        make_sale(2, 0, 4.0, category="a"),
        *(make_sale(3, offset, 9.0) for offset in (0, 5)),
    ]
    sales_df = create_table_df(spark, "daily_sales", rows)
    encoded_df = expanding_target_encoding(sales_df, "category", SALES.day, "sales")
    expected = [(0, None), (2, 3), (2, 3), (0, None), (0, None), (1, 9)]
    assert collect_sorted(encoded_df, "n_earlier", "category_mean") == expected


def test_baselines_use_only_prior_periods_and_fall_back_to_latest_value(spark):
    sales = {
        (1, 0): 10,
        (1, 1): 12,
        (1, 2): 14,
        (1, 7): 99,
        (1, 11): 99,
        (2, 2): 5,
        (2, 8): 99,
    }
    sales_df = create_table_df(
        spark,
        "daily_sales",
        [make_sale(*key, float(value)) for key, value in sales.items()],
    )
    periods_df = sales_df.withColumn(
        "period", (sales_df.sales_date >= day(7)).cast("int")
    )
    forecasts_df = forecasting.baseline_forecasts(periods_df, SALES, "period").where(
        "period = 1"
    )
    assert collect_sorted(forecasts_df, *forecasting.BASELINES) == [
        (14, 10, 24),
        (14, 14, 32),
        (5, 5, 5),
    ]


def test_nested_tuning_breaks_ties_by_preference_not_validation_error(spark):
    # The tuning window covers only day 2; day 1 would favour the second forecast in both series.
    rows = [
        (1, 1, 50, 10),
        (1, 2, 11, 9),
        (1, 3, 17, 10),
        (2, 2, 12, 9),
        (2, 3, 10, 13),
    ]
    sales_df = spark.createDataFrame(
        [
            (series_id, day(offset), 10.0, *forecasts)
            for series_id, offset, *forecasts in rows
        ],
        "series_id long, sales_date date, sales double, short long, long long",
    )
    calendar = FoldCalendar(day(3), count=1, horizon=1, step=1)
    tuned_df = forecasting.nested_tuning(
        sales_df, SALES, calendar, {7: "short", 28: "long"}, tail=1
    )
    actual = collect_sorted(tuned_df, "best", "tail_mae", "val_mae", by=["series_id"])
    assert actual == [(7, 1, 7), (28, 1, 3)]


def test_intervals_require_twenty_prior_residuals_and_have_inclusive_bounds(spark):
    rows = [make_sale(count, n, 101.0 + n) for count in (19, 20) for n in range(count)]
    rows += [
        make_sale(count, 20 + n, 119.0 + n) for count in (19, 20) for n in range(2)
    ]
    sales_df = create_table_df(spark, "daily_sales", rows).selectExpr(
        "*", "100D AS forecast"
    )
    intervals_df = forecasting.residual_intervals(
        sales_df, SALES, FoldCalendar(day(20), count=1)
    )
    actual = collect_sorted(
        intervals_df, "series_id", "lower_bound", "upper_bound", "covered"
    )
    assert actual == [(20, 101, 119, True), (20, 101, 119, False)]


def test_error_of_exactly_25_percent_does_not_trigger_refit(spark):
    rows = [
        make_sale(1, 7 * week, value)
        for week, value in enumerate([100.0, 125.0, 74.0, 92.5])
    ]
    replay_df = forecasting.replay_drift_refits(
        create_table_df(spark, "daily_sales", rows), SALES
    )
    actual = collect_sorted(replay_df, "forecast", "refit", "n_fits", by=["week_start"])
    assert actual == [(None, True, 1), (100, False, 1), (100, True, 2), (74, False, 2)]


def test_error_baseline_spans_calendar_weeks_and_weights_rows_equally(spark):
    errors = [(0, 1.0), (0, -1.0), (0, 1.0), (7, 13.0), (8, 5.0), (9, -5.5)]
    errors_df = spark.createDataFrame(
        [(day(7 * week), error) for week, error in errors], ["day", "e"]
    )
    drift_df = weekly_error_drift(errors_df, "day", "e", [])
    actual = collect_sorted(drift_df, "baseline_mae", "alert", by=["week_start"])
    assert actual == [(4, False), (4, False), (4, False), (4, True)]


def test_sales_error_drift_forecasts_from_previous_seven_days(spark, tmp_path):
    sales = {0: 10.0, 7: 14.0, 63: 20.0, 70: 25.0, 77: 31.0, 85: 900.0}
    write_table(
        tmp_path,
        "daily_sales",
        [make_sale(1, *item, category="a") for item in sales.items()],
    )
    drift_df = sales_error_drift(spark, str(tmp_path))
    assert collect_sorted(drift_df, "mae", "alert", by=["week_start"]) == [
        (4, False),
        (5, False),
        (6, True),
    ]
