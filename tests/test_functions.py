from datetime import date

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import array, lit, transform

from foldwise.functions import dates, geo, numeric, probability, sentiment
from foldwise.functions.constants import lookup


@pytest.fixture
def evaluate(spark):
    def evaluate_columns(*columns: Column) -> list:
        return list(spark.range(1).select(*columns).first())

    return evaluate_columns


def double_literals(*values: float | None) -> list[Column]:
    return [lit(value).cast("double") for value in values]


def timestamp_ntz_literal(text: str) -> Column:
    return lit(text).cast("timestamp_ntz")


def test_haversine(evaluate):
    coordinates = [(0, 0, 0, 1), (5, 5, 5, 5), (30, 20, -30, -160), (None, 0, 0, 1)]
    distances = evaluate(
        *(geo.haversine_km(*double_literals(*points)) for points in coordinates)
    )
    assert distances == pytest.approx([111.1949, 0, 20015.0868, None], abs=1e-3)


def test_bearing(evaluate):
    destinations = [(1, 0), (0, 1), (-1, 0), (0, -1), (0, 0), (1, -1e-18), (None, 0)]
    bearings = evaluate(
        *(geo.bearing_degrees(*double_literals(0, 0, *point)) for point in destinations)
    )
    assert bearings == pytest.approx([0, 90, 180, 270, 0, 0, None])


def test_rush_hours_and_slots(evaluate):
    timestamps = [
        timestamp_ntz_literal(f"2024-01-07 {time}")
        for time in ("06:59", "07:00", "09:59", "10:00")
    ]
    assert evaluate(*map(dates.is_rush_hour, timestamps)) == [0, 1, 1, 0]
    assert evaluate(*map(dates.hour_slot, timestamps)) == [2, 2, 3, 3]


def test_weeks_run_from_monday_to_sunday(evaluate):
    sunday = timestamp_ntz_literal("2024-01-07 23:59:59")
    monday = timestamp_ntz_literal("2024-01-08 00:00:00")
    assert evaluate(dates.is_weekend(sunday), dates.is_weekend(monday)) == [1, 0]
    week_starts = evaluate(
        dates.period_start(sunday, "week"), dates.period_start(monday, "week")
    )
    assert week_starts == [date(2024, 1, 1), date(2024, 1, 8)]
    with pytest.raises(ValueError, match="period"):
        dates.period_start(monday, "fortnight")


def test_whole_seconds_truncates_and_clamps_at_zero(evaluate):
    assert evaluate(*map(numeric.whole_seconds, double_literals(-3.2, 2.7, None))) == [
        0,
        2,
        None,
    ]


def test_minutes_rounds_half_to_even(evaluate):
    assert evaluate(*map(numeric.minutes, double_literals(15, 45))) == [0.2, 0.8]


def test_weighted_mean_skips_nulls(spark):
    df = spark.createDataFrame(
        [(1.0, 4.0), (1.0, None), (None, None)], "a double, b double"
    )
    means = df.select(numeric.weighted_mean({"a": 2.0, "b": 1.0})).collect()
    assert [row[0] for row in means] == [2.0, 1.0, None]


def test_softmax_is_numerically_stable_and_argmax_returns_first_tied_index(evaluate):
    logits = array(*double_literals(-900, 900, 900))
    assert evaluate(probability.softmax(logits, 3)) == [[0, 0.5, 0.5]]
    assert evaluate(probability.argmax(logits)) == [1]


def test_sigmoid_and_softplus_handle_extreme_values(evaluate):
    scores = double_literals(-1e300, 1e300)
    assert evaluate(*map(probability.sigmoid, scores)) == [0, 1]
    assert evaluate(*map(probability.softplus, scores)) == [0, 1e300]


def test_only_valid_polarities_map_to_labels(evaluate):
    labels = [
        sentiment.polarity_to_label(lit(polarity)) for polarity in (0, 2, 4, 1, -2)
    ]
    label_names = evaluate(*map(sentiment.sentiment_of, labels))
    assert label_names == ["negative", "neutral", "positive", None, None]


def test_lookup_maps_known_keys_and_returns_null_for_missing_keys(evaluate):
    mapping = {f"clé😀{n}": f'"{n}"' for n in range(300)}
    mapped_values = transform(lit([*mapping, "", "absent"]), lookup(mapping))
    assert evaluate(mapped_values, lookup({})(lit("a"))) == [
        [*mapping.values(), None, None],
        None,
    ]
