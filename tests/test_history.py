import random
from operator import itemgetter

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, spark_partition_id

from foldwise.operators.history import Expanding, Lag, Rolling, add_history
from foldwise.operators.ordering import number_rows
from foldwise.plans.trips import features
from foldwise.plans.trips.completed_history import compute_completed_history
from tests.compare import assert_same_rows, to_pandas
from tests.tables import generate_trips, create_table_df, make_trip

FEATURES = (
    Lag("lag2", "value", rows=2),
    Rolling("mean7", "value", avg, rows=7, min_values=3),
    Expanding("left_mean", "value", by="left"),
    Expanding("left_std", "value", by="left", statistic="std"),
    Expanding("right_mean", "value", by="right"),
)


def test_row_numbering_distributes_tied_timestamps_across_partitions(spark):
    df = spark.range(8000).withColumn("instant", lit(0)).repartition(5)
    ordered = number_rows(df, ["instant", "id"])
    assert ordered.count == 8000
    assert ordered.rows.where("seq != id").isEmpty()
    partition_sizes_df = ordered.rows.groupBy(spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 2000


@pytest.mark.parametrize("block_rows", [1, 7, 8, 50, None])
def test_history_does_not_depend_on_block_size(spark, block_rows):
    rng = random.Random(1)
    rows = [
        (
            n,
            rng.choice([1, 1, 2, None, n]),
            rng.choice("ab"),
            rng.choice([None, n % 9, n * n]),
        )
        for n in range(150)
    ]
    df = spark.createDataFrame(rows, "n int, left int, right string, value int")
    history_df = add_history(number_rows(df, ["n"]), FEATURES, block_rows)

    input_pdf = to_pandas(df).sort_values("n")
    expected = []
    for row in input_pdf.itertuples():
        prior_pdf = input_pdf[input_pdf.n < row.n]
        window_values = prior_pdf.value.tail(7)
        left_group_values = prior_pdf.value[prior_pdf.left == row.left]
        expected.append(
            {
                "n": row.n,
                "lag2": prior_pdf.value.iloc[-2] if row.n >= 2 else None,
                "mean7": window_values.mean() if window_values.count() >= 3 else None,
                "left_mean": left_group_values.mean(),
                "left_std": left_group_values.std(),
                "right_mean": prior_pdf.value[prior_pdf.right == row.right].mean(),
            }
        )
    assert_same_rows(to_pandas(history_df.select(*expected[0])), pd.DataFrame(expected))


def test_expanding_stddev_is_numerically_stable_across_blocks(spark):
    group = col("id") % 3
    df = spark.range(120).withColumns(
        {"group": group, "value": 1e9 * group + col("id") % 2}
    )
    feature = Expanding("deviation", "value", by="group", statistic="std")
    result_pdf = to_pandas(
        add_history(number_rows(df, ["id"]), [feature], block_rows=16).orderBy("id")
    )
    expected = result_pdf.groupby("group").value.transform(
        lambda v: v.shift().expanding().std()
    )
    assert list(result_pdf.deviation) == pytest.approx(
        list(expected), abs=1e-6, nan_ok=True
    )


def test_history_features_match_worked_example(spark):
    minutes = (0, 1, 1, 2, 3)
    vendors = (1, 2, 1, 2, 1)
    trips = [
        make_trip("abcde"[n], minutes[n], 100 * (n + 1), vendor_id=vendors[n])
        for n in range(5)
    ]
    ordered = features.order_by_pickup(create_table_df(spark, "trips", trips[::-1]))
    history_pdf = to_pandas(
        features.with_history(ordered, features.FillValues(300, 0.01)).orderBy("id")
    )
    expected = {
        "global_lag1": [300, 100, 200, 300, 400],
        "global_lag2": [300, 300, 100, 200, 300],
        "global_roll3_mean": [300, 100, 150, 200, 300],
        "global_roll5_std": [0, 0, 70.7107, 100, 129.0994],
        "global_roll10_mean": [300, 300, 300, 200, 250],
        "vendor_expand_mean": [300, 300, 100, 200, 200],
        "vendor_expand_std": [0, 0, 0, 0, 141.4214],
    }
    for name, values in expected.items():
        assert list(history_pdf[name]) == pytest.approx(values, abs=1e-4)


def test_validation_duration_affects_only_later_trips(spark):
    trips = sorted(
        generate_trips(random.Random(2), 50), key=itemgetter(*features.PICKUP_ORDER)
    )
    modified_trips = [*trips[:45], trips[45] | {"trip_duration": 7000}, *trips[46:]]
    (original_features, original_fill), (modified_features, modified_fill) = (
        features.build_feature_table(create_table_df(spark, "trips", rows))
        for rows in (trips, modified_trips)
    )
    original_features, modified_features = (
        to_pandas(df.orderBy(*features.PICKUP_ORDER).select(*features.ALL_FEATURES))
        for df in (original_features, modified_features)
    )
    assert original_fill.mean_duration == modified_fill.mean_duration
    pd.testing.assert_frame_equal(original_features[:46], modified_features[:46])
    assert modified_features.global_lag1[46] == 7000


def test_completed_history_excludes_in_progress_trips(spark):
    trips = [
        make_trip("long", 0, 3600),
        make_trip("a", 0, 600),
        make_trip("b", 5, 300),
        make_trip("as_they_end", 10, 900),
        make_trip("just_after", 10.01, 900),
        make_trip("no_vendor", 90, 60, vendor_id=None),
    ]
    history_by_id = {
        row.id: row[1:]
        for row in compute_completed_history(
            create_table_df(spark, "trips", trips)
        ).collect()
    }
    assert history_by_id["as_they_end"] == history_by_id["no_vendor"] == (0, None, None)
    assert history_by_id["just_after"] == (2, 450, 300)
