import csv
import random
from dataclasses import replace

import numpy as np
import pytest

from foldwise.functions.sentiment import PROBABILITY_COLUMNS
from foldwise.plans.tweets import scores
from foldwise.plans.tweets.corpus import load_labelled
from foldwise.reporting import Reports
from foldwise.sources.tables import load_table
from tests import brute_force
from tests.compare import to_pandas
from tests.tables import read_rows, write_table


def assert_predictions_beat_baseline(predictions):
    probabilities = predictions[list(PROBABILITY_COLUMNS)].to_numpy()
    assert (probabilities >= 0).all() and probabilities.sum(axis=1) == pytest.approx(1)
    assert (probabilities.argmax(axis=1) == predictions.predicted_label).all()
    majority_class_accuracy = predictions.label.value_counts(normalize=True).max()
    assert (
        predictions.label == predictions.predicted_label
    ).mean() >= majority_class_accuracy + 0.1


def get_expected_splits(data_dir):
    return brute_force.assign_splits(
        brute_force.get_labelled_tweets(read_rows(data_dir, "tweets"))
    )


def test_calibration_fits_on_val_and_applies_to_test(spark, awkward_data, tmp_path):
    scores_df = load_table(spark, awkward_data, "tweet_scores")
    labelled_df = load_labelled(spark, awkward_data)
    result = to_pandas(
        scores.calibrate_margins(scores_df, labelled_df, "svm", str(tmp_path)).sort(
            "id"
        )
    )
    sigmoid_params = to_pandas(
        Reports(spark, str(tmp_path)).read("sigmoids").sort("label")
    )

    def apply_platt_scaling(margins):
        return 1 / (
            1
            + np.exp(
                -(np.array(margins) * sigmoid_params.a.values + sigmoid_params.b.values)
            )
        )

    tweets = brute_force.get_labelled_tweets(read_rows(awkward_data, "tweets"))
    svm_rows = scores_df.where("model = 'svm' AND logits IS NOT NULL").collect()
    val_margins = {
        r["id"]: r["logits"]
        for r in svm_rows
        if r["holdout"] == "val" and r["id"] in tweets
    }
    test_margins = dict(
        sorted((r["id"], r["logits"]) for r in svm_rows if r["holdout"] == "test")
    )
    one_hot = np.eye(3)[[tweets[tweet_id][0] for tweet_id in val_margins]]
    class_counts = one_hot.sum(axis=0)
    targets = np.where(
        one_hot,
        (class_counts + 1) / (class_counts + 2),
        1 / (len(val_margins) - class_counts + 2),
    )
    residuals = apply_platt_scaling(list(val_margins.values())) - targets
    assert (
        np.abs(
            [
                residuals.sum(axis=0),
                (residuals * list(val_margins.values())).sum(axis=0),
            ]
        ).max()
        < 1e-6
    )

    expected = apply_platt_scaling(list(test_margins.values()))
    assert list(result.id) == list(test_margins)
    assert result.iloc[:, 1:].values == pytest.approx(
        expected / expected.sum(axis=1)[:, None]
    )


def test_calibration_returns_no_rows_without_labelled_data(
    spark, awkward_data, tmp_path
):
    scores_df = load_table(spark, awkward_data, "tweet_scores")
    labelled_df = load_labelled(spark, awkward_data)
    assert scores.calibrate_margins(
        scores_df, labelled_df.limit(0), "svm", str(tmp_path)
    ).isEmpty()
