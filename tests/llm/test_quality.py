"""Tests for the ordinal quality model, covering parameter recovery and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from foldwise.llm import quality
from foldwise.llm.corpus import load
from foldwise.llm.ordinal import SparseRows, fit_ordinal
from foldwise.llm.text_features import hashed_features
from foldwise.workspace import materialize_parquet
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    has_shuffle,
    create_df,
)

RATING_SCHEMA = "doc_id long, grade int"


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    ratings_df = quality.labels_to_grades(load(spark, f"{data_root}/sf0.1", "labels"))
    return load(spark, f"{data_root}/sf0.1", "documents").join(ratings_df, "doc_id")


@pytest.fixture(scope="module")
def model(corpus):
    return quality.fit_quality_model(corpus, corpus.where(col("doc_id") % 4 != 0))


def test_fit_recovers_weights_and_thresholds():
    rng, n_samples = np.random.default_rng(0), 30_000
    features = rng.normal(size=(n_samples, 3))
    weights = [1.5, -1, 0]
    thresholds = [-2, 0.2, 1]
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=n_samples)
    )
    rows = SparseRows(
        np.arange(n_samples + 1) * 3, np.tile(np.arange(3), n_samples), features.ravel()
    )
    fitted_params = np.concatenate(fit_ordinal(rows, grades, 3, 4, penalty=1))
    assert fitted_params == pytest.approx([*weights, *thresholds], abs=0.06)


def test_thresholds_are_monotonic_when_grades_have_no_samples():
    rows = SparseRows(np.arange(5), np.zeros(4, int), np.array([-1.0, -2, 1, 2]))
    _, thresholds = fit_ordinal(rows, np.array([0, 0, 3, 3]), 1, 4, penalty=1)
    assert np.isfinite(thresholds).all() and (np.diff(thresholds) > 0).all()


def test_features_cover_full_text_and_ignore_adjacent_rows():
    long_text = generate_text(0, 50_000)
    rows = hashed_features(
        pa.array(["ending", f"ending {long_text}", "", f"{long_text} ending"]), 2**20
    )
    _, prefixed, empty, suffixed = np.split(rows.features, rows.offsets[1:-1])
    assert prefixed.tolist() == suffixed.tolist() and not len(empty)
    assert len(suffixed) > len(hashed_features(pa.array([long_text]), 2**20).features)


def test_model_separates_grades_on_held_out_documents(corpus, model):
    held_out_df = corpus.where(col("doc_id") % 4 == 0)
    graded_df = quality.grade_documents(held_out_df, model).join(held_out_df, "doc_id")
    means_df = graded_df.groupBy("grade").agg(
        avg(col("keep").cast("int")), avg("expected_grade")
    )
    (
        (_, toxic_keep_rate, toxic_grade),
        (_, junk_keep_rate, junk_grade),
        (_, clean_keep_rate, clean_grade),
    ) = sorted(means_df.collect())
    assert toxic_keep_rate < 0.03 and junk_keep_rate < 0.03 and clean_keep_rate > 0.99
    assert toxic_grade < 0.2 and 0.8 < junk_grade < 1.3 and clean_grade > 1.9


def test_edge_case_documents_get_valid_grades(odd_docs, no_docs, model):
    graded_df = quality.grade_documents(odd_docs, model)
    actual = collect_by_id(graded_df, "expected_grade", "tail_probability", "keep")
    assert actual.keys() == EDGE_CASE_TEXTS.keys()
    assert (
        actual[-5] == actual[0] == actual[1] == (0, 0, False)
        and actual[4] == actual[-(2**63)]
    )
    assert all(
        0 <= 2 * p <= grade <= 2 and keep == (p >= 0.5)
        for grade, p, keep in actual.values()
    )
    filtered_df = quality.drop_rejected(odd_docs, graded_df)
    assert filtered_df.dtypes == odd_docs.dtypes
    assert collect_by_id(filtered_df, "text").keys() == {
        doc_id for doc_id, row in actual.items() if row[2]
    }
    assert quality.grade_documents(no_docs, model).collect() == []


@pytest.mark.parametrize("rule", [{}, {"min_grade": 1, "min_probability": 0.1}])
def test_select_documents_matches_keep_flags_without_shuffle(
    corpus, odd_docs, model, rule
):
    for docs_df in (odd_docs, materialize_parquet(corpus, "rated")):
        keep_flags = collect_by_id(
            quality.grade_documents(docs_df, model, **rule), "keep"
        )
        selected_df = quality.select_documents(docs_df, model, **rule)
        assert selected_df.dtypes == docs_df.dtypes
        assert collect_by_id(selected_df, "n_chars").keys() == {
            doc_id for doc_id in keep_flags if keep_flags[doc_id]
        }
    assert set(keep_flags.values()) == {True, False} and not has_shuffle(selected_df)


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    assert quality.QualityModel.load(spark, str(tmp_path / "model")) == model


def test_training_sample_respects_limits_and_ignores_invalid_ratings(spark, odd_docs):
    valid_ratings = [(-5, 0), (2, 1), (3, 2), (5, 2), (10, 0)]
    invalid_ratings = [(10, 2), (None, 1), (4, None), (7, 3), (999, 0)]

    def fit(ratings, **limits):
        return quality.fit_quality_model(
            odd_docs, create_df(spark, ratings, RATING_SCHEMA), **limits
        )

    baseline_model = fit(valid_ratings)
    assert (
        baseline_model.training_docs == 5
        and fit(valid_ratings + invalid_ratings) == baseline_model
    )
    assert fit(valid_ratings, max_docs=3).training_docs == 3
    assert fit(valid_ratings, max_entries=50).training_docs < 5


def test_untrained_model_keeps_all_non_blank_documents(spark, odd_docs):
    untrained_model = quality.fit_quality_model(
        odd_docs, create_df(spark, [], RATING_SCHEMA)
    )
    actual = collect_by_id(
        quality.grade_documents(odd_docs, untrained_model), "tail_probability", "keep"
    )
    assert actual == {
        doc_id: (None, True) if text.strip() else (0, False)
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }


def test_converts_labels_to_grades(spark):
    rows = [(1, 0, 0), (2, 0, None), (3, 1, 1), (4, 1, 0), (5, 1, None), (6, None, 0)]
    rows += [(7, 0, 1), (8, None, 1)]
    grades_df = quality.labels_to_grades(
        create_df(spark, rows, "doc_id long, quality int, toxic int")
    )
    assert collect_by_id(grades_df, "grade") == {
        1: 1,
        2: None,
        3: 0,
        4: 2,
        5: None,
        6: None,
        7: 0,
        8: 0,
    }
