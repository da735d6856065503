import random
from collections import Counter

import pandas as pd
import pytest
from foldwise.plans.tweets import corpus
from foldwise.streaming.runtime import read_stream, start
from tests import brute_force
from tests.tables import read_rows, create_table_df, write_table


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def create_text_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "id long, text string")


def count_terms(data_dir):
    counts_by_label = {label: Counter() for label in range(3)}
    for label, text in brute_force.get_labelled_tweets(
        read_rows(data_dir, "tweets")
    ).values():
        counts_by_label[label].update(brute_force.terms(text))
    return counts_by_label


def assert_frequent_terms(result, counts_by_label, share, error):
    for label, exact_counts in counts_by_label.items():
        approx_counts = {
            row.term: row.approx_count for row in result if row.label == label
        }
        total = exact_counts.total()
        assert {row[-1] for row in result if row.label == label} == {total}
        assert {
            term for term, n in exact_counts.items() if n >= share * total
        } <= approx_counts.keys()
        for term, estimate in approx_counts.items():
            assert exact_counts[term] >= (share - 2 * error) * total
            assert abs(estimate - exact_counts[term]) <= error * total


def test_frequent_ngrams(spark, data_dir):
    result = corpus.tweet_approx_frequent_ngrams(spark, data_dir).collect()
    assert_frequent_terms(result, count_terms(data_dir), share=0.001, error=0.0001)


def test_vocabulary_size_estimate(spark, data_dir):
    term_counts = sum(count_terms(data_dir).values(), Counter())
    result = corpus.tweet_approx_vocabulary_size(spark, data_dir).collect()
    assert sorted(row.ngram_size for row in result) == [1, 2, 3]
    for ngram_size, occurrences, approx_distinct in result:
        exact_counts = [
            n for term, n in term_counts.items() if term.count(" ") == ngram_size - 1
        ]
        assert occurrences == sum(exact_counts)
        assert approx_distinct == pytest.approx(len(exact_counts), rel=0.03, abs=2)
