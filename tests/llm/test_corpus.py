"""Tests for filtering documents without shuffling their text."""

import pyarrow.compute as pc
import pytest

from foldwise.llm.corpus import deduplicate_documents, filter_by_text, exclude_documents
from foldwise.workspace import materialize_parquet
from tests.llm.samples import collect_by_id, has_shuffle, create_df


@pytest.fixture(scope="module")
def stored(odd_docs):
    return materialize_parquet(deduplicate_documents(odd_docs), "documents")


@pytest.mark.parametrize("batch_bytes", [1, 1 << 20])
def test_filter_mask_aligns_with_rows_for_any_batch_size(stored, batch_bytes):
    def has_even_length(batches):
        return (pc.utf8_length(batch).to_numpy() % 2 == 0 for batch in batches)

    filtered_df = filter_by_text(stored.coalesce(1), has_even_length, batch_bytes)
    expected = {row for row in stored.collect() if len(row.text or "") % 2 == 0}
    assert 0 < len(expected) < stored.count()
    assert set(filtered_df.collect()) == expected and not has_shuffle(filtered_df)


@pytest.mark.parametrize(("max_broadcast_ids", "moves_texts"), [(5, False), (4, True)])
def test_ids_are_broadcast_only_within_threshold(
    spark, stored, max_broadcast_ids, moves_texts
):
    rejected_df = create_df(spark, [(2,), (2,), (-5,), (999,), (None,)], "doc_id long")
    filtered_df = exclude_documents(stored, rejected_df, max_broadcast_ids)
    assert (
        has_shuffle(filtered_df) == moves_texts and filtered_df.dtypes == stored.dtypes
    )
    assert collect_by_id(filtered_df, "text").keys() == collect_by_id(
        stored, "text"
    ).keys() - {2, -5}
