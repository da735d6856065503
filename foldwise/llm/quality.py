"""Document quality scoring and filtering using ordinal regression on hashed text features."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, size, when, xxhash64

from foldwise.llm.arrays import list_array, lengths_to_offsets, split_text_batches
from foldwise.llm.corpus import (
    deduplicate_documents,
    prepare_texts,
    filter_by_text,
    exclude_documents,
)
from foldwise.llm.ordinal import SparseRows, fit_ordinal, tail_probabilities
from foldwise.llm.text_features import hashed_features
from foldwise.parallel import ensure_parallelism
from foldwise.sources.files import read_records, write_records
from foldwise.workspace import materialize_parquet

# Each additional insult lowers the score, so TOXIC must be the lowest grade (unbounded below).
TOXIC, JUNK, CLEAN = range(3)

NUM_FEATURES = 1 << 20
MAX_TRAINING_DOCS = 20_000
MAX_TRAINING_ENTRIES = 8_000_000
L2_PENALTY = 20.0
# A feature is dropped unless its z-score exceeds the lower bound for some grade. Above that,
# regularization weakens as the z-score increases, up to the upper bound.
Z_SCORE_BOUNDS = (4.0, 12.0)
FEATURE_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class QualityModel:
    """Ordinal thresholds and non-zero ``weights`` at indices ``features`` out of ``width``."""

    width: int
    features: list[int]
    weights: list[float]
    thresholds: list[float]
    training_docs: int

    def save(self, spark: SparkSession, path: str) -> None:
        write_records(spark, [vars(self)], path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        return cls(**read_records(spark, path)[0])


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Map binary ``quality`` and ``toxic`` labels to ordinal grades: toxic < junk < clean.

    The grade is null if a label needed to determine it is null.
    """
    is_non_toxic = col("toxic") == 0
    grade = (
        when(col("toxic") == 1, TOXIC)
        .when(is_non_toxic & (col("quality") == 0), JUNK)
        .when(is_non_toxic & (col("quality") == 1), CLEAN)
    )
    return labels.select("doc_id", grade.alias("grade"))


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    num_grades: int = CLEAN + 1,
    max_docs: int = MAX_TRAINING_DOCS,
    max_entries: int = MAX_TRAINING_ENTRIES,
    num_features: int = NUM_FEATURES,
) -> QualityModel:
    """Fit an ordinal regression model to ``ratings`` (``doc_id``, ``grade``).

    Grades range from 0 to ``num_grades - 1``. Training uses a sample of whole rated documents,
    taken in order of id hash and capped at ``max_docs`` documents and ``max_entries`` non-zero
    feature values in total.

    Null or out-of-range grades and ratings with no matching document are ignored. A document with
    multiple ratings gets the lowest. If there are no valid ratings, ``training_docs`` is 0.
    """
    if num_grades < 2:
        raise ValueError("An ordinal model needs at least two grades")
    valid_ratings = (
        ratings.where(col("grade").between(0, num_grades - 1))
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min("grade").cast("long").alias("grade"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_ratings = materialize_parquet(
        valid_ratings.orderBy(xxhash64("doc_id"), "doc_id").limit(max_docs), "ratings"
    )
    sample = prepare_texts(docs).join(broadcast(sampled_ratings), "doc_id")
    chunks, grades = _collect_training_data(
        materialize_parquet(_featurize(sample, num_features), "rated-features"),
        max_entries,
    )

    scales = _feature_scales(chunks, grades, num_features)
    features = np.flatnonzero(scales)
    rows = SparseRows.stack(
        [chunk.where(scales[chunk.features] > 0) for chunk in chunks]
    )
    scaled_rows = SparseRows(
        rows.offsets,
        np.searchsorted(features, rows.features),
        rows.values * scales[rows.features],
    )
    weights, thresholds = fit_ordinal(
        scaled_rows, grades, len(features), num_grades, L2_PENALTY
    )
    weights = weights * scales[features]
    return QualityModel(
        num_features,
        features.tolist(),
        weights.tolist(),
        thresholds.tolist(),
        len(grades),
    )


def grade_documents(
    docs: DataFrame,
    model: QualityModel,
    min_grade: int | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``keep`` for every document.

    ``tail_probability`` is P(grade >= ``min_grade``), where ``min_grade`` defaults to the highest
    grade. ``keep`` is true if that probability is at least ``min_probability``.

    Null or blank texts get grade 0 with probability 1 and are rejected. If the model is untrained,
    all other texts get null scores and are kept. Rows with a null id are dropped, rows are
    deduplicated by id, and other columns are ignored (see :mod:`foldwise.llm.corpus`).
    """
    grader = _make_grader(docs.sparkSession, model, min_grade, min_probability)

    def grade_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, FEATURE_BATCH_BYTES):
            yield pa.record_batch({"doc_id": batch["doc_id"], **grader(batch["text"])})

    return prepare_texts(docs).mapInArrow(
        grade_batches,
        "doc_id long, expected_grade double, tail_probability double, keep boolean",
    )


def select_documents(
    docs: DataFrame,
    model: QualityModel,
    min_grade: int | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Filter to the documents that :func:`grade_documents` would keep, preserving all columns.

    Grading and filtering run in a single pass, without a join. Nulls, duplicate rows and empty
    inputs are handled as in :func:`grade_documents`.
    """
    grader = _make_grader(docs.sparkSession, model, min_grade, min_probability)

    def compute_keep_masks(batches: Iterator[pa.Array]) -> Iterator[np.ndarray]:
        return (grader(batch)["keep"] for batch in batches)

    return filter_by_text(
        deduplicate_documents(ensure_parallelism(docs)),
        compute_keep_masks,
        FEATURE_BATCH_BYTES,
    )


def drop_rejected(docs: DataFrame, graded: DataFrame) -> DataFrame:
    """Drop the documents rejected in a :func:`grade_documents` result, preserving all columns."""
    return exclude_documents(docs, graded.where(~col("keep")))


def _make_grader(
    spark: SparkSession,
    model: QualityModel,
    min_grade: int | None,
    min_probability: float,
) -> Callable[[pa.Array], dict[str, pa.Array | np.ndarray]]:
    """Build an executor-side function that computes the grade columns for a batch of texts."""
    max_grade = len(model.thresholds)
    min_grade = max_grade if min_grade is None else min_grade
    if not 1 <= min_grade <= max_grade:
        raise ValueError(f"The least grade to keep must be between 1 and {max_grade}")
    dense_weights = np.zeros(model.width)
    dense_weights[model.features] = model.weights
    weights = spark.sparkContext.broadcast(dense_weights)
    thresholds = model.thresholds
    is_untrained = model.training_docs == 0

    def grade_texts(batch: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        rows = hashed_features(batch, len(weights.value))
        has_words = np.diff(rows.offsets) > 0
        tail_probs = (
            tail_probabilities(rows.dot(weights.value), thresholds) * has_words[:, None]
        )
        pass_prob = tail_probs[:, min_grade - 1]
        is_unscored = has_words & is_untrained
        return {
            "expected_grade": pa.array(tail_probs.sum(axis=1), mask=is_unscored),
            "tail_probability": pa.array(pass_prob, mask=is_unscored),
            "keep": is_unscored | has_words & (pass_prob >= min_probability),
        }

    return grade_texts


def _featurize(sample: DataFrame, num_features: int) -> DataFrame:
    def featurize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, FEATURE_BATCH_BYTES):
            rows = hashed_features(batch["text"], num_features)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "grade": batch["grade"],
                    "features": list_array(rows.offsets, rows.features),
                    "values": list_array(rows.offsets, rows.values),
                }
            )

    return sample.mapInArrow(
        featurize_batches,
        "doc_id long, grade long, features array<int>, values array<float>",
    )


def _collect_training_data(
    featurized: DataFrame, max_entries: int
) -> tuple[list[SparseRows], np.ndarray]:
    """Collect features and grades for as many sampled documents as fit within ``max_entries``."""
    sort_key = xxhash64("doc_id")
    for id_hash, num_entries in sorted(
        featurized.select(sort_key, size("features")).collect()
    ):
        max_entries -= num_entries
        if max_entries < 0:
            featurized = featurized.where(sort_key < id_hash)
            break
    table = featurized.orderBy("doc_id").toArrow()
    chunks = [
        SparseRows.from_lists(batch["features"], batch["values"])
        for batch in table.to_batches(512)
    ]
    return chunks, table["grade"].to_numpy()


def _feature_scales(
    chunks: list[SparseRows], grades: np.ndarray, num_features: int
) -> np.ndarray:
    """Compute each feature's scale from its largest z-score for any grade vs. higher grades."""
    max_z_scores = np.zeros(num_features)
    for grade in np.unique(grades)[:-1]:
        z_scores = _feature_z_scores(
            chunks, grades >= grade, grades > grade, num_features
        )
        max_z_scores = np.maximum(max_z_scores, z_scores)
    return np.clip(max_z_scores, *Z_SCORE_BOUNDS) - Z_SCORE_BOUNDS[0]


def _feature_z_scores(
    chunks: list[SparseRows],
    row_mask: np.ndarray,
    labels: np.ndarray,
    num_features: int,
) -> np.ndarray:
    """Compute each feature's absolute z-score for positive vs. negative rows in ``row_mask``."""
    standardized_labels = (
        row_mask * (labels - labels[row_mask].mean()) / labels[row_mask].std()
    )
    cross_products, sums, sum_squares = np.zeros((3, num_features))
    for chunk, (start, end) in zip(
        chunks, pairwise(lengths_to_offsets([len(chunk) for chunk in chunks]))
    ):
        cross_products += chunk.column_sums(
            standardized_labels[start:end], num_features
        )
        sums += chunk.column_sums(row_mask[start:end], num_features)
        sum_squares += replace(chunk, values=chunk.values**2).column_sums(
            row_mask[start:end], num_features
        )
    # The smoothing constant prevents rare features from appearing significant.
    return np.abs(cross_products) / np.sqrt(
        sum_squares - np.square(sums) / row_mask.sum() + 4
    )
