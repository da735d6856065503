"""Document-level feature hashing of words, stems and word shapes."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldwise.llm.arrays import run_start_mask, parent_indices
from foldwise.llm.ordinal import SparseRows
from foldwise.llm.words import split_words, xxh64

SHAPE_SEED = 2
# Stems use the subsequent seeds, so a short word does not collide with an identical stem.
WORD_SEED = 10
# Prefix lengths used as approximate stems, since inflected forms tend to share a prefix.
STEM_LENGTHS = (3, 5, 7)
# Long texts contain many words by chance, so above this length counts are damped by sqrt(length).
SHORT_TEXT_WORDS = 200
# Cap on word and stem term frequencies, so common words do not dominate rare ones.
SATURATION = 3.0
# A shape's feature value is this weight times the square root of its relative frequency.
SHAPE_WEIGHT = 8.0
# Shape assigned to a word that is identical to the previous word.
REPEAT_MARKER = b" echo"
# These rules turn "McCoy's" into "AaAa'a" and "$1,200" into "$0,0".
SHAPE_RULES = (
    (r"[\p{Ll}\p{Lm}\p{Lo}\p{M}]+", "a"),
    (r"[\p{Lu}\p{Lt}]+", "A"),
    (r"\p{N}+", "0"),
)


def hashed_features(texts: pa.Array, num_features: int) -> SparseRows:
    """Return a sparse row of ``num_features`` columns per text, empty if the text has no words."""
    words = split_words(texts)
    encoded = words.values.dictionary_encode()
    vocabulary = encoded.dictionary.view(pa.string())
    word_ids = encoded.indices.to_numpy()
    row_indices = parent_indices(words.counts)

    shapes = vocabulary
    for pattern, replacement in SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    shape_indices = _hash_to_indices(shapes, SHAPE_SEED, num_features)[word_ids]
    shape_indices[~(run_start_mask(word_ids) | run_start_mask(row_indices))] = (
        _hash_to_indices(pa.array([REPEAT_MARKER]), SHAPE_SEED, num_features)[0]
    )
    shape_keys, shape_counts = np.unique(
        row_indices * num_features + shape_indices, return_counts=True
    )
    shape_values = SHAPE_WEIGHT * np.sqrt(
        shape_counts / words.counts[shape_keys // num_features]
    )

    normalized = pc.ascii_trim(pc.utf8_lower(vocabulary), string.punctuation)
    forms = [
        normalized,
        *(pc.utf8_slice_codeunits(normalized, 0, length) for length in STEM_LENGTHS),
    ]
    term_indices = [
        _hash_to_indices(form, seed, num_features)
        for seed, form in enumerate(forms, WORD_SEED)
    ]
    all_term_keys = row_indices[:, None] * num_features + np.stack(
        term_indices, axis=1
    ).take(word_ids, axis=0)
    term_keys, term_counts = np.unique(all_term_keys, return_counts=True)
    damped_counts = (
        term_counts
        / np.sqrt(1 + words.counts / SHORT_TEXT_WORDS)[term_keys // num_features]
    )

    insert_positions = np.searchsorted(term_keys, shape_keys)
    row_indices, features = np.divmod(
        np.insert(term_keys, insert_positions, shape_keys), num_features
    )
    values = np.insert(
        np.minimum(damped_counts, SATURATION, dtype=np.float32),
        insert_positions,
        shape_values,
    )
    offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    return SparseRows(offsets, features.astype(np.int32), values)


def _hash_to_indices(strings: pa.Array, seed: int, num_features: int) -> np.ndarray:
    encoded = strings.view(pa.binary()).dictionary_encode()
    return (xxh64(encoded.dictionary, seed) % num_features).astype(np.int64)[
        encoded.indices.to_numpy()
    ]
