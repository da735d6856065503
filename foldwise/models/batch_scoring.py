"""Batch inference with a user-supplied model on a vector column."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Maps an (n_rows, n_features) array to an (n_rows, n_classes) array of logits.
BatchModel = Callable[[np.ndarray], np.ndarray]


def batch_logits(vectors: Column, load_model: Callable[[], BatchModel]) -> Column:
    """Compute the model's logits for each vector, one Arrow batch at a time.

    ``load_model`` runs once per task, so it can load weights that cannot be pickled. Null vectors
    are not passed to the model and produce null logits.
    """

    @arrow_udf("array<double>")
    def logits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for batch in batches:
            is_valid = batch.is_valid().to_numpy(zero_copy_only=False)
            scores = np.empty((0, 0))
            if is_valid.any():
                features = (
                    batch.flatten()
                    .to_numpy(zero_copy_only=False)
                    .reshape(is_valid.sum(), -1)
                )
                scores = np.asarray(model(features), dtype=float)
            offsets = np.append(0, np.cumsum(is_valid * scores.shape[1])).astype(
                np.int32
            )
            yield pa.ListArray.from_arrays(
                offsets, scores.ravel(), mask=pa.array(~is_valid)
            )

    return logits(vectors)
