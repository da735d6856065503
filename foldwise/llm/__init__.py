"""LLM training data preparation: filtering, deduplication, tokenization and sequence packing."""

from foldwise.models.batches import register_pickle_by_value

register_pickle_by_value(__name__)
