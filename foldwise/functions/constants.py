"""Helpers for embedding small Python values in a query plan as literals."""

import json
import zlib
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import crc32, from_json, get, lit, try_element_at

ENTRIES_PER_BUCKET = 4


def nested_literal(value: Any, data_type: str) -> Column:
    """Convert a nested list or dict to one literal, using a single call regardless of size."""
    return from_json(lit(json.dumps(value)), data_type)


def lookup(mapping: Mapping[str, str]) -> Callable[[Column], Column]:
    """Return a function that looks up a string column in ``mapping``; missing keys yield null.

    Spark scans map literals linearly, so the entries are hash-bucketed by key into an array of
    small maps. This makes lookups constant-time regardless of the number of entries.
    """
    buckets: list[dict[str, str]] = [
        {} for _ in range(len(mapping) // ENTRIES_PER_BUCKET + 1)
    ]
    for key, value in mapping.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    literal = nested_literal(buckets, "array<map<string, string>>")

    def get_value(key: Column) -> Column:
        bucket = (crc32(key.cast("binary")) % len(buckets)).cast("int")
        return try_element_at(get(literal, bucket), key)

    return get_value
