"""Merge-on-read Parquet tables whose upsert cost is proportional to the number of changed rows."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from foldwise.sources.files import list_children, hadoop_path, touch
from foldwise.sources.tables import empty_table

# Minimum number of segments that makes automatic compaction worthwhile.
MIN_MERGED_SEGMENTS = 8


class Segment(NamedTuple):
    """A Parquet directory with ``rows`` rows, one per key, from upserts ``first`` to ``last``."""

    first: int
    last: int
    rows: int
    folder: str

    @property
    def marker(self) -> str:
        return "-".join(map(str, self))

    @classmethod
    def of(cls, marker: str) -> "Segment":
        *numeric_fields, folder = marker.split("-")
        return cls(*map(int, numeric_fields), folder)


@dataclass(frozen=True)
class KeyedTable:
    """A table with ``keys`` as its primary key. Concurrent writers are not supported.

    Each upsert appends a segment. Reads return the latest row per key, ordered by ``newest_by``
    and then by upsert sequence number. A segment is committed by creating an empty marker file,
    so an upsert interrupted before its commit has no effect. Recent segments are compacted once
    the oldest of them has no more rows than the rest combined, so each row is rewritten only a
    logarithmic number of times. Segments are sorted by ``sorted_by``; if that is also a key,
    filtering on it skips most of their files.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    newest_by: Sequence[str] = ()
    sorted_by: Sequence[str] = ()
    _written: set[Segment] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def read(self) -> DataFrame:
        """Return the current snapshot, which is empty if the table has not been written yet."""
        return self._merged(self.segments())

    def upsert(self, changes: DataFrame) -> None:
        """Insert or replace rows by key. ``changes`` may be derived from this table.

        Unless ``newest_by`` is set, ``changes`` must have one row per key.
        """
        df = changes.select(*self.schema.names)
        segments = self.segments()
        seq_no = segments[-1].last + 1 if segments else 0
        self._append(
            self._newest(df, self.newest_by) if self.newest_by else df, seq_no, seq_no
        )

        segments = self.segments()
        while segments and segments[0].rows > sum(
            segment.rows for segment in segments[1:]
        ):
            segments.pop(0)
        if len(segments) >= MIN_MERGED_SEGMENTS:
            self._replace(segments)

    def compact(self) -> None:
        """Merge all segments into one so that reads avoid a shuffle."""
        segments = self.segments()
        if len(segments) > 1:
            self._replace(segments)

    def segments(self) -> list[Segment]:
        """Return the active segments, oldest first. All other segment directories are obsolete."""
        markers = (
            path.rpartition("/")[2]
            for path in list_children(self.spark, f"{self.path}/markers")
        )
        active_segments = []
        for segment in sorted(
            map(Segment.of, markers), key=lambda s: (s.first, -s.last)
        ):
            if not active_segments or segment.first > active_segments[-1].last:
                active_segments.append(segment)
        return active_segments

    def _append(self, df: DataFrame, first_seq_no: int, last_seq_no: int) -> None:
        if self.sorted_by:
            df = df.orderBy(*self.sorted_by)
        folder = uuid.uuid4().hex
        df.write.parquet(f"{self.path}/segments/{folder}")
        segment = Segment(first_seq_no, last_seq_no, self._scan(folder).count(), folder)
        self._written.add(segment)
        if segment.rows:
            self._commit(segment)
        else:
            self._remove(segment)

    def _commit(self, segment: Segment) -> None:
        touch(self.spark, f"{self.path}/markers/{segment.marker}")

    def _replace(self, segments: Sequence[Segment]) -> None:
        # Delete this writer's previously compacted segments, retained so readers could finish.
        for obsolete in self._written - set(self.segments()):
            self._remove(obsolete)
        self._append(self._merged(segments), segments[0].first, segments[-1].last)

    def _remove(self, segment: Segment) -> None:
        self._written.remove(segment)
        for relative_path in (
            f"markers/{segment.marker}",
            f"segments/{segment.folder}",
        ):
            file_system, jvm_path = hadoop_path(
                self.spark, f"{self.path}/{relative_path}"
            )
            file_system.delete(jvm_path, True)

    def _scan(self, folder: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            f"{self.path}/segments/{folder}"
        )

    def _merged(self, segments: Sequence[Segment]) -> DataFrame:
        if not segments:
            return empty_table(self.spark, self.schema)
        if len(segments) == 1:
            return self._scan(segments[0].folder)
        segment_dfs = (
            self._scan(s.folder).withColumn("_upsert", lit(s.last)) for s in segments
        )
        union_df = reduce(lambda acc, df: acc.union(df), segment_dfs)
        return self._newest(union_df, [*self.newest_by, "_upsert"])

    def _newest(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        values = struct(*(name for name in self.schema.names if name not in self.keys))
        latest = df.groupBy(*self.keys).agg(
            max_by(values, struct(*order_by)).alias("_values")
        )
        return latest.select(*self.keys, "_values.*").select(*self.schema.names)
