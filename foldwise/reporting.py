"""Store job metrics as small JSON reports alongside the job output."""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from foldwise.parallel import map_concurrently
from foldwise.sources.files import write_records

MAX_LOGGED_ROWS = 20

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Reports:
    """Named reports under ``<output_dir>/reports``. ``mode`` is the Spark save mode for tables."""

    spark: SparkSession
    output_dir: str
    mode: str = "errorifexists"

    def write(self, **tables: DataFrame) -> None:
        """Write each DataFrame as a report named after its keyword argument."""

        def write_report(name: str) -> None:
            tables[name].write.json(self._path(name), self.mode, ignoreNullFields=False)
            self._log(name)

        map_concurrently(self.spark, write_report, tables)

    def write_values(self, name: str, records: Sequence[Mapping[str, Any]]) -> None:
        """Write driver-side values, such as fitted coefficients, as a report."""
        write_records(self.spark, records, self._path(name))
        self._log(name)

    def read(self, name: str) -> DataFrame:
        """Load a stored report."""
        return self.spark.read.json(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.output_dir}/reports/{name}"

    def _log(self, name: str) -> None:
        if logger.isEnabledFor(logging.INFO):
            lines = self.spark.read.text(self._path(name)).take(MAX_LOGGED_ROWS)
            preview = "\n".join(f"  {json.loads(line.value)}" for line in lines)
            logger.info("%s (%s)\n%s", name, self._path(name), preview)
