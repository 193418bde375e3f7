"""Which folder holds the current version of each table or partition, kept in files.

Changes are appended to a small Parquet log under the table's root, all pointers of one
change in one file.  A new process on the same root finds the same state, whatever
catalog its session has, and a change that was not written whole never happened.
"""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

SCHEMA = "version long, name string, path string"


class Pointers:
    """Names and folders under ``root``; one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.folder = spark, f"{root.rstrip('/')}/pointers"

    def _log(self) -> list:
        try:
            return self.spark.read.schema(SCHEMA).parquet(self.folder).orderBy("version").collect()
        except AnalysisException as e:
            if e.getCondition() == "PATH_NOT_FOUND":
                return []
            raise

    def current(self) -> dict[str, str]:
        return {r["name"]: r["path"] for r in self._log()}

    def changes(self) -> list[dict[str, str]]:
        """The names and folders of each change, oldest first."""
        return [{r["name"]: r["path"] for r in rows} for _, rows in groupby(self._log(), itemgetter("version"))]

    def change(self, paths: dict[str, str]) -> None:
        version = max((r["version"] for r in self._log()), default=0) + 1
        rows = [(version, name, path) for name, path in paths.items()]
        self.spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(self.folder)
