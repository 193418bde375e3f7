"""Reading snapshot tables.

A snapshot folder holds one Parquet dataset per table, named ``<table>.parquet``.
Tables are read with their declared schema, so column pruning and filter pushdown
reach the Parquet scan and no schema inference pass is spent.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hydromart.model import FEED_SCHEMAS, SNAPSHOT_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a snapshot folder, with its declared schema when it has one."""
    schema = SNAPSHOT_SCHEMAS.get(name) or FEED_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


class Snapshot:
    """Lazy access to the tables of one snapshot folder, e.g. ``Snapshot(spark, root).activity``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SNAPSHOT_SCHEMAS or name in FEED_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    @cached_property
    def current_activity(self) -> DataFrame:
        from hydromart.operators.versions import current_activities
        return current_activities(self.activity)

    @cached_property
    def current_result(self) -> DataFrame:
        from hydromart.operators.versions import current_results
        return current_results(self.sample_result)
