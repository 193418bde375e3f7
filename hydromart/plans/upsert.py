"""A persistent table keyed by one column that keeps the newest version of each key.

Rows are stored by a hash bucket of the key, and a small log in the table's folder says
where each bucket is now.  A merge touches only the buckets its batch hits: they are
read, merged with the batch in one full outer join on the key, written to a new folder,
and switched in together.  A merge that fails before the switch leaves the table as it
was, and any later process finds the table by its folder alone.

A batch row replaces a stored row only when its change time is later; a repeated or
older row changes nothing, so merging the same batch twice gives the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydromart.operators.versions import latest_versions
from hydromart.plans.pointers import Pointers

BUCKET = "_bucket"


def newest(target: DataFrame, batch: DataFrame, key: str, changed_at: str) -> DataFrame:
    """Per key, the newer of the stored row and the batch's newest row."""
    cols = [c for c in target.columns if c not in (key, BUCKET)]
    b = latest_versions(batch.select(key, *cols), key, changed_at)
    t = target.select(key, *cols)
    joined = t.alias("t").join(b.alias("b"), key, "full_outer")
    take_b = F.col(f"t.{changed_at}").isNull() | (
        F.col(f"b.{changed_at}") > F.col(f"t.{changed_at}"))
    return joined.select(key, *[F.when(take_b, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}"))
                                .alias(c) for c in cols])


class VersionedTable:
    """Newest-version table of rows with a ``key``, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, key: str, changed_at: str, buckets: int = 16):
        self.spark, self.root, self.key, self.changed_at = spark, root.rstrip("/"), key, changed_at
        self.buckets = buckets
        self.pointers = Pointers(spark, self.root)

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(F.col(self.key)), F.lit(self.buckets)).cast("int")

    def exists(self) -> bool:
        return bool(self.pointers.current())

    def read(self) -> DataFrame:
        return self.spark.read.parquet(*self.pointers.current().values())

    def merge(self, batch: DataFrame) -> None:
        stored = self.pointers.current()
        touched = [str(r[0]) for r in batch.select(self._bucket()).distinct().collect()]
        if not touched:
            return
        old = [stored[b] for b in touched if b in stored]
        if old:
            merged = newest(self.spark.read.parquet(*old), batch, self.key, self.changed_at)
        else:
            merged = latest_versions(batch, self.key, self.changed_at)
        folder = f"{self.root}/versions/{uuid.uuid4().hex[:12]}"
        merged.withColumn(BUCKET, self._bucket()).write.partitionBy(BUCKET).parquet(folder)
        self.pointers.change({b: f"{folder}/{BUCKET}={b}" for b in touched})
