"""Shared steps: frozen intermediate tables, hidden column names and running offsets."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydromart.session import fresh_folder

#: The white space that separates words: space, tab and the line breaks up to CR.
SPACE = r"[\x20\x09-\x0D]+"
#: Row numbers are below this.
ROWS = Decimal(1 << 63)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared root and read it back.

    Cuts the lineage: row numbers, partition numbers and samples drawn before the write
    stay as they are when an executor is lost later.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(docs: DataFrame, number: str) -> DataFrame:
    """``docs``, written with a number for each row in the new column ``number``."""
    return saved(docs.withColumn(number, F.monotonically_increasing_id()), "numbered")


def row_ids(docs: DataFrame, number: str) -> DataFrame:
    """``docs`` with a ``doc_id`` of its own for each row, in the order of the ids, null last.

    It is a decimal made of the integer id and the row's ``number``, so rows that repeat an
    id differ; Spark finds the smallest of a group by hashing, which it can't for structs.
    """
    place = F.coalesce(F.col("doc_id").cast("decimal(19,0)"), F.lit(ROWS))
    return docs.withColumn("doc_id", (place * F.lit(ROWS) + F.col(number).cast("decimal(19,0)")).cast("decimal(38,0)"))


def number_of(row_id: str) -> Column:
    """The row's number in an id of :func:`row_ids`."""
    return F.pmod(F.col(row_id), F.lit(ROWS)).cast("long")


def first_rows(docs: DataFrame, first: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One row of each group of ``docs``: that of the smallest ``doc_id``, null last.

    ``first`` gets the rows with ids of their own and returns ``doc_id, first_id``.
    """
    number = free_name(docs, "row_number")
    rows = numbered(docs, number)
    dropped = first(row_ids(rows, number)).where("doc_id <> first_id").select(number_of("doc_id").alias(number))
    return rows.join(dropped, number, "left_anti").select(docs.columns)


def running_offsets(df: DataFrame, group: str, order: list[str], size: str) -> DataFrame:
    """Add ``offset``: the sum of ``size`` over the rows before this one in its group.

    ``group`` and ``size`` are integers without nulls.  Rows are range-partitioned on
    group and order, so a group that holds most rows spreads over many partitions; each
    partition adds up its own rows, and a small table of one row per partition and group
    shifts them.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, carried = None, 0
        for b in batches:
            if not b.num_rows:
                continue
            g = b.column(b.schema.get_field_index(group)).to_numpy(zero_copy_only=False)
            s = b.column(b.schema.get_field_index(size)).to_numpy(zero_copy_only=False).astype(np.int64)
            before = np.cumsum(s) - s
            starts = np.flatnonzero(np.r_[True, g[1:] != g[:-1]])
            base = before[starts].copy()
            if g[0] == last:
                base[0] -= carried
            out = before - np.repeat(base, np.diff(np.r_[starts, len(g)]))
            last, carried = g[-1], int(out[-1] + s[-1])
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(out)],
                                             names=[*b.schema.names, "offset"])

    dealt = (df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
             .withColumn("_part", F.spark_partition_id()))
    schema = dealt.withColumn("offset", F.lit(0).cast("long")).schema
    local = saved(dealt.mapInArrow(add, schema), "offsets")
    totals = local.groupBy(group, "_part").agg(F.sum(size).cast("long").alias("_sum"))
    w = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = totals.select(group, "_part", F.coalesce(F.sum("_sum").over(w), F.lit(0)).alias("_shift"))
    return (local.join(shifts, [group, "_part"])
            .withColumn("offset", F.col("offset") + F.col("_shift")).drop("_part", "_shift"))
