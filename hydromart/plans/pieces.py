"""Tables stored in pieces by key, so that a search for a key opens one piece."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from hydromart.session import cut_lineage


def write_key_pieces(df: DataFrame, key: str, folder: str, max_rows: int = 100_000) -> DataFrame:
    """Write ``df`` to the new ``folder`` in pieces of ``max_rows`` and return their key ranges.

    ``key`` is an integer, unique and never NULL.  Rows are dealt by key range and numbered
    there in key order, so they move once more only, to their piece.  A piece ends every
    ``max_rows``; only the last one is shorter.
    Returns ``piece, min_key, max_key, row_count``, without rows for an empty table.
    """
    # this id holds a row's range in its upper bits and its place in that range in the lower 33
    dealt = cut_lineage(df.repartitionByRange(key).sortWithinPartitions(key)
                        .withColumn("_placed", F.monotonically_increasing_id()), "key-ranges")
    in_range = F.shiftright("_placed", 33).alias("_range")
    # one row for each range, so a single task adds them up
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(in_range).agg(F.count("*").alias("_rows"))
              .select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    place = F.col("_start") + F.col("_placed").bitwiseAND((1 << 33) - 1)
    (dealt.select("*", in_range).join(F.broadcast(starts), "_range")
     .withColumn("piece", F.floor(place / max_rows).cast("int")).drop("_range", "_start", "_placed")
     .repartition("piece").sortWithinPartitions("piece", key)
     .write.partitionBy("piece").parquet(folder))
    schema = StructType([*df.schema.fields, StructField("piece", IntegerType())])
    stored = df.sparkSession.read.schema(schema).parquet(folder)
    return stored.groupBy("piece").agg(F.min(key).alias("min_key"), F.max(key).alias("max_key"),
                                       F.count("*").alias("row_count"))
