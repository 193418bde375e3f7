"""Streaming variants of the batch jobs.

Each job reads a stream, applies the same DataFrame operators as its batch twin and
writes through a checkpointed sink, so a restart from the checkpoint neither loses nor
repeats output:

* results upsert   - ``foreachBatch`` merges each micro-batch into a newest-version
                     table; the merge is idempotent, so a replayed batch changes nothing.
* station counts   - results joined to static current activities, de-duplicated on the
                     result key (kept in the state store, so late rows still count) and
                     counted per station and day; each trigger rewrites the small count
                     table as a new version.
* log alerts       - whole log files split into lines and matched against the error
                     rules; appended to a Parquet sink, which commits exactly once.
* export watch     - each arriving export log is judged against the static markers; the
                     decisions of a micro-batch are written under its batch id (a replay
                     adds an identical attempt), and ``load`` decisions call a trigger.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hydromart.operators import feeds
from hydromart.operators.runlog import ERROR_RULES, classify_lines
from hydromart.plans.upsert import VersionedTable
from hydromart.sources.logs import log_lines


def upsert_results_stream(results: DataFrame, table: VersionedTable, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keep ``table`` at the newest version of each result seen on the stream."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch)

    writer = results.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def daily_station_counts_stream(spark: SparkSession, results: DataFrame, activities: DataFrame,
                                out_root: str, checkpoint: str,
                                available_now: bool = True) -> StreamingQuery:
    """Distinct results per station and sampling day, kept current as rows arrive.

    ``activities`` are the static current activities.  Each trigger writes the whole
    count table as a new version under ``out_root``; ``latest_version`` reads it.
    Late rows of any age must count, so there is no watermark: the de-duplication state
    holds every result key seen.  For large streams configure the RocksDB state store
    (``spark.sql.streaming.stateStore.providerClass``), which keeps that state on disk.
    """
    acts = (activities.where(F.col("mloc_uid").isNotNull())
            .select("act_uid", "mloc_uid", F.to_date("act_start_time").alias("sample_date")))
    counted = (results.select("res_uid", "act_uid").dropDuplicates(["res_uid"])
               .join(acts, "act_uid")
               .groupBy("mloc_uid", "sample_date").agg(F.count("*").alias("results")))

    def write(batch: DataFrame, batch_id: int) -> None:
        # a replayed batch writes a second, identical attempt; nothing is overwritten
        batch.write.parquet(f"{out_root}/v={batch_id:012d}/attempt={uuid.uuid4().hex[:12]}")

    writer = (counted.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_version(spark: SparkSession, out_root: str) -> DataFrame:
    """The newest version folder written by a versioned-output stream."""
    versions = sorted(p for p in _list(spark, out_root) if p.startswith("v="))
    newest = f"{out_root}/{versions[-1]}"
    attempts = sorted(a for a in _list(spark, newest) if a.startswith("attempt="))
    return spark.read.parquet(f"{newest}/{attempts[0]}")


def _list(spark: SparkSession, folder: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return [s.getPath().getName() for s in fs.listStatus(path)]


def log_alerts_stream(logs: DataFrame, sink: str, checkpoint: str, rules=ERROR_RULES,
                      available_now: bool = True) -> StreamingQuery:
    """Append one alert per log line matching an error rule."""
    lines = log_lines(logs, ("log_id", "feed", "log_kind"))
    alerts = classify_lines(lines, rules).select("log_id", "feed", "log_kind", "line_no",
                                                 "rule_id", "severity", "line")
    writer = (alerts.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def export_watch_stream(logs: DataFrame, file_listing: DataFrame, sink: str, checkpoint: str,
                        on_load: Callable[[DataFrame], None] | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Judge each arriving export log; append decisions and trigger loads."""

    def decide(batch: DataFrame, batch_id: int) -> None:
        decided = feeds.detect_new_exports(batch, file_listing)
        decided.write.parquet(f"{sink}/batch_id={batch_id}/attempt={uuid.uuid4().hex[:12]}")
        if on_load is not None:
            on_load(decided.where("action = 'load'"))

    writer = (feeds.export_logs(logs).writeStream.foreachBatch(decide)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_decisions(spark: SparkSession, sink: str) -> DataFrame:
    """Per feed, the decision on its most recent export log."""
    d = spark.read.parquet(sink).drop("attempt")
    return (d.groupBy("feed").agg(F.max_by(F.struct(*[c for c in d.columns if c != "feed"]),
                                           F.struct("log_modified_at", "batch_id")).alias("r"))
            .select("feed", "r.log_modified_at", "r.marked_at", "r.complete", "r.is_new",
                    "r.job_id", "r.action"))
