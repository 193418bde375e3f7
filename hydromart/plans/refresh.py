"""The weekly refresh: detect, load, transform, summarise, check, validate, publish, mark.

One Spark application runs the steps in order and stops at the first failing step.
Every step writes new folders only; the live tables change in one place (the partition
swap of the publish step) and the processed marker moves last, so a run that stops at
any point leaves the export unprocessed and a rerun redoes it whole.  A rerun after a
completed run finds no new export and publishes nothing.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydromart.model import (DATA_SOURCE_ID, FOREIGN_KEYS, SNAPSHOT_SCHEMAS, SNAPSHOT_TABLES,
                             VERSIONED, WAREHOUSE_TABLES)
from hydromart.operators import feeds, quality, summaries, transforms
from hydromart.operators.versions import current_activities, current_results, whole_versions
from hydromart.plans.warehouse import Warehouse
from hydromart.sources.snapshot import read_table, table_path

STEPS = ("detect", "load", "analyze_staging", "quarantine", "transform", "summarise", "check_integrity",
         "analyze_warehouse", "validate", "publish", "record_load", "mark_processed")


# Independent writes of one step (ten staging tables, seven warehouse tables) are
# submitted as concurrent Spark jobs, so small tables do not wait for each other.
MAX_CONCURRENT_WRITES = 8


def run_concurrently(tasks: list) -> list:
    """Run callables that each submit Spark jobs from their own thread; keep their order."""
    with ThreadPoolExecutor(max_workers=min(MAX_CONCURRENT_WRITES, max(len(tasks), 1))) as pool:
        return list(pool.map(lambda f: f(), tasks))


class RefreshStopped(RuntimeError):
    """Raised when a run is stopped on purpose after a step (used to test restarts)."""


@dataclass
class RefreshConfig:
    source_id: int = DATA_SOURCE_ID
    tables: tuple[str, ...] = SNAPSHOT_TABLES
    keys: tuple = FOREIGN_KEYS
    # (table_name, min_rows, max_rows, max_abs_change, max_pct_change); None: any count passes.
    rules: list[tuple] | None = None
    stop_after: str | None = None
    fail_publish_on: str | None = None
    completed_at: datetime | None = None
    log: list[tuple[str, str]] = field(default_factory=list)


def staging_table(database: str, name: str) -> str:
    return f"{database}.stg_{name}"


def load_snapshot(spark: SparkSession, snapshot_root: str, staging_root: str, database: str,
                  tables: tuple[str, ...] = SNAPSHOT_TABLES) -> DataFrame:
    """Copy the listed tables, with declared schemas, into staging; replace each whole.

    Each table is written to a new folder under ``staging_root`` and the catalog table
    ``<database>.stg_<name>`` is re-created over it, so rows and schema of an earlier
    staging table are replaced without deleting anything.  A listed table missing from
    the snapshot fails the load (the read raises) before any table is switched; tables
    not listed are not read.  Returns ``(table_name, row_count)`` of the staged copies.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in tables:
        if name not in SNAPSHOT_SCHEMAS:
            raise ValueError(f"no declared schema for table {name}")
    written = {name: f"{staging_root}/{name}/{uuid.uuid4().hex[:12]}" for name in tables}
    frames = {name: read_table(spark, snapshot_root, name) for name in tables}
    run_concurrently([lambda n=n: frames[n].write.option("compression", "zstd").parquet(written[n]) for n in tables])
    counts = []
    for name, path in written.items():
        full = staging_table(database, name)
        spark.sql(f"DROP TABLE IF EXISTS {full}")
        spark.sql(f"CREATE TABLE {full} USING parquet LOCATION '{path}'")
        staged = spark.table(full)
        counts.append(staged.groupBy().agg(F.count("*").alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select("table_name", F.col("row_count").cast("bigint"))


def staged_snapshot(spark: SparkSession, database: str,
                    tables: tuple[str, ...] = SNAPSHOT_TABLES) -> dict[str, DataFrame]:
    return {t: spark.table(staging_table(database, t)) for t in tables}


def _stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, so that the planner knows its size before it joins it."""
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def quarantine_orphans(src: dict[str, DataFrame], warehouse: Warehouse, folder: str,
                       keys: tuple = FOREIGN_KEYS) -> dict[str, DataFrame]:
    """The staged tables at their current versions, without rows that lack a parent.

    Constraints are taken in order, parents first, so a row whose parent is itself an
    orphan leaves too.  Every version of an orphan goes to the state table
    ``quarantine_<constraint>``, which each run replaces whole.  The tables that remain
    are written to ``folder``, so later steps never reduce the versions again.  So are the
    keys of each parent, once for all its children, and those of the orphans: where they
    are few, no child row is shuffled.
    """
    clean = src | {name: whole_versions(src[name], *VERSIONED[name]) for name in VERSIONED}
    parents: dict[tuple[str, str], DataFrame] = {}
    for fk in keys:
        parent = fk.parent, fk.parent_column
        if parent not in parents:
            parents[parent] = _stored(quality.key_blocks(clean[fk.parent], fk.parent_column),
                                      f"{folder}/parents_{fk.name}")
        split = _stored(clean[fk.child].join(parents[parent], quality.in_blocks(fk.column), "left")
                        .withColumn("_orphan", F.col(fk.column).isNotNull() & F.col("_block").isNull())
                        .drop("_block", "_bits"), f"{folder}/{fk.child}")
        clean[fk.child] = split.where("not _orphan").drop("_orphan")
        parents = {p: blocks for p, blocks in parents.items() if p[0] != fk.child}  # it may have lost keys
        out = _stored(split.where("_orphan").select(fk.child_key).distinct(), f"{folder}/orphans_{fk.name}")
        warehouse.write_state(f"quarantine_{fk.name}", src[fk.child].join(out, fk.child_key, "left_semi"))
    return clean


def build_warehouse_tables(src: dict[str, DataFrame], source_id: int = DATA_SOURCE_ID,
                           current: bool = False, by_key: bool = False) -> dict[str, DataFrame]:
    """The seven warehouse tables from (staged) snapshot tables.

    ``current`` says that activities and results hold one version per key already.
    ``by_key`` deals the tables of ``DEALT`` to partitions by ranges of their key.
    """
    acts = src["activity"] if current else current_activities(src["activity"])
    res = src["sample_result"] if current else current_results(src["sample_result"])
    loc, ref = src["monitoring_location"], src["ref_code"]
    return {
        "station": transforms.build_station(loc, src["organization"], ref, source_id),
        "activity": transforms.build_activity(acts, loc, ref, src["time_zone"], source_id,
                                              current=True),
        "activity_metric": transforms.build_activity_metric(src["activity_metric"], acts, loc,
                                                            ref, source_id, current=True, by_key=by_key),
        "result": transforms.build_result(res, acts, loc, src["characteristic"], ref, source_id,
                                          current=True),
        "detection_limit": transforms.build_detection_limit(src["result_detect_quant_limit"],
                                                            res, ref, source_id, current=True, by_key=by_key),
        "summary": summaries.build_summaries(loc, acts, res),
        "code": summaries.build_codes(loc, acts, res, src["organization"],
                                      src["characteristic"], ref),
    }


# Warehouse tables whose rows can be built in ranges of their key, as they are stored.
DEALT = ("activity_metric", "detection_limit")

# What the warehouse tables use of the versioned snapshot tables.
VERSIONED_COLUMNS = {
    "activity": ("act_uid", "act_id", "org_uid", "mloc_uid", "actyp_uid", "acmed_uid", "act_start_time",
                 "tmzone_uid_start_time", "act_last_change"),
    "sample_result": ("res_uid", "act_uid", "org_uid", "chr_uid", "res_measure", "msunt_uid", "ressta_uid",
                      "res_last_change"),
}

WAREHOUSE_KEY_COLUMNS = ("mloc_uid", "act_uid", "actmet_uid", "res_uid", "rdqlmt_uid", "org_uid")


def warehouse_statistics(tables: dict[str, DataFrame]) -> DataFrame:
    """Statistics of the staged entity tables over their bigint key columns."""
    entity = {t: df for t, df in tables.items() if t not in ("summary", "code")}
    cols = {t: [c for c in WAREHOUSE_KEY_COLUMNS if c in df.columns] for t, df in entity.items()}
    return quality.table_statistics(entity, cols)


def staged_counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.groupBy().agg(F.count("*").alias("rows")).select(F.lit(t).alias("table_name"),
                                                                 "rows")
             for t, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def install(warehouse: Warehouse, src: dict[str, DataFrame], job_id: str | None,
            source_id: int = DATA_SOURCE_ID) -> None:
    """Build the warehouse tables of one source from ``src``, publish them and record the load.

    Activities and results are reduced to their current versions once, for all tables.
    """
    run_id = f"install-{uuid.uuid4().hex[:12]}"
    current = {name: _stored(whole_versions(src[name].select(*VERSIONED_COLUMNS[name]), *VERSIONED[name]),
                             f"{warehouse.root}/staging/{run_id}/current/{name}") for name in VERSIONED}
    built = build_warehouse_tables({**src, **current}, source_id, current=True, by_key=True)
    staged = dict(zip(WAREHOUSE_TABLES, run_concurrently(
        [lambda t=t: warehouse.stage(built[t], t, run_id, dealt=t in DEALT) for t in WAREHOUSE_TABLES])))
    warehouse.publish(staged, source_id)
    warehouse.record_last_load(source_id, job_id)


def rollback_report(warehouse: Warehouse, source_id: int = DATA_SOURCE_ID) -> DataFrame:
    """Take back the last load of a source: per table the rows it had and those live again."""
    # counted before the switch: a lazy count would see the tables as they are afterwards
    replaced = warehouse.spark.createDataFrame(
        [(r["table_name"], r["live_rows"]) for r in warehouse.live_counts(WAREHOUSE_TABLES, source_id).collect()],
        "table_name string, replaced_rows bigint")
    warehouse.rollback(source_id)
    live = warehouse.live_counts(WAREHOUSE_TABLES, source_id).select("table_name", "live_rows")
    return replaced.join(live, "table_name")


def load_undeclared(warehouse: Warehouse, snapshot_root: str, tables: tuple[str, ...]) -> DataFrame:
    """Load snapshot tables that have no declared schema, as they arrive.

    A listed table that is missing fails the load before anything is replaced.  Returns
    ``table_name, column_name, position, data_type, row_count, null_count``, one row per
    column, also for tables without rows.
    """
    spark = warehouse.spark
    warehouse.load_landed({t: spark.read.parquet(table_path(snapshot_root, t)) for t in tables})
    reports = []
    for t in tables:
        df = spark.table(warehouse.landed(t))
        filled = [F.count(F.col(f"`{f.name.replace('`', '``')}`")) for f in df.schema]
        rows = df.agg(F.count("*").alias("row_count"), F.array(*filled).alias("filled"))
        columns = F.array(*(F.struct(F.lit(f.name).alias("name"), F.lit(f.dataType.simpleString()).alias("type"))
                            for f in df.schema))
        reports.append(rows.select("row_count", "filled", F.posexplode(columns)).select(
            F.lit(t).alias("table_name"), F.col("col.name").alias("column_name"), (F.col("pos") + 1).alias("position"),
            F.col("col.type").alias("data_type"), "row_count",
            (F.col("row_count") - F.col("filled")[F.col("pos")]).alias("null_count")))
    return reduce(DataFrame.unionByName, reports)


def _rules(spark: SparkSession, config: RefreshConfig) -> DataFrame:
    schema = ("table_name string, min_rows bigint, max_rows bigint, max_abs_change bigint, "
              "max_pct_change decimal(9,4)")
    return spark.createDataFrame(config.rules or [], schema)


def run_refresh(spark: SparkSession, snapshot_root: str, warehouse: Warehouse,
                config: RefreshConfig | None = None) -> DataFrame:
    """Run one whole refresh; returns ``(table_name, row_count, published)``."""
    config = config or RefreshConfig()
    run_id = datetime.now(timezone.utc).replace(tzinfo=None).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    log = config.log

    clock = [time.perf_counter()]

    def done(step: str, status: str = "ok") -> None:
        now = time.perf_counter()
        log.append((step, f"{status} ({now - clock[0]:.1f} s)"))
        clock[0] = now
        if config.stop_after == step:
            raise RefreshStopped(step)

    earlier = warehouse.read_state("run_log")
    if earlier is not None:
        unfinished = earlier.where("status = 'started'").join(
            earlier.where("status <> 'started'").select("run_id"), "run_id", "left_anti")
        log.append(("previous_unfinished", str(unfinished.count())))
    _log_state(warehouse, run_id, "started")

    log_file = read_table(spark, snapshot_root, "log_file")
    listing = read_table(spark, snapshot_root, "file_listing")
    marks = warehouse.read_state("processed_marker")
    detected = feeds.detect_new_exports(log_file, listing, marks=marks)
    loads = detected.where("action = 'load'").select("feed", "job_id", "log_modified_at")
    load_rows = loads.collect()  # one small control row per feed
    if not load_rows:
        _log_state(warehouse, run_id, "finished")
        done("detect", "no new export")
        return _report(warehouse, None, config.source_id, False)
    job_id = max(load_rows, key=lambda r: (r["log_modified_at"], r["feed"]))["job_id"]
    done("detect")

    staging = f"{warehouse.root}/staging/{run_id}"
    load_snapshot(spark, snapshot_root, f"{staging}/snapshot", warehouse.database, config.tables)
    done("load")
    src = staged_snapshot(spark, warehouse.database, config.tables)
    stats = quality.table_statistics(src, {n: quality.uid_columns(df) for n, df in src.items()})
    stats.write.parquet(f"{staging}/statistics/snapshot")
    # the catalog keeps row counts and sizes with each staging table for the optimizer
    run_concurrently([lambda t=t: spark.sql(
        f"ANALYZE TABLE {staging_table(warehouse.database, t)} COMPUTE STATISTICS")
        for t in config.tables])
    done("analyze_staging")

    src = quarantine_orphans(src, warehouse, f"{staging}/clean", config.keys)
    done("quarantine")

    built = build_warehouse_tables(src, config.source_id, current=True, by_key=True)
    entity_tables = [t for t in WAREHOUSE_TABLES if t not in ("summary", "code")]
    staged = dict(zip(entity_tables, run_concurrently(
        [lambda t=t: warehouse.stage(built[t], t, run_id, dealt=t in DEALT) for t in entity_tables])))
    done("transform")
    staged.update(zip(("summary", "code"), run_concurrently(
        [lambda t=t: warehouse.stage(built[t], t, run_id) for t in ("summary", "code")])))
    staged = {t: staged[t] for t in WAREHOUSE_TABLES}
    done("summarise")
    staged_dfs = {t: spark.read.parquet(p) for t, p in staged.items()}

    ri = quality.referential_integrity(spark, src, config.keys, current=True)
    ri_failed = ri.where("NOT passed").count()
    if ri_failed:
        done("check_integrity", f"{ri_failed} constraints failed")
        _log_state(warehouse, run_id, "failed")
        return _report(warehouse, staged_dfs, config.source_id, False)
    done("check_integrity")

    warehouse_statistics(staged_dfs).write.parquet(
        f"{staging}/statistics/warehouse")
    done("analyze_warehouse")

    entity = {t: df for t, df in staged_dfs.items() if t not in ("summary", "code")}
    # a table without rows of this source has no old count: its first load passes
    loaded = [t for t in entity if warehouse.partition_location(t, config.source_id)]
    old = warehouse.live_counts(loaded, config.source_id).select(
        "table_name", F.col("live_rows").alias("rows")) if loaded else None
    checks = quality.validate_counts(staged_counts(entity), old, _rules(spark, config))
    failed = checks.where("NOT passed").count()
    if failed:
        done("validate", f"{failed} rules failed")
        _log_state(warehouse, run_id, "failed")
        return _report(warehouse, staged_dfs, config.source_id, False)
    done("validate")

    warehouse.publish(staged, config.source_id, fail_on=config.fail_publish_on)
    done("publish")
    warehouse.record_last_load(config.source_id, job_id, config.completed_at)
    done("record_load")
    before = marks if marks is not None else feeds.markers(listing, feeds.export_logs(log_file))
    new_marks = feeds.marker_state(log_file, listing, loads, before=before)
    warehouse.write_state("processed_marker", new_marks)
    _log_state(warehouse, run_id, "finished")
    done("mark_processed")
    return _report(warehouse, staged_dfs, config.source_id, True)


def _log_state(warehouse: Warehouse, run_id: str, status: str) -> None:
    spark = warehouse.spark
    row = spark.createDataFrame([(run_id, status)], "run_id string, status string")
    old = warehouse.read_state("run_log")
    warehouse.write_state("run_log", row if old is None else old.unionByName(row))


def _report(warehouse: Warehouse, staged: dict[str, DataFrame] | None, source_id: int,
            published: bool) -> DataFrame:
    """Per warehouse table: rows staged by this run (live rows when nothing was staged)."""
    if staged is None:
        counts = warehouse.live_counts(WAREHOUSE_TABLES, source_id).select(
            "table_name", F.col("live_rows").alias("rows"))
    else:
        counts = staged_counts(staged)
    return counts.select("table_name", F.col("rows").cast("bigint").alias("row_count"),
                         F.lit(published).alias("published"))
