"""Live warehouse tables, published per data source by swapping a partition.

Each live table is a catalog table partitioned by ``data_source_id``.  A refresh writes
its tables to new folders first (staging), checks them, and only then points the
partition of its own source at the new folder with ``ALTER TABLE ... SET LOCATION``.
No rows move during the publish, other sources' partitions are never touched, and the
old folder stays in place, so a failed publish is undone by pointing back.

Small state tables (the last-load record, processed markers) are versioned the same
way: every change is a whole new folder and a switch of the table's location.

The warehouse's folder records all current locations, those of one publish together.
A later session attaches to them, so a publish that was cut off leaves the old tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from hydromart.model import DATA_SOURCE_ID
from hydromart.plans.pointers import Pointers

# Keys of the staged warehouse tables.  Rows are dealt to files by ranges of the key and
# sorted on it, so a lookup by key opens one file; its Bloom filter spares keys it lacks.
CLUSTER_KEYS = {
    "station": "mloc_uid", "activity": "act_uid", "activity_metric": "actmet_uid",
    "result": "res_uid", "detection_limit": "rdqlmt_uid", "summary": "mloc_uid",
    "code": "code_value",
}


class Warehouse:
    """The live tables and state tables of one warehouse, rooted in a shared folder."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or "hydromart_" + uuid.uuid4().hex[:10]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} "
                  f"LOCATION '{self.root}/catalog'")
        self.pointers = Pointers(spark, self.root)
        self._attach()

    def _attach(self) -> None:
        """Point the session's catalog at the state that the warehouse's folder records."""
        for name, path in self.pointers.current().items():
            kind, table, *source = name.split("/")
            if kind == "state":
                self._point_state(table, path)
            elif kind == "landed":
                self._point_landed(table, path)
            else:
                self._ensure_live(table, path)
                self._point(table, int(source[0]), path)

    # --- naming ---------------------------------------------------------------------

    def live(self, table: str) -> str:
        return f"{self.database}.live_{table}"

    def new_folder(self, *parts: str) -> str:
        return "/".join([self.root, *parts, uuid.uuid4().hex[:12]])

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(name)

    # --- staging --------------------------------------------------------------------

    def stage(self, df: DataFrame, table: str, run_id: str, dealt: bool = False) -> str:
        """Write a warehouse table for one source to a new folder; returns the folder.

        ``dealt`` says that its partitions hold ranges of the key already.
        """
        path = f"{self.root}/staging/{run_id}/{table}"
        data = df.drop("data_source_id") if "data_source_id" in df.columns else df
        key = CLUSTER_KEYS.get(table)
        options = {"compression": "zstd"}
        if key and key in data.columns:
            data = (data if dealt else data.repartitionByRange(key)).sortWithinPartitions(key)
            options |= {f"parquet.bloom.filter.enabled#{key}": "true", "parquet.bloom.filter.adaptive.enabled": "true"}
        data.write.options(**options).parquet(path)
        return path

    # --- publish --------------------------------------------------------------------

    def _ensure_live(self, table: str, path: str) -> None:
        name = self.live(table)
        if self.exists(name):
            return
        schema = self.spark.read.parquet(path).schema
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}, data_source_id INT) "
                       f"USING parquet PARTITIONED BY (data_source_id) "
                       f"LOCATION '{self.root}/live/{table}'")

    def partition_location(self, table: str, source_id: int) -> str | None:
        name = self.live(table)
        if not self.exists(name):
            return None
        try:
            rows = self.spark.sql(
                f"DESCRIBE FORMATTED {name} PARTITION (data_source_id={source_id})").where(
                "col_name = 'Location'").collect()
        except AnalysisException:
            return None
        return rows[0]["data_type"] if rows else None

    def _point(self, table: str, source_id: int, path: str | None) -> None:
        name = self.live(table)
        if path is None:
            self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION "
                           f"(data_source_id={source_id})")
        elif self.partition_location(table, source_id) is None:
            self.spark.sql(f"ALTER TABLE {name} ADD PARTITION (data_source_id={source_id}) "
                           f"LOCATION '{path}'")
        else:
            self.spark.sql(f"ALTER TABLE {name} PARTITION (data_source_id={source_id}) "
                           f"SET LOCATION '{path}'")
        self.spark.sql(f"REFRESH TABLE {name}")

    def publish(self, staged: Mapping[str, str], source_id: int = DATA_SOURCE_ID,
                fail_on: str | None = None, states: Mapping[str, str] | None = None) -> None:
        """Swap each table's partition of ``source_id`` to its staged folder.

        ``states`` names folders of state tables that are switched in the same change.

        All old locations are recorded first; if any swap fails, every table that was
        begun is pointed back, so readers end with the old data everywhere.
        ``fail_on`` names a table whose swap is made to fail, to exercise the restore.
        """
        previous = {t: self.partition_location(t, source_id) for t in staged}
        begun: list[str] = []
        try:
            for table, path in staged.items():
                begun.append(table)
                self._ensure_live(table, path)
                if table == fail_on:
                    raise RuntimeError(f"publish of {table} failed")
                self._point(table, source_id, path)
            self.pointers.change({f"live/{t}/{source_id}": path for t, path in staged.items()}
                                 | {f"state/{name}": path for name, path in (states or {}).items()})
        except Exception:
            for table in begun:
                if self.exists(self.live(table)):
                    self._point(table, source_id, previous[table])
            raise
        for name, path in (states or {}).items():
            self._point_state(name, path)

    def _loads(self, source_id: int) -> list[tuple[dict[str, str], str | None]]:
        """The loads of a source that are not taken back, newest last.

        Each has the folders of its tables and that of the load records of its time.  A
        publish always has new folders, so a change to those of an earlier load is a
        rollback, and what came after that load is taken back.
        """
        loads: list[tuple[dict[str, str], str | None]] = []
        for change in self.pointers.changes():
            names = {tuple(name.split("/")): path for name, path in change.items()}
            tables = {n[1]: path for n, path in names.items() if n[0] == "live" and n[2] == str(source_id)}
            if tables:
                tables = (loads[-1][0] if loads else {}) | tables
                known = [earlier for earlier, _ in loads]
                if tables in known:
                    del loads[known.index(tables) + 1:]
                else:
                    loads.append((tables, loads[-1][1] if loads else None))
            if loads and ("state", "last_load") in names:
                loads[-1] = loads[-1][0], names["state", "last_load"]
        return loads

    def rollback(self, source_id: int = DATA_SOURCE_ID) -> None:
        """Make the previous load of ``source_id`` live again, after a bad export.

        All its tables and its last-load record go back in one change; other sources stay
        as they are.  Only what the warehouse's folder records is needed, so this works in
        any later session.  Fails, and changes nothing, where no earlier load is left or
        where it lacked one of the tables.
        """
        loads = self._loads(source_id)
        if len(loads) < 2 or loads[-2][0].keys() != loads[-1][0].keys():
            raise LookupError(f"source {source_id} has no earlier load to go back to")
        tables, records = loads[-2]
        states = {}
        if (now := self.read_state("last_load")) is not None:
            before = now.where("false") if records is None else self.spark.read.schema(now.schema).parquet(records)
            states["last_load"] = self.new_folder("state", "last_load")
            (now.where(F.col("data_source_id") != source_id)
             .unionByName(before.where(F.col("data_source_id") == source_id)).write.parquet(states["last_load"]))
        self.publish(tables, source_id, states=states)

    def live_counts(self, tables, source_id: int = DATA_SOURCE_ID) -> DataFrame:
        """``(table_name, data_source_id, live_rows)`` for the given tables."""
        parts = []
        for t in tables:
            if self.exists(self.live(t)):
                df = self.spark.table(self.live(t)).where(F.col("data_source_id") == source_id)
                parts.append(df.groupBy().agg(F.count("*").alias("live_rows"))
                             .select(F.lit(t).alias("table_name"), "live_rows"))
            else:
                parts.append(self.spark.createDataFrame([(t, 0)],
                                                        "table_name string, live_rows bigint"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select("table_name", F.lit(source_id).cast("int").alias("data_source_id"),
                          F.col("live_rows").cast("bigint"))

    # --- tables that arrive with their own schema --------------------------------------

    def landed(self, table: str) -> str:
        return f"{self.database}.landed_{table}"

    def _point_landed(self, table: str, path: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.landed(table)}")
        self.spark.catalog.createTable(self.landed(table), path, "parquet", self.spark.read.parquet(path).schema)

    def load_landed(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace the rows and the schema of each landed table, all in one change.

        Nothing is switched before every table is written, so a load that fails leaves
        them all as they were.
        """
        paths = {name: self.new_folder("landed", name) for name in tables}
        for name, df in tables.items():
            df.write.parquet(paths[name])
        self.switch_landed(paths)

    def switch_landed(self, paths: Mapping[str, str]) -> None:
        """Point landed tables at folders that hold their new rows, all in one change."""
        self.pointers.change({f"landed/{name}": path for name, path in paths.items()})
        for name, path in paths.items():
            self._point_landed(name, path)

    # --- versioned state tables -----------------------------------------------------

    def read_state(self, name: str) -> DataFrame | None:
        full = f"{self.database}.{name}"
        return self.spark.table(full) if self.exists(full) else None

    def write_state(self, name: str, df: DataFrame) -> DataFrame:
        """Write a whole new version of a small state table and switch to it."""
        path = self.new_folder("state", name)
        df.write.parquet(path)
        self._point_state(name, path)
        self.pointers.change({f"state/{name}": path})
        return self.spark.table(f"{self.database}.{name}")

    def _point_state(self, name: str, path: str) -> None:
        full = f"{self.database}.{name}"
        if self.exists(full):
            self.spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
            self.spark.sql(f"REFRESH TABLE {full}")
        else:
            self.spark.sql(f"CREATE TABLE {full} USING parquet LOCATION '{path}'")

    def record_last_load(self, source_id: int, job_id: str | None,
                         completed_at: datetime | None = None) -> DataFrame:
        """Upsert the last-load record of ``source_id``; other sources' rows stay."""
        when = completed_at or datetime.now(timezone.utc).replace(tzinfo=None).replace(microsecond=0)
        new = self.spark.createDataFrame(
            [(source_id, job_id, when)],
            "data_source_id int, job_id string, completed_at timestamp_ntz")
        old = self.read_state("last_load")
        state = new if old is None else old.join(new.select("data_source_id"),
                                                 "data_source_id", "left_anti").unionByName(new)
        return self.write_state("last_load", state)
