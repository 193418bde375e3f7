"""Landing folders: listing the files there, and copying pieces into them.

Listing uses Spark's ``binaryFile`` source with only its metadata columns selected, so
no file content is read; every file becomes a row of name, size and modification time.
Copying runs as a Spark job over the landing plan: the plan is spread over ``parallel``
tasks and each task copies its files, writing to a temporary name, setting the source's
modification time and renaming, so a retried task never leaves a half-written piece.
"""

from __future__ import annotations

import os
import shutil
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Landing concurrency: how many files are copied at the same time.
DEFAULT_PARALLEL = 12


def list_files(spark: SparkSession, folder: str, name_pattern: str | None = None) -> DataFrame:
    """``file_name, size_bytes, modified_at`` of the files directly in ``folder``.

    ``name_pattern`` is an unanchored regular expression on the file name.  Note that the
    file source skips empty files and names starting with '_' or '.'.
    """
    files = (spark.read.format("binaryFile").load(folder)
             .select(F.element_at(F.split("path", "/"), -1).alias("file_name"),
                     F.col("length").alias("size_bytes"),
                     F.col("modificationTime").cast("timestamp_ntz").alias("modified_at")))
    if name_pattern:
        files = files.where(F.col("file_name").rlike(name_pattern))
    return files


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _copy_batch(source_root: str, dest_root: str):
    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            status = []
            for name in pdf["file_name"]:
                src = os.path.join(_local(source_root), name)
                dst = os.path.join(_local(dest_root), name)
                tmp = f"{dst}.{uuid.uuid4().hex[:8]}.part"
                try:
                    shutil.copyfile(src, tmp)
                    st = os.stat(src)
                    os.utime(tmp, (st.st_atime, st.st_mtime))
                    os.replace(tmp, dst)
                    status.append(("copied", int(st.st_size), None))
                except OSError as err:
                    if os.path.exists(tmp):
                        os.remove(tmp)
                    status.append(("failed", None, str(err)))
            yield pdf.assign(status=[s for s, _, _ in status],
                             size_bytes=[b for _, b, _ in status],
                             error=[e for _, _, e in status])
    return copy


def sync_files(plan: DataFrame, source_root: str, dest_root: str,
               parallel: int = DEFAULT_PARALLEL) -> DataFrame:
    """Copy the plan's 'fetch' rows from ``source_root`` into ``dest_root``.

    Returns ``feed, file_name, status, size_bytes, error`` per copied file.  Files
    marked for deletion are only reported by the plan; this never removes anything
    except its own temporary file after a failed copy.
    """
    fetch = plan.where(F.col("action") == "fetch").select("feed", "file_name")
    schema = "feed string, file_name string, status string, size_bytes long, error string"
    return fetch.repartition(parallel).mapInPandas(_copy_batch(source_root, dest_root), schema)
