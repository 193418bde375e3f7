"""Export feeds: completeness, novelty, job id, manifest and landing plan.

Each feed publishes an export log beside its numbered dump pieces.  A feed is loaded
when its log reports success and is newer than the processed marker (a '.ref' file
next to the landed pieces).  The log also names the pieces (the manifest) and ends with
a clock string that becomes the job id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydromart.sources.logs import log_lines

# Success phrase of an export log; a case-sensitive substring test.
SUCCESS_PHRASE = "successfully completed"
# A clock string such as 'Nov 29 05:12:44 2026'; the last one in a log is the job id.
JOB_ID_PATTERN = r"\w+\s\d{1,2}\s\d{2}:\d{2}:\d{2}\s\d{4}"
JOB_TIME_FORMAT = "MMM d HH:mm:ss yyyy"
# Suffix of a dump piece name after the feed name, e.g. 'src01_weekly_07.dmp'.
PIECE_SUFFIX = r"_weekly_\d\d\.dmp"
# Names of local files that belong to any feed's dump set (stale-piece clean-up).
ANY_PIECE_PATTERN = r".*_weekly_\d\d\.dmp"
# Where pieces are fetched from.
DOWNLOAD_BASE = "https://downloads.example.org/exports/"
# Reference time of the freshness report.
DEFAULT_AS_OF = "2026-11-29 02:00:00"


def piece_pattern(feed: Column) -> Column:
    """The per-feed piece regex, with the feed name quoted literally."""
    return F.concat(F.lit(r"\Q"), feed, F.lit(r"\E" + PIECE_SUFFIX))


def export_logs(log_file: DataFrame) -> DataFrame:
    return log_file.where(F.col("log_kind") == "export")


def job_ids(exports: DataFrame) -> DataFrame:
    """``log_id, feed, job_id, job_time``: the last clock string of each log by position."""
    last = F.try_element_at(F.regexp_extract_all("body", F.lit(JOB_ID_PATTERN), 0), F.lit(-1))
    out = exports.select("log_id", "feed", last.alias("job_id"))
    return (out.where(F.col("job_id").isNotNull())
            .withColumn("job_time", F.try_to_timestamp("job_id", F.lit(JOB_TIME_FORMAT))
                        .cast("timestamp_ntz")))


def manifest(exports: DataFrame) -> DataFrame:
    """Distinct pieces each export log names, with the first line that names them."""
    lines = log_lines(exports, ("feed",))
    names = lines.select("feed", "line_no", F.explode(
        F.regexp_extract_all("line", piece_pattern(F.col("feed")), 0)).alias("file_name"))
    return names.groupBy("feed", "file_name").agg(F.min("line_no").alias("first_line_no"))


def markers(file_listing: DataFrame, exports: DataFrame) -> DataFrame:
    """``feed, marked_at``: the local '.ref' marker named like each feed's export log."""
    ref_names = exports.select(
        "feed", F.regexp_replace("log_name", r"\.log$", ".ref").alias("file_name")).distinct()
    local = file_listing.where(F.col("side") == "local").select("feed", "file_name",
                                                                 "modified_at")
    return (local.join(ref_names, ["feed", "file_name"], "left_semi")
            .groupBy("feed").agg(F.max("modified_at").alias("marked_at")))


def detect_new_exports(log_file: DataFrame, file_listing: DataFrame,
                       phrase: str = SUCCESS_PHRASE, marks: DataFrame | None = None) -> DataFrame:
    """Per export log: complete, newer than its marker, the job id and the action.

    Actions: 'error' for an incomplete log or a new one without job id or piece names,
    'skip' for a complete log that is not newer than the marker, else 'load'.
    """
    exports = export_logs(log_file)
    if marks is None:
        marks = markers(file_listing, exports)
    last_clock = F.try_element_at(F.regexp_extract_all("body", F.lit(JOB_ID_PATTERN), 0),
                                  F.lit(-1))
    has_piece = F.size(F.regexp_extract_all("body", piece_pattern(F.col("feed")), 0)) > 0
    complete = F.col("body").contains(phrase)
    out = exports.join(marks, "feed", "left").select(
        "feed", F.col("modified_at").alias("log_modified_at"), "marked_at",
        complete.alias("complete"), last_clock.alias("_clock"), has_piece.alias("_pieces"))
    is_new = F.col("complete") & (F.col("marked_at").isNull()
                                  | (F.col("log_modified_at") > F.col("marked_at")))
    out = out.withColumn("is_new", is_new)
    action = (F.when(~F.col("complete"), "error")
              .when(~F.col("is_new"), "skip")
              .when(F.col("_clock").isNull() | ~F.col("_pieces"), "error")
              .otherwise("load"))
    return out.select("feed", "log_modified_at", "marked_at", "complete", "is_new",
                      F.when(F.col("is_new"), F.col("_clock")).alias("job_id"),
                      action.alias("action"))


def export_freshness(log_file: DataFrame, file_listing: DataFrame,
                     as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per feed: age of the export, marker lag, pieces named and pieces landed."""
    exports = export_logs(log_file)
    marks = markers(file_listing, exports)
    pieces = manifest(exports)
    local = (file_listing.where(F.col("side") == "local").select("feed", "file_name")
             .distinct().withColumn("_landed", F.lit(1)))
    counts = (pieces.join(local, ["feed", "file_name"], "left").groupBy("feed")
              .agg(F.count("*").alias("pieces_named"), F.count("_landed").alias("pieces_landed")))
    hours = 3600 * 1000 * 1000

    def whole_hours(a: Column, b: Column) -> Column:
        return F.floor(F.timestamp_diff("MICROSECOND", a, b) / F.lit(hours)).cast("bigint")

    return (
        exports.select("feed", F.col("modified_at").alias("log_modified_at"))
        .join(marks, "feed", "left").join(counts, "feed", "left")
        .select("feed", "log_modified_at", "marked_at",
                whole_hours(F.col("log_modified_at"),
                            F.lit(as_of).cast("timestamp_ntz")).alias("export_age_hours"),
                whole_hours(F.col("marked_at"), F.col("log_modified_at")).alias("lag_hours"),
                F.coalesce("pieces_named", F.lit(0)).cast("bigint").alias("pieces_named"),
                F.coalesce("pieces_landed", F.lit(0)).cast("bigint").alias("pieces_landed"))
    )


def landing_plan(log_file: DataFrame, file_listing: DataFrame,
                 base_url: str = DOWNLOAD_BASE, marks: DataFrame | None = None) -> DataFrame:
    """Pieces to delete, fetch or report missing for feeds whose export is to be loaded.

    'delete': a local piece of any feed's dump set not in the manifest; 'fetch': a listed
    piece that is missing locally, newer remotely or of another size; 'missing_remote':
    a listed piece the server does not have.  This is a true anti join, so the order of
    names in the log does not matter.
    """
    feeds = detect_new_exports(log_file, file_listing, marks=marks).where(F.col("action") == "load").select(
        "feed")
    exports = export_logs(log_file).join(feeds, "feed", "left_semi")
    listed = manifest(exports).select("feed", "file_name")
    listing = file_listing.join(feeds, "feed", "left_semi").dropDuplicates()

    def side(name: str) -> DataFrame:
        return (listing.where(F.col("side") == name).groupBy("feed", "file_name")
                .agg(F.max("modified_at").alias(f"{name}_at"),
                     F.max("size_bytes").alias(f"{name}_size")))

    local, remote = side("local"), side("remote")
    stale = (local.where(F.col("file_name").rlike(ANY_PIECE_PATTERN))
             .join(listed, ["feed", "file_name"], "left_anti")
             .select("feed", "file_name", F.lit("delete").alias("action")))
    joined = listed.join(remote, ["feed", "file_name"], "left").join(local, ["feed", "file_name"],
                                                                     "left")
    action = (F.when(F.col("remote_at").isNull(), "missing_remote")
              .when(F.col("local_at").isNull()
                    | (F.col("remote_at") > F.col("local_at"))
                    | (F.col("remote_size") != F.col("local_size")), "fetch"))
    needed = joined.select("feed", "file_name", action.alias("action")).where(
        F.col("action").isNotNull())
    plan = stale.unionByName(needed)
    return plan.select("feed", "file_name", "action",
                       F.when(F.col("action") == "fetch",
                              F.concat(F.lit(base_url), F.col("file_name"))).alias("url"))


def marker_state(log_file: DataFrame, file_listing: DataFrame,
                 loaded_feeds: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """Processed markers after a run: loaded feeds move to their export log's time.

    ``before`` is the marker state before the run; by default the local '.ref' files.
    """
    exports = export_logs(log_file)
    if before is None:
        before = markers(file_listing, exports)
    moved = (exports.join(loaded_feeds.select("feed").distinct(), "feed", "left_semi")
             .groupBy("feed").agg(F.max("modified_at").alias("marked_at")))
    kept = before.join(moved.select("feed"), "feed", "left_anti")
    return kept.unionByName(moved)
