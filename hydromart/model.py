"""The data model: snapshot tables with their declared schemas, keys and constraints.

A snapshot arrives as one folder per table.  The loader reads each listed table with
the schema declared here, so a changed column type in an export fails loudly instead
of drifting into the warehouse.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

L, S, D, I, TS = T.LongType(), T.StringType(), T.DoubleType(), T.IntegerType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Declared schemas of the ten domain tables of a snapshot.
SNAPSHOT_SCHEMAS: dict[str, T.StructType] = {
    "time_zone": _schema(("tmzone_uid", L), ("tmzone_cd", S), ("tmzone_name", S),
                         ("utc_offset_minutes", I)),
    "ref_code": _schema(("code_table", S), ("code_uid", L), ("code_value", S),
                        ("description", S), ("origin", S)),
    "characteristic": _schema(("chr_uid", L), ("chr_name", S), ("chr_group", S),
                              ("cas_number", S), ("chr_last_change", TS)),
    "organization": _schema(("org_uid", L), ("org_id", S), ("org_name", S), ("org_type", S),
                            ("org_description", S), ("org_last_change", TS)),
    "monitoring_location": _schema(("mloc_uid", L), ("org_uid", L), ("mloc_id", S),
                                   ("mloc_name", S), ("mltyp_uid", L), ("country_cd", S),
                                   ("st_fips_cd", S), ("cnty_fips_cd", S), ("huc_code", S),
                                   ("latitude", D), ("longitude", D), ("mloc_desc", S),
                                   ("mloc_last_change", TS)),
    "activity": _schema(("act_uid", L), ("org_uid", L), ("mloc_uid", L), ("act_id", S),
                        ("actyp_uid", L), ("acmed_uid", L), ("act_start_time", TS),
                        ("tmzone_uid_start_time", L), ("act_end_time", TS),
                        ("tmzone_uid_end_time", L), ("act_depth", S), ("act_comment", S),
                        ("act_last_change", TS)),
    "sample_result": _schema(("res_uid", L), ("act_uid", L), ("org_uid", L), ("chr_uid", L),
                             ("res_measure", S), ("msunt_uid", L), ("ressta_uid", L),
                             ("res_detect_cond", S), ("sample_fraction", S),
                             ("res_lab_comment", S), ("res_last_change", TS)),
    "result_detect_quant_limit": _schema(("rdqlmt_uid", L), ("res_uid", L), ("dqltyp_uid", L),
                                         ("rdqlmt_measure", S), ("msunt_uid", L)),
    "result_lab_sample_prep": _schema(("rlsprp_uid", L), ("res_uid", L),
                                      ("rlsprp_method_id", S), ("rlsprp_start_time", TS),
                                      ("tmzone_uid_start_time", L), ("rlsprp_end_time", TS),
                                      ("tmzone_uid_end_time", L)),
    "activity_metric": _schema(("actmet_uid", L), ("act_uid", L), ("mettyp_uid", L),
                               ("actmet_value", D), ("actmet_score", D), ("msunt_uid", L),
                               ("actmet_comment", S)),
}

# Feed-side tables: export and run logs, and the files seen on the server and locally.
FEED_SCHEMAS: dict[str, T.StructType] = {
    "log_file": _schema(("log_id", L), ("feed", S), ("log_kind", S), ("log_name", S),
                        ("modified_at", TS), ("body", S)),
    "file_listing": _schema(("feed", S), ("side", S), ("file_name", S), ("size_bytes", L),
                            ("modified_at", TS)),
}

SNAPSHOT_TABLES: tuple[str, ...] = tuple(SNAPSHOT_SCHEMAS)

# Versioned tables: a row is identified by its key and its last-change time.
VERSIONED = {
    "activity": ("act_uid", "act_last_change"),
    "sample_result": ("res_uid", "res_last_change"),
}


@dataclass(frozen=True)
class ForeignKey:
    """A declared child-to-parent reference, checked after staging."""

    name: str
    child: str
    child_key: str
    column: str
    parent: str
    parent_column: str


# The referential constraints restored after a load.
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("activity_station", "activity", "act_uid", "mloc_uid",
               "monitoring_location", "mloc_uid"),
    ForeignKey("metric_activity", "activity_metric", "actmet_uid", "act_uid",
               "activity", "act_uid"),
    ForeignKey("result_activity", "sample_result", "res_uid", "act_uid",
               "activity", "act_uid"),
    ForeignKey("limit_result", "result_detect_quant_limit", "rdqlmt_uid", "res_uid",
               "sample_result", "res_uid"),
    ForeignKey("prep_result", "result_lab_sample_prep", "rlsprp_uid", "res_uid",
               "sample_result", "res_uid"),
)

# Warehouse tables a refresh publishes, in publish order.
WAREHOUSE_TABLES: tuple[str, ...] = (
    "station", "activity", "activity_metric", "result", "detection_limit", "summary", "code",
)

# The data source this job publishes into the shared live tables.
DATA_SOURCE_ID = 3

# Placeholder date used by the source for unknown sampling dates.
PLACEHOLDER_DATE = "1900-01-01"
