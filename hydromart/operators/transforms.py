"""The warehouse transforms: station, activity, activity metric, result, detection limit.

Each transform returns exactly one row per base row (current version for versioned
tables), stamped with the data source id.  Parents and lookups are attached with left
joins, so a dangling or NULL key leaves the row in place with NULL attributes.  Facts
join their parent on its key after both are reduced to current versions; lookups are
small and broadcast by the planner.

Metrics and limits can repeat, and repeats leave once the rows are together by key.  With
``by_key``, for callers that store them in key order, one shuffle serves both: rows are
dealt to partitions by ranges of their key, repeats leave there, and code lists, which stay
small, are broadcast so that the rows stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydromart.functions.measures import decimal_value, state_code
from hydromart.functions.timezones import to_utc
from hydromart.model import DATA_SOURCE_ID
from hydromart.operators.lookups import (characteristics, organizations, snapshot_codes,
                                         stations, zones)
from hydromart.operators.versions import current_activities, current_results


def _source(source_id: int):
    return F.lit(source_id).cast("int").alias("data_source_id")


def _one_per_key(rows: DataFrame, key: str, parents: DataFrame, parent_key: str, by_key: bool) -> DataFrame:
    """Rows that have a key, one for each, with what their parents add."""
    rows = rows.where(F.col(key).isNotNull())
    if by_key:
        return rows.join(parents, parent_key, "left").repartitionByRange(key).dropDuplicates([key])
    return rows.dropDuplicates([key]).join(parents, parent_key, "left")


def build_station(monitoring_location: DataFrame, organization: DataFrame, ref_code: DataFrame,
                  source_id: int = DATA_SOURCE_ID) -> DataFrame:
    """One row per monitoring location with organisation, site type and geography."""
    loc = monitoring_location.where(F.col("mloc_uid").isNotNull()).dropDuplicates(["mloc_uid"])
    org = organizations(organization, "org_id", "org_name")
    site_type = snapshot_codes(ref_code, "monitoring_location_type", "mltyp_uid", "site_type")
    return (
        loc.join(org, "org_uid", "left")
        .join(site_type, "mltyp_uid", "left")
        .select("mloc_uid", _source(source_id), F.col("mloc_id").alias("site_id"), "org_uid",
                "org_id", "org_name", "site_type", "country_cd",
                state_code("st_fips_cd").alias("state_cd"), "cnty_fips_cd", "huc_code",
                "latitude", "longitude")
    )


def build_activity(activity: DataFrame, monitoring_location: DataFrame, ref_code: DataFrame,
                   time_zone: DataFrame, source_id: int = DATA_SOURCE_ID,
                   current: bool = False) -> DataFrame:
    """One row per current activity with station, type, media and local and UTC start."""
    act = activity if current else current_activities(activity)
    site = stations(monitoring_location, "mloc_id").withColumnRenamed("mloc_id", "site_id")
    types = snapshot_codes(ref_code, "activity_type", "actyp_uid", "activity_type")
    media = snapshot_codes(ref_code, "activity_media", "acmed_uid", "media")
    tz = zones(time_zone, "tmzone_uid_start_time", "start_zone", "_offset")
    return (
        act.join(site, "mloc_uid", "left")
        .join(types, "actyp_uid", "left")
        .join(media, "acmed_uid", "left")
        .join(tz, "tmzone_uid_start_time", "left")
        .select("act_uid", _source(source_id), "act_id", "org_uid", "mloc_uid", "site_id",
                "activity_type", "media", F.col("act_start_time").alias("start_local"),
                "start_zone", to_utc("act_start_time", "_offset").alias("start_utc"))
    )


def _activity_sites(activity: DataFrame, monitoring_location: DataFrame,
                    current: bool) -> DataFrame:
    act = activity if current else current_activities(activity)
    site = stations(monitoring_location, "mloc_id").withColumnRenamed("mloc_id", "site_id")
    return act.select("act_uid", "act_id", "mloc_uid").join(site, "mloc_uid", "left").drop(
        "mloc_uid")


def build_activity_metric(activity_metric: DataFrame, activity: DataFrame,
                          monitoring_location: DataFrame, ref_code: DataFrame,
                          source_id: int = DATA_SOURCE_ID, current: bool = False,
                          by_key: bool = False) -> DataFrame:
    """One row per metric with its activity, station, metric type and unit."""
    acts = _activity_sites(activity, monitoring_location, current)
    mtype = snapshot_codes(ref_code, "metric_type", "mettyp_uid", "metric_type")
    unit = snapshot_codes(ref_code, "measurement_unit", "msunt_uid", "unit")
    return (
        _one_per_key(activity_metric, "actmet_uid", acts, "act_uid", by_key)
        .join(F.broadcast(mtype) if by_key else mtype, "mettyp_uid", "left")
        .join(F.broadcast(unit) if by_key else unit, "msunt_uid", "left")
        .select("actmet_uid", _source(source_id), "act_uid", "act_id", "site_id", "metric_type",
                "actmet_value", "actmet_score", "unit")
    )


def build_result(sample_result: DataFrame, activity: DataFrame, monitoring_location: DataFrame,
                 characteristic: DataFrame, ref_code: DataFrame,
                 source_id: int = DATA_SOURCE_ID, current: bool = False) -> DataFrame:
    """One row per current result with activity, characteristic, unit, status and value."""
    res = sample_result if current else current_results(sample_result)
    acts = _activity_sites(activity, monitoring_location, current)
    chars = characteristics(characteristic, "chr_name").withColumnRenamed("chr_name",
                                                                           "characteristic")
    unit = snapshot_codes(ref_code, "measurement_unit", "msunt_uid", "unit")
    status = snapshot_codes(ref_code, "result_status", "ressta_uid", "status")
    return (
        res.join(acts, "act_uid", "left")
        .join(chars, "chr_uid", "left")
        .join(unit, "msunt_uid", "left")
        .join(status, "ressta_uid", "left")
        .select("res_uid", _source(source_id), "act_uid", "act_id", "site_id", "org_uid",
                "characteristic", "unit", "status", F.col("res_measure").alias("measure_text"),
                decimal_value("res_measure").alias("measure_value"), "res_last_change")
    )


def build_detection_limit(result_detect_quant_limit: DataFrame, sample_result: DataFrame,
                          ref_code: DataFrame, source_id: int = DATA_SOURCE_ID,
                          current: bool = False, by_key: bool = False) -> DataFrame:
    """One row per detection or quantitation limit with result, type, value and unit."""
    res = (sample_result if current else current_results(sample_result)).select(
        "res_uid", "act_uid")
    ltype = snapshot_codes(ref_code, "detection_quant_limit_type", "dqltyp_uid", "limit_type")
    unit = snapshot_codes(ref_code, "measurement_unit", "msunt_uid", "unit")
    return (
        _one_per_key(result_detect_quant_limit, "rdqlmt_uid", res, "res_uid", by_key)
        .join(F.broadcast(ltype) if by_key else ltype, "dqltyp_uid", "left")
        .join(F.broadcast(unit) if by_key else unit, "msunt_uid", "left")
        .select("rdqlmt_uid", _source(source_id), "res_uid", "act_uid", "limit_type",
                F.col("rdqlmt_measure").alias("limit_text"),
                decimal_value("rdqlmt_measure").alias("limit_value"), "unit")
    )


def result_lab_prep_zones(sample_result: DataFrame, result_lab_sample_prep: DataFrame,
                          time_zone: DataFrame) -> DataFrame:
    """Every result with its lab preparations and the zone codes of their start and end.

    A result without preparation keeps one row with NULL preparation columns; one with
    k preparations gives k rows.  The zone table joins twice, once per role.
    """
    res = sample_result.select("res_uid").where(F.col("res_uid").isNotNull()).distinct()
    prep = result_lab_sample_prep.select("res_uid", "rlsprp_uid", "rlsprp_start_time",
                                         "tmzone_uid_start_time", "rlsprp_end_time",
                                         "tmzone_uid_end_time")
    start = zones(time_zone, "tmzone_uid_start_time", "start_zone")
    end = zones(time_zone, "tmzone_uid_end_time", "end_zone")
    return (
        res.join(prep, "res_uid", "left")
        .join(start, "tmzone_uid_start_time", "left")
        .join(end, "tmzone_uid_end_time", "left")
        .select("res_uid", "rlsprp_uid", "rlsprp_start_time", "start_zone", "rlsprp_end_time",
                "end_zone")
    )
