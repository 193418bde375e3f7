"""Summary and code tables of the warehouse.

Summaries count activities and results that reach a station, per station, per
organisation and overall; the three levels come from one ``rollup`` over the
per-station rows, so facts are aggregated once, where they are.  Codes list the
distinct codes in use, described from partner data first, then from the snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydromart.functions.measures import state_code
from hydromart.operators.lookups import snapshot_codes, stations


def build_summaries(monitoring_location: DataFrame, activity: DataFrame,
                    sample_result: DataFrame) -> DataFrame:
    """Activity and result counts and first and last sampling date.

    ``activity`` and ``sample_result`` are current versions.  Levels: 'station' (every
    station, zero counts allowed), 'organization' (the station's organisation) and 'all'.
    """
    st = stations(monitoring_location, "org_uid")
    acts = activity.join(st.select("mloc_uid"), "mloc_uid", "left_semi").select(
        "act_uid", "mloc_uid", F.to_date("act_start_time").alias("d"))
    act_stats = acts.groupBy("mloc_uid").agg(F.count("*").alias("activity_count"),
                                             F.min("d").alias("first_date"),
                                             F.max("d").alias("last_date"))
    res_stats = (sample_result.select("act_uid").join(acts.select("act_uid", "mloc_uid"),
                                                      "act_uid")
                 .groupBy("mloc_uid").agg(F.count("*").alias("result_count")))
    per_station = (st.join(act_stats, "mloc_uid", "left").join(res_stats, "mloc_uid", "left")
                   .select("org_uid", "mloc_uid",
                           F.coalesce("activity_count", F.lit(0)).alias("activity_count"),
                           F.coalesce("result_count", F.lit(0)).alias("result_count"),
                           "first_date", "last_date"))
    rolled = per_station.rollup("org_uid", "mloc_uid").agg(
        F.grouping_id().alias("_level"),
        F.sum("activity_count").alias("activity_count"),
        F.sum("result_count").alias("result_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"))
    level = (F.when(F.col("_level") == 0, "station").when(F.col("_level") == 1, "organization")
             .otherwise("all"))
    return rolled.select(level.alias("summary_level"), "org_uid", "mloc_uid",
                         F.col("activity_count").cast("bigint"),
                         F.col("result_count").cast("bigint"), "first_date", "last_date")


def codes_in_use(monitoring_location: DataFrame, activity: DataFrame, sample_result: DataFrame,
                 organization: DataFrame, characteristic: DataFrame,
                 ref_code: DataFrame) -> DataFrame:
    """Distinct ``(code_type, code_value)`` in use, with an organisation-name fallback."""
    loc = monitoring_location
    state = state_code("st_fips_cd")
    orgs = (organization.select("org_uid", "org_id", "org_name")
            .join(loc.select("org_uid").distinct(), "org_uid", "left_semi")
            .where(F.col("org_id").isNotNull())
            .groupBy(F.col("org_id").alias("code_value")).agg(F.min("org_name").alias("_name"))
            .select(F.lit("organization").alias("code_type"), "code_value", "_name"))
    site_types = snapshot_codes(ref_code, "monitoring_location_type", "mltyp_uid", "code_value")
    media = snapshot_codes(ref_code, "activity_media", "acmed_uid", "code_value")
    chars = characteristic.select("chr_uid", F.col("chr_name").alias("code_value"))

    def typed(df: DataFrame, code_type: str) -> DataFrame:
        return (df.where(F.col("code_value").isNotNull()).distinct()
                .select(F.lit(code_type).alias("code_type"), "code_value",
                        F.lit(None).cast("string").alias("_name")))

    parts = [
        orgs,
        typed(loc.select(F.col("country_cd").alias("code_value")), "country"),
        typed(loc.select(state.alias("code_value")), "state"),
        typed(loc.select(F.when(F.col("st_fips_cd").isNotNull() & F.col("cnty_fips_cd").isNotNull(),
                                F.concat(state, F.lit(":"), F.col("cnty_fips_cd")))
                         .alias("code_value")), "county"),
        typed(loc.select("mltyp_uid").distinct().join(site_types, "mltyp_uid").select(
            "code_value"), "monitoring_location_type"),
        typed(activity.select("acmed_uid").distinct().join(media, "acmed_uid").select(
            "code_value"), "activity_media"),
        typed(sample_result.select("chr_uid").distinct().join(chars, "chr_uid").select(
            "code_value"), "characteristic"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def describe_codes(codes: DataFrame, ref_code: DataFrame) -> DataFrame:
    """Complete codes with descriptions: partner first, then snapshot, then a fallback."""
    partner = (ref_code.where(F.col("origin") == "partner")
               .groupBy(F.col("code_table").alias("code_type"), "code_value")
               .agg(F.min(F.trim("description")).alias("_partner"))
               .withColumn("partner_described", F.lit(True)))
    snap = (ref_code.where(F.col("origin") == "snapshot")
            .groupBy(F.col("code_table").alias("code_type"), "code_value")
            .agg(F.min("description").alias("_snapshot")))
    return (codes.join(partner, ["code_type", "code_value"], "left")
            .join(snap, ["code_type", "code_value"], "left")
            .select("code_type", "code_value",
                    F.coalesce("_partner", "_snapshot", "_name", "code_value").alias("description"),
                    F.coalesce("partner_described", F.lit(False)).alias("partner_described")))


def build_codes(monitoring_location: DataFrame, activity: DataFrame, sample_result: DataFrame,
                organization: DataFrame, characteristic: DataFrame,
                ref_code: DataFrame) -> DataFrame:
    """The code lookup table: codes in use with their descriptions."""
    used = codes_in_use(monitoring_location, activity, sample_result, organization,
                        characteristic, ref_code)
    return describe_codes(used, ref_code)
