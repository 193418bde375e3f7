"""Reports over current results, activities and stations.

All reports start from current versions (one row per key) and attach parents with
joins on their keys.  Aggregations are written so that Spark combines partial results
before the shuffle; where a count of distinct values is needed, rows are first reduced
to the distinct combination, so the second aggregation works on the small set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydromart.functions.measures import (censor_qualifier, censored_value, decimal_value,
                                          state_code, strip_space)
from hydromart.functions.timezones import to_utc
from hydromart.model import PLACEHOLDER_DATE
from hydromart.operators.lookups import (characteristics, snapshot_codes, snapshot_uids_named,
                                         stations, zones)
from hydromart.operators.stats import exact_median, median_and_mad
from hydromart.operators.versions import latest_versions

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def with_value(results: DataFrame) -> DataFrame:
    return results.withColumn("value", decimal_value("res_measure"))


def result_activity_station(results: DataFrame, activities: DataFrame,
                            monitoring_location: DataFrame | None = None,
                            station_cols: tuple[str, ...] = ()) -> DataFrame:
    """Results joined to their current activity; optionally only those at a known station."""
    acts = activities.select("act_uid", "mloc_uid", "act_start_time")
    out = results.join(acts, "act_uid")
    if monitoring_location is not None:
        st = stations(monitoring_location, *station_cols)
        out = out.join(st, "mloc_uid")
    return out


# --- result versions and measures ----------------------------------------------------

def parse_measures(results: DataFrame, *keep: str) -> DataFrame:
    """Split raw measures into value, censoring qualifier and kind; columns in ``keep`` stay beside them."""
    t = strip_space("res_measure")
    number = decimal_value("res_measure")
    censored = censored_value("res_measure")
    kind = (F.when(number.isNotNull(), "number")
            .when(censored.isNotNull(), "censored")
            .when((F.lower(t) == "nd") | (F.col("res_measure").isNull()
                                          & (F.col("res_detect_cond") == "Not Detected")),
                  "nondetect")
            .when(F.col("res_measure").isNull() | (t == ""), "missing")
            .otherwise("unparsed"))
    return results.select("res_uid", "res_measure", F.coalesce(number, censored).alias("value"),
                          censor_qualifier("res_measure").alias("qualifier"), kind.alias("kind"), *keep)


def status_transitions(sample_result: DataFrame, ref_code: DataFrame) -> DataFrame:
    """Counts of status changes between consecutive versions of each result."""
    versions = sample_result.dropDuplicates(["res_uid", "res_last_change"])
    w = Window.partitionBy("res_uid").orderBy("res_last_change")
    pairs = versions.select(
        "res_uid", F.lag("ressta_uid").over(w).alias("_from"), F.col("ressta_uid").alias("_to"),
        F.lag("res_measure").over(w).alias("_m0"), F.col("res_measure").alias("_m1"),
        F.lag("res_last_change").over(w).alias("_prev"))
    pairs = pairs.where(F.col("_prev").isNotNull())
    names = snapshot_codes(ref_code, "result_status", "_uid", "_name")

    def named(col: str, alias: str) -> DataFrame:
        return names.select(F.col("_uid").alias(col), F.col("_name").alias(alias))

    pairs = (pairs.join(named("_from", "_from_name"), "_from", "left")
             .join(named("_to", "_to_name"), "_to", "left"))
    from_status = F.coalesce("_from_name", F.col("_from").cast("string"))
    to_status = F.coalesce("_to_name", F.col("_to").cast("string"))
    per_result = pairs.groupBy(from_status.alias("from_status"), to_status.alias("to_status"),
                               "res_uid").agg(
        F.count("*").alias("_t"),
        F.count_if(~F.col("_m0").eqNullSafe(F.col("_m1"))).alias("_c"))
    return per_result.groupBy("from_status", "to_status").agg(
        F.sum("_t").cast("bigint").alias("transitions"),
        F.count("*").cast("bigint").alias("results"),
        F.sum("_c").cast("bigint").alias("measure_changed"))


def snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Results of a new snapshot against an earlier one: added, changed or unchanged.

    Both inputs are landed result rows (versions and repeats allowed); each is reduced
    to its current versions on the compared columns only, then one left join on
    ``res_uid`` (both sides hash-partitioned on it by the reduction) classifies them.
    """
    cols = ["res_last_change", "res_measure", "ressta_uid"]
    o = latest_versions(old.select("res_uid", *cols), "res_uid", "res_last_change")
    n = latest_versions(new.select("res_uid", *cols), "res_uid", "res_last_change")
    both = n.alias("n").join(o.alias("o"), "res_uid", "left")
    added = F.col("o.res_last_change").isNull()
    change = (F.when(added, "added")
              .when(F.col("o.res_last_change") != F.col("n.res_last_change"), "changed")
              .otherwise("unchanged"))
    return both.select(
        "res_uid", change.alias("change"),
        F.when(~added, ~F.col("o.res_measure").eqNullSafe(F.col("n.res_measure")))
        .alias("measure_changed"),
        F.when(~added, ~F.col("o.ressta_uid").eqNullSafe(F.col("n.ressta_uid")))
        .alias("status_changed"))


def quarantine_reasons(results: DataFrame, activity: DataFrame, characteristic: DataFrame,
                       ref_code: DataFrame) -> DataFrame:
    """Current results with the array of checks they fail (empty when they pass)."""
    acts = activity.select("act_uid").distinct().withColumn("_act", F.lit(True))
    chars = characteristic.select("chr_uid").distinct().withColumn("_chr", F.lit(True))
    units = snapshot_codes(ref_code, "measurement_unit", "msunt_uid", "_unit")
    value = decimal_value("res_measure")
    t = strip_space("res_measure")
    checks = [
        ("unknown_activity", F.col("_act").isNull()),
        ("unknown_characteristic", F.col("_chr").isNull()),
        ("unknown_unit", F.col("msunt_uid").isNotNull() & F.col("_unit").isNull()),
        ("missing_unit", value.isNotNull() & F.col("msunt_uid").isNull()),
        ("unparsed_measure", F.col("res_measure").isNotNull() & (t != "") & value.isNull()
         & censored_value("res_measure").isNull()),
    ]
    joined = (results.join(acts, "act_uid", "left").join(chars, "chr_uid", "left")
              .join(units, "msunt_uid", "left"))
    reasons = F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in checks]),
                       lambda x: x.isNotNull())
    return joined.select(*results.columns, reasons.alias("reasons"))


# --- places and times ------------------------------------------------------------------

US_LIKE = ["US", "CA", "MX"]


def coordinate_flags(monitoring_location: DataFrame) -> DataFrame:
    """Stations with missing, zero, out-of-range, swapped or sign-flipped coordinates."""
    loc = monitoring_location.where(F.col("mloc_uid").isNotNull()).dropDuplicates(["mloc_uid"])
    lat, lon = F.col("latitude"), F.col("longitude")
    country = F.upper(F.trim("country_cd")).isin(US_LIKE)
    flag = (F.when(lat.isNull() | lon.isNull(), "missing")
            .when((lat == 0) & (lon == 0), "zero")
            .when((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180), "out_of_range")
            .when(country & (lat < 0) & (lon > 0), "swapped")
            .when(country & (lat >= 0) & (lon > 0), "positive_longitude"))
    return (loc.select("mloc_uid", F.col("mloc_id").alias("site_id"), "latitude", "longitude",
                       flag.alias("flag")).where(F.col("flag").isNotNull()))


def site_results(results: DataFrame, activities: DataFrame, monitoring_location: DataFrame,
                 characteristic: DataFrame, state_cd: str = "06", chr_name: str = "pH",
                 date_from: str = "2010-01-01", date_to: str = "2019-12-31") -> DataFrame:
    """Current numeric results of one characteristic in one state and period."""
    chars = characteristic.where(F.col("chr_name") == chr_name).select("chr_uid").distinct()
    sites = (stations(monitoring_location, "mloc_id", "st_fips_cd", "latitude", "longitude")
             .where(state_code("st_fips_cd") == state_cd))
    acts = activities.where(F.to_date("act_start_time").between(date_from, date_to)).select(
        "act_uid", "mloc_uid", "act_start_time")
    res = with_value(results).where(F.col("value").isNotNull()).join(chars, "chr_uid",
                                                                      "left_semi")
    return (res.join(acts, "act_uid").join(sites, "mloc_uid")
            .select("res_uid", F.col("mloc_id").alias("site_id"), "latitude", "longitude",
                    "act_start_time", "value", "msunt_uid"))


def monthly_state_means(results: DataFrame, activities: DataFrame,
                        monitoring_location: DataFrame) -> DataFrame:
    res = with_value(results).where(F.col("value").isNotNull() & F.col("msunt_uid").isNotNull())
    joined = result_activity_station(res, activities, monitoring_location, ("st_fips_cd",))
    joined = joined.where(F.col("st_fips_cd").isNotNull())
    keys = ["state_cd", "chr_uid", "msunt_uid"]
    monthly = joined.groupBy(state_code("st_fips_cd").alias("state_cd"), "chr_uid", "msunt_uid",
                             F.trunc(F.to_date("act_start_time"), "month").alias("month")).agg(
        F.count("*").alias("n"), F.avg("value").alias("mean_value"))
    w = Window.partitionBy(*keys).orderBy("month")
    return monthly.select(*keys, "month", "n", "mean_value",
                          F.lag("mean_value").over(w).alias("prev_mean")).withColumn(
        "change", F.col("mean_value") - F.col("prev_mean"))


def duplicate_activities(activities: DataFrame) -> DataFrame:
    keys = ["mloc_uid", "act_start_time", "actyp_uid", "acmed_uid"]
    return (activities.where(F.col("mloc_uid").isNotNull()).groupBy(*keys)
            .agg(F.count("*").alias("n"), F.min("act_uid").alias("keep_uid"),
                 F.sort_array(F.collect_list("act_uid")).alias("act_uids"))
            .where(F.col("n") >= 2).select(*keys, "n", "keep_uid", "act_uids"))


def late_changes(activity: DataFrame, sample_result: DataFrame, activities: DataFrame,
                 late_days: int = 365) -> DataFrame:
    """Rows changed more than ``late_days`` after sampling, per kind, organisation, year."""
    act_rows = activity.dropDuplicates(["act_uid", "act_last_change"]).select(
        F.lit("activity").alias("kind"), "org_uid", F.col("act_last_change").alias("changed"),
        "act_start_time")
    res_rows = (sample_result.dropDuplicates(["res_uid", "res_last_change"])
                .select("act_uid", "org_uid", "res_last_change")
                .join(activities.select("act_uid", "act_start_time"), "act_uid")
                .select(F.lit("result").alias("kind"), "org_uid",
                        F.col("res_last_change").alias("changed"), "act_start_time"))
    rows = act_rows.unionByName(res_rows)
    late = F.timestamp_diff("MICROSECOND", "act_start_time", "changed")
    return (rows.withColumn("_late", late)
            .where(F.col("_late") > F.lit(late_days) * MICROS_PER_DAY)
            .groupBy("kind", "org_uid", F.year("changed").alias("change_year"))
            .agg(F.count("*").alias("late_rows"),
                 F.max(F.floor(F.col("_late") / MICROS_PER_DAY)).cast("bigint")
                 .alias("max_days_late")))


def holding_time_violations(result_lab_sample_prep: DataFrame, results: DataFrame,
                            activities: DataFrame, time_zone: DataFrame,
                            max_hours: int = 48) -> DataFrame:
    """Preparations started more than ``max_hours`` after sampling, both times in UTC."""
    act_tz = zones(time_zone, "tmzone_uid_start_time", offset_col="_act_off")
    prep_tz = zones(time_zone, "tmzone_uid_start_time", offset_col="_prep_off")
    acts = (activities.select("act_uid", "act_start_time", "tmzone_uid_start_time")
            .join(act_tz, "tmzone_uid_start_time")
            .select("act_uid", to_utc("act_start_time", "_act_off").alias("sampled_utc")))
    res = results.select("res_uid", "act_uid").join(acts, "act_uid")
    preps = (result_lab_sample_prep.select("rlsprp_uid", "res_uid", "rlsprp_start_time",
                                           "tmzone_uid_start_time")
             .join(prep_tz, "tmzone_uid_start_time")
             .select("rlsprp_uid", "res_uid",
                     to_utc("rlsprp_start_time", "_prep_off").alias("prep_utc")))
    held = F.timestamp_diff("MICROSECOND", "sampled_utc", "prep_utc")
    return (preps.join(res, "res_uid")
            .where(held > F.lit(max_hours) * MICROS_PER_HOUR)
            .select("rlsprp_uid", "res_uid", "act_uid", "sampled_utc", "prep_utc",
                    (held / F.lit(float(MICROS_PER_HOUR))).alias("hours_held")))


def lab_prep_durations(result_lab_sample_prep: DataFrame, time_zone: DataFrame) -> DataFrame:
    start = zones(time_zone, "tmzone_uid_start_time", offset_col="_s")
    end = zones(time_zone, "tmzone_uid_end_time", offset_col="_e")
    p = (result_lab_sample_prep.join(start, "tmzone_uid_start_time", "left")
         .join(end, "tmzone_uid_end_time", "left"))
    used = F.col("rlsprp_end_time").isNotNull() & F.col("_s").isNotNull() & F.col("_e").isNotNull()
    minutes = F.when(used, F.timestamp_diff("MICROSECOND", to_utc("rlsprp_start_time", "_s"),
                                            to_utc("rlsprp_end_time", "_e")) / 60_000_000.0)
    return (p.select("rlsprp_method_id", used.alias("_used"), minutes.alias("_min"))
            .groupBy("rlsprp_method_id").agg(
                F.count_if("_used").alias("preps"),
                F.count_if(F.col("_min") < 0).alias("negative"),
                F.min("_min").alias("min_minutes"), F.max("_min").alias("max_minutes"),
                F.avg("_min").alias("mean_minutes"),
                F.count_if(~F.col("_used")).alias("skipped")))


def nondetects_with_limits(results: DataFrame, result_detect_quant_limit: DataFrame,
                           ref_code: DataFrame) -> DataFrame:
    t = strip_space("res_measure")
    below = ((F.col("res_detect_cond") == "Not Detected") | (F.upper(t) == "ND")
             | t.startswith("<"))
    nd = results.where(below).select("res_uid", "chr_uid", "res_measure")
    det_types = snapshot_uids_named(ref_code, "detection_quant_limit_type",
                                    ["Method Detection Level", "Lower Reporting Limit"])
    det_types = det_types.withColumnRenamed("code_uid", "dqltyp_uid").withColumn("_det",
                                                                                 F.lit(True))
    lim = (result_detect_quant_limit.join(nd.select("res_uid"), "res_uid", "left_semi")
           .join(det_types, "dqltyp_uid", "left")
           .groupBy("res_uid").agg(
               F.count("*").alias("limit_count"),
               F.min(F.when(F.col("_det"), decimal_value("rdqlmt_measure"))).alias("limit_value")))
    after_lt = F.when(t.startswith("<"), decimal_value(F.substring(t, 2, 1 << 30)))
    return (nd.join(lim, "res_uid", "left")
            .select("res_uid", "chr_uid",
                    F.coalesce("limit_count", F.lit(0)).cast("bigint").alias("limit_count"),
                    "limit_value", F.coalesce(after_lt, F.col("limit_value")).alias("censor_value")))


def period_of_record(results: DataFrame, activities: DataFrame,
                     monitoring_location: DataFrame) -> DataFrame:
    joined = result_activity_station(results, activities, monitoring_location)
    dated = joined.select("mloc_uid", "chr_uid", F.to_date("act_start_time").alias("d")).where(
        F.col("d") != F.lit(PLACEHOLDER_DATE).cast("date"))
    per_day = dated.groupBy("mloc_uid", "chr_uid", "d").agg(F.count("*").alias("n"))
    return per_day.groupBy("mloc_uid", "chr_uid").agg(
        F.min("d").alias("first_date"), F.max("d").alias("last_date"),
        F.count("*").alias("sample_days"),
        F.size(F.collect_set(F.year("d"))).cast("int").alias("years"),
        F.sum("n").cast("bigint").alias("results"))


def unit_mix(results: DataFrame, characteristic: DataFrame, ref_code: DataFrame) -> DataFrame:
    counts = results.groupBy("chr_uid", "msunt_uid").agg(F.count("*").alias("results"))
    per_chr = Window.partitionBy("chr_uid")
    ranked = Window.partitionBy("chr_uid").orderBy(F.desc("results"),
                                                   F.asc_nulls_last("msunt_uid"))
    mixed = counts.select("*", F.count("*").over(per_chr).alias("_units"),
                          F.sum("results").over(per_chr).alias("_all"),
                          (F.row_number().over(ranked) == 1).alias("is_main"))
    units = snapshot_codes(ref_code, "measurement_unit", "msunt_uid", "unit")
    names = characteristics(characteristic, "chr_name")
    return (mixed.where(F.col("_units") >= 2).join(names, "chr_uid", "left")
            .join(units, "msunt_uid", "left")
            .select("chr_uid", "chr_name", "msunt_uid", "unit", "results",
                    (F.col("results") / F.col("_all")).alias("share"), "is_main"))


def detection_limit_summary(result_detect_quant_limit: DataFrame, results: DataFrame) -> DataFrame:
    keys = ["chr_uid", "dqltyp_uid", "msunt_uid"]
    lim = (result_detect_quant_limit.join(results.select("res_uid", "chr_uid"), "res_uid")
           .withColumn("limit_value", decimal_value("rdqlmt_measure")))
    agg = lim.groupBy(*keys).agg(F.count("*").alias("limits"),
                                 F.count("limit_value").alias("numeric"),
                                 F.min("limit_value").alias("min_limit"),
                                 F.max("limit_value").alias("max_limit"))
    med = exact_median(lim, keys, "limit_value", "median_limit")
    return agg.join(med, [agg[k].eqNullSafe(med[k]) for k in keys], "left").select(
        *[agg[k] for k in keys], "limits", "numeric", "min_limit", "max_limit", "median_limit")


def metric_summary(activity_metric: DataFrame, activities: DataFrame,
                   monitoring_location: DataFrame) -> DataFrame:
    acts = activities.select("act_uid", "mloc_uid", F.year("act_start_time").alias("year")).join(
        stations(monitoring_location), "mloc_uid", "left_semi")
    return (activity_metric.join(acts, "act_uid").groupBy("mettyp_uid", "mloc_uid", "year")
            .agg(F.count("*").alias("metrics"), F.count("actmet_value").alias("valued"),
                 F.avg("actmet_value").alias("mean_value"),
                 F.max("actmet_value").alias("max_value"),
                 F.avg("actmet_score").alias("mean_score")))


def station_characteristic_stats(results: DataFrame, activities: DataFrame,
                                 monitoring_location: DataFrame) -> DataFrame:
    keys = ["mloc_uid", "chr_uid", "msunt_uid"]
    res = with_value(results).where(F.col("value").isNotNull() & F.col("msunt_uid").isNotNull())
    pts = result_activity_station(res, activities, monitoring_location).withColumn(
        "d", F.to_date("act_start_time"))
    agg = pts.groupBy(*keys).agg(F.count("*").alias("n"), F.min("value").alias("min_value"),
                                 F.max("value").alias("max_value"),
                                 F.avg("value").alias("mean_value"),
                                 F.min("d").alias("first_date"), F.max("d").alias("last_date"))
    med = exact_median(pts, keys, "value", "median_value")
    return agg.join(med, keys).select(*keys, "n", "min_value", "max_value", "mean_value",
                                      "median_value", "first_date", "last_date")


def state_year_rollup(results: DataFrame, activities: DataFrame,
                      monitoring_location: DataFrame, characteristic: DataFrame) -> DataFrame:
    st = stations(monitoring_location, "st_fips_cd")
    groups = characteristics(characteristic, "chr_group")
    rows = (results.select("act_uid", "chr_uid")
            .join(activities.select("act_uid", "mloc_uid", "act_start_time"), "act_uid")
            .join(st, "mloc_uid", "left").join(groups, "chr_uid", "left")
            .select(state_code("st_fips_cd").alias("state_cd"), "chr_group",
                    F.year("act_start_time").alias("year"), "mloc_uid"))
    reduced = rows.groupBy("state_cd", "chr_group", "year", "mloc_uid").agg(
        F.count("*").alias("n"))
    detail = reduced.groupBy("state_cd", "chr_group", "year").agg(
        F.lit(0).alias("level"), F.sum("n").alias("result_count"),
        F.count("mloc_uid").alias("station_count"))
    per_state = (reduced.groupBy("state_cd", "mloc_uid").agg(F.sum("n").alias("n"))
                 .groupBy("state_cd").agg(F.lit(1).alias("level"), F.sum("n").alias("result_count"),
                                          F.count("mloc_uid").alias("station_count"))
                 .select("state_cd", F.lit(None).cast("string").alias("chr_group"),
                         F.lit(None).cast("int").alias("year"), "level", "result_count",
                         "station_count"))
    total = (reduced.groupBy("mloc_uid").agg(F.sum("n").alias("n"))
             .agg(F.lit(2).alias("level"), F.sum("n").alias("result_count"),
                  F.count("mloc_uid").alias("station_count"))
             .select(F.lit(None).cast("string").alias("state_cd"),
                     F.lit(None).cast("string").alias("chr_group"),
                     F.lit(None).cast("int").alias("year"), "level", "result_count",
                     "station_count"))
    out = detail.unionByName(per_state).unionByName(total)
    return out.select("state_cd", "chr_group", "year", F.col("level").cast("int"),
                      F.coalesce("result_count", F.lit(0)).cast("bigint").alias("result_count"),
                      F.col("station_count").cast("bigint"))


def org_year_summary(activities: DataFrame, results: DataFrame, organization: DataFrame,
                     ref_code: DataFrame) -> DataFrame:
    rejected = snapshot_uids_named(ref_code, "result_status", ["Rejected"]).select(
        F.col("code_uid").alias("ressta_uid"), F.lit(True).alias("_rej"))
    per_act = (results.select("act_uid", "ressta_uid").join(rejected, "ressta_uid", "left")
               .groupBy("act_uid").agg(F.count("*").alias("_r"), F.count("_rej").alias("_x")))
    acts = (activities.select("act_uid", "org_uid", "mloc_uid",
                              F.year("act_start_time").alias("year"))
            .join(per_act, "act_uid", "left"))
    agg = acts.groupBy("org_uid", "year").agg(
        F.count_distinct("mloc_uid").alias("stations"), F.count("*").alias("activities"),
        F.coalesce(F.sum("_r"), F.lit(0)).alias("results"),
        F.coalesce(F.sum("_x"), F.lit(0)).alias("_rejected"))
    orgs = (organization.where(F.col("org_uid").isNotNull()).groupBy("org_uid")
            .agg(F.min("org_id").alias("org_id")))
    return agg.join(orgs, "org_uid", "left").select(
        "org_uid", "org_id", "year", F.col("stations").cast("bigint"),
        F.col("activities").cast("bigint"), F.col("results").cast("bigint"),
        F.when(F.col("results") > 0, F.col("_rejected") / F.col("results")).alias(
            "rejected_share"))


CORE_CHARACTERISTICS = (
    # (output column, characteristic name) of the five core field measurements.
    ("ph", "pH"),
    ("temperature", "Temperature, water"),
    ("dissolved_oxygen", "Dissolved oxygen (DO)"),
    ("conductance", "Specific conductance"),
    ("turbidity", "Turbidity"),
)


def wide_activity_results(results: DataFrame, activities: DataFrame,
                          characteristic: DataFrame) -> DataFrame:
    names = [n for _, n in CORE_CHARACTERISTICS]
    chars = characteristic.where(F.col("chr_name").isin(names)).select("chr_uid", "chr_name")
    res = with_value(results).join(chars, "chr_uid")
    wide = res.groupBy("act_uid").agg(*[
        F.avg(F.when(F.col("chr_name") == n, F.col("value"))).alias(col)
        for col, n in CORE_CHARACTERISTICS])
    return (wide.join(activities.select("act_uid", "mloc_uid", "act_start_time"), "act_uid")
            .select("act_uid", "mloc_uid", "act_start_time",
                    *[c for c, _ in CORE_CHARACTERISTICS]))


def watershed_rollup(monitoring_location: DataFrame, activities: DataFrame,
                     results: DataFrame) -> DataFrame:
    st = (stations(monitoring_location, "huc_code")
          .where(F.col("huc_code").rlike(r"^([0-9]{8}|[0-9]{12})$")))
    per_station = (results.select("act_uid").join(activities.select("act_uid", "mloc_uid"),
                                                  "act_uid")
                   .groupBy("mloc_uid").agg(F.count("*").alias("_n")))
    levels = (st.join(per_station, "mloc_uid", "left")
              .select("mloc_uid", "huc_code", F.coalesce("_n", F.lit(0)).alias("_n"),
                      F.explode(F.array(*[F.lit(d) for d in (2, 4, 6, 8)])).alias("digits")))
    return (levels.groupBy("digits", F.col("huc_code").substr(F.lit(1), F.col("digits"))
                           .alias("unit"))
            .agg(F.count("*").cast("bigint").alias("stations"),
                 F.sum("_n").cast("bigint").alias("results"))
            .select(F.col("digits").cast("int"), "unit", "stations", "results"))


TERM_PATTERN = r"[\p{L}\p{Nd}]+"


def comment_terms(results: DataFrame) -> DataFrame:
    """Words of lab comments: results holding each term, and all its occurrences."""
    # words are sorted within each comment, so its first use of a term shows without a shuffle
    words = results.select(F.sort_array(F.regexp_extract_all(
        F.lower("res_lab_comment"), F.lit(TERM_PATTERN), 0)).alias("words"))
    used = words.select(F.explode(F.transform("words", lambda w, i: F.struct(
        w.alias("term"), ((i == 0) | (F.get("words", i - 1) != w)).alias("first")))).alias("w"))
    return used.groupBy("w.term").agg(F.count_if("w.first").cast("bigint").alias("results"),
                                      F.count("*").cast("bigint").alias("occurrences"))


def sampling_gaps(activities: DataFrame, min_gap_days: int = 365) -> DataFrame:
    days = (activities.where(F.col("mloc_uid").isNotNull())
            .select("mloc_uid", F.to_date("act_start_time").alias("d"))
            .where(F.col("d") != F.lit(PLACEHOLDER_DATE).cast("date")).distinct())
    w = Window.partitionBy("mloc_uid").orderBy("d")
    gaps = days.select("mloc_uid", F.lag("d").over(w).alias("gap_start"),
                       F.col("d").alias("gap_end"))
    return (gaps.where(F.col("gap_start").isNotNull())
            .select("mloc_uid", "gap_start", "gap_end",
                    F.datediff("gap_end", "gap_start").cast("int").alias("gap_days"))
            .where(F.col("gap_days") > min_gap_days))


def station_visits(activities: DataFrame, gap_hours: int = 2) -> DataFrame:
    """Field visits: runs of a station's activities whose starts are at most ``gap_hours`` apart.

    Starts are cut into buckets one gap wide.  Two starts in one bucket are less than a
    gap apart, so a visit can only begin at the first start of a bucket, and does so
    exactly when the previous bucket is empty or its last start lies more than a gap
    earlier.  Each (station, bucket) is first summarised with partial aggregation, so a
    station holding a huge share of activities costs one row per bucket; visits are then
    numbered by a running maximum over the station's buckets.
    """
    gap = gap_hours * MICROS_PER_HOUR
    acts = activities.where(F.col("mloc_uid").isNotNull()).select(
        "mloc_uid", "act_uid", "act_start_time",
        F.floor(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                                 "act_start_time") / F.lit(gap)).cast("bigint").alias("_bucket"))
    buckets = acts.groupBy("mloc_uid", "_bucket").agg(
        F.min("act_start_time").alias("_first"), F.max("act_start_time").alias("_last"),
        F.count("*").alias("_n"), F.min("act_uid").alias("_uid"))
    previous = buckets.select("mloc_uid", (F.col("_bucket") + 1).alias("_bucket"),
                              F.col("_last").alias("_prev_last"))
    flagged = buckets.join(previous, ["mloc_uid", "_bucket"], "left").withColumn(
        "_starts", F.col("_prev_last").isNull() | (
            F.timestamp_diff("MICROSECOND", "_prev_last", "_first") > gap))
    running = Window.partitionBy("mloc_uid").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    numbered = flagged.withColumn(
        "_visit", F.max(F.when(F.col("_starts"), F.col("_bucket"))).over(running))
    return numbered.groupBy("mloc_uid", "_visit").agg(
        F.min("_first").alias("visit_start"), F.max("_last").alias("visit_end"),
        F.sum("_n").cast("bigint").alias("activities"),
        F.min("_uid").alias("first_act_uid")).drop("_visit")


def trend_points(results: DataFrame, activities: DataFrame) -> DataFrame:
    """Points for trend fits: ``mloc_uid, chr_uid, msunt_uid, t`` (years since 2000) and ``value``."""
    res = with_value(results).where(F.col("value").isNotNull() & F.col("msunt_uid").isNotNull())
    acts = activities.where(F.col("mloc_uid").isNotNull() & (
        F.to_date("act_start_time") > F.lit(PLACEHOLDER_DATE).cast("date")))
    t = (F.timestamp_diff("MICROSECOND", F.lit("2000-01-01 00:00:00").cast("timestamp_ntz"),
                          "act_start_time") / F.lit(float(MICROS_PER_DAY)) / F.lit(365.25))
    return (res.select("act_uid", "chr_uid", "msunt_uid", "value")
            .join(acts.select("act_uid", "mloc_uid", "act_start_time"), "act_uid")
            .select("mloc_uid", "chr_uid", "msunt_uid", t.alias("t"), "value"))


def linear_trends(points: DataFrame) -> DataFrame:
    """Least-squares slope per year, intercept at 2000-01-01 and r2 per series."""
    keys = ["mloc_uid", "chr_uid", "msunt_uid"]
    agg = points.groupBy(*keys).agg(
        F.count("*").alias("n"), F.min("t").alias("_t0"), F.max("t").alias("_t1"),
        F.covar_pop("t", "value").alias("_cov"), F.var_pop("t").alias("_vt"),
        F.var_pop("value").alias("_vv"), F.avg("t").alias("_mt"), F.avg("value").alias("_mv"))
    slope = F.col("_cov") / F.col("_vt")
    return (agg.where((F.col("n") >= 3) & (F.col("_t0") < F.col("_t1")))
            .select(*keys, "n", slope.alias("slope_per_year"),
                    (F.col("_mv") - slope * F.col("_mt")).alias("intercept"),
                    F.when(F.col("_vv") > 0, F.col("_cov") * F.col("_cov")
                           / (F.col("_vt") * F.col("_vv"))).alias("r2")))


def outlier_flags(results: DataFrame, min_group: int = 10, k: float = 5.0) -> DataFrame:
    keys = ["chr_uid", "msunt_uid"]
    res = with_value(results).where(F.col("value").isNotNull() & F.col("msunt_uid").isNotNull())
    stats = median_and_mad(res, keys, "value").where(
        (F.col("n") >= min_group) & (F.col("mad") > 0))
    dev = F.abs(F.col("value") - F.col("med"))
    return (res.select("res_uid", *keys, "value").join(stats, keys)
            .where(dev > k * F.col("mad"))
            .select("res_uid", *keys, "value", "med", "mad", (dev / F.col("mad")).alias("score")))


def organization_name_duplicates(organization: DataFrame) -> DataFrame:
    """Organisations whose names agree once Unicode form, case and spacing are folded."""
    from hydromart.functions.text import folded_name
    orgs = organization.where(F.col("org_name").isNotNull()).select(
        "org_uid", "org_name", folded_name("org_name").alias("norm_name"))
    return (orgs.groupBy("norm_name")
            .agg(F.count_distinct("org_uid").alias("n"),
                 F.sort_array(F.collect_set("org_uid")).alias("org_uids"),
                 F.sort_array(F.collect_set("org_name")).alias("names"))
            .where(F.col("n") >= 2))
