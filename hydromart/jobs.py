"""Named jobs: each takes ``(spark, root)``, reads the snapshot in folder ``root`` and
returns its result as a DataFrame (no action is run unless the job writes output).

These are the entry points a scheduler or a notebook calls; the work itself lives in
``operators``, ``plans`` and ``streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydromart.operators import transforms
from hydromart.sources.snapshot import Snapshot


def transform_station(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse station table: one row per monitoring location."""
    s = Snapshot(spark, root)
    return transforms.build_station(s.monitoring_location, s.organization, s.ref_code)


def transform_activity(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse activity table: one row per current activity, start in local time and UTC."""
    s = Snapshot(spark, root)
    return transforms.build_activity(s.activity, s.monitoring_location, s.ref_code, s.time_zone)


def transform_activity_metric(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse activity-metric table: one row per biological metric."""
    s = Snapshot(spark, root)
    return transforms.build_activity_metric(s.activity_metric, s.activity,
                                            s.monitoring_location, s.ref_code)


def transform_result(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse result table: one row per current result with its numeric value."""
    s = Snapshot(spark, root)
    return transforms.build_result(s.sample_result, s.activity, s.monitoring_location,
                                   s.characteristic, s.ref_code)


def transform_detection_limit(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse detection-limit table: one row per detection or quantitation limit."""
    s = Snapshot(spark, root)
    return transforms.build_detection_limit(s.result_detect_quant_limit, s.sample_result,
                                            s.ref_code)


def result_lab_prep_zones(spark: SparkSession, root: str) -> DataFrame:
    """Every result with its lab preparations and their start and end zone codes."""
    s = Snapshot(spark, root)
    return transforms.result_lab_prep_zones(s.sample_result, s.result_lab_sample_prep,
                                            s.time_zone)


# --- logs and feeds -------------------------------------------------------------------

def read_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every log file, numbered from 1, with the log's identity."""
    from hydromart.sources.logs import log_lines
    return log_lines(Snapshot(spark, root).log_file)


def scan_run_logs(spark: SparkSession, root: str) -> DataFrame:
    """Log lines matching an error rule, with the lowest matching rule."""
    from hydromart.operators.runlog import scan_logs
    return scan_logs(Snapshot(spark, root).log_file)


def step_durations(spark: SparkSession, root: str) -> DataFrame:
    """Start, end and elapsed time of each refresh step, in UTC."""
    from hydromart.operators import runlog
    return runlog.step_durations(Snapshot(spark, root).log_file)


def run_failure_report(spark: SparkSession, root: str) -> DataFrame:
    """Whether each refresh run finished, which step failed and the first error line."""
    from hydromart.operators import runlog
    return runlog.run_failure_report(Snapshot(spark, root).log_file)


def export_job_id(spark: SparkSession, root: str) -> DataFrame:
    """Job id of each export log: its last clock string by position."""
    from hydromart.operators import feeds
    return feeds.job_ids(feeds.export_logs(Snapshot(spark, root).log_file))


def extract_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Dump pieces each export log names, with the first line naming them."""
    from hydromart.operators import feeds
    return feeds.manifest(feeds.export_logs(Snapshot(spark, root).log_file))


def detect_new_export(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: is the export complete and newer than the processed marker, and its job id."""
    from hydromart.operators import feeds
    s = Snapshot(spark, root)
    return feeds.detect_new_exports(s.log_file, s.file_listing)


def export_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: export age, marker lag, pieces named and pieces landed."""
    from hydromart.operators import feeds
    s = Snapshot(spark, root)
    return feeds.export_freshness(s.log_file, s.file_listing)


def fetch_export_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Landing plan of feeds to load: stale pieces to delete, pieces to fetch or missing."""
    from hydromart.operators import feeds
    s = Snapshot(spark, root)
    return feeds.landing_plan(s.log_file, s.file_listing)


def mark_export_processed(spark: SparkSession, root: str) -> DataFrame:
    """Processed markers after loading every feed with a new complete export.

    The new marker state is written as a new version under the shared folder and read back.
    """
    from hydromart.operators import feeds
    from hydromart.plans.markers import write_marker_state
    s = Snapshot(spark, root)
    loaded = feeds.detect_new_exports(s.log_file, s.file_listing).where("action = 'load'")
    state = feeds.marker_state(s.log_file, s.file_listing, loaded)
    return write_marker_state(spark, state)


# --- checks and statistics ------------------------------------------------------------

def _tables(s: Snapshot, names) -> dict[str, DataFrame]:
    return {n: s.table(n) for n in names}


def check_referential_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Per declared constraint: distinct child keys naming no parent, and pass or fail."""
    from hydromart.operators import quality
    s = Snapshot(spark, root)
    tables = _tables(s, ("activity", "monitoring_location", "sample_result", "activity_metric",
                         "result_detect_quant_limit", "result_lab_sample_prep"))
    return quality.referential_integrity(spark, tables)


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every child row whose foreign key names no parent."""
    from hydromart.operators import quality
    s = Snapshot(spark, root)
    tables = _tables(s, ("activity", "monitoring_location", "sample_result", "activity_metric",
                         "result_detect_quant_limit", "result_lab_sample_prep"))
    return quality.orphans(tables)


def analyze_staging(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of every staging table and statistics of its key columns."""
    from hydromart.model import SNAPSHOT_TABLES
    from hydromart.operators import quality
    s = Snapshot(spark, root)
    tables = _tables(s, SNAPSHOT_TABLES)
    return quality.table_statistics(tables, {n: quality.uid_columns(df)
                                             for n, df in tables.items()})


def time_zone_key_report(spark: SparkSession, root: str) -> DataFrame:
    """NULL and unknown time-zone keys per table and column."""
    from hydromart.operators import quality
    s = Snapshot(spark, root)
    return quality.time_zone_keys(s.activity, s.result_lab_sample_prep, s.time_zone)


def code_usage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Uses of each code key by stations, activities, results, limits and metrics."""
    from hydromart.operators import quality
    s = Snapshot(spark, root)
    tables = _tables(s, ("monitoring_location", "activity", "sample_result",
                         "result_detect_quant_limit", "activity_metric"))
    return quality.code_usage(tables, s.ref_code)


def create_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Activity and result counts and sampling dates per station, organisation and overall."""
    from hydromart.operators.summaries import build_summaries
    s = Snapshot(spark, root)
    return build_summaries(s.monitoring_location, s.current_activity, s.current_result)


def create_codes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct codes in use with descriptions completed from partner data."""
    from hydromart.operators.summaries import build_codes
    s = Snapshot(spark, root)
    return build_codes(s.monitoring_location, s.current_activity, s.current_result,
                       s.organization, s.characteristic, s.ref_code)


# --- result reports -------------------------------------------------------------------

def latest_result_versions(spark: SparkSession, root: str) -> DataFrame:
    """One current version per result, with the number of distinct versions."""
    from pyspark.sql import functions as F

    from hydromart.operators.versions import latest_versions
    out = latest_versions(Snapshot(spark, root).sample_result, "res_uid", "res_last_change",
                          count_versions="versions")
    return out.withColumn("versions", F.col("versions").cast("int"))


def parse_result_measure(spark: SparkSession, root: str) -> DataFrame:
    """Numeric value, censoring qualifier and kind of each current result's measure."""
    from hydromart.operators.reports import parse_measures
    return parse_measures(Snapshot(spark, root).current_result)


def result_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Status changes between consecutive versions of results."""
    from hydromart.operators.reports import status_transitions
    s = Snapshot(spark, root)
    return status_transitions(s.sample_result, s.ref_code)


def station_coordinate_check(spark: SparkSession, root: str) -> DataFrame:
    """Stations with missing, zero, out-of-range, swapped or sign-flipped coordinates."""
    from hydromart.operators.reports import coordinate_flags
    return coordinate_flags(Snapshot(spark, root).monitoring_location)


def site_results_extract(spark: SparkSession, root: str) -> DataFrame:
    """Current numeric pH results in state 06 sampled 2010-2019, with site and time."""
    from hydromart.operators.reports import site_results
    s = Snapshot(spark, root)
    return site_results(s.current_result, s.current_activity, s.monitoring_location,
                        s.characteristic)


def monthly_state_means(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean value per state, characteristic and unit, with month-over-month change."""
    from hydromart.operators import reports
    s = Snapshot(spark, root)
    return reports.monthly_state_means(s.current_result, s.current_activity,
                                       s.monitoring_location)


def duplicate_activities(spark: SparkSession, root: str) -> DataFrame:
    """Current activities entered twice: same station, start, type and media."""
    from hydromart.operators import reports
    return reports.duplicate_activities(Snapshot(spark, root).current_activity)


def late_changes(spark: SparkSession, root: str) -> DataFrame:
    """Activities and results changed over a year after sampling, per organisation and year."""
    from hydromart.operators import reports
    s = Snapshot(spark, root)
    return reports.late_changes(s.activity, s.sample_result, s.current_activity)


def result_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Current results failing validation, with every reason.

    Failing rows are written to a quarantine table and passing rows to a clean table,
    both under the shared folder; the quarantine table is returned.
    """
    from hydromart.plans.quarantine import split_results
    s = Snapshot(spark, root)
    return split_results(spark, s.current_result, s.activity, s.characteristic, s.ref_code)


def holding_time_violations(spark: SparkSession, root: str) -> DataFrame:
    """Lab preparations started more than 48 hours after sampling, compared in UTC."""
    from hydromart.operators import reports
    s = Snapshot(spark, root)
    return reports.holding_time_violations(s.result_lab_sample_prep, s.current_result,
                                           s.current_activity, s.time_zone)


def lab_prep_durations(spark: SparkSession, root: str) -> DataFrame:
    """Elapsed time of lab preparations per method, across time zones."""
    from hydromart.operators import reports
    s = Snapshot(spark, root)
    return reports.lab_prep_durations(s.result_lab_sample_prep, s.time_zone)


def nondetect_with_limits(spark: SparkSession, root: str) -> DataFrame:
    """Results below detection with the detection limit to report."""
    from hydromart.operators import reports
    s = Snapshot(spark, root)
    return reports.nondetects_with_limits(s.current_result, s.result_detect_quant_limit,
                                          s.ref_code)


def period_of_record(spark: SparkSession, root: str) -> DataFrame:
    """First and last sample date, sampling days and years per station and characteristic."""
    from hydromart.operators import reports
    s = Snapshot(spark, root)
    return reports.period_of_record(s.current_result, s.current_activity, s.monitoring_location)


def unit_mix(spark: SparkSession, root: str) -> DataFrame:
    """Characteristics reported in more than one unit, with counts per unit."""
    from hydromart.operators import reports
    s = Snapshot(spark, root)
    return reports.unit_mix(s.current_result, s.characteristic, s.ref_code)


def detection_limit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Detection and quantitation limits per characteristic, limit type and unit."""
    from hydromart.operators import reports
    s = Snapshot(spark, root)
    return reports.detection_limit_summary(s.result_detect_quant_limit, s.current_result)


def metric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Biological metric values per metric type, station and year."""
    from hydromart.operators import reports
    s = Snapshot(spark, root)
    return reports.metric_summary(s.activity_metric, s.current_activity, s.monitoring_location)


def station_characteristic_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, min, max, mean and exact median of numeric results per station, characteristic, unit."""
    from hydromart.operators import reports
    s = Snapshot(spark, root)
    return reports.station_characteristic_stats(s.current_result, s.current_activity,
                                                s.monitoring_location)


def state_year_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Results per state, characteristic group and year, with state subtotals and a total."""
    from hydromart.operators import reports
    s = Snapshot(spark, root)
    return reports.state_year_rollup(s.current_result, s.current_activity, s.monitoring_location,
                                     s.characteristic)


def org_year_summary(spark: SparkSession, root: str) -> DataFrame:
    """Stations, activities, results and rejected share per organisation and year."""
    from hydromart.operators import reports
    s = Snapshot(spark, root)
    return reports.org_year_summary(s.current_activity, s.current_result, s.organization,
                                    s.ref_code)


def wide_activity_results(spark: SparkSession, root: str) -> DataFrame:
    """One row per activity with pH, temperature, oxygen, conductance and turbidity columns."""
    from hydromart.operators import reports
    s = Snapshot(spark, root)
    return reports.wide_activity_results(s.current_result, s.current_activity, s.characteristic)


def watershed_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Stations and results per hydrologic unit at 2, 4, 6 and 8 digits."""
    from hydromart.operators import reports
    s = Snapshot(spark, root)
    return reports.watershed_rollup(s.monitoring_location, s.current_activity, s.current_result)


def comment_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words of lab comments with the number of results and occurrences."""
    from hydromart.operators import reports
    return reports.comment_terms(Snapshot(spark, root).current_result)


def sampling_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Gaps of more than a year between consecutive sampling dates of a station."""
    from hydromart.operators import reports
    return reports.sampling_gaps(Snapshot(spark, root).current_activity)


def station_visits(spark: SparkSession, root: str) -> DataFrame:
    """Field visits: a station's activities starting within two hours of the previous one."""
    from hydromart.operators import reports
    return reports.station_visits(Snapshot(spark, root).current_activity)


def station_trend_slope(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares trend per year of each station, characteristic and unit."""
    from hydromart.operators import reports
    s = Snapshot(spark, root)
    return reports.linear_trends(reports.trend_points(s.current_result, s.current_activity))


def result_outlier_flags(spark: SparkSession, root: str) -> DataFrame:
    """Results far from their characteristic's median, in median absolute deviations."""
    from hydromart.operators import reports
    return reports.outlier_flags(Snapshot(spark, root).current_result)


def iterative_sigma_clip(spark: SparkSession, root: str) -> DataFrame:
    """Robust mean and spread per characteristic and unit after repeated 3-sigma clipping."""
    from pyspark.sql import functions as F

    from hydromart.operators.reports import with_value
    from hydromart.operators.stats import sigma_clip
    from hydromart.session import checkpoint_root
    checkpoint_root(spark)
    res = with_value(Snapshot(spark, root).current_result).where(
        F.col("msunt_uid").isNotNull())
    return sigma_clip(res, ["chr_uid", "msunt_uid"], "value")


# --- the refresh ----------------------------------------------------------------------

def _new_warehouse(spark: SparkSession, purpose: str):
    from hydromart.plans.warehouse import Warehouse
    from hydromart.session import fresh_folder
    return Warehouse(spark, fresh_folder(spark, purpose))


def load_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Load the ten listed snapshot tables into staging with their declared schemas."""
    from hydromart.plans.refresh import load_snapshot as load
    wh = _new_warehouse(spark, "staging")
    staging = f"{wh.root}/staging"
    counts = load(spark, root, staging, wh.database)
    counts.write.parquet(f"{staging}/_row_counts")
    return spark.read.parquet(f"{staging}/_row_counts")


def analyze_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of the staged warehouse tables, stored beside them and returned."""
    from hydromart.plans import refresh
    s = Snapshot(spark, root)
    wh = _new_warehouse(spark, "analyze")
    built = refresh.build_warehouse_tables({t: s.table(t) for t in refresh.SNAPSHOT_TABLES})
    staged = {t: spark.read.parquet(wh.stage(built[t], t, "run"))
              for t in ("station", "activity", "activity_metric", "result", "detection_limit")}
    path = f"{wh.root}/staging/run/statistics"
    refresh.warehouse_statistics(staged).write.parquet(path)
    return spark.read.parquet(path)


def validate_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the staged tables and their change against the tolerated values.

    A first load into an empty warehouse: no live counts, default rules (non-empty,
    at most 10% change).
    """
    from hydromart.operators import quality
    from hydromart.plans import refresh
    s = Snapshot(spark, root)
    built = refresh.build_warehouse_tables({t: s.table(t) for t in refresh.SNAPSHOT_TABLES})
    entity = {t: built[t] for t in ("station", "activity", "activity_metric", "result",
                                    "detection_limit")}
    rules = quality.default_rules(spark, list(entity))
    return quality.validate_counts(refresh.staged_counts(entity), None, rules)


def install_source(spark: SparkSession, root: str) -> DataFrame:
    """Publish source 3's staged tables into fresh live tables and record the load."""
    from hydromart.model import DATA_SOURCE_ID, WAREHOUSE_TABLES
    from hydromart.operators import feeds
    from hydromart.plans import refresh
    s = Snapshot(spark, root)
    wh = _new_warehouse(spark, "install")
    job = feeds.job_ids(feeds.export_logs(s.log_file)).orderBy(
        "job_time", "log_id", ascending=False).select("job_id").limit(1).collect()
    refresh.install(wh, {t: s.table(t) for t in refresh.SNAPSHOT_TABLES}, job[0]["job_id"] if job else None)
    return wh.live_counts(WAREHOUSE_TABLES, DATA_SOURCE_ID)


#: Tables that land beside the monitoring data and have no declared schema.
UNDECLARED_TABLES = ("customer", "orders", "lineitem", "events", "documents", "embeddings", "conversations")


def load_undeclared_tables(spark: SparkSession, root: str) -> DataFrame:
    """Load the listed tables with the schema they arrive with; their columns, types and nulls."""
    from hydromart.plans.refresh import load_undeclared
    return load_undeclared(_new_warehouse(spark, "landed"), root, UNDECLARED_TABLES)


def weekly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """One whole refresh into a fresh warehouse; per table the rows and whether published."""
    from hydromart.plans.refresh import run_refresh
    return run_refresh(spark, root, _new_warehouse(spark, "refresh"))


def refresh_restart(spark: SparkSession, root: str) -> DataFrame:
    """A refresh stopped after loading, then rerun: the live rows of source 3 afterwards."""
    from hydromart.model import WAREHOUSE_TABLES
    from hydromart.plans.refresh import RefreshConfig, RefreshStopped, run_refresh
    wh = _new_warehouse(spark, "restart")
    try:
        run_refresh(spark, root, wh, RefreshConfig(stop_after="load"))
    except RefreshStopped:
        pass
    run_refresh(spark, root, wh)
    return wh.live_counts(WAREHOUSE_TABLES).select("table_name", "live_rows")


# --- station geometry -----------------------------------------------------------------

def colocated_stations(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of valid stations within 100 m of each other."""
    from hydromart.operators import spatial
    st = spatial.valid_stations(Snapshot(spark, root).monitoring_location)
    return spatial.colocated_pairs(st)


def nearest_station(spark: SparkSession, root: str) -> DataFrame:
    """For every valid station the nearest other valid station and its distance."""
    from hydromart.operators import spatial
    from hydromart.session import checkpoint_root, cut_lineage
    checkpoint_root(spark)
    st = cut_lineage(spatial.valid_stations(Snapshot(spark, root).monitoring_location))
    return spatial.nearest_stations(st)


def station_colocation_groups(spark: SparkSession, root: str) -> DataFrame:
    """Sites: connected groups of stations each within 100 m of another in the group."""
    from hydromart.operators import spatial
    from hydromart.session import checkpoint_root, cut_lineage
    checkpoint_root(spark)
    st = cut_lineage(spatial.valid_stations(Snapshot(spark, root).monitoring_location))
    return spatial.site_groups(st)


# --- estimates and samples ------------------------------------------------------------

def approx_distinct_stations(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct stations per characteristic and year (1% relative error)."""
    from hydromart.operators.estimates import distinct_stations
    s = Snapshot(spark, root)
    return distinct_stations(s.sample_result, s.current_activity)


def approx_characteristic_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated 10th, 50th and 90th percentiles per characteristic and unit."""
    from pyspark.sql import functions as F

    from hydromart.operators.estimates import characteristic_quantiles
    from hydromart.operators.reports import with_value
    res = with_value(Snapshot(spark, root).current_result).where(
        F.col("value").isNotNull() & F.col("msunt_uid").isNotNull())
    return characteristic_quantiles(res)


def approx_top_characteristics(spark: SparkSession, root: str) -> DataFrame:
    """The ten most measured characteristics per state, with result counts."""
    from hydromart.operators.estimates import top_characteristics
    s = Snapshot(spark, root)
    return top_characteristics(s.sample_result, s.current_activity, s.monitoring_location)


def stratified_result_sample(spark: SparkSession, root: str) -> DataFrame:
    """A seeded uniform sample of current results, exactly k per characteristic."""
    from hydromart.operators.estimates import stratified_sample
    res = Snapshot(spark, root).current_result.select("res_uid", "chr_uid", "res_measure",
                                                      "res_last_change")
    return stratified_sample(res, "chr_uid", "res_uid")


# --- models ---------------------------------------------------------------------------

def rejection_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Risk of rejection for held-out and preliminary results, learned from reviewed ones."""
    from hydromart.operators.models import rejection_risk
    s = Snapshot(spark, root)
    return rejection_risk(s.current_result, s.ref_code)


def missing_unit_model(spark: SparkSession, root: str) -> DataFrame:
    """Proposed units for numeric results without one (and for held-out results)."""
    from hydromart.operators.models import unit_proposals
    s = Snapshot(spark, root)
    return unit_proposals(s.current_result, s.ref_code)


def org_name_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Organisations whose names are equal once Unicode form, case and spacing are folded."""
    from hydromart.operators.reports import organization_name_duplicates
    return organization_name_duplicates(Snapshot(spark, root).organization)


# --- trends ---------------------------------------------------------------------------

def sens_slope_trend(spark: SparkSession, root: str) -> DataFrame:
    """Sen's slope and Mann-Kendall S per station, characteristic and unit (4+ points)."""
    from hydromart.operators import reports, trends
    s = Snapshot(spark, root)
    return trends.sens_slopes(reports.trend_points(s.current_result, s.current_activity))


def seasonal_trend_test(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal Kendall test per station, characteristic and unit, seasons being months.

    One value per series, year and month (the month's mean of numeric results).  Units are
    not converted, so each has a series of its own, and results without a unit have none.
    Series need two or more years.
    """
    from pyspark.sql import functions as F

    from hydromart.operators import reports, trends
    s = Snapshot(spark, root)
    series = ["mloc_uid", "chr_uid", "msunt_uid"]
    res = reports.with_value(s.current_result).where("value is not null and msunt_uid is not null")
    acts = s.current_activity.where(F.col("mloc_uid").isNotNull() & (
        F.to_date("act_start_time") > F.lit("1900-01-01").cast("date")))
    monthly = (res.select("act_uid", "chr_uid", "msunt_uid", "value")
               .join(acts.select("act_uid", "mloc_uid", "act_start_time"), "act_uid")
               .groupBy(*series, F.year("act_start_time").alias("year"),
                        F.month("act_start_time").alias("season"))
               .agg(F.avg("value").alias("value")))
    enough = (monthly.groupBy(*series).agg(F.count_distinct("year").alias("_y"))
              .where(F.col("_y") >= 2).drop("_y"))
    return trends.seasonal_kendall(monthly.join(enough, series, "left_semi"))


# --- comparisons of results -----------------------------------------------------------

def dissolved_exceeds_total(spark: SparkSession, root: str) -> DataFrame:
    """Samples whose dissolved part is larger than their total: swapped or wrong results."""
    from hydromart.operators.assessment import dissolved_above_total
    return dissolved_above_total(Snapshot(spark, root).current_result)


def unit_harmonised_results(spark: SparkSession, root: str) -> DataFrame:
    """Numeric results converted to the main unit of their characteristic."""
    from hydromart.operators.assessment import harmonised_results
    s = Snapshot(spark, root)
    return harmonised_results(s.current_result, s.ref_code)


def detection_limit_substitution(spark: SparkSession, root: str) -> DataFrame:
    """Statistics per characteristic and unit, non-detects taken as half their limit."""
    from hydromart.operators.assessment import half_limit_statistics
    s = Snapshot(spark, root)
    return half_limit_statistics(s.current_result, s.result_detect_quant_limit, s.ref_code)


def drinking_water_exceedances(spark: SparkSession, root: str) -> DataFrame:
    """Results above the drinking-water limit per station and contaminant."""
    from hydromart.operators.assessment import limit_exceedances
    s = Snapshot(spark, root)
    return limit_exceedances(s.current_result, s.current_activity, s.monitoring_location,
                             s.characteristic, s.ref_code)


def staged_key_ranges(spark: SparkSession, root: str) -> DataFrame:
    """The five entity tables stored in pieces by key, and the key range of each piece."""
    from functools import reduce

    from pyspark.sql import functions as F

    from hydromart.model import SNAPSHOT_SCHEMAS
    from hydromart.plans.pieces import write_key_pieces
    from hydromart.plans.refresh import build_warehouse_tables
    from hydromart.plans.warehouse import CLUSTER_KEYS
    from hydromart.session import cut_lineage, fresh_folder
    s = Snapshot(spark, root)
    tables = {name: s.table(name) for name in SNAPSHOT_SCHEMAS} | {
        "activity": cut_lineage(s.current_activity), "sample_result": cut_lineage(s.current_result)}
    built, folder = build_warehouse_tables(tables, current=True), fresh_folder(spark, "pieces")
    ranges = []
    for name in ("station", "activity", "activity_metric", "result", "detection_limit"):
        found = write_key_pieces(built[name], CLUSTER_KEYS[name], f"{folder}/{name}")
        ranges.append(found.select(F.lit(name).alias("table_name"), "piece", "min_key", "max_key", "row_count"))
    return reduce(DataFrame.unionByName, ranges)
