"""Reports that compare results: across fractions, units, detection limits and standards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydromart.functions.measures import censor_qualifier, censored_value, decimal_value, strip_space
from hydromart.operators.lookups import characteristics, snapshot_codes, snapshot_uids_named, stations
from hydromart.operators.stats import exact_median
from hydromart.session import cut_lineage

#: Unit: family, and scale and zero point in the family's first unit.
UNITS = {
    "mg/l": ("concentration", 1.0, 0.0), "ug/l": ("concentration", 1e-3, 0.0), "ng/l": ("concentration", 1e-6, 0.0),
    "deg c": ("temperature", 1.0, 0.0), "deg f": ("temperature", 1 / 1.8, 32.0),
    "m": ("length", 1.0, 0.0), "ft": ("length", 0.3048, 0.0),
}
#: Drinking-water limits in ng/l, whole numbers so that no conversion rounds them.
LIMITS = {"Nitrate": 10_000_000, "Nitrite": 1_000_000, "Arsenic": 10_000, "Lead": 15_000,
          "Cadmium": 5_000, "Selenium": 50_000}
#: ng/l in one of each unit.
NANOGRAMS = {"mg/l": 1_000_000, "ug/l": 1_000, "ng/l": 1}


def dissolved_above_total(results: DataFrame) -> DataFrame:
    """Pairs of current results of one sample whose dissolved value exceeds the total.

    Results pair up by activity, characteristic and unit; those without a unit or a plain
    number take no part.
    """
    sample = ["act_uid", "chr_uid", "msunt_uid"]
    parts = cut_lineage(
        results.select("res_uid", *sample, decimal_value("res_measure").alias("value"),
                       F.lower(strip_space("sample_fraction")).alias("fraction"))
        .where("value is not null and msunt_uid is not null and fraction in ('dissolved', 'total')"), "fractions")

    def part(name: str) -> DataFrame:
        return parts.where(F.col("fraction") == name).select(
            *sample, F.col("res_uid").alias(f"{name}_uid"), F.col("value").alias(f"{name}_value"))

    return (part("dissolved").join(part("total"), sample).where("dissolved_value > total_value")
            .select("dissolved_uid", "total_uid", *sample, "dissolved_value", "total_value"))


def _unit_property(unit: str, place: int) -> Column:
    """The family, scale or zero point of a unit column; NULL for units not in ``UNITS``."""
    name, out = F.lower(strip_space(unit)), F.lit(None)
    for known, properties in UNITS.items():
        out = F.when(name == known, properties[place]).otherwise(out)
    return out


def harmonised_results(results: DataFrame, ref_code: DataFrame) -> DataFrame:
    """Every numeric result, also in the unit that most results of its characteristic have.

    ``main_value`` is NULL where no conversion between the two units is known.
    """
    rows = cut_lineage(results.select("res_uid", "org_uid", "chr_uid", "msunt_uid",
                                      decimal_value("res_measure").alias("value")), "measures")
    units = snapshot_codes(ref_code, "measurement_unit", "msunt_uid", "unit").where("unit is not null").select(
        "msunt_uid", "unit", F.lower(strip_space("unit")).alias("name"), _unit_property("unit", 0).alias("family"),
        _unit_property("unit", 1).alias("scale"), _unit_property("unit", 2).alias("zero"))
    used = rows.groupBy("chr_uid", "msunt_uid").agg(F.count("*").alias("n")).join(units, "msunt_uid")
    main = (used.groupBy("chr_uid")
            .agg(F.max_by(F.struct("unit", "name", "family", "scale", "zero"),
                          F.struct("n", -F.col("msunt_uid"))).alias("main")))
    base = (F.col("value") - F.col("zero")) * F.col("scale")
    value = (F.when(F.col("name") == F.col("main.name"), F.col("value"))
             .when(F.col("family") == F.col("main.family"), base / F.col("main.scale") + F.col("main.zero")))
    return (rows.where("value is not null").join(units, "msunt_uid", "left").join(main, "chr_uid", "left")
            .select("res_uid", "org_uid", "chr_uid", "value", "unit", value.alias("main_value"),
                    F.col("main.unit").alias("main_unit")))


def half_limit_statistics(results: DataFrame, result_detect_quant_limit: DataFrame,
                          ref_code: DataFrame) -> DataFrame:
    """Statistics per characteristic and unit, with half the detection limit for non-detects.

    The limit is the number after ``<``, or else the smallest detection or reporting limit
    in the result's own unit.  Non-detects without a limit are counted but have no value.
    """
    t = strip_space("res_measure")
    below = (F.col("res_detect_cond") == "Not Detected") | (F.upper(t) == "ND") | t.startswith("<")
    types = snapshot_uids_named(ref_code, "detection_quant_limit_type",
                                ["Method Detection Level", "Lower Reporting Limit"])
    limits = (result_detect_quant_limit
              .join(types.withColumnRenamed("code_uid", "dqltyp_uid"), "dqltyp_uid", "left_semi")
              .groupBy("res_uid", "msunt_uid").agg(F.min(decimal_value("rdqlmt_measure")).alias("limit")))
    stated = F.when(t.startswith("<"), censored_value("res_measure"))
    keys = ["chr_uid", "msunt_uid"]
    valued = cut_lineage(
        results.where("msunt_uid is not null")
        .select("res_uid", *keys, F.coalesce(below, F.lit(False)).alias("below"), stated.alias("stated"),
                decimal_value("res_measure").alias("number"))
        .join(limits, ["res_uid", "msunt_uid"], "left")
        .select(*keys, "below", F.when(F.col("below"), F.coalesce("stated", "limit") / 2)
                .otherwise(F.col("number")).alias("value")), "substituted")
    summary = valued.groupBy(*keys).agg(
        F.count("value").alias("n"), F.count_if("below").alias("nondetects"),
        F.count_if(F.col("below") & F.col("value").isNotNull()).alias("substituted"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"), F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("sd_value"))
    return (summary.where("n > 0").join(exact_median(valued, keys, "value", "median_value"), keys)
            .select(*keys, "n", "nondetects", "substituted", "min_value", "max_value", "mean_value",
                    "median_value", "sd_value"))


def limit_exceedances(results: DataFrame, activities: DataFrame, monitoring_location: DataFrame,
                      characteristic: DataFrame, ref_code: DataFrame) -> DataFrame:
    """Results above the drinking-water limit per station and contaminant.

    Rejected results and quality-control samples are left out.  A censored value that
    leaves open on which side of the limit the result lies is ``undecided``.
    """
    names = characteristics(characteristic, "chr_name").where(F.col("chr_name").isin(list(LIMITS)))
    units = snapshot_codes(ref_code, "measurement_unit", "msunt_uid", "unit").where(F.col("unit").isin(list(NANOGRAMS)))
    rejected = snapshot_uids_named(ref_code, "result_status", ["Rejected"]).withColumnRenamed("code_uid", "ressta_uid")
    control = (snapshot_codes(ref_code, "activity_type", "actyp_uid", "type")
               .where(F.col("type").startswith("Quality Control")).select("actyp_uid"))
    visits = (activities.select("act_uid", "mloc_uid", "actyp_uid").join(control, "actyp_uid", "left_anti")
              .join(stations(monitoring_location), "mloc_uid", "left_semi").select("act_uid", "mloc_uid"))
    # the limit in the result's own unit: the nearest double to it, as is the parsed value
    limit = F.lit(None).cast("double")
    for name, nanograms in LIMITS.items():
        for unit, size in NANOGRAMS.items():
            limit = F.when((F.col("chr_name") == name) & (F.col("unit") == unit), nanograms / size).otherwise(limit)
    value, qualifier = F.col("value"), F.col("qualifier")
    return (results.select("act_uid", "chr_uid", "msunt_uid", "ressta_uid",
                           F.coalesce(decimal_value("res_measure"), censored_value("res_measure")).alias("value"),
                           F.coalesce(censor_qualifier("res_measure"), F.lit("")).alias("qualifier"))
            .where("value is not null").join(names, "chr_uid").join(units, "msunt_uid")
            .join(rejected, "ressta_uid", "left_anti").join(visits, "act_uid").withColumn("limit", limit)
            .groupBy("mloc_uid", "chr_name").agg(
                F.count("*").alias("results"),
                F.count_if(((qualifier == "") & (value > F.col("limit")))
                           | ((qualifier == ">") & (value >= F.col("limit")))).alias("exceeding"),
                F.count_if(((qualifier == "<") & (value > F.col("limit")))
                           | ((qualifier == ">") & (value < F.col("limit")))).alias("undecided")))
