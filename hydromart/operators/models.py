"""Learned helpers: rejection risk of results, and units for results that lack one.

Both train on Spark and score on Spark; nothing is collected to the driver.

* Rejection risk: a logistic regression (Spark ML) on evidence that data stewards act on -
  words of the lab comment's first sentence (hashed; later sentences are free text that
  only adds noise), the kind and shape of the measure text (digits folded, so '2.50 mg/l'
  and 'see comment' stand apart from plain numbers), the detection condition, the
  organisation, and how far the value lies
  from its characteristic's median in median absolute deviations.  The status itself is
  never a feature.  Rows with ``res_uid % 5 = 0`` are held out from training.
* Missing unit: naive Bayes over the units seen with the characteristic.  A unit's share
  is weighed by how often it comes with the result's magnitude, sample fraction and
  organisation.  A characteristic never seen with a unit gets the overall most frequent.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydromart.functions.measures import strip_space
from hydromart.operators.lookups import snapshot_codes
from hydromart.operators.reports import parse_measures, with_value
from hydromart.session import cut_lineage, fresh_folder
from hydromart.operators.stats import median_and_mad

HOLDOUT_MOD = 5
# Levels that a feature is taken to have: a level not yet seen with a unit keeps some weight.
LEVELS = 10
REJECTED = ["Rejected"]
ACCEPTED = ["Accepted", "Final", "Validated"]
REVIEW = ["Preliminary"]


def _status_names(ref_code: DataFrame) -> DataFrame:
    return snapshot_codes(ref_code, "result_status", "ressta_uid", "status")


def rejection_features(results: DataFrame, ref_code: DataFrame) -> DataFrame:
    """Labelled and scorable rows with raw feature columns.

    The parsed rows and the medians are written once, since every pass of the learning
    reads them.
    """
    parsed = parse_measures(
        with_value(results).where(F.col("res_uid").isNotNull()).withColumnRenamed("value", "number"), "number",
        "chr_uid", "msunt_uid", "ressta_uid", "org_uid", "res_detect_cond", "res_lab_comment")
    status = _status_names(ref_code)
    label = (F.when(F.col("status").isin(REJECTED), 1)
             .when(F.col("status").isin(ACCEPTED), 0))
    rows = (parsed.join(status, "ressta_uid", "left")
            .select("res_uid", "chr_uid", "msunt_uid", F.col("number").alias("value"), "kind", "status",
                    F.concat(F.lit("m:"), F.coalesce(F.regexp_replace(
                        F.lower(strip_space("res_measure")), "[0-9]+", "9"), F.lit("<null>")))
                    .alias("shape"),
                    F.col("org_uid").cast("string").alias("org"),
                    F.coalesce("res_detect_cond", F.lit("none")).alias("detect_cond"),
                    F.coalesce("res_lab_comment", F.lit(""))
                    .alias("comment"),
                    label.cast("int").alias("label")))
    heldout = F.col("label").isNotNull() & (F.col("res_uid") % HOLDOUT_MOD == 0)
    rows = cut_lineage(rows.withColumn("heldout", heldout), "features")
    train = rows.where(F.col("label").isNotNull() & ~F.col("heldout"))
    keys = ["chr_uid", "msunt_uid"]
    spread = cut_lineage(median_and_mad(train.where(F.col("value").isNotNull()), keys, "value"), "spread")
    dev = F.abs(F.col("value") - F.col("med")) / F.when(F.col("mad") > 0, F.col("mad"))
    return (rows.join(spread.select(*keys, "med", "mad"), keys, "left")
            .withColumn("deviation", F.coalesce(F.log1p(dev), F.lit(0.0)))
            .withColumn("far", F.coalesce((dev > 5).cast("double"), F.lit(0.0)))
            .drop("med", "mad"))


def rejection_risk(results: DataFrame, ref_code: DataFrame) -> DataFrame:
    """``res_uid, heldout, label, score`` for held-out and preliminary current results."""
    rows = rejection_features(results, ref_code)
    train = rows.where(F.col("label").isNotNull() & ~F.col("heldout"))
    stages = [
        RegexTokenizer(inputCol="comment", outputCol="words", pattern=r"[^\p{L}\p{Nd}]+",
                       toLowercase=True),
        HashingTF(inputCol="words", outputCol="terms", numFeatures=1 << 12, binary=True),
        StringIndexer(inputCols=["kind", "detect_cond", "shape", "org"],
                      outputCols=["kind_i", "cond_i", "shape_i", "org_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["kind_i", "cond_i", "shape_i", "org_i"],
                      outputCols=["kind_v", "cond_v", "shape_v", "org_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["terms", "kind_v", "cond_v", "shape_v", "org_v", "deviation",
                                   "far"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                           maxIter=50, weightCol="weight"),
    ]
    positives = train.groupBy().agg(F.avg("label").alias("p"))
    weighted = train.crossJoin(F.broadcast(positives)).withColumn(
        "weight", F.when(F.col("label") == 1, 0.5 / F.col("p")).otherwise(0.5 / (1 - F.col("p"))))
    # a stored model has no training summary, which would tie its scoring to this session's state
    folder = fresh_folder(results.sparkSession, "rejection-model")
    Pipeline(stages=stages).fit(weighted).write().save(folder)
    model = PipelineModel.load(folder)
    scored = rows.where(F.col("heldout") | F.col("status").isin(REVIEW))
    out = model.transform(scored.withColumn("weight", F.lit(1.0)))
    return out.select("res_uid", "heldout", "label",
                      vector_to_array("probability")[1].alias("score"))


def unit_proposals(results: DataFrame, ref_code: DataFrame) -> DataFrame:
    """``res_uid, known_uid, predicted_uid`` for held-out numeric results and those without unit.

    Learns from results that have a unit of the lookup, so every proposal is a valid code.
    Ties go to the smallest code.
    """
    value = F.col("value")
    magnitude = F.when(value == 0, "0").otherwise(F.concat(F.signum(value), F.floor(F.log10(F.abs(value)))))
    features = {"by_magnitude": magnitude, "by_fraction": F.coalesce("sample_fraction", F.lit("")),
                "by_organisation": F.coalesce(F.col("org_uid").cast("string"), F.lit(""))}
    rows = cut_lineage(with_value(results).where(value.isNotNull()).select(
        "res_uid", "chr_uid", "msunt_uid", *[level.alias(name) for name, level in features.items()]), "units")
    heldout = F.col("res_uid") % HOLDOUT_MOD == 0
    known = snapshot_codes(ref_code, "measurement_unit", "msunt_uid", "_unit").select("msunt_uid")
    cells = (rows.where(F.col("msunt_uid").isNotNull() & ~heldout).join(known, "msunt_uid", "left_semi")
             .groupBy("chr_uid", "msunt_uid", *features).agg(F.count("*").alias("n")))

    def units(keys: list[str], name: str) -> DataFrame:
        """Per key, how often each unit was seen; a key has few units."""
        counts = cells.groupBy(*keys, "msunt_uid").agg(F.sum("n").alias("n"))
        return counts.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("msunt_uid", "n"))).alias(name))

    todo = rows.where(heldout | F.col("msunt_uid").isNull()).join(units(["chr_uid"], "all_units"), "chr_uid", "left")
    for name in features:
        todo = todo.join(units(["chr_uid", name], f"{name}_units"), ["chr_uid", name], "left")

    def score(unit: Column, n: Column) -> Column:
        seen = [F.col(f"{name}_units") for name in features]  # null for a level never seen, which tells nothing
        return sum((F.when(s.isNull(), 0.0).otherwise(F.log((F.coalesce(s[unit], F.lit(0)) + 1) / (n + LEVELS)))
                    for s in seen), F.log(n))

    best = F.array_max(F.transform(F.map_entries("all_units"), lambda e: F.struct(
        score(e["key"], e["value"]).alias("score"), (-e["key"]).alias("unit"))))
    overall = (cells.groupBy("msunt_uid").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "msunt_uid").limit(1)
               .select(F.col("msunt_uid").alias("overall")))
    return todo.join(F.broadcast(overall), how="left").select(
        "res_uid", F.col("msunt_uid").alias("known_uid"), F.coalesce(-best["unit"], "overall").alias("predicted_uid"))
