"""Held-out quality of the learned jobs, and organisation-name folding."""

from __future__ import annotations

import pandas as pd
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from conftest import data_dir
from hydromart import jobs
from hydromart.functions.text import fold_name
from hydromart.operators.models import unit_proposals


def test_rejection_risk_auc(spark):
    df = jobs.rejection_risk_model(spark, data_dir("sf0.01")).cache()
    held = df.where("heldout").withColumn("label", F.col("label").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(held)
    assert auc >= 0.70
    assert df.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert df.where("heldout AND res_uid % 5 <> 0").count() == 0


def test_rejection_risk_runs_after_an_observation(spark):
    """Counting rows while they are written leaves state in the session that no task can carry."""
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}
    assert jobs.rejection_risk_model(spark, data_dir("sf0.001")).where("score is null").count() == 0


def test_rejection_risk_parses_each_result_once(spark):
    """The passes of the learning read stored rows, not the landed results."""
    plan = jobs.rejection_risk_model(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "sample_result" not in plan


def test_missing_unit_accuracy(spark):
    df = jobs.missing_unit_model(spark, data_dir("sf0.01"))
    acc = df.where("known_uid IS NOT NULL").agg(
        F.avg((F.col("known_uid") == F.col("predicted_uid")).cast("double"))).first()[0]
    assert acc >= 0.85
    assert df.where("predicted_uid IS NULL").count() == 0


def test_fold_name_ignores_case_spacing_and_form():
    assert fold_name("  Lake  Tahoe Group ") == "lake tahoe group"
    assert fold_name("ＡＢＣ Water") == fold_name("abc   WATER")
    assert fold_name(None) is None


def test_org_name_duplicates_match_pandas(spark):
    root = data_dir("odd")
    got = {r.norm_name: (r.n, list(r.org_uids), list(r.names))
           for r in jobs.org_name_duplicates(spark, root).collect()}
    org = pd.read_parquet(f"{root}/organization.parquet").dropna(subset=["org_name"])
    org["norm"] = org.org_name.map(fold_name)
    expected = {}
    for norm, g in org.groupby("norm"):
        uids = sorted(set(g.org_uid))
        if len(uids) >= 2:
            expected[norm] = (len(uids), uids, sorted(set(g.org_name)))
    assert got == expected


def test_each_feature_can_change_a_unit(spark):
    ref = spark.createDataFrame([("measurement_unit", u, str(u), "snapshot") for u in (1, 2)],
                                "code_table string, code_uid long, code_value string, origin string")
    known = [(i, 9, f"{v}", u, f, o) for i, (v, u, f, o) in enumerate(
        [("5", 1, "Total", 7)] * 40 + [("5000", 2, "Total", 7)] * 12 + [("5", 2, "Dissolved", 7)] * 12
        + [("5", 2, "Total", 8)] * 12 + [("5", 99, "Total", 7)] * 200)]
    asked = [("5", "Total", 7), ("5000", "Total", 7), ("5", "Dissolved", 7), ("5", "Total", 8), ("-1", None, None)]
    rows = [(5 * i + 1, *r[1:]) for i, r in enumerate(known)]
    rows += [(-5 * i - 1, 9, v, None, f, o) for i, (v, f, o) in enumerate(asked)] + [(-99, 10, "1", None, "Total", 7)]
    results = spark.createDataFrame(rows, "res_uid long, chr_uid long, res_measure string, msunt_uid long, "
                                          "sample_fraction string, org_uid long")
    found = {r.res_uid: r.predicted_uid for r in unit_proposals(results, ref).where("known_uid is null").collect()}
    assert [found[-5 * i - 1] for i in range(5)] == [1, 2, 2, 2, 1] and found[-99] == 1
