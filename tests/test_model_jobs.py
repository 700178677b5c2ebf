"""Laws of the model jobs over the odd tables (NULLs, repeats, unseen and padded categories)."""

import math

from pyspark.sql import functions as F

from carelake.models.features import assemble_features
from carelake.plans import models as jobs


def test_score_readmission_laws(spark, odd_dir):
    out = jobs.score_readmission(spark, odd_dir).collect()
    for r in out:
        if r.readmission_risk is None:
            assert r.status is None
        else:
            assert 0.0 <= r.readmission_risk <= 1.0
            expected = "Low" if r.readmission_risk < 0.3 else "Moderate" if r.readmission_risk < 0.6 else "High"
            assert r.status == expected
    assert len({r.request_id for r in out}) == len(out)


def test_roundtrip_and_batch(spark, odd_dir):
    rt = jobs.model_roundtrip(spark, odd_dir).collect()
    assert all((a is None and b is None) or (a is not None and math.isclose(a, b, rel_tol=0, abs_tol=0))
               for a, b in ((r.prediction_before, r.prediction_after) for r in rt))
    batch = jobs.batch_cost_scoring(spark, odd_dir)
    assert batch.count() == batch.select("request_id").distinct().count() == len(rt)


def test_refresh_metrics(spark, odd_dir):
    cost = jobs.cost_model_refresh(spark, odd_dir).first()
    assert cost.num_trees == 20 and cost.features == "age,gender,department,diagnosis_code"
    assert cost.n_train > cost.n_test > 0 and cost.rmse > 0
    risk = jobs.readmission_model_refresh(spark, odd_dir).first()
    assert risk.model_type == "random_forest_classifier" and risk.auc > 0.5


def test_features_by_hand(spark):
    rows = spark.createDataFrame([("a", 30, "F"), ("b", 40, "M"), ("c", 50, "F"), ("d", None, "M"), ("e", 60, None), ("f", 20, "F")],
                                 "patient_id string, age int, gender string")
    got = {r.patient_id: r.features for r in assemble_features(rows, ["age"], ["gender"]).collect()}
    assert got == {"a": [30, 0], "b": [40, 1], "c": [50, 0], "e": [60, 2], "f": [20, 0]}


def test_model_jobs_leave_nothing_cached(spark, odd_dir):
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    jobs.regression_rmse(spark, odd_dir).collect()
    jobs.batch_cost_scoring(spark, odd_dir).collect()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= before
