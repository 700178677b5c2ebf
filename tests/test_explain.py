"""Contributions of features to predicted costs."""

from carelake.models import explain, forest
from carelake.plans import models as jobs
from carelake.plans import tables
from carelake.session import scratch_path


def test_contributions_add_up(spark, small_dir):
    got = jobs.explain_cost_prediction(spark, small_dir).collect()
    requests = {r.request_id: r for r in tables.table(spark, small_dir, "score_requests").collect()}
    assert sorted(r.request_id for r in got) == sorted(requests)
    known = [r for r in got if requests[r.request_id].age is not None]
    assert all(abs(sum(r[1:6]) - r.predicted_cost) < 0.01 for r in known) and len({r.base_cost for r in known}) == 1
    assert all(set(r[1:]) == {None} for r in got if requests[r.request_id].age is None)
    mean = forest.model_rows(tables.silver(spark, small_dir)).agg({"cost": "avg"}).first()[0]
    assert abs(known[0].base_cost - mean) < 0.05 * mean
    assert all(any(r[i] for r in known) for i in range(2, 6))


def test_only_the_feature_that_matters_gets_credit(spark):
    schema = "patient_id string, age int, gender string, department string, diagnosis_code string, cost double"
    silver = spark.createDataFrame([(f"P{i}", 40, "F", "AB"[i % 2], "X", [100.0, 300.0][i % 2]) for i in range(200)], schema)
    fitted = forest.fit_cost_model(silver)
    path = scratch_path(spark, "model")
    forest.save_model(fitted.model, path)
    fitted.release()
    requests = spark.createDataFrame([(1, 40, "f", " a", "X"), (2, 40, None, "B", "new"), (3, None, "F", "A", "X")],
                                     "request_id long, age int, gender string, department string, diagnosis_code string")
    a, b, none = sorted(explain.explain_cost(forest.load_model(path), explain.saved_nodes(spark, path), requests).collect())
    assert (a.age_part, a.gender_part, a.diagnosis_part) == (b.age_part, b.gender_part, b.diagnosis_part) == (0, 0, 0)
    assert a.department_part < 0 < b.department_part and none.predicted_cost is none.base_cost is None
