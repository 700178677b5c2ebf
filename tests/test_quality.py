"""Expectations, suites, health score, freshness and stored reports."""

import datetime as dt

from carelake.operators import quality as Q
from carelake.presets import GOLD_RULES, SILVER_RULES
from carelake.session import scratch_path
from carelake.sources import reports


def test_between_counts_outside_and_nan(spark):
    df = spark.createDataFrame([(0, 1.0), (120, float("nan")), (None, None), (121, 5.0)], "age int, cost double")
    got = {r.column_name: r.violations for r in Q.expect_between(df, {"age": (0, 120), "cost": (0, 10)}).collect()}
    assert got == {"age": 1, "cost": 1}


def test_in_set_is_exact_and_ignores_null(spark):
    df = spark.createDataFrame([("M",), ("F\t",), (None,), ("f",)], "gender string")
    r = Q.expect_in_set(df, {"gender": ["M", "F", "O"]}).first()
    assert r.violations == 2 and r.success is False


def test_not_null_counts_null_not_empty(spark):
    df = spark.createDataFrame([("",), (None,), ("x",)], "patient_id string")
    assert Q.expect_not_null(df, ["patient_id"]).first().violations == 1


def silver_rows(spark):
    schema = ("patient_id string, admission_date date, age int, cost double, gender string, diagnosis_code string")
    d = dt.date(2024, 1, 1)
    return spark.createDataFrame([
        ("P1", d, 40, 100.0, "M", "I10"),
        ("P2", d, 200, 100.0, "F", "I10"),
        ("P3", None, None, None, None, None),
        ("P4", d, 30, float("nan"), "O", "A1"),
    ], schema)


def test_suite_one_row_per_rule(spark):
    out = Q.suite_results(silver_rows(spark), SILVER_RULES).orderBy("rule_no").collect()
    assert [r.violations for r in out] == [0, 1, 1, 1, 0, 1]
    assert all(r.layer_success is False for r in out)


def test_health_score(spark):
    r = Q.health_score(silver_rows(spark), SILVER_RULES).first()
    assert (r.rows, r.passing) == (4, 1) and r.health_score == 0.25
    empty = spark.createDataFrame([], silver_rows(spark).schema)
    assert Q.health_score(empty, SILVER_RULES).first().health_score is None


def test_freshness(spark):
    ts = [("A", dt.datetime(2024, 1, 2, 12)), ("A", dt.datetime(2024, 1, 1)), ("B", dt.datetime(2024, 1, 1, 11))]
    df = spark.createDataFrame(ts, "source_system string, ingestion_timestamp timestamp")
    got = {r.source_system: (r.age_hours, r.is_fresh) for r in Q.freshness(df).collect()}
    assert got == {"A": (0.0, True), "B": (25.0, False)}


def test_reports_are_appended(spark):
    gold = spark.createDataFrame([(5, 100.0), (20000, 1.0)], "patient_count long, total_billing double")
    path = scratch_path(spark, "reports")
    for hour in (1, 2):
        clock = dt.datetime(2024, 1, 1, hour)
        reports.save_reports(Q.report_entry(gold, GOLD_RULES, "gold", clock), path)
    stored = reports.read_reports(spark, path).collect()
    assert len(stored) == 2 and all(r.success is False for r in stored)
    assert stored[0].metrics == {"rows": 2.0, "patient_count.between": 1.0, "total_billing.between": 0.0}


def test_gate_raises_after_storing_reports(spark):
    import pytest

    from carelake.plans.quality import QualityGateError, run_quality_gate

    silver = silver_rows(spark)
    gold = spark.createDataFrame([(5, 100.0)], "patient_count long, total_billing double")
    path = scratch_path(spark, "gate")
    table = run_quality_gate(silver, gold, path, dt.datetime(2024, 1, 1))
    assert table.count() == 8 and table.filter("layer = 'gold'").first().layer_success is True
    with pytest.raises(QualityGateError):
        run_quality_gate(silver, gold, path, dt.datetime(2024, 1, 2), fail_on_error=True)
    assert reports.read_reports(spark, path).count() == 4


def test_suite_outcome_matches_lazy_results(spark):
    silver = silver_rows(spark)
    outcome = Q.evaluate_suite(silver, SILVER_RULES)
    lazy = [tuple(r) for r in Q.suite_results(silver, SILVER_RULES).orderBy("rule_no").collect()]
    assert [tuple(r) for r in outcome.results_frame(spark).collect()] == lazy
    clock = dt.datetime(2024, 1, 1)
    assert outcome.report_frame(spark, "silver", clock).first().asDict() == \
        Q.report_entry(silver, SILVER_RULES, "silver", clock).first().asDict()


def test_quality_report_job_matches_rule_rows(spark, odd_dir):
    from carelake.plans import quality as jobs
    from carelake.plans import tables as TB

    stored = {r.layer: r for r in jobs.quality_report(spark, odd_dir).collect()}
    assert set(stored) == {"silver", "gold"}
    assert stored["silver"].report_time == stored["gold"].report_time
    for layer, job, table in (("silver", jobs.validate_silver, TB.silver), ("gold", jobs.validate_gold, TB.gold)):
        rules = job(spark, odd_dir).collect()
        expected = {f"{r.column_name}.{r.rule}": float(r.violations) for r in rules}
        expected["rows"] = float(table(spark, odd_dir).count())
        assert stored[layer].metrics == expected
        assert stored[layer].success == rules[0].layer_success
