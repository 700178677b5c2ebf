"""Dashboard figures against brute-force computations on hand-built rows."""

import math
import random

import numpy as np

from carelake.operators import aggregate, distribution


def test_kpis_example(spark):
    gold = spark.createDataFrame([("A", 1, 100.0, 100.0), ("B", 3, 200.0, 600.0), ("B", 2, None, None)],
                                 "department string, patient_count long, avg_billing double, total_billing double")
    r = aggregate.executive_kpis(gold).first()
    assert (r.total_patients, r.avg_treatment_cost, r.weighted_avg_cost, r.total_revenue, r.departments) == \
        (6, 150.0, 175.0, 700.0, 2)
    empty = aggregate.executive_kpis(spark.createDataFrame([], gold.schema)).first()
    assert empty.total_patients is None and empty.departments == 0


def test_revenue_share_zero_total(spark):
    gold = spark.createDataFrame([("A", 0.0), ("B", 0.0), (None, None)], "department string, total_billing double")
    assert all(r.share is None for r in aggregate.revenue_share(gold).collect())


def rows(seed=1, n=400):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        g = rnd.choice(["M", "F", None, "O"])
        age = rnd.choice([None] + list(range(0, 90)) + [200, 240])
        cost = rnd.choice([None, float("nan")] + [round(rnd.uniform(500, 15000), 2) for _ in range(5)])
        out.append((f"P{i}", g, age, rnd.choice(["X", "Y", None]), cost, "I10"))
    return out


SCHEMA = "patient_id string, gender string, age int, department string, cost double, diagnosis_code string"


def quantile(sorted_vals, p):
    pos = p * (len(sorted_vals) - 1)
    k = math.floor(pos)
    hi = sorted_vals[min(k + 1, len(sorted_vals) - 1)]
    return sorted_vals[k] + (pos - k) * (hi - sorted_vals[k])


def test_box_stats_brute_force(spark):
    data = rows()
    df = spark.createDataFrame(data, SCHEMA)
    got = {(r.series, r.grp): r for r in distribution.box_stats(df).collect()}
    for series, gi, vi in (("age_by_gender", 1, 2), ("cost_by_department", 3, 4)):
        groups = {}
        for r in data:
            groups.setdefault(r[gi], [])
            v = r[vi]
            if v is not None and not (isinstance(v, float) and math.isnan(v)):
                groups[r[gi]].append(float(v))
        for g, vals in groups.items():
            r = got[(series, g)]
            assert r.n == len(vals)
            if not vals:
                assert r.q1 is None and r.lower_whisker is None
                continue
            vals.sort()
            q1, med, q3 = (quantile(vals, p) for p in (0.25, 0.5, 0.75))
            assert math.isclose(r.q1, q1) and math.isclose(r.median, med) and math.isclose(r.q3, q3)
            iqr = q3 - q1
            assert r.lower_whisker == min(v for v in vals if v >= q1 - 1.5 * iqr)
            assert r.upper_whisker == max(v for v in vals if v <= q3 + 1.5 * iqr)


def test_approx_box_stats_rank_error(spark):
    data = rows(seed=3, n=3000)
    df = spark.createDataFrame(data, SCHEMA)
    for r in distribution.approx_box_stats(df).collect():
        if r.series != "age_by_gender" or r.n == 0:
            continue
        vals = sorted(float(x[2]) for x in data if x[1] == r.grp and x[2] is not None)
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            target = math.ceil(p * len(vals))
            assert ranks and min(abs(k - target) for k in ranks) <= math.ceil(0.001 * len(vals))
        assert r.q1 <= r.median <= r.q3


def test_histogram_bins_and_sum(spark):
    data = rows(seed=5)
    df = spark.createDataFrame(data, SCHEMA)
    out = distribution.grouped_histogram(df, "age", "gender", 30).collect()
    ages = [r[2] for r in data if r[2] is not None]
    assert sum(r["count"] for r in out) == len(ages)
    lo, hi = min(ages), max(ages)
    for r in out:
        members = [a for a in ages if min(int((a - lo) * 30 // (hi - lo)) + 1, 30) == r.bin]
        assert r.bin_start <= min(members) and (max(members) < r.bin_end or r.bin == 30)
    const = spark.createDataFrame([("M", 7), ("F", 7)], "gender string, age int")
    assert {r.bin for r in distribution.grouped_histogram(const, "age", "gender").collect()} == {1}


def test_scatter_sample_brute_force(spark):
    import hashlib

    data = rows(seed=9, n=300)
    df = spark.createDataFrame(data, SCHEMA)
    got = {r.patient_id for r in distribution.scatter_sample(df, per_group=20).collect()}
    expected = set()
    for dept in ("X", "Y", None):
        usable = [r for r in data if r[3] == dept and r[2] is not None and r[4] is not None and not math.isnan(r[4])]
        usable.sort(key=lambda r: hashlib.md5(r[0].encode()).hexdigest())
        expected |= {r[0] for r in usable[:20]}
    assert got == expected


def test_outliers_never_null_or_nan(spark):
    df = spark.createDataFrame(rows(seed=11), SCHEMA)
    out = distribution.box_outliers(df, distribution.box_stats(df)).collect()
    assert all(r.value is not None and not np.isnan(r.value) for r in out)
    assert any(r.value >= 200 for r in out if r.series == "age_by_gender")
