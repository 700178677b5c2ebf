"""Generalized publication: bounds kept, groups apart, and none that could still be cut."""

import random

import pytest

from carelake.operators.generalize import generalize
from carelake.plans import governance

COLUMNS = ["age", "gender", "department"]
RANGES = [f"{c}_{end}" for c in COLUMNS for end in ("from", "to")]


def place(value):
    """NULL sorts before all others."""
    return (value is not None, value)


def allowed(rows, k, l):
    return len(rows) >= k and len({r["diagnosis_code"] for r in rows}) >= l


def check(got, k, l):
    groups = {}
    for r in got:
        groups.setdefault(r["group_id"], []).append(r)
    for rows in groups.values():
        assert allowed(rows, k, l) and {r["group_size"] for r in rows} == {len(rows)}
        for c in COLUMNS:
            values = sorted({r[c] for r in rows}, key=place)
            assert {(r[f"{c}_from"], r[f"{c}_to"]) for r in rows} == {(values[0], values[-1])}
            for v in values[:-1]:
                lower = [r for r in rows if place(r[c]) <= place(v)]
                upper = [r for r in rows if place(r[c]) > place(v)]
                assert not (allowed(lower, k, l) and allowed(upper, k, l))
    boxes = {g: rows[0] for g, rows in groups.items()}
    for r in got:
        assert [g for g, b in boxes.items() if all(place(b[f"{c}_from"]) <= place(r[c]) <= place(b[f"{c}_to"]) for c in COLUMNS)] == [r["group_id"]]
    return len(groups)


@pytest.mark.parametrize("seed,n", [(1, 9), (2, 60), (3, 400)])
def test_groups_by_brute_force(spark, seed, n):
    draw = random.Random(seed)
    rows = [(draw.choice([None, *range(-1, 12)]), draw.choice([None, "F", "M"]), draw.choice(["ÄRZTE", "ZOO", "", None]),
             draw.choice([None, "a", "b", "c", "d"]), i) for i in range(n)]
    df = spark.createDataFrame(rows, "age int, gender string, department string, diagnosis_code string, cost int")
    got = generalize(df, COLUMNS, "diagnosis_code", 4, 2).collect()
    assert sorted(r.cost for r in got) == list(range(n))
    assert check(got, 4, 2) >= n // 40


def test_too_few_rows_or_diagnoses_publish_nothing(spark):
    schema = "age int, gender string, department string, diagnosis_code string"
    few = spark.createDataFrame([(1, "F", "X", "a"), (2, "F", "X", "b")], schema)
    same = spark.createDataFrame([(i, "F", "X", "a") for i in range(9)], schema)
    for df in (few, same, few.limit(0)):
        assert generalize(df, COLUMNS, "diagnosis_code", 3, 2).count() == 0


def test_published_extract(spark, odd_dir):
    out = governance.generalized_extract(spark, odd_dir)
    assert out.columns == ["group_id", *RANGES, "group_size", "diagnosis_code", "cost", "readmitted"]
    rows = governance.T.silver(spark, odd_dir)
    assert out.count() == rows.count() and out.agg({"group_size": "min"}).first()[0] >= 5
