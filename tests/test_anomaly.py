"""Z-score flags and volume drift on hand-built series."""

import datetime as dt
import math
from carelake.operators.aggregate import column_moments


def values(spark, xs):
    return spark.createDataFrame([(float(x) if x is not None else None,) for x in xs], "cost double")


def test_moments_leave_nan_out(spark):
    r = column_moments(values(spark, [1, 3, float("nan"), None]), "cost").first()
    assert r.n == 2 and r.mean == 2.0 and math.isclose(r.stddev, math.sqrt(2))
    r = column_moments(values(spark, [4]), "cost").first()
    assert r.n == 1 and r.stddev is None


def days(spark, counts, start=dt.date(2024, 1, 1), gaps=()):
    rows, d = [], start
    for c in counts:
        while d in gaps:
            d += dt.timedelta(days=1)
        rows += [(d,)] * c
        d += dt.timedelta(days=1)
    return spark.createDataFrame(rows, "admission_date date")
