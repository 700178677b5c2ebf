"""Ranges of load dates answered from stored summaries against the rows themselves."""

import bisect
import math

import pytest

from carelake.plans import quality
from carelake.plans import tables as TB
from carelake.session import scratch_path


@pytest.mark.parametrize("scale", ["odd_dir", "medium_dir"])
def test_profiles_are_close_to_the_rows(spark, scale, request):
    folder = request.getfixturevalue(scale)
    rows = TB.bronze(spark, folder).selectExpr("date_format(ingestion_date, 'yyyy-MM') m", "ingestion_date d", "upper(trim(patient_id)) p", "cost").collect()
    found = quality.load_date_profiles(spark, folder).collect()
    assert {r.period for r in found} == {r.m for r in rows} | {"all"}
    for r in found:
        mine = [x for x in rows if r.period in ("all", x.m)]
        assert (r.row_count, r.from_date, r.to_date) == (len(mine), min(x.d for x in mine), max(x.d for x in mine))
        patients = len({x.p for x in mine} - {None})
        assert abs(r.patients - patients) <= max(2, 0.05 * patients)
        costs = sorted(x.cost for x in mine if x.cost is not None and not math.isnan(x.cost))
        for p, got in ((0.25, r.cost_q1), (0.5, r.cost_median), (0.75, r.cost_q3)):
            low, high = bisect.bisect_left(costs, got) + 1, bisect.bisect_right(costs, got)
            assert low <= high and low - 0.02 * len(costs) - 1 <= p * len(costs) <= high + 0.02 * len(costs) + 1


def test_dates_are_summarized_once(spark, small_dir):
    bronze, path = TB.bronze(spark, small_dir), scratch_path(spark, "summaries")
    early = bronze.filter("ingestion_date < '2024-06-01'")
    quality.store_date_summaries(early, path)
    before = {r.ingestion_date: bytes(r.costs) for r in spark.read.parquet(path).collect()}
    quality.store_date_summaries(bronze, path)
    after = spark.read.parquet(path).collect()
    assert len(after) == bronze.select("ingestion_date").distinct().count() > len(before)
    assert all(bytes(r.costs) == before.get(r.ingestion_date, bytes(r.costs)) for r in after)


def test_dates_without_patients_or_costs(spark):
    rows = spark.createDataFrame([(None, float("nan"), "2024-01-01"), (None, None, "2024-01-02")], "patient_id string, cost double, day string")
    found = quality.profile_ranges(quality.summarize_dates(rows.selectExpr("*", "date(day) ingestion_date")).selectExpr("*", "'all' period")).first()
    assert (found.row_count, found.patients, found.cost_median) == (2, 0, None)
