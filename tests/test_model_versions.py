"""Cost model versions side by side, and the calibrated risk of a true readmission."""

import datetime as dt
import random

import pytest
from carelake.models.features import hash_split
from carelake.plans import models as jobs
from carelake.session import scratch_path


def test_equal_versions_and_none(spark):
    path = scratch_path(spark, "equals")
    assert jobs.read_versions(spark, path).count() == 0
    at = dt.datetime(2024, 1, 1)
    rows = [(v, at, 1, 1, e, 1, "", "") for v, e in ((1, 2.0), (2, 1.5), (3, 1.5), (4, 3.0))]
    spark.createDataFrame(rows, jobs.VERSION_SCHEMA).write.parquet(path)
    assert [r.version for r in jobs.read_versions(spark, path).filter("serving").collect()] == [3]


def test_readmission_outcomes_over_odd_tables(spark, odd_dir):
    got = jobs.readmission_outcome_model(spark, odd_dir)
    assert got.columns == ["record_id", "readmitted_30d", "risk", "status"]
    assert got.count() == got.select("record_id").distinct().count() > 0
    assert got.filter("risk IS NULL OR readmitted_30d IS NULL").isEmpty()
