"""Landing-quality reports on hand-built landed rows."""

import datetime as dt

from carelake.operators import landing

SCHEMA = ("record_id long, source_file string, source_system string, loaded_at timestamp, "
          "admission_date date, cost double, department string, ingestion_timestamp timestamp")


def rows():
    t1, t2, t3 = dt.datetime(2024, 1, 3, 23), dt.datetime(2024, 1, 20, 1), dt.datetime(2024, 2, 1)
    d = dt.date(2024, 1, 1)
    return [
        (1, "a.csv", "S1", t1, d, 10.0, "X", t1), (1, "a.csv", "S1", t1, d, 10.0, "X", t1),
        (1, "b.JSON", "S1", t2, d, 12.0, "X", t2),
        (2, "a.csv", "S1", t1, d, None, "X", t1), (2, "c.csv", "S1", t3, None, None, "Y", t3),
        (3, "junk.TXT", "S2", t2, d, 5.0, "X", t2), (3, "junk.TXT", "S2", t2, d, 5.0, "X", t2),
        (4, "noext", "S2", t3, d, 1.0, "X", t3),
    ]


def test_rejected_files(spark):
    got = {(r.source_file, r.rows) for r in landing.rejected_files(spark.createDataFrame(rows(), SCHEMA)).collect()}
    assert got == {("junk.TXT", 2), ("noext", 1)}


def test_arrival_lag(spark):
    got = {r.source_system: r for r in landing.arrival_lag(spark.createDataFrame(rows(), SCHEMA)).collect()}
    s1 = got["S1"]
    assert (s1.files, s1.rows, s1.max_lag_days, s1.late_rows) == (3, 5, 19, 1)
    assert abs(s1.mean_lag_days - (2 + 2 + 19 + 2) / 4) < 1e-12 and s1.late_share == 0.2


def test_resent_records(spark):
    df = spark.createDataFrame(rows(), SCHEMA).filter("source_file NOT IN ('junk.TXT', 'noext')")
    got = {r.record_id: r for r in landing.resent_records(df).collect()}
    assert set(got) == {1, 2}
    assert (got[1].first_file, got[1].latest_file, got[1].cost_changed, got[1].department_changed) == \
        ("a.csv", "b.JSON", True, False)
    assert got[2].cost_changed is False and got[2].department_changed is True
