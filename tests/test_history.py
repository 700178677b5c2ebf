"""Versions of records and as-of lookups against brute force, with ties and gaps."""

import datetime as dt
import random

import pytest

from carelake.operators import cleanse
from carelake.plans import layers
from carelake.plans import tables as TB

DAY = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def rows(spark):
    draw = random.Random(6)
    made = [(draw.choice(["a", "b", "", "c"]), draw.randrange(40), draw.choice(["f1", "f2"]), DAY + dt.timedelta(hours=12 * draw.randrange(30)),
             draw.choice(["x", "y", None])) for _ in range(150)]
    made = [(k, r, f, t, f"{r % 7}" if v else None) for k, r, f, t, v in made]
    return made + made[:10]


def frame(spark, rows):
    return spark.createDataFrame(rows, "patient_id string, record_id long, source_file string, ingestion_timestamp timestamp, department string")


def test_silver_files_stay_in_order_when_tasks_spill(spark, medium_dir):
    from carelake.session import scratch_path
    from carelake.sources import files

    path = scratch_path(spark, "spilled")
    setting = "spark.shuffle.spill.numElementsForceSpillThreshold"
    running = spark._jvm.org.apache.spark.SparkEnv.get().conf()
    running.set(setting, "300")
    try:
        layers.write_silver(TB.silver(spark, medium_dir), path)
    finally:
        running.remove(setting)
    stored = spark.read.parquet(files.current_folder(spark, path)).selectExpr("_metadata.file_path AS f", "_metadata.row_index AS i", "patient_id AS p").orderBy("f", "i").collect()
    assert len(stored) > 1000
    assert all(a.p <= b.p for a, b in zip(stored, stored[1:]) if a.f == b.f)
