"""Stored tables are replaced as a whole or not at all."""

import pytest
from pyspark.sql import functions as F

from carelake.plans import layers
from carelake.session import scratch_path
from carelake.sources import files


def stored(spark, path):
    return sorted(r.id for r in files.read_table(spark, path).collect())


def test_broken_write_leaves_the_old_table(spark):
    path = scratch_path(spark, "replaced")
    assert not files.table_exists(spark, path)
    files.overwrite_table(spark.range(3), path)
    failing = spark.range(0, 100, 1, 4).select(F.when(F.col("id") == 99, F.raise_error(F.lit("lost")).cast("long")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="lost"):
        files.overwrite_table(failing, path)
    assert stored(spark, path) == [0, 1, 2]
    before = files.read_table(spark, path)
    files.overwrite_table(before.select((F.col("id") + 10).alias("id")), path)  # a table may be replaced by its own rows
    assert stored(spark, path) == [10, 11, 12]
    assert before.count() == 3


def test_rows_appended_after_a_replacement_join_the_new_table(spark):
    path = scratch_path(spark, "appended")
    rows = spark.range(2).withColumn("day", F.lit("a"))
    files.append_partitioned(rows, path, ["day"])
    files.overwrite_table(rows.filter("id = 1"), path, ["day"])
    files.append_partitioned(rows, path, ["day"])
    assert stored(spark, path) == [0, 1, 1]


def test_any_reader_finds_only_the_new_rows(spark, odd_dir):
    gold = layers.table_overwrite(spark, odd_dir)
    folder = gold.inputFiles()[0].split("/department=")[0]
    found = spark.read.parquet(folder)
    assert set(found.columns) == set(gold.columns)
    assert found.count() == gold.count() == layers.gold_summary(spark, odd_dir).count()


def test_the_catalog_names_the_newest_complete_version(spark):
    path = scratch_path(spark, "published")
    name = "published_" + path.rsplit("-", 1)[-1]
    rows = spark.createDataFrame([(1, ""), (2, None), (3, "A B")], "x int, d string")
    files.overwrite_table(rows, path, ["d"])
    files.publish(spark, path, name)
    reader = spark.table(name)
    part = rows.withColumn("x", F.col("x") + 10)
    part.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(files.next_version(spark, path))  # a writer that was lost
    files.publish(spark, path, name)
    assert sorted(map(str, spark.sql(f"SELECT x, d FROM {name}").collect())) == sorted(map(str, rows.collect()))
    files.overwrite_table(part, path, ["d"])
    files.publish(spark, path, name)
    assert sorted(r.x for r in spark.table(name).collect()) == [11, 12, 13]
    assert sorted(r.x for r in reader.collect()) == [1, 2, 3]  # a reader that has begun isn't disturbed
