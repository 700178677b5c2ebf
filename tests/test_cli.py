"""The command-line runner."""

from carelake import cli
from carelake.session import scratch_path


def test_registry_has_the_jobs():
    names = cli.jobs()
    assert {"gold_summary", "silver_refine", "validate_silver", "medallion_run", "stream_sliding_stats",
            "score_cost", "lineage_closure"} <= set(names)
    assert "ingest_landed_files" not in names and "refine_into_silver" not in names


def test_run_writes_the_result(spark, small_dir):
    out = scratch_path(spark, "cli")
    assert cli.main(["gold_summary", small_dir, out]) == 0
    back = spark.read.parquet(out)
    assert back.count() > 0 and back.columns[:3] == ["department", "gender", "diagnosis_code"]
