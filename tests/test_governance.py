"""Hashing, age bands, masking, redaction and the lineage log."""

import random
from carelake.operators.lineage import first_arrivals, upstream_closure
from carelake.presets import LINEAGE_SCHEMA
from carelake.session import scratch_path
from carelake.sources import lineage_log


def test_lineage_log_append_and_absent(spark):
    path = scratch_path(spark, "lineage")
    assert lineage_log.read_history(spark, path).count() == 0
    lineage_log.record_step(spark, path, "a", "b", "ingestion", None)
    lineage_log.record_step(spark, path, "b", "c", "transformation", "d")
    rows = lineage_log.read_history(spark, path).collect()
    assert len(rows) == 2 and {r.description for r in rows} == {None, "d"}
    assert len(rows[0].timestamp) == len("2024-01-01T00:00:00.000000")


def test_closure_shortest_depth_and_cycles(spark):
    edges = [("a", "b"), ("b", "c"), ("a", "c"), ("c", "d"), ("d", "b"), ("x", "y"), ("x", "y")]
    log = spark.createDataFrame([("t", s, t, "k", None) for s, t in edges], LINEAGE_SCHEMA)
    got = {(r.dataset, r.upstream): r.depth for r in upstream_closure(log).collect()}
    assert got[("c", "a")] == 1 and got[("d", "a")] == 2 and got[("b", "a")] == 1
    assert got[("b", "b")] == 3 and got[("y", "x")] == 1
    assert len(got) == 13 and not any(d == "a" for d, _ in got)


def test_first_arrivals_follow_time(spark):
    draw = random.Random(4)
    steps = [("file/", "bronze", 2), ("bronze", "silver", 1), ("bronze/", "silver//", 3), ("x", "x", 1), ("silver", "bronze", 3)]
    steps += [(f"n{draw.randrange(8)}", f"n{draw.randrange(2, 8)}", draw.randrange(12)) for _ in range(40)]
    stamp = lambda t: f"2024-01-01T{t:02}:00:00" + (".000000" if t % 2 else "")
    log = spark.createDataFrame([(stamp(t), a, b, "k", None) for a, b, t in steps] + [("yesterday", "new", "bronze", "k", None)], LINEAGE_SCHEMA)
    got = {(r.dataset, r.origin): r.first_at.hour for r in first_arrivals(log.select("timestamp", "source", "target")).collect()}

    steps = [(a.rstrip("/"), b.rstrip("/"), t) for a, b, t in steps]
    want = {}
    for origin in {a for a, _, _ in steps} - {b for _, b, _ in steps}:
        reached = {(origin, -1)}
        while more := {(b, t) for a, b, t in steps for x, at in reached if x == a and t >= at} - reached:
            reached |= more
        want |= {(d, origin): min(t for x, t in reached if x == d) for d, _ in reached if d != origin}
    assert got == want and got[("silver", "file")] == 3
