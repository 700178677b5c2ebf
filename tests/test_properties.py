"""Property checks: upsert and latest-row semantics against brute force, and layer invariants."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carelake.operators import cleanse
from carelake.operators.upsert import merge_upsert
from carelake.plans import tables as TB

KEYS = st.sampled_from(["a", "b", " b", "B", "c ", None, "  ", "é"])
ROWS = st.lists(st.tuples(KEYS, st.integers(0, 3), st.integers(0, 5), st.sampled_from(["f.csv", "g.csv"])),
                min_size=0, max_size=25)
SCHEMA = "patient_id string, ingestion_timestamp timestamp, record_id long, source_file string"
SETTINGS = settings(max_examples=40, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))


def to_rows(raw):
    return [(k, dt.datetime(2024, 1, 1, h), r, f) for k, h, r, f in raw]


@SETTINGS
@given(ROWS)
def test_refine_matches_brute_force(spark, raw):
    rows = to_rows(raw)
    got = sorted((tuple(r) for r in cleanse.refine(spark.createDataFrame(rows, SCHEMA)).collect()),
                 key=lambda r: r[0])
    best = {}
    for k, t, r, f in rows:
        if k is None:
            continue
        key = k.upper().strip(" ")
        cand = (t, r, f.upper())
        if key not in best or cand > best[key]:
            best[key] = cand
    expected = sorted(((k, t, r, f) for k, (t, r, f) in best.items()), key=lambda r: r[0])
    assert got == expected


@SETTINGS
@given(st.dictionaries(st.sampled_from("abcdef"), st.one_of(st.none(), st.integers(0, 9))),
       st.dictionaries(st.sampled_from("abcdefg"), st.one_of(st.none(), st.integers(0, 9))))
def test_upsert_matches_dictionary_update(spark, target, source):
    s = "k string, v long"
    t_df = spark.createDataFrame(sorted(target.items()), s)
    s_df = spark.createDataFrame(sorted(source.items()), s)
    merged = dict(target)
    merged.update(source)
    got = {r.k: r.v for r in merge_upsert(t_df, s_df, "k").collect()}
    assert got == merged
    again = {r.k: r.v for r in merge_upsert(merge_upsert(t_df, s_df, "k"), s_df, "k").collect()}
    assert again == merged


def test_layer_invariants(spark, medium_dir):
    silver = TB.silver(spark, medium_dir)
    rows = silver.count()
    assert silver.select("patient_id").distinct().count() == rows
    gold = TB.gold(spark, medium_dir)
    assert gold.agg(F.sum("patient_count")).first()[0] == rows
    # repr makes NaN costs compare equal.
    assert {repr(tuple(r)) for r in TB.silver(spark, medium_dir).repartition(3).collect()} == \
        {repr(tuple(r)) for r in silver.collect()}
