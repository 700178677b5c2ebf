"""Streams that remember: resent messages and running baselines, however the stream is cut. Messages are made up for the tests."""

import datetime as dt
import json
import random
import statistics

import pytest

from carelake.plans import streams
from carelake.presets import RAW_MESSAGE_SCHEMA
from carelake.session import scratch_path
from carelake.sources import messages

START = dt.datetime(2024, 12, 1, 12, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def sent():
    draw, at, rows = random.Random(8), START, []
    for k in range(120):
        at += dt.timedelta(seconds=draw.choice([0, 1, 20, 60, 61]))
        body = {"department": draw.choice(["a", " A ", "b", None]), "cost": draw.choice([10.0, 10.0, 12.5, 900.0, None])}
        rows.append((1000 + 7 * k, 0, "t", None, draw.choice([json.dumps(body).encode(), b'{"cost": 1}', b"", b"{broken"]), at))
    return rows


def folder_of(spark, rows, cuts):
    folder = scratch_path(spark, "topic")
    for a, b in zip([0, *cuts], [*cuts, len(rows)]):
        spark.createDataFrame(rows[a:b], RAW_MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return folder


@pytest.mark.parametrize("cuts", [(), (40, 41)])
def test_resent_messages_meet_once(spark, sent, cuts):
    folder, sink, checkpoint = folder_of(spark, sent, cuts), scratch_path(spark, "pairs"), scratch_path(spark, "pairs-checkpoint")
    for _ in range(2):  # the second run goes on from the checkpoint and finds nothing new
        streams.pair_resent(messages.message_files(spark, folder, max_files_per_trigger=1), sink, checkpoint)
    got = sorted((r.original_offset, r.copy_offset, r.seconds_between) for r in spark.read.parquet(sink).collect())
    want = sorted((a[0], b[0], (b[5] - a[5]).total_seconds()) for a in sent for b in sent
                  if a[4] == b[4] and a[4][-1:] == b"}" and a[0] < b[0] and 0 <= (b[5] - a[5]).total_seconds() <= 60)
    assert got == want and len(want) > 10


@pytest.mark.parametrize("cuts", [(), (30, 31, 90)])
def test_baselines_do_not_depend_on_the_cut(spark, sent, cuts, monkeypatch):
    monkeypatch.setattr(streams.baseline, "SLICE", 10)
    folder = folder_of(spark, sent, cuts)
    places = [scratch_path(spark, name) for name in ("costs", "baselines", "costs-checkpoint")]
    for _ in range(2):
        streams.watch_departments(messages.message_files(spark, folder, max_files_per_trigger=1), *places)
    got = {r.msg_offset: r for r in spark.read.parquet(places[0]).collect()}
    seen = {}
    for offset, *_, body, _ in sent:
        value = json.loads(body) if body[-1:] == b"}" else {}
        if value.get("department") is None or value.get("cost") is None:
            assert offset not in got
            continue
        before, r = seen.setdefault(value["department"].strip().upper(), []), got.pop(offset)
        mean = statistics.fmean(before) if before else None
        spread = statistics.stdev(before) if len(before) > 1 else None
        assert (r.baseline_count, r.baseline_mean, r.baseline_std) == (len(before), pytest.approx(mean), pytest.approx(spread))
        assert r.is_spike == bool(spread and abs(value["cost"] - mean) > 3 * spread)
        before.append(value["cost"])
    assert not got and seen
