"""Runs of daily volume against exhaustive search, and the days planted in the landed admissions."""

import datetime as dt
import os
import random
from itertools import combinations

import numpy as np
import pytest

from carelake.operators import segments
from carelake.plans import quality


@pytest.mark.parametrize("seed", range(12))
def test_runs_are_the_cheapest(seed):
    draw = random.Random(seed)
    level = np.array([draw.choice([0, 1, 1, 1.5, 4]) for _ in range(11)], float)
    penalty = draw.choice([0.0, 0.3, 2.0])

    def cost(starts):
        ends = [*starts[1:], len(level)]
        return round(sum(((level[a:b] - level[a:b].mean()) ** 2).sum() + penalty for a, b in zip(starts, ends)), 7), len(starts), starts

    every = [[0, *c] for k in range(len(level)) for c in combinations(range(1, len(level)), k)]
    assert segments.cut_runs(level, penalty) == min(map(cost, every))[2]


def test_runs_follow_each_other_and_find_the_outage(spark, medium_dir):
    large_dir = os.path.join(os.path.dirname(medium_dir), "sf0.1")  # enough rows a day to tell an outage from chance
    rows = quality.volume_change_points(spark, large_dir).orderBy("source_system", "first_day").collect()
    for a, b in zip(rows, rows[1:]):
        assert a.source_system != b.source_system or b.first_day == a.last_day + dt.timedelta(days=1)
    outage = dt.date(2024, 7, 14)
    assert any(r.first_day <= outage <= r.last_day and r.avg_level < 0.5 for r in rows)


def test_one_day_and_no_days(spark):
    rows = spark.createDataFrame([("a", dt.date(2024, 1, 1)), ("a", None), (None, dt.date(2024, 1, 2))], "s string, d date")
    got = segments.change_points(rows, "s", "d").collect()
    assert sorted((r.s or "", r.avg_count) for r in got) == [("", 1.0), ("a", 1.0)]
    assert segments.change_points(rows.limit(0), "s", "d").collect() == []
