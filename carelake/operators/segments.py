"""Change points of daily volumes: each group's days cut into runs of one level, at the least total cost."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Cost of a run, in squared typical differences between neighbouring days, times the logarithm of the number of days.
PENALTY = 10.0


def cut_runs(level: np.ndarray, penalty: float) -> list[int]:
    """Where the runs begin: least sum of squared differences to each run's mean, plus ``penalty`` per run.

    Of equal totals the fewest runs, then the earliest beginnings. Worked out from the last day back, so each day looks at every end of its run once.
    """
    n = len(level)
    total, squares = (np.r_[0.0, np.cumsum(x)] for x in (level, level * level))
    best, runs, following = np.zeros(n + 1), np.zeros(n + 1, int), np.full(n + 1, n)
    close = 1e-9 * (1 + squares[-1])
    for i in range(n - 1, -1, -1):
        ends = np.arange(i + 1, n + 1)
        spread = squares[ends] - squares[i] - (total[ends] - total[i]) ** 2 / (ends - i)
        cost = np.maximum(spread, 0) + penalty + best[ends]
        equal = np.flatnonzero(cost <= cost.min() + close)
        k = equal[np.argmin(runs[ends[equal]])]
        best[i], runs[i], following[i] = cost[k], runs[ends[k]] + 1, ends[k]
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = following[at]
    return starts


def describe_runs(counts: np.ndarray, weekday: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Where the runs of one series of daily counts begin, and each day's level: its count by the mean of its weekday."""
    mean = np.array([counts[weekday == d].mean() if (weekday == d).any() else 0.0 for d in range(7)])[weekday]
    level = np.divide(counts, mean, out=np.zeros(len(counts)), where=mean > 0)
    typical = float(np.median(np.abs(np.diff(level)))) if len(level) > 1 else 0.0
    return cut_runs(level, PENALTY * typical**2 * np.log(len(level))), level


def change_points(rows: DataFrame, group: str, day: str) -> DataFrame:
    """``group``, first_day, last_day, avg_level and avg_count of every run of days with one level of volume.

    Days without rows between a group's first and last count as zero; rows without a day are left out. Rows are
    counted before they meet, so a task holds a number per day of one group.
    """
    daily = rows.filter(F.col(day).isNotNull()).groupBy(F.col(group).alias("of"), F.col(day).alias("day")).agg(F.count("*").alias("n"))

    def run(part: pd.DataFrame) -> pd.DataFrame:
        series = part.assign(day=pd.to_datetime(part["day"])).set_index("day")["n"]
        series = series.reindex(pd.date_range(series.index.min(), series.index.max()), fill_value=0)
        counts = series.to_numpy(float)
        starts, level = describe_runs(counts, series.index.weekday.to_numpy())
        ends = [*starts[1:], len(counts)]
        return pd.DataFrame([(part["of"].iloc[0], series.index[a].date(), series.index[b - 1].date(), level[a:b].mean(), counts[a:b].mean()) for a, b in zip(starts, ends)],
                            columns=["of", "first_day", "last_day", "avg_level", "avg_count"])

    return daily.groupBy("of").applyInPandas(run, f"of {rows.schema[group].dataType.simpleString()}, first_day date, last_day date, avg_level double, avg_count double") \
        .withColumnRenamed("of", group)
