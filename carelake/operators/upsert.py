"""Keyed upsert and key clustering on plain Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from carelake.presets import KEY


def merge_upsert(target: DataFrame | None, source: DataFrame, key: str | Sequence[str] = KEY) -> DataFrame:
    """Upsert ``source`` into ``target`` by ``key``.

    A matched key takes the source row whole (NULLs included), a new key is inserted and a
    target-only key is kept; there is no recency test and no delete. ``source`` must be unique
    on the key. With no target the result is the source. The plan is a left-anti join of the
    target against the source keys plus a union, so only the key column of the source is
    shuffled against the target; adaptive execution broadcasts the key side when it is small.
    """
    if target is None:
        return source
    keys = [key] if isinstance(key, str) else list(key)
    kept = target.join(source.select(*keys), on=keys, how="left_anti").select(*target.columns)
    return kept.unionByName(source.select(*target.columns))


def cluster_by_key(df: DataFrame, key: str = KEY, partition_by: Sequence[str] = ("source_system",)) -> DataFrame:
    """Order rows for a clustered write: range-partition on (partition columns, key), sort within tasks.

    Written with ``partitionBy(*partition_by)``, every file then covers a key range that does not
    overlap the other files of its folder, and its rows are sorted by key. The number of range
    partitions is left to adaptive execution, which coalesces adjacent ranges into target-sized
    files.
    """
    cols = [*partition_by, key]
    return df.repartitionByRange(*cols).sortWithinPartitions(*cols)
