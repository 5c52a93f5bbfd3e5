"""Compare all members of a group with each other in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_blocks(members: DataFrame, group: str, member: str, block: int) -> DataFrame:
    """Deal each group into blocks of about ``block`` members and pair the blocks.

    Adds ``part`` (the row's own block) and ``lo, hi`` (the pair of blocks that the copy of the row
    is for). Groups of one block stay as they are. A group of any size thus becomes many tasks that
    each hold at most two blocks, and every two members meet in at least one task.
    """
    large = members.groupBy(group).count().where(F.col("count") > block)
    parts = F.coalesce(F.ceil(F.col("count") / block), F.lit(1)).cast("int")
    own = members.join(large, group, "left").withColumn("parts", parts).drop("count")
    own = own.withColumn("part", F.pmod(F.xxhash64(F.col(member), F.lit(17)), F.col("parts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    paired = own.select("*", other)
    return paired.select(
        *[c for c in own.columns if c != "parts"],
        F.least("part", "other").alias("lo"),
        F.greatest("part", "other").alias("hi"),
    )


def gather(frame: DataFrame, *keys: str) -> DataFrame:
    """Bring the rows of each key together, next to each other, for ``runs``."""
    return frame.repartition(*keys).sortWithinPartitions(*keys)


def runs(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The complete groups of a partition sorted by ``keys``, whatever the Arrow batches cut."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        values = [frame[k].to_numpy() for k in keys]
        changes = np.zeros(len(frame) - 1, dtype=bool)
        for v in values:
            changes |= v[1:] != v[:-1]
        starts = [0, *(np.flatnonzero(changes) + 1).tolist(), len(frame)]
        if held and any(held[-1][k].iat[-1] != v[0] for k, v in zip(keys, values)):
            yield _joined(held)
            held = []
        for start, end in zip(starts[:-2], starts[1:-1]):
            held.append(frame.iloc[start:end])
            yield _joined(held)
            held = []
        held.append(frame.iloc[starts[-2] :])
    if held:
        yield _joined(held)


def whole_runs(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of a partition sorted by ``keys``, many groups at a time but none of them cut."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        frame = _joined([*held, frame])
        last = np.ones(len(frame), dtype=bool)
        for key in keys:
            last &= frame[key].to_numpy() == frame[key].iat[-1]
        start = int(last.argmax())
        if start:
            yield frame.iloc[:start]
        held = [frame.iloc[start:]]
    yield from held


def _joined(parts: list[pd.DataFrame]) -> pd.DataFrame:
    return parts[0] if len(parts) == 1 else pd.concat(parts, ignore_index=True)


def nearest_root(near: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the smallest id that its links reach."""
    order = np.argsort(ids, kind="stable")
    near = near[np.ix_(order, order)].copy()
    np.fill_diagonal(near, True)
    label = np.arange(len(ids))
    while True:
        low = np.where(near, label[None, :], len(ids)).min(axis=1)
        low = low[low]
        if (low == label).all():
            break
        label = low
    root = np.empty_like(ids)
    root[order] = ids[order][label]
    return root
