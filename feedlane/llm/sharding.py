"""Deal documents into shards of near-equal size by cutting their metadata space like a k-d tree."""

from __future__ import annotations

import heapq
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlane.llm.tables import saved

#: Bins of one pass of the search for a median, and buckets per shard when its rows are numbered.
BINS = 256
BUCKETS = 256
#: Units above a shard's size divided by this are placed one by one, after the tree is cut.
HEAVY = 50


@dataclass
class Cell:
    """A cell of the tree with ``leaves`` shards: its widest dimension, and where to cut it."""

    leaves: int
    bytes: int
    dimension: int
    start: int
    end: int
    missing: float
    cut: int | None = None

    @property
    def step(self) -> int:
        return max(1, -(-(self.end - self.start) // BINS))


def _per_node(cells: dict[int, Cell], shards: int, value: Callable[[Cell], int], other: int) -> Column:
    """A constant of each row's cell, looked up by the number of its first shard."""
    return F.element_at(
        F.array(*[F.lit(value(cells[n]) if n in cells else other).cast("long") for n in range(shards)]), F.col("node") + 1
    )


def _find_cuts(units: DataFrame, names: list[str], cells: dict[int, Cell], shards: int) -> None:
    """Find where the wanted share of each cell's bytes lies below the cut.

    Sums over a few hundred bins per cell close in on the cut, pass by pass, until a bin is one value
    wide or no longer matters. Only the sums reach Spark's driver.
    """
    while searched := {n: c for n, c in cells.items() if c.cut is None}:
        value = F.element_at(F.array(*names), _per_node(searched, shards, lambda c: c.dimension + 1, 1).cast("int"))
        placed = units.where(F.col("node").isin(*searched)).select(
            "node",
            "bytes",
            (value - _per_node(searched, shards, lambda c: c.start, 0)).alias("above"),
            _per_node(searched, shards, lambda c: c.step, 1).alias("step"),
        )
        bins = placed.where(F.col("above").between(0, F.col("step") * BINS - 1)).groupBy("node", F.expr("above div step").alias("bin"))
        sums: dict[int, list[tuple[int, int]]] = {}
        for row in bins.agg(F.sum("bytes").alias("bytes")).collect():
            sums.setdefault(row.node, []).append((row.bin, row.bytes))
        for node, cell in searched.items():
            step = cell.step
            for place, found in sorted(sums[node]):
                if found >= cell.missing:
                    break
                cell.missing -= found
            if step == 1 or found <= cell.bytes / 10_000:
                cell.cut = cell.start + step * (place + (cell.missing > found / 2))
            cell.start, cell.end = cell.start + step * place, cell.start + step * (place + 1)


def _leaves(units: DataFrame, names: list[str], shards: int) -> DataFrame:
    """Halve every cell's shards, level by level, along the dimension in which it is widest."""
    spread = [(F.max(n) - F.min(n) + 1).cast("double").alias(n) for n in names]
    whole = units.agg(*spread).first()
    leaves = {0: shards}
    units = units.withColumn("node", F.lit(0))
    while any(count > 1 for count in leaves.values()):
        cells = {}
        for row in units.groupBy("node").agg(F.sum("bytes"), *[f(n) for n in names for f in (F.min, F.max)]).collect():
            node, total, *ends = row
            if leaves[node] > 1:
                at = max(range(len(names)), key=lambda i: (ends[2 * i + 1] - ends[2 * i] + 1) / whole[i])
                share = total * (leaves[node] // 2) / leaves[node]
                cells[node] = Cell(leaves[node], total, at, ends[2 * at], ends[2 * at + 1] + 1, share)
        _find_cuts(units, names, cells, shards)
        value = F.element_at(F.array(*names), _per_node(cells, shards, lambda c: c.dimension + 1, 1).cast("int"))
        beyond = F.col("node").isin(*cells) & (value >= _per_node(cells, shards, lambda c: c.cut, 0))
        moved = _per_node(cells, shards, lambda c: c.leaves // 2, 0)
        units = saved(units.withColumn("node", (F.col("node") + F.when(beyond, moved).otherwise(0)).cast("int")), "cells")
        for node, count in list(leaves.items()):
            if count > 1:
                leaves[node], leaves[node + count // 2] = count // 2, count - count // 2
    return units


def shard_documents(docs: DataFrame, shards: int, dimensions: dict[str, Column]) -> DataFrame:
    """Deal all documents into ``shards`` of near-equal bytes; ``doc_id, size, text_crc32, shard, slot``.

    A document's size is its text's UTF-8 length plus 8; a null text has length 0. ``dimensions``
    names whole-number metadata columns, which place a document in space; nulls count as 0. The
    tree cuts the widest dimension at the median of the bytes, in proportion to the shards on either
    side, until each leaf is one shard. ``slot`` numbers a shard's documents from 0 without gaps.

    Equal texts stay together and take the least metadata among them, unless their group is larger
    than a shard; such a group is spread. Groups that are large for a shard, of which there can only
    be ``shards * HEAVY``, go to the lightest shard at the end, largest first.
    """
    text = F.coalesce("text", F.lit(""))
    names = list(dimensions)
    rows = saved(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text, F.length(text)).alias("content"),
            *[F.coalesce(value.cast("long"), F.lit(0)).alias(name) for name, value in dimensions.items()],
        ),
        "document-sizes",
    )
    target = max(1, (rows.agg(F.sum("size")).first()[0] or 0) // shards)
    # Groups beyond a shard's size, fewer than there are shards.
    spread = {r.content: -(-r.size * HEAVY // target) for r in rows.groupBy("content").agg(F.sum("size").alias("size")).where(F.col("size") > target).collect()}
    parts = F.lit(1)
    for content, count in spread.items():
        parts = F.when(F.col("content") == content, F.lit(count)).otherwise(parts)
    unit = F.when(parts > 1, F.xxhash64("content", F.pmod(F.xxhash64("doc_id"), parts))).otherwise(F.col("content"))
    rows = rows.withColumn("unit", unit)
    # A dimension's value comes first and the unit's hash second, so that ties can be cut as well.
    tied = [
        (F.shiftleft(F.least(F.greatest(F.min(n), F.lit(-(2**30))), F.lit(2**30)), 32) + F.pmod(F.col("unit"), F.lit(2**32))).alias(n)
        for n in names
    ]
    units = saved(rows.groupBy("unit").agg(F.sum("size").alias("bytes"), *tied), "shard-units")

    placed = _leaves(units, names, shards).select("unit", "bytes", F.col("node").alias("shard"))
    heavy = {r.unit: r.bytes for r in placed.where(F.col("bytes") * HEAVY > target).collect()}
    light = placed.where(F.col("bytes") * HEAVY <= target)
    sums = {r.shard: r.bytes for r in light.groupBy("shard").agg(F.sum("bytes").alias("bytes")).collect()}
    lightest = [(sums.get(shard, 0), shard) for shard in range(shards)]
    heapq.heapify(lightest)
    chosen = []
    for unit_id, size in sorted(heavy.items(), key=lambda item: (-item[1], item[0])):
        filled, shard = heapq.heappop(lightest)
        chosen.append((unit_id, shard))
        heapq.heappush(lightest, (filled + size, shard))
    moved = docs.sparkSession.createDataFrame(chosen, "unit long, moved int")
    homes = placed.join(F.broadcast(moved), "unit", "left").select("unit", F.coalesce("moved", "shard").alias("shard"))
    return _numbered(saved(rows.join(homes, "unit").select("doc_id", "size", "text_crc32", "shard"), "shard-rows"))


def _numbered(rows: DataFrame) -> DataFrame:
    """Number each shard's rows from 0: buckets are numbered in parallel and then lined up."""
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS)).cast("int")
    rows = rows.withColumn("bucket", bucket)
    counts = rows.groupBy("shard", "bucket").count()
    before = F.expr("coalesce(sum(count) over (partition by shard order by bucket rows between unbounded preceding and 1 preceding), 0)")
    starts = counts.select("shard", "bucket", before.alias("before"))  # shards * BUCKETS rows at most
    place = F.expr("row_number() over (partition by shard, bucket order by doc_id) - 1")
    return rows.withColumn("place", place).join(F.broadcast(starts), ["shard", "bucket"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).cast("long").alias("slot")
    )
