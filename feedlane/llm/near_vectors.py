"""Near-duplicate vectors within a label, found by refining a graph of nearest neighbours."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlane.llm.blocks import gather, nearest_root, pair_blocks, runs
from feedlane.llm.components import components
from feedlane.llm.tables import saved

BLOCK = 512


@dataclass(frozen=True)
class Search:
    """``neighbours`` outside its own group are kept per vector while the graph is refined.

    Refinement ends when sampled vectors have found ``recall`` of their true links: ``audited`` of
    all, and as many of those in small groups or none. It fails when ``rounds`` do not suffice.
    """

    neighbours: int = 10
    rounds: int = 40
    audited: int = 200
    recall: float = 0.98


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, unit`` of the vectors that can have links: finite, not zero, with a label."""

    def scale(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            units = []
            for x in frame["embedding"]:
                x = np.asarray(x, np.float64)
                top = np.abs(x).max()
                x = x / top  # keeps the squares of very large or small components in range
                units.append((x / math.sqrt(x @ x)).tobytes())
            yield frame[["vec_id", "label"]].assign(unit=units)

    usable = (
        F.col("label").isNotNull()
        & F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    chosen = vectors.where(F.coalesce(usable, F.lit(False)))
    return chosen.select("vec_id", F.col("label").cast("string"), "embedding").mapInPandas(
        scale, "vec_id long, label string, unit binary"
    )


def _matrix(units: pd.Series) -> np.ndarray:
    """Vectors of one group as rows; shorter ones are filled with zeros."""
    length = max(map(len, units))
    return np.frombuffer(b"".join(u.ljust(length, b"\0") for u in units), np.float64).reshape(len(units), -1)


def _nearest(ids: np.ndarray, units: np.ndarray, parts: np.ndarray, count: int) -> pd.DataFrame:
    """The ``count`` nearest of each vector among those of other parts."""
    likeness = units @ units.T
    likeness[parts[:, None] == parts[None, :]] = -2
    count = min(count, len(ids) - 1)
    best = np.argpartition(-likeness, count - 1, axis=1)[:, :count]
    at = np.repeat(np.arange(len(ids)), count)
    found = pd.DataFrame({"a": ids[at], "b": ids[best.ravel()], "likeness": likeness[at, best.ravel()]})
    return found[found["likeness"] > -2]


def _neighbours_in(keys: list[str], count: int):
    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        for group in runs(frames, keys):
            group = group.drop_duplicates("vec_id")
            if len(group) > 1:
                found.append(_nearest(group["vec_id"].to_numpy(), _matrix(group["unit"]), group["part"].to_numpy(), count))
            if len(found) > 500:
                yield pd.concat(found)
                found = []
        if found:
            yield pd.concat(found)

    return find


def _closest(graph: DataFrame, of: str, count: int) -> DataFrame:
    """The best ``count`` rows per vector; Spark keeps no more than that per task before it shuffles."""
    other = "b" if of == "a" else "a"
    order = Window.partitionBy(of).orderBy(F.desc("likeness"), other)
    return graph.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count).drop("place")


def _cells(units: DataFrame, turn: int) -> DataFrame:
    """Deal vectors into cells of one label and alike directions, about 64 each; a fuller cell is split at random."""
    planes = F.greatest(F.lit(0), F.ceil(F.log2(F.col("count") / 64))).cast("int")
    sized = units.join(units.groupBy("label").count(), "label").select("vec_id", "label", "unit", "part", planes.alias("planes"))

    def locate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if frame.empty:
                continue
            rows, planes = _matrix(frame["unit"]), frame["planes"].to_numpy(np.int64)
            # One row per plane, so that the first planes are the same however many follow.
            normals = np.random.default_rng(turn).standard_normal((planes.max(), 4096))
            sides = rows @ normals[:, np.arange(rows.shape[1]) % 4096].T > 0
            cell = sides @ (1 << np.arange(planes.max(), dtype=np.int64)) & ((1 << planes) - 1)
            yield frame.drop(columns="planes").assign(cell=cell)

    placed = sized.mapInPandas(locate, "vec_id long, label string, unit binary, part long, cell long")
    cell = F.xxhash64("label", "cell").alias("cell")
    dealt = saved(placed.select("vec_id", "unit", "part", cell), "cells")
    large = dealt.groupBy("cell").count().where("count > 128")
    spread = F.pmod(F.xxhash64("vec_id", F.lit(turn)), F.coalesce(F.ceil(F.col("count") / 128), F.lit(1)))
    return dealt.join(large, "cell", "left").withColumn("spread", spread).drop("count")


def _between(graph: DataFrame, units: DataFrame) -> DataFrame:
    """The rows of the graph whose ends are still in different parts."""
    a, b = (units.select(F.col("vec_id").alias(end), F.col("part").alias(f"part_{end}")) for end in "ab")
    return graph.join(a, "a").join(b, "b").where("part_a != part_b").select("a", "b", "likeness")


def _refined(graph: DataFrame, units: DataFrame, count: int) -> DataFrame:
    """Introduce the neighbours of each vector to one another and keep the best of what they find."""
    out = graph.select("a", "b", "likeness")
    back = _closest(graph.select(F.col("b").alias("a"), F.col("a").alias("b"), "likeness"), "a", count)
    own = units.select(F.col("vec_id").alias("a"), F.col("vec_id").alias("b"), F.lit(1.0).alias("likeness"))
    around = out.unionByName(back).unionByName(own).select("a", F.col("b").alias("vec_id"))
    hoods = gather(around.join(units.select("vec_id", "unit", "part"), "vec_id"), "a")
    met = hoods.mapInPandas(_neighbours_in(["a"], 3), "a long, b long, likeness double")
    return _closest(graph.unionByName(met).dropDuplicates(["a", "b"]), "a", count)


def _links(threshold: float):
    """Count every link within a block pair, and tie linked vectors to their smallest."""

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in runs(frames, ["component", "lo", "hi"]):
            ids, part = group["vec_id"].to_numpy(), group["part"].to_numpy()
            units = _matrix(group["unit"])
            near = units @ units.T >= threshold
            np.fill_diagonal(near, False)
            roots = nearest_root(near, ids)
            if group["lo"].iat[0] != group["hi"].iat[0]:  # links inside a block are counted in its own task
                near &= part[:, None] != part[None, :]
            counts = near @ group["copies"].to_numpy()
            yield pd.DataFrame({"vec_id": ids, "links": counts, "root": roots})

    return link


def _recall(units: DataFrame, threshold: float, search: Search) -> float:
    """Share of true links that lie within a part, as the mean over sampled vectors that have links.

    Vectors in parts of few members are sampled and judged apart too, as large groups would hide
    them; the lower share counts. The samples have a fixed size and are compared with all vectors.
    """
    large = units.groupBy("part").count().where(F.col("count") > search.neighbours)
    order = F.xxhash64("vec_id")
    rest = units.join(large, "part", "left_anti").select(*units.columns)
    samples = [frame.orderBy(order).limit(search.audited).toPandas() for frame in (units, rest)]
    sample = pd.concat(samples).drop_duplicates("vec_id")
    if sample.empty:
        return 1.0
    parts = sample["part"].to_numpy()
    ids, labels, rows = sample["vec_id"].to_numpy(), sample["label"].to_numpy(), _matrix(sample["unit"])

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if frame.empty:
                continue
            other = _matrix(frame["unit"])
            width = max(rows.shape[1], other.shape[1])
            fill = lambda m: np.pad(m, ((0, 0), (0, width - m.shape[1])))
            near = (fill(rows) @ fill(other).T >= threshold) & (labels[:, None] == frame["label"].to_numpy()[None, :])
            near &= ids[:, None] != frame["vec_id"].to_numpy()[None, :]
            inside = near & (parts[:, None] == frame["part"].to_numpy()[None, :])
            yield pd.DataFrame({"vec_id": ids, "links": near.sum(axis=1), "found": inside.sum(axis=1)})

    compared = units.mapInPandas(compare, "vec_id long, links long, found long")
    sums = compared.groupBy("vec_id").agg(F.sum("links").alias("links"), F.sum("found").alias("found")).where("links > 0").toPandas()
    shares = sums["found"] / sums["links"]
    few = shares[sums["links"] <= search.neighbours]
    return min((float(s.mean()) for s in (shares, few) if len(s)), default=1.0)


def near_vector_groups(vectors: DataFrame, threshold: float = 0.93, search: Search = Search()) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``threshold``.

    Takes ``vec_id, embedding, label``; returns ``vec_id, n_links, component_id, kept`` for every
    row. Null labels, and vectors that are null, zero, empty or not finite, have no links. Equal
    vectors count as one until the end.

    The graph starts from cells of alike directions. Each round lets the neighbours of a vector meet
    and keeps the best few per vector. A list full of links may hide more: it grows to the whole group
    that the links join, and the search goes on among vectors outside that group until the list
    reaches below the threshold. Groups are compared exactly in blocks at the end. Sampled vectors
    compared with all others measure what is still missing; too low a share is an error.
    """
    units = saved(unit_vectors(vectors), "unit-vectors")
    copies = (
        units.groupBy("label", "unit").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
    )
    copies = saved(copies, "distinct-vectors")
    distinct = copies.select(F.col("rep").alias("vec_id"), "label", "unit")

    graph = groups = None
    parts = distinct.withColumn("part", F.col("vec_id"))
    for turn in range(search.rounds):
        cells = gather(_cells(parts, turn), "cell", "spread")
        found = cells.mapInPandas(
            _neighbours_in(["cell", "spread"], search.neighbours), "a long, b long, likeness double"
        )
        if graph is not None:
            found = _between(graph, parts).unionByName(found).dropDuplicates(["a", "b"])
        graph = saved(_closest(found, "a", search.neighbours), "neighbours")
        graph = saved(_refined(graph, parts, search.neighbours), "neighbours")
        links = graph.where(F.col("likeness") >= threshold).select("a", "b")
        if groups is not None:
            links = links.unionByName(groups.toDF("a", "b"))
        groups = components(links)
        part = F.coalesce("component", "vec_id").alias("part")
        parts = saved(distinct.join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left").select("vec_id", "label", "unit", part), "parts")
        lists = graph.groupBy("a").agg(F.count("*").alias("size"), F.min("likeness").alias("least"))
        full = lists.where((F.col("size") >= search.neighbours) & (F.col("least") >= threshold))
        if full.isEmpty() and _recall(parts, threshold, search) >= search.recall:
            break
    else:
        share = _recall(parts, threshold, search)
        raise RuntimeError(f"{search.rounds} rounds found {share:.1%} of the sampled links, not {search.recall:.1%}")

    members = copies.withColumnRenamed("rep", "vec_id").join(groups.withColumnRenamed("node", "vec_id"), "vec_id")
    compared = gather(pair_blocks(members, "component", "vec_id", BLOCK), "component", "lo", "hi")
    linked = saved(compared.mapInPandas(_links(threshold), "vec_id long, links long, root long"), "vector-links")
    joined = components(linked.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counted = linked.groupBy("vec_id").agg(F.sum("links").alias("links"))

    named = (
        copies.withColumnRenamed("rep", "vec_id")
        .join(counted, "vec_id", "left")
        .join(joined.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "label",
            "unit",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
    resolved = units.join(named, ["label", "unit"]).select("vec_id", "n_links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return vectors.select("vec_id").join(resolved, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )
