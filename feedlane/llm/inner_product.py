"""Exact nearest rows by inner product, with bounds from segment means and deviations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlane.llm.tables import saved

#: Segments per vector at each step of the bounds, coarse to fine.
RESOLUTIONS = (4, 16)
BLOCK = 2048


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, codes``: each component as ``floor(scale * x)``.

    Vectors that are null or hold null or non-finite components are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    codes = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("codes")
    return vectors.where(F.col("embedding").isNotNull() & finite).select("vec_id", codes)


def _packed(vectors: DataFrame, side: str, rows: int) -> DataFrame:
    """Bundle about BLOCK vectors into one row: ``side`` number, ids and codes as bytes."""
    blocks = max(1, -(-rows // BLOCK))

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("vec_id")
        length = max(map(len, frame["codes"]))
        codes = np.zeros((len(frame), length), np.int64)
        for i, x in enumerate(frame["codes"]):
            codes[i, : len(x)] = x
        ids = frame["vec_id"].to_numpy(np.int64)
        return pd.DataFrame({side: [frame["part"].iat[0]], "ids": [ids.tobytes()], "codes": [codes.tobytes()]})

    part = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("part")
    return vectors.select("vec_id", "codes", part).groupBy("part").applyInPandas(
        pack, f"{side} int, ids binary, codes binary"
    )


def _segments(codes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Per segment, the scaled mean and the scaled deviation, so that products of both sum up."""
    edges = np.linspace(0, codes.shape[1], min(count, codes.shape[1]) + 1).astype(int)
    means, deviations = [], []
    for start, end in zip(edges[:-1], edges[1:]):
        part = codes[:, start:end]
        mean = part.mean(axis=1)
        means.append(mean * np.sqrt(end - start))
        deviations.append(np.sqrt(((part - mean[:, None]) ** 2).sum(axis=1)))
    return np.stack(means, axis=1), np.stack(deviations, axis=1)


def _exact(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Integer inner products; floats carry them exactly while they stay below 2^53."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * queries.shape[-1]
    if largest < 2**53:
        return (queries.astype(np.float64) @ rows.T.astype(np.float64)).astype(np.int64)
    return queries @ rows.T


def best_in_block(q_ids, queries, ids, rows, count: int) -> pd.DataFrame:
    """The ``count`` best rows of a block for each query of a block.

    An inner product is at most the sum, over segments, of the product of the means and the product
    of the deviations. The rows with the best coarse bounds are computed first; their ``count``-th
    score then rules out every row whose bound lies below it, at each resolution in turn.
    """
    width = max(queries.shape[1], rows.shape[1])
    queries = np.pad(queries, ((0, 0), (0, width - queries.shape[1])))
    rows = np.pad(rows, ((0, 0), (0, width - rows.shape[1])))
    found = []
    bounds = []
    for resolution in RESOLUTIONS:
        (qm, qd), (rm, rd) = (_segments(x.astype(np.float64), resolution) for x in (queries, rows))
        bounds.append(qm @ rm.T + qd @ rd.T)
    first = min(4 * count + 1, len(ids))
    for i, query in enumerate(queries):
        other = ids != q_ids[i]
        ahead = np.argpartition(-bounds[-1][i], first - 1)[:first]
        ahead = ahead[other[ahead]]
        scores = np.sort(_exact(query[None, :], rows[ahead])[0])[::-1]
        left = np.flatnonzero(other)
        if len(scores) >= count:
            floor = float(scores[count - 1])
            for bound in bounds:
                slack = 1e-9 * np.abs(bound[i][left]) + 1e-6
                left = left[bound[i][left] + slack >= floor]
        exact = _exact(query[None, :], rows[left])[0]
        best = np.lexsort((ids[left], -exact))[:count]
        found.append(pd.DataFrame({"query_id": q_ids[i], "vec_id": ids[left][best], "score": exact[best]}))
    return pd.concat(found)


def top_inner_products(vectors: DataFrame, is_query: Column, count: int = 5) -> DataFrame:
    """For each query row, the ``count`` other rows with the highest integer inner product.

    Returns ``query_id, rank, vec_id, score``; ties go to the smaller ``vec_id``, and a table with
    fewer rows gives fewer results. ``is_query`` is a condition on ``vec_id``. Vectors of unequal
    length are compared as if filled with zeros.

    Queries and rows are bundled into blocks of bounded size, and each pair of blocks is one row of
    work. Only the best few per query and block go on to the final ranking.
    """
    whole = saved(whole_vectors(vectors), "whole-vectors")
    queries = whole.where(is_query)
    n_queries, n_rows = queries.count(), whole.count()
    asked = saved(_packed(queries, "asked", n_queries).toDF("asked", "q_ids", "q_codes"), "query-blocks")
    blocks = max(1, -(-n_queries // BLOCK))
    rows = _packed(whole, "block", n_rows).withColumn("asked", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for pair in frame.itertuples():
                q_ids, ids = np.frombuffer(pair.q_ids, np.int64), np.frombuffer(pair.ids, np.int64)
                q_codes = np.frombuffer(pair.q_codes, np.int64).reshape(len(q_ids), -1)
                codes = np.frombuffer(pair.codes, np.int64).reshape(len(ids), -1)
                yield best_in_block(q_ids, q_codes, ids, codes, count)

    paired = rows.join(asked, "asked").repartition("asked", "block")
    found = paired.mapInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")
