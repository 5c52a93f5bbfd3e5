"""How much the vocabularies of a language's sources differ, and which terms set each source apart.

Every source of a language has a sorted array of (term id, count). Two sources are compared by a
sparse merge of their arrays, so that only terms that at least one of them uses cost any work; the
terms that neither uses all have the same price and are added by their number.

All prices are whole numbers. A term's share in a group is ``1 + floor(10^9 (count + 2) / (N + 2 V))``
with the N occurrences of the language's V kept terms in the group. Two shares p and q differ by
``floor((p - q)^2 / (p + q))``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlane.llm.tables import saved

#: Terms are runs of letters A to Z and of all characters beyond ASCII; only A to Z are lower-cased.
_AS_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: A task hands on its counts whenever it holds this many terms.
HELD_TERMS = 400_000
#: Term ids are merged in ranges of 2^12, so an array has at most that many entries.
_RANGE_BITS = 12
SCALE = 1_000_000_000


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, count, docs``: occurrences of each term and documents with it.

    A term can have several rows; their numbers add up. Null languages, sources and texts are empty.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        held = 0
        for batch in batches:
            langs, sources, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)
            for group, text in zip(zip(langs, sources), texts):
                terms = text.as_py().translate(_AS_TERMS).split()
                counts, holders = found.setdefault(group, (Counter(), Counter()))
                held -= len(counts)
                counts.update(terms)
                holders.update(set(terms))
                held += len(counts)
                if held > HELD_TERMS:
                    yield from _count_rows(found)
                    found, held = {}, 0
        yield from _count_rows(found)

    columns = [F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")]
    as_bytes = docs.select(*columns).withColumn("text", F.encode("text", "UTF-8"))
    return as_bytes.mapInArrow(count, "lang string, source string, term string, count long, docs long")


def _count_rows(found: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
    for (lang, source), (counts, holders) in found.items():
        terms = pa.array(list(counts), pa.binary()).cast(pa.string())
        size = len(terms)
        numbers = [pa.array(list(counts.values()), pa.int64()), pa.array([holders[t] for t in counts], pa.int64())]
        names = [pa.array([value] * size, pa.string()) for value in (lang, source)]
        yield pa.RecordBatch.from_arrays([*names, terms, *numbers], ["lang", "source", "term", "count", "docs"])


def share(count: np.ndarray | int, occurrences: int, terms: int) -> np.ndarray | int:
    """A count's share of a group in billionths, rounded down, plus one."""
    if np.max(count, initial=0) > (1 << 63) // SCALE - 3:
        count = np.asarray(count, object)  # too large to multiply in 64 bits
    return ((count + 2) * SCALE // (occurrences + 2 * terms) + 1).astype(np.int64)


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def matches(ids: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ids that two sorted arrays share; the shorter one gallops through the longer."""
    if len(ids) > len(others):
        there, here = matches(others, ids)
        return here, there
    place = np.searchsorted(others, ids)
    inside = np.flatnonzero(place < len(others))
    hit = inside[others[place[inside]] == ids[inside]]
    return hit, place[hit]


def merge_groups(a: dict, b: dict, terms: int) -> tuple[int, int]:
    """The summed difference over the terms that either group uses, and the number of these terms."""
    p, q = share(a["counts"], a["n"], terms), share(b["counts"], b["n"], terms)
    none = np.zeros(1, np.int64)
    no_p, no_q = share(none, a["n"], terms), share(none, b["n"], terms)
    in_a, in_b = matches(a["ids"], b["ids"])
    total = difference(p[in_a], q[in_b]).sum()
    total += difference(np.delete(p, in_a), no_q).sum() + difference(no_p, np.delete(q, in_b)).sum()
    return int(total), len(p) + len(q) - len(in_a)


def typical_terms(group: dict, whole: dict, terms: int, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and differences of the terms that a group uses more than its whole language, best first."""
    here, there = matches(group["ids"], whole["ids"])
    p, q = share(group["counts"][here], group["n"], terms), share(whole["counts"][there], whole["n"], terms)
    more = np.flatnonzero(p > q)
    value, ids = difference(p[more], q[more]), group["ids"][here[more]]
    best = np.lexsort((ids, -value))[:top]
    return ids[best], value[best]


_MERGED = "lang string, source string, other string, id long, value long, used long"


def _merge_pairs(top: int):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in range(batch.num_rows):
                value = {name: batch.column(name)[row] for name in batch.schema.names}
                a, b = ({"ids": value[f"{s}_ids"].values.to_numpy(), "counts": value[f"{s}_counts"].values.to_numpy(),
                         "n": value[f"{s}_n"].as_py()} for s in ("a", "b"))
                lang, source, other, terms = (value[k].as_py() for k in ("lang", "a_source", "b_source", "terms"))
                if other is None:
                    found = typical_terms(a, b, terms, top)
                    rows += [(lang, source, None, int(i), int(v), None) for i, v in zip(*found)]
                else:
                    total, used = merge_groups(a, b, terms)
                    rows.append((lang, source, other, None, total, used))
            types = [pa.string()] * 3 + [pa.int64()] * 3
            columns = list(zip(*rows)) or [()] * len(types)
            names = [field.split()[0] for field in _MERGED.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return merge


def _arrays(counts: DataFrame, *keys: str) -> DataFrame:
    """One row per key and range of term ids, with the ids in order and their counts."""
    listed = counts.groupBy(*keys, "range").agg(F.sort_array(F.collect_list(F.struct("id", "count"))).alias("held"))
    return listed.select(*keys, "range", F.col("held.id").alias("ids"), F.col("held.count").alias("counts"))


def _price(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare every two sources of a language, and every source with its whole language.

    Reads ``text, lang, source``; nulls count as empty text. A language keeps the terms that at least
    ``min_docs`` of its documents hold. Returns ``lang, source, part, item, value, rank``:

    - ``pair``: the difference to each other source of the language, summed over all kept terms;
    - ``term``: the ``top`` terms that the source uses more than its language does.

    Sources without any kept term are compared like all others. A language without kept terms gives
    differences of 0. An empty table gives no rows. Equal values are ranked by item.

    A source may hold most rows: its counts are summed where the texts are read. Arrays are merged per
    range of term ids, so neither a large vocabulary nor a large source ends up in one task.
    """
    by_term = Window.partitionBy("lang", "term")
    # One shuffle by language and term serves both the sums per source and the documents per language.
    summed = count_terms(docs).repartition("lang", "term").groupBy("lang", "source", "term")
    summed = summed.agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    kept = saved(
        summed.withColumn("docs", F.sum("docs").over(by_term)).where(F.col("docs") >= min_docs).drop("docs"),
        "kept-terms",
    )
    # Ids follow the order of the terms' bytes, so ties between terms can be settled by id.
    in_order = kept.select("lang", "term").distinct().orderBy("lang", "term")
    terms = saved(in_order.withColumn("id", F.monotonically_increasing_id()), "term-ids")
    counts = kept.join(terms, ["lang", "term"]).withColumn("range", F.shiftright("id", _RANGE_BITS))
    counts = saved(counts.select("lang", "source", "range", "id", "count"), "term-counts")

    sizes = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    occurrences = counts.groupBy("lang", "source").agg(F.sum("count").alias("n"))
    groups = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"))
    groups = groups.distinct().join(occurrences, ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = saved(groups.fillna(0, ["n", "terms"]), "source-sizes")

    empty = F.array().cast("array<bigint>")
    ranges = counts.select("lang", "range").distinct()
    of_source = groups.join(ranges, "lang").join(_arrays(counts, "lang", "source"), ["lang", "source", "range"], "left")
    of_source = of_source.withColumns({name: F.coalesce(name, empty) for name in ("ids", "counts")})
    whole = _arrays(counts.groupBy("lang", "range", "id").agg(F.sum("count").alias("count")), "lang")
    whole = whole.join(groups.groupBy("lang").agg(F.sum("n").alias("n")), "lang").withColumn("source", F.lit(None).cast("string"))

    sides = ("source", "n", "ids", "counts")
    a = of_source.select("lang", "range", "terms", *[F.col(c).alias(f"a_{c}") for c in sides])
    b = of_source.select("lang", "range", *sides).unionByName(whole.select("lang", "range", *sides))
    b = b.select("lang", "range", *[F.col(c).alias(f"b_{c}") for c in sides])
    pairs = a.join(b, ["lang", "range"]).where(F.col("b_source").isNull() | (F.col("a_source") < F.col("b_source")))
    merged = saved(pairs.drop("range").mapInArrow(_merge_pairs(top), _MERGED), "merged-sources")

    return _pair_rows(groups, merged).unionByName(_term_rows(terms, merged, top)).select(
        "lang", "source", "part", "item", "value", "rank"
    )


def _pair_rows(groups: DataFrame, merged: DataFrame) -> DataFrame:
    one_way = merged.where(F.col("other").isNotNull()).groupBy("lang", "source", "other")
    one_way = one_way.agg(F.sum("value").alias("value"), F.sum("used").alias("used"))
    back = one_way.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value", "used")
    both = one_way.unionByName(back)
    absent = F.lit(1) + F.call_function("div", F.lit(2 * SCALE), F.col("n") + 2 * F.col("terms"))
    sides = groups.withColumn("absent", F.when(F.col("terms") > 0, absent))
    others = sides.select("lang", F.col("source").alias("other"), F.col("absent").alias("other_absent"))
    pairs = sides.join(others, "lang").where(F.col("source") != F.col("other")).join(both, ["lang", "source", "other"], "left")
    unused = (F.col("terms") - F.coalesce("used", F.lit(0))) * _price(F.col("absent"), F.col("other_absent"))
    total = F.coalesce("value", F.lit(0)) + F.coalesce(unused, F.lit(0))
    rows = pairs.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), total.alias("value"))
    best_first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(best_first))


def _term_rows(terms: DataFrame, merged: DataFrame, top: int) -> DataFrame:
    best_first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "id")
    best = merged.where(F.col("id").isNotNull()).withColumn("rank", F.row_number().over(best_first))
    named = best.where(F.col("rank") <= top).join(terms.select("id", F.col("term").alias("item")), "id")
    return named.select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank")
