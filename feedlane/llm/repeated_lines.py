"""Remove lines that repeat others exactly or within a few edits, found by a join on shared parts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlane.llm.blocks import gather, pair_blocks, whole_runs
from feedlane.llm.components import components
from feedlane.llm.near_documents import mix
from feedlane.llm.tables import probably_in, saved

#: Edits between two near lines: enough for a changed word of common length.
EDITS = 5
#: Characters of the shorter line for each edit, so that short lines that differ in meaning stay.
CHARS_PER_EDIT = 10
#: Lines under one key that a task compares with as many others.
BLOCK = 2048
#: Lines that a task aligns with as many others.
ALIGNED_BLOCK = 256
#: A line's characters are counted in this many bins, which rules out most pairs before they are aligned.
_BINS = 64
#: Characters, and pairs of lines, that a Python worker handles at once.
_CHARS, _PAIRS = 1 << 20, 1 << 18
#: Shortest piece of a segment that stands for it, unless the segment is shorter.
_PIECE = 12
#: An odd number and its inverse among 64-bit numbers.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def lines_of(text: str = "text") -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def allowed_edits(length: np.ndarray, edits: int) -> np.ndarray:
    """How many edits a line of this length may be away from one that is no shorter."""
    return np.minimum(edits, length // CHARS_PER_EDIT)


def length_class(length: np.ndarray, edits: int) -> np.ndarray:
    """The shortest length that is cut into segments of the same size as this one.

    Lengths are rounded down to three binary digits, but never past one that allows fewer edits.
    """
    dropped = np.maximum(np.frexp(length)[1] - 3, 0)
    return np.maximum(length >> dropped << dropped, allowed_edits(length, edits) * CHARS_PER_EDIT)


def index_segments(lines: DataFrame, edits: int) -> DataFrame:
    """``key, id``: each line (``id, line``) under its segments, one more than the edits it allows."""
    return _segments(lines, edits, shorter=False)


def probe_segments(lines: DataFrame, edits: int) -> DataFrame:
    """``key, id``: each line under the parts that are segments of any near line no longer than it.

    Segments are counted from the nearer end. Going through a line, its first segment with fewer edits
    up to its end than segments is intact, and has exactly as many edits before it as segments. As the
    same holds from the right, it has moved by no more places than segments lie between it and its end.
    A line's own segments are among these parts.
    """
    return _segments(lines, edits, shorter=True)


def _segments(lines: DataFrame, edits: int, shorter: bool) -> DataFrame:
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            for some in _portions(np.array([len(t) for t in texts], np.int64)):
                found, rows = segment_keys(texts[some], edits, shorter)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(ids[some][rows])], ["key", "id"])

    return lines.select("id", "line").mapInArrow(keys, "key long, id long")


def _portions(sizes: np.ndarray) -> Iterator[slice]:
    """Cut rows into runs of about ``_CHARS`` characters; a longer row is in one with few others."""
    edges = np.flatnonzero(np.diff(np.cumsum(sizes) // _CHARS)) + 1
    for start, end in zip([0, *edges.tolist()], [*edges.tolist(), len(sizes)]):
        if start < end:
            yield slice(start, end)


@lru_cache(maxsize=1)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the base and of its inverse."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(count - 1, b, np.uint64)]) for b in (_BASE, _INVERSE))


def segment_keys(lines: list[str], edits: int, shorter: bool) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the lines' segments and the place in the list of the line that each belongs to.

    With ``shorter``, also of the parts that are segments of a near line no longer than it. A segment
    goes by the piece of it with the least hash. Parts that are a few places apart mostly share that
    piece, and then need one key instead of one each.
    """
    lengths = np.array([len(line) for line in lines], np.int64)
    order = np.argsort(lengths, kind="stable")
    lengths = lengths[order]
    chars = np.frombuffer("".join([lines[i] for i in order]).encode("utf-32-le"), np.uint32)
    power, inverse = _powers(1 << max(len(chars), _CHARS).bit_length())
    sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum(chars * power[: len(chars)], out=sums[1:])
    begins = np.cumsum(lengths) - lengths

    cuts = np.full((edits + 1 if shorter else 1, len(lines)), -1)
    for less in range(len(cuts)):
        other = np.maximum(lengths - less, 0)
        cuts[less] = np.where(allowed_edits(other, edits) >= less, length_class(other, edits), -1)
    keys, rows = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for cut in np.unique(cuts[cuts > 0]).tolist():
        some = np.flatnonzero((cuts == cut).any(0))
        allowed = min(edits, cut // CHARS_PER_EDIT)
        size = cut // (allowed + 1)
        # Pieces of a segment begin at a power of two of places.
        pieces = 1 << max(min(size // 2, size - _PIECE + 1), 1).bit_length() - 1
        piece = size - pieces + 1
        first, last = begins[some[0]], begins[some[-1]] + lengths[some[-1]]
        least = (sums[first + piece : last + 1] - sums[first : last + 1 - piece]) * inverse[first : last + 1 - piece]
        for step in range(pieces.bit_length() - 1):
            least = np.minimum(least[: -(1 << step)], least[1 << step :])
        for end in (0, 1):
            for number in range((allowed + 2 - end) // 2):
                moves = np.arange(-number, number + 1) if shorter else np.zeros(1, np.int64)
                start = number * size if end == 0 else lengths[some, None] - (number + 1) * size
                start = start + moves + np.zeros((len(some), 1), np.int64)
                inside = (start >= 0) & (start + size <= lengths[some, None])
                at = np.where(inside, start + begins[some, None] - first, 0)
                found = least[at]
                for move in range(1, len(moves)):
                    inside[:, move] &= ~((found[:, :move] == found[:, move, None]) & inside[:, :move]).any(1)
                salt = np.uint64((cut * 64 + 2 * number + end) * _BASE % (1 << 64))
                keys.append(mix(found[inside] ^ salt))
                rows.append(order[some[np.nonzero(inside)[0]]])
    return np.concatenate(keys), np.concatenate(rows)


def within_edits(long: Column, short: Column, edits: int) -> Column:
    """Whether two lines are at most ``edits`` apart."""
    return edit_distance(long, short, edits) <= edits


def edit_distance(long: Column, short: Column, edits: int) -> Column:
    """The distance of two lines if it is at most ``edits``, else ``edits + 1``."""

    @F.pandas_udf("int")
    def distance(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(edit_distances(a.tolist(), b.tolist(), edits))

    return distance(long, short)


def edit_distances(a: list[str], b: list[str], edits: int) -> np.ndarray:
    """The distance of each two lines if it is at most ``edits``, else ``edits + 1``."""
    sizes = np.array([max(len(x), len(y)) + 2 * edits for x, y in zip(a, b)], np.int64)
    # One list per number of characters ahead is held at a time.
    portions = _portions(sizes * (2 * edits + 1))
    return np.concatenate([np.empty(0, np.int32), *(_aligned_distances(a[some], b[some], edits) for some in portions)])


def _aligned_distances(a: list[str], b: list[str], edits: int) -> np.ndarray:
    """The same for as many lines as fit in memory together.

    For each number of edits, this finds how far into ``b`` they lead at most when ``a`` is a given
    number of characters ahead. Equal characters are skipped by a list of the next unequal ones.
    """
    size_a, size_b = (np.array([len(line) for line in lines], np.int64) for lines in (a, b))
    # Both lines of a pair begin at the same place, with room for characters ahead or behind.
    width = np.maximum(size_a, size_b) + 2 * edits + 1
    begins = np.cumsum(width) - width + edits
    flat = []
    for lines, sizes, blank in ((a, size_a, -1), (b, size_b, -2)):
        chars = np.full(int(width.sum()) + 2 * edits, blank, np.int32)
        place = np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        chars[place] = np.frombuffer("".join(lines).encode("utf-32-le"), np.int32)
        flat.append(chars)
    total = int(width.sum())
    places = np.arange(total, dtype=np.int32)
    unequal = {}
    for ahead in range(-edits, edits + 1):
        # Before the first line there is nothing to be behind in, so the ends are joined.
        differs = np.roll(flat[0], -ahead)[:total] != flat[1][:total]
        unequal[ahead] = np.minimum.accumulate(np.where(differs, places, np.int32(total))[::-1])[::-1]

    nowhere = np.full(len(a), -total - edits)
    reached = {ahead: nowhere for ahead in range(-edits - 1, edits + 2)}
    found = np.full(len(a), edits + 1, np.int32)
    for count in range(edits + 1):
        before = dict(reached)
        for ahead in range(-count, count + 1):
            if count:
                at = np.maximum(np.maximum(before[ahead] + 1, before[ahead - 1]), before[ahead + 1] + 1)
                at = np.minimum(at, np.minimum(size_b, size_a - ahead))
            else:
                at = np.zeros(len(a), np.int64)
            reached[ahead] = np.where(at >= 0, unequal[ahead][begins + np.maximum(at, 0)] - begins, nowhere)
            done = (size_a - size_b == ahead) & (reached[ahead] >= size_b) & (found > count)
            found[done] = count
    return found


def _lines_in(pairs: DataFrame, docs: DataFrame, *columns: Column) -> DataFrame:
    """``id`` and the given columns of each line that a pair names.

    The ids are written first, so that Spark knows their size before it decides whether texts must move.
    """
    ids = saved(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "line-ids")
    lines = docs.select(F.explode(lines_of()).alias("line")).select(F.xxhash64("line").alias("id"), "line")
    # Most lines are in no pair and need not move to find that out. A semi join would be done before this filter.
    return saved(probably_in(lines, "id", ids).join(ids, "id").select("id", *columns).dropDuplicates(["id"]), "line-details")


def character_counts(lines: list[str]) -> np.ndarray:
    """How often characters of each bin stand in each line, modulo 256."""
    lengths = np.array([len(line) for line in lines], np.int64)
    parts = [np.empty((0, _BINS), np.uint8)]
    for some in _portions(lengths):
        chars = np.frombuffer("".join(lines[some]).encode("utf-32-le"), np.uint32)
        count = some.stop - some.start
        owner = np.repeat(np.arange(count), lengths[some])
        parts.append(np.bincount(owner * _BINS + chars % _BINS, minlength=count * _BINS).astype(np.uint8).reshape(-1, _BINS))
    return np.concatenate(parts)


def _sketched(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        counts = [row.tobytes() for row in character_counts(frame["line"].tolist())]
        yield pd.DataFrame({"id": frame["id"], "length": frame["line"].str.len(), "counts": counts})


def _alike(frame: pd.DataFrame, group: str, counts: np.ndarray, edits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of each two lines of a group that may be near by their lengths and character counts."""
    groups = frame.groupby([group, "lo", "hi"], sort=False).ngroup().to_numpy()
    length = frame["length"].to_numpy()
    # Sorted by length, the lines that are long enough for one follow it.
    order = np.lexsort((length, groups))
    place = (groups[order] << 40) + length[order]
    ids, part, lo, hi = (frame[c].to_numpy() for c in ("id", "part", "lo", "hi"))
    partners = np.searchsorted(place, place + edits, "right") - np.arange(len(place)) - 1
    ends = np.cumsum(partners)
    for start in range(0, int(ends[-1]), _PAIRS):
        pair = np.arange(start, min(start + _PAIRS, int(ends[-1])))
        a = np.searchsorted(ends, pair, "right")
        a, b = order[a], order[a + 1 + pair - (ends[a] - partners[a])]
        # Lines of one block meet once, not again beside each other block.
        own = (np.minimum(part[a], part[b]) == lo[a]) & (np.maximum(part[a], part[b]) == hi[a]) & (ids[a] != ids[b])
        a, b = a[own], b[own]
        # An edit adds at most one character and takes away at most one.
        apart = (counts[a] - counts[b]).view(np.int8)
        more = np.maximum(apart, 0).sum(1, dtype=np.int64)
        close = np.maximum(more, more - apart.sum(1, dtype=np.int64)) <= edits
        yield a[close], b[close]


def _gathered(edits: int):
    """Hang each line under another that it may be near, directly or through others of its group."""

    def links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_runs(frames, ["key", "lo", "hi"]):
            counts = np.frombuffer(b"".join(frame["counts"]), np.uint8).reshape(-1, _BINS)
            ids, root = frame["id"].to_numpy(), np.arange(len(frame))
            for a, b in _alike(frame, "key", counts, edits):
                while (root[a] != root[b]).any():
                    low = np.minimum(root[a], root[b])
                    for side in (root[a], root[b]):
                        np.minimum.at(root, side, low)
                    while (root[root] != root).any():
                        root = root[root]
            hung = root != np.arange(len(frame))
            yield pd.DataFrame({"a": ids[hung], "b": ids[root[hung]]})

    return links


def _aligned(edits: int):
    """Pairs of lines of one component that are near."""

    def links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_runs(frames, ["component", "lo", "hi"]):
            lines, ids = frame["line"].to_numpy(), frame["id"].to_numpy()
            frame = frame.assign(length=frame["line"].str.len())
            for a, b in _alike(frame, "component", character_counts(lines.tolist()), edits):
                shorter = np.minimum(frame["length"].to_numpy()[a], frame["length"].to_numpy()[b])
                near = edit_distances(lines[a].tolist(), lines[b].tolist(), edits) <= allowed_edits(shorter, edits)
                a, b = ids[a[near]], ids[b[near]]
                yield pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return links


def near_lines(docs: DataFrame, edits: int) -> DataFrame:
    """``a, b``: ids of different lines at most ``edits`` and a tenth of the shorter one apart, each pair once.

    An id is the 64-bit hash of a line. The shorter of two near lines has a segment that no edit touches,
    so the longer one finds it under that segment. Lines that share a segment are compared by their
    character counts, which gathers those that may be near; the lines gathered are then aligned. Both
    is done in blocks of bounded size, so that a large group is spread over many tasks and only its
    near pairs are listed.
    """
    lines = docs.select(F.explode(lines_of()).alias("line")).where(F.length("line") >= CHARS_PER_EDIT)
    lines = lines.select(F.xxhash64("line").alias("id"), "line")
    same_key = Window.partitionBy("key")
    met = probe_segments(lines, edits).select(
        "key", F.col("id").alias("b"), F.min("id").over(same_key).alias("a"), F.max("id").over(same_key).alias("last")
    )
    met = saved(met.where("a != last").select("key", "a", "b").distinct(), "met-lines")
    texts = _lines_in(met, docs, F.col("line"))
    counts = texts.mapInPandas(_sketched, "id long, length long, counts binary")
    members = saved(met.select("key", F.col("b").alias("id")).join(counts, "id"), "line-counts")
    blocks = gather(pair_blocks(members, "key", "id", BLOCK), "key", "lo", "hi")
    candidates = components(saved(blocks.mapInPandas(_gathered(edits), "a long, b long"), "line-candidates"))
    whole = saved(texts.join(candidates.withColumnRenamed("node", "id"), "id"), "candidate-lines")
    # Lines are few bytes but much work, so they are dealt by number and not by size.
    tasks, keys = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), ["component", "lo", "hi"]
    blocks = pair_blocks(whole, "component", "id", ALIGNED_BLOCK).repartition(tasks, *keys).sortWithinPartitions(*keys)
    return saved(blocks.mapInPandas(_aligned(edits), "a long, b long"), "line-links")


def without_repeated_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """The documents, each with its text less the lines that an earlier one repeats.

    Adds ``lines, dropped_lines, near_links``: how many lines the text had, how many were removed,
    and how many other lines are near one of its own: within ``edits``, and a tenth of the shorter.
    Columns of the input with these names give way. Lines linked by edits or equal form a class, and
    the first in order of ``doc_id`` and place stays. Blank lines part paragraphs and always stay. Null
    texts stay null; a text whose lines are all repeated becomes empty. Texts are judged at any length.
    """
    added = ("lines", "dropped_lines", "near_links")
    others = [c for c in docs.columns if c.lower() not in ("doc_id", "text", *added)]
    return _judged(docs, edits).select("doc_id", *[F.col("row").getField(c).alias(c) for c in others], "text", *added)


def drop_repeated_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """The same removal with all columns of the input; documents left without any text go as a whole."""
    emptied = (F.col("dropped_lines") > 0) & (F.trim("text") == "")
    columns = [F.col(c) if c in ("doc_id", "text") else F.col("row").getField(c).alias(c) for c in docs.columns]
    return _judged(docs, edits).where(~F.coalesce(emptied, F.lit(False))).select(*columns)


def _judged(docs: DataFrame, edits: int) -> DataFrame:
    """``doc_id, row, text, lines, dropped_lines, near_links``; ``row`` holds the other columns, whatever their names."""
    links = near_lines(docs, edits)
    placed = docs.select("doc_id", F.posexplode(lines_of()).alias("at", "line")).where(F.trim("line") != "")
    placed = saved(placed.select("doc_id", "at", F.xxhash64("line").alias("id")), "line-places")
    first = placed.groupBy("id").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("copies"))
    near = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("links"))
    classes = components(links).select(F.col("node").alias("id"), "component").join(near, "id")
    named = saved(first.join(classes, "id", "left").where("copies > 1 or component is not null"), "repeated-lines")
    earliest = named.where("component is not null").groupBy("component").agg(F.min("first").alias("earliest"))
    kept = named.join(earliest, "component", "left").select(
        "id", F.coalesce("earliest", "first").alias("kept"), F.coalesce("links", F.lit(0)).alias("links")
    )
    repeated = F.struct("doc_id", "at") != F.col("kept")
    changes = placed.join(kept, "id").groupBy("doc_id").agg(
        F.collect_list(F.when(repeated, F.col("at"))).alias("dropped"), F.sum("links").alias("near_links")
    )
    dropped = F.coalesce("dropped", F.array().cast("array<int>"))
    left = F.filter(lines_of(), lambda line, at: ~F.array_contains(F.col("dropped"), at))
    text = F.when(F.size(dropped) > 0, F.array_join(left, "\n")).otherwise(F.col("text"))
    row = F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")])
    return docs.select("doc_id", "text", row.alias("row")).join(changes, "doc_id", "left").select(
        "doc_id",
        "row",
        text.alias("text"),
        F.size(lines_of()).alias("lines"),
        F.size(dropped).alias("dropped_lines"),
        F.coalesce("near_links", F.lit(0)).cast("long").alias("near_links"),
    )
