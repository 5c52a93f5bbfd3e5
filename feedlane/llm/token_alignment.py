"""Align the tokens that two tokenizers cut a text into, and count which tokens stand for each other.

Where a token of each tokenizer ends at the same byte, the text falls into groups; the tokens of a
group are linked. A stretch of text gives a ``Fragment``: tokens before its first common end, whole
groups, and tokens after its last common end. Fragments join associatively, so a long document is
cut into byte ranges that different tasks read, and a tree of joins puts it together again.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Collection, Iterable, Iterator
from functools import partial
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlane.llm.byte_pairs import SPLIT, read_ranks, text_blocks, worker_encoder
from feedlane.llm.tables import saved

#: Texts with more characters are cut into ranges of about this length.
RANGE_CHARS = 1 << 15
#: Fragments that one task joins in each step of the tree.
FAN_IN = 16
#: Words whose alignment a Python worker remembers.
REMEMBERED = 150_000
#: At most this many pairs hold a larger share of all links than one in as many; these are broadcast.
FREQUENT = 1 << 19
#: Results are handed on whenever they hold this many links.
_HELD_LINKS = 500_000
#: Documents whose words or links a task handles at once.
_HELD_ROWS = 64
_BETWEEN_WORDS = re.compile(r"(?<=\S)(?= \S)")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>\Z")

Side = tuple[list[int], list[int]]  # token ids and the bytes at which the tokens end


class Fragment(NamedTuple):
    """What is known about a stretch of text; ``head`` and ``tail`` hold ids of both tokenizers.

    ``head`` ends at the stretch's first common end. Without one, ``closed`` is false and all tokens
    are in ``head``. ``groups`` are those after the head, as text; ``links`` the linked id pairs in
    them, with repeats, as bytes. ``sizes`` counts the tokens of either side in ``groups``.
    """

    head: tuple[list[int], list[int]] = ([], [])
    closed: bool = False
    groups: list[bytes] = []
    links: list[bytes] = []
    sizes: tuple[int, int] = (0, 0)
    tail: tuple[list[int], list[int]] = ([], [])


#: A stretch that begins and ends at the same common end.
NOTHING = Fragment(closed=True)


def one_group(a: list[int], b: list[int]) -> Fragment:
    """A single group between two common ends."""
    if not a and not b:
        return NOTHING
    text = ",".join(map(str, a)) + "|" + ",".join(map(str, b)) + ";"
    links = array("q", [x << 32 | y for x in a for y in b]).tobytes()
    return Fragment(closed=True, groups=[text.encode()], links=[links], sizes=(len(a), len(b)))


def join(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two stretches that follow each other."""
    if not left.closed:
        return right._replace(head=_both(left.head, right.head))
    if not right.closed:
        return left._replace(tail=_both(left.tail, right.head))
    middle = one_group(*_both(left.tail, right.head))
    return Fragment(
        left.head, True, left.groups + middle.groups + right.groups, left.links + middle.links + right.links,
        tuple(map(sum, zip(left.sizes, middle.sizes, right.sizes))), right.tail,
    )


def _both(x: tuple[list[int], list[int]], y: tuple[list[int], list[int]]) -> tuple[list[int], list[int]]:
    return x[0] + y[0], x[1] + y[1]


def fragment(a: Side, b: Side) -> Fragment:
    """Align two token sequences over the same bytes; the stretch may begin or end inside a group."""
    (a_ids, a_ends), (b_ids, b_ends) = a, b
    found, at_a, at_b = None, 0, 0
    for end in sorted(set(a_ends) & set(b_ends)):
        to_a, to_b = a_ends.index(end, at_a) + 1, b_ends.index(end, at_b) + 1
        group = a_ids[at_a:to_a], b_ids[at_b:to_b]
        found = join(found, one_group(*group)) if found else Fragment(group, True)
        at_a, at_b = to_a, to_b
    return found._replace(tail=(a_ids[at_a:], b_ids[at_b:])) if found else Fragment((a_ids, b_ids))


class ByteTable:
    """Byte strings end to end, to copy many of them at once."""

    def __init__(self, strings: list[bytes]):
        self.content = np.frombuffer(b"".join(strings), np.uint8)
        self.lengths = np.array([len(s) for s in strings])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def take(self, rows: np.ndarray) -> bytes:
        lengths = self.lengths[rows]
        shift = self.starts[rows] - np.cumsum(lengths) + lengths
        return self.content[np.repeat(shift, lengths) + np.arange(lengths.sum())].tobytes()


class TokenizerPair:
    """A byte-level BPE vocabulary and a sentence-piece model that adds a space before the text."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        self.encode_a = tiktoken.Encoding("alignment", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.encode_b = partial(pieces.encode, num_threads=1)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.bytes_a[rank] = token
        self.bytes_b = [self._piece_bytes(pieces.id_to_piece(i)) for i in range(pieces.get_piece_size())]
        self.table_a, self.table_b = ByteTable(self.bytes_a), ByteTable(self.bytes_b)
        # Each id as text: first side within and at the end of a group, then the second side likewise.
        ends = ((self.bytes_a, b","), (self.bytes_a, b"|"), (self.bytes_b, b","), (self.bytes_b, b";"))
        self.as_text = ByteTable([b"%d%b" % (i, mark) for side, mark in ends for i in range(len(side))])
        self.known: dict[str, tuple | None] = {}

    @staticmethod
    def _piece_bytes(piece: str) -> bytes:
        byte = _BYTE_PIECE.match(piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()

    def tokens(self, word: str) -> tuple[Side, Side] | None:
        """Both token sequences of a word that begins with a space; None if bytes would be lost."""
        a, b = self.encode_a(word), self.encode_b(word[1:])
        tokens_a, tokens_b = [self.bytes_a[i] for i in a], [self.bytes_b[i] for i in b]
        if not b"".join(tokens_a) == b"".join(tokens_b) == word.encode():
            return None
        return (a, list(accumulate(map(len, tokens_a)))), (b, list(accumulate(map(len, tokens_b))))

    def learn(self, words: Collection[str]) -> None:
        """Align many words at once; each gets its groups as text, its links and the tokens of either side."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self._align([w for w in words if w not in self.known])

    def _align(self, words: list[str]) -> None:
        if "▁" in "".join(words):  # reads back as a space
            self.known.update((w, None) for w in words if "▁" in w)
            words = [w for w in words if "▁" not in w]
        if not words:
            return
        a, b = list(map(self.encode_a, words)), self.encode_b([w[1:] for w in words])
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(words)) for ids in (a, b))
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (a, b))
        if not self.table_a.take(a) == self.table_b.take(b) == "".join(words).encode():
            if len(words) == 1:
                self.known[words[0]] = None
            else:
                self._align(words[: len(words) // 2])
                self._align(words[len(words) // 2 :])
            return
        ends_a, ends_b = np.cumsum(self.table_a.lengths[a]), np.cumsum(self.table_b.lengths[b])
        place = np.searchsorted(ends_b, ends_a)
        last_a = ends_b[place] == ends_a
        last_b = np.zeros(len(b), bool)
        last_b[place[last_a]] = True
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        until_a, until_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        size_b = np.diff(until_b, prepend=0)

        # Every token of the first side meets all of its group on the second.
        meets = size_b[group_a]
        nth = np.arange(meets.sum()) - np.repeat(np.cumsum(meets) - meets, meets)
        links = np.repeat(a, meets) << 32 | b[np.repeat((until_b - size_b)[group_a], meets) + nth]
        until = np.cumsum(n_a) - 1, np.cumsum(n_b) - 1
        link_ends = (8 * np.cumsum(meets)[until[0]]).tolist()

        # As text, a group's tokens of the first side come before those of the second.
        order = np.empty(len(a) + len(b), np.int64)
        place_b = np.arange(len(b)) + until_a[group_b]
        order[np.arange(len(a)) + (until_b - size_b)[group_a]] = a + last_a * len(self.bytes_a)
        order[place_b] = 2 * len(self.bytes_a) + b + last_b * len(self.bytes_b)
        text_ends = np.cumsum(self.as_text.lengths[order])[place_b[until[1]]].tolist()
        text, links = self.as_text.take(order), links.tobytes()
        rows = zip(words, [0, *text_ends], text_ends, [0, *link_ends], link_ends, n_a.tolist(), n_b.tolist())
        self.known.update((w, (text[i:j], links[k:m], x, y)) for w, i, j, k, m, x, y in rows)

    def words(self, words: list[str]) -> Fragment | None:
        """Learned words between common ends: neither tokenizer joins them across a single space."""
        found = list(map(self.known.__getitem__, words))
        if None in found:
            return None
        if not found:
            return NOTHING
        groups, links, a, b = zip(*found)
        return Fragment(closed=True, groups=[b"".join(groups)], links=[b"".join(links)], sizes=(sum(a), sum(b)))

    def texts(self, texts: Iterable[str | None]) -> Iterator[Fragment | None]:
        """Whole texts with a space before them; None where there are no tokens."""
        for block in text_blocks(" " + text if text else None for text in texts):
            self.learn(set().union(*block))
            for words in block:
                yield self.words(words) if words else None

    def range(self, stretch: str, skip: int, keep: int) -> Fragment | None:
        """The tokens that end after byte ``skip`` and up to byte ``keep`` of a stretch of whole words."""
        words = _BETWEEN_WORDS.split(stretch)
        whole = words[1:-1]
        edges = [words[0], words[-1]] if len(words) > 1 else words
        starts = [0, len(stretch.encode()) - len(edges[-1].encode())]
        parts = []
        for word, start in zip(edges, starts):
            tokens = self.tokens(word)
            if tokens is None:
                return None
            sides = []
            for ids, ends in tokens:
                inside = [k for k, end in enumerate(ends) if skip < start + end <= keep]
                sides.append(([ids[k] for k in inside], [ends[k] for k in inside]))
            parts.append(fragment(*sides))
        if len(words) > 1:
            self.learn(set(whole))
            middle = self.words(whole)
            if middle is None:
                return None
            return join(join(parts[0], middle), parts[1])
        return parts[0]


def ranges(text: str, size: int) -> Iterator[tuple[int, str, int, int]]:
    """Cut a space and the text into ranges: number, whole words that cover it, first and last byte.

    A cut may fall inside a word, and both ranges then read that word. A word longer than a range
    is not cut.
    """
    full = " " + text
    edges = np.array([0, *(m.start() for m in _BETWEEN_WORDS.finditer(full)), len(full)])
    cuts = [0]
    for cut in range(size, len(full), size):
        word = np.searchsorted(edges, cut, "right") - 1
        cut = cut if edges[word + 1] - edges[word] <= size else int(edges[word])
        if cut > cuts[-1]:
            cuts.append(cut)
    cuts.append(len(full))
    for number, (low, high) in enumerate(zip(cuts[:-1], cuts[1:])):
        start = int(edges[np.searchsorted(edges, low, "right") - 1])
        end = int(edges[np.searchsorted(edges, high, "left")])
        skip, keep = (len(full[start:at].encode()) for at in (low, high))
        yield number, full[start:end], skip, keep


_IDS = "array<int>"
_FRAGMENT = (
    f"row long, doc_id long, part int, valid boolean, closed boolean, head_a {_IDS}, head_b {_IDS}, tail_a {_IDS}, "
    f"tail_b {_IDS}, n_a long, n_b long, groups binary, links binary"
)


def _as_row(row: int, doc_id: int, part: int, f: Fragment | None) -> tuple:
    valid = f is not None
    f = f or NOTHING
    return (row, doc_id, part, valid, f.closed, *f.head, *f.tail, *f.sizes, b"".join(f.groups), b"".join(f.links))


def _join_rows(frame: pd.DataFrame) -> pd.DataFrame:
    """One row for neighbouring fragments of a document."""
    frame = frame.sort_values("part")
    total = None
    if frame["valid"].all():
        for r in frame.itertuples():
            right = Fragment(
                (r.head_a.tolist(), r.head_b.tolist()), r.closed, [r.groups], [r.links],
                (r.n_a, r.n_b), (r.tail_a.tolist(), r.tail_b.tolist()),
            )
            total = right if total is None else join(total, right)
    names = [field.split()[0] for field in _FRAGMENT.split(", ")]
    first = frame.iloc[0]
    return pd.DataFrame([_as_row(first["row"], first["doc_id"], int(first["part"]) // FAN_IN, total)], columns=names)


def _long_documents(long: DataFrame, pair: Callable[[], TokenizerPair], size: int) -> DataFrame:
    """Align long texts range by range, then join the fragments, some neighbours at a time."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row, doc_id, text in frame.itertuples(index=False):
                cuts = [(row, doc_id, *found) for found in ranges(text, size)]
                yield pd.DataFrame(cuts, columns=["row", "doc_id", "part", "stretch", "skip", "keep"])

    def align(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizers = pair()
        names = [field.split()[0] for field in _FRAGMENT.split(", ")]
        for frame in frames:
            for r in frame.itertuples():
                yield pd.DataFrame([_as_row(r.row, r.doc_id, r.part, tokenizers.range(r.stretch, r.skip, r.keep))], columns=names)

    numbered = long.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    parts = numbered.mapInPandas(cut, "row long, doc_id long, part int, stretch string, skip long, keep long")
    parts = saved(parts, "text-ranges")
    last = parts.agg(F.max("part")).first()[0]
    if last is None:
        return long.sparkSession.createDataFrame([], _FRAGMENT)
    found = saved(parts.repartition("row", "part").mapInPandas(align, _FRAGMENT), "fragments")
    while True:
        found = found.groupBy("row", F.floor(F.col("part") / FAN_IN).alias("node")).applyInPandas(_join_rows, _FRAGMENT)
        if last < FAN_IN:
            return saved(found, "joined-fragments")
        last //= FAN_IN


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in small slices, so that memory doesn't follow the size of Spark's batches."""
    for batch in batches:
        for at in range(0, batch.num_rows, _HELD_ROWS):
            yield batch.slice(at, _HELD_ROWS)


_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<int>"


class _Rows:
    """Aligned documents on their way to Spark."""

    def __init__(self) -> None:
        self.rows: list[tuple] = []
        self.links = 0

    def add(self, doc_id: int, f: Fragment | None) -> None:
        whole = join(join(NOTHING, f), NOTHING) if f else NOTHING
        pairs, times = np.unique(np.frombuffer(b"".join(whole.links), np.int64), return_counts=True)
        groups = b"".join(whole.groups)
        self.rows.append((doc_id, *whole.sizes, groups.count(b";"), groups[:-1], pairs, times))
        self.links += len(pairs)

    def batch(self) -> pa.RecordBatch:
        *numbers, groups, pairs, times = zip(*self.rows)
        ends = np.cumsum([0, *map(len, pairs)]).astype(np.int32)
        lists = [pa.ListArray.from_arrays(ends, np.concatenate(x).astype(t)) for x, t in ((pairs, np.int64), (times, np.int32))]
        columns = [*(pa.array(x, pa.int64()) for x in numbers), pa.array(groups, pa.binary()).cast(pa.string()), *lists]
        return pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in _ALIGNED.split(", ")])


def align_documents(docs: DataFrame, rank_file: str, model_file: str, range_chars: int = RANGE_CHARS) -> DataFrame:
    """Align both tokenizers' tokens over a space and each whole text.

    Returns ``doc_id, n_a, n_b, n_groups``, the ``groups`` as text (``a1,a2|b1;a3|b2,b3``: ids of either
    side), and the different linked id pairs (``a << 32 | b``) with their ``times`` in the document.

    Null and empty texts, and those that either vocabulary can't give back byte by byte, have no
    tokens. Special tokens in a text are ordinary text. Repeated rows are aligned one by one.
    """
    context = docs.sparkSession.sparkContext
    ranks = context.broadcast(read_ranks(rank_file))
    with open(model_file, "rb") as model:
        model_bytes = context.broadcast(model.read())

    def pair() -> TokenizerPair:
        return worker_encoder(f"{rank_file} {model_file}", lambda: TokenizerPair(ranks.value, model_bytes.value))

    def handed_on(found: Iterator[tuple[int, Fragment | None]]) -> Iterator[pa.RecordBatch]:
        held = _Rows()
        for doc_id, f in found:
            held.add(doc_id, f)
            if held.links > _HELD_LINKS:
                yield held.batch()
                held = _Rows()
        if held.rows:
            yield held.batch()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = pair()
        for some in _slices(batches):
            yield from handed_on(zip(some.column(0).to_pylist(), tokenizers.texts(some.column(1).to_pylist())))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from handed_on(
            (r["doc_id"], Fragment((r["head_a"], r["head_b"]), r["closed"], [r["groups"]], [r["links"]],
                                   (r["n_a"], r["n_b"]), (r["tail_a"], r["tail_b"])) if r["valid"] else None)
            for batch in _slices(batches) for r in batch.to_pylist()
        )

    texts = docs.select("doc_id", "text")
    is_long = F.coalesce(F.length("text") > range_chars, F.lit(False))
    long = _long_documents(texts.where(is_long), pair, range_chars)
    return texts.where(~is_long).mapInArrow(align, _ALIGNED).unionByName(long.mapInArrow(finish, _ALIGNED))


def _pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, count, best``: documents with each linked pair, and whether its first id has none more often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, numbers, held, waiting = np.empty(0, np.int64), np.empty(0, np.int64), [], 0

        def summed() -> tuple[np.ndarray, np.ndarray]:
            new, times = np.unique(np.concatenate([np.empty(0, np.int64), *held]), return_counts=True)
            both, place = np.unique(np.concatenate([pairs, new]), return_inverse=True)
            return both, np.bincount(place, np.concatenate([numbers, times]), len(both)).astype(np.int64)

        for batch in _slices(batches):
            held.append(batch.column(0).flatten().to_numpy())
            waiting += len(held[-1])
            if waiting > 2 * _HELD_LINKS:
                pairs, numbers = summed()
                held, waiting = [], 0
                if len(pairs) > 2 * _HELD_LINKS:
                    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(numbers)], ["pair", "count"])
                    pairs, numbers = pairs[:0], numbers[:0]
        pairs, numbers = summed()
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(numbers)], ["pair", "count"])

    counts = aligned.select("pairs").mapInArrow(count, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count"))
    counts = saved(counts.withColumn("a", F.shiftright("pair", 32)), "pair-counts")
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    return saved(counts.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).alias("best")), "best-pairs")


def link_statistics(aligned: DataFrame) -> DataFrame:
    """Add to aligned documents how common their links are in the whole corpus.

    ``n_links`` counts the links, ``count_sum`` sums over them the number of documents that hold
    their pair, and ``n_best`` counts those whose pair is the most common one of its first id, ties
    included. Reads ``pairs`` and ``times`` and keeps all other columns of ``align_documents``.

    Pairs that hold more than one in 2^19 of all links are looked up in a broadcast table; there
    can't be more than 2^19 of these. The rest are joined, and none of them is frequent enough to
    burden a task.
    """
    aligned = saved(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = _pair_counts(aligned)
    total = counts.agg(F.sum("count")).first()[0] or 0
    frequent = counts.where(F.col("count") * FREQUENT > total).orderBy("pair").toPandas()
    table = aligned.sparkSession.sparkContext.broadcast([frequent[c].to_numpy() for c in ("pair", "count", "best")])
    plain = [c for c in aligned.columns if c not in ("pairs", "times")]
    fields = ", ".join(f"{c} {aligned.schema[c].dataType.simpleString()}" for c in plain)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, count, best = table.value
        for batch in _slices(batches):
            pairs, times = batch.column(0), batch.column(1).flatten().to_numpy().astype(np.int64)
            ends = np.cumsum(pairs.value_lengths().to_numpy())
            row = np.repeat(np.arange(len(pairs)), pairs.value_lengths().to_numpy())
            pairs = pairs.flatten().to_numpy()
            place = np.searchsorted(known, pairs)
            hit = np.zeros(len(pairs), bool)
            inside = np.flatnonzero(place < len(known))
            hit[inside] = known[place[inside]] == pairs[inside]
            links, summed, top = (np.zeros(len(ends), np.int64) for _ in range(3))
            np.add.at(links, row, times)
            np.add.at(summed, row[hit], times[hit] * count[place[hit]])
            np.add.at(top, row[hit], times[hit] * best[place[hit]])
            rest = np.concatenate([[0], np.cumsum(np.bincount(row[~hit], minlength=len(ends)))]).astype(np.int32)
            lists = [pa.ListArray.from_arrays(rest, v[~hit]) for v in (pairs, times)]
            columns = [*batch.columns[2:], *map(pa.array, (links, summed, top)), *lists]
            yield pa.RecordBatch.from_arrays(columns, [*plain, "n_links", "count_sum", "n_best", "pairs", "times"])

    looked_up = aligned.select("pairs", "times", *plain).mapInArrow(
        look_up, f"{fields}, n_links long, count_sum long, n_best long, pairs array<long>, times array<long>"
    )
    looked_up = saved(looked_up, "looked-up")
    rare = looked_up.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    rare = rare.select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")).join(counts, "pair")
    more = rare.groupBy("row").agg(
        F.sum(F.col("times") * F.col("count")).alias("more_sum"), F.sum(F.col("times") * F.col("best").cast("int")).alias("more_best")
    )
    both = looked_up.drop("pairs", "times").join(more, "row", "left").drop("row")
    none = F.lit(0)
    return both.withColumns({
        "count_sum": F.col("count_sum") + F.coalesce("more_sum", none), "n_best": F.col("n_best") + F.coalesce("more_best", none),
    }).drop("more_sum", "more_best")
