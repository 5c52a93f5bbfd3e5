"""Log probabilities of whole texts under a small causal attention model trained on the corpus.

The model reads subword ids and predicts the next one in two steps: attention over the preceding ids
gives its class, then its place among the class's members. Rare ids share one class, in which counts
over the whole corpus decide. Texts
are read in blocks; the keys of a block are its own ids and those of the block before, so windows
overlap and each id is scored once.

Next to it stands a plain word model: shares of lower-cased words, counted over the whole corpus.
"""

from __future__ import annotations

import io
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlane.llm.byte_pairs import SPLIT, TextEncoder, as_bytes, read_ranks, worker_encoder
from feedlane.llm.tables import saved

#: Ids per block; attention reaches back over one to two blocks.
BLOCK = 16
#: Numbers per id, hidden numbers, classes of ids, and members of each class but the last.
WIDTH, HIDDEN, CLASSES, MEMBERS = 16, 16, 64, 64
#: Blocks per training task, and per step of the training.
TASK_BLOCKS, STEP_BLOCKS = 40_000, 128
#: Times that the tasks' models are averaged.
ROUNDS = 3
#: Step length of the training.
RATE = 0.1
#: Words that hold a larger share of all words than one in as many (at most as many words) are broadcast.
FREQUENT = 1 << 18
#: A task hands on its word counts whenever it holds this many words, and forgets encoded ones beyond them.
HELD_WORDS = 300_000
#: Rows that a Python worker reads at once.
_ROWS = 256

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Stands for the end of a text among its words, none of which can be a space.
END = b" "


def held_out(doc_id: str = "doc_id") -> Column:
    """A tenth of the documents, which no model learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(10)) == 0, F.lit(False))


# --- words --------------------------------------------------------------------------------------


def count_words(docs: DataFrame) -> DataFrame:
    """``word, count`` over all texts, a text's end included; null texts are empty."""

    def rows(found: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "count"]
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(text.as_py().translate(_LOWER).split())
                found[END] += 1
                if len(found) > HELD_WORDS:
                    yield rows(found)
                    found = Counter()
        yield rows(found)

    texts = docs.select(F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"))
    return texts.mapInArrow(count, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


# --- the attention model ------------------------------------------------------------------------


def _exp(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exponentials, in place, and their sums over the last axis; scores are near 0 or far below."""
    np.exp(np.minimum(scores, 60, out=scores), out=scores)
    return scores, (scores @ np.ones(scores.shape[-1], np.float32))[..., None]


class Attention:
    """One attention head over subword ids with a hidden layer that predicts a class and a member.

    ``group`` and ``slot`` name each id's class and place in it, ``counts`` are the ids' occurrences.
    An untrained model gives every id its share of these.
    """

    def __init__(self, group: np.ndarray, slot: np.ndarray, counts: np.ndarray, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.group, self.slot, counts = group, slot, counts + 1.0
        in_class = np.bincount(group, counts, CLASSES)
        self.share = np.log(counts / in_class[group])
        member = np.full((CLASSES - 1, MEMBERS), -30, np.float32)
        small = group < CLASSES - 1
        member[group[small], slot[small]] = self.share[small]

        def draw(*shape: int) -> np.ndarray:
            return rng.normal(0, 1 / math.sqrt(shape[-1]), shape).astype(np.float32)

        self.p = {
            "embed": draw(len(group), WIDTH), "query": draw(WIDTH, WIDTH), "key": draw(WIDTH, WIDTH), "value": draw(WIDTH, WIDTH),
            "near": np.zeros(2 * BLOCK, np.float32), "in": draw(WIDTH, HIDDEN), "in0": np.zeros(HIDDEN, np.float32),
            "out": np.zeros((HIDDEN, CLASSES), np.float32), "out0": np.log(np.maximum(in_class, 1e-9) / in_class.sum()).astype(np.float32),
            "member": np.zeros((CLASSES - 1, HIDDEN, MEMBERS), np.float32), "member0": member,
        }

    #: Steps back from each id of a block to each id of the window; negative where that lies ahead.
    _BACK = np.arange(BLOCK)[:, None] + BLOCK - np.arange(2 * BLOCK)[None, :]

    def _forward(self, x: np.ndarray, opens: np.ndarray) -> tuple:
        """Class scores after each id in the second half of the windows ``x`` (embedded)."""
        p = self.p
        own = x[:, BLOCK:]
        q, k, v = own @ p["query"], x @ p["key"], x @ p["value"]
        score = q @ k.transpose(0, 2, 1) * np.float32(WIDTH**-0.5)
        score += np.where(self._BACK < 0, np.float32(-1e9), p["near"][self._BACK])
        score[opens, :, :BLOCK] = -1e9  # a text's first block has nothing before it
        score, total = _exp(score)
        score /= total
        mixed = own + score @ v
        hidden = np.tanh(mixed @ p["in"] + p["in0"])
        return q, k, v, score, mixed, hidden, hidden @ p["out"] + p["out0"]

    def _members(self, hidden: np.ndarray, follows: np.ndarray) -> Iterator[tuple]:
        """Per class with members to tell apart: the class, its rows, their slots and the slots' scores."""
        group = self.group[follows]
        order = np.argsort(group, kind="stable")
        edges = np.searchsorted(group[order], np.arange(CLASSES))
        for c in np.flatnonzero(np.diff(edges)):
            rows = order[edges[c] : edges[c + 1]]
            yield c, rows, self.slot[follows[rows]], hidden[rows] @ self.p["member"][c] + self.p["member0"][c]

    def log_shares(self, windows: np.ndarray, opens: np.ndarray, follows: np.ndarray) -> np.ndarray:
        """Natural log probability of each id that follows those in the windows' second halves."""
        flat = follows.ravel()
        hidden, found = np.empty((len(flat), HIDDEN), np.float32), np.empty(len(flat))
        for at in range(0, len(windows), 256):
            some, places = slice(at, at + 256), slice(at * BLOCK, (at + 256) * BLOCK)
            *_, own, logits = self._forward(self.p["embed"][windows[some]], opens[some])
            hidden[places] = own.reshape(-1, HIDDEN)
            logits = logits.reshape(-1, CLASSES)
            chosen = logits[np.arange(len(logits)), self.group[flat[places]]]
            found[places] = chosen - np.log(_exp(logits)[1][:, 0])
        within = self.share[flat]
        for _, rows, slots, scores in self._members(hidden, flat):
            chosen = scores[np.arange(len(rows)), slots]
            within[rows] = chosen - np.log(_exp(scores)[1][:, 0])
        return (found + within).reshape(follows.shape)

    def train(self, windows: np.ndarray, opens: np.ndarray, follows: np.ndarray, counted: np.ndarray, rate: float = RATE) -> np.ndarray:
        """One pass over the windows; returns how often each id was seen."""
        p, seen = self.p, np.zeros(len(self.p["embed"]), np.float32)
        power = {name: np.full_like(value, 1e-6) for name, value in p.items()}
        scale = np.float32(WIDTH**-0.5)
        for at in range(0, len(windows), STEP_BLOCKS):
            w, first, after, mask = (a[at : at + STEP_BLOCKS] for a in (windows, opens, follows, counted))
            target, mask = self.group[after], mask / max(mask.sum(), 1)
            x = p["embed"][w]
            q, k, v, att, mixed, hidden, logits = self._forward(x, first)
            g, total = _exp(logits)
            g /= total
            np.put_along_axis(g, target[..., None], np.take_along_axis(g, target[..., None], -1) - 1, -1)
            g *= mask[..., None]
            grad = {"out": np.tensordot(hidden, g, ((0, 1), (0, 1))), "out0": g.sum((0, 1))}
            d_hidden = g @ p["out"].T
            flat, flat_d, flat_mask = hidden.reshape(-1, HIDDEN), d_hidden.reshape(-1, HIDDEN), mask.ravel()
            for c, rows, slots, scores in self._members(flat, after.ravel()):
                scores, total = _exp(scores)
                scores /= total
                scores[np.arange(len(rows)), slots] -= 1
                scores *= flat_mask[rows, None]
                flat_d[rows] += scores @ p["member"][c].T
                for name, value in (("member", flat[rows].T @ scores), ("member0", scores.sum(0))):
                    power[name][c] += value * value
                    p[name][c] -= np.float32(rate) * value / np.sqrt(power[name][c])
            d_in = d_hidden * (1 - hidden * hidden)
            grad |= {"in": np.tensordot(mixed, d_in, ((0, 1), (0, 1))), "in0": d_in.sum((0, 1))}
            d_mixed = d_in @ p["in"].T
            d_att = d_mixed @ v.transpose(0, 2, 1)
            d_score = att * (d_att - (d_att * att).sum(-1, keepdims=True))
            back = np.where(self._BACK < 0, 2 * BLOCK, self._BACK)
            grad["near"] = np.bincount(back.ravel(), d_score.sum(0).ravel(), 2 * BLOCK + 1)[:-1].astype(np.float32)
            d_q, d_k, d_v = d_score @ k * scale, d_score.transpose(0, 2, 1) @ q * scale, att.transpose(0, 2, 1) @ d_mixed
            own = x[:, BLOCK:]
            grad |= {n: np.tensordot(a, d, ((0, 1), (0, 1))) for n, a, d in (("query", own, d_q), ("key", x, d_k), ("value", x, d_v))}
            d_x = d_k @ p["key"].T + d_v @ p["value"].T
            d_x[:, BLOCK:] += d_mixed + d_q @ p["query"].T
            for name, value in grad.items():
                power[name] += value * value
                p[name] -= np.float32(rate) * value / np.sqrt(power[name])
            ids, place = np.unique(w, return_inverse=True)
            rows = np.zeros((len(ids), WIDTH), np.float32)
            np.add.at(rows, place.ravel(), d_x.reshape(-1, WIDTH))
            power["embed"][ids] += rows * rows
            p["embed"][ids] -= np.float32(rate) * rows / np.sqrt(power["embed"][ids])
            seen[ids] += 1
        return seen


def windows_of(texts: list[np.ndarray], end_id: int) -> tuple[np.ndarray, ...]:
    """Cut the ids of texts into blocks, each with the block before it.

    Returns the windows, whether each opens a text, the ids that follow each place of the second
    half, and which of these belong to the text. Every text begins after and closes with ``end_id``.
    """
    sizes = np.array([len(t) + 1 for t in texts])
    blocks = -(-sizes // BLOCK)
    starts = (np.cumsum(blocks) - blocks) * BLOCK
    total = int(blocks.sum()) * BLOCK
    follows, counted = np.full(total, end_id, np.int64), np.zeros(total, bool)
    place = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    counted[place] = True
    is_end = np.zeros(len(place), bool)
    is_end[np.cumsum(sizes) - 1] = True
    follows[place[~is_end]] = np.concatenate(texts) if texts else []
    reads = np.roll(follows, 1)
    reads[starts] = end_id
    reads, follows, counted = (a.reshape(-1, BLOCK) for a in (reads, follows, counted))
    opens = np.zeros(len(reads), bool)
    opens[starts // BLOCK] = True
    return np.concatenate([np.roll(reads, 1, 0), reads], 1), opens, follows, counted


def common_ids(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids that classes tell apart, and every id's mark: its place among the 63 most frequent, or 63."""
    by_count = np.argsort(-counts, kind="stable")
    common = by_count[: (CLASSES - 1) * MEMBERS]
    marks = np.full(len(counts), 63)
    marks[by_count[:63]] = np.arange(63)[: len(counts)]
    return common[counts[common] >= 8], marks


def neighbours_of(follows: np.ndarray, before: np.ndarray, common: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """How often each common id stands after and before each mark: 128 numbers per id, in one row."""
    place = np.full(len(marks), -1)
    place[common] = np.arange(len(common))
    near = np.zeros(128 * len(common), np.int64)
    for ids, others, first in ((follows, before, 0), (before, follows, 64)):
        known = place[ids] >= 0
        near += np.bincount(place[ids[known]] * 128 + first + marks[others[known]], minlength=len(near))
    return near


def classes_of(follows: np.ndarray, before: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A class and a place in it for every id, from ids and those before them."""
    common, marks = common_ids(counts)
    return classes_by(neighbours_of(follows, before, common, marks), common, len(counts))


def classes_by(near: np.ndarray, common: np.ndarray, ids: int) -> tuple[np.ndarray, np.ndarray]:
    """A class and a place in it for every id; ids with like neighbours tend to share a class.

    The most frequent ids are dealt to classes of equal size, in the order of their clusters. All
    others belong to the last class.
    """
    group, slot = np.full(ids, CLASSES - 1), np.zeros(ids, np.int64)
    if not len(common):
        return group, slot
    shape = near.reshape(-1, 128).astype(np.float64)
    shape = np.sqrt(shape / np.maximum(shape.sum(1, keepdims=True), 1))
    centres = shape[: CLASSES - 1].copy()
    for _ in range(12):
        nearest = (shape @ centres.T - (centres**2).sum(1) / 2).argmax(1)
        for c in np.unique(nearest):
            centres[c] = shape[nearest == c].mean(0)
    size = -(-len(common) // (CLASSES - 1))
    place = np.arange(len(common))
    in_order = common[np.argsort(nearest, kind="stable")]
    group[in_order], slot[in_order] = place // size, place % size
    return group, slot


# --- over the corpus ----------------------------------------------------------------------------


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            yield batch.slice(at, _ROWS)


def _unpacked(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(ids, "<u4" if wide else "<u2") for wide, ids in ((v[0], v[1:]) for v in column.to_pylist())]


def _packed(ids: np.ndarray) -> bytes:
    wide = len(ids) > 0 and int(ids.max()) > 0xFFFF
    return bytes([wide]) + ids.astype("<u4" if wide else "<u2").tobytes()


def _read_texts(docs: DataFrame, counts: DataFrame, rank_file: str) -> DataFrame:
    """Read every text once: its subword ids, its frequent words' part of the score, and its rare words."""
    size = counts.agg(F.sum("count"), F.count("*")).first()
    total, kinds = size[0] or 0, size[1]
    common = counts.where(F.col("count") * FREQUENT > total).collect()
    context = docs.sparkSession.sparkContext
    scale = total + 0.1 * (kinds + 1)
    table = context.broadcast({bytes(r["word"]): math.log10((r["count"] + 0.1) / scale) for r in common})
    ranks = context.broadcast(read_ranks(rank_file))

    def encoder() -> TextEncoder:
        tokens = tiktoken.Encoding("scores", pat_str=SPLIT.pattern, mergeable_ranks=ranks.value, special_tokens={})
        return TextEncoder(lambda pieces: as_bytes(list(map(tokens.encode_ordinary, pieces))))

    names = ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "ids", "rare", "times"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded, known = worker_encoder(f"scores {rank_file}", encoder), table.value
        for batch in _slices(batches):
            if len(encoded.known) > HELD_WORDS:
                encoded.known.clear()
            texts = batch.column(2).to_pylist()
            rows = []
            for text, ids in zip(texts, encoded.encode(texts)):
                words = text.encode().translate(_LOWER).split()
                words.append(END)
                logs = [known[w] for w in words if w in known]
                rare = Counter([w for w in words if w not in known]) if len(logs) < len(words) else {}
                rows.append((len(words), len(logs), math.fsum(logs), _packed(ids), list(rare), list(rare.values())))
            types = [pa.int64(), pa.int64(), pa.float64(), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int64())]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names)

    texts = docs.select("doc_id", held_out().alias("held_out"), F.coalesce("text", F.lit("")).alias("text"))
    found = texts.mapInArrow(
        read, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, ids binary, "
        "rare array<binary>, times array<long>",
    )
    return found.withColumns({"row": F.monotonically_increasing_id(), "train_tokens": F.lit(total).cast("long"), "scale": F.lit(scale)})


def _with_rare_words(read: DataFrame, counts: DataFrame) -> DataFrame:
    """``row`` and what its rare words add: how many are known, and their part of the score."""
    words = read.select("row", "scale", F.explode(F.arrays_zip("rare", "times")).alias("w"))
    words = words.select("row", "scale", F.col("w.rare").alias("word"), F.col("w.times").alias("times"))
    joined = words.join(counts, "word", "left")
    seen = F.coalesce("count", F.lit(0))
    return joined.groupBy("row").agg(
        F.sum(F.when(seen > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10((seen + 0.1) / F.col("scale"))).alias("more_score"),
    )


def _count_ids(texts: DataFrame, size: int) -> np.ndarray:
    """Occurrences of each subword id over all texts, ends included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            ids = _unpacked(batch.column(0))
            total += np.bincount(np.concatenate([np.empty(0, np.int64), *ids]).astype(np.int64), minlength=size)
            total[-1] += len(ids)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["id", "count"])

    rows = texts.select("ids").mapInArrow(count, "id long, count long").groupBy("id").agg(F.sum("count").alias("count")).toPandas()
    counts = np.zeros(size, np.int64)
    counts[rows["id"]] = rows["count"]
    return counts


def _count_neighbours(texts: DataFrame, common: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """``neighbours_of`` over all texts, each of which begins after and closes with the last id."""
    end = np.array([len(marks) - 1])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near = np.zeros(128 * len(common), np.int64)
        for batch in _slices(batches):
            ids = np.concatenate([end, *(part for text in _unpacked(batch.column(0)) for part in (text, end))]).astype(np.int64)
            near += neighbours_of(ids[1:], ids[:-1], common, marks)
        found = np.flatnonzero(near)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(near[found])], ["at", "count"])

    rows = texts.select("ids").mapInArrow(count, "at long, count long").groupBy("at").agg(F.sum("count").alias("count")).toPandas()
    near = np.zeros(128 * len(common), np.int64)
    near[rows["at"]] = rows["count"]
    return near


def _dump(**arrays: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def _load(dump: bytes) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(dump)))


_MODEL = "part int, weight double, model binary"


def _average(frame: pd.DataFrame) -> pd.DataFrame:
    """One model for several: the mean by training blocks; an id's numbers by how often each model saw it."""
    total: dict[str, np.ndarray] = {}
    for weight, dump in zip(frame["weight"], frame["model"]):
        model = _load(dump)
        seen = model.pop("seen")
        parts = {name: value * (seen[:, None] if name == "embed" else weight) for name, value in model.items()} | {"seen": seen}
        total = {name: total[name] + value for name, value in parts.items()} if total else parts
    weight, seen = frame["weight"].sum(), total.pop("seen")
    mean = {n: v / (np.maximum(seen, 1e-9)[:, None] if n == "embed" else weight) for n, v in total.items()}
    dump = _dump(seen=seen, **{n: v.astype(np.float32) for n, v in mean.items()})
    return pd.DataFrame({"part": [int(frame["part"].iloc[0]) // 16], "weight": [weight], "model": [dump]})


def train_model(texts: DataFrame, ids: int) -> Attention:
    """Train on all ids of the texts (``row, ids``); the last id marks their ends.

    Each text is learned from once. Tasks train copies on their own texts, and a tree of averages
    joins them; this is done in ``ROUNDS`` turns, each with its share of the texts.
    """
    spark = texts.sparkSession
    counts = _count_ids(texts, ids)
    common, marks = common_ids(counts)
    model = Attention(*classes_by(_count_neighbours(texts, common, marks), common, ids), counts)
    tasks = -(-int(counts.sum()) // (BLOCK * TASK_BLOCKS * ROUNDS))
    place = F.pmod(F.xxhash64("row"), F.lit(ROUNDS * tasks)).cast("int")
    for turn in range(ROUNDS if tasks else 0):
        start = spark.sparkContext.broadcast(model)

        def train(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            mine, order = start.value, np.random.default_rng(turn)
            seen, weight, part = np.full(ids, 1e-6, np.float32), 0, 0
            for frame in frames:
                for at in range(0, len(frame), _ROWS):
                    blocks = windows_of(_unpacked(pa.array(frame["ids"].iloc[at : at + _ROWS], pa.binary())), ids - 1)
                    mixed = order.permutation(len(blocks[0]))
                    windows, opens, follows, counted = (a[mixed] for a in blocks)
                    seen += mine.train(windows, opens, follows, counted.astype(np.float32))
                    weight += len(windows)
                part = int(frame["part"].iloc[0])
            if weight:
                yield pd.DataFrame({"part": [part], "weight": [float(weight)], "model": [_dump(seen=seen, **mine.p)]})

        mine = texts.where(place % ROUNDS == turn).select("ids", F.floor(place / ROUNDS).cast("int").alias("part"))
        trained, left = mine.repartitionByRange(tasks, "part").mapInPandas(train, _MODEL), tasks
        while True:
            trained = trained.groupBy(F.floor(F.col("part") / 16).alias("node")).applyInPandas(_average, _MODEL)
            left = -(-left // 16)
            if left == 1:
                break
        found = trained.first()
        if found:
            model.p = {n: v for n, v in _load(found["model"]).items() if n != "seen"}
    return model


def _score_texts(read: DataFrame, model: Attention) -> DataFrame:
    """Add ``score``, the log10 probability of all subword ids of a text and of its end."""
    table = read.sparkSession.sparkContext.broadcast(model)
    plain = [c for c in read.columns if c not in ("ids", "rare", "times")]

    def logs(texts: list[np.ndarray]) -> np.ndarray:
        attention = table.value
        windows, opens, follows, counted = windows_of(texts, len(attention.group) - 1)
        found = np.zeros(len(windows))
        for at in range(0, len(windows), 4096):
            some = slice(at, at + 4096)
            found[some] = (attention.log_shares(windows[some], opens[some], follows[some]) * counted[some]).sum(1)
        return np.add.reduceat(found, np.flatnonzero(opens)) / math.log(10)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(logs(_unpacked(batch.column(0))))], [*plain, "score"])

    fields = ", ".join(f"{c} {read.schema[c].dataType.simpleString()}" for c in plain)
    return read.select("ids", *plain).mapInArrow(score, f"{fields}, score double")


def text_scores(docs: DataFrame, rank_file: str) -> DataFrame:
    """Score every whole text by both models; a tenth of the documents is held out from learning.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``. ``base_score``
    is the word model's log10 probability, with 0.1 added to every count; ``n_tokens`` counts a text's
    words and its end, ``n_known`` those that occur in the ``train_tokens`` words learned from.

    Null and empty texts consist of their end. Repeated rows are scored, and learned from, one by one.
    Rows without a doc_id are learned from. Without any training text all ids are equally likely.
    Frequent words are looked up in a broadcast table of bounded size, all others are joined.
    """
    counts = saved(count_words(docs.where(~held_out())), "word-counts")
    read = saved(_read_texts(docs, counts, rank_file), "read-texts")
    model = train_model(read.where(~F.col("held_out")), max(read_ranks(rank_file).values()) + 2)
    scored = _score_texts(read, model).join(_with_rare_words(read, counts), "row", "left")
    return scored.select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"), "train_tokens",
        (F.col("base_score") + F.coalesce("more_score", F.lit(0.0))).alias("base_score"), "score",
    )
