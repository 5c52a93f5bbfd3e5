"""Byte-level BPE: replay a vocabulary's merges over all words of a block of texts at once."""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: Unicode white space, spelled out because Python's \\s also takes the separators \\x1c to \\x1f.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: The split pattern of the vocabulary: contractions, words, numbers, other signs, white space.
SPLIT = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
_UNEVEN_SPACE = re.compile(r"\A |\s | \s| \Z|\0")
_BETWEEN_WORDS = re.compile(r"(?<=\S)(?= \S)")
#: Texts are handled in blocks of this many characters; remembered words are dropped beyond the limit.
BLOCK_CHARS = 4_000_000
REMEMBERED = 1_000_000
#: Words up to this many bytes are merged side by side as rows of a matrix, longer ones by an index.
SHORT = 64
_NONE = np.iinfo(np.int32).max


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: a base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def spaced_words(text: str) -> list[str]:
    """Cut a text before each single space between words.

    The split pattern never matches across such a place, so each part can be encoded on its own.
    """
    if _UNEVEN_SPACE.search(text):
        return _BETWEEN_WORDS.split(text)
    return text.replace(" ", "\0 ").split("\0")


class MergeReplay:
    """Encodes many words together by applying the merges of their neighbouring tokens in rank order."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.first = [ranks[bytes([b])] for b in range(256)]
        self.merges: dict[int, int] = {}
        # Every pair of tokens that a merge joins, as one number, in order.
        cuts = ((ranks.get(t[:i]), ranks.get(t[i:]), rank) for t, rank in ranks.items() for i in range(1, len(t)))
        pairs = np.array([(a << 32 | b, rank) for a, b, rank in cuts if a is not None and b is not None], np.int64).reshape(-1, 2)
        self.pairs, self.pair_ranks = pairs[np.argsort(pairs[:, 0])].T.copy()

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge of each two neighbours, or ``_NONE``."""
        if not len(self.pairs):
            return np.full(left.shape, _NONE, np.int32)
        pair = left.astype(np.int64) << 32 | right
        place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[place] == pair, self.pair_ranks[place], _NONE).astype(np.int32)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word, as the bytes of 32-bit integers.

        A merge makes a word one token shorter. So words are taken by length from the longest on: those
        of one length lie in a matrix, each has its first lowest merge applied, and they go on with the
        words of the next length. Words without a merge are done.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        encoded = [b""] * len(words)
        long = np.flatnonzero(lengths > SHORT).tolist()
        for number, ids in zip(long, as_bytes(self._encode_long([words[i] for i in long]))):
            encoded[number] = ids

        in_order = np.argsort(lengths, kind="stable")
        until = np.searchsorted(lengths[in_order], np.arange(SHORT + 2))
        first = np.array(self.first, np.int32)
        of_bytes = self._ranks_of(np.repeat(first, 256), np.tile(first, 256)).reshape(256, 256)
        number, token, rank = np.empty(0, np.int64), np.empty((0, SHORT), np.int32), np.empty((0, SHORT), np.int32)
        for length in range(SHORT, 0, -1):
            new = in_order[until[length] : until[length + 1]]
            text = np.frombuffer(b"".join([words[i] for i in new.tolist()]), np.uint8).reshape(-1, length)
            # The last token has no right neighbour.
            merges = np.full(text.shape, _NONE, np.int32)
            merges[:, :-1] = of_bytes[text[:, :-1], text[:, 1:]]
            number, token, rank = np.concatenate([number, new]), np.concatenate([token, first[text]]), np.concatenate([rank, merges])

            at = rank.argmin(axis=1)
            lowest = rank[np.arange(len(rank)), at]
            done = lowest == _NONE
            ids, size = token[done].tobytes(), 4 * length
            for k, i in enumerate(number[done].tolist()):
                encoded[i] = ids[k * size : (k + 1) * size]

            number, token, rank, at, lowest = (x[~done] for x in (number, token, rank, at, lowest))
            row = np.arange(len(number))
            token[row, at] = lowest
            token, rank = _without(token, at + 1), _without(rank, at)
            for left in (at - 1, at):
                changed = np.flatnonzero((left >= 0) & (left < length - 2))
                r, c = row[changed], left[changed]
                rank[r, c] = self._ranks_of(token[r, c], token[r, c + 1])
        return encoded

    def _rank(self, pair: int) -> int:
        """The merge of two neighbours, given as one number; -1 where either is an end or none fits."""
        left, right = pair >> 32, pair & 0xFFFFFFFF
        rank = self.ranks.get(self.tokens[left] + self.tokens[right], -1) if right in self.tokens else -1
        self.merges[pair] = rank
        return rank

    def _encode_long(self, words: list[bytes]) -> list[list[int]]:
        """Token ids of each word, with each merge applied wherever its pair stands.

        An index leads from each merge to the positions where it applies. A merge changes only the
        pairs with its two neighbours, and only those are looked up anew.
        """
        end_mark, gone = 0xFFFFFFFF, -1
        merges, rank_of = self.merges, self._rank
        token: list[int] = [end_mark]
        for word in words:
            token += [self.first[b] for b in word]
            token.append(end_mark)
        after = list(range(1, len(token) + 1))
        before = list(range(-1, len(token) - 1))
        places: dict[int, list[int]] = {}
        for at, left in enumerate(token[:-1]):
            if left != end_mark:
                pair = left << 32 | token[at + 1]
                rank = merges[pair] if pair in merges else rank_of(pair)
                if rank >= 0:
                    if rank in places:
                        places[rank].append(at)
                    else:
                        places[rank] = [at]
        waiting = list(places)
        heapq.heapify(waiting)
        while waiting:
            merge = heapq.heappop(waiting)
            found = places.pop(merge)
            found.sort()
            held_to = -1
            for at in found:
                left = token[at]
                if left == gone:
                    continue
                right = after[at]
                if merges.get(left << 32 | token[right], -1) != merge:
                    continue
                if at <= held_to:
                    self._note(places, waiting, merge, at)
                    continue
                token[at], token[right] = merge, gone
                after[at] = end = after[right]
                before[end] = at
                lowest = merge
                pair = merge << 32 | token[end]
                rank = merges[pair] if pair in merges else rank_of(pair)
                if rank >= 0:
                    self._note(places, waiting, rank, at)
                    lowest = min(lowest, rank)
                start = before[at]
                if token[start] != end_mark:
                    pair = token[start] << 32 | merge
                    rank = merges[pair] if pair in merges else rank_of(pair)
                    if rank >= 0:
                        self._note(places, waiting, rank, start)
                        lowest = min(lowest, rank)
                if lowest < merge:  # an earlier merge became possible, so the rest of this word waits for it
                    held_to = at
                    while token[held_to] != end_mark:
                        held_to = after[held_to]
        encoded, ids = [], []
        for t in token[1:]:
            if t == end_mark:
                encoded.append(ids)
                ids = []
            elif t != gone:
                ids.append(t)
        return encoded

    @staticmethod
    def _note(places: dict[int, list[int]], waiting: list[int], rank: int, at: int) -> None:
        if rank in places:
            places[rank].append(at)
        else:
            places[rank] = [at]
            heapq.heappush(waiting, rank)


def as_bytes(ids: list[list[int]]) -> list[bytes]:
    """Each list of ids as the bytes of 32-bit integers."""
    packed = np.array([i for found in ids for i in found], np.int32).tobytes()
    at = 0
    return [packed[at : (at := at + 4 * len(found))] for found in ids]


def _without(rows: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Each row without its value in the column given for it."""
    kept = np.arange(rows.shape[1]) != column[:, None]
    return rows[kept].reshape(len(rows), rows.shape[1] - 1)


def text_blocks(texts: Iterable[str | None]) -> Iterator[list[list[str]]]:
    """The spaced words of each text, in blocks of bounded size; a longer text is a block of its own."""
    block, chars = [], 0
    for text in texts:
        block.append(spaced_words(text) if text else [])
        chars += len(text or "")
        if chars > BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


class TextEncoder:
    """Ids of whole texts, given an encoder for lists of pieces that returns their ids as bytes.

    Only words that are not remembered from earlier texts are encoded, a block of texts at a time.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], list[bytes]]):
        self.encode_pieces = encode_pieces
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        known = self.known
        # Letters after a space are one piece, which needs no pattern.
        split = [(w, SPLIT.findall(w)) for w in words if not (w[0] == " " and w[1:].isalpha())]
        whole = {w for w in words if w[0] == " " and w[1:].isalpha()}
        new = list(whole.union(*[pieces for _, pieces in split]).difference(known))
        known.update(zip(new, self.encode_pieces(new)))
        known.update([(w, b"".join([known[piece] for piece in pieces])) for w, pieces in split])

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        for block in text_blocks(texts):
            if len(self.known) > REMEMBERED:
                self.known.clear()
            new = set().union(*block).difference(self.known)
            if new:
                self._learn(list(new))
            for words in block:
                yield np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)


_encoders: dict[str, TextEncoder] = {}


def worker_encoder(name: str, make: Callable[[], TextEncoder]) -> TextEncoder:
    """One encoder per vocabulary and Python worker, so that it remembers words from task to task."""
    if name not in _encoders:
        _encoders.clear()
        _encoders[name] = make()
    return _encoders[name]


def replay_encoder(ranks: dict[bytes, int]) -> TextEncoder:
    replay = MergeReplay(ranks)
    return TextEncoder(lambda pieces: replay.encode([p.encode("utf-8", "surrogatepass") for p in pieces]))


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, ids`` for every whole text; null and empty texts have no ids.

    The vocabulary is read once and sent to the executors; its size does not depend on the data.
    Special tokens in a text are ordinary text.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(rank_file, lambda: replay_encoder(ranks.value))
        for batch in batches:
            row = 0
            encoded, held = [], 0
            for ids in encoder.encode(t.as_py() for t in batch.column(1)):
                encoded.append(ids)
                held += len(ids)
                if held > 4_000_000:
                    yield _rows(batch.column(0).slice(row, len(encoded)), encoded)
                    row += len(encoded)
                    encoded, held = [], 0
            yield _rows(batch.column(0).slice(row, len(encoded)), encoded)

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def _rows(doc_ids: pa.Array, encoded: list[np.ndarray]) -> pa.RecordBatch:
    ends = np.cumsum([0, *map(len, encoded)]).astype(np.int32)
    values = np.concatenate(encoded) if encoded else np.empty(0, np.int32)
    return pa.RecordBatch.from_arrays([doc_ids, pa.ListArray.from_arrays(ends, values)], ["doc_id", "ids"])


class TokenBytes:
    """All tokens of a vocabulary end to end, to copy the bytes of many ids at once."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.content = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(token) for token in tokens])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def decode(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        return self.content[np.repeat(self.starts[ids] - ends + lengths, lengths) + np.arange(total)].tobytes()


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add ``decoded``, the bytes that a row's ``ids`` stand for."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    fields = encoded.schema.simpleString()[len("struct<") : -1]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = TokenBytes(ranks.value)
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index("ids"))
            decoded = [tokens.decode(row.values.to_numpy()) if row.is_valid else None for row in ids]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(decoded, pa.binary())], [*batch.schema.names, "decoded"]
            )

    return encoded.mapInArrow(decode, f"{fields},decoded:binary")
