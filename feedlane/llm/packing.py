"""Pack token sequences of documents into as few training sequences as possible."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlane.llm.byte_pairs import SPLIT, TextEncoder, as_bytes, read_ranks, worker_encoder
from feedlane.llm.tables import saved

#: Pieces that one task packs together. More waste less, but hold more rows at once.
GROUP_ROWS = 20_000


def token_pieces(docs: DataFrame, rank_file: str, end_id: int, capacity: int) -> DataFrame:
    """Encode whole texts, end each with ``end_id`` and cut those longer than ``capacity``.

    Returns ``doc_id, piece, start, length, ids_crc32``. All pieces of a cut document are full but
    the first. A null text counts as empty and so is the end id alone.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def encoder() -> TextEncoder:
        tokens = tiktoken.Encoding("documents", pat_str=SPLIT.pattern, mergeable_ranks=ranks.value, special_tokens={})
        return TextEncoder(lambda pieces: as_bytes(list(map(tokens.encode_ordinary, pieces))))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoded = worker_encoder(f"packing {rank_file}", encoder)
        for frame in frames:
            rows = []
            for doc_id, ids in zip(frame["doc_id"], encoded.encode(frame["text"])):
                ids = np.append(ids, end_id).astype("<u4")
                edges = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(edges[:-1], edges[1:])):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end])))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def fewest_bins(counts: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins for ``counts[n]`` pieces of length ``n``.

    Each dual feasible function rounds lengths so that no full bin can exceed the capacity: lengths
    above ``capacity - t`` count as a whole bin, those below ``t`` as nothing. The best ``t`` holds.
    """
    lengths = np.arange(capacity + 1)
    number = np.concatenate([[0], np.cumsum(counts)])
    weight = np.concatenate([[0], np.cumsum(counts * lengths)])
    t = np.arange(capacity // 2 + 1)
    large = number[-1] - number[capacity - t + 1]
    middle = weight[capacity - t + 1] - weight[t]
    return int((large + -(-middle // capacity)).max())


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length, given in falling order: always the fullest bin with room."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room r
    opened = 0
    for i, length in enumerate(lengths.tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, chosen, opened = capacity, opened, opened + 1
        bins[i], offsets[i] = chosen, capacity - room
        by_room[room - length].append(chosen)
        rooms |= 1 << (room - length)
    return bins, offsets


def _packed(pieces: DataFrame, turn: int, groups: int, capacity: int) -> DataFrame:
    """Deal pieces into groups and pack each; ``again`` marks what a wasteful group gives back."""
    group = F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(groups)).alias("group")

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["length", "doc_id", "piece"], ascending=False, ignore_index=True)
        lengths = frame["length"].to_numpy()
        bins, offsets = best_fit(lengths, capacity)
        filled = np.bincount(bins, lengths)
        certified = len(filled) <= fewest_bins(np.bincount(lengths, minlength=capacity + 1), capacity)
        emptiest = np.zeros(len(filled), bool)
        if not certified:
            emptiest[np.argsort(filled, kind="stable")[: max(2, len(filled) // 4)]] = True
        number = (turn << 52) + (int(frame["group"].iat[0]) << 24) + bins
        return frame.drop(columns="group").assign(sequence_id=number, offset=offsets, again=emptiest[bins])

    fields = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return pieces.select("doc_id", "piece", "start", "length", "ids_crc32", group).groupBy("group").applyInPandas(
        pack, f"{fields}, sequence_id long, offset long, again boolean"
    )


def _groups(rows: int, least: int) -> int:
    """Groups of bounded size; at least ``least``, for parallel work, unless they would be tiny."""
    return max(1, -(-rows // GROUP_ROWS), min(least, rows // 300))


def pack_pieces(pieces: DataFrame, capacity: int, rounds: int = 8) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces no longer than ``capacity``.

    Groups of pieces are packed on their own, best fit first from the longest down. A lower bound
    certifies groups that need no fewer sequences. The others give their emptiest sequences back,
    which are mixed with those of other groups and packed again, for as long as that saves any.
    """
    full = pieces.where(F.col("length") == capacity)
    done = [full.withColumns({"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})]
    rest = pieces.where(F.col("length") < capacity)
    sequences = F.count(F.when(F.col("offset") == 0, 1))
    rows = rest.count()
    left = saved(_packed(rest, 0, _groups(rows, 8), capacity), "packed")
    for turn in range(1, rounds):
        again = left.where("again")
        rows, before = again.agg(F.count("*"), sequences).first()
        if before < 2:
            break
        retried = saved(_packed(again, turn, _groups(rows, 4), capacity), "packed")
        if retried.agg(sequences).first()[0] >= before:
            break
        done.append(left.where("not again").drop("again"))
        left = retried
    packed = left.drop("again")
    for part in done:
        packed = packed.unionByName(part)
    return packed


def pack_documents(docs: DataFrame, rank_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens; one row per piece.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. Each sequence is
    filled from offset 0 without gaps.
    """
    return pack_pieces(saved(token_pieces(docs, rank_file, end_id, capacity), "token-pieces"), capacity)
