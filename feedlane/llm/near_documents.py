"""Near-duplicate documents: short min-hash signatures joined under a bound on their distance."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlane.llm.blocks import gather, nearest_root, pair_blocks, runs
from feedlane.llm.components import components
from feedlane.llm.tables import probably_in, saved

POSITIONS = 40
#: Positions of the signature in each chunk. Two signatures that differ in at most MAX_DISTANCE
#: positions differ in at most one position of some chunk, since 2 * len(CHUNKS) > MAX_DISTANCE.
CHUNKS = [range(start, start + 5) for start in range(0, POSITIONS, 5)]
MAX_DISTANCE = 15
BLOCK = 256

_random = np.random.default_rng(20240514)
_FACTORS = _random.integers(1, 2**63, POSITIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _random.integers(0, 2**63, POSITIONS, dtype=np.uint64)
_SALTS = _random.integers(0, 2**63, POSITIONS, dtype=np.uint64)


@dataclass(frozen=True)
class Rule:
    """Documents are near copies when shared / united shingles >= percent / 100."""

    words: int = 5
    percent: int = 80


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word runs of a text.

    A-Z count as a-z; words end at ASCII white space. A text with fewer words than a run is one run.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = pd.util.hash_array(np.array(found, dtype=object), categorize=False)
    width = min(words, len(found))
    total = np.full(len(found) - width + 1, width, np.uint64)
    for i in range(width):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(hashes) - width + 1 + i])
    return np.unique(total)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The low 16 bits of the least value under each of the signature's hash functions."""
    low = np.full(POSITIONS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(hashes), 4096):
        part = hashes[start : start + 4096]
        low = np.minimum(low, (_FACTORS[:, None] * part[None, :] + _OFFSETS[:, None]).min(axis=1))
    return mix(low).astype(np.uint16)


def probe_keys(signatures: np.ndarray) -> np.ndarray:
    """One key per position: its chunk with that position left open.

    Two signatures share a key exactly when some chunk differs in at most one position.
    """
    terms = mix(signatures.astype(np.uint64) + _SALTS[None, :])
    keys = np.empty(signatures.shape, np.uint64)
    for chunk in CHUNKS:
        at = list(chunk)
        keys[:, at] = mix(terms[:, at].sum(axis=1, dtype=np.uint64)[:, None] - terms[:, at] + _SALTS[None, at])
    return keys.view(np.int64)


def document_signatures(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, set_id, signature`` per document; equal sets have equal set ids."""

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sizes, sets, signed = [], [], []
            for text in frame["text"]:
                hashes = shingles(text, words)
                sizes.append(len(hashes))
                sets.append(int(mix(hashes).sum(dtype=np.uint64).view(np.int64)) if len(hashes) else 0)
                signed.append(signature(hashes).tobytes() if len(hashes) else None)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "n_shingles": sizes, "set_id": sets, "signature": signed})

    return docs.select("doc_id", "text").mapInPandas(
        sign, "doc_id long, n_shingles long, set_id long, signature binary"
    )


def _close_signatures(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Link the members of each shared key whose signatures are close, as a forest."""
    a, b = [], []
    for group in runs(frames, ["key", "lo", "hi"]):
        if len(group) < 2:
            continue
        ids = group["rep"].to_numpy()
        signed = np.frombuffer(b"".join(group["signature"]), np.uint16).reshape(len(group), POSITIONS)
        distance = np.zeros((len(ids), len(ids)), np.int16)
        for i in range(POSITIONS):
            distance += signed[:, i, None] != signed[None, :, i]
        roots = nearest_root(distance <= MAX_DISTANCE, ids)
        a.extend(ids[roots != ids])
        b.extend(roots[roots != ids])
        if len(a) > 100_000:
            yield pd.DataFrame({"a": a, "b": b})
            a, b = [], []
    yield pd.DataFrame({"a": a, "b": b}, dtype="int64")


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    dense = np.cumsum(count > 1) - 1  # a value of one set alone is shared by none
    keep = count[column] > 1
    owner, column = owner[keep], dense[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.int64)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), width), np.float32)
        part[owner[lo:hi], column[lo:hi] - start] = 1
        total += (part @ part.T).astype(np.int64)
    return total


def _confirm(rule: Rule):
    def confirm(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in runs(frames, ["component", "lo", "hi"]):
            if len(group) < 2:
                continue
            ids = group["doc_id"].to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
            shared = shared_counts(sets)
            sizes = np.array([len(s) for s in sets])
            roots = nearest_root(100 * shared >= rule.percent * (sizes[:, None] + sizes[None, :] - shared), ids)
            yield pd.DataFrame({"a": ids[roots != ids], "b": roots[roots != ids]})

    return confirm


def near_document_groups(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """Group documents with near copies; ``doc_id, n_shingles, component_id, kept`` per document.

    ``component_id`` is the smallest ``doc_id`` that links reach, and ``kept`` marks that document.
    Null, empty and blank texts have no shingles and stay alone. Other columns are ignored.

    Documents with equal shingle sets count as one from the start. Signatures of 40 positions are
    cut into eight chunks, and each chunk is looked up with one position open. That finds every pair
    that differs in at most 15 positions. A pair right at a similarity bound of 0.80 or 0.85 lies
    beyond that distance about 3 times or once in 1,000 to 10,000, and more similar pairs more rarely.
    Links found this way only gather candidates: whole shingle sets, compared in blocks of bounded
    size, decide each link. Large groups are spread over many tasks and never listed pair by pair.
    """
    signed = saved(document_signatures(docs, rule.words), "signatures")
    sets = saved(
        signed.where("n_shingles > 0")
        .groupBy("set_id", "n_shingles")
        .agg(F.min("doc_id").alias("rep"), F.max("signature").alias("signature")),
        "shingle-sets",
    )

    def keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 2000):
                part = frame.iloc[start : start + 2000]
                found = probe_keys(np.frombuffer(b"".join(part["signature"]), np.uint16).reshape(-1, POSITIONS))
                yield pd.DataFrame({"rep": np.repeat(part["rep"].to_numpy(), POSITIONS), "key": found.ravel()})

    probes = sets.select("rep", "signature").mapInPandas(keys, "rep long, key long")
    probes = saved(probes, "probes")
    shared = probes.groupBy("key").count().where("count > 1").select("key")
    members = probes.join(shared, "key").join(sets.select("rep", "signature"), "rep")
    buckets = gather(pair_blocks(saved(members, "buckets"), "key", "rep", BLOCK), "key", "lo", "hi")
    close = saved(buckets.mapInPandas(_close_signatures, "a long, b long"), "close-signatures")
    candidates = saved(components(close).withColumnRenamed("node", "doc_id"), "candidates")

    def full_sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [shingles(text, rule.words).tobytes() for text in frame["text"]]
            yield frame[["doc_id", "component"]].assign(shingles=found)

    # Most texts have no candidate and need not move to find that out.
    texts = probably_in(docs.select("doc_id", "text"), "doc_id", candidates.select("doc_id")).join(candidates, "doc_id")
    whole = saved(texts.mapInPandas(full_sets, "doc_id long, component long, shingles binary"), "whole-sets")
    compared = gather(pair_blocks(whole, "component", "doc_id", BLOCK), "component", "lo", "hi")
    linked = components(saved(compared.mapInPandas(_confirm(rule), "a long, b long"), "confirmed-links"))

    named = sets.join(linked.withColumnRenamed("node", "rep"), "rep", "left").select(
        "set_id", "n_shingles", F.coalesce("component", "rep").alias("component_id")
    )
    component = F.coalesce("component_id", "doc_id")
    return (
        signed.drop("signature")
        .join(named, ["set_id", "n_shingles"], "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
    )


def drop_near_documents(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest ``doc_id`` stays."""
    kept = near_document_groups(docs, rule).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)
