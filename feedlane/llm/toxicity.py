"""Score texts for toxicity by how well two zstandard dictionaries compress their words."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Each window precedes this filler, which both dictionaries hold. Zstandard stores short input as it
#: is unless something in it compresses well; with the filler, every match in the window shows.
FILLER = bytes(range(128, 160))
_UNINDEXED = bytes(12)  # the last bytes of any input are never matched
_EDGES = b""".,;:!?|*#$%&"'()[]{}<>-_=+/\\0123456789"""
#: Bytes that pointing to a match costs.
POINTER = 3
#: Shares of a window that the toxic dictionary must match beyond the ordinary one, loose to strict.
SAVINGS = (0.5, 0.7, 0.85)
REMEMBERED = 700_000


def _compressor(words: Iterable[bytes]) -> zstandard.ZstdCompressor:
    content = b"".join(b" " + word + b" " for word in words) + FILLER + _UNINDEXED
    parameters = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=16, chain_log=16, search_log=6, min_match=4, strategy=zstandard.STRATEGY_DFAST,
        write_content_size=0, write_checksum=0, write_dict_id=0,
    )
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def windows(text: str | None) -> list[bytes]:
    """The words of a text, lower-cased."""
    return (text or "").lower().encode("utf-8", "surrogatepass").split()


@dataclass
class Model:
    """Words for the two dictionaries, and the weights that turn savings into a probability."""

    toxic: list[bytes]
    ordinary: list[bytes]
    weights: np.ndarray


class Scorer:
    """Applies a model to whole texts; remembers the grade of words it has compressed before."""

    def __init__(self, model: Model):
        self.model = model
        self.by_toxic, self.by_ordinary = _compressor(model.toxic), _compressor(model.ordinary)
        self.grades: dict[bytes, int] = {}

    def _grade(self, word: bytes) -> int:
        """How many of the thresholds in SAVINGS the window passes."""
        window = word.strip(_EDGES)
        if len(window) < 4:
            return 0
        window = b" " + window + b" "
        gained = len(self.by_ordinary.compress(window + FILLER)) - len(self.by_toxic.compress(window + FILLER))
        return sum(gained > 1 and gained + POINTER >= share * len(window) for share in SAVINGS)

    def features(self, text: str | None) -> list[float]:
        words = windows(text)
        grades = self.grades
        if len(grades) > REMEMBERED:
            grades.clear()
        for word in set(words).difference(grades):
            grades[word] = self._grade(word)
        counts = Counter(map(grades.__getitem__, words))
        found = []
        for grade in range(len(SAVINGS), 0, -1):
            passed = sum(counts[g] for g in range(grade, len(SAVINGS) + 1))
            found += [math.log1p(passed), math.log((0.5 + passed) / (20 + len(words)))]
        return found

    def score(self, text: str | None) -> float:
        total = self.model.weights[0] + float(np.dot(self.model.weights[1:], self.features(text)))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))


def _contrasting(texts: list[str | None], labels: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """Words that occur in toxic texts far beyond chance, and the commonest of the others."""
    counts = (Counter(), Counter())
    for text, label in zip(texts, labels):
        counts[label].update({word.strip(_EDGES) for word in windows(text)})
    share = labels.mean()
    surplus = {}
    for word, found in counts[1].items():
        expected = (found + counts[0][word]) * share
        if len(word) > 3 and found > max(1, counts[0][word] / 2):
            surplus[word] = (found - expected) / math.sqrt(expected + 0.25)
    toxic = [word for word, z in sorted(surplus.items(), key=lambda item: item[1]) if z > 3.5]
    ordinary = [word for word, _ in counts[0].most_common(3000) if surplus.get(word, 0) < 1]
    return toxic[-1500:], ordinary[::-1]


def _fit(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small penalty; the first is the constant."""
    center, scale = features.mean(axis=0), features.std(axis=0) + 1e-9
    rows = np.column_stack([np.ones(len(features)), (features - center) / scale])
    weights = np.zeros(rows.shape[1])
    penalty = np.diag([1e-6] + [0.5] * (rows.shape[1] - 1))
    for _ in range(2000):
        error = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30))) - labels
        # A quarter bounds the curvature, so that each step lowers the loss.
        weights -= np.linalg.solve(rows.T @ rows / 4 + penalty, rows.T @ error + penalty @ weights)
    return np.concatenate([[weights[0] - (weights[1:] * center / scale).sum()], weights[1:] / scale])


def train(texts: list[str | None], labels: list[int]) -> Model:
    """Learn dictionaries and weights from labelled texts.

    Each quarter of the texts is scored with dictionaries from the others, so that the weights see
    words as new texts will show them. The final dictionaries come from all texts.
    """
    marks = np.array(labels, int)
    if len(set(labels)) < 2:  # nothing to tell apart
        chance = math.log((marks.sum() + 0.5) / (len(marks) - marks.sum() + 0.5))
        return Model([], [], np.array([chance] + [0.0] * 2 * len(SAVINGS)))
    features = np.zeros((len(texts), 2 * len(SAVINGS)))
    folds = np.random.default_rng(0).permutation(len(texts)) % 4
    for fold in range(4):
        rest = folds != fold
        scorer = Scorer(Model(*_contrasting([t for t, r in zip(texts, rest) if r], marks[rest]), np.zeros(1)))
        for i in np.flatnonzero(~rest):
            features[i] = scorer.features(texts[i])
    return Model(*_contrasting(texts, marks), _fit(features, marks))


def train_on_sample(docs: DataFrame, labels: DataFrame, sample: int = 6000) -> Model:
    """Train on at most ``sample`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id, toxic``; rows without a label of 0 or 1 are left out.
    """
    chosen = labels.where(F.col("toxic").isin(0, 1)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "toxic")), "doc_id")
    found = rows.toPandas().sort_values("doc_id")
    return train(found["text"].tolist(), found["toxic"].tolist())


_scorers: dict[str, Scorer] = {}


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score``: the probability that a whole text is toxic; null texts count as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    name = f"{id(model)} {hash(tuple(model.weights))}"

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if name not in _scorers:
            _scorers.clear()
            _scorers[name] = Scorer(sent.value)
        scorer = _scorers[name]
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": [scorer.score(t) for t in frame["text"]]})

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, score double")


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document belongs to the part whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0


def drop_toxic(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """The documents whose score stays below ``threshold``."""
    rejected = score_documents(docs, model).where(F.col("score") >= threshold).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)
