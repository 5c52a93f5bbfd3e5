"""Text scores: the word model against plain counts, the attention model by its own laws; texts are made up here."""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from feedlane.llm import attention_scores as at

DOCS = "doc_id long, text string, row long, count string"


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 10 == 0


def test_word_scores_match_plain_counts(spark, rank_file, monkeypatch):
    rng = random.Random(2)
    stock = ["Red", "red", "green", "bLUE", "été", "ÉTÉ", "x\x1cy", "a\x0bb", "日本", "odd\n"]
    rows = [(i, " ".join(rng.choices(stock, k=rng.randrange(60))), 1, "n") for i in range(60)]
    rows += [(100, None, 1, "n"), (101, "", 1, "n"), (102, " \n\t", 1, "n"), (103, "z" * 40_000, 1, "n"), (104, "red " * 20_000, 1, "n"), rows[1]]
    monkeypatch.setattr(at, "FREQUENT", 12)  # some words are broadcast, others joined
    found = at.text_scores(spark.createDataFrame(rows, DOCS), rank_file).collect()

    def words(text):
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for space in "\t\n\x0b\x0c\r":
            lower = lower.replace(space, " ")
        return [w for w in lower.split(" ") if w] + [None]

    counts = Counter(w for r in rows if not is_held_out(r[0]) for w in words(r[1]))
    total = sum(counts.values())
    expected = []
    for doc_id, text, *_ in rows:
        own = words(text)
        score = math.fsum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        expected.append((doc_id, is_held_out(doc_id), len(own), sum(counts[w] > 0 for w in own), total, pytest.approx(score)))
    assert sorted(tuple(r)[:6] for r in found) == sorted(expected, key=lambda r: r[:5])
    assert all(math.isfinite(r.score) and r.score < 0 for r in found)


def test_shares_of_all_ids_sum_to_one():
    rng = np.random.default_rng(1)
    counts = rng.integers(0, 400, 5000)
    follows, before = rng.integers(0, 5000, (2, 4000))
    model = at.Attention(*at.classes_of(follows, before, counts), counts)
    windows, opens, after, counted = at.windows_of([rng.integers(0, 4999, n) for n in (0, 1, 15, 16, 17, 300)], 4999)
    model.train(windows, opens, after, counted.astype(np.float32))
    every = np.arange(5000).repeat(at.BLOCK).reshape(5000, at.BLOCK)
    logs = model.log_shares(windows[[5]].repeat(5000, 0), opens[[5]].repeat(5000), every)
    assert np.exp(logs).sum(0) == pytest.approx(np.ones(at.BLOCK), rel=1e-3)


def test_each_id_is_scored_once_and_sees_only_what_came_before():
    rng = np.random.default_rng(4)
    counts = np.full(300, 9)
    model = at.Attention(*at.classes_of(*rng.integers(0, 300, (2, 900)), counts), counts)
    text = rng.integers(0, 299, 100)
    windows, opens, follows, counted = at.windows_of([text[:7], text, text[:3]], 299)
    assert follows[counted].tolist() == [*text[:7], 299, *text, 299, *text[:3], 299]
    model.train(windows, opens, follows, counted.astype(np.float32))

    def logs(ids):
        w, o, f, c = at.windows_of([ids], 299)
        return model.log_shares(w, o, f)[c]

    changed = text.copy()
    changed[60:] = 5
    assert logs(changed)[:60] == pytest.approx(logs(text)[:60], abs=1e-4)
    assert logs(changed)[61:70] != pytest.approx(logs(text)[61:70], abs=1e-3)


def test_learns_what_follows_what(spark, rank_file):
    """On held-out texts in which each word settles the next, context makes the texts far likelier."""
    rng = random.Random(6)
    cycle = " one two three four five six seven eight nine ten".split()
    rows = [(i, " ".join((cycle * 40)[(k := rng.randrange(10)) : k + 300]), 1, "") for i in range(400)]
    found = at.text_scores(spark.createDataFrame(rows, DOCS), rank_file).where("held_out").toPandas()
    assert found["score"].sum() > 0.3 * found["base_score"].sum()


def test_empty_table(spark, rank_file):
    assert at.text_scores(spark.createDataFrame([], DOCS), rank_file).count() == 0


def test_all_blocks_are_trained_on(spark):
    """Each id occurs in one text only. The first step of all moves no id's numbers, the others do."""
    texts = np.arange(6000).reshape(300, 20)
    frame = spark.createDataFrame([(n, bytearray(at._packed(ids))) for n, ids in enumerate(texts)], "row long, ids binary")
    model = at.train_model(frame, 6001)
    untrained = at.Attention(model.group, model.slot, np.ones(6001))
    assert (model.p["embed"] != untrained.p["embed"]).any(1).mean() > 0.5
