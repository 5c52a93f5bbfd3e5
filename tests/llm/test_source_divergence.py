"""Source comparison against a plain count over the same rows, which are made up here."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from feedlane.llm import source_divergence as sd

DOCS = "doc_id long, text string, lang string, source string"


def plainly(rows, min_docs, top):
    held, sources, counts = defaultdict(Counter), defaultdict(set), defaultdict(Counter)
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        sources[lang].add(source)
        held[lang].update(set(words))
        counts[lang, source].update(words)
    out = set()
    for lang, names in sources.items():
        terms = [t for t, n in held[lang].items() if n >= min_docs]

        def shares(count):
            total = sum(count[t] for t in terms)
            return {t: 1 + 1_000_000_000 * (count[t] + 2) // (total + 2 * len(terms)) for t in terms}

        whole = shares(sum((counts[lang, s] for s in names), Counter()))
        own = {s: shares(counts[lang, s]) for s in names}
        for s in names:
            pairs = [(sum((own[s][t] - own[o][t]) ** 2 // (own[s][t] + own[o][t]) for t in terms), o) for o in names - {s}]
            better = [t for t in terms if counts[lang, s][t] and own[s][t] > whole[t]]
            typical = [((own[s][t] - whole[t]) ** 2 // (own[s][t] + whole[t]), t) for t in better]
            for part, found, limit in (("pair", pairs, None), ("term", typical, top)):
                found.sort(key=lambda f: (-f[0], f[1].encode()))
                out |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(found[:limit])}
    return out


def test_matches_plain_counts(spark, monkeypatch):
    rng = random.Random(3)
    stock = ["the", "The", "été", "ÉTÉ", "日本", "a", "b'c", "x9y", "zz", "end.", "Straße", "q_r", " w"]
    rows = []
    for i in range(160):
        source = rng.choice(["news", "news", "news", "web", "zebra", None])
        words = rng.choices(stock, weights=[9, 5, 4, 3, 2, 8, 2, 2, 1, 1, 3, 1, 1], k=rng.randrange(30))
        rows.append((i, " ".join(words), rng.choice(["en", "fr"]), source))
    rows += [(900, None, "en", "silent"), (901, "", None, None), (902, "alone", None, "one"), (903, " \n", "de", "x")]
    rows += [(904, "the " * 50_000, "en", "long")] + [rows[0]] * 3
    monkeypatch.setattr(sd, "_RANGE_BITS", 1)  # several ranges of term ids
    found = sd.source_divergence(spark.createDataFrame(rows, DOCS), min_docs=10, top=4)
    assert {tuple(r) for r in found.collect()} == plainly(rows, 10, 4)
    assert found.count() == len(plainly(rows, 10, 4))


def test_empty_table_and_extra_columns(spark):
    assert sd.source_divergence(spark.createDataFrame([], DOCS)).count() == 0
    rows = spark.createDataFrame([("a b", "en", s, 1, 2) for s in "xy"], "text string, lang string, source string, term long, count long")
    assert {(r.source, r.item, r.value) for r in sd.source_divergence(rows, min_docs=3).collect()} == {("x", "y", 0), ("y", "x", 0)}


def test_large_counts_stay_exact():
    count = np.array([0, 9_300_000_000, 5])
    assert sd.share(count, 10_000_000_000, 3).tolist() == [1 + (c + 2) * 10**9 // (10_000_000_006) for c in count.tolist()]
