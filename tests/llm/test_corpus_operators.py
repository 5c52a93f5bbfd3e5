"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows made up here."""

import base64
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlane.llm import (
    byte_pairs,
    inner_product,
    near_documents,
    near_vectors,
    packing,
    personal_data,
    repeated_lines,
    secret_scan,
    sharding,
    toxicity,
)
from feedlane.llm.components import components
from feedlane.llm.tables import probably_in, saved

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "a", len(t or "")) for i, t in enumerate(texts)], DOCS)


def words(seed, count, stock=400):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeot", k=3 + i % 5)) for i in (rng.randrange(stock) for _ in range(count)))


ODD = [None, "", " ", "\n\n", "one", "two words", "x" * 70_000, "tab\tand\x0bmore", "é" * 30, "same same same"]


@pytest.fixture(scope="module")
def rank_file(tmp_path_factory):
    """A small vocabulary: all bytes, then merges whose parts come before them."""
    tokens = [bytes([b]) for b in range(256)]
    tokens += [t.encode() for t in ("ab", "th", "the", " t", "cd", "bc", "abcd", " the", "aa", "aaaa", "ot")]
    path = tmp_path_factory.mktemp("vocabulary") / "small.tiktoken"
    path.write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens)))
    return str(path)


def test_components_follow_chains_and_hubs(spark):
    chain = [(i, i + 1) for i in range(40, 60)]
    hub = [(7, i) for i in range(100, 140)]
    found = components(spark.createDataFrame([*chain, *hub, (7, 7), (101, 7)], "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {i: 40 for i in range(40, 61)} | {i: 7 for i in (7, *range(100, 140))}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_rows_without_partners_stay_out_of_a_join(spark):
    frame = spark.range(50_000).withColumnRenamed("id", "doc_id")
    left = probably_in(frame, "doc_id", frame.where("doc_id % 10 = 3").select("doc_id"))
    assert left.columns == ["doc_id"]
    assert left.where("doc_id % 10 = 3").count() == 5_000
    assert left.count() < 10_000
    assert probably_in(frame, "doc_id", frame.where("doc_id < 0")).count() == 0


def test_near_documents_match_brute_force(spark):
    base = [words(i, 120) for i in range(6)]
    rng = random.Random(5)
    texts = [*ODD, *base, *base[:3]]
    for text in base:
        for changes in (1, 2, 4, 8, 16):
            changed = text.split()
            for _ in range(changes):
                changed[rng.randrange(len(changed))] = "new"
            texts.append(" ".join(changed))
    rule = near_documents.Rule(words=3, percent=85)
    found = {r.doc_id: r for r in near_documents.near_document_groups(documents(spark, texts), rule).collect()}
    sets = [set(near_documents.shingles(t, 3).tolist()) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert [found[i].component_id for i in range(len(texts))] == group
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert near_documents.near_document_groups(documents(spark, [])).count() == 0


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_edit_distance_band_equals_full_distance(spark, edits):
    rng = random.Random(edits)
    pairs = []
    for _ in range(400):
        a = "".join(rng.choices("abé😀", k=rng.randint(1, 20)))
        b = list(a)
        for _ in range(rng.randint(0, 4)):
            b[rng.randrange(len(b) + 1) :][:1] = []
            b.insert(rng.randrange(len(b) + 1), rng.choice("ab"))
            if rng.random() < 0.6:
                b.pop(rng.randrange(len(b)))
        pairs.append(tuple(sorted((a, "".join(b)), key=len, reverse=True)))
    frame = spark.createDataFrame(pairs, "a string, b string")
    near = F.levenshtein("a", "b") <= edits
    assert frame.where(repeated_lines.within_edits(F.col("a"), F.col("b"), edits) != near).count() == 0


def test_near_lines_meet_in_a_segment(spark):
    rng = random.Random(8)
    pairs = []
    for i in range(1500):
        a = "".join(rng.choices("abcdé😀", k=rng.randint(10, 140)))
        b = list(a)
        for _ in range(rng.randint(1, 5)):
            at = rng.randrange(len(b))
            b[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "é"])
        pairs.append((i, *sorted((a, "".join(b)), key=len)))
    frame = spark.createDataFrame(pairs, "id long, short string, long string")
    most = F.least(F.lit(5), F.floor(F.length("short") / 10))
    near = frame.where(F.levenshtein("short", "long") <= most)
    index = repeated_lines.index_segments(frame.select("id", F.col("short").alias("line")), 5)
    probe = repeated_lines.probe_segments(frame.select("id", F.col("long").alias("line")), 5)
    assert near.count() > 1000
    assert near.join(index.join(probe, ["key", "id"]), "id", "left_anti").count() == 0


def test_lines_without_pairs_do_not_move(spark, monkeypatch, capsys):
    def explained(frame, name):
        if name == "line-details":
            frame.explain("extended")
        return saved(frame, name)

    monkeypatch.setattr(repeated_lines, "saved", explained)
    docs = documents(spark, ["first line\nsecond line", "third line"])
    a, b = (F.xxhash64(F.lit(line)) for line in ("first line", "third line"))
    found = repeated_lines._lines_in(spark.range(1).select(a.alias("a"), b.alias("b")), docs, F.col("line"))
    assert sorted(r.line for r in found.collect()) == ["first line", "third line"]
    plan = capsys.readouterr().out.partition("== Optimized Logical Plan ==")[2].partition("== Physical Plan ==")[0]
    joins = [row for row in plan.splitlines() if "Join " in row]
    # The deepest join comes first and only looks up bits; the one that moves texts follows.
    assert len(joins) == 2 and "getbit" in joins[1]


def test_first_of_repeated_lines_stays(spark):
    line = "a line that is long enough to be judged"
    texts = [f"{line}\nown text of the first", f"{line[:-1]}D\nown text of the second", line, None, "", "short\nshort"]
    docs = documents(spark, texts).withColumn("lines", F.lit("clash"))
    rows = {r.doc_id: r for r in repeated_lines.without_repeated_lines(docs).collect()}
    assert [rows[i].text for i in range(6)] == [texts[0], "own text of the second", "", None, "", "short"]
    assert rows[0].near_links == 1 and rows[2].dropped_lines == 1
    named = docs.withColumns({"Dropped": F.lit(1), "row": F.lit(2), "near_links": F.lit("kept")})
    left = {r.doc_id: r for r in repeated_lines.drop_repeated_lines(named).collect()}
    assert sorted(left) == [0, 1, 3, 4, 5]  # the third document only repeated a line
    assert left[1].asDict() == {**named.where("doc_id = 1").first().asDict(), "text": "own text of the second"}


def test_lines_with_a_changed_word_are_linked(spark):
    rng = random.Random(11)
    lines = []
    for i in range(60):
        line = words(i, rng.choice((3, 5, 9, 16, 18, 30)))
        lines.append(line)
        for changes in (1, 2, 4, 5, 6):
            changed = list(line)
            for _ in range(changes):
                at = rng.randrange(len(changed))
                changed[at : at + rng.randint(0, 1)] = rng.choice(["", " ", "x", "é"])
            lines.append("".join(changed))
    split = words(99, 20).split()
    lines += [" ".join(split), " ".join([*split[:9], "other", *split[10:]])]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(lines) if len(t) >= 10], "i int, t string")
    both = frame.toDF("i", "a").join(frame.toDF("j", "b"), F.col("a") < F.col("b"))
    most = F.least(F.lit(5), F.floor(F.least(F.length("a"), F.length("b")) / 10))
    want = both.where(F.levenshtein("a", "b") <= most).select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b"))
    pairs = {frozenset(r) for r in want.collect()}
    found = [frozenset(r) for r in repeated_lines.near_lines(documents(spark, lines), repeated_lines.EDITS).collect()]
    assert len(pairs) > 100 and len(found) == len(pairs) and set(found) == pairs
    rows = repeated_lines.without_repeated_lines(documents(spark, lines[-2:])).collect()
    assert sorted(r.dropped_lines for r in rows) == [0, 1]


def test_lines_that_only_share_a_part_are_not_listed_in_pairs(spark, monkeypatch):
    listed = {}

    def counted(frame, name):
        rows = saved(frame, name)
        listed[name] = max(rows.count(), listed.get(name, 0))
        return rows

    monkeypatch.setattr(repeated_lines, "saved", counted)
    monkeypatch.setattr(repeated_lines, "BLOCK", 100)
    monkeypatch.setattr(repeated_lines, "ALIGNED_BLOCK", 50)
    common = words(1, 20)
    lines = [f"{common} {words(100 + i, 12, stock=5000)}" for i in range(300)]
    lines += [lines[0] + "!", lines[7][:-2]]
    links = {frozenset(r) for r in repeated_lines.near_lines(documents(spark, lines), repeated_lines.EDITS).collect()}
    ids = [r.id for r in spark.createDataFrame(list(enumerate(lines)), "i int, t string").orderBy("i").select(F.xxhash64("t").alias("id")).collect()]
    assert links == {frozenset((ids[0], ids[300])), frozenset((ids[7], ids[301]))}
    assert max(listed.values()) < 20 * len(lines)  # all pairs would be 45,000


def test_secrets_are_scanned_once_per_rule_version(spark, tmp_path):
    # Made-up credentials for this test.
    texts = ['token = "abcdef1"', 'token = "abcdef1"', "AKIA" + "Z" * 16, "0123456789abcdef01234567", None, "token=short password: 'x'"]
    docs, ledger = documents(spark, texts), str(tmp_path / "ledger")
    rows = secret_scan.secrets_by_path(docs, ledger).collect()
    assert {r.doc_id: [tuple(s) for s in r.spans] for r in rows} == {
        0: [("assign", 0, 16)], 1: [("assign", 0, 16)], 2: [("access", 0, 20)], 3: [("hex", 0, 24)], 4: [], 5: []
    }
    scanned = secret_scan.read_ledger(spark, ledger).count()
    assert scanned == 5 * len(secret_scan.RULES)  # equal texts are one blob
    secret_scan.secrets_by_path(docs, ledger).collect()
    assert secret_scan.read_ledger(spark, ledger).count() == scanned
    changed = secret_scan.Rule("hex", 2, re.compile("[0-9a-f]{30,}"), lambda match: True)
    rows = secret_scan.secrets_by_path(docs, ledger, rules=(*secret_scan.RULES[:2], changed)).collect()
    assert secret_scan.read_ledger(spark, ledger).count() == scanned + 5
    assert all(s.kind != "hex" for r in rows for s in r.spans)


def test_shards_have_near_equal_bytes(spark):
    rng = random.Random(1)
    texts = [words(i % 150, rng.randint(1, 60)) for i in range(900)] + ["copy " * 30] * 300 + [None, ""]
    placed = sharding.shard_documents(documents(spark, texts), 6, {"length": F.length("text"), "origin": F.hash("source")}).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(placed) == len(texts) and len(sizes) == 6 and sizes.max() < 1.05 * sizes.min()
    for _, shard in placed.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert sharding.shard_documents(documents(spark, []), 3, {"length": F.length("text")}).count() == 0


def plain_bpe(ranks, piece):
    parts = [bytes([b]) for b in piece]
    while True:
        merges = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
        if not merges:
            return [ranks[p] for p in parts]
        _, i = min(merges)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]


def test_short_words_are_merged_without_the_index(rank_file, monkeypatch):
    ranks = byte_pairs.read_ranks(rank_file)
    pieces = ["a" * n for n in range(1, byte_pairs.SHORT + 3)] + [" the", "abcdthe", "otthab"]
    replay, indexed = byte_pairs.MergeReplay(ranks), []
    encode_long = replay._encode_long
    monkeypatch.setattr(replay, "_encode_long", lambda words: indexed.extend(words) or encode_long(words))
    found = replay.encode([p.encode() for p in pieces])
    assert [memoryview(ids).cast("i").tolist() for ids in found] == [plain_bpe(ranks, p.encode()) for p in pieces]
    assert [len(w) for w in indexed] == [byte_pairs.SHORT + 1, byte_pairs.SHORT + 2]


def test_encoding_replays_merges_and_decodes_to_the_text(spark, rank_file):
    texts = [*(t for t in ODD if not t or len(t) < 99), "the abcd  the\n aaaaaaa 12's", *(words(i, 50) for i in range(20))]
    encoded = byte_pairs.encode_documents(documents(spark, texts), rank_file)
    rows = {r.doc_id: r for r in byte_pairs.decode_documents(encoded, rank_file).collect()}
    ranks = byte_pairs.read_ranks(rank_file)
    for i, text in enumerate(texts):
        pieces = byte_pairs.SPLIT.findall(text or "")
        assert rows[i].ids == [token for piece in pieces for token in plain_bpe(ranks, piece.encode())]
        assert bytes(rows[i].decoded).decode() == (text or "")


def test_packed_sequences_hold_every_token_once(spark, rank_file):
    texts = [*ODD, *(words(i, random.Random(i).randint(1, 90)) for i in range(400))]
    packed = packing.pack_documents(documents(spark, texts), rank_file, capacity=256).toPandas()
    assert set(packed["doc_id"]) == set(range(len(texts)))
    for _, sequence in packed.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
        assert sequence["length"].sum() <= 256
    fewest = packing.fewest_bins(np.bincount(packed["length"], minlength=257), 256)
    assert packed["sequence_id"].nunique() <= 1.03 * fewest
    longest = packed[packed["doc_id"] == ODD.index("x" * 70_000)].sort_values("piece")
    assert (longest["start"] == longest["length"].cumsum() - longest["length"]).all() and (longest["length"][1:] == 256).all()


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, label) for i, (v, label) in enumerate(rows)], "vec_id long, embedding array<float>, label int")


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centers = rng.standard_normal((12, 16))
    rows = [((c + 0.1 * rng.standard_normal(16)).tolist(), int(i % 3)) for i in range(25) for c in centers]
    rows += [(rows[0][0], rows[0][1]), (rows[0][0], None), (None, 1), ([0.0] * 16, 1), ([math.nan] * 16, 1), ([None] * 16, 1), ([], 1)]
    found = near_vectors.near_vector_groups(vectors(spark, rows)).toPandas().sort_values("vec_id")
    use = np.arange(len(rows)) < 301
    units = np.array([r[0] if u else [0.0] * 16 for r, u in zip(rows, use)], np.float32).astype(float)
    units /= np.maximum(np.linalg.norm(units, axis=1, keepdims=True), 1e-9)
    labels = np.array([-1 if r[1] is None else r[1] for r in rows])
    near = (units @ units.T >= 0.93) & (labels[:, None] == labels[None, :]) & use[:, None] & use[None, :]
    np.fill_diagonal(near, False)
    assert found["n_links"].sum() >= 0.99 * near.sum() and (found["n_links"].to_numpy() <= near.sum(axis=1)).all()
    assert len(found) == len(rows) and (found["kept"] == (found["vec_id"] == found["component_id"])).all()


def test_links_between_groups_larger_than_the_lists(spark):
    rng = np.random.default_rng(8)
    first, second = np.eye(32)[0], np.eye(32)[0] * 0.95 + np.eye(32)[1] * math.sqrt(1 - 0.95**2)
    rows = [((c + 0.002 * rng.standard_normal(32)).tolist(), 1) for c in (first, second) for _ in range(30)]
    found = near_vectors.near_vector_groups(vectors(spark, rows)).collect()
    assert {(r.component_id, r.n_links) for r in found} == {(0, 59)}


def test_recall_judges_small_groups_apart(spark):
    # One large group is joined; none of the twenty pairs is.
    rows = [(i, "1", np.eye(32)[0].tobytes(), 0) for i in range(300)]
    rows += [(300 + i, "1", np.eye(32)[1 + i // 2].tobytes(), 300 + i) for i in range(40)]
    units = spark.createDataFrame(rows, "vec_id long, label string, unit binary, part long")
    assert near_vectors._recall(units, 0.93, near_vectors.Search()) == 0


def test_best_inner_products_are_exact(spark):
    rng = np.random.default_rng(4)
    rows = [(v.tolist(), 0) for v in rng.standard_normal((300, 12)).round(1)] + [(None, 0), ([math.inf] * 12, 0)]
    found = inner_product.top_inner_products(vectors(spark, rows), F.col("vec_id") % 50 == 0).collect()
    codes = np.floor(np.array([r[0] for r in rows[:300]], np.float32).astype(float) * 256).astype(int)
    want = []
    for query in range(0, 300, 50):
        scores = codes @ codes[query]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:5]
        want += [(query, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)]
    assert sorted(map(tuple, found)) == want


def test_toxicity_is_learned_and_leaves_clean_texts(spark):
    # Made-up insults for this test.
    rng = random.Random(9)
    texts, labels = [], []
    for i in range(400):
        toxic = int(i % 4 == 0)
        text = words(i, 80).split()
        for _ in range(3 * toxic):
            text[rng.randrange(80)] = rng.choice(("grumbolt", "snivelwort", "flapdoodle"))
        texts.append(" ".join(text))
        labels.append(toxic)
    model = toxicity.train(texts[:300], labels[:300])
    scored = toxicity.score_documents(documents(spark, [*texts[300:], None, ""]), model).toPandas().sort_values("doc_id")
    right = (scored["score"][:100] >= 0.5).to_numpy() == np.array(labels[300:], bool)
    assert right.mean() > 0.95 and scored["score"].between(0, 1).all()
    assert toxicity.drop_toxic(documents(spark, [None, "", texts[301]]), model).count() == 3


def test_personal_data_spans_and_redaction(spark):
    # Made-up contact details for this test.
    texts = ["é write a.b@c.example or +1 (555) 555-0100", "10.0.0.1 and 10.0.0.256", "4111 1111 1111 1111", "4111 1111 1111 1112", None, ""]
    docs = documents(spark, texts)
    rows = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data.personal_spans(docs).collect()}
    assert rows == {0: [("email", 8, 21), ("phone", 25, 42)], 1: [("ip", 0, 8)], 2: [("card", 0, 19)], 3: [], 4: [], 5: []}
    clean = {r.doc_id: r.text for r in personal_data.redact_documents(docs).collect()}
    assert clean == {0: "é write [EMAIL] or [PHONE]", 1: "[IP] and 10.0.0.256", 2: "[CARD]", 3: texts[3], 4: None, 5: ""}


def test_acceptance_is_learned_from_all_candidates(spark, monkeypatch):
    rows = spark.range(20_500).select(F.col("id").cast("string").alias("found"), F.lit("").alias("before"), F.lit("").alias("after"), F.lit(0.0).alias("label"))
    counted, save = [], personal_data.saved
    monkeypatch.setattr(personal_data, "saved", lambda frame, name: counted.append(save(frame, name)) or counted[-1])
    personal_data.learn_acceptance(rows)
    assert [frame.count() for frame in counted] == [20_500]


def test_long_runs_do_not_slow_the_patterns(spark):
    texts = ["1" * 50_000, "1 " * 30_000, "a" * 60_000, "a.b@c" * 9_000]
    found = documents(spark, texts).select("doc_id", personal_data.fixed_formats(F.col("text")).alias("spans")).collect()
    assert [len(r.spans) for r in sorted(found)[:3]] == [0, 0, 0]
    plain = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", texts[3])
    assert [(s.start, s.end) for s in sorted(found)[3].spans] == [match.span() for match in plain]


