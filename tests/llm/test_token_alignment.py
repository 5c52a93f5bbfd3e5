"""Token alignment against whole-text encoding and a plain search for common ends, on texts made up here."""

import os
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import sentencepiece
import tiktoken

from feedlane.llm import token_alignment as ta
from feedlane.llm.byte_pairs import SPLIT, read_ranks


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]


def plainly(texts, files):
    ranks = read_ranks(files[0])
    back = {r: t for t, r in ranks.items()}
    encode = tiktoken.Encoding("plain", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    model = sentencepiece.SentencePieceProcessor(model_file=files[1])

    def piece_bytes(i):
        piece = model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()

    found, holders = [], Counter()
    for text in texts:
        a = encode(" " + text) if text else []
        b = model.encode(text) if text else []
        if not b"".join(map(back.get, a)) == b"".join(map(piece_bytes, b)) == (" " + text if text else "").encode():
            a, b = [], []
        groups, held, x, y = [], ([], []), 0, 0
        a, b = a[:], b[:]
        sizes = len(a), len(b)
        while a or b:
            if x <= y:
                held[0].append(a.pop(0))
                x += len(back[held[0][-1]])
            else:
                held[1].append(b.pop(0))
                y += len(piece_bytes(held[1][-1]))
            if x == y:
                groups.append(held)
                held = ([], [])
        links = [(i, j) for ga, gb in groups for i in ga for j in gb]
        holders.update(set(links))
        found.append((sizes, groups, links))
    best = defaultdict(int)
    for (i, _), n in holders.items():
        best[i] = max(best[i], n)
    out = []
    for doc_id, (sizes, groups, links) in enumerate(found):
        text = ";".join(",".join(map(str, ga)) + "|" + ",".join(map(str, gb)) for ga, gb in groups)
        counts = [holders[link] for link in links]
        out.append((doc_id, *sizes, len(groups), len(links), sum(holders[k] == best[k[0]] for k in links), sum(counts), text))
    return out


def test_matches_whole_text_encoding(spark, files, monkeypatch):
    rng = random.Random(5)
    stock = ["the", "straightforward", "naïveté", "日本語の", "x\ny", "a　", "\t", "", " ", "é", "<|endoftext|>", "</s>", "12345", "don't", "🙂🙃", "…!!"]
    texts = [None, "", " ", "  a  b ", "\n", "a▁b", "no▁tokens here", "word", "z" * 3000, "日本語" * 400, "x  " * 200]
    texts += [" ".join(rng.choices(stock, k=rng.randrange(1, 400))) for _ in range(25)]
    texts += [texts[-1]] * 2
    monkeypatch.setattr(ta, "FREQUENT", 50)  # most pairs take the way of the rare ones
    rows = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    expected = plainly(texts, files)
    for size in (97, 1 << 15):  # many ranges joined in several steps, then none
        aligned = ta.align_documents(rows, *files, range_chars=size)
        found = ta.link_statistics(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
        assert sorted(map(tuple, found.collect())) == expected


def test_joining_fragments_is_associative(files):
    pair = ta.TokenizerPair(read_ranks(files[0]), open(files[1], "rb").read())
    text = "Unbelievably straightforward naïveté, isn't it? " * 3

    def whole(f):
        found = ta.join(ta.join(ta.NOTHING, f), ta.NOTHING)
        return b"".join(found.groups), found.sizes

    expected, open_ends = whole(next(pair.texts([text]))), 0
    for size in range(13, 40):
        parts = [pair.range(*found[1:]) for found in ta.ranges(text, size)]
        open_ends += sum(any(p.tail) for p in parts)
        left = right = None
        for part in parts:
            left = part if left is None else ta.join(left, part)
        for part in reversed(parts):
            right = part if right is None else ta.join(part, right)
        assert whole(left) == whole(right) == expected
    assert open_ends  # some cuts fall inside a group


def test_empty_table(spark, files):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert ta.link_statistics(ta.align_documents(empty, *files)).count() == 0


def test_large_batches_are_handled_in_small_slices():
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(10_000))})
    slices = list(ta._slices([batch, batch.slice(0, 1)]))
    assert max(s.num_rows for s in slices) <= 64
    assert [n for s in slices for n in s.column(0).to_pylist()] == [*range(10_000), 0]
