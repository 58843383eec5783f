"""Encoding against the tokenizer's own, and the language model's counts and probabilities."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from graphload.llm import bpe, chunks, lm, words

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.mark.parametrize(("chunk", "overlap"), [(100, 30), (50, 49), (1 << 16, 1 << 10)])
def test_chunks_encode_like_whole_texts(spark, chunk, overlap):
    rng = random.Random(3)
    parts = ["a", "b", "é", " ", "  ", "\n", "\n\n", "'s", "'", "1", "2", "!", "x y", "漢", " \n", "'re", "<|endoftext|>"]
    texts = ["", None, " " * 700, "a" * 900, "\n" * 333 + "x"] + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 600))) for _ in range(150)]
    rows = [(k, t, "mine") for k, t in enumerate(texts)] + [(0, texts[9], "mine")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = bpe.decode(bpe.encode(docs, RANKS, chunk_chars=chunk, overlap=overlap), RANKS).collect()
    assert len(got) == len(rows)
    encoding = bpe.load_encoding(RANKS)
    for row in got:
        assert row["ids"] == encoding.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]) == (row["text"] or "").encode()


def test_no_texts(spark):
    assert bpe.decode(bpe.encode(spark.createDataFrame([], "text string"), RANKS), RANKS).columns == ["text", "ids", "decoded"]
    assert lm.score(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def tokens(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


def is_held_out(doc_id):
    return zlib.crc32(("" if doc_id is None else str(doc_id)).encode()) % 7 == 2


def test_language_model(spark, monkeypatch):
    monkeypatch.setattr(chunks, "CHUNK_BYTES", 900)
    rng = random.Random(4)
    after = {k: [rng.randrange(40) for _ in range(3)] for k in range(40)}  # each word has few successors
    docs = [(901, ""), (900, None), (None, " x ")]
    for doc_id in range(300):
        word, own = rng.randrange(40), []
        for _ in range(rng.choice([1, 9, 30, 80])):
            own.append(f"W{word}" if rng.random() < 0.5 else f"w{word}")
            word = rng.choice(after[word])
        docs.append((doc_id, " ".join(own)))
    got = {r["doc_id"]: r for r in lm.score(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    counts = Counter(t for doc_id, text in docs if not is_held_out(doc_id) for t in tokens(text))
    total = sum(counts.values())
    for doc_id, text in docs:
        row, own = got[doc_id], tokens(text)
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (is_held_out(doc_id), len(own), sum(counts[t] > 0 for t in own), total)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own))
    held_out = [r for r in got.values() if r["held_out"]]
    assert sum(r["score"] for r in held_out) > 0.7 * sum(r["base_score"] for r in held_out)


def test_counts_beyond_32_bits():
    keys, often = np.array([3, 8], np.uint64), words.to_planes(np.array([3_000_000_000, 1], np.uint32))
    asked = pa.table({"chunk": [0, 1], "part": [0, 0], "key": [keys.tobytes()] * 2, "n": [often] * 2})
    answers = [{"part": part, "answer": lm._add_up(asked)["answer"][1].as_py()} for part in (0, 1)]
    found = lm.Tokens(keys, keys, np.zeros(2, int), np.ones(2, bool))
    assert [x.tolist() for x in lm._look_up(chunks.Chunk(1, None, None, answers), found)] == [[6_000_000_000, 2]] * 2


def test_weights_fit_the_held_out_counts():
    none = lm._SPAN - 1
    likely, even = lm._SPAN // 2 + 20, lm._SPAN // 2
    weights = lm.learn_weights(np.array([5, 5, 9]), np.array([likely, none, none]), np.array([even, even, likely]), np.array([900, 100, 1000]))
    assert weights.sum(axis=1) == pytest.approx(np.ones(len(weights)))
    assert weights[5, 0] > 0.8 and weights[9, 1] > 0.9 and weights[0, 0] == 0 and (weights[:, 2] > 0).all()
