"""Vector search and benchmark passages against brute force."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from graphload.llm import decontaminate, topk


def test_nearest_vectors(spark, monkeypatch):
    monkeypatch.setattr(topk, "QUERY_BLOCK", 7)
    monkeypatch.setattr(topk, "CANDIDATE_BLOCK", 60)
    rng = np.random.default_rng(1)
    vectors = rng.integers(-4, 5, (300, 33)).astype(float)
    vectors[50:90] = vectors[50]  # ties
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)]
    odd = [(1000, None, "x"), (1001, [1.0, None], "x"), (1002, [float("nan")] * 33, "x"), (1003, [float("inf")] * 33, "x"), (1004, [], "x"), (1005, [1.0, 2.0], "x"), (None, [1.0] * 33, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>, id string")
    got = {}
    for r in topk.search(table.where("vec_id % 10 = 0"), table, 5).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert set(got) == set(range(0, 300, 10))
    for query, found in got.items():
        scores = vectors @ vectors[query]
        best = sorted((k for k in range(300) if k != query), key=lambda k: (-scores[k], k))[:5]
        assert [found[r] for r in range(1, 6)] == [(k, scores[k]) for k in best]


def test_fewer_candidates_than_asked_for(spark):
    table = spark.createDataFrame([(1, [1.0]), (2, [3.0])], "vec_id long, vector array<double>")
    assert [tuple(r) for r in topk.search(table.where("vec_id = 1"), table, 5).collect()] == [(1, 1, 2, 3.0)]
    assert topk.search(table.where("vec_id = 9"), table, 5).count() == 0


def test_a_repeated_query_is_searched_once(spark):
    table = spark.createDataFrame([(k, [float(k)]) for k in [*range(9), 0, 1, 1]], "vec_id long, vector array<double>")
    found = topk.search(table.where("vec_id in (0, 1)"), table.where("vec_id > 1"), 5).collect()
    assert sorted((r["query_id"], r["rank"], r["vec_id"]) for r in found) == [(0, k + 1, k + 2) for k in range(5)] + [(1, k + 1, 8 - k) for k in range(5)]


def test_bounds_are_never_too_low():
    rng = np.random.default_rng(2)
    a, b = rng.normal(size=(40, 30)), rng.normal(size=(50, 30))
    for segments in (1, 4, 7, 32):
        assert (topk.statistics(a, segments) @ topk.statistics(b, segments).T >= a @ b.T - 1e-9).all()


def benchmark_words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


@pytest.mark.parametrize(("window", "broadcast"), [(10, 100_000), (7, 0)])
def test_benchmark_passages(spark, monkeypatch, window, broadcast):
    monkeypatch.setattr(decontaminate, "BROADCAST_ROWS", broadcast)
    rng = random.Random(4)

    def text(n):
        return "".join(rng.choice(["a", "B", "ç", "漢字", "dd", "e7"]) + rng.choice([" ", "-", "\n", ", "]) for _ in range(n))

    items = [(k, text(rng.choice([0, 6, 8, 10, 11, 14, 25]))) for k in range(25)] + [(77, None)]
    docs = [(k, text(5) + items[k % 25][1] + text(4) if k % 9 == 0 else text(rng.choice([0, 1, 3, 9, 30, 80]))) for k in range(200)]
    docs += [(900, None), (901, ""), (902, " -- ")]
    windows = {}
    for item, passage in items:
        own = benchmark_words(passage)
        size = min(window, len(own))
        for at in range(len(own) - size + 1) if own else []:
            windows.setdefault(tuple(own[at : at + size]), set()).add(item)
    expected = []
    for doc_id, passage in docs:
        own, hit, found = benchmark_words(passage), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(own) - size + 1):
                if same := windows.get(tuple(own[at : at + size])):
                    found |= same
                    hit |= set(range(at, at + size))
        expected.append((doc_id, len(own), len(hit), sorted(found)))
    table = spark.createDataFrame([*docs, docs[0]], "doc_id long, text string").withColumn("at", F.lit("x"))
    got = decontaminate.find_items(table, spark.createDataFrame(items, "item_id long, text string"), window=window)
    assert sorted((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in got.collect()) == sorted(expected)


def test_many_items_share_a_phrase(spark):
    phrase = " ".join(f"p{k}" for k in range(25))
    items = spark.createDataFrame([(k, f"{phrase} own{k} " + " ".join(f"i{k}x{j}" for j in range(9))) for k in range(1000)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"so {phrase} end"), (2, " ".join(phrase.split()[17:]) + " own7 i7x0 end"), (3, "p1 p2 p3")], "doc_id long, text string")
    got = {r["doc_id"]: (r["n_hit"], r["items"]) for r in decontaminate.find_items(docs, items).collect()}
    assert got == {1: (25, list(range(1000))), 2: (10, [7]), 3: (0, [])}


def test_nothing_to_find(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [(r["n_words"], r["n_hit"], r["items"]) for r in decontaminate.find_items(docs, items).collect()] == [(3, 0, [])]
    assert decontaminate.find_items(docs.limit(0), items).count() == 0
