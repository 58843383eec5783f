"""All columns of the corpus jobs against plain Python, over tables with nulls, repeated rows and repeated keys."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict
from math import log10

import pytest
import tiktoken
from tiktoken.load import load_tiktoken_bpe

from graphload.llm import bpe, jobs

SPACES = " \t\n\x0b\x0c\r"
FIRST = -(1 << 63)  # null ids come before all others


def sha(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def docs(spark, folder):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]


def same(found, expected):
    assert sorted((tuple(r) for r in found.collect()), key=repr) == sorted(expected, key=repr)


def windows(own, size):
    return [tuple(own[at : at + size]) for at in range(len(own) - size + 1)]


def test_repeated_passages(spark, folder, docs):
    first, expected = {}, []
    for doc_id, text in sorted(docs, key=lambda d: FIRST if d[0] is None else d[0]):
        for at, window in enumerate(windows(words(text), 20)):
            first[window] = min(first.get(window, (1 << 63, 0)), (FIRST if doc_id is None else doc_id, at))
    for doc_id, text in docs:
        own = words(text)
        gone = {k for at, window in enumerate(windows(own, 20)) if first[window] != (FIRST if doc_id is None else doc_id, at) for k in range(at, at + 20)}
        expected.append((doc_id, len(own), len(gone), sha(" ".join(w for k, w in enumerate(own) if k not in gone))))
    same(jobs.drop_repeated_passages(spark, folder), expected)


def test_repeated_lines(spark, folder, docs):
    first, expected = {}, []
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            key = lower(line.strip(SPACES))
            first[key] = min(first.get(key, 1 << 63), FIRST if doc_id is None else doc_id)
    for doc_id, text in docs:
        own = (text or "").split("\n")
        keys = [lower(line.strip(SPACES)) for line in own]
        kept = [line for line, key in zip(own, keys, strict=True) if len(key) < 10 or first[key] == (FIRST if doc_id is None else doc_id)]
        expected.append((doc_id, len(own), len(own) - len(kept), sha("\n".join(kept))))
    same(jobs.drop_repeated_lines(spark, folder), expected)


def test_tokens(spark, folder, docs):
    encoder = tiktoken.Encoding("bytes", pat_str=bpe.SPLIT, mergeable_ranks=load_tiktoken_bpe(jobs.ranks_path()), special_tokens={})
    ids = [(doc_id, text or "", encoder.encode_ordinary(text or "")) for doc_id, text in docs]
    same(jobs.encode_documents(spark, folder), [(doc_id, len(own), sha(" ".join(map(str, own))), sha(text)) for doc_id, text, own in ids])


def test_benchmark_passages(spark, folder, docs):
    def own_words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    holders, expected = defaultdict(set), []
    for item_id, text in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect():
        own = own_words(text)
        for window in windows(own, min(10, len(own))) if own else []:
            holders[window].add(item_id)
    sizes = {len(w) for w in holders}
    for doc_id, text in docs:
        own, hit, items = own_words(text), set(), set()
        for size in sizes:
            for at, window in enumerate(windows(own, size)):
                if window in holders:
                    hit |= set(range(at, at + size))
                    items |= holders[window]
        expected.append((doc_id, len(own), len(hit), len(items), sha(",".join(sorted(map(str, items)))), bool(hit)))
    same(jobs.find_benchmark_passages(spark, folder), expected)


def test_near_duplicates(spark, folder, docs):
    sets = []
    for _, text in docs:
        own = words(lower(text))
        sets.append(set(windows(own, min(5, len(own)))) if own else set())
    holders, leader = defaultdict(list), list(range(len(docs)))

    def root(k):
        while leader[k] != k:
            k = leader[k]
        return k

    for k, own in enumerate(sets):
        shared = Counter(other for shingle in own for other in holders[shingle])
        for other, n in shared.items():
            if 100 * n >= 75 * (len(own) + len(sets[other]) - n):
                leader[root(k)] = root(other)
        for shingle in own:
            holders[shingle].append(k)
    smallest = {}
    for k, (doc_id, _) in enumerate(docs):
        if doc_id is not None:
            smallest[root(k)] = min(smallest.get(root(k), doc_id), doc_id)
    found = jobs.group_near_duplicates(spark, folder).select("doc_id", "n_shingles", "component_id")
    same(found, [(doc_id, len(sets[k]), smallest.get(root(k))) for k, (doc_id, _) in enumerate(docs)])


def test_patterns_of_secrets(spark, folder, docs):
    assign = re.compile(r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    patterns = (("assign", assign, lambda m: len(m[1]) >= 12), ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18), ("hex", re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 16))
    expected = []
    for doc_id, text in docs:
        spans = [[(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for m in pattern.finditer(text or "") if fits(m)] for k, (kind, pattern, fits) in enumerate(patterns)]
        expected.append((doc_id, *map(len, spans), sha(",".join(s for _, _, s in sorted(sum(spans, []))))))
    found = jobs.find_secrets(spark, folder)
    same(found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256"), expected)


def test_word_likelihood(spark, folder, docs):
    tokens = [[*words(lower(text)), None] for _, text in docs]
    held_out = [doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in docs]
    counts = Counter(t for own, out in zip(tokens, held_out, strict=True) if not out for t in own)
    total, kinds = sum(counts.values()), len(counts)
    expected = {(doc_id, len(own), sum(counts[t] > 0 for t in own), total, round(sum(log10((counts[t] + 1) / (total + kinds + 1)) for t in own), 6)) for (doc_id, _), own in zip(docs, tokens, strict=True)}
    found = jobs.score_likelihood(spark, folder).collect()
    assert {(r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6)) for r in found} == expected
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 7 == 2) and r["score"] < 0 for r in found if r["doc_id"] is not None)


@pytest.mark.parametrize(("job", "folds", "held_out", "least"), [(jobs.score_toxicity, 5, 0, 0.5), (jobs.score_quality, 4, 2, 0.7)])
def test_folds_and_thresholds(spark, folder, docs, job, folds, held_out, least):
    found = job(spark, folder).collect()
    assert Counter(r["doc_id"] for r in found) == Counter(doc_id for doc_id, _ in docs)
    for r in found:
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= least)
        assert r["doc_id"] is None or r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % folds == held_out)
