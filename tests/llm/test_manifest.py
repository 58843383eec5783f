"""The manifest, shards and token alignment against plain recomputation. All texts are made up for the tests."""

import hashlib
import itertools
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from graphload.llm import alignment, merkle, shards

FIELDS = ["doc_id", "source", "text"]
DDL = "doc_id long, source string, text string"
BYTE_LEVEL, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(leaves):
    """The root, and every leaf's siblings on the way up."""
    ways, level, owners = [[] for _ in leaves], list(leaves), [[k] for k in range(len(leaves))]
    while len(level) > 1:
        above, above_owners = [], []
        for a in range(0, len(level), 3):
            run = level[a : a + 3]
            for k, own in enumerate(owners[a : a + 3]):
                for leaf in own:
                    ways[leaf] += run[:k] + run[k + 1 :]
            above.append(digest(*run))
            above_owners.append([leaf for own in owners[a : a + 3] for leaf in own])
        level, owners = above, above_owners
    return level[0], ways


def plain_manifest(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = []
    for name in names:
        own = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        trees.append([leaf_of(r) for r in own])
    built = [plain_tree(t) for t in trees]
    root, above = plain_tree([subroot for subroot, _ in built])
    found = [(leaf, subroot, root, "".join(way + up)) for leaves, (subroot, ways), up in zip(trees, built, above, strict=True) for leaf, way in zip(leaves, ways, strict=True)]
    return root, sorted(found)


@pytest.mark.parametrize("every", [1, 2, 6])
def test_proofs_equal_those_of_a_plain_tree(spark, monkeypatch, every):
    monkeypatch.setattr(merkle, "STORED_EVERY", every)
    monkeypatch.setattr(merkle, "_BASE", 3**every)
    rng = random.Random(every)
    sources = [None, "", "b", "Ä", "a", *(f"s{k}" for k in range(9))]
    rows = [(k, rng.choice(sources[:3] if k % 3 else sources), rng.choice([None, "", "x\ny", "é" * 9])) for k in range(400)]
    rows += [(None, "b", "no id"), (None, "b", None), rows[5], rows[5], (7, "b", "another text"), (900, "alone", "a\n" * 50_000)]
    docs = spark.createDataFrame(rows, DDL).withColumns({"tree": F.lit("x"), "at": F.lit(1), "row": F.lit(None).cast("string")})
    manifest = merkle.build(docs, FIELDS)
    root, expected = plain_manifest(rows)
    assert manifest.root == root
    found = merkle.proofs(manifest).collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], "".join(s["before"] + s["after"] for s in r["steps"])) for r in found) == expected


def test_changed_and_missing_documents_are_found(spark):
    rows = [(k, f"s{k % 4}", f"text {k}\n") for k in range(50)] + [(None, "s1", "no id"), (60, None, "once"), (60, None, "twice")]
    manifest = merkle.build(spark.createDataFrame(rows, DDL), FIELDS)
    later = [r for r in rows if r[0] != 3]
    later[10] = (*later[10][:2], "changed")
    checked = merkle.verify(manifest, spark.createDataFrame([*later, (99, "s1", "new")], DDL), FIELDS).collect()
    assert len(checked) == len(rows)
    assert {r["id"] for r in checked if not r["verified"]} == {3, later[10][0]}
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in checked if r["id"] != 3)


def test_an_empty_dataset_has_no_root(spark):
    manifest = merkle.build(spark.createDataFrame([], DDL), FIELDS)
    assert manifest.root is None
    assert merkle.verify(manifest, spark.createDataFrame([(1, "a", "b")], DDL), FIELDS).count() == 0


@pytest.mark.parametrize(("dims", "bits"), [(1, 3), (2, 3), (3, 2), (4, 1)])
def test_the_curve_visits_every_cell_beside_the_last(spark, dims, bits):
    names = [f"x{k}" for k in range(dims)]
    cells = spark.createDataFrame([*itertools.product(range(1 << bits), repeat=dims)], ", ".join(f"{n} int" for n in names))
    found = sorted((r["at"], r[:dims]) for r in cells.withColumn("at", shards.curve_index([F.col(n) for n in names], bits)).collect())
    assert [at for at, _ in found] == [*range(len(found))]
    assert all(sum(abs(x - y) for x, y in zip(a, b, strict=True)) == 1 for (_, a), (_, b) in itertools.pairwise(found))


def test_shards_are_even_and_narrow(spark, workdir):
    rng = random.Random(9)
    rows = [(k, rng.choice([None, "big", "big", *"abcdefgh"]), rng.choice(["en", "de", None]), rng.randint(0, 5000)) for k in range(1000)]
    rows += [(None, None, None, None), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long").withColumns({"shard": F.lit("old"), "at": F.lit(0), "id": F.lit("x")})
    assigned = shards.assign_shards(docs, 7)
    assert sorted(assigned.columns) == sorted([*docs.columns, "curve", "slot"])
    found = assigned.collect()
    assert Counter((r["doc_id"], r["source"], r["lang"], r["n_chars"]) for r in found) == Counter(rows)
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert sorted(slots) == [*range(7)]
    assert all(sorted(s) == [*range(len(s))] for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    shards.write_shards(assigned, f"{workdir}/shards")
    stored = spark.read.parquet(f"{workdir}/shards")
    assert stored.count() == len(rows) and stored.where("shard = 3").count() == len(slots[3])


def test_a_filter_needs_few_shards(spark):
    rng = random.Random(10)
    rows = [(k, rng.choice("abcdefgh"), rng.choice(["en", "de", "fr", "es"]), rng.randint(0, 5000)) for k in range(4000)]
    found = shards.assign_shards(spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long"), 64).collect()
    for wanted in (lambda r: r["source"] == "c", lambda r: r["lang"] == "fr", lambda r: 1000 <= r["n_chars"] < 1500):
        touched = {r["shard"] for r in found if wanted(r)}  # without an order all 64, or nearly
        assert len(touched) <= 42


def test_few_documents_and_none(spark):
    few = spark.createDataFrame([(1, None, None, None), (2, "a", "en", 3)], "doc_id long, source string, lang string, n_chars long")
    assert sorted(r["slot"] for r in shards.assign_shards(few, 8).collect()) == [0, 0]
    assert shards.assign_shards(few.limit(0), 8).count() == 0


def plain_alignment(texts):
    """Links and listed groups of every text, by walking over both token lists."""
    a = tokenizers.Tokenizer.from_file(BYTE_LEVEL)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    byte_of = alignment._hidden_bytes()
    out = []
    for text in texts:
        ids = a.encode(" " + (text or ""), add_special_tokens=False).ids
        a_tokens = [(k, bytes(byte_of[c] for c in a.id_to_token(k))) for k in ids]
        b_tokens = [(k, bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode()) for k in b.encode(text or "")]
        whole = (" " + (text or "")).encode()
        if not text or any(b"".join(t for _, t in side) != whole for side in (a_tokens, b_tokens)):
            out.append(([], [], [], ""))
            continue
        ends = [dict(zip(itertools.accumulate(len(t) for _, t in side), (k for k, _ in side), strict=True)) for side in (a_tokens, b_tokens)]
        shared = sorted(set(ends[0]) & set(ends[1]))
        groups = [[[str(k) for at, k in side.items() if start < at <= end] for side in ends] for start, end in zip([0, *shared], shared, strict=False)]
        out.append((a_tokens, b_tokens, [(ends[0][e], ends[1][e]) for e in shared], ";".join("|".join(",".join(s) for s in g) for g in groups)))
    return out


def test_alignment_equals_a_plain_walk(spark, monkeypatch):
    monkeypatch.setattr(alignment, "_CHUNK_BYTES", 1500)
    rng = random.Random(12)
    parts = ["the", " cat", "  ", "\n", "<|endoftext|>", "</s>", "é", "漢字", "123", "'re", " Unbelievable", "\t", "▁", "😀", "ﬁ", " ", ".", "x" * 40]
    texts = ["".join(rng.choice(parts) for _ in range(rng.choice([1, 3, 30]))) for _ in range(120)]
    texts += [None, "", " ", "a plain sentence of words", *["the same text again"] * 40, "word " * 2000]
    docs = spark.createDataFrame([*enumerate(texts), (None, "the cat")], "doc_id long, text string").withColumns({"key": F.lit(1), "chunk": F.lit("x")})
    aligned = alignment.align(docs, BYTE_LEVEL, PIECES)
    expected = plain_alignment([*texts, "the cat"])
    counts = Counter(pair for _, _, links, _ in expected for pair in links)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    assert {(r["a"], r["b"]): r["n"] for r in aligned.pairs().collect()} == counts
    found = {r["doc_id"]: tuple(r)[1:] for r in aligned.measures().collect()}
    assert len(found) == len(expected)
    assert sum(bool(links) for _, _, links, _ in expected) > 100
    for doc_id, (a, b, links, groups) in zip([*range(len(texts)), None], expected, strict=True):
        n_best, total = sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links)
        assert found[doc_id] == (len(a), len(b), len(links), len(links), n_best, total, digest(groups) if groups else "")


def test_nothing_to_align(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert [tuple(r)[1:] for r in alignment.align(docs, BYTE_LEVEL, PIECES).measures().collect()] == [(0, 0, 0, 0, 0, 0, "")] * 2
    assert alignment.align(docs.limit(0), BYTE_LEVEL, PIECES).measures().count() == 0
