"""Log-probabilities of texts under a language model with deleted interpolation.

The model mixes maximum-likelihood estimates: how often the word follows the word
before it, how often it occurs at all, and an even share for every word. The
mixture weights depend on how frequent the word before is. They are learned by
expectation-maximisation on held-out counts: each training document in turn is
deleted from the counts before its words are looked up, so the weights fit texts
that the counts haven't seen.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphload.llm.chunks import Chunk, Chunks, on_chunks, pack, parts_of, return_answers
from graphload.llm.words import Words, from_planes, mix, pieces, to_planes
from graphload.settings import scratch_path

_END = np.uint64(0x2545F4914F6CDD1D)  # stands for a text's end, and before its first word
_CONTEXTS = 32  # buckets of how often the word before occurs, by powers of two
_STEPS = 4  # held-out probabilities are counted in steps of a quarter of a power of two
_SPAN = 512


@dataclass
class Tokens:
    """A chunk's words and text ends: hashes of each alone and together with the
    one before, its text's number, and whether each text is for training."""

    single: np.ndarray
    pair: np.ndarray
    text: np.ndarray
    train: np.ndarray


def tokens(chunk: Chunk, folds: int, held_out: int) -> Tokens:
    words, texts, seen = [], [], 0
    for piece in pieces(iter([pa.RecordBatch.from_arrays([chunk.texts], ["text"])])):
        found = Words(piece.column("text"), lower=True)
        words.append(np.insert(found.hashes(), found.last, _END))
        texts.append(np.repeat(np.arange(piece.num_rows), found.last - found.first + 1) + seen)
        seen += piece.num_rows
    single, text = np.concatenate(words), np.concatenate(texts)
    before = np.append(_END, single[:-1])  # a text's first word follows the end of the text before
    ids = ["" if i is None else str(i) for i in chunk.ids.to_pylist()]
    train = np.array([zlib.crc32(i.encode()) % folds != held_out for i in ids])
    return Tokens(single, mix(single + mix(before)), text, train)


def _add_up(asked: pa.Table) -> pa.Table:
    """The sums over all chunks of a part's counts, for each chunk that asked."""
    sizes = [len(k) // 8 for k in asked["key"].to_pylist()]
    keys = np.frombuffer(b"".join(asked["key"].to_pylist()), np.uint64)
    n = np.concatenate([from_planes(x, np.uint32) for x in asked["n"].to_pylist()])
    kinds, place = np.unique(keys, return_inverse=True)
    sums = np.bincount(place, n, len(kinds)).astype(np.int64)
    ends = np.cumsum([0, *sizes])
    answers = [to_planes(sums[place[a:b]].astype(np.uint64)) for a, b in zip(ends[:-1], ends[1:], strict=True)]
    rest = [0] * (len(answers) - 1)
    columns = {"chunk": asked["chunk"], "part": asked["part"], "answer": pa.array(answers, pa.binary())}
    return pa.table({**columns, "kinds": pa.array([int((sums > 0).sum()), *rest], pa.int64()), "total": pa.array([int(sums.sum()), *rest], pa.int64())})


def _count(chunks: Chunks, folds: int, held_out: int) -> DataFrame:
    """(chunk, part, answer, kinds, total): counts in all training texts of each
    chunk's distinct words (even parts) and pairs (odd parts)."""
    parts = chunks.parts

    def own(chunk: Chunk) -> dict:
        found = tokens(chunk, folds, held_out)
        train = found.train[found.text]
        out = {"chunk": [], "part": [], "key": [], "n": []}
        for kind, grams in enumerate((found.single, found.pair)):
            keys, place = np.unique(grams, return_inverse=True)
            n = np.bincount(place[train], minlength=len(keys)).astype(np.uint32)
            edges = parts_of(keys, parts)
            for k in range(parts):
                if edges[k] < edges[k + 1]:
                    out["part"].append(2 * k + kind)
                    out["key"].append(keys[edges[k] : edges[k + 1]].tobytes())
                    out["n"].append(to_planes(n[edges[k] : edges[k + 1]]))
        out["chunk"] = [chunk.number] * len(out["part"])
        return out

    asked = on_chunks(chunks.table, own, "chunk long, part int, key binary, n binary")
    return asked.groupBy("part").applyInArrow(_add_up, "chunk long, part int, answer binary, kinds long, total long")


def _look_up(chunk: Chunk, found: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """The corpus counts of each token, and of each pair with the token before."""
    out = []
    for kind, grams in enumerate((found.single, found.pair)):
        own = sorted((a for a in chunk.answers if a["part"] % 2 == kind), key=lambda a: a["part"])
        counts = np.concatenate([from_planes(a["answer"], np.uint64) for a in own])
        out.append(counts[np.unique(grams, return_inverse=True)[1]].astype(np.int64))
    return tuple(out)


def _before(single: np.ndarray, end_count: int) -> np.ndarray:
    """Counts of the token before each token."""
    return np.append(end_count, single[:-1])


def _in_text(found: Tokens, grams: np.ndarray) -> np.ndarray:
    """How often each token's gram occurs in its own text."""
    keys = mix(grams + mix(found.text.astype(np.uint64)))
    _, place, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[place]


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.minimum(_CONTEXTS - 1, np.ceil(np.log2(context + 1))).astype(np.int64)


def held_out_counts(table: DataFrame, total: int, kinds: int, folds: int, held_out: int) -> DataFrame:
    """(context, pair, single, n): how many training tokens have such estimates
    once their own text is deleted from the counts.

    ``pair`` and ``single`` are the estimates' ratios to the even share, on a log
    scale, or -1 for zero. Their steps bound the number of rows whatever the corpus.
    """
    def run(chunk: Chunk) -> dict:
        found = tokens(chunk, folds, held_out)
        single, pair = _look_up(chunk, found)
        own = _in_text(found, found.single)
        sizes = np.bincount(found.text)
        ends = single[found.single == _END][:1]
        # Before a text's first word stands one end, of which its own text has one.
        context = _before(single, int(ends[0]) if len(ends) else 0) - np.where(np.append(True, found.single[:-1] == _END), 1, np.append(1, own[:-1]))
        pair, single = pair - _in_text(found, found.pair), single - own
        keep = found.train[found.text]
        context, pair, single, left = context[keep], pair[keep], single[keep], (total - sizes[found.text])[keep]

        def steps(share: np.ndarray) -> np.ndarray:
            with np.errstate(divide="ignore"):
                level = np.round(_STEPS * np.log2(share * (kinds + 1)))
            return np.where(share > 0, np.clip(level, -_SPAN // 2, _SPAN // 2 - 2) + _SPAN // 2, _SPAN - 1).astype(np.int64)

        key = (_bucket(context) * _SPAN + steps(pair / np.maximum(1, context))) * _SPAN + steps(single / np.maximum(1, left))
        key, n = np.unique(key, return_counts=True)
        return {"context": key // _SPAN**2, "pair": key // _SPAN % _SPAN, "single": key % _SPAN, "n": n}

    return on_chunks(table, run, "context long, pair long, single long, n long").groupBy("context", "pair", "single").agg(F.sum("n").alias("n"))


def learn_weights(context: np.ndarray, pair: np.ndarray, single: np.ndarray, n: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Weights of (pair, single, even share) for each bucket of contexts, by expectation-maximisation.

    A bucket without held-out tokens has the weights of all tokens together. No
    weight of the even share is zero, so unknown words keep a probability.
    """
    def ratio(level: np.ndarray) -> np.ndarray:
        return np.where(level == _SPAN - 1, 0.0, 2.0 ** ((level - _SPAN // 2) / _STEPS))

    likely = np.c_[ratio(pair), ratio(single), np.ones(len(n))]

    def fit(rows: np.ndarray, start: np.ndarray) -> np.ndarray:
        weights = start
        for _ in range(rounds):
            shares = likely[rows] * weights
            shares /= shares.sum(axis=1, keepdims=True)
            weights = n[rows] @ shares + start  # as if one more token had been seen
            weights /= weights.sum()
        return weights

    everywhere = fit(np.arange(len(n)), np.full(3, 1 / 3))
    out = np.array([fit(np.flatnonzero(context == b), everywhere) for b in range(_CONTEXTS)])
    out[0, 0] = 0  # nothing is known of what follows an unknown word
    return out / out.sum(axis=1, keepdims=True)


def score(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", folds: int = 7, held_out: int = 2) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for each row of ``docs``.

    Texts are lower-cased (A-Z) and split at ASCII white space; the end of a text
    is a token too. Counts come from all documents but those whose crc32 of the id
    as text, modulo ``folds``, is ``held_out``. ``score`` is the log10 probability
    of the text; ``base_score`` that of single words with one added to each count.

    A null text is scored as an empty one, and a null id as an empty id. Rows that
    repeat are counted and scored each time. Other columns are ignored.
    """
    spark = docs.sparkSession
    chunks = pack(docs, doc_id, text)
    path = scratch_path(spark, "counts")
    _count(chunks, folds, held_out).write.parquet(path)
    counts = spark.read.parquet(path)
    sums = counts.where("part % 2 = 0").agg(F.sum("total"), F.sum("kinds")).first()
    total, kinds = sums[0] or 0, sums[1] or 0
    table = return_answers(chunks, counts.select("chunk", "part", "answer"))
    events = held_out_counts(table, total, kinds, folds, held_out).toPandas()
    weights = learn_weights(*(events[c].to_numpy(np.int64) for c in ("context", "pair", "single", "n")))

    def run(chunk: Chunk) -> dict:
        found = tokens(chunk, folds, held_out)
        single, pair = _look_up(chunk, found)
        context = _before(single, int(single[found.single == _END][0]))
        mixed = weights[_bucket(context)]
        likely = mixed[:, 0] * pair / np.maximum(1, context) + mixed[:, 1] * single / max(1, total) + mixed[:, 2] / (kinds + 1)
        size = len(chunk.ids)
        return {
            "doc_id": chunk.ids,
            "held_out": ~found.train,
            "n_tokens": np.bincount(found.text, minlength=size),
            "n_known": np.bincount(found.text, single > 0, size).astype(np.int64),
            "train_tokens": np.full(size, total),
            "base_score": np.bincount(found.text, np.log10((single + 1) / (total + kinds + 1)), size),
            "score": np.bincount(found.text, np.log10(likely), size),
        }

    return on_chunks(table, run, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
