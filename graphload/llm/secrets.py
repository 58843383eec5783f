"""Secrets in texts: fixed patterns, and a linear-chain conditional random field.

The patterns find keys of known form. The field tags each word as the begin of a
secret, inside one or outside, from the word's shape and signs, its
neighbours' shapes and hashes, and how much of the whole text isn't prose. It
learns from a bounded number of passages: some in which patterns find something,
copies of these with another key or something harmless in that place, and others.
So it also tags keys whose form no pattern knows. Words that look like keys but
match no pattern teach it nothing. Viterbi's algorithm finds the best sequence
of tags.
"""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphload.llm.corpus import keep_batches_small
from graphload.llm.words import Words, pieces

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "tagged")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

BEGIN, INSIDE, OUTSIDE = 0, 1, 2
UNKNOWN = -1  # in training: the word's tag isn't known
_SHAPES, _WORDS, _FILES, _SIGNS, _CHANGES = 1 << 10, 1 << 12, 8, 1 << 8, 8
_SIZES = np.array([_SHAPES] * 3 + [_WORDS] * 3 + [_FILES, _SIGNS, _CHANGES])
_FIRST = np.cumsum([0, *_SIZES[:-1]])
_LENGTHS, _BREAKS = (4, 8, 12, 16, 24, 32, 48), (1, 2, 3, 5, 8, 12, 18)  # where the next class begins
PASSAGE = 32  # words of a training passage
COPIES = 4  # altered copies of each text with a pattern


def find_patterns(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every pattern's matches, sorted. Matches that are too short are dropped, not shortened."""
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def _class_table() -> np.ndarray:
    """For each byte: digit, upper case, lower case or beyond ASCII, anything else."""
    table = np.full(256, 3, np.uint8)
    table[0x30:0x3A], table[0x41:0x5B], table[0x61:0x7B], table[0x80:] = 0, 1, 2, 2
    return table


_CLASSES = _class_table()
#: A bit for each group of signs that tell addresses, paths, times and code from keys.
_SIGN_BITS = np.zeros(256, np.uint8)
for _bit, _signs in enumerate((b"/", b":", b"@", b".", b"-_", b"+=", b"\"'`", b"?&%#,;()[]{}<>|$!*~^\\")):
    _SIGN_BITS[list(_signs)] = 1 << _bit


def _breaks(words: Words) -> np.ndarray:
    """How often each word changes between digits, capitals and small letters. A small letter after a capital doesn't count."""
    kinds = _CLASSES[words.data]
    before, after = kinds[:-1], kinds[1:]
    change = (before != after) & (before < 3) & (after < 3) & ~((before == 1) & (after == 2))
    total = np.zeros(len(kinds) + 1, np.int32)
    np.cumsum(change, out=total[2:])
    return total[words.ends] - total[words.starts + 1]


def features(words: Words) -> np.ndarray:
    """Nine feature numbers of each word: shape and hash of itself and of both neighbours, one of its text, its signs, and how often it changes.

    Words with digits have no hash of their own, as a key is never seen again."""
    if not len(words):
        return np.zeros((0, len(_SIZES)), np.int32)
    kinds = _CLASSES[words.data]
    counts = []
    for kind in range(4):
        total = np.zeros(len(kinds) + 1, np.int32)
        np.cumsum(kinds == kind, out=total[1:])
        counts.append(total[words.ends] - total[words.starts])
    size = words.ends - words.starts
    breaks = np.searchsorted(_BREAKS, _breaks(words), side="right")
    shape = np.searchsorted(_LENGTHS, size, side="right") + 8 * breaks + sum((counts[k] > 0) << (6 + k) for k in range(4))
    hashed = (words.hashes(salt=2) % np.uint64(_WORDS - 1)).astype(np.int64) + 1
    hashed[counts[0] > 0] = 0
    owner = words.text_of_word()
    prose = np.bincount(owner, counts[2], len(words.first)) / np.maximum(1, np.bincount(owner, size, len(words.first)))
    out = np.zeros((len(words), len(_SIZES)), np.int32)
    out[:, 0], out[:, 3] = shape, hashed
    same = owner[1:] == owner[:-1]
    for column, values in ((1, shape), (4, hashed)):  # a text's edge has neighbours of number 0
        out[1:, column] = np.where(same, values[:-1], 0)
        out[:-1, column + 1] = np.where(same, values[1:], 0)
    out[:, 6] = np.minimum(_FILES - 1, (1 - prose) * 2 * _FILES).astype(np.int32)[owner]
    out[:, 7] = np.bitwise_or.reduceat(_SIGN_BITS[words.data], words.starts)  # white space has no bits
    out[:, 8] = breaks
    return out + _FIRST.astype(np.int32)


def looks_random(words: Words) -> np.ndarray:
    """Which words change between letters and digits as often as keys do; dates, names and most addresses don't."""
    kinds = _CLASSES[words.data]
    turns = np.zeros(len(kinds) + 1, np.int32)
    np.cumsum(((kinds[1:] == 0) != (kinds[:-1] == 0)) & (np.maximum(kinds[1:], kinds[:-1]) < 3), out=turns[2:])
    turns, length = turns[words.ends] - turns[words.starts + 1], words.ends - words.starts
    return (length >= 12) & (turns >= 3) & (8 * turns >= length)


_ALPHABETS = (
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "-_",
    string.ascii_letters + string.digits + "+/",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
)


def _draw_key(rng: random.Random) -> tuple[str, str]:
    """What stands before a made-up key, and the word that holds it."""
    def letters(alphabet: str, least: int, most: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(least, most)))

    alphabet = rng.choice(_ALPHABETS)
    key = rng.choice(("", "", ".", "-")).join(letters(alphabet, 16, 48) for _ in range(rng.choice((1, 1, 1, 2, 3))))
    if rng.random() < 0.5:
        key = letters(string.ascii_letters, 2, 5) + rng.choice(("", "_", "-", ".")) + key
    name = letters(string.ascii_lowercase, 3, 10)
    return rng.choice((("", key), ("", f'"{key}'), (f"{name} = ", f'"{key}'), (f"{name}: ", key), ("", f"{name}={key}"), ("", f'{name}="{key}')))


def _draw_harmless(rng: random.Random) -> str:
    """A made-up address, path, time, number or name: words and numbers parted by signs, sometimes with a short id."""
    def part() -> str:
        word, number = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(1, 9))), str(rng.randrange(10 ** rng.randint(1, 5)))
        return rng.choice((word, word, word.title(), word.upper(), word + word.title(), word + number, number, number))

    if rng.random() < 0.1:  # a UUID names things and opens none
        return "-".join("".join(rng.choices(string.hexdigits[:16], k=k)) for k in (8, 4, 4, 4, 12))
    signs = rng.choice(("-", "_", ".", "/", ":", ",", "/-", "/.", "/-_.", ".@", "-T:", "(),=.", ""))
    parts = [part() for _ in range(rng.randint(1, 9 if signs else 2))]
    text = rng.choice(("", "", "", "/", "www.", '"', "https://", "https://", "http://www.")) + "".join(p + rng.choice(signs or " ").strip() for p in parts[:-1]) + parts[-1]
    return text + "/" + "".join(rng.choices(_ALPHABETS[0], k=rng.randint(6, 11))) if text.startswith("http") and rng.random() < 0.3 else text


def redraw(text: str, spans: list[tuple[int, int, int]], copy: int = 0) -> tuple[str, list[tuple[int, int, int]]]:
    """A copy of the text with another key, or in half of the cases something harmless, in place of every
    match, and where these stand: (start, 1 for a key or 0, end). Equal texts and numbers give equal copies."""
    rng, parts, places, at, size = random.Random(f"{copy} {text}"), [], [], 0, 0
    for start, _, end in spans:
        if start >= at:
            key = int(rng.random() < 1 / 2)
            before, word = _draw_key(rng) if key else ("", _draw_harmless(rng))
            parts += [text[at:start], before, word]
            size += start - at + len(before)
            places.append((size, key, size + len(word)))
            size += len(word)
        at = max(at, end)
    return "".join([*parts, text[at:]]), places


@dataclass(frozen=True)
class Tagger:
    """Scores of each tag for each feature, and of each tag after another."""

    emit: np.ndarray
    follow: np.ndarray


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def train(passages: np.ndarray, tags: np.ndarray, steps: int = 150, rate: float = 0.2, decay: float = 1e-3) -> Tagger:
    """Fit by gradient ascent of the tags' conditional likelihood.

    ``passages`` (passages x words x 9) and ``tags`` are padded with -1; before and
    after each passage stands an outside word. Words of unknown tag count as outside
    for their neighbours, but their own features teach nothing.
    """
    n, size = tags.shape
    real = tags >= 0
    used = np.where(real[..., None], passages, 0)
    emit, follow = np.zeros((int(_SIZES.sum()), 3)), np.zeros((3, 3))
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (emit, follow)]
    gold = np.where(real, tags, OUTSIDE)
    before = np.concatenate([np.full((n, 1), OUTSIDE), gold], axis=1)
    after = np.concatenate([gold, np.full((n, 1), OUTSIDE)], axis=1)
    seen_pairs = np.bincount((3 * before + after).ravel(), minlength=9).reshape(3, 3).astype(float)
    padding = np.where(np.arange(3) == OUTSIDE, 0.0, -1e9)
    for step in range(1, steps + 1):
        scores = np.where(real[..., None], emit[used].sum(axis=2), padding)
        forward, backward = np.empty((n, size, 3)), np.empty((n, size, 3))
        forward[:, 0] = follow[OUTSIDE] + scores[:, 0]
        for t in range(1, size):
            forward[:, t] = _log_sum(forward[:, t - 1, :, None] + follow, 1) + scores[:, t]
        backward[:, -1] = follow[:, OUTSIDE]
        for t in range(size - 2, -1, -1):
            backward[:, t] = _log_sum(follow + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
        total = _log_sum(forward[:, -1] + backward[:, -1], 1)[:, None, None]
        miss = (np.arange(3) == gold[..., None]) - np.exp(forward + backward - total)
        miss[~real] = 0
        to_emit = np.stack([np.bincount(used.ravel(), np.repeat(miss[..., k].ravel(), len(_SIZES)), len(emit)) for k in range(3)], axis=1)
        pairs = np.exp(forward[:, :-1, :, None] + follow + (scores + backward)[:, 1:, None, :] - total[..., None]).sum(axis=(0, 1))
        pairs[OUTSIDE] += np.exp(forward[:, 0] + backward[:, 0] - total[:, 0]).sum(axis=0)
        pairs[:, OUTSIDE] += np.exp(forward[:, -1] + backward[:, -1] - total[:, 0]).sum(axis=0)
        for weights, slope, (mean, square) in zip((emit, follow), (to_emit / n, (seen_pairs - pairs) / n), moments, strict=True):
            slope = slope - decay * weights
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            weights += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Tagger(emit.astype(np.float32), follow)


def viterbi(scores: np.ndarray, first: np.ndarray, last: np.ndarray, follow: np.ndarray) -> np.ndarray:
    """The best tags of the words of many texts.

    A word is surely outside if no other tag could make up for its lower score,
    whatever its neighbours' tags. What lies between such words is solved on its own.
    """
    gain = [(follow[:, k][:, None] + follow[k] - follow[:, OUTSIDE][:, None] - follow[OUTSIDE]).max() for k in (BEGIN, INSIDE)]
    open_words = (scores[:, BEGIN] + gain[0] >= scores[:, OUTSIDE]) | (scores[:, INSIDE] + gain[1] >= scores[:, OUTSIDE])
    tags = np.full(len(scores), OUTSIDE, np.int8)
    at = np.flatnonzero(open_words)
    if not len(at):
        return tags
    new = np.append(True, np.diff(at) > 1)
    starts_text = np.zeros(len(scores) + 1, bool)
    starts_text[first[first < last]] = True
    new |= starts_text[at]
    begin = at[new]
    size = np.diff(np.append(np.flatnonzero(new), len(at)))
    order = np.argsort(-size)
    begin, size = begin[order], size[order]
    best, back = follow[OUTSIDE] + scores[begin], []
    for t in range(1, size[0]):
        live = int(np.searchsorted(-size, -t))  # runs longer than t
        ways = best[:live, :, None] + follow
        back.append(ways.argmax(axis=1).astype(np.int8))
        best[:live] = ways.max(axis=1) + scores[begin[:live] + t]
    tag = (best + follow[:, OUTSIDE]).argmax(axis=1)
    for t in range(size[0] - 1, -1, -1):
        live = int(np.searchsorted(-size, -t))
        tags[begin[:live] + t] = tag[:live]
        if t:
            tag[:live] = back[t - 1][np.arange(live), tag[:live]]
    return tags


class _Places:
    """Turns places in single texts into byte places in their piece, and back."""

    def __init__(self, words: Words, texts: list[str]):
        self.chars = np.append(np.flatnonzero((words.data & 0xC0) != 0x80), len(words.data))
        self.first = np.cumsum([0, *map(len, texts)])

    def to_bytes(self, text: int, char: int) -> int:
        return int(self.chars[self.first[text] + char])

    def to_chars(self, text: int, byte: int) -> int:
        return int(np.searchsorted(self.chars, byte) - self.first[text])


_PASSAGE = pa.schema([("kind", pa.int32()), ("key", pa.int64()), ("x", pa.list_(pa.int32())), ("tags", pa.list_(pa.int32()))])
_SHARES = (1 / 6, 1 / 6, 1 / 6, 1 / 2)  # of each kind of passage


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages with their features and tags. Kind 0 holds a pattern, kind 1 long words
    with digits that are no secret, kind 2 neither; of those it is one in fifty. Kind 3
    is a copy of kind 0 with something else in the pattern's place. Texts that aren't
    ``sampled`` give only passages of kinds 0 and 3."""
    for piece in pieces(batches):
        sampled, texts = piece.column("sampled").to_pylist(), piece.column("text").to_pylist()
        spans = [find_patterns(t) for t in texts]
        used = [k for k, s in enumerate(sampled) if s or spans[k]]
        matches = [[(a, 1, b) for a, _, b in spans[k]] for k in used]
        yield from _cut([texts[k] for k in used], matches, [sampled[k] for k in used], redrawn=False)
        for copy in range(COPIES):
            copies = [redraw(texts[k], spans[k], copy) for k in used if spans[k]]
            yield from _cut([t for t, _ in copies], [places for _, places in copies], [False] * len(copies), redrawn=True)


def _cut(texts: list[str], places: list[list[tuple[int, int, int]]], sampled: list[bool], redrawn: bool) -> Iterator[pa.RecordBatch]:
    """Cut texts into passages; ``places`` are (start, whether it is a secret, end)."""
    if not texts:
        return
    words = Words(pa.array(texts, pa.string()))
    tags, marked, at_byte = np.full(len(words), OUTSIDE, np.int32), np.zeros(len(words), bool), _Places(words, texts)
    for k, found in enumerate(places):
        for start, secret, end in found[::-1]:
            first = np.searchsorted(words.ends, at_byte.to_bytes(k, start), side="right")
            last = np.searchsorted(words.starts, at_byte.to_bytes(k, end))
            marked[first:last] = True
            if secret:
                tags[first:last] = INSIDE
                tags[first] = BEGIN
    keys = np.flatnonzero(looks_random(words) & ~marked)
    around = keys[:, None] - np.arange(3)  # a name and "=" may stand before a key, and belong to it
    around = around[around >= words.first[words.text_of_word()[keys]][:, None]]
    tags[around[~marked[around]]] = UNKNOWN
    found, hashes = features(words), words.hashes()
    digits = np.cumsum(np.append(0, _CLASSES[words.data] == 0))
    odd = (digits[words.ends] > digits[words.starts]) & (words.ends - words.starts >= 8) & (tags == OUTSIDE)
    for a, b, with_others in zip(words.first, words.last, sampled, strict=True):
        for at in range(a, b, PASSAGE):
            to = min(b, at + PASSAGE)
            kind = (3 if redrawn else 0) if marked[at:to].any() else 1 if odd[at:to].any() else 2
            key = int(hashes[at:to].sum())
            if kind in (0, 3) or with_others and (kind == 1 or key % 50 == 0):
                yield pa.RecordBatch.from_pydict({"kind": [kind], "key": [key - (1 << 63)], "x": [found[at:to].ravel()], "tags": [tags[at:to]]}, _PASSAGE)


def fit(docs: DataFrame, text: str = "text", max_docs: int = 20_000, max_passages: int = 4000) -> Tagger | None:
    """Learn from at most so many passages, chosen by hash: those with a pattern, and
    their altered copies, from all texts, others from about ``max_docs`` texts. Without any pattern there is
    nothing to learn, and no tagger."""
    keep_batches_small(docs.sparkSession)
    texts = docs.select(F.col(text).alias("text")).where(F.col("text").isNotNull())
    share = min(1.0, max_docs / max(1, texts.count()))
    marked = texts.withColumn("sampled", F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    passages = marked.mapInArrow(_passages, "kind int, key long, x array<int>, tags array<int>").dropDuplicates(["key"])
    order = Window.partitionBy("kind").orderBy("key")
    # The limit that all kinds have is a constant, so Spark applies it before it brings a kind's passages together.
    most = F.array(*(F.lit(int(share * max_passages)) for share in _SHARES))[F.col("kind")]
    rows = passages.withColumn("rank", F.row_number().over(order)).where((F.col("rank") <= int(max(_SHARES) * max_passages)) & (F.col("rank") <= most)).orderBy("kind", "key").collect()
    if not any(r["kind"] == 0 for r in rows):
        return None
    x, y = np.full((len(rows), PASSAGE, len(_SIZES)), -1), np.full((len(rows), PASSAGE), -1)
    for k, r in enumerate(rows):
        x[k, : len(r["tags"])], y[k, : len(r["tags"])] = np.reshape(r["x"], (-1, len(_SIZES))), r["tags"]
    return train(x, y)


def find_secrets(docs: DataFrame, tagger: Tagger | None, text: str = "text", out: str = "secrets") -> DataFrame:
    """Add ``out``, the secrets of each text as (kind, start, end), sorted by start and kind.

    Places count code points; ends are exclusive. Tagged spans are whole words, and
    those that touch a pattern's match are left to it. Null and empty texts have no
    secrets. All rows and columns stay; a column of that name is replaced.
    """
    keep_batches_small(docs.sparkSession)
    docs = docs.drop(out)
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
    schema = T.StructType([*docs.schema.fields, T.StructField(out, T.ArrayType(span))])
    kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text):
            texts = [t or "" for t in piece.column(text).to_pylist()]
            found = [find_patterns(t) for t in texts]
            if tagger:
                for k, spans in _tagged(piece.column(text), texts, tagger).items():
                    starts = [a for a, _, _ in found[k]]
                    reach = [0, *accumulate((b for _, _, b in found[k]), max)]  # of all matches that start before
                    free = [s for s in spans if reach[bisect_left(starts, s[2])] <= s[0]]
                    found[k] = sorted(found[k] + free)
            rows = pa.array([[{"kind": KINDS[kind], "start": a, "end": b} for a, kind, b in spans] for spans in found], kinds)
            yield pa.RecordBatch.from_arrays([*piece.columns, rows], schema.names)

    return docs.mapInArrow(run, schema)


def _tagged(column: pa.Array, texts: list[str], tagger: Tagger) -> dict[int, list[tuple[int, int, int]]]:
    """Spans that the field tags, by text."""
    words = Words(column)
    if not len(words):
        return {}
    found = features(words)
    scores = sum(tagger.emit[found[:, k]] for k in range(found.shape[1]))
    tags = viterbi(scores, words.first, words.last, tagger.follow)
    owner, out = words.text_of_word(), {}
    spans: list[list[int]] = []
    for at in np.flatnonzero(tags != OUTSIDE):
        if spans and tags[at] == INSIDE and spans[-1][1] == at - 1 and owner[at] == owner[at - 1]:
            spans[-1][1] = at
        else:
            spans.append([at, at])
    places = _Places(words, texts) if spans else None
    for a, b in spans:
        k = int(owner[a])
        out.setdefault(k, []).append((places.to_chars(k, words.starts[a]), KINDS.index("tagged"), places.to_chars(k, words.ends[b])))
    return out
