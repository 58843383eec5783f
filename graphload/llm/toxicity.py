"""Toxicity of texts by a weighted finite-state pattern grammar.

Four small transducers read a text's words as classes (insult, threat, target,
negation, reporting verb) and rewrite them in context: an insult after "not" is
a negated insult, one after "he said" a reported one, one after "you" a targeted
one, and a threat counts only with a target behind it, or before it as other languages put it. Their composition is one
machine that reads each text once. What it matches in a clause is scored, not
the words by themselves.

Insults are learned from labelled documents, as whole words or as stems whose
inflected forms occur nearly only in toxic texts. So are the weights of the matches.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphload.llm.corpus import keep_batches_small
from graphload.llm.words import pieces

TARGETS = "you your yours he him she her they them du dir ihr er sie tu toi il elle ils elles usted ustedes ellos ellas".split()
#: Targets that stand before the verb too, as in "ich werde dich töten".
OBJECTS = "dich euch ihn te vous os".split()
#: Besides these, every contraction with "n't".
NEGATIONS = "not cannot never no nicht nie kein keine ne pas jamais nunca jamás".split()
REPORTS = "said says called calls wrote quoted claimed sagte sagt nannte schrieb dit disait écrit dijo dice escribió llamó".split()
#: Verbs of threats in the forms in which they threaten.
THREATS = re.compile(
    "(kill|hurt|destroy|beat|shoot|burn)(s|ed|t?ing)?|(töt|verletz|schlag)(en?|es?t|t)|"
    "(tuer|frapper|brûler)(ai|ons|ont)?|(mat|golpe|quem)ar(é|emos|án)?"
)

#: What the composed grammar can match. The values are the weights (of log-odds)
#: that matches have before labelled documents have been seen.
MATCHES = {"insult": 2.0, "targeted insult": 3.0, "negated insult": 0.5, "reported insult": 0.5, "threat": 3.0}
_BIAS = -3.0
_INPUTS = ("word", "end", "insult", "target", "object", "negation", "report", "threat verb")
_TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;:\n]+")


@dataclass
class Transducer:
    """``arcs[state, symbol]`` is the next state and what is put out. Without an
    arc a symbol passes unchanged, and the state moves on to ``rest`` of it."""

    arcs: dict = field(default_factory=dict)
    rest: dict = field(default_factory=dict)

    def step(self, state, symbol: str):
        return self.arcs.get((state, symbol)) or (self.rest.get(state, state), symbol)


def scope(opener: str, rewrite: dict[str, str], width: int | None = None) -> Transducer:
    """After ``opener``, rewrite symbols for the next ``width`` words, or up to the clause's end."""
    width_or_one = width or 1
    out = Transducer()
    for state in range(width_or_one + 1):
        out.arcs[state, opener] = (width_or_one, opener)
        out.arcs[state, "end"] = (0, "end")
        if state:
            out.rest[state] = state - 1 if width else state
            for symbol, to in rewrite.items():
                out.arcs[state, symbol] = (out.rest[state], to)
    return out


def compose(first: Transducer, second: Transducer, inputs: tuple[str, ...] = _INPUTS) -> Transducer:
    """One transducer that does what ``second`` does to the output of ``first``."""
    out, queue, seen = Transducer(), deque([(0, 0)]), {(0, 0): 0}
    while queue:
        at = queue.popleft()
        for symbol in inputs:
            a, middle = first.step(at[0], symbol)
            b, put = second.step(at[1], middle)
            if (a, b) not in seen:
                seen[a, b] = len(seen)
                queue.append((a, b))
            out.arcs[seen[at], symbol] = (seen[a, b], put)
    return out


def grammar() -> Transducer:
    threat = scope("threat verb", {"target": "threat", "object": "threat"}, width=3)
    turned = scope("object", {"threat verb": "threat"}, width=3)
    negation = scope("negation", {"insult": "negated insult", "threat": "word"}, width=3)
    report = scope("report", {"insult": "reported insult", "threat": "word"})
    targets = [scope(kind, {"insult": "targeted insult"}, width=4) for kind in ("target", "object")]
    return reduce(compose, [threat, turned, negation, report, *targets])


def learn_insults(train: DataFrame, min_docs: int = 4, min_weight: float = 3.5) -> dict[str, float]:
    """Patterns of words that toxic texts use far more often than clean ones, with their log-odds.

    ``word$`` stands for a whole word and ``stem`` for all words that begin so. A
    document supports a word only by a context (the word before it) that no
    earlier document has, so copies of one text count once. Clean documents that
    quote or negate an insult lower its log-odds, but don't rule it out. All patterns
    of the sample are taken.
    """
    shares = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    prior = float(np.log((shares.get(1, 0) + 1) / (shares.get(0, 0) + 1)))

    def odds(toxic: Column, clean: Column) -> Column:
        return F.log((toxic + 0.5) / (clean + 0.5)) - prior

    words = F.split(F.translate(F.lower("text"), "’", "'"), r"[^\p{L}\p{M}']+")
    pairs = train.select("doc_id", "label", words.alias("w")).select(
        "doc_id", "label", F.explode(F.arrays_zip(F.col("w").alias("word"), F.concat(F.array(F.lit("")), F.col("w")).alias("before"))).alias("p")
    )
    seen = (
        pairs.select("doc_id", "label", "p.word", "p.before")
        .where(F.length("word") > 1)
        .groupBy("word", "before", "label")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("word", "label", "doc_id")
        .distinct()
    )
    per_word = seen.groupBy("word").agg(F.collect_set(F.when(F.col("label") == 1, F.col("doc_id"))).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean"))
    marked = per_word.select(F.concat("word", F.lit("$")).alias("word"), "toxic", "clean")
    stems = F.transform(F.sequence(F.lit(4), F.greatest(F.lit(4), F.length("word"))), lambda n: F.substring("word", F.lit(1), n))
    per_stem = marked.select("word", "toxic", "clean", F.explode(F.array_distinct(stems)).alias("stem"))
    clean = per_stem.where("clean > 0").groupBy("stem").agg(F.sum("clean").alias("clean"))
    toxic = (
        per_stem.where((F.col("clean") == 0) | (odds(F.size("toxic"), F.col("clean")) >= min_weight))
        .select("stem", "word", F.explode("toxic").alias("doc_id"))
        .groupBy("stem")
        .agg(F.count_distinct("doc_id").alias("toxic"), F.count_distinct("word").alias("forms"))
        .where(F.col("toxic") >= min_docs)
        .where(F.col("stem").endswith("$") | (F.col("forms") >= 3))
    )
    found = toxic.join(clean, "stem", "left").select("stem", "toxic", odds(F.col("toxic"), F.coalesce("clean", F.lit(0))).alias("weight"))
    rows = found.where(F.col("weight") >= min_weight).orderBy(F.desc("toxic"), F.desc(F.length("stem")), "stem").collect()
    # A stem says no more than a longer one that covers nearly as many texts, and may hit innocent words.
    longer: dict[str, int] = {}
    for r in rows:
        if not r["stem"].endswith("$"):
            for n in range(4, len(r["stem"])):
                longer[r["stem"][:n]] = max(longer.get(r["stem"][:n], 0), r["toxic"])
    return {r["stem"]: r["weight"] for r in rows if longer.get(r["stem"], 0) < 0.95 * r["toxic"]}


class Reader:
    """Reads texts with a grammar and a learned lexicon."""

    def __init__(self, insults: dict[str, float]):
        self.insults, self.machine = insults, grammar()
        self.sizes = sorted({len(x) for x in insults if not x.endswith("$")})
        given = {"target": TARGETS, "object": OBJECTS, "negation": NEGATIONS, "report": REPORTS}
        self.classes = {word: (kind, 1.0) for kind, words in given.items() for word in words}
        self.known: dict[str, tuple[str, float]] = {}

    def classify(self, token: str) -> tuple[str, float]:
        if found := self.known.get(token):
            return found
        weights = [self.insults.get(token + "$", 0.0), *(self.insults.get(token[:n], 0.0) for n in self.sizes if len(token) >= n)]
        if any(weights):
            found = ("insult", max(weights))
        elif token[0] in ".!?;:\n":
            found = ("end", 0.0)
        elif token.endswith("n't"):
            found = ("negation", 1.0)
        else:
            found = ("threat verb", 1.0) if THREATS.fullmatch(token) else self.classes.get(token, ("word", 0.0))
        if len(self.known) > 50_000:  # a cache only; it starts over
            self.known.clear()
        self.known[token] = found
        return found

    def matches(self, text: str) -> list[tuple[str, int, int, float]]:
        """(match, start, end, weight) of all matches in a text."""
        text = text.lower().replace("’", "'")
        kinds = {self.classify(token)[0] for token in set(_TOKEN.findall(text))}
        if "insult" not in kinds and "threat verb" not in kinds:
            return []
        state, out = 0, []
        for token in _TOKEN.finditer(text):
            kind, weight = self.classify(token[0])
            state, put = self.machine.step(state, kind)
            if put in MATCHES:
                out.append((put, token.start(), token.end(), weight))
        return out


def masses(matches: list[tuple[str, int, int, float]]) -> np.ndarray:
    """How much of each kind of match a text has, on a log scale."""
    out = dict.fromkeys(MATCHES, 0.0)
    for kind, _, _, weight in matches:
        out[kind] += weight
    return np.log1p([*out.values()])


def fit_weights(x: np.ndarray, y: np.ndarray, prior_rows: float = 5.0, steps: int = 500) -> np.ndarray:
    """Logistic weights of the kinds of match, and last the bias, held near their prior values."""
    prior = np.array([*MATCHES.values(), _BIAS])
    x, w = np.c_[x, np.ones(len(x))], prior.copy()
    for _ in range(steps):  # Newton's steps, shortened so that they can't overshoot
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (p - y) + prior_rows * (w - prior)
        bend = (x.T * (p * (1 - p))) @ x + prior_rows * np.eye(len(w))
        move = np.linalg.solve(bend, slope)
        w -= move * min(1, 1 / max(1e-9, np.abs(move).max()))
        if np.abs(move).max() < 1e-6:
            break
    return w


@dataclass(frozen=True)
class ToxicityModel:
    insults: dict[str, float]
    weights: np.ndarray


def fit(train: DataFrame) -> ToxicityModel:
    """Learn insults and match weights from (doc_id, text, label) rows, a bounded sample.

    Without toxic rows the lexicon is empty and the weights are the prior ones.
    """
    keep_batches_small(train.sparkSession)
    insults = learn_insults(train)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(insults)
        for piece in pieces(batches):
            x = [masses(reader.matches(t or "")).tolist() for t in piece.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.list_(pa.float64())), piece.column("label")], ["x", "label"])

    counted = train.select("text", "label").mapInArrow(read, "x array<double>, label int").groupBy("x", "label").count().collect()
    rows = [r for r in counted for _ in range(r["count"])]
    if not rows:
        return ToxicityModel(insults, np.array([*MATCHES.values(), _BIAS]))
    return ToxicityModel(insults, fit_weights(np.array([r["x"] for r in rows]), np.array([r["label"] for r in rows])))


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_matches`` (kind, start, end in code points of the lower-cased text).

    Null and empty texts match nothing and get the lowest score. All rows and
    columns stay; columns of those two names are replaced.
    """
    keep_batches_small(docs.sparkSession)
    docs = docs.drop("toxicity", "toxic_matches")
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
    schema = T.StructType([*docs.schema.fields, T.StructField("toxicity", T.DoubleType()), T.StructField("toxic_matches", T.ArrayType(span))])
    kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(model.insults)
        for piece in pieces(batches, text):
            found = [reader.matches(t or "") for t in piece.column(text).to_pylist()]
            x = np.array([[*masses(m), 1.0] for m in found]).reshape(len(found), -1)
            scores = 1 / (1 + np.exp(-x @ model.weights))
            spans = pa.array([[{"kind": k, "start": a, "end": b} for k, a, b, _ in m] for m in found], kinds)
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(scores), spans], schema.names)

    return docs.mapInArrow(read, schema)
