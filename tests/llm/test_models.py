"""Learned scores on held-out rows. All texts are made up for the tests."""

import random
import string

import numpy as np
import pytest

from graphload.llm import quality, secrets, toxicity

WORDS = [a + b for a in ("ta", "mo", "ri", "ke", "su", "lo") for b in ("n", "ra", "vel", "pic", "dor")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n)) + "."


def labelled(spark, rows):
    return spark.createDataFrame([(k, t, y) for k, (t, y) in enumerate(rows)], "doc_id long, text string, label int")


def test_toxicity_learns_words_and_stems(spark):
    rng = random.Random(1)

    def document(toxic):
        insult = rng.choice(["blarg", "zornk" + rng.choice(["a", "en", "isch", "ung", "ly"])])
        return f"{prose(rng, 9)} {rng.choice(WORDS)} {insult if toxic else 'fine'} {prose(rng, 5)}", int(toxic)

    model = toxicity.fit(labelled(spark, [document(k % 4 == 0) for k in range(400)]))
    assert "blarg$" in model.insults and any("zornk".startswith(stem) or stem.startswith("zornk") for stem in model.insults)
    held_out = [document(k % 4 == 0) for k in range(100)]
    texts = labelled(spark, [*held_out, ("", 0), (None, 0), ("zornkung " * 5000, 1)]).withColumnRenamed("label", "toxicity_label")
    for row in toxicity.score(texts, model).collect():
        assert (row["toxicity"] >= 0.5) == bool(row["toxicity_label"])
        assert bool(row["toxic_matches"]) == bool(row["toxicity_label"])


def test_clean_documents_may_quote_or_negate_an_insult(spark):
    rng = random.Random(4)

    def document(toxic):
        insult = rng.choice(["blarg", "zornk" + rng.choice(["a", "en", "isch", "ung"])])
        return f"{prose(rng, 9)} {rng.choice(WORDS)} {insult if toxic else 'fine'} {prose(rng, 5)}", int(toxic)

    quotes = [f"{prose(rng, 9)} {before} {insult} {prose(rng, 5)}" for before in ("not", "said") for insult in ("blarg", "zornka")]
    model = toxicity.fit(labelled(spark, [*(document(k % 8 == 0) for k in range(1200)), *((q, 0) for q in quotes)]))
    assert "blarg$" in model.insults
    new = [document(k % 8 == 0) for k in range(80)]
    unseen = [(f"{prose(rng, 9)} {insult} {prose(rng, 5)}", 1) for insult in ("zornka", "zornkly")]
    for row in toxicity.score(labelled(spark, [*new, *unseen]), model).collect():
        assert (row["toxicity"] >= 0.5) == bool(row["label"])


@pytest.mark.parametrize(
    ("text", "kinds"),
    [
        ("what a blarg", ["insult"]),
        ("you are a blarg", ["targeted insult"]),
        ("that is not a blarg", ["negated insult"]),
        ("the paper called it blarg", ["reported insult"]),
        ("we did not. blarg", ["insult"]),
        ("they will hurt you", ["threat"]),
        ("never hurt him", []),
        ("it may hurt a little", []),
        ("ich werde dich töten", ["threat"]),
        ("je vais te tuer", ["threat"]),
        ("te voy a matar", ["threat"]),
        ("ich töte dich", ["threat"]),
        ("they are killing him", ["threat"]),
        ("i won't kill you", []),
        ("i won’t kill you", []),
        ("he isn’t a blarg", ["negated insult"]),
        ("du bist kein blarg", ["negated insult"]),
    ],
)
def test_clauses_are_read_in_context(text, kinds):
    assert [m[0] for m in toxicity.Reader({"blarg$": 5.0}).matches(text)] == kinds


def test_toxicity_without_labels(spark):
    model = toxicity.fit(labelled(spark, []))
    assert model.insults == {}
    assert toxicity.score(labelled(spark, [("a", 0)]), model).first()["toxicity"] < 0.5


def test_quality_on_held_out_texts(spark):
    rng = random.Random(2)

    def document(good):
        text = prose(rng, 40)
        return (text if good else rng.choice([text.upper() + "!!", text.replace(" ", " | "), f"{rng.choice(WORDS)} " * 40])), int(good)

    model = quality.fit(labelled(spark, [document(k % 3 > 0) for k in range(300)]))
    held_out = labelled(spark, [document(k % 3 > 0) for k in range(90)])
    assert all((r["quality"] >= 0.7) == bool(r["label"]) for r in quality.score(held_out, model).collect())
    odd = quality.score(labelled(spark, [("", 1), (None, 1), ("a", 1), ("word " * 50_000, 0)]), model).collect()
    assert all(0 <= r["quality"] <= 1 for r in odd)
    assert quality.score(labelled(spark, [("a", 1)]), quality.fit(labelled(spark, []))).first()["quality"] == 0.5


# The keys below are made up and open nothing.
HEX = "0123456789abcdef"


def credential(rng, key):
    return f'{key} = "{"".join(rng.choice(HEX) for _ in range(40))}"'


def test_patterns():
    text = "ü Password: abcdefghijkl token=short AKIAABCDEFGHIJKLMN AKIASHORT 0123456789abcdef api-key=x token: password: abcdefghijklmnop"
    found = [(secrets.KINDS[kind], text[start:end]) for start, kind, end in secrets.find_patterns(text)]
    assert found == [("assign", "Password: abcdefghijkl"), ("access", "AKIAABCDEFGHIJKLMN"), ("hex", "0123456789abcdef")]


def test_tagger_finds_what_no_pattern_knows(spark):
    rng = random.Random(3)
    texts = [f"{prose(rng, 20)} {credential(rng, 'token') if k % 3 == 0 else rng.choice(WORDS)} {prose(rng, 10)}" for k in range(300)]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    tagger = secrets.fit(docs)
    value = "".join(rng.choice("0123456789ghjkmn") for _ in range(40))  # not the letters that the patterns look for
    new = f'ü {prose(rng, 20)} pwd = "{value}" {prose(rng, 10)}'
    odd = spark.createDataFrame([(0, new, 1), (1, None, 1), (2, "", 1), (3, prose(rng, 5000), 1)], "doc_id long, text string, kind int")
    found = {r["doc_id"]: [(s["kind"], r["text"][s["start"] : s["end"]]) for s in r["secrets"]] for r in secrets.find_secrets(odd, tagger).collect()}
    assert [kind for kind, _ in found[0]] == ["tagged"] and value in found[0][0][1]
    assert found[1] == found[2] == found[3] == []
    assert secrets.fit(docs.limit(0)) is None
    assert secrets.find_secrets(docs.limit(1), None).count() == 1


def test_keys_without_a_pattern_are_no_counter_examples(spark):
    rng = random.Random(6)

    def unknown():
        return f'pwd = "{"".join(rng.choice("0123456789ghjkmn") for _ in range(40))}"'

    texts = [f"{prose(rng, 20)} {[credential(rng, 'token'), unknown(), unknown(), '2015-01-02T03:04:05'][k % 4]} {prose(rng, 10)}" for k in range(400)]
    tagger = secrets.fit(spark.createDataFrame([(t,) for t in texts], "text string"))
    new = spark.createDataFrame([(f"{prose(rng, 20)} {x} {prose(rng, 10)}", n) for x, n in ((unknown(), 1), (unknown(), 1), ("2016-03-04T05:06:07", 0))], "text string, n int")
    assert all(len(r["secrets"]) == r["n"] for r in secrets.find_secrets(new, tagger).collect())


def test_tagger_finds_forms_of_keys_left_out_of_training(spark):
    """All keys here are made up for the test."""
    rng = random.Random(11)

    def drawn(signs, n):
        return "".join(rng.choices(string.ascii_letters + string.digits + signs, k=n))

    texts = [f"{prose(rng, 20)} {credential(rng, 'token') if k % 3 == 0 else ''} {prose(rng, 10)}" for k in range(600)]
    tagger = secrets.fit(spark.createDataFrame([(t,) for t in texts], "text string"))
    keys = [key for _ in range(50) for key in ("ghp_" + drawn("", 36), "AIza" + drawn("-_", 35), f"eyJ{drawn('', 33)}.eyJ{drawn('-_', 60)}.{drawn('-_', 43)}", f'pwd = "{drawn("", 20)}"')]
    harmless = ["https://www.example.com/articles/2019/07/how-to-cook-rice", "2019-07-12T10:11:12Z", "getElementsByClassName", "1,234,567.89", "john.smith1984@mail7.example.com", ""]
    rows = [(f"{prose(rng, 12)} {x} {prose(rng, 12)}", secret) for x, secret in [*((k, 1) for k in keys), *((h, 0) for h in harmless * 5)]]
    found = secrets.find_secrets(spark.createDataFrame(rows, "text string, secret int"), tagger).collect()
    assert sum(bool(r["secrets"]) for r in found if r["secret"]) >= 0.9 * len(keys)
    assert not any(r["secrets"] for r in found if not r["secret"])


def test_altered_copies_mark_what_they_put_in():
    text = "ü token=abcdefghijkl, 0123456789abcdef0 end"
    for copy in range(20):
        altered, places = secrets.redraw(text, secrets.find_patterns(text), copy)
        (a, _, b), (c, _, d) = places
        assert altered.startswith("ü ") and altered[d:] == " end" and ", " in altered[b:c] and not set(altered[a:b] + altered[c:d]) & {" "}
        assert secrets.redraw(text, secrets.find_patterns(text), copy) == (altered, places)


def test_tagger_learns_from_a_rare_pattern(spark):
    rng = random.Random(8)
    texts = [f"{prose(rng, 20)} {credential(rng, 'token') if k == 150 else ''}" for k in range(300)]
    assert secrets.fit(spark.createDataFrame([(t,) for t in texts], "text string"), max_docs=3) is not None


def test_best_tags_are_those_of_a_full_search():
    rng = np.random.default_rng(5)
    follow = rng.normal(size=(3, 3))
    first = np.array([0, 0, 7, 8])
    last = np.array([0, 7, 8, 20])
    for shift in (0, 3, 8):
        scores = rng.normal(size=(20, 3)) * 2 + np.array([0, 0, shift])
        tags = secrets.viterbi(scores, first, last, follow)
        for a, b in zip(first, last, strict=True):
            best = {secrets.OUTSIDE: (0.0, [])}
            for t in range(a, b):
                best = {k: max((s + follow[j, k] + scores[t, k], [*path, k]) for j, (s, path) in best.items()) for k in range(3)}
            if b > a:
                assert tags[a:b].tolist() == max((s + follow[k, secrets.OUTSIDE], path) for k, (s, path) in best.items())[1]
