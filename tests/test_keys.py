from hypothesis import given, settings, strategies as st
import pandas as pd

from graphload.functions.keys import SENTINEL_KEY, long_id, name_key, name_key_py, name_keys, short_id

# Published values of the 64-bit name hash.
VECTORS = {
    "": 1125899906842597,
    "a": 34902897112120604,
    "dummy": 7096547112152017891,
    "alice": 7096547112148975035,
    "bob": -3351804022671198288,
    "Aa": 1081989810475737829,
    "BB": 1081989810475737829,
    "Customer#000000000": 5727424854791261840,
    "é": 34902897112120740,
    "\U0001F600": 1081989810477508616,
}


def test_plain_fold_matches_vectors():
    for name, key in VECTORS.items():
        assert name_key_py(name) == key
    assert SENTINEL_KEY == VECTORS["dummy"]


def test_vectorised_keys_match_vectors_and_keep_nulls():
    names = pd.Series(list(VECTORS) + [None])
    got = name_keys(names)
    assert list(got[:-1]) == list(VECTORS.values())
    assert pd.isna(got.iloc[-1])


def test_spark_column_matches_vectors(spark):
    df = spark.createDataFrame([(n,) for n in VECTORS] + [(None,)], "name string")
    got = {r["name"]: r["k"] for r in df.select("name", name_key("name").alias("k")).collect()}
    assert got.pop(None) is None
    assert got == VECTORS


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=40)), max_size=30))
def test_vectorised_keys_equal_the_plain_fold(names):
    got = name_keys(pd.Series(names, dtype=object))
    for name, key in zip(names, got):
        if name is None:
            assert pd.isna(key)
        else:
            assert key == name_key_py(name)


def test_long_names_fold_whole_text():
    long_name = "x" * 700 + "\U0001F600" * 3
    assert name_keys(pd.Series([long_name]))[0] == name_key_py(long_name)
    assert name_key_py(long_name) != name_key_py(long_name[:-1])


def test_short_ids_turn_back_into_ids(spark):
    digest = "00ff" * 8
    ids = [f"{digest}:1", f"{digest}:12@b2", digest, digest.upper() + ":1", digest[:10], "Åsa:1", "", None]
    table = spark.createDataFrame([(i,) for i in ids], "id string").select("id", short_id("id").alias("short"))
    found = table.select("id", "short", long_id("short").alias("back")).collect()
    assert [r["back"] for r in found] == ids
    assert len(found[0]["short"]) == 19
    assert len({bytes(r["short"]) for r in found if r["short"] is not None}) == len(ids) - 1
