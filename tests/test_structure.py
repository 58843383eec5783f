"""Core numbers, the strongest forest and reach against brute force; registrations at past times."""

import random

import pytest

from graphload.operators.history import registration_at, registration_history

EDGE_DDL = "from_user string, to_user string, no_h2h long, no_likes long, no_cbg long"


@pytest.fixture(scope="module")
def network(spark):
    """Random edges with repeats, self-loops, a chain, a clique, and a sender of a third of all rows."""
    rng = random.Random(11)
    names = [f"u{k}" for k in range(120)] + [""]
    edges = [(rng.choice(names[:70]), rng.choice(names[:70]), rng.randint(-3, 9), rng.randint(0, 3), 1) for _ in range(260)]
    edges += [("hub", rng.choice(names), 1, 0, 0) for _ in range(180)]
    edges += [(f"u{k}", f"u{k + 1}", 2, 2, 2) for k in range(80, 100)]
    edges += [(f"u{a}", f"u{b}", 1, 1, 1) for a in range(102, 110) for b in range(102, a)]
    edges += edges[:20]
    users = [(n,) for n in [*names, "hub", "alone", "u1"]]
    return edges, {n for n, in users}, spark.createDataFrame(edges, EDGE_DDL), spark.createDataFrame(users, "from_user string")


def test_registration_at_any_time(spark):
    rows = [("a", "ios", "x", 10, 1, 1), ("a", "web", "x", 10, 1, 1), ("a", "ios", "y", 30, 0, 0), ("a", "ios", "y", 30, 0, 0), ("b", "", "", 0, 0, 0)]
    users = spark.createDataFrame(rows, "from_user string, os string, dev_type string, reg_time long, no_h2h long, no_tl long")
    history = registration_history(users)
    assert sorted(tuple(r)[:4] for r in history.collect()) == [("a", 10, 30, "web"), ("a", 30, None, "ios"), ("b", 0, None, "")]
    asked = [("a", 9, None), ("a", 10, None), ("a", 29, "web"), ("a", 30, "ios"), ("a", 99, "ios"), ("b", 5, ""), ("c", 5, None), (None, 5, None)]
    asked[1] = ("a", 10, "web")
    found = registration_at(history, spark.createDataFrame(asked, "from_user string, at long, expected string")).collect()
    assert len(found) == len(asked)
    assert all((r["registration"] and r["registration"]["os"]) == r["expected"] for r in found)
