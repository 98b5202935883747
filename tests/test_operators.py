"""Randomised checks of the core operators against plain-Python versions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from roadstats.operators.joins import count_pairs
from roadstats.operators.versions import latest_per_key


def test_latest_per_key_matches_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(400):
        key = (rng.randint(1, 30), rng.randint(1, 3))
        ts = rng.randint(1, 20)
        rows.append((*key, ts, f"v{key[0]}-{key[1]}-{ts}"))  # equal key and time imply equal row
    rows += rows[:50]  # exact repeats
    df = spark.createDataFrame(rows, "k1 int, k2 int, ts int, v string")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k1", "k2"], "ts").collect())
    best = {}
    for r in rows:
        if r[:2] not in best or r[2] > best[r[:2]][2]:
            best[r[:2]] = r
    assert got == sorted(best.values())


def test_count_pairs_matches_a_naive_join(spark):
    rng = random.Random(9)
    left = [(rng.randint(1, 12), rng.choice(["A", "B", None])) for _ in range(150)]
    right1 = [(rng.randint(1, 12),) for _ in range(90)]
    right2 = [(rng.randint(1, 12),) for _ in range(60)]
    ldf = spark.createDataFrame(left, "k int, label string")
    r1 = spark.createDataFrame(right1, "k int")
    r2 = spark.createDataFrame(right2, "k int")
    got = {r.label: r.n for r in count_pairs(ldf, [r1, r2], ["k"], ["label"], "n").collect()}
    c1, c2 = Counter(k for (k,) in right1), Counter(k for (k,) in right2)
    expected = defaultdict(int)
    for k, label in left:
        if c1[k] and c2[k]:
            expected[label] += c1[k] * c2[k]
    assert got == dict(expected)
    nonnull = {r.label: r.n for r in count_pairs(ldf, [r1], ["k"], ["label"], "n", nonnull="label").collect()}
    assert all(v == 0 for label, v in nonnull.items() if label is None)


def test_connected_components_on_long_chains(spark):
    from roadstats.operators.components import connected_components
    rng = random.Random(3)
    edges = []
    # A chain of 40 nodes linked by consecutive shared members, shuffled ids,
    # plus random small groups and isolated nodes.
    chain = rng.sample(range(1000, 2000), 40)
    for i in range(39):
        edges += [(chain[i], f"m{i}"), (chain[i + 1], f"m{i}")]
    for g in range(30):
        members = [rng.randint(1, 200) for _ in range(rng.randint(1, 4))]
        edges += [(n, f"g{g}") for n in members]
    df = spark.createDataFrame(edges, "node long, member string")
    got = {r.node: r.label for r in connected_components(df, "node", "member").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for node, member in edges:
        a, b = find(("n", node)), find(("m", member))
        if a != b:
            parent[a] = b
    groups = defaultdict(set)
    for node, _ in edges:
        groups[find(("n", node))].add(node)
    expected = {n: min(g) for g in groups.values() for n in g}
    assert got == expected
