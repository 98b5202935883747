"""The six-witness semi join must equal the direct unequal-key definition."""

from __future__ import annotations

import random

from roadstats.operators.joins import semi_join_all_keys_differ


def brute(left, right):
    return sorted(l for l in left if any(a != l[0] and b != l[1] for a, b in right))


def test_matches_brute_force_on_random_cases(spark):
    rng = random.Random(7)
    cases = []
    for _ in range(40):
        left = [(rng.randint(1, 4), rng.randint(1, 3)) for _ in range(rng.randint(0, 6))]
        right = [(rng.randint(1, 4), rng.randint(1, 3)) for _ in range(rng.randint(0, 5))]
        cases.append((left, right))
    # Edge cases: one pair, one crash, one unit number, NULL parts.
    cases += [([(1, 1), (1, 2), (2, 1)], [(1, 1)]), ([(1, 1), (2, 2)], [(1, 5), (1, 6)]),
              ([(1, 1), (2, 2)], [(5, 1), (6, 1)]), ([(3, 3)], [(1, None), (None, 1)])]
    schema = "c long, u int, i int"
    for case_id, (left, right) in enumerate(cases):
        lrows = [(a, b, case_id) for a, b in left]
        rrows = [(a, b, case_id) for a, b in right]
        ldf = spark.createDataFrame(lrows, schema)
        rdf = spark.createDataFrame(rrows, schema)
        got = sorted((r.c, r.u) for r in semi_join_all_keys_differ(ldf, rdf, "c", "u").collect())
        clean_right = [(a, b) for a, b in right if a is not None and b is not None]
        assert got == brute(left, clean_right), (left, right)
