"""Basket mining: DuckDB cross-checks and a brute-force itemset count."""

from itertools import combinations

import pytest

from stratum.operators import baskets as ops
from stratum.plans import baskets as q

from .oracle import assert_same, duck


@pytest.mark.parametrize("job,sql", [(q.baskets_to_long, q.BASKETS_TO_LONG_SQL),
                                     (q.basket_item_lists, q.BASKET_ITEM_LISTS_SQL),
                                     (q.item_frequency, q.ITEM_FREQUENCY_SQL)])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    table_dir = request.getfixturevalue(which)
    assert_same(job(spark, table_dir), duck(table_dir, sql))


def _brute(lists, min_support):
    n = len(lists)
    universe = sorted({i for b in lists for i in b})
    out = {}
    for size in range(1, len(universe) + 1):
        found = False
        for combo in combinations(universe, size):
            c = sum(1 for b in lists if set(combo) <= set(b))
            if c / n >= min_support:
                out[combo] = c
                found = True
        if not found:
            break
    return out


def test_itemsets_and_rules_brute_force(spark):
    rows = [(1, ["a", "b", "c"]), (2, ["a", "b"]), (3, ["a", "c"]), (4, ["b", "c", "d"]), (5, []),
            (6, ["a", "b", "c", "d"]), (7, ["d"]), (8, ["a", "b", "d"])]
    lists = spark.createDataFrame(rows, "basket_id long, items array<string>")
    sets = ops.frequent_itemsets(lists, 0.25)
    got = {tuple(r["items"]): r["n_baskets"] for r in sets.collect()}
    want = _brute([r[1] for r in rows], 0.25)
    assert got == want
    rules = ops.association_rules(sets, 0.5).collect()
    for r in rules:
        a, c = tuple(r["antecedent"]), tuple(r["consequent"])
        both = tuple(sorted(a + c))
        assert r["confidence"] == pytest.approx(want[both] / want[a])
        assert r["lift"] == pytest.approx(r["confidence"] / (want[c] / len(rows)))
        assert r["confidence"] >= 0.5
    # every split with enough confidence is present, including multi-item consequents
    expected = 0
    for s, cnt in want.items():
        if len(s) < 2:
            continue
        for k in range(1, len(s)):
            for a in combinations(s, k):
                if cnt / want[a] >= 0.5:
                    expected += 1
    assert len(rules) == expected


def test_itemset_law_on_table(spark, small_dir):
    sets = {tuple(r["items"]): r["support"] for r in q.frequent_itemsets(spark, small_dir).collect()}
    assert sets
    for s, sup in sets.items():
        for k in range(1, len(s)):
            for sub in combinations(s, k):
                assert sub in sets and sets[sub] >= sup - 1e-12
