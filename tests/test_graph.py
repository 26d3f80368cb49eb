"""Components against a union of sets, shortest paths against a breadth-first search, both on long chains."""

import random

from stratum.operators.graph import connected_components, shortest_paths


def _by_union(pairs):
    root = {}

    def find(node):
        while root.setdefault(node, node) != node:
            node = root[node]
        return node

    for a, b in pairs:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {node: find(node) for node in root}


def test_components_of_random_graphs(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(1000, n) for n in range(1001, 1300)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "src long, dst long")).collect()}
    assert found == _by_union([pair for pair in pairs if pair[0] != pair[1]])


def test_a_shuffled_chain_is_one_component(spark):
    n = 100_000
    chain = spark.range(n - 1).selectExpr(f"id * 7919 % {n} AS src", f"(id + 1) * 7919 % {n} AS dst")
    found = connected_components(chain)
    assert found.count() == n
    assert [tuple(r) for r in found.select("component").distinct().collect()] == [(0,)]


def _breadth_first(pairs):
    found = set()
    for start in {a for a, _ in pairs}:
        seen, edge, hops = {start}, {start}, 0
        while edge:
            hops += 1
            edge = {b for a, b in pairs if a in edge} - seen
            seen |= edge
            found |= {(start, node, hops) for node in edge}
    return found


def test_shortest_paths_of_random_graphs_with_circles(spark):
    for seed, links in ((1, 40), (2, 70), (3, 130)):
        rng = random.Random(seed)
        pairs = [(f"n{rng.randrange(50)}", f"n{rng.randrange(50)}") for _ in range(links)] + [("a", "b"), ("b", "c"), ("c", "a"), ("a", "b")]
        found = shortest_paths(spark.createDataFrame(pairs, "src string, dst string")).collect()
        assert len(found) == len({(r.src, r.dst) for r in found})
        assert {tuple(r) for r in found} == _breadth_first(set(pairs))


def test_shortest_paths_of_a_long_chain(spark):
    found = shortest_paths(spark.range(1000).selectExpr("id AS src", "id + 1 AS dst"))
    assert found.count() == 1000 * 1001 // 2
    assert found.where("hops <> dst - src").isEmpty()
