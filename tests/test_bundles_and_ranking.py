"""Bundle graph jobs against brute-force path walks, and the balanced ranking against a plain
window ranking, on random inputs that include hot groups, ties and cycles."""

import random
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.operators.bundles import bundle_cycles, bundle_explosion
from shelfwise.operators.ranking import rank_within_groups

SCHEMA = "id bigint, bundle_id bigint, component_id bigint, quantity int"


def lines(spark, edges):
    return spark.createDataFrame([(i, a, b, q) for i, (a, b, q) in enumerate(edges)], SCHEMA)


def brute_explosion(edges, max_depth=10):
    out_edges = defaultdict(lambda: defaultdict(int))
    for a, b, q in edges:
        if q > 0 and a != b:
            out_edges[a][b] += q
    totals = defaultdict(int)

    def walk(root, node, mult, path, depth):
        if node not in out_edges:
            totals[(root, node)] += mult
            return
        if depth == max_depth:
            return
        for nxt, q in out_edges[node].items():
            if nxt not in path:
                walk(root, nxt, mult * q, path | {nxt}, depth + 1)

    for root in list(out_edges):
        for nxt, q in out_edges[root].items():
            walk(root, nxt, q, {root, nxt}, 1)
    return {k: v for k, v in totals.items() if v > 0}


def brute_cycles(edges, max_depth=10):
    succ = defaultdict(set)
    for a, b, _ in edges:
        if a != b:
            succ[a].add(b)
    best = {}
    for start in list(succ):
        frontier, seen = {start}, set()
        for depth in range(1, max_depth + 1):
            frontier = {n for f in frontier for n in succ.get(f, ())}
            if start in frontier and depth >= 2:
                best[start] = depth
                break
            frontier -= seen
            seen |= frontier
    return best


def test_kit_and_crate(spark):
    kit, crate, a, b = 1, 2, 3, 4
    edges = [(kit, a, 2), (kit, b, 1), (crate, kit, 3), (crate, a, 1)]
    got = {(r.bundle_id, r.component_id): r.quantity
           for r in bundle_explosion(lines(spark, edges)).collect()}
    assert got == {(crate, a): 7, (crate, b): 3, (kit, a): 2, (kit, b): 1}


def test_cycles_skip_self_references_and_are_cut(spark):
    edges = [(1, 1, 1), (1, 2, 1), (2, 1, 1), (2, 3, 1), (3, 4, 1), (4, 2, 0), (5, 6, 1)]
    got = {r.bundle_id: r.cycle_length for r in bundle_cycles(lines(spark, edges)).collect()}
    assert got == {1: 2, 2: 2, 3: 3, 4: 3}
    # The zero-quantity line closes a cycle for the cycle check but is no explosion edge.
    explosion = {(r.bundle_id, r.component_id) for r in
                 bundle_explosion(lines(spark, edges)).collect()}
    assert (5, 6) in explosion and (1, 2) not in explosion


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_graphs_match_brute_force(spark, seed):
    rng = random.Random(seed)
    edges = [(rng.randint(1, 12), rng.randint(1, 12), rng.randint(0, 3)) for _ in range(30)]
    edges += edges[:3]
    got = {(r.bundle_id, r.component_id): r.quantity
           for r in bundle_explosion(lines(spark, edges), max_depth=4).collect()}
    assert got == brute_explosion(edges, max_depth=4)
    cycles = {r.bundle_id: r.cycle_length
              for r in bundle_cycles(lines(spark, edges), max_depth=5).collect()}
    assert cycles == brute_cycles(edges, max_depth=5)


ROWS = st.lists(st.tuples(st.sampled_from([1, 1, 1, 1, 2, 3, None]), st.integers(0, 5),
                          st.integers(0, 10 ** 6)), min_size=0, max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS)
def test_balanced_rank_equals_window_rank(spark, rows):
    data = [(g, k, i) for i, (g, k, _) in enumerate(rows)]
    df = spark.createDataFrame(data, "g bigint, k bigint, uid bigint")
    order = [F.col("k").desc(), F.col("uid").asc()]
    ours = rank_within_groups(df, "g", order, rank_col="r", count_col="n", partitions=5)
    window = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    window = window.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("g")))
    assert sorted(map(tuple, ours.select("g", "k", "uid", "r", "n").collect()),
                  key=repr) == sorted(map(tuple, window.select("g", "k", "uid", "r", "n")
                                          .collect()), key=repr)
