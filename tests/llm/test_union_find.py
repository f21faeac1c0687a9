import random

from tallyhouse.llm import union_find
from tallyhouse.llm.union_find import find_roots
from tests.llm.corpus import NO_BROADCAST_SETTINGS, make_df
from tests.plan_shapes import settings

EDGES_SCHEMA = "a long, b long"


def test_roots_match_naive_union_find(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    roots = list(range(300))
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = [low if root == high else root for root in roots]
    with settings(spark, NO_BROADCAST_SETTINGS):
        result = dict(find_roots(make_df(spark, edges, EDGES_SCHEMA)).collect())
    assert result == {node: root for node, root in enumerate(roots) if node != root}


def test_long_chain_converges_in_few_iterations(spark, monkeypatch):
    calls = []
    original_step = union_find._halve_and_unite
    monkeypatch.setattr(
        union_find, "_halve_and_unite", lambda df: calls.append(1) or original_step(df)
    )
    result = find_roots(spark.range(1000).selectExpr("id", "id + 1")).collect()
    assert dict(result) == dict.fromkeys(range(1, 1001), 0)
    assert len(calls) <= 12


def test_handles_self_loops_nulls_duplicate_edges_and_empty_input(spark):
    edges = [(1, 1), (None, 2), (3, None), (5, 4), (4, 5), (5, 4)]
    assert dict(find_roots(make_df(spark, edges, EDGES_SCHEMA)).collect()) == {5: 4}
    assert find_roots(make_df(spark, [], EDGES_SCHEMA)).collect() == []
