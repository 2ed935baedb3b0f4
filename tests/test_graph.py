"""Components on graphs whose answer is known."""

from opinari.operators.graph import connected_components, reviewer_components


def test_long_chain_is_one_component(spark):
    rows = [(f"user{i:04d}", f"L{j:04d}") for i in range(299) for j in (i, i + 1)]
    got = reviewer_components(spark.createDataFrame(rows, "username string, listing string")).collect()
    assert {(r.component, r.component_users, r.component_listings) for r in got} == {("L0000", 299, 300)}
    assert len(got) == 299


def test_components_match_union_find(spark):
    import random

    random.seed(5)
    edges = [(random.randrange(400), random.randrange(400)) for _ in range(230)] + [(7, 7), (None, 3)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        if a is not None:
            x, y = find(a), find(b)
            root[max(x, y)] = min(x, y)
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {x: find(x) for x in list(root)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
