"""Connected components of long chains and of hubs with very many neighbours."""

from driftway.operators.graph import connected_components
from driftway.operators.skew import hot_keys, spread_join


def test_chain_hub_and_loners(spark):
    chain = [(i, i + 1) for i in range(1000, 1300)]
    hub = [(5000, 5001 + i) for i in range(2000)]
    edges = spark.createDataFrame([*chain, *hub, (7, 7)], "src long, dst long")
    vertices = spark.createDataFrame([(v,) for e in [*chain, *hub, (7, 8)] for v in e], "v long")
    got = {r["v"]: r["component"] for r in connected_components(vertices, edges).collect()}
    assert got == {**{i: 1000 for i in range(1000, 1301)}, **{i: 5000 for i in range(5000, 7001)}, 7: 7, 8: 8}


def test_hot_keys_are_spread_and_joined_once(spark):
    left = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 0, id) as k")
    right = spark.range(2000).selectExpr("id as k", "id * 2 as twice")
    counts = spark.createDataFrame([(0, 20_000), (1, 9_999), (2, 15_000)], "k long, n long")
    hot = hot_keys(counts, "k", "n", 16_000_000)
    assert [r[0] for r in hot.collect()] == [0]
    got = spread_join(left, right, "k", hot, "id").collect()
    assert sorted(map(tuple, got)) == sorted((k, i, 2 * k) for i in range(3000) for k in [0 if i % 3 == 0 else i] if k < 2000)
