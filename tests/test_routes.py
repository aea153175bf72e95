"""Route search and route clean-up against exhaustive enumeration and the worked example."""

import small_network as net
from metroflow.operators import routes as R
from metroflow.plans import network


def _by_pair(df):
    out = {}
    for r in df.collect():
        out.setdefault((r.origin, r.dest), []).append((r.rank, r.cost_s, list(r.nodes), r.transfers))
    for k in out:
        out[k].sort()
    return out


def test_k_routes_equal_exhaustive_enumeration(spark):
    rows = net.edge_rows()
    expected = net.all_simple_paths(rows)
    transfer = {(r[0], r[1]): r[5] for r in rows}
    got = _by_pair(R.k_routes(net.edges(spark), 3))
    assert set(got) == set(expected)
    for pair, paths in expected.items():
        want = [
            (rank, c, p, sum(transfer[(a, b)] for a, b in zip(p, p[1:])))
            for rank, (c, p) in enumerate(sorted(paths, key=lambda x: (x[0], x[1]))[:3])
        ]
        assert got[pair] == want, pair


def test_k_routes_with_larger_k_and_ties(spark):
    # Equal-cost parallel lines make ties; the order must follow the node list.
    rides = [(1, 2, 12, "A", 100), (2, 3, 23, "A", 100), (1, 4, 14, "B", 100), (4, 3, 43, "B", 100),
             (1, 5, 15, "C", 100), (5, 3, 53, "C", 100)]
    rows = net.edge_rows(rides, [], {})
    expected = net.all_simple_paths(rows)
    got = _by_pair(R.k_routes(net.edges(spark, rides, [], {}), 5))
    for pair, paths in expected.items():
        assert [(c, p) for _, c, p, _ in got[pair]] == sorted(paths)[:5], pair


def test_shortest_and_adaptive(spark):
    e = net.edges(spark)
    short = {(r.origin, r.dest): (r.cost_s, list(r.nodes), r.hops) for r in R.shortest_routes(e).collect()}
    assert short[(1, 9)] == (1980, [1, 2, 6, 7, 8, 9], 5)
    adaptive = _by_pair(R.k_routes_adaptive(e))
    assert len(adaptive[(1, 9)]) == 2  # one transfer on the cheapest route gives K = 2
    assert len(adaptive[(1, 5)]) == 1


def test_legal_routes_worked_example(spark):
    e = net.edges(spark)
    legal = _by_pair(R.legal_routes(R.k_routes(e, 3), e))
    # 1 to 8: the second route loses its trailing transfer and its penalty.
    assert any(p == [1, 2, 3, 4] and c == 540 and t == 0 for _, c, p, t in legal[(1, 8)])
    # 2 to 6: a transfer alone rides nothing and is rejected.
    assert all(p != [2, 6] for _, _, p, _ in legal.get((2, 6), []))
    # 2 to 7: the leading transfer is removed and its penalty refunded.
    assert any(p == [6, 7] and c == 120 for _, c, p, _ in legal[(2, 7)])
    for routes in legal.values():
        assert [r[0] for r in routes] == list(range(len(routes)))


def test_consecutive_transfers_are_rejected(spark):
    # Platforms 3, 13 and 23 of one interchange: riding in on line A and out on line C through line B's
    # platform takes two transfers in a row.
    rides = [(1, 3, 13, "A", 100), (23, 24, 2324, "C", 100), (13, 14, 1314, "B", 5000)]
    transfers = [(3, 13), (13, 23), (3, 23), (13, 3), (23, 13), (23, 3)]
    line_of = {3: "A", 13: "B", 23: "C"}
    e = net.edges(spark, rides, transfers, line_of)
    raw = _by_pair(R.k_routes(e, 3))
    assert any(p == [1, 3, 13, 23, 24] for _, _, p, _ in raw[(1, 24)])
    legal = _by_pair(R.legal_routes(R.k_routes(e, 3), e))
    assert all(p != [1, 3, 13, 23, 24] for _, _, p, _ in legal[(1, 24)])
    assert any(p == [1, 3, 23, 24] for _, _, p, _ in legal[(1, 24)])


def test_trim_prune_and_catalog(spark):
    e = net.edges(spark)
    raw = R.k_routes(e, 3)
    trimmed = _by_pair(R.trim_routes(raw, e))
    transfer = {(a, b) for a, b in net.TRANSFERS}
    for routes in trimmed.values():
        for _, _, p, _ in routes:
            assert len(p) == 1 or ((p[0], p[1]) not in transfer and (p[-2], p[-1]) not in transfer)
    assert [p for _, _, p, _ in trimmed[(2, 6)]][0] == [6]  # a lone transfer keeps its last node
    pruned = _by_pair(R.prune_routes(R.legal_routes(raw, e)))
    assert [p for _, _, p, _ in pruned[(1, 5)]] == [[1, 2, 3, 4, 5]]  # the 56-minute detour is pruned
    cat = {r.route_id: r for r in R.route_catalog(R.prune_routes(R.legal_routes(raw, e)), e).collect()}
    assert cat["100110090"].path == "1->2->6->7->8->9"
    assert list(cat["100110090"].lines) == ["A", "B"]
    assert cat["100110091"].path == "1->2->3->4->8->9"
    legs = {(r.route_id, r.leg): r for r in R.route_legs(R.route_catalog(R.prune_routes(R.legal_routes(raw, e)), e)).collect()}
    assert (legs[("100110090", 0)].board, legs[("100110090", 0)].alight, legs[("100110090", 0)].ride_s) == (1, 2, 120)
    assert (legs[("100110090", 1)].board, legs[("100110090", 1)].alight, legs[("100110090", 1)].line) == (6, 9, "B")


def test_changed_tables_are_built_anew(spark, scratch):
    built = []
    build = lambda: built.append(1) or spark.range(1)
    for n, expected in ((1, 1), (None, 1), (2, 2)):
        if n:
            spark.range(n).write.mode("overwrite").parquet(f"{scratch}/changing/stations.parquet")
        network._once(spark, (f"{scratch}/changing", "test"), build)
        assert len(built) == expected
