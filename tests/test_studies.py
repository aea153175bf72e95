"""Closures, journey times, peaks and route tables on the small network and on hand-made rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

import small_network as net
from metroflow.functions.ranks import greatest_rows, upper_median
from metroflow.operators import assign as A
from metroflow.operators import flows as FL
from metroflow.operators import route_repair, routes as R, trips as T, vulnerability
from metroflow.plans.assignment import simple_route_shares
from metroflow.plans.network import extend_route_table
from metroflow.plans.studies import compare_closure, compare_journey_times, fit_theta, peak_sources

ROUTE = ["origin", "dest", "rank", "nodes", "cost_s", "transfers"]


def _rows(df):
    return sorted(map(tuple, df.collect()))


def _times(df, *columns):
    return df.withColumns({c: F.col(c).cast("timestamp") for c in columns})


def _demand(spark, *rows):
    return _times(spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "id long, origin int, dest int, in_time string, passengers double"), "in_time")


@pytest.mark.parametrize("closed", [[(2, 3)], [(6, 7), (4, 3)], [(8, 9)], [(1, 5)]])
def test_repaired_routes_equal_a_full_search(spark, closed):
    edges = net.edges(spark)
    gone = spark.createDataFrame(closed, "src int, dst int")
    repaired = route_repair.repair_routes(R.k_routes(edges, 3), edges, gone, 3).select(*ROUTE)
    left = [r for r in net.edge_rows() if (r[0], r[1]) not in closed]
    assert _rows(repaired) == _rows(R.k_routes(spark.createDataFrame(left, net.EDGE_SCHEMA), 3).select(*ROUTE))


def test_closure_of_listed_sections(spark):
    edges = net.edges(spark)
    listed = spark.createDataFrame([("4", "5", 9.0), ("6", "7", 1.0), ("2", "6", 1.0), ("1", "9", 1.0)], "from_id string, to_id string, extra_cost double")
    closed = route_repair.listed_edges(edges, listed)
    assert _rows(closed) == [(4, 5), (6, 7)]  # a transfer cannot close, and 1 to 9 is no section
    raw = R.k_routes(edges, 3)
    pruned = R.prune_routes(R.legal_routes(raw, edges))
    demand = _demand(spark, (1, 5, "2024-01-01 08:00:00", 2.0), (1, 9, "2024-01-01 08:00:00", 1.5), (1, 9, "2024-01-02 08:00:00", 1.0), (5, 1, "2024-01-01 08:00:00", 4.0))
    assert _rows(compare_closure(demand, raw, pruned, edges, closed)) == [
        (1, 5, 2.0, 11.0, None, None), (1, 9, 2.5, 33.0, 36.0, 3.0), (5, 1, 4.0, 11.0, 11.0, 0.0),
    ]


def test_upper_median_and_greatest_rows(spark):
    r = random.Random(2)
    groups = {k: [r.randint(0, 9) for _ in range(r.randint(1, 40))] for k in range(30)}
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values] + [(0, None)], "k int, v int")
    assert _rows(upper_median(rows, ["k"], "v").select("k", "n_rows", "v")) == [(k, len(v), sorted(v)[len(v) // 2]) for k, v in groups.items()]
    rows = spark.createDataFrame([("a", 3, 1.0), ("a", 1, 1.0 + 1e-12), ("a", 0, 0.9), ("b", 5, None), ("b", 6, 0.0)], "k string, place int, v double")
    assert [(x.k, x.place) for x in greatest_rows(rows, ["k"], "v", ["place"]).orderBy("k").collect()] == [("a", 1), ("b", 6)]


def test_journey_times(spark):
    gates = spark.createDataFrame([("g1", 1), ("g9", 9), ("g5", 5)], "gate_id string, station_id int")
    ends = [("g1", "08:00:00", "g9", "08:20:00"), ("g1", "08:00:00", "g9", "08:10:00"), ("g1", "09:00:00", "g9", "09:40:00"), ("g1", "09:00:00", "g9", "09:20:00"),
            ("g1", "08:00:00", "g1", "08:01:00"), ("g1", "08:00:00", "lost", "08:30:00"), ("g5", "08:00:00", None, "08:30:00")]
    trips = _times(spark.createDataFrame([(a, f"2024-01-01 {s}", b, f"2024-01-01 {t}") for a, s, b, t in ends], "in_gate string, in_time string, out_gate string, out_time string"), "in_time", "out_time")
    (row,) = compare_journey_times(trips, gates, net.model(spark).profile).collect()
    assert (row.origin, row.dest, row.trips, row.observed_s) == (1, 9, 4, 1200)
    # The two routes take 1065 and 1245 seconds, dwells included.
    assert row.modelled_s == pytest.approx(0.56776232 * 1065 + 0.43223768 * 1245, abs=1e-4)
    assert row.ratio == pytest.approx(1200 / row.modelled_s)


def test_peak_sources(spark):
    demand = _demand(spark, (1, 3, "2024-01-01 08:00:00", 6.0), (2, 3, "2024-01-01 08:00:00", 4.0), (2, 3, "2024-01-01 09:00:00", 10.0), (6, 7, "2024-01-02 08:00:00", 1.0))
    profile = net.model(spark).profile
    found = peak_sources(FL.ride_step_flows(demand, profile), FL.od_section_shares(demand, profile)).collect()
    rows = sorted((r.line_name, str(r.day), r.section_id, str(r.bucket_start)[11:16], r.peak_flow, r.origin, r.dest, r.flow, r.part) for r in found)
    # 8 and 9 o'clock tie on section 23; the earlier wins.
    assert rows == [
        ("A", "2024-01-01", 23, "08:00", 10.0, 1, 3, 6.0, 0.6), ("A", "2024-01-01", 23, "08:00", 10.0, 2, 3, 4.0, 0.4),
        ("B", "2024-01-02", 67, "08:00", 1.0, 6, 7, 1.0, 1.0),
    ]


def test_route_table_grows_with_demand(spark, scratch):
    edges = net.edges(spark)
    whole = R.route_catalog(R.prune_routes(R.legal_routes(R.k_routes(edges, 3), edges)), edges)
    pairs = lambda *p: spark.createDataFrame(list(p), "origin int, dest int")
    path = f"{scratch}/growing_routes"
    stored_rows = lambda: spark.read.parquet(path).count()
    for wanted in ([(1, 9), (1, 9), (1, 77)], [(1, 9), (5, 6)], [(1, 9), (5, 6)]):
        found = extend_route_table(pairs(*wanted), edges, path)
        assert _rows(found.select("origin", "dest", "rank", "route_id", "path")) == _rows(whole.join(pairs(*wanted), ["origin", "dest"], "left_semi").select("origin", "dest", "rank", "route_id", "path"))
        before, rows = locals().get("rows"), stored_rows()
    assert before == rows  # nothing new was asked for
    assert spark.read.parquet(path).where("origin = 1 and dest = 77 and rank is null").count() == 1  # not reached; not searched again


def test_simple_shares_by_both_costs(spark):
    edges = net.edges(spark)
    raw = R.k_routes(edges, 3)
    share = lambda generalized: simple_route_shares(raw, edges, generalized).where("origin = 1 and dest = 9 and rank = 0").first().share
    assert share(False) == pytest.approx(1 / (1 + math.exp(-3.5 * (36 - 33) / 33)))  # minutes
    assert share(True) == pytest.approx(1 / (1 + math.exp(-3.5 * (83 - 78.5) / 29)))
    lone = simple_route_shares(raw, edges, True).where("origin = 2 and dest = 6").collect()
    assert sum(r.share for r in lone) == pytest.approx(1.0)


def test_entry_classes_change_no_flow(spark):
    r = random.Random(3)
    profile = net.model(spark).profile
    starts = [(r.choice([1, 2, 3]), r.choice([7, 8, 9]), f"2024-01-01 {r.choice([8, 23]):02}:{r.randint(0, 59):02}:{r.randint(0, 59):02}", r.random()) for _ in range(800)]
    demand = _demand(spark, *starts)
    classes = A.entry_classes(demand, profile)
    for table, keys in ((lambda d: FL.section_flows(FL.ride_step_flows(d, profile)), ["section_id"]), (lambda d: FL.station_flows(d, profile), ["station_id"]), (lambda d: FL.transfer_flows(d, profile), ["station_id", "from_line"])):
        value = lambda d: {tuple(map(str, (x.bucket_start, *(x[k] for k in keys)))): sum(v for v in x if isinstance(v, float)) for x in table(d).collect()}
        assert value(classes) == pytest.approx(value(demand))
    assert classes.count() == A.entry_classes(demand.union(demand), profile).count() < demand.count()


def test_each_closure_equals_a_search_without_the_section(spark):
    names = {1: "p", 2: "x", 3: "q", 4: "y", 5: "r", 6: "x", 7: "s", 8: "y", 9: "t"}
    stations = spark.createDataFrame(list(names.items()), "station_id int, station_name string")
    wanted = {(1, 9): 2.5, (9, 1): 1.0, (6, 5): 4.0, (2, 6): 8.0, (5, 7): 0.5}
    demand = _demand(spark, (1, 9, "2024-01-01 08:00:00", 1.5), *[(*p, "2024-01-01 08:00:00", n - (p == (1, 9)) * 1.5) for p, n in wanted.items()])

    def cost(rows, a, b):
        paths = net.all_simple_paths(rows)
        ends = [[p for p, name in names.items() if name == names[x]] for x in (a, b)]
        return min((0 if x == y else paths[x, y][0][0] for x in ends[0] for y in ends[1] if x == y or (x, y) in paths), default=None)

    rows, expected = net.edge_rows(), {}
    for closed in (r for r in rows if not r[5]):
        change = {p: (cost(rows, *p), cost([r for r in rows if r is not closed], *p)) for p in wanted}
        lost = [p for p, (before, after) in change.items() if after is None]
        late = {p: after - before for p, (before, after) in change.items() if after is not None and after > before}
        expected[closed[:2]] = (len(lost), sum(wanted[p] for p in lost), sum(wanted[p] for p in late), sum(wanted[p] * s / 60 for p, s in late.items()))
    found = {(r.src, r.dst): tuple(r)[3:] for r in vulnerability.section_criticality(demand, net.edges(spark), stations).collect()}
    assert found.keys() == expected.keys() and all(found[k] == pytest.approx(expected[k]) for k in found)


def test_theta_fits_the_times_it_made(spark):
    routes = {(1, 2): [(1.0, 600.0), (1.2, 900.0)], (1, 3): [(1.0, 500.0), (1.1, 400.0), (1.5, 2000.0)]}
    modelled = lambda rs, theta: sum(math.exp(-theta * c) * t for c, t in rs) / sum(math.exp(-theta * c) for c, _ in rs)
    schema = "origin int, dest int, trips long, observed_s double, routes array<struct<cost double, seconds double>>"
    pairs = spark.createDataFrame([(*p, k, modelled(rs, 7.3), rs) for k, (p, rs) in enumerate(routes.items(), 1)], schema)
    (row,) = fit_theta(pairs).collect()
    assert row.theta == pytest.approx(7.3, abs=0.002) and row.gap_s < 0.1 and row.trips == 3
    gap = math.sqrt(sum(k * (modelled(rs, 3.0) - modelled(rs, 7.3)) ** 2 for k, rs in enumerate(routes.values(), 1)) / 3)
    assert row.default_gap_s == pytest.approx(gap)
    assert fit_theta(pairs.limit(0)).collect() == []


def test_trip_changes_replay_to_what_is_known(spark):
    r = random.Random(8)
    taps = [(r.choice("ab"), r.choice(["1", None]), f"2024-03-0{r.choice([5, 6])} 08:{r.randint(0, 20):02}:00", r.choice([21, 22]), r.choice(["5", "6", None]), f"2024-03-{r.randint(6, 9):02}") for _ in range(60)]
    table = _times(spark.createDataFrame(taps + taps[:9], "ticket_id string, ticket_type string, ts string, code int, gate_id string, arrived string"), "ts")
    table = table.withColumn("arrived", F.col("arrived").cast("date"))
    changes = [tuple(map(str, c)) for c in T.trip_changes(T.trip_history(table)).collect()]
    assert len(changes) == len(set(changes)) and {c[1] for c in changes} == {"added", "removed"}
    known = set()
    for day in (f"2024-03-{d:02}" for d in range(6, 10)):
        gone, new = ({c[2:] for c in changes if c[:2] == (day, what)} for what in ("removed", "added"))
        assert gone <= known and not new & known
        known = known - gone | new
        assert known == {tuple(map(str, t)) for t in T.pair_next_exit(table.where(F.col("arrived") <= day).drop("arrived")).collect()}


def test_arrival_falls_back_to_the_tap(spark):
    columns = "ticket_id string, ticket_type string, txn_date string, txn_time string, trans_code string, txn_station_id string, last_upd_tms string"
    rows = [("a", "1", "20240305", "080000", "21", "5", upload) for upload in ("2024-03-07 01:00:00", None, "2024-03-07", "2024-13-07 01:00:00")]
    assert [str(r.arrived) for r in T.arrived_taps(spark.createDataFrame(rows, columns)).collect()] == ["2024-03-07"] + ["2024-03-05"] * 3
