"""Assignment, timing and flow tables on the worked example, plus conservation on the given tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

import compare
import small_network as net
from small_network import model
from metroflow.operators import assign as A
from metroflow.operators import flows as FL
from metroflow.operators import routes as R
from metroflow.plans import assignment
from metroflow.plans.assignment import assign_incremental_demand
from metroflow.sources.tables import read_table


def demand(spark, rows=((1, 1, 9, "2024-01-01 08:05:00", 100.0),)):
    return spark.createDataFrame(list(rows), "id bigint, origin int, dest int, in_time string, passengers double").withColumn(
        "in_time", F.col("in_time").cast("timestamp")
    )


def test_shares_of_worked_example(spark):
    shares = {r.rank: r.share for r in model(spark).routes.where("origin = 1 AND dest = 9").collect()}
    assert shares[0] == pytest.approx(0.56776232, abs=1e-8)
    assert shares[1] == pytest.approx(0.43223768, abs=1e-8)
    dwell = {r.rank: r.share for r in model(spark, dwell=True).routes.where("origin = 1 AND dest = 9").collect()}
    assert dwell[0] == pytest.approx(0.56092032, abs=1e-8)


def test_absolute_logit_stays_finite(spark):
    costed = spark.createDataFrame([(1, 2, 0, 10.0), (1, 2, 1, 5000.0)], "origin int, dest int, rank int, cost_min double")
    shares = sorted(r.share for r in A.logit_route_shares(costed, 3.0, relative=False).collect())
    assert all(math.isfinite(s) for s in shares) and sum(shares) == pytest.approx(1.0)


def test_timed_steps_and_section_flows(spark):
    m = model(spark)
    d = demand(spark)
    steps = A.timed_steps(A.demand_shares(d, m.routes), m.profile)
    exits = {r.rank: str(r.exit_ts) for r in steps.select("rank", "exit_ts").distinct().collect()}
    assert exits == {0: "2024-01-01 08:22:45", 1: "2024-01-01 08:25:45"}
    flows = {(r.section_id, str(r.bucket_start)): r.flow for r in FL.section_flows(FL.ride_step_flows(d, m.profile)).collect()}
    assert flows[(12, "2024-01-01 08:00:00")] == pytest.approx(100.0)
    assert flows[(89, "2024-01-01 08:15:00")] == pytest.approx(100.0)


def test_arrival_timing_books_rides_at_their_end(spark):
    m = model(spark)
    rows = A.timed_steps_arrival(A.demand_shares(demand(spark), m.routes), m.profile).where("rank = 0").collect()
    found = {r.section_id: (str(r.enter_ts)[11:], str(r.bucket_start)[11:16]) for r in rows}
    # Rides end after 2, 9, 11 and 14 minutes; the walk between takes 5 and gives no row.
    assert found == {12: ("08:05:00", "08:00"), 67: ("08:12:00", "08:00"), 78: ("08:14:00", "08:15"), 89: ("08:16:00", "08:15")}


def test_station_line_and_transfer_flows(spark):
    m = model(spark)
    d = demand(spark)
    st = FL.station_flows(d, m.profile).agg(F.sum("entries"), F.sum("exits")).first()
    assert st[0] == pytest.approx(200.0) and st[1] == pytest.approx(200.0)
    lines = {r.line_name: r.passengers for r in FL.line_flows(d, m.routes).collect()}
    assert lines == pytest.approx({"A": 100.0, "B": 100.0})
    tf = {(r.station_id, str(r.bucket_start)): r for r in FL.transfer_flows(d, m.profile).collect()}
    at6 = tf[(6, "2024-01-01 08:00:00")]
    assert (at6.from_line, at6.to_line) == ("A", "B") and at6.dir_11 == pytest.approx(56.776232, abs=1e-5)
    assert tf[(8, "2024-01-01 08:15:00")].dir_11 == pytest.approx(43.223768, abs=1e-5)
    totals = {r.station_id: r.transfers for r in FL.transfer_totals(d, m.profile).collect()}
    assert totals[2] == pytest.approx(56.776232, abs=1e-5) and totals[4] == pytest.approx(43.223768, abs=1e-5)


def test_crowding_cost_branches(spark):
    flows = spark.createDataFrame(
        [("2024-01-01 08:00:00", 1, 1, 2, float(x)) for x in (200, 600, 1200)],
        "bucket_start string, section_id int, src int, dst int, flow double",
    ).withColumn("bucket_start", F.col("bucket_start").cast("timestamp"))
    freq = spark.createDataFrame([(1, 2, 32, 1)], "src int, dst int, bucket int, trains bigint")
    cap = spark.createDataFrame([(1, 1, 2, "A", 200, 1000)], "section_id int, src int, dst int, line_name string, seats int, max_capacity int")
    costs = sorted(r.crowd for r in A.crowding_edge_costs(flows, freq, cap).collect())
    assert costs == pytest.approx([0.0, 3.4, 9.3])


def test_section_load_utilisation(spark):
    flows = spark.createDataFrame(
        [("2024-01-01 08:00:00", "2024-01-01 08:15:00", 1, 1, 2, 1500.0)],
        "bucket_start string, bucket_end string, section_id int, src int, dst int, flow double",
    ).select(F.col("bucket_start").cast("timestamp"), F.col("bucket_end").cast("timestamp"), "section_id", "src", "dst", "flow")
    freq = spark.createDataFrame([(1, 2, 32, 3)], "src int, dst int, bucket int, trains bigint")
    cap = spark.createDataFrame([(1, 1, 2, "A", 200, 1000)], "section_id int, src int, dst int, line_name string, seats int, max_capacity int")
    row = FL.section_load(flows, freq, cap).first()
    assert row.utilization == pytest.approx(0.5) and row.trains == 3 and row.passengers == pytest.approx(1500.0)


def test_incremental_equals_static_without_crowding(spark):
    m = model(spark)
    d = demand(spark, [(1, 1, 9, "2024-01-01 08:05:00", 100.0), (2, 2, 7, "2024-01-01 09:00:00", 30.0)])
    freq = spark.createDataFrame([(1, 2, 32, 1)], "src int, dst int, bucket int, trains bigint")
    cap = spark.createDataFrame([(12, 1, 2, "A", 10**6, 10**7)], "section_id int, src int, dst int, line_name string, seats int, max_capacity int")
    inc, weights = assign_incremental_demand(d, m, freq, cap)
    static = {(r.section_id, str(r.bucket_start)): r.flow for r in FL.section_flows(FL.ride_step_flows(d, m.profile)).collect()}
    got = {(r.section_id, str(r.bucket_start)): r.flow for r in inc.collect()}
    assert got == pytest.approx(static)
    assert weights.groupBy("origin", "dest", "in_time").agg(F.sum("weight").alias("w")).where("abs(w - 1) > 1e-9").count() == 0


def test_incremental_moves_flow_off_crowded_sections(spark):
    m = model(spark)
    d = demand(spark, [(1, 1, 9, "2024-01-01 08:05:00", 3000.0)])
    freq = spark.createDataFrame([(6, 7, 32, 1), (1, 2, 32, 1)], "src int, dst int, bucket int, trains bigint")
    cap = spark.createDataFrame([(67, 6, 7, "B", 10, 100)], "section_id int, src int, dst int, line_name string, seats int, max_capacity int")
    inc, _ = assign_incremental_demand(d, m, freq, cap)
    static = {r.section_id: r.flow for r in FL.section_flows(FL.ride_step_flows(d, m.profile)).collect()}
    got = {r.section_id: r.flow for r in inc.groupBy("section_id").agg(F.sum("flow").alias("flow")).collect()}
    assert got[67] < static[67]
    assert got[12] == pytest.approx(3000.0)


def test_conservation_on_tables(spark):
    folder = compare.data_dir("sf0.01")
    demand_df = assignment.mapped_demand(spark, folder)
    shares = assignment.logit_shares(spark, folder)
    key = ["id", "origin", "dest", "in_time"]
    copies = demand_df.groupBy(*key).agg(F.count(F.lit(1)).alias("copies"))
    per_row = shares.groupBy(*key).agg(F.sum("share").alias("s")).join(copies, key)
    assert per_row.where("abs(s - copies) > 1e-9").count() == 0  # each copy's shares sum to 1
    unassigned = assignment.unassigned_demand(spark, folder)
    raw = compare.duck(folder).execute("SELECT COUNT(*) FROM od_demand").fetchone()[0]
    routed_pairs = assignment.static_model(spark, folder).routes.select("origin", "dest").distinct()
    assigned = demand_df.join(routed_pairs, ["origin", "dest"]).count()
    assert assigned + unassigned.count() == raw
    flows = assignment.section_flows(spark, folder).agg(F.sum("flow")).first()[0]
    rides = assignment.static_model(spark, folder).profile.where("NOT is_transfer")
    expected = demand_df.join(rides, ["origin", "dest"]).agg(F.sum(F.col("share") * F.col("passengers"))).first()[0]
    assert flows == pytest.approx(expected, rel=1e-9)


def test_corridor_flows_and_bypass(spark):
    m = model(spark, dwell=True)
    d = demand(spark)
    corridors = spark.createDataFrame([(1, 67, 6, 7, 2), (1, 78, 7, 8, 2)], "corridor_id int, section_id int, src int, dst int, n_sections bigint")
    flows = {str(r.bucket_start): (r.seq_flow, r.total_flow) for r in FL.corridor_flows(d, m.profile, corridors).collect()}
    assert flows["2024-01-01 08:00:00"] == pytest.approx((28.046016, 50.0))
    assert flows["2024-01-01 08:15:00"] == pytest.approx((28.046016, 50.0))
    e = net.edges(spark)
    ids = R.route_catalog(R.prune_routes(R.legal_routes(R.k_routes(e, 3), e)), e).select(
        "origin", "dest", F.col("prior_rank").alias("rank"), "route_id"
    )
    bypass = FL.corridor_bypass(d, m.profile, corridors, ids).collect()
    assert [(r.corridor_id, r.route_id, str(r.bucket_start)) for r in bypass] == [(1, "100110091", "2024-01-01 08:00:00")]
    assert bypass[0].route_flow == pytest.approx(43.907968, abs=1e-5)


def test_leading_transfer_penalty_kept_on_request(spark):
    e = net.edges(spark)
    pruned = R.prune_routes(R.legal_routes(R.k_routes(e, 3), e, refund_leading=False))
    shares = A.logit_route_shares(A.route_costs(pruned, e), 3.0)
    got = sorted(r.share for r in shares.where("origin = 2 AND dest = 7").collect())
    assert got == pytest.approx([0.30838247, 0.69161753], abs=1e-8)
    refunded = A.logit_route_shares(A.route_costs(R.prune_routes(R.legal_routes(R.k_routes(e, 3), e)), e), 3.0)
    best = refunded.where("origin = 2 AND dest = 7").orderBy("rank").first()
    assert list(best.nodes) == [6, 7] and best.share == pytest.approx(1.0, abs=1e-6)


def test_assign_static_job_returns_section_flows(spark):
    folder = compare.data_dir("sf0.01")
    job = assignment.assign_static(spark, folder)
    direct = assignment.section_flows(spark, folder)
    key = ["bucket_start", "section_id"]
    got = {(str(r.bucket_start), r.section_id): r.flow for r in job.select(*key, "flow").collect()}
    want = {(str(r.bucket_start), r.section_id): r.flow for r in direct.select(*key, "flow").collect()}
    assert got == pytest.approx(want)


def test_simple_assignment_maps_demand_once(spark, scratch, monkeypatch):
    folder = os.path.join(scratch, "simple_demand")
    os.makedirs(folder)
    for table in ("stations", "gates", "track_sections", "timetable", "rolling_stock"):
        os.symlink(os.path.join(compare.data_dir("sf0.001"), f"{table}.parquet"), os.path.join(folder, f"{table}.parquet"))
    a, b = [int(r.gate_id) for r in read_table(spark, folder, "gates").orderBy("gate_id").limit(2).collect()]
    # Made-up demand: a repeated id, a repeated row, and rows that lack an end, a time or passengers.
    rows = [(1, a, b, "2024-03-04 08:00:00", 2.0), (1, b, a, "2024-03-04 08:00:00", 1.0), (2, a, b, "2024-03-04 08:00:00", 4.0),
            (2, a, b, "2024-03-04 08:00:00", 4.0), (3, None, b, "2024-03-04 08:00:00", 8.0), (4, a, b, None, 8.0),
            (5, a, b, "2024-03-04", 8.0), (6, a, b, "2024-03-04 08:00:00", None), (None, a, b, "2024-03-04 08:00:00", 16.0)]
    spark.createDataFrame(rows, "id long, in_number int, out_number int, in_time string, passengers double").write.parquet(f"{folder}/od_demand.parquet")
    read_from, out = set(), []
    for module, name in ((A, "section_flows_of"), (FL, "line_flows"), (FL, "od_section_shares")):
        def noted(demand, *args, job=getattr(module, name), **kwargs):
            read_from.update(demand.inputFiles())
            out.append(job(demand, *args, **kwargs))
            return out[-1]

        monkeypatch.setattr(module, name, noted)
    got = assignment.assign_simple(spark, folder)
    assert read_from and not any("od_demand" in f for f in read_from)
    assert "rangepartitioning(in_time" in out[0]._jdf.queryExecution().sparkPlan().toString()
    mapped = assignment.mapped_demand(spark, folder)
    assert sorted((r.id or 0, r.passengers) for r in mapped.collect()) == [(0, 16.0), (1, 1.0), (1, 2.0), (2, 4.0), (2, 4.0)]
    want = A.section_totals(A.timed_steps_arrival(A.demand_shares(mapped, assignment.simple_model(spark, folder).routes),
                                                  assignment.simple_model(spark, folder).profile))
    flows = lambda df: {(r.bucket_start, r.section_id): r.flow for r in df.collect()}
    assert flows(got) and flows(got) == pytest.approx(flows(want))
    assert {r.id: r.passengers for r in out[2].groupBy("id").agg(F.max("passengers").alias("passengers")).collect()} == {None: 16.0, 1: 2.0, 2: 8.0}
