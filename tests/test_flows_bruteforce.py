"""The profile-based flow tables (demand summed per start, joined to route profiles) against the direct
per-row definition: every share row placed on every edge of its route by ``timed_steps`` and summed."""

import pytest
from pyspark.sql import functions as F

import compare
import small_network as net
from metroflow.functions.time import floor_time
from metroflow.operators import flows as FL
from metroflow.plans import assignment

KEYS_SECTION = ["bucket_start", "section_id"]


def _as_dict(df, keys, value):
    return {tuple(str(v) for v in r[:len(keys)]): r[len(keys)] for r in df.select(*keys, value).collect()}


@pytest.fixture(scope="module")
def steps(spark):
    return assignment.timed_steps(spark, compare.data_dir("sf0.01")).cache()


def test_section_flows_equal_summed_steps(spark, steps):
    folder = compare.data_dir("sf0.01")
    want = steps.where("NOT is_transfer").groupBy(*KEYS_SECTION).agg(F.sum("flow").alias("flow"))
    got = assignment.section_flows(spark, folder)
    assert _as_dict(got, KEYS_SECTION, "flow") == pytest.approx(_as_dict(want, KEYS_SECTION, "flow"))


def test_station_flows_equal_events_of_steps(spark, steps):
    from pyspark.sql import Window

    folder = compare.data_dir("sf0.01")
    last = F.max("step").over(Window.partitionBy("id", "origin", "dest", "in_time", "rank"))
    marked = steps.withColumn("last_step", last)
    entries = marked.where("step = 0").select(
        F.col("src").alias("station_id"), floor_time(F.col("in_time"), 15).alias("b"), F.col("flow").alias("e"), F.lit(0.0).alias("x")
    )
    exits = marked.where("step = last_step").select(
        F.col("dst").alias("station_id"), floor_time(F.col("exit_ts"), 15).alias("b"), F.lit(0.0).alias("e"), F.col("flow").alias("x")
    )
    walks = steps.where("is_transfer")
    w_in = walks.select(F.col("src").alias("station_id"), F.col("bucket_start").alias("b"), F.col("flow").alias("e"), F.lit(0.0).alias("x"))
    w_out = walks.select(F.col("dst").alias("station_id"), F.col("bucket_start").alias("b"), F.lit(0.0).alias("e"), F.col("flow").alias("x"))
    want = entries.unionByName(exits).unionByName(w_in).unionByName(w_out).groupBy("station_id", "b").agg(
        F.sum("e").alias("entries"), F.sum("x").alias("exits")
    )
    got = assignment.station_flows(spark, folder).withColumnRenamed("bucket_start", "b")
    assert _as_dict(got, ["station_id", "b"], "entries") == pytest.approx(_as_dict(want, ["station_id", "b"], "entries"))
    assert _as_dict(got, ["station_id", "b"], "exits") == pytest.approx(_as_dict(want, ["station_id", "b"], "exits"))
    totals = got.agg(F.sum("entries"), F.sum("exits")).first()
    assert totals[0] == pytest.approx(totals[1])


def test_od_section_shares_equal_summed_steps(spark, steps):
    folder = compare.data_dir("sf0.01")
    keys = ["id", "origin", "dest", "in_time", "section_id", "bucket_start"]
    want = steps.where("NOT is_transfer").groupBy(*keys).agg(F.sum("flow").alias("share_flow")).where("share_flow > 0.0001")
    got = assignment.od_section_shares(spark, folder)
    assert _as_dict(got, keys, "share_flow") == pytest.approx(_as_dict(want, keys, "share_flow"))


def test_transfer_totals_and_line_section_flows(spark, steps):
    folder = compare.data_dir("sf0.01")
    want = steps.where("is_transfer").groupBy("bucket_start", F.col("src").alias("station_id")).agg(F.sum("flow").alias("transfers"))
    got = assignment.transfer_totals(spark, folder)
    assert _as_dict(got, ["bucket_start", "station_id"], "transfers") == pytest.approx(_as_dict(want, ["bucket_start", "station_id"], "transfers"))
    want_l = steps.where("NOT is_transfer").groupBy(F.col("line").alias("line_name"), "bucket_start").agg(F.sum("flow").alias("flow"))
    got_l = assignment.line_section_flows(spark, folder)
    assert _as_dict(got_l, ["line_name", "bucket_start"], "flow") == pytest.approx(_as_dict(want_l, ["line_name", "bucket_start"], "flow"))


def test_stretches_equal_every_second(spark):
    rides = [(1, 2, 0.5, 7, 100), (1, 2, 0.25, 7, 400), (1, 2, 0.125, 7, 1300), (1, 2, 0.125, 7, 100), (1, 2, 1.0, 8, 50), (2, 1, 0.5, 7, 900), (2, 1, 0.5, 7, 0)]
    parts = FL.section_stretches(spark.createDataFrame(rides, "origin int, dest int, share double, section_id int, off long"), 15).collect()
    for second in range(900):
        want = {}
        for origin, dest, share, section, off in rides:
            key = (origin, dest, section, (second + off) // 900)
            want[key] = want.get(key, 0) + share
        got = [((p.origin, p.dest, p.section_id, (second + p.off) // 900), p.share) for p in parts if p.since <= second < p.until]
        assert len(got) == len(want) and dict(got) == want


def _grouped(df):
    """What the plan of a table groups by."""
    return [line for line in df._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Aggregate [" in line]


@pytest.mark.parametrize("timing", ["midpoint", "arrival"])
def test_shares_of_sections_are_not_grouped(spark, timing):
    """Only demand is, so memory does not grow with the sections that it rides."""
    demand = spark.createDataFrame([(1, 1, 9, "2024-01-01 08:00:00", 2.0)], "id long, origin int, dest int, in_time string, passengers double")
    shares = FL.od_section_shares(demand.withColumn("in_time", F.col("in_time").cast("timestamp")), net.model(spark).profile, timing=timing)
    assert shares.count() > 0 and _grouped(shares) and not [g for g in _grouped(shares) if "section_id" in g]


def test_sources_of_overload_are_found_without_sums(spark):
    demand = spark.createDataFrame([(1, 1, 9, "2024-01-01 08:00:00", 2.0)], "id long, origin int, dest int, in_time string, passengers double")
    shares = FL.od_section_shares(demand.withColumn("in_time", F.col("in_time").cast("timestamp")), net.model(spark).profile)
    found = FL.overload_sources(shares, spark.createDataFrame([(12,), (99,)], "section_id int"))
    assert [(r.id, r.section_id) for r in found.collect()] == [(1, 12)]
    assert not [g for g in _grouped(found) if "section_id" in g and "sum(" in g]
