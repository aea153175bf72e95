"""Loads, windows, snapshots and rolled-up flows from hand-made rows."""

import pytest
from pyspark.sql import functions as F

import small_network as net
from metroflow.operators import assign as A
from metroflow.operators import flows as FL
from metroflow.operators import routes as R
from metroflow.streaming import live as L


def _table(spark, schema, *rows):
    df = spark.createDataFrame([tuple(r) for r in rows], schema)
    return df.withColumns({c: F.col(c).cast("timestamp") for c in df.columns if c.startswith("bucket_")})


def _at(minute):
    return f"2024-01-01 08:{minute:02}:00"


def test_generalized_costs(spark):
    edges = net.edges(spark)
    costed = A.generalized_costs(R.trim_routes(R.k_routes(edges, 3), edges), edges).where("origin = 1 and dest = 9").orderBy("rank").collect()
    # 33 and 36 minutes, one transfer, five edges each
    assert [(r.gen_cost, r.divisor) for r in costed] == [(1.5 * 33 + 24 + 5, 29.0), (1.5 * 36 + 24 + 5, 29.0)]


def test_half_hour_transfers(spark):
    schema = "bucket_start string, bucket_end string, station_id int, from_line string, to_line string, dir_11 double, dir_12 double, dir_21 double, dir_22 double"
    rows = [(_at(0), _at(15), 6, "A", "B", 1.0, 0.0, 2.0, 0.0), (_at(15), _at(30), 6, "A", "B", 4.0, 1.0, 0.0, 0.0), (_at(30), _at(45), 6, "A", "B", 8.0, 0.0, 0.0, 0.0)]
    found = FL.rebucket_transfer_flows(_table(spark, schema, *rows)).orderBy("bucket_start").collect()
    assert [(str(r.bucket_start)[14:16], str(r.bucket_end)[11:16], r.dir_11, r.dir_12, r.dir_21, r.dir_22) for r in found] == [
        ("00", "08:30", 5.0, 1.0, 2.0, 0.0), ("30", "09:00", 8.0, 0.0, 0.0, 0.0),
    ]


def test_sources_of_overload(spark):
    shares = _table(spark, "id long, origin int, dest int, in_time string, section_id int, bucket_start string", (1, 1, 9, "t", 67, _at(0)), (1, 1, 9, "t", 67, _at(15)), (2, 1, 3, "t", 12, _at(0)))
    listed = spark.createDataFrame([(67,), (67,), (99,)], "section_id int")
    assert [tuple(r) for r in FL.overload_sources(shares, listed).collect()] == [(1, 1, 9, "t", 67)]


def test_station_load_windows_and_snapshots(spark):
    flows = _table(spark, "station_id int, bucket_start string, bucket_end string, entries double, exits double, total double", (1, _at(0), _at(15), 300.0, 200.0, 500.0), (1, _at(15), _at(30), 100.0, 0.5, 100.5))
    load = FL.station_load(flows)
    first = load.orderBy("bucket_start").first()
    assert (first.in_volume, first.out_volume, first.passengers, first.avg_volume, first.crowding_rate) == (300.0, 200.0, 500.0, 500.0, 0.5)
    windows = {str(r.window_start)[11:16]: r.passengers for r in L.station_load_windows(load).collect()}
    assert windows == {"07:15": 500.0, "07:30": 600.5, "07:45": 600.5, "08:00": 600.5, "08:15": 100.5}
    sections = _table(spark, "bucket_start string, section_id int, volume double", (_at(0), 12, 7.9), (_at(0), 3, 1.0))
    shots = L.load_snapshots(load, sections).orderBy("record_time").collect()
    assert [([tuple(x) for x in s.station_loads], [tuple(x) for x in s.section_loads]) for s in shots] == [([(1, 500)], [(3, 1), (12, 7)]), ([(1, 100)], [])]
    assert shots[1].doc == '{"recordTime":"2024-01-01 08:15:00","stationLoads":[{"station_id":1,"passengers":100}],"sectionLoads":[]}'


def test_section_load_windows(spark):
    schema = "bucket_start string, section_id int, src int, dst int, volume double, trains long, passengers double"
    loads = _table(spark, schema, (_at(0), 12, 1, 2, 300.0, 1, 300.0), (_at(45), 12, 1, 2, 100.0, 1, 400.0), (_at(0), 7, 3, 4, 5.0, 0, 5.0))
    capacity = spark.createDataFrame([(12, 400)], "section_id int, max_capacity int")
    found = {(r.section_id, str(r.window_start)[11:16]): (r.volume, r.trains, r.passengers, r.utilization) for r in L.section_load_windows(loads, capacity).collect()}
    assert found[12, "08:00"] == (400.0, 2, 400.0, 0.5) and found[12, "07:15"] == (300.0, 1, 300.0, 0.75)
    assert found[7, "08:00"] == (5.0, 0, 5.0, None)
