"""Files and database tables that are written again, on hand-made rows."""

import os

import pytest
from pyspark.sql import functions as F

from metroflow.operators import trips as T
from metroflow.plans.archive import archive_flows
from metroflow.plans.trips import clean_taps_to_trips


def _rows(df):
    return sorted(tuple(map(str, r)) for r in df.collect())


def _times(df, *columns):
    return df.withColumns({c: F.col(c).cast("timestamp") for c in columns})


def _taps(spark, *trips):
    rows = [(t, "1", day, time, code, gate) for t, day, *ends in trips for time, code, gate in ((ends[0], "21", "5"), (ends[1], "22", "6"))]
    return spark.createDataFrame(rows, "ticket_id string, ticket_type string, txn_date string, txn_time string, trans_code string, txn_station_id string")


def test_rerun_replaces_all_days_of_its_range(spark, scratch):
    folder = f"{scratch}/daily"
    clean = lambda *args: sorted((r.ticket_id, str(r.day)) for r in clean_taps_to_trips(*args).collect())
    a, b, c = ("a", "20240305", "080000", "090000"), ("b", "20240306", "080000", "090000"), ("c", "20240308", "080000", "090000")
    assert clean(_taps(spark, a, b, c), folder, "2024-03-05", "2024-03-08") == [("a", "2024-03-05"), ("b", "2024-03-06"), ("c", "2024-03-08")]
    # The 6th has lost its taps; the 8th lies outside the range of the second run.
    assert clean(_taps(spark, a), folder, "2024-03-05", "2024-03-07") == [("a", "2024-03-05")]
    assert sorted(r.ticket_id for r in spark.read.parquet(folder).collect()) == ["a", "c"]


def test_each_year_has_its_table(spark, scratch):
    def flows(start, flow):
        row = _times(spark.createDataFrame([(start, start, 7, flow)], "bucket_start string, bucket_end string, place int, flow double"), "bucket_start", "bucket_end")
        directions = {f"dir_{a}{b}": F.lit(1.0) for a in (1, 2) for b in (1, 2)}
        return {"section": row.withColumnRenamed("place", "section_id"), "station": row.withColumnsRenamed({"place": "station_id", "flow": "total"}),
                "transfer": row.withColumnsRenamed({"place": "station_id"}).withColumns(directions)}

    found = lambda start, flow: sorted((r.table_name, r.place_id, r.flow) for r in archive_flows(flows(start, flow), f"{scratch}/years").collect())
    old = [("section_2024", 7, 2.0), ("station_2024", 7, 2.0), ("transfer_2024", 7, 4.0)]
    assert found("2024-12-31 23:45:00", 2.0) == old
    new = [("section_2025", 7, 3.0), ("station_2025", 7, 3.0), ("transfer_2025", 7, 4.0)]
    assert found("2025-01-01 00:00:00", 3.0) == found("2025-01-01 00:00:00", 3.0) == sorted(old + new)


def test_snapshot_takes_the_nearest_quarter_hour(spark):
    import datetime as dt

    gates = spark.createDataFrame([("5", 50), ("6", 60), ("7", 50)], "gate_id string, station_id int")
    ends = [("5", "07:52:29", "6"), ("5", "07:52:30", "6"), ("5", "08:07:29", "6"), ("5", "08:07:30", "6"), ("5", "08:00:00", "7"), ("5", "08:00:00", "8")]
    trips = spark.createDataFrame([(g, f"2024-03-11 {t}", o, "2024-03-11 08:22:30") for g, t, o in ends], "in_gate string, in_time string, out_gate string, out_time string")
    found = T.demand_snapshot(_times(trips, "in_time", "out_time"), gates, dt.datetime(2024, 3, 11, 8))
    assert _rows(found) == [("50", "60", "2024-03-11 08:00:00", "2024-03-11 08:30:00", "2")]
