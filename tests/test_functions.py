"""Clock and calendar expressions on hand-made values, odd ones included."""

from pyspark.sql import functions as F

from metroflow.functions.time import clock_seconds, compact_timestamp, floor_time, round_time, week_period


def test_compact_timestamp_forms(spark):
    rows = [
        ("20210224", "081530", "2021-02-24 08:15:30"),
        ("20210224", "0815", "2021-02-24 08:15:00"),
        ("20240229", "235959", "2024-02-29 23:59:59"),
        ("20230229", "120000", None),  # no leap day that year
        ("20240304", "2561", None),
        ("20240304", "240000", None),
        ("20240304", "", None),
        ("20240304", None, None),
        ("20240304", "08153", None),
        ("2024034", "081530", None),
        ("20241301", "081530", None),
        ("20240304", " 81530", None),
        ("", "081530", None),
        (None, "081530", None),
        ("00000304", "081530", None),
        ("00010304", "081530", "0001-03-04 08:15:30"),
    ]
    df = spark.createDataFrame(rows, "d string, t string, want string")
    got = df.select(compact_timestamp(F.col("d"), F.col("t")).cast("string").alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_buckets_periods_and_clock(spark):
    df = spark.createDataFrame([("2024-03-11 08:07:30",)], "t string").select(F.col("t").cast("timestamp").alias("t"))
    r = df.select(
        floor_time(F.col("t"), 15).cast("string").alias("floor"),
        round_time(F.col("t"), 15).cast("string").alias("nearest"),
        week_period(F.col("t")).alias("period"),
    ).first()
    assert (r.floor, r.nearest, r.period) == ("2024-03-11 08:00:00", "2024-03-11 08:15:00", "24_3_1")
    clocks = spark.createDataFrame([("23.59.00",), ("0.01.30",), ("-6.02.40",), ("x.01.02",), ("",), (None,)], "c string")
    assert [r.s for r in clocks.select(clock_seconds(F.col("c")).alias("s")).collect()] == [86340, 90, None, None, None, None]
