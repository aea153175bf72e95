"""Tap-to-trip jobs over one data folder: each function takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflow.functions.time import strict_text_timestamp, week_period
from metroflow.operators import trips as T
from metroflow.operators.network import gate_crosswalk
from metroflow.session import prepare, run_dir
from metroflow.sources.files import write_by_day, write_by_period
from metroflow.sources.tables import read_table

# Days that the range jobs cover unless they are given others.
SPAN = ("2024-03-04", "2024-03-31")
# Share of the taps in which cards with very many taps are looked for.
SAMPLED = 0.01


def typed_taps(spark: SparkSession, data_dir: str, start_day=None, end_day=None) -> DataFrame:
    """Typed taps of all days, or of an inclusive range."""
    prepare(spark)
    return T.normalize_taps(read_table(spark, data_dir, "fare_taps"), start_day, end_day)


def trips(spark: SparkSession, data_dir: str, start_day=None, end_day=None) -> DataFrame:
    """Trips of all days, or of an inclusive range; a trip never crosses midnight, so a range needs its own taps only."""
    sampled = read_table(spark, data_dir, "fare_taps").sample(SAMPLED, seed=1)
    taps = typed_taps(spark, data_dir, start_day, end_day)
    busy = T.busy_card_days(T.normalize_taps(sampled, start_day, end_day), SAMPLED)
    # Mostly there is none, and the taps need no second pass.
    return T.pair_next_exit(taps, busy=None if busy.isEmpty() else busy)


def normalize_taps(spark: SparkSession, data_dir: str, start_day=SPAN[0], end_day=SPAN[1]) -> DataFrame:
    return typed_taps(spark, data_dir, start_day, end_day)


def normalize_legacy_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return T.normalize_legacy_taps(read_table(spark, data_dir, "legacy_taps"), 2018, 9)


def label_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.label_taps(typed_taps(spark, data_dir))


def pair_next_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips(spark, data_dir)


def pair_by_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.pair_by_sequence(typed_taps(spark, data_dir))


def name_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.name_trips(trips(spark, data_dir), read_table(spark, data_dir, "gates"))


def slice_trips(spark: SparkSession, data_dir: str, day: str = "2024-03-11") -> DataFrame:
    return T.slice_trips(trips(spark, data_dir, day, day), day)


def od_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.od_matrix(trips(spark, data_dir), 15)


def od_matrix_both_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.od_matrix_both_ends(trips(spark, data_dir), 15)


def od_matrix_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.od_matrix_both_ends(trips(spark, data_dir), 15, snap="nearest")


def demand_snapshot(spark: SparkSession, data_dir: str, start: str = "2024-03-11 08:00:00") -> DataFrame:
    """Demand between stations of the one quarter hour that begins at ``start``, from raw taps. Only the taps of the days
    that its entries can fall on are read."""
    prepare(spark)
    middle = dt.datetime.fromisoformat(start)
    half = dt.timedelta(minutes=7.5)
    crosswalk = gate_crosswalk(read_table(spark, data_dir, "gates"), read_table(spark, data_dir, "stations"))
    found = trips(spark, data_dir, (middle - half).date(), (middle + half).date())
    return T.demand_snapshot(found, crosswalk, middle)


def trip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole upkeep job: the trips that each day's tap uploads add to or remove from those known before. All trips are stored
    by entry day with the arrival dates between which they hold, so the trips known on any date can be read from them."""
    prepare(spark)
    history = T.trip_history(T.arrived_taps(read_table(spark, data_dir, "fare_taps")))
    out = run_dir(spark, "trip_history")
    write_by_day(history.withColumn("day", F.to_date("in_time")), out)
    return T.trip_changes(spark.read.schema(history.schema).parquet(out))


def unpaired_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries and exits that end up in no trip, with the reason."""
    prepare(spark)
    return T.unpaired_taps(read_table(spark, data_dir, "fare_taps"))


def origin_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return T.origin_stations(read_table(spark, data_dir, "od_demand"))


def reconcile_days(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return T.reconcile_days(read_table(spark, data_dir, "fare_taps"), trips(spark, data_dir))


def reconcile_window(
    spark: SparkSession, data_dir: str, start="2024-03-11 00:00:00", end="2024-03-11 06:00:00"
) -> DataFrame:
    days = start[:10], end[:10]
    return T.reconcile_window(typed_taps(spark, data_dir, *days), trips(spark, data_dir, *days), start, end)


def clean_taps_to_trips(raw: DataFrame, out_path: str, start_day=SPAN[0], end_day=SPAN[1]) -> DataFrame:
    """Cleaning job: type the taps of a day range, pair them, and store the trips in one folder per entry day.
    A rerun over the same range replaces those days; other days stay. Returns the stored trips."""
    trips_df = T.pair_next_exit(T.normalize_taps(raw, start_day, end_day)).withColumn("day", F.to_date("in_time"))
    write_by_day(trips_df, out_path, mode="replace", days=(start_day, end_day))
    spark = raw.sparkSession
    return spark.read.parquet(out_path).where(F.col("day").between(F.lit(start_day), F.lit(end_day))).select(
        *T.TRIP_COLUMNS, F.col("day").cast("date")
    )


def taps_to_daily_trips(spark: SparkSession, data_dir: str, start_day=SPAN[0], end_day=SPAN[1]) -> DataFrame:
    prepare(spark)
    return clean_taps_to_trips(
        read_table(spark, data_dir, "fare_taps"), run_dir(spark, "daily_trips"), start_day, end_day
    )


def legacy_taps_to_trips(spark: SparkSession, data_dir: str, year: int = 2018, month: int = 9) -> DataFrame:
    prepare(spark)
    taps = T.normalize_legacy_taps(read_table(spark, data_dir, "legacy_taps"), year, month)
    out = run_dir(spark, "legacy_trips")
    write_by_day(T.pair_next_exit(taps).withColumn("day", F.to_date("in_time")), out, mode="replace")
    return spark.read.parquet(out).select(*T.TRIP_COLUMNS, F.col("day").cast("date"))


def od_table(trips_df: DataFrame, out_path: str, minutes: int = 15) -> DataFrame:
    """Two-ended OD counts, each row stored in the table of its own entry-bucket week; reloading replaces the
    periods it covers. Returns the stored rows."""
    od = T.od_matrix_both_ends(trips_df, minutes).withColumn("period", week_period(F.col("in_bucket")))
    write_by_period(od, out_path)
    return trips_df.sparkSession.read.parquet(out_path).select(
        "origin", "in_bucket", "dest", "out_bucket", "passengers", F.col("period").cast("string")
    )


def taps_to_od_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return od_table(trips(spark, data_dir), run_dir(spark, "od_table"))


def write_trips_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips appended under one folder per entry day, then read back."""
    out = run_dir(spark, "trips_by_day")
    write_by_day(trips(spark, data_dir).withColumn("day", F.to_date("in_time")), out, mode="append")
    return spark.read.parquet(out).select(*T.TRIP_COLUMNS, F.col("day").cast("date"))


def demand_period(demand: DataFrame, period: str = "24_3_1") -> DataFrame:
    """Stored demand rows of one week period, unchanged; rows without a parseable time belong to none. The period is also a
    plain range of the time text, so that the scan can skip all other weeks."""
    year, month, week = map(int, period.split("_"))
    start = f"{2000 + year}-{month:02}-"
    days = F.col("in_time").between(f"{start}{7 * week:02}", f"{start}{7 * week + 6:02} 23:59:59")
    return demand.where(days).where(week_period(strict_text_timestamp(F.col("in_time"))) == F.lit(period))


def read_demand_period(spark: SparkSession, data_dir: str, period: str = "24_3_1") -> DataFrame:
    prepare(spark)
    return demand_period(read_table(spark, data_dir, "od_demand"), period)


# Jobs of this module that reference SQL states exactly, by the name of the constant in ``trips_sql``.
REFERENCE_SQL = {
    "normalize_taps": "TYPED_TAPS_SQL",
    "normalize_legacy_taps": "LEGACY_TAPS_SQL",
    "label_taps": "LABELLED_TAPS_SQL",
    "pair_next_exit": "TRIPS_SQL",
    "pair_by_sequence": "SEQUENCE_TRIPS_SQL",
    "name_trips": "NAMED_TRIPS_SQL",
    "slice_trips": "TRIPS_OF_DAY_SQL",
    "od_matrix": "OD_MATRIX_SQL",
    "od_matrix_both_ends": "OD_BOTH_ENDS_SQL",
    "od_matrix_nearest": "OD_NEAREST_SQL",
    "origin_stations": "ORIGINS_SQL",
    "reconcile_days": "RECONCILE_DAYS_SQL",
    "reconcile_window": "RECONCILE_WINDOW_SQL",
    "taps_to_daily_trips": "DAILY_TRIPS_SQL",
    "legacy_taps_to_trips": "LEGACY_TRIPS_SQL",
    "taps_to_od_table": "OD_TABLE_SQL",
    "write_trips_by_day": "TRIPS_BY_DAY_SQL",
    "read_demand_period": "DEMAND_PERIOD_SQL",
    "unpaired_taps": "UNPAIRED_TAPS_SQL",
    "demand_snapshot": "SNAPSHOT_SQL",
}
