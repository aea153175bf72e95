"""Network preparation: passenger track, interchanges, gate mapping, timetable runs and the routable edge table.

The network tables have a fixed size set by the rail system, not by the traffic; joins of traffic against them
broadcast them. Joins among network tables are left to the optimizer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metroflow.functions.broadcast import bounded_broadcast
from metroflow.functions.time import clock_seconds, strict_text_timestamp
from metroflow.params import DEFAULT, Params

SECTION_COLUMNS = [
    "section_id", "from_station_id", "to_station_id", "direction", "length_m", "line_name",
    "from_station_name", "to_station_name",
]

EDGE_COLUMNS = ["src", "dst", "section_id", "line", "direction", "is_transfer", "run_s", "cost_s"]


def passenger_sections(sections: DataFrame) -> DataFrame:
    """Sections that carry passengers. Drops track whose start name contains 车辆 or whose end name contains
    车辆段 (depot), with 停车场 (yard) or 线路所 (junction) at either end, of the regional connector line 成都, or with
    a missing station name."""
    a, b = F.col("from_station_name"), F.col("to_station_name")
    keep = (
        a.isNotNull()
        & b.isNotNull()
        & ~a.contains("车辆")
        & ~b.contains("车辆段")
        & ~a.contains("停车场")
        & ~b.contains("停车场")
        & ~a.contains("线路所")
        & ~b.contains("线路所")
        & (F.col("line_name") != "成都")
    )
    return sections.where(keep).select(*SECTION_COLUMNS)


def transfer_links(stations: DataFrame) -> DataFrame:
    """Ordered pairs of different platform ids sharing a station name (exact text), with the line of each."""
    s = stations.select("station_id", "station_name", "line_name").distinct()
    a = s.select(F.col("station_id").alias("from_station_id"), "station_name", F.col("line_name").alias("from_line"))
    b = s.select(F.col("station_id").alias("to_station_id"), "station_name", F.col("line_name").alias("to_line"))
    return (
        a.join(b, "station_name")
        .where(F.col("from_station_id") != F.col("to_station_id"))
        .select("from_station_id", "to_station_id", "from_line", "to_line")
        .distinct()
    )


def gate_crosswalk(gates: DataFrame, stations: DataFrame) -> DataFrame:
    """Fare-system gate id to platform id, matched on exact (station name, line)."""
    return (
        gates.select("gate_id", "station_name", "line_name")
        .join(stations.select("station_id", "station_name", "line_name"), ["station_name", "line_name"])
        .select("gate_id", "station_id")
        .distinct()
    )


def demand_checks(demand: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Demand rows with mapped ends, parsed time and the first reason, if any, that makes a row unroutable:
    ``unmapped``, ``same_station``, ``bad_passengers`` or ``bad_time``. The crosswalk is a fixed-size dimension
    and is broadcast, so demand is never shuffled here."""
    cw = crosswalk.select("gate_id", "station_id")
    o = bounded_broadcast(cw.select(F.col("gate_id").alias("o_gate"), F.col("station_id").alias("origin")))
    d = bounded_broadcast(cw.select(F.col("gate_id").alias("d_gate"), F.col("station_id").alias("dest")))
    ts = strict_text_timestamp(F.col("in_time"))
    p = F.col("passengers")
    reason = (
        F.when(F.col("origin").isNull() | F.col("dest").isNull(), "unmapped")
        .when(F.col("origin") == F.col("dest"), "same_station")
        .when(p.isNull() | F.isnan(p) | (p <= 0), "bad_passengers")
        .when(F.col("ts").isNull(), "bad_time")
    )
    return (
        demand.withColumn("o_gate", F.col("in_number").cast("string"))
        .withColumn("d_gate", F.col("out_number").cast("string"))
        .join(o, "o_gate", "left")
        .join(d, "d_gate", "left")
        .withColumn("ts", ts)
        .withColumn("reason", reason)
    )


def map_demand(demand: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Demand in platform ids: both gates mapped, different ends, positive passengers, parseable time."""
    return demand_checks(demand, crosswalk).where(F.col("reason").isNull()).select(
        "id", "origin", "dest", F.col("ts").alias("in_time"), "passengers"
    )


def train_runs(timetable: DataFrame) -> DataFrame:
    """Each train's run from stop n to stop n + 1, with departure, arrival and run seconds (over midnight adds a
    day). Runs with a missing, negative-marked or malformed time are left out."""
    stops = timetable.select("train_id", "stop_seq", "station_id", "arr_time", "dep_time").distinct()
    a = stops.select(
        "train_id", F.col("stop_seq").alias("seq"), F.col("station_id").alias("src"),
        clock_seconds(F.col("dep_time")).alias("dep_s"),
    )
    b = stops.select(
        "train_id", (F.col("stop_seq") - 1).alias("seq"), F.col("station_id").alias("dst"),
        clock_seconds(F.col("arr_time")).alias("arr_s"),
    )
    run = F.col("arr_s") - F.col("dep_s")
    return (
        a.join(b, ["train_id", "seq"])
        .where(F.col("dep_s").isNotNull() & F.col("arr_s").isNotNull())
        .select(
            "train_id", "seq", "src", "dst", "dep_s", "arr_s",
            F.when(run < 0, run + 86400).otherwise(run).alias("run_s"),
        )
        .distinct()
    )


def section_run_times(runs: DataFrame) -> DataFrame:
    """Upper median run time per directed station pair: the element at zero-based position n div 2 of the sorted
    runs. A ranking window per pair, so no pair's runs are ever gathered into one list."""
    w = Window.partitionBy("src", "dst").orderBy("run_s")
    n = F.count(F.lit(1)).over(Window.partitionBy("src", "dst"))
    return (
        runs.select("src", "dst", "run_s")
        .withColumn("pos", F.row_number().over(w) - 1)
        .withColumn("n", n)
        .where(F.col("pos") == F.floor(F.col("n") / 2))
        .select("src", "dst", F.col("run_s").cast("int"), F.lit(1.0).alias("rate"))
    )


def section_capacity(sections: DataFrame, stock: DataFrame) -> DataFrame:
    """Seats and maximum load per train on each passenger section, through its line."""
    return passenger_sections(sections).join(stock, "line_name").select(
        "section_id", F.col("from_station_id").alias("src"), F.col("to_station_id").alias("dst"),
        "line_name", "seats", "max_capacity",
    )


def train_frequency(runs: DataFrame, minutes: int = 15) -> DataFrame:
    """Trains arriving on each directed section per time-of-day bucket; a boundary arrival counts in the later
    bucket."""
    return runs.groupBy("src", "dst", F.floor(F.col("arr_s") / (minutes * 60)).cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).alias("trains")
    )


def network_edges(
    sections: DataFrame, run_times: DataFrame, links: DataFrame, params: Params = DEFAULT
) -> DataFrame:
    """The routable graph. Ride edges cost their section's run time (``params.untimed_run_s`` when the timetable
    has none); transfer edges cost the transfer penalty, with section 0 and direction 0. One edge per ordered
    pair; a ride beats a transfer. The extra ``timed`` column says whether a ride has a timetable time."""
    rides = (
        passenger_sections(sections)
        .select(
            F.col("from_station_id").alias("src"), F.col("to_station_id").alias("dst"), "section_id",
            F.col("line_name").alias("line"), "direction",
        )
        .join(run_times.select("src", "dst", F.col("run_s").alias("timed_s")), ["src", "dst"], "left")
        .select(
            "src", "dst", "section_id", "line", "direction", F.lit(False).alias("is_transfer"),
            F.coalesce("timed_s", F.lit(params.untimed_run_s)).alias("run_s"),
            F.coalesce("timed_s", F.lit(params.untimed_run_s)).alias("cost_s"),
            F.col("timed_s").isNotNull().alias("timed"),
        )
    )
    walks = links.select(
        F.col("from_station_id").alias("src"), F.col("to_station_id").alias("dst"), F.lit(0).alias("section_id"),
        F.col("to_line").alias("line"), F.lit(0).alias("direction"), F.lit(True).alias("is_transfer"),
        F.lit(params.transfer_walk_s).alias("run_s"), F.lit(params.transfer_penalty_s).alias("cost_s"),
        F.lit(False).alias("timed"),
    )
    w = Window.partitionBy("src", "dst").orderBy("is_transfer", "section_id")
    return (
        rides.unionByName(walks)
        .withColumn("pick", F.row_number().over(w))
        .where(F.col("pick") == 1)
        .drop("pick")
    )


def corridor_sections(corridors: DataFrame, sections: DataFrame) -> DataFrame:
    """Distinct existing sections of each corridor with their stations and the corridor's size."""
    s = sections.select("section_id", F.col("from_station_id").alias("src"), F.col("to_station_id").alias("dst"))
    return (
        corridors.select("corridor_id", "section_id")
        .distinct()
        .join(s, "section_id")
        .withColumn("n_sections", F.count(F.lit(1)).over(Window.partitionBy("corridor_id")))
        .select("corridor_id", "section_id", "src", "dst", "n_sections")
    )
