"""Live jobs: trip pairing and OD windows with bounded state, live assignment with idempotent per-batch deltas,
windowed loads, snapshots, refresh notices and trip backfills.

Stateful steps use event-time watermarks so their state is dropped once final. Jobs that write side tables do so
in ``foreachBatch``, keyed by the micro-batch id and overwriting that key, so a batch replayed after a restart
replaces its own rows instead of adding to them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metroflow.functions.broadcast import bounded_broadcast
from metroflow.functions.time import add_seconds, floor_time, week_period

ENTRY, EXIT = 21, 22


def pair_stream(taps: DataFrame, delay_minutes: int = 360, max_trip_minutes: int = 360) -> DataFrame:
    """Trips from a tap stream: each distinct entry (ticket, gate, time) with the earliest strictly later exit
    of the same ticket on the same date and at most ``max_trip_minutes`` later, smallest gate on ties.

    Both sides are watermarked; an interval join bounds the state of each side, and a per-entry minimum, in
    append mode, emits each trip once its entry time has passed the watermark. Exit times travel as plain
    numbers so that the entry time is the only event-time column after the join."""
    delay = f"{delay_minutes} minutes"
    entries = (
        taps.where(F.col("code") == ENTRY)
        .select("ticket_id", F.col("gate_id").alias("in_gate"), F.col("ts").alias("in_time"))
        .withWatermark("in_time", delay)
    )
    exits = (
        taps.where(F.col("code") == EXIT)
        .select(F.col("ticket_id").alias("x_ticket"), F.col("gate_id").alias("out_gate"), F.col("ts").alias("out_ts"))
        .withWatermark("out_ts", delay)
    )
    joined = entries.join(
        exits,
        F.expr(
            f"""x_ticket = ticket_id AND out_ts > in_time
                AND out_ts <= in_time + INTERVAL {max_trip_minutes} MINUTES
                AND to_date(out_ts) = to_date(in_time)"""
        ),
    ).select("ticket_id", "in_gate", "in_time", F.struct(F.unix_micros("out_ts").alias("us"), "out_gate").alias("x"))
    first = joined.groupBy("ticket_id", "in_gate", "in_time").agg(F.min("x").alias("x"))
    return first.select(
        "ticket_id", "in_gate", "in_time", F.col("x.out_gate").alias("out_gate"), F.timestamp_micros("x.us").alias("out_time")
    )


def pair_batch(taps: DataFrame, max_trip_minutes: int = 360) -> DataFrame:
    """The same pairing over a finished table, as one window pass; used to check the stream."""
    e = taps.where(F.col("code") == ENTRY).select("ticket_id", "gate_id", "ts", F.lit(0).alias("kind")).distinct()
    x = taps.where(F.col("code") == EXIT).select("ticket_id", "gate_id", "ts", F.lit(1).alias("kind"))
    w = (
        Window.partitionBy("ticket_id", F.to_date("ts"))
        .orderBy(F.col("ts").desc(), "kind", F.col("gate_id").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    seen = F.last(F.when(F.col("kind") == 1, F.struct(F.col("ts").alias("t"), F.col("gate_id").alias("g"))), True).over(w)
    p = e.unionByName(x).withColumn("n", seen).where((F.col("kind") == 0) & F.col("n").isNotNull())
    p = p.where(F.col("n.t") <= add_seconds(F.col("ts"), max_trip_minutes * 60))
    return p.select("ticket_id", F.col("gate_id").alias("in_gate"), F.col("ts").alias("in_time"),
                    F.col("n.g").alias("out_gate"), F.col("n.t").alias("out_time"))


def od_matrix_stream(trips: DataFrame, minutes: int = 15, delay_minutes: int = 360) -> DataFrame:
    """Trips per origin, destination and tumbling entry window, with the storage period of the window start;
    each window is emitted once, when the watermark passes its end."""
    w = trips.withWatermark("in_time", f"{delay_minutes} minutes").groupBy(
        F.col("in_gate").alias("origin"), F.col("out_gate").alias("dest"), F.window("in_time", f"{minutes} minutes")
    ).agg(F.count(F.lit(1)).alias("trips"))
    return w.select(
        "origin", "dest", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "trips",
        week_period(F.col("window.start")).alias("period"),
    )


def idempotent_batch_writer(
    outputs: dict[str, Callable[[DataFrame], DataFrame]], root: str, prepare: Callable[[DataFrame], DataFrame] | None = None,
    then: Callable[[DataFrame, int], None] | None = None,
):
    """A ``foreachBatch`` function that derives several tables from each micro-batch and stores each under
    ``{root}/{name}/batch_id=N``, overwriting that folder, so a replayed batch is not counted twice. ``prepare``
    derives the shared input of all outputs once per batch (kept for the batch's duration); ``then`` gets it, with the
    batch's number, once all are stored. Readers total the deltas over all batch folders."""

    def write(batch: DataFrame, batch_id: int) -> None:
        shared = (prepare(batch) if prepare else batch).persist()
        try:
            for name, derive in outputs.items():
                derive(shared).write.mode("overwrite").parquet(f"{root}/{name}/batch_id={batch_id}")
            if then:
                then(shared, batch_id)
        finally:
            shared.unpersist()

    return write


def refresh_notice(assigned: DataFrame) -> DataFrame:
    """One notice per batch with assigned rows: the least entry time, and the message ``{"startTime": ...}``.
    An empty batch gives no row."""
    m = assigned.agg(F.min("in_time").alias("start_time")).where(F.col("start_time").isNotNull())
    return m.select(
        "start_time",
        F.to_json(F.struct(F.date_format("start_time", "yyyy-MM-dd HH:mm:ss").alias("startTime"))).alias("message"),
    )


def section_load_windows(loads: DataFrame, capacity: DataFrame, window_minutes: int = 60, slide_minutes: int = 15,
                         delay_minutes: int = 360) -> DataFrame:
    """Sliding windows of section load: summed volume and trains, greatest carried passengers, and utilisation
    as volume over all capacity scheduled in the window (null when none). Works on a stream or a table."""
    cap = bounded_broadcast(capacity.groupBy("section_id").agg(F.min("max_capacity").alias("max_capacity")))
    w = (
        loads.withWatermark("bucket_start", f"{delay_minutes} minutes")
        .groupBy(F.window("bucket_start", f"{window_minutes} minutes", f"{slide_minutes} minutes"), "section_id", "src", "dst")
        .agg(F.sum("volume").alias("volume"), F.sum("trains").alias("trains"), F.max("passengers").alias("passengers"))
    )
    w = w.join(cap, "section_id", "left")
    denom = F.col("max_capacity") * F.col("trains")
    return w.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "section_id", "src", "dst",
        "volume", F.col("trains").cast("bigint").alias("trains"), "passengers",
        F.when(denom > 0, F.col("volume") / denom).alias("utilization"),
    )


def station_load_windows(loads: DataFrame, window_minutes: int = 60, slide_minutes: int = 15,
                         delay_minutes: int = 360) -> DataFrame:
    """Sliding windows of station load, summing every measure."""
    w = (
        loads.withWatermark("bucket_start", f"{delay_minutes} minutes")
        .groupBy(F.window("bucket_start", f"{window_minutes} minutes", f"{slide_minutes} minutes"), "station_id")
        .agg(*[F.sum(c).alias(c) for c in ["passengers", "avg_volume", "in_volume", "out_volume", "crowding_rate"]])
    )
    return w.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "station_id",
        "passengers", "avg_volume", "in_volume", "out_volume", "crowding_rate",
    )


def load_snapshots(station_load: DataFrame, section_load: DataFrame) -> DataFrame:
    """One snapshot per bucket start: station passengers and section volumes (truncated to integers), each list
    sorted by id, and the same content as one JSON document. The lists are one bucket's network-wide rows, whose
    size is set by the network, not the traffic."""
    st = station_load.groupBy(F.col("bucket_start").alias("record_time")).agg(
        F.sort_array(F.collect_list(F.struct("station_id", F.col("passengers").cast("bigint").alias("passengers")))).alias(
            "station_loads"
        )
    )
    se = section_load.groupBy(F.col("bucket_start").alias("record_time")).agg(
        F.sort_array(F.collect_list(F.struct("section_id", F.col("volume").cast("bigint").alias("volume")))).alias(
            "section_loads"
        )
    )
    empty_st = F.array().cast("array<struct<station_id:int,passengers:bigint>>")
    empty_se = F.array().cast("array<struct<section_id:int,volume:bigint>>")
    j = st.join(se, "record_time", "full_outer").select(
        "record_time",
        F.coalesce("station_loads", empty_st).alias("station_loads"),
        F.coalesce("section_loads", empty_se).alias("section_loads"),
    )
    return j.withColumn(
        "doc",
        F.to_json(
            F.struct(
                F.date_format("record_time", "yyyy-MM-dd HH:mm:ss").alias("recordTime"),
                F.col("station_loads").alias("stationLoads"),
                F.col("section_loads").alias("sectionLoads"),
            )
        ),
    )


def floor_bucket(ts: F.Column, minutes: int = 15) -> F.Column:
    return floor_time(ts, minutes)
