"""Tap cleaning, trip pairing and OD matrices.

Every function takes and returns DataFrames. The typed tap table is
``taps(ticket_id, ticket_type, ts, code, gate_id)``; trips are
``trips(ticket_id, ticket_type, in_gate, in_time, out_gate, out_time)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metroflow.functions.broadcast import bounded_broadcast
from metroflow.functions.time import compact_timestamp, compact_valid, floor_time, round_time, strict_text_timestamp, text_timestamp

ENTRY, EXIT = 21, 22

TRIP_COLUMNS = ["ticket_id", "ticket_type", "in_gate", "in_time", "out_gate", "out_time"]


def _day(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def normalize_taps(raw: DataFrame, start_day=None, end_day=None, keys: tuple[str, ...] = ()) -> DataFrame:
    """Typed taps from raw fare-gate rows, of an inclusive day range if one is given.

    The ticket loses leading and trailing ASCII spaces, date and time combine into one wall-clock timestamp
    (``HHmm`` takes seconds 00), the transaction code becomes an integer. Rows with an unparseable time or code, or
    outside the range, drop; repeats stay. The day range is decided on the text (a valid timestamp's date is its date
    text), so that the filter reaches the scan. Columns named in ``keys`` are kept."""
    d, t = F.col("txn_date"), F.col("txn_time")
    if start_day is not None:
        raw = raw.where(d >= _day(start_day).strftime("%Y%m%d"))
    if end_day is not None:
        raw = raw.where(d <= _day(end_day).strftime("%Y%m%d"))
    return raw.where(compact_valid(d, t) & F.col("trans_code").try_cast("int").isNotNull()).select(
        *keys,
        F.expr("trim(BOTH ' ' FROM ticket_id)").alias("ticket_id"),
        F.col("ticket_type"),
        compact_timestamp(d, t).alias("ts"),
        F.col("trans_code").try_cast("int").alias("code"),
        F.col("txn_station_id").alias("gate_id"),
    )


def normalize_legacy_taps(raw: DataFrame, year: int = 2018, month: int = 9) -> DataFrame:
    """Typed entry and exit taps of one month from the older export (text actions, unpadded ``yyyy/M/d``)."""
    ts = text_timestamp(F.col("recivetime"), "yyyy/M/d HH:mm:ss")
    code = F.when(F.col("action") == "进站", F.lit(ENTRY)).when(F.col("action") == "出站", F.lit(EXIT))
    return (
        raw.select(
            F.expr("trim(BOTH ' ' FROM id)").alias("ticket_id"),
            F.col("kind").alias("ticket_type"),
            ts.alias("ts"),
            code.alias("code"),
            F.col("stations").cast("string").alias("gate_id"),
        )
        .where(F.col("code").isNotNull() & F.col("ts").isNotNull())
        .where((F.year("ts") == year) & (F.month("ts") == month))
    )


def label_taps(taps: DataFrame) -> DataFrame:
    """Entries and exits only, labelled ``entry`` or ``exit``; one scan, repeats kept."""
    return taps.where(F.col("code").isin(ENTRY, EXIT)).select(
        "ticket_id",
        "ticket_type",
        "ts",
        "gate_id",
        F.when(F.col("code") == ENTRY, "entry").otherwise("exit").alias("event"),
    )


def busy_card_days(sampled: DataFrame, share: float, taps: int = 500_000) -> DataFrame:
    """``ticket_id`` and ``day`` where a card has about ``taps`` taps or more, told from ``sampled``, a ``share`` of all taps.

    There is about one such day at most for every ``taps`` taps, so the table is small whatever the traffic."""
    days = sampled.groupBy("ticket_id", F.to_date("ts").alias("day")).agg(F.count("*").alias("n"))
    return days.where(F.col("n") >= taps * share).select("ticket_id", "day")


def _slice_busy_cards(events: DataFrame, keys: list[str], busy: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``events`` with ``slice``, the quarter hour on the days in ``busy`` and null on all others; and for each slice the
    first exit of the ones after it, ``later``."""
    day = ["ticket_id", "day"]
    often = F.broadcast(busy.select(*[F.col(c).alias(f"_{c}") for c in day]))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in day]
    quarter = F.floor((F.hour("ts") * 60 + F.minute("ts")) / 15).cast("int")
    sliced = events.join(often, same, "left").withColumn("slice", F.when(F.col("_day").isNotNull(), quarter)).drop(*[f"_{c}" for c in day])
    exit_order = F.when(F.col("kind") == 1, F.struct(F.col("ts").alias("t"), F.col("gate_id").isNull().alias("no_gate"), F.col("gate_id").alias("g")))
    firsts = events.join(often, same).groupBy(*keys, *day, quarter.alias("slice")).agg(F.min(exit_order).alias("exit"))
    after = Window.partitionBy(*keys, *day).orderBy("slice").rowsBetween(1, Window.unboundedFollowing)
    later = firsts.withColumn("exit", F.min("exit").over(after)).where("exit is not null")
    return sliced, later.select(*[F.col(c).alias(f"_{c}") for c in (*keys, *day, "slice")], F.struct("exit.t", "exit.g").alias("later"))


def pair_next_exit(taps: DataFrame, keys: tuple[str, ...] = (), busy: DataFrame | None = None) -> DataFrame:
    """One trip per distinct entry (ticket, type, gate, time) with the earliest strictly later exit of the same
    ticket on the same calendar date; ties go to the smallest gate. Entries without one drop; two entries may share
    an exit.

    This is a forward as-of join done as one window pass per (ticket, day) over a single scan: rows run in
    descending time, entries ahead of exits at equal times, and each entry takes the last exit seen so far;
    repeated entries sit next to each other in that order and all but the first are dropped. One shuffle on
    (ticket, day), no inequality join, no per-ticket quadratic blow-up. Extra ``keys`` (such as a request id)
    pair separately and are kept.

    A card's day that is in ``busy`` (see ``busy_card_days``) is cut into quarter hours, so that it spreads over tasks;
    entries after the last exit of their quarter take the first exit of a later one. This changes no trip."""
    k = list(keys)
    events = taps.where(F.col("code").isin(ENTRY, EXIT)).select(
        *k, "ticket_id", "ticket_type", "gate_id", "ts", F.when(F.col("code") == ENTRY, 0).otherwise(1).alias("kind"),
        F.to_date("ts").alias("day"),
    )
    day = [*k, "ticket_id", "day"]
    if busy is not None:
        events, later = _slice_busy_cards(events, k, busy)
    w = Window.partitionBy(*day, *(["slice"] if busy is not None else [])).orderBy(
        F.col("ts").desc(), F.col("kind").asc(), F.col("gate_id").desc_nulls_first(), F.col("ticket_type").asc_nulls_first()
    )
    exit_seen = F.when(F.col("kind") == 1, F.struct(F.col("ts").alias("t"), F.col("gate_id").alias("g")))
    me = F.struct("kind", "gate_id", "ticket_type")
    paired = events.select(
        "*",
        F.last(exit_seen, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("nxt"),
        F.lag(me).over(w).eqNullSafe(me).alias("repeat"),
        F.lag("ts").over(w).eqNullSafe(F.col("ts")).alias("same_ts"),
    )
    entries = paired.where((F.col("kind") == 0) & ~(F.col("repeat") & F.col("same_ts")))
    if busy is not None:
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in day] + [F.col("slice") == F.col("_slice")]
        entries = entries.join(F.broadcast(later), same, "left").withColumn("nxt", F.coalesce("nxt", "later"))
    return entries.where(F.col("nxt").isNotNull()).select(
        *k,
        "ticket_id",
        "ticket_type",
        F.col("gate_id").alias("in_gate"),
        F.col("ts").alias("in_time"),
        F.col("nxt.g").alias("out_gate"),
        F.col("nxt.t").alias("out_time"),
    )


def arrived_taps(raw: DataFrame) -> DataFrame:
    """Typed taps with ``arrived``, the date of their upload, or of the tap itself where no valid upload time is given."""
    taps = normalize_taps(raw, keys=("last_upd_tms",))
    return taps.withColumn("arrived", F.to_date(F.coalesce(strict_text_timestamp(F.col("last_upd_tms")), F.col("ts")))).drop("last_upd_tms")


def trip_history(taps: DataFrame) -> DataFrame:
    """All trips ever known, with the arrival date ``valid_from`` that brought each and the one, ``valid_to``, that took it
    away again (null if it still holds). The trips known on a date are those of ``pair_next_exit`` over all taps that had
    arrived by then.

    A card's day is paired once for each date on which taps of that day arrived, mostly one."""
    day = F.to_date("ts")
    events = taps.where(F.col("code").isin(ENTRY, EXIT)).withColumn("_day", day)
    dates = F.sort_array(F.collect_set("arrived").over(Window.partitionBy("ticket_id", "_day")))
    version = F.transform("dates", lambda d, k: F.struct(d.alias("known"), F.get("dates", k - 1).alias("before"), F.get("dates", k + 1).alias("after")))
    later = F.filter("versions", lambda v: v["known"] >= F.col("arrived"))
    known = events.withColumn("dates", dates).withColumn("versions", version).select("*", F.inline(later)).drop("dates", "versions", "arrived", "_day")
    trips = pair_next_exit(known, keys=("known", "before", "after"))
    same = Window.partitionBy(*TRIP_COLUMNS).orderBy("known")
    trips = trips.withColumn("comes", F.col("before").isNull() | ~F.lag("known").over(same).eqNullSafe(F.col("before")))
    trips = trips.withColumn("gone", F.when(~F.lead("known").over(same).eqNullSafe(F.col("after")), F.col("after")))
    onwards = same.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    trips = trips.withColumn("valid_to", F.first("gone", ignorenulls=True).over(onwards))
    return trips.where("comes").select(*TRIP_COLUMNS, F.col("known").alias("valid_from"), "valid_to")


def trip_changes(history: DataFrame) -> DataFrame:
    """Trips that each arrival date adds or removes."""
    change = lambda date, what: F.struct(F.col(date).alias("arrived"), F.lit(what).alias("change"))
    changes = history.select(F.explode(F.array(change("valid_from", "added"), change("valid_to", "removed"))).alias("c"), *TRIP_COLUMNS)
    return changes.where(F.col("c.arrived").isNotNull()).select("c.*", *TRIP_COLUMNS)


def pair_by_sequence(taps: DataFrame) -> DataFrame:
    """Older pairing: per ticket and day, the n-th entry with the n-th exit, both numbered by time, then gate,
    then ticket type (so that tied rows number the same way every run).
    There is no order check, so a missing tap shifts later pairs.

    Entries and exits are numbered in one pass over the taps. They meet by number, so that the trips of a card with very
    many taps spread over tasks."""
    known = F.col("ticket_id").isNotNull() & F.col("ts").isNotNull()
    events = taps.where(F.col("code").isin(ENTRY, EXIT) & known).withColumn("day", F.to_date("ts"))
    in_order = Window.partitionBy("ticket_id", "day", "code").orderBy(
        F.col("ts"), F.col("gate_id").asc_nulls_last(), F.col("ticket_type").asc_nulls_last()
    )
    numbered = events.withColumn("seq", F.row_number().over(in_order))
    # A number has one entry and one exit at most, the entry first.
    same_number = Window.partitionBy("ticket_id", "day", "seq").orderBy("code")
    following = {"out_gate": F.lead("gate_id").over(same_number), "out_time": F.lead("ts").over(same_number)}
    return numbered.withColumns(following).where(F.col("out_time").isNotNull()).select(
        "ticket_id", "ticket_type", F.col("gate_id").alias("in_gate"), F.col("ts").alias("in_time"), "out_gate", "out_time", "seq"
    )


def name_trips(trips: DataFrame, gates: DataFrame) -> DataFrame:
    """Station names of both ends; trips at a gate not in the gate table drop. The gate table is a fixed-size
    dimension, so both lookups are broadcast."""
    g = gates.select("gate_id", "station_name")
    g_in = bounded_broadcast(g.withColumnRenamed("gate_id", "in_gate").withColumnRenamed("station_name", "in_name"))
    g_out = bounded_broadcast(g.withColumnRenamed("gate_id", "out_gate").withColumnRenamed("station_name", "out_name"))
    return trips.join(g_in, "in_gate").join(g_out, "out_gate").select(
        "ticket_id", "ticket_type", "in_gate", "in_name", "in_time", "out_gate", "out_name", "out_time"
    )


def slice_trips(trips: DataFrame, day="2024-03-11") -> DataFrame:
    """Trips entering on one calendar day."""
    d = _day(day)
    lo = F.lit(f"{d.isoformat()} 00:00:00").cast("timestamp")
    hi = F.lit(f"{(d + dt.timedelta(days=1)).isoformat()} 00:00:00").cast("timestamp")
    return trips.where((F.col("in_time") >= lo) & (F.col("in_time") < hi))


def od_matrix(trips: DataFrame, minutes: int = 15) -> DataFrame:
    """Trip counts by origin gate, destination gate and entry bucket (floored from the epoch)."""
    start = floor_time(F.col("in_time"), minutes)
    return (
        trips.groupBy(F.col("in_gate").alias("origin"), F.col("out_gate").alias("dest"), start.alias("bucket_start"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .select(
            "origin",
            "dest",
            "bucket_start",
            F.timestamp_seconds(F.unix_seconds("bucket_start") + minutes * 60).alias("bucket_end"),
            "trips",
        )
    )


def od_matrix_both_ends(trips: DataFrame, minutes: int = 15, snap: str = "floor") -> DataFrame:
    """Trip counts keyed by origin, entry bucket, destination and exit bucket; ``snap="nearest"`` rounds half up
    instead of flooring."""
    snap_fn = floor_time if snap == "floor" else round_time
    return trips.groupBy(
        F.col("in_gate").alias("origin"),
        snap_fn(F.col("in_time"), minutes).alias("in_bucket"),
        F.col("out_gate").alias("dest"),
        snap_fn(F.col("out_time"), minutes).alias("out_bucket"),
    ).agg(F.count(F.lit(1)).alias("passengers"))


def station_trips(trips: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Trips with ``origin`` and ``dest`` stations added; those at an unmapped gate or within one station drop."""
    g = crosswalk.select("gate_id", "station_id")
    o = bounded_broadcast(g.withColumnsRenamed({"gate_id": "in_gate", "station_id": "origin"}))
    d = bounded_broadcast(g.withColumnsRenamed({"gate_id": "out_gate", "station_id": "dest"}))
    return trips.join(o, "in_gate").join(d, "out_gate").where(F.col("origin") != F.col("dest"))


def demand_snapshot(trips: DataFrame, crosswalk: DataFrame, start: dt.datetime, minutes: int = 15) -> DataFrame:
    """Trips between stations whose entry time is nearest to the bucket boundary ``start``, counted by exit bucket; a time
    halfway between two boundaries goes to the later one."""
    half = dt.timedelta(minutes=minutes / 2)
    first, here, after = (F.lit(str(t)).cast("timestamp") for t in (start - half, start, start + half))
    inside = trips.where((F.col("in_time") >= first) & (F.col("in_time") < after))
    return (
        station_trips(inside, crosswalk)
        .groupBy("origin", "dest", here.alias("in_bucket"), round_time(F.col("out_time"), minutes).alias("out_bucket"))
        .agg(F.count(F.lit(1)).alias("passengers"))
    )


def origin_stations(demand: DataFrame) -> DataFrame:
    """Sorted distinct origins of stored demand."""
    return (
        demand.where(F.col("in_number").isNotNull())
        .select(F.col("in_number").alias("origin"))
        .distinct()
        .orderBy("origin")
    )


def reconcile_days(raw: DataFrame, trips: DataFrame) -> DataFrame:
    """Raw tap rows per day (by the date text) beside trips per entry day; a missing side is 0."""
    taps = (
        raw.select(F.try_to_date(F.col("txn_date"), "yyyyMMdd").alias("day"), "txn_date")
        .where(F.col("day").isNotNull() & (F.date_format("day", "yyyyMMdd") == F.col("txn_date")))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("taps"))
    )
    per_day = trips.groupBy(F.to_date("in_time").alias("day")).agg(F.count(F.lit(1)).alias("trips"))
    return taps.join(per_day, "day", "full_outer").select(
        "day", F.coalesce("taps", F.lit(0)).alias("taps"), F.coalesce("trips", F.lit(0)).alias("trips")
    )


def reconcile_window(taps: DataFrame, trips: DataFrame, start, end) -> DataFrame:
    """Entries, exits and trips in an inclusive time window, as one row: both inputs are stacked and counted in
    one global aggregate (partial counts per task, one tiny final merge)."""
    lo, hi = F.lit(str(start)).cast("timestamp"), F.lit(str(end)).cast("timestamp")
    tap_side = taps.where(F.col("ts").between(lo, hi)).select(
        (F.col("code") == ENTRY).alias("is_entry"), (F.col("code") == EXIT).alias("is_exit"), F.lit(False).alias("is_trip")
    )
    trip_side = trips.where(F.col("in_time").between(lo, hi)).select(
        F.lit(False).alias("is_entry"), F.lit(False).alias("is_exit"), F.lit(True).alias("is_trip")
    )
    return tap_side.unionByName(trip_side).agg(
        F.count_if("is_entry").alias("entries"), F.count_if("is_exit").alias("exits"), F.count_if("is_trip").alias("trips")
    )


def unpaired_taps(raw: DataFrame) -> DataFrame:
    """Every entry and exit row of ``raw`` that takes part in no trip, with the reason: ``bad_time``, ``no_exit`` or
    ``no_entry``. Repeats of a tap that a trip uses are used too; null gates and ticket types equal null."""
    d, t = F.col("txn_date"), F.col("txn_time")
    taps = raw.select(
        F.expr("trim(BOTH ' ' FROM ticket_id)").alias("ticket_id"), "ticket_type", "txn_date", "txn_time",
        F.col("txn_station_id").alias("gate_id"), F.col("trans_code").try_cast("int").alias("code"),
        F.when(compact_valid(d, t), compact_timestamp(d, t)).alias("ts"),
    ).where(F.col("code").isin(ENTRY, EXIT))
    trips = pair_next_exit(normalize_taps(raw))
    entries = trips.select(F.lit(ENTRY).alias("_code"), F.col("ticket_id").alias("_ticket"), F.col("ticket_type").alias("_type"), F.col("in_gate").alias("_gate"), F.col("in_time").alias("_ts"))
    exits = trips.select(F.lit(EXIT), "ticket_id", F.lit(None).cast("string"), "out_gate", "out_time")
    used = entries.union(exits)
    same = (
        (F.col("code") == F.col("_code")) & (F.col("ticket_id") == F.col("_ticket")) & (F.col("ts") == F.col("_ts"))
        & F.col("gate_id").eqNullSafe(F.col("_gate")) & F.when(F.col("code") == ENTRY, F.col("ticket_type")).eqNullSafe(F.col("_type"))
    )
    reason = F.when(F.col("ts").isNull(), "bad_time").when(F.col("code") == ENTRY, "no_exit").otherwise("no_entry")
    return taps.join(used, same, "left_anti").select("ticket_id", "ticket_type", "txn_date", "txn_time", "gate_id", "code", reason.alias("reason"))
