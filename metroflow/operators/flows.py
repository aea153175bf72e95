"""Flow tables, OD attribution and loads, computed from demand and a route profile (see ``assign.profile``).

Every table here is "demand joined to the profile rows it needs (broadcast), shifted in time, summed": the
expansion over routes and edges happens map-side inside one pipelined stage, and only the grouped partial sums
are shuffled; demand itself is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metroflow.functions.broadcast import bounded_broadcast
from metroflow.functions.time import add_seconds, floor_time, second_of_day
from metroflow.operators.assign import PAIR, ROUTE, starts_of
from metroflow.session import stored

ENTRY, EXIT = "entry", "exit"
#: Larger tables of shares are joined by moving demand, which costs little here: what it grows to is not moved again.
MAX_SHARED_BYTES = 32_000_000


def _bucketed(df: DataFrame, offset: str, minutes: int) -> F.Column:
    return floor_time(add_seconds(F.col("in_time"), F.col(offset)), minutes)


def _with_end(df: DataFrame, minutes: int, after: str = "bucket_start") -> DataFrame:
    cols = []
    for c in df.columns:
        cols.append(c)
        if c == after:
            cols.append("bucket_end")
    return df.withColumn("bucket_end", add_seconds(F.col(after), minutes * 60)).select(*cols)


def ride_step_flows(demand: DataFrame, prof: DataFrame, minutes: int = 15) -> DataFrame:
    """Flow per bucket, section and line over ride steps (the section determines the line)."""
    p = prof.where(~F.col("is_transfer")).select(*PAIR, "share", "section_id", "src", "dst", "line", "mid_off")
    t = starts_of(demand).join(bounded_broadcast(p), PAIR)
    flow = F.col("share") * F.col("passengers")
    return (
        t.select(_bucketed(t, "mid_off", minutes).alias("bucket_start"), "section_id", "src", "dst", "line", flow.alias("flow"))
        .where(~F.isnan("flow"))
        .groupBy("bucket_start", "section_id", "src", "dst", "line")
        .agg(F.sum("flow").alias("flow"))
    )


def section_flows(ride_flows: DataFrame, minutes: int = 15) -> DataFrame:
    return _with_end(ride_flows.select("bucket_start", "section_id", "src", "dst", "flow"), minutes)


def line_section_flows(ride_flows: DataFrame, minutes: int = 15) -> DataFrame:
    """Per line and bucket, flow summed over sections: a rider counts once per section ridden."""
    g = ride_flows.groupBy(F.col("line").alias("line_name"), "bucket_start").agg(F.sum("flow").alias("flow"))
    return _with_end(g, minutes)


def station_events(prof: DataFrame) -> DataFrame:
    """Per route, the station events its riders cause: entry at the first node (at entry time), exit at the last
    node (at exit time) and, for each transfer, an entry at its from-node and an exit at its to-node (at the
    transfer's midpoint)."""
    ends = prof.where(F.col("step") == 0).select(
        *ROUTE, "share",
        F.explode(
            F.array(
                F.struct(F.col("first_node").alias("station_id"), F.lit(ENTRY).alias("kind"), F.lit(0).alias("off")),
                F.struct(F.col("last_node").alias("station_id"), F.lit(EXIT).alias("kind"), F.col("exit_off").alias("off")),
            )
        ).alias("e"),
    )
    walks = prof.where("is_transfer").select(
        *ROUTE, "share",
        F.explode(
            F.array(
                F.struct(F.col("src").alias("station_id"), F.lit(ENTRY).alias("kind"), F.col("mid_off").alias("off")),
                F.struct(F.col("dst").alias("station_id"), F.lit(EXIT).alias("kind"), F.col("mid_off").alias("off")),
            )
        ).alias("e"),
    )
    return ends.unionByName(walks).select(*ROUTE, "share", "e.*")


def station_flows(demand: DataFrame, prof: DataFrame, minutes: int = 15, on: list[str] = PAIR) -> DataFrame:
    """Entries, exits and their total per station and bucket. With ``on=ROUTE``, demand is given per route."""
    ev = station_events(prof).select(*on, "share", "station_id", "kind", "off")
    t = starts_of(demand, on).join(bounded_broadcast(ev), on)
    w = F.col("share") * F.col("passengers")
    g = (
        t.select("station_id", _bucketed(t, "off", minutes).alias("bucket_start"), "kind", w.alias("w"))
        .groupBy("station_id", "bucket_start")
        .agg(
            F.sum(F.when(F.col("kind") == ENTRY, F.col("w")).otherwise(0.0)).alias("entries"),
            F.sum(F.when(F.col("kind") == EXIT, F.col("w")).otherwise(0.0)).alias("exits"),
        )
        .withColumn("total", F.col("entries") + F.col("exits"))
    )
    return _with_end(g, minutes)


def _transfer_steps(demand: DataFrame, prof: DataFrame, minutes: int, on: list[str] = PAIR) -> DataFrame:
    p = prof.where("is_transfer").select(
        *on, "share", "src", "dst", "prev_line", "next_line", "prev_dir", "next_dir", "mid_off"
    )
    t = starts_of(demand, on).join(bounded_broadcast(p), on)
    return t.select(
        _bucketed(t, "mid_off", minutes).alias("bucket_start"), "src", "dst", "prev_line", "next_line", "prev_dir",
        "next_dir", (F.col("share") * F.col("passengers")).alias("flow"),
    )


def transfer_flows(demand: DataFrame, prof: DataFrame, minutes: int = 15, on: list[str] = PAIR) -> DataFrame:
    """Transfer flow per bucket, to-node and line pair, split by the directions ridden before and after. With ``on=ROUTE``,
    demand is given per route."""
    t = _transfer_steps(demand, prof, minutes, on)

    def dirs(a: int, b: int) -> F.Column:
        hit = (F.col("prev_dir") == a) & (F.col("next_dir") == b)
        return F.sum(F.when(hit, F.col("flow")).otherwise(0.0)).alias(f"dir_{a}{b}")

    g = t.groupBy(
        "bucket_start", F.col("dst").alias("station_id"), F.col("prev_line").alias("from_line"),
        F.col("next_line").alias("to_line"),
    ).agg(dirs(1, 1), dirs(1, 2), dirs(2, 1), dirs(2, 2))
    return _with_end(g, minutes)


def rebucket_transfer_flows(flows: DataFrame, minutes: int = 30) -> DataFrame:
    """Transfer flows rolled up to wider buckets; the end is always start + width."""
    g = flows.groupBy(
        floor_time(F.col("bucket_start"), minutes).alias("bucket_start"), "station_id", "from_line", "to_line"
    ).agg(*[F.sum(c).alias(c) for c in ["dir_11", "dir_12", "dir_21", "dir_22"]])
    return _with_end(g, minutes)


def transfer_totals(demand: DataFrame, prof: DataFrame, minutes: int = 15) -> DataFrame:
    """Transferring passengers per bucket at the platform they leave."""
    t = _transfer_steps(demand, prof, minutes)
    g = t.groupBy("bucket_start", F.col("src").alias("station_id")).agg(F.sum("flow").alias("transfers"))
    return _with_end(g, minutes)


def line_flows(demand: DataFrame, routes_with_shares: DataFrame, on: list[str] = PAIR) -> DataFrame:
    """Riders per line: each route adds its flow once to every distinct line it rides. Demand is summed per pair
    first, so the join is pair-sized. With ``on=ROUTE``, demand is given per route."""
    per_pair = demand.groupBy(*on).agg(F.sum("passengers").alias("passengers"))
    lines = routes_with_shares.select(
        *on, "share",
        F.explode(F.expr("array_distinct(transform(filter(steps, s -> NOT s.is_transfer), s -> s.line))")).alias("line_name"),
    )
    return (
        per_pair.join(lines, on)
        .groupBy("line_name")
        .agg(F.sum(F.col("share") * F.col("passengers")).alias("passengers"))
    )


def section_stretches(rides: DataFrame, minutes: int = 15) -> DataFrame:
    """The part of a pair's riders that is in one section and bucket together, whatever their routes.

    ``rides`` has ``share`` and ``section_id`` of the pairs' routes and the seconds ``off`` from entry. Which routes reach a
    section in the same bucket depends only on how far into its own bucket a rider enters. So each row holds for entries from
    second ``since`` to before ``until`` of a bucket, and no two rows of a pair and section that hold for one entry fall in
    the same bucket: demand joined to them needs no more summing."""
    width = minutes * 60
    own = [*PAIR, "section_id"]
    sections = rides.groupBy(*own, F.col("off").cast("int").alias("off")).agg(F.sum("share").alias("share"))
    sections = sections.groupBy(*own).agg(F.collect_list(F.struct("off", "share")).alias("rides"))
    turns = F.array_sort(F.array_union(F.array(F.lit(0)), F.transform("rides", lambda r: F.pmod(-r["off"], F.lit(width)))))
    cuts = sections.withColumn("cuts", F.when(F.size("rides") == 1, F.array(F.lit(0))).otherwise(turns))
    parts = cuts.select(*own, "rides", "cuts", F.posexplode("cuts").alias("at", "since"))
    parts = parts.withColumn("until", F.coalesce(F.get("cuts", F.col("at") + 1), F.lit(width)))
    met = parts.select(*own, "since", "until", F.inline("rides"))
    ahead = F.floor((F.col("since") + F.col("off")) / width)
    return met.groupBy(*own, "since", "until", ahead.alias("ahead")).agg(F.min("off").alias("off"), F.sum("share").alias("share")).drop("ahead")


def od_section_shares(
    demand: DataFrame, prof: DataFrame, minutes: int = 15, min_flow: float = 0.0001, timing: str = "midpoint"
) -> DataFrame:
    """Each demand row's flow per section and bucket, summed over its routes; identical rows add up. ``timing="arrival"``
    books timed rides at the end of their run.

    Routes are summed per pair beforehand, so the many rows that this gives are neither grouped nor shuffled."""
    rows = demand.groupBy("id", "origin", "dest", "in_time").agg(F.sum("passengers").alias("passengers"))
    kept, offset = (~F.col("is_transfer"), "mid_off") if timing == "midpoint" else (F.col("arr_timed"), "arr_off")
    rides = prof.where(kept).select(*PAIR, "share", "section_id", F.col(offset).alias("off"))
    parts = stored(demand.sparkSession, section_stretches(rides, minutes), "section_stretches")
    within = F.pmod(F.unix_seconds("in_time"), F.lit(minutes * 60)).cast("int")
    t = rows.withColumn("within", within).join(bounded_broadcast(parts, MAX_SHARED_BYTES), PAIR).where("within >= since and within < until")
    g = t.withColumn("bucket_start", _bucketed(t, "off", minutes)).withColumn("share_flow", F.col("share") * F.col("passengers"))
    return _with_end(g.where(F.col("share_flow") > min_flow), minutes).select(
        "id", "origin", "dest", "in_time", "section_id", "bucket_start", "bucket_end", "share_flow", "passengers"
    )


def overload_sources(shares: DataFrame, overloaded: DataFrame) -> DataFrame:
    """Distinct demand rows using any section on the overload list, in any bucket."""
    ids = bounded_broadcast(overloaded.select("section_id").distinct())
    return shares.join(ids, "section_id").select("id", "origin", "dest", "in_time", "section_id").distinct()


def corridor_traversals(prof: DataFrame, corridor_secs: DataFrame) -> DataFrame:
    """(route, corridor) pairs where the route rides every section of the corridor."""
    rides = prof.where(~F.col("is_transfer")).select(*ROUTE, "section_id")
    hit = rides.join(bounded_broadcast(corridor_secs.select("corridor_id", "section_id", "n_sections")), "section_id")
    return (
        hit.groupBy(*ROUTE, "corridor_id", "n_sections")
        .agg(F.count(F.lit(1)).alias("hits"))
        .where(F.col("hits") == F.col("n_sections"))
        .select(*ROUTE, "corridor_id", "n_sections")
    )


def corridor_flows(demand: DataFrame, prof: DataFrame, corridor_secs: DataFrame, minutes: int = 15) -> DataFrame:
    """Flow on whole corridors by OD and bucket: every section step of a route that rides the whole corridor
    adds flow / n and passengers / n at that step's bucket."""
    full = corridor_traversals(prof, corridor_secs)
    steps = (
        prof.where(~F.col("is_transfer"))
        .select(*ROUTE, "share", "section_id", "mid_off")
        .join(corridor_secs.select("corridor_id", "section_id"), "section_id")
        .join(full, ROUTE + ["corridor_id"])
        .select(*PAIR, "share", "corridor_id", "n_sections", "mid_off")
    )
    t = starts_of(demand).join(bounded_broadcast(steps), PAIR)
    return (
        t.groupBy(*PAIR, _bucketed(t, "mid_off", minutes).alias("bucket_start"), "corridor_id")
        .agg(
            F.sum(F.col("share") * F.col("passengers") / F.col("n_sections")).alias("seq_flow"),
            F.sum(F.col("passengers") / F.col("n_sections")).alias("total_flow"),
        )
        .where(F.col("seq_flow") > 0)
    )


def corridor_bypass(
    demand: DataFrame, prof: DataFrame, corridor_secs: DataFrame, route_ids: DataFrame, minutes: int = 15
) -> DataFrame:
    """Flow of routes that ride no corridor whole, listed against every corridor that some route of the same
    pair touches, by OD, entry bucket, corridor and route id."""
    full = corridor_traversals(prof, corridor_secs).select(*ROUTE).distinct()
    routes = prof.select(*ROUTE, "share").distinct()
    bypassing = routes.join(full, ROUTE, "left_anti")
    touched = (
        prof.where(~F.col("is_transfer"))
        .select(*PAIR, "section_id")
        .join(bounded_broadcast(corridor_secs.select("corridor_id", "section_id")), "section_id")
        .select(*PAIR, "corridor_id")
        .distinct()
    )
    listed = bypassing.join(touched, PAIR).join(route_ids, ROUTE).select(*PAIR, "share", "corridor_id", "route_id")
    t = starts_of(demand).join(bounded_broadcast(listed), PAIR)
    return (
        t.groupBy(*PAIR, floor_time(F.col("in_time"), minutes).alias("bucket_start"), "corridor_id", "route_id")
        .agg(F.sum(F.col("share") * F.col("passengers")).alias("route_flow"))
        .where(F.col("route_flow") > 0)
    )


def section_load(flows: DataFrame, frequency: DataFrame, capacity: DataFrame, minutes: int = 15) -> DataFrame:
    """Volume, scheduled trains, passengers carried so far that service day, and utilisation
    ``volume / (max_capacity * trains)`` (null without trains or capacity) per section and bucket."""
    cap = capacity.groupBy("section_id").agg(F.min("max_capacity").alias("max_capacity"))
    tod = F.floor(second_of_day(F.col("bucket_start")) / (minutes * 60)).cast("int")
    f = flows.withColumn("bucket", tod).join(bounded_broadcast(frequency), ["src", "dst", "bucket"], "left")
    f = f.join(bounded_broadcast(cap), "section_id", "left")
    trains = F.coalesce(F.col("trains"), F.lit(0)).cast("bigint")
    so_far = Window.partitionBy("section_id", F.to_date("bucket_start")).orderBy("bucket_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return f.select(
        "bucket_start", "bucket_end", "section_id", "src", "dst",
        F.col("flow").alias("volume"),
        trains.alias("trains"),
        F.sum("flow").over(so_far).alias("passengers"),
        F.when((trains > 0) & F.col("max_capacity").isNotNull(), F.col("flow") / (F.col("max_capacity") * trains)).alias(
            "utilization"
        ),
    )


def station_load(station: DataFrame, capacity: float = 1000.0) -> DataFrame:
    """Station crowding: in, out, their sum (also reported as ``avg_volume``) and the sum over capacity."""
    passengers = F.col("entries") + F.col("exits")
    return station.select(
        "station_id", "bucket_start", "bucket_end",
        F.col("entries").alias("in_volume"),
        F.col("exits").alias("out_volume"),
        passengers.alias("passengers"),
        passengers.alias("avg_volume"),
        (passengers / capacity).alias("crowding_rate"),
    )
