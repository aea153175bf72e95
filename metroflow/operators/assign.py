"""Route costs, logit route choice, timing and assignment of demand to the network.

Under static assignment a route's share and the time offsets of its edges depend only on the station pair, so
they are computed once per route table as a **profile**: one row per (pair, route, edge) with the share and the
edge's entry, midpoint and exit offsets in seconds. Assigning demand is then one join of demand (aggregated per
pair and entry time) with the profile, a timestamp addition and a grouped sum. The profile is a network-sized
table; it is broadcast only when its row count is proven small (``functions.broadcast``), otherwise the join
shuffles on the pair and adaptive execution splits skewed pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metroflow.functions.broadcast import bounded_broadcast
from metroflow.functions.time import add_seconds, floor_time, second_of_day
from metroflow.operators.routes import with_steps
from metroflow.params import DEFAULT, Params

PAIR = ["origin", "dest"]
ROUTE = ["origin", "dest", "rank"]


def route_costs(routes: DataFrame, edges: DataFrame, dwell: bool = False, params: Params = DEFAULT) -> DataFrame:
    """Route cost in minutes (ride plus transfer penalties), optionally plus a dwell cost per edge, and the
    pair's least cost. Also keeps ``steps`` for later work."""
    r = with_steps(routes, edges)
    cost = F.col("cost_s") / 60.0
    if dwell:
        cost = cost + F.size("steps") * params.dwell_cost_min
    return r.withColumn("cost_min", cost).withColumn("min_cost_min", F.min("cost_min").over(Window.partitionBy(*PAIR)))


def apply_surcharges(costed: DataFrame, surcharges: DataFrame) -> DataFrame:
    """Add the extra minutes of every surcharge row naming a ride edge of the route (ids compared as text).
    Routes are neither added nor removed; the pair's least cost follows the new costs."""
    extra = surcharges.groupBy("from_id", "to_id").agg(F.sum(F.col("extra_cost").cast("double")).alias("extra"))
    rides = costed.select(*ROUTE, F.explode("steps").alias("s")).where(~F.col("s.is_transfer")).select(
        *ROUTE, F.col("s.src").cast("string").alias("from_id"), F.col("s.dst").cast("string").alias("to_id")
    )
    added = rides.join(bounded_broadcast(extra), ["from_id", "to_id"]).groupBy(*ROUTE).agg(F.sum("extra").alias("extra"))
    return costed.join(added, ROUTE, "left").withColumn(
        "cost_min", F.col("cost_min") + F.coalesce(F.col("extra"), F.lit(0.0))
    ).withColumn("min_cost_min", F.min("cost_min").over(Window.partitionBy(*PAIR))).drop("extra")


def generalized_costs(routes: DataFrame, edges: DataFrame) -> DataFrame:
    """Older dynamic cost ``1.5 * c + 24 * transfers + edges`` of trimmed routes, with the pair's least
    ``24 * transfers + edges`` as the logit divisor."""
    r = with_steps(routes, edges)
    n_edges = F.size("nodes") - 1
    return r.withColumn("gen_cost", 1.5 * (F.col("cost_s") / 60.0) + 24.0 * F.col("transfers") + n_edges).withColumn(
        "divisor", F.min((24.0 * F.col("transfers") + n_edges).cast("double")).over(Window.partitionBy(*PAIR))
    )


def logit_route_shares(costed: DataFrame, theta: float, relative: bool = True, divisor: str = "min_cost_min"):
    """Share of each route of a pair: ``exp(-theta * c / cmin)`` (or ``exp(-theta * c)`` with ``relative=False``)
    normalised over the pair. The best route's exponent is subtracted first, so very unequal costs still give
    finite shares that sum to 1."""
    pair = Window.partitionBy(*PAIR)
    x = -theta * F.col("cost_min") / F.col(divisor) if relative else -theta * F.col("cost_min")
    r = costed.withColumn("_x", x).withColumn("_e", F.exp(F.col("_x") - F.max("_x").over(pair)))
    return r.withColumn("share", F.col("_e") / F.sum("_e").over(pair)).drop("_x", "_e")


def demand_shares(demand: DataFrame, shares: DataFrame) -> DataFrame:
    """One row per demand row and route of its pair: share and flow = share * passengers."""
    s = shares.select(*ROUTE, "share")
    return demand.join(bounded_broadcast(s), PAIR).select(
        "id", "origin", "dest", "in_time", "rank", "share", (F.col("share") * F.col("passengers")).alias("flow")
    )


def profile(costed_with_shares: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """One row per (pair, route, edge): edge columns, ``share``, and offsets from entry time. An edge lasts its
    run time (the transfer walk for a transfer); it is entered at ``enter_off``, booked at its midpoint
    ``mid_off`` and followed by the dwell; ``exit_off`` is the route's final clock, last dwell included. The
    ``arr_off``/``arr_timed`` columns give the older end-of-run timing, in which only timed rides count and
    everything else advances the clock by the transfer walk."""
    e = costed_with_shares.select(*ROUTE, "share", "nodes", F.posexplode("steps").alias("pos", "s")).select(
        *ROUTE, "share", "nodes", "s.*"
    )
    dur = F.when(F.col("is_transfer"), F.lit(params.transfer_walk_s)).otherwise(F.col("run_s"))
    old = F.when(~F.col("is_transfer") & F.col("timed"), F.col("run_s")).otherwise(F.lit(params.transfer_walk_s))
    w = Window.partitionBy(*ROUTE).orderBy("step")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*ROUTE)
    return (
        e.withColumn("dur", dur)
        .withColumn("enter_off", F.coalesce(F.sum(F.col("dur") + params.dwell_s).over(before), F.lit(0)))
        .withColumn("mid_off", F.col("enter_off") + F.floor(F.col("dur") / 2))
        .withColumn("exit_off", F.sum(F.col("dur") + params.dwell_s).over(whole))
        .withColumn("old_dur", old)
        .withColumn("arr_enter_off", F.coalesce(F.sum("old_dur").over(before), F.lit(0)))
        .withColumn("arr_off", F.col("arr_enter_off") + F.col("old_dur"))
        .withColumn("arr_timed", ~F.col("is_transfer") & F.col("timed"))
        .withColumn("prev_line", F.lag("line").over(w))
        .withColumn("prev_dir", F.lag("direction").over(w))
        .withColumn("next_line", F.lead("line").over(w))
        .withColumn("next_dir", F.lead("direction").over(w))
        .withColumn("first_node", F.element_at("nodes", 1))
        .withColumn("last_node", F.element_at("nodes", -1))
        .drop("nodes")
    )


def timed_steps(shares: DataFrame, prof: DataFrame, minutes: int = 15) -> DataFrame:
    """Share rows placed on the edges of their routes in time; each edge is booked to the bucket of its
    midpoint."""
    p = prof.select(
        *ROUTE, "step", "src", "dst", "section_id", "line", "direction", "is_transfer", "enter_off", "mid_off",
        "exit_off",
    )
    t = shares.join(bounded_broadcast(p), ROUTE)
    start = floor_time(add_seconds(F.col("in_time"), F.col("mid_off")), minutes)
    return t.select(
        "id", "origin", "dest", "in_time", "rank", "step", "src", "dst", "section_id", "line", "direction",
        "is_transfer",
        add_seconds(F.col("in_time"), F.col("enter_off")).alias("enter_ts"),
        start.alias("bucket_start"),
        add_seconds(start, minutes * 60).alias("bucket_end"),
        add_seconds(F.col("in_time"), F.col("exit_off")).alias("exit_ts"),
        "flow",
    )


def timed_steps_arrival(shares: DataFrame, prof: DataFrame, minutes: int = 15) -> DataFrame:
    """Older timing: only timed rides give rows, each booked at the end of its run; no dwell."""
    p = prof.where("arr_timed").select(*ROUTE, "step", "src", "dst", "section_id", "line", "arr_enter_off", "arr_off")
    t = shares.join(bounded_broadcast(p), ROUTE)
    start = floor_time(add_seconds(F.col("in_time"), F.col("arr_off")), minutes)
    return t.select(
        "id", "origin", "dest", "in_time", "rank", "step", "src", "dst", "section_id", "line",
        add_seconds(F.col("in_time"), F.col("arr_enter_off")).alias("enter_ts"),
        start.alias("bucket_start"),
        add_seconds(start, minutes * 60).alias("bucket_end"),
        "flow",
    )


def starts_of(demand: DataFrame, on: list[str] = PAIR) -> DataFrame:
    """The columns of demand that assignment needs. Entry times are exact seconds, so summing rows per start
    first would merge almost nothing and cost a full shuffle of demand; flow tables expand each row map-side and
    shuffle only their partial sums."""
    return demand.select(*on, "in_time", "passengers")


def pair_demand(demand: DataFrame) -> DataFrame:
    """Demand summed per pair and exact entry time: identical starts share every later step, so the expensive
    expansion over routes and edges runs once per distinct start, after a map-side partial aggregate."""
    return demand.groupBy("origin", "dest", "in_time").agg(F.sum("passengers").alias("passengers"))


def entry_classes(demand: DataFrame, prof: DataFrame, minutes: int = 15) -> DataFrame:
    """Demand summed over entry times that no flow table can tell apart.

    A pair's riders pass their sections and stations at fixed offsets from entry. Between two entry times that reach the next
    bucket somewhere, all riders share every bucket, so they count as one start at the first of these times. However often
    demand repeats, a pair has no more starts in a bucket than its routes have offsets."""
    width = minutes * 60
    offsets = prof.select(*PAIR, F.explode(F.array(F.lit(0), "mid_off", "exit_off")).alias("off"))
    cuts = offsets.groupBy(*PAIR).agg(F.sort_array(F.collect_set(F.pmod(-F.col("off"), F.lit(width)).cast("int"))).alias("cuts"))
    second = F.unix_seconds("in_time")
    timed = demand.join(bounded_broadcast(cuts), PAIR).withColumn("within", F.pmod(second, F.lit(width)).cast("int"))
    first = F.array_max(F.filter("cuts", lambda c: c <= F.col("within")))
    start = F.timestamp_seconds(second - F.col("within") + first)
    return timed.groupBy(*PAIR, start.alias("in_time")).agg(F.sum("passengers").alias("passengers"))


def section_flows_of(demand: DataFrame, prof: DataFrame, minutes: int = 15, timing: str = "midpoint") -> DataFrame:
    """Passengers per bucket and directed section, straight from demand: aggregate demand per start, join the
    profile of its pair, shift by each ride edge's offset and sum. Only the small (bucket, section) partial
    sums are shuffled."""
    offset = "mid_off" if timing == "midpoint" else "arr_off"
    keep = ~F.col("is_transfer") if timing == "midpoint" else F.col("arr_timed")
    p = prof.where(keep).select(*PAIR, "share", "section_id", "src", "dst", F.col(offset).alias("off"))
    t = starts_of(demand).join(bounded_broadcast(p), PAIR)
    start = floor_time(add_seconds(F.col("in_time"), F.col("off")), minutes)
    flow = F.col("share") * F.col("passengers")
    return section_totals(t.select(start.alias("bucket_start"), "section_id", "src", "dst", flow.alias("flow")), minutes)


def section_totals(steps: DataFrame, minutes: int = 15) -> DataFrame:
    """Sum step flows per (bucket, section); NaN flows are left out first."""
    return (
        steps.where(~F.isnan("flow"))
        .groupBy("bucket_start", "section_id")
        .agg(F.first("src").alias("src"), F.first("dst").alias("dst"), F.sum("flow").alias("flow"))
        .select(
            "bucket_start", add_seconds(F.col("bucket_start"), minutes * 60).alias("bucket_end"), "section_id",
            "src", "dst", "flow",
        )
    )


def crowding_edge_costs(
    flows: DataFrame, frequency: DataFrame, capacity: DataFrame, params: Params = DEFAULT, minutes: int = 15
) -> DataFrame:
    """Crowding cost of riding a section in a bucket, given that bucket's section flow: with ``x`` riders per
    train, ``alpha * max(x - seats, 0) / seats + beta * max(x - cap, 0) / cap``; 0 without trains or capacity.
    Only (bucket, section) pairs with flow appear; any other edge costs 0."""
    cap = capacity.groupBy("section_id").agg(F.min("seats").alias("seats"), F.min("max_capacity").alias("cap"))
    tod = F.floor(second_of_day(F.col("bucket_start")) / (minutes * 60)).cast("int")
    f = flows.select("bucket_start", "section_id", "src", "dst", "flow").withColumn("bucket", tod)
    f = f.join(bounded_broadcast(frequency), ["src", "dst", "bucket"], "left").join(bounded_broadcast(cap), "section_id", "left")
    x = F.col("flow") / F.col("trains")
    cost = F.when(
        (F.col("trains") > 0) & F.col("seats").isNotNull() & F.col("cap").isNotNull(),
        params.crowd_alpha * F.greatest(x - F.col("seats"), F.lit(0.0)) / F.col("seats")
        + params.crowd_beta * F.greatest(x - F.col("cap"), F.lit(0.0)) / F.col("cap"),
    ).otherwise(F.lit(0.0))
    return f.select("bucket_start", "section_id", cost.alias("crowd"))
