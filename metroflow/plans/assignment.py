"""Assignment, flow, attribution and load jobs over one data folder; each job takes ``(spark, data_dir)``.

Route shares and profiles depend only on the network and the parameters, so ``static_model`` builds them once
per session (checkpointed); the demand side is read and aggregated per job.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metroflow.functions.broadcast import bounded_broadcast
from metroflow.operators import assign as A
from metroflow.operators import flows as FL
from metroflow.operators import network as N
from metroflow.operators import routes as R
from metroflow.operators import trips as T
from metroflow.params import DEFAULT, Params
from metroflow.plans.network import _once, catalogued_routes, load_network, pruned_routes, raw_routes
from metroflow.plans.trips import demand_period, trips as trip_table
from metroflow.session import prepare, run_dir, stored
from metroflow.sources.tables import read_table

PAIR, ROUTE = A.PAIR, A.ROUTE
FLOW_COLUMNS = ["bucket_start", "bucket_end", "section_id", "src", "dst", "flow"]


@dataclass(frozen=True)
class StaticModel:
    routes: DataFrame  # pruned routes with steps, cost_min, min_cost_min and share
    profile: DataFrame  # one row per route edge with offsets


def static_model(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT, surcharges: bool = False, dwell: bool = False
) -> StaticModel:
    net = load_network(spark, data_dir, params)
    key = (data_dir, "static", params, surcharges, dwell)

    def build_routes():
        costed = A.route_costs(pruned_routes(spark, data_dir, params), net.edges, dwell, params)
        if surcharges:
            costed = A.apply_surcharges(costed, read_table(spark, data_dir, "surcharges"))
        return A.logit_route_shares(costed, params.theta)

    routes = _once(spark, key + ("routes",), build_routes)
    prof = _once(spark, key + ("profile",), lambda: A.profile(routes, params))
    return StaticModel(routes, prof)


def mapped_demand(spark: SparkSession, data_dir: str, period: str | None = None) -> DataFrame:
    prepare(spark)
    raw = read_table(spark, data_dir, "od_demand")
    if period is not None:
        raw = demand_period(raw, period)
    return N.map_demand(raw, load_network(spark, data_dir).crosswalk)


def unassigned(raw_demand: DataFrame, crosswalk: DataFrame, routes: DataFrame) -> DataFrame:
    """Demand rows that cannot be assigned, with the first reason: unmapped, same_station, bad_passengers,
    bad_time or no_route (no usable route for the mapped pair)."""
    checked = N.demand_checks(raw_demand, crosswalk)
    pairs = bounded_broadcast(routes.select(*PAIR).distinct().withColumn("routed", F.lit(True)))
    return (
        checked.join(pairs, PAIR, "left")
        .withColumn("reason", F.coalesce("reason", F.when(F.col("routed").isNull(), F.lit("no_route"))))
        .where(F.col("reason").isNotNull())
        .select("id", "in_number", "out_number", "in_time", "passengers", "reason")
    )


def assign_static_demand(
    demand: DataFrame, model: StaticModel, out_path: str | None = None, raw_demand: DataFrame | None = None,
    crosswalk: DataFrame | None = None, od_shares: bool = False,
) -> DataFrame:
    """Static assignment of mapped demand. Returns section flows; with ``out_path``, also stores section,
    station, transfer and line flows, the unassigned demand with reasons and, optionally, OD section shares."""
    if out_path is None:
        return FL.section_flows(FL.ride_step_flows(demand, model.profile))
    # Several tables are written from the same demand: read and map it once for the whole job.
    demand = demand.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        FL.section_flows(FL.ride_step_flows(demand, model.profile)).write.mode("overwrite").parquet(f"{out_path}/section_flows")
        FL.station_flows(demand, model.profile).write.mode("overwrite").parquet(f"{out_path}/station_flows")
        FL.transfer_flows(demand, model.profile).write.mode("overwrite").parquet(f"{out_path}/transfer_flows")
        FL.line_flows(demand, model.routes).write.mode("overwrite").parquet(f"{out_path}/line_flows")
        if raw_demand is not None and crosswalk is not None:
            unassigned(raw_demand, crosswalk, model.routes).write.mode("overwrite").parquet(f"{out_path}/unassigned")
        if od_shares:
            FL.od_section_shares(demand, model.profile).write.mode("overwrite").parquet(f"{out_path}/od_section_shares")
    finally:
        demand.unpersist()
    return demand.sparkSession.read.parquet(f"{out_path}/section_flows")


# Jobs taking (spark, data_dir).


def _costs(spark, data_dir, dwell=False) -> DataFrame:
    net = load_network(spark, data_dir)
    return A.route_costs(pruned_routes(spark, data_dir), net.edges, dwell)


def route_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _costs(spark, data_dir).select(*ROUTE, "cost_min", "min_cost_min")


def apply_surcharges(spark: SparkSession, data_dir: str) -> DataFrame:
    costed = A.apply_surcharges(_costs(spark, data_dir), read_table(spark, data_dir, "surcharges"))
    return costed.select(*ROUTE, "cost_min")


def generalized_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    net = load_network(spark, data_dir)
    trimmed = R.trim_routes(raw_routes(spark, data_dir), net.edges)
    return A.generalized_costs(trimmed, net.edges).select(*ROUTE, "gen_cost", "divisor")


def logit_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.demand_shares(mapped_demand(spark, data_dir), static_model(spark, data_dir).routes)


def logit_shares_absolute(spark: SparkSession, data_dir: str, theta: float = 3.0) -> DataFrame:
    shares = A.logit_route_shares(_costs(spark, data_dir), theta, relative=False)
    return A.demand_shares(mapped_demand(spark, data_dir), shares)


def timed_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    model = static_model(spark, data_dir)
    return A.timed_steps(A.demand_shares(mapped_demand(spark, data_dir), model.routes), model.profile)


def timed_steps_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    model = static_model(spark, data_dir)
    return A.timed_steps_arrival(A.demand_shares(mapped_demand(spark, data_dir), model.routes), model.profile)


def crowd_per_start(starts: DataFrame, prof: DataFrame, edge_costs: DataFrame, minutes: int = 15) -> DataFrame:
    """Crowding cost of each route for each distinct (pair, entry time): the sum of its ride edges' costs in the
    buckets where they are booked."""
    p = prof.where(~F.col("is_transfer")).select(*ROUTE, "section_id", "mid_off")
    t = starts.select(*PAIR, "in_time").distinct().join(bounded_broadcast(p), PAIR)
    t = t.withColumn("bucket_start", FL._bucketed(t, "mid_off", minutes))
    return (
        t.join(edge_costs, ["bucket_start", "section_id"], "left")
        .groupBy(*ROUTE, "in_time")
        .agg(F.sum(F.coalesce("crowd", F.lit(0.0))).alias("crowd_cost"))
    )


def crowding_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    net = load_network(spark, data_dir)
    model = static_model(spark, data_dir)
    demand = mapped_demand(spark, data_dir)
    flows = FL.section_flows(FL.ride_step_flows(demand, model.profile))
    costs = A.crowding_edge_costs(flows, net.frequency, net.capacity)
    crowd = crowd_per_start(demand, model.profile, costs)
    return A.demand_shares(demand, model.routes).join(crowd, ROUTE + ["in_time"]).select(
        "id", "origin", "dest", "in_time", "rank", "crowd_cost"
    )


def assign_incremental_demand(
    demand: DataFrame, model: StaticModel, frequency: DataFrame, capacity: DataFrame, params: Params = DEFAULT,
    minutes: int = 15, prior: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Crowding-aware assignment in ``params.rounds`` equal slices. Round r recosts every route of every start
    with the crowding of the section flows loaded in earlier rounds (cost_min + crowd), splits 1/rounds of the
    passengers by the logit with the pair's static least cost as divisor, and loads them. Returns the summed
    section flows and the per-(start, route) weights (fraction of the start's passengers on the route).

    One row per start and route is stored, with the buckets and sections that it rides in a list. A round looks up only
    the sections that are crowded, and sums the lists map-side; nothing of the size of all rides is sorted or shuffled.
    Demand summed by ``entry_classes`` keeps the starts from growing with it. ``prior`` section flows (for example of
    earlier micro-batches) add to the crowding but not to the result."""
    spark = demand.sparkSession
    width, start = minutes * 60, [*PAIR, "in_time"]
    rides = model.profile.where(~F.col("is_transfer"))
    sections = rides.select("section_id", "src", "dst").distinct()
    listed = rides.groupBy(*ROUTE).agg(F.collect_list(F.struct("section_id", "mid_off")).alias("rides"))
    routes = model.routes.select(*ROUTE, "cost_min", "min_cost_min", F.col("share").alias("open_share")).join(listed, ROUTE)
    bucket = lambda ride: F.floor((F.unix_seconds("in_time") + ride["mid_off"]) / width).cast("int")
    booked = F.transform("rides", lambda ride: F.struct(bucket(ride).alias("bucket"), ride["section_id"].alias("section_id")))
    by_route = A.pair_demand(demand).join(bounded_broadcast(routes), PAIR).withColumn("booked", booked).drop("rides")
    by_route = stored(spark, by_route, "starts_by_route")

    total, slices = None, []
    for _ in range(params.rounds):
        basis = [x.select(*FLOW_COLUMNS) for x in (prior, total) if x is not None]
        if not basis:  # no crowding yet: the static shares hold
            shares = by_route.withColumn("share", F.col("open_share"))
        else:
            flows = basis[0] if len(basis) == 1 else A.section_totals(basis[0].unionByName(basis[1]), minutes)
            crowded = A.crowding_edge_costs(flows, frequency, capacity, params, minutes).where("crowd > 0").select(
                F.floor(F.unix_seconds("bucket_start") / width).cast("int").alias("bucket"), "section_id", "crowd"
            )
            met = by_route.select(*ROUTE, "in_time", F.inline("booked")).join(bounded_broadcast(crowded), ["bucket", "section_id"])
            met = met.groupBy(*ROUTE, "in_time").agg(F.sum("crowd").alias("crowd"))
            cost = F.col("cost_min") + F.coalesce("crowd", F.lit(0.0))
            costed = by_route.join(met, [*ROUTE, "in_time"], "left").withColumn("x", -params.theta * cost / F.col("min_cost_min"))
            pair = Window.partitionBy(*start)
            costed = costed.withColumn("e", F.exp(F.col("x") - F.max("x").over(pair)))
            shares = costed.withColumn("share", F.col("e") / F.sum("e").over(pair))
        load = shares.select(F.inline("booked"), (F.col("share") * F.col("passengers") / params.rounds).alias("flow"))
        loaded = load.groupBy("bucket", "section_id").agg(F.sum("flow").alias("flow")).join(bounded_broadcast(sections), "section_id")
        loaded = loaded.withColumn("bucket_start", F.timestamp_seconds(F.col("bucket").cast("long") * width)).select("bucket_start", "section_id", "src", "dst", "flow")
        total = A.section_totals(loaded if total is None else loaded.unionByName(total.drop("bucket_end")), minutes)
        total = stored(spark, total, "loaded_flows")
        slices.append(shares.select(*ROUTE, "in_time", (F.col("share") / params.rounds).alias("weight")))
    weights = reduce(DataFrame.unionByName, slices).groupBy(*ROUTE, "in_time").agg(F.sum("weight").alias("weight"))
    return total.select(*FLOW_COLUMNS), stored(spark, weights, "route_weights")


def incremental_demand_view(demand: DataFrame, weights: DataFrame) -> DataFrame:
    """Demand restated per (start, route) with its loaded passengers, so that route-level flow tables can be
    computed with a profile whose shares are all 1."""
    return A.pair_demand(demand).join(weights, PAIR + ["in_time"]).select(
        *PAIR, "rank", "in_time", (F.col("passengers") * F.col("weight")).alias("passengers")
    )


def route_level_flows(per_route: DataFrame, model: StaticModel) -> dict[str, DataFrame]:
    """Station, transfer and line flows of demand that is given per route."""
    unit = model.profile.withColumn("share", F.lit(1.0))
    return {
        "station_flows": FL.station_flows(per_route, unit, on=ROUTE),
        "transfer_flows": FL.transfer_flows(per_route, unit, on=ROUTE),
        "line_flows": FL.line_flows(per_route, model.routes.withColumn("share", F.lit(1.0)), on=ROUTE),
    }


def assign_static(spark: SparkSession, data_dir: str, surcharges: bool = False, od_shares: bool = False) -> DataFrame:
    """Whole static assignment. ``od_shares`` also stores what each demand row adds to each section, the job's largest table."""
    prepare(spark)
    net = load_network(spark, data_dir)
    model = static_model(spark, data_dir, surcharges=surcharges)
    raw = read_table(spark, data_dir, "od_demand")
    return assign_static_demand(
        N.map_demand(raw, net.crosswalk), model, run_dir(spark, "assign_static"), raw, net.crosswalk, od_shares
    )


def assign_static_weekly(spark: SparkSession, data_dir: str, period: str = "24_3_1") -> DataFrame:
    prepare(spark)
    net = load_network(spark, data_dir)
    raw = demand_period(read_table(spark, data_dir, "od_demand"), period)
    return assign_static_demand(
        N.map_demand(raw, net.crosswalk), static_model(spark, data_dir), run_dir(spark, "assign_weekly"), raw,
        net.crosswalk,
    )


def assign_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    net = load_network(spark, data_dir)
    model = static_model(spark, data_dir)
    raw = read_table(spark, data_dir, "od_demand")
    demand = stored(spark, A.entry_classes(N.map_demand(raw, net.crosswalk), model.profile), "entry_classes")
    flows, weights = assign_incremental_demand(demand, model, net.frequency, net.capacity)
    out = run_dir(spark, "assign_incremental")
    flows.write.mode("overwrite").parquet(f"{out}/section_flows")
    for name, table in route_level_flows(incremental_demand_view(demand, weights), model).items():
        table.write.mode("overwrite").parquet(f"{out}/{name}")
    unassigned(raw, net.crosswalk, model.routes).write.mode("overwrite").parquet(f"{out}/unassigned")
    return spark.read.parquet(f"{out}/section_flows")


def simple_route_shares(raw: DataFrame, edges: DataFrame, generalized: bool = False, params: Params = DEFAULT) -> DataFrame:
    """Searched routes trimmed of end transfers, with the shares of a logit with a fixed theta on ride-plus-penalty minutes,
    or on the generalized cost with its own divisor. A pair within one interchange may ride nothing; its divisor then
    counts as 1."""
    trimmed = R.trim_routes(raw, edges)
    if generalized:
        costed = A.generalized_costs(trimmed, edges).withColumn("cost_min", F.col("gen_cost"))
        return A.logit_route_shares(costed.withColumn("divisor", F.greatest("divisor", F.lit(1.0))), params.simple_theta, divisor="divisor")
    return A.logit_route_shares(A.route_costs(trimmed, edges, False, params), params.simple_theta)


def simple_model(spark: SparkSession, data_dir: str, generalized: bool = False, params: Params = DEFAULT) -> StaticModel:
    """Older assignment model: K routes trimmed of end transfers, without legality check or pruning."""
    edges = load_network(spark, data_dir, params).edges
    key = (data_dir, "simple", params, generalized)
    routes = _once(spark, key + ("routes",), lambda: simple_route_shares(raw_routes(spark, data_dir, params), edges, generalized, params))
    prof = _once(spark, key + ("profile",), lambda: A.profile(routes, params))
    return StaticModel(routes, prof)


def assign_simple(spark: SparkSession, data_dir: str, generalized: bool = False) -> DataFrame:
    prepare(spark)
    net = load_network(spark, data_dir)
    model = simple_model(spark, data_dir, generalized)
    raw = read_table(spark, data_dir, "od_demand")
    # Three tables are written from the same demand: read and map it once for the whole job.
    demand = stored(spark, N.map_demand(raw, net.crosswalk), "mapped_demand")
    out = run_dir(spark, "assign_simple")
    # In order of time, each task sums few buckets, and few sums are moved; the id parts demand that enters all at once.
    by_time = demand.repartitionByRange("in_time", "id")
    flows = A.section_flows_of(by_time, model.profile, timing="arrival")
    flows.write.mode("overwrite").parquet(f"{out}/section_flows")
    FL.line_flows(demand, model.routes).write.mode("overwrite").parquet(f"{out}/line_flows")
    FL.od_section_shares(demand, model.profile, min_flow=0.001, timing="arrival").write.mode("overwrite").parquet(f"{out}/od_section_shares")
    unassigned(raw, net.crosswalk, model.routes).write.mode("overwrite").parquet(f"{out}/unassigned")
    return spark.read.parquet(f"{out}/section_flows").select(*FLOW_COLUMNS)


def unassigned_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    net = load_network(spark, data_dir)
    return unassigned(read_table(spark, data_dir, "od_demand"), net.crosswalk, pruned_routes(spark, data_dir))


def _static(spark, data_dir, dwell=False):
    return mapped_demand(spark, data_dir), static_model(spark, data_dir, dwell=dwell)


def section_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    demand, model = _static(spark, data_dir)
    return FL.section_flows(FL.ride_step_flows(demand, model.profile))


def station_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    demand, model = _static(spark, data_dir)
    return FL.station_flows(demand, model.profile)


def transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    demand, model = _static(spark, data_dir)
    return FL.transfer_flows(demand, model.profile)


def rebucket_transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.rebucket_transfer_flows(transfer_flows(spark, data_dir), 30)


def transfer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    demand, model = _static(spark, data_dir)
    return FL.transfer_totals(demand, model.profile)


def line_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    demand, model = _static(spark, data_dir)
    return FL.line_flows(demand, model.routes)


def line_section_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    demand, model = _static(spark, data_dir)
    return FL.line_section_flows(FL.ride_step_flows(demand, model.profile))


def od_section_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    demand, model = _static(spark, data_dir)
    return FL.od_section_shares(demand, model.profile)


def overload_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.overload_sources(od_section_shares(spark, data_dir), read_table(spark, data_dir, "overload_list"))


def _corridors(spark, data_dir):
    return N.corridor_sections(read_table(spark, data_dir, "corridors"), read_table(spark, data_dir, "track_sections"))


def corridor_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    demand, model = _static(spark, data_dir, dwell=True)
    return FL.corridor_flows(demand, model.profile, _corridors(spark, data_dir))


def _route_ids(spark, data_dir) -> DataFrame:
    return catalogued_routes(spark, data_dir).select(*PAIR, F.col("prior_rank").alias("rank"), "route_id")


def corridor_bypass(spark: SparkSession, data_dir: str) -> DataFrame:
    demand, model = _static(spark, data_dir, dwell=True)
    return FL.corridor_bypass(demand, model.profile, _corridors(spark, data_dir), _route_ids(spark, data_dir))


def corridor_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole attribution job: corridor flows returned, bypass flows stored beside them."""
    demand, model = _static(spark, data_dir, dwell=True)
    corridors = _corridors(spark, data_dir)
    out = run_dir(spark, "corridor_attribution")
    FL.corridor_flows(demand, model.profile, corridors).write.mode("overwrite").parquet(f"{out}/corridor_flows")
    FL.corridor_bypass(demand, model.profile, corridors, _route_ids(spark, data_dir)).write.mode("overwrite").parquet(
        f"{out}/corridor_bypass"
    )
    return spark.read.parquet(f"{out}/corridor_flows")


def section_load(spark: SparkSession, data_dir: str) -> DataFrame:
    net = load_network(spark, data_dir)
    return FL.section_load(section_flows(spark, data_dir), net.frequency, net.capacity)


def station_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.station_load(station_flows(spark, data_dir))


def disruption_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Section flows without and with the listed surcharges, side by side."""
    demand = mapped_demand(spark, data_dir)
    base = FL.section_flows(FL.ride_step_flows(demand, static_model(spark, data_dir).profile))
    hit = FL.section_flows(FL.ride_step_flows(demand, static_model(spark, data_dir, surcharges=True).profile))
    keys = ["bucket_start", "bucket_end", "section_id"]
    j = base.select(*keys, F.col("flow").alias("base_flow")).join(
        hit.select(*keys, F.col("flow").alias("disrupted_flow")), keys, "full_outer"
    )
    return j.select(
        *keys,
        F.coalesce("base_flow", F.lit(0.0)).alias("base_flow"),
        F.coalesce("disrupted_flow", F.lit(0.0)).alias("disrupted_flow"),
        (F.coalesce("disrupted_flow", F.lit(0.0)) - F.coalesce("base_flow", F.lit(0.0))).alias("delta"),
    )


def trips_as_demand(trips_df: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Each trip as one passenger from its entry platform to its exit platform at its entry time; trips at
    unmapped gates or between platforms of one station drop."""
    return T.station_trips(trips_df, crosswalk).select(
        F.lit(0).cast("bigint").alias("id"), "origin", "dest", "in_time", F.lit(1.0).alias("passengers")
    )


def taps_to_section_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: raw taps to trips (stored) to section flows (stored)."""
    net = load_network(spark, data_dir)
    out = run_dir(spark, "taps_to_section_flows")
    trip_table(spark, data_dir).write.mode("overwrite").parquet(f"{out}/trips")
    demand = trips_as_demand(spark.read.parquet(f"{out}/trips"), net.crosswalk)
    flows = FL.section_flows(FL.ride_step_flows(demand, static_model(spark, data_dir).profile))
    flows.write.mode("overwrite").parquet(f"{out}/section_flows")
    return spark.read.parquet(f"{out}/section_flows")
