"""Studies of a whole network: what closures do, whether the model's journey times hold, and what fills the busiest trains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflow.functions.broadcast import bounded_broadcast
from metroflow.functions.ranks import greatest_rows, upper_median
from metroflow.operators import flows as FL
from metroflow.operators import route_repair as RR
from metroflow.operators import routes as R
from metroflow.operators import vulnerability
from metroflow.operators.trips import station_trips
from metroflow.params import DEFAULT, Params
from metroflow.plans.assignment import PAIR, ROUTE, mapped_demand, static_model
from metroflow.plans.network import load_network, pruned_routes, raw_routes
from metroflow.plans.trips import trips
from metroflow.session import run_dir, stored
from metroflow.sources.files import read_shares_csv, write_csv
from metroflow.sources.tables import read_table


def least_minutes(routes: DataFrame, name: str) -> DataFrame:
    return routes.groupBy(*PAIR).agg((F.min("cost_s") / 60.0).alias(name))


def compare_closure(
    demand: DataFrame, raw: DataFrame, pruned: DataFrame, edges: DataFrame, closed: DataFrame, params: Params = DEFAULT
) -> DataFrame:
    """Least route cost of every demanded pair with all edges open and without the ``closed`` ones.

    ``raw`` are the searched routes, ``pruned`` those that assignment uses. Only pairs with a raw route over a closed edge are
    searched again; all others keep their cost."""
    spark = demand.sparkSession
    pairs = stored(spark, demand.groupBy(*PAIR).agg(F.sum("passengers").alias("passengers")), "demanded_pairs")
    hit = RR.affected_pairs(raw, closed).join(pairs, PAIR, "left_semi")
    hit = stored(spark, hit, "affected_pairs")
    legal = R.legal_routes(RR.reroute(edges, closed, hit, params.k), edges)
    after = R.prune_routes(legal, params.prune_factor, params.prune_slack_s, params.prune_extra_transfers)
    found = (
        pairs.join(least_minutes(pruned, "open_min"), PAIR, "left")
        .join(hit.withColumn("hit", F.lit(True)), PAIR, "left")
        .join(least_minutes(after, "after_min"), PAIR, "left")
    )
    closed_min = F.when(F.col("hit"), F.col("after_min")).otherwise(F.col("open_min"))
    return found.select(
        *PAIR, "passengers", "open_min", closed_min.alias("closed_min"), (closed_min - F.col("open_min")).alias("extra_min")
    )


def closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole closure study: shut the sections that ``surcharges`` lists and show how much longer each demanded pair travels;
    a null ``closed_min`` means that it is cut off."""
    edges = load_network(spark, data_dir).edges
    closed = RR.listed_edges(edges, read_table(spark, data_dir, "surcharges"))
    return compare_closure(mapped_demand(spark, data_dir), raw_routes(spark, data_dir), pruned_routes(spark, data_dir), edges, closed)


def observed_times(trips_df: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Number of trips and median seconds from tap to tap, per pair of stations."""
    seconds = F.unix_seconds("out_time") - F.unix_seconds("in_time")
    return upper_median(station_trips(trips_df, crosswalk).select(*PAIR, seconds.alias("observed_s")), PAIR, "observed_s", "trips")


def compare_journey_times(trips_df: DataFrame, crosswalk: DataFrame, profile: DataFrame) -> DataFrame:
    """Observed median and modelled mean journey time of every pair that has both trips and routes. A pair's modelled time
    is the mean over its routes, weighted by their shares."""
    observed = observed_times(trips_df, crosswalk)
    routes = profile.select(*ROUTE, "share", "exit_off").distinct()
    modelled = routes.groupBy(*PAIR).agg((F.sum(F.col("share") * F.col("exit_off")) / F.sum("share")).alias("modelled_s"))
    return observed.join(modelled, PAIR).select(
        *PAIR, "trips", "observed_s", "modelled_s", (F.col("observed_s") / F.col("modelled_s")).alias("ratio")
    )


def journey_time_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole validation job: journey times seen at the gates beside those that assignment expects."""
    net = load_network(spark, data_dir)
    return compare_journey_times(trips(spark, data_dir), net.crosswalk, static_model(spark, data_dir).profile)


def time_gaps(pairs: DataFrame, first: float, last: float, steps: int) -> DataFrame:
    """Gap between observed and modelled journey times for thetas from ``first`` to ``last``: the root of the mean squared
    difference, each pair weighted by its trips. ``pairs`` have ``trips``, ``observed_s`` and ``routes``, each with its cost
    relative to the pair's best and its seconds."""
    tried = pairs.withColumn("theta", F.explode(F.transform(F.sequence(F.lit(0), F.lit(steps)), lambda k: first + k * (last - first) / steps)))
    weight = lambda r: F.exp(-F.col("theta") * (r["cost"] - 1))
    total = lambda term: F.aggregate("routes", F.lit(0.0), lambda a, r: a + term(r))
    modelled = total(lambda r: weight(r) * r["seconds"]) / total(weight)
    error = F.col("trips") * F.pow(F.col("observed_s") - modelled, F.lit(2))
    return tried.groupBy("theta").agg(F.sqrt(F.sum(error) / F.sum("trips")).alias("gap_s"), F.sum("trips").alias("trips"))


def fit_theta(pairs: DataFrame, default: float = 3.0, most: float = 20.0) -> DataFrame:
    """The theta from 0 to ``most`` with the smallest gap, beside the gap at ``default``; no row without pairs. A coarse pass
    over the whole range is followed by a fine one around its best value."""
    spark = pairs.sparkSession
    columns = "theta double, gap_s double, default_gap_s double, trips long"
    usual = time_gaps(pairs, default, default + 1, 1).where(F.col("theta") == default).collect()
    if not usual:
        return spark.createDataFrame([], columns)
    least = lambda rows: min(rows, key=lambda r: (r.gap_s, r.theta))
    best = least(usual + time_gaps(pairs, 0.0, most, 400).collect())
    found = least([best, *time_gaps(pairs, max(0.0, best.theta - most / 400), min(most, best.theta + most / 400), 100).collect()])
    return spark.createDataFrame([(found.theta, found.gap_s, usual[0].gap_s, found.trips)], columns)


def fit_route_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole calibration job: the theta of the route-choice logit whose journey times fit those seen at the gates best."""
    net, model = load_network(spark, data_dir), static_model(spark, data_dir)
    lasting = model.profile.select(*ROUTE, F.col("exit_off").cast("double").alias("seconds")).distinct()
    costed = model.routes.select(*ROUTE, (F.col("cost_min") / F.col("min_cost_min")).alias("cost")).join(lasting, ROUTE)
    routes = costed.groupBy(*PAIR).agg(F.collect_list(F.struct("cost", "seconds")).alias("routes"))
    return fit_theta(stored(spark, observed_times(trips(spark, data_dir), net.crosswalk).join(routes, PAIR), "timed_pairs"))


def section_criticality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole vulnerability study: every section closed in turn."""
    net = load_network(spark, data_dir)
    return vulnerability.section_criticality(mapped_demand(spark, data_dir), net.edges, net.stations)


def peak_sources(ride_flows: DataFrame, shares: DataFrame) -> DataFrame:
    """Each line's busiest section and bucket of every day, and the pairs whose passengers ride it then.

    ``ride_flows`` has the flow per bucket, section and line; ``shares`` what each demand row adds to a section and bucket."""
    flows = ride_flows.select(
        F.col("line").alias("line_name"), F.to_date("bucket_start").alias("day"), "bucket_start", "section_id", F.col("flow").alias("peak_flow")
    )
    peaks = greatest_rows(flows, ["line_name", "day"], "peak_flow", ["bucket_start", "section_id"])
    riders = shares.join(bounded_broadcast(peaks), ["section_id", "bucket_start"]).groupBy(*peaks.columns, *PAIR).agg(F.sum("share_flow").alias("flow"))
    return riders.select(
        "line_name", "day", "section_id", "bucket_start", "peak_flow", *PAIR, "flow", (F.col("flow") / F.col("peak_flow")).alias("part")
    )


def line_peak_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole peak-load job. The shares of all demand rows are stored as packed files, and the peaks are traced in these."""
    demand, profile = mapped_demand(spark, data_dir), static_model(spark, data_dir).profile
    folder = f"{run_dir(spark, 'line_peak_sources')}/shares"
    write_csv(FL.od_section_shares(demand, profile), folder, packed=True)
    flows = stored(spark, FL.ride_step_flows(demand, profile), "ride_flows")
    return peak_sources(flows, read_shares_csv(spark, folder))
