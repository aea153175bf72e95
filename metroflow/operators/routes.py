"""Route tables: search, clean-up, pruning, numbering and legs.

Routes are ``(origin, dest, rank, nodes array<int>, cost_s bigint, transfers int)``. Edge-level work uses a
``steps`` array of edge structs in travel order, built by ``with_steps``; all clean-up rules are array expressions,
evaluated JVM-side per route.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metroflow.functions.broadcast import bounded_broadcast
from metroflow.operators.route_search import k_cheapest_routes

ROUTE_COLUMNS = ["origin", "dest", "rank", "nodes", "cost_s", "transfers"]
WITH_STEPS = ROUTE_COLUMNS + ["steps"]
STEP_FIELDS = ["src", "dst", "section_id", "line", "direction", "is_transfer", "run_s", "cost_s", "timed"]


def k_routes(edges: DataFrame, k: int = 3, pairs: DataFrame | None = None) -> DataFrame:
    """Up to K cheapest loopless routes per connected pair, ranked from 0 by (cost_s, nodes)."""
    return k_cheapest_routes(edges, k, pairs)


def k_routes_adaptive(edges: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """As ``k_routes`` with K = 1 + transfers on the pair's cheapest route."""
    return k_cheapest_routes(edges, 1, pairs, adaptive=True)


def shortest_routes(edges: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Cheapest route, least node list on ties, from every station to every station it reaches."""
    return k_cheapest_routes(edges, 1, pairs).select(
        "origin", "dest", "cost_s", (F.size("nodes") - 1).alias("hops"), "nodes"
    )


def with_steps(routes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``steps``: the route's edges in travel order, as structs with ``step`` and the edge columns, unless
    the routes carry them already. The edge table is a network dimension and is broadcast."""
    if "steps" in routes.columns:
        return routes
    e = bounded_broadcast(edges.select(*STEP_FIELDS))
    hops = routes.select(
        "origin", "dest", "rank",
        F.posexplode_outer(
            F.expr("transform(slice(nodes, 1, size(nodes) - 1), (x, i) -> named_struct('src', x, 'dst', nodes[i + 1]))")
        ).alias("step", "hop"),
    ).select("origin", "dest", "rank", "step", "hop.src", "hop.dst")
    steps = (
        hops.join(e, ["src", "dst"], "left")
        .groupBy("origin", "dest", "rank")
        .agg(
            F.array_sort(
                F.collect_list(F.when(F.col("step").isNotNull(), F.struct("step", *STEP_FIELDS)))
            ).alias("steps")
        )
    )
    return routes.join(steps, ["origin", "dest", "rank"])


def _nodes_of(steps: str) -> F.Column:
    return F.expr(f"concat(array({steps}[0].src), transform({steps}, s -> s.dst))")


def legal_routes(routes: DataFrame, edges: DataFrame, refund_leading: bool = True) -> DataFrame:
    """Drop leading transfers; reject a route with no ride or with two transfers in a row; drop one trailing
    transfer. Each dropped edge takes its cost off; with ``refund_leading=False`` dropped leading transfers keep
    their penalty in the cost (the older costing). Routes of a pair that become identical merge, and ranks
    renumber from 0 by (cost_s, nodes)."""
    r = with_steps(routes, edges).withColumn(
        "first_ride", F.expr("array_position(transform(steps, s -> s.is_transfer), false)")
    )
    r = r.where(F.col("first_ride") > 0).withColumn(
        "rest", F.expr("slice(steps, first_ride, size(steps) - first_ride + 1)")
    )
    double = F.expr(
        "exists(zip_with(slice(rest, 1, size(rest) - 1), slice(rest, 2, size(rest) - 1),"
        " (a, b) -> a.is_transfer AND b.is_transfer), x -> x)"
    )
    r = r.where(~double).withColumn(
        "kept",
        F.expr("IF(element_at(rest, -1).is_transfer, slice(rest, 1, size(rest) - 1), rest)"),
    )
    r = r.select(
        "origin",
        "dest",
        _nodes_of("kept").alias("nodes"),
        (
            F.expr("aggregate(kept, 0L, (acc, s) -> acc + s.cost_s)")
            + (F.lit(0) if refund_leading else F.expr("aggregate(slice(steps, 1, first_ride - 1), 0L, (acc, s) -> acc + s.cost_s)"))
        ).alias("cost_s"),
        F.expr("size(filter(kept, s -> s.is_transfer))").alias("transfers"),
        F.expr("transform(kept, (s, i) -> struct(i AS step, s.src AS src, s.dst AS dst, s.section_id AS section_id,"
               " s.line AS line, s.direction AS direction, s.is_transfer AS is_transfer, s.run_s AS run_s,"
               " s.cost_s AS cost_s, s.timed AS timed))").alias("steps"),
    )
    # Routes that became identical merge: same pair and nodes means the same edges.
    merged = r.groupBy("origin", "dest", "nodes").agg(
        F.first("cost_s").alias("cost_s"), F.first("transfers").alias("transfers"), F.first("steps").alias("steps")
    )
    return _rank(merged).select(*WITH_STEPS)


def _rank(routes: DataFrame) -> DataFrame:
    w = Window.partitionBy("origin", "dest").orderBy("cost_s", "nodes")
    return routes.withColumn("rank", (F.row_number().over(w) - 1).cast("int"))


def trim_routes(routes: DataFrame, edges: DataFrame) -> DataFrame:
    """Older clean-up: strip every leading and trailing transfer, keep cost and rank, reject nothing. A route
    with no ride keeps only its last node."""
    r = with_steps(routes, edges).withColumn("flags", F.expr("transform(steps, s -> s.is_transfer)"))
    r = r.withColumn("first_ride", F.expr("array_position(flags, false)")).withColumn(
        "last_ride", F.expr("size(flags) - array_position(reverse(flags), false) + 1")
    )
    kept = F.expr("slice(steps, first_ride, last_ride - first_ride + 1)")
    renumbered = F.expr(
        "transform(slice(steps, first_ride, last_ride - first_ride + 1), (s, i) -> struct(i AS step, s.src AS src,"
        " s.dst AS dst, s.section_id AS section_id, s.line AS line, s.direction AS direction,"
        " s.is_transfer AS is_transfer, s.run_s AS run_s, s.cost_s AS cost_s, s.timed AS timed))"
    )
    return r.select(
        "origin",
        "dest",
        "rank",
        F.when(F.col("first_ride") > 0, _nodes_of("slice(steps, first_ride, last_ride - first_ride + 1)"))
        .otherwise(F.array(F.element_at("nodes", -1)))
        .alias("nodes"),
        "cost_s",
        F.when(F.col("first_ride") > 0, F.size(F.filter(kept, lambda s: s["is_transfer"])))
        .otherwise(F.lit(0))
        .cast("int")
        .alias("transfers"),
        F.when(F.col("first_ride") > 0, renumbered).otherwise(F.slice("steps", 1, 0)).alias("steps"),
    )


def prune_routes(routes: DataFrame, factor: float = 1.5, slack_s: int = 1800, extra: int = 2) -> DataFrame:
    """Keep routes within ``(1 + factor) * cmin``, ``cmin + slack_s`` and ``tmin + extra`` transfers, where the
    two minima are taken independently per pair."""
    pair = Window.partitionBy("origin", "dest")
    keep = [c for c in routes.columns]
    return (
        routes.withColumn("cmin", F.min("cost_s").over(pair))
        .withColumn("tmin", F.min("transfers").over(pair))
        .where(
            (F.col("cost_s") <= (1 + factor) * F.col("cmin"))
            & (F.col("cost_s") <= F.col("cmin") + slack_s)
            & (F.col("transfers") <= F.col("tmin") + extra)
        )
        .select(*keep)
    )


def route_id(origin: F.Column, dest: F.Column, rank: F.Column) -> F.Column:
    return F.concat((origin + 1000).cast("string"), (dest + 1000).cast("string"), rank.cast("string"))


def route_catalog(routes: DataFrame, edges: DataFrame) -> DataFrame:
    """Numbered routes: rank from 0 by (cost_s, nodes), a route id from both ends and the rank, the distinct
    lines ridden in travel order, and an ``a->b->c`` path. Also keeps the working columns ``prior_rank`` (the
    input rank), ``nodes`` and ``steps`` for later joins."""
    r = with_steps(routes, edges).withColumnRenamed("rank", "prior_rank")
    w = Window.partitionBy("origin", "dest").orderBy("cost_s", "nodes")
    r = r.withColumn("rank", (F.row_number().over(w) - 1).cast("int"))
    return r.select(
        "origin",
        "dest",
        "rank",
        route_id(F.col("origin"), F.col("dest"), F.col("rank")).alias("route_id"),
        "cost_s",
        "transfers",
        F.expr("array_distinct(transform(filter(steps, s -> NOT s.is_transfer), s -> s.line))").alias("lines"),
        F.array_join(F.transform("nodes", lambda x: x.cast("string")), "->").alias("path"),
        "prior_rank",
        "nodes",
        "steps",
    )


def route_legs(catalogued: DataFrame) -> DataFrame:
    """Maximal runs of consecutive ride edges of each catalogued route, numbered from 0 along the route."""
    s = catalogued.select("route_id", F.explode("steps").alias("s")).select("route_id", "s.*")
    w = Window.partitionBy("route_id").orderBy("step")
    starts = F.when(
        ~F.col("is_transfer") & F.coalesce(F.lag("is_transfer").over(w), F.lit(True)), 1
    ).otherwise(0)
    legs = s.withColumn("leg", (F.sum(starts).over(w) - 1).cast("int")).where(~F.col("is_transfer"))
    return legs.groupBy("route_id", "leg").agg(
        F.min_by("src", "step").alias("board"),
        F.max_by("dst", "step").alias("alight"),
        F.min_by("line", "step").alias("line"),
        F.sum("cost_s").cast("bigint").alias("ride_s"),
    )
