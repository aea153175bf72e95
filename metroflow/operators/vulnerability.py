"""What the loss of each single section does to travel times.

Only sections on the cheapest routes to a station matter to it. Stations are spread over tasks as destinations; for each, one
search gives a tree of cheapest routes, and each section of the tree is removed in turn and the search repeated. Every task
holds the edge list, which is as small as the network.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EFFECT_SCHEMA = "src int, dst int, origin_name string, dest_name string, before_s long, after_s long"


def _closure_search(edges: list, names: dict[int, str]):
    """The grouped search function. It travels to Python workers by value and needs no package installed there."""
    into: dict = {}
    for k, (src, dst, cost, _) in enumerate(edges):
        into.setdefault(dst, []).append((src, cost, k))

    def costs(targets: list[int], without: int = -1) -> tuple[dict, dict]:
        """Least cost from every platform to the nearest target, and the edge that each takes first."""
        least, first = dict.fromkeys(targets, 0), {}
        heap = [(0, t) for t in targets]
        while heap:
            cost, place = heapq.heappop(heap)
            if cost > least[place]:
                continue
            for src, more, k in into.get(place, ()):
                if k != without and cost + more < least.get(src, cost + more + 1):
                    least[src], first[src] = cost + more, k
                    heapq.heappush(heap, (cost + more, src))
        return least, first

    def by_name(least: dict) -> dict:
        found: dict = {}
        for place, cost in least.items():
            if place in names:
                found[names[place]] = min(cost, found.get(names[place], cost))
        return found

    def search(group: pd.DataFrame) -> pd.DataFrame:
        dest = group["station_name"].iloc[0]
        targets = [int(x) for x in group["station_id"]]
        least, first = costs(targets)
        open_costs, out = by_name(least), []
        for k in set(first.values()):
            if edges[k][3]:
                continue  # transfers stay
            closed = by_name(costs(targets, k)[0])
            out += [(*edges[k][:2], origin, dest, cost, closed.get(origin)) for origin, cost in open_costs.items() if closed.get(origin) != cost]
        frame = pd.DataFrame(out, columns=["src", "dst", "origin_name", "dest_name", "before_s", "after_s"])
        return frame.astype({"before_s": "Int64", "after_s": "Int64"})

    return search


def closure_effects(edges: DataFrame, stations: DataFrame) -> DataFrame:
    """For each ride edge, the pairs of station names whose least cost changes if it alone closes; ``after_s`` is null if no
    path is left."""
    links = [(r.src, r.dst, r.cost_s, r.is_transfer) for r in edges.select("src", "dst", "cost_s", "is_transfer").collect()]
    platforms = stations.select("station_id", "station_name").distinct()
    names = {r.station_id: r.station_name for r in platforms.collect()}
    tasks = 4 * edges.sparkSession.sparkContext.defaultParallelism
    return platforms.repartition(tasks, "station_name").groupBy("station_name").applyInPandas(_closure_search(links, names), EFFECT_SCHEMA)


def section_criticality(demand: DataFrame, edges: DataFrame, stations: DataFrame) -> DataFrame:
    """Per ride edge, the demanded pairs and passengers that its closure cuts off, and the passengers it delays, with the
    minutes it costs them all together."""
    name = lambda end: stations.select(F.col("station_id").alias(end), F.col("station_name").alias(f"{end}_name")).distinct()
    pairs = demand.groupBy("origin", "dest").agg(F.sum("passengers").alias("passengers")).join(name("origin"), "origin").join(name("dest"), "dest")
    hit = closure_effects(edges, stations).join(pairs, ["origin_name", "dest_name"])
    cut, riders = F.col("after_s").isNull(), F.col("passengers")
    late = riders * (F.col("after_s") - F.col("before_s")) / 60
    sums = hit.groupBy("src", "dst").agg(
        F.count_if(cut).alias("pairs_cut"), F.sum(F.when(cut, riders).otherwise(0.0)).alias("passengers_cut"),
        F.sum(F.when(cut, 0.0).otherwise(riders)).alias("passengers_delayed"), F.sum(F.when(cut, 0.0).otherwise(late)).alias("extra_passenger_min"),
    )
    rides = edges.where(~F.col("is_transfer")).select("section_id", "src", "dst")
    return rides.join(sums, ["src", "dst"], "left").na.fill(0).select("section_id", "src", "dst", *sums.columns[2:])
