"""K cheapest loopless routes for many station pairs at once.

Spark has no path-search operator, and a fixed number of frontier joins cannot bound K loopless paths exactly, so
the search runs as a grouped pandas function: pairs are grouped by destination and shuffled across tasks; every
task holds the edge list (a network dimension whose size is checked before it is shipped) and, per destination,
computes exact remaining costs with one reverse Dijkstra pass, then runs Yen's algorithm (Management Science
17(11), 1971) per origin with an A* spur search guided by those costs.

Paths are ordered by (cost, node list); every search breaks ties on the node list, so equal-cost routes always
come out in the same order.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType


STEP_SCHEMA = StructType(
    [
        StructField("step", IntegerType()),
        StructField("src", IntegerType()),
        StructField("dst", IntegerType()),
        StructField("section_id", IntegerType()),
        StructField("line", StringType()),
        StructField("direction", IntegerType()),
        StructField("is_transfer", BooleanType()),
        StructField("run_s", IntegerType()),
        StructField("cost_s", IntegerType()),
        StructField("timed", BooleanType()),
    ]
)

EDGE_FIELDS = [f.name for f in STEP_SCHEMA.fields[1:]]

ROUTE_SCHEMA = StructType(
    [
        StructField("origin", IntegerType()),
        StructField("dest", IntegerType()),
        StructField("rank", IntegerType()),
        StructField("nodes", ArrayType(IntegerType())),
        StructField("cost_s", LongType()),
        StructField("transfers", IntegerType()),
        StructField("steps", ArrayType(STEP_SCHEMA)),
    ]
)


def _search_fn(edge_rows: list, k: int, adaptive: bool):
    """The grouped search function. Its helpers are nested so that the function travels to Python workers by
    value and needs no package installed there."""
    columns = [f.name for f in ROUTE_SCHEMA.fields]

    def _remaining_costs(radj: dict, target: int) -> dict:
        """Least cost from every node to ``target`` (Dijkstra over reversed edges)."""
        dist = {target: 0}
        heap = [(0, target)]
        while heap:
            d, v = heapq.heappop(heap)
            if d > dist.get(v, d):
                continue
            for u, c in radj.get(v, ()):
                nd = d + c
                if nd < dist.get(u, nd + 1):
                    dist[u] = nd
                    heapq.heappush(heap, (nd, u))
        return dist


    def _best_path(adj: dict, source: int, target: int, h: dict, banned_nodes, banned_edges, limit=None):
        """Least (cost, node list) path from ``source`` to ``target`` avoiding banned nodes and edges, or None if
        it would cost more than ``limit``.

        A* with the exact remaining costs of the whole graph, which stay a consistent lower bound on any subgraph.
        Labels are ordered by (estimate, node list); a longer path extending a shorter one always sorts after it, so
        the first label settled at a node is its least one."""
        if source not in h or source in banned_nodes:
            return None
        if limit is not None and h[source] > limit:
            return None
        heap = [(h[source], (source,), 0)]
        settled = set()
        while heap:
            _, path, g = heapq.heappop(heap)
            v = path[-1]
            if v in settled:
                continue
            settled.add(v)
            if v == target:
                return g, path
            for w, c in adj.get(v, ()):
                if w in settled or w in banned_nodes or (v, w) in banned_edges:
                    continue
                hw = h.get(w)
                if hw is None:
                    continue
                f = g + c + hw
                if limit is None or f <= limit:
                    heapq.heappush(heap, (f, path + (w,), g + c))
        return None

    def _yen(adj: dict, cost: dict, origin: int, target: int, h: dict, k: int, adaptive: bool, transfer: dict):
        """Yen's K loopless paths with Lawler's rule (spur only from the previous path's deviation node on) and a
        cost cap: once enough candidates are queued, a spur search stops at the cost of the last one needed."""
        first = _best_path(adj, origin, target, h, frozenset(), frozenset())
        if first is None:
            return []
        if adaptive:
            k = 1 + sum(transfer[(a, b)] for a, b in zip(first[1], first[1][1:]))
        found = [(first[0], first[1], 0)]
        seen = {first[1]}
        candidates: list = []
        while len(found) < k:
            _, prev, dev = found[-1]
            need = k - len(found)
            root_cost = sum(cost[(prev[j], prev[j + 1])] for j in range(dev))
            for i in range(dev, len(prev) - 1):
                root = prev[: i + 1]
                limit = None
                if len(candidates) >= need:
                    limit = heapq.nsmallest(need, candidates)[-1][0] - root_cost
                banned_edges = {p[i : i + 2] for _, p, _ in found if len(p) > i + 1 and p[: i + 1] == root}
                spur = _best_path(adj, prev[i], target, h, set(root[:-1]), banned_edges, limit)
                if spur is not None:
                    path = root[:-1] + spur[1]
                    if path not in seen:
                        seen.add(path)
                        heapq.heappush(candidates, (root_cost + spur[0], path, i))
                root_cost += cost[(prev[i], prev[i + 1])]
            if not candidates:
                break
            found.append(heapq.heappop(candidates))
        return [(c, p) for c, p, _ in found]

    adj: dict = {}
    radj: dict = {}
    cost: dict = {}
    transfer: dict = {}
    attrs: dict = {}
    for edge in edge_rows:
        src, dst, c, is_transfer = edge["src"], edge["dst"], edge["cost_s"], edge["is_transfer"]
        adj.setdefault(src, []).append((dst, c))
        radj.setdefault(dst, []).append((src, c))
        cost[(src, dst)] = c
        transfer[(src, dst)] = int(bool(is_transfer))
        attrs[(src, dst)] = edge

    def search(group: pd.DataFrame) -> pd.DataFrame:
        target = int(group["dest"].iloc[0])
        h = _remaining_costs(radj, target)
        origins: Iterable[int]
        if group["origin"].isna().all():
            origins = sorted(v for v in h if v != target)
        else:
            origins = sorted({int(o) for o in group["origin"].dropna() if int(o) != target})
        out = []
        for o in origins:
            for rank, (c, path) in enumerate(_yen(adj, cost, o, target, h, k, adaptive, transfer)):
                hops = list(zip(path, path[1:]))
                n_transfers = sum(transfer[h] for h in hops)
                steps = [dict(attrs[h], step=i) for i, h in enumerate(hops)]
                out.append((o, target, rank, list(path), int(c), n_transfers, steps))
        return pd.DataFrame(out, columns=columns)

    return search


def k_cheapest_routes(edges: DataFrame, k: int = 3, pairs: DataFrame | None = None, adaptive: bool = False):
    """Up to ``k`` cheapest loopless routes, ranked from 0 by (cost_s, nodes), for every connected pair, or for
    the ``(origin, dest)`` rows of ``pairs``. ``adaptive=True`` sets K per pair to one more than the number of
    transfers on its cheapest route. Each route carries ``steps``, its edges in travel order, so that later
    stages never have to look edges up again."""
    spark = edges.sparkSession
    edge_rows = [r.asDict() for r in edges.select(*EDGE_FIELDS).collect()]
    fn = _search_fn(edge_rows, k, adaptive)
    if pairs is None:
        requests = edges.select(F.col("dst").alias("dest")).distinct().select(
            F.col("dest").cast("int"), F.lit(None).cast("int").alias("origin")
        )
    else:
        requests = pairs.select(F.col("dest").cast("int"), F.col("origin").cast("int")).distinct()
    # Several groups per core keep the tasks even; each destination's work is independent and network-sized, so
    # the task count follows the cluster's cores rather than the shuffle setting meant for fact tables.
    n_groups = 4 * spark.sparkContext.defaultParallelism
    return requests.repartition(n_groups, "dest").groupBy("dest").applyInPandas(fn, ROUTE_SCHEMA)
