"""Routes after some of the network has closed, without searching all pairs again.

Closing an edge changes only the pairs that have a route over it: the K cheapest routes of any other pair are still there and
still the cheapest. An index from edges to the pairs that ride them gives the pairs to search anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroflow.operators.routes import k_routes

PAIR = ["origin", "dest"]


def edge_index(routes: DataFrame) -> DataFrame:
    """Pairs by the ride edges (``src``, ``dst``) that their routes use. ``routes`` carry ``steps``."""
    steps = routes.select(*PAIR, F.explode("steps").alias("s")).where(~F.col("s.is_transfer"))
    return steps.select("s.src", "s.dst", *PAIR).distinct()


def listed_edges(edges: DataFrame, listed: DataFrame) -> DataFrame:
    """Ride edges whose ends, as decimal text, a row of ``listed`` names as ``from_id`` and ``to_id``."""
    named = (F.col("src").cast("string") == F.col("from_id")) & (F.col("dst").cast("string") == F.col("to_id"))
    return edges.where(~F.col("is_transfer")).join(listed, named, "left_semi").select("src", "dst")


def affected_pairs(routes: DataFrame, closed: DataFrame) -> DataFrame:
    """Pairs with a route over a closed edge."""
    return edge_index(routes).join(closed, ["src", "dst"], "left_semi").select(*PAIR).distinct()


def reroute(edges: DataFrame, closed: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
    """Up to K cheapest routes of ``pairs`` that use no closed ride edge; transfers stay open."""
    shut = closed.select("src", "dst", F.lit(False).alias("is_transfer"))
    return k_routes(edges.join(shut, ["src", "dst", "is_transfer"], "left_anti"), k, pairs)


def repair_routes(routes: DataFrame, edges: DataFrame, closed: DataFrame, k: int) -> DataFrame:
    """The route table ``routes`` as a search of all its pairs without the closed edges would give it."""
    pairs = affected_pairs(routes, closed)
    return routes.join(pairs, PAIR, "left_anti").unionByName(reroute(edges, closed, pairs, k))
