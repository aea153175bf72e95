"""A small made-up network for exact checks.

Two lines with run seconds on the edges, the same both ways; left to right is direction 1. Stations 2 and 6
form one interchange, 4 and 8 another. A third line C (11-12-13) meets line B at 7 (as 12) and line A at 3 (as
13... via 14), so that some routes would need two transfers in a row.

    A:  1 -120- 2 -180- 3 -240- 4 -120- 5
                :               :
    B:          6 -120- 7 -120- 8 -180- 9
"""

from __future__ import annotations

from functools import lru_cache

from metroflow.operators import assign as A
from metroflow.operators import routes as R
from metroflow.plans.assignment import StaticModel

RIDES = [
    # (src, dst, section_id, line, run_s) for direction 1; direction 2 is added reversed.
    (1, 2, 12, "A", 120), (2, 3, 23, "A", 180), (3, 4, 34, "A", 240), (4, 5, 45, "A", 120),
    (6, 7, 67, "B", 120), (7, 8, 78, "B", 120), (8, 9, 89, "B", 180),
]
TRANSFERS = [(2, 6), (6, 2), (4, 8), (8, 4)]
LINE_OF = {1: "A", 2: "A", 3: "A", 4: "A", 5: "A", 6: "B", 7: "B", 8: "B", 9: "B"}


def edge_rows(rides=RIDES, transfers=TRANSFERS, line_of=LINE_OF):
    rows = []
    for src, dst, sec, line, run in rides:
        rows.append((src, dst, sec, line, 1, False, run, run, True))
        rows.append((dst, src, sec + 1000, line, 2, False, run, run, True))
    for src, dst in transfers:
        rows.append((src, dst, 0, line_of[dst], 0, True, 300, 1440, False))
    return rows


EDGE_SCHEMA = (
    "src int, dst int, section_id int, line string, direction int, is_transfer boolean, run_s int, cost_s int,"
    " timed boolean"
)


def edges(spark, rides=RIDES, transfers=TRANSFERS, line_of=LINE_OF):
    return spark.createDataFrame(edge_rows(rides, transfers, line_of), EDGE_SCHEMA)


def all_simple_paths(rows):
    """Every loopless path between every ordered pair, with its cost: exhaustive enumeration."""
    adj = {}
    cost = {}
    for src, dst, *_rest in rows:
        adj.setdefault(src, []).append(dst)
    for r in rows:
        cost[(r[0], r[1])] = r[7]
    out = {}

    def walk(path, c):
        v = path[-1]
        if len(path) > 1:
            out.setdefault((path[0], v), []).append((c, list(path)))
        for w in adj.get(v, ()):
            if w not in path:
                walk(path + [w], c + cost[(v, w)])

    for start in adj:
        walk([start], 0)
    for key in out:
        out[key].sort()
    return out


@lru_cache(maxsize=4)
def model(spark, dwell=False) -> StaticModel:
    """Routes with shares, and their profile, searched once for all tests."""
    e = edges(spark)
    pruned = R.prune_routes(R.legal_routes(R.k_routes(e, 3), e))
    shares = A.logit_route_shares(A.route_costs(pruned, e, dwell), 3.0).coalesce(1).checkpoint()
    return StaticModel(shares, A.profile(shares).coalesce(1).checkpoint())
