"""Broadcasting with a checked size.

Dimension tables here (gates, stations, sections, edges, route profiles, train counts) are sized by the rail
network, not by traffic, but a broadcast is only safe with a proven bound: the rows of each plan are counted
once per session, and a table whose rows take more than the limit joins by shuffle instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 64_000_000

_COUNTS: dict = {}


def bounded_broadcast(df: DataFrame, limit: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast when its rows, by the usual size of their columns, take at most ``limit`` bytes;
    otherwise ``df`` unchanged."""
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash())
    if key not in _COUNTS:
        _COUNTS[key] = df.count()
    return F.broadcast(df) if _COUNTS[key] * df._jdf.schema().defaultSize() <= limit else df
