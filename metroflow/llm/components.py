"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroflow.session import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` for every id in ``links`` (columns ``a`` and ``b``); a component is its smallest id.

    Alternates two steps until the links form stars: each id's larger neighbours link to its smallest neighbour, then
    its smaller neighbours do. Both take the smallest neighbour by a partial aggregate, so a hub costs no more than
    its links. Every round's links are stored, which cuts the plan and survives lost executors."""
    spark = links.sparkSession
    # hi > lo throughout
    now = links.filter("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    now = stored(spark, now, "links")
    while not _are_stars(now):
        both = now.union(now.select("lo", "hi"))
        least = both.groupBy(F.col("hi").alias("of")).agg(F.min("lo").alias("low")).select("of", F.least("of", "low").alias("low"))
        large = both.join(least, both["hi"] == least["of"]).filter("lo > hi").select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
        low = large.groupBy(F.col("hi").alias("of")).agg(F.min("lo").alias("low"))
        small = large.join(low, large["hi"] == low["of"]).select(F.explode(F.array(F.struct(F.col("lo").alias("hi"), F.col("low").alias("lo")), F.struct("hi", F.col("low").alias("lo")))).alias("x")).select("x.*")
        now = stored(spark, small.filter("hi <> lo").distinct(), "links")
    return now.select(F.col("hi").alias("id"), F.col("lo").alias("component")).union(now.select("lo", "lo").distinct())


def _are_stars(links: DataFrame) -> bool:
    """Whether every id links to one smaller id at most, and none that does has larger ones."""
    ends = links.select("hi", F.lit(1).alias("up"), F.lit(0).alias("down")).union(links.select("lo", F.lit(0), F.lit(1)))
    return ends.groupBy("hi").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up + down > 1").isEmpty()
