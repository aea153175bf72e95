"""Medians and greatest rows of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def upper_median(rows: DataFrame, keys: list[str], value: str, n_rows: str = "n_rows") -> DataFrame:
    """Per group the number of its rows and the upper median of ``value``: of n ascending values the one at zero-based
    position ``n div 2``. Null values don't count.

    Equal values are counted before anything is sorted, so a group sorts its distinct values only, however many rows it has."""
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*keys)
    counts = counts.withColumn("_upto", F.sum("_n").over(group.orderBy(value))).withColumn(n_rows, F.sum("_n").over(group))
    return counts.where(F.col("_upto") > F.floor(F.col(n_rows) / 2)).groupBy(*keys, n_rows).agg(F.min(value).alias(value))


def greatest_rows(rows: DataFrame, keys: list[str], value: str, order: list[str], tolerance: float = 1e-9) -> DataFrame:
    """The row with the greatest ``value`` of each group. Values that differ from it by no more than the share ``tolerance``
    tie with it, as sums of the same numbers in another order do; the first by ``order`` wins. Rows with a null value don't
    take part."""
    most = rows.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.max(value).alias("_most"))
    near = rows.join(most, keys).where(F.col(value) >= F.col("_most") - F.abs("_most") * tolerance)
    rest = [c for c in rows.columns if c not in keys + order]
    return near.groupBy(*keys).agg(F.min(F.struct(*order, *rest)).alias("_row")).select(*keys, "_row.*").select(*rows.columns)
