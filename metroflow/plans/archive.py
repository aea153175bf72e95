"""Flow tables kept for good, one table per kind and calendar year."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflow.operators import flows as FL
from metroflow.plans.assignment import mapped_demand, static_model, unassigned
from metroflow.plans.network import load_network
from metroflow.session import run_dir
from metroflow.sources.files import write_by_year
from metroflow.sources.tables import read_table


def _measures() -> dict[str, tuple[str, Column]]:
    """Place and flow of a row of each kind."""
    directions = [F.col(f"dir_{a}{b}") for a in (1, 2) for b in (1, 2)]
    return {
        "section": ("section_id", F.col("flow")),
        "station": ("station_id", F.col("total")),
        "transfer": ("station_id", reduce(Column.__add__, directions)),
    }


def archive_flows(flows: dict[str, DataFrame], path: str) -> DataFrame:
    """Store flow tables by kind, year and day, and return all stored tables as rows of place, bucket and flow.

    A bucket lies in the table of its own year. A run replaces the days that its flows fall on and keeps all others, so it
    should hold all demand that rides on these days."""
    spark = next(iter(flows.values())).sparkSession
    parts = []
    for kind, (place, flow) in _measures().items():
        write_by_year(flows[kind], f"{path}/{kind}", kind)
        rows = spark.read.parquet(f"{path}/{kind}").groupBy(
            F.col("table_name").cast("string"), F.col(place).alias("place_id"), "bucket_start", "bucket_end"
        )
        parts.append(rows.agg(F.sum(flow).alias("flow")))
    return reduce(DataFrame.unionByName, parts)


def yearly_flow_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole archive job: section, station and half-hour transfer flows of all stored demand in tables by year, and the
    demand that cannot be assigned beside them."""
    net, model = load_network(spark, data_dir), static_model(spark, data_dir)
    demand, out = mapped_demand(spark, data_dir), run_dir(spark, "yearly_flow_tables")
    flows = {
        "section": FL.section_flows(FL.ride_step_flows(demand, model.profile)),
        "station": FL.station_flows(demand, model.profile),
        "transfer": FL.rebucket_transfer_flows(FL.transfer_flows(demand, model.profile)),
    }
    unassigned(read_table(spark, data_dir, "od_demand"), net.crosswalk, model.routes).write.parquet(f"{out}/unassigned")
    return archive_flows(flows, out)
