"""Network and route-table jobs over one data folder.

The network and its route tables depend only on the fixed network tables and the parameters, so they are built
once per session, state of the tables and parameter set and kept as checkpointed tables in the shared checkpoint folder;
every assignment job reuses them instead of searching again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflow.operators import network as N
from metroflow.operators import routes as R
from metroflow.params import DEFAULT, Params
from metroflow.session import exists, prepare, run_dir, stored
from metroflow.sources.tables import read_table

_BUILT: dict = {}


NETWORK_TABLES = ["stations", "gates", "track_sections", "timetable", "rolling_stock", "surcharges"]


def _tables_as_of(spark: SparkSession, data_dir: str) -> tuple:
    """When each network table was last changed, and its size; null for tables that are not there."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    store = path(data_dir).getFileSystem(spark._jsc.hadoopConfiguration())
    places = [path(f"{data_dir.rstrip('/')}/{t}.parquet") for t in NETWORK_TABLES]
    found = [store.getFileStatus(p) if store.exists(p) else None for p in places]
    return tuple(f and (f.getModificationTime(), f.getLen()) for f in found)


def _once(spark: SparkSession, key: tuple, build):
    """Materialise ``build()`` once per application and key as a reliable checkpoint (lineage cut, survives
    executor loss). The key begins with the data folder; after a change to its network tables, it is built anew."""
    full = (spark.sparkContext.applicationId, _tables_as_of(spark, key[0])) + key
    if full not in _BUILT:
        prepare(spark)
        _BUILT[full] = build().checkpoint(eager=True)
    return _BUILT[full]


@dataclass(frozen=True)
class Network:
    stations: DataFrame
    gates: DataFrame
    sections: DataFrame
    runs: DataFrame
    run_times: DataFrame
    links: DataFrame
    crosswalk: DataFrame
    edges: DataFrame  # with the extra ``timed`` column
    frequency: DataFrame
    capacity: DataFrame


def load_network(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> Network:
    prepare(spark)
    stations = read_table(spark, data_dir, "stations")
    gates = read_table(spark, data_dir, "gates")
    sections = read_table(spark, data_dir, "track_sections")
    runs = _once(spark, (data_dir, "runs"), lambda: N.train_runs(read_table(spark, data_dir, "timetable")))
    run_times = N.section_run_times(runs)
    links = N.transfer_links(stations)
    edges = _once(spark, (data_dir, "edges", params), lambda: N.network_edges(sections, run_times, links, params))
    return Network(
        stations=stations,
        gates=gates,
        sections=sections,
        runs=runs,
        run_times=run_times,
        links=links,
        crosswalk=N.gate_crosswalk(gates, stations),
        edges=edges,
        frequency=N.train_frequency(runs, params.bucket_minutes),
        capacity=N.section_capacity(sections, read_table(spark, data_dir, "rolling_stock")),
    )


def raw_routes(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> DataFrame:
    net = load_network(spark, data_dir, params)
    return _once(spark, (data_dir, "k_routes", params), lambda: R.k_routes(net.edges, params.k))


def pruned_routes(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Searched, legalised and pruned routes: the route set every assignment uses."""
    net = load_network(spark, data_dir, params)

    def build():
        legal = R.legal_routes(raw_routes(spark, data_dir, params), net.edges)
        return R.prune_routes(legal, params.prune_factor, params.prune_slack_s, params.prune_extra_transfers)

    return _once(spark, (data_dir, "pruned", params), build)


def catalogued_routes(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> DataFrame:
    net = load_network(spark, data_dir, params)
    return _once(
        spark,
        (data_dir, "catalog", params),
        lambda: R.route_catalog(pruned_routes(spark, data_dir, params), net.edges),
    )


CATALOG_COLUMNS = ["origin", "dest", "rank", "route_id", "cost_s", "transfers", "lines", "path"]


# Jobs taking (spark, data_dir).


def passenger_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return N.passenger_sections(read_table(spark, data_dir, "track_sections"))


def transfer_links(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return N.transfer_links(read_table(spark, data_dir, "stations"))


def gate_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_network(spark, data_dir).crosswalk


def map_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    net = load_network(spark, data_dir)
    return N.map_demand(read_table(spark, data_dir, "od_demand"), net.crosswalk)


def train_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_network(spark, data_dir).runs


def section_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_network(spark, data_dir).run_times


def section_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_network(spark, data_dir).capacity


def train_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_network(spark, data_dir).frequency


def network_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_network(spark, data_dir).edges.select(*N.EDGE_COLUMNS)


def corridor_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return N.corridor_sections(read_table(spark, data_dir, "corridors"), read_table(spark, data_dir, "track_sections"))


def shortest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first of each pair's searched routes is its shortest."""
    first = raw_routes(spark, data_dir).where("rank = 0")
    return first.select("origin", "dest", "cost_s", (F.size("nodes") - 1).alias("hops"), "nodes")


def k_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_routes(spark, data_dir).select(*R.ROUTE_COLUMNS)


def k_routes_adaptive(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.k_routes_adaptive(load_network(spark, data_dir).edges).select(*R.ROUTE_COLUMNS)


def legal_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.legal_routes(raw_routes(spark, data_dir), load_network(spark, data_dir).edges).select(*R.ROUTE_COLUMNS)


def trim_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.trim_routes(raw_routes(spark, data_dir), load_network(spark, data_dir).edges).select(*R.ROUTE_COLUMNS)


def prune_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return pruned_routes(spark, data_dir).select(*R.ROUTE_COLUMNS)


def route_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogued_routes(spark, data_dir).select(*CATALOG_COLUMNS)


def route_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.route_legs(catalogued_routes(spark, data_dir))


def build_route_table(
    stations: DataFrame, sections: DataFrame, timetable: DataFrame, out_path: str, params: Params = DEFAULT
) -> DataFrame:
    """Whole route job: network tables to stored edges, section run times (with rate) and the numbered route
    table. Each store overwrites, so a rebuild from the same inputs gives the same tables. Returns the stored
    route table."""
    spark = stations.sparkSession
    runs = N.train_runs(timetable)
    run_times = N.section_run_times(runs)
    run_times.write.mode("overwrite").parquet(f"{out_path}/section_run_times")
    run_times = spark.read.parquet(f"{out_path}/section_run_times")
    edges = N.network_edges(sections, run_times, N.transfer_links(stations), params)
    edges.write.mode("overwrite").parquet(f"{out_path}/network_edges")
    edges = spark.read.parquet(f"{out_path}/network_edges")
    found = R.k_routes(edges, params.k)
    found.write.mode("overwrite").parquet(f"{out_path}/k_routes")
    legal = R.legal_routes(spark.read.parquet(f"{out_path}/k_routes"), edges)
    kept = R.prune_routes(legal, params.prune_factor, params.prune_slack_s, params.prune_extra_transfers)
    R.route_catalog(kept, edges).select(*CATALOG_COLUMNS).write.mode("overwrite").parquet(f"{out_path}/routes")
    return spark.read.parquet(f"{out_path}/routes")


def extend_route_table(pairs: DataFrame, edges: DataFrame, path: str, params: Params = DEFAULT) -> DataFrame:
    """Add the routes of ``pairs`` to the route table stored at ``path``, and return those of ``pairs`` from it.

    Only pairs that the table has not seen are searched. One without a route is stored too, with a null rank, so that it is
    not searched again. The table belongs to one network and parameter set; after a change, start another."""
    spark = pairs.sparkSession
    pairs = stored(spark, pairs.select("origin", "dest").distinct(), "wanted_pairs")
    schema = "origin int, dest int, rank int, route_id string, cost_s bigint, transfers int, lines array<string>, path string"
    new = pairs
    if exists(spark, path):
        new = pairs.join(spark.read.schema(schema).parquet(path).select("origin", "dest").distinct(), ["origin", "dest"], "left_anti")
        new = stored(spark, new, "unseen_pairs")
    if not new.isEmpty():
        legal = R.legal_routes(R.k_routes(edges, params.k, new), edges)
        kept = R.prune_routes(legal, params.prune_factor, params.prune_slack_s, params.prune_extra_transfers)
        found = R.route_catalog(kept, edges).select(*CATALOG_COLUMNS)
        new.join(found, ["origin", "dest"], "left").write.mode("append").parquet(path)
    table = spark.read.schema(schema).parquet(path).where(F.col("rank").isNotNull())
    return table.join(pairs, ["origin", "dest"], "left_semi")


def route_table_for_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole route job for networks too large to route every pair: the stored table of the pairs that demand asks for."""
    edges = load_network(spark, data_dir).edges
    return extend_route_table(map_demand(spark, data_dir), edges, f"{run_dir(spark, 'route_table_for_demand')}/routes")


def route_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return build_route_table(
        read_table(spark, data_dir, "stations"),
        read_table(spark, data_dir, "track_sections"),
        read_table(spark, data_dir, "timetable"),
        run_dir(spark, "route_table"),
    )
