"""Jobs compared row for row (as multisets) with reference SQL run by DuckDB over the same parquet tables."""

import pytest

import compare
from metroflow.plans import network, network_sql, trips, trips_sql

NETWORK_SQL = {
    "passenger_sections": network_sql.PASSENGER_SECTIONS_SQL,
    "transfer_links": network_sql.TRANSFER_LINKS_SQL,
    "gate_crosswalk": network_sql.GATE_CROSSWALK_SQL,
    "map_demand": network_sql.MAPPED_DEMAND_SQL,
    "train_runs": network_sql.TRAIN_RUNS_SQL,
    "section_run_times": network_sql.SECTION_RUN_TIMES_SQL,
    "section_capacity": network_sql.SECTION_CAPACITY_SQL,
    "train_frequency": network_sql.TRAIN_FREQUENCY_SQL,
    "network_edges": network_sql.NETWORK_EDGES_SQL,
    "corridor_sections": network_sql.CORRIDOR_SECTIONS_SQL,
}

CASES = [(trips, name, getattr(trips_sql, const)) for name, const in trips.REFERENCE_SQL.items()] + [
    (network, name, sql) for name, sql in NETWORK_SQL.items()
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, scale, module, name, sql):
    folder = compare.data_dir(scale)
    compare.assert_same(getattr(module, name)(spark, folder), compare.duck(folder), sql)
