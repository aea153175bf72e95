"""Jobs over all taps take whatever days the table holds; ranges are a choice of the caller."""

from metroflow.operators import assign, trips


def _taps(spark, *rows):
    names = "ticket_id string, ticket_type string, txn_date string, txn_time string, trans_code string, txn_station_id string"
    return spark.createDataFrame(list(rows), names)


def test_taps_of_any_month_make_trips(spark):
    taps = _taps(spark, ("a", "1", "20311205", "080000", "21", "5"), ("a", "1", "20311205", "083000", "22", "6"))
    assert [(r.in_gate, r.out_gate) for r in trips.pair_next_exit(trips.normalize_taps(taps)).collect()] == [("5", "6")]
    assert trips.normalize_taps(taps, "2031-12-06").isEmpty()
    assert trips.normalize_taps(taps, "2031-12-05", "2031-12-05").count() == 2


def test_unpaired_taps_name_their_reason(spark):
    taps = _taps(
        spark, ("a", "1", "20240305", "080000", "21", "5"), ("a", "1", "20240305", "080000", "21", "5"), ("a", "2", "20240305", "083000", "22", None),
        ("b", "1", "20240305", "080000", "21", "5"), ("c", "1", "20240305", "080000", "22", "5"), ("d", "1", "20240305", "9", "21", "5"), ("e", "1", "20240305", "080000", "53", "5"),
    )
    assert sorted((r.ticket_id, r.reason) for r in trips.unpaired_taps(taps).collect()) == [("b", "no_exit"), ("c", "no_entry"), ("d", "bad_time")]


def test_surcharge_moves_the_least_cost(spark):
    rows = [(1, 2, 0, 10.0, 10.0, [(1, 2, False)]), (1, 2, 1, 12.0, 10.0, [(1, 3, False), (3, 2, False)])]
    schema = "origin int, dest int, rank int, cost_min double, min_cost_min double, steps array<struct<src int, dst int, is_transfer boolean>>"
    extra = spark.createDataFrame([("1", "2", 10.0)], "from_id string, to_id string, extra_cost double")
    costed = assign.apply_surcharges(spark.createDataFrame(rows, schema), extra)
    assert sorted((r["rank"], r.cost_min, r.min_cost_min) for r in costed.collect()) == [(0, 20.0, 12.0), (1, 12.0, 12.0)]
