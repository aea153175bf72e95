"""Trip pairing on hand-built taps: the worked cases, odd rows, and random taps (one very busy card included)
against a brute-force pairing written in plain Python."""

import datetime as dt
import random

from pyspark.sql import functions as F

from metroflow.operators import trips as T

SCHEMA = "ticket_id string, ticket_type string, ts timestamp, code int, gate_id string"


def taps(spark, rows):
    return spark.createDataFrame(
        [(t, ty, dt.datetime.fromisoformat(ts), c, g) for t, ty, ts, c, g in rows], SCHEMA
    )


def _text(v):
    return "<null>" if v is None else str(v)


def as_tuples(df):
    return sorted(
        tuple(_text(v) for v in (r.ticket_id, r.ticket_type, r.in_gate, r.in_time, r.out_gate, r.out_time))
        for r in df.collect()
    )


def test_worked_cases(spark):
    rows = [
        ("c1", "01", "2024-03-04 08:00:00", 21, "101"),
        ("c1", "01", "2024-03-04 08:10:00", 21, "102"),
        ("c1", "01", "2024-03-04 08:30:00", 22, "103"),
        ("c1", "01", "2024-03-04 09:00:00", 22, "104"),
        ("c2", "01", "2024-03-04 07:00:00", 21, "101"),
        ("c2", "01", "2024-03-04 07:00:00", 22, "105"),  # exit at the entry's instant
        ("c3", "01", "2024-03-04 23:50:00", 21, "101"),
        ("c3", "01", "2024-03-05 00:10:00", 22, "106"),  # exit after midnight
    ]
    df = taps(spark, rows)
    assert as_tuples(T.pair_next_exit(df)) == [
        ("c1", "01", "101", "2024-03-04 08:00:00", "103", "2024-03-04 08:30:00"),
        ("c1", "01", "102", "2024-03-04 08:10:00", "103", "2024-03-04 08:30:00"),
    ]
    seq = sorted((r.in_gate, r.out_gate, r.seq) for r in T.pair_by_sequence(df).where("ticket_id = 'c1'").collect())
    assert seq == [("101", "103", 1), ("102", "104", 2)]


def test_odd_rows(spark):
    rows = [
        ("c1", "01", "2024-03-04 08:00:00", 21, None),  # null entry gate is a value of its own
        ("c1", "01", "2024-03-04 08:00:00", 21, None),  # exact repeat gives one trip
        ("c1", None, "2024-03-04 08:00:00", 21, None),  # another ticket type is another trip
        ("c1", "01", "2024-03-04 08:20:00", 22, "109"),
        ("c1", "01", "2024-03-04 08:20:00", 22, "108"),  # tie at the exit instant: smallest gate wins
        ("c1", "01", "2024-03-04 08:20:00", 22, None),
    ]
    got = as_tuples(T.pair_next_exit(taps(spark, rows)))
    assert got == sorted([
        ("c1", "01", "<null>", "2024-03-04 08:00:00", "108", "2024-03-04 08:20:00"),
        ("c1", "<null>", "<null>", "2024-03-04 08:00:00", "108", "2024-03-04 08:20:00"),
    ])


def brute_force(rows):
    """Each distinct entry with the earliest strictly later exit of the ticket on the same date, smallest gate on
    ties (a missing gate after every gate)."""
    entries = {(t, ty, g, ts) for t, ty, ts, c, g in rows if c == 21}
    exits = [(t, ts, g) for t, ty, ts, c, g in rows if c == 22]
    out = []
    for t, ty, g, ts in entries:
        later = [(xts, (xg is None, xg or ""), xg) for xt, xts, xg in exits if xt == t and xts > ts and xts[:10] == ts[:10]]
        if later:
            xts, _, xg = min(later)
            out.append((t, ty, g, ts, xg, xts))
    return out


def test_random_taps_with_a_busy_card_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    base = dt.datetime(2024, 3, 4, 5, 0, 0)
    for i in range(3000):
        ticket = "busy" if rng.random() < 0.35 else f"c{rng.randrange(200)}"
        when = base + dt.timedelta(seconds=rng.randrange(0, 3 * 86400))
        rows.append((ticket, rng.choice(["01", "02", None]), when.isoformat(sep=" "), rng.choice([21, 22]),
                     rng.choice(["101", "102", "103", None])))
    rows += rows[:50]  # exact repeats
    got = as_tuples(T.pair_next_exit(taps(spark, rows)))
    want = sorted(tuple(_text(v) for v in x) for x in brute_force(rows))
    assert got == want
    # The same with the busy card's days cut into quarter hours, and with every day cut.
    for least in (100, 1):
        busy = T.busy_card_days(taps(spark, rows), 1.0, least)
        assert as_tuples(T.pair_next_exit(taps(spark, rows), busy=busy)) == want
    assert T.pair_next_exit(taps(spark, rows)).where(F.col("ticket_id") == "busy").count() > 100


def test_a_busy_card_spreads_over_tasks(spark):
    # One card with a tap every second of a day, made up for the test: entries, and an exit in each odd hour.
    rows = spark.range(86400).selectExpr(
        "'busy' as ticket_id", "'01' as ticket_type", "timestamp_seconds(1709510400 + id) as ts",
        "if(id % 7200 = 3600, 22, 21) as code", "'101' as gate_id",
    )
    busy = T.busy_card_days(rows.sample(0.1, seed=1), 0.1, 1000)
    sliced, _ = T._slice_busy_cards(rows.selectExpr("*", "if(code = 21, 0, 1) as kind", "to_date(ts) as day"), [], busy)
    assert sliced.groupBy("slice").count().where("slice is not null and count = 900").count() == 96
    trips = T.pair_next_exit(rows, busy=busy)
    waits = trips.selectExpr("unix_timestamp(out_time) - unix_timestamp(in_time) as wait").selectExpr("count(*)", "min(wait)", "max(wait)").first()
    assert tuple(waits) == (11 * 7200 + 3600 - 11, 1, 7199)


def test_pairs_by_sequence_match_brute_force_in_one_pass(spark):
    # Made-up taps: few times and gates, so that many tie; a busy card; missing tickets, types, gates and times.
    rng = random.Random(11)
    rows = []
    for _ in range(2000):
        ticket = rng.choice(["busy", "busy", None, *[f"c{i}" for i in range(60)]])
        when = None if rng.random() < 0.02 else dt.datetime(2024, 3, rng.choice([4, 5]), rng.randrange(5, 24), rng.choice([0, 30]))
        rows.append((ticket, rng.choice(["01", "02", None]), when, rng.choice([21, 21, 22, 22, 53, None]), rng.choice(["101", "102", None])))
    rows += rows[:50]  # exact repeats
    numbered = {21: {}, 22: {}}
    for t, ty, ts, c, g in sorted(rows, key=lambda r: (str(r[2]), r[4] is None, r[4] or "", r[1] is None, r[1] or "")):
        if c in numbered and t is not None and ts is not None:
            numbered[c].setdefault((t, ts.date()), []).append((ty, g, ts))
    want = []
    for (t, day), entries in numbered[21].items():
        for n, ((ty, g, ts), (_, xg, xts)) in enumerate(zip(entries, numbered[22].get((t, day), [])), 1):
            want.append((t, ty, g, ts, xg, xts, n))
    trips = T.pair_by_sequence(spark.createDataFrame(rows, SCHEMA))
    text = lambda found: sorted(tuple(_text(v) for v in x) for x in found)
    assert text(trips.collect()) == text(want)
    assert trips.columns == [*T.TRIP_COLUMNS, "seq"] and dict(trips.dtypes)["seq"] == "int"
    assert trips._jdf.queryExecution().sparkPlan().toString().count("Scan ExistingRDD") == 1
