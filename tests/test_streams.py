"""Streaming jobs: decoding of broken messages, stream results equal to their batch definitions, and replays
that do not double count."""

import json
import os

import pytest
from pyspark.sql import functions as F

import compare
from metroflow.operators import flows as FL
from metroflow.operators import network as N
from metroflow.params import Params
from metroflow.plans import streams
from metroflow.plans.assignment import static_model
from metroflow.plans.network import load_network
from metroflow.sources.tables import read_table
from metroflow.streaming import feed
from metroflow.streaming import live as L


def _messages(spark, rows):
    return spark.createDataFrame(rows, feed.MESSAGE_SCHEMA)


def _tap(ticket, ts, event, gate):
    return json.dumps({"ticketId": ticket, "transTime": ts, "transEvent": event, "transCode": gate})


def test_decode_drops_broken_messages_and_elements(spark):
    # Made-up messages for the test, including broken ones.
    good = json.dumps({"afcList": [_tap("t1", "2024-03-04 08:00:00", "21", "101"), "{not json", _tap("t1", "bad", "22", "102"),
                                    _tap("t1", "2024-03-04 08:20:00", "22", "109")]})
    rows = [
        ("afc_taps", 0, 0, None, "101", good),
        ("afc_taps", 0, 1, None, None, None),
        ("afc_taps", 0, 2, None, None, '{"afcList": '),
        ("afc_taps", 0, 3, None, None, '{"other": []}'),
        ("afc_taps", 0, 4, None, None, '{"afcList": []}'),
        ("od_demand", 0, 0, None, None, json.dumps({"odList": [json.dumps({"outId": "109", "oWithOutD": {"inId": "101", "passengers": 100.0, "inTime": "2024-03-04 08:05:00"}}),
                                                               json.dumps({"outId": "109"})]})),
    ]
    taps = feed.decode_taps(_messages(spark, rows)).orderBy("pos").collect()
    assert [(r.msg_offset, r.pos, r.ticket_id, r.code, r.gate_id) for r in taps] == [(0, 0, "t1", 21, "101"), (0, 3, "t1", 22, "109")]
    dem = feed.decode_demand(_messages(spark, rows)).collect()
    assert [(r.origin_gate, r.dest_gate, r.passengers, str(r.in_time)) for r in dem] == [("101", "109", 100.0, "2024-03-04 08:05:00")]


def test_decoding_parses_each_element_once(spark):
    # Made-up messages for the test: repeated, cut short, of other types, and null.
    tap = _tap("t1", "2024-03-04 08:00:00", "21", "101")
    lists = [[tap, tap, tap[:-1], None, "", "7", "[]", f"[{tap}]", json.dumps({"ticketId": None}), _tap(5, "2024-03-04 08:00:00", 22, {"a": 1})],
             [None], [{"ticketId": "t2"}], []]
    rows = [("afc_taps", 0, n, None, None, json.dumps({"afcList": x})) for n, x in enumerate(lists)] + [("afc_taps", 0, 9, None, None, "[]"), (None, 0, 10, None, None, None)]
    taps = feed.decode_taps(_messages(spark, rows))
    found = [(r.msg_offset, r.pos, r.ticket_id, r.code, r.gate_id) for r in taps.orderBy("msg_offset", "pos").collect()]
    assert found == [(0, 0, "t1", 21, "101"), (0, 1, "t1", 21, "101"), (0, 9, "5", 22, '{"a":1}')]
    # One parse for the list and one for its elements, whatever is asked of the taps.
    plan = taps.where("code = 21")._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("from_json") == 2


def _stage_feed(spark, folder, root):
    read_table(spark, folder, "feed_messages").write.parquet(f"{root}/feed")
    # Made-up far-future trips that move the watermarks past every real event.
    flush = json.dumps({"afcList": [_tap("flush", "2098-01-01 08:00:00", "21", "0"), _tap("flush", "2098-01-01 08:10:00", "22", "0"),
                                    _tap("flush", "2099-01-01 08:00:00", "21", "0"), _tap("flush", "2099-01-01 08:10:00", "22", "0")]})
    _messages(spark, [("afc_taps", 99, 0, None, None, flush)]).write.mode("append").parquet(f"{root}/feed")
    return f"{root}/feed"


def test_pair_stream_equals_batch_pairing(spark, scratch):
    folder = compare.data_dir("sf0.01")
    root = os.path.join(scratch, "pair_stream")
    src = _stage_feed(spark, folder, root)
    got = streams.run_pair_stream(spark, src, None, f"{root}/out").where("ticket_id != 'flush'")
    taps = feed.decode_taps(read_table(spark, folder, "feed_messages"))
    want = L.pair_batch(taps, 360)
    assert got.count() > 0
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))
    # Restarting from the checkpoint with no new input writes nothing twice.
    again = streams.run_pair_stream(spark, src, None, f"{root}/out").where("ticket_id != 'flush'")
    assert again.count() == got.count()


def test_od_windows_equal_batch_counts(spark, scratch):
    folder = compare.data_dir("sf0.01")
    root = os.path.join(scratch, "od_stream")
    src = _stage_feed(spark, folder, root)
    got = streams.run_od_matrix_stream(spark, src, None, f"{root}/out").where("window_start < '2098-01-01'")
    trips = L.pair_batch(feed.decode_taps(read_table(spark, folder, "feed_messages")), 360)
    want = trips.groupBy("in_gate", "out_gate", L.floor_bucket(F.col("in_time"))).count()
    assert got.count() == want.count()
    assert got.agg(F.sum("trips")).first()[0] == trips.count()


def test_assign_stream_equals_batch_and_replay_is_idempotent(spark, scratch):
    folder = compare.data_dir("sf0.01")
    net = load_network(spark, folder)
    model = static_model(spark, folder)
    root = os.path.join(scratch, "assign_stream")
    streams.run_assign_stream(spark, folder, "feed_messages.parquet", root, model, net.crosswalk)
    got = streams.stream_section_flows(spark, root)
    decoded = feed.decode_demand(read_table(spark, folder, "feed_messages"))
    checked = streams._mapped_stream_demand(decoded, net.crosswalk).where("reason IS NULL")
    demand = checked.select("id", "origin", "dest", F.col("ts").alias("in_time"), "passengers")
    want = {(r.section_id, str(r.bucket_start)): r.flow for r in FL.section_flows(FL.ride_step_flows(demand, model.profile)).collect()}
    have = {(r.section_id, str(r.bucket_start)): r.flow for r in got.collect()}
    assert have == pytest.approx(want)
    # Replaying batch 0 overwrites its own deltas.
    writer = L.idempotent_batch_writer(streams.assign_stream_outputs(model), root, streams.assign_stream_checks(model, net.crosswalk))
    writer(decoded, 0)
    replayed = {(r.section_id, str(r.bucket_start)): r.flow for r in streams.stream_section_flows(spark, root).collect()}
    assert replayed == pytest.approx(want)
    (notice,) = feed.read_messages(spark, f"{root}/{streams.NOTICES}").collect()
    assert json.loads(notice.value) == {"startTime": str(demand.agg(F.min("in_time")).first()[0])}


def test_backfill_runs_each_request_once(spark, scratch):
    folder = compare.data_dir("sf0.01")
    root = os.path.join(scratch, "backfill")
    spark.createDataFrame([(1, "2024-03-04", "2024-03-05"), (2, "2024-03-05", "2024-03-05")],
                          "request_id bigint, start_day string, end_day string").write.json(f"{root}/requests")

    def run():
        stream = spark.readStream.schema("request_id bigint, start_day string, end_day string").json(f"{root}/requests")
        return streams.run_backfill(spark, stream, read_table(spark, folder, "fare_taps"), f"{root}/out")

    first = run()
    counts = {r.request_id: r["count"] for r in first.groupBy("request_id").count().collect()}
    day5 = first.where("request_id = 1 AND day = DATE '2024-03-05'").count()
    assert counts[2] == day5  # overlapping requests repeat the trips of their common day
    assert run().count() == first.count()


def test_topic_relay_round_trip(spark, scratch):
    from metroflow.operators import trips as T
    from metroflow.plans import trips

    folder = compare.data_dir("sf0.01")
    od = T.od_matrix(trips.trips(spark, folder), 15)
    relayed = streams.run_topic_relay(od, os.path.join(scratch, "relay"))
    parsed = relayed.select(F.from_json("value", od.schema, {"timestampFormat": "yyyy-MM-dd HH:mm:ss"}).alias("r")).select("r.*")
    assert relayed.count() == od.count()
    assert parsed.exceptAll(od).isEmpty() and od.exceptAll(parsed).isEmpty()


def test_appends_to_a_topic_share_no_offset(spark, scratch):
    folder = os.path.join(scratch, "appended")
    rows = spark.createDataFrame([("a", None), ("b", 2), ("c", 3)], "gate string, trips int")
    for _ in range(2):
        feed.write_topic(feed.as_messages(rows, "results"), folder)
    written = spark.read.parquet(folder)
    assert written.count() == written.select("msg_offset").distinct().count() == 6
    assert written.filter("value = '{\"gate\":\"a\",\"trips\":null}'").count() == 2


def test_relay_goes_on_where_it_stopped(spark, scratch, monkeypatch):
    source, root = os.path.join(scratch, "relay_in"), os.path.join(scratch, "relay_out")
    # Made-up messages for the test, including broken ones.
    first = [("a", 0, 0, None, "k", '{"broken'), ("a", 0, 1, None, None, None), ("b", 0, 0, None, "键", " 中\n\t\"文 ")]
    second = [("a", 0, 2, None, "k", '{"broken'), ("b", 1, 0, None, "", "")]
    _messages(spark, first).write.parquet(source)
    found = lambda: sorted(map(repr, streams.run_relay(spark, source, None, root).collect()))
    expected = lambda rows: sorted(repr(r) for r in _messages(spark, rows).select("msg_key", "value").collect())
    assert found() == found() == expected(first)
    _messages(spark, second).write.mode("append").parquet(source)
    publish = feed.write_topic_batch

    def stops_after_sending(*args):
        publish(*args)
        raise RuntimeError("stopped before the batch was noted")

    monkeypatch.setattr(feed, "write_topic_batch", stops_after_sending)
    with pytest.raises(Exception):
        streams.run_relay(spark, source, None, root)
    monkeypatch.setattr(feed, "write_topic_batch", publish)
    assert found() == expected(first + second)
    sent = feed.read_messages(spark, f"{root}/relay")
    assert sent.count() == sent.select("msg_partition", "msg_offset").distinct().count() == 5


def test_live_crowding_carries_over_within_a_day(spark, scratch):
    import small_network as small
    from types import SimpleNamespace

    from metroflow.plans.assignment import assign_incremental_demand

    model = small.model(spark)
    net = SimpleNamespace(
        crosswalk=spark.createDataFrame([("1", 1), ("9", 9)], "gate_id string, station_id int"),
        frequency=spark.createDataFrame([(6, 7, 32, 1)], "src int, dst int, bucket int, trains bigint"),
        capacity=spark.createDataFrame([(67, 6, 7, "B", 10, 100)], "section_id int, src int, dst int, line_name string, seats int, max_capacity int"),
    )
    root = os.path.join(scratch, "live_crowding")
    process = streams.incremental_batches(model, net, root, Params(rounds=2))

    def batch(*rows):
        schema = "msg_partition int, msg_offset long, pos int, origin_gate string, dest_gate string, in_time string, passengers double"
        return spark.createDataFrame([(0, k, 0, "1", "9", *r) for k, r in enumerate(rows)], schema).withColumn("in_time", F.col("in_time").cast("timestamp"))

    first, same_day, next_day = (batch((f"2024-01-0{d} 08:0{m}:00", 900.0)) for d, m in ((1, 0), (1, 1), (2, 0)))
    assert streams.stream_section_flows(spark, root).count() == 0
    process(batch(), 0)  # nothing has come yet
    assert streams.stream_section_flows(spark, root).count() == 0
    for k, b in enumerate((first, same_day, next_day), 1):
        process(b, k)
    process(same_day, 2)  # runs again after a stop
    flow = lambda df: {str(r.bucket_start): r.flow for r in df.where("section_id = 67").collect()}
    by_batch = [flow(spark.read.schema(streams.FLOW_SCHEMA).parquet(f"{root}/section_flows/batch_id={k}")) for k in range(4)]
    key, later = "2024-01-01 08:00:00", "2024-01-02 08:00:00"
    assert by_batch[0] == {} and by_batch[1][key] == pytest.approx(by_batch[3][later])  # each day starts from nothing
    alone = lambda prior: assign_incremental_demand(
        spark.createDataFrame([(1, 9, 900.0)], "origin int, dest int, passengers double").withColumn("in_time", F.lit("2024-01-01 08:01:00").cast("timestamp")),
        model, net.frequency, net.capacity, Params(rounds=2), prior=prior)[0]
    expected = flow(alone(spark.read.parquet(f"{root}/section_flows/batch_id=1")))
    assert by_batch[2] == pytest.approx(expected) and by_batch[2][key] < by_batch[1][key]
    assert flow(streams.stream_section_flows(spark, root)) == pytest.approx({key: by_batch[1][key] + by_batch[2][key], later: by_batch[3][later]})
    assert feed.read_messages(spark, f"{root}/{streams.NOTICES}").count() == 3


def _feed_folder(spark, scratch, name, topic, value):
    """A data folder whose messages lie in several files, as Spark writes them."""
    folder = os.path.join(scratch, name)
    rows = _messages(spark, [(topic, 0, k, None, None, value) for k in range(4)])
    rows.repartition(2).write.parquet(f"{folder}/feed_messages.parquet")
    return folder


def test_demand_feed_in_several_files(spark, scratch):
    # A made-up message for the test.
    value = json.dumps({"odList": [json.dumps({"outId": "109", "oWithOutD": {"inId": "101", "passengers": 2.0, "inTime": "2024-03-04 08:05:00"}})]})
    folder = _feed_folder(spark, scratch, "demand_files", "od_demand", value)
    assert sorted(r.msg_offset for r in streams.decode_demand(spark, folder).collect()) == [0, 1, 2, 3]
    assert streams.decode_taps(spark, folder).count() == 0


def test_tap_feed_in_several_files(spark, scratch):
    # A made-up message for the test.
    value = json.dumps({"afcList": [_tap("t1", "2024-03-04 08:00:00", "21", "101"), _tap("t1", "2024-03-04 08:20:00", "22", "109")]})
    folder = _feed_folder(spark, scratch, "tap_files", "afc_taps", value)
    assert sorted((r.msg_offset, r.pos) for r in streams.decode_taps(spark, folder).collect()) == [(k, pos) for k in range(4) for pos in (0, 1)]
    assert streams.read_topic(spark, folder).count() == 4
