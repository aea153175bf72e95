"""Live jobs over a message folder. Each ``run_*`` function starts a checkpointed stream, processes everything
available (``availableNow``) and returns the stored result as a table; rerunning with the same checkpoint
resumes where it stopped. Functions taking ``(spark, data_dir)`` read the ``feed_messages`` table of a data folder
as the topic source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflow.functions.broadcast import bounded_broadcast
from metroflow.operators import assign as A
from metroflow.operators import flows as FL
from metroflow.operators import network as N
from metroflow.operators import trips as T
from metroflow.params import DEFAULT, Params
from metroflow.plans.assignment import StaticModel, assign_incremental_demand, incremental_demand_view, route_level_flows, static_model
from metroflow.plans.network import load_network
from metroflow.session import exists, prepare, run_dir, stored
from metroflow.sources.tables import read_table
from metroflow.streaming import feed
from metroflow.streaming import live as L

NOTICES = "refresh_notices"
FLOW_SCHEMA = "bucket_start timestamp, bucket_end timestamp, section_id int, src int, dst int, flow double"
STATION_SCHEMA = "station_id int, bucket_start timestamp, bucket_end timestamp, entries double, exits double, total double"


def feed_of(data_dir: str) -> str:
    """The messages of a data folder: one file, or a folder of files as Spark writes it. This is a pattern, since a stream takes
    any other path for a folder."""
    return f"{data_dir.rstrip('/')}/feed_messages.parque[t]"


def _drain(stream: DataFrame, out: str, checkpoint: str, mode: str = "append") -> None:
    q = (
        stream.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode(mode)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _drain_batches(stream: DataFrame, fn, checkpoint: str) -> None:
    q = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def run_read_topic(spark: SparkSession, source: str, glob: str | None, root: str) -> DataFrame:
    _drain(feed.read_topic(spark, source, glob), f"{root}/messages", f"{root}/checkpoint")
    return spark.read.schema(feed.MESSAGE_SCHEMA).parquet(f"{root}/messages")


def read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return run_read_topic(spark, feed_of(data_dir), None, run_dir(spark, "read_topic"))


def run_decode(spark: SparkSession, source: str, glob: str | None, root: str, kind: str) -> DataFrame:
    decode = feed.decode_taps if kind == "taps" else feed.decode_demand
    rows = decode(feed.read_topic(spark, source, glob))
    _drain(rows, f"{root}/rows", f"{root}/checkpoint")
    return spark.read.schema(rows.schema).parquet(f"{root}/rows")


def decode_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return run_decode(spark, feed_of(data_dir), None, run_dir(spark, "decode_taps"), "taps")


def decode_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return run_decode(spark, feed_of(data_dir), None, run_dir(spark, "decode_demand"), "demand")


def run_pair_stream(spark: SparkSession, source: str, glob: str | None, root: str, delay_minutes=360, max_trip_minutes=360):
    """Live trip pairing, stored as trips are finalised by the watermark."""
    taps = feed.decode_taps(feed.read_topic(spark, source, glob))
    _drain(L.pair_stream(taps, delay_minutes, max_trip_minutes), f"{root}/trips", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/trips")


def run_od_matrix_stream(spark: SparkSession, source: str, glob: str | None, root: str, delay_minutes=360) -> DataFrame:
    """Whole live OD job in two checkpointed streams: trips, as the pairing finalises them, go to a trip folder;
    a second stream counts them per tumbling 15-minute window and appends each finished window under the folder
    of its week period. Restarting either stream resumes from its checkpoint without double counts."""
    taps = feed.decode_taps(feed.read_topic(spark, source, glob))
    _drain(L.pair_stream(taps, delay_minutes, delay_minutes), f"{root}/trips", f"{root}/trips_checkpoint")
    trips = spark.readStream.schema(spark.read.parquet(f"{root}/trips").schema).parquet(f"{root}/trips")
    counts = L.od_matrix_stream(trips, 15, delay_minutes)
    q = (
        counts.writeStream.format("parquet")
        .option("path", f"{root}/od")
        .option("checkpointLocation", f"{root}/od_checkpoint")
        .partitionBy("period")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(f"{root}/od").select(
        "origin", "dest", "window_start", "window_end", "trips", F.col("period").cast("string")
    )


def _mapped_stream_demand(batch: DataFrame, crosswalk: DataFrame) -> DataFrame:
    as_stored = batch.select(
        F.col("msg_offset").alias("id"),
        F.col("origin_gate").try_cast("int").alias("in_number"),
        F.col("dest_gate").try_cast("int").alias("out_number"),
        F.date_format("in_time", "yyyy-MM-dd HH:mm:ss").alias("in_time"),
        "passengers",
    )
    return N.demand_checks(as_stored, crosswalk)


def assign_stream_checks(model: StaticModel, crosswalk: DataFrame):
    """Per-batch preparation for live static assignment: decoded demand mapped to platforms, with the first
    reason, if any, that it cannot be assigned (the reasons of ``unassigned``, then ``no_route``)."""
    routed = bounded_broadcast(model.routes.select(*A.PAIR).distinct().withColumn("routed", F.lit(True)))

    def prepare(batch: DataFrame) -> DataFrame:
        return (
            _mapped_stream_demand(batch, crosswalk)
            .join(routed, A.PAIR, "left")
            .withColumn("reason", F.coalesce("reason", F.when(F.col("routed").isNull(), F.lit("no_route"))))
        )

    return prepare


def assigned_rows(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNull()).select("id", "origin", "dest", F.col("ts").alias("in_time"), "passengers")


def assign_stream_outputs(model: StaticModel) -> dict:
    """Per-batch outputs of live static assignment over the prepared batch: section flows, station flow totals,
    transfer totals and rejected rows with reason."""
    good = assigned_rows

    def rejects(checked):
        return checked.where(F.col("reason").isNotNull()).select("id", "in_number", "out_number", "in_time", "passengers", "reason")

    return {
        "section_flows": lambda b: FL.section_flows(FL.ride_step_flows(good(b), model.profile)),
        "station_flows": lambda b: FL.station_flows(good(b), model.profile),
        "transfer_totals": lambda b: FL.transfer_totals(good(b), model.profile),
        "rejects": rejects,
    }


def _totals(spark: SparkSession, path: str, schema: str, keys: list[str]) -> DataFrame:
    """Sum the per-batch deltas stored under ``path``; no rows if nothing has come yet."""
    deltas = spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)
    columns = spark.createDataFrame([], schema).columns
    return deltas.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in columns if c not in keys]).select(*columns)


def run_assign_stream(spark: SparkSession, source: str, glob: str | None, root: str, model: StaticModel, crosswalk) -> str:
    demand = feed.decode_demand(feed.read_topic(spark, source, glob))
    notify = lambda checked, batch_id: publish_notice(assigned_rows(checked), root, batch_id)
    writer = L.idempotent_batch_writer(assign_stream_outputs(model), root, assign_stream_checks(model, crosswalk), notify)
    _drain_batches(demand, writer, f"{root}/checkpoint")
    return root


def _assigned_root(spark: SparkSession, data_dir: str) -> str:
    prepare(spark)
    net = load_network(spark, data_dir)
    root = run_dir(spark, "assign_stream")
    return run_assign_stream(spark, feed_of(data_dir), None, root, static_model(spark, data_dir), net.crosswalk)


def stream_section_flows(spark: SparkSession, root: str) -> DataFrame:
    return _totals(spark, f"{root}/section_flows", FLOW_SCHEMA, ["bucket_start", "bucket_end", "section_id", "src", "dst"])


def stream_station_flows(spark: SparkSession, root: str) -> DataFrame:
    return _totals(spark, f"{root}/station_flows", STATION_SCHEMA, ["station_id", "bucket_start", "bucket_end"])


def assign_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_section_flows(spark, _assigned_root(spark, data_dir))


def section_load_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    net = load_network(spark, data_dir)
    flows = stream_section_flows(spark, _assigned_root(spark, data_dir))
    return L.section_load_windows(FL.section_load(flows, net.frequency, net.capacity), net.capacity)


def station_load_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    station = stream_station_flows(spark, _assigned_root(spark, data_dir))
    return L.station_load_windows(FL.station_load(station))


def load_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    net = load_network(spark, data_dir)
    root = _assigned_root(spark, data_dir)
    section = FL.section_load(stream_section_flows(spark, root), net.frequency, net.capacity)
    return L.load_snapshots(FL.station_load(stream_station_flows(spark, root)), section)


def publish_notice(assigned: DataFrame, root: str, batch_id: int) -> None:
    """Send the refresh notice of one batch to the notice topic; an empty batch sends none."""
    notice = L.refresh_notice(assigned)
    message = notice.select(F.lit(NOTICES).alias("topic"), F.lit(None).cast("string").alias("msg_key"), F.col("message").alias("value"))
    feed.write_topic_batch(message, f"{root}/{NOTICES}", batch_id)


def refresh_notice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices of live static assignment, as read from their topic."""
    sent = feed.read_messages(spark, f"{_assigned_root(spark, data_dir)}/{NOTICES}")
    started = F.from_json("value", "startTime string")["startTime"]
    return sent.select(started.cast("timestamp").alias("start_time"), F.col("value").alias("message"))


def incremental_batches(model: StaticModel, net, root: str, params: Params = DEFAULT):
    """A ``foreachBatch`` function that assigns each micro-batch of decoded demand in rounds, against the section flows
    that earlier batches stored for the same service days.

    Flows are stored by batch and day, so a batch reads only the days that it touches, and each day starts from nothing. A
    replayed batch replaces itself. An empty batch stores empty flows."""
    spark = model.profile.sparkSession
    routed = bounded_broadcast(model.routes.select(*A.PAIR).distinct())

    def process(batch: DataFrame, batch_id: int) -> None:
        good = _mapped_stream_demand(batch, net.crosswalk).where(F.col("reason").isNull()).join(routed, A.PAIR)
        good = good.select(*A.PAIR, F.col("ts").alias("in_time"), "passengers")
        demand = stored(spark, A.entry_classes(good, model.profile), "batch_demand")
        offset = F.timestamp_seconds(F.unix_seconds("in_time") + F.col("exit_off"))
        ends = demand.join(bounded_broadcast(model.profile.groupBy(*A.PAIR).agg(F.max("exit_off").alias("exit_off"))), A.PAIR)
        touched = ends.select(F.explode(F.array(F.to_date("in_time"), F.to_date(offset))).alias("day")).distinct()
        days = [r.day for r in touched.collect()]  # a few calendar days
        earlier = None
        if batch_id > 0 and days and exists(spark, f"{root}/section_flows"):
            kept = spark.read.schema(f"{FLOW_SCHEMA}, batch_id long, day date").parquet(f"{root}/section_flows")
            kept = kept.where((F.col("batch_id") < batch_id) & F.col("day").isin(days))
            earlier = stored(spark, A.section_totals(kept), "earlier_flows")
        flows, weights = assign_incremental_demand(demand, model, net.frequency, net.capacity, params, prior=earlier)
        dated = flows.withColumn("day", F.to_date("bucket_start"))
        dated.write.mode("overwrite").partitionBy("day").parquet(f"{root}/section_flows/batch_id={batch_id}")
        station = route_level_flows(incremental_demand_view(demand, weights), model)["station_flows"]
        station.write.mode("overwrite").parquet(f"{root}/station_flows/batch_id={batch_id}")
        publish_notice(good, root, batch_id)

    return process


def run_incremental_stream(spark: SparkSession, source: str, glob: str | None, root: str, model: StaticModel, net) -> str:
    """Live crowding-aware assignment of everything that the topic has."""
    _drain_batches(feed.decode_demand(feed.read_topic(spark, source, glob)), incremental_batches(model, net, root), f"{root}/checkpoint")
    return root


def assign_stream_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    net = load_network(spark, data_dir)
    root = run_incremental_stream(spark, feed_of(data_dir), None, run_dir(spark, "assign_stream_incremental"),
                                  static_model(spark, data_dir), net)
    return stream_section_flows(spark, root)


def network_load_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole live load job: crowding-aware live assignment with refresh notices sent to their topic, then sliding windows
    of section loads (returned) and of station loads, both stored."""
    prepare(spark)
    net = load_network(spark, data_dir)
    root = run_incremental_stream(spark, feed_of(data_dir), None, run_dir(spark, "network_load_stream"),
                                  static_model(spark, data_dir), net)
    section = FL.section_load(stream_section_flows(spark, root), net.frequency, net.capacity)
    L.section_load_windows(section, net.capacity).write.mode("overwrite").parquet(f"{root}/section_load_windows")
    station = FL.station_load(stream_station_flows(spark, root))
    L.station_load_windows(station).write.mode("overwrite").parquet(f"{root}/station_load_windows")
    return spark.read.parquet(f"{root}/section_load_windows")


def run_relay(spark: SparkSession, source: str, glob: str | None, root: str, topic: str = "relay", shown: int = 20) -> DataFrame:
    """Pass every message of the subscribed topics on to ``topic`` as a JSON object of its key and value, and print the
    first ``shown`` of each micro-batch. Started again with the same ``root``, the relay goes on where it stopped, without
    losing or repeating a message. Returns what the topic holds."""

    def relay(batch: DataFrame, batch_id: int) -> None:
        source_place = F.concat_ws("-", "topic", "msg_partition", "msg_offset").alias("place")
        pairs = batch.select(source_place, F.col("msg_key").alias("key"), "value")
        value = F.to_json(F.struct("key", "value"), {"ignoreNullFields": "false"})
        sent = pairs.select(F.lit(topic).alias("topic"), F.col("place").alias("msg_key"), value.alias("value"))
        feed.write_topic_batch(sent, f"{root}/{topic}", batch_id)
        sent.select("value").write.format("console").option("numRows", shown).option("truncate", "false").mode("append").save()

    _drain_batches(feed.read_topic(spark, source, glob), relay, f"{root}/checkpoint")
    message = F.from_json("value", "key string, value string").alias("m")
    return feed.read_messages(spark, f"{root}/{topic}").select(message).select(F.col("m.key").alias("msg_key"), "m.value")


def relay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return run_relay(spark, feed_of(data_dir), None, run_dir(spark, "relay_stream"))


def run_topic_relay(rows: DataFrame, root: str, key: str | None = None) -> DataFrame:
    """Publish rows as JSON messages to one topic, relay that topic into a second one with a stream, and return
    the relayed messages' values."""
    spark = rows.sparkSession
    feed.write_topic(feed.as_messages(rows, "results", key), f"{root}/topic_a")
    relayed = feed.read_topic(spark, f"{root}/topic_a").select(
        F.lit("results_relay").alias("topic"), "msg_partition", "msg_offset", "msg_ts", "msg_key", "value"
    )
    _drain(relayed, f"{root}/topic_b", f"{root}/checkpoint")
    return spark.read.schema(feed.MESSAGE_SCHEMA).parquet(f"{root}/topic_b").select("value")


def topic_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    from metroflow.plans.trips import trips

    prepare(spark)
    return run_topic_relay(T.od_matrix(trips(spark, data_dir), 15), run_dir(spark, "topic_relay"))


def run_backfill(spark: SparkSession, requests: DataFrame, raw_taps: DataFrame, root: str) -> DataFrame:
    """Trip backfills driven by a stream of requests ``(request_id, start_day, end_day)``: each micro-batch of
    requests is expanded to days and joined to the taps of these (broadcast; a micro-batch of requests is small), typed
    and paired per request, and stored under ``request_id=N/day=D``, overwriting, so a request replayed after
    a restart replaces its own trips. The stream's checkpoint makes each request run once."""

    def process(batch: DataFrame, batch_id: int) -> None:
        reqs = batch.select("request_id", F.col("start_day").cast("date"), F.col("end_day").cast("date"))
        wanted = reqs.select("request_id", F.explode(F.sequence("start_day", "end_day")).alias("day")).where("day is not null")
        text = bounded_broadcast(wanted.select("request_id", F.date_format("day", "yyyyMMdd").alias("_day")))
        ranged = T.normalize_taps(raw_taps.join(text, F.col("txn_date") == F.col("_day")).drop("_day"), keys=("request_id",))
        trips = T.pair_next_exit(ranged, keys=("request_id",)).withColumn("day", F.to_date("in_time"))
        writer = trips.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("request_id", "day").parquet(f"{root}/trips")

    _drain_batches(requests, process, f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/trips").select(*T.TRIP_COLUMNS, F.col("day").cast("date"), F.col("request_id").cast("bigint"))
