"""Message topics: subscribe, decode, publish.

A topic is read with Spark's Kafka source when the connector is on the classpath; offline, a folder of message
files with the same columns (topic, msg_partition, msg_offset, msg_ts, msg_key, value) stands in for it, read as
a file stream. Decoding works the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from metroflow.functions.time import strict_text_timestamp
from metroflow.session import exists

MESSAGE_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("msg_partition", IntegerType()),
        StructField("msg_offset", LongType()),
        StructField("msg_ts", TimestampType()),
        StructField("msg_key", StringType()),
        StructField("value", StringType()),
    ]
)

TAP_TOPIC, DEMAND_TOPIC = "afc_taps", "od_demand"

_TAP_LIST = StructType([StructField("afcList", ArrayType(StringType()))])
_TAP = StructType(
    [
        StructField("ticketId", StringType()),
        StructField("transTime", StringType()),
        StructField("transEvent", StringType()),
        StructField("transCode", StringType()),
    ]
)
_DEMAND_LIST = StructType([StructField("odList", ArrayType(StringType()))])
_DEMAND = StructType(
    [
        StructField("outId", StringType()),
        StructField(
            "oWithOutD",
            StructType(
                [
                    StructField("inId", StringType()),
                    StructField("passengers", DoubleType()),
                    StructField("inTime", StringType()),
                ]
            ),
        ),
    ]
)


def read_topic(spark: SparkSession, source: str, glob: str | None = None, kafka_options: dict | None = None) -> DataFrame:
    """Subscribe to message topics as a stream. With ``kafka_options`` the Kafka source is used (starting from
    the latest offset unless told otherwise) and key and value are cast to text; otherwise ``source`` is a
    folder of message files, optionally narrowed by a file-name ``glob``. Offsets are tracked by the query's
    checkpoint, so a restart resumes after the last offset read."""
    if kafka_options is not None:
        raw = spark.readStream.format("kafka").options(**kafka_options).load()
        return raw.select(
            "topic",
            F.col("partition").alias("msg_partition"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("msg_ts"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("value"),
        )
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(source).select(*MESSAGE_SCHEMA.names)


def _elements(messages: DataFrame, topic: str, list_schema: StructType, field: str, schema: StructType) -> DataFrame:
    """Elements of the JSON list ``field`` of each message of ``topic``, with their positions, each parsed to ``element``. One
    null row stands for a message whose value is null, not a JSON object or has no such list.

    Elements are parsed before they become rows: after that, each later filter on a field would parse its row again."""
    parsed = messages.where(F.col("topic") == topic).select(
        "msg_partition", "msg_offset", F.from_json("value", list_schema).getField(field).alias("items")
    )
    elements = F.transform("items", lambda item: F.from_json(item, schema))
    return parsed.select("msg_partition", "msg_offset", F.posexplode_outer(elements).alias("pos", "element"))


def decode_taps(messages: DataFrame) -> DataFrame:
    """Taps of the tap topic: one row per list element that is a JSON object with ticket, time
    (``yyyy-MM-dd HH:mm:ss``), integer event code and gate; broken elements drop alone."""
    e = _elements(messages, TAP_TOPIC, _TAP_LIST, "afcList", _TAP)
    out = e.select(
        "msg_partition",
        "msg_offset",
        F.col("pos").cast("int").alias("pos"),
        F.col("element.ticketId").alias("ticket_id"),
        strict_text_timestamp(F.col("element.transTime")).alias("ts"),
        F.col("element.transEvent").try_cast("int").alias("code"),
        F.col("element.transCode").alias("gate_id"),
    )
    return out.where(
        F.col("ticket_id").isNotNull() & F.col("ts").isNotNull() & F.col("code").isNotNull() & F.col("gate_id").isNotNull()
    )


def decode_demand(messages: DataFrame) -> DataFrame:
    """Demand of the demand topic: one row per list element with destination, origin, numeric passengers and
    entry time; broken elements drop alone."""
    e = _elements(messages, DEMAND_TOPIC, _DEMAND_LIST, "odList", _DEMAND)
    out = e.select(
        "msg_partition",
        "msg_offset",
        F.col("pos").cast("int").alias("pos"),
        F.col("element.oWithOutD.inId").alias("origin_gate"),
        F.col("element.outId").alias("dest_gate"),
        strict_text_timestamp(F.col("element.oWithOutD.inTime")).alias("in_time"),
        F.col("element.oWithOutD.passengers").alias("passengers"),
    )
    return out.where(
        F.col("origin_gate").isNotNull() & F.col("dest_gate").isNotNull() & F.col("in_time").isNotNull()
        & F.col("passengers").isNotNull()
    )


def as_messages(rows: DataFrame, topic: str, key: str | None = None) -> DataFrame:
    """Rows as messages: the value is a JSON object with one field per column, named as the column."""
    cols = list(rows.columns)
    return rows.select(
        F.lit(topic).alias("topic"),
        (F.col(key).cast("string") if key else F.lit(None).cast("string")).alias("msg_key"),
        F.to_json(F.struct(*cols), {"timestampFormat": "yyyy-MM-dd HH:mm:ss", "ignoreNullFields": "false"}).alias("value"),
    )


def _next_offset(spark: SparkSession, folder: str) -> int:
    """One more than the last offset in a message folder; 0 for a new folder."""
    if not exists(spark, folder):
        return 0
    last = spark.read.schema("msg_offset long").parquet(folder).agg(F.max("msg_offset")).first()[0]
    return 0 if last is None else last + 1


def write_topic(messages: DataFrame, target: str, kafka_options: dict | None = None) -> None:
    """Publish a batch of messages: to Kafka with ``kafka_options``, otherwise appended to the message folder
    ``target`` with offsets that increase from one append to the next. A folder takes one writer at a time."""
    if kafka_options is not None:
        messages.select("topic", F.col("msg_key").alias("key"), "value").write.format("kafka").options(
            **kafka_options
        ).save()
        return
    numbered = messages.select(
        "topic",
        F.lit(0).alias("msg_partition"),
        (F.monotonically_increasing_id() + F.lit(_next_offset(messages.sparkSession, target))).alias("msg_offset"),
        F.current_timestamp().alias("msg_ts"),
        "msg_key",
        "value",
    )
    numbered.write.mode("append").parquet(target)


ROW_BITS = 33


def write_topic_batch(messages: DataFrame, target: str, batch_id: int, kafka_options: dict | None = None) -> None:
    """Publish one micro-batch of a stream. In a message folder each batch has a folder of its own, so a batch that runs
    again after a stop replaces itself, and nothing is lost or sent twice. Offsets rise with the batch and are unique within a
    partition. Kafka itself may get a repeated batch twice; readers can tell repeats by the message key."""
    if kafka_options is not None:
        write_topic(messages, target, kafka_options)
        return
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    messages.select(
        "topic", F.spark_partition_id().alias("msg_partition"), (row + F.lit(batch_id << ROW_BITS)).alias("msg_offset"),
        F.current_timestamp().alias("msg_ts"), "msg_key", "value",
    ).write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """All messages of a message folder as a table; none if nothing was published yet."""
    if not exists(spark, folder):
        return spark.createDataFrame([], MESSAGE_SCHEMA)
    return spark.read.schema(MESSAGE_SCHEMA).parquet(folder).select(*MESSAGE_SCHEMA.names)
