"""The event topic: publishing replayed log lines and reading them back as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns a topic source delivers per message (a Kafka source names the type column timestampType).
WIRE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)


def read_event_stream(
    spark: SparkSession,
    source_format: str = "kafka",
    path: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """The event topic as a streaming DataFrame, from its earliest offsets.

    With ``source_format='kafka'`` pass ``subscribe``/``kafka.bootstrap.servers``
    and rate limits (``maxOffsetsPerTrigger``) in ``options``.  Any file format
    (``parquet``, ``json``...) reads a folder of captured messages instead; rate
    limit it with ``maxFilesPerTrigger`` and pick files with ``pathGlobFilter``.
    """
    opts = dict(options or {})
    reader = spark.readStream.format(source_format)
    if source_format == "kafka":
        opts.setdefault("startingOffsets", "earliest")
    else:
        reader = reader.schema(WIRE_SCHEMA)
    reader = reader.options(**opts)
    return reader.load(path) if path is not None else reader.load()


def publish_events(messages: DataFrame, target: str | None = None, sink_format: str = "kafka", options: dict[str, str] | None = None) -> None:
    """Publish messages (a ``value`` column, no key) to the topic, or to a folder offline.

    Kafka needs ``topic`` and ``kafka.bootstrap.servers`` in ``options``; a file
    format appends the messages under ``target``.
    """
    writer = messages.select("value").write.format(sink_format).options(**(options or {}))
    if sink_format == "kafka":
        writer.save()
    else:
        writer.mode("append").save(target)
