"""Streaming inputs with the column names the jobs expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.sources import schemas


def landed_files(spark: SparkSession, folder: str, schema: StructType, fmt: str = "parquet",
                 glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of files landing in ``folder``; each file is read once, in landing order."""
    reader = spark.readStream.schema(schema).format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def landed_table(spark: SparkSession, folder: str, name: str, **kw) -> DataFrame:
    """The table ``<folder>/<name>.parquet``, one file or a folder of part files, read as
    a stream under its declared schema.  The path is a pattern that matches only itself:
    streams accept a single file by pattern, not by name."""
    return landed_files(spark, f"{folder.rstrip('/')}/{name}.parque[t]", schemas.BY_TABLE[name], **kw)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a TCP socket, stamped on arrival: ``(received_at, line)``."""
    raw = (spark.readStream.format("socket").option("host", host).option("port", str(port))
           .option("includeTimestamp", "true").load())
    return raw.select(F.col("timestamp").alias("received_at"), F.col("value").alias("line"))


def kafka_messages(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                   starting_offsets: str = "earliest") -> DataFrame:
    """Records of a Kafka topic set, in the message-log layout used by the jobs.

    Needs the Kafka connector on the classpath.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", ",".join(topics))
           .option("startingOffsets", starting_offsets).load())
    return from_kafka_columns(raw)


def from_kafka_columns(raw: DataFrame) -> DataFrame:
    """Kafka source columns to ``(topic, kafka_partition, msg_offset, msg_key,
    msg_value, msg_ts)``; key and value are decoded as UTF-8 text."""
    return raw.select(
        "topic", F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("long").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("msg_ts"))


def start_console(stream: DataFrame, rows: int = 10, trigger: str = "10 seconds",
                  output_mode: str = "append", checkpoint: str | None = None):
    """Print the first ``rows`` rows of every micro-batch at a fixed interval until
    stopped; a live view next to a job's durable sink."""
    writer = (stream.writeStream.format("console").option("numRows", str(rows))
              .option("truncate", "false").outputMode(output_mode)
              .trigger(processingTime=trigger))
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()
