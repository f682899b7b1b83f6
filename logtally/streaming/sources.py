"""Streaming readers for the log topic and for log-line files.

In production the topic is read from the message queue with Spark's Kafka
source (:func:`kafka_topic_stream`).  A topic landed as Parquet files with the
same columns is read with the file source (:func:`file_topic_stream`); each new
file is picked up once and ``max_files_per_trigger`` caps a micro-batch.
Both give the columns the decoder expects: ``value, partition, offset,
timestamp``.
"""

from __future__ import annotations

import json
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _dir_and_filter(spark: SparkSession, path: str):
    """A folder to watch, and a file-name filter when ``path`` is a single file."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return posixpath.dirname(path.rstrip("/")), posixpath.basename(path.rstrip("/"))
    return path, None


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    """Stream the files under ``path`` (or the single file ``path``) in arrival order.

    Without ``schema`` the schema is read from the files already there; give
    it for a landing folder that may still be empty.
    """
    folder, name = _dir_and_filter(spark, path)
    if schema is None:
        schema = spark.read.format(fmt).load(path).schema
    reader = spark.readStream.format(fmt).schema(schema)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(folder)


#: Columns of a topic landed as files, as the message-queue source delivers them.
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.LongType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


def file_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                      schema: T.StructType | None = None) -> DataFrame:
    """The topic as landed Parquet files with message-queue columns (see :data:`TOPIC_SCHEMA`)."""
    return file_stream(spark, path, max_files_per_trigger, schema=schema)


def kafka_topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
    **options,
) -> DataFrame:
    """The topic read from Kafka with Spark's Kafka source.

    ``max_offsets_per_trigger`` is a total over all partitions per micro-batch:
    a cap of r messages per second per partition with a t-second trigger over
    p partitions is ``r * t * p``.  ``starting_offsets`` may be a JSON map of
    positions per partition (see :func:`starting_offsets_json`).
    ``min_partitions`` lets Spark split a large topic partition's offset range
    over several tasks, so a partition holding most of the traffic (one
    crawler's messages) does not become one long task.  Needs the
    spark-sql-kafka package on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", int(min_partitions))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def starting_offsets_json(positions: DataFrame, topic: str) -> str:
    """Kafka ``startingOffsets`` JSON from a (partition, offset) positions table.

    The table has one row per topic partition, so collecting it is bounded by
    the partition count.
    """
    rows = positions.select(F.col("partition").cast("int"), F.col("offset").cast("long")).collect()
    return json.dumps({topic: {str(r[0]): int(r[1]) for r in rows}})
