"""Loading the inputs a job works on from a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.operators.joins import bounded_broadcast
from logtally.sources import lookup as lookup_source
from logtally.sources.registry import fetch_latest_schema
from logtally.sources.tables import IP_PREFIXES, LOG_MESSAGES, SCHEMA_REGISTRY, read_table
from logtally.sources.topic import decode_messages, decoded_events

DEFAULT_TOPIC = "access_logs"


def event_schema(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> str:
    """The schema text that decodes ``topic``, fetched once per job."""
    return fetch_latest_schema(read_table(spark, data_dir, SCHEMA_REGISTRY), topic)


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOG_MESSAGES)


def decoded(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC, fields=None) -> DataFrame:
    """Every message, decoded or rejected with a reason; ``fields`` limits the event fields."""
    return decode_messages(messages(spark, data_dir), event_schema(spark, data_dir, topic), fields=fields)


def events(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC, fields=None) -> DataFrame:
    """Every decodable message as a typed event with its partition and offset."""
    return decoded_events(decoded(spark, data_dir, topic, fields))


def ip_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One country per prefix from the lookup file, already through its broadcast size check.

    A lookup has at most one row per line of its file, so the file's line
    count bounds it.
    """
    lines = read_table(spark, data_dir, IP_PREFIXES)
    return bounded_broadcast(lookup_source.load_ip_lookup(lines), bound=lines)
