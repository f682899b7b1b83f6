"""Reading the stored tables a job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_MESSAGES = "log_messages"
SCHEMA_REGISTRY = "schema_registry"
IP_PREFIXES = "ip_prefixes"
ACCESS_LINES = "access_lines"
CONSUMER_OFFSETS = "consumer_offsets"
PRIOR_COUNTERS = "prior_counters"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))
