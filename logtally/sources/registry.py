"""The schema registry: which schema decodes a topic.

A topic's payloads are written with the latest registered version of the
subject ``<topic>-value``.  The schema text is fetched once, before any message
is read, and the same schema then decodes every message of the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class SchemaNotFound(LookupError):
    """No schema is registered under the topic's value subject."""


def value_subject(topic: str) -> str:
    return f"{topic}-value"


def latest_schema_rows(registry: DataFrame, topic: str = "access_logs") -> DataFrame:
    """One row (subject, version, schema_id, schema): the highest version of ``<topic>-value``.

    Subjects match exactly and case-sensitively; registration time plays no part.
    """
    subject = value_subject(topic)
    picked = (
        registry.where(F.col("subject") == F.lit(subject))
        .groupBy("subject")
        .agg(F.max_by(F.struct("version", "schema_id", "schema"), F.col("version")).alias("v"))
    )
    return picked.select(
        "subject",
        F.col("v.version").cast("int").alias("version"),
        F.col("v.schema_id").cast("bigint").alias("schema_id"),
        F.col("v.schema").alias("schema"),
    )


def fetch_latest_schema(registry: DataFrame, topic: str = "access_logs") -> str:
    """The latest schema text for ``topic``; raises :class:`SchemaNotFound` if none."""
    rows = (
        registry.where(F.col("subject") == F.lit(value_subject(topic)))
        .orderBy(F.col("version").desc())
        .select("schema")
        .take(1)
    )
    if not rows:
        raise SchemaNotFound(f"no schema registered under subject {value_subject(topic)!r}")
    return rows[0]["schema"]


def registered_headers(registry: DataFrame, topic: str = "access_logs") -> list[bytes]:
    """The five bytes that registry-aware producers put before a payload, one for each schema of ``topic``.

    They are a zero byte and the schema's id in four bytes, highest first.
    """
    ids = registry.where(F.col("subject") == F.lit(value_subject(topic))).select("schema_id").distinct().collect()
    return sorted(b"\0" + row["schema_id"].to_bytes(4, "big") for row in ids)
