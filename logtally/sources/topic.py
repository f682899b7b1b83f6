"""The log topic: raw messages in, typed access-log events and rejects out.

A message arrives with the columns a message-queue source delivers
(``key, value, topic, partition, offset, timestamp, timestampType``).  Its
``value`` is one event encoded as a bare Avro datum.  :func:`decode_messages`
decodes all payloads in one ``mapInArrow`` pass and returns every message once,
either as a decoded event or as a reject with a reason; :func:`decoded_events`
and :func:`rejected_messages` split that result.  Both sides keep the message's
``partition`` and ``offset`` so every event can be traced to its position, and
the message timestamp is renamed ``message_time`` because the event record has
its own ``timestamp`` field.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.sources import avro_binary, utf8

# The decode stage runs in Python workers.  Its code is shipped by value so the
# workers need not have this package on their import path.
cloudpickle.register_pickle_by_value(utf8)
cloudpickle.register_pickle_by_value(avro_binary)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POSITION_COLUMNS = ("partition", "offset", "message_time")


def _output_schema(fields: list[avro_binary.AvroField]) -> T.StructType:
    reserved = set(POSITION_COLUMNS) | {"value", "reason"}
    clash = [f.name for f in fields if f.name in reserved]
    if clash:
        raise avro_binary.UnsupportedSchema(f"event fields {clash} clash with message columns")
    return T.StructType(
        [
            T.StructField("partition", T.LongType(), False),
            T.StructField("offset", T.LongType(), False),
            T.StructField("message_time", T.TimestampType(), True),
            *[T.StructField(f.name, avro_binary.spark_type(f), True) for f in fields],
            T.StructField("value", T.BinaryType(), True),
            T.StructField("reason", T.StringType(), True),
        ]
    )


def _decoder(fields: list[avro_binary.AvroField], kept: list[avro_binary.AvroField]):
    """Build the per-partition function run by ``mapInArrow``; ``kept`` fields are output."""
    names = [f.name for f in kept]
    wanted = set(names)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fields = None
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            values = batch.column("value")
            result = avro_binary.decode_datums(values, fields, wanted)
            ok = result.ok
            position = [batch.column(c) for c in POSITION_COLUMNS]
            time_type = position[2].type
            if arrow_fields is None:
                arrow_fields = [
                    pa.field("partition", pa.int64()),
                    pa.field("offset", pa.int64()),
                    pa.field("message_time", time_type),
                    *[pa.field(f.name, avro_binary.arrow_type(f)) for f in kept],
                    pa.field("value", pa.binary()),
                    pa.field("reason", pa.string()),
                ]
            schema = pa.schema(arrow_fields)
            n_ok = int(ok.sum())
            if n_ok:
                keep = pa.array(ok)
                cols = [c.filter(keep) for c in position]
                for name, field in zip(names, arrow_fields[3:-2]):
                    col = result.columns[name]
                    cols.append(col.cast(field.type) if col.type != field.type else col)
                cols.append(pa.nulls(n_ok, pa.binary()))
                cols.append(pa.nulls(n_ok, pa.string()))
                yield pa.RecordBatch.from_arrays(cols, schema=schema)
            if n_ok < n:
                drop = pa.array(~ok)
                bad = int(n - n_ok)
                cols = [c.filter(drop) for c in position]
                cols += [pa.nulls(bad, f.type) for f in arrow_fields[3:-2]]
                raw = values.filter(drop)
                cols.append(raw.cast(pa.binary()) if raw.type != pa.binary() else raw)
                reasons = [r for r, good in zip(result.reason, ok) if not good]
                cols.append(pa.array(reasons, pa.string()))
                yield pa.RecordBatch.from_arrays(cols, schema=schema)

    return decode


def decode_messages(messages: DataFrame, schema_json: str, on_error: str = "quarantine",
                    fields: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Decode every message of ``messages`` (static or streaming) with ``schema_json``.

    Each input row gives one output row: ``partition, offset, message_time``,
    the record's fields, the raw ``value`` (rejects only) and ``reason`` (null
    when the payload decoded, else ``null``, ``empty`` or ``malformed``).
    With ``on_error="fail"`` the first undecodable payload fails the job.
    ``fields`` limits the event fields returned; every field is still checked,
    so whether a message decodes does not depend on it.
    """
    all_fields = avro_binary.parse_record_schema(schema_json)
    kept = all_fields if fields is None else [f for f in all_fields if f.name in set(fields)]
    if fields is not None and len(kept) != len(set(fields)):
        missing = sorted(set(fields) - {f.name for f in all_fields})
        raise ValueError(f"the schema has no fields {missing}")
    out_schema = _output_schema(kept)
    raw = messages.select(
        F.col("partition").cast("bigint").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").alias("message_time"),
        F.col("value").cast("binary").alias("value"),
    )
    decoded = raw.mapInArrow(_decoder(all_fields, kept), out_schema)
    if on_error == "fail":
        decoded = decoded.withColumn(
            "reason",
            F.when(
                F.col("reason").isNotNull(),
                F.raise_error(F.concat(F.lit("undecodable message: "), F.col("reason"))),
            ),
        )
    elif on_error != "quarantine":
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    return decoded


def decoded_events(decoded: DataFrame) -> DataFrame:
    """The messages that decoded, as typed events (value and reason dropped)."""
    return decoded.where(F.col("reason").isNull()).drop("value", "reason")


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """The messages that did not decode: position, raw value and reason."""
    return decoded.where(F.col("reason").isNotNull()).select(*POSITION_COLUMNS, "value", "reason")
