"""The windowed stream drops events behind its watermark and emits closed windows exactly."""

import datetime as dt

from pyspark.sql import functions as F

from logtally.operators.windows import windowed_counts
from logtally.sources.avro_binary import encode_datum
from logtally.sources.topic import decode_messages, decoded_events
from logtally.streaming.sources import file_topic_stream
from logtally.streaming.windowed import start_windowed_counts, windowed_stream

from tests.topic_fixture import EVENT_SCHEMA, FIELDS, LOOKUP, MESSAGE_SCHEMA

BASE = dt.datetime(2026, 3, 2, 12, 0, 0)


def _message(offset, seconds, status, arrival):
    stamp = (BASE + dt.timedelta(seconds=seconds)).strftime("%d/%b/%Y:%H:%M:%S +0000")
    record = {"ipv4": "10.1.0.1", "clientId": "c-1", "timestamp": stamp, "requestUri": "GET /shop/toys/sku-1 HTTP/1.1",
              "status": status, "contentSize": 1, "referrer": "-", "useragent": "u"}
    return (None, encode_datum(FIELDS, record), "access_logs", 0, offset, BASE + dt.timedelta(seconds=arrival), 0)


def test_late_event_is_dropped_and_closed_windows_are_exact(spark, scratch_dir):
    # Made-up arrivals: three deliveries in event-time order, the last one carrying an event 5 minutes late.
    first = [_message(i, i, 200, i) for i in range(0, 100, 3)]
    second = [_message(100 + i, 100 + i, 200, 100 + i) for i in range(0, 100, 3)]
    third = [_message(300, 5, 500, 300)] + [_message(301 + i, 200 + i, 200, 200 + i) for i in range(0, 100, 3)]
    folder = f"{scratch_dir}/topic"
    for part in (first, second, third):
        spark.createDataFrame(part, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    lookup = spark.createDataFrame(LOOKUP, "prefix string, country string")
    stream = windowed_stream(file_topic_stream(spark, folder, max_files_per_trigger=1), EVENT_SCHEMA, lookup,
                             watermark_delay="10 seconds")
    start_windowed_counts(stream, f"{scratch_dir}/out", f"{scratch_dir}/ckpt", {"availableNow": True}).awaitTermination()
    emitted = spark.read.parquet(f"{scratch_dir}/out")
    assert emitted.where(F.col("key") == "500").count() == 0
    kept = first + second + third[1:]
    events = decoded_events(decode_messages(spark.createDataFrame(kept, MESSAGE_SCHEMA), EVENT_SCHEMA))
    static = {(r[0], r[1], r[2]): r[4] for r in windowed_counts(events, lookup).collect()}
    got = {(r["metric"], r["key"], r["window_start"]): r["count"] for r in emitted.collect()}
    assert got and all(static[k] == v for k, v in got.items())
    # Windows ending well before the last watermark have all been emitted.
    watermark = BASE + dt.timedelta(seconds=max(200 + i for i in range(0, 100, 3)) - 10)
    closed = {k for k in static if k[2] + dt.timedelta(seconds=30) <= watermark - dt.timedelta(seconds=30)}
    assert closed <= set(got)


def _run(spark, scratch_dir, messages):
    """Deliver ``messages`` and run the stream on from where it stopped; returns the run."""
    spark.createDataFrame(messages, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/topic")
    lookup = spark.createDataFrame(LOOKUP, "prefix string, country string")
    stream = windowed_stream(file_topic_stream(spark, f"{scratch_dir}/topic"), EVENT_SCHEMA, lookup, watermark_delay="10 seconds")
    query = start_windowed_counts(stream, f"{scratch_dir}/out", f"{scratch_dir}/ckpt", {"availableNow": True})
    query.awaitTermination()
    return query


def test_late_event_counts_only_in_windows_still_open(spark, scratch_dir):
    # Made-up arrivals: after second 99 the watermark is at 89, so of the windows of second 70 those that end at 90, 95 and 100 are open.
    _run(spark, scratch_dir, [_message(i, i, 200, i) for i in range(100)])
    _run(spark, scratch_dir, [_message(100, 70, 500, 100), _message(101, 50, 501, 100)])
    _run(spark, scratch_dir, [_message(102, 200, 200, 200)])
    rows = spark.read.parquet(f"{scratch_dir}/out").where("metric = 'status_counter'").collect()
    end = {(r["key"], int((r["window_end"] - BASE).total_seconds())): r["count"] for r in rows}
    assert len(end) == len(rows)
    assert {k: n for k, n in end.items() if k[0] != "200"} == {("500", 90): 1, ("500", 95): 1, ("500", 100): 1}
    assert {k[1]: n for k, n in end.items() if k[0] == "200"} == {e: min(e, 100) - max(e - 30, 0) for e in range(5, 130, 5)}


def test_an_event_is_kept_once_and_not_for_each_of_its_windows(spark, scratch_dir):
    # Made-up arrivals: 40 events with a status of their own each, so each has 6 windows to itself in that metric.
    query = _run(spark, scratch_dir, [_message(i, i, 1000 + i, i) for i in range(40)])
    assert sum(s["numRowsUpdated"] + s["numRowsTotal"] for p in query.recentProgress for s in p["stateOperators"]) == 0
    kept = spark.read.parquet(f"{scratch_dir}/ckpt/slides").where("metric = 'status_counter'")
    assert kept.count() == 40
