"""Counters corrected for events that were sent behind a schema registry header."""

import os

from topic_fixture import EVENT_SCHEMA, MESSAGE_SCHEMA, make_messages

from logtally.plans import counters
from logtally.streaming.stores import RunStore


def write_tables(spark, folder, rows):
    """A made-up topic with its registry, lookup and stored totals."""
    registry = [(7, "access_logs-value", 1, EVENT_SCHEMA), (8, "other-value", 1, EVENT_SCHEMA)]
    lookup = [(1, "prefix country"), (2, "10.1 US"), (3, "10.3 FR")]
    tables = {
        "log_messages": spark.createDataFrame(rows, MESSAGE_SCHEMA),
        "schema_registry": spark.createDataFrame(registry, "schema_id bigint, subject string, version int, schema string"),
        "ip_prefixes": spark.createDataFrame(lookup, "line_no bigint, line string"),
        "prior_counters": spark.createDataFrame([("page_views", "sku-1", 5)], "metric string, key string, count bigint"),
    }
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def framed(row, schema_id):
    """The message behind a header, if its payload is whole."""
    whole = row[1] is not None and row[1].endswith(b"agent/1")
    return (row[0], b"\0" + schema_id.to_bytes(4, "big") + row[1], *row[2:]) if whole else row


def counts(df):
    return {(r["metric"], r["key"]): r["count"] for r in df.collect() if r["count"]}


def test_corrections_are_added_once(spark, scratch_dir):
    bare = make_messages(200)
    sent = [framed(row, 7) if i % 5 == 0 else row for i, row in enumerate(bare)]
    early, late = sent[:120], sent
    right = write_tables(spark, os.path.join(scratch_dir, "bare"), bare)
    expected = counts(counters.merge_counters_into_store(spark, right))

    data, store = os.path.join(scratch_dir, "sent"), os.path.join(scratch_dir, "store")
    write_tables(spark, data, early)
    counters.merge_counters_into_store(spark, data, store)
    first = counters.correct_framed_counters(spark, data, store).collect()
    assert first and all(r["correction"] == r["recovered"] - r["misread"] for r in first)
    again = counters.correct_framed_counters(spark, data, store)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first))

    # More messages arrive, are counted and then corrected on the same store.
    write_tables(spark, data, late)
    counters.merge_counters_into_store(spark, data, store)
    counters.correct_framed_counters(spark, data, store)
    totals = RunStore(spark, store)
    assert counts(totals.read("totals", totals.latest())) == expected


def test_headers_of_other_topics_are_not_recovered(spark, scratch_dir):
    data = write_tables(spark, scratch_dir, [framed(row, 8) for row in make_messages(40)])
    assert counters.correct_framed_counters(spark, data).count() == 0
