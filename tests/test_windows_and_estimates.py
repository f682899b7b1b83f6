"""Window laws and the error bounds of the approximate reports."""

import os

import pytest
from pyspark.sql import functions as F

from logtally.operators.counters import FOUR_METRICS, log_counters
from logtally.operators.enrich import with_event_time
from logtally.operators.windows import windowed_counts
from logtally.plans import reports
from logtally.plans import inputs
from logtally.sources.topic import decode_messages, decoded_events

from tests.topic_fixture import EVENT_SCHEMA, LOOKUP, MESSAGE_SCHEMA, make_messages


@pytest.fixture()
def events(spark):
    rows = make_messages(n=400, seed=21)
    return decoded_events(decode_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA), EVENT_SCHEMA))


def _lookup(spark):
    return spark.createDataFrame(LOOKUP, "prefix string, country string")


def test_sliding_windows_hold_each_event_six_times(spark, events):
    sliding = windowed_counts(events, _lookup(spark))
    tumbling = windowed_counts(events, _lookup(spark), slide=None)
    timed = with_event_time(events).where(F.col("event_time").isNotNull())
    totals = {(r[0], r[1]): r[2] for r in log_counters(timed, _lookup(spark), FOUR_METRICS).collect()}
    slide_sums = sliding.groupBy("metric", "key").agg(F.sum("count").alias("n")).collect()
    assert {(r[0], r[1]): r[2] for r in slide_sums} == {k: 6 * v for k, v in totals.items()}
    tumble_sums = tumbling.groupBy("metric", "key").agg(F.sum("count").alias("n")).collect()
    assert {(r[0], r[1]): r[2] for r in tumble_sums} == totals
    bad = sliding.where(
        (F.unix_seconds("window_start") % 5 != 0)
        | (F.unix_seconds("window_end") - F.unix_seconds("window_start") != 30)
    )
    assert bad.count() == 0
    assert tumbling.where(F.unix_seconds("window_start") % 30 != 0).count() == 0


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_distinct_within_bounds(spark, mid_dir):
    approx = {r[0]: r[1] for r in reports.approx_unique_clients_by_country(spark, mid_dir).collect()}
    located = reports._located(spark, mid_dir, "clientId")
    exact = {r[0]: r[1] for r in located.groupBy("country").agg(F.count_distinct("clientId")).collect()}
    assert set(approx) == set(exact)
    for country, n in exact.items():
        limit = 0.05 * n if n >= 1000 else 10
        assert abs(approx[country] - n) <= limit, country


def test_quantiles_within_rank_bounds(spark, mid_dir):
    got = {r["status_code"]: r for r in reports.approx_content_size_quantiles(spark, mid_dir).collect()}
    ev = inputs.events(spark, mid_dir, fields=("status", "contentSize"))
    sizes = {}
    for r in ev.select("status", "contentSize").collect():
        sizes.setdefault(str(r[0]), []).append(r[1])
    assert set(got) == set(sizes)
    for code, values in sizes.items():
        values.sort()
        n = len(values)
        row = got[code]
        assert row["events"] == n
        for name, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == row[name]]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (code, name)
