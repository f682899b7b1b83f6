"""Column functions: pages, prefixes, event times and UTC keys, on edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logtally.functions.address import network_prefix
from logtally.functions.request import page_of_request
from logtally.functions.timefmt import lag_seconds, parse_common_log_time, utc_day_text, utc_minute_text

# Made-up request lines, addresses and times covering the edge cases of each rule.
PAGES = [
    ("GET /shop/view/p1 HTTP/1.1", "p1"),
    ("GET /shop/view/p1/reviews HTTP/1.1", "p1"),
    ("GET /shop/view/p1", "p1"),
    ("GET /shop/view/p1?x=1 HTTP/1.1", "p1?x=1"),
    ("GET /shop/view/P1 HTTP/1.1", "P1"),
    ("GET http://h.example/a/b HTTP/1.1", "a"),
    ("GET /a/b//c HTTP/1.1", ""),
    ("GET /shop/toys/sku-1/// HTTP/1.1", "sku-1"),
    ("GET /a/b/ HTTP/1.1", None),
    ("GET /a HTTP/1.1", None),
    ("GET / HTTP/1.1", None),
    ("GET  /a/b/c HTTP/1.1", None),
    ("/a/b/c", None),
    (" ", None),
    ("GET /a/b/c/\n HTTP/1.1", "c"),
]

PREFIXES = [
    ("10.1.2.3", "10.1"), ("10.1", "10.1"), ("010.1.2.3", "010.1"), ("10..2.3", "10."),
    ("a.b", "a.b"), ("::ffff:10.1.2.3", "::ffff:10.1"), ("10", None), ("10.", None),
    ("10...", None), ("::1", None), ("unknown", None), (".5", ".5"), ("1..2.", "1."),
]


def _apply(spark, rows, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_page_of_request(spark):
    assert _apply(spark, [p for p, _ in PAGES], page_of_request) == [e for _, e in PAGES]


def test_network_prefix(spark):
    assert _apply(spark, [p for p, _ in PREFIXES], network_prefix) == [e for _, e in PREFIXES]


TIMES = [
    ("02/Mar/2026:13:45:07 -0500", dt.datetime(2026, 3, 2, 18, 45, 7)),
    ("02/Mar/2026:13:45:07 +0000", dt.datetime(2026, 3, 2, 13, 45, 7)),
    ("01/Jan/2026:00:30:00 +0100", dt.datetime(2025, 12, 31, 23, 30, 0)),
    ("02/mar/2026:13:45:07 +0000", None),
    ("2026-03-02T13:45:07Z", None),
    ("1772459107000", None),
    ("", None),
    ("02/Mar/2026:13:45:07  +0000", None),
    ("02/Mar/2026:13:45:07 +0000\n", None),
    ("31/Feb/2026:13:45:07 +0000", None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_event_time_and_keys_do_not_depend_on_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TIMES)], "i int, t string")
        out = df.orderBy("i").select(
            F.unix_seconds(parse_common_log_time(F.col("t"))).alias("s"),
            utc_minute_text(parse_common_log_time(F.col("t"))).alias("m"),
            utc_day_text(parse_common_log_time(F.col("t"))).alias("d"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    epoch = dt.datetime(1970, 1, 1)
    for (text, want), row in zip(TIMES, out):
        if want is None:
            assert row["s"] is None, text
        else:
            assert row["s"] == int((want - epoch).total_seconds()), text
            assert row["m"] == want.strftime("%Y-%m-%d %H:%M")
            assert row["d"] == want.strftime("%Y-%m-%d")


def test_lag_rounds_toward_zero(spark):
    df = spark.sql(
        "SELECT timestamp_micros(10500000) AS a, timestamp_micros(9000000) AS b "
        "UNION ALL SELECT timestamp_micros(9000000), timestamp_micros(10500000) "
        "UNION ALL SELECT timestamp_micros(0), timestamp_micros(-1999999)"
    )
    assert [r[0] for r in df.select(lag_seconds(F.col("a"), F.col("b"))).collect()] == [1, -1, 1]
