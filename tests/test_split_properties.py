"""Page and prefix expressions agree with a plain statement of their rules on random strings."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logtally.functions.address import network_prefix
from logtally.functions.request import page_of_request
from logtally.functions.timefmt import parse_common_log_time


def page_rule(line: str):
    """Second space token, trailing '/' removed, fourth '/' part; None when missing."""
    tokens = line.split(" ")
    if len(tokens) < 2:
        return None
    parts = tokens[1].rstrip("/").split("/")
    return parts[3] if len(parts) >= 4 else None


def prefix_rule(address: str):
    """First two '.' parts after trailing dots are removed; None when fewer than two."""
    parts = address.rstrip(".").split(".")
    return f"{parts[0]}.{parts[1]}" if len(parts) >= 2 else None


def _spark_values(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet="/ a?\n", max_size=10), min_size=1, max_size=300))
def test_page_expression_matches_rule(spark, lines):
    assert _spark_values(spark, lines, page_of_request) == [page_rule(s) for s in lines]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet=".a:0 ", max_size=9), min_size=1, max_size=300))
def test_prefix_expression_matches_rule(spark, addresses):
    assert _spark_values(spark, addresses, network_prefix) == [prefix_rule(s) for s in addresses]


MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
COMMON_LOG = re.compile(r"[0-9]{2}/(" + "|".join(MONTHS) + r")/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}")


def time_rule(text: str):
    """Epoch seconds of an exact common-log time, or None."""
    if not COMMON_LOG.fullmatch(text):
        return None
    try:
        return int(dt.datetime.strptime(text, "%d/%b/%Y:%H:%M:%S %z").timestamp())
    except ValueError:
        return None


times = st.builds(
    lambda d, m, y, h, mi, s, sign, oh, om: f"{d:02d}/{m}/{y:04d}:{h:02d}:{mi:02d}:{s:02d} {sign}{oh:02d}{om:02d}",
    st.integers(0, 32), st.sampled_from(MONTHS + ["mar", "MAR", "Sept"]), st.integers(1969, 2100),
    st.integers(0, 24), st.integers(0, 60), st.integers(0, 60), st.sampled_from("+-"),
    st.integers(0, 14), st.integers(0, 59),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(times, min_size=1, max_size=300))
def test_event_time_matches_rule(spark, texts):
    got = _spark_values(spark, texts, lambda c: F.unix_seconds(parse_common_log_time(c)))
    assert got == [time_rule(t) for t in texts]
