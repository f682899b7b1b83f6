"""The strict mode: a row a step cannot handle fails the job instead of being quarantined."""

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from logtally.operators.counters import log_counters
from logtally.sources.lookup import load_ip_lookup
from logtally.sources.topic import decode_messages, decoded_events

from tests.topic_fixture import EVENT_SCHEMA, FIELDS, LOOKUP, MESSAGE_SCHEMA
from logtally.sources.avro_binary import encode_datum

ERRORS = (PySparkException, Py4JJavaError)


def _event(**overrides):
    """A made-up event payload; ``overrides`` damage one field."""
    record = {"ipv4": "10.1.2.3", "clientId": "c-1", "timestamp": "", "requestUri": "GET /shop/a/b HTTP/1.1",
              "status": 200, "contentSize": 1, "referrer": "-", "useragent": "u"}
    record.update(overrides)
    return encode_datum(FIELDS, record)


def _topic(spark, values):
    rows = [(None, v, "access_logs", 0, i, None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def _lookup(spark):
    return spark.createDataFrame(LOOKUP, "prefix string, country string")


def test_invalid_lookup_line_fails_in_strict_mode(spark):
    lines = spark.createDataFrame([(1, "10.1 US"), (2, "10.2\tFR")], "line_no bigint, line string")
    assert load_ip_lookup(lines).count() == 1
    with pytest.raises(ERRORS, match="invalid lookup line 2"):
        load_ip_lookup(lines, on_error="fail").collect()


def test_undecodable_message_fails_in_strict_mode(spark):
    topic = _topic(spark, [_event(), _event()[:-1]])
    assert decoded_events(decode_messages(topic, EVENT_SCHEMA)).count() == 1
    with pytest.raises(ERRORS, match="undecodable message: malformed"):
        decode_messages(topic, EVENT_SCHEMA, on_error="fail").collect()


@pytest.mark.parametrize("bad", [{"requestUri": "GET /a/b/ HTTP/1.1"}, {"ipv4": "10."}])
def test_event_without_key_fails_in_strict_mode(spark, bad):
    events = decoded_events(decode_messages(_topic(spark, [_event(), _event(**bad)]), EVENT_SCHEMA))
    lenient = {(r[0], r[1]): r[2] for r in log_counters(events, _lookup(spark)).collect()}
    assert lenient[("status_counter", "200")] == 2
    with pytest.raises(ERRORS, match="without a"):
        log_counters(events, _lookup(spark), on_error="fail").collect()


def test_unparsed_event_time_fails_in_strict_mode(spark):
    from logtally.operators.counters import FIVE_METRICS

    events = decoded_events(decode_messages(
        _topic(spark, [_event(timestamp="02/Mar/2026:13:45:07 +0000"), _event(timestamp="2026-03-02T13:45:07Z")]),
        EVENT_SCHEMA,
    ))
    assert log_counters(events, _lookup(spark), FIVE_METRICS).count() > 0
    with pytest.raises(ERRORS, match="event time"):
        log_counters(events, _lookup(spark), FIVE_METRICS, on_error="fail").collect()
