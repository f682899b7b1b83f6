"""Decoding bare Avro datums: fixed bytes, damaged payloads and round trips."""

import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logtally.sources.avro_binary import (
    UnsupportedSchema,
    decode_datums,
    encode_datum,
    parse_record_schema,
)

EVENT_SCHEMA = (
    '{"type": "record", "name": "Event", "fields": ['
    '{"name": "ipv4", "type": "string"}, {"name": "clientId", "type": "string"},'
    '{"name": "timestamp", "type": "string"}, {"name": "requestUri", "type": "string"},'
    '{"name": "status", "type": "int"}, {"name": "contentSize", "type": "long"},'
    '{"name": "referrer", "type": "string"}, {"name": "useragent", "type": "string"}]}'
)
FIELDS = parse_record_schema(EVENT_SCHEMA)

# ("1.2.3.4", "c", "t", "GET /a/b/p", 200, 1234, "-", "u") written by hand.
KNOWN = bytes.fromhex(
    "0e312e322e332e34 0263 0274 14474554202f612f622f70 9003 a413 022d 0275".replace(" ", "")
)


def decode(values):
    return decode_datums(pa.array(values, pa.binary()), FIELDS)


def test_known_bytes_decode_to_known_record():
    out = decode([KNOWN])
    assert out.ok.tolist() == [True]
    row = {k: v.to_pylist()[0] for k, v in out.columns.items()}
    assert row == {
        "ipv4": "1.2.3.4", "clientId": "c", "timestamp": "t", "requestUri": "GET /a/b/p",
        "status": 200, "contentSize": 1234, "referrer": "-", "useragent": "u",
    }


def test_damaged_payloads_are_rejected_with_reasons():
    header = b"\x00\x00\x00\x00\x01" + KNOWN
    negative_length = b"\x01" + KNOWN[1:]
    runaway_varint = b"\xff" * 12
    out = decode([KNOWN + b"\x01\x02", KNOWN[:-1], header, None, b"", negative_length, runaway_varint])
    assert out.ok.tolist() == [True, False, False, False, False, False, False]
    assert out.reason == [None, "malformed", "malformed", "null", "empty", "malformed", "malformed"]


def test_invalid_utf8_is_repaired_and_rejects_nothing():
    out = decode([KNOWN.replace(b"\x0e1.2.3.4", b"\x0e1.\xe2\x82.\xff4"), KNOWN])
    assert out.ok.all()
    assert out.columns["ipv4"].to_pylist() == ["1.\ufffd.\ufffd4", "1.2.3.4"]
    assert out.columns["useragent"].to_pylist() == ["u", "u"]


def test_only_wanted_fields_are_copied():
    record = {"ipv4": "", "clientId": "", "timestamp": "", "requestUri": "r" * 500_000, "status": 1, "contentSize": 2, "referrer": "-", "useragent": ""}
    values = pa.array([encode_datum(FIELDS, record)] * 100, pa.binary())  # 50 MB
    tracemalloc.start()
    before = pa.total_allocated_bytes()
    out = decode_datums(values, FIELDS, {"status"})
    assert tracemalloc.get_traced_memory()[1] < 1 << 20 and pa.total_allocated_bytes() - before < 1 << 20
    tracemalloc.stop()
    assert list(out.columns) == ["status"] and out.columns["status"].to_pylist() == [1] * 100


def test_int_outside_32_bits_is_malformed():
    raw = encode_datum(FIELDS, {
        "ipv4": "", "clientId": "", "timestamp": "", "requestUri": "",
        "status": 2**31, "contentSize": 0, "referrer": "", "useragent": "",
    })
    assert decode([raw]).ok.tolist() == [False]


def test_nullable_union_and_other_primitives_round_trip():
    schema = parse_record_schema(
        '{"type":"record","name":"R","fields":[{"name":"a","type":["null","string"]},'
        '{"name":"b","type":"double"},{"name":"c","type":"boolean"},{"name":"d","type":["long","null"]},'
        '{"name":"e","type":"bytes"},{"name":"f","type":"float"}]}'
    )
    records = [
        {"a": None, "b": 1.5, "c": True, "d": 7, "e": b"\x00\x01", "f": 0.25},
        {"a": "zz", "b": -2.0, "c": False, "d": None, "e": b"", "f": -1.0},
    ]
    out = decode_datums(pa.array([encode_datum(schema, r) for r in records], pa.binary()), schema)
    assert out.ok.all()
    got = [dict(zip(out.columns, vals)) for vals in zip(*[c.to_pylist() for c in out.columns.values()])]
    assert got == records


def test_unsupported_schemas_are_refused():
    with pytest.raises(UnsupportedSchema):
        parse_record_schema('{"type":"record","name":"R","fields":[{"name":"a","type":{"type":"array","items":"int"}}]}')
    with pytest.raises(UnsupportedSchema):
        parse_record_schema('"string"')


text = st.text(max_size=300)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.fixed_dictionaries({
    "ipv4": text, "clientId": text, "timestamp": text, "requestUri": st.text(max_size=5000),
    "status": st.integers(-(2**31), 2**31 - 1), "contentSize": st.integers(-(2**63), 2**63 - 1),
    "referrer": text, "useragent": text,
}), min_size=1, max_size=40), st.data())
def test_encode_decode_round_trip_and_every_truncation_fails(records, data):
    payloads = [encode_datum(FIELDS, r) for r in records]
    out = decode(payloads)
    assert out.ok.all()
    got = [dict(zip(out.columns, vals)) for vals in zip(*[c.to_pylist() for c in out.columns.values()])]
    assert got == records
    i = data.draw(st.integers(0, len(payloads) - 1))
    cut = data.draw(st.integers(1, len(payloads[i])))
    assert decode([payloads[i][:-cut]]).ok.tolist() == [False]
