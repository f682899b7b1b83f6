"""Repair of invalid UTF-8: cases by hand, and any bytes against Python's own decoder."""

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from logtally.sources.utf8 import as_text


@pytest.mark.parametrize(
    "raw, text",
    [
        (b"a\xffb", "a�b"),  # a byte that starts nothing
        (b"\x80\x81x", "��x"),  # continuation bytes alone
        (b"\xe2\x82", "�"),  # a euro sign cut off
        (b"\xe2\x82a\xf0\x9f\x98", "�a�"),
        (b"\xf0\x9f\x98\x80\xc3", "\U0001f600�"),
        (b"\xc0\xaf", "��"),  # an overlong slash
        (b"\xed\xa0\x80", "���"),  # an encoded surrogate
        (b"\xf4\x90\x80\x80", "����"),  # beyond the last character
        (b"", ""),
    ],
)
def test_invalid_parts_become_one_replacement_each(raw, text):
    assert as_text(pa.array([raw, b"\xff"], pa.binary())).to_pylist() == [text, "�"]


def test_sequences_do_not_reach_into_the_next_text():
    values = pa.array([b"x", b"\xe2\x82", b"\xac", None, b"\xc3", b"\xa4"], pa.binary())
    assert as_text(values).to_pylist() == ["x", "�", "�", None, "�", "�"]
    assert as_text(values.slice(2, 3)).to_pylist() == ["�", None, "�"]
    assert as_text(values.cast(pa.large_binary())).to_pylist() == as_text(values).to_pylist()


#: Bytes at the edges of what lead bytes allow, so that drawn texts are often nearly valid.
EDGES = [0x00, 0x41, 0x7F, 0x80, 0x8F, 0x90, 0x9F, 0xA0, 0xBF, 0xC1, 0xC2, 0xDF, 0xE0, 0xE1, 0xEC, 0xED, 0xEF, 0xF0, 0xF1, 0xF4, 0xF5, 0xFF]
near_text = st.lists(st.sampled_from(EDGES), max_size=12).map(bytes)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.one_of(near_text, st.binary(max_size=20), st.text(max_size=5).map(str.encode)), min_size=1, max_size=8))
@example([b"\xf0\x90\x80"])
def test_any_bytes_as_python_decodes_them(texts):
    assert as_text(pa.array(texts, pa.binary())).to_pylist() == [t.decode("utf-8", "replace") for t in texts]
