"""Repairing text that isn't valid UTF-8, for a whole Arrow column at once.

A lead byte always starts a new character, so how much of a valid sequence
follows each one can be told for all bytes side by side.  What is left over is
invalid: a lead byte with the part of a sequence that it did get, and every
continuation byte that belongs to none.  Each such part becomes one U+FFFD.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

REPLACEMENT = "�".encode()

#: Lead bytes, the length of their sequences, and the second bytes they allow: first, last, length, low, high.
SEQUENCES = (
    (0x00, 0x7F, 1, 0x00, 0x00), (0xC2, 0xDF, 2, 0x80, 0xBF), (0xE0, 0xE0, 3, 0xA0, 0xBF), (0xE1, 0xEC, 3, 0x80, 0xBF), (0xED, 0xED, 3, 0x80, 0x9F),
    (0xEE, 0xEF, 3, 0x80, 0xBF), (0xF0, 0xF0, 4, 0x90, 0xBF), (0xF1, 0xF3, 4, 0x80, 0xBF), (0xF4, 0xF4, 4, 0x80, 0x8F),
)


def _lead_tables() -> np.ndarray:
    """Length, low and high by lead byte; length 9 for bytes that start nothing."""
    table = np.zeros((3, 256), np.uint8)
    table[0] = 9
    for first, last, *values in SEQUENCES:
        table[:, first : last + 1] = np.array(values, np.uint8)[:, None]
    return table


def repaired(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts that lie end to end in ``data``, with their new offsets, all valid.

    No sequence reaches from one text into the next.
    """
    length, low, high = _lead_tables()[:, data]
    follows = (data & 0xC0) == 0x80
    last = np.zeros(len(data) + 4, bool)  # whether a text ends before this byte
    last[offsets] = True
    taken = np.where(follows, 0, 1).astype(np.uint8)  # bytes of its sequence that each lead byte got
    going = ~follows
    for k in (1, 2, 3):
        after = np.zeros(len(data), np.uint8)
        after[:-k] = data[k:]
        fits = (after >= low) & (after <= high) if k == 1 else (after & 0xC0) == 0x80
        going = going & (length > k) & (length <= 4) & fits & ~last[k : k + len(data)]
        taken += going
    valid = taken == length
    covered = ~follows
    for k in (1, 2, 3):
        covered[k:] |= taken[:-k] > k
    width = (covered & follows).astype(np.int64)  # continuation bytes stay with their lead byte
    lead = np.flatnonzero(~follows & ~valid)
    width[valid & ~follows] = 1
    for k in (1, 2, 3):
        partial = lead[taken[lead] > k]
        width[partial + k] = 0
    broken = np.append(lead, np.flatnonzero(follows & ~covered))
    width[broken] = len(REPLACEMENT)
    ends = np.append(0, np.cumsum(width))
    out = np.repeat(data, width)
    for k, byte in enumerate(REPLACEMENT):
        out[ends[broken] + k] = byte
    return out, ends[offsets]


def as_text(values: pa.Array) -> pa.Array:
    """A binary column as text.  Valid columns, the usual case, cost one check; others are repaired."""
    large = pa.types.is_large_binary(values.type)
    try:
        return values.cast(pa.large_string() if large else pa.string())
    except pa.ArrowInvalid:
        missing = values.is_null()
        values = values.fill_null(b"")
        offsets = np.frombuffer(values.buffers()[1], np.int64 if large else np.int32)[values.offset : values.offset + len(values) + 1].astype(np.int64)
        data, offsets = repaired(np.frombuffer(values.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0])
        text = pa.Array.from_buffers(pa.large_string(), len(values), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        return pc.if_else(missing, None, text)
