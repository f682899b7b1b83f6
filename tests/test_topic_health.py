"""Topic health jobs against brute-force answers on small made-up topics."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from logtally.operators import topic_health

SCHEMA = "partition bigint, offset bigint, value binary, timestamp timestamp"


def _messages(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _random_topic(seed=7):
    """A made-up topic: random offsets with holes, null payloads and a copied row."""
    rng = random.Random(seed)
    rows = []
    base = dt.datetime(2026, 3, 2, 12, 0, 0)
    for p in range(3):
        offsets = sorted(rng.sample(range(0, 60), rng.randint(1, 40)))
        for o in offsets:
            value = None if rng.random() < 0.1 else bytes([rng.randint(0, 2)])
            rows.append((p, o, value, base + dt.timedelta(milliseconds=rng.randint(0, 5000))))
        rows.append((p, offsets[0], rows[-1][2], rows[-1][3]))  # a copy of a row under a present offset
    return rows


def test_offset_gaps_across_small_blocks(spark):
    rows = _random_topic()
    got = topic_health.offset_gaps(_messages(spark, rows), block=4).collect()
    want = set()
    for p in {r[0] for r in rows}:
        offs = sorted({r[1] for r in rows if r[0] == p})
        for a, b in zip(offs, offs[1:]):
            if b > a + 1:
                want.add((p, a + 1, b, b - a - 1))
    assert {tuple(r) for r in got} == want


def test_offset_ranks_are_dense_per_partition(spark):
    rows = [r for r in _random_topic(11)]
    unique = {(r[0], r[1]): r for r in rows}
    df = _messages(spark, list(unique.values()))
    got = {(r["partition"], r["offset"]): r["rank"] for r in topic_health.offset_ranks(df, block=5).collect()}
    for p in {k[0] for k in unique}:
        offs = sorted(o for (q, o) in unique if q == p)
        for i, o in enumerate(offs, 1):
            assert got[(p, o)] == i


def test_duplicate_payloads_match_brute_force(spark):
    rows = _random_topic(3)
    got = {tuple(r) for r in topic_health.duplicate_payloads(_messages(spark, rows)).collect()}
    groups = {}
    for p, o, v, t in rows:
        if v is not None:
            groups.setdefault((p, v), []).append((o, t))
    want = set()
    for (p, _), members in groups.items():
        if len(members) >= 2:
            offs = [m[0] for m in members]
            times = [m[1] for m in members]
            span = int((max(times) - min(times)).total_seconds() * 1000)
            want.add((p, min(offs), len(members), max(offs), span))
    assert got == want


def test_peak_second_prefers_earliest_on_ties(spark):
    t = dt.datetime(2026, 3, 2, 12, 0, 0)
    rows = [(0, i, b"x", t + dt.timedelta(seconds=s, milliseconds=ms)) for i, (s, ms) in
            enumerate([(5, 1), (5, 900), (2, 0), (2, 999), (9, 0)])]
    out = topic_health.peak_partition_rates(_messages(spark, rows), cap=1).collect()
    assert [(r["peak_second"], r["peak_records"], r["over_cap"]) for r in out] == [(t + dt.timedelta(seconds=2), 2, True)]


def test_positions_never_move_back(spark):
    stored = spark.createDataFrame([(0, 50), (1, 2), (9, 4)], "partition bigint, offset bigint")
    rows = [(0, 10, b"x", dt.datetime(2026, 3, 2)), (1, 7, None, dt.datetime(2026, 3, 2)), (2, 0, b"", dt.datetime(2026, 3, 2))]
    got = {r[0]: r[1] for r in topic_health.upsert_positions(stored, _messages(spark, rows)).collect()}
    assert got == {0: 50, 1: 8, 2: 1, 9: 4}


topics = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 40)), min_size=1, max_size=80)


@settings(max_examples=12, deadline=None)
@given(topics, st.integers(1, 8))
def test_gaps_and_ranks_for_any_block_size(spark, pairs, block):
    rows = [(p, o, b"x", dt.datetime(2026, 3, 2)) for p, o in pairs]
    df = _messages(spark, rows)
    got_gaps = {tuple(r) for r in topic_health.offset_gaps(df, block=block).collect()}
    want_gaps = set()
    for p in {r[0] for r in rows}:
        offs = sorted({o for q, o in pairs if q == p})
        want_gaps |= {(p, a + 1, b, b - a - 1) for a, b in zip(offs, offs[1:]) if b > a + 1}
    assert got_gaps == want_gaps
    unique = _messages(spark, [(p, o, b"x", dt.datetime(2026, 3, 2)) for p, o in set(pairs)])
    ranks = {(r["partition"], r["offset"]): r["rank"] for r in topic_health.offset_ranks(unique, block=block).collect()}
    for p in {r[0] for r in rows}:
        for i, o in enumerate(sorted({o for q, o in pairs if q == p}), 1):
            assert ranks[(p, o)] == i


def test_gaps_shuffle_bitmaps_instead_of_offsets(spark):
    rows = [(p, o) for p in (0, 1) for o in range(100_000) if o % 40_000 != 7 and not 50_000 <= o < 50_003]
    gaps = topic_health.offset_gaps(spark.createDataFrame(rows, "partition bigint, offset bigint"))
    assert sorted(tuple(r) for r in gaps.collect()) == [
        (p, start, end, end - start) for p in (0, 1) for start, end in ((7, 8), (40_007, 40_008), (50_000, 50_003), (80_007, 80_008))
    ]
    plan = gaps._jdf.queryExecution().executedPlan().toString()
    assert "partial_bitmap_construct_agg" in plan
