import zlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logtally.llm.mixing import MAX_REPEATS, block_quotas, mix, mix_documents, mixed_documents, source_targets
from logtally.llm.sharding import shard_documents, sharded_documents, slot_map
from logtally.llm.tables import word_count
from odd_rows import ODD


def targets_by_hand(sizes, weights=(1, 2, 3)):
    """Share the total by weight, stop sources at their limit, and share the rest again until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, full = {}, set()
    while len(target) < len(sizes):
        rest = sum(sizes.values()) - sum(MAX_REPEATS * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        over = {s for s in names if s not in full and rest * weight[s] / open_weight > MAX_REPEATS * sizes[s]}
        if not over:
            return {s: MAX_REPEATS * sizes[s] if s in full else rest * weight[s] / open_weight for s in names}
        full |= over
    return target


def test_targets_share_the_excess_again(spark):
    sizes = {"a": 1000, "b": 10, "c": 40, None: 500, "é": 3, "d": 0}
    found = {r["source"]: r["target"] for r in source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()}
    want = targets_by_hand(sizes)
    assert found.keys() == want.keys() and all(abs(found[s] - want[s]) < 1e-6 for s in want)


def test_quotas_go_to_the_highest_quotients(spark):
    targets = [("a", 530.0), ("b", 240.0), ("c", 160.0), ("d", 69.0), (None, 1.0)]
    seats = sorted(((t / (2 * k + 1), s or "") for s, t in targets for k in range(200)), reverse=True)[:100]
    rows = spark.createDataFrame([(0, s, t) for s, t in targets], "shard long, source string, target double")
    found = {r["source"] or "": r["quota"] for r in block_quotas(rows, block_words=10).collect()}
    assert found == {s or "": sum(name == (s or "") for _, name in seats) for s, _ in targets}


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 60), st.integers(0, 5000)), min_size=1, max_size=30))
def test_quotas_by_divisor_equal_seat_by_seat(spark, targets):
    rows = [(f"s{i:02}", float(t)) for i, t in enumerate(targets)]
    quotient = {s: (t, 0) for s, t in rows}
    for _ in range(int(sum(targets) / 10 + 0.5)):
        best = max(quotient, key=lambda s: (quotient[s][0] / (2 * quotient[s][1] + 1), [-ord(c) for c in s]))
        quotient[best] = (quotient[best][0], quotient[best][1] + 1)
    for contested in (0, 10_000):
        found = block_quotas(spark.createDataFrame(rows, "source string, target double"), block_words=10, contested=contested).collect()
        assert {r["source"]: r["quota"] for r in found} == {s: n for s, (_, n) in quotient.items()}


def test_small_sources_meet_their_target_beside_large_ones(documents_of):
    rows = [(i, "w " * 400, None, "large") for i in range(900)] + [(1000 + i, "five words are in here", None, "small") for i in range(100)]
    rows += [(2000 + i, "x", None, f"tiny{i:03}") for i in range(40)] + [(None, f"without id {i}", None, "large") for i in range(50)]
    for shard_words in (5000, 1_000_000):
        found = mix(documents_of(rows), word_count(F.col("text")), shard_words=shard_words).groupBy("doc.source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target"))
        for r in found.collect():
            assert abs(r["taken"] - r["target"]) <= max(16, 0.02 * r["target"]), r


def test_mixed_documents_columns(spark, small_dir):
    found = mixed_documents(spark, small_dir)
    assert found.dtypes == [("doc_id", "bigint"), ("size", "bigint"), ("source_size", "bigint"), ("target", "double"), ("taken", "bigint")]
    assert found.where("taken > 3 * size or taken < 0 or taken is null").count() == 0
    assert found.count() == spark.read.parquet(f"{small_dir}/documents.parquet").count()


def test_mix_meets_targets_and_repeats(documents_of):
    rows = [(i, "w " * (50 + i % 70), None, "abc"[i % 3] if i % 7 else None) for i in range(400)] + ODD
    docs = documents_of(rows)
    words = word_count(F.col("text"))
    found = mix(docs, words, shard_words=5000).collect()
    assert len(found) == len(rows)
    assert all(r["taken"] <= MAX_REPEATS * r["size"] for r in found)
    for source in {r["doc"]["source"] for r in found}:
        own = [r for r in found if r["doc"]["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 0.05 * own[0]["target"] + 64
    again = {r["doc"]["doc_id"]: r["taken"] for r in mix(docs.repartition(7), words, shard_words=5000).collect()}
    assert again == {r["doc"]["doc_id"]: r["taken"] for r in found}
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= MAX_REPEATS
    assert mix_documents(documents_of([])).count() == 0


def test_shards_are_even_and_slots_mostly_stay(spark):
    slots = spark.createDataFrame([(i, 100 + i * 37 % 91) for i in range(600)], "virtual_slot int, bytes long")
    first = slot_map(slots, 8).cache()
    loads = {r[0]: r[1] for r in first.join(slots, "virtual_slot").groupBy("shard").agg(F.sum("bytes")).collect()}
    assert set(loads) == set(range(8)) and max(loads.values()) - min(loads.values()) <= 190
    second = slot_map(slots, 9, previous=first)
    moved = first.alias("a").join(second.alias("b"), "virtual_slot").where("a.shard <> b.shard")
    assert {r["version"] for r in second.collect()} == {2}
    assert 50 <= moved.count() <= 85
    assert slot_map(slots.limit(0), 8).count() == 0


def test_every_document_gets_one_shard(documents_of):
    docs = documents_of([(i, "x" * i, None, None) for i in range(300)] + ODD)
    found = shard_documents(docs, 4)
    assert found.columns == [*docs.columns, "shard"]
    assert found.count() == docs.count() and found.select("shard").distinct().count() == 4
    assert shard_documents(documents_of([]), 4).count() == 0


def test_a_kept_map_moves_only_what_balance_needs(documents_of, scratch_dir):
    docs = documents_of([(i, "x" * (i % 50), None, None) for i in range(5000)])
    more = docs.unionByName(documents_of([(5000 + i, "x" * (i % 50), None, None) for i in range(500)]))

    def run(docs, shards=8):
        return {r["doc_id"]: r["shard"] for r in shard_documents(docs, shards, f"{scratch_dir}/map").collect()}

    first, again, grown, wider = run(docs), run(docs), run(more), run(more, 9)
    assert again == first
    assert sum(grown[i] != first[i] for i in first) < 0.03 * len(first)
    assert all(wider[i] in (grown[i], 8) for i in grown) or sum(wider[i] != grown[i] for i in grown) < 0.15 * len(grown)


def test_sharded_documents_columns(spark, small_dir):
    found = [r.asDict() for r in sharded_documents(spark, small_dir).collect()]
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in found} == {i: (len(t) + 1, zlib.crc32(t)) for i, t in texts.items()}
    assert {(r["law"], r["grown_shard"]) for r in found} == {("bytes", None)}
    for shard in range(16):
        own = [r for r in found if r["shard"] == shard]
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
