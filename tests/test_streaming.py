"""Streams equal batch results however the input is split, retried or restarted."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import StreamingQueryException

from logtally.operators.counters import FIVE_METRICS, FOUR_METRICS, log_counters, page_views
from logtally.sources.topic import decode_messages, decoded_events
from logtally.streaming.counters import LogCounterJob
from logtally.streaming.sources import file_topic_stream
from logtally.streaming.stores import BatchStore
from logtally.streaming.top_pages import TopPagesJob

from tests.topic_fixture import EVENT_SCHEMA, LOOKUP, MESSAGE_SCHEMA, make_messages, write_files


def _lookup(spark):
    """The made-up prefix lookup of the test topic."""
    return spark.createDataFrame(LOOKUP, "prefix string, country string")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _batch_counts(spark, rows, metrics=FOUR_METRICS):
    events = decoded_events(decode_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA), EVENT_SCHEMA))
    return _rows(log_counters(events, _lookup(spark), metrics))


@pytest.mark.parametrize("metrics", [FOUR_METRICS, FIVE_METRICS])
def test_stream_in_batches_equals_one_batch(spark, scratch_dir, metrics):
    rows = make_messages()
    folder = write_files(spark, rows, f"{scratch_dir}/topic", pieces=3)
    job = LogCounterJob(BatchStore(spark, f"{scratch_dir}/store"), EVENT_SCHEMA, _lookup(spark), metrics)
    job.run_available(file_topic_stream(spark, folder, max_files_per_trigger=1))
    assert job.store.read("batches").count() == 3
    assert _rows(job.totals()) == _batch_counts(spark, rows, metrics)
    audit = job.store.read("audit").groupBy("partition").agg(F.sum("records").alias("n")).collect()
    assert sum(r["n"] for r in audit) == len(rows)


def test_restart_after_written_but_unfinished_batch(spark, scratch_dir):
    rows = make_messages(seed=9)
    folder = write_files(spark, rows, f"{scratch_dir}/topic", pieces=4)
    root = f"{scratch_dir}/store"

    def job():
        return LogCounterJob(BatchStore(spark, root), EVENT_SCHEMA, _lookup(spark))

    first = job()

    def write_then_fail(batch, batch_id):
        first.process_batch(batch, batch_id)
        if batch_id == 1:
            raise RuntimeError("made-up crash after the batch wrote its counts")

    with pytest.raises(StreamingQueryException):
        first.run_available(file_topic_stream(spark, folder, max_files_per_trigger=1), process=write_then_fail)
    assert first.store.read("batches").count() == 2
    job().run_available(file_topic_stream(spark, folder, max_files_per_trigger=1))
    again = job()
    again.run_available(file_topic_stream(spark, folder, max_files_per_trigger=1))
    assert again.store.read("batches").count() == 4
    assert _rows(again.totals()) == _batch_counts(spark, rows)


def test_empty_batch_changes_nothing(spark, scratch_dir):
    rows = make_messages(n=60, seed=2)
    folder = f"{scratch_dir}/topic"
    write_files(spark, rows, folder, pieces=1)
    spark.createDataFrame([], MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    job = LogCounterJob(BatchStore(spark, f"{scratch_dir}/store"), EVENT_SCHEMA, _lookup(spark))
    job.run_available(file_topic_stream(spark, folder, max_files_per_trigger=1))
    assert _rows(job.totals()) == _batch_counts(spark, rows)


def test_event_rejects_keep_other_metrics(spark, scratch_dir):
    rows = make_messages(n=200, seed=4)
    folder = write_files(spark, rows, f"{scratch_dir}/topic", pieces=1)
    job = LogCounterJob(BatchStore(spark, f"{scratch_dir}/store"), EVENT_SCHEMA, _lookup(spark))
    job.run_available(file_topic_stream(spark, folder))
    reasons = {r[0] for r in job.store.read("rejects").select("reason").distinct().collect()}
    assert {"no page", "no prefix", "malformed"} <= reasons
    totals = {(r[0], r[1]): r[2] for r in job.totals().collect()}
    decoded = decoded_events(decode_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA), EVENT_SCHEMA)).count()
    assert sum(v for (m, _), v in totals.items() if m == "status_counter") == decoded


def test_top_pages_summary_bounds(spark, scratch_dir):
    rows = make_messages(n=600, seed=12)
    folder = write_files(spark, rows, f"{scratch_dir}/topic", pieces=5)
    capacity = 4
    job = TopPagesJob(BatchStore(spark, f"{scratch_dir}/store"), EVENT_SCHEMA, capacity=capacity)
    job.run_available(file_topic_stream(spark, folder, max_files_per_trigger=1))
    events = decoded_events(decode_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA), EVENT_SCHEMA))
    exact = {r["page"]: r["count"] for r in page_views(events).collect()}
    n = sum(exact.values())
    summary, views, slack = job._state_before(None)
    kept = {r["page"]: r["count"] for r in summary.collect()}
    assert views == n and len(kept) <= capacity and slack <= n / (capacity + 1)
    for page, count in exact.items():
        assert kept.get(page, 0) <= count <= kept.get(page, 0) + slack
    report = {r["page"]: r["est_count"] for r in job.report(n=3, min_share=0.05).collect()}
    for page, est in report.items():
        assert exact[page] <= est <= exact[page] + slack and exact[page] >= 0.05 * n


def test_counting_from_stored_positions(spark, scratch_dir):
    from logtally.operators.topic_health import advance_positions

    rows = make_messages(n=240, seed=31)
    folder = write_files(spark, rows, f"{scratch_dir}/topic", pieces=2)
    stored = spark.createDataFrame([(0, 10), (1, 10_000)], "partition bigint, offset bigint")
    job = LogCounterJob(BatchStore(spark, f"{scratch_dir}/store"), EVENT_SCHEMA, _lookup(spark), positions=stored)
    job.run_available(file_topic_stream(spark, folder, max_files_per_trigger=1))
    unread = [r for r in rows if (r[3] == 0 and r[4] >= 10) or r[3] == 2]
    assert _rows(job.totals()) == _batch_counts(spark, unread)
    reached = job.store.read("audit").groupBy("partition").agg(F.max("until_offset").alias("offset"))
    positions = {r[0]: r[1] for r in advance_positions(stored, reached).collect()}
    ends = {p: max(r[4] for r in rows if r[3] == p) + 1 for p in (0, 2)}
    assert positions == {0: ends[0], 1: 10_000, 2: ends[2]}


def test_compacted_totals_equal_plain_totals(spark, scratch_dir):
    rows = make_messages(n=300, seed=41)
    folder = write_files(spark, rows, f"{scratch_dir}/topic", pieces=5)
    job = LogCounterJob(BatchStore(spark, f"{scratch_dir}/store"), EVENT_SCHEMA, _lookup(spark), compact_every=2)
    job.run_available(file_topic_stream(spark, folder, max_files_per_trigger=1))
    assert job.store.latest_snapshot("increments") == 3
    assert _rows(job.totals()) == _batch_counts(spark, rows)
    # A half-written snapshot (no success marker) is ignored.
    spark.createDataFrame([("status_counter", "200", 10**6)], "metric string, key string, count bigint") \
        .write.parquet(job.store.snapshot_path("increments", 4) + "/_temporary/0")
    assert job.store.latest_snapshot("increments") == 3
    assert _rows(job.totals()) == _batch_counts(spark, rows)


def test_compacting_the_same_batch_again_is_stable(spark, scratch_dir):
    rows = make_messages(n=200, seed=43)
    folder = write_files(spark, rows, f"{scratch_dir}/topic", pieces=4)
    job = LogCounterJob(BatchStore(spark, f"{scratch_dir}/store"), EVENT_SCHEMA, _lookup(spark), compact_every=2)
    job.run_available(file_topic_stream(spark, folder, max_files_per_trigger=1))
    job.store.compact("increments", 3)
    job.store.compact("increments", 3)
    assert _rows(job.totals()) == _batch_counts(spark, rows)


def test_redelivered_log_lines_count_once_across_batches(spark, scratch_dir):
    from logtally.plans.access_lines import LINE_KEYS
    from logtally.operators.counters import log_counters as count_events
    from logtally.sources.access_lines import as_events, distinct_lines, parse_lines
    from logtally.streaming.access_lines import AccessLineCounterJob
    from logtally.streaming.sources import file_stream

    # Made-up server log lines; the second delivery repeats two lines of the first.
    def line(i, status=200):
        return f'10.{1 + i % 3}.0.{i} - - [02/Mar/2026:10:00:{i:02d} +0000] "GET /shop/toys/sku-{i % 4} HTTP/1.1" {status} 10 "-" "ua"'

    first = [("edge-001/access.log.2026-03-02", i, line(i)) for i in range(1, 8)]
    second = first[2:4] + [("edge-001/access.log.2026-03-02", i, line(i, 404)) for i in range(8, 12)]
    folder = f"{scratch_dir}/lines"
    for part in (first, second):
        spark.createDataFrame(part, "file string, line_no bigint, line string").coalesce(1) \
            .write.mode("append").parquet(folder)
    job = AccessLineCounterJob(BatchStore(spark, f"{scratch_dir}/store"), _lookup(spark))
    job.run_available(file_stream(spark, folder, max_files_per_trigger=1))
    everything = spark.createDataFrame(first + second, "file string, line_no bigint, line string")
    want = _rows(count_events(as_events(parse_lines(distinct_lines(everything))), _lookup(spark)))
    assert _rows(job.totals()) == want
    assert job.store.read("keys").select(*LINE_KEYS).count() == 11


def test_starting_offsets_json_from_positions(spark):
    import json

    from logtally.streaming.sources import starting_offsets_json

    positions = spark.createDataFrame([(0, 592), (3, 0)], "partition bigint, offset bigint")
    assert json.loads(starting_offsets_json(positions, "access_logs")) == {"access_logs": {"0": 592, "3": 0}}


def test_unfinished_batch_folder_is_not_counted_and_orphan_store_is_refused(spark, scratch_dir):
    rows = make_messages(n=120, seed=51)
    folder = write_files(spark, rows, f"{scratch_dir}/topic", pieces=2)
    store = BatchStore(spark, f"{scratch_dir}/store")
    job = LogCounterJob(store, EVENT_SCHEMA, _lookup(spark))
    job.run_available(file_topic_stream(spark, folder, max_files_per_trigger=1))
    want = _batch_counts(spark, rows)
    # Made-up leftovers of a write cut off before it finished: data files but no success marker.
    spark.createDataFrame([("status_counter", "200", 10**6)], "metric string, key string, count bigint") \
        .write.parquet(f"{scratch_dir}/partial")
    import shutil
    shutil.copytree(f"{scratch_dir}/partial", store.path("increments") + "/batch_id=7",
                    ignore=shutil.ignore_patterns("_SUCCESS"))
    assert _rows(job.totals()) == want
    orphan = BatchStore(spark, f"{scratch_dir}/orphan")
    spark.createDataFrame([("status_counter", "200", 1)], "metric string, key string, count bigint") \
        .write.parquet(orphan.path("increments") + "/batch_id=0")
    with pytest.raises(RuntimeError, match="without a checkpoint"):
        LogCounterJob(orphan, EVENT_SCHEMA, _lookup(spark)).start(file_topic_stream(spark, folder))


def test_stream_can_start_on_an_empty_landing_folder(spark, scratch_dir):
    import os

    from logtally.streaming.sources import TOPIC_SCHEMA

    folder = f"{scratch_dir}/landing"
    os.makedirs(folder)
    job = LogCounterJob(BatchStore(spark, f"{scratch_dir}/store"), EVENT_SCHEMA, _lookup(spark))
    job.run_available(file_topic_stream(spark, folder, schema=TOPIC_SCHEMA))
    rows = make_messages(n=50, seed=61)
    write_files(spark, rows, folder, pieces=1)
    job.run_available(file_topic_stream(spark, folder, schema=TOPIC_SCHEMA))
    assert _rows(job.totals()) == _batch_counts(spark, rows)


def test_log_line_stream_survives_empty_cut_off_and_undated_batches(spark, scratch_dir):
    from logtally.streaming.access_lines import AccessLineCounterJob

    schema = "file string, line_no bigint, line string"
    text = '10.1.0.1 - - [02/Mar/2026:10:00:00 +0000] "GET /shop/toys/sku-1 HTTP/1.1" 200 10 "-" "ua"'  # made up
    batches = [
        spark.createDataFrame([], schema),
        spark.createDataFrame([("edge-001/access.log.2026-03-02", 1, text)], schema),
        spark.createDataFrame([("edge-001/x", 1, text), ("edge-001/access.log.2026-03-02", 1, text)], schema),
    ]
    store = BatchStore(spark, f"{scratch_dir}/store")
    os.makedirs(f"{scratch_dir}/store/keys/batch_id=0/_temporary")  # what a write leaves that was cut off
    job = AccessLineCounterJob(store, _lookup(spark))
    for batch_id, batch in enumerate(batches):
        job.process_batch(batch, batch_id)
    assert {r["metric"]: r["count"] for r in job.totals().collect()}["status_counter"] == 2


def test_stored_jobs_go_on_from_their_store(spark, small_dir, scratch_dir):
    from logtally.plans import streams, topic

    for job in [streams.stream_log_counters, streams.stream_from_committed_offsets, streams.stream_volume_by_minute,
                topic.upsert_committed_offsets]:
        root = f"{scratch_dir}/{job.__name__}"
        first = _rows(job(spark, small_dir, store_root=root))
        assert first and _rows(job(spark, small_dir, store_root=root)) == first, job.__name__


def test_each_message_is_decoded_once_per_batch(spark, scratch_dir):
    rows = make_messages(n=400, seed=15)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    batch = spark.createDataFrame(rows, MESSAGE_SCHEMA).repartition(4)
    job = LogCounterJob(BatchStore(spark, f"{scratch_dir}/store"), EVENT_SCHEMA, _lookup(spark), FIVE_METRICS)
    job.process_batch(batch.mapInArrow(counted, batch.schema), 0)
    assert read.value == len(rows)
    assert job.store.read("batches").collect() == [(len(rows), 0)]
    assert _rows(job.totals()) == _batch_counts(spark, rows, FIVE_METRICS)


def test_following_job_takes_a_cap_and_notes_idle_triggers(spark, small_dir, scratch_dir):
    import shutil
    import time

    from logtally.plans.streams import follow_log_counters

    for table in ("schema_registry", "ip_prefixes"):
        shutil.copy(f"{small_dir}/{table}.parquet", scratch_dir)
    rows = make_messages(n=90, seed=8)
    write_files(spark, rows, f"{scratch_dir}/log_messages.parquet", pieces=3)
    spark.conf.set("spark.sql.streaming.noDataProgressEventInterval", "200")
    query = follow_log_counters(spark, scratch_dir, f"{scratch_dir}/store", seconds=0, cap=1)
    store = BatchStore(spark, f"{scratch_dir}/store")
    try:
        until = time.time() + 90
        while time.time() < until and not os.path.exists(store.path("idle") + "/_SUCCESS"):
            time.sleep(0.2)
    finally:
        query.stop()
        spark.conf.unset("spark.sql.streaming.noDataProgressEventInterval")
    assert store.read("batches").agg(F.count("*"), F.sum("records")).first() == (3, len(rows))
    assert spark.read.parquet(store.path("idle")).where("at is not null").count() > 0


def test_offsets_that_a_queue_reports_become_ranges():
    from logtally.streaming.counters import partition_ranges

    end = '{"access_logs": {"0": 20, "1": 7, "2": 3}}'
    assert partition_ranges(None, end) == [("access_logs", 0, 0, 20), ("access_logs", 1, 0, 7), ("access_logs", 2, 0, 3)]
    assert partition_ranges('{"access_logs": {"0": 12, "1": 7}}', end) == [("access_logs", 0, 12, 20), ("access_logs", 2, 0, 3)]
    assert partition_ranges('{"logOffset": 1}', '{"logOffset": 2}') == []
    assert partition_ranges("3", "4") == partition_ranges(None, None) == []


def test_audit_cuts_large_batches_at_the_cap(spark, scratch_dir):
    from logtally.streaming.counters import AuditJob

    job = AuditJob(BatchStore(spark, f"{scratch_dir}/store"), cap=3)
    first = [(0, offset) for offset in (0, 1, 2, 5, 6, 7, 9)] + [(1, 4)]
    for batch_id, rows in enumerate([first, [], [(0, 10), (1, 5)]]):
        for _ in range(2):  # a replayed batch replaces itself
            job.process_batch(spark.createDataFrame(rows, "partition bigint, offset bigint"), batch_id)
    assert _rows(job.audit()) == [(0, 0, 0, 3, 3), (0, 1, 4, 5, 1), (1, 0, 5, 8, 3), (2, 0, 9, 10, 1), (3, 0, 10, 11, 1), (3, 1, 5, 6, 1)]


def test_totals_look_only_at_batches_after_the_snapshot(spark, scratch_dir):
    store = BatchStore(spark, f"{scratch_dir}/store")
    one = spark.createDataFrame([("status_counter", "200", 1)], "metric string, key string, count bigint")
    for batch_id in range(4):
        store.write_batch("increments", one, batch_id)
    store.compact("increments", 2)
    # Without its marker a folder counts as unfinished, which only those after the snapshot are checked for.
    os.remove(store.path("increments") + "/batch_id=0/_SUCCESS")
    assert store.finished_batches("increments", after=2) == [3]
    assert _rows(store.totals()) == [("status_counter", "200", 4)]
