"""Physical plans have the shape the jobs are designed for."""

import re

from logtally.plans import counters, topic


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_counters_broadcast_the_lookup_and_shuffle_once(spark, small_dir):
    plan = _plan(counters.batch_log_counters(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    assert plan.count("MapInArrow") == 1
    shuffles = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    on_keys = [s for s in shuffles if s.startswith("metric")]
    assert len(on_keys) == 1
    assert all(s.startswith(("metric", "prefix")) for s in shuffles)


def test_topic_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(counters.page_views(spark, small_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("key:" not in s and "topic:" not in s and "timestampType" not in s for s in schemas)


def test_retried_payloads_shuffle_digests_not_bytes(spark, small_dir):
    plan = _plan(topic.duplicate_payloads(spark, small_dir))
    shuffles = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert shuffles and all("value" not in s for s in shuffles)
    assert "partial_count" in plan


def test_sliding_windows_are_dealt_out_before_they_are_counted(spark, small_dir):
    plan = _plan(counters.windowed_counts(spark, small_dir))
    assert len(re.findall(r"Exchange hashpartitioning\(w[^)]*\), REPARTITION_BY_NUM", plan)) == 1
