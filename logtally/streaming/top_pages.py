"""The most viewed pages on the stream, with state bounded by a fixed capacity.

A Misra-Gries summary keeps at most ``capacity`` (page, count) counters.  Each
micro-batch is first counted per page by a distributed group-by, then merged
into the stored summary: counts are added, and when more than ``capacity``
pages remain, the (capacity+1)-th largest count is subtracted from all and
non-positive counters are dropped.  ``slack``, the sum of all subtracted
amounts, bounds every undercount, and never exceeds N / (capacity + 1) for N
counted views.  So for every page

    kept_count <= exact <= kept_count + slack   (exact <= slack if not kept).

The summary, N and slack are written per batch in overwrite mode under the
store root and read back by the next batch, so the state survives restarts
and a replayed batch recomputes from the same previous summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.operators.enrich import with_page
from logtally.sources.topic import decode_messages, decoded_events
from logtally.streaming.stores import BatchStore

#: Counters kept.  With 10,000 counters every page above 1% of views is
#: guaranteed a place in the top 100, and estimates are within N/10,001.
DEFAULT_CAPACITY = 10_000

SUMMARY_SCHEMA = T.StructType(
    [T.StructField("page", T.StringType()), T.StructField("count", T.LongType())]
)
META_SCHEMA = T.StructType(
    [T.StructField("views", T.LongType()), T.StructField("slack", T.LongType())]
)


class TopPagesJob:
    """Maintain a bounded heavy-hitter summary of page views over a stream."""

    def __init__(self, store: BatchStore, schema_json: str, capacity: int = DEFAULT_CAPACITY):
        self.store = store
        self.schema_json = schema_json
        self.capacity = int(capacity)

    def _state_before(self, batch_id: int | None):
        """(summary, views, slack) as stored by the latest finished batch before ``batch_id``.

        Only that one batch's folders are read, however many batches ran.
        """
        spark = self.store.spark
        last = self.store.latest_batch("meta", batch_id)
        if last is None:
            return spark.createDataFrame([], SUMMARY_SCHEMA), 0, 0
        row = spark.read.parquet(f"{self.store.path('meta')}/batch_id={last}").first()
        summary = spark.read.schema(SUMMARY_SCHEMA).parquet(f"{self.store.path('summary')}/batch_id={last}")
        return summary.select("page", "count"), int(row["views"]), int(row["slack"])

    def _cut(self, merged: DataFrame) -> int:
        """The (capacity+1)-th largest count of ``merged``, or 0 if it has at most ``capacity`` pages.

        Pages are counted per distinct count value (a histogram with map-side
        partial aggregation); the largest ``capacity+1`` values of that
        histogram always contain the answer, so at most that many rows reach
        the driver however many pages a batch has.
        """
        hist = (
            merged.groupBy("count").agg(F.count(F.lit(1)).alias("pages"))
            .orderBy(F.col("count").desc())
            .limit(self.capacity + 1)
            .collect()
        )
        seen = 0
        for row in hist:
            seen += row["pages"]
            if seen > self.capacity:
                return int(row["count"])
        return 0

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the summary and store the new state."""
        spark = batch.sparkSession
        decoded = decode_messages(batch, self.schema_json, fields=("requestUri",))
        views = with_page(decoded_events(decoded)).where(F.col("page").isNotNull())
        batch_counts = views.groupBy("page").agg(F.count(F.lit(1)).alias("count")).persist()
        try:
            summary, views_before, slack_before = self._state_before(batch_id)
            merged = summary.unionByName(batch_counts).groupBy("page").agg(F.sum("count").alias("count"))
            cut = self._cut(merged)
            batch_views = batch_counts.agg(F.sum("count")).first()[0] or 0
            kept = merged.select("page", (F.col("count") - F.lit(cut)).alias("count")).where(F.col("count") > 0)
            self.store.write_batch("summary", kept, batch_id)
            meta = spark.createDataFrame([(views_before + int(batch_views), slack_before + cut)], META_SCHEMA)
            self.store.write_batch("meta", meta, batch_id)
        finally:
            batch_counts.unpersist()

    def start(self, messages: DataFrame, trigger: dict | None = None):
        return (
            messages.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.store.checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"}))
            .start()
        )

    def run_available(self, messages: DataFrame) -> None:
        self.start(messages, {"availableNow": True}).awaitTermination()

    def report(self, n: int = 100, min_share: float = 0.001) -> DataFrame:
        """Up to ``n`` pages by estimated views, each surely above ``min_share`` of views.

        ``est_count`` is the kept count plus the slack, an upper bound on the
        exact count.  A page is listed only when its kept count, a lower bound,
        reaches ``min_share`` of all views.
        """
        summary, views, slack = self._state_before(None)
        eligible = summary.where(F.col("count") >= F.lit(views * min_share))
        est = eligible.select("page", (F.col("count") + F.lit(slack)).cast("bigint").alias("est_count"))
        return est.orderBy(F.col("est_count").desc(), F.col("page")).limit(n)
