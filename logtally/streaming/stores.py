"""Stored tables the jobs keep between runs.

:class:`BatchStore` keeps one folder per micro-batch and kind of output
(``<root>/<kind>/batch_id=<n>``).  A batch's outputs are written in overwrite
mode, so when Spark replays a batch after a failure its writes replace the
earlier attempt instead of adding to it; totals are sums over all batch
folders.  Together with the stream checkpoint kept under the same root this
makes every message count exactly once.

:class:`RunStore` keeps what each run of a batch job ended with, so that the
next run goes on from there.

:class:`LineStore` is a table of log lines keyed by (file, line_no) that only
ever gains lines it does not hold yet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COUNT_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("day", T.StringType()),
    ]
)


def _fs(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _fs(spark, path)
    return fs.exists(jpath)


def _finished(spark: SparkSession, path: str, prefix: str) -> Iterator[str]:
    """Names N of the sub-folders ``<prefix>N`` of ``path`` whose write finished (``_SUCCESS``), newest first.

    Names are numbers or days.  A folder is looked into only when its turn
    comes, so a reader that stops at the latest snapshot never touches the
    folders before it.
    """
    jpath, fs = _fs(spark, path)
    if not fs.exists(jpath):
        return
    folders = {s.getPath().getName(): s.getPath() for s in fs.listStatus(jpath) if s.isDirectory()}
    names = [name[len(prefix):] for name in folders if name.startswith(prefix)]
    for name in sorted(names, key=lambda n: (len(n), n), reverse=True):
        if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folders[prefix + name], "_SUCCESS")):
            yield name


class BatchStore:
    """Per-batch outputs of a stream under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def path(self, kind: str) -> str:
        return f"{self.root}/{kind}"

    def write_batch(self, kind: str, df: DataFrame, batch_id: int, partition_by=()) -> None:
        """Write (or replace) batch ``batch_id``'s output of ``kind``."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path(kind)}/batch_id={int(batch_id)}")

    def has(self, kind: str) -> bool:
        return _exists(self.spark, self.path(kind))

    def read(self, kind: str, schema: T.StructType | None = None) -> DataFrame:
        """All batches of ``kind`` with their ``batch_id``; empty if none was written.

        With a ``schema``, the types of the columns don't depend on what the
        folders hold: a batch without rows, one cut off while it was written
        and partition values of any form all read alike.
        """
        if schema is not None:
            schema = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
            if not self.has(kind):
                return self.spark.createDataFrame([], schema)
            return self.spark.read.schema(schema).parquet(self.path(kind))
        if not self.has(kind):
            raise FileNotFoundError(self.path(kind))
        df = self.spark.read.parquet(self.path(kind))
        return df.withColumn("batch_id", F.col("batch_id").cast("bigint"))

    def snapshot_path(self, kind: str, upto: int) -> str:
        return f"{self.root}/{kind}_snapshots/upto={int(upto)}"

    def latest_snapshot(self, kind: str, before: int | None = None) -> int | None:
        """The highest batch id folded into a finished snapshot of ``kind`` (below ``before``)."""
        done = map(int, _finished(self.spark, f"{self.root}/{kind}_snapshots", "upto="))
        return next((n for n in done if before is None or n < before), None)

    def finished_batches(self, kind: str, after: int | None = None) -> list[int]:
        """Batch ids of ``kind`` whose write finished (``_SUCCESS``), above ``after``."""
        done = map(int, _finished(self.spark, self.path(kind), "batch_id="))
        return sorted(takewhile(lambda b: after is None or b > after, done))

    def latest_batch(self, kind: str, before: int | None = None) -> int | None:
        """The highest finished batch id of ``kind`` (below ``before``)."""
        done = map(int, _finished(self.spark, self.path(kind), "batch_id="))
        return next((b for b in done if before is None or b < before), None)

    def _summed(self, kind: str, upto: int | None, by) -> DataFrame:
        """Finished batches up to ``upto`` (all if None) summed per ``by``, from a snapshot.

        The snapshot used lies strictly before ``upto``, so a compaction never
        reads the snapshot it is about to replace.  Only batch folders whose
        write finished are read, so a batch cut off mid-write never counts; its
        replay writes it again.
        """
        cols = [*by, F.col("count").cast("bigint").alias("count")]
        snapshot = self.latest_snapshot(kind, upto)
        batches = [b for b in self.finished_batches(kind, snapshot) if upto is None or b <= upto]
        parts = self.spark.createDataFrame([], COUNT_SCHEMA).select(*cols)
        if batches:
            paths = [f"{self.path(kind)}/batch_id={b}" for b in batches]
            parts = self.spark.read.option("basePath", self.path(kind)).parquet(*paths).select(*cols)
        if snapshot is not None:
            base = self.spark.read.parquet(self.snapshot_path(kind, snapshot))
            parts = base.select(*cols).unionByName(parts)
        return parts.groupBy(*by).agg(F.sum("count").cast("bigint").alias("count"))

    def compact(self, kind: str = "increments", upto: int = 0, by=("metric", "key")) -> None:
        """Fold every batch up to ``upto`` into one snapshot of totals.

        The snapshot starts from the latest earlier snapshot, so each
        compaction reads only the batches since then.  It counts for reads once
        its ``_SUCCESS`` marker exists; batches after it are added on read.
        """
        self._summed(kind, upto, by).write.mode("overwrite").parquet(self.snapshot_path(kind, upto))

    def totals(self, kind: str = "increments", by=("metric", "key")) -> DataFrame:
        """Sum of ``count`` per ``by`` over every stored batch; zero totals dropped."""
        return self._summed(kind, None, by).where(F.col("count") > 0)


class RunStore:
    """Tables that each run of a job writes as a whole, such as counter totals and read positions.

    Runs are named by number or by day.  A run's read positions are written
    last and make it count: a run that was cut off is never read, and doing it
    again replaces what it wrote.
    """

    LAST = "positions"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _runs(self, kind: str) -> Iterator[str]:
        """Names of the finished runs that wrote a table ``kind``, newest first."""
        runs = _finished(self.spark, f"{self.root}/{self.LAST}", "run=")
        return (run for run in runs if kind == self.LAST or _exists(self.spark, f"{self.root}/{kind}/run={run}"))

    def latest(self, kind: str = LAST) -> str | None:
        """The name of the latest finished run, or of the latest that wrote a table ``kind``."""
        return next(self._runs(kind), None)

    def next_number(self) -> str:
        """The name of the next run of a job that numbers its runs."""
        return str(int(self.latest() or 0) + 1)

    def write(self, kind: str, df: DataFrame, run: str) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{kind}/run={run}")

    def read(self, kind: str, run: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{kind}/run={run}")

    def read_all(self, kind: str, schema: str) -> DataFrame:
        """The tables ``kind`` of all finished runs, with the name of the run as ``run``."""
        runs = list(self._runs(kind))
        if not runs:
            return self.spark.createDataFrame([], f"{schema}, run string")
        reader = self.spark.read.schema(f"{schema}, run string").option("basePath", f"{self.root}/{kind}")
        return reader.parquet(*[f"{self.root}/{kind}/run={run}" for run in runs])


def days_of(lines: DataFrame) -> list[str]:
    """The distinct file days in a delivery: one value per log day, so a short list."""
    from logtally.sources.access_lines import file_day

    return sorted(r[0] for r in lines.select(file_day().alias("day")).distinct().collect())


class LineStore:
    """Log lines keyed by (file, line_no), each stored once however often delivered.

    The store is partitioned by the day in the file name, and a delivery is
    checked only against the days it contains, so a load reads a few days of
    history rather than all of it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self) -> DataFrame:
        """Stored lines with their ``day`` partition column, a text as not every file name has a date."""
        return self.spark.read.schema(LINE_SCHEMA).option("basePath", self.root).parquet(self.root)

    def append_new(self, delivered: DataFrame) -> None:
        """Add the lines of ``delivered`` that are not stored yet.

        Copies within the delivery collapse first, then an anti-join on
        (file, line_no) drops lines already stored.  A load that fails part-way
        is repaired by running it again: lines it did write are skipped.
        """
        from logtally.sources.access_lines import file_day

        lines = delivered.dropDuplicates(["file", "line_no"]).select("file", "line_no", "line")
        lines = lines.withColumn("day", file_day())
        if _exists(self.spark, self.root):
            days = days_of(delivered)
            stored = self.read().where(F.col("day").isin(days)).select("file", "line_no")
            lines = lines.join(stored, ["file", "line_no"], "left_anti")
        lines.write.mode("append").partitionBy("day").parquet(self.root)
