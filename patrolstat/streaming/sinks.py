"""Streaming sources and an exactly-once sink for updated aggregates.

Spark's file sink gives exactly-once output but accepts only append mode.
Running totals that must never drop late rows need update mode, so
:class:`UpdatedRowsSink` is a ``foreachBatch`` sink that keeps exactly-once
results across restarts:

* each micro-batch writes its updated rows to a new attempt folder;
* only after that write succeeds is a one-line commit record written,
  naming the batch id and the folder; a batch whose commit record exists is
  skipped if Spark replays it after a restart;
* readers take, per key, the row of the highest committed batch (update
  mode emits the full new aggregate of every key it touches).

Nothing is ever overwritten or deleted: an attempt that crashed before its
commit record is simply never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patrolstat.sources.tables import SCHEMAS


def stream_table(spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = None) -> DataFrame:
    """Read a raw table as a stream with its declared schema.

    The path is given as a one-character glob so that the table may be a
    single Parquet file or a folder of part files.  ``batch_bytes`` cuts a
    backlog into batches of about that size; by default all of it is one.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]")


class UpdatedRowsSink:
    """``foreachBatch`` target that records updated aggregate rows per batch.

    Every ``compact_every`` batches the sink also writes a snapshot holding
    the latest row of every key, so readers combine the newest snapshot
    with the batches after it instead of the whole history.
    """

    def __init__(self, root: str, keys: Sequence[str], schema: T.StructType, compact_every: int = 50):
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.compact_every = compact_every

    def _records(self, spark: SparkSession, kind: str) -> DataFrame | None:
        try:
            return spark.read.schema("batch_id long, path string").json(f"{self.root}/{kind}/*")
        except AnalysisException:
            return None

    def _is_committed(self, spark: SparkSession, batch_id: int) -> bool:
        """Whether this batch has a record; its folder's name leads there, so no other record is read.

        A folder alone proves nothing: it is there before the record is complete.
        """
        records = self._records(spark, f"commits/{batch_id}-*")
        return records is not None and not records.where(F.col("batch_id") == batch_id).isEmpty()

    def _record(self, spark: SparkSession, kind: str, batch_id: int, path: str) -> None:
        record = spark.createDataFrame([(batch_id, path)], "batch_id long, path string")
        record.coalesce(1).write.mode("errorifexists").json(f"{self.root}/{kind}/{batch_id}-{uuid.uuid4().hex[:8]}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self._is_committed(spark, batch_id):
            return
        path = f"{self.root}/batches/{batch_id}-{uuid.uuid4().hex[:12]}"
        batch.withColumn("__batch_id", F.lit(batch_id).cast("long")).write.mode("errorifexists").parquet(path)
        self._record(spark, "commits", batch_id, path)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact(spark, batch_id)

    def compact(self, spark: SparkSession, batch_id: int) -> None:
        """Write the latest row of every key as of ``batch_id`` as a snapshot."""
        path = f"{self.root}/snapshots/{batch_id}-{uuid.uuid4().hex[:12]}"
        latest = self._latest(spark, upto=batch_id)
        if latest is None:
            return
        latest.withColumn("__batch_id", F.lit(batch_id).cast("long")).write.mode("errorifexists").parquet(path)
        self._record(spark, "snapshot_commits", batch_id, path)

    def _latest(self, spark: SparkSession, upto: int | None = None) -> DataFrame | None:
        commits = self._records(spark, "commits")
        if commits is None:
            return None
        if upto is not None:
            commits = commits.where(F.col("batch_id") <= upto)
        snaps = self._records(spark, "snapshot_commits")
        base_batch, paths = -1, []
        if snaps is not None:
            if upto is not None:
                snaps = snaps.where(F.col("batch_id") <= upto)
            newest = snaps.orderBy(F.col("batch_id").desc(), F.col("path")).limit(1).collect()
            if newest:
                base_batch, paths = newest[0].batch_id, [newest[0].path]
        later = commits.where(F.col("batch_id") > base_batch).groupBy("batch_id").agg(F.min("path").alias("path"))
        paths += [r.path for r in later.collect()]
        if not paths:
            return None
        rows = spark.read.parquet(*paths)
        value_cols = [c for c in self.schema.fieldNames() if c not in self.keys]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*value_cols), F.col("__batch_id")).alias("__v"))
        return latest.select(*self.keys, *[F.col(f"__v.{c}").alias(c) for c in value_cols]).select(
            *[F.col(f.name).cast(f.dataType) for f in self.schema.fields]
        )

    def result(self, spark: SparkSession) -> DataFrame:
        """Latest committed row of every key."""
        latest = self._latest(spark)
        return latest if latest is not None else spark.createDataFrame([], self.schema)
