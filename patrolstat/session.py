"""Session construction and the shared working folder.

Jobs that write files (exports, cleaned tables, model folders, streaming
checkpoints) put them under the folder named by ``spark.checkpoint.dir``.
On a cluster that setting must name shared storage; the library never
invents a machine-local folder there.  In local mode, when the setting is
missing, a fresh temporary folder is created once per application and
used in its place (Spark does not allow ``spark.checkpoint.dir`` to be
changed on a running session, so it is kept here instead).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Local-mode working folders made for sessions that had none, by application id.
_LOCAL_WORK_DIRS: dict[str, str] = {}


def build_session(
    master: str = "local[*]",
    app_name: str = "patrolstat",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    AQE is on so that shuffle partitions coalesce and skewed join
    partitions split at run time; the session time zone is pinned to UTC
    so that displayed instants are unambiguous (the jobs themselves do not
    depend on it).  Streaming state lives in RocksDB, on local disk with
    checkpointed snapshots, so state that grows with the data (complaint
    ids already delivered, running totals per officer) is not bounded by
    executor memory.

    On a cluster, pass a ``shuffle_partitions`` sized for the largest
    shuffle (AQE coalesces small ones) and set ``spark.checkpoint.dir`` to
    shared storage, in the cluster's defaults or as ``checkpoint_dir``
    (it takes effect only when this call starts the application).
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """Return the shared working folder of this session.

    Reads ``spark.checkpoint.dir``.  If it is unset and the session runs in
    local mode, a new temporary folder is created once for the application
    (and used for RDD checkpoints too); on a cluster an unset value is an
    error.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} must name a shared folder when running on a cluster"
        )
    app = spark.sparkContext.applicationId
    folder = _LOCAL_WORK_DIRS.get(app)
    if folder is None:
        folder = tempfile.mkdtemp(prefix="patrolstat-")
        spark.sparkContext.setCheckpointDir(os.path.join(folder, "rdd-checkpoints"))
        _LOCAL_WORK_DIRS[app] = folder
    return folder


def fresh_path(spark: SparkSession, kind: str) -> str:
    """A new, unused folder under the working folder for one job run."""
    return f"{work_dir(spark)}/{kind}/{uuid.uuid4().hex}"


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` to a new folder under the working folder and read it back.

    Used for small results that several later steps reuse: the large scans
    behind them then run once, and the stored table survives lost executors.
    """
    spark = df.sparkSession
    path = fresh_path(spark, kind)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


#: Rows that one task should hold at most, about.
ROWS_PER_TASK = 400_000


def task_count(table: DataFrame) -> int:
    """How many tasks should share the rows of a stored ``table`` among them.

    Spark sizes the tasks after a shuffle by compressed bytes.  Rows of few
    different values compress so well that one task would get millions, and
    need gigabytes to sort them.  Counting a stored table reads no columns.
    """
    return table.count() // ROWS_PER_TASK + 1
