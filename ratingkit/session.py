"""Session helpers: recommended settings and the shared work folder.

Jobs that must write tables (training ratings, prediction files, merged
ratings) or cut a long lineage write under the folder that the cluster
names in ``spark.checkpoint.dir``. That folder is shared by all executors,
so a table written there survives the loss of any executor.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Self-joins within groups read little and emit a lot (all pairs of a group). Sized by their
    # input, adaptive execution would merge them into a few tasks; a small minimum keeps them
    # spread over the shuffle partitions. Large shuffles are not affected.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state grows with the number of rated pairs; RocksDB keeps it on disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "ratingkit", extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only when unset.

    On a cluster the folder must be given (``spark.checkpoint.dir``); a
    local session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratingkit-checkpoint-"))
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """The shared folder under which jobs place the tables they write."""
    return ensure_checkpoint_dir(spark).rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for intermediate tables of one run."""
    return f"{work_root(spark)}/ratingkit-runs/{name}-{uuid.uuid4().hex[:12]}"


def output_folder(spark: SparkSession, name: str) -> str:
    """The stable folder where a job keeps the versions of its named output by default."""
    return f"{work_root(spark)}/ratingkit-output/{name}"


VERSION_PREFIX = "v-"


def new_version(root: str) -> str:
    """A new folder under ``root`` for one run's output.

    Versions are named by UTC time (microseconds) and a random suffix, so a
    later run sorts after an earlier one. Nothing is overwritten or
    deleted: a rerun adds a version, and readers take the newest complete
    one (``current_version``). Pruning old versions is left to the owner
    of the folder.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest version folder under ``root`` whose write completed (holds _SUCCESS)."""
    jvm = spark.sparkContext._jvm
    root_path = jvm.org.apache.hadoop.fs.Path(root)
    fs = root_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root_path):
        return None
    names = sorted((status.getPath().getName() for status in fs.listStatus(root_path)
                    if status.isDirectory()), reverse=True)
    for name in names:
        if name.startswith(VERSION_PREFIX) and fs.exists(
                jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}/_SUCCESS")):
            return f"{root.rstrip('/')}/{name}"
    return None


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Add an empty _SUCCESS file to ``folder`` once all of its parts are written."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(marker):
        fs.create(marker, False).close()


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet to the new folder ``path`` and read it back.

    Used where a result feeds several later steps: it is computed once,
    its lineage is cut, and the copy lives on shared storage. The folder
    must not exist yet; nothing is overwritten.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of this run and read back.

    Statistics by a hot key are stored before they are joined: adaptive
    execution splits a skewed join only where both inputs are plain
    shuffles, not where one is aggregated in the same plan.
    """
    return materialize(df, run_folder(df.sparkSession, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def join_path(root: str, *parts: str) -> str:
    if "://" in root or root.startswith("file:"):
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)
