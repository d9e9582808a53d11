"""Session settings and the shared work folder.

Jobs that store tables, models or streaming checkpoints put them under the
folder the cluster names in ``spark.checkpoint.dir`` (a shared file system on
a real cluster), so that lost executors and restarted drivers find them again.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Item = TypeVar("Item")
Result = TypeVar("Result")

# Settings every job relies on: UTC calendar arithmetic, adaptive execution
# (coalesces small shuffles, splits skewed join partitions at run time).
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Small results keep a task per core: writing by date costs files, not bytes.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Rows of long texts travel to Python in batches of bounded size.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
}


def build_session(master: str | None = None, app_name: str = "machwatch",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings to an existing session (idempotent)."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for stored tables, models and checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without either gets a private temporary folder;
    a cluster session without a shared folder is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder for "
                "their stored tables and checkpoints"
            )
        root = tempfile.mkdtemp(prefix="machwatch-")
        spark.sparkContext.setCheckpointDir(root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared work root."""
    path = f"{work_root(spark)}/machwatch/{job}/run-{uuid.uuid4().hex[:12]}"
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(target)
    return path


def stage(df, name: str) -> tuple[DataFrame, str]:
    """Write ``df`` as Parquet under the shared work folder and read it back.

    Cuts the lineage in one job (an eager RDD checkpoint computes its input
    twice) and leaves a columnar copy that survives lost executors. Returns
    the copy and its path, for ``discard`` once nothing reads it any more.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/machwatch/stage/{name}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def materialize(df, name: str) -> DataFrame:
    """The staged copy of ``df`` alone, for callers that keep it."""
    return stage(df, name)[0]


#: Small rows (a key and a few numbers) that may go to every task.
BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, name: str) -> DataFrame:
    """``df``, written down and counted: marked for broadcast up to
    ``BROADCAST_ROWS`` rows, else left for Spark to join by shuffling."""
    staged = materialize(df, name)
    return F.broadcast(staged) if staged.count() <= BROADCAST_ROWS else staged


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``stage`` wrote in this run."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def at_once(work: Callable[[Item], Result], items: Sequence[Item], most: int = 4) -> list[Result]:
    """The results of ``work`` on the items, in their order. Small jobs leave most of
    a cluster idle, so the Spark jobs of up to ``most`` items run side by side."""
    with ThreadPoolExecutor(most) as pool:
        return list(pool.map(work, items))
