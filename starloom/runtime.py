"""Where jobs keep intermediate data.

Jobs write intermediate tables and checkpoints only under the folder the
session names in ``spark.checkpoint.dir``: on a cluster that is a shared file
system every executor can reach, so lineage cut there survives lost executors.
Only a local session without that setting gets a private scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Independent jobs of one step (the tables of a layer, the dimensions) are
# submitted together, so small tables do not leave the cluster idle while a
# large one is written.
MAX_CONCURRENT_JOBS = 8

T = TypeVar("T")


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder, making sure checkpoints can be written.

    Uses ``spark.checkpoint.dir`` when the session sets it. A local session
    without it (a test, a notebook) gets a fresh temporary folder; any other
    master must configure it, because a machine-local folder would be lost
    with its executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} must name a folder shared by all executors "
            "(HDFS, S3, ...) before running these jobs on a cluster"
        )
    local = tempfile.mkdtemp(prefix="starloom-")
    spark.conf.set(CHECKPOINT_CONF, local)
    sc.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/starloom-runs/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so it is computed once."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(tasks: Mapping[str, Callable[[], T]], max_workers: int = MAX_CONCURRENT_JOBS) -> dict[str, T]:
    """Run independent Spark jobs from several threads and return their results.

    Every task is waited for, so one failure leaves the other tables written;
    the first failure in ``tasks`` order is then re-raised. Tasks inherit the
    caller's local properties (job group, scheduler pool).
    """
    if not tasks:
        return {}
    session = SparkSession.getActiveSession()
    inherit = inheritable_thread_target(session) if session is not None else inheritable_thread_target
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(inherit(task)) for name, task in tasks.items()}
    return {name: future.result() for name, future in futures.items()}


def remove_own_folders(spark: SparkSession, paths: list[str]) -> None:
    """Delete scratch folders this run created with ``new_run_dir``.

    Only paths under the shared folder's run area are touched.
    """
    area = f"{shared_dir(spark)}/starloom-runs/"
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for path in paths:
        if not path.startswith(area):
            raise ValueError(f"{path} was not created by this library")
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(conf).delete(hpath, True)
