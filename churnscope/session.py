"""Spark session set-up and the shared working folder of a job run."""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

_RUN_DIRS: dict[str, str] = {}
_LOCAL_DIRS: dict[str, str] = {}
_RUN_DIRS_LOCK = threading.Lock()


def build_session(master: str | None = None, app_name: str = "churnscope",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings these jobs are tuned for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time, and splits skewed join partitions; the state store for streaming
    jobs is RocksDB so keyed state can exceed executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder that the driver, all executors and later applications share.

    It is the cluster's ``spark.checkpoint.dir``. Only when none is configured
    (a local session, as in tests) is a fresh temporary folder created and
    registered.
    """
    context = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or _LOCAL_DIRS.get(context.applicationId) or context.getCheckpointDir()
    if not base and context.master.split("[")[0] != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not base:
        base = _LOCAL_DIRS[context.applicationId] = tempfile.mkdtemp(prefix="churnscope-")
        context.setCheckpointDir(base)
    return base.rstrip("/")


def work_dir(spark: SparkSession) -> str:
    """Shared folder for models, stream checkpoints and written tables of this run."""
    app_id = spark.sparkContext.applicationId
    with _RUN_DIRS_LOCK:
        if app_id not in _RUN_DIRS:
            _RUN_DIRS[app_id] = f"{shared_dir(spark)}/churnscope-run-{uuid.uuid4().hex[:12]}"
        return _RUN_DIRS[app_id]


def new_folder(spark: SparkSession, kind: str) -> str:
    """A fresh, never-used path under the run folder for one job's output."""
    return f"{work_dir(spark)}/{kind}-{uuid.uuid4().hex[:12]}"
