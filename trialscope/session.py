"""Session construction and shared storage locations.

Jobs that must persist state (models, stream checkpoints, lineage cuts)
write under the shared folder named by ``spark.checkpoint.dir``. On a cluster
that setting must be provided; only a local session gets a private scratch
folder when it is unset.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "trialscope", **conf) -> SparkSession:
    """A session with AQE, UTC time, Arrow transfer, streaming state on disk and the web UI off."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job state, from ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh scratch folder, which the
    Spark context then remembers, so every job of the run uses the same one.
    A cluster session without the setting is an error: executors must not
    write state to machine-local folders.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder for job state")
        root = tempfile.mkdtemp(prefix="trialscope-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def state_dir(spark: SparkSession, kind: str, *key: str) -> str:
    """A folder under the shared root for one kind of state and one input."""
    digest = hashlib.sha1("\x1f".join(key).encode()).hexdigest()[:16] if key else "default"
    return os.path.join(shared_root(spark), kind, digest)


def fresh_dir(spark: SparkSession, kind: str) -> str:
    """A new folder name under the shared root, unique to this call; Spark creates it on write."""
    return os.path.join(shared_root(spark), kind, os.urandom(8).hex())


def output_dir(spark: SparkSession, output: str | None, kind: str) -> str:
    """``output`` if given, else a new folder for this run under the shared root."""
    return output if output is not None else fresh_dir(spark, kind)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` reliably (checkpoint to the shared folder).

    Used where a result is reused by several later stages and recomputing it
    after an executor loss would be costly.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
