"""Session settings and the shared working folder.

Jobs that write layers, sinks or streaming checkpoints put them under the
folder named by ``spark.checkpoint.dir``, which on a cluster must be shared
storage every executor can reach.  Each call takes a fresh sub-folder so a
returned DataFrame can keep reading its files after the call returns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for.  AQE re-plans joins from runtime sizes
# (broadcasting a side only when it measures under the threshold), coalesces
# small shuffle partitions and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (per-group sums, the set of seen results) kept in
    # RocksDB on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder from ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by all executors"
        )
    return folder.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """Return a new, unused folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/podium/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point DataFrame ``checkpoint()`` at the shared folder when it has no folder yet."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{shared_dir(spark)}/podium/rdd-checkpoints")


def ship_by_value(module_name: str) -> None:
    """Send functions of a module to Python workers by value.

    Functions that run on executors (pandas UDF bodies, state functions)
    are normally pickled as references, so every executor would need this
    package installed.  Pickling them by value ships their code with the
    task instead.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
