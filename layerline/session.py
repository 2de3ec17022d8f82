"""Spark session settings and the shared work folder.

Times are wall-clock ``timestamp_ntz`` values, so the session zone is pinned
to UTC. Adaptive query execution is on so that joins against small
dimensions become broadcasts only when their measured size is below
``spark.sql.autoBroadcastJoinThreshold``, and skewed shuffle partitions are
split at run time.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Constraint propagation re-derives every alias of the wide JSON
    # projections at each filter above them; on these plans it costs minutes
    # of optimizer time and prunes nothing the explicit filters do not.
    "spark.sql.constraintPropagation.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "layerline", shuffle_partitions: int = 8,
                  conf: dict[str, str] | None = None, driver_memory: str = "16g") -> SparkSession:
    """Create (or reuse) a session with the settings the library relies on.

    ``driver_memory`` matters in local mode, where the driver JVM also runs
    the tasks; on a cluster it sizes only the driver.
    """
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(DEFAULT_CONF)
    settings["spark.driver.memory"] = driver_memory
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that keep state (snapshots, stream checkpoints, lineage cuts) write
    below it, so every executor and a restarted driver see the same files.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and sc.master.startswith("local"):
            # In local mode the driver's disk is the only disk, so a fresh folder on it is shared by
            # every task; a cluster must name its shared folder.
            root = tempfile.mkdtemp(prefix=f"layerline-checkpoint-{sc.applicationId}-")
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/layerline/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    The written table cuts the lineage: work after it never repeats the work
    before it, also when an executor is lost.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
