"""Session-level helpers: where jobs write, and how lineage is cut.

On a cluster every durable folder lives under the shared folder named by
``spark.checkpoint.dir`` (or ``spark.quadra.outputDir``); nothing falls back to
a machine-local folder there.  In local mode, when neither is set, a fresh
temporary folder is taken once per process.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.quadra.outputDir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_LOCAL_ROOT: dict[str, str] = {}


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, if any; registers it with the context."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    root = _conf(spark, CHECKPOINT_DIR_CONF)
    if root:
        sc.setCheckpointDir(root)
        return sc._jsc.sc().getCheckpointDir().get()
    return None


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs (panels, reports, models, stream state)."""
    explicit = _conf(spark, OUTPUT_DIR_CONF)
    if explicit:
        return explicit.rstrip("/")
    ckpt = _conf(spark, CHECKPOINT_DIR_CONF)
    if ckpt:
        return ckpt.rstrip("/") + "/quadra-output"
    if _is_local(spark):
        key = spark.sparkContext.applicationId
        if key not in _LOCAL_ROOT:
            _LOCAL_ROOT[key] = tempfile.mkdtemp(prefix="quadra-")
        return _LOCAL_ROOT[key]
    raise RuntimeError(
        f"set {OUTPUT_DIR_CONF} or {CHECKPOINT_DIR_CONF} to a shared folder before running jobs"
    )


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the output root for one run of job ``name``."""
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"


def _delete_at_exit(spark: SparkSession, path: str) -> None:
    """Has the folder, made by this run, deleted when the application's JVM ends."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` so later actions neither recompute nor re-randomise it.

    With a shared checkpoint folder the rows are written there once as a
    Parquet table and read back (one job; the files survive lost executors,
    and later scans get column pruning); the table is deleted when the
    application ends.  Without one, the rows are persisted to memory and disk
    and lost blocks are recomputed from the lineage.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if root is not None:
        path = f"{root.rstrip('/')}/quadra-tables/{uuid.uuid4().hex}"
        cleanup = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
        spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")  # nothing reads these shuffles once the table is written
        try:
            df.write.parquet(path)
        finally:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, cleanup)
        _delete_at_exit(spark, path)
        return spark.read.schema(df.schema).parquet(path)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept
