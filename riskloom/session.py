"""Session helpers: building a session and locating durable scratch storage.

Long jobs cut their lineage by writing to the folder named in
``spark.checkpoint.dir``, which on a cluster must be shared storage (HDFS,
object store). The folder is read from the session; only a local-mode session
without one gets a fresh temporary folder, so tests and notebooks work out of
the box while cluster jobs never fall back to machine-local disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.riskloom.output.dir"


def build_session(master: str = "local[*]", app_name: str = "riskloom",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs")
    folder = tempfile.mkdtemp(prefix="riskloom-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def output_root(spark: SparkSession) -> str:
    """Folder for tables the jobs write: ``spark.riskloom.output.dir`` or one under the checkpoint folder."""
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/riskloom-output"


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under the output folder."""
    return "/".join([output_root(spark), *parts])


def run_folder(spark: SparkSession, name: str, base: str) -> str:
    """Output folder of job ``name`` for the input folder ``base``.

    Keyed by the input path, so runs on different inputs never overwrite each
    other's tables while a returned frame still reads them.
    """
    import hashlib

    return output_path(spark, name, hashlib.sha1(base.encode()).hexdigest()[:12])


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint folder, unique to this call."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` to durable storage and read it back, cutting its lineage.

    Used before a result is read many times (model fits, repeated scoring):
    losing an executor then re-reads files instead of recomputing the plan.
    """
    return materialize_at(df, name)[0]


def materialize_at(df: DataFrame, name: str = "stage") -> tuple[DataFrame, str]:
    """Like :func:`materialize`, also returning the folder written."""
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path), path


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short hash of each path's total size, number of files and modification time.

    Jobs key their stored outputs by it, so changed inputs never see stale
    results. The file system sums up each folder; files are not listed here.
    """
    import hashlib

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for path in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(conf)
        for status in fs.globStatus(hpath) or []:
            summary = fs.getContentSummary(status.getPath())
            parts.append(f"{status.getPath().toString()}|{summary.getLength()}|{summary.getFileCount()}"
                         f"|{status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:16]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))

