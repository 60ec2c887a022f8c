"""Session set-up and the shared scratch location.

Jobs write their intermediate tables and checkpoints under the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage all executors can reach. Only a local
session may fall back to a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "homefeed",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the pipeline expects (UTC, AQE on, no web UI)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for k, v in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh temporary folder only for local sessions."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage reachable by every executor"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="homefeed-ckpt-"))
    return sc.getCheckpointDir()


def scratch_root(spark: SparkSession) -> str:
    """A new, unique folder under the checkpoint location for one job's written tables."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/homefeed-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame to the reliable checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame as Parquet in a scratch folder and cut its lineage.

    Takes less space than a checkpoint, and Spark knows the result's size when it plans joins.
    """
    path = f"{scratch_root(df.sparkSession)}/stored"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(uri: str) -> str:
    """Strip a ``file:`` scheme so a local path can be handed to Python file APIs."""
    return uri[len("file:"):] if uri.startswith("file:") else uri


def path_exists(spark: SparkSession, uri: str) -> bool:
    """Whether a path exists on the file system the URI names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(uri)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, uri: str) -> list[str]:
    """Names of the sub-folders of a folder (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(uri)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def is_folder(spark: SparkSession, uri: str) -> bool:
    """Whether a path is a folder on the file system the URI names."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(uri)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
