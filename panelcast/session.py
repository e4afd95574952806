"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "panelcast", **conf: str) -> SparkSession:
    """Build a session with UTC time, adaptive execution and Arrow enabled.

    On a cluster the master and resources come from spark-submit; pass
    ``master=None`` there.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Tables that cut lineage, run tracking, the prediction log and stream
    checkpoints live below it, so every executor can reach them and they
    outlive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def workspace(spark: SparkSession, name: str = "panelcast") -> str:
    """Folder for the tables the jobs write (run tracking, log, model, quarantine)."""
    return f"{checkpoint_root(spark)}/{name}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register the checkpoint folder with the context so ``checkpoint()`` works."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark))


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for the few places that use the local file API."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, in any store Spark reaches. Storage errors are raised, not taken for absence."""
    store, hadoop_path = file_system(spark, path)
    return bool(store.exists(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    store, hadoop_path = file_system(spark, path)
    return bool(store.exists(hadoop_path) and store.getFileStatus(hadoop_path).isDirectory())
