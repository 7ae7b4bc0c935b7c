"""Session setup and shared scratch storage.

Jobs that must cut lineage or stage files use the folder named by the
session's ``spark.checkpoint.dir``. On a cluster that setting must point at
shared storage; only a local session without it gets a private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """A session with the settings the jobs expect: AQE on, UTC, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName("featurelake")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged files.

    Taken from the session; when unset, a local session gets a fresh private
    folder, while a cluster session is refused because a machine-local folder
    is not visible to the other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running featurelake jobs")
    root = tempfile.mkdtemp(prefix="featurelake-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/featurelake/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open the path; other stores are refused."""
    if "://" in path and not path.startswith("file:"):
        raise ValueError(f"{path}: this format needs a folder that every executor has mounted")
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder (survives executor loss)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_and_reread(df: DataFrame, name: str) -> DataFrame:
    """Cut lineage through Parquet files in the shared folder.

    Unlike a checkpoint, the result has the size of its files. Loops need that: a
    checkpoint inherits its plan's estimated size, which joins multiply every time.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(root: str, name: str) -> str:
    """Location of feature table ``name`` inside a folder of tables."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))
