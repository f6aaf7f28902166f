"""File-system helpers through Hadoop's FileSystem API, so that paths on any cluster store work.

Working folders for stream checkpoints and result tables live under the shared folder the
cluster names in ``spark.checkpoint.dir``. Only a local session without that setting gets a
private temporary folder, which is then also set as the session's checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at ``path``."""
    fs, p = _jvm_path(spark, path)
    fs.create(p, True).close()


def read_text(spark: SparkSession, path: str) -> str:
    """The content of one small UTF-8 file."""
    fs, p = _jvm_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def names(spark: SparkSession, path: str) -> list[str]:
    """The names of the files and folders directly under ``path``; none if it does not exist."""
    fs, p = _jvm_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []


def delete_tree(spark: SparkSession, path: str) -> None:
    """Delete ``path`` recursively. Callers pass only folders they created in this run."""
    fs, p = _jvm_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def work_root(spark: SparkSession) -> str:
    """The shared working folder: ``spark.checkpoint.dir``, or a temporary one on a local master."""
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_SETTING, None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder every executor can reach before running streams"
        )
    root = tempfile.mkdtemp(prefix="caseflow-")
    spark.conf.set(CHECKPOINT_SETTING, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the working root for one run of ``name``."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
