"""Where jobs put intermediate tables.

Intermediate tables live under the checkpoint directory the cluster names in
``spark.checkpoint.dir`` (a shared file system that survives the loss of an executor). Only a
local session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory of the session, set only when a local session lacks one."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    folder = tempfile.mkdtemp(prefix="candlelake-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint directory for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of all that a folder holds, on any Hadoop file system; an absent folder holds nothing."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [file.getPath().getName() for file in store.listStatus(folder)] if store.exists(folder) else []


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per Spark application.

    Pandas functions run in executor Python processes, which may not have the package
    installed; it is zipped on the driver and distributed with ``addPyFile``.
    """
    sc = spark.sparkContext
    if getattr(sc, "_candlelake_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive_dir = tempfile.mkdtemp(prefix="candlelake-py-")
    archive = os.path.join(archive_dir, "candlelake.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    sc._candlelake_shipped = True


def write_once(rows: DataFrame, path: str) -> DataFrame:
    """The rows stored at ``path`` and read back; a complete earlier copy there is used as it is.

    For steps that replace data they were computed from: when such a step is interrupted and
    repeated, its input may be gone, but the copy is not.
    """
    spark = rows.sparkSession
    if not path_exists(spark, f"{path}/_SUCCESS"):
        rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def forget_copy(spark: SparkSession, path: str) -> None:
    """Delete a copy made by :func:`write_once`, its mark of completeness first."""
    remove_own(spark, f"{path}/_SUCCESS")
    remove_own(spark, path)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder the calling job created itself earlier in the same run."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path):
        fs.delete(hadoop_path, True)
