"""Where jobs write their tables and checkpoints.

Jobs write into the shared folder the cluster names in ``spark.checkpoint.dir``.
Only a local-mode session without that setting gets a fresh folder of its own,
so a cluster job never falls back to a machine-local path.

Tables that grow by steps, such as a stream's output, are written in parts. A part is
complete once its write has committed. An attempt that failed leaves files that no reader
looks at, and the next attempt writes to another folder, so nothing is deleted and no row
is read twice.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only in local mode when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for checkpoints and job tables"
            )
        configured = tempfile.mkdtemp(prefix="citescope-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder path under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write a DataFrame as a Parquet table folder."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table folder written by :func:`write_table`."""
    return spark.read.parquet(path)


def complete_parts(spark: SparkSession, root: str) -> dict[str, str]:
    """Folder of every complete part of the table at ``root``, found by one listing."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/part=*/*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = sorted(str(status.getPath().getParent()) for status in fs.globStatus(pattern) or [])
    return {folder.rsplit("/part=", 1)[1].split("/")[0]: folder for folder in reversed(folders)}


def write_part(df: DataFrame, root: str, part: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as one part of the table at ``root`` unless that part is complete; return its folder."""
    done = complete_parts(df.sparkSession, root).get(part)
    if done:
        return done
    folder = f"{root}/part={part}/{uuid.uuid4().hex}"
    write_table(df, folder, partition_by=partition_by)
    return folder


def read_parts(spark: SparkSession, folders: list[str], schema: T.StructType | str) -> DataFrame:
    """The rows of some parts together; none gives an empty table."""
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
