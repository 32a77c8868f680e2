"""Small file-system helpers on the Hadoop FileSystem of the session.

Paths may be any Hadoop URI (local, HDFS, object stores).  Writers never
expose a half-written folder: data goes to a hidden staging folder (its name
starts with '_', which Spark's file listing skips) and is renamed into place
when complete.  Only staging folders made by the same call are ever removed.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate files, as the session names it.

    ``spark.checkpoint.dir`` comes first, then the context's checkpoint folder.
    A local session that names neither gets a temporary folder; a cluster must
    name one, since its machines do not see each other's disks.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def new_path(spark: SparkSession, name: str) -> str:
    """An unused path in the shared folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back.

    Later steps then read the files instead of running the plan again, also
    after executors are lost.
    """
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def put_in_place(spark: SparkSession, src: str, dst: str) -> None:
    """Move the file ``src`` to ``dst`` in one step, over an earlier version if there is one."""
    jvm = spark.sparkContext._jvm
    _, source = _fs(spark, src)
    fs, target = _fs(spark, dst)
    fs.mkdirs(target.getParent())
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(source, target, options)


def remove_own_staging(spark: SparkSession, path: str) -> None:
    """Delete a staging folder created by this process in the same call."""
    fs, p = _fs(spark, path)
    if p.getName().startswith("_staging-") and fs.exists(p):
        fs.delete(p, True)


def staging_path(parent: str) -> str:
    return f"{parent.rstrip('/')}/_staging-{uuid.uuid4().hex}"


def write_complete(df: DataFrame, target: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Write ``df`` so that ``target`` appears only once the write has finished.

    Fails when ``target`` already exists; existing data is never replaced.
    """
    spark = df.sparkSession
    if exists(spark, target):
        raise FileExistsError(target)
    parent = target.rstrip("/").rsplit("/", 1)[0]
    staging = staging_path(parent)
    try:
        writer = df.write.format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(staging)
        rename(spark, staging, target)
    finally:
        remove_own_staging(spark, staging)
