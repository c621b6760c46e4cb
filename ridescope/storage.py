"""Intermediate tables and folders in the session's shared checkpoint folder.

Spark reads the folder's name from ``spark.checkpoint.dir``; on a cluster it must be one that every executor
can reach. Everything made here belongs to this process and is deleted when the process ends, or earlier
through ``release``.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_made: dict[str, SparkSession] = {}
_written: dict[str, list[int]] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate data.

    A local session without the setting gets a temporary folder. A cluster has no folder that would be safe
    to assume, so there the setting is required.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share.")
            folder = tempfile.mkdtemp(prefix="ridescope-")
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder that does not exist yet, deleted when the process ends."""
    path = f"{checkpoint_dir(spark)}/ridescope/{name}-{uuid.uuid4().hex}"
    _made[path] = spark
    return path


def materialize(df: DataFrame, name: str, partition_by=(), path: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    This computes the plan once and cuts its lineage: after the loss of an executor, later jobs read the
    table again instead of repeating the work behind it. ``path`` may be a folder from ``new_folder``, for a
    caller that wants to release the table early.
    """
    path = path or new_folder(df.sparkSession, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def release(path: str) -> None:
    """Delete a folder made by ``new_folder`` in this process; other paths are left alone."""
    spark = _made.pop(path, None)
    if spark is None:
        return
    system, folder = _located(spark, path)
    system.delete(folder, True)


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the complete versions of a small table."""
    system, folder = _located(spark, path)
    found = system.listStatus(folder) if system.exists(folder) else []
    names = [entry.getPath().getName() for entry in found if exists(spark, f"{entry.getPath()}/_SUCCESS")]
    return sorted(int(name.removeprefix("version=")) for name in names if name.startswith("version="))


def write_version(df: DataFrame, path: str, keep: int = 3) -> None:
    """Write a small table as the latest version below ``path``; readers see the one before until it is complete.

    Of the versions that this process wrote, the last ``keep`` stay.
    """
    spark, uses = df.sparkSession, _written.setdefault(path, [])
    number = max(_versions(spark, path), default=-1) + 1
    # One file, but not one task for all that leads to it: that would hold the memory of every partition's aggregation at once.
    df.repartition(1).write.mode("overwrite").parquet(f"{path}/version={number}")
    uses.append(number)
    while len(uses) > keep:
        system, folder = _located(spark, f"{path}/version={uses.pop(0)}")
        system.delete(folder, True)


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete version of a table of :func:`write_version`."""
    return spark.read.parquet(f"{path}/version={max(_versions(spark, path))}")


def _located(spark: SparkSession, path: str):
    sc = spark.sparkContext
    folder = sc._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(sc._jsc.hadoopConfiguration()), folder


def put_in_place(spark: SparkSession, new: str, path: str, aside: str) -> None:
    """Give the folder ``new`` the name ``path``; what has that name is kept as ``aside``.

    If this fails halfway, the old folder gets its name back.
    """
    system, target = _located(spark, path)
    ready, old = _located(spark, new)[1], _located(spark, aside)[1]
    system.mkdirs(target.getParent())
    system.mkdirs(old.getParent())
    replaced = system.exists(target)
    if replaced and not system.rename(target, old):
        raise OSError(f"{path} cannot be replaced.")
    if not system.rename(ready, target):
        if replaced:
            system.rename(old, target)
        raise OSError(f"{new} cannot be moved to {path}.")


def exists(spark: SparkSession, path: str) -> bool:
    system, folder = _located(spark, path)
    return system.exists(folder)


def state_of(spark: SparkSession, path: str) -> tuple | None:
    """Time of change, size and number of files of a table's path; it differs once the table was replaced or
    added to.
    """
    system, folder = _located(spark, path)
    if not system.exists(folder):
        return None
    content = system.getContentSummary(folder)
    return system.getFileStatus(folder).getModificationTime(), content.getLength(), content.getFileCount()


@atexit.register
def _release_all() -> None:
    for path in list(_made):
        try:
            release(path)
        except Exception:
            # The JVM may be gone already; the folder then stays for the cluster's own clean-up.
            return
