"""Reading the landed tables and finding shared storage for written results."""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class Tables:
    """The landed tables of one data folder, one Parquet dataset per name.

    ``Tables(spark, "/data/landing").read("trips_2024")`` reads
    ``/data/landing/trips_2024.parquet``. Nothing is read until asked for.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """The table as its files are now."""
        return self.spark.read.parquet(self.path(name))

    def trip_table_names(self) -> list[str]:
        """Names of the form ``trips_<era>`` in the folder."""
        found = (re.fullmatch(r"(trips_\w+)\.parquet", name) for name in list_dir_names(self.spark, self.data_dir))
        return [match[1] for match in found if match]

    def trip_tables(self) -> dict[str, DataFrame]:
        """Every trip table in the folder, by name."""
        return {name: self.read(name) for name in self.trip_table_names()}


def shared_dir(spark: SparkSession) -> str:
    """Folder on shared storage for checkpoints and written tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    one gets a fresh temporary folder, which is then also set as its
    checkpoint directory; a cluster session without one is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    context_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if configured:
        if not context_dir.isDefined():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if context_dir.isDefined():
        return context_dir.get().rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    local = tempfile.mkdtemp(prefix="farebox-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name under the shared folder, unique to this run."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{shared_dir(spark)}/farebox/{purpose}/{stamp}-{uuid.uuid4().hex[:8]}"


def table_dir(spark: SparkSession, purpose: str, data_dir: str) -> str:
    """The one folder under the shared folder for a table made from ``data_dir``, the same in every run."""
    return f"{shared_dir(spark)}/farebox/{purpose}/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_dir_names(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def rename_path(spark: SparkSession, source: str, target: str) -> None:
    """Atomically move a folder this run wrote to its published name."""
    fs, jsource = _hadoop_fs(spark, source)
    _, jtarget = _hadoop_fs(spark, target)
    if fs.exists(jtarget):
        raise FileExistsError(target)
    if not fs.rename(jsource, jtarget):
        raise OSError(f"could not publish {source} as {target}")


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, jpath = _hadoop_fs(spark, path)
    fs.mkdirs(jpath)




# Small derived results (the study window, dimension sizes, checkpointed
# dimensions) kept per application and per version of the files they came from.
_SESSION_CACHE: dict[tuple, object] = {}


def file_versions(spark: SparkSession, paths: list[str]) -> tuple:
    """(path, modification time, length) of every file below the paths, so a cache entry follows its inputs."""
    versions = []
    for path in sorted(set(paths)):
        fs, jpath = _hadoop_fs(spark, path)
        if fs.exists(jpath):
            files = fs.listFiles(jpath, True)
            while files.hasNext():
                status = files.next()
                versions.append((status.getPath().toString(), status.getModificationTime(), status.getLen()))
        else:
            versions.append((path, None, None))
    return tuple(sorted(versions, key=str))


def session_cached(spark: SparkSession, key: tuple, build):
    """The value built once per application for ``key``; ``key`` should carry input versions."""
    full = (spark.sparkContext.applicationId,) + tuple(key)
    if full not in _SESSION_CACHE:
        _SESSION_CACHE[full] = build()
    return _SESSION_CACHE[full]


__all__ = [
    "Tables",
    "shared_dir",
    "fresh_dir",
    "table_dir",
    "path_exists",
    "list_dir_names",
    "rename_path",
    "make_dirs",
    "file_versions",
    "session_cached",
]
