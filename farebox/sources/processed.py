"""Publishing and reading the processed trip table.

A table is a root folder. Every run writes its rows into a folder of its own,
partitioned by ``pickup_year`` and ``pickup_month``, and checks them. It then
publishes them with a small text file that lists the months of which the table
consists from now on, and the input files that they were made from::

    <root>/v=<utc stamp>-<id>/rows=own/pickup_year=2024/pickup_month=3/part-*.parquet
    <root>/_tables/<utc stamp>-<id>/part-*.txt, _SUCCESS

Readers follow the newest list that is complete, so they see the previous table
or the new one, never a mix. No folder is renamed, which object stores cannot do
at once, and a list may go on using the months of earlier runs. The library
deletes only folders that it created itself in the same run; ``unused_versions``
names those that a retention job may remove.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.enrich import PARTITION_COLUMNS, PROCESSED_COLUMNS
from farebox.session import _hadoop_fs, list_dir_names, make_dirs, path_exists

VERSION_PREFIX = "v="
LISTS = "_tables"
#: Where the rows of a run lie: in their file's own month, moved there from other files, or grouped by month as a whole.
OWN, MOVED, GROUPED = "rows=own", "rows=moved", "rows=grouped"
#: Rows of other months than their file's, until they are moved.
LATE = "rows=late"


@dataclass(frozen=True)
class Month:
    """One month of a table: the folders of its rows, and what was counted when they were written."""

    year: int
    month: int
    folders: tuple[str, ...]
    counts: dict[str, int] = field(default_factory=dict)

    @property
    def key(self) -> tuple[int, int]:
        return self.year, self.month


@dataclass(frozen=True)
class InputFile:
    """An input file as it was when a table was made from it."""

    path: str
    modified: int | None
    size: int | None


def _stamp() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def staging_path(spark: SparkSession, root: str) -> str:
    """A new folder for the rows of one run, which no reader follows until it is published."""
    make_dirs(spark, root)
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{_stamp()}"


def spread_by_month(df: DataFrame, salt_buckets: int = 64) -> DataFrame:
    """Group rows by output partition before a partitioned write, without one task per month.

    With adaptive execution on, ``rebalance`` on the partition columns cuts each
    month into evenly sized files (a hot month is split, tiny months merged).
    Without it, each month is spread over ``salt_buckets`` tasks by a hash of
    the row, so no single task holds a whole month.
    """
    spark = df.sparkSession
    if spark.conf.get("spark.sql.adaptive.enabled", "true").lower() == "true":
        return df.hint("rebalance", *PARTITION_COLUMNS)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return df.repartition(partitions, *PARTITION_COLUMNS, salt)


def write_partitioned(df: DataFrame, staging: str) -> None:
    """Write processed trips as Parquet by pickup year and month, grouped by month in a shuffle."""
    spread_by_month(df).write.mode("errorifexists").partitionBy(*PARTITION_COLUMNS).parquet(f"{staging}/{GROUPED}")


def write_in_place(df: DataFrame, staging: str) -> None:
    """Write processed trips by pickup year and month, shuffling only those that their file holds for another month.

    ``df`` has one more column, ``late``, which marks these. Every task writes the
    months that it reads, so monthly files should not be mixed up in the input.
    """
    kind = F.when(F.col("late"), LATE.split("=")[1]).otherwise(OWN.split("=")[1])
    df.withColumn("rows", kind).drop("late").write.mode("errorifexists").partitionBy("rows", *PARTITION_COLUMNS).parquet(staging)
    spark, late = df.sparkSession, f"{staging}/{LATE}"
    if path_exists(spark, late):
        spread_by_month(spark.read.parquet(late)).write.partitionBy(*PARTITION_COLUMNS).parquet(f"{staging}/{MOVED}")
        fs, jpath = _hadoop_fs(spark, late)
        fs.delete(jpath, True)


def written_months(spark: SparkSession, staging: str) -> list[Month]:
    """The months that a run has written, without counts."""
    version, found = staging.rsplit("/", 1)[-1], {}
    for rows in list_dir_names(spark, staging):
        for year in list_dir_names(spark, f"{staging}/{rows}") if rows.startswith("rows=") else []:
            for month in list_dir_names(spark, f"{staging}/{rows}/{year}") if year.startswith("pickup_year=") else []:
                key = int(year.split("=")[1]), int(month.split("=")[1])
                found[key] = (*found.get(key, ()), f"{version}/{rows}/{year}/{month}")
    return [Month(*key, folders) for key, folders in sorted(found.items())]


def publish(spark: SparkSession, root: str, months: list[Month], inputs: list[InputFile] = ()) -> None:
    """Let the table consist of the given months from now on."""
    lines = [json.dumps({"month": asdict(m)}) for m in months] + [json.dumps({"input": asdict(f)}) for f in inputs]
    frame = spark.createDataFrame([(line,) for line in lines], "line string")
    frame.coalesce(1).write.text(f"{root.rstrip('/')}/{LISTS}/{_stamp()}")


def discard(spark: SparkSession, staging: str) -> None:
    """Remove a folder that this run created and did not publish."""
    root, version = staging.rsplit("/", 1)
    if not version.startswith(VERSION_PREFIX) or any(f.startswith(f"{version}/") for f in published_folders(spark, root)):
        raise ValueError("only unpublished folders are ever removed")
    fs, jpath = _hadoop_fs(spark, staging)
    fs.delete(jpath, True)


def complete_lists(spark: SparkSession, root: str) -> list[str]:
    """The lists that were written to their end, newest first."""
    lists = f"{root.rstrip('/')}/{LISTS}"
    return [name for name in reversed(list_dir_names(spark, lists)) if path_exists(spark, f"{lists}/{name}/_SUCCESS")]


def read_list(spark: SparkSession, root: str, name: str) -> tuple[list[Month], list[InputFile]]:
    """The months and input files that a list names."""
    lines = [json.loads(row[0]) for row in spark.read.text(f"{root.rstrip('/')}/{LISTS}/{name}").collect()]  # one for each month and file
    months = [Month(**m["month"] | {"folders": tuple(m["month"]["folders"])}) for m in lines if "month" in m]
    return sorted(months, key=lambda m: m.key), [InputFile(**f["input"]) for f in lines if "input" in f]


def published_months(spark: SparkSession, root: str) -> tuple[list[Month], list[InputFile]]:
    """The months of the current table and the inputs they were made from; none before the first publication."""
    lists = complete_lists(spark, root)
    return read_list(spark, root, lists[0]) if lists else ([], [])


def published_folders(spark: SparkSession, root: str) -> list[str]:
    """The folders of the current table, relative to its root."""
    return [folder for month in published_months(spark, root)[0] for folder in month.folders]


def unused_versions(spark: SparkSession, root: str, keep: int = 3) -> list[str]:
    """Folders of earlier runs that none of the newest ``keep`` tables uses.

    A run that is still writing is never named: its folder is newer than the oldest table kept.
    """
    kept = complete_lists(spark, root)[:keep]
    if not kept:
        return []
    used = {folder.split("/")[0] for name in kept for month in read_list(spark, root, name)[0] for folder in month.folders}
    versions = [name for name in list_dir_names(spark, root) if name.startswith(VERSION_PREFIX)]
    return [f"{root.rstrip('/')}/{v}" for v in versions if v not in used and v.removeprefix(VERSION_PREFIX) < kept[-1]]


def stored_rows(spark: SparkSession, root: str, folders: list[str]) -> DataFrame:
    """The rows of some folders of a table, with every column that their files have."""
    root = root.rstrip("/")
    df = spark.read.option("basePath", root).parquet(*(f"{root}/{folder}" for folder in folders))
    return df.drop(VERSION_PREFIX.rstrip("="), "rows")


def read_months(spark: SparkSession, root: str, months: list[Month]) -> DataFrame:
    """The processed trips of some months of a table."""
    folders = [folder for month in months for folder in month.folders]
    if not folders:
        return spark.createDataFrame([], ", ".join(f"{n} {t}" for n, t in PROCESSED_COLUMNS))
    return stored_rows(spark, root, folders).select([F.col(n).cast(t).alias(n) for n, t in PROCESSED_COLUMNS])


def read_published(spark: SparkSession, root: str, only: list[tuple[int, int]] | None = None) -> DataFrame:
    """The current table, or only some of its months, given as (year, month)."""
    months, _ = published_months(spark, root)
    if not months:
        raise FileNotFoundError(f"no published table under {root}")
    return read_months(spark, root, [m for m in months if only is None or m.key in only])


def partition_counts(df: DataFrame) -> DataFrame:
    """Rows per (pickup_year, pickup_month) partition, ordered."""
    return (
        df.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.col("pickup_year").cast("int"), F.col("pickup_month").cast("int"), "rows")
        .orderBy(*PARTITION_COLUMNS)
    )
