"""The landing-folder listing: which monthly trip files exist and which are in the study window.

A listing has one row per landed path (``path``, ``size_bytes``, ``modified_at``).
A *trip file* is an entry whose name (the text after the last ``/``) is exactly
``yellow_tripdata_YYYY-MM.parquet`` with a month 01..12; partial downloads,
checksum files, copies, other taxi types and one-digit months are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.columns import date_lit
from farebox.settings import DEFAULT_PARAMS, StudyParams, StudyWindow


def trip_file_entries(listing: DataFrame, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Trip files of a listing: ``path``, ``file_name``, ``file_month``; one row per distinct path."""
    name = F.regexp_extract(F.col("path"), r"([^/]*)$", 1)
    pattern = params.trip_file_regex
    return (
        listing.select("path")
        .dropDuplicates(["path"])
        .withColumn("file_name", name)
        .filter(F.col("file_name").rlike(pattern))
        .withColumn(
            "file_month",
            F.make_date(
                F.regexp_extract("file_name", pattern, 1).cast("int"),
                F.regexp_extract("file_name", pattern, 2).cast("int"),
                F.lit(1),
            ),
        )
    )


def latest_month(listing: DataFrame, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """One row, ``latest_month``: the newest trip-file month. Fails when there is no trip file."""
    newest = F.max("file_month")
    return trip_file_entries(listing, params).agg(
        F.when(newest.isNull(), F.raise_error(F.lit("no yellow trip file in the landing listing")))
        .otherwise(newest)
        .cast("date")
        .alias("latest_month")
    )


def files_in_window(listing: DataFrame, window: StudyWindow, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Trip files whose month lies in ``[window.start, window.last_month]``, oldest first."""
    return (
        trip_file_entries(listing, params)
        .filter(F.col("file_month").between(date_lit(window.start), date_lit(window.last_month)))
        .select("path", "file_name", "file_month")
        .orderBy("file_month", "path")
    )


def resolve_window(listing: DataFrame, params: StudyParams = DEFAULT_PARAMS) -> StudyWindow:
    """Find the study window from the listing.

    Returns the newest month and the distinct names of the in-window trip files.
    Each name encodes one month, so the list holds at most one name per month of
    the window: a few hundred entries even for decades of data. That bounded
    list is what the trip scans filter on, so the filter reaches the Parquet
    reader as a pushed ``In`` predicate.
    """
    entries = trip_file_entries(listing, params)
    rows = (
        entries.groupBy("file_name", "file_month")
        .agg(F.lit(1).alias("one"))
        .select("file_name", "file_month")
        .collect()
    )
    if not rows:
        raise FileNotFoundError("no yellow trip file in the landing listing")
    newest = max(r["file_month"] for r in rows)
    start = params.study_start
    names = tuple(sorted(r["file_name"] for r in rows if start <= r["file_month"] <= newest))
    window = StudyWindow(start=start, last_month=newest, file_names=names)
    if len(names) > max(window.months, 0):
        raise AssertionError("more in-window trip files than months in the window")
    return window



def listing_from_folder(spark, folder: str) -> DataFrame:
    """The listing of a landing folder (``path``, ``size_bytes``, ``modified_at``), read as metadata.

    The ``binaryFile`` source lists files recursively; selecting only metadata
    columns keeps file contents unread.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "length", "modificationTime")
    )
    return files.select(
        F.col("path"),
        F.col("length").cast("long").alias("size_bytes"),
        F.to_timestamp_ntz(F.date_format("modificationTime", "yyyy-MM-dd HH:mm:ss.SSSSSS")).alias("modified_at"),
    )
