"""Jobs over the landing folder: the listing, the monthly trip files and their harmonization."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans.study import STUDY_TRIPS_SQL, TripStudy
from farebox.session import Tables
from farebox.settings import DEFAULT_PARAMS
from farebox.sources import manifest, trips

DEFAULT_MONTH_FILE = "yellow_tripdata_2024-03.parquet"

log = logging.getLogger(__name__)


def latest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest month among the landed yellow trip files; it closes the study window."""
    return manifest.latest_month(Tables(spark, data_dir).read("trip_files"), DEFAULT_PARAMS)


def files_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed trip files whose month lies in the study window, oldest first."""
    study = TripStudy.of(spark, data_dir)
    return manifest.files_in_window(study.listing, study.window, study.params)


def scan_month(spark: SparkSession, data_dir: str, file_name: str = DEFAULT_MONTH_FILE) -> DataFrame:
    """One monthly trip file, read with its era's schema and harmonized."""
    return trips.scan_month(list(Tables(spark, data_dir).trip_tables().values()), file_name)


def rename_drifted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2024-era table with ``Airport_fee`` renamed ``airport_fee``, everything else as read."""
    return trips.rename_drifted(Tables(spark, data_dir).read("trips_2024"))


def cast_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2025-era table with its three id columns widened to 64-bit integers."""
    return trips.cast_ids(Tables(spark, data_dir).read("trips_2025"))


def union_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every monthly file of every schema era, harmonized and unioned by name, no window filter."""
    return trips.union_months(list(Tables(spark, data_dir).trip_tables().values()))


def load_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonized raw trips of the study window's files; row count and pickup range are logged first."""
    loaded = TripStudy.of(spark, data_dir).harmonized
    pickup = F.col("tpep_pickup_datetime").cast("string")
    rows, first, last = loaded.agg(F.count(F.lit(1)), F.min(pickup), F.max(pickup)).first()
    log.info("loaded %s raw trips, picked up from %s to %s", rows, first, last)
    return loaded


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.
LATEST_MONTH_SQL = STUDY_TRIPS_SQL + "SELECT last_month AS latest_month FROM study_window"

FILES_IN_WINDOW_SQL = STUDY_TRIPS_SQL + """
SELECT DISTINCT t.path, m.file_name, m.file_month
FROM trip_files t
JOIN trip_file_months m ON regexp_extract(t.path, '[^/]*$') = m.file_name
CROSS JOIN study_window w
WHERE m.file_month BETWEEN w.window_start AND w.last_month
ORDER BY m.file_month, t.path
"""

SCAN_MONTH_SQL = STUDY_TRIPS_SQL + f"SELECT * FROM all_months WHERE source_file = '{DEFAULT_MONTH_FILE}'"

RENAME_DRIFTED_SQL = "SELECT * RENAME (Airport_fee AS airport_fee) FROM trips_2024"

CAST_IDS_SQL = """
SELECT * REPLACE (CAST(VendorID AS BIGINT) AS VendorID, CAST(PULocationID AS BIGINT) AS PULocationID,
                  CAST(DOLocationID AS BIGINT) AS DOLocationID)
FROM trips_2025
"""

UNION_MONTHS_SQL = STUDY_TRIPS_SQL + "SELECT * FROM all_months"

LOAD_RAW_TRIPS_SQL = STUDY_TRIPS_SQL + "SELECT * FROM harmonized"
