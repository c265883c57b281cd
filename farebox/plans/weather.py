"""Weather jobs: request chunks, parsing landed responses, and the stored hourly table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.demand import table_profile
from farebox.plans.study import TripStudy
from farebox.session import Tables, fresh_dir
from farebox.settings import DEFAULT_PARAMS
from farebox.sources import manifest, weather

log = logging.getLogger(__name__)


def weather_year_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-year chunks of the study window's date range, for weather requests."""
    listing = Tables(spark, data_dir).read("trip_files")
    return weather.year_chunks(manifest.latest_month(listing, DEFAULT_PARAMS), DEFAULT_PARAMS.study_start)


def weather_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per usable landed response and hourly array position."""
    return weather.weather_from_json(Tables(spark, data_dir).read("weather_responses"))


def union_weather_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly rows of the chosen response of every requested chunk, appended."""
    return weather.union_weather_chunks(Tables(spark, data_dir).read("weather_responses"))


def store_weather(spark: SparkSession, hourly: DataFrame, path: str) -> DataFrame:
    """Write an hourly weather table as unpartitioned Parquet into a new folder and read it back."""
    hourly.write.mode("errorifexists").parquet(path)
    stored = spark.read.parquet(path)
    return stored.select([F.col(n).cast(t).alias(n) for n, t in weather.WEATHER_COLUMNS])


def weather_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the hourly series as an unpartitioned Parquet table and read it back."""
    hourly = weather.union_weather_chunks(Tables(spark, data_dir).read("weather_responses"))
    return store_weather(spark, hourly, fresh_dir(spark, "weather"))


def study_weather(study: TripStudy) -> DataFrame:
    """Hourly weather of the study window; a chunk without a usable response fails."""
    return study.weather


def ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, store and profile the hourly weather table of the study window.

    The profile (rows, time range, nulls per column) is one aggregate over the
    stored table and is logged; the stored table is returned.
    """
    stored = store_weather(spark, study_weather(TripStudy.of(spark, data_dir)), fresh_dir(spark, "weather"))
    profile = table_profile("weather", stored, "weather_datetime").first()
    log.info("weather stored: %s rows from %s to %s, nulls %s",
             profile["rows"], profile["min_time"], profile["max_time"], dict(profile["null_counts"]))
    return stored


# Reference SQL (DuckDB) for the weather jobs, over views named after the tables.
WEATHER_RESPONSES_SQL = r"""
WITH parsed AS (
    SELECT response_id, start_date, end_date, requested_at, status_code,
           from_json(body, '{"hourly": {"time": ["VARCHAR"], "temperature_2m": ["DOUBLE"], "precipitation": ["DOUBLE"], "snowfall": ["DOUBLE"]}}').hourly AS h
    FROM weather_responses
), usable AS (
    SELECT * FROM parsed
    WHERE status_code = 200 AND h IS NOT NULL AND h.time IS NOT NULL
      AND len(h.temperature_2m) = len(h.time) AND len(h.precipitation) = len(h.time)
      AND len(h.snowfall) = len(h.time)
), positions AS (
    SELECT response_id, h, unnest(range(len(h.time))) AS position FROM usable
), hourly AS (
    SELECT response_id, CAST(position AS INTEGER) AS position,
           strptime(h.time[position + 1], '%Y-%m-%dT%H:%M') AS weather_datetime,
           h.temperature_2m[position + 1] AS temperature_2m,
           h.precipitation[position + 1] AS precipitation,
           h.snowfall[position + 1] AS snowfall
    FROM positions
), chosen AS (
    SELECT response_id FROM (
        SELECT response_id, row_number() OVER (PARTITION BY start_date, end_date
                                               ORDER BY requested_at DESC, response_id DESC) AS rank
        FROM usable) WHERE rank = 1
)
"""

WEATHER_FROM_JSON_SQL = WEATHER_RESPONSES_SQL + "SELECT * FROM hourly"

UNION_WEATHER_CHUNKS_SQL = WEATHER_RESPONSES_SQL + """
SELECT weather_datetime, temperature_2m, precipitation, snowfall
FROM hourly WHERE response_id IN (SELECT response_id FROM chosen)
"""

WEATHER_ROUNDTRIP_SQL = UNION_WEATHER_CHUNKS_SQL

WEATHER_YEAR_CHUNKS_SQL = r"""
WITH months AS (
    SELECT make_date(CAST(substr(name, 17, 4) AS INTEGER), CAST(substr(name, 22, 2) AS INTEGER), 1) AS file_month
    FROM (SELECT regexp_extract(path, '[^/]*$') AS name FROM trip_files)
    WHERE regexp_matches(name, '^yellow_tripdata_[0-9]{4}-(0[1-9]|1[0-2])\.parquet$')
), bounds AS (
    SELECT DATE '2023-01-01' AS range_start, last_day(max(file_month)) AS range_end FROM months
), years AS (
    SELECT range_start, range_end, unnest(range(year(range_start), year(range_end) + 1)) AS y FROM bounds
)
SELECT greatest(range_start, make_date(y, 1, 1)) AS chunk_start, least(range_end, make_date(y, 12, 31)) AS chunk_end
FROM years ORDER BY chunk_start
"""

WEATHER_CHUNKS_CTE_SQL = r"""
, months AS (
    SELECT make_date(CAST(substr(name, 17, 4) AS INTEGER), CAST(substr(name, 22, 2) AS INTEGER), 1) AS file_month
    FROM (SELECT regexp_extract(path, '[^/]*$') AS name FROM trip_files)
    WHERE regexp_matches(name, '^yellow_tripdata_[0-9]{4}-(0[1-9]|1[0-2])\.parquet$')
), chunks AS (
    SELECT greatest(DATE '2023-01-01', make_date(y, 1, 1)) AS chunk_start,
           least(range_end, make_date(y, 12, 31)) AS chunk_end
    FROM (SELECT last_day(max(file_month)) AS range_end FROM months),
         range(2023, 10000) AS years(y)
    WHERE y <= year(range_end)
)
"""

INGEST_WEATHER_SELECT_SQL = """
SELECT weather_datetime, temperature_2m, precipitation, snowfall
FROM hourly
WHERE response_id IN (
    SELECT c.response_id FROM chosen c JOIN usable u USING (response_id)
    JOIN chunks k ON u.start_date = k.chunk_start AND u.end_date = k.chunk_end)
"""

INGEST_WEATHER_SQL = WEATHER_RESPONSES_SQL + WEATHER_CHUNKS_CTE_SQL + INGEST_WEATHER_SELECT_SQL
