"""The batch job: clean, enrich and publish the processed trip table, and its building blocks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import cleaning, demand, enrich
from farebox.plans import publishing
from farebox.plans.study import STUDY_TRIPS_SQL, TripStudy
from farebox.plans.weather import (
    INGEST_WEATHER_SELECT_SQL,
    WEATHER_CHUNKS_CTE_SQL,
    WEATHER_RESPONSES_SQL,
    study_weather,
)
from farebox.session import table_dir
from farebox.sources import manifest
from farebox.sources import processed as published
from farebox.sources.trips import HARMONIZED_NAMES

log = logging.getLogger(__name__)


# -- cleaning ------------------------------------------------------------------


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonized trips that break none of the five cleaning rules.

    The violation report of the same input is computed by the same pass, as
    the observed metrics ``cleaning_rules`` of whichever action runs.
    """
    study = TripStudy.of(spark, data_dir)
    observed = study.harmonized.observe("cleaning_rules", *cleaning.rule_metrics(study.window, study.params))
    return cleaning.clean_trips(observed, study.window, study.params)


def violation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each cleaning rule, with input, dropped, undecided and kept totals."""
    study = TripStudy.of(spark, data_dir)
    return cleaning.violation_report(study.harmonized, study.window, study.params)


def trip_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the batch job does with the rows of each monthly trip file: read, kept, rejected by rule or undecided."""
    study = TripStudy.of(spark, data_dir)
    files = manifest.files_in_window(study.listing, study.window, study.params)
    return cleaning.trip_file_report(study.harmonized, files, study.window, study.params)


def _rule_listing(rule: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        study = TripStudy.of(spark, data_dir)
        return cleaning.rule_violations(study.harmonized, rule, study.window, study.params)

    job.__name__ = f"rule_{rule}"
    job.__doc__ = f"Harmonized trips for which the {rule} cleaning rule is true."
    return job


rule_invalid_zone = _rule_listing("invalid_zone")
rule_negative_fare = _rule_listing("negative_fare")
rule_negative_distance = _rule_listing("negative_distance")
rule_dropoff_before_pickup = _rule_listing("dropoff_before_pickup")
rule_bad_timestamp = _rule_listing("bad_timestamp")


# -- enrichment steps ----------------------------------------------------------


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonized trips with the six optional columns' nulls replaced by fixed defaults."""
    study = TripStudy.of(spark, data_dir)
    return enrich.fill_nulls(study.harmonized, study.params)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips with hour, weekday, weekend, year and month of the local pickup."""
    return enrich.calendar_features(TripStudy.of(spark, data_dir).clean)


def utc_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips with pickup and dropoff converted from New York wall clock to UTC."""
    study = TripStudy.of(spark, data_dir)
    return enrich.utc_timestamps(study.clean, study.params)


def policy_period_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips marked before or after the toll start."""
    study = TripStudy.of(spark, data_dir)
    return enrich.policy_period_flag(study.clean, study.params)


def join_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips with the pickup zone's borough and name."""
    study = TripStudy.of(spark, data_dir)
    return enrich.join_zone_lookup(study.clean.select(*HARMONIZED_NAMES), study.lookup)


def join_pickup_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips with the pickup zone's congestion flag."""
    study = TripStudy.of(spark, data_dir)
    return enrich.join_pickup_flag(study.clean.select(*HARMONIZED_NAMES), study.flags)


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 31-column processed trips, before publishing."""
    return TripStudy.of(spark, data_dir).processed


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first processed trips in a fixed, total order."""
    study = TripStudy.of(spark, data_dir)
    return demand.preview(study.processed, study.params.preview_rows)


def unmatched_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed trips without a borough or congestion flag, and their zone ids."""
    return demand.unmatched_dimensions(TripStudy.of(spark, data_dir).processed)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts, time ranges and null counts of raw trips, processed trips and weather."""
    study = TripStudy.of(spark, data_dir)
    return (
        demand.table_profile("raw_trips", study.harmonized, "tpep_pickup_datetime")
        .unionByName(demand.table_profile("processed_trips", study.processed, "tpep_pickup_datetime"))
        .unionByName(demand.table_profile("weather", study_weather(study), "weather_datetime"))
    )


# -- publishing ----------------------------------------------------------------


def process_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole batch job and return the published table, which replaces the version before for its readers."""
    table = publishing.run_batch(TripStudy.of(spark, data_dir), table_dir(spark, "processed_trips", data_dir))[0]
    if log.isEnabledFor(logging.INFO):
        for file in trip_file_report(spark, data_dir).collect():  # one row for each month
            log.info("%s: %s read, %s kept, %s rejected, %s undecided; broken rules %s",
                     file["file_name"], file["rows_read"], file["rows_kept"], file["rows_rejected"], file["rows_undecided"], file["broken"])
    return table


def latest_published(spark: SparkSession, data_dir: str) -> tuple[TripStudy, DataFrame]:
    """The table that readers see, from whichever application published it.

    Input files that have changed since are named in the log, and the months that
    they touch are brought up to date. The first caller publishes the table.
    """
    root, study = table_dir(spark, "processed_trips", data_dir), TripStudy.of(spark, data_dir)
    if not published.published_folders(spark, root):
        process_trip_table(spark, data_dir)
    elif changes := publishing.changed_inputs(study, root):
        log.warning("the published table is older than its inputs: %s", changes)
        publishing.rewrite_changed_months(study, root)
    return study, published.read_published(spark, root)


def input_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every input file of the published table and whether it is ``same``, ``changed``, ``new`` or ``gone`` since then.

    Reads no trips. Without a published table, all files are new.
    """
    root, study = table_dir(spark, "processed_trips", data_dir), TripStudy.of(spark, data_dir)
    changes = publishing.changed_inputs(study, root)
    files = {f.path for f in publishing.input_files(study)} | set(changes)
    return spark.createDataFrame([(path, changes.get(path, "same")) for path in sorted(files)], "path string, state string")


def unused_versions(spark: SparkSession, data_dir: str, keep: int = 3) -> DataFrame:
    """Folders of earlier runs that none of the newest ``keep`` published tables uses, for a retention job to remove."""
    root = table_dir(spark, "processed_trips", data_dir)
    return spark.createDataFrame([(path,) for path in published.unused_versions(spark, root, keep)], "path string")


def write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write processed trips by pickup year and month as the table's newest version; rows per written partition."""
    root, study = table_dir(spark, "partitioned_trips", data_dir), TripStudy.of(spark, data_dir)
    inputs, staging = publishing.input_files(study), published.staging_path(spark, root)
    published.write_partitioned(study.processed, staging)
    published.publish(spark, root, published.written_months(spark, staging), inputs)
    return published.partition_counts(published.read_published(spark, root))


def scan_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of ``write_partitioned`` read back with its partition columns; written first if its inputs have changed."""
    root = table_dir(spark, "partitioned_trips", data_dir)
    if publishing.changed_inputs(TripStudy.of(spark, data_dir), root):
        write_partitioned(spark, data_dir)
    return published.read_published(spark, root)


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.
CLEAN_TRIPS_SQL = STUDY_TRIPS_SQL + "SELECT * FROM clean"

VIOLATION_REPORT_SQL = STUDY_TRIPS_SQL + """
, counts AS (
    SELECT count_if(invalid_zone) AS invalid_zone, count_if(negative_fare) AS negative_fare,
           count_if(negative_distance) AS negative_distance,
           count_if(dropoff_before_pickup) AS dropoff_before_pickup, count_if(bad_timestamp) AS bad_timestamp,
           count(*) AS input,
           count_if(NOT (invalid_zone OR negative_fare OR negative_distance OR dropoff_before_pickup
                         OR bad_timestamp)) AS kept,
           count_if((invalid_zone OR negative_fare OR negative_distance OR dropoff_before_pickup
                     OR bad_timestamp) IS NULL) AS undecided
    FROM rule_flags
), measures AS (
    SELECT 0 AS ordinal, 'invalid_zone' AS measure, invalid_zone AS n, input FROM counts
    UNION ALL SELECT 1, 'negative_fare', negative_fare, input FROM counts
    UNION ALL SELECT 2, 'negative_distance', negative_distance, input FROM counts
    UNION ALL SELECT 3, 'dropoff_before_pickup', dropoff_before_pickup, input FROM counts
    UNION ALL SELECT 4, 'bad_timestamp', bad_timestamp, input FROM counts
    UNION ALL SELECT 5, 'input', input, input FROM counts
    UNION ALL SELECT 6, 'dropped', input - kept, input FROM counts
    UNION ALL SELECT 7, 'undecided', undecided, input FROM counts
    UNION ALL SELECT 8, 'kept', kept, input FROM counts
)
SELECT measure, CAST(n AS BIGINT) AS rows,
       CASE WHEN input > 0 THEN CAST(round(CAST(n AS DECIMAL(38, 6)) * 100 / input, 2) AS DOUBLE) END AS percent
FROM measures ORDER BY ordinal
"""


def _rule_sql(rule: str) -> str:
    return STUDY_TRIPS_SQL + f"""
SELECT * EXCLUDE (invalid_zone, negative_fare, negative_distance, dropoff_before_pickup, bad_timestamp)
FROM rule_flags WHERE {rule}
"""


RULE_INVALID_ZONE_SQL = _rule_sql("invalid_zone")
RULE_NEGATIVE_FARE_SQL = _rule_sql("negative_fare")
RULE_NEGATIVE_DISTANCE_SQL = _rule_sql("negative_distance")
RULE_DROPOFF_BEFORE_PICKUP_SQL = _rule_sql("dropoff_before_pickup")
RULE_BAD_TIMESTAMP_SQL = _rule_sql("bad_timestamp")

FILL_NULLS_SQL = STUDY_TRIPS_SQL + """
SELECT * REPLACE (
    CASE WHEN passenger_count IS NULL OR isnan(passenger_count) THEN 1.0 ELSE passenger_count END AS passenger_count,
    CASE WHEN RatecodeID IS NULL OR isnan(RatecodeID) THEN 99.0 ELSE RatecodeID END AS RatecodeID,
    coalesce(store_and_fwd_flag, 'U') AS store_and_fwd_flag,
    CASE WHEN congestion_surcharge IS NULL OR isnan(congestion_surcharge) THEN 0.0
         ELSE congestion_surcharge END AS congestion_surcharge,
    CASE WHEN airport_fee IS NULL OR isnan(airport_fee) THEN 0.0 ELSE airport_fee END AS airport_fee,
    CASE WHEN cbd_congestion_fee IS NULL OR isnan(cbd_congestion_fee) THEN 0.0
         ELSE cbd_congestion_fee END AS cbd_congestion_fee)
FROM harmonized
"""

CALENDAR_FEATURES_SQL = STUDY_TRIPS_SQL + """
SELECT *, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_weekday,
       dayofweek(tpep_pickup_datetime) IN (0, 6) AS pickup_is_weekend,
       CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month
FROM clean
"""

POLICY_PERIOD_FLAG_SQL = STUDY_TRIPS_SQL + """
SELECT *, tpep_pickup_datetime >= TIMESTAMP '2025-01-05 00:00:00' AS post_congestion_pricing FROM clean
"""

JOIN_ZONE_LOOKUP_SQL = STUDY_TRIPS_SQL + """
SELECT c.*, z.Borough AS pickup_borough, z.Zone AS pickup_zone_name
FROM clean c LEFT JOIN zone_lookup z ON c.PULocationID = z.LocationID
"""

WRITE_PARTITIONED_SQL = STUDY_TRIPS_SQL + """
SELECT pickup_year, pickup_month, count(*) AS rows FROM processed
GROUP BY pickup_year, pickup_month ORDER BY pickup_year, pickup_month
"""

UNMATCHED_DIMENSIONS_SQL = STUDY_TRIPS_SQL + """
SELECT CAST(count_if(pickup_borough IS NULL) AS BIGINT) AS missing_borough,
       CAST(count_if(NOT has_zone_shape) AS BIGINT) AS missing_crz_flag,
       coalesce(list_sort(list_distinct(list(PULocationID) FILTER (WHERE pickup_borough IS NULL
                                                                OR NOT has_zone_shape))), []) AS unmatched_zone_ids
FROM processed
"""


def _null_count_map(names: tuple[str, ...], null_tests: dict[str, str]) -> str:
    entries = [f"'{n}': CAST(count_if({null_tests.get(n, chr(34) + n + chr(34) + ' IS NULL')}) AS BIGINT)"
               for n in names]
    return "MAP {" + ", ".join(entries) + "}"


TABLE_PROFILE_SQL = (
    STUDY_TRIPS_SQL
    + WEATHER_RESPONSES_SQL.replace("WITH parsed AS", ", parsed AS", 1)
    + WEATHER_CHUNKS_CTE_SQL
    + ", study_weather AS (" + INGEST_WEATHER_SELECT_SQL + ")\n"
    + "SELECT 'raw_trips' AS dataset, count(*) AS rows, min(tpep_pickup_datetime) AS min_time, "
    + "max(tpep_pickup_datetime) AS max_time, "
    + _null_count_map(HARMONIZED_NAMES, {}) + " AS null_counts FROM harmonized\n"
    + "UNION ALL SELECT 'processed_trips', count(*), min(tpep_pickup_datetime), max(tpep_pickup_datetime), "
    + _null_count_map(enrich.PROCESSED_NAMES, {
        "tpep_pickup_datetime_utc": "tpep_pickup_datetime IS NULL",
        "tpep_dropoff_datetime_utc": "tpep_dropoff_datetime IS NULL",
        "pickup_is_crz_zone": "NOT has_zone_shape",
    }) + " FROM processed\n"
    + "UNION ALL SELECT 'weather', count(*), min(weather_datetime), max(weather_datetime), "
    + _null_count_map(("weather_datetime", "temperature_2m", "precipitation", "snowfall"), {})
    + " FROM study_weather\n"
)
