"""Quality-check and audit jobs."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.columns import percent_half_up
from farebox.operators import quality, suites
from farebox.operators.enrich import PROCESSED_NAMES
from farebox.plans.batch import latest_published
from farebox.plans.publishing import GateFailed
from farebox.plans.study import STUDY_TRIPS_SQL, TripStudy
from farebox.session import Tables
from farebox.sources import processed as published
from farebox.sources import trips


class AuditFailed(RuntimeError):
    """The published table did not pass its audit."""


# -- processed-table checks ----------------------------------------------------


def check_column_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether processed trips have exactly the 31 expected column names."""
    return quality.check_column_set(spark, TripStudy.of(spark, data_dir).processed, PROCESSED_NAMES, exact=True)


def check_column_exists(spark: SparkSession, data_dir: str,
                        names: tuple[str, ...] = PROCESSED_NAMES + ("source_file",)) -> DataFrame:
    """Whether each listed column is present in processed trips."""
    return quality.check_column_exists(spark, TripStudy.of(spark, data_dir).processed, list(names))


def check_column_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each processed column has its expected Spark type."""
    return quality.check_column_type(spark, TripStudy.of(spark, data_dir).processed, suites.processed_types())


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether processed trips are not empty."""
    rows = TripStudy.of(spark, data_dir).processed.agg(F.count(F.lit(1)).alias("rows"))
    return rows.select(F.lit("row_count").alias("check"), "rows", (F.col("rows") >= 1).alias("success"))


def check_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range checks of processed values, one row per checked column."""
    study = TripStudy.of(spark, data_dir)
    return quality.run_checks(study.processed, suites.between_checks(study.window, study.params))


def check_pair_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every processed dropoff is at or after its pickup."""
    return quality.run_checks(TripStudy.of(spark, data_dir).processed, [suites.PAIR_CHECK])


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the nine filled or joined columns hold no nulls."""
    return quality.run_checks(TripStudy.of(spark, data_dir).processed, suites.not_null_checks())


def processed_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20-check quality gate over processed trips; a failed check fails the run."""
    results = gate_results(spark, data_dir)
    rows = results.collect()
    failed = [row["check"] for row in rows if not row["success"]]
    if failed:
        raise GateFailed(f"processed trips failed {len(failed)} of {len(rows)} checks: {', '.join(failed)}")
    return spark.createDataFrame(rows, results.schema)


def gate_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per check of the gate, passed or not."""
    study = TripStudy.of(spark, data_dir)
    return suites.processed_gate(study.processed, study.window, study.params)


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passed over total, failed check names, worst failed percent and the gate verdict."""
    return quality.summarize(gate_results(spark, data_dir))


# -- raw-file diagnostics ----------------------------------------------------------


def raw_schema_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 40 schema checks per monthly file, on each table's columns as read."""
    frames = [suites.raw_schema_suite(t) for t in Tables(spark, data_dir).trip_tables().values()]
    return trips.union_eras(frames).orderBy("source_file", "ordinal").drop("ordinal")


def raw_validity_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five validity checks per monthly file, with counts."""
    frames = [suites.raw_validity_suite(t) for t in Tables(spark, data_dir).trip_tables().values()]
    return trips.union_eras(frames).orderBy("source_file", "ordinal").drop("ordinal")


def validate_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One verdict per monthly file over both raw suites (a diagnostic; tables are unchanged)."""
    tables = list(Tables(spark, data_dir).trip_tables().values())
    return suites.file_verdicts(trips.union_eras([suites.raw_check_rows(t) for t in tables]))


# -- audits of the published table ----------------------------------------------


def published_table(spark: SparkSession, data_dir: str) -> tuple[TripStudy, DataFrame]:
    """The study and the table its latest batch run published (running the batch job if needed)."""
    return latest_published(spark, data_dir)


def reconcile(raw: DataFrame, processed: DataFrame) -> DataFrame:
    """Raw rows, processed rows, rows dropped and their share, from one aggregate over both inputs."""
    tagged = raw.select(F.lit(1).alias("r"), F.lit(0).alias("p")).unionByName(
        processed.select(F.lit(0).alias("r"), F.lit(1).alias("p")))
    counts = tagged.agg(F.sum("r").cast("long").alias("raw_rows"), F.sum("p").cast("long").alias("processed_rows"))
    counts = counts.select(F.coalesce("raw_rows", F.lit(0)).alias("raw_rows"),
                           F.coalesce("processed_rows", F.lit(0)).alias("processed_rows"))
    dropped = F.col("raw_rows") - F.col("processed_rows")
    return counts.select("raw_rows", "processed_rows", dropped.alias("dropped"),
                         percent_half_up(dropped, F.col("raw_rows")).alias("dropped_percent"))


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every landed trip file against rows of the published table."""
    study, table = published_table(spark, data_dir)
    return reconcile(trips.union_months(study.eras()), table)


def partition_profile_of(table: DataFrame, threshold: int) -> DataFrame:
    counts = published.partition_counts(table)
    return counts.withColumn("low", F.col("rows") < F.lit(threshold))


def partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per published year-month partition, flagging small ones."""
    study, table = published_table(spark, data_dir)
    return partition_profile_of(table, study.params.low_partition_rows)


def known_zone_check_of(spark: SparkSession, table: DataFrame, labels: dict[str, bool]) -> DataFrame:
    """Each labelled zone's observed congestion flag(s) in the table against its expected value."""
    names = list(labels)
    seen = (
        table.filter(F.col("pickup_zone_name").isin(names))
        .groupBy("pickup_zone_name")
        .agg(F.count_distinct("pickup_is_crz_zone").alias("flags"),
             F.max(F.col("pickup_is_crz_zone").cast("int")).alias("any_flag"))
    )
    expected = spark.createDataFrame([(n, v) for n, v in labels.items()], "pickup_zone_name string, expected boolean")
    flags = F.coalesce(F.col("flags"), F.lit(0)).cast("long")
    observed = F.when(flags == 1, F.col("any_flag") == 1)
    return (
        expected.join(F.broadcast(seen), "pickup_zone_name", "left")
        .select("pickup_zone_name", "expected", flags.alias("flags"), observed.alias("observed"))
        .withColumn("ok", F.coalesce((F.col("flags") == 1) & (F.col("observed") == F.col("expected")), F.lit(False)))
    )


def known_zone_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The congestion flag of 13 well-known zones against their expected values."""
    study, table = published_table(spark, data_dir)
    return known_zone_check_of(spark, table, study.params.known_zone_flags)


def audit_figures(table: DataFrame, labels: list[str]) -> DataFrame:
    """Rows per month, labelled zone (null for all others) and flag: all that an audit needs, from one scan."""
    zone = F.when(F.col("pickup_zone_name").isin(labels), F.col("pickup_zone_name"))
    flag = F.when(zone.isNotNull(), F.col("pickup_is_crz_zone"))
    return table.groupBy("pickup_year", "pickup_month", zone.alias("zone"), flag.alias("flag")).agg(F.count(F.lit(1)).alias("rows"))


def audit_verdict(spark: SparkSession, data_dir: str, enforce: bool = True) -> DataFrame:
    """Counts, partition layout and labelled zones of the published table, with one verdict.

    A failed audit raises when ``enforce`` is set.
    """
    study, table = published_table(spark, data_dir)
    labels = study.params.known_zone_flags
    raw_rows = trips.union_months(study.eras()).count()
    months, flags = Counter(), defaultdict(set)
    for row in audit_figures(table, list(labels)).collect():  # a few for each month and labelled zone
        months[row["pickup_year"], row["pickup_month"]] += row["rows"]
        flags[row["zone"]].add(row["flag"])
    low = sum(rows < study.params.low_partition_rows for rows in months.values())
    labels_ok = sum(flags[name] - {None} == {inside} for name, inside in labels.items())
    expected = study.window.months
    success = raw_rows > 0 and months.total() > 0 and len(months) == expected and labels_ok == len(labels)
    verdict = spark.createDataFrame(
        [(raw_rows, months.total(), len(months), expected, low, labels_ok, success)],
        "raw_rows bigint, processed_rows bigint, partitions bigint, expected_partitions bigint, "
        "low_partitions bigint, labels_ok bigint, success boolean",
    )
    if enforce and not success:
        raise AuditFailed(f"audit failed: {verdict.first().asDict()}")
    return verdict


# Reference SQL (DuckDB) for the checks that need no zone flag.
CHECK_ROW_COUNT_SQL = STUDY_TRIPS_SQL + """
SELECT 'row_count' AS "check", count(*) AS rows, count(*) >= 1 AS success FROM processed
"""

CHECK_PAIR_ORDER_SQL = STUDY_TRIPS_SQL + """
, counted AS (
    SELECT count(*) AS element_count,
           count_if(tpep_dropoff_datetime IS NULL AND tpep_pickup_datetime IS NULL) AS missing_count,
           count_if(NOT (tpep_dropoff_datetime IS NULL AND tpep_pickup_datetime IS NULL)
                    AND ((tpep_dropoff_datetime IS NULL) <> (tpep_pickup_datetime IS NULL)
                         OR coalesce(tpep_dropoff_datetime < tpep_pickup_datetime, false))) AS unexpected_count
    FROM processed
)
SELECT 'pair:tpep_dropoff_datetime>=tpep_pickup_datetime' AS "check", element_count,
       CAST(missing_count AS BIGINT) AS missing_count, CAST(unexpected_count AS BIGINT) AS unexpected_count,
       CASE WHEN element_count - missing_count > 0
            THEN 100.0 * unexpected_count / (element_count - missing_count) END AS unexpected_percent,
       unexpected_count = 0 AS success
FROM counted
"""

RECONCILE_COUNTS_SQL = STUDY_TRIPS_SQL + """
, counted AS (SELECT (SELECT count(*) FROM all_months) AS raw_rows, (SELECT count(*) FROM processed) AS processed_rows)
SELECT raw_rows, processed_rows, raw_rows - processed_rows AS dropped,
       CASE WHEN raw_rows > 0
            THEN CAST(round(CAST(raw_rows - processed_rows AS DECIMAL(38, 6)) * 100 / raw_rows, 2) AS DOUBLE)
       END AS dropped_percent
FROM counted
"""

PARTITION_PROFILE_SQL = STUDY_TRIPS_SQL + """
SELECT pickup_year, pickup_month, count(*) AS rows, count(*) < 1000000 AS low
FROM processed GROUP BY pickup_year, pickup_month ORDER BY pickup_year, pickup_month
"""

RAW_VALIDITY_SUITE_SQL = """
WITH raw AS (
    SELECT source_file, PULocationID, DOLocationID, fare_amount, trip_distance,
           tpep_pickup_datetime, tpep_dropoff_datetime FROM trips_2023
    UNION ALL SELECT source_file, PULocationID, DOLocationID, fare_amount, trip_distance,
           tpep_pickup_datetime, tpep_dropoff_datetime FROM trips_2024
    UNION ALL SELECT source_file, PULocationID, DOLocationID, fare_amount, trip_distance,
           tpep_pickup_datetime, tpep_dropoff_datetime FROM trips_2025
), per_check AS (
    SELECT source_file, 'PULocationID between 1 and 265' AS "check", count(*) AS element_count,
           count_if(PULocationID IS NULL) AS missing_count,
           count_if(PULocationID < 1 OR PULocationID > 265) AS unexpected_count
    FROM raw GROUP BY source_file
    UNION ALL
    SELECT source_file, 'DOLocationID between 1 and 265', count(*), count_if(DOLocationID IS NULL),
           count_if(DOLocationID < 1 OR DOLocationID > 265)
    FROM raw GROUP BY source_file
    UNION ALL
    SELECT source_file, 'fare_amount >= 0', count(*), count_if(fare_amount IS NULL), count_if(fare_amount < 0)
    FROM raw GROUP BY source_file
    UNION ALL
    SELECT source_file, 'trip_distance >= 0', count(*), count_if(trip_distance IS NULL), count_if(trip_distance < 0)
    FROM raw GROUP BY source_file
    UNION ALL
    SELECT source_file, 'dropoff >= pickup', count(*),
           count_if(tpep_pickup_datetime IS NULL AND tpep_dropoff_datetime IS NULL),
           count_if(NOT (tpep_pickup_datetime IS NULL AND tpep_dropoff_datetime IS NULL)
                    AND ((tpep_pickup_datetime IS NULL) <> (tpep_dropoff_datetime IS NULL)
                         OR coalesce(tpep_dropoff_datetime < tpep_pickup_datetime, false)))
    FROM raw GROUP BY source_file
)
SELECT source_file, "check", element_count, CAST(missing_count AS BIGINT) AS missing_count,
       CAST(unexpected_count AS BIGINT) AS unexpected_count,
       CASE WHEN element_count - missing_count > 0
            THEN 100.0 * unexpected_count / (element_count - missing_count) END AS unexpected_percent,
       unexpected_count = 0 AS success
FROM per_check ORDER BY source_file, "check"
"""

CHECK_BETWEEN_SQL = STUDY_TRIPS_SQL + """
, ranges AS (
    SELECT 0 AS ordinal, 'between:PULocationID' AS "check", count(*) AS element_count,
           count_if(PULocationID IS NULL) AS missing_count,
           count_if(PULocationID < 1 OR PULocationID > 263) AS unexpected_count FROM processed
    UNION ALL SELECT 1, 'between:DOLocationID', count(*), count_if(DOLocationID IS NULL),
           count_if(DOLocationID < 1 OR DOLocationID > 263) FROM processed
    UNION ALL SELECT 2, 'between:fare_amount', count(*), count_if(fare_amount IS NULL OR isnan(fare_amount)),
           count_if(NOT isnan(fare_amount) AND fare_amount < 0) FROM processed
    UNION ALL SELECT 3, 'between:trip_distance', count(*), count_if(trip_distance IS NULL OR isnan(trip_distance)),
           count_if(NOT isnan(trip_distance) AND trip_distance < 0) FROM processed
    UNION ALL SELECT 4, 'between:pickup_hour', count(*), count_if(pickup_hour IS NULL),
           count_if(pickup_hour < 0 OR pickup_hour > 23) FROM processed
    UNION ALL SELECT 5, 'between:pickup_weekday', count(*), count_if(pickup_weekday IS NULL),
           count_if(pickup_weekday < 1 OR pickup_weekday > 7) FROM processed
    UNION ALL SELECT 6, 'between:pickup_month', count(*), count_if(pickup_month IS NULL),
           count_if(pickup_month < 1 OR pickup_month > 12) FROM processed
    UNION ALL SELECT 7, 'between:pickup_year', count(*), count_if(pickup_year IS NULL),
           count_if(pickup_year < 2023 OR pickup_year > (SELECT year(last_month) FROM study_window)) FROM processed
)
SELECT "check", element_count, CAST(missing_count AS BIGINT) AS missing_count,
       CAST(unexpected_count AS BIGINT) AS unexpected_count,
       CASE WHEN element_count - missing_count > 0
            THEN 100.0 * unexpected_count / (element_count - missing_count) END AS unexpected_percent,
       unexpected_count = 0 AS success
FROM ranges ORDER BY ordinal
"""

CHECK_NOT_NULL_SQL = STUDY_TRIPS_SQL + """
, nulls AS (
    SELECT 0 AS ordinal, 'not_null:passenger_count' AS "check", count(*) AS element_count,
           count_if(passenger_count IS NULL) AS unexpected_count FROM processed
    UNION ALL SELECT 1, 'not_null:RatecodeID', count(*), count_if(RatecodeID IS NULL) FROM processed
    UNION ALL SELECT 2, 'not_null:store_and_fwd_flag', count(*), count_if(store_and_fwd_flag IS NULL) FROM processed
    UNION ALL SELECT 3, 'not_null:congestion_surcharge', count(*), count_if(congestion_surcharge IS NULL)
              FROM processed
    UNION ALL SELECT 4, 'not_null:airport_fee', count(*), count_if(airport_fee IS NULL) FROM processed
    UNION ALL SELECT 5, 'not_null:cbd_congestion_fee', count(*), count_if(cbd_congestion_fee IS NULL) FROM processed
    UNION ALL SELECT 6, 'not_null:pickup_borough', count(*), count_if(pickup_borough IS NULL) FROM processed
    UNION ALL SELECT 7, 'not_null:pickup_zone_name', count(*), count_if(pickup_zone_name IS NULL) FROM processed
    UNION ALL SELECT 8, 'not_null:pickup_is_crz_zone', count(*), count_if(NOT has_zone_shape) FROM processed
)
SELECT "check", element_count, CAST(0 AS BIGINT) AS missing_count, CAST(unexpected_count AS BIGINT) AS unexpected_count,
       CASE WHEN element_count > 0 THEN 100.0 * unexpected_count / element_count END AS unexpected_percent,
       unexpected_count = 0 AS success
FROM nulls ORDER BY ordinal
"""


class RawFilesInvalid(RuntimeError):
    """At least one landed raw file failed a raw suite."""


def require_valid_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """``validate_raw_files``, failing the run when any file fails a check.

    The per-file verdicts are one row per landed file, so collecting the failed
    ones to report them is bounded by the number of files.
    """
    verdicts = validate_raw_files(spark, data_dir)
    failed = [r["source_file"] for r in verdicts.filter(~F.col("success")).select("source_file").collect()]
    if failed:
        raise RawFilesInvalid(f"{len(failed)} raw files failed validation: {', '.join(sorted(failed))}")
    return verdicts
