"""Enrichment of clean trips into the 31-column processed trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.columns import ntz
from farebox.operators.joins import broadcast_if_small, unique_key
from farebox.settings import DEFAULT_PARAMS, StudyParams
from farebox.sources.trips import RAW_TRIP_NAMES

# The processed trip table, in order: column name and Spark type.
PROCESSED_COLUMNS: tuple[tuple[str, str], ...] = (
    ("PULocationID", "bigint"),
    ("VendorID", "bigint"),
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "double"),
    ("trip_distance", "double"),
    ("RatecodeID", "double"),
    ("store_and_fwd_flag", "string"),
    ("DOLocationID", "bigint"),
    ("payment_type", "bigint"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
    ("airport_fee", "double"),
    ("cbd_congestion_fee", "double"),
    ("pickup_hour", "int"),
    ("pickup_weekday", "int"),
    ("pickup_is_weekend", "boolean"),
    ("tpep_pickup_datetime_utc", "timestamp_ntz"),
    ("tpep_dropoff_datetime_utc", "timestamp_ntz"),
    ("post_congestion_pricing", "boolean"),
    ("pickup_borough", "string"),
    ("pickup_zone_name", "string"),
    ("pickup_is_crz_zone", "boolean"),
    ("pickup_year", "int"),
    ("pickup_month", "int"),
)
PROCESSED_NAMES: tuple[str, ...] = tuple(name for name, _ in PROCESSED_COLUMNS)
PARTITION_COLUMNS: tuple[str, ...] = ("pickup_year", "pickup_month")


def fill_nulls(df: DataFrame, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Replace nulls (and NaN) in the optional columns with fixed defaults."""
    return df.na.fill(params.fill_values)


def calendar_features(df: DataFrame) -> DataFrame:
    """Hour, weekday (1 = Sunday), weekend flag, year and month of the local pickup time."""
    pickup = F.col("tpep_pickup_datetime")
    weekday = F.dayofweek(pickup)
    return df.withColumns({
        "pickup_hour": F.hour(pickup),
        "pickup_weekday": weekday,
        "pickup_is_weekend": weekday.isin(1, 7),
        "pickup_year": F.year(pickup),
        "pickup_month": F.month(pickup),
    })


def utc_timestamps(df: DataFrame, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Pickup and dropoff as UTC wall clock, kept as TIMESTAMP_NTZ.

    A skipped spring-forward time takes the standard offset, a repeated autumn
    time the daylight offset, as ``java.time`` resolves them.
    """
    zone = F.lit(params.local_time_zone)
    utc = F.lit("UTC")
    return df.withColumns({
        "tpep_pickup_datetime_utc": F.convert_timezone(zone, utc, F.col("tpep_pickup_datetime")),
        "tpep_dropoff_datetime_utc": F.convert_timezone(zone, utc, F.col("tpep_dropoff_datetime")),
    })


def policy_period_flag(df: DataFrame, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """``post_congestion_pricing``: local pickup at or after the toll start."""
    return df.withColumn("post_congestion_pricing", F.col("tpep_pickup_datetime") >= ntz(params.toll_start))


def zone_lookup_dimension(zone_lookup: DataFrame) -> DataFrame:
    """``PULocationID``, ``pickup_borough``, ``pickup_zone_name``; a repeated id fails the job."""
    dim = zone_lookup.select(
        F.col("LocationID").cast("bigint").alias("PULocationID"),
        F.col("Borough").cast("string").alias("pickup_borough"),
        F.col("Zone").cast("string").alias("pickup_zone_name"),
    )
    return unique_key(dim, "PULocationID", "zone lookup")


def join_zone_lookup(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join of pickup borough and zone name; the trip count never changes."""
    columns = trips.columns + ["pickup_borough", "pickup_zone_name"]
    return trips.join(broadcast_if_small(lookup), "PULocationID", "left").select(columns)


def pickup_flag_dimension(flags: DataFrame) -> DataFrame:
    return flags.select("PULocationID", F.col("is_crz_zone").alias("pickup_is_crz_zone"))


def join_pickup_flag(trips: DataFrame, flags: DataFrame) -> DataFrame:
    """Left join of the pickup zone's congestion flag; null when the zone has no shape."""
    columns = trips.columns + ["pickup_is_crz_zone"]
    return trips.join(broadcast_if_small(pickup_flag_dimension(flags)), "PULocationID", "left").select(columns)


def add_trip_features(clean: DataFrame, lookup: DataFrame, params: StudyParams = DEFAULT_PARAMS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Everything of processed trips but the zone flag, which only some analyses need."""
    df = fill_nulls(clean.select(*RAW_TRIP_NAMES, *keep), params)
    df = utc_timestamps(calendar_features(df), params)
    return join_zone_lookup(policy_period_flag(df, params), lookup)


def enrich_trips(clean: DataFrame, lookup: DataFrame, flags: DataFrame,
                 params: StudyParams = DEFAULT_PARAMS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean trips to processed trips: fills, calendar, UTC, toll period, zone names and flag.

    Both dimensions are broadcast after a size check, so the trips are never
    shuffled; the result has exactly the 31 processed columns, and those named in ``keep``.
    """
    df = join_pickup_flag(add_trip_features(clean, lookup, params, keep), flags)
    return df.select([F.col(name).cast(t).alias(name) for name, t in PROCESSED_COLUMNS] + list(keep))
