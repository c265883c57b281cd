"""The shared inputs of every job over one landing folder.

``TripStudy(spark, data_dir)`` resolves the study window from the landing
listing once and builds the standard DataFrames lazily: harmonized raw trips,
clean trips, the zone lookup, the zone overlap fractions and flags, and the
processed trips. Only small derived tables are materialized (checkpointed) and
kept per application and input version: the zone overlap fractions (one row per
zone, from a geometry job) and the hourly weather (one row per hour).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import cleaning, enrich, spatial
from farebox.session import Tables, file_versions, session_cached, shared_dir
from farebox.settings import DEFAULT_PARAMS, StudyParams, StudyWindow
from farebox.sources import manifest, polygons, trips, weather


class TripStudy:
    """One landing folder's inputs, window and derived DataFrames, built lazily."""

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str, params: StudyParams = DEFAULT_PARAMS) -> "TripStudy":
        """The study of ``data_dir`` as its files are now; only small dimensions are remembered between calls."""
        return cls(spark, data_dir, params)

    def __init__(self, spark: SparkSession, data_dir: str, params: StudyParams = DEFAULT_PARAMS):
        self.spark = spark
        self.params = params
        self.tables = Tables(spark, data_dir)

    # -- landing listing -------------------------------------------------

    @cached_property
    def listing(self) -> DataFrame:
        return self.tables.read("trip_files")

    @cached_property
    def window(self) -> StudyWindow:
        key = ("window", repr(self.params), file_versions(self.spark, [self.tables.path("trip_files")]))
        return session_cached(self.spark, key, lambda: manifest.resolve_window(self.listing, self.params))

    # -- trips -------------------------------------------------------------

    @property
    def trip_paths(self) -> list[str]:
        """Where the trips lie, and the listing that says which of them count."""
        return [self.tables.path(name) for name in [*self.tables.trip_table_names(), "trip_files"]]

    @property
    def dimension_paths(self) -> list[str]:
        """Where the tables lie that every trip is joined to."""
        return [self.tables.path(name) for name in ("zone_lookup", "zone_shapes", "crz_boundary")]

    def eras(self) -> list[DataFrame]:
        return list(self.tables.trip_tables().values())

    @cached_property
    def harmonized(self) -> DataFrame:
        return trips.load_raw_trips(self.eras(), self.window)

    @cached_property
    def clean(self) -> DataFrame:
        return cleaning.clean_trips(self.harmonized, self.window, self.params)

    # -- zones ---------------------------------------------------------------

    @cached_property
    def lookup(self) -> DataFrame:
        return enrich.zone_lookup_dimension(self.tables.read("zone_lookup"))

    @cached_property
    def zone_shapes(self) -> DataFrame:
        return self.tables.read("zone_shapes")

    @cached_property
    def boundary(self) -> DataFrame:
        return polygons.boundary_polygons(self.tables.read("crz_boundary"))

    @cached_property
    def projection(self):
        return polygons.zone_projection(self.zone_shapes)

    @cached_property
    def zone_fractions(self) -> DataFrame:
        paths = [self.tables.path("zone_shapes"), self.tables.path("crz_boundary")]
        key = ("zone_fractions", repr(self.params), file_versions(self.spark, paths))

        def build() -> DataFrame:
            shared_dir(self.spark)
            computed = spatial.zone_overlap_fraction(self.zone_shapes, self.boundary, self.projection)
            return computed.checkpoint(eager=True)

        return session_cached(self.spark, key, build)

    @cached_property
    def flags(self) -> DataFrame:
        return spatial.crz_zone_flags(self.zone_fractions, self.params.crz_threshold, self.params.fraction_decimals)

    @cached_property
    def boundary_band(self) -> DataFrame:
        return spatial.boundary_zones(self.zone_fractions, self.params.crz_threshold, self.params.fraction_decimals)

    # -- weather -----------------------------------------------------------

    @cached_property
    def weather(self) -> DataFrame:
        """Hourly weather of the study window's year chunks, checkpointed once per input version.

        A chunk without a usable response fails here, when the table is built.
        """
        paths = [self.tables.path("trip_files"), self.tables.path("weather_responses")]
        key = ("weather", repr(self.params), file_versions(self.spark, paths))

        def build() -> DataFrame:
            chunks = weather.year_chunks(manifest.latest_month(self.listing, self.params), self.params.study_start)
            hourly = weather.weather_for_chunks(self.tables.read("weather_responses"), chunks)
            shared_dir(self.spark)
            return hourly.checkpoint(eager=True)

        return session_cached(self.spark, key, build)

    # -- processed trips -------------------------------------------------

    @cached_property
    def featured(self) -> DataFrame:
        """Processed trips without the zone flag, and so without the polygon overlay."""
        return enrich.add_trip_features(self.clean, self.lookup, self.params)

    @cached_property
    def processed(self) -> DataFrame:
        return enrich.enrich_trips(self.clean, self.lookup, self.flags, self.params)


# Reference SQL (DuckDB, over views named after the landed tables) for the
# shared inputs: the study window from the listing, harmonized trips of the
# window's files, clean trips, and processed trips without the zone flag,
# which needs the polygon overlay and has no SQL statement (only whether the
# pickup zone has a shape, i.e. whether the flag can be known). Used by the
# tests as an independent second engine.
STUDY_TRIPS_SQL = r"""
WITH listed AS (
    SELECT DISTINCT regexp_extract(path, '[^/]*$') AS file_name FROM trip_files
), trip_file_months AS (
    SELECT file_name,
           make_date(CAST(substr(file_name, 17, 4) AS INTEGER), CAST(substr(file_name, 22, 2) AS INTEGER), 1)
               AS file_month
    FROM listed
    WHERE regexp_matches(file_name, '^yellow_tripdata_[0-9]{4}-(0[1-9]|1[0-2])\.parquet$')
), study_window AS (
    SELECT DATE '2023-01-01' AS window_start, max(file_month) AS last_month,
           CAST(max(file_month) + INTERVAL 1 MONTH AS TIMESTAMP) AS window_end
    FROM trip_file_months
), window_files AS (
    SELECT file_name FROM trip_file_months, study_window
    WHERE file_month BETWEEN window_start AND last_month
), all_months AS (
    SELECT CAST(VendorID AS BIGINT) AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
           trip_distance, RatecodeID, store_and_fwd_flag, CAST(PULocationID AS BIGINT) AS PULocationID,
           CAST(DOLocationID AS BIGINT) AS DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount,
           tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
           CAST(NULL AS DOUBLE) AS cbd_congestion_fee, source_file
    FROM trips_2023
    UNION ALL
    SELECT CAST(VendorID AS BIGINT), tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
           trip_distance, RatecodeID, store_and_fwd_flag, CAST(PULocationID AS BIGINT),
           CAST(DOLocationID AS BIGINT), payment_type, fare_amount, extra, mta_tax, tip_amount,
           tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee,
           CAST(NULL AS DOUBLE), source_file
    FROM trips_2024
    UNION ALL
    SELECT CAST(VendorID AS BIGINT), tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
           trip_distance, RatecodeID, store_and_fwd_flag, CAST(PULocationID AS BIGINT),
           CAST(DOLocationID AS BIGINT), payment_type, fare_amount, extra, mta_tax, tip_amount,
           tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee,
           cbd_congestion_fee, source_file
    FROM trips_2025
), harmonized AS (
    SELECT * FROM all_months WHERE source_file IN (SELECT file_name FROM window_files)
), rule_flags AS (
    SELECT h.*,
           (NOT PULocationID BETWEEN 1 AND 263) OR (NOT DOLocationID BETWEEN 1 AND 263) AS invalid_zone,
           fare_amount < 0 AS negative_fare,
           trip_distance < 0 AS negative_distance,
           tpep_dropoff_datetime < tpep_pickup_datetime AS dropoff_before_pickup,
           (tpep_pickup_datetime < TIMESTAMP '2023-01-01 00:00:00')
               OR (tpep_pickup_datetime >= (SELECT window_end FROM study_window)) AS bad_timestamp
    FROM harmonized h
), clean AS (
    SELECT * EXCLUDE (invalid_zone, negative_fare, negative_distance, dropoff_before_pickup, bad_timestamp)
    FROM rule_flags
    WHERE NOT (invalid_zone OR negative_fare OR negative_distance OR dropoff_before_pickup OR bad_timestamp)
), processed AS (
    SELECT c.PULocationID, c.VendorID, c.tpep_pickup_datetime, c.tpep_dropoff_datetime,
           CASE WHEN c.passenger_count IS NULL OR isnan(c.passenger_count) THEN 1.0 ELSE c.passenger_count END
               AS passenger_count,
           c.trip_distance,
           CASE WHEN c.RatecodeID IS NULL OR isnan(c.RatecodeID) THEN 99.0 ELSE c.RatecodeID END AS RatecodeID,
           coalesce(c.store_and_fwd_flag, 'U') AS store_and_fwd_flag,
           c.DOLocationID, c.payment_type, c.fare_amount, c.extra, c.mta_tax, c.tip_amount, c.tolls_amount,
           c.improvement_surcharge, c.total_amount,
           CASE WHEN c.congestion_surcharge IS NULL OR isnan(c.congestion_surcharge) THEN 0.0
                ELSE c.congestion_surcharge END AS congestion_surcharge,
           CASE WHEN c.airport_fee IS NULL OR isnan(c.airport_fee) THEN 0.0 ELSE c.airport_fee END AS airport_fee,
           CASE WHEN c.cbd_congestion_fee IS NULL OR isnan(c.cbd_congestion_fee) THEN 0.0
                ELSE c.cbd_congestion_fee END AS cbd_congestion_fee,
           CAST(hour(c.tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
           CAST(dayofweek(c.tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_weekday,
           dayofweek(c.tpep_pickup_datetime) IN (0, 6) AS pickup_is_weekend,
           c.tpep_pickup_datetime >= TIMESTAMP '2025-01-05 00:00:00' AS post_congestion_pricing,
           z.Borough AS pickup_borough, z.Zone AS pickup_zone_name,
           c.PULocationID IN (SELECT LocationID FROM zone_shapes) AS has_zone_shape,
           CAST(year(c.tpep_pickup_datetime) AS INTEGER) AS pickup_year,
           CAST(month(c.tpep_pickup_datetime) AS INTEGER) AS pickup_month
    FROM clean c LEFT JOIN zone_lookup z ON c.PULocationID = z.LocationID
)
"""
