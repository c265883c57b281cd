"""Analysis jobs over processed trips: demand, revenue, the toll study and weather links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import demand, policy
from farebox.plans.study import STUDY_TRIPS_SQL, TripStudy
from farebox.plans.weather import study_weather


def _processed(spark: SparkSession, data_dir: str) -> DataFrame:
    return TripStudy.of(spark, data_dir).processed


def _featured(spark: SparkSession, data_dir: str) -> DataFrame:
    return TripStudy.of(spark, data_dir).featured


def hourly_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips per pickup zone and wall-clock hour, the grain on which demand is modelled."""
    return demand.hourly_zone_demand(TripStudy.of(spark, data_dir).clean)


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed trips per local pickup hour."""
    return demand.trips_by_hour(_featured(spark, data_dir))


def trips_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed trips per pickup weekday, with a short label."""
    return demand.trips_by_weekday(_featured(spark, data_dir))


def trips_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed trips before and after the toll start."""
    return demand.trips_by_period(_featured(spark, data_dir))


def revenue_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and trips per pickup borough, highest revenue first."""
    return demand.revenue_by_borough(_featured(spark, data_dir))


def avg_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trip distance over all processed trips."""
    return demand.avg_distance(_featured(spark, data_dir))


def avg_distance_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trip distance per pickup borough, longest first."""
    return demand.avg_distance_by_borough(_featured(spark, data_dir))


def monthly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed trips per pickup month."""
    return demand.monthly_trips(_featured(spark, data_dir))


def airport_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly pickups at each airport zone."""
    study = TripStudy.of(spark, data_dir)
    return demand.airport_monthly(study.featured, study.params)


def airport_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly airport pickups with one column per airport."""
    study = TripStudy.of(spark, data_dir)
    return demand.airport_pivot(study.featured, study.params)


def outer_borough_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly pickups per borough other than Manhattan."""
    return demand.outer_borough_monthly(_featured(spark, data_dir))


def outer_borough_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly Bronx and Brooklyn pickups side by side."""
    study = TripStudy.of(spark, data_dir)
    return demand.outer_borough_pivot(demand.outer_borough_monthly(study.featured), study.params)


def top_zones_by_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest pickup zones by name and borough."""
    return demand.top_zones_by_trips(_featured(spark, data_dir))


def top_zones_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten pickup zones earning the most revenue."""
    return demand.top_zones_by_revenue(_featured(spark, data_dir))


def crz_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips and revenue inside versus outside the congestion zone."""
    return policy.crz_monthly(_processed(spark, data_dir))


def join_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly congestion-zone rows with their group's pre-2025 mean month."""
    study = TripStudy.of(spark, data_dir)
    return policy.join_baseline(policy.crz_monthly(study.processed), study.params)


def crz_baseline_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips and revenue indexed to each group's pre-2025 mean month."""
    study = TripStudy.of(spark, data_dir)
    return policy.crz_baseline_index(policy.join_baseline(policy.crz_monthly(study.processed), study.params))


def boundary_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed trips picked up in zones bordering, but not inside, the congestion zone."""
    study = TripStudy.of(spark, data_dir)
    return policy.boundary_trips(study.processed, study.boundary_band)


def boundary_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly pickups in the boundary zones, pooled."""
    study = TripStudy.of(spark, data_dir)
    return policy.monthly_counts(policy.boundary_trips(study.processed, study.boundary_band))


def boundary_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled boundary-zone monthly pickups indexed to their pre-2025 mean month."""
    study = TripStudy.of(spark, data_dir)
    monthly = policy.monthly_counts(policy.boundary_trips(study.processed, study.boundary_band))
    return policy.boundary_index(monthly, study.params)


def crz_related_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed trips with the pickup or the dropoff inside the congestion zone."""
    study = TripStudy.of(spark, data_dir)
    return policy.crz_related_trips(study.processed, study.flags)


def crz_trip_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean distance, duration and count of congestion-zone trips before and after the toll."""
    study = TripStudy.of(spark, data_dir)
    return policy.crz_trip_mix(policy.crz_related_trips(study.processed, study.flags))


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per wall-clock hour and congestion flag."""
    return policy.hourly_demand(_processed(spark, data_dir))


def join_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly demand paired with the weather of the same local hour."""
    study = TripStudy.of(spark, data_dir)
    return policy.join_weather(policy.hourly_demand(study.processed), study_weather(study))


def demean_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly demand with its usual hour-of-day level removed per congestion flag."""
    study = TripStudy.of(spark, data_dir)
    return policy.demean_demand(policy.join_weather(policy.hourly_demand(study.processed), study_weather(study)))


def weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of de-seasonalized hourly demand with the weather, per congestion flag."""
    study = TripStudy.of(spark, data_dir)
    joined = policy.join_weather(policy.hourly_demand(study.processed), study_weather(study))
    return policy.weather_correlation(policy.demean_demand(joined))


def congestion_toll_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole descriptive before-and-after study as one long table.

    Rows are (section, series, period, metric, value): the CRZ and non-CRZ
    monthly indexes, the boundary-zone index, absolute outer-borough monthly
    trips, the CRZ trip mix per toll period and the weather correlations. Every
    part is a small aggregate of the processed trips; they are unioned, not joined.
    """
    study = TripStudy.of(spark, data_dir)
    trips = study.processed
    crz = policy.crz_baseline_index(policy.join_baseline(policy.crz_monthly(trips), study.params))
    band = policy.boundary_index(
        policy.monthly_counts(policy.boundary_trips(trips, study.boundary_band)), study.params)
    outer = demand.outer_borough_monthly(trips)
    mix = policy.crz_trip_mix(policy.crz_related_trips(trips, study.flags))
    joined = policy.join_weather(policy.hourly_demand(trips), study_weather(study))
    corr = policy.weather_correlation(policy.demean_demand(joined))

    def rows(df: DataFrame, section: str, series, period, metrics: list[str]) -> DataFrame:
        entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                            for m in metrics])
        return df.select(F.lit(section).alias("section"), series.cast("string").alias("series"),
                         period.cast("string").alias("period"), F.inline(entries))

    flag_label = F.when(F.col("pickup_is_crz_zone"), F.lit("crz")).otherwise(F.lit("non_crz"))
    toll_label = F.when(F.col("post_congestion_pricing"), F.lit("post_toll")).otherwise(F.lit("pre_toll"))
    return (
        rows(crz, "crz_index", flag_label, F.col("year_month"), ["trips", "revenue", "trips_index", "revenue_index"])
        .unionByName(rows(band, "boundary_index", F.lit("boundary"), F.col("year_month"), ["trips", "index"]))
        .unionByName(rows(outer, "outer_borough_trips", F.col("pickup_borough"), F.col("year_month"), ["trips"]))
        .unionByName(rows(mix, "crz_trip_mix", F.lit("crz_related"), toll_label,
                          ["avg_distance_mi", "avg_duration_min", "trips"]))
        .unionByName(rows(corr, "weather_correlation", flag_label, F.lit("all"),
                          ["corr_precipitation", "corr_temperature", "corr_snowfall"]))
    )


# Reference SQL (DuckDB) for the jobs that need no zone flag, over views named
# after the tables; ``processed`` there is the processed trips without the flag.
TRIPS_BY_HOUR_SQL = STUDY_TRIPS_SQL + """
SELECT pickup_hour, count(*) AS trips FROM processed GROUP BY pickup_hour ORDER BY pickup_hour
"""

TRIPS_BY_WEEKDAY_SQL = STUDY_TRIPS_SQL + """
SELECT pickup_weekday, count(*) AS trips,
       ['Sun', 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat'][pickup_weekday] AS weekday_name
FROM processed GROUP BY pickup_weekday ORDER BY pickup_weekday
"""

TRIPS_BY_PERIOD_SQL = STUDY_TRIPS_SQL + """
SELECT post_congestion_pricing, count(*) AS trips FROM processed
GROUP BY post_congestion_pricing ORDER BY post_congestion_pricing
"""

REVENUE_BY_BOROUGH_SQL = STUDY_TRIPS_SQL + """
SELECT pickup_borough, CAST(round(sum(CAST(total_amount AS DECIMAL(18, 2))), 2) AS DOUBLE) AS revenue,
       count(*) AS trips
FROM processed GROUP BY pickup_borough ORDER BY revenue DESC, pickup_borough NULLS FIRST
"""

AVG_DISTANCE_SQL = STUDY_TRIPS_SQL + """
SELECT round(avg(CAST(trip_distance AS DECIMAL(20, 4))), 2) AS avg_trip_distance_mi FROM processed
"""

AVG_DISTANCE_BY_BOROUGH_SQL = STUDY_TRIPS_SQL + """
SELECT pickup_borough, round(avg(CAST(trip_distance AS DECIMAL(20, 4))), 2) AS avg_trip_distance_mi
FROM processed GROUP BY pickup_borough ORDER BY avg_trip_distance_mi DESC, pickup_borough NULLS FIRST
"""

MONTHLY_TRIPS_SQL = STUDY_TRIPS_SQL + """
SELECT pickup_year, pickup_month, count(*) AS trips, printf('%04d-%02d', pickup_year, pickup_month) AS year_month
FROM processed GROUP BY pickup_year, pickup_month ORDER BY pickup_year, pickup_month
"""

AIRPORT_MONTHLY_SQL = STUDY_TRIPS_SQL + """
SELECT pickup_year, pickup_month, count(*) AS trips, printf('%04d-%02d', pickup_year, pickup_month) AS year_month,
       pickup_zone_name
FROM processed WHERE pickup_zone_name IN ('JFK Airport', 'LaGuardia Airport', 'Newark Airport')
GROUP BY pickup_year, pickup_month, pickup_zone_name ORDER BY pickup_year, pickup_month, pickup_zone_name
"""

AIRPORT_PIVOT_SQL = STUDY_TRIPS_SQL + """
SELECT printf('%04d-%02d', pickup_year, pickup_month) AS year_month,
       CAST(sum(CASE WHEN pickup_zone_name = 'JFK Airport' THEN 1 END) AS BIGINT) AS "JFK Airport",
       CAST(sum(CASE WHEN pickup_zone_name = 'LaGuardia Airport' THEN 1 END) AS BIGINT) AS "LaGuardia Airport",
       CAST(sum(CASE WHEN pickup_zone_name = 'Newark Airport' THEN 1 END) AS BIGINT) AS "Newark Airport"
FROM processed WHERE pickup_zone_name IN ('JFK Airport', 'LaGuardia Airport', 'Newark Airport')
GROUP BY year_month ORDER BY year_month
"""

OUTER_BOROUGH_MONTHLY_SQL = STUDY_TRIPS_SQL + """
SELECT pickup_year, pickup_month, count(*) AS trips, printf('%04d-%02d', pickup_year, pickup_month) AS year_month,
       pickup_borough
FROM processed WHERE pickup_borough IS NOT NULL AND pickup_borough <> 'Manhattan'
GROUP BY pickup_year, pickup_month, pickup_borough ORDER BY pickup_year, pickup_month, pickup_borough
"""

OUTER_BOROUGH_PIVOT_SQL = STUDY_TRIPS_SQL + """
, outer_monthly AS (
    SELECT printf('%04d-%02d', pickup_year, pickup_month) AS year_month, pickup_borough, count(*) AS trips
    FROM processed WHERE pickup_borough IS NOT NULL AND pickup_borough <> 'Manhattan'
    GROUP BY ALL
)
SELECT year_month,
       CAST(sum(CASE WHEN pickup_borough = 'Bronx' THEN trips END) AS BIGINT) AS Bronx,
       CAST(sum(CASE WHEN pickup_borough = 'Brooklyn' THEN trips END) AS BIGINT) AS Brooklyn
FROM outer_monthly GROUP BY year_month ORDER BY year_month
"""

TOP_ZONES_BY_TRIPS_SQL = STUDY_TRIPS_SQL + """
SELECT pickup_zone_name, pickup_borough, count(*) AS trips
FROM processed GROUP BY pickup_zone_name, pickup_borough
ORDER BY trips DESC, pickup_zone_name NULLS LAST, pickup_borough NULLS LAST LIMIT 10
"""

TOP_ZONES_BY_REVENUE_SQL = STUDY_TRIPS_SQL + """
SELECT pickup_zone_name, pickup_borough,
       CAST(round(sum(CAST(total_amount AS DECIMAL(18, 2))), 2) AS DOUBLE) AS revenue
FROM processed GROUP BY pickup_zone_name, pickup_borough
ORDER BY revenue DESC, pickup_zone_name NULLS LAST, pickup_borough NULLS LAST LIMIT 10
"""

HOURLY_ZONE_DEMAND_SQL = STUDY_TRIPS_SQL + """
SELECT PULocationID, CAST(date_trunc('hour', tpep_pickup_datetime) AS TIMESTAMP) AS hr, count(*) AS trips
FROM clean GROUP BY ALL
"""
