"""Demand and revenue summaries over processed trips.

Each function takes the processed trip table and returns a small aggregate.
Grouping keys are low-cardinality (hours, weekdays, boroughs, months, zones),
so every aggregate is a partial hash aggregate per task followed by a small
shuffle of partial results; no trip rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.columns import exact_aggregate, hour_start, money_total, year_month
from farebox.settings import DEFAULT_PARAMS, WEEKDAY_NAMES, StudyParams


def _trips():
    return F.count(F.lit(1)).alias("trips")


def trips_by_hour(trips: DataFrame) -> DataFrame:
    """Trips per local pickup hour of day, ascending."""
    return trips.groupBy("pickup_hour").agg(_trips()).orderBy("pickup_hour")


def hourly_zone_demand(trips: DataFrame) -> DataFrame:
    """Trips per pickup zone id and wall-clock hour; hours without trips have no row."""
    return trips.groupBy("PULocationID", hour_start("tpep_pickup_datetime").alias("hr")).agg(_trips())


def trips_by_weekday(trips: DataFrame) -> DataFrame:
    """Trips per weekday (1 = Sunday) with a short label, ascending."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return (
        trips.groupBy("pickup_weekday").agg(_trips())
        .withColumn("weekday_name", F.element_at(names, F.col("pickup_weekday")))
        .orderBy("pickup_weekday")
    )


def trips_by_period(trips: DataFrame) -> DataFrame:
    """Trips before (false) and after (true) the toll start."""
    return trips.groupBy("post_congestion_pricing").agg(_trips()).orderBy("post_congestion_pricing")


def revenue_by_borough(trips: DataFrame) -> DataFrame:
    """Revenue (exact cents, rounded half up) and trips per borough, highest revenue first."""
    return (
        trips.groupBy("pickup_borough")
        .agg(money_total("total_amount").alias("revenue"), _trips())
        .orderBy(F.desc("revenue"), F.asc_nulls_first("pickup_borough"))
    )


def _mean_distance(digits: int):
    return exact_aggregate(F.avg, F.col("trip_distance"), "decimal(20,4)", digits)


def avg_distance(trips: DataFrame) -> DataFrame:
    """Mean trip distance over all trips, rounded half up to two decimals."""
    return trips.agg(_mean_distance(2).alias("avg_trip_distance_mi"))


def avg_distance_by_borough(trips: DataFrame) -> DataFrame:
    """Mean trip distance per borough, longest first."""
    return (
        trips.groupBy("pickup_borough")
        .agg(_mean_distance(2).alias("avg_trip_distance_mi"))
        .orderBy(F.desc("avg_trip_distance_mi"), F.asc_nulls_first("pickup_borough"))
    )


def monthly_trips(trips: DataFrame) -> DataFrame:
    """Trips per pickup month."""
    return (
        trips.groupBy("pickup_year", "pickup_month").agg(_trips())
        .withColumn("year_month", year_month())
        .orderBy("pickup_year", "pickup_month")
    )


def airport_monthly(trips: DataFrame, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Monthly pickups at each airport zone (exact names)."""
    return (
        trips.filter(F.col("pickup_zone_name").isin(list(params.airport_zones)))
        .groupBy("pickup_year", "pickup_month", "pickup_zone_name").agg(_trips())
        .select("pickup_year", "pickup_month", "trips", year_month().alias("year_month"), "pickup_zone_name")
        .orderBy("pickup_year", "pickup_month", "pickup_zone_name")
    )


def airport_pivot(trips: DataFrame, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Monthly airport pickups, one column per airport; null where an airport has none."""
    monthly = airport_monthly(trips, params)
    return (
        monthly.groupBy("year_month").pivot("pickup_zone_name", list(params.airport_zones))
        .agg(F.sum("trips")).orderBy("year_month")
    )


def outer_borough_monthly(trips: DataFrame) -> DataFrame:
    """Monthly pickups per borough other than Manhattan (null boroughs left out)."""
    return (
        trips.filter(F.col("pickup_borough").isNotNull() & (F.col("pickup_borough") != "Manhattan"))
        .groupBy("pickup_year", "pickup_month", "pickup_borough").agg(_trips())
        .select("pickup_year", "pickup_month", "trips", year_month().alias("year_month"), "pickup_borough")
        .orderBy("pickup_year", "pickup_month", "pickup_borough")
    )


def outer_borough_pivot(monthly: DataFrame, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Selected boroughs side by side per month of the outer-borough series; null when absent."""
    boroughs = list(params.outer_pivot_boroughs)
    pivoted = monthly.groupBy("year_month").pivot("pickup_borough", boroughs).agg(F.sum("trips"))
    return pivoted.select("year_month", *[F.col(b).cast("long").alias(b) for b in boroughs]).orderBy("year_month")


def _top_ten(grouped: DataFrame, measure: str, n: int = 10) -> DataFrame:
    return grouped.orderBy(
        F.desc(measure), F.asc_nulls_last("pickup_zone_name"), F.asc_nulls_last("pickup_borough")
    ).limit(n)


def top_zones_by_trips(trips: DataFrame, n: int = 10) -> DataFrame:
    """The busiest (zone name, borough) groups; ties by name then borough, nulls last."""
    return _top_ten(trips.groupBy("pickup_zone_name", "pickup_borough").agg(_trips()), "trips", n)


def top_zones_by_revenue(trips: DataFrame, n: int = 10) -> DataFrame:
    """The (zone name, borough) groups with the most revenue."""
    grouped = trips.groupBy("pickup_zone_name", "pickup_borough").agg(money_total("total_amount").alias("revenue"))
    return _top_ten(grouped, "revenue", n)


def unmatched_dimensions(trips: DataFrame) -> DataFrame:
    """Trips with no borough or no flag, and the sorted distinct zone ids behind them.

    The id list is a set of zone ids, so it is bounded by the number of zones.
    """
    missing = F.col("pickup_borough").isNull() | F.col("pickup_is_crz_zone").isNull()
    return trips.agg(
        F.count_if(F.col("pickup_borough").isNull()).alias("missing_borough"),
        F.count_if(F.col("pickup_is_crz_zone").isNull()).alias("missing_crz_flag"),
        F.sort_array(F.collect_set(F.when(missing, F.col("PULocationID")))).cast("array<bigint>")
        .alias("unmatched_zone_ids"),
    )


def preview(trips: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` trips in a total order: pickup, dropoff, zones, total, then every other column."""
    first = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "total_amount"]
    rest = [c for c in trips.columns if c not in first]
    return trips.orderBy(*[F.asc_nulls_first(c) for c in first + rest]).limit(n)


def table_profile(dataset: str, df: DataFrame, time_column: str) -> DataFrame:
    """One row: dataset name, rows, time range and a map of null counts per column (one pass)."""
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("rows"), F.min(time_column).alias("min_time"),
            F.max(time_column).alias("max_time")]
    aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(names)]
    entries = []
    for i, c in enumerate(names):
        entries += [F.lit(c), F.col(f"n{i}")]
    return df.agg(*aggs).select(
        F.lit(dataset).alias("dataset"),
        F.col("rows").cast("long"),
        F.col("min_time").cast("timestamp_ntz"),
        F.col("max_time").cast("timestamp_ntz"),
        F.create_map(*entries).cast("map<string,bigint>").alias("null_counts"),
    )

