"""Jobs that estimate the effect of the congestion toll."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import effects, trip_effects
from farebox.plans.study import TripStudy


def toll_did_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Difference in differences of zone demand and revenue, with a placebo test."""
    study = TripStudy.of(spark, data_dir)
    return effects.toll_did_effect(study.clean, study.flags, study.window, study.params)


def toll_interrupted_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level and trend breaks in daily trips and revenue at the toll start."""
    study = TripStudy.of(spark, data_dir)
    return effects.toll_interrupted_series(study.clean, study.flags, study.window, study.params)


def matched_zone_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each toll zone against the untolled zones with the most similar earlier demand."""
    study = TripStudy.of(spark, data_dir)
    return effects.matched_zone_effects(study.clean, study.flags, study.window, study.params)


def toll_trip_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toll's effect on distance, duration and fare of trips between the same zones, with a placebo test."""
    study = TripStudy.of(spark, data_dir)
    return trip_effects.toll_trip_effects(study.clean, study.flags, study.params)


def travel_time_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median travel time and speed between zones, before and after the toll start."""
    study = TripStudy.of(spark, data_dir)
    return effects.travel_time_shift(study.clean, study.flags, study.params)
