"""Estimates of what changed with the congestion toll, from clean trips and zone flags.

All of them start from small sums (zone and day, or zone pair and value), so that
trips are reduced before anything is shuffled. ``flags`` has one row per zone:
``PULocationID``, ``crz_overlap_fraction`` and ``is_crz_zone``.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.columns import date_lit, exact_aggregate, ntz, seconds_between
from farebox.operators.joins import broadcast_if_small
from farebox.settings import DEFAULT_PARAMS, StudyParams, StudyWindow

OUTCOMES = ("trips", "revenue")
CONTROLS = 5
NEWEY_WEST_LAGS = 7


def zone_days(clean: DataFrame) -> DataFrame:
    """Trips and revenue per pickup zone and local pickup day; days without trips have no row."""
    return clean.groupBy("PULocationID", F.col("tpep_pickup_datetime").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"), exact_aggregate(F.sum, F.col("total_amount"), "decimal(24,6)", 6).alias("revenue")
    )


def toll_did_effect(clean: DataFrame, flags: DataFrame, window: StudyWindow, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Difference in differences of log daily means, toll zones against the others.

    The placebo test moves the cut-off to a date before the toll, and looks only
    at days before the toll: an effect there means that the trends were not parallel.
    """
    toll = params.toll_start.date()
    tests = {"toll": (toll, window.end_exclusive), "placebo": (params.placebo_start, toll)}
    cases, sums = [], []
    for test, (cut, end) in tests.items():
        last = min(end, window.end_exclusive)
        periods = {"before": (window.start, min(cut, last)), "after": (cut, last)}
        for outcome in OUTCOMES:
            means = []
            for period, (low, high) in periods.items():
                name, days = f"{test}_{outcome}_{period}", (high - low).days
                inside = (F.col("day") >= date_lit(low)) & (F.col("day") < date_lit(high))
                sums.append(F.sum(F.when(inside, F.col(outcome))).alias(name))
                means.append((F.col(name) / days if days > 0 else F.lit(None)).cast("double").alias(period))
            cases.append(F.struct(F.lit(outcome).alias("outcome"), F.lit(test).alias("test"), *means))
    zones = flags.join(zone_days(clean).groupBy("PULocationID").agg(*sums), "PULocationID", "left")
    usable = (F.col("before") > 0) & (F.col("after") > 0)
    changes = zones.select("is_crz_zone", F.inline(F.array(*cases))).select(
        "outcome", "test", F.when(F.col("is_crz_zone") & usable, F.ln(F.col("after") / F.col("before"))).alias("crz"),
        F.when(~F.col("is_crz_zone") & usable, F.ln(F.col("after") / F.col("before"))).alias("other"),
    )
    effect = F.avg("crz") - F.avg("other")
    error = F.sqrt(F.try_divide(F.var_samp("crz"), F.count("crz")) + F.try_divide(F.var_samp("other"), F.count("other")))
    return changes.groupBy("outcome", "test").agg(
        effect.alias("effect"), (100 * (F.exp(effect) - 1)).alias("effect_percent"), error.alias("std_error"),
        F.count("crz").alias("crz_zones"), F.count("other").alias("other_zones"),
    )


def break_estimates(values: np.ndarray, days: np.ndarray, toll_day: int, weekdays: np.ndarray, months: np.ndarray) -> list[float | None]:
    """Trend, level break and trend break of one daily series, with Newey-West errors and the Durbin-Watson statistic.

    All None where the least-squares fit has no unique solution.
    """
    after = days >= toll_day
    design = np.column_stack([
        np.ones(len(days)), days, after, np.where(after, days - toll_day, 0),
        *(weekdays == d for d in range(1, 7)), *(months == m for m in range(2, 13)),
    ]).astype("f8")
    scale = np.abs(design).max(axis=0, initial=0)
    if not scale.all() or np.linalg.matrix_rank(design / scale) < design.shape[1]:
        return [None] * 6
    x = design / scale
    weights = np.linalg.lstsq(x, values, rcond=None)[0]
    rest = values - x @ weights
    if np.abs(rest).max() <= 1e-10 * np.abs(values).max(initial=0):
        rest = np.zeros_like(rest)
    scores = x * rest[:, None]
    spread = scores.T @ scores
    for lag in range(1, NEWEY_WEST_LAGS + 1):
        shifted = scores[lag:].T @ scores[:-lag]
        spread += (1 - lag / (NEWEY_WEST_LAGS + 1)) * (shifted + shifted.T)
    inverse = np.linalg.inv(x.T @ x)
    errors = np.sqrt(np.diag(inverse @ spread @ inverse).clip(0)) / scale
    weights = weights / scale
    watson = float((np.diff(rest) ** 2).sum() / (rest**2).sum()) if rest.any() else None
    return [weights[1], weights[2], errors[2], weights[3], errors[3], watson]


def toll_interrupted_series(clean: DataFrame, flags: DataFrame, window: StudyWindow, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Level and trend breaks at the toll start of daily trips and revenue, inside and outside the zone.

    Each of the four series has one row per day of the window, so one task fits it.
    """
    sums = zone_days(clean).join(broadcast_if_small(flags), "PULocationID").groupBy("is_crz_zone", "day").agg(
        F.sum("trips").cast("double").alias("trips"), F.sum("revenue").alias("revenue"))
    last = date_lit(window.end_inclusive)
    calendar = clean.sparkSession.range(1).select(F.explode(F.sequence(date_lit(window.start), last)).alias("day")).select(
        "day", F.explode(F.array(F.lit(True), F.lit(False))).alias("is_crz_zone"))
    entries = F.array(*(F.struct(F.lit(o).alias("outcome"), F.coalesce(F.col(o), F.lit(0.0)).alias("value")) for o in OUTCOMES))
    series = calendar.join(sums, ["is_crz_zone", "day"], "left").select("is_crz_zone", "day", F.inline(entries))
    start: dt.date = window.start
    toll_day = (params.toll_start.date() - start).days

    def estimate(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(day=pd.to_datetime(rows["day"])).sort_values("day")
        days = (rows["day"] - pd.Timestamp(start)).dt.days.to_numpy()
        found = break_estimates(rows["value"].to_numpy("f8"), days, toll_day, rows["day"].dt.weekday.to_numpy(), rows["day"].dt.month.to_numpy())
        return pd.DataFrame([[*key, len(rows), *found]])

    return series.groupBy("is_crz_zone", "outcome").applyInPandas(
        estimate, "is_crz_zone boolean, outcome string, days bigint, trend_before double, level_change double, "
        "level_se double, trend_change double, trend_change_se double, durbin_watson double")


def matched_zone_effects(clean: DataFrame, flags: DataFrame, window: StudyWindow, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """How far each toll zone departed from the untolled zones whose earlier demand was most like its own.

    Demand is indexed to each zone's mean month before the baseline cut-off.
    Zones are compared month by month, so the work is bounded by the number of
    zones squared, whatever the number of trips.
    """
    month = F.trunc("day", "month")
    counts = zone_days(clean).groupBy("PULocationID", month.alias("month")).agg(F.sum("trips").alias("trips"))
    months = F.sequence(date_lit(window.start), date_lit(window.last_month), F.expr("interval 1 month"))
    early = F.col("month") < date_lit(dt.date(params.baseline_before_year, 1, 1))
    trips = F.coalesce("trips", F.lit(0))
    baseline = F.avg(F.when(early, trips)).over(Window.partitionBy("PULocationID"))
    indexed = (
        flags.select("PULocationID", "is_crz_zone", "crz_overlap_fraction", F.explode(months).alias("month"))
        .join(counts, ["PULocationID", "month"], "left")
        .select("PULocationID", "is_crz_zone", "crz_overlap_fraction", "month", trips.alias("trips"), baseline.alias("baseline"))
        .filter("baseline > 0").withColumn("index", 100.0 * F.col("trips") / F.col("baseline"))
    )
    tolled = indexed.filter("is_crz_zone").select("PULocationID", "month", "index")
    untolled = indexed.filter(F.round("crz_overlap_fraction", params.fraction_decimals) == 0).select(
        F.col("PULocationID").alias("control"), "month", F.col("index").alias("control_index"))

    def distance(a: str, b: str):
        return F.round(F.sqrt(F.avg(F.when(early, F.pow(F.col(a) - F.col(b), F.lit(2))))), 6)

    nearest = Window.partitionBy("PULocationID").orderBy("distance", "control")
    matches = (
        tolled.join(untolled, "month").groupBy("PULocationID", "control").agg(distance("index", "control_index").alias("distance"))
        .withColumn("place", F.row_number().over(nearest)).filter(F.col("place") <= CONTROLS)
    )
    mean = matches.join(untolled, "control").groupBy("PULocationID", "month").agg(F.avg("control_index").alias("mean_index"))
    departures = tolled.join(mean, ["PULocationID", "month"], "left").groupBy("PULocationID").agg(
        distance("index", "mean_index").alias("fit_error"), F.avg(F.when(~early, F.col("index") - F.col("mean_index"))).alias("effect"))
    ranked = matches.groupBy("PULocationID").agg(F.sort_array(F.collect_list(F.struct("place", "control")))["control"].alias("controls"))
    return departures.join(ranked, "PULocationID", "left").select(
        "PULocationID", F.coalesce("controls", F.array().cast("array<bigint>")).alias("controls"), "fit_error", "effect")


def travel_time_shift(clean: DataFrame, flags: DataFrame, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Median minutes and speed of every directed pair of zones, before and after the toll start.

    Medians are exact. Equal values are counted before the shuffle, and the middle
    ones found in a sorted pass that can spill, so a busy pair needs no memory of its own.
    """
    pair = ["PULocationID", "DOLocationID"]
    seconds = seconds_between("tpep_pickup_datetime", "tpep_dropoff_datetime")
    measures = F.array(
        F.struct(F.lit("minutes").alias("measure"), (seconds / 60).alias("value")),
        F.struct(F.lit("mph").alias("measure"), F.when(seconds > 0, F.col("trip_distance") / (seconds / 3600)).alias("value")),
    )
    after = F.col("tpep_pickup_datetime") >= ntz(params.toll_start)
    values = clean.select(*pair, after.alias("after"), F.inline(measures)).filter("value IS NOT NULL")
    counts = values.groupBy(*pair, "after", "measure", "value").agg(F.count(F.lit(1)).alias("n"))
    series = Window.partitionBy(*pair, "after", "measure")
    placed = counts.withColumns({"upto": F.sum("n").over(series.orderBy("value")), "total": F.sum("n").over(series)})
    # The middle value, or the two middle ones, counted from 1 and doubled: total and total + 2 bracket them.
    low = (F.col("upto") * 2 >= F.col("total")) & ((F.col("upto") - F.col("n")) * 2 < F.col("total"))
    high = (F.col("upto") * 2 > F.col("total")) & ((F.col("upto") - F.col("n")) * 2 <= F.col("total"))
    medians = placed.filter(low | high).groupBy(*pair, "after", "measure").agg(
        ((F.max(F.when(low, F.col("value"))) + F.max(F.when(high, F.col("value")))) / 2).alias("median"), F.max("total").alias("total"))

    def pick(value: str, measure: str, late: bool):
        return F.max(F.when((F.col("measure") == measure) & (F.col("after") == late), F.col(value)))

    periods = {"before": False, "after": True}
    shift = medians.groupBy(*pair).agg(
        *(F.coalesce(pick("total", "minutes", late), F.lit(0)).alias(f"trips_{name}") for name, late in periods.items()),
        *(pick("median", measure, late).alias(f"{measure}_{name}") for measure in ("minutes", "mph") for name, late in periods.items()),
    )
    tolled = flags.filter("is_crz_zone").select("PULocationID")
    for side in pair:
        inside = tolled.select(F.col("PULocationID").alias(side), F.lit(True).alias(f"{side}_tolled"))
        shift = shift.join(broadcast_if_small(inside), side, "left")
    touches = F.coalesce(*(F.col(f"{side}_tolled") for side in pair), F.lit(False))
    change = 100 * (F.try_divide("minutes_after", "minutes_before") - 1)
    return shift.select(
        *pair, touches.alias("touches_crz"), "trips_before", "trips_after", "minutes_before", "minutes_after",
        change.alias("minutes_change_percent"), "mph_before", "mph_after")
