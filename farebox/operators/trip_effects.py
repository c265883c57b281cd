"""The toll's effect on single trips: least squares with a constant for each pair of zones and each month.

All trips of one pair, month and period share their regressors, so their number
and the sum of their outcomes are all that the fit needs. These sums are bounded by
the zones and months of the study, however many trips there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.columns import ntz, seconds_between
from farebox.operators.joins import broadcast_if_small
from farebox.settings import DEFAULT_PARAMS, StudyParams

ESTIMATES = ("effect", "effect_percent", "std_error")


def without_constants(totals: np.ndarray, pair: np.ndarray, month: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Mean residual of each cell, given the cell ``totals`` of a variable, after fitting a constant for each pair and month."""
    size = np.zeros((pair.max() + 1, month.max() + 1))
    np.add.at(size, (pair, month), n)
    of_pair = size.sum(axis=1)
    share = size / of_pair[:, None]
    pair_mean = np.bincount(pair, totals) / of_pair
    # Without the constants of the pairs, one equation is left for each month.
    system = np.diag(size.sum(axis=0)) - share.T @ size
    by_month = np.linalg.lstsq(system, np.bincount(month, totals) - size.T @ pair_mean, rcond=None)[0]
    by_pair = pair_mean - share @ by_month
    return totals / n - by_pair[pair] - by_month[month]


def fit_effect(pair: np.ndarray, month: np.ndarray, zone: np.ndarray, tolled: np.ndarray, n: np.ndarray, total: np.ndarray) -> list[float | None]:
    """Effect, effect in percent and clustered standard error; all None where ``tolled`` has no unique coefficient."""
    rest = without_constants(tolled * n, pair, month, n)
    spread = (n * rest * rest).sum()
    if spread <= 1e-9 * max((tolled * n).sum(), 1):
        return [None] * 3
    effect = (rest * total).sum() / spread
    error = without_constants(total - effect * tolled * n, pair, month, n) * n
    by_zone = np.bincount(zone, rest * error)
    return [effect, 100 * np.expm1(effect), np.sqrt((by_zone**2).sum()) / spread]


def toll_trip_effects(clean: DataFrame, flags: DataFrame, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """How distance, duration and fare of trips between the same zones changed with the toll, and in a placebo test before it.

    Outcomes that are null, NaN or not above 0 are left out.
    """
    pickup, toll, placebo = F.col("tpep_pickup_datetime"), ntz(params.toll_start), ntz(params.placebo_start)
    outcomes = {"distance": F.col("trip_distance"), "minutes": seconds_between("tpep_pickup_datetime", "tpep_dropoff_datetime") / 60, "fare": F.col("fare_amount")}
    logs = {name: F.when((value > 0) & ~F.isnan(value), F.ln(value)) for name, value in outcomes.items()}
    month = (F.year(pickup) * 12 + F.month(pickup)).alias("month")
    period = F.when(pickup >= toll, 2).when(pickup >= placebo, 1).otherwise(0).alias("period")
    cells = clean.groupBy("PULocationID", "DOLocationID", month, period).agg(
        *(F.count(value).alias(f"n_{name}") for name, value in logs.items()), *(F.sum(value).alias(f"sum_{name}") for name, value in logs.items()))
    inside = flags.filter("is_crz_zone").select("PULocationID")
    for side in ("PULocationID", "DOLocationID"):
        cells = cells.join(broadcast_if_small(inside.select(F.col("PULocationID").alias(side), F.lit(True).alias(f"{side}_inside"))), side, "left")
    touches = F.coalesce("PULocationID_inside", "DOLocationID_inside", F.lit(False))
    tests = {"toll": (F.lit(True), F.col("period") == 2), "placebo": (F.col("period") < 2, F.col("period") == 1)}
    cases = F.array(*(
        F.struct(F.lit(name).alias("outcome"), F.lit(test).alias("test"), used.alias("used"), (touches & after).cast("double").alias("tolled"),
                 F.col(f"n_{name}").alias("n"), F.col(f"sum_{name}").alias("total"))
        for name in outcomes for test, (used, after) in tests.items()))
    rows = cells.select("PULocationID", "DOLocationID", "month", F.inline(cases)).filter("used AND n > 0").drop("used")

    def estimate(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        pair = found.groupby(["PULocationID", "DOLocationID"]).ngroup().to_numpy()
        months, zone = (pd.factorize(found[c])[0] for c in ("month", "PULocationID"))
        fitted = fit_effect(pair, months, zone, *(found[c].to_numpy("f8") for c in ("tolled", "n", "total")))
        return pd.DataFrame([[*key, int(found["n"].sum()), *fitted]])

    fits = rows.groupBy("outcome", "test").applyInPandas(
        estimate, "outcome string, test string, trips bigint, effect double, effect_percent double, std_error double")
    every = clean.sparkSession.createDataFrame([(name, test) for name in outcomes for test in tests], "outcome string, test string")
    return every.join(fits, ["outcome", "test"], "left").select("outcome", "test", F.coalesce("trips", F.lit(0)).alias("trips"), *ESTIMATES)
