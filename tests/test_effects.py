"""Toll effects and the file report, checked against plain pandas over the collected clean trips."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from builders import trip, trips_frame
from farebox.operators import cleaning, effects
from farebox.plans import batch
from farebox.plans import effects as jobs
from farebox.plans.study import TripStudy
from farebox.settings import StudyWindow

TOLL = pd.Timestamp("2025-01-05")


@pytest.fixture(scope="module")
def frames(spark, tiny_dir):
    study = TripStudy.of(spark, tiny_dir)
    trips = study.clean.toPandas()
    return study, trips.assign(day=trips["tpep_pickup_datetime"].dt.normalize()), study.flags.toPandas().set_index("PULocationID")


def same(got, expected):
    if expected is None or pd.isna(expected):
        assert got is None or pd.isna(got)
    else:
        assert got == pytest.approx(expected, rel=1e-6, abs=1e-6)


def test_difference_in_differences(spark, tiny_dir, frames):
    study, trips, flags = frames
    end = pd.Timestamp(study.window.end_exclusive)
    start = pd.Timestamp(study.window.start)
    rows = {(r["outcome"], r["test"]): r for r in jobs.toll_did_effect(spark, tiny_dir).collect()}
    assert len(rows) == 4
    for test, cut, stop in (("toll", TOLL, end), ("placebo", pd.Timestamp("2024-01-05"), TOLL)):
        for outcome in ("trips", "revenue"):
            changes = {True: [], False: []}
            for zone, flag in flags["is_crz_zone"].items():
                own = trips[trips["PULocationID"] == zone]
                early, late = own[own["day"] < cut], own[(own["day"] >= cut) & (own["day"] < stop)]
                a, b = (len(x) if outcome == "trips" else x["total_amount"].sum() for x in (early, late))
                if a > 0 and b > 0:
                    changes[bool(flag)].append(np.log((b / (stop - cut).days) / (a / (cut - start).days)))
            row, inside, outside = rows[outcome, test], changes[True], changes[False]
            assert (row["crz_zones"], row["other_zones"]) == (len(inside), len(outside))
            same(row["effect"], np.mean(inside) - np.mean(outside) if inside and outside else None)
            enough = min(len(inside), len(outside)) > 1
            same(row["std_error"], np.sqrt(np.var(inside, ddof=1) / len(inside) + np.var(outside, ddof=1) / len(outside)) if enough else None)


def test_break_estimates_find_a_known_break():
    dates = pd.date_range("2023-01-01", "2025-12-31")
    days, toll = np.arange(len(dates)), (TOLL - dates[0]).days
    noise = np.random.default_rng(3).normal(size=len(days))
    values = 50 + 0.1 * days - 20 * (days >= toll) + 0.05 * np.clip(days - toll, 0, None) + 5 * (dates.weekday == 4) + noise
    trend, level, level_se, change, change_se, watson = effects.break_estimates(
        np.asarray(values), days, toll, dates.weekday.to_numpy(), dates.month.to_numpy())
    assert trend == pytest.approx(0.1, abs=0.002) and abs(level + 20) < 4 * level_se < 2
    assert abs(change - 0.05) < 4 * change_se and 1.8 < watson < 2.2


def test_break_estimates_need_days_after_the_toll():
    dates = pd.date_range("2023-01-01", "2024-12-31")
    found = effects.break_estimates(np.ones(len(dates)), np.arange(len(dates)), 735, dates.weekday.to_numpy(), dates.month.to_numpy())
    assert found == [None] * 6


def test_interrupted_series_covers_every_day(spark, tiny_dir, frames):
    study, _, _ = frames
    rows = jobs.toll_interrupted_series(spark, tiny_dir).collect()
    assert sorted((r["is_crz_zone"], r["outcome"]) for r in rows) == [(f, o) for f in (False, True) for o in ("revenue", "trips")]
    assert {r["days"] for r in rows} == {(study.window.end_exclusive - study.window.start).days}
    assert all(r["level_se"] > 0 for r in rows)


def test_matched_zones(spark, tiny_dir, frames):
    study, trips, flags = frames
    months = pd.period_range(study.window.start, study.window.last_month, freq="M")
    counts = trips.groupby(["PULocationID", trips["day"].dt.to_period("M")]).size().unstack(fill_value=0)
    counts = counts.reindex(index=flags.index, columns=months, fill_value=0)
    early = months < pd.Period("2025-01")
    counts = counts[counts.loc[:, early].sum(axis=1) > 0]
    index = counts.mul(100 / counts.loc[:, early].mean(axis=1), axis=0)
    free = [z for z in index.index if round(flags["crz_overlap_fraction"][z], 9) == 0]
    rows = {r["PULocationID"]: r for r in jobs.matched_zone_effects(spark, tiny_dir).collect()}
    assert set(rows) == {z for z in index.index if flags["is_crz_zone"][z]}
    for zone, row in rows.items():
        far = {c: round(float(np.sqrt(((index.loc[zone] - index.loc[c])[early] ** 2).mean())), 6) for c in free}
        best = sorted(far, key=lambda c: (far[c], c))[:5]
        assert row["controls"] == best
        gap = index.loc[zone] - index.loc[best].mean()
        same(row["fit_error"], np.sqrt((gap[early] ** 2).mean()))
        same(row["effect"], gap[~early].mean())


def test_travel_times(spark, tiny_dir, frames):
    _, trips, flags = frames
    seconds = (trips["tpep_dropoff_datetime"] - trips["tpep_pickup_datetime"]).dt.total_seconds()
    t = trips.assign(minutes=seconds / 60, mph=(trips["trip_distance"] / (seconds / 3600)).where(seconds > 0), late=trips["day"] >= TOLL)
    rows = {(r["PULocationID"], r["DOLocationID"]): r for r in jobs.travel_time_shift(spark, tiny_dir).collect()}
    groups = t.groupby(["PULocationID", "DOLocationID"])
    assert set(rows) == set(groups.groups)
    tolled = set(flags.index[flags["is_crz_zone"]])
    for pair, g in groups:
        row = rows[pair]
        assert row["touches_crz"] == bool(tolled & set(pair))
        for name, part in (("before", g[~g["late"]]), ("after", g[g["late"]])):
            assert row[f"trips_{name}"] == len(part)
            same(row[f"minutes_{name}"], part["minutes"].median())
            same(row[f"mph_{name}"], part["mph"].median())


def test_median_of_even_odd_and_repeated_values(spark):
    start = dt.datetime(2024, 6, 1, 12)
    minutes = {1: [5], 2: [1, 4], 3: [1, 1, 9], 4: [2, 2, 8, 8], 5: [0, 3, 3, 3, 7]}
    rows = [trip(PULocationID=zone, tpep_pickup_datetime=start, tpep_dropoff_datetime=start + dt.timedelta(minutes=m))
            for zone, times in minutes.items() for m in times]
    flags = spark.createDataFrame([(120, True)], "PULocationID bigint, is_crz_zone boolean")
    found = {r["PULocationID"]: r for r in effects.travel_time_shift(trips_frame(spark, rows), flags).collect()}
    assert {zone: r["minutes_before"] for zone, r in found.items()} == {z: float(np.median(m)) for z, m in minutes.items()}
    assert all(r["touches_crz"] and r["minutes_after"] is None and r["trips_after"] == 0 for r in found.values())


def test_file_report_adds_up(spark, tiny_dir):
    files = batch.trip_file_report(spark, tiny_dir).collect()
    totals = {r["measure"]: r["rows"] for r in batch.violation_report(spark, tiny_dir).collect()}
    assert all(f["rows_read"] == f["rows_kept"] + f["rows_rejected"] + f["rows_undecided"] for f in files)
    assert sum(f["rows_read"] for f in files) == totals["input"] and sum(f["rows_kept"] for f in files) == totals["kept"]
    for rule in cleaning.RULE_NAMES:
        assert sum(f["broken"][rule] for f in files) == totals[rule]


def test_file_report_of_late_undecided_and_missing_trips(spark):
    june, july = (f"yellow_tripdata_2024-0{m}.parquet" for m in (6, 7))
    rows = [trip(), trip(tpep_pickup_datetime=dt.datetime(2024, 5, 31, 23, 59)), trip(fare_amount=None), trip(fare_amount=-1.0, trip_distance=-1.0)]
    files = spark.createDataFrame([(june, dt.date(2024, 6, 1)), (july, dt.date(2024, 7, 1))], "file_name string, file_month date")
    window = StudyWindow(dt.date(2023, 1, 1), dt.date(2024, 7, 1), (june, july))
    first, second = cleaning.trip_file_report(trips_frame(spark, rows), files, window).collect()
    assert [first[c] for c in ("rows_read", "rows_kept", "rows_rejected", "rows_undecided", "off_month")] == [4, 2, 1, 1, 1]
    assert first["broken"]["negative_fare"] == first["broken"]["negative_distance"] == 1
    assert second["rows_read"] == 0 and second["first_pickup"] is None and set(second["broken"].values()) == {0}
