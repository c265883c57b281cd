"""Recommendations for free drivers, trip effects and refunds against brute force. All trips are made up for the tests."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict
from statistics import median

import numpy as np
import pytest
from builders import trip, trips_frame

from farebox.operators import driving, forecast, refunds, trip_effects
from farebox.settings import StudyParams, StudyWindow

ZONES = 5
FEW_ZONES = StudyParams(valid_zone_max=ZONES)


def made_up_trips(n=600, first=dt.datetime(2024, 6, 3), hours=24 * 60, seed=2):
    """Trips between four of the five zones; no trip starts in the last one."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        start = first + dt.timedelta(hours=rng.randrange(hours), minutes=rng.randrange(60))
        pair = rng.choice([1, 1, 1, 2, 3, 4]), rng.randint(1, ZONES)
        rows.append(trip(tpep_pickup_datetime=start, tpep_dropoff_datetime=start + dt.timedelta(minutes=rng.randint(1, 50)), PULocationID=pair[0],
                         DOLocationID=pair[1], fare_amount=float(rng.randint(3, 60)), trip_distance=rng.choice([0.0, 1.5, 2.5, 7.0])))
    return rows


def minutes(row):
    return (row["tpep_dropoff_datetime"] - row["tpep_pickup_datetime"]).total_seconds() / 60


def medians_by_hand(rows):
    pairs, starts = defaultdict(list), defaultdict(list)
    for row in rows:
        pairs[row["PULocationID"], row["DOLocationID"]].append(minutes(row))
        starts[row["PULocationID"]].append(minutes(row))
    everything = median(map(minutes, rows))
    drive = {(a, b): 0 if a == b else median(pairs[a, b]) if pairs[a, b] else everything for a, b in itertools.product(range(1, ZONES + 1), repeat=2)}
    return drive, {a: median(starts[a]) if starts[a] else everything for a in range(1, ZONES + 1)}


def test_next_zones(spark):
    rows = made_up_trips()
    frame, month = trips_frame(spark, rows), dt.date(2024, 8, 5)
    model = forecast.train_zone_hours(frame, dt.date(2024, 6, 3), month, FEW_ZONES)
    expected = forecast.forecast_month(model, month, FEW_ZONES).filter("day(hr) = 7")
    offers = defaultdict(dict)
    for row in expected.collect():
        offers[row["hr"]][row["PULocationID"]] = row
    drive, ride = medians_by_hand(rows)

    def earned(start, offer, trips):
        zone = offer["PULocationID"]
        return 60 * offer["expected_fare"] / (drive[start, zone] + 60 / offer[trips] + ride[zone]) if offer[trips] else 0.0

    found = driving.recommend_next_zones(expected, frame, FEW_ZONES, best=3).collect()
    assert len(found) == ZONES * 24 * 3
    for row in found:
        ranked = sorted((-round(earned(row["from_zone"], o, "expected_trips"), 9), z) for z, o in offers[row["hr"]].items())
        assert row["zone"] == ranked[row["rank"] - 1][1]
        offer = offers[row["hr"]][row["zone"]]
        for column, trips in (("earnings_per_hour", "expected_trips"), ("earnings_low", "trips_low"), ("earnings_high", "trips_high")):
            assert row[column] == pytest.approx(earned(row["from_zone"], offer, trips))


def test_long_run_plan_solves_its_equation(spark):
    rows = made_up_trips()
    window = StudyWindow(dt.date(2024, 6, 1), dt.date(2024, 8, 1), ())
    days, (drive, _) = 92, medians_by_hand(rows)
    plan = defaultdict(dict)
    for row in driving.driver_earnings_plan(trips_frame(spark, rows), window, FEW_ZONES).collect():
        plan[row["hour_of_day"]][row["PULocationID"]] = row
    assert set(plan) == {row["tpep_pickup_datetime"].hour for row in rows}
    for hour, zones in plan.items():
        assert set(zones) == set(range(1, ZONES + 1)) and min(z["start_loss"] for z in zones.values()) == 0
        rate, worth = zones[1]["earnings_per_hour"], {z: -row["start_loss"] for z, row in zones.items()}
        served = defaultdict(list)
        for row in rows:
            if row["tpep_pickup_datetime"].hour == hour:
                served[row["PULocationID"]].append(row)
        for start, row in zones.items():
            values = {}
            for pick, own in served.items():
                cycle = drive[start, pick] + 60 * days / len(own) + np.mean([minutes(r) for r in own])
                values[pick] = np.mean([r["fare_amount"] + worth[r["DOLocationID"]] for r in own]) - rate * cycle / 60
            assert max(values.values()) == pytest.approx(worth[start], abs=1e-6)
            assert row["next_zone"] == min(p for p, v in values.items() if v >= max(values.values()) - 1e-8)


def test_trip_effects_equal_least_squares_with_dummies(spark):
    params = StudyParams(valid_zone_max=ZONES)
    rows = made_up_trips(500, dt.datetime(2023, 10, 1), 24 * 600)
    rows += rows[:20] + [trip(PULocationID=1, fare_amount=float("nan"), trip_distance=0.0)]
    flags = spark.createDataFrame([(z, z == 2) for z in range(1, ZONES + 1)], "PULocationID long, is_crz_zone boolean")
    found = {(r.outcome, r.test): r for r in trip_effects.toll_trip_effects(trips_frame(spark, rows), flags, params).collect()}
    assert len(found) == 6
    outcomes = {"distance": lambda r: r["trip_distance"], "minutes": minutes, "fare": lambda r: r["fare_amount"]}
    for (outcome, test), row in found.items():
        cut = params.toll_start if test == "toll" else dt.datetime(2024, 1, 5)
        used = [r for r in rows if outcomes[outcome](r) > 0 and (test == "toll" or r["tpep_pickup_datetime"] < params.toll_start)]
        pairs, months = ([f(r) for r in used] for f in (lambda r: (r["PULocationID"], r["DOLocationID"]), lambda r: r["tpep_pickup_datetime"].strftime("%Y%m")))
        constants = np.array([[*(p == q for q in sorted(set(pairs))), *(m == n for n in sorted(set(months)))] for p, m in zip(pairs, months)], "f8")
        tolled = np.array([2 in p and r["tpep_pickup_datetime"] >= cut for p, r in zip(pairs, used)], "f8")
        y = np.log([outcomes[outcome](r) for r in used])
        fit = lambda x, target: target - x @ np.linalg.lstsq(x, target, rcond=None)[0]
        rest = fit(constants, tolled)
        effect, error = rest @ y / (rest @ rest), fit(np.column_stack([constants, tolled]), y)
        sums = Counter()
        for p, value in zip(pairs, rest * error):
            sums[p[0]] += value
        assert row.trips == len(used) and row.effect == pytest.approx(effect) and row.effect_percent == pytest.approx(100 * np.expm1(effect))
        assert row.std_error == pytest.approx(np.sqrt(sum(v * v for v in sums.values())) / (rest @ rest))


def test_trip_effects_without_a_solution(spark):
    flags = spark.createDataFrame([(1, False)], "PULocationID long, is_crz_zone boolean")
    found = trip_effects.toll_trip_effects(trips_frame(spark, [trip(), trip()]), flags).collect()
    assert len(found) == 6 and all(r.trips == 2 and r.effect is r.std_error is None for r in found)
    assert {r.trips for r in trip_effects.toll_trip_effects(trips_frame(spark, []), flags).collect()} == {0}


def test_refunds_cancel_equal_charges_once(spark):
    late = {"tpep_pickup_datetime": dt.datetime(2024, 7, 1), "tpep_dropoff_datetime": dt.datetime(2024, 7, 1, 1)}
    rows = [trip(total_amount=a) for a in (22.0, 22.0, -22.0, 30.0, -31.0, 0.0, float("nan"), None)]
    rows += [trip(total_amount=a, VendorID=None) for a in (22.0, -22.0, -22.0)] + [trip(total_amount=-5.5, **late)]
    found = refunds.refunded_revenue(trips_frame(spark, rows)).collect()
    assert [tuple(r) for r in found] == [(2024, 6, 4, 4, 2, 96.0, 52.0), (2024, 7, 0, 1, 0, 0.0, 0.0)]
