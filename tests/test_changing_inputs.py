"""Inputs that grow between runs, and values that no decimal can hold."""

import datetime as dt
import math

import pytest
from oracle import compare

from farebox.operators import cleaning, demand, enrich
from farebox.operators.joins import unique_key
from farebox.plans import analysis, checks, ingest, publishing
from farebox.plans.study import TripStudy
from farebox.session import Tables, fresh_dir
from farebox.settings import StudyWindow
from farebox.sources import trips
from farebox.streaming import trip_stream


def test_extreme_amounts_are_not_left_out(spark):
    rows = spark.createDataFrame([("a", 1.0), ("a", 1e17), ("b", 0.1), ("b", 0.2), ("c", float("nan"))], "pickup_borough string, total_amount double")
    revenue = {r.pickup_borough: r.revenue for r in demand.revenue_by_borough(rows).collect()}
    assert revenue["a"] == 1e17 + 1 and revenue["b"] == 0.3 and math.isnan(revenue["c"])
    far = rows.withColumnRenamed("total_amount", "trip_distance").filter("pickup_borough = 'a'")
    assert demand.avg_distance(far).first()[0] == pytest.approx((1e17 + 1) / 2)


def test_new_tables_and_files_are_read(spark, tiny_dir):
    folder = fresh_dir(spark, "growing")
    table = Tables(spark, tiny_dir).read("trips_2025")
    names = [f"yellow_tripdata_2026-0{m}.parquet" for m in (3, 4)]
    Tables(spark, tiny_dir).read("trip_files").write.parquet(f"{folder}/trip_files.parquet")
    counts = []
    for name in names:
        table.filter(table.source_file == name).write.mode("append").partitionBy("source_file").parquet(f"{folder}/trips_2026.parquet")
        counts.append(ingest.load_raw_trips(spark, folder).count())
    assert counts[1] == table.filter(table.source_file.isin(names)).count() > counts[0] > 0


def test_stream_keeps_files_that_land_before_the_window_covers_them(spark, tiny_dir):
    study, root = TripStudy(spark, tiny_dir), fresh_dir(spark, "early_files")
    table = study.tables.read("trips_2025")
    landed = table.filter(table.source_file.isin("yellow_tripdata_2026-04.parquet", "yellow_tripdata_2026-05.parquet"))
    landed.write.partitionBy("source_file").parquet(f"{root}/in")
    for last in (dt.date(2026, 4, 1), study.window.last_month):
        window = StudyWindow(study.window.start, last, study.window.file_names)
        trip_stream.run_trip_stream(spark, [f"{root}/in"], window, study.lookup, study.flags, f"{root}/out", f"{root}/state")
    expected = enrich.enrich_trips(cleaning.clean_trips(trips.load_raw_trips([landed], study.window), study.window), study.lookup, study.flags)
    found = trip_stream.read_stream_output(spark, f"{root}/out", study.window)
    assert found.count() == expected.count() > 0 and found.exceptAll(expected).count() == 0

    # With a listing that does not know the newest file yet, its trips of earlier months don't count either.
    known = StudyWindow(study.window.start, dt.date(2026, 4, 1), study.window.file_names[:-1])
    expected = enrich.enrich_trips(cleaning.clean_trips(trips.load_raw_trips([landed], known), known), study.lookup, study.flags)
    found = trip_stream.read_stream_output(spark, f"{root}/out", known)
    assert found.count() == expected.count() > 0 and found.exceptAll(expected).count() == 0


def test_repeated_ids_fail_even_when_no_column_is_used(spark):
    with pytest.raises(Exception, match="repeated id"):
        unique_key(spark.createDataFrame([(1,), (1,)], "id int"), "id", "lookup").count()


def test_failed_gate_fails_the_run(spark, tiny_dir, monkeypatch):
    bad = spark.createDataFrame([("row_count", False)], "check string, success boolean")
    monkeypatch.setattr(checks, "gate_results", lambda *_: bad)
    with pytest.raises(publishing.GateFailed, match="row_count"):
        checks.processed_gate(spark, tiny_dir)


def test_zone_hours_match_reference_sql(spark, small_dir):
    ok, message = compare(analysis.hourly_zone_demand(spark, small_dir), analysis.HOURLY_ZONE_DEMAND_SQL, small_dir)
    assert ok, message
