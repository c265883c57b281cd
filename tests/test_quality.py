import datetime as dt

from builders import trip, trips_frame
from pyspark.sql import functions as F

from farebox.operators import enrich, quality, suites
from farebox.operators.quality import Between, NotNull, PairOrder, RowCount
from farebox.settings import StudyWindow

WINDOW = StudyWindow(start=dt.date(2023, 1, 1), last_month=dt.date(2026, 5, 1), file_names=())


def processed_rows(spark, rows):
    df = enrich.policy_period_flag(enrich.utc_timestamps(enrich.calendar_features(
        enrich.fill_nulls(trips_frame(spark, rows)))))
    df = df.withColumns({"pickup_borough": F.lit("Manhattan"), "pickup_zone_name": F.lit("Zone"),
                         "pickup_is_crz_zone": F.lit(True)})
    return df.select([F.col(n).cast(t).alias(n) for n, t in enrich.PROCESSED_COLUMNS])


def test_gate_passes_clean_rows_and_fails_one_extra_column(spark):
    good = processed_rows(spark, [trip(), trip(PULocationID=1)])
    results = suites.processed_gate(good, WINDOW).collect()
    assert len(results) == 20 and all(r["success"] for r in results)
    extra = good.withColumn("source_file", F.lit("x"))
    summary = quality.summarize(suites.processed_gate(extra, WINDOW)).first()
    assert (summary["checks"], summary["passed"], summary["failed"], summary["success"]) == (
        20, 19, ["column_set"], False)


def test_range_checks_skip_missing_values(spark):
    df = spark.createDataFrame([(1.0,), (-2.0,), (None,), (float("nan"),)], "fare_amount double")
    row = quality.run_checks(df, [Between("fare_amount", 0)]).first()
    assert (row["element_count"], row["missing_count"], row["unexpected_count"]) == (4, 2, 1)
    assert row["unexpected_percent"] == 50.0 and row["success"] is False


def test_pair_check_counts_one_sided_nulls(spark):
    t0, t1 = dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 11)
    df = spark.createDataFrame([(t1, t0), (t0, t1), (None, t0), (None, None), (t0, t0)],
                               "tpep_dropoff_datetime timestamp_ntz, tpep_pickup_datetime timestamp_ntz")
    row = quality.run_checks(df, [suites.PAIR_CHECK]).first()
    assert (row["element_count"], row["missing_count"], row["unexpected_count"]) == (5, 1, 2)
    assert row["unexpected_percent"] == 50.0


def test_not_null_and_row_count_and_absent_columns(spark):
    df = spark.createDataFrame([("a",), (None,)], "pickup_borough string")
    rows = quality.run_checks(df, [RowCount(1), NotNull("pickup_borough"), NotNull("pickup_zone_name"),
                                   PairOrder("a", "b")]).collect()
    assert rows[0]["check"] == "row_count" and rows[0]["success"] and rows[0]["element_count"] is None
    assert (rows[1]["unexpected_count"], rows[1]["missing_count"], rows[1]["unexpected_percent"]) == (1, 0, 50.0)
    assert rows[2]["success"] is False and rows[3]["success"] is False
    empty = quality.run_checks(df.limit(0), [RowCount(1)]).first()
    assert empty["success"] is False


def test_schema_checks(spark):
    df = spark.createDataFrame([(1, "x")], "PULocationID bigint, Airport_fee string")
    exists = {r["check"]: r["success"] for r in quality.check_column_exists(spark, df, ["airport_fee",
                                                                                      "Airport_fee"]).collect()}
    assert exists == {"exists:airport_fee": False, "exists:Airport_fee": True}
    types = quality.check_column_type(spark, df, {"PULocationID": "bigint", "DOLocationID": "bigint"}).collect()
    assert [(r["actual"], r["success"]) for r in types] == [("bigint", True), (None, False)]
    cs = quality.check_column_set(spark, df, ("PULocationID", "DOLocationID")).first()
    assert (cs["missing"], cs["extra"], cs["success"]) == (["DOLocationID"], ["Airport_fee"], False)


def test_raw_schema_suite_reports_drift(spark, tiny_dir):
    from farebox.session import Tables
    t = Tables(spark, tiny_dir)
    rows = suites.raw_schema_suite(t.read("trips_2024")).collect()
    per_file = {}
    for r in rows:
        per_file.setdefault(r["source_file"], {})[r["check"]] = r["success"]
    some = next(iter(per_file.values()))
    assert len(some) == 40
    assert some["exists:airport_fee"] is False and some["type:VendorID"] is False and some["row_count"]
    rows_2023 = suites.raw_schema_suite(t.read("trips_2023")).collect()
    assert all(r["success"] for r in rows_2023)


def test_file_verdicts_agree_with_both_suites(spark, tiny_dir):
    from farebox.plans import checks
    verdicts = {r["source_file"]: r for r in checks.validate_raw_files(spark, tiny_dir).collect()}
    failed = {}
    for r in checks.raw_schema_suite(spark, tiny_dir).collect() + checks.raw_validity_suite(spark, tiny_dir).collect():
        failed.setdefault(r["source_file"], [])
        if not r["success"]:
            failed[r["source_file"]].append(r["check"])
    assert set(verdicts) == set(failed)
    for name, row in verdicts.items():
        assert row["checks"] == 45
        assert row["failed_checks"] == sorted(failed[name])
        assert row["passed"] == 45 - len(failed[name])
        assert row["success"] == (not failed[name])


def test_raw_file_verdict_fails_the_run(spark, tiny_dir):
    import pytest
    from farebox.plans import checks
    with pytest.raises(checks.RawFilesInvalid, match="raw files failed validation"):
        checks.require_valid_raw_files(spark, tiny_dir)
