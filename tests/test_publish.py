import datetime as dt
import os

import pytest
from oracle import compare
from pyspark.sql import functions as F

from farebox.plans import batch, checks, ingest, publishing
from farebox.plans.study import TripStudy
from farebox.session import fresh_dir, list_dir_names
from farebox.sources import manifest
from farebox.sources import processed as published


def test_batch_job_publishes_exactly_the_enriched_rows(spark, tiny_dir):
    study = TripStudy(spark, tiny_dir)
    root = fresh_dir(spark, "test_table")
    table, report = publishing.run_batch(study, root)
    expected = study.processed
    assert table.columns == expected.columns
    assert table.exceptAll(expected).count() == 0 and expected.exceptAll(table).count() == 0
    assert report.rows == expected.count()
    assert report.violations["input"] == study.harmonized.count()
    assert (report.missing_borough, report.missing_crz_flag) == (0, 0)
    versions = [n for n in list_dir_names(spark, root) if n.startswith("v=")]
    assert len(versions) == 1 and not [n for n in list_dir_names(spark, root) if n.startswith("_staging")]
    month = table.select("pickup_year", "pickup_month").first()
    one = published.read_published(spark, root, [tuple(month)])
    assert set(one.select("pickup_year", "pickup_month").distinct().collect()) == {month}

    table2, report2 = publishing.run_batch(study, root)
    newest = report2.version_path.rsplit("/", 1)[1]
    assert report2.version_path != report.version_path
    assert all(folder.startswith(f"{newest}/") for folder in published.published_folders(spark, root))
    assert published.read_published(spark, root).count() == table.count()


def test_failed_gate_publishes_nothing(spark, tiny_dir):
    root = fresh_dir(spark, "test_gate")

    class Broken(TripStudy):
        @property
        def lookup(self):
            return super().lookup.filter(F.col("PULocationID") != 70)

    broken = Broken(spark, tiny_dir)
    with pytest.raises(publishing.GateFailed, match="not_null:pickup_borough"):
        publishing.run_batch(broken, root)
    assert [n for n in list_dir_names(spark, root)] == []


def test_latest_month_ignores_other_names(spark):
    paths = ["a/yellow_tripdata_2024-05.parquet", "a/yellow_tripdata_2024-06.parquet.part",
             "a/yellow_tripdata_2024-7.parquet", "a/yellow_tripdata_2024-05 (1).parquet",
             "a/.yellow_tripdata_2024-08.parquet.crc", "a/old_yellow_tripdata_2026-09.parquet",
             "a/green_tripdata_2025-01.parquet", "a/yellow_tripdata_2024-13.parquet",
             "a/YELLOW_tripdata_2025-01.parquet", "a/yellow_tripdata_2022-12.parquet"]
    listing = spark.createDataFrame([(p,) for p in paths], "path string")
    assert manifest.latest_month(listing).first()[0] == dt.date(2024, 5, 1)
    window = manifest.resolve_window(listing)
    assert window.file_names == ("yellow_tripdata_2024-05.parquet",)
    assert window.end_exclusive == dt.date(2024, 6, 1)
    inside = manifest.files_in_window(listing, window).collect()
    assert [r["file_name"] for r in inside] == ["yellow_tripdata_2024-05.parquet"]


def test_no_trip_file_fails(spark):
    listing = spark.createDataFrame([("a/readme.txt",)], "path string")
    with pytest.raises(Exception, match="no yellow trip file"):
        manifest.latest_month(listing).collect()
    with pytest.raises(FileNotFoundError):
        manifest.resolve_window(listing)


def test_reconcile_and_known_zones(spark, small_dir):
    ok, message = compare(checks.reconcile_counts(spark, small_dir), checks.RECONCILE_COUNTS_SQL, small_dir)
    assert ok, message
    labels = checks.known_zone_check(spark, small_dir).collect()
    assert len(labels) == 13 and all(r["ok"] for r in labels)
    verdict = checks.audit_verdict(spark, small_dir).first()
    assert verdict["success"] and verdict["partitions"] == verdict["expected_partitions"] == 41


@pytest.mark.parametrize("job,sql", [
    (ingest.latest_month, ingest.LATEST_MONTH_SQL),
    (ingest.files_in_window, ingest.FILES_IN_WINDOW_SQL),
    (ingest.scan_month, ingest.SCAN_MONTH_SQL),
    (ingest.rename_drifted, ingest.RENAME_DRIFTED_SQL),
    (ingest.cast_ids, ingest.CAST_IDS_SQL),
    (ingest.union_months, ingest.UNION_MONTHS_SQL),
    (ingest.load_raw_trips, ingest.LOAD_RAW_TRIPS_SQL),
    (checks.partition_profile, checks.PARTITION_PROFILE_SQL),
    (batch.write_partitioned, batch.WRITE_PARTITIONED_SQL),
    (batch.unmatched_dimensions, batch.UNMATCHED_DIMENSIONS_SQL),
    (batch.table_profile, batch.TABLE_PROFILE_SQL),
])
def test_matches_reference_sql(spark, small_dir, job, sql):
    ok, message = compare(job(spark, small_dir), sql, small_dir)
    assert ok, message


def test_odd_tables_fail_on_repeated_lookup_ids(spark, data_root):
    odd = os.path.join(data_root, "odd")
    with pytest.raises(Exception, match="repeated PULocationID"):
        batch.enrich_trips(spark, odd).count()
    assert ingest.load_raw_trips(spark, odd).count() > 0


def test_landing_folder_listing_and_csv_lookup(spark, tmp_path):
    from farebox.operators import enrich
    from farebox.sources.zones import read_zone_lookup
    landing = tmp_path / "landing"
    landing.mkdir()
    for name in ["yellow_tripdata_2024-01.parquet", "yellow_tripdata_2024-02.parquet", "notes.txt"]:
        (landing / name).write_bytes(b"x" * 3)
    listing = manifest.listing_from_folder(spark, str(landing))
    assert listing.count() == 3 and {f.name for f in listing.schema.fields} == {"path", "size_bytes", "modified_at"}
    assert manifest.latest_month(listing).first()[0] == dt.date(2024, 2, 1)
    csv = tmp_path / "taxi_zone_lookup.csv"
    # a made-up lookup file for the test
    csv.write_text('"LocationID","Borough","Zone","service_zone"\n1,"EWR","Newark Airport","EWR"\n'
                   '2,"Queens","Jamaica Bay","Boro Zone"\n265,"N/A",,\n')
    lookup = enrich.zone_lookup_dimension(read_zone_lookup(spark, str(csv))).orderBy("PULocationID").collect()
    assert [tuple(r) for r in lookup] == [(1, "EWR", "Newark Airport"), (2, "Queens", "Jamaica Bay"),
                                          (265, "N/A", None)]


def test_command_line_runs_a_job(spark, tiny_dir, capsys):
    from farebox.__main__ import find_job, main
    assert find_job("latest_month") is ingest.latest_month
    assert callable(find_job("forecast_zone_hours"))
    with pytest.raises(SystemExit):
        find_job("no_such_job")
    assert main(["latest_month", tiny_dir, "--show", "1"]) == 0
    assert "latest_month" in capsys.readouterr().out
