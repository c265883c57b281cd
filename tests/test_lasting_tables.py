"""Published tables whose inputs change, on copies of the landed tables."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from farebox.plans import batch, checks, publishing
from farebox.plans.study import TripStudy
from farebox.session import fresh_dir, table_dir
from farebox.sources import processed as published

LAST = "yellow_tripdata_2026-05.parquet"


@pytest.fixture(scope="module")
def folder(spark, tiny_dir, tmp_path_factory):
    """The landed tables without the trips of the newest file, which lands when its table is written again."""
    tmp_path = tmp_path_factory.mktemp("landed")
    for name in os.listdir(tiny_dir):
        if name.startswith(("trip", "zone", "crz")) and name != "trips_2025.parquet":
            shutil.copyfile(os.path.join(tiny_dir, name), tmp_path / name)
    spark.read.parquet(os.path.join(tiny_dir, "trips_2025.parquet")).filter(F.col("source_file") != LAST).coalesce(1).write.parquet(str(tmp_path / "trips_2025.parquet"))
    return str(tmp_path)


def land_last_file(spark, tiny_dir, folder):
    table = spark.read.parquet(os.path.join(tiny_dir, "trips_2025.parquet"))
    table.filter(F.col("source_file") == LAST).coalesce(1).write.mode("append").parquet(os.path.join(folder, "trips_2025.parquet"))


def test_scan_returns_what_was_written(spark, tiny_dir, folder):
    written = batch.write_partitioned(spark, folder)
    assert published.partition_counts(batch.scan_partitioned(spark, folder)).collect() == written.collect()
    land_last_file(spark, tiny_dir, folder)
    later = batch.write_partitioned(spark, folder).collect()
    table = batch.scan_partitioned(spark, folder)
    assert published.partition_counts(table).collect() == later != written.collect()
    assert table.exceptAll(TripStudy.of(spark, folder).processed).count() == 0
    land_last_file(spark, tiny_dir, folder)  # the same rows once more, and no write before the scan
    assert batch.scan_partitioned(spark, folder).count() > table.count()


def test_audits_notice_newer_files(spark, tiny_dir, folder, caplog):
    before = checks.reconcile_counts(spark, folder).first()
    assert {r.state for r in batch.input_changes(spark, folder).collect()} == {"same"}
    root = table_dir(spark, "processed_trips", folder)
    folders = set(published.published_folders(spark, root))
    land_last_file(spark, tiny_dir, folder)
    changes = [r for r in batch.input_changes(spark, folder).collect() if r.state != "same" and r.path.endswith(".parquet")]
    assert [(r.path.split("/")[-2], r.state) for r in changes] == [("trips_2025.parquet", "new")]
    after = checks.reconcile_counts(spark, folder).first()
    assert "older than its inputs" in caplog.text
    assert after["raw_rows"] > before["raw_rows"] and after["processed_rows"] == TripStudy.of(spark, folder).processed.count()
    kept = set(published.published_folders(spark, root)) & folders
    assert len(folders - kept) <= 2 < len(kept)  # only the months of the new trips were written


def test_only_late_trips_are_shuffled(spark, tiny_dir):
    study, root = TripStudy(spark, tiny_dir), fresh_dir(spark, "in_place")
    _, report = publishing.run_batch(study, root)
    months, _ = published.published_months(spark, root)
    kinds = lambda kind: published.stored_rows(spark, root, [f for m in months for f in m.folders if f"/{kind}/" in f]).count()
    late = study.clean.filter(F.date_format("tpep_pickup_datetime", "yyyy-MM") != F.substring("source_file", 17, 7)).count()
    assert kinds(published.MOVED) == late > 0 and kinds(published.OWN) == report.rows - late
    assert not os.path.exists(f"{report.version_path}/{published.LATE}")


def test_unused_versions_spare_tables_in_use_and_running_jobs(spark, tiny_dir):
    study, root = TripStudy(spark, tiny_dir), fresh_dir(spark, "versions")
    processed, runs = study.processed.filter("pickup_month = 3").cache(), []
    for n in range(4):
        runs.append(published.staging_path(spark, root))
        published.write_partitioned(processed, runs[-1])
        months = published.written_months(spark, runs[-1])
        kept = published.published_months(spark, root)[0][:1] if n else []  # every table also uses a month of the first run
        published.publish(spark, root, kept + [m for m in months if m.key not in {k.key for k in kept}])
    running = published.staging_path(spark, root)
    os.makedirs(running)
    assert published.unused_versions(spark, root, keep=2) == [runs[1]]
    assert published.unused_versions(spark, root, keep=4) == []


def test_a_table_with_another_lookup_is_written_anew(spark, folder):
    study, root = TripStudy.of(spark, folder), fresh_dir(spark, "lookup")
    publishing.run_batch(study, root)
    assert publishing.rewrite_changed_months(study, root) == set()
    path = os.path.join(folder, "zone_lookup.parquet")
    renamed = spark.read.parquet(path).withColumn("Zone", F.upper("Zone")).toPandas()
    renamed.to_parquet(path)
    again = TripStudy.of(spark, folder)
    assert len(publishing.rewrite_changed_months(again, root)) == len(published.published_months(spark, root)[0])
    names = published.read_published(spark, root).select("pickup_zone_name").distinct().collect()
    assert all(r[0] == r[0].upper() for r in names)
