"""The physical plans have the shape the jobs rely on at scale."""

import re

from farebox.operators import demand
from farebox.plans import batch
from farebox.plans.study import TripStudy
from farebox.session import fresh_dir
from farebox.sources import processed as published


def physical(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_processed_trips_plan(spark, small_dir):
    plan = physical(TripStudy.of(spark, small_dir).processed)
    tree = plan.split("\n\n")[0]
    assert tree.count("BroadcastHashJoin LeftOuter") == 2
    assert "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "In(source_file" in plan and "LessThan(tpep_pickup_datetime" in plan


def test_summaries_aggregate_before_the_shuffle(spark, small_dir):
    plan = physical(demand.revenue_by_borough(TripStudy.of(spark, small_dir).processed))
    tree = plan.split("\n\n")[0]
    final, partial = tree.index("HashAggregate"), tree.rindex("HashAggregate")
    assert final < partial and "Exchange" in tree[final:partial]
    schemas = [part.split(">")[0] for part in plan.split("ReadSchema: struct<")[1:]]
    trip_scans = [s for s in schemas if "total_amount" in s]
    assert trip_scans and all("passenger_count" not in s and "tip_amount" not in s for s in trip_scans)


def test_month_filter_prunes_partitions(spark, tiny_dir):
    study = TripStudy.of(spark, tiny_dir)
    path = published.staging_path(spark, fresh_dir(spark, "plan_test"))
    published.write_partitioned(study.processed, path)
    table = published.read_months(spark, path.rsplit("/", 1)[0], published.written_months(spark, path)).filter("pickup_year = 2024 AND pickup_month = 3")
    plan = physical(table)
    assert re.search(r"PartitionFilters: \[.*\(pickup_year#\d+ = 2024\), \(pickup_month#\d+ = 3\)", plan)
    assert table.count() == study.processed.filter("pickup_year = 2024 AND pickup_month = 3").count()


def test_write_without_adaptive_execution_spreads_months(spark, tiny_dir):
    study = TripStudy.of(spark, tiny_dir)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        spread = published.spread_by_month(study.processed)
        assert "hashpartitioning(pickup_year" in physical(spread)
        path = published.staging_path(spark, fresh_dir(spark, "plan_test"))
        published.write_partitioned(study.processed, path)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert published.read_months(spark, path.rsplit("/", 1)[0], published.written_months(spark, path)).count() == study.processed.count()
    assert batch.enrich_trips(spark, tiny_dir).count() == study.processed.count()
