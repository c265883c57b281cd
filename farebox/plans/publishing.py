"""Publishing processed trips: the whole table, or only the months that have changed.

Every month of a table is stored with what was counted when it was written: its
rows, a digest of their values that does not depend on order, and the figures of
the quality gate. Bringing a table up to date therefore writes and checks only the
months whose landed trips no longer agree with these figures.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from farebox.functions.columns import money_total, ntz
from farebox.operators import cleaning, enrich, quality, suites
from farebox.operators.enrich import PARTITION_COLUMNS
from farebox.plans.study import TripStudy
from farebox.session import file_versions
from farebox.sources import processed as published
from farebox.sources import trips
from farebox.sources.processed import InputFile, Month

log = logging.getLogger(__name__)


class GateFailed(RuntimeError):
    """The processed table failed its quality gate and was not published."""


@dataclass
class BatchReport:
    """What one run of the batch job did."""

    version_path: str
    violations: dict = field(default_factory=dict)
    gate: list = field(default_factory=list)
    rows: int = 0
    missing_borough: int = 0
    missing_crz_flag: int = 0


# -- what is stored about each month ---------------------------------------------


def trip_digest() -> Column:
    """Sum of the hashes of all raw values, the same for the same trips in any order."""
    return F.sum(F.xxhash64(*trips.RAW_TRIP_NAMES).cast("decimal(20,0)"))


def counted_months(study: TripStudy, staging: str) -> list[Month]:
    """Read what a run has written, once, and count rows, digest and gate figures of every month."""
    months = published.written_months(study.spark, staging)
    if not months:
        return []
    stored = published.stored_rows(study.spark, staging.rsplit("/", 1)[0], [folder for month in months for folder in month.folders])
    figures = quality.count_values(stored, gate_checks(study), by=PARTITION_COLUMNS, digest=trip_digest())
    counts = {(r["pickup_year"], r["pickup_month"]): r.asDict() for r in figures.collect()}  # one row for each month
    return [replace(month, counts={k: int(v) for k, v in counts[month.key].items() if k not in PARTITION_COLUMNS}) for month in months]


def gate_checks(study: TripStudy) -> list:
    return suites.processed_gate_checks(study.window, study.params)


def pass_gate(study: TripStudy, root: str, months: list[Month]) -> list[dict]:
    """The results of the quality gate over all months, from their stored figures, if every check passes."""
    columns = published.stored_rows(study.spark, root, list(months[0].folders)).columns if months else list(enrich.PROCESSED_NAMES)
    figures = {name for month in months for name in month.counts if name != "digest"} | {"_rows"}
    total = {name: sum(month.counts.get(name, 0) for month in months) for name in figures}
    counted = study.spark.createDataFrame([tuple(total.values())], StructType([StructField(name, LongType()) for name in total]))
    gate = [row.asDict() for row in quality.check_results(counted, columns, gate_checks(study)).collect()]
    failed = [g["check"] for g in gate if not g["success"]]
    if failed:
        raise GateFailed(f"processed trips failed {len(failed)} of {len(gate)} checks: {', '.join(failed)}")
    return gate


# -- input files -------------------------------------------------------------------


def input_files(study: TripStudy) -> list[InputFile]:
    """Every file that the table is made from, as it is now."""
    return versions_of(study, study.trip_paths + study.dimension_paths)


def versions_of(study: TripStudy, paths: list[str]) -> list[InputFile]:
    return [InputFile(*version) for version in file_versions(study.spark, paths)]


def changed_inputs(study: TripStudy, root: str) -> dict[str, str]:
    """Input files that are ``new``, ``changed`` or ``gone`` since the current table was published."""
    before = {f.path: f for f in published.published_months(study.spark, root)[1]}
    now = {f.path: f for f in input_files(study)}
    changes = {path: "new" if path not in before else "changed" for path, f in now.items() if before.get(path) != f}
    return changes | {path: "gone" for path in before if path not in now}


# -- the whole table ------------------------------------------------------------------


def run_batch(study: TripStudy, table_root: str) -> tuple[DataFrame, BatchReport]:
    """Load, clean, enrich, write, gate and publish; returns the published table as read back.

    One pass over the raw trips does the cleaning report (observed metrics),
    the cleaning, the enrichment and the partitioned write, all in the stage that
    reads. Only trips that a file holds for another month than its own are
    shuffled afterwards. What was written is then read once to count the gate's
    figures; only if all 20 checks pass do readers get to see it. A failed gate
    publishes nothing.
    """
    spark, inputs = study.spark, input_files(study)
    # Taken in the stage that writes, each partition's metrics count once even if a lost executor makes it run again.
    observation = Observation("cleaning_rules")
    observed = study.harmonized.observe(observation, *cleaning.rule_metrics(study.window, study.params))
    clean = cleaning.clean_trips(observed, study.window, study.params).withColumn("late", ~trips.in_own_month(study.params))
    processed = enrich.enrich_trips(clean, study.lookup, study.flags, study.params, keep=("late",))

    staging = published.staging_path(spark, table_root)
    published.write_in_place(processed, staging)
    violations = dict(observation.get)
    months = counted_months(study, staging)
    try:
        gate = pass_gate(study, table_root, months)
    except GateFailed:
        published.discard(spark, staging)
        raise
    published.publish(spark, table_root, months, inputs)
    by_check = {g["check"]: g for g in gate}
    report = BatchReport(
        version_path=staging,
        violations=violations,
        gate=gate,
        rows=int(by_check["between:PULocationID"]["element_count"]),
        missing_borough=int(by_check["not_null:pickup_borough"]["unexpected_count"]),
        missing_crz_flag=int(by_check["not_null:pickup_is_crz_zone"]["unexpected_count"]),
    )
    log.info("cleaning report: %s", violations)
    log.info("published %s rows to %s; unmatched borough %s, unmatched flag %s",
             report.rows, staging, report.missing_borough, report.missing_crz_flag)
    return published.read_months(spark, table_root, months), report


# -- only what has changed ----------------------------------------------------------------


def rewrite_changed_months(study: TripStudy, table_root: str, file_name: str | None = None) -> set[tuple[int, int]]:
    """Bring a table up to date with the landed files; the months that were written anew.

    A month has changed if its number of clean trips or their digest has, and all
    months have if a dimension table was replaced. If any has and ``file_name`` is
    given, all months with a trip of that file are written. The files of the other
    months stay in use, and so do the gate's figures about them. The gate decides
    on the whole new table before readers see it.
    """
    spark, inputs = study.spark, input_files(study)
    stored, old_inputs = published.published_months(spark, table_root)
    before = {month.key: month for month in stored}
    pickup = F.col("tpep_pickup_datetime")
    of_file = F.max(F.col("source_file") == F.lit(file_name)) if file_name else F.lit(False)
    landed = enrich.fill_nulls(study.clean, study.params).groupBy(F.year(pickup).alias("y"), F.month(pickup).alias("m")).agg(
        F.count(F.lit(1)).alias("rows"), trip_digest().alias("digest"), of_file.alias("of_file")).collect()  # one row for each month
    replaced = not set(versions_of(study, study.dimension_paths)) <= set(old_inputs)
    figures = {(r["y"], r["m"]): (r["rows"], int(r["digest"])) for r in landed}
    changed = {key for key, found in figures.items()
               if replaced or key not in before or found != (before[key].counts["_rows"], before[key].counts["digest"])}
    if changed:
        changed |= {(r["y"], r["m"]) for r in landed if r["of_file"]}
    kept = [month for key, month in before.items() if key in figures and key not in changed]
    if not changed and len(kept) == len(before):
        if set(inputs) != set(old_inputs):
            published.publish(spark, table_root, stored, inputs)
        return set()
    staging, new = published.staging_path(spark, table_root), []
    if changed:
        picked = F.lit(False)
        for year, month in sorted(changed):
            first = dt.date(year, month, 1)
            picked |= (pickup >= ntz(first)) & (pickup < ntz((first + dt.timedelta(days=31)).replace(day=1)))
        rows = enrich.enrich_trips(study.clean.filter(picked), study.lookup, study.flags, study.params)
        published.write_partitioned(rows, staging)
        new = counted_months(study, staging)
    months = sorted(kept + new, key=lambda m: m.key)
    try:
        pass_gate(study, table_root, months)
    except GateFailed:
        published.discard(spark, staging)
        raise
    published.publish(spark, table_root, months, inputs)
    log.info("rewrote %s of %s months", len(changed), len(months))
    return changed


def update_published_trips(study: TripStudy, table_root: str) -> DataFrame:
    """Bring a published table up to date; ``rows_before``, ``rows_after`` and ``changed`` for each month of the new table."""
    spark = study.spark
    before = [(*m.key, m.counts["_rows"]) for m in published.published_months(spark, table_root)[0]]
    rewrite_changed_months(study, table_root)
    stored = spark.createDataFrame(before, "pickup_year int, pickup_month int, rows_before bigint")
    after = published.partition_counts(published.read_published(spark, table_root)).withColumnRenamed("rows", "rows_after")
    rows_before = F.coalesce("rows_before", F.lit(0)).cast("long")
    return after.join(F.broadcast(stored), list(PARTITION_COLUMNS), "left").select(
        *PARTITION_COLUMNS, rows_before.alias("rows_before"), "rows_after", (rows_before != F.col("rows_after")).alias("changed"))


def month_revenue(spark: SparkSession, root: str, months: list[Month], name: str) -> DataFrame:
    return published.read_months(spark, root, months).groupBy(*PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias(f"trips_{name}"), money_total("total_amount").alias(f"revenue_{name}"))


def apply_corrected_file(study: TripStudy, table_root: str, file_name: str) -> DataFrame:
    """Bring a published table up to date after a monthly file was replaced under its name.

    Returns ``trips``, ``revenue_before``, ``revenue_after`` and whether it was
    ``rewritten`` for each month. Applying the same file again rewrites nothing.
    """
    spark = study.spark
    before, _ = published.published_months(spark, table_root)
    rewritten = sorted(rewrite_changed_months(study, table_root, file_name))
    after, _ = published.published_months(spark, table_root)
    touched = spark.createDataFrame([(*key, True) for key in rewritten], "pickup_year int, pickup_month int, rewritten boolean")
    keys = list(PARTITION_COLUMNS)
    # The folders of the earlier table stay where they are, so both states can be read.
    both = month_revenue(spark, table_root, after, "after").join(month_revenue(spark, table_root, before, "before"), keys, "left")
    return both.join(F.broadcast(touched), keys, "left").select(
        *keys, F.col("trips_after").alias("trips"), "revenue_before", "revenue_after", F.coalesce("rewritten", F.lit(False)).alias("rewritten")).orderBy(*keys)
