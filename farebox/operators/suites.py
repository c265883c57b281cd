"""The quality suites of the job: the raw-file diagnostics and the processed-table gate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.columns import safe_ratio_percent
from farebox.operators.enrich import PROCESSED_COLUMNS, PROCESSED_NAMES
from farebox.operators.quality import Between, ColumnSet, NotNull, PairOrder, RowCount, run_checks, type_name
from farebox.settings import DEFAULT_PARAMS, StudyParams, StudyWindow
from farebox.sources.trips import RAW_TRIP_COLUMNS

# Columns that the fills or the dimension joins must leave without nulls.
NOT_NULL_COLUMNS: tuple[str, ...] = (
    "passenger_count",
    "RatecodeID",
    "store_and_fwd_flag",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
    "pickup_borough",
    "pickup_zone_name",
    "pickup_is_crz_zone",
)


def between_checks(window: StudyWindow, params: StudyParams = DEFAULT_PARAMS) -> list[Between]:
    lo, hi = params.valid_zone_min, params.valid_zone_max
    return [
        Between("PULocationID", lo, hi),
        Between("DOLocationID", lo, hi),
        Between("fare_amount", 0),
        Between("trip_distance", 0),
        Between("pickup_hour", 0, 23),
        Between("pickup_weekday", 1, 7),
        Between("pickup_month", 1, 12),
        Between("pickup_year", window.start.year, window.last_month.year),
    ]


PAIR_CHECK = PairOrder("tpep_dropoff_datetime", "tpep_pickup_datetime", or_equal=True)


def not_null_checks() -> list[NotNull]:
    return [NotNull(c) for c in NOT_NULL_COLUMNS]


def processed_gate_checks(window: StudyWindow, params: StudyParams = DEFAULT_PARAMS) -> list:
    """The 20 gate checks, in report order."""
    return (
        [ColumnSet(PROCESSED_NAMES, exact=True), RowCount(1)]
        + between_checks(window, params)
        + [PAIR_CHECK]
        + not_null_checks()
    )


def processed_gate(processed: DataFrame, window: StudyWindow, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Run the 20-check gate over processed trips in one aggregation."""
    return run_checks(processed, processed_gate_checks(window, params))


def processed_types() -> dict[str, str]:
    return {name: _simple(t) for name, t in PROCESSED_COLUMNS}


def _simple(spark_type: str) -> str:
    return {"long": "bigint", "integer": "int"}.get(spark_type, spark_type)


# ---------------------------------------------------------------------------
# Raw files

# Raw contract: every harmonized column except the toll fee, which only later files carry.
RAW_REQUIRED: tuple[tuple[str, str], ...] = tuple((n, _simple(t)) for n, t in RAW_TRIP_COLUMNS
                                                  if n != "cbd_congestion_fee")


def raw_schema_checks(table: DataFrame) -> list[tuple[str, bool]]:
    """The 40 schema checks of one raw table as read (before any renaming)."""
    present = set(table.columns)
    required = [n for n, _ in RAW_REQUIRED]
    checks = [("column_set", all(n in present for n in required))]
    checks += [(f"exists:{n}", n in present) for n in required]
    checks += [(f"type:{n}", type_name(table, n) == t) for n, t in RAW_REQUIRED]
    return checks


RAW_VALIDITY_NAMES: tuple[str, ...] = (
    "PULocationID between 1 and 265",
    "DOLocationID between 1 and 265",
    "fare_amount >= 0",
    "trip_distance >= 0",
    "dropoff >= pickup",
)


def raw_file_counts(table: DataFrame, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Per file of one raw table: rows and, for the five validity checks, missing and failing rows.

    One grouped aggregation; both raw suites are derived from it.
    """
    hi = params.raw_zone_max
    pu, do = F.col("PULocationID"), F.col("DOLocationID")
    fare, dist = F.col("fare_amount"), F.col("trip_distance")
    pick, drop = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    both = pick.isNull() & drop.isNull()
    one = pick.isNull() != drop.isNull()
    specs = [
        (pu.isNull(), pu.isNotNull() & ((pu < 1) | (pu > hi))),
        (do.isNull(), do.isNotNull() & ((do < 1) | (do > hi))),
        (fare.isNull(), fare.isNotNull() & (fare < 0)),
        (dist.isNull(), dist.isNotNull() & (dist < 0)),
        (both, ~both & (one | F.coalesce(drop < pick, F.lit(False)))),
    ]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, (miss, bad) in enumerate(specs):
        aggs += [F.count_if(miss).alias(f"m{i}"), F.count_if(bad).alias(f"u{i}")]
    return table.groupBy("source_file").agg(*aggs)


def raw_schema_rows(table: DataFrame, counts: DataFrame) -> DataFrame:
    """The 40 schema checks of one raw table for each of its files (``counts`` per file).

    The checks read the table's schema as stored; they are attached to every
    file with ``inline`` of a literal array, not a join. ``row_count`` holds for
    a file with at least one row.
    """
    checks = raw_schema_checks(table) + [("row_count", True)]
    entries = F.array(*[
        F.struct(F.lit(i).alias("ordinal"), F.lit(name).alias("check"), F.lit(ok).alias("success"))
        for i, (name, ok) in enumerate(checks)
    ])
    return counts.select("source_file", "rows", F.inline(entries)).select(
        "source_file", "ordinal", "check",
        F.when(F.col("check") == "row_count", F.col("rows") >= 1).otherwise(F.col("success")).alias("success"),
    )


def raw_validity_rows(counts: DataFrame) -> DataFrame:
    """The five validity checks per file, from the per-file counts."""
    entries = F.array(*[
        F.struct(
            F.lit(100 + i).alias("ordinal"),
            F.lit(name).alias("check"),
            F.col("rows").cast("bigint").alias("element_count"),
            F.col(f"m{i}").cast("bigint").alias("missing_count"),
            F.col(f"u{i}").cast("bigint").alias("unexpected_count"),
            safe_ratio_percent(F.col(f"u{i}"), F.col("rows") - F.col(f"m{i}")).alias("unexpected_percent"),
            (F.col(f"u{i}") == 0).alias("success"),
        )
        for i, name in enumerate(RAW_VALIDITY_NAMES)
    ])
    return counts.select("source_file", F.inline(entries))



def raw_check_rows(table: DataFrame, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Every raw check of one table per file (``source_file, check, success``), from one scan.

    The 40 schema checks and the 5 validity checks are emitted from the same
    per-file aggregate in a single projection.
    """
    schema = raw_schema_checks(table)
    entries = [F.struct(F.lit(name).alias("check"), F.lit(ok).alias("success")) for name, ok in schema]
    entries.append(F.struct(F.lit("row_count").alias("check"), (F.col("rows") >= 1).alias("success")))
    entries += [F.struct(F.lit(name).alias("check"), (F.col(f"u{i}") == 0).alias("success"))
                for i, name in enumerate(RAW_VALIDITY_NAMES)]
    return raw_file_counts(table, params).select("source_file", F.inline(F.array(*entries)))


def raw_schema_suite(table: DataFrame) -> DataFrame:
    """One row per file of the table and schema check (40 checks)."""
    files = table.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    return raw_schema_rows(table, files)


def raw_validity_suite(table: DataFrame, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Five validity checks per file of one raw table, counted in one grouped aggregation."""
    return raw_validity_rows(raw_file_counts(table, params))


def file_verdicts(rows: DataFrame) -> DataFrame:
    """One row per file: checks, passed, sorted failed check names, success (all held)."""
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("int").alias("checks"),
        F.count_if("success").cast("int").alias("passed"),
        F.sort_array(F.collect_list(F.when(~F.col("success"), F.col("check")))).alias("failed_checks"),
        F.bool_and("success").alias("success"),
    ).orderBy("source_file")
