"""Cleaning rules on harmonized trips and the report of what they drop.

Five rules each mark a trip as broken. A rule whose inputs are null is
*unknown* (SQL three-valued logic), and NaN compares above every number, as
Spark orders it. A trip is kept only when every rule is false; a trip with no
true rule but an unknown one is dropped as *undecided*.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.columns import ntz, percent_half_up
from farebox.settings import DEFAULT_PARAMS, StudyParams, StudyWindow
from farebox.sources.trips import in_own_month

RULE_NAMES: tuple[str, ...] = (
    "invalid_zone",
    "negative_fare",
    "negative_distance",
    "dropoff_before_pickup",
    "bad_timestamp",
)


def cleaning_rules(window: StudyWindow, params: StudyParams = DEFAULT_PARAMS) -> dict[str, Column]:
    """Rule name to violation predicate, in report order.

    Times compare as local wall clock (TIMESTAMP_NTZ literals), so the session
    time zone cannot move the window. Only the pickup is tested against the window.
    """
    lo, hi = params.valid_zone_min, params.valid_zone_max
    pickup = F.col("tpep_pickup_datetime")
    return {
        "invalid_zone": ~F.col("PULocationID").between(lo, hi) | ~F.col("DOLocationID").between(lo, hi),
        "negative_fare": F.col("fare_amount") < 0,
        "negative_distance": F.col("trip_distance") < 0,
        "dropoff_before_pickup": F.col("tpep_dropoff_datetime") < pickup,
        "bad_timestamp": (pickup < ntz(window.start)) | (pickup >= ntz(window.end_exclusive)),
    }


def any_rule(rules: dict[str, Column]) -> Column:
    """True when some rule is true, null when none is true but some is unknown."""
    return reduce(lambda a, b: a | b, rules.values())


def kept_predicate(rules: dict[str, Column]) -> Column:
    """True only when every rule is false."""
    return ~any_rule(rules)


def clean_trips(df: DataFrame, window: StudyWindow, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Keep the trips for which all five rules are false; values pass unchanged."""
    return df.filter(kept_predicate(cleaning_rules(window, params)))


def rule_violations(df: DataFrame, rule: str, window: StudyWindow,
                    params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Trips for which one named rule is true (unknown does not count)."""
    rules = cleaning_rules(window, params)
    if rule not in rules:
        raise KeyError(f"unknown cleaning rule {rule!r}; known: {', '.join(RULE_NAMES)}")
    return df.filter(F.coalesce(rules[rule], F.lit(False)))


def rule_metrics(window: StudyWindow, params: StudyParams = DEFAULT_PARAMS) -> list[Column]:
    """Aggregates of harmonized trips: rows breaking each rule, input rows, kept and undecided rows."""
    rules = cleaning_rules(window, params)
    broken = any_rule(rules)
    return [
        *(F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules.items()),
        F.count(F.lit(1)).alias("input"),
        F.count_if(F.coalesce(~broken, F.lit(False))).alias("kept"),
        F.count_if(broken.isNull()).alias("undecided"),
    ]


def violation_counts(df: DataFrame, window: StudyWindow, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """The figures of the cleaning report as one row, from a single pass over the input."""
    return df.agg(*rule_metrics(window, params))


def violation_report(df: DataFrame, window: StudyWindow, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """One row per measure: the five rules, then input, dropped, undecided and kept.

    ``percent`` is ``100 * rows / input`` rounded half up to two places, null on empty input.
    """
    counts = violation_counts(df, window, params).withColumn("dropped", F.col("input") - F.col("kept"))
    return report_from_counts(counts)


def trip_file_report(df: DataFrame, files: DataFrame, window: StudyWindow, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """What cleaning does with the rows of each landed file: one row per file, also where it has no trips.

    ``files`` has ``file_name`` and ``file_month``. ``off_month`` counts kept
    trips that were picked up in another month than the file's.
    """
    rules = cleaning_rules(window, params)
    broken = any_rule(rules)
    pickup = F.col("tpep_pickup_datetime")
    figures = {
        "rows_read": F.lit(True), "rows_kept": ~broken, "rows_rejected": broken, "rows_undecided": broken.isNull(),
        **rules, "off_month": ~broken & ~in_own_month(params),
    }
    counts = df.groupBy(F.col("source_file").alias("file_name")).agg(
        *(F.count_if(F.coalesce(met, F.lit(False))).alias(name) for name, met in figures.items()),
        F.min(pickup).alias("first_pickup"), F.max(pickup).alias("last_pickup"),
    )
    known = files.select("file_name", "file_month").distinct().join(counts, "file_name", "left").fillna(0, list(figures))
    by_rule = F.create_map(*(part for rule in rules for part in (F.lit(rule), F.col(rule))))
    return known.select(
        "file_name", "file_month", "rows_read", "rows_kept", "rows_rejected", "rows_undecided", by_rule.alias("broken"),
        "off_month", "first_pickup", "last_pickup",
    ).orderBy("file_month", "file_name")


MEASURES: tuple[str, ...] = RULE_NAMES + ("input", "dropped", "undecided", "kept")


def report_from_counts(counts: DataFrame) -> DataFrame:
    """Turn the one-row counts into one row per measure, in report order."""
    if "dropped" not in counts.columns:
        counts = counts.withColumn("dropped", F.col("input") - F.col("kept"))
    entries = F.array(*[
        F.struct(F.lit(i).alias("ordinal"), F.lit(m).alias("measure"), F.col(m).cast("long").alias("rows"))
        for i, m in enumerate(MEASURES)
    ])
    return (
        counts.select(F.col("input").alias("_input"), F.inline(entries))
        .select("ordinal", "measure", "rows", percent_half_up(F.col("rows"), F.col("_input")).alias("percent"))
        .orderBy("ordinal")
        .drop("ordinal")
    )
