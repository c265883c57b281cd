"""Data-quality checks over any DataFrame, returning one result row per check.

Schema checks (column set, presence, types) read only the schema. Value checks
(row count, ranges, pair order, not-null) of one suite are evaluated together
in a single aggregation, so a whole suite costs one scan of the data.

Result rows carry ``element_count`` (all rows), ``missing_count`` (rows the
check skips), ``unexpected_count`` (rows failing), ``unexpected_percent`` over
the non-missing rows, and ``success``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from farebox.functions.columns import safe_ratio_percent

RESULT_SCHEMA = (
    "check string, element_count bigint, missing_count bigint, unexpected_count bigint, "
    "unexpected_percent double, success boolean"
)


@dataclass(frozen=True)
class Between:
    """Values of ``column`` lie in ``[low, high]``; ``high=None`` means no upper bound."""

    column: str
    low: object
    high: object = None

    @property
    def name(self) -> str:
        return f"between:{self.column}"


@dataclass(frozen=True)
class PairOrder:
    """``column_a >= column_b`` (or ``>`` when ``or_equal`` is false)."""

    column_a: str
    column_b: str
    or_equal: bool = True

    @property
    def name(self) -> str:
        op = ">=" if self.or_equal else ">"
        return f"pair:{self.column_a}{op}{self.column_b}"


@dataclass(frozen=True)
class NotNull:
    column: str

    @property
    def name(self) -> str:
        return f"not_null:{self.column}"


@dataclass(frozen=True)
class RowCount:
    minimum: int = 1

    @property
    def name(self) -> str:
        return "row_count"


@dataclass(frozen=True)
class ColumnSet:
    columns: tuple[str, ...]
    exact: bool = True

    @property
    def name(self) -> str:
        return "column_set"


# ---------------------------------------------------------------------------
# Schema-level checks


def column_set_result(present: list[str], expected: tuple[str, ...], exact: bool = True) -> tuple[list, list, bool]:
    missing = sorted(set(expected) - set(present))
    extra = sorted(set(present) - set(expected)) if exact else []
    return missing, extra, not missing and not extra


def check_column_set(spark: SparkSession, df: DataFrame, expected: tuple[str, ...], exact: bool = True) -> DataFrame:
    """One row: names missing, names extra (exact mode only) and success. Case-sensitive."""
    missing, extra, ok = column_set_result(df.columns, expected, exact)
    return spark.createDataFrame(
        [("column_set", missing, extra, ok)],
        "check string, missing array<string>, extra array<string>, success boolean",
    )


def check_column_exists(spark: SparkSession, df: DataFrame, names: list[str]) -> DataFrame:
    """One row per requested name: ``exists:NAME`` and whether a column has exactly that name."""
    present = set(df.columns)
    return spark.createDataFrame([(f"exists:{n}", n in present) for n in names], "check string, success boolean")


def type_name(df: DataFrame, column: str) -> str | None:
    for field in df.schema.fields:
        if field.name == column:
            return field.dataType.simpleString()
    return None


def check_column_type(spark: SparkSession, df: DataFrame, expected: dict[str, str | tuple[str, ...]]) -> DataFrame:
    """One row per expected column: ``type:NAME``, the actual type name and success."""
    rows = []
    for column, allowed in expected.items():
        allowed = (allowed,) if isinstance(allowed, str) else tuple(allowed)
        actual = type_name(df, column)
        rows.append((f"type:{column}", actual, actual is not None and actual in allowed))
    return spark.createDataFrame(rows, "check string, actual string, success boolean")


# ---------------------------------------------------------------------------
# Value checks, evaluated together


def _is_float(df: DataFrame, column: str) -> bool:
    return any(f.name == column and isinstance(f.dataType, (DoubleType, FloatType)) for f in df.schema.fields)


def _missing(df: DataFrame, column: str) -> Column:
    c = F.col(f"`{column}`")
    return (c.isNull() | F.isnan(c)) if _is_float(df, column) else c.isNull()


def _value_checks(df: DataFrame, checks: list) -> list[tuple[object, list[Column] | None]]:
    """Aggregates (missing, unexpected) per value check; None when its columns are absent."""
    present = set(df.columns)
    plans = []
    for check in checks:
        if isinstance(check, Between):
            if check.column not in present:
                plans.append((check, None))
                continue
            c = F.col(f"`{check.column}`")
            miss = _missing(df, check.column)
            outside = c < F.lit(check.low)
            if check.high is not None:
                outside = outside | (c > F.lit(check.high))
            plans.append((check, [F.count_if(miss), F.count_if(~miss & outside)]))
        elif isinstance(check, PairOrder):
            if check.column_a not in present or check.column_b not in present:
                plans.append((check, None))
                continue
            a, b = F.col(f"`{check.column_a}`"), F.col(f"`{check.column_b}`")
            both = a.isNull() & b.isNull()
            one = a.isNull() != b.isNull()
            wrong = (a < b) if check.or_equal else (a <= b)
            plans.append((check, [F.count_if(both), F.count_if(~both & (one | F.coalesce(wrong, F.lit(False))))]))
        elif isinstance(check, NotNull):
            if check.column not in present:
                plans.append((check, None))
                continue
            plans.append((check, [F.lit(0).cast("bigint"), F.count_if(F.col(f"`{check.column}`").isNull())]))
    return plans


def run_checks(df: DataFrame, checks: list) -> DataFrame:
    """Evaluate a suite in one aggregation and return one row per check, in suite order.

    Schema checks and row count have null counts; value checks report
    element, missing and unexpected counts. A check whose column is absent fails.
    """
    return check_results(count_values(df, checks), df.columns, checks)


def count_values(df: DataFrame, checks: list, by: tuple[str, ...] = (), **more: Column) -> DataFrame:
    """The counts that a suite needs, for each value of ``by``: rows, then missing and unexpected ones by check.

    Counts of different rows can be added up before ``check_results`` judges them.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for check, counts in _value_checks(df, checks):
        if counts is not None:
            aggs += [counts[0].alias(f"missing {check.name}"), counts[1].alias(f"unexpected {check.name}")]
    return df.groupBy(*by).agg(*aggs, *(column.alias(name) for name, column in more.items()))


def check_results(counted: DataFrame, columns: list[str], checks: list) -> DataFrame:
    """One row per check, from the one row of ``count_values`` and the names of the columns counted."""
    entries = []
    rows = F.col("_rows")
    for order, check in enumerate(checks):
        if isinstance(check, ColumnSet):
            _, _, ok = column_set_result(columns, check.columns, check.exact)
            entries.append((order, check.name, None, None, None, None, F.lit(ok)))
        elif isinstance(check, RowCount):
            entries.append((order, check.name, None, None, None, None, rows >= check.minimum))
        else:
            if f"missing {check.name}" not in counted.columns:
                entries.append((order, check.name, None, None, None, None, F.lit(False)))
                continue
            missing, unexpected = F.col(f"`missing {check.name}`"), F.col(f"`unexpected {check.name}`")
            checked = rows - missing
            entries.append((order, check.name, rows, missing, unexpected,
                            safe_ratio_percent(unexpected, checked), unexpected == 0))
    structs = [
        F.struct(
            F.lit(order).alias("ordinal"),
            F.lit(name).alias("check"),
            (e if e is not None else F.lit(None)).cast("bigint").alias("element_count"),
            (m if m is not None else F.lit(None)).cast("bigint").alias("missing_count"),
            (u if u is not None else F.lit(None)).cast("bigint").alias("unexpected_count"),
            (p if p is not None else F.lit(None)).cast("double").alias("unexpected_percent"),
            s.cast("boolean").alias("success"),
        )
        for order, name, e, m, u, p, s in entries
    ]
    return counted.select(F.inline(F.array(*structs))).orderBy("ordinal").drop("ordinal")


def summarize(results: DataFrame) -> DataFrame:
    """One row: checks, passed, sorted names of failed checks, worst failed percent, success."""
    failed = F.when(~F.col("success"), F.col("check"))
    return results.agg(
        F.count(F.lit(1)).cast("int").alias("checks"),
        F.count_if(F.col("success")).cast("int").alias("passed"),
        F.sort_array(F.collect_list(failed)).alias("failed"),
        F.max(F.when(~F.col("success"), F.col("unexpected_percent"))).alias("worst_percent"),
        F.coalesce(F.bool_and("success"), F.lit(True)).alias("success"),
    )
