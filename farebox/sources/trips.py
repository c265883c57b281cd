"""Raw trip records: reading monthly files whose schema drifts and harmonizing them.

Trip tables come in schema eras. Between eras the id columns change width, the
airport fee changes spelling (``Airport_fee``) and the toll column
``cbd_congestion_fee`` appears. Each era is read with its own schema, projected
onto one 20-column contract (plus ``source_file``), and only then unioned, so no
reader has to merge incompatible Parquet schemas.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.settings import DEFAULT_PARAMS, StudyParams, StudyWindow

# The harmonized raw trip contract, in order: column name and Spark type.
RAW_TRIP_COLUMNS: tuple[tuple[str, str], ...] = (
    ("VendorID", "bigint"),
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "double"),
    ("trip_distance", "double"),
    ("RatecodeID", "double"),
    ("store_and_fwd_flag", "string"),
    ("PULocationID", "bigint"),
    ("DOLocationID", "bigint"),
    ("payment_type", "bigint"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
    ("airport_fee", "double"),
    ("cbd_congestion_fee", "double"),
)
RAW_TRIP_NAMES: tuple[str, ...] = tuple(name for name, _ in RAW_TRIP_COLUMNS)
HARMONIZED_NAMES: tuple[str, ...] = RAW_TRIP_NAMES + ("source_file",)

# Drifted spellings and the contract name they stand for.
RENAMES: dict[str, str] = {"Airport_fee": "airport_fee"}
# Id columns whose integer width drifts between eras.
ID_COLUMNS: tuple[str, ...] = ("VendorID", "PULocationID", "DOLocationID")


def in_own_month(params: StudyParams = DEFAULT_PARAMS) -> Column:
    """Whether a trip was picked up in the month that its file is named for."""
    month = F.substring("source_file", len(params.trip_file_prefix) + 1, 7)
    return F.col("tpep_pickup_datetime").cast("date").cast("string").substr(1, 7) == month


def rename_drifted(df: DataFrame, renames: dict[str, str] = RENAMES) -> DataFrame:
    """Rename drifted columns (case-sensitive names); input without them passes unchanged."""
    present = {old: new for old, new in renames.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def cast_ids(df: DataFrame, columns: tuple[str, ...] = ID_COLUMNS) -> DataFrame:
    """Widen the drifting id columns to 64-bit integers, in one projection, keeping column order."""
    wanted = set(columns)
    return df.select(
        [F.col(f"`{c}`").cast("bigint").alias(c) if c in wanted else F.col(f"`{c}`") for c in df.columns]
    )


def _exact(df: DataFrame, name: str) -> Column | None:
    """The column with exactly this (case-sensitive) name, or None."""
    return F.col(f"`{name}`") if name in df.columns else None


def _wall_clock_from_nanos(column: Column) -> Column:
    """Nanoseconds since 1970-01-01 00:00 wall clock, as TIMESTAMP_NTZ (sub-microseconds dropped).

    Files written with nanosecond timestamps read as longs when Spark's
    ``spark.sql.legacy.parquet.nanosAsLong`` is set; the arithmetic is exact and
    independent of the session time zone.
    """
    billion = F.lit(1_000_000_000)
    remainder = F.pmod(column, billion)
    # (value - remainder) is an exact multiple of 10^9, so the quotient rounds to the exact second
    seconds = F.round((column - remainder) / billion).cast("long")
    micros = F.floor(remainder / F.lit(1000)).cast("long")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", micros, F.timestamp_add("SECOND", seconds, epoch))


def _wall_clock_from_instant(column: Column, session_zone: str) -> Column:
    """A zone-aware timestamp whose stored instant encodes a wall clock read as UTC, as TIMESTAMP_NTZ.

    Sessions that do not infer TIMESTAMP_NTZ from Parquet read wall-clock times
    as instants; casting them would shift them by the session's offset, so the
    cast is undone by converting from the session zone back to UTC.
    """
    return F.convert_timezone(F.lit(session_zone), F.lit("UTC"), column.cast("timestamp_ntz"))


def harmonize(df: DataFrame) -> DataFrame:
    """Project one era onto the contract: renames, id widening, missing columns as null.

    Values pass unchanged. Timestamps stored as nanosecond longs become wall-clock
    timestamps. Columns outside the contract are dropped; the raw schema suite
    reports them before this step.
    """
    df = rename_drifted(df)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    session_zone = df.sparkSession.conf.get("spark.sql.session.timeZone")
    out = []
    for name, spark_type in RAW_TRIP_COLUMNS + (("source_file", "string"),):
        column = _exact(df, name)
        if column is None:
            column = F.lit(None)
        elif spark_type == "timestamp_ntz" and types[name] == "bigint":
            column = _wall_clock_from_nanos(column)
        elif spark_type == "timestamp_ntz" and types[name] == "timestamp":
            column = _wall_clock_from_instant(column, session_zone)
        out.append(column.cast(spark_type).alias(name))
    return df.select(out)


def union_eras(eras: list[DataFrame]) -> DataFrame:
    """Union harmonized eras by column name, keeping repeated rows."""
    if not eras:
        raise FileNotFoundError("no trip table to read")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), eras)


def scan_month(eras: list[DataFrame], file_name: str) -> DataFrame:
    """Rows of one monthly file, whichever era holds them, harmonized."""
    return union_eras([harmonize(era.filter(F.col("source_file") == F.lit(file_name))) for era in eras])


def union_months(eras: list[DataFrame]) -> DataFrame:
    """Every monthly file of every era, harmonized, with no window filter."""
    return union_eras([harmonize(era) for era in eras])


def load_raw_trips(eras: list[DataFrame], window: StudyWindow) -> DataFrame:
    """Harmonized trips of the files in the study window.

    The file filter is applied to each era before harmonizing, as a literal
    ``IN`` list, so Parquet skips row groups of files outside the window.
    """
    names = list(window.file_names)
    selected = [era.filter(F.col("source_file").isin(names)) for era in eras]
    return union_eras([harmonize(era) for era in selected])
