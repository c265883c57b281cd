"""The taxi zone lookup as landed: a CSV file with a header, or a Parquet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOOKUP_SCHEMA = "LocationID bigint, Borough string, Zone string, service_zone string"


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup with a declared schema (CSV) or its stored schema (Parquet)."""
    if path.lower().endswith(".csv"):
        return spark.read.schema(LOOKUP_SCHEMA).option("header", "true").option("mode", "FAILFAST").csv(path)
    return spark.read.parquet(path)
