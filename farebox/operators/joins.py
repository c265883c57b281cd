"""Joining trips to small dimension tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.session import file_versions, session_cached

log = logging.getLogger(__name__)

# Dimensions at or below this many rows are broadcast; larger ones are left to a
# shuffle join (and to adaptive execution, which re-plans with runtime sizes).
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast only after checking its size.

    The count runs on the dimension alone (zones, flags: hundreds of rows), so
    it is cheap, and it is remembered per application and version of the
    dimension's files; a dimension that grew beyond ``max_rows`` falls back to
    a sort-merge join instead of exhausting executor memory.
    """
    spark = dim.sparkSession
    key = ("rows", dim.semanticHash(), max_rows, file_versions(spark, dim.inputFiles()))
    rows = session_cached(spark, key, lambda: dim.limit(max_rows + 1).count())
    if rows <= max_rows:
        return F.broadcast(dim)
    log.warning("dimension has more than %d rows; joining without broadcast", max_rows)
    return dim


def unique_key(dim: DataFrame, key: str, what: str) -> DataFrame:
    """Fail the job when ``key`` repeats, instead of letting a join multiply facts.

    The check is part of the plan (``raise_error`` on a per-key count), so it
    costs one small aggregation over the dimension and no extra action.
    """
    # A filter is kept even where the query needs no column of the dimension.
    counted = dim.withColumn("_key_rows", F.count(F.lit(1)).over(Window.partitionBy(key)))
    repeated = F.raise_error(F.concat(F.lit(f"{what}: repeated {key} "), F.col(key).cast("string"))).cast("boolean")
    return counted.filter(F.when(F.col("_key_rows") > 1, repeated).otherwise(F.lit(True))).drop("_key_rows")
