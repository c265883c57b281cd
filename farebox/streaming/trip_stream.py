"""Incremental processing of monthly trip files as they land.

Each schema era lands in its own folder. Every folder is a Structured
Streaming file source read with that era's schema, harmonized, and the eras are
unioned into one stream. Files before the study are ignored, the five
cleaning rules and the enrichment run per micro-batch (the zone lookup and
flags are static, broadcast dimensions), and a partitioned Parquet file sink
writes the processed trips.

Progress lives in the checkpoint folder: the source log records which files
each batch read and the sink log which output files each batch committed, so
a stop and restart at any point continues where it left off; no input file is
processed twice and readers of the output only see committed files. Late rows
land in their own pickup month's partition because the sink partitions by the
pickup columns, not by file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farebox.functions.columns import ntz
from farebox.operators import cleaning, enrich
from farebox.operators.enrich import PARTITION_COLUMNS, PROCESSED_COLUMNS
from farebox.settings import DEFAULT_PARAMS, StudyParams, StudyWindow
from farebox.sources import trips


def era_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A stream of one era's landing folder, read with the schema of the files already there."""
    schema = spark.read.parquet(folder).schema
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(folder)
    )


def processed_stream(eras: list[DataFrame], window: StudyWindow, lookup: DataFrame, flags: DataFrame,
                     params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Harmonized, cleaned and enriched trips of the unioned era streams.

    A file is read once, so nothing may depend on how far the study window
    reaches today: every monthly file from its start on counts, and its name stays
    with its trips, so that readers can apply the window of their day.
    """
    part = lambda group: F.regexp_extract("source_file", params.trip_file_regex, group)
    in_study = F.concat(part(1), part(2)) >= window.start.strftime("%Y%m")
    harmonized = trips.union_months([era.filter(in_study) for era in eras])
    open_end = StudyWindow(window.start, dt.date(9998, 12, 1), ())
    clean = cleaning.clean_trips(harmonized, open_end, params)
    return enrich.enrich_trips(clean, lookup, flags, params, keep=("source_file",))


def start_trip_stream(processed: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Start the file sink; ``availableNow`` processes what has landed, then stops."""
    return (
        processed.writeStream.format("parquet")
        .partitionBy(*PARTITION_COLUMNS)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(output)
    )


def run_trip_stream(spark: SparkSession, landing: list[str], window: StudyWindow, lookup: DataFrame,
                    flags: DataFrame, output: str, checkpoint: str,
                    params: StudyParams = DEFAULT_PARAMS, max_files_per_trigger: int = 1) -> None:
    """Process every landed file not yet processed, then return.

    Call it again after more files land (or after a crash): the checkpoint
    makes each file count exactly once.
    """
    eras = [era_stream(spark, folder, max_files_per_trigger) for folder in landing]
    query = start_trip_stream(processed_stream(eras, window, lookup, flags, params), output, checkpoint)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"trip stream failed: {error}")


def read_stream_output(spark: SparkSession, output: str, window: StudyWindow) -> DataFrame:
    """The committed trips of the window's files that were picked up within it, with their partition columns."""
    df = spark.read.option("basePath", output).parquet(output)
    df = df.filter(F.col("source_file").isin(*window.file_names) & (F.col("tpep_pickup_datetime") < ntz(window.end_exclusive)))
    return df.select([F.col(n).cast(t).alias(n) for n, t in PROCESSED_COLUMNS])
