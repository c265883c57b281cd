"""Hourly weather from landed API responses.

Responses were requested one calendar-year chunk at a time. A usable response
has HTTP status 200 and a JSON body whose ``hourly`` object holds equal-length
arrays ``time`` (local wall clock, ``YYYY-MM-DDTHH:MM``), ``temperature_2m``,
``precipitation`` and ``snowfall``. Parsing is ``from_json`` and the arrays
become rows with ``arrays_zip`` + ``inline``; no body ever leaves its task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.columns import date_lit

HOURLY_SCHEMA = (
    "struct<hourly: struct<time: array<string>, temperature_2m: array<double>, "
    "precipitation: array<double>, snowfall: array<double>>>"
)
WEATHER_COLUMNS: tuple[tuple[str, str], ...] = (
    ("weather_datetime", "timestamp_ntz"),
    ("temperature_2m", "double"),
    ("precipitation", "double"),
    ("snowfall", "double"),
)
WEATHER_NAMES = tuple(n for n, _ in WEATHER_COLUMNS)


def year_chunks(latest_month: DataFrame, window_start) -> DataFrame:
    """Calendar-year chunks of ``[window_start, last day of latest_month]``, oldest first.

    ``latest_month`` is the one-row ``latest_month`` result of the landing listing.
    """
    start = date_lit(window_start)
    end = F.last_day(F.col("latest_month"))
    years = F.sequence(F.year(start), F.year(end))
    return (
        latest_month.select(end.alias("range_end"), F.explode(years).alias("y"))
        .select(
            F.greatest(start, F.make_date("y", F.lit(1), F.lit(1))).alias("chunk_start"),
            F.least(F.col("range_end"), F.make_date("y", F.lit(12), F.lit(31))).alias("chunk_end"),
        )
        .filter(F.col("chunk_start") <= F.col("chunk_end"))
        .orderBy("chunk_start")
    )


def _parsed(responses: DataFrame) -> DataFrame:
    hourly = F.from_json(F.col("body"), HOURLY_SCHEMA).getField("hourly")
    return responses.select(
        "response_id", "start_date", "end_date", "requested_at", "status_code", hourly.alias("h"),
    )


def _usable(parsed: DataFrame) -> DataFrame:
    h = F.col("h")
    n = F.size(h.getField("time"))
    same_length = (
        (F.size(h.getField("temperature_2m")) == n)
        & (F.size(h.getField("precipitation")) == n)
        & (F.size(h.getField("snowfall")) == n)
    )
    ok = (F.col("status_code") == 200) & h.isNotNull() & h.getField("time").isNotNull() & same_length
    return parsed.filter(F.coalesce(ok, F.lit(False)))


def weather_from_json(responses: DataFrame) -> DataFrame:
    """One row per usable response and array position, with the parsed hourly values."""
    h = F.col("h")
    zipped = F.arrays_zip(
        h.getField("time").alias("time"),
        h.getField("temperature_2m").alias("temperature_2m"),
        h.getField("precipitation").alias("precipitation"),
        h.getField("snowfall").alias("snowfall"),
    )
    rows = _usable(_parsed(responses)).select(
        "response_id", F.posexplode(zipped).alias("position", "v")
    )
    return rows.select(
        F.col("response_id").cast("long"),
        F.col("position").cast("int"),
        F.to_timestamp_ntz(F.col("v.time"), F.lit("yyyy-MM-dd'T'HH:mm")).alias("weather_datetime"),
        F.col("v.temperature_2m").cast("double").alias("temperature_2m"),
        F.col("v.precipitation").cast("double").alias("precipitation"),
        F.col("v.snowfall").cast("double").alias("snowfall"),
    )


def chosen_responses(responses: DataFrame) -> DataFrame:
    """Per requested chunk, the usable response requested last (ties to the larger id).

    Only response metadata enters the window; bodies stay where they were parsed.
    """
    usable = _usable(_parsed(responses)).select("response_id", "start_date", "end_date", "requested_at")
    newest_first = Window.partitionBy("start_date", "end_date").orderBy(
        F.desc("requested_at"), F.desc("response_id"))
    return (
        usable.withColumn("rank", F.row_number().over(newest_first))
        .filter(F.col("rank") == 1)
        .select("response_id", "start_date", "end_date")
    )


def _hourly_of(responses: DataFrame, chosen: DataFrame) -> DataFrame:
    hourly = weather_from_json(responses)
    ids = F.broadcast(chosen.select("response_id"))
    return hourly.join(ids, "response_id", "left_semi").select(*WEATHER_NAMES)


def union_weather_chunks(responses: DataFrame) -> DataFrame:
    """Hourly rows of the chosen response of every requested chunk, appended.

    The chosen ids are one per chunk (a calendar year), so broadcasting them is bounded.
    """
    return _hourly_of(responses, chosen_responses(responses))


def weather_for_chunks(responses: DataFrame, chunks: DataFrame) -> DataFrame:
    """Hourly weather of the study window's chunks; a chunk without a usable response fails."""
    chosen = chosen_responses(responses)
    matched = chunks.join(
        chosen,
        (F.col("chunk_start") == F.col("start_date")) & (F.col("chunk_end") == F.col("end_date")),
        "left",
    ).select(
        F.when(F.col("response_id").isNull(),
               F.raise_error(F.concat(F.lit("no usable weather response for chunk "),
                                      F.col("chunk_start").cast("string"), F.lit(" to "),
                                      F.col("chunk_end").cast("string"))))
        .otherwise(F.col("response_id")).alias("response_id")
    )
    return _hourly_of(responses, matched)
