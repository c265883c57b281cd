import datetime as dt
import json

import pytest
from oracle import compare

from farebox.plans import weather as weather_jobs
from farebox.sources import weather

RESPONSE_SCHEMA = ("response_id long, requested_at timestamp_ntz, start_date date, end_date date, "
                   "status_code int, body string")


def body(times, temps, rain, snow):
    # a made-up API body for the test
    return json.dumps({"hourly": {"time": times, "temperature_2m": temps, "precipitation": rain, "snowfall": snow}})


def responses(spark, rows):
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


def test_parse_positions_nulls_and_repeated_hour(spark):
    times = ["2024-11-03T00:00", "2024-11-03T01:00", "2024-11-03T01:00", "2024-11-03T02:00"]
    rows = [(1, dt.datetime(2026, 1, 1), dt.date(2024, 1, 1), dt.date(2024, 12, 31), 200,
             body(times, [1.5, None, 2.0, 3.0], [0.0, 0.1, None, 0.0], [0.0, 0.0, 0.0, None]))]
    out = weather.weather_from_json(responses(spark, rows)).orderBy("position").collect()
    assert [r["position"] for r in out] == [0, 1, 2, 3]
    assert [r["weather_datetime"] for r in out][1:3] == [dt.datetime(2024, 11, 3, 1, 0)] * 2
    assert out[1]["temperature_2m"] is None and out[2]["precipitation"] is None and out[3]["snowfall"] is None


def test_failed_and_unequal_responses_give_no_rows(spark):
    rows = [
        (1, dt.datetime(2026, 1, 1), dt.date(2024, 1, 1), dt.date(2024, 12, 31), 429,
         json.dumps({"error": True, "reason": "Too many requests"})),
        (2, dt.datetime(2026, 1, 1), dt.date(2024, 1, 1), dt.date(2024, 12, 31), 200, json.dumps({"error": True})),
        (3, dt.datetime(2026, 1, 1), dt.date(2024, 1, 1), dt.date(2024, 12, 31), 200,
         body(["2024-01-01T00:00"], [1.0, 2.0], [0.0], [0.0])),
    ]
    assert weather.weather_from_json(responses(spark, rows)).count() == 0


def test_latest_usable_response_per_chunk_wins(spark):
    one = ["2024-01-01T00:00"]
    rows = [
        (1, dt.datetime(2026, 1, 1, 9), dt.date(2024, 1, 1), dt.date(2024, 12, 31), 200, body(one, [1.0], [0.0], [0.0])),
        (2, dt.datetime(2026, 1, 1, 10), dt.date(2024, 1, 1), dt.date(2024, 12, 31), 200, body(one, [2.0], [0.0], [0.0])),
        (3, dt.datetime(2026, 1, 1, 10), dt.date(2024, 1, 1), dt.date(2024, 12, 31), 200, body(one, [3.0], [0.0], [0.0])),
        (4, dt.datetime(2026, 1, 1, 11), dt.date(2024, 1, 1), dt.date(2024, 12, 31), 500, "{}"),
    ]
    out = weather.union_weather_chunks(responses(spark, rows)).collect()
    assert [r["temperature_2m"] for r in out] == [3.0]


def test_missing_chunk_fails(spark):
    one = ["2024-01-01T00:00"]
    rows = [(1, dt.datetime(2026, 1, 1), dt.date(2024, 1, 1), dt.date(2024, 12, 31), 200, body(one, [1.0], [0.0], [0.0]))]
    chunks = spark.createDataFrame([(dt.date(2024, 1, 1), dt.date(2024, 12, 31)), (dt.date(2025, 1, 1),
                                                                                     dt.date(2025, 6, 30))],
                                   "chunk_start date, chunk_end date")
    with pytest.raises(Exception, match="no usable weather response"):
        weather.weather_for_chunks(responses(spark, rows), chunks).collect()


def test_year_chunks_cover_the_window(spark):
    latest = spark.createDataFrame([(dt.date(2026, 5, 1),)], "latest_month date")
    out = [tuple(r) for r in weather.year_chunks(latest, dt.date(2023, 1, 1)).collect()]
    assert out == [(dt.date(2023, 1, 1), dt.date(2023, 12, 31)), (dt.date(2024, 1, 1), dt.date(2024, 12, 31)),
                   (dt.date(2025, 1, 1), dt.date(2025, 12, 31)), (dt.date(2026, 1, 1), dt.date(2026, 5, 31))]


def test_roundtrip_keeps_rows(spark, tiny_dir):
    stored = weather_jobs.weather_roundtrip(spark, tiny_dir)
    original = weather_jobs.union_weather_chunks(spark, tiny_dir)
    assert stored.schema == original.schema
    assert stored.exceptAll(original).count() == 0 and original.exceptAll(stored).count() == 0


@pytest.mark.parametrize("job,sql", [
    (weather_jobs.weather_year_chunks, weather_jobs.WEATHER_YEAR_CHUNKS_SQL),
    (weather_jobs.weather_from_json, weather_jobs.WEATHER_FROM_JSON_SQL),
    (weather_jobs.union_weather_chunks, weather_jobs.UNION_WEATHER_CHUNKS_SQL),
    (weather_jobs.ingest_weather, weather_jobs.INGEST_WEATHER_SQL),
])
def test_matches_reference_sql(spark, small_dir, job, sql):
    ok, message = compare(job(spark, small_dir), sql, small_dir)
    assert ok, message
