"""Small hand-made trip rows for tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from farebox.sources.trips import RAW_TRIP_COLUMNS

HARMONIZED_SCHEMA = ", ".join(f"{n} {t}" for n, t in RAW_TRIP_COLUMNS) + ", source_file string"


def trip(**overrides) -> dict:
    """A valid harmonized trip inside the study window; keyword arguments override fields."""
    row = {
        "VendorID": 1,
        "tpep_pickup_datetime": dt.datetime(2024, 6, 1, 12, 0, 0),
        "tpep_dropoff_datetime": dt.datetime(2024, 6, 1, 12, 20, 0),
        "passenger_count": 1.0,
        "trip_distance": 2.5,
        "RatecodeID": 1.0,
        "store_and_fwd_flag": "N",
        "PULocationID": 100,
        "DOLocationID": 120,
        "payment_type": 1,
        "fare_amount": 15.0,
        "extra": 0.0,
        "mta_tax": 0.5,
        "tip_amount": 3.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": 22.0,
        "congestion_surcharge": 2.5,
        "airport_fee": 0.0,
        "cbd_congestion_fee": None,
        "source_file": "yellow_tripdata_2024-06.parquet",
    }
    row.update(overrides)
    return row


def trips_frame(spark, rows: list[dict]):
    names = [n for n, _ in RAW_TRIP_COLUMNS] + ["source_file"]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], HARMONIZED_SCHEMA)
