"""Study parameters.

Every date, threshold and label the jobs depend on is a field here, with the
defaults of the congestion-toll study. Importing this module reads no file.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


# Defaults for null fields: constants chosen per column, never computed from data.
# passenger_count 1.0, RatecodeID 99.0 (the "unknown" rate code), store_and_fwd_flag "U"
# (unknown), and no charge for the three surcharge columns.
FILL_VALUES: dict[str, object] = {
    "passenger_count": 1.0,
    "RatecodeID": 99.0,
    "store_and_fwd_flag": "U",
    "congestion_surcharge": 0.0,
    "airport_fee": 0.0,
    "cbd_congestion_fee": 0.0,
}

# Well-known zones and whether they lie inside the congestion relief zone.
KNOWN_ZONE_FLAGS: dict[str, bool] = {
    "Battery Park City": True,
    "World Trade Center": True,
    "SoHo": True,
    "Greenwich Village South": True,
    "Times Sq/Theatre District": True,
    "Midtown Center": True,
    "Battery Park": False,
    "Central Park": False,
    "Upper East Side North": False,
    "Yorkville East": False,
    "JFK Airport": False,
    "LaGuardia Airport": False,
    "Astoria": False,
}

# Zone names of the three airports.
AIRPORT_ZONES: tuple[str, ...] = ("JFK Airport", "LaGuardia Airport", "Newark Airport")

# Short weekday labels for Spark's dayofweek numbering, 1 = Sunday .. 7 = Saturday.
WEEKDAY_NAMES: tuple[str, ...] = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")


@dataclass(frozen=True)
class StudyParams:
    """Knobs of the study. The window end is derived from the landed files."""

    study_start: dt.date = dt.date(2023, 1, 1)
    toll_start: dt.datetime = dt.datetime(2025, 1, 5, 0, 0, 0)
    placebo_start: dt.date = dt.date(2024, 1, 5)
    baseline_before_year: int = 2025
    local_time_zone: str = "America/New_York"
    valid_zone_min: int = 1
    valid_zone_max: int = 263
    raw_zone_max: int = 265
    crz_threshold: float = 0.5
    fraction_decimals: int = 9
    low_partition_rows: int = 1_000_000
    preview_rows: int = 10
    trip_file_prefix: str = "yellow_tripdata_"
    fill_values: dict[str, object] = field(default_factory=lambda: dict(FILL_VALUES))
    known_zone_flags: dict[str, bool] = field(default_factory=lambda: dict(KNOWN_ZONE_FLAGS))
    airport_zones: tuple[str, ...] = AIRPORT_ZONES
    outer_pivot_boroughs: tuple[str, ...] = ("Bronx", "Brooklyn")

    @property
    def trip_file_regex(self) -> str:
        """Exact name of a monthly trip file; groups are year and month."""
        prefix = self.trip_file_prefix.replace(".", r"\.")
        return "^" + prefix + r"([0-9]{4})-(0[1-9]|1[0-2])\.parquet$"


DEFAULT_PARAMS = StudyParams()


@dataclass(frozen=True)
class StudyWindow:
    """Half-open pickup window ``[start, end_exclusive)`` and the files inside it."""

    start: dt.date
    last_month: dt.date
    file_names: tuple[str, ...]

    @property
    def end_exclusive(self) -> dt.date:
        y, m = self.last_month.year, self.last_month.month
        return dt.date(y + (m == 12), 1 if m == 12 else m + 1, 1)

    @property
    def end_inclusive(self) -> dt.date:
        return self.end_exclusive - dt.timedelta(days=1)

    @property
    def months(self) -> int:
        return (self.last_month.year - self.start.year) * 12 + self.last_month.month - self.start.month + 1
