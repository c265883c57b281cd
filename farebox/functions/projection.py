"""Map projections as column expressions.

The Lambert conformal conic with two standard parallels on an ellipsoid,
following Snyder, *Map Projections: A Working Manual* (USGS PP 1395, 1987),
equations 15-9, 15-7, 14-15, 15-1, 15-2 and 15-5. Every step is a built-in
expression, so projecting vertices stays inside whole-stage code generation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LambertConic:
    """Parameters of a two-parallel Lambert conformal conic in feet."""

    lat_1: float
    lat_2: float
    lat_0: float
    lon_0: float
    false_easting_ft: float
    false_northing_ft: float
    foot_m: float
    ellipsoid_a_m: float
    ellipsoid_inv_flattening: float

    @classmethod
    def from_row(cls, crs: dict) -> "LambertConic":
        projection = crs.get("projection")
        if projection not in (None, "lcc"):
            raise ValueError(f"unsupported projection {projection!r}; only 'lcc' is implemented")
        return cls(**{name: float(crs[name]) for name in cls.__dataclass_fields__})

    @property
    def eccentricity(self) -> float:
        f = 1.0 / self.ellipsoid_inv_flattening
        return math.sqrt(2 * f - f * f)

    def _m(self, lat_deg: float) -> float:
        phi = math.radians(lat_deg)
        e = self.eccentricity
        return math.cos(phi) / math.sqrt(1 - (e * math.sin(phi)) ** 2)

    def _t(self, lat_deg: float) -> float:
        phi = math.radians(lat_deg)
        e = self.eccentricity
        es = e * math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - es) / (1 + es)) ** (e / 2)

    @property
    def cone(self) -> tuple[float, float, float]:
        """Cone constant n, scale F and radius rho_0 (metres) at the origin latitude."""
        m1, m2 = self._m(self.lat_1), self._m(self.lat_2)
        t1, t2, t0 = self._t(self.lat_1), self._t(self.lat_2), self._t(self.lat_0)
        if abs(self.lat_1 - self.lat_2) < 1e-12:
            n = math.sin(math.radians(self.lat_1))
        else:
            n = (math.log(m1) - math.log(m2)) / (math.log(t1) - math.log(t2))
        big_f = m1 / (n * t1 ** n)
        rho0 = self.ellipsoid_a_m * big_f * t0 ** n
        return n, big_f, rho0

    def project_python(self, lon: float, lat: float) -> tuple[float, float]:
        """The same formulas on plain floats, for checks and small inputs."""
        n, big_f, rho0 = self.cone
        rho = self.ellipsoid_a_m * big_f * self._t(lat) ** n
        theta = n * math.radians(lon - self.lon_0)
        x = rho * math.sin(theta)
        y = rho0 - rho * math.cos(theta)
        return (x / self.foot_m + self.false_easting_ft, y / self.foot_m + self.false_northing_ft)

    def project(self, lon: Column, lat: Column) -> tuple[Column, Column]:
        """Projected (x, y) in feet for longitude and latitude columns in degrees."""
        n, big_f, rho0 = self.cone
        e = self.eccentricity
        phi = F.radians(lat)
        es = F.lit(e) * F.sin(phi)
        t = F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow((F.lit(1.0) - es) / (F.lit(1.0) + es), F.lit(e / 2))
        rho = F.lit(self.ellipsoid_a_m * big_f) * F.pow(t, F.lit(n))
        theta = F.lit(n) * F.radians(lon - F.lit(self.lon_0))
        x = rho * F.sin(theta) / F.lit(self.foot_m) + F.lit(self.false_easting_ft)
        y = (F.lit(rho0) - rho * F.cos(theta)) / F.lit(self.foot_m) + F.lit(self.false_northing_ft)
        return x, y
