"""The batch job straight from landed files: monthly Parquet trips, a CSV zone lookup and a GeoJSON boundary."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import enrich, spatial
from farebox.plans.publishing import run_batch
from farebox.plans.study import TripStudy
from farebox.session import shared_dir
from farebox.settings import DEFAULT_PARAMS, StudyParams, StudyWindow
from farebox.sources import manifest, polygons
from farebox.sources.zones import read_zone_lookup


class LandedFiles(TripStudy):
    """A study whose inputs are files as they land, found and read anew for each instance.

    ``folder`` is searched with its sub-folders; files that are not monthly trip
    files are ignored. ``zone_shapes`` is the table of zone polygons.
    """

    def __init__(self, spark: SparkSession, folder: str, lookup_path: str, boundary_path: str, zone_shapes: DataFrame,
                 params: StudyParams = DEFAULT_PARAMS):
        super().__init__(spark, folder, params)
        self.folder, self.lookup_path, self.boundary_path, self.shapes = folder, lookup_path, boundary_path, zone_shapes

    @property
    def trip_paths(self) -> list[str]:
        return [self.folder]

    @property
    def dimension_paths(self) -> list[str]:
        return [self.lookup_path, self.boundary_path]

    @cached_property
    def listing(self) -> DataFrame:
        return manifest.listing_from_folder(self.spark, self.folder)

    @cached_property
    def window(self) -> StudyWindow:
        return manifest.resolve_window(self.listing, self.params)

    def eras(self) -> list[DataFrame]:
        """The files of the window, one scan for each distinct schema, with their names as ``source_file``."""
        by_schema: dict[str, list[str]] = {}
        for file in manifest.files_in_window(self.listing, self.window, self.params).collect():  # a few for each month
            by_schema.setdefault(self.spark.read.parquet(file["path"]).schema.json(), []).append(file["path"])
        return [self.spark.read.parquet(*paths).withColumn("source_file", F.col("_metadata.file_name")) for paths in by_schema.values()]

    @cached_property
    def lookup(self) -> DataFrame:
        return enrich.zone_lookup_dimension(read_zone_lookup(self.spark, self.lookup_path))

    @cached_property
    def zone_shapes(self) -> DataFrame:
        return self.shapes

    @cached_property
    def boundary(self) -> DataFrame:
        return polygons.boundary_polygons(polygons.read_geojson_features(self.spark, self.boundary_path))

    @cached_property
    def zone_fractions(self) -> DataFrame:
        shared_dir(self.spark)
        return spatial.zone_overlap_fraction(self.zone_shapes, self.boundary, self.projection).checkpoint()


def process_landing_folder(files: LandedFiles, table_root: str) -> DataFrame:
    """Load, clean, enrich, check and publish the landed trips under ``table_root``; the table as read back."""
    return run_batch(files, table_root)[0]
