"""farebox: Spark jobs for metered taxi-trip records.

The library merges monthly trip files whose schemas drift, cleans and enriches
them, classifies taxi zones by their overlap with a congestion-pricing boundary,
publishes a partitioned Parquet table behind a data-quality gate and answers
demand, revenue, policy and weather questions over it.

Layout:

* ``farebox.sources``   -- reading the landed tables and writing published ones
* ``farebox.operators`` -- DataFrame -> DataFrame building blocks
* ``farebox.functions`` -- column expressions shared by the operators
* ``farebox.plans``     -- whole jobs taking ``(spark, data_dir)``
* ``farebox.streaming`` -- the incremental variant of the batch job
"""

from farebox.settings import StudyParams, DEFAULT_PARAMS

__all__ = ["StudyParams", "DEFAULT_PARAMS"]
