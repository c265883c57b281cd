"""Preparing text corpora for language-model training.

Each module holds one operator that takes DataFrames, and one job
``(spark, data_dir) -> DataFrame`` that applies it to a whole table of the data
folder. Nothing outside this package imports it.
"""
