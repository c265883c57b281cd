"""Choosing labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: the CRC-32 of its id as text, modulo the number of folds. A null id is in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0)).cast("int")


def training_sample(rows: DataFrame, labels: DataFrame, label: str, learn: Column, most: int) -> DataFrame:
    """At most ``most`` rows that have a label and lie in the folds to learn from, with the label as ``y``.

    Ids are chosen in the order of their hash, so that reruns agree; only then
    are the rows fetched. Where ids repeat, so do their rows.
    """
    known = labels.filter(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("double").alias("y"))
    ids = rows.filter(learn).select("doc_id").distinct().join(known, "doc_id")
    chosen = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return rows.join(F.broadcast(chosen), "doc_id")
