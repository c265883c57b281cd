"""Turning a raw corpus into token statistics of a training mix, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that it
keeps; the last returns the encoding of each. Results are written as Parquet
before the next stage reads them, so that a lost executor costs one stage at most.

Null and empty texts are ordinary documents without words; of all of them, one
stays as their copies go. A mix takes as many words as it should without them, so
it may leave them out. Without labels no document counts as toxic, and an empty
table gives an empty result. Further columns are carried through all stages but
the last, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.llm.corpus import read_table, tokenizer_file
from farebox.llm.exact_dedup import drop_copies
from farebox.llm.mixing import mix_sources
from farebox.llm.near_dedup import drop_near_copies
from farebox.llm.pieces import MODEL, digest_documents
from farebox.llm.toxicity import drop_toxic
from farebox.session import fresh_dir


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_toxic(docs, read_table(spark, data_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mix_sources(docs)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return digest_documents(docs, tokenizer_file(MODEL))


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("source mix", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs, folder = read_table(spark, data_dir, "documents"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
