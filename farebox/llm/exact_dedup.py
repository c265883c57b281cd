"""Exact duplicates: texts that are equal once white space is removed.

A Misra-Gries pass finds the digests that may hold more than a given share of
all rows. Their winners are counted exactly, broadcast, and settle those groups
where the rows lie. Only the other rows, in groups of bounded share, are
shuffled by digest.

Of equal texts the longest original stays (in code points), then the smallest
id; a null id comes last. Of rows equal in both, one stays. Null text counts as
empty, and all empty texts form one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from farebox.llm.corpus import SPACES, read_table, whole_text
from farebox.session import shared_dir

#: Digests above this share of the rows are settled without a shuffle; at most 1 / share of them are broadcast.
HEAVY_SHARE = 0.001


def keyed_rows(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", payload: bool = False) -> DataFrame:
    """One row per document: ``digest``, its rank ``place`` within a group, and the whole row as ``doc`` if asked for."""
    content = whole_text(docs[text])
    place = F.struct((-F.char_length(content)).alias("size"), docs[doc_id].isNull().alias("no_id"), docs[doc_id].alias("id"))
    columns = [F.sha2(F.regexp_replace(content, SPACES, ""), 256).alias("digest"), place.alias("place")]
    return docs.select(*columns, *([F.struct(*[docs[c] for c in docs.columns]).alias("doc")] if payload else []))


def frequent_groups(keyed: DataFrame, heavy_share: float = HEAVY_SHARE) -> DataFrame:
    """Exact size and winner of every digest that the Misra-Gries pass names; at most 1 / heavy_share rows."""
    named = keyed.freqItems(["digest"], heavy_share).select(F.explode("digest_freqItems").alias("digest"))
    return (
        keyed.join(F.broadcast(named), "digest")
        .groupBy("digest")
        .agg(F.min("place").alias("winner"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )


def mark_copies(keyed: DataFrame, heavy_share: float = HEAVY_SHARE) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to the keyed rows. Reads its input several times."""
    met = keyed.join(F.broadcast(frequent_groups(keyed, heavy_share)), "digest", "left")
    beaten = F.coalesce(F.col("place") > F.col("winner"), F.lit(False))
    settled = met.filter(beaten).select(
        *keyed.columns, F.col("winner.id").alias("keep_id"), F.col("copies").alias("group_size"), F.lit(False).alias("kept")
    )
    group = Window.partitionBy("digest")
    ranked = met.filter(~beaten).select(
        *keyed.columns,
        F.min("place").over(group)["id"].alias("keep_id"),
        F.coalesce("copies", F.count("*").over(group)).alias("group_size"),
        (F.row_number().over(group.orderBy("place")) == 1).alias("kept"),
    )
    return settled.unionByName(ranked)


def drop_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", heavy_share: float = HEAVY_SHARE) -> DataFrame:
    """The documents that stay, with exactly the columns given."""
    keyed = keyed_rows(docs, text, doc_id, payload=True)
    groups = frequent_groups(keyed.select("digest", "place"), heavy_share)
    left = keyed.join(F.broadcast(groups), "digest", "left").filter(F.coalesce(F.col("place") <= F.col("winner"), F.lit(True)))
    first = F.row_number().over(Window.partitionBy("digest").orderBy("place"))
    return left.select("doc", first.alias("nth")).filter("nth = 1").select("doc.*")


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of exact copies and whether it stays.

    The text is read and digested once; the digests are kept under the shared
    checkpoint folder while the groups are settled.
    """
    shared_dir(spark)
    keyed = keyed_rows(read_table(spark, data_dir, "documents")).checkpoint()
    return mark_copies(keyed).select(
        F.col("place.id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )
