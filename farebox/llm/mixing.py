"""Mixing sources to target weights by weighted sampling without replacement.

Sources share a word budget by weight; no target exceeds ``max_epochs`` times
its source. Every source first contributes complete epochs. What remains of its
target is filled by Efraimidis-Spirakis sampling: each document draws an
exponential key divided by its quality weight, and documents are taken in key
order until their words reach the remainder.

The order is never sorted as a whole. Keys fall into narrow bands, the words of
each band are summed, and only the band in which a source's budget ends is
sorted, so that a source with most of the rows needs no task of its own.

Null text has no words; null is a source of its own, last in order. Keys are
hashes of id, text and seed, so that reruns agree; equal rows share their fate.
Words taken miss the target by at most half of one document (and its repeats).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from farebox.llm.corpus import WORD, read_table, whole_text
from farebox.session import shared_dir

#: Weights of the sources in order of their names, repeating.
SOURCE_WEIGHTS = (3, 1, 2)
#: Words to take, as a share of all words.
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
#: Figures of up to so many sources are sent to the documents; those of more are joined by a shuffle.
SOURCES_SENT = 100_000
#: Bands per factor e of the key; the fullest holds about 0.4 % of a source.
BANDS = 100


def letter_share(text: Column) -> Column:
    """Quality weight of a text: the share of letters in it, from 0.05 to 1."""
    letters = F.char_length(F.regexp_replace(text, r"[^\p{L}]+", ""))
    return F.greatest(F.lit(0.05), letters / F.greatest(F.char_length(text), F.lit(1)))


def sampling_rows(docs: DataFrame, quality: Column | None = None, seed: int = 7, payload: bool = False) -> DataFrame:
    """``id``, ``src``, ``size`` in words, sampling ``order`` and ``band`` of each document; the row as ``doc`` if asked for."""
    text = whole_text(docs["text"])
    draw = F.shiftrightunsigned(F.xxhash64(docs["doc_id"], text, F.lit(seed)), 12)
    key = -F.log((draw + 0.5) / math.pow(2, 52)) / (letter_share(text) if quality is None else quality)
    rows = docs.select(
        docs["doc_id"].alias("id"), docs["source"].alias("src"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"), key.alias("key"),
        *([F.struct(*[docs[c] for c in docs.columns]).alias("doc")] if payload else []),
    )
    return rows.withColumns({"order": F.struct("key", "id"), "band": F.floor(F.log("key") * BANDS)}).drop("key")


def source_targets(sizes: DataFrame, weights=SOURCE_WEIGHTS, budget_share: float = BUDGET_SHARE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to one row per source (``src``, ``source_size``).

    Sources fill at one rate per weight until they reach their limit. A source
    is full if filling all to the rate at which it gets full stays within budget.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("src").isNull(), "src")
    by_rate = Window.orderBy("full_at")
    nth = (F.row_number().over(by_name) - 1) % len(weights)
    rated = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (nth + 1).cast("int")).cast("double")).withColumns(
        {"most": F.col("source_size") * float(max_epochs), "full_at": F.col("source_size") * float(max_epochs) / F.col("weight"),
         "budget": F.sum("source_size").over(everything) * float(budget_share)}
    )
    used = F.sum("most").over(by_rate) + F.col("full_at") * (F.sum("weight").over(everything) - F.sum("weight").over(by_rate))
    full = rated.withColumn("full", used <= F.col("budget"))
    spent = F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    rate = (F.col("budget") - spent) / F.when(open_weight > 0, open_weight)
    return full.select("src", "source_size", F.when(F.col("full"), F.col("most")).otherwise(F.least(F.col("most"), rate * F.col("weight"))).alias("target"))


def sent_if_small(sources: DataFrame) -> DataFrame:
    """Mark a kept table with one row per source for broadcast, so that documents need not gather by source."""
    return F.broadcast(sources) if sources.limit(SOURCES_SENT + 1).count() <= SOURCES_SENT else sources


def source_cuts(rows: DataFrame, **how) -> DataFrame:
    """One row per source: its target, complete ``epochs`` and where in key order its fraction ends.

    Documents below ``cut_band``, and those in it up to ``cut``, are taken once more.
    """
    bands = rows.groupBy("src", "band").agg(F.sum("size").alias("words"))
    targets = source_targets(bands.groupBy("src").agg(F.sum("words").alias("source_size")), **how)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    upto = F.sum("words").over(Window.partitionBy("src").orderBy("band"))
    same = plan["src"].eqNullSafe(F.col("b_src"))
    ends = (
        bands.select(F.col("src").alias("b_src"), "band", (upto - F.col("words")).alias("before"), upto.alias("upto"))
        .join(plan.select("src", "rest"), same)
        .filter((F.col("before") < F.col("rest")) & (F.col("upto") >= F.col("rest")))
        .groupBy("src").agg(F.min(F.struct("band", "before", "rest")).alias("end"))
        .select(F.col("src").alias("e_src"), F.col("end.band").alias("end_band"), "end.before", "end.rest").checkpoint()
    )
    last = rows.join(sent_if_small(ends), rows["src"].eqNullSafe(ends["e_src"]) & (rows["band"] == ends["end_band"]))
    sum_to = F.sum("size").over(Window.partitionBy("e_src").orderBy("order"))
    cuts = (
        last.select("e_src", F.col("end_band").alias("cut_band"), "order", (F.col("before") + sum_to - F.col("size") / 2 <= F.col("rest")).alias("taken"))
        .groupBy("e_src").agg(F.max("cut_band").alias("cut_band"), F.max(F.when(F.col("taken"), F.col("order"))).alias("cut"))
    )
    return plan.join(cuts, plan["src"].eqNullSafe(cuts["e_src"]), "left").drop("rest", "e_src").withColumnRenamed("src", "p_src").checkpoint()


def with_repeats(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add each document's number of ``repeats`` in the mix and its source's figures."""
    drawn = (F.col("band") < F.col("cut_band")) | ((F.col("band") == F.col("cut_band")) & (F.col("order") <= F.col("cut")))
    return rows.join(sent_if_small(cuts), rows["src"].eqNullSafe(cuts["p_src"])).withColumn(
        "repeats", F.col("epochs") + F.when(F.coalesce(drawn, F.lit(False)), 1).otherwise(0)
    )


def mix_sources(docs: DataFrame, quality: Column | None = None, seed: int = 7, **how) -> DataFrame:
    """The mixed corpus: the given columns, each document as often as the mix takes it."""
    shared_dir(docs.sparkSession)
    cuts = source_cuts(sampling_rows(docs, quality, seed).checkpoint(), **how)
    mixed = with_repeats(sampling_rows(docs, quality, seed, payload=True), cuts).filter("repeats > 0")
    return mixed.select("doc", F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int"))).alias("nth")).select("doc.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    shared_dir(spark)
    rows = sampling_rows(read_table(spark, data_dir, "documents")).checkpoint()
    return with_repeats(rows, source_cuts(rows)).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("repeats")).cast("long").alias("taken"),
        F.col("src").alias("source"),
    )
