"""Importance resampling: drawing the documents that look most like a target collection.

Words are hashed into buckets, and how much more often a bucket occurs in the
target than in the corpus is its gain. One array of gains scores every document.
With a Gumbel draw added, the highest scores are a sample without replacement,
in proportion to importance.

The corpus is never sorted to find them. Random rows serve as pivots: counting
the scores before, at and after each of them narrows the range in which the
last drawn document lies, until one pivot is that document. Only the drawn ones
are then sorted and ranked.

Only A to Z are lower-cased; words are runs of ASCII letters, digits and all other
characters beyond ASCII. Null or empty texts have no words and a weight of 0. Ties
go to the smaller id, a null id comes last. Repeated rows draw alike and each
count. An empty corpus gives an empty result, an empty target gives every bucket
the gain that its rarity in the corpus deserves.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from farebox.llm.batches import TEXTS_AT_ONCE, map_texts
from farebox.llm.corpus import read_table, whole_text
from farebox.session import shared_dir

BUCKETS = 10_000
#: Longest run of words that makes a feature.
RUN = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
#: Random rows that split the remaining range in each round of the selection.
PIVOTS = 31
#: What ends a word: every ASCII character except letters and digits.
BLANKED = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256))


class Buckets(dict):
    """Bucket of each word, computed when first asked for; forgets all before it gets large."""

    def __init__(self, buckets: int, most: int = 200_000):
        super().__init__()
        self.buckets, self.most = buckets, most

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        bucket = zlib.crc32(feature) % self.buckets
        if len(feature) < 64:
            self[feature] = bucket
        return bucket


def text_words(text: str) -> list[bytes]:
    """The words of a text in UTF-8."""
    return text.encode().lower().translate(BLANKED).split(b" ")


def feature_buckets(text: str, known: Buckets, run: int = RUN) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of 1 to ``run`` consecutive words."""
    words = [word for word in text_words(text) if word]
    found = [known[word] for word in words]
    for size in range(2, run + 1):
        found += [known[b" ".join(words[at : at + size])] for at in range(len(words) - size + 1)]
    return len(words), np.array(found, "i8")


def bucket_counts(texts: DataFrame, name: str, buckets: int = BUCKETS, run: int = RUN) -> DataFrame:
    """``bucket`` and how many features of the column ``text`` fall into it, as ``name``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = Buckets(buckets), np.zeros(buckets, "i8")
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                for text in batch.column(0).slice(at, TEXTS_AT_ONCE).to_pylist():
                    total += np.bincount(feature_buckets(text, known, run)[1], minlength=buckets)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], names=["bucket", name])

    parts = texts.select(whole_text(texts["text"]).alias("text")).mapInArrow(count, f"bucket bigint, {name} bigint")
    return parts.groupBy("bucket").agg(F.sum(name).alias(name))


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS, run: int = RUN) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the corpus, each smoothed by one."""
    counts = bucket_counts(docs, "own", buckets, run).join(bucket_counts(target, "wanted", buckets, run), "bucket", "full")
    own, wanted = np.zeros(buckets), np.zeros(buckets)
    for row in counts.collect():  # one row for each bucket at most
        own[row["bucket"]], wanted[row["bucket"]] = row["own"] or 0, row["wanted"] or 0
    ratio = (wanted + 1) * (own.sum() + buckets) / ((own + 1) * (wanted.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype("i8")


def scored_documents(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS, run: int = RUN, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every row."""
    gains = bucket_gains(docs, target, buckets, run)

    def score():
        known = Buckets(buckets)

        def work(texts: list[str]) -> list[pa.Array]:
            found = [feature_buckets(text, known, run) for text in texts]
            columns = [n for n, _ in found], [len(own) for _, own in found], [int(gains[own].sum()) for _, own in found]
            return [pa.array(column, pa.int64()) for column in columns]

        return work

    weighed = map_texts(docs.select("doc_id", whole_text(docs["text"]).alias("text")), "n_words bigint, n_features bigint, weight bigint", score)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    even = (F.conv(F.substring(draw, 1, 8), 16, 10).cast("double") + 0.5) / float(2**32)
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(even))))


def place_in_order() -> Column:
    """Key whose ascending order is that of the draw: highest score first, ties to the smaller id."""
    return F.struct((-F.col("score")).alias("down"), F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"))


def nth_key(keys: DataFrame, nth: int, pivots: int = PIVOTS) -> Column | None:
    """The ``nth`` smallest value (from 1) of the struct column ``key``, as a literal; None if there is none.

    Every round reads the rows once: it counts those before, at and after some
    random pivots, and goes on between the two pivots around the value sought.
    """
    low = high = None
    before, turn = 0, 0
    while nth > 0:
        inside = keys
        if low is not None:
            inside = inside.filter(F.col("key") > low)
        if high is not None:
            inside = inside.filter(F.col("key") < high)
        drawn = inside.orderBy(F.xxhash64("key", F.lit(turn))).limit(pivots).distinct().orderBy("key").collect()
        if not drawn:
            return None
        values = [literal_key(row["key"], keys) for row in drawn]
        # Twice the number of smaller pivots, and one more on a pivot: odd places hold one value each.
        place = sum((F.when(F.col("key") > v, 2).when(F.col("key") == v, 1).otherwise(0) for v in values), F.lit(0))
        for row in inside.groupBy(place.alias("place")).count().orderBy("place").collect():  # two rows for each pivot at most
            if before + row["count"] >= nth:
                break
            before += row["count"]
        else:
            return None
        at = row["place"]
        if at % 2:
            return values[at // 2]
        low, high = (values[at // 2 - 1] if at else low), (values[at // 2] if at // 2 < len(values) else high)
        turn += 1
    return None


def literal_key(value, keys: DataFrame) -> Column:
    fields = keys.schema["key"].dataType.fields
    return F.struct(*(F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(value, fields)))


def ranked(rows: DataFrame) -> DataFrame:
    """Add ``rank`` (1, 2, 3...) in the order of ``key``, without bringing all rows together.

    Ranges of keys are sorted side by side; each goes on counting where those before it end.
    """
    shared_dir(rows.sparkSession)
    # The number of a row within its range is in the lower 33 bits of its id, the number of the range above them.
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key").withColumn("nth", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("nth", 33)
    ends = sorted((r["part"], r["n"]) for r in ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect())  # one for each range
    ahead = dict(zip([p for p, _ in ends], np.cumsum([0] + [n for _, n in ends]).tolist()))
    starts = F.create_map(*(F.lit(x).cast("long") for pair in ahead.items() for x in pair)) if ahead else F.create_map().cast("map<bigint,bigint>")
    return ordered.withColumn("rank", starts[part] + F.col("nth").bitwiseAND(F.lit((1 << 33) - 1)) + 1).drop("nth")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, **how) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document; ``rank`` is null for those not drawn.

    ``percent`` of the documents with at least ``least_words`` words are drawn.
    """
    shared_dir(docs.sparkSession)
    scored = scored_documents(docs, target, **how).withColumn("key", place_in_order()).checkpoint()
    able = scored.filter(F.col("n_words") >= least_words)
    wanted = percent * able.count() // 100
    last = nth_key(able.select("key"), wanted)
    columns = ["doc_id", "n_features", "weight", "score"]
    none = F.lit(None).cast("long").alias("rank")
    if last is None:
        return scored.select(*columns, none)
    drawn = (F.col("n_words") >= least_words) & (F.col("key") <= last)
    winners = ranked(scored.filter(drawn))  # rows equal to the last one may be more than are wanted
    return scored.filter(~drawn).select(*columns, none).unionByName(winners.select(*columns, F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank")))


def drawn_documents(docs: DataFrame, target: DataFrame, **how) -> DataFrame:
    """The documents that are drawn, with the columns given. Rows that share an id are drawn together."""
    ids = resample(docs, target, **how).filter("rank is not null").select(F.col("doc_id").alias("drawn_id")).distinct()
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["drawn_id"]), "left_semi")


def target_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn for their likeness to the benchmark's texts, with every document's weight and score."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
