"""Token counts of texts, kept in a cache by the digest of their content.

A cache is a Parquet folder of content digest, tokenizer digest and count. Texts
are joined to it by digest; of those it lacks, each distinct one is encoded once
and appended. Digests are taken of normalised content, in which white space that
the tokenizer ignores is collapsed.

Null text counts as empty and has no tokens. Rows with equal or null ids each
get their own count.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from farebox.llm.batches import map_texts
from farebox.llm.corpus import SPACES, read_table, tokenizer_file, whole_text
from farebox.session import fresh_dir, path_exists, shared_dir

TOKENIZER = "word_bpe_49k.json"
#: A document with more tokens does not fit a training sequence.
TOKEN_LIMIT = 2048
#: Share of all rows from which a text counts as common.
COMMON_SHARE = 0.001
#: Words between ASCII white space; a comma or full stop after a last letter counts by itself.
WORDS = re.compile(r"[^\W\d_]+(?=[.,]?(?:[ \t-\r]|\Z))|[^ \t-\r]+")
#: Distinct words whose counts a worker remembers.
WORDS_KEPT = 300_000
#: Unseen words are encoded together, which is several times faster than one by one.
WORDS_A_LINE = 500

_remembered: dict[str, dict[str, int]] = {}


def collapsed(text: Column) -> Column:
    """Content for tokenizers that drop white space: one blank between words, none around them."""
    return F.trim(F.regexp_replace(text, SPACES, " "))


def text_counter(path: str, by_word: bool) -> Callable[[], Callable[[list[str]], list[pa.Array]]]:
    """Counts the tokens of whole texts; ``by_word`` adds up the counts of their words.

    That is exact where no token, special string or normalisation reaches over
    ASCII white space, as with vocabularies of words with word ends.
    """

    def start():
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        known = _remembered.setdefault(path, {})

        def sizes(words: list[str]) -> list[int]:
            """Tokens of each word, encoded as lines of many words: a token belongs to the word in which it starts."""
            found: list[int] = []
            lines = [words[at : at + WORDS_A_LINE] for at in range(0, len(words), WORDS_A_LINE)]
            for line in lines:
                encoded = tokenizer.encode(" ".join(line), add_special_tokens=False)
                ends = np.cumsum([len(word) + 1 for word in line])
                at = np.searchsorted(ends, [start for start, _ in encoded.offsets], "right")
                found += np.bincount(at, minlength=len(line)).tolist()
            return found

        def count(texts: list[str]) -> list[pa.Array]:
            if not by_word:
                return [pa.array([len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], pa.int64())]
            words = [WORDS.findall(text) for text in texts]
            fresh = list({w for text in words for w in text if w not in known})
            if len(known) + len(fresh) > WORDS_KEPT:
                known.clear()
                fresh = list({w for text in words for w in text})
            known.update(zip(fresh, sizes(fresh)))
            return [pa.array([sum(map(known.__getitem__, text)) for text in words], pa.int64())]

        return count

    return start


def count_tokens(docs: DataFrame, cache: str, tokenizer: str, by_word: bool = True) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row; counts that ``cache`` lacks are added to it."""
    spark = docs.sparkSession
    shared_dir(spark)
    version = hashlib.sha256(Path(tokenizer).read_bytes()).hexdigest()
    text = whole_text(docs["text"])
    content = F.unhex(F.sha2(collapsed(text) if by_word else text, 256)).alias("content")
    rows = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), content).checkpoint()

    def stored() -> DataFrame:
        found = spark.read.schema("content binary, tokenizer string, n_tokens long").parquet(cache)
        return found.filter(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    missing = rows.groupBy("content").agg(F.min("doc_id").alias("first_id"))
    if path_exists(spark, cache):
        missing = missing.join(stored().select("content"), "content", "left_anti")
    missing = missing.withColumnRenamed("content", "missed").hint("shuffle_hash")
    # An id is one row, so that a common text does not gather in one task on its way to the encoder.
    texts = docs.select("doc_id", text.alias("text"), content)
    distinct = texts.join(missing, F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("content") == F.col("missed")))
    counted = map_texts(distinct.select("content", "text"), "n_tokens bigint", text_counter(tokenizer, by_word))
    counted.select("content", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)
    return with_counts(rows, stored()).select("doc_id", "n_bytes", "n_tokens")


def with_counts(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``n_tokens`` by ``content``. Rows with a common text get it where they lie, so that they do not gather in one task."""
    mark = F.xxhash64("content").alias("mark")
    common = rows.select(mark).freqItems(["mark"], COMMON_SHARE).select(F.explode("mark_freqItems").alias("mark"))  # 1 / COMMON_SHARE rows at most
    known = counts.withColumn("mark", mark).join(F.broadcast(common), "mark", "left_semi").select(F.col("content").alias("common"), F.col("n_tokens").alias("common_tokens"))
    met = rows.join(F.broadcast(known), F.col("content") == F.col("common"), "left").drop("common")
    here = met.filter("common_tokens is not null").withColumnRenamed("common_tokens", "n_tokens")
    return here.unionByName(met.filter("common_tokens is null").drop("common_tokens").join(counts, "content"))


def document_tokens(spark: SparkSession, data_dir: str, cache: str | None = None) -> DataFrame:
    """Tokens and bytes of every document, and whether it exceeds a training sequence.

    Name a ``cache`` folder to reuse counts between runs; without one, each run
    starts a new cache.
    """
    counts = count_tokens(read_table(spark, data_dir, "documents"), cache or fresh_dir(spark, "token-counts"), tokenizer_file(TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
