"""Removing passages that occur more than once, byte for byte.

Every byte goes that is covered by a string of ``length`` bytes that also starts
elsewhere in the corpus. Sorting all suffixes of a corpus is out of reach, and
needless: most positions can be excluded by short samples.

1. *Samples.* Of every ``length`` bytes in a row, the 32-byte gram with the least
   hash is their sample. Equal strings have equal samples, so a string whose
   sample is seen only once is itself unique.
2. *Order.* The other strings meet by sample, and their shards are
   merged as Burrows-Wheeler transforms are: all start in one order without any
   context, and each round distributes them stably by the byte before, which
   sorts them by one more byte of context. After ``length`` rounds equal strings
   are neighbours, and every further round gives the order one position to the
   left, without sorting anything again.
3. *Intervals.* A rolling hash of the first ``length`` bytes tells whether
   neighbours share them, which is a repeated interval.

A task orders all strings of a sample in memory. Where a sample occurs too often
for that, its strings are counted by their hashes instead, which takes more
rows, but no task has to hold them together.

Texts are known by a digest of their content, which is the same however often and
in whatever order the input is read. Equal texts are therefore sampled and cut
once; all of them go, as each of their strings starts elsewhere too.

Null text counts as empty. Every row is a text of its own, also where ids repeat
or are null, so repeated rows lose their repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from farebox.llm.batches import map_texts
from farebox.llm.corpus import read_table, whole_text
from farebox.session import shared_dir

LENGTH = 400
GRAM = 32
#: Strings whose order is refined together. Samples that occur more often are counted instead.
TOGETHER = 16_384
#: Stands for bytes outside a string; it does not occur in UTF-8.
OUTSIDE = 0xFF
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` bytes from every position."""
    hashes, factor, size = data.astype("u8") + np.uint64(1), FACTOR, 1
    with np.errstate(over="ignore"):
        while size < GRAM:
            hashes = hashes[:-size] * factor + hashes[size:]
            factor, size = factor * factor, size * 2
        hashes ^= hashes >> np.uint64(29)
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32))


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from every position."""
    hashes, size = gram_hashes(data), GRAM
    with np.errstate(over="ignore"):
        while size < length:
            step = min(size, length - size)
            hashes = hashes[:-step] * FACTOR + hashes[step:]
            hashes ^= hashes >> np.uint64(31)
            size += step
    return hashes


def sliding(values: np.ndarray, width: int, least: np.ufunc, filler: int) -> np.ndarray:
    """Minimum or maximum of every ``width`` values in a row."""
    blocks = np.append(values, np.full(-len(values) % width, filler, values.dtype)).reshape(-1, width)
    ahead = least.accumulate(blocks, axis=1).ravel()
    behind = least.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return least(behind[:n], ahead[width - 1 : width - 1 + n])


def samples(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the grams that are the least in some ``length`` bytes."""
    if len(data) < length:
        return np.empty(0, "i8"), np.empty(0, "u8")
    width = length - GRAM + 1
    hashes = gram_hashes(data)
    least = sliding(hashes, width, np.minimum, 2**64 - 1)
    edge = np.zeros(width - 1, "u8")
    at = np.flatnonzero(sliding(np.concatenate([edge, least, edge]), width, np.maximum, 0) == hashes)
    return at, hashes[at]


def first_starts(at: np.ndarray, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last start of the strings in which each sample is the (leftmost) least."""
    reach = length - GRAM
    low, high = at - reach, at.copy()
    for step in range(1, len(at)):
        near = at[step:] - at[:-step] <= reach
        if not near.any():
            break
        before, after = hashes[:-step], hashes[step:]
        low[step:] = np.where(near & (before <= after), np.maximum(low[step:], at[:-step] + 1), low[step:])
        high[:-step] = np.where(near & (after < before), np.minimum(high[:-step], at[step:] - reach - 1), high[:-step])
    return low, high


def repeated_starts(strings: list[bytes], heads: np.ndarray, length: int) -> np.ndarray:
    """Which ``length``-byte strings also start elsewhere, by string and bytes before its sample.

    The sample of a string stands ``heads`` bytes after its start.
    """
    before = int(heads.max())
    board = np.full((before + length, len(strings)), OUTSIDE, "u1")
    for i, (text, head) in enumerate(zip(strings, heads)):
        part = np.frombuffer(text, "u1")[: length + head]
        board[before - head : before - head + len(part), i] = part
    order = np.arange(len(strings))
    prefix = np.zeros(len(strings), "u8")
    found = np.zeros((before + 1, len(strings)), bool)
    with np.errstate(over="ignore"):
        last = np.uint64(pow(int(FACTOR), length, 2**64))
        for at in range(before + length - 1, -1, -1):
            order = order[np.argsort(board[at][order], kind="stable")]
            prefix = prefix * FACTOR + board[at] + np.uint64(1)
            if at + length < len(board):
                prefix -= last * (board[at + length] + np.uint64(1))
            if at <= before:
                same = prefix[order[1:]] == prefix[order[:-1]]
                found[before - at, order[1:][same]] = True
                found[before - at, order[:-1][same]] = True
    return found


def text_samples(docs: DataFrame, length: int) -> DataFrame:
    """Every text of ``length`` bytes or more, once: its ``row`` key, ``size`` and number of ``copies``, the samples'
    positions ``at`` and hashes ``gram``, and the distinct hashes ``own`` with their ``times``."""

    def sample():
        def work(texts: list[str]) -> list[pa.Array]:
            coded = [text.encode() for text in texts]
            found = [samples(np.frombuffer(data, "u1"), length) for data in coded]
            distinct = [np.unique(grams.view("i8"), return_counts=True) for _, grams in found]
            longs = pa.list_(pa.int64())
            return [
                pa.array([at.astype("i4") for at, _ in found], pa.list_(pa.int32())), pa.array([grams.view("i8") for _, grams in found], longs),
                pa.array([grams for grams, _ in distinct], longs), pa.array([n for _, n in distinct], longs), pa.array([len(data) for data in coded], pa.int32()),
            ]

        return work

    found = map_texts(docs, "at array<int>, gram array<bigint>, own array<bigint>, times array<bigint>, size int", sample).filter("size(at) > 0")
    return one_of_each(found, F.count("*").alias("copies"))


def one_of_each(rows: DataFrame, *more: Column) -> DataFrame:
    """One row for each ``row`` key, whose other columns depend on it alone. Repeats go before the shuffle."""
    return rows.groupBy("row").agg(*(F.first(c).alias(c) for c in rows.columns if c != "row"), *more)


def sampled_strings(docs: DataFrame, sampled: DataFrame, common: DataFrame, length: int) -> DataFrame:
    """Runs of overlapping strings with a sample in ``common``: ``gram``, ``head``, ``last``, ``bytes``, where they were ``seen``, and ``many``.

    Places of equal runs that leave no gap between them are one, from ``at`` to
    ``until``. ``common`` says by ``many`` which samples are too frequent to be ordered.
    """
    often = F.collect_list(F.when(F.col("many"), F.col("gram"))).alias("often")
    known = each_sample(sampled).join(common, "gram").groupBy("row").agg(F.collect_list("gram").alias("again"), often)
    marked = sampled.join(known, "row").withColumnRenamed("row", "at_row").hint("shuffle_hash")
    texts = one_of_each(docs).join(marked, F.col("row") == F.col("at_row")).select("row", "text", "at", "again", "often", "gram")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            met: dict[tuple, list] = {}
            for i in range(batch.num_rows):
                row, data = batch.column("row")[i].as_py(), batch.column("text")[i].as_py().encode()
                at, again, often, gram = (batch.column(c)[i].values.to_numpy() for c in ("at", "again", "often", "gram"))
                many = np.isin(gram, often)
                low, high = first_starts(at, gram.view("u8"), length)
                low, high = np.maximum(low, 0), np.minimum(high, len(data) - length)
                for j in np.flatnonzero((low <= high) & np.isin(gram, again)):
                    key = int(gram[j]), int(at[j] - low[j]), int(at[j] - high[j]), data[low[j] : high[j] + length], bool(many[j])
                    places = met.setdefault(key, [])
                    if places and places[-1]["row"] == row and at[j] - places[-1]["until"] <= length:
                        places[-1]["until"] = int(at[j])
                    else:
                        places.append({"row": row, "at": int(at[j]), "until": int(at[j])})
            columns = [list(x) for x in zip(*met)] or [[], [], [], [], []]
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.bool_()]
            seen = pa.array(list(met.values()), pa.list_(pa.struct({"row": pa.binary(), "at": pa.int32(), "until": pa.int32()})))
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns, kinds), seen], names=["gram", "head", "last", "bytes", "many", "seen"])

    return texts.mapInArrow(cut, "gram bigint, head int, last int, bytes binary, many boolean, seen array<struct<row:binary,at:int,until:int>>")


def each_sample(sampled: DataFrame) -> DataFrame:
    """One row for each text and sample, so that a text that repeats itself does not make its sample a hot key."""
    return sampled.select("row", F.inline(F.arrays_zip(F.col("own").alias("gram"), "times")))


def ordered_spans(strings: DataFrame, length: int) -> DataFrame:
    """``row``, ``start`` and ``end`` of repeated bytes, by ordering the strings of each sample in memory."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def settle(table: pa.Table) -> pa.RecordBatch:
            heads, lasts = table["head"].to_numpy(), table["last"].to_numpy()
            seen = table["seen"].to_pylist()
            found = repeated_starts(table["bytes"].to_pylist(), heads, length)
            rows, starts, ends = [], [], []
            for i in range(len(heads)):
                back = np.arange(lasts[i], heads[i] + 1)
                hit = back if len(seen[i]) > 1 or seen[i][0]["until"] > seen[i][0]["at"] else back[found[lasts[i] : heads[i] + 1, i]]
                for run in np.split(hit, np.flatnonzero(np.diff(hit) > 1) + 1) if len(hit) else []:
                    for x in seen[i]:
                        rows.append(x["row"])
                        starts.append(x["at"] - int(run[-1]))
                        ends.append(x["until"] - int(run[0]) + length)
            return pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())], names=["row", "start", "end"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= TOGETHER:
                table = pa.Table.from_batches(held)
                gram = table["gram"].to_numpy()
                whole = int(np.searchsorted(gram, gram[-1]))  # the last sample may go on in the next batch
                if whole:
                    yield settle(table.slice(0, whole))
                    held = table.slice(whole).to_batches()
        if held and sum(b.num_rows for b in held):
            yield settle(pa.Table.from_batches(held))

    return strings.repartition("gram").sortWithinPartitions("gram").mapInArrow(mark, "row binary, start int, end int")


def counted_spans(strings: DataFrame, length: int) -> DataFrame:
    """The same as ``ordered_spans``, by counting the strings of each sample, however many there are."""
    strings = strings.withColumn("run", F.xxhash64("head", "last", "bytes"))
    often = F.size("seen") > 1
    times = F.sum(F.when(often | (F.col("seen")[0]["until"] > F.col("seen")[0]["at"]), 2).otherwise(1))
    runs = strings.groupBy("gram", "run", "head", "last", "bytes").agg(times.alias("times"))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                hashes = [string_hashes(np.frombuffer(text, "u1"), length).view("i8") for text in batch.column("bytes").to_pylist()]
                of = np.repeat(np.arange(batch.num_rows), [len(x) for x in hashes])
                back = np.concatenate([head - np.arange(len(x)) for head, x in zip(batch.column("head").to_numpy(), hashes)])
                own = [batch.column(c).take(pa.array(of)) for c in ("gram", "run", "times")]
                yield pa.RecordBatch.from_arrays([*own, pa.array(back, pa.int32()), pa.array(np.concatenate(hashes))], names=["gram", "run", "times", "back", "string"])

    each = runs.mapInArrow(spread, "gram bigint, run bigint, times bigint, back int, string bigint")
    key = ["gram", "back", "string"]
    repeated = each.groupBy(*key).agg(F.sum("times").alias("n")).filter("n > 1").select(*key)
    hits = each.select("run", *key).join(repeated, key).groupBy("gram", "run").agg(F.array_sort(F.collect_list("back")).alias("hits"))
    # Neighbouring strings that are all repeated make one span, from one without a predecessor to one without a successor.
    firsts = F.array_except("hits", F.transform("hits", lambda x: x + 1))
    lasts = F.array_except("hits", F.transform("hits", lambda x: x - 1))
    found = hits.select("gram", "run", F.arrays_zip(firsts.alias("low"), lasts.alias("high")).alias("parts"))
    places = strings.select("gram", "run", "seen").join(found, ["gram", "run"]).select("parts", F.inline("seen"))
    return places.select("row", "at", "until", F.inline("parts")).select("row", F.expr("at - high").alias("start"), F.expr(f"until - low + {length}").alias("end"))


def repeated_spans(docs: DataFrame, length: int = LENGTH, together: int = TOGETHER) -> DataFrame:
    """``row`` and ``spans`` (unsorted, overlapping) of repeated bytes in ``docs`` (``row``, a binary key of the text, and ``text``)."""
    shared_dir(docs.sparkSession)
    sampled = text_samples(docs, length).checkpoint()
    common = each_sample(sampled).groupBy("gram").agg(F.sum("times").alias("n")).filter("n > 1").select("gram", (F.col("n") > together).alias("many")).checkpoint()
    strings = sampled_strings(docs, sampled, common, length)
    spans = ordered_spans(strings.filter("not many"), length)
    if not common.filter("many").isEmpty():
        spans = spans.unionByName(counted_spans(strings.filter("many"), length))
    copied = sampled.filter("copies > 1").select("row", F.lit(0).alias("start"), F.col("size").alias("end"))
    return spans.unionByName(copied).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def covered(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merged spans, in order."""
    order = np.argsort(starts)
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.append(True, starts[1:] > reach[:-1])) if len(starts) else np.empty(0, "i8")
    return starts[new], reach[np.append(new[1:] - 1, len(reach) - 1)] if len(starts) else ends


def remove_repeats(docs: DataFrame, length: int = LENGTH, together: int = TOGETHER) -> DataFrame:
    """``doc_id``, ``kept`` (the bytes that stay), ``n_bytes``, ``n_removed`` and ``n_spans`` of every row."""
    text = whole_text(docs["text"])
    rows = docs.select(F.unhex(F.md5(text.cast("binary"))).alias("row"), "doc_id", text.alias("text"))
    spans = repeated_spans(rows.select("row", "text"), length, together).withColumnRenamed("row", "in_row").hint("shuffle_hash")
    met = rows.join(spans, rows["row"] == spans["in_row"], "left").select("doc_id", "text", F.col("spans.start").alias("start"), F.col("spans.end").alias("end"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, figures = [], []
            for i in range(batch.num_rows):
                data = batch.column("text")[i].as_py().encode()
                start, end = (batch.column(c)[i] for c in ("start", "end"))
                starts, ends = covered(start.values.to_numpy(), end.values.to_numpy()) if start.is_valid else (np.empty(0, "i8"),) * 2
                kept.append(b"".join(data[a:b] for a, b in zip(np.append(0, ends), np.append(starts, len(data)))))
                figures.append((len(data), len(data) - len(kept[-1]), len(starts)))
            columns = [pa.array([f[k] for f in figures], pa.int64()) for k in range(3)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, pa.binary()), *columns], names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return met.mapInArrow(remove, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is repeated elsewhere, and a digest of what stays."""
    kept = remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
