"""Removing lines that many documents share, such as licence headers, menus and notices.

Every line is known by a digest of its text without outer white space and in lower
case (only A to Z). Lines of at least ``least_length`` characters that occur in at
least ``least_docs`` documents stay in one of them only: the one with the greatest id.

Lines are ordered by digest, then by document and position, over ranges of all
three, so that even a line found everywhere is spread over many tasks. Each task
streams through its range and lets the first document of every line pass. Only the
lines at the ends of a range may go on in another one; they are two for each range
and are counted beforehand.

The result says by one compressed bitmap for each document which lines stay;
texts are not shuffled to find it.

Null or empty text is one empty line. Rows that share an id count as one document
here, and null is an id smaller than all others. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from farebox.llm.batches import TEXTS_AT_ONCE, map_texts
from farebox.llm.corpus import read_table, whole_text
from farebox.session import shared_dir

LEAST_LENGTH = 20
LEAST_DOCS = 3
EDGES = " \t\n\v\f\r"
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def line_places(text: str, least_length: int = LEAST_LENGTH) -> dict[bytes, list[int]]:
    """Positions of every distinct line that is long enough, by the line's digest."""
    found: dict[bytes, list[int]] = {}
    for at, line in enumerate(text.split("\n")):
        line = line.strip(EDGES)
        if len(line) >= least_length:
            lower = line.lower() if line.isascii() else line.translate(LOWER)
            found.setdefault(hashlib.blake2b(lower.encode(), digest_size=16).digest(), []).append(at)
    return found


def text_rows(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and a hash of its ``content``, which tells rows with one id apart."""
    text = whole_text(docs["text"])
    return docs.select("doc_id", F.xxhash64(text).alias("content"), text.alias("text"))


def ordered_lines(rows: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """``line``, ``doc_id``, ``content`` and positions ``at``, in order; ``part`` is the number of the range."""

    def split():
        def work(texts: list[str]) -> list[pa.Array]:
            found = [line_places(text, least_length) for text in texts]
            return [pa.array([list(x.keys()) for x in found], pa.list_(pa.binary())), pa.array([list(x.values()) for x in found], pa.list_(pa.list_(pa.int32())))]

        return work

    lines = map_texts(rows, "line array<binary>, at array<array<int>>", split)
    each = lines.select("doc_id", "content", F.inline(F.arrays_zip("line", "at")))
    order = [F.col("line"), F.col("doc_id").desc_nulls_last(), F.col("at")[0]]
    return each.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())


def edge_lines(lines: DataFrame) -> dict[bytes, tuple[int, object]]:
    """The lines at the ends of each range, with their number of documents and the one that keeps them."""
    ends = lines.groupBy("part").agg(F.min("line").alias("first"), F.max("line").alias("last"))
    ends = ends.select(F.explode(F.array("first", "last")).alias("line")).distinct()  # two for each range at most
    docs = lines.join(F.broadcast(ends), "line").groupBy("line", "doc_id").agg(F.lit(1).alias("one"))
    found = docs.groupBy("line").agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper"))
    return {bytes(row["line"]): (row["docs"], row["keeper"]) for row in found.collect()}


def changes(column: pa.ChunkedArray) -> np.ndarray:
    """Whether each value differs from the one before it; null equals null."""
    after, before = column.slice(1), column.slice(0, max(len(column) - 1, 0))
    one_null = pc.xor(pc.is_null(after), pc.is_null(before))
    return np.append(True, pc.coalesce(pc.not_equal(after, before), one_null).to_numpy())[: len(column)]


def shared_lines(lines: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """The lines that go: ``doc_id``, ``content`` and positions ``at``."""
    edges = edge_lines(lines)

    def settle(table: pa.Table) -> pa.Table:
        """Drops of whole groups of a line, by their first document."""
        new_line = changes(table["line"])
        doc = np.cumsum(new_line | changes(table["doc_id"]))
        starts = np.flatnonzero(new_line)
        group = np.cumsum(new_line) - 1
        first, last = doc[starts], doc[np.append(starts[1:], len(doc)) - 1]
        return table.filter(pa.array((last - first + 1 >= least_docs)[group] & (doc != first[group])))

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = pa.array(list(edges), pa.binary())
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            at_end = pc.is_in(table["line"], value_set=ends)
            if pc.any(at_end).as_py():
                known = table.filter(at_end)
                of = [edges[line] for line in known["line"].to_pylist()]
                gone = [docs >= least_docs and doc != keeper for (docs, keeper), doc in zip(of, known["doc_id"].to_pylist())]
                yield from known.filter(pa.array(gone, pa.bool_())).select(names).to_batches()
                table = table.filter(pc.invert(at_end))
            held = table if held is None else pa.concat_tables([held, table])
            if held.num_rows:
                open_from = int(np.flatnonzero(changes(held["line"]))[-1])  # the last line may go on in the next batch
                if open_from:
                    yield from settle(held.slice(0, open_from)).select(names).to_batches()
                    held = held.slice(open_from)
        if held is not None and held.num_rows:
            yield from settle(held).select(names).to_batches()

    names = ["doc_id", "content", "at"]
    return lines.mapInArrow(stream, lines.select(*names).schema)


def keep_bitmaps(rows: DataFrame, least_length: int = LEAST_LENGTH, least_docs: int = LEAST_DOCS) -> DataFrame:
    """``doc_id``, ``content`` and ``keep`` of each document that loses lines.

    ``keep`` is a compressed bitmap with one bit for each line, 1 if it stays; lines after its end stay.
    """
    shared_dir(rows.sparkSession)
    lines = ordered_lines(rows, least_length).checkpoint()
    gone = shared_lines(lines, least_docs).groupBy("doc_id", "content").agg(F.flatten(F.collect_set("at")).alias("gone"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = []
            for gone in batch.column("gone"):
                places = gone.values.to_numpy()
                bits = np.ones((places.max() // 8 + 1) * 8, bool)
                bits[places] = False
                maps.append(zlib.compress(np.packbits(bits).tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("content"), pa.array(maps, pa.binary())], names=["doc_id", "content", "keep"])

    return gone.mapInArrow(pack, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, content bigint, keep binary")


def kept_text(text: str, keep: bytes | None) -> tuple[str, int, int]:
    """The text without the lines that go, its number of lines before, and how many go."""
    lines = text.split("\n")
    if keep is None:
        return text, len(lines), 0
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), "u1"))[: len(lines)]
    stay = np.append(bits, np.ones(len(lines) - len(bits), "u1")).tolist()
    return "\n".join(line for line, stays in zip(lines, stay) if stays), len(lines), len(lines) - sum(stay)


def drop_shared_lines(docs: DataFrame, least_length: int = LEAST_LENGTH, least_docs: int = LEAST_DOCS) -> DataFrame:
    """``doc_id``, the ``text`` that stays, ``n_lines`` (before) and ``n_dropped`` of every row."""
    rows = text_rows(docs)
    maps = keep_bitmaps(rows, least_length, least_docs).select(F.col("doc_id").alias("map_id"), F.col("content").alias("map_content"), "keep")
    met = rows.join(maps, rows["doc_id"].eqNullSafe(maps["map_id"]) & (rows["content"] == maps["map_content"]), "left").select("doc_id", "text", "keep")

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                done = [kept_text(text, keep) for text, keep in zip(batch.column("text").to_pylist(), batch.column("keep").to_pylist())]
                columns = [pa.array([x[k] for x in done], kind) for k, kind in enumerate((pa.string(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "text", "n_lines", "n_dropped"])

    return met.mapInArrow(drop, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, n_lines bigint, n_dropped bigint")


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of every document other documents repeat, and a digest of what stays."""
    kept = drop_shared_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
