"""Near duplicates by SimHash: documents whose fingerprints differ in few bits.

A text's fingerprint has a bit set where more than half of its word shingles'
hashes have it. To find all fingerprints within ``max_bits`` of each other, the
64 bits are cut into ``max_bits + 1`` blocks: two such fingerprints agree in one
block at least, so each distinct fingerprint is sent once for each block.

Fingerprints that agree in a block are sorted by Gray rank, which puts those
with common leading bits next to each other, and cut into leaves of bounded
size. A leaf's upper node holds the bits that all its fingerprints share, as a
mask and a value. Pairs of leaves are first compared by these: where the shared
bits already differ too often, no pair within can match. The same is repeated
inside a leaf pair on smaller groups, and only what is left is compared in full.

Of the matches in a leaf pair only a spanning forest is passed on, so that a
large group of near copies yields few links; links are then merged into
components.

Empty and null texts have fingerprint zero. Texts with fewer words than a shingle
have one shingle. Rows with null ids take part, but name no component unless
they have nothing else.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from farebox.llm.batches import map_texts
from farebox.llm.components import components
from farebox.llm.corpus import read_table, whole_text
from farebox.session import shared_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints in a leaf.
LEAF = 2048
#: Fingerprints in a group at the lower level of the index.
GROUP = 16
#: Hashes whose bits are counted at a time.
HASHES_AT_ONCE = 1 << 16


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint over the XXH64 hashes (seed 42) of all word shingles, repeats included."""
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(s), 42) for s in shingles], "<u8")
    ones = sum(
        np.unpackbits(hashes[at : at + HASHES_AT_ONCE].view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="i8")
        for at in range(0, len(hashes), HASHES_AT_ONCE)
    )
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed 64-bit integer with the fingerprint's bits) of every row."""

    def start():
        return lambda texts: [pa.array(np.array([simhash(t, shingle_words) for t in texts], "u8").view("i8"))]

    return map_texts(docs.select("doc_id", whole_text(docs["text"]).alias("text")), "fingerprint bigint", start)


def gray_rank(bits: F.Column) -> F.Column:
    """Position in Gray order of a 64-bit pattern."""
    for step in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, step))
    return bits


def match_groups(left: np.ndarray, right: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs within ``max_bits``; both sides are in Gray order."""

    def nodes(bits):
        cuts = np.arange(0, len(bits), GROUP)
        every, any_ = np.bitwise_and.reduceat(bits, cuts), np.bitwise_or.reduceat(bits, cuts)
        return every, ~(every ^ any_)

    (value, mask), (other, other_mask) = nodes(left), nodes(right)
    apart = np.bitwise_count((value[:, None] ^ other[None, :]) & mask[:, None] & other_mask[None, :])
    i, j = np.nonzero(apart <= max_bits)
    found = []
    for at in range(0, len(i), 4096):
        rows = (i[at : at + 4096, None] * GROUP + np.arange(GROUP))[:, :, None]
        columns = (j[at : at + 4096, None] * GROUP + np.arange(GROUP))[:, None, :]
        inside = (rows < len(left)) & (columns < len(right))
        near = inside & (np.bitwise_count(left[np.minimum(rows, len(left) - 1)] ^ right[np.minimum(columns, len(right) - 1)]) <= max_bits)
        k, a, b = np.nonzero(near)
        found.append((rows[k, a, 0], columns[k, 0, b]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (i, j)


def spanning_links(bits: np.ndarray, a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """One link from each linked fingerprint to the first of its component."""
    root = np.arange(len(bits))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b):
            np.minimum.at(new, side, low)
            np.minimum.at(new, root[side], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    linked = np.flatnonzero(root != np.arange(len(bits)))
    return pd.DataFrame({"a": bits[linked].view("i8"), "b": bits[root[linked]].view("i8")})


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, leaf: int = LEAF) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within ``max_bits`` of each other."""
    blocks = max_bits + 1
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    # Each block is rotated to the front, so that it leads the Gray order too.
    turned = [F.shiftleft("fingerprint", 64 - hi).bitwiseOR(F.shiftrightunsigned("fingerprint", hi)) if hi < 64 else F.col("fingerprint") for hi in edges[1:]]
    keys = [F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(t, 64 - (edges[i + 1] - edges[i])).alias("part"), t.alias("bits")) for i, t in enumerate(turned)]
    spread = prints.select("fingerprint").distinct().select(F.inline(F.array(*keys)))
    group = ["block", "part"]
    shared = spread.join(spread.groupBy(*group).count().filter("count > 1"), group)
    rank = gray_rank(F.col("bits"))
    nth = F.row_number().over(Window.partitionBy(*group).orderBy(F.shiftrightunsigned(rank, 1), rank.bitwiseAND(F.lit(1))))
    placed = shared.select(*group, "bits", F.floor((nth - 1) / leaf).alias("leaf"), "count").checkpoint()
    nodes = placed.filter(F.col("count") > leaf).groupBy(*group, "leaf").agg(F.bit_and("bits").alias("every"), F.bit_or("bits").alias("any"))
    nodes = nodes.select(*group, "leaf", F.col("every").alias("value"), F.bitwise_not(F.col("every").bitwiseXOR(F.col("any"))).alias("mask"))
    one, two = nodes.alias("one"), nodes.alias("two")
    apart = F.bit_count(F.expr("(one.value ^ two.value) & one.mask & two.mask"))
    cells = one.join(two, group).filter((F.col("one.leaf") < F.col("two.leaf")) & (apart <= max_bits)).select(
        *group, F.inline(F.array(*(F.struct(F.col(f"{side}.leaf").alias("leaf"), F.col("one.leaf").alias("first"), F.col("two.leaf").alias("second")) for side in ("one", "two"))))
    )
    within = placed.select(*group, F.col("leaf").alias("first"), F.col("leaf").alias("second"), "leaf", "bits")
    across = placed.filter(F.col("count") > leaf).join(cells, [*group, "leaf"]).select(*group, "first", "second", "leaf", "bits")

    cell = [*group, "first", "second"]
    packed = within.union(across).groupBy(*cell).agg(F.collect_list(F.struct("leaf", "bits")).alias("prints")).filter("size(prints) > 1")

    def link(batches):
        for batch in batches:
            made = []
            for block, first, second, prints_ in batch[["block", "first", "second", "prints"]].itertuples(index=False):
                leaves = np.array([p["leaf"] for p in prints_])
                bits = np.array([p["bits"] for p in prints_], "i8").view("u8")
                order = _gray_order(bits)
                leaves, bits = leaves[order], bits[order]
                if first == second:
                    a, b = match_groups(bits, bits, max_bits)
                else:
                    left, right = np.flatnonzero(leaves == first), np.flatnonzero(leaves == second)
                    a, b = match_groups(bits[left], bits[right], max_bits)
                    a, b = left[a], right[b]
                turn = np.uint64(edges[block + 1] % 64)
                back = (bits << turn) | (bits >> (np.uint64(64) - turn)) if turn else bits
                made.append(spanning_links(back, a, b))
            yield pd.concat(made) if made else pd.DataFrame({"a": [], "b": []}, dtype="i8")

    return packed.mapInPandas(link, "a bigint, b bigint").distinct()


def _gray_order(bits: np.ndarray) -> np.ndarray:
    rank = bits.copy()
    for step in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(step)
    return np.argsort(rank)


def near_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id that a chain of near fingerprints reaches."""
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    roots = components(near_links(prints, max_bits))
    owners = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    rooted = owners.join(roots, owners["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    return prints.join(named.select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group, the one with the smallest id, with exactly the columns given.

    Where ids repeat or are null, the digest of the text decides, and any id comes
    before null. Rows that agree in both id and text stay or go together.
    """
    text = whole_text(docs["text"])
    key = F.struct(docs["doc_id"].isNull().alias("unnamed"), docs["doc_id"], F.unhex(F.sha2(text, 256)).alias("digest"))
    groups = near_groups(docs.select(key.alias("doc_id"), text.alias("text")), shingle_words, max_bits)
    beaten = groups.filter(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("beaten")).distinct()
    return docs.join(beaten.hint("shuffle_hash"), key == F.col("beaten"), "left_anti")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
