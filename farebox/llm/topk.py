"""Exact search for the vectors with the highest inner products, by norm buckets.

Queries go out in blocks of bounded size, and every block meets all vectors where
they lie. A task sorts its vectors by length and cuts them into buckets. For each
query and bucket, the product that a vector must reach, divided by the query's
length and the longest vector's, is the least cosine that could still matter:

* above 1, no vector of the bucket can matter: it is pruned by length;
* if high, the products of the query's strongest coordinates are taken first, and
  only vectors that could reach the limit with the rest are multiplied in full;
* else all products are taken.

Components are scaled and rounded down to integers, so that all products are
exact. Vectors that are null or hold null or non-finite components take no part;
a row is not its own neighbour, but rows with equal ids or vectors are found.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from farebox.llm.corpus import read_table
from farebox.session import shared_dir

SCALE = 256
NEIGHBOURS = 5
QUERY_EVERY = 50
#: Queries that are broadcast at a time.
QUERY_BLOCK = 8192
BUCKET = 1024
#: From this least cosine on, a bucket is pruned by coordinates.
HIGH_COSINE = 0.6
#: Part of the coordinates that are multiplied first.
STRONG = 0.25


def usable_vectors(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``vec_id`` and the integer components ``v`` of all vectors without null or non-finite components."""
    x = F.col("x").cast("double")
    sound = F.coalesce(F.forall("x", lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf"))), F.lit(False))
    whole = rows.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("x")).filter(sound)
    return whole.select("vec_id", F.transform("x", lambda e: F.floor(e * scale).cast("double")).alias("v"))


def best_products(queries: np.ndarray, limits: np.ndarray, vectors: np.ndarray):
    """Yields (query positions, vector positions, products) that reach each query's limit so far.

    ``vectors`` are sorted by length, longest first. The caller raises ``limits``
    in place between buckets.
    """
    query_size = np.sqrt((queries**2).sum(axis=1))
    size = np.sqrt((vectors**2).sum(axis=1))
    strong = max(1, int(queries.shape[1] * STRONG))
    order = np.argsort(-np.abs(queries), axis=1)[:, :strong]
    for at in range(0, len(vectors), BUCKET):
        bucket, longest = vectors[at : at + BUCKET], size[at]
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.where(query_size * longest > 0, limits / (query_size * longest), np.where(limits > 0, np.inf, -np.inf))
        open_, high = cosine <= 1 + 1e-9, cosine > HIGH_COSINE
        plain = np.flatnonzero(open_ & ~high)
        if len(plain):
            products = queries[plain] @ bucket.T
            q, v = np.nonzero(products >= limits[plain, None])
            yield plain[q], at + v, products[q, v]
        for q in np.flatnonzero(open_ & high):
            first = order[q]
            part, seen = bucket[:, first] @ queries[q, first], (bucket[:, first] ** 2).sum(axis=1)
            rest = max(0.0, query_size[q] ** 2 - (queries[q, first] ** 2).sum())
            could = np.flatnonzero(part + np.sqrt(rest * np.maximum(0, size[at : at + BUCKET] ** 2 - seen)) * (1 + 1e-9) + 1e-6 >= limits[q])
            products = bucket[could] @ queries[q]
            reach = products >= limits[q]
            yield np.full(reach.sum(), q), at + could[reach], products[reach]


def search_block(vectors: DataFrame, queries: pd.DataFrame, k: int) -> DataFrame:
    """Candidates for the ``k`` best of each query: at most ``k`` and ties for every batch of vectors."""
    ids, sought = queries["vec_id"].to_numpy(), np.array(queries["v"].tolist())
    shared = vectors.sparkSession.sparkContext.broadcast((ids, sought))

    def search(batches):
        ids, sought = shared.value
        limits, best = np.full(len(ids), -np.inf), pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        for batch in batches:
            batch = batch[[len(v) == sought.shape[1] for v in batch["v"]]]
            if not len(batch):
                continue
            found, own = np.array(batch["v"].tolist()), batch["vec_id"].to_numpy()
            longest_first = np.argsort(-(found**2).sum(axis=1), kind="stable")
            found, own = found[longest_first], own[longest_first]
            for q, v, score in best_products(sought, limits, found):
                other = ids[q] != own[v]
                more = pd.DataFrame({"at": q[other], "query_id": ids[q[other]], "vec_id": own[v[other]], "score": score[other]})
                best = pd.concat([best, more]) if len(best) else more
                best = best.sort_values(["at", "score", "vec_id"], ascending=[True, False, True])
                nth = best.groupby("at").cumcount()
                full = best[nth == k - 1]
                limits[full["at"].astype(int)] = full["score"]
                best = best[nth < k]
        yield best[["query_id", "vec_id", "score"]].astype("int64")

    return vectors.mapInPandas(search, "query_id bigint, vec_id bigint, score bigint")


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, block: int = QUERY_BLOCK) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best vectors for each query; ties go to the smaller id."""
    shared_dir(vectors.sparkSession)
    vectors = vectors.checkpoint()
    queries = vectors.filter(is_query)
    # Blocks are ranges of ids, found from the ids' quantiles, so that no block is much larger than asked for.
    blocks = -(-queries.count() // block)
    edges = queries.approxQuantile("vec_id", [i / blocks for i in range(1, blocks)], 0.1 / blocks) if blocks > 1 else []
    found = None
    for low, high in zip([None, *edges], [*edges, None]):
        part = queries
        part = part if low is None else part.filter(F.col("vec_id") > low)
        part = part if high is None else part.filter(F.col("vec_id") <= high)
        sought = part.toPandas()
        for _, same_size in sought.groupby(sought["v"].map(len)):
            some = search_block(vectors, same_size, k)
            found = some if found is None else found.unionByName(some)
    if found is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    return nearest(usable_vectors(read_table(spark, data_dir, "embeddings")), F.col("vec_id") % QUERY_EVERY == 0)
