"""Toxicity by compression distance.

Two zstandard dictionaries are trained: one on the words of ordinary text, and
one on the word beginnings that toxic documents have far more often, followed by
the ordinary words. Every text is compressed in windows of about 64 bytes with
both. Toxic passages compress better with the second dictionary; how much better,
and in how many windows, is calibrated into a probability on labelled documents
that the dictionaries used for it have not seen.

Null and empty texts have one empty window and get the score of a text without
any sign of toxicity. If the labels lack one of the classes, every score is the
share of toxic labels, or 0 without any label.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from farebox.llm.batches import map_texts
from farebox.llm.corpus import read_table, whole_text
from farebox.llm.labelled import fold, training_sample

#: Labelled documents to learn from, at most.
TRAINING_DOCUMENTS = 12_000
FOLDS, HELD_OUT_FOLD = 3, 1
#: Score from which a document counts as toxic.
THRESHOLD = 0.7
WINDOW = 64
ORDINARY_WORDS = 1500
#: Document frequencies differ by so much, as a log-likelihood ratio, where a word beginning marks toxic text.
EVIDENCE = 10.0

WINDOWS = re.compile(rb"(?s).{1,%d}(?=\s|\Z)|.{1,%d}" % (WINDOW, WINDOW))
WORDS = re.compile(rb"[a-z\x80-\xff]+")


def word_starts(text: str) -> set[bytes]:
    """Beginnings, of 4 to 12 bytes, of the words of a text, with the blank before them."""
    return {b" " + word[:n] for word in set(WORDS.findall(text.lower().encode())) for n in range(4, min(len(word), 12) + 1)}


def log_likelihood(toxic: float, toxic_all: int, ordinary: int, ordinary_all: int) -> float:
    """Log-likelihood ratio of two document frequencies; 0 unless the toxic one is higher."""
    if toxic * ordinary_all <= ordinary * toxic_all:
        return 0.0

    def fit(hits: int, n: int, p: float) -> float:
        return (hits * np.log(p) if hits else 0.0) + ((n - hits) * np.log(1 - p) if hits < n else 0.0)

    p = (toxic + ordinary) / (toxic_all + ordinary_all)
    return fit(toxic, toxic_all, toxic / toxic_all) + fit(ordinary, ordinary_all, ordinary / ordinary_all) - fit(toxic, toxic_all, p) - fit(ordinary, ordinary_all, p)


def toxic_marks(texts: list[str], toxic: list[int]) -> list[bytes]:
    """Word beginnings that mark toxic texts, strongest first.

    A text counts half as much after each mark found in it. Words that come with
    stronger marks, such as those of a text with many copies, so lose their evidence.
    """
    found = defaultdict(list)
    for at, text in enumerate(text for text, label in zip(texts, toxic) if label):
        for word in word_starts(text):
            found[word].append(at)
    found = {word: places for word, places in found.items() if len(places) > 3}
    elsewhere = Counter()
    for text, label in zip(texts, toxic):
        if not label:
            elsewhere.update(found.keys() & word_starts(text))
    n, weight = sum(toxic), np.ones(sum(toxic))

    def evidence(word: bytes) -> float:
        return log_likelihood(weight[found[word]].sum(), n, elsewhere[word], len(toxic) - n)

    # Evidence only falls, so a word that still leads after its update is the strongest of all.
    waiting = [(-evidence(word), -len(word), word) for word in found]
    heapq.heapify(waiting)
    chosen: list[bytes] = []
    while waiting:
        _, size, word = heapq.heappop(waiting)
        now = evidence(word)
        if now <= EVIDENCE or any(word.startswith(w) or w.startswith(word) for w in chosen):
            continue
        if waiting and (-now, size, word) > waiting[0]:
            heapq.heappush(waiting, (-now, size, word))
            continue
        chosen.append(word)
        weight[found[word]] /= 2
    return chosen


def train_dictionaries(texts: list[str], toxic: list[int]) -> tuple[bytes, bytes]:
    """Contents of the ordinary and of the toxic dictionary; what occurs most stands last, where it is cheapest to refer to."""
    common = Counter()
    for text, label in zip(texts, toxic):
        if not label:
            common.update(WORDS.findall(text.lower().encode()))
    ordinary = b" ".join(word for word, _ in reversed(common.most_common(ORDINARY_WORDS)))
    return ordinary, b"".join(reversed(toxic_marks(texts, toxic))) + b" " + ordinary


@lru_cache(4)
def compressor(content: bytes) -> zstandard.ZstdCompressor:
    how = zstandard.ZstdCompressionParameters.from_level(
        5, source_size=WINDOW, dict_size=len(content), write_content_size=0, write_dict_id=0, write_checksum=0
    )
    words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(compression_params=how)
    return zstandard.ZstdCompressor(compression_params=how, dict_data=words)


def distances(text: str, dictionaries: tuple[bytes, bytes]) -> list[float]:
    """How much shorter the windows of a text get with the toxic dictionary."""
    ordinary, toxic = (compressor(content).compress for content in dictionaries)
    data = b" ".join(text.lower().encode().split())
    saved = np.array([len(ordinary(window)) - len(toxic(window)) for window in WINDOWS.findall(data) or [b""]], "f8")
    windows = len(saved) + 3
    return [1.0, 10 * saved.clip(0).sum() / windows, 10 * saved.sum() / windows, 10 * (saved > 2).sum() / windows, np.log1p((saved > 2).sum()), saved.max() / 4]


def calibrate(points: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a slight ridge, by Newton's method."""
    weights = np.zeros(points.shape[1])
    ridge = np.diag([1e-6] + [0.1] * (points.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-points @ weights))
        step = np.linalg.solve((points.T * (p * (1 - p))) @ points + ridge, points.T @ (toxic - p) - ridge @ weights)
        weights += np.clip(step, -2, 2)
    return weights


def fit(texts: list[str], toxic: list[int]) -> tuple[tuple[bytes, bytes], np.ndarray]:
    """Dictionaries from all texts; the calibration measures each half with dictionaries from the other."""
    halves = [(texts[i::2], toxic[i::2]) for i in (0, 1)]
    if any(len(set(labels)) < 2 for _, labels in halves):
        share = np.clip(np.mean(toxic) if toxic else 0.0, 1e-9, 1 - 1e-9)
        return (b" ", b" "), np.array([np.log(share / (1 - share)), 0, 0, 0, 0, 0])
    points = []
    for (unseen, _), seen in zip(halves, reversed(halves)):
        dictionaries = train_dictionaries(*seen)
        points += [distances(text, dictionaries) for text in unseen]
    return train_dictionaries(texts, toxic), calibrate(np.array(points), np.array(halves[0][1] + halves[1][1]))


def score_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Every row as ``doc``, with ``held_out`` and ``score``, learnt from at most ``most`` labelled rows outside the held-out fold."""
    held_out = fold(docs["doc_id"], FOLDS) == HELD_OUT_FOLD
    sample = training_sample(docs.select("doc_id", whole_text(docs["text"]).alias("text")), labels, "toxic", ~held_out, most).select("doc_id", "text", "y").toPandas()
    sample = sample.sort_values(["doc_id", "text"])  # rows arrive in any order, but reruns must agree
    dictionaries, weights = fit(sample["text"].tolist(), sample["y"].astype(int).tolist())

    def start():
        return lambda texts: [pa.array(1 / (1 + np.exp(-np.array([distances(t, dictionaries) for t in texts]) @ weights)), pa.float64())]

    # Numbered names cannot clash, and each text travels once.
    names = {c: "text" if c == "text" else f"c{i}" for i, c in enumerate(docs.columns)}
    scored = map_texts(docs.select(*[docs[c].alias(name) for c, name in names.items()], held_out.alias("held_out")), "score double", start, keep=True)
    return scored.select(F.struct(*[F.col(name).alias(c) for c, name in names.items()]).alias("doc"), "held_out", "score")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below the threshold, with exactly the columns given."""
    return score_toxicity(docs, labels).filter(F.col("score") < threshold).select("doc.*")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, and whether it was held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, read_table(spark, data_dir, "labels"))
    return scored.select("doc.doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
