"""Personal data in texts: fixed formats, and identifiers known by their context.

E-mail and IP addresses, card and phone numbers are found by their format. They
seed a bootstrap: the words before an identifier are a lexical pattern, those
after it another one, and patterns and identifiers form a graph. In a few rounds, a pattern is scored by
the share of its identifiers that are believed to be of one kind, and an
identifier by the patterns it occurs in. Patterns with a high score then name
identifiers that no format covers, such as a phone number without a prefix.

Spans are code points, the end exclusive. Null text counts as empty. Every row
gets its own result, also where ids repeat or are null.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from farebox.llm.batches import map_texts
from farebox.llm.corpus import read_table, whole_text
from farebox.session import shared_dir

KINDS = ("email", "ip", "card", "phone")
#: Words on one side of an identifier that make a pattern, and the characters in which they are looked for.
CONTEXT_WORDS = 2
CONTEXT_REACH = 80
ROUNDS = 3
#: A pattern needs so many distinct identifiers, and a score from here on, to name new ones.
LEAST_IDENTIFIERS, LEAST_SCORE = 5, 0.8

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What may be an identifier without a known format: a word with an at sign or several digits.
SINGLE = r"(?<!\S)\S*(?:@|[0-9]\S?[0-9]\S?[0-9]\S?[0-9])\S*"
#: The same, or groups of digits with single blanks, brackets, dots or hyphens between them.
CANDIDATE = re.compile(r"(?<!\S)(?:[+(]*[0-9]++(?:[().-]++[0-9]++)*+\)?+ (?=\(?[0-9]))++\S+|" + SINGLE)
SINGLE = re.compile(SINGLE)
#: Digits of an identifier in groups; other rows of numbers are taken word by word.
GROUPED_DIGITS = range(4, 20)
WORD = re.compile(r"[^\W\d_]+")


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Addresses, found from their at signs, so that long words cost no more than short ones."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append((start, free))
        at = text.find("@", max(free, at + 1))
    return found


def formatted(text: str) -> list[tuple[int, int, int]]:
    """All spans of a known format, as (position in ``KINDS``, start, end)."""
    small = lambda part: len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
    digits = lambda match: re.sub("[^0-9]", "", match[0])
    cards = ((m, digits(m)) for m in CARD.finditer(text) if m.end() - m.start() >= 13)
    return [
        *((0, *span) for span in emails(text)),
        *((1, *m.span()) for m in IP.finditer(text) if all(map(small, m[0].split(".")))),
        *((2, *m.span()) for m, number in cards if 13 <= len(number) <= 19 and luhn(number)),
        *((3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15),
    ]


def contexts(text: str, start: int, end: int) -> list[str]:
    """The patterns around an identifier, in lower case: the last words before it, and the first ones after it."""
    before = WORD.findall(text[max(0, start - CONTEXT_REACH) : start].lower())[-CONTEXT_WORDS:]
    after = WORD.findall(text[end : end + CONTEXT_REACH].lower())[:CONTEXT_WORDS]
    return [" ".join(words) for words in ([*before, "_"], ["_", *after]) if len(words) > 1]


def identity(value: str) -> str:
    """What tells identifiers apart: the value in lower case, or a digest of it if it is long."""
    value = value.lower()
    return value if len(value) <= 32 else hashlib.blake2b(value.encode(), digest_size=16).hexdigest()


def identifiers(text: str) -> list[dict]:
    """Formatted spans and further candidates (kind null), each with its contexts."""
    spans = formatted(text)
    taken = sorted((start, end) for _, start, end in spans)
    found = [{"kind": kind, "start": start, "end": end} for kind, start, end in spans]
    i = 0

    def free(match: re.Match) -> bool:
        nonlocal i
        while i < len(taken) and taken[i][1] <= match.start():
            i += 1
        return i == len(taken) or taken[i][0] >= match.end()

    for match in CANDIDATE.finditer(text):
        whole = " " not in match[0] or len(re.findall("[0-9]", match[0])) in GROUPED_DIGITS and free(match)
        parts = [match] if whole else SINGLE.finditer(text, *match.span())
        found += [{"kind": None, "start": part.start(), "end": part.end()} for part in parts if free(part)]
    return [x | {"contexts": contexts(text, x["start"], x["end"]), "value": identity(text[x["start"] : x["end"]])} for x in found]


def pattern_scores(found: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``context``, ``kind`` and ``score`` of every pattern that occurs with enough distinct identifiers.

    ``found`` has one row per occurrence: ``context``, ``value`` and ``kind``.
    """
    pairs = found.groupBy("context", "value").agg(F.max("kind").alias("kind"))
    enough = pairs.groupBy("context").agg(F.count("*").alias("n")).filter(F.col("n") >= LEAST_IDENTIFIERS)
    graph = pairs.join(enough, "context").checkpoint()
    belief = graph.filter("kind is not null").select("value", "kind").distinct().withColumn("belief", F.lit(1.0))
    for step in range(rounds):
        told = graph.select("context", "value", "n").join(belief, "value")
        scores = told.groupBy("context", "kind").agg((F.sum("belief") / (F.first("n") + 0.5)).alias("score"))
        if step < rounds - 1:
            heard = graph.filter("kind is null").select("context", "value").join(scores, "context")
            new = heard.groupBy("value", "kind").agg((1 - F.exp(F.sum(F.log(1 - F.col("score") * 0.99)))).alias("belief"))
            belief = belief.filter("belief = 1").unionByName(new.filter("belief < 1")).checkpoint()
    return scores


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, the formatted spans ``base`` and all ``spans`` of every row, as sorted arrays of (kind, start, end)."""
    shared_dir(docs.sparkSession)
    item = pa.struct({"kind": pa.int32(), "start": pa.int32(), "end": pa.int32(), "contexts": pa.list_(pa.string()), "value": pa.string()})
    rows = map_texts(
        docs.select("doc_id", F.monotonically_increasing_id().alias("row"), whole_text(docs["text"]).alias("text")),
        "found array<struct<kind:int,start:int,end:int,contexts:array<string>,value:string>>",
        lambda: lambda texts: [pa.array([identifiers(text) for text in texts], pa.list_(item))],
    ).checkpoint()
    found = rows.select("row", F.inline("found")).withColumn("context", F.explode("contexts"))
    trusted = pattern_scores(found).filter(F.col("score") >= LEAST_SCORE).groupBy("context").agg(F.max(F.struct("score", "kind")).alias("told"))
    more = (
        found.filter("kind is null").join(trusted, "context")
        .groupBy("row", "start", "end").agg(F.max("told")["kind"].alias("kind"))  # both sides may tell
        .groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("more"))
    )
    span = "transform(filter(found, x -> x.kind is not null), x -> struct(x.kind as kind, x.start as start, x.end as end))"
    based = rows.select("doc_id", "row", F.array_sort(F.expr(span)).alias("base")).join(more, "row", "left")
    return based.select("doc_id", "base", F.when(F.col("more").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "more"))).alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of formatted personal data in every document, and all spans as ``kind:start:end`` with commas between."""
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", names[x["kind"]], x["start"], x["end"])), ",")
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    counts = [F.expr(f"size(filter(base, x -> x.kind = {i}))").cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
