"""Shared lines and importance resampling against brute force, on small rows made up for the tests."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import pytest

from farebox.llm import lines, resampling

COLUMNS = "doc_id long, text string, content string, line string, keep string, score string"
MENU, NOTICE = "Home | About us | Contact | Imprint", "  ALL RIGHTS RESERVED by the ÉDITOR\t"


def lower(text):
    return re.sub("[A-Z]+", lambda found: found[0].lower(), text)


def rows():
    """Lines in a third, in two and in one of the documents, short ones, null, empty and long texts, a repeated row, two texts with one id, a null id."""
    made = [(i, "\n".join([f"{i} is a line of its own, {'word ' * (i % 9)}"] + [MENU] * (i % 3 == 0) * 2 + [lower(NOTICE) + " " * (i % 2)] * (i % 7 == 1) + ["short"])) for i in range(120)]
    made += [(200, f"Only two documents\nshare this long line here"), (201, "share this long line here \nOnly two documents")]
    made += [(202, None), (203, ""), (204, "\n\n"), (205, f"{NOTICE}\n" * 3000), (206, f"x\n{MENU}"), (206, f"x\n{MENU}"), (207, f"{MENU}\na"), (207, "b\nb\n" + MENU), (None, f"null\n{MENU}")]
    return [(*row, "own", "own", "own", "own") for row in made]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), COLUMNS).repartition(3)


def key(line):
    return lower(line.strip(" \t\n\v\f\r"))


@pytest.mark.parametrize("batch", [10_000, 2])
def test_shared_lines_stay_in_one_document(spark, docs, batch, request):
    holders = defaultdict(set)
    for doc_id, text, *_ in rows():
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if doc_id is None else doc_id)
    expected = []
    for doc_id, text, *_ in rows():
        all_lines = (text or "").split("\n")
        own = -1 if doc_id is None else doc_id
        kept = [x for x in all_lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == own]
        expected.append((str(doc_id), "\n".join(kept), len(all_lines), len(all_lines) - len(kept)))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)  # lines of one key also meet over several batches
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch"))
    assert sorted((str(r.doc_id), r.text, r.n_lines, r.n_dropped) for r in lines.drop_shared_lines(docs).collect()) == sorted(expected)


def test_bitmaps_name_only_documents_that_lose_lines(docs, spark):
    maps = lines.keep_bitmaps(lines.text_rows(docs)).collect()
    assert {3, 99} <= {r.doc_id for r in maps} and not {2, 200, 201, 202, 203} & {r.doc_id for r in maps}
    assert lines.kept_text("a\nb\nc", next(r.keep for r in maps if r.doc_id == 3))[0] == "a"
    assert lines.drop_shared_lines(spark.createDataFrame([], COLUMNS)).count() == 0


def drawn_by_hand(texts, target, run, percent, least):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
    runs = lambda own: [" ".join(own[i : i + n]) for n in range(1, run + 1) for i in range(len(own) - n + 1)]
    buckets = lambda text: [zlib.crc32(x.encode()) % 10000 for x in runs(words(text))]
    own, wanted = Counter(), Counter()
    for _, text, *_ in texts:
        own.update(buckets(text))
    for text in target:
        wanted.update(buckets(text))
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (own.total() + 10000) / ((own[b] + 1) * (wanted.total() + 10000))))
    found = []
    for doc_id, text, *_ in texts:
        weight = sum(map(gain, buckets(text)))
        even = (int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        found.append([doc_id, len(buckets(text)), weight, weight + math.floor(-1000 * math.log(-math.log(even))), None, len(words(text))])
    able = sorted((x for x in found if x[5] >= least), key=lambda x: (-x[3], x[0] is None, x[0] or 0))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = rank
    return sorted((tuple(row[:5]) for row in found), key=str)


@pytest.mark.parametrize("run, percent, least", [(1, 10, 5), (2, 100, 0), (1, 0, 0)])
def test_resampling(spark, docs, run, percent, least):
    target = ["Contact the Imprint about rights", None, "ÉDITOR 42 word word"]
    frame = spark.createDataFrame([(text,) for text in target], "text string")
    found = resampling.resample(docs, frame, percent, least, run=run).collect()
    expected = drawn_by_hand(rows(), target, run, percent, least)
    assert sorted((tuple(r) for r in found), key=str) == expected
    if percent == 10:
        drawn = resampling.drawn_documents(docs, frame, percent=percent, least_words=least)
        assert drawn.columns == docs.columns and {r.doc_id for r in drawn.collect()} == {r[0] for r in expected if r[4]}


def test_resampling_without_rows(spark, docs):
    none = spark.createDataFrame([], COLUMNS)
    assert resampling.resample(none, docs).count() == 0
    assert resampling.resample(docs, none).count() == docs.count()


def test_nth_key_among_ties(spark):
    """A third of the rows are equal."""
    values = sorted([7] * 500 + list(range(1000)))
    keys = spark.createDataFrame([(v,) for v in values], "v long").selectExpr("struct(v) as key")
    for nth in (1, 8, 300, 507, 508, 1500):
        found = spark.range(1).select(resampling.nth_key(keys, nth, pivots=3)["v"]).first()[0]
        assert found == values[nth - 1]
    assert resampling.nth_key(keys, 1501) is None and resampling.nth_key(keys, 0) is None
