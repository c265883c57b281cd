"""The whole corpus pipeline on small tables made up for the tests."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, doc string"
LABELS = "doc_id long, quality int, toxic int"


def sentence(rng, words):
    return " ".join(rng.choice(words) for _ in range(40))


def documents():
    """Ordinary and rude texts (invented words), exact and near copies, null and empty texts, and columns named like the stages' own."""
    rng = random.Random(6)
    plain, rude = [f"calm{i}" for i in range(300)], ["zargle", "bliffnik", "grontwad"]
    rows = [(i, sentence(rng, plain)) for i in range(300)]
    rows += [(300 + i, sentence(rng, plain + rude * 60)) for i in range(150)]
    rows += [(500 + i, f" {rows[i][1]}\n") for i in range(10)]  # exact copies but for white space, and longer
    rows += [(600, rows[20][1].upper()), (601, None), (602, "")]  # the same words in capitals are a near copy
    return [(i, text, "en", "ab"[i % 2], len(text or ""), 0.5, "own") for i, text in rows]


@pytest.fixture
def folder(spark, tmp_path):
    def write(rows, labels):
        spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
        spark.createDataFrame(labels, LABELS).write.parquet(str(tmp_path / "labels.parquet"))
        return str(tmp_path)

    return write


def test_every_stage_keeps_what_it_should(spark, folder):
    rows = documents()
    path = folder(rows, [(i, None, int(300 <= i < 450)) for i in range(450) if i % 5])
    docs, left = spark.createDataFrame(rows, SCHEMA), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = f"{path}/{len(left)}"
        found = stage(spark, docs, path)
        assert found.columns == docs.columns
        found.write.parquet(out)
        docs = spark.read.parquet(out)
        left[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    toxic, exact, near, _ = left.values()
    assert len(toxic & set(range(300, 450))) <= 15 and len(toxic & set(range(300))) >= 295
    assert {500 + i for i in range(10)} <= exact and not set(range(10)) & exact and len({601, 602} & exact) == 1
    assert near <= exact and not {20, 600} <= near and len(near) >= len(exact) - 5
    name, last = corpus_pipeline.STAGES[-1]
    assert last(spark, docs, path).count() == docs.count()


def test_empty_tables(spark, folder):
    assert corpus_pipeline.run(spark, folder([], [])).count() == 0


def test_run_without_labels_keeps_every_distinct_text(spark, folder):
    rows = documents()[:40] + documents()[:40]
    found = corpus_pipeline.run(spark, folder(rows, []))
    assert {r.doc_id for r in found.select("doc_id").distinct().collect()} == set(range(40))
