"""The corpus operators against brute force, on small rows made up for the tests."""

import hashlib
import os
import re

import numpy as np
import pytest
import xxhash

from farebox.llm import exact_dedup, mixing, near_dedup, personal_data, pieces, quality, repeats, token_counts, topk, toxicity
from farebox.llm.corpus import tokenizer_file

COLUMNS = "doc_id long, text string, source string, digest string"
PASSAGE = " ".join(f"common{i}" for i in range(60))
TEXTS = [
    None, "", " \t\n", "a b c", "a  b\nc ", "Zoë zoë ZOË", "word", "word", f"start one {PASSAGE} end one", f"other {PASSAGE} tail",
    "x" * 5000, "For " * 300, "漢字 and <|endoftext|> mixed <s> text", "mail a.b@ex.org or 10.0.0.1, card 4111 1111 1111 1111, tel +1 (743) 555-3824",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, long and repeated texts, a repeated row, a null id and a column named like one of the operators' own."""
    rows = [(i, text, ["a", "b", None][i % 3], "own") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[8], (None, "word", "a", "own")], COLUMNS).coalesce(2)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], COLUMNS)


def test_exact_copies(docs, none):
    keyed = exact_dedup.keyed_rows(docs)
    for share in (0.001, 0.2):
        found = exact_dedup.mark_copies(keyed, share).collect()
        groups = {}
        for row in docs.collect():
            groups.setdefault(re.sub("[ \t-\r]", "", row.text or ""), []).append((-len(row.text or ""), row.doc_id is None, row.doc_id))
        expected = {hashlib.sha256(text.encode()).hexdigest(): (min(g, key=lambda x: (x[0], x[1], x[2] or 0))[2], len(g)) for text, g in groups.items()}
        assert len(found) == docs.count() and sum(r.kept for r in found) == len(groups)
        assert all((r.keep_id, r.group_size) == expected[r.digest] for r in found)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.drop_copies(none).count() == 0


def test_simhash_groups(spark, docs, none):
    near = near_dedup.near_groups(docs).collect()
    bits = np.array([r.fingerprint for r in near], "i8").view("u8")
    group = list(range(len(near)))
    for _ in near:
        for i in range(len(near)):
            group[i] = min(group[j] for j in range(len(near)) if int(bits[i] ^ bits[j]).bit_count() <= 3)
    for i, row in enumerate(near):
        ids = [near[j].doc_id for j in range(len(near)) if group[j] == group[i] and near[j].doc_id is not None]
        assert row.component_id == min(ids)
    assert near_dedup.drop_near_copies(none).count() == 0


def test_one_near_copy_stays_also_without_an_id(spark):
    same = [f"  {PASSAGE.upper()}", PASSAGE, f"{PASSAGE} "]  # one fingerprint, different texts
    rows = [(None, same[0]), (None, same[1]), (7, "another text here"), (7, same[2]), (None, None), (8, "")]
    docs = spark.createDataFrame([(i, text, None, "own") for i, text in rows], COLUMNS)
    kept = near_dedup.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted([(7, "another text here"), (7, same[2]), (8, "")])
    unnamed = near_dedup.drop_near_copies(docs.filter("doc_id is null and text is not null"))
    assert unnamed.count() == 1


def test_links_keep_every_component(spark):
    """Clusters of fingerprints, small leaves: the links join exactly what pairwise comparison joins."""
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**63, 12, dtype="u8")
    near = np.unique([c ^ np.uint64((1 << int(a)) | (1 << int(b))) for c in centres for a, b in rng.integers(0, 64, (40, 2))])
    prints = spark.createDataFrame([(int(x),) for x in near.view("i8")], "fingerprint long")
    roots = {r.node: r.root for r in near_dedup.components(near_dedup.near_links(prints, leaf=16)).collect()}
    label = np.arange(len(near))
    linked = np.bitwise_count(near[:, None] ^ near[None, :]) <= 3
    for _ in near:
        label = np.array([label[row].min() for row in linked])
    found = {}
    for x, group in zip(near.view("i8").tolist(), label):
        found.setdefault(group, set()).add(roots.get(x, x))
    assert all(len(x) == 1 for x in found.values()) and len(set.union(*found.values())) == len(found)


def test_simhash_is_the_majority_of_hashes():
    words = "the quick brown fox jumps".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(3)]
    assert near_dedup.simhash("The QUICK\tbrown fox  jumps") == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 1.5)


def test_pieces_equal_the_library(docs):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(pieces.MODEL))
    codec = pieces.codec(tokenizer_file(pieces.MODEL))
    for text in [t or "" for t in TEXTS] + ["  two  blanks ", " " * 77 + "x", "▁ ▁", "\x00a", "a-b_c.d", "é́ 😀Na\n"]:
        ids = model.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == ids
        assert codec.decode(codec.encode(text)) == model.decode(ids)
    assert pieces.encode_documents(docs, tokenizer_file(pieces.MODEL)).count() == docs.count()


def test_token_counts_and_their_cache(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    path, cache = tokenizer_file(token_counts.TOKENIZER), str(tmp_path / "counts")
    tokenizer = Tokenizer.from_file(path)
    expected = sorted(len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect())
    assert sorted(r.n_tokens for r in token_counts.count_tokens(docs, cache, path).collect()) == expected
    stored = spark.read.parquet(cache).count()
    assert sorted(r.n_tokens for r in token_counts.count_tokens(docs, cache, path).collect()) == expected
    assert spark.read.parquet(cache).count() == stored < docs.count()


def test_repeated_passages(docs):
    length, rows = 400, docs.collect()
    starts = {}
    for i, row in enumerate(rows):
        data = (row.text or "").encode()
        for at in range(len(data) - length + 1):
            starts.setdefault(data[at : at + length], []).append((i, at))
    gone = [set() for _ in rows]
    for places in starts.values():
        for i, at in places if len(places) > 1 else []:
            gone[i].update(range(at, at + length))
    expected = sorted(bytes(b for at, b in enumerate((r.text or "").encode()) if at not in gone[i]) for i, r in enumerate(rows))
    for together in (repeats.TOGETHER, 400, 1):  # all samples are ordered, only the long runs are counted, all are counted
        assert sorted(bytes(r.kept) for r in repeats.remove_repeats(docs, together=together).collect()) == expected


def test_samples_of_many_strings_are_not_ordered_in_memory(spark, monkeypatch, tmp_path):
    """A passage between different words in 60 texts, 60 copies of one text, and a passage that only two texts share."""
    words = lambda name, n: "".join(f"{name}{k} " for k in range(n))
    rows = [(i, words(f"a{i}-", 60) + PASSAGE + words(f" b{i}-", 60), None, None) for i in range(60)]
    rows += [(100 + i, words("copied", 90), None, None) for i in range(60)] + [(200 + i, f"{i} " + words("rare", 90), None, None) for i in range(2)]
    order = repeats.repeated_starts

    def watched(strings, heads, length):
        (tmp_path / str(len(strings))).touch()
        return order(strings, heads, length)

    monkeypatch.setattr(repeats, "repeated_starts", watched)
    kept = {r.doc_id: bytes(r.kept).decode() for r in repeats.remove_repeats(spark.createDataFrame(rows, COLUMNS), together=20).collect()}
    assert [kept[i] for i in range(60) if f"a{i}-58" not in kept[i] or "common" in kept[i] or f"{i}-1 " not in kept[i]] == []
    assert not any(kept[100 + i] for i in range(60)) and [kept[200], kept[201]] == ["0", "1"]
    sizes = [int(f.name) for f in tmp_path.iterdir()]
    assert sizes and max(sizes) < 60


def test_repeats_do_not_depend_on_row_order(spark):
    """Every read of this input returns its rows in another order and in other partitions."""
    words = lambda name: "".join(f"{name}{k} " for k in range(80))
    rows = [(i, words(f"own{i}-") + (PASSAGE if i % 3 == 0 else "") + words(f" end{i}-"), None, None) for i in range(90)] + [(200, words("own1-") + words(" end1-"), None, None)]

    def shuffled(batches):
        for batch in batches:
            yield batch.sample(frac=1)

    docs = spark.createDataFrame(rows, COLUMNS).mapInPandas(shuffled, COLUMNS).repartition(5).mapInPandas(shuffled, COLUMNS)
    found = {r.doc_id: (r.n_removed, r.n_spans) for r in repeats.remove_repeats(docs).collect()}
    whole = len(rows[-1][1])
    assert found.pop(1) == found.pop(200) == (whole, 1)
    assert all(spans == (i % 3 == 0) and (len(PASSAGE) <= gone <= len(PASSAGE) + 16) == (i % 3 == 0) for i, (gone, spans) in found.items())


def test_personal_data_by_format_and_context(spark):
    """Invented numbers; the last one has no known format but the context of the others."""
    rows = [(i, f"please ring anna at +1 (743) 555-38{i:02d} today", None, None) for i in range(30)] + [(99, "please ring anna at 555-0199-77 today", None, None)]
    found = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert [tuple(x) for x in found[0].base] == [(3, 20, 37)]
    assert found[99].base == [] and [tuple(x) for x in found[99].spans] == [(3, 20, 31)]
    assert personal_data.emails("a@b.co_x@y.zz @q.r " + "a" * 10**5) == [(0, 6), (6, 13)]


def test_personal_data_in_groups_of_digits(spark):
    """Invented numbers without a prefix, after a context that is known from others."""
    rows = [(i, f"please ring anna at +1 (743) 555-38{i:02d} today", None, None) for i in range(30)]
    numbers = ["(743) 555-3824", "743 555 3824", "020 7946 0958", "743.555.3824"]
    rows += [(100 + i, f"please ring anna at {number} today", None, None) for i, number in enumerate(numbers)]
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert [[tuple(x) for x in found[100 + i]] for i in range(4)] == [[(3, 20, 20 + len(number))] for number in numbers]
    values = lambda text: [x["value"] for x in personal_data.identifiers(text) if x["kind"] is None]
    assert values("10.0.0.1 5555 and 1 2 or " + "1234 " * 6) == ["5555"] + ["1234"] * 6


def personal_spans(text):
    """All spans of a known format by plain regular expressions, kind by kind."""
    digits = lambda found: re.sub("[^0-9]", "", found)
    luhn = lambda n: sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(n))) % 10 == 0
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True), (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) <= 255 for p in x.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda x: 13 <= len(digits(x)) <= 19 and luhn(digits(x))), (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 9 <= len(digits(x)) <= 15),
    ]
    return [(kind, *m.span()) for kind, (rule, holds) in enumerate(rules) for m in re.finditer(rule, text) if holds(m[0])]


def test_formats_equal_plain_expressions(spark):
    """Invented texts of fragments that are, or almost are, personal data; null, empty and repeated ones too."""
    rng = np.random.default_rng(8)
    parts = ["a.b@ex.org", "@", "x@y", "10.0.0.1", "10.0.0.256", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (743) 555-3824", "+12", "5", "é ", " ", "  ", ".", "-", "and"]
    texts = [None, "", *("".join(rng.choice(parts, rng.integers(1, 12))) for _ in range(400))]
    rows = [(i % 390, text, None, None) for i, text in enumerate(texts)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, COLUMNS)).collect()
    assert sorted((r.doc_id, [tuple(x) for x in r.base]) for r in found) == sorted((i, personal_spans(text or "")) for i, text, *_ in rows)


def test_identifiers_are_known_from_either_side(spark):
    """Invented numbers: 40 without a known format in known contexts, 40 in contexts of plain numbers."""
    rows = [(i, f"you can phone me under +1 (743) 555-38{i:02d} after lunch break", None, None) for i in range(40)]
    rows += [(100 + i, f"{side[0]} 555-01{i:02d}-77 {side[1]}", None, None) for i in range(40) for side in [("try me under", "some day"), ("or use", "after lunch break")][i % 2 : i % 2 + 1]]
    rows += [(200 + i, f"the part number 555-02{i:02d}-77 is sold out", None, None) for i in range(40)]
    rows += [(300 + i, f"you can phone me under {'9' * 70}{i:02d} after lunch break", None, None) for i in range(2)]
    found = {r.doc_id: len(r.spans) for r in personal_data.find_personal_data(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert np.mean([found[100 + i] for i in range(40)]) >= 0.9 and not any(found[200 + i] for i in range(40)) and found[300] == found[301] == 1


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(size=8) * (1 + i % 5)).tolist()) for i in range(300)] + [(7, None), (300, [None] * 8), (301, [float("nan")] * 8), (302, [0.0] * 8)]
    vectors = topk.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    whole = {i: np.floor(np.array(v) * 256) for i, v in rows[:300] + rows[-1:]}
    found = topk.nearest(vectors, vectors["vec_id"] % 10 == 0, block=9).collect()
    for query in range(0, 300, 10):
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:5]
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == best


def test_mix_meets_targets(spark, none):
    rows = [(i, "word " * (1 + i % 7), "abc"[i % 3], None) for i in range(900)]
    docs = spark.createDataFrame(rows, COLUMNS)
    sampled = mixing.sampling_rows(docs).cache()
    mixed = mixing.with_repeats(sampled, mixing.source_cuts(sampled)).collect()
    for source in "abc":
        own = [r for r in mixed if r.src == source]
        assert abs(sum(r.size * r.repeats for r in own) - own[0].target) <= 7
    assert sum({r.src: r.target for r in mixed}.values()) == pytest.approx(1.5 * sum(r.size for r in mixed))
    assert mixing.mix_sources(docs).count() == sum(r.repeats for r in mixed) and mixing.mix_sources(none).count() == 0


def test_classifiers_on_held_out_rows(spark, small_dir):
    for job, label, least in ((toxicity.document_toxicity, "toxic", 0.9), (quality.document_quality, "quality", 0.9)):
        scored = job(spark, small_dir).filter("held_out").join(spark.read.parquet(os.path.join(small_dir, "labels.parquet")), "doc_id")
        rows = scored.filter(f"{label} is not null").collect()
        assert np.mean([r.predicted == r[label] for r in rows]) >= least


def test_classifiers_without_labels(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert toxicity.drop_toxic(docs, labels).count() == docs.count()
    assert {r.score for r in quality.score_quality(docs, labels).collect()} == {0.5}
