"""Corpus operators against brute force on small tables, odd rows included.

All texts and personal data here are made up for the tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from riskwise.llm import (anchors, bpe, licenses, line_dedup, mixing, near_dups, passage_dedup, pseudonyms,
                          quality, substring_dedup, vector_search)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, part int, window int, size int"


def corpus() -> dict[int, str | None]:
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]

    def prose(n: int) -> str:
        return " ".join(rng.choice(vocabulary) + rng.choice(["", "", "", ".\n"]) for _ in range(n))

    shared, base = prose(70), prose(160)
    texts: list[str | None] = [prose(rng.randint(1, 200)) for _ in range(30)]
    texts += [prose(40) + " " + shared + " " + prose(30) for _ in range(12)]
    for _ in range(15):
        words = base.split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [base] * 6 + [None, "", " \n\t ", "one", "one", "A b", "a  B", "x" * 700, "é" * 150, "ab" * 260]
    return dict(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "hot" if i % 3 else None, 1, 2, 3) for i, t in corpus().items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def test_repeated_bytes(docs, empty, monkeypatch):
    seen: set[bytes] = set()
    expected = {}
    for i, text in sorted(corpus().items()):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - 99):
            if raw[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(raw[at:at + 100])
        kept = bytes(b for b, dropped in zip(raw, gone) if not dropped)
        expected[i] = (len(raw), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept)
    for crowd in (substring_dedup.CROWD, 1):
        monkeypatch.setattr(substring_dedup, "CROWD", crowd)
        found = substring_dedup.remove_repeated_bytes(docs).collect()
        assert {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in found} == expected
    assert substring_dedup.remove_repeated_bytes(empty).collect() == []


def test_interval_tree_finds_the_longest_earlier_match():
    rng = random.Random(1)
    for _ in range(300):
        suffixes = [(bytes(rng.choices(b"ab", k=rng.randint(1, 6))), (rng.randint(0, 9), i)) for i in range(6)]
        expected = {}
        for text, place in suffixes:
            matches = [len(os.path.commonprefix([text, other])) for other, at in suffixes if at < place]
            if matches:
                expected[place] = max(matches)
        assert {late: n for late, _, n in substring_dedup.interval_tree(sorted(suffixes))} == expected


def test_repeated_passages(docs, empty):
    first: dict[tuple, int] = {}
    expected = {}
    for i, text in sorted(corpus().items()):
        words, gone = words_of(text), set()
        for at in range(len(words) - 49):
            if first.setdefault(tuple(words[at:at + 50]), i) < i:
                gone.update(range(at, at + 50))
        expected[i] = (len(words), len(gone), " ".join(w for at, w in enumerate(words) if at not in gone))
    assert {r[0]: tuple(r[1:]) for r in passage_dedup.remove_repeated_passages(docs).collect()} == expected
    assert passage_dedup.remove_repeated_passages(empty).collect() == []


def test_groups_of_anchors_grow_with_the_texts(docs, empty, monkeypatch):
    many = anchors.part_count(docs, "text", bytes_each=20)
    assert many > 1000 and anchors.part_count(docs, "text") == anchors.part_count(empty, "text") < 1000
    few = [sorted(map(str, f(docs).collect())) for f in (passage_dedup.remove_repeated_passages, substring_dedup.remove_repeated_bytes)]
    monkeypatch.setattr(anchors, "part_count", lambda *_: many)
    assert few == [sorted(map(str, f(docs).collect())) for f in (passage_dedup.remove_repeated_passages, substring_dedup.remove_repeated_bytes)]


def test_count_min_never_counts_too_little():
    keys = np.random.default_rng(0).integers(0, 500, 5000).astype(np.uint64)
    left, right = passage_dedup.CountMin(256), passage_dedup.CountMin(256)
    left.add(keys[:2000])
    right.add(keys[2000:])
    left.merge(right)
    values, counts = np.unique(keys, return_counts=True)
    assert (left.estimate(values) >= counts).all()


def test_near_duplicates(docs, empty):
    sets = {}
    for i, text in corpus().items():
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
        if all(component[c] == c for c in component.values()):
            break
    found = near_dups.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), component[i]) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert near_dups.near_duplicates(empty).collect() == []


def test_pipeline_keeps_one_of_documents_that_are_four_fifths_alike(spark):
    words = [f"w{i}" for i in range(54)]
    texts = [words, words[:-5] + [f"v{i}" for i in range(5)],       # 45 of 55 shingles are shared
             words[:-7] + [f"u{i}" for i in range(7)]]              # 43 of 57
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, table, "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]


def test_repeated_lines(docs, empty):
    seen: set[tuple] = set()
    expected = {}
    for i, text in sorted(corpus().items()):
        lines = (text or "").split("\n")
        filled, gone = [k for k, line in enumerate(lines) if WORD.search(line)], set()
        for n, at in [(n, at) for n in (1, 2, 3) for at in range(len(filled) - n + 1)]:
            run = tuple(lines[k] for k in filled[at:at + n])
            if n < 3 and len(words_of(" ".join(run))) < 50:
                continue
            if run in seen:
                gone.update(filled[at:at + n])
            seen.add(run)
        expected[i] = (text if text is None else "\n".join(x for k, x in enumerate(lines) if k not in gone), len(gone))
    found = line_dedup.remove_repeated_runs(docs)
    assert found.columns == [*docs.columns, "n_removed_lines"]
    assert {r.doc_id: (r.text, r.n_removed_lines) for r in found.collect()} == expected
    assert line_dedup.remove_repeated_runs(empty).collect() == []


def test_repeated_passages_on_one_or_two_lines(spark):
    long, short = " ".join(f"w{i}" for i in range(50)), " ".join(f"v{i}" for i in range(49))
    half, rest = " ".join(f"a{i}" for i in range(30)), " ".join(f"b{i}" for i in range(20))
    texts = [f"{long}\n{short}", f"one\n{long}\ntwo", long, f"{short}\nthree", f"{half}\n{rest}", f"{half}\n\n{rest}\nfour"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_removed_lines) for r in line_dedup.remove_repeated_runs(table).collect()}
    assert found == {0: (texts[0], 0), 1: ("one\ntwo", 1), 2: ("", 1), 3: (texts[3], 0), 4: (texts[4], 0),
                     5: ("\nfour", 2)}


def test_text_statistics_and_rules(spark, docs, empty):
    for row in quality.text_statistics(docs).collect():
        words = words_of(corpus()[row.doc_id])
        grams = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        covered = {k + j for k, gram in enumerate(grams) if grams.count(gram) > 1 for j in range(5)}
        lines = [x for x in (corpus()[row.doc_id] or "").split("\n") if WORD.search(x)]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
    rng = random.Random(5)
    made = [(i, " ".join(f"w{rng.randrange(900)}" + "$#"[i % 2] * (i % 4 == 0) for _ in range(60))) for i in range(400)]
    statistics = quality.text_statistics(spark.createDataFrame(made, "doc_id long, text string"))
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)], "doc_id long, quality int")
    rules = quality.learn_rules(statistics, labels)
    verdicts = {r.doc_id: r.kept for r in quality.judge(statistics, rules).collect()}
    assert all(verdicts[i] == (i % 4 > 0) for i in range(200, 400))    # documents without a label
    assert quality.learn_rules(statistics, labels.limit(0)) == []
    assert quality.judge(quality.text_statistics(empty), []).collect() == []


def test_mixing_follows_rates_and_seed(spark, docs, empty):
    many = spark.range(40_000).selectExpr("id AS doc_id", "'some text' AS text", "if(id % 4 = 0, 'small', null) AS source")
    rates = mixing.source_rates(many)
    assert {r.source: round(r.rate, 6) for r in rates.collect()} == {"small": 2.0, None: round(2 / 3, 6)}
    counts = {r.source: r["count"] for r in mixing.mix(many, rates).groupBy("source").count().collect()}
    assert abs(counts["small"] - 20_000) < 800 and abs(counts[None] - 20_000) < 800
    once, again = (mixing.mix(docs, mixing.source_rates(docs)).collect() for _ in range(2))
    assert sorted(map(str, once)) == sorted(map(str, again))
    large = spark.createDataFrame([("small", 40.0), (None, 0.0)], "source string, rate double")
    mean = mixing.mix(many, large).count() / 10_000
    assert abs(mean - 40) < 0.5
    assert mixing.mix(empty, mixing.source_rates(empty)).collect() == []


def test_byte_pairs_match_the_reference_encoder(docs, empty):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    known = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in bpe.decode(bpe.encode(docs, ranks), ranks).collect():
        text = corpus()[row.doc_id] or ""
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == known.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert bpe.encode(empty, ranks).collect() == []
    table = bpe.PerfectHash(list(ranks)[:3000])
    assert sorted(table.find(k) for k in list(ranks)[:3000]) == list(range(3000)) and table.find(b"not there") == -1


def test_licenses_and_inheritance(spark):
    files = spark.createDataFrame([
        ("a/LICENSE", "Released under the MIT License."), ("a/x.txt", "plain prose"), ("a/b/c/y.txt", None),
        ("a/b/LICENSE.md", "text\nLicensed under the Apache License, Version 2.0."), ("a/b/z.txt", ""),
        ("other/q.txt", "no statement"), ("other/own.txt", "Licensed under CC BY-NC 4.0."), (None, "x"),
    ], "path string, text string")
    found = {r.path: (r.license, r.origin, r.license_from) for r in licenses.scan_licenses(files).collect()}
    assert found == {
        "a/LICENSE": ("MIT", "own", "a/LICENSE"), "a/x.txt": ("MIT", "inherited", "a/LICENSE"),
        "a/b/c/y.txt": ("Apache-2.0", "inherited", "a/b/LICENSE.md"),
        "a/b/LICENSE.md": ("Apache-2.0", "own", "a/b/LICENSE.md"),
        "a/b/z.txt": ("Apache-2.0", "inherited", "a/b/LICENSE.md"), "other/q.txt": (None, "none", None),
        "other/own.txt": ("CC-BY-NC-4.0", "own", "other/own.txt"), None: (None, "none", None)}
    assert licenses.scan_licenses(files.limit(0)).collect() == []


def test_vector_search_recall_and_odd_vectors(spark):
    points = np.random.default_rng(2).normal(size=(1500, 16))
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(2000, None), (2100, [0.0] * 16), (2200, [float("nan")] * 16), (2300, [None] * 16), (2400, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest(table, "id % 100 = 0", stretch=150).collect()
    hits = 0
    for query in range(0, 1500, 100):
        distance = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        best = [i for i in np.argsort(distance, kind="stable") if i != query][:10]
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [m[0] for m in mine] == list(range(1, 11))
        assert np.allclose([m[2] for m in mine], [distance[m[1]] for m in mine], rtol=1e-12)
        hits += len({m[1] for m in mine} & set(best))
    assert hits >= 0.9 * 150 and {r.query_id for r in found} == set(range(0, 1500, 100))
    assert vector_search.nearest(table.limit(0), "id % 100 = 0").collect() == []


@pytest.mark.parametrize("length", [1, 1e6])
def test_vector_search_recall_on_many_stretches_and_beside_a_far_vector(spark, length):
    points = np.random.default_rng(3).normal(size=(4000, 24))
    points[1] *= length
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in vector_search.nearest(table, "id % 100 = 0", stretch=40).collect()}
    hits = 0
    for query in range(0, 4000, 100):
        distance = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        hits += sum((query, int(i)) in found for i in np.argsort(distance)[1:11])
    assert hits >= 0.9 * 400


def test_pseudonyms_keep_format_and_return(spark):
    text = ("Mail jo.doe27@example.com from 10.0.3.255 on 2024-02-29, 3/4/1999 or 31/12/2020; "
            "card 4111 1111 1111 1111, phone +1 (212) 555-0199, 123-45-6789, GB82 WEST 1234 5698 7654 32.")
    clean = "Not personal: 4111111111111112, 2023-02-29, 999.1.1.1 and 000-12-3456 é."
    table = spark.createDataFrame([(1, text), (2, text + clean), (3, clean), (4, None), (5, "")], "doc_id long, text string")
    changed = pseudonyms.pseudonymise(table, b"test key")
    rows = {r.doc_id: r for r in changed.collect()}
    assert rows[1].n_pseudonyms == 9 and rows[2].text == rows[1].text + clean
    assert re.sub("[a-z]", "a", re.sub(r"\d+", "9", rows[1].text)).count("9") == re.sub(r"\d+", "9", text).count("9")
    assert (rows[3].text, rows[3].n_pseudonyms, rows[4].text, rows[5].text) == (clean, 0, None, "")
    back = {r.doc_id: r.text for r in pseudonyms.pseudonymise(changed, b"test key", back=True).collect()}
    assert back == {1: text, 2: text + clean, 3: clean, 4: None, 5: ""}
    for size in (2, 10, 97, 1000):
        images = {pseudonyms.permute(i, size, b"k", "test") for i in range(size)}
        assert images == set(range(size))
