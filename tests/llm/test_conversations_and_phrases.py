"""Chat formatting, the prefix trie, phrases and pipeline stages against brute force.

All texts and conversations here are made up for the tests."""

from __future__ import annotations

import hashlib
import json
import random
import re
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from riskwise.llm import chat, collocations, prefix_trie, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TURNS = "conv_id long, turn long, role string, text string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def conversations() -> list[tuple]:
    rng = random.Random(8)
    rows = []
    for conv in range(60):
        for turn in range(rng.randint(1, 9)):
            rows.append((conv, turn, rng.choice(["user", "assistant"]), f"say {rng.randrange(3)}"))
    rows += [(60, turn, "user", "a long one") for turn in range(300)]
    rows += [(61, None, None, None), (61, 0, "user", ""), (62, 0, "user", "é<|im_end|>\n"), (62, 0, "user", "é<|im_end|>\n"),
             (63, 0, "assistant", "<\\|im_start|> <|"), (63, 1, "assistant|<", "|>"), (None, 0, "user", "nobody's")]
    return rows


def grouped(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    found = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if conv is not None:
            found[conv].append((role or "", text or ""))
    return found


def test_formatted_conversations_read_back(spark):
    found = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(conversations(), TURNS)).collect()}
    expected = grouped(conversations())
    assert found.keys() == expected.keys()
    for conv, turns in expected.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        assert tuple(found[conv])[1:5] == (
            len(turns), sha("".join(f"{role}\n{text}\n" for role, text in turns)), len(learned), sha(learned))
    assert chat.conversation_digests(spark.createDataFrame([], TURNS)).collect() == []


def test_parts_become_placeholders_in_order(spark):
    parts = [{"type": "text", "text": "see <|image|> "}, {"type": "image", "ref": "a.png", "width": 57, "height": 28},
             {"type": "document", "ref": "d.pdf", "parts": ["page ", {"type": "audio", "ref": "s.wav", "seconds": 1.5}]},
             {"type": "video", "ref": 7}, None, {"type": "document", "pages": "two"}, {"type": "image", "width": float("1e400")}]
    deep = "[" * 100_000 + "]" * 100_000
    rows = [(1, 0, "assistant", "unused", json.dumps(parts)), (1, 1, "user", "plain", None), (1, 2, "user", "as text", "{broken"),
            (1, 3, "user", "deep", deep)]
    turns = {r.turn: r for r in chat.format_turns(spark.createDataFrame(rows, TURNS + ", formatted string"), parts="formatted").collect()}
    first = turns[0]
    assert chat.read_turn(first.formatted) == (
        "assistant", "see <|image|> <|image|><|document|>page <|audio|><|file|><|document|><|image|>")
    assert [(a.kind, a.reference, a.tokens) for a in first.attachments] == [
        ("image", "a.png", 3), ("document", "d.pdf", 1), ("audio", "s.wav", 38), ("file", "7", 1), ("document", None, 512),
        ("image", None, 1)]
    assert first.attachment_tokens == 556
    assert all(first.formatted[a.place:].startswith(f"<|{a.kind}|>") for a in first.attachments)
    assert [chat.unescape(first.formatted[r.start:r.end]) for r in first.loss] == ["see <|image|> ", "page "]
    assert [chat.read_turn(turns[i].formatted)[1] for i in (1, 2, 3)] == ["plain", "as text", "deep"]
    assert not turns[1].loss


@pytest.mark.parametrize("block", [prefix_trie.BLOCK, 5])
def test_trie_totals(spark, block):
    table = spark.createDataFrame(conversations(), TURNS)
    ids = spark.createDataFrame([(c,) for c in [*range(64), 90, 91]], "conv_id long")
    turns = grouped(conversations()) | {90: [], 91: []}
    members = defaultdict(list)
    for conv in sorted(turns):
        for depth in range(len(turns[conv]) + 1):
            members[tuple(turns[conv][:depth])].append(conv)
    children = Counter(prefix[:-1] for prefix in members if prefix)
    leaves, saved = Counter(), Counter()
    for prefix, inside in members.items():
        words = len(WORD.findall(prefix[-1][1])) if prefix else 0
        for depth in range(len(prefix) + 1):
            leaves[prefix[:depth]] += prefix not in children
            saved[prefix[:depth]] += (len(inside) - 1) * words
    expected = {(inside[0], len(prefix)): (
        members[prefix[:-1]][0] if prefix else None, len(inside), children[prefix], leaves[prefix], saved[prefix],
        sha(",".join(str(c) for c in inside if len(turns[c]) == len(prefix)))) for prefix, inside in members.items()}
    found = prefix_trie.trie_with_members(prefix_trie.number_turns(table), ids, block).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in found} == expected
    empty = prefix_trie.trie_with_members(prefix_trie.number_turns(table.limit(0)), ids.limit(0), block)
    assert empty.collect() == []


def test_phrases(spark):
    rng = random.Random(5)
    vocabulary = ["Ab", "b", "c,", "d", "é", "f.\n", "g\th", "ij"]
    texts = [" ".join(rng.choices(vocabulary, [9, 6, 5, 4, 3, 2, 2, 1], k=rng.randint(0, 120))) for _ in range(90)]
    texts += [texts[0]] * 40 + ["x " * 5000, None, "", " ;; \n"]
    rows = [(t, [None, "und", "de"][i % 3], i) for i, t in enumerate(texts)]
    counts, totals = Counter(), Counter()
    for text, lang, _ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i:i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    frequent = {key: a for key, a in counts.items() if a >= 30 and len(key[1]) > 1}
    covered = {(lang, words[i:i + n]) for (lang, words), a in frequent.items() for n in range(2, len(words))
               for i in range(len(words) - n + 1) if 100 * a >= 80 * counts[lang, words[i:i + n]]}
    ranked = defaultdict(list)
    for (lang, words), a in frequent.items():
        if (lang, words) not in covered:
            score, _, left, right = min((2_000_000 * a // (l + r), k, l, r) for k in range(1, len(words)) for l, r in [
                (counts[lang, words[:k]], counts[lang, words[k:]])])
            ranked[lang].append((-score, -a, " ".join(words).encode(), left, right))
    expected = {(lang, i, p.decode(), -a, l, r, totals[lang], -score) for lang, found in ranked.items()
                for i, (score, a, p, l, r) in enumerate(sorted(found)[:50], 1)}
    table = spark.createDataFrame(rows, "text string, lang string, n int").repartition(3)
    assert {tuple(r) for r in collocations.collocations(table, top=50).collect()} == expected and expected
    assert collocations.collocations(table.limit(0)).collect() == []


def test_pipeline_stages_and_run(spark, tmp_path):
    rng = random.Random(6)

    def prose(n: int) -> str:
        return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))

    repeated = "\n".join(prose(6) for _ in range(4))
    texts = [prose(60) for _ in range(40)] + [f"{prose(40)}\n{repeated}\n{prose(30)}" for _ in range(2)]
    texts += [texts[0], texts[0] + " more", "too short", None, "spam ham " * 30]
    docs = spark.createDataFrame([(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    stages = dict(corpus_pipeline.STAGES)
    good = stages["quality rules"](spark, docs, str(tmp_path))
    assert good.columns == docs.columns and {r.doc_id for r in good.collect()} == set(range(44))
    shorter = {r.doc_id: r for r in stages["line dedup"](spark, good, str(tmp_path)).collect()}
    assert shorter[40].text == texts[40] and repeated not in shorter[41].text and shorter[41].n_chars == len(shorter[41].text)
    alone = {r.doc_id for r in stages["near-duplicates"](spark, good, str(tmp_path)).collect()}
    assert alone == set(range(42))
    mixed = stages["source mix"](spark, docs, str(tmp_path))
    assert mixed.columns == docs.columns and {r.source for r in mixed.collect()} == {"a", "b"}
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert tokens and {r.doc_id for r in tokens} <= set(range(42)) and all(r.n_tokens == len(r.ids) / 4 for r in tokens)


def test_columns_that_operators_name_themselves(spark):
    from riskwise.llm import line_dedup, mixing
    clash = spark.createDataFrame([(1, "some text", "a", 1, 2, 3, 4, 5)], "doc_id long, text string, source string, "
                                  "_lines int, _starts int, _rate int, _key int, _times int")
    assert [tuple(r)[3:8] for r in line_dedup.remove_repeated_runs(clash).collect()] == [(1, 2, 3, 4, 5)]
    rates = spark.createDataFrame([("a", 30.0)], "source string, rate double")
    assert {tuple(r)[3:8] for r in mixing.mix(clash, rates).collect()} == {(1, 2, 3, 4, 5)}


def test_registered_phrases_read_the_documents(spark, sf0001):
    assert {"lang", "rank", "phrase", "score"} <= set(queries.frequent_collocations(spark, sf0001).columns)
