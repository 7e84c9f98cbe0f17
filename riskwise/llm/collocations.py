"""Phrases whose words stand together more often than apart, by prefix-free parsing.

Texts are cut into chunks wherever three consecutive words hash to a trigger, so equal
passages are cut alike wherever they stand.  Each chunk also holds the three words
that begin the next one.  Equal chunks are one entry of a dictionary with its frequency,
and phrases are counted inside the entries, weighted by it.  A phrase that begins in the
overlap belongs to the next chunk, so every occurrence counts once.

A phrase can only be frequent if its parts are.  Single words are counted first, then
pairs of frequent words, then longer phrases of frequent pairs.  What is frequent is told
to the tasks by a bit table of fixed size: it may let a rare phrase pass, which is then
counted and dropped, but never holds back a frequent one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskwise.llm.sequences import Words, combine, mix
from riskwise.llm.tables import text_blocks
from riskwise.session import cut_lineage

#: Words of a trigger, and so of the overlap: one less than the longest phrase.
OVERLAP = 3
LONGEST = OVERLAP + 1
#: One of so many places begins a chunk.
SPACING = np.uint64(40)
#: Bits of the table of frequent phrases: 16 MB at any corpus size.
TABLE_BITS = 1 << 27

#: A-Z in lower case, tabs as spaces, and the marks that end a piece as newlines.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")


def plain(text: bytes) -> bytes:
    """Lower-case pieces, one a line, with single spaces between words."""
    return re.sub(rb"  +", b" ", text.translate(_PLAIN)).strip(b" \n") + b"\n"


def slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes from ``starts`` to ``ends`` as strings."""
    sizes = ends - starts
    offsets = np.zeros(len(starts) + 1, dtype=np.int64)
    np.cumsum(sizes, out=offsets[1:])
    taken = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(taken)).cast(pa.string())


def parse(docs: DataFrame, text: str = "text", group: str = "lang") -> DataFrame:
    """The dictionary: ``lang`` (``und`` where null), ``chunk``, its number of ``words``
    without the overlap, and ``n``, how often it stands in the texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, texts in text_blocks(batches):
            texts = [plain(raw) for raw in texts]
            words = Words(texts)
            count = len(words.starts)
            if not count:
                continue
            owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
            begins = np.zeros(count, dtype=bool)
            triggers = combine(words.hashes, OVERLAP) % SPACING == 0
            begins[:len(triggers)] = triggers & (owner[:len(triggers)] == owner[OVERLAP - 1:])
            begins[words.first[:-1][np.diff(words.first) > 0]] = True
            first = np.flatnonzero(begins)
            after = np.append(first[1:], count)
            last = np.append(owner[first[1:]] != owner[first[:-1]], True)
            # the last chunk of a text goes up to the newline that ends it, the others end with a word
            text_ends = np.cumsum([len(raw) + 1 for raw in texts]) - 1
            overlap_ends = words.ends[np.minimum(after + OVERLAP, count) - 1]
            ends = np.where(last, text_ends[owner[first]], overlap_ends)
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()).take(pa.array(owner[first])), slices(words.data, words.starts[first], ends),
                 pa.array(after - first)], names=["lang", "chunk", "words"])

    named = docs.select(F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    return (named.mapInArrow(run, "lang string, chunk string, words long")
            .groupBy("lang", "chunk", "words").agg(F.count("*").alias("n")))


def _keys(hashes: np.ndarray, size: int, langs: list[str], owner: np.ndarray) -> np.ndarray:
    """One number for each ``size`` consecutive words and their language."""
    known = {lang: int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest()) for lang in set(langs)}
    salt = np.array([known[lang] for lang in langs], dtype=np.uint64)
    grams = combine(hashes, size)
    return mix(grams ^ salt[owner[:len(grams)]])


def count_phrases(dictionary: DataFrame, sizes: list[int], least: int, parts: DataFrame | None = None,
                  part_size: int = 0) -> DataFrame:
    """``lang``, ``phrase``, ``size`` and ``n`` of all phrases of these ``sizes`` (in words) that
    stand ``least`` times or more.  ``parts`` has all phrases of ``part_size`` words that do."""
    table = None if parts is None else dictionary.sparkSession.sparkContext.broadcast(bit_table(parts, part_size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].to_pylist()
            words = Words([chunk.encode() for chunk in batch["chunk"].to_pylist()])
            owner = np.repeat(np.arange(len(langs)), np.diff(words.first))
            piece = np.cumsum(words.data == 10)[words.starts] + owner
            own = np.arange(len(owner)) - words.first[owner] < batch["words"].to_numpy()[owner]
            times = batch["n"].to_numpy()
            if table is not None:
                slots = _keys(words.hashes, part_size, langs, owner) % np.uint64(TABLE_BITS)
                frequent = (table.value[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1
            for size in sizes:
                count = len(owner) - size + 1
                if count <= 0:
                    continue
                fits = own[:count] & (piece[:count] == piece[size - 1:])
                if table is not None:
                    for shift in range(size - part_size + 1):
                        fits &= frequent[shift:shift + count]
                at = np.flatnonzero(fits)
                if not len(at):
                    continue
                keys = _keys(words.hashes, size, langs, owner)[at]
                order = np.argsort(keys)
                begin = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
                shown = at[order[begin]]
                yield pa.RecordBatch.from_arrays(
                    [batch["lang"].take(pa.array(owner[shown])), slices(words.data, words.starts[shown], words.ends[shown + size - 1]),
                     pa.array(np.full(len(shown), size, dtype=np.int32)),
                     pa.array(np.add.reduceat(times[owner[at[order]]], begin))], names=["lang", "phrase", "size", "n"])

    return (dictionary.mapInArrow(run, "lang string, phrase string, size int, n long")
            .groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def bit_table(phrases: DataFrame, size: int) -> np.ndarray:
    """A table of ``TABLE_BITS`` bits with those set that phrases of ``size`` words hash to.  It is
    put together by Spark, so the driver gets the table at most, not the phrases."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].to_pylist()
            words = Words([phrase.encode() for phrase in batch["phrase"].to_pylist()])
            owner = np.repeat(np.arange(len(langs)), np.diff(words.first))
            slots = _keys(words.hashes, size, langs, owner)[words.first[:-1]] % np.uint64(TABLE_BITS)
            yield pa.RecordBatch.from_arrays([pa.array((slots >> np.uint64(5)).astype(np.int64)),
                                              pa.array(np.int64(1) << (slots & np.uint64(31)).astype(np.int64))], names=["cell", "bits"])

    cells = (phrases.select("lang", "phrase").mapInArrow(run, "cell long, bits long")
             .groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow())
    table = np.zeros(TABLE_BITS // 32, dtype="<u4")
    table[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return table.view(np.uint8)


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered_percent: int = 80) -> DataFrame:
    """The ``top`` phrases of two to four words of each language: ``lang``, ``rank``, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` and ``score``.

    Texts are compared in lower case (A-Z), and phrases do not cross line ends or any of
    ``.,;:!?``.  A phrase stands ``a`` times, ``least`` or more, among the language's ``n`` words.
    Cut in two, its parts stand ``l`` and ``r`` times, and the cut scores two million times
    ``a / (l + r)``, rounded down; its lowest-scoring cut counts, the first of equal ones.  A
    phrase inside a longer one that stands ``covered_percent`` of its times or more is left
    out.  Ties go to the larger ``a``, then to the smaller phrase.  A null language is ``und``;
    null and empty texts have no words."""
    dictionary = cut_lineage(parse(docs), "chunks")
    words = cut_lineage(count_phrases(dictionary, [1], least), "words")
    pairs = cut_lineage(count_phrases(dictionary, [2], least, words, 1), "pairs")
    longer = cut_lineage(count_phrases(dictionary, list(range(3, LONGEST + 1)), least, pairs, 2), "longer")
    phrases = pairs.unionByName(longer)
    parts = words.unionByName(phrases).select("lang", "phrase", "n")

    def part(name: str, count: str) -> DataFrame:
        return parts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))

    split = phrases.select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("_words"))
    cuts = split.select("lang", "phrase", "a", "_words", F.explode(F.expr("sequence(1, size - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr("array_join(slice(_words, 1, k), ' ')").alias("_left"),
        F.expr("array_join(slice(_words, k + 1, size(_words) - k), ' ')").alias("_right"))
    scored = cuts.join(part("_left", "l"), ["lang", "_left"]).join(part("_right", "r"), ["lang", "_right"]).withColumn(
        "score", F.expr("(2000000 * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)"))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = split.where("size > 2").select("lang", "a", F.explode(F.expr("""
        flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1),
            i -> array_join(slice(_words, i, n), ' '))))""")).alias("phrase"))
    covering = inner.groupBy("lang", "phrase").agg(F.max("a").alias("_most"))
    kept = best.join(covering, ["lang", "phrase"], "left").where(
        f"_most is null or 100 * cast(_most as decimal(20, 0)) < {covered_percent} * cast(a as decimal(20, 0))")
    totals = dictionary.groupBy("lang").agg(F.sum(F.col("words") * F.col("n")).alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
