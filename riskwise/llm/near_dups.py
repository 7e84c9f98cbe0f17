"""Near-duplicate documents by SetSketch registers over word shingles.

Each document's set of shingles is summarised by registers: minima of
exponentially distributed hashes, kept as truncated logarithms.  Bands of equal
registers bring similar documents together; the registers of a pair give a joint
maximum-likelihood estimate of its similarity; pairs that may reach the threshold
are verified on their full sets.  Documents with equal sets are one class from the
start.  Within a band each class is first paired with the band's first one.  Classes
that this leaves apart, but whose estimates are close, form families, and each family
is settled in one task on its full sets.  Only trees of edges are ever written, so a
large group of copies does not become all of its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwise.llm.sequences import Words, combine, mix
from riskwise.llm.tables import inner_join_hot, text_blocks
from riskwise.operators.components import connected_components
from riskwise.session import cut_lineage

SHINGLE = 5
#: Registers of a sketch, cut into bands of ``ROWS``: a pair at similarity 0.8 shares no
#: band once in 20 million times.
REGISTERS = 128
ROWS = 4
#: Registers count in steps of this base, from minima scaled by ``SCALE``.
STEP = 1.001
SCALE = 20.0
#: How many of its standard deviations an estimate may lie below the threshold for the pair
#: still to be verified.
DEVIATIONS = 4.5

_MULTIPLIERS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
_MASKS = mix(np.arange(1001, REGISTERS + 1001, dtype=np.uint64))


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z in lower case.  A text of
    fewer than five words has one shingle of all its words; without words it has none."""
    words = Words(texts, lower=True)
    sets = []
    grams = combine(words.hashes, SHINGLE)
    for begin, end in zip(words.first[:-1], words.first[1:]):
        if end - begin >= SHINGLE:
            sets.append(np.unique(grams[begin:end - SHINGLE + 1]))
        else:
            sets.append(combine(words.hashes[begin:end], end - begin) if end > begin
                        else np.zeros(0, dtype=np.uint64))
    return sets


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """Registers of non-empty sets, one row each."""
    starts = np.zeros(len(sets), dtype=np.int64)
    np.cumsum([len(s) for s in sets[:-1]], out=starts[1:])
    every = np.concatenate(sets)
    lowest = np.empty((REGISTERS, len(sets)), dtype=np.uint64)
    work = np.empty_like(every)
    for j in range(REGISTERS):
        np.bitwise_xor(every, _MASKS[j], out=work)
        np.multiply(work, _MULTIPLIERS[j], out=work)
        np.minimum.reduceat(work, starts, out=lowest[j])
    exponential = -np.log1p(-(lowest.T.astype(np.float64) + 0.5) / 2.0 ** 64)
    level = np.floor(1 - np.log(np.maximum(exponential, 1e-30) / SCALE) / math.log(STEP))
    return np.clip(level, 0, 65535).astype("<u2")


def sketch(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles``, ``set_id`` (equal for equal sets), ``registers`` and the
    hashes of its ``bands``; the last two are empty for a text without words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_blocks(batches):
            sets = shingle_sets(texts)
            full = [i for i, s in enumerate(sets) if len(s)]
            rows = registers([sets[i] for i in full]) if full else np.zeros((0, REGISTERS), dtype="<u2")
            packed, bands = [b""] * len(sets), [[]] * len(sets)
            groups = rows.reshape(len(full), -1, ROWS).astype(np.uint64)
            keys = np.broadcast_to(np.arange(1, groups.shape[1] + 1, dtype=np.uint64), groups.shape[:2])
            for column in range(ROWS):
                keys = mix(keys * np.uint64(65537) + groups[:, :, column])
            for row, i in enumerate(full):
                packed[i], bands[i] = rows[row].tobytes(), keys[row].view(np.int64)
            names = [f"{int(s.sum()):016x}{int(np.bitwise_xor.reduce(mix(s))):016x}" for s in sets]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(names), pa.array(packed, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=[key, "n_shingles", "set_id", "registers", "bands"])

    return docs.select(F.col(key).cast("long"), text).mapInArrow(
        run, f"`{key}` long, n_shingles long, set_id string, registers binary, bands array<long>")


def estimate(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """Maximum-likelihood similarity of pairs from how often the registers of one side
    are larger, smaller or equal, given the sizes of both sets."""
    more = (left > right).sum(axis=-1)[..., None]
    less = (left < right).sum(axis=-1)[..., None]
    share = (n_left / (n_left + n_right))[..., None]
    grid = np.minimum(np.linspace(0, 1, 101), np.minimum(share / (1 - share), (1 - share) / share) - 1e-9)

    def chance(x):
        return np.maximum(-np.log1p(-x * (STEP - 1) / STEP) / math.log(STEP), 1e-12)

    up, down = chance(share - (1 - share) * grid), chance(1 - share - share * grid)
    score = more * np.log(up) + less * np.log(down) + (
        REGISTERS - more - less) * np.log(np.maximum(1 - up - down, 1e-12))
    return np.take_along_axis(grid, score.argmax(axis=-1)[..., None], axis=-1)[..., 0]


def lowest_estimate(threshold: float) -> float:
    """The estimate from which on a pair is verified."""
    return threshold - DEVIATIONS * math.sqrt(threshold * (1 - threshold) / REGISTERS)


def _dealt(members: DataFrame, group: str, block: int) -> DataFrame:
    """Deal the rows of every ``group`` of over ``block`` (its ``size``) to several tasks,
    one for each pair of its blocks, so that any two rows meet in one of them."""
    split = members.withColumn("_blocks", F.ceil(F.col("size") / block).cast("int")).withColumn(
        "_own", F.pmod(F.xxhash64("id"), F.col("_blocks")).cast("int"))
    return (split.withColumn("_other", F.explode(F.expr("sequence(0, _blocks - 1)")))
            .withColumn("low", F.least("_own", "_other")).withColumn("high", F.greatest("_own", "_other"))
            .drop("_blocks", "_own", "_other", "size"))


def _spanning(root: np.ndarray, ids: np.ndarray) -> pa.Table:
    moved = root != np.arange(len(ids))
    return pa.table({"a": ids[root[moved]], "b": ids[moved]})


def likely_families(members: DataFrame, threshold: float, block: int = 2_000) -> DataFrame:
    """Edges ``a``, ``b`` that connect all classes which share a band, lie in different
    components and may reach the threshold by estimate: a tree for each band, not all
    its pairs.

    ``members`` has ``band``, ``id``, ``component``, ``n_shingles``, ``registers`` and the
    band's ``size``."""
    lowest = lowest_estimate(threshold)

    def run(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        groups = table["component"].to_numpy()
        sizes = table["n_shingles"].to_numpy().astype(float)
        rows = np.frombuffer(b"".join(table["registers"].to_pylist()), dtype="<u2").reshape(len(ids), -1)
        root = np.arange(len(ids))
        for i in range(len(ids)):
            others = np.flatnonzero((groups != groups[i]) & (root != root[i])
                                    & (np.minimum(sizes, sizes[i]) >= threshold * np.maximum(sizes, sizes[i])))
            # the estimate lies close to the share of equal registers, which is quicker to find
            equal = (rows[others] == rows[i]).mean(axis=1)
            others = others[equal >= lowest - 0.03]
            if len(others):
                close = estimate(rows[i][None, :], rows[others], np.full(len(others), sizes[i]), sizes[others])
                roots = np.unique(root[np.append(others[close >= lowest], i)])
                root[np.isin(root, roots)] = roots[0]
        return _spanning(root, ids)

    return _dealt(members, "band", block).groupBy("band", "low", "high").applyInArrow(run, "a long, b long").distinct()


def links_in_families(members: DataFrame, percent: int, block: int = 2_000) -> DataFrame:
    """Edges ``a``, ``b`` that connect exactly the classes of a family whose full sets reach
    the threshold.  ``members`` has ``family``, its ``size``, ``id`` and ``shingles``."""
    def run(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        lists = table["shingles"].combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        _, column, held = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(ids)), sizes)
        common = held[column] > 1        # a shingle of one class adds to no intersection
        row, column = row[common], np.unique(column[common], return_inverse=True)[1]
        same = np.zeros((len(ids), len(ids)), dtype=np.float32)
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        for begin in range(0, int(column[-1]) + 1 if len(column) else 0, 2_000):
            first, last = np.searchsorted(column, [begin, begin + 2_000])
            part = np.zeros((len(ids), 2_000), dtype=np.float32)
            part[row[first:last], column[first:last] - begin] = 1
            same += part @ part.T
        union = sizes[:, None] + sizes[None, :] - same
        linked = 100 * same.astype(np.float64) >= percent * union
        root = np.arange(len(ids))
        for i in range(len(ids)):
            roots = np.unique(root[np.flatnonzero(linked[i])])
            if len(roots) > 1:
                root[np.isin(root, roots)] = roots[0]
        return _spanning(root, ids)

    return _dealt(members, "family", block).groupBy("family", "low", "high").applyInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 85, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if ``100 * |intersection| >= percent * |union|`` for their
    shingle sets.  ``component_id`` is the smallest key that links lead to, itself
    included, and ``kept`` marks that document.  A null text and one without words
    have no shingles and are linked with nothing.  Keys must be unique integers."""
    threshold = percent / 100
    lowest = lowest_estimate(threshold)
    sketches = cut_lineage(sketch(docs, key, text), "sketches")
    filled = sketches.where("n_shingles > 0")
    classes = cut_lineage(filled.groupBy("set_id").agg(
        F.min(key).alias("id"), F.count("*").alias("copies")), "classes")
    leaders = filled.join(classes.select(F.col("id").alias(key)), key, "left_semi").withColumnRenamed(key, "id")
    banded = leaders.select("id", F.explode("bands").alias("band"))
    bands = cut_lineage(banded.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("size"))
                        .where("size > 1"), "bands")
    places = cut_lineage(inner_join_hot(banded, bands, "band", "size"), "places")
    sketched = leaders.select("id", "n_shingles", "registers")

    def ends(side: str) -> DataFrame:
        return sketched.select(F.col("id").alias(side), F.col("n_shingles").alias(f"n_{side}"),
                               F.col("registers").alias(f"r_{side}"))

    stars = places.where("id > first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    measured = stars.join(ends("a"), "a").join(ends("b"), "b").where(
        f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")

    def hopeful(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sides = [np.frombuffer(b"".join(batch[f"r_{s}"].to_pylist()), dtype="<u2")
                         .reshape(batch.num_rows, -1) for s in "ab"]
                sizes = [batch[f"n_{s}"].to_numpy().astype(float) for s in "ab"]
                yield batch.select(["a", "b"]).filter(pa.array(estimate(*sides, *sizes) >= lowest))

    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sets = cut_lineage(_sets_of(texts, places.select("id").distinct()), "sets")
    links = cut_lineage(_verified(measured.select("a", "b", "n_a", "n_b", "r_a", "r_b")
                                  .mapInArrow(hopeful, "a long, b long"), sets, percent), "links")
    joined = connected_components(links)
    grouped = (places.join(joined, "id", "left")
               .withColumn("component", F.coalesce("component", "id")))
    mixed = cut_lineage(grouped.groupBy("band").agg(F.min("component").alias("_low"), F.max("component").alias("_high"))
                        .where("_low < _high").select("band"), "mixed")
    open_places = grouped.join(mixed, "band", "left_semi").join(sketched, "id")
    likely = likely_families(open_places.select("band", "size", "id", "component", "n_shingles", "registers"), threshold)
    likely = cut_lineage(likely, "likely")
    # every link that is still missing lies within one family of likely ones
    families = connected_components(links.unionByName(likely)).withColumnRenamed("component", "family")
    touched = families.join(likely.select(F.col("a").alias("id")), "id", "left_semi").select("family").distinct()
    families = families.join(touched, "family", "left_semi")
    counted = families.join(families.groupBy("family").agg(F.count("*").alias("size")), "family")
    more = links_in_families(counted.join(sets, "id").select("family", "size", "id", "shingles"), percent)
    components = connected_components(links.unionByName(more))
    leader = classes.join(components, "id", "left").select(
        "set_id", "copies", F.coalesce("component", "id").alias("component_id"))
    found = inner_join_hot(filled.select(key, "n_shingles", "set_id"), cut_lineage(leader, "leaders"), "set_id", "copies")
    alone = sketches.where("n_shingles = 0").select(key, "n_shingles", F.col(key).alias("component_id"))
    return (found.select(key, "n_shingles", "component_id").unionByName(alone)
            .withColumn("kept", F.col(key) == F.col("component_id")))


def _sets_of(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, block in text_blocks(batches):
            sets = [s.view(np.int64) for s in shingle_sets(block)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sets, pa.list_(pa.int64()))],
                                             names=["id", "shingles"])

    return texts.join(wanted, "id", "left_semi").select("id", "text").mapInArrow(
        run, "id long, shingles array<long>")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach the threshold."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("_b"))
    both = pairs.join(left, "a").join(right, "b").select(
        "a", "b", F.size(F.array_intersect("_a", "_b")).alias("same"), (F.size("_a") + F.size("_b")).alias("total"))
    return both.where(f"100 * same >= {percent} * (total - same)").select("a", "b")
