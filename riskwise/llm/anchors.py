"""Finding repeated windows of a fixed length in a corpus without listing them all.

Every window of ``length`` units selects one of its grams, the one with the smallest
hash, as its anchor.  Equal windows select equal anchors, so only anchors, about
one for every ``reach / 2`` units, need to meet across the corpus.  Consecutive
windows with the same anchor are one stretch, and the hash of all units that a
stretch covers is its context: stretches with equal anchors and contexts are equal
window by window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwise.llm.sequences import SpanHasher
from riskwise.llm.tables import shuffle_width, text_blocks

#: A stretch: hash of the anchor, hash of the context, document, first window and number of windows.
STRETCH = {"gram": "<u8", "context": "<u8", "doc": "<i8", "start": "<i8", "count": "<u2"}
#: Windows found to have an earlier equal.
COVER = {"doc": "<i8", "start": "<i8", "length": "<i8"}


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def stretches(values: np.ndarray, first: np.ndarray, ids: np.ndarray, length: int, gram: int) -> dict:
    """The stretches of a block of texts.  Text i has the units ``values[first[i]:first[i + 1]]``."""
    empty = {name: np.zeros(0, dtype=kind) for name, kind in STRETCH.items()}
    if len(values) < length:
        return empty
    hasher = SpanHasher(values)
    grams = hasher.windows(gram)
    bits = np.uint64(max(24, len(grams).bit_length()))
    order = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    anchor = (sliding_minimum(order, length - gram + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    owner = np.repeat(np.arange(len(ids)), np.diff(first))[:len(anchor)]
    inside = np.arange(len(anchor)) + length <= first[1:][owner]
    at = np.flatnonzero(inside)
    if not len(at):
        return empty
    new = np.ones(len(at), dtype=bool)
    new[1:] = (anchor[at[1:]] != anchor[at[:-1]]) | (owner[at[1:]] != owner[at[:-1]])
    begin = np.flatnonzero(new)
    count = np.diff(begin, append=len(at))
    start = at[begin]
    text = owner[start]
    return {"gram": grams[anchor[start]], "context": hasher.spans(start, start + count + length - 1),
            "doc": ids[text], "start": start - first[text], "count": count.astype("<u2")}


def pick(columns: dict, rows: np.ndarray) -> dict:
    return {name: column[rows] for name, column in columns.items()}


def pack(columns: dict, kinds: dict) -> dict[str, bytes]:
    return {name: columns[name].astype(kind).tobytes() for name, kind in kinds.items()}


def unpack(table: pa.Table, kinds: dict) -> dict:
    """Columns of packed numbers joined over all rows."""
    return {name: np.frombuffer(b"".join(table[name].to_pylist()), dtype=kind) for name, kind in kinds.items()}


def same_class(columns: dict, across_documents: bool) -> tuple[dict, np.ndarray, np.ndarray]:
    """Sort stretches by anchor, context and place; return them, where a class of equal
    ones begins, and which have an equal at an earlier place (in an earlier document
    if ``across_documents``)."""
    order = np.lexsort((columns["start"], columns["doc"], columns["context"], columns["gram"]))
    rows = pick(columns, order)
    new = np.ones(len(order), dtype=bool)
    new[1:] = (rows["gram"][1:] != rows["gram"][:-1]) | (rows["context"][1:] != rows["context"][:-1])
    if across_documents:
        first = rows["doc"][np.flatnonzero(new)][np.cumsum(new) - 1] if len(order) else rows["doc"]
        return rows, new, rows["doc"] > first
    return rows, new, ~new


def covers_of(rows: dict, length: int) -> dict:
    return {"doc": rows["doc"], "start": rows["start"], "length": rows["count"].astype("<i8") + length - 1}


def part_count(docs: DataFrame, text: str, bytes_each: int = 64_000_000) -> int:
    """How many groups the anchors of all texts are divided into.  A group is held in memory, and
    its anchors take about as much as the text they come from, so the number grows with the texts."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(4 * shuffle_width(docs.sparkSession), -(-total // bytes_each))


def by_part(part: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each part with the places that have it, in their order."""
    order = np.argsort(part, kind="stable")
    numbers, first = np.unique(part[order], return_index=True)
    for number, begin, end in zip(numbers.tolist(), first, [*first[1:], len(order)]):
        yield number, order[begin:end]


def gather(docs: DataFrame, units: Callable, length: int, gram: int, across_documents: bool,
           parts: int) -> DataFrame:
    """Rows of packed stretches by ``part`` of the anchors' hashes, one of ``parts``.  Of equal stretches in
    one block only the first is sent on; the others are already known to be covered,
    and travel in the ``cover_`` columns.  So an anchor that is frequent everywhere
    reaches its task once for each block at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_blocks(batches):
            values, first = units(texts)
            rows, _, late = same_class(stretches(values, first, np.array(ids, dtype=np.int64), length, gram),
                                       across_documents)
            covers = covers_of(pick(rows, late), length)
            rows = pick(rows, ~late)
            out = []
            for number, chosen_rows in by_part((rows["gram"] % np.uint64(parts)).astype(np.int64)):
                chosen = pack(pick(rows, chosen_rows), STRETCH)
                out.append({"part": number, **chosen, **{f"cover_{name}": b"" for name in COVER}})
            if len(covers["doc"]):
                spread = int(covers["doc"][0]) % parts
                out.append({"part": spread, **{name: b"" for name in STRETCH},
                            **{f"cover_{name}": value for name, value in pack(covers, COVER).items()}})
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=schema)

    names = [*STRETCH, *[f"cover_{name}" for name in COVER]]
    schema = pa.schema([("part", pa.int32()), *[(name, pa.binary()) for name in names]])
    return docs.mapInArrow(run, "part int, " + ", ".join(f"`{name}` binary" for name in names))


def marks_by_document(marks: DataFrame, name: str) -> DataFrame:
    """``id`` and the list ``name`` of all columns but ``doc``."""
    fields = [column for column in marks.columns if column != "doc"]
    return marks.groupBy(F.col("doc").alias("id")).agg(F.collect_list(F.struct(*fields)).alias(name))
