"""Removal of repeated word passages.

Windows of consecutive words are brought together by their anchors, which decide what
is shuffled.  Within a task, a count-min sketch of its anchors sorts out those that occur
once: a sketch never counts too little, so none that is repeated is lost.  The windows
behind the other anchors are then grouped exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwise.llm import anchors
from riskwise.llm.sequences import SpanHasher, Words, mix
from riskwise.llm.tables import text_blocks

MARKS = "doc long, start long, length long, open boolean"


class CountMin:
    """Counts of 64-bit keys that may be too large but never too small."""

    def __init__(self, width: int, depth: int = 3):
        self.cells = np.zeros((depth, width), dtype=np.int64)

    def _places(self, keys: np.ndarray) -> Iterator[np.ndarray]:
        for row in range(len(self.cells)):
            yield (mix(keys + np.uint64(row + 1)) % np.uint64(self.cells.shape[1])).astype(np.int64)

    def add(self, keys: np.ndarray) -> None:
        for row, places in enumerate(self._places(keys)):
            self.cells[row] += np.bincount(places, minlength=self.cells.shape[1])

    def merge(self, other: CountMin) -> None:
        self.cells += other.cells

    def estimate(self, keys: np.ndarray) -> np.ndarray:
        return np.min([self.cells[row][places] for row, places in enumerate(self._places(keys))], axis=0)


def _units(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts)
    return words.hashes, words.first


def remove_repeated_passages(docs: DataFrame, window: int = 50, key: str = "doc_id",
                             text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``n_removed`` and ``kept_text`` for every document.

    A word is removed if it lies in ``window`` consecutive words that also stand in a
    document of smaller key; documents are compared as they are in the input.  The
    words kept are joined by single spaces.  A null text has no words.  Keys must be
    unique integers."""
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    parts = anchors.part_count(texts, "text")

    def settle(table: pa.Table) -> pa.Table:
        blocks = [np.frombuffer(value, dtype="<u8") for value in table["gram"].to_pylist()]
        total = sum(map(len, blocks))
        counts = CountMin(max(1024, 8 * total))
        for at in range(0, len(blocks), 256):
            some = CountMin(counts.cells.shape[1])
            some.add(np.concatenate(blocks[at:at + 256]))
            counts.merge(some)
        rows = anchors.unpack(table, anchors.STRETCH)
        rows = anchors.pick(rows, counts.estimate(rows["gram"]) > 1)
        rows, new, late = anchors.same_class(rows, across_documents=True)
        group = np.cumsum(np.r_[True, rows["gram"][1:] != rows["gram"][:-1]]) - 1 if total and len(new) else new
        shared = np.bincount(group[new]) > 1 if len(new) else new
        found = anchors.covers_of(anchors.pick(rows, late), window)
        ready = anchors.unpack(table.select([f"cover_{n}" for n in anchors.COVER]).rename_columns(
            list(anchors.COVER)), anchors.COVER)
        later = anchors.covers_of(anchors.pick(rows, ~late & shared[group] if len(new) else late), window)
        return _marks([ready, found], [later])

    marks = (anchors.gather(texts, _units, window, window // 2, across_documents=True, parts=parts)
             .groupBy("part").applyInArrow(settle, MARKS))
    closed = marks.where("not open").drop("open")

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = dict(zip(batch["id"].to_pylist(), batch["spans"].to_pylist()))
            for ids, block in text_blocks(iter([batch])):
                words = Words(block)
                hashes = SpanHasher(words.hashes).windows(window) if len(words.hashes) >= window else words.hashes
                found = [(i, words.first[k], span) for k, i in enumerate(ids) for span in wanted[i]]
                count = np.array([span["length"] - window + 1 for _, _, span in found])
                start = np.repeat([span["start"] for _, _, span in found], count) + (
                    np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count))
                doc = np.repeat([i for i, _, _ in found], count)
                value = hashes[start + np.repeat([at for _, at, _ in found], count)]
                yield pa.RecordBatch.from_pylist(
                    [{"part": p, "window": value[rows].tobytes(), "doc": doc[rows].astype("<i8").tobytes(),
                      "start": start[rows].astype("<i8").tobytes()}
                     for p, rows in anchors.by_part((value % np.uint64(parts)).astype(np.int64))],
                    schema=pa.schema([("part", pa.int32()), ("window", pa.binary()), ("doc", pa.binary()),
                                      ("start", pa.binary())]))

    def exact(table: pa.Table) -> pa.Table:
        rows = anchors.unpack(table, {"window": "<u8", "doc": "<i8", "start": "<i8"})
        order = np.lexsort((rows["doc"], rows["window"]))
        rows = anchors.pick(rows, order)
        new = np.r_[True, rows["window"][1:] != rows["window"][:-1]]
        late = rows["doc"] > rows["doc"][np.flatnonzero(new)][np.cumsum(new) - 1]
        rows = anchors.pick(rows, late)
        return _marks([_runs(rows, window)], [])

    open_spans = anchors.marks_by_document(marks.where("open").drop("open"), "spans")
    windows = (texts.join(open_spans, "id").select("id", "text", "spans")
               .mapInArrow(expand, "part int, window binary, doc binary, start binary")
               .groupBy("part").applyInArrow(exact, MARKS).drop("open"))
    covers = anchors.marks_by_document(closed.unionByName(windows), "spans")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for raw, spans in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["spans"].to_pylist()):
                words = (raw or b"").split()
                kept = words
                if spans:
                    depth = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(depth, [s["start"] for s in spans], 1)
                    np.add.at(depth, [s["start"] + s["length"] for s in spans], -1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
                out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            columns = list(zip(*out)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                 pa.array(columns[2], pa.string())], names=[key, "n_words", "n_removed", "kept_text"])

    return (texts.join(covers, "id", "left").select("id", "text", "spans")
            .mapInArrow(keep, f"`{key}` long, n_words long, n_removed long, kept_text string"))


def _runs(rows: dict, window: int) -> dict:
    """Consecutive windows of a document as one span."""
    order = np.lexsort((rows["start"], rows["doc"]))
    doc, start = rows["doc"][order], rows["start"][order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)
    begin = np.flatnonzero(new)
    last = np.r_[begin[1:], len(doc)] - 1 if len(doc) else begin
    return {"doc": doc[begin], "start": start[begin], "length": start[last] - start[begin] + window}


def _marks(closed: list[dict], opened: list[dict]) -> pa.Table:
    every = [*closed, *opened]
    columns = {name: np.concatenate([x[name].astype(kind) for x in every]) for name, kind in anchors.COVER.items()}
    flags = np.repeat([False] * len(closed) + [True] * len(opened), [len(x["doc"]) for x in every])
    return pa.table({**columns, "open": flags})
