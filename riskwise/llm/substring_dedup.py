"""Removal of repeated byte strings with an enhanced suffix array.

Windows of bytes are brought together by their anchors, and what is left of each
anchor's distinct surroundings is sorted as suffixes in its task.  A stack scan over
the longest common prefixes of neighbouring suffixes walks the tree of common-prefix
intervals.  Only intervals whose occurrences are preceded by different bytes, or
begin where their surroundings do, are kept: those are the maximal repeats, and each
comes out with all its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwise.llm import anchors
from riskwise.llm.sequences import BYTE_VALUES, SpanHasher
from riskwise.llm.tables import text_blocks

#: Surroundings of one anchor above this number are dealt out window by window.
CROWD = 5_000


def common_prefix(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    differing = int.from_bytes(left[:size], "big") ^ int.from_bytes(right[:size], "big")
    return size - (differing.bit_length() + 7) // 8


def interval_tree(suffixes: list[tuple[bytes, tuple]]) -> Iterator[tuple[tuple, tuple, int]]:
    """Scan sorted ``(suffix, place)`` pairs and yield ``(place, earlier, length)``.

    Each interval of the suffix array is represented by its first place.  When two
    intervals meet in the larger one that holds both, the later representative has
    its longest match with an earlier place.  So every place comes out once, at the
    deepest interval of which it is not the first, and the occurrences of an interval
    are its own and those of the intervals inside it."""
    stack: list[list] = []       # [representative, common prefix with the entry below]

    def close(length: int) -> Iterator[tuple[tuple, tuple, int]]:
        while len(stack) > 1 and stack[-1][1] > length:
            place, shared = stack.pop()
            early, late = sorted((place, stack[-1][0]))
            stack[-1][0] = early
            yield late, early, shared

    before = b""
    for suffix, place in suffixes:
        shared = common_prefix(before, suffix) if stack else 0
        yield from close(shared)
        stack.append([place, shared])
        before = suffix
    yield from close(-1)


def maximal_repeats(docs: DataFrame, length: int = 100, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Occurrences of repeated byte strings of ``length`` or more bytes that have an earlier
    equal: ``doc``, ``start``, ``length`` and the earlier place, ``first_doc`` and
    ``first_start``.

    Places are ordered by document and byte offset.  A repeat longer than what its
    anchor sees comes out as a chain of overlapping ones.  The earlier place is null
    where whole surroundings were equal and only one of them was compared further."""
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    parts = anchors.part_count(texts, "text")
    gram = 36 * length // 100

    def units(block: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        first = np.zeros(len(block) + 1, dtype=np.int64)
        np.cumsum([len(x) for x in block], out=first[1:])
        return BYTE_VALUES[np.frombuffer(b"".join(block), dtype=np.uint8)], first

    def settle(table: pa.Table) -> pa.Table:
        rows, new, late = anchors.same_class(anchors.unpack(table, anchors.STRETCH), across_documents=False)
        covered = anchors.covers_of(anchors.pick(rows, late), length)
        ready = anchors.unpack(table.select([f"cover_{n}" for n in anchors.COVER]).rename_columns(
            list(anchors.COVER)), anchors.COVER)
        distinct = anchors.pick(rows, new)
        _, group, sizes = np.unique(distinct["gram"], return_inverse=True, return_counts=True)
        shared = sizes[group] > 1 if len(group) else np.zeros(0, dtype=bool)
        open_ = anchors.pick(distinct, shared)
        spans = [ready, covered, anchors.covers_of(open_, length)]
        done = len(ready["doc"]) + len(covered["doc"])
        columns = {name: np.concatenate([x[name].astype(kind) for x in spans])
                   for name, kind in anchors.COVER.items()}
        grams = np.r_[np.zeros(done, dtype="<u8"), open_["gram"]].view(np.int64)
        crowded = np.r_[np.zeros(done, dtype=bool), sizes[group][shared] > CROWD if len(group) else []].astype(bool)
        return pa.table({**columns, "gram": grams, "crowded": crowded, "open": np.arange(len(grams)) >= done})

    marks = (anchors.gather(texts, units, length, gram, across_documents=False, parts=parts).groupBy("part")
             .applyInArrow(settle, "doc long, start long, length long, gram long, crowded boolean, open boolean"))

    surroundings_schema = pa.schema([("part", pa.int32()), ("gram", pa.int64()), ("doc", pa.int64()),
                                     ("start", pa.int64()), ("bytes", pa.binary())])

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i, raw, spans in zip(batch["id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(),
                                     batch["spans"].to_pylist()):
                for span in spans:
                    begin, size = span["start"], span["length"]
                    if span["crowded"]:
                        value = SpanHasher(BYTE_VALUES[np.frombuffer(raw[begin:begin + size], dtype=np.uint8)])
                        for k, own in enumerate(value.windows(length).view(np.int64).tolist()):
                            out.append((own % parts, own, i, begin + k, raw[begin + k:begin + k + length]))
                    else:
                        out.append((span["gram"] % parts, span["gram"], i, begin, raw[begin:begin + size]))
            columns = list(zip(*out)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, surroundings_schema)],
                                             schema=surroundings_schema)

    def sort_suffixes(table: pa.Table) -> pa.Table:
        doc, start = table["doc"].to_numpy(), table["start"].to_numpy()
        raw = table["bytes"].to_pylist()
        count = np.array([len(r) for r in raw]) - length + 1
        base = np.cumsum(count + length - 1) - (count + length - 1)
        owner = np.repeat(np.arange(len(raw)), count)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        data = np.frombuffer(b"".join(raw), dtype=np.uint8)
        prefix = SpanHasher(BYTE_VALUES[data]).windows(length)[base[owner] + offset]
        order = np.argsort(prefix, kind="stable")
        # suffixes with a common prefix of the full length stand together; the byte before
        # each tells whether a longer repeat begins further left
        new = np.r_[True, prefix[order][1:] != prefix[order][:-1]]
        group = np.cumsum(new) - 1
        left = np.where(offset > 0, data[base[owner] + offset - 1].astype(np.int64), 256)[order]
        begin = np.flatnonzero(new)
        diverse = (np.minimum.reduceat(left, begin) != np.maximum.reduceat(left, begin)) | (left[begin] == 256)
        wanted = np.flatnonzero((diverse & (np.bincount(group) > 1))[group])
        found = []
        suffixes: list[tuple[bytes, tuple]] = []
        last = -1
        for at in wanted.tolist() + [-1]:
            if at < 0 or group[at] != last:
                found.extend(interval_tree(sorted(suffixes)))
                suffixes, last = [], group[at] if at >= 0 else -1
            if at >= 0:
                own, skip = owner[order[at]], int(offset[order[at]])
                suffixes.append((raw[own][skip:], (int(doc[own]), int(start[own]) + skip)))
        late, early, sizes = zip(*found) if found else ([], [], [])
        columns = [[p[0] for p in late], [p[1] for p in late], sizes, [p[0] for p in early], [p[1] for p in early]]
        return pa.table({name: pa.array(column, pa.int64()) for name, column in
                         zip(("doc", "start", "length", "first_doc", "first_start"), columns)})

    spans = anchors.marks_by_document(marks.where("open").drop("open"), "spans")
    compared = (texts.join(spans, "id").select("id", "text", "spans")
                .mapInArrow(surroundings, "part int, gram long, doc long, start long, bytes binary")
                .groupBy("part")
                .applyInArrow(sort_suffixes, "doc long, start long, length long, first_doc long, first_start long"))
    equal = marks.where("not open").select("doc", "start", "length", F.lit(None).cast("long").alias("first_doc"),
                                           F.lit(None).cast("long").alias("first_start"))
    return equal.unionByName(compared)


def remove_repeated_bytes(docs: DataFrame, length: int = 100, key: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """``key``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the remaining bytes.

    A byte is removed if a string of ``length`` bytes around it also starts at an earlier
    place, in a document of smaller key or further up in the same one, overlaps
    included; ``n_spans`` counts the maximal removed runs.  Strings never cross
    documents and are compared as they are in the input.  A null text is an empty
    one.  What remains may begin or end inside a character.  Keys must be unique
    integers."""
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    repeats = maximal_repeats(docs, length, key, text).select("doc", "start", "length")
    covers = anchors.marks_by_document(repeats, "spans")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for raw, spans in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["spans"].to_pylist()):
                raw, pieces, at, runs = raw or b"", [], 0, 0
                for begin, end in sorted((s["start"], s["start"] + s["length"]) for s in spans or ()):
                    if begin > at or not runs:
                        pieces.append(raw[at:begin])
                        runs += 1
                    at = max(at, end)
                kept = b"".join(pieces) + raw[at:]
                out.append((len(raw), len(raw) - len(kept), runs, kept))
            columns = list(zip(*out)) or [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *[pa.array(c, kind) for c, kind in zip(columns, kinds)]],
                names=[key, "n_bytes", "n_removed", "n_spans", "kept"])

    return (texts.join(covers, "id", "left").select("id", "text", "spans")
            .mapInArrow(keep, f"`{key}` long, n_bytes long, n_removed long, n_spans long, kept binary"))
