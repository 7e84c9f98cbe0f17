"""Byte-level BPE encoding and decoding.

A text is split into pre-tokens.  A pre-token that is itself in the vocabulary is
resolved by one probe of a minimal perfect hash table; any other is merged
pair by pair, lowest rank first and leftmost among equals, with a heap over a
linked list of its bytes, so even a very long run costs n log n.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame

#: The split pattern that belongs to the byte-level rank files.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PerfectHash:
    """A minimal perfect hash of byte strings: n keys fill n slots.

    Keys are dealt to small buckets; every bucket, largest first, gets the first
    displacement that sends its keys to free slots."""

    def __init__(self, keys: list[bytes], bucket_size: int = 2):
        self.size = len(keys)
        self.buckets = max(1, self.size // bucket_size)
        self.shift = [0] * self.buckets
        self.slot_keys: list[bytes | None] = [None] * self.size
        groups: dict[int, list[tuple[int, bytes]]] = {}
        for key in keys:
            h = xxhash.xxh3_64_intdigest(key)
            groups.setdefault(h % self.buckets, []).append((h, key))
        free = 0
        for bucket, members in sorted(groups.items(), key=lambda item: -len(item[1])):
            if len(members) == 1:  # the last buckets take what slots are left
                while self.slot_keys[free] is not None:
                    free += 1
                self.shift[bucket] = -free - 1
                self.slot_keys[free] = members[0][1]
                continue
            shift = 0
            while True:
                slots = {self._slot(h, shift) for h, _ in members}
                if len(slots) == len(members) and all(self.slot_keys[s] is None for s in slots):
                    break
                shift += 1
            self.shift[bucket] = shift
            for h, key in members:
                self.slot_keys[self._slot(h, shift)] = key

    def _slot(self, h: int, shift: int) -> int:
        return ((h >> 24) + shift * (h & 0xFFFFFF | 1) + shift * shift) % self.size

    def find(self, key: bytes) -> int:
        """The key's slot, or -1 for a string that is not among the keys."""
        if not self.size:
            return -1
        h = xxhash.xxh3_64_intdigest(key)
        shift = self.shift[h % self.buckets]
        slot = -shift - 1 if shift < 0 else self._slot(h, shift)
        return slot if self.slot_keys[slot] == key else -1


class BytePairCodec:
    """Encodes texts to ids and ids to bytes with one rank table."""

    #: Distinct pre-tokens that a worker process remembers before it starts afresh.
    REMEMBERED = 700_000

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.pattern = pattern
        self.table = PerfectHash(list(ranks))
        self.slot_ids = [ranks[key] for key in self.table.slot_keys]
        self.encode_text = None

    def merge(self, token: bytes) -> list[int]:
        """Ids of one pre-token by ranked merges of neighbouring pieces."""
        ranks = self.ranks
        n = len(token)
        end = list(range(1, n + 1))      # piece i covers token[i:end[i]]; 0 once merged away
        before = list(range(-1, n - 1))
        heap = []
        for i in range(n - 1):
            rank = ranks.get(token[i:i + 2])
            if rank is not None:
                heap.append((rank, i, i + 2))
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue                 # one of the two pieces has changed since
            end[i] = stop
            end[middle] = 0
            if stop < n:
                before[stop] = i
                rank = ranks.get(token[i:end[stop]])
                if rank is not None:
                    heapq.heappush(heap, (rank, i, end[stop]))
            left = before[i]
            if left >= 0:
                rank = ranks.get(token[left:stop])
                if rank is not None:
                    heapq.heappush(heap, (rank, left, stop))
        ids = []
        i = 0
        while i < n:
            ids.append(ranks[token[i:end[i]]])
            i = end[i]
        return ids

    def pre_token(self, token: bytes) -> list[int]:
        slot = self.table.find(token)
        return [self.slot_ids[slot]] if slot >= 0 else self.merge(token)

    def encoder(self):
        """A function from text to ids, packed as little-endian 32-bit numbers.  The
        worker's later tasks find what earlier ones have already merged."""
        if self.encode_text:
            return self.encode_text
        find = regex.compile(self.pattern).findall
        codec = self

        class Known(dict):
            def __missing__(self, word: str) -> bytes:
                if len(self) >= codec.REMEMBERED:
                    self.clear()
                packed = np.array(codec.pre_token(word.encode()), dtype="<u4").tobytes()
                self[word] = packed
                return packed

        known = Known()
        self.encode_text = lambda text: b"".join(map(known.__getitem__, find(text)))
        return self.encode_text


def encode(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``key`` and ``ids``, the token ids of the whole text as packed little-endian
    unsigned 32-bit numbers.  A null or empty text has no ids; every input row
    gives one row."""
    codec = docs.sparkSession.sparkContext.broadcast(BytePairCodec(ranks, pattern))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids = codec.value.encoder()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                packed = [to_ids(value.as_py() or "") for value in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(packed, pa.binary())],
                                                 names=[key, "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, ids binary")


def decode(encoded: DataFrame, ranks: dict[bytes, int], key: str = "doc_id") -> DataFrame:
    """``key``, ``ids`` and ``decoded``, the bytes the ids stand for."""
    tokens = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        look_up = tokens.value.__getitem__
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = [b"".join(map(look_up, np.frombuffer(ids.as_py() or b"", dtype="<u4").tolist()))
                         for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())],
                                                 names=[key, "ids", "decoded"])

    kind = encoded.schema[key].dataType.simpleString()
    return encoded.select(key, "ids").mapInArrow(run, f"`{key}` {kind}, ids binary, decoded binary")
