"""Digests over ordered groups of rows, read as a stream."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_digests(rows: DataFrame, keys: list[str], order: list[Column | str], piece: str,
                  split: dict[str, Callable[[str], str]], between: str = "") -> DataFrame:
    """``keys`` and, for every name in ``split``, the SHA-256 (lowercase hex) of what its
    function makes of the text column ``piece``, over all rows of the group in ``order``.

    ``between`` stands between two rows.  The rows of a group reach one task in order and
    are hashed as they pass, so that a group of any size needs the memory of one batch.
    ``keys`` must be longs without nulls; a null piece counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sums = None, {}
        for batch in batches:
            done = []
            columns = [column.to_pylist() for column in batch.columns]
            for *key, text in zip(*columns):
                if key != current:
                    if current is not None:
                        done.append((*current, *[s.hexdigest() for s in sums.values()]))
                    current, sums = key, {name: hashlib.sha256() for name in split}
                elif between:
                    for state in sums.values():
                        state.update(between.encode())
                for name, part in split.items():
                    sums[name].update(part(text or "").encode())
            if done:
                yield table(done)
        if current is not None:
            yield table([(*current, *[s.hexdigest() for s in sums.values()])])

    def table(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], names=[*keys, *split])

    schema = ", ".join([*[f"`{key}` long" for key in keys], *[f"`{name}` string" for name in split]])
    return (rows.repartition(*keys).sortWithinPartitions(*keys, *order)
            .select(*[F.col(key).cast("long").alias(key) for key in keys], piece).mapInArrow(run, schema))
