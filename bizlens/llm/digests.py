"""SHA-256 digests of long joined texts, computed while the parts stream past."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame


def joined_digests(rows: DataFrame, key: str, order: str, part: Column, separator: str) -> DataFrame:
    """``key, sha256``: the lowercase hex digest of each group's parts, joined in ``order`` by ``separator``.

    A digest has to see its text from start to end, so a group passes through one task, but sorted by Spark and a
    batch at a time: no group is held in memory.  Keys must not be null; null parts are left out.
    """
    parts = rows.select(key, order, part.alias("part")).where("part is not null")
    parts = parts.repartition(key).sortWithinPartitions(key, order).select(key, "part")
    between = separator.encode()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(keys, sums):
            return pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(sums, pa.string())], [key, "sha256"])

        kind, current, digest = None, None, None
        for batch in batches:
            kind = batch.schema.field(0).type
            keys, sums, start = [], [], 0
            runs = pc.run_end_encode(batch.column(0), run_end_type=pa.int32())
            for value, stop in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                joined = between.join(p.encode() for p in batch.column(1).slice(start, stop - start).to_pylist())
                if digest is not None and value == current:
                    digest.update(between)
                else:
                    if digest is not None:
                        keys.append(current)
                        sums.append(digest.hexdigest())
                    current, digest = value, hashlib.sha256()
                digest.update(joined)
                start = stop
            yield found(keys, sums)
        if digest is not None:
            yield found([current], [digest.hexdigest()])

    field = parts.schema[key]
    return parts.mapInArrow(digests, f"`{key}` {field.dataType.simpleString()}, sha256 string")
