"""Rows read in order, group by group, without holding a group in memory.

One task streams all rows of a group, so a conversation may be longer than memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame


def arrange(rows: DataFrame, key: str, *order: str | Column) -> DataFrame:
    """``rows`` with each ``key`` in one partition, sorted by key, then ``order``
    (nulls first)."""
    return rows.repartition(key).sortWithinPartitions(key, *order)


def digests(rows: DataFrame, key: str, *texts: str, between: str = "") -> DataFrame:
    """Per key the number of rows (``n_rows``) and, for each column of ``texts``, the
    code points (``<column>_chars``) and the SHA-256 in lowercase hex
    (``<column>_sha256``) of its values put together in order, with ``between`` between
    them.  Nulls are empty.

    ``rows`` are as ``arrange`` leaves them; later selections and filters keep that."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result() -> pa.RecordBatch:
            columns = {key: pa.array(done[0], kind), "n_rows": pa.array(done[1], pa.int64())}
            for name, chars, sums in zip(texts, done[2::2], done[3::2]):
                columns |= {f"{name}_chars": pa.array(chars, pa.int64()), f"{name}_sha256": pa.array(sums, pa.string())}
            return pa.RecordBatch.from_pydict(columns)

        def close() -> None:
            done[0].append(current)
            done[1].append(count)
            for place in range(len(texts)):
                done[2 + 2 * place].append(chars[place])
                done[3 + 2 * place].append(sums[place].hexdigest())

        done: list[list] = [[] for _ in range(2 + 2 * len(texts))]
        started, current, count, chars, sums, kind = False, None, 0, [], [], pa.int64()
        for batch in batches:
            kind = batch.column(key).type
            for one, *values in zip(batch.column(key).to_pylist(), *[batch.column(t).to_pylist() for t in texts]):
                if not started or one != current:
                    if started:
                        close()
                    started, current, count = True, one, 0
                    chars, sums = [0] * len(texts), [hashlib.sha256() for _ in texts]
                count += 1
                for place, value in enumerate(values):
                    value = (between if count > 1 else "") + (value or "")
                    if value:
                        chars[place] += len(value)
                        sums[place].update(value.encode("utf-8", "surrogatepass"))
            if len(done[0]) >= 10_000:
                yield result()
                done = [[] for _ in done]
        if started:
            close()
            yield result()

    schema = f"{key} {rows.schema[key].dataType.simpleString()}, n_rows long" + "".join(
        f", {t}_chars long, {t}_sha256 string" for t in texts)
    return rows.select(key, *texts).mapInArrow(read, schema)
