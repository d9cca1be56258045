"""Arrow batches in Python workers: small helpers for operators that read text as bytes.

White space is the six characters ``[\\x20\\x09-\\x0D]``, which is what ``bytes.split()``
and ``bytes.strip()`` without arguments take it to be, and lower-casing changes A-Z only.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
# A worker handles this many rows at once, so its memory follows the texts, not the batch.
ROWS_AT_ONCE = 1000


def slices(batches, rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def as_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def with_columns(batch: pa.RecordBatch, **added: pa.Array) -> pa.RecordBatch:
    """``batch`` with columns replaced in place, or put at the end when they are new."""
    columns = {name: batch.column(name) for name in batch.schema.names} | added
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))
