"""Words of many texts at once, as Arrow and NumPy arrays: small helpers for operators that
count or compare word sequences."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

class Alphabet(NamedTuple):
    """Which bytes belong to words, and what each becomes there."""

    inside: np.ndarray
    becomes: np.ndarray


_BYTES = np.arange(256, dtype=np.uint8)
# Words end at white space, [\x20\x09-\x0D], and stay as they are.
UNCHANGED = Alphabet(~np.isin(_BYTES, list(b" \t\n\v\f\r")), _BYTES)
# Of ASCII only letters and digits belong to words; A-Z are lower-cased.
ALPHANUMERIC = Alphabet(np.array([b > 127 or chr(b).isalnum() for b in range(256)]), np.frombuffer(bytes(_BYTES).lower(), np.uint8))


class Words(NamedTuple):
    """The words of some texts in order: ``text`` has the index of each word's text, ``code`` its
    place in ``distinct``, which holds every different word once."""

    text: np.ndarray
    code: np.ndarray
    distinct: pa.Array


def text_slices(batches, column: str, most_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Batches cut so that the texts of each have about ``most_bytes``, one text at least. A
    worker's memory then follows its longest text, not the number of rows."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array of bytes, and where each begins, with the end of the last."""
    texts = pc.fill_null(texts.cast(pa.binary()), b"")
    _, places, data = texts.buffers()
    ends = np.frombuffer(places, np.int32)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    data = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data else np.zeros(0, np.uint8)
    return data, ends - ends[0]


def split_words(texts: pa.Array, alphabet: Alphabet = UNCHANGED) -> Words:
    """The words of ``texts``; null has none."""
    data, ends = text_bytes(texts)
    inside = alphabet.inside[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = ends[:-1][ends[:-1] < len(data)]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    kept = alphabet.becomes[data[inside]]
    places = np.append(np.cumsum(inside, dtype=np.int32)[starts] - 1, len(kept)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(places), pa.py_buffer(kept)]).dictionary_encode()
    text = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(np.searchsorted(starts, ends)))
    return Words(text, words.indices.to_numpy(), words.dictionary)
