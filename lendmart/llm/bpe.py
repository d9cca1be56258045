"""BPE encoding and decoding of whole corpora through a table of distinct words.

Merges never cross white space, so a text's ids are its words' ids in order. All texts are
split into words and their distinct words counted. Those that recur most, up to a fixed
number of rows, are encoded once and form the word table, which goes to every worker; each
word of a text finds its ids there, and they are joined by position. A word too rare for
the table is encoded by the worker that meets it, which for most of them happens once
anyway. So texts are never shuffled, whatever the size of the corpus.

Decoding looks ids up in the table of the tokenizer's pieces.
"""

from __future__ import annotations

import json
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendmart.llm.batches import as_bytes, slices, with_columns
from lendmart.llm.common import most_common
from lendmart.llm.storage import stored

COMMON_WORDS = 250_000
# Longer words, in bytes, aren't put in the table, so its size in memory is bounded too.
LONGEST_COMMON_WORD = 64
# Ids and pieces take much more room than the text, so fewer rows are handled at once.
ROWS_AT_ONCE = 250
# A worker's word counts are handed on when it has this many words.
COUNTED_AT_ONCE = 400_000


def _read_tokenizer(path: str) -> str:
    """The tokenizer's file, if its ids of a text are those of its words."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    made_of = json.loads(text)
    if made_of["decoder"] or made_of["post_processor"] or made_of["truncation"] or made_of["padding"]:
        raise ValueError(f"{path}: only BPE files without decoder, post-processor, truncation and padding")
    return text


def _count_words(batches):
    counts: Counter = Counter()

    def counted():
        rows = pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])
        counts.clear()
        return rows

    for batch in slices(batches, 200):
        for text in as_bytes(batch.column(0)):
            counts.update(text.split())
        if len(counts) > COUNTED_AT_ONCE:
            yield counted()
    yield counted()


def _ids(tokenizer: Tokenizer, words: list[bytes]) -> list[bytes]:
    """The ids of each word as little-endian unsigned 32-bit integers."""
    found = tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
    return [np.array(x.ids, "<u4").tobytes() for x in found]


def _encode_words(tokenizer_file):
    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(tokenizer_file.value)
        for batch in slices(batches, 10_000):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(_ids(tokenizer, batch.column(0).to_pylist()), pa.binary())], names=["word", "ids"])

    return run


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n): every distinct word of all texts and its number of occurrences."""
    return docs.select(text_col).mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def word_table(docs: DataFrame, tokenizer_file, most: int, text_col: str = "text") -> DataFrame:
    """(word, ids): the most common distinct words, long ones apart, each encoded once; ``most`` rows at most."""
    words = stored(word_counts(docs, text_col).where(F.octet_length("word") <= LONGEST_COMMON_WORD), "word-counts")
    return most_common(words, most).select("word").mapInArrow(
        _encode_words(tokenizer_file), "word binary, ids binary")


def _encoded(table, tokenizer_file, text_col: str, ids_col: str, bytes_col: str | None):
    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer, known = Tokenizer.from_str(tokenizer_file.value), table.value
        for batch in slices(batches, ROWS_AT_ONCE):
            texts = [text.split() for text in as_bytes(batch.column(text_col))]
            found = [list(map(known.get, words)) for words in texts]
            new = list({w for words, ids in zip(texts, found) for w, x in zip(words, ids) if x is None})
            rare = dict(zip(new, _ids(tokenizer, new)))
            joined = [b"".join([rare[w] if x is None else x for w, x in zip(words, ids)]) for words, ids in zip(texts, found)]
            ends = np.cumsum([0, *(len(x) // 4 for x in joined)])
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(joined), "<i4")))
            yield with_columns(batch, **{ids_col: ids}, **({bytes_col: pa.array(joined, pa.binary())} if bytes_col else {}))

    return run


def encode(docs: DataFrame, tokenizer_path: str, text_col: str = "text", ids_col: str = "token_ids",
           common_words: int = COMMON_WORDS, bytes_col: str | None = None) -> DataFrame:
    """``docs`` with the ids of each whole text, as the tokenizers library gives them
    without added special tokens.

    Null and empty texts have no ids. Other columns stay as they are, repeated rows stay
    repeated, and an existing ``ids_col`` is replaced. ``bytes_col`` names a further column for
    the ids as little-endian unsigned 32-bit integers, one after another."""
    docs = docs.drop(ids_col, *([bytes_col] if bytes_col else []))
    context = docs.sparkSession.sparkContext
    tokenizer_file = context.broadcast(_read_tokenizer(tokenizer_path))
    words = word_table(docs, tokenizer_file, common_words, text_col).toArrow()
    table = context.broadcast(dict(zip(*(c.to_pylist() for c in words.columns))))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(_encoded(table, tokenizer_file, text_col, ids_col, bytes_col),
                           f"{columns}, `{ids_col}` array<int>" + (f", `{bytes_col}` binary" if bytes_col else ""))


def _decoded(pieces: list[str], ids_col: str, text_col: str):
    def run(batches):
        table = pa.array(pieces, pa.string())
        for batch in slices(batches, ROWS_AT_ONCE):
            ids = batch.column(ids_col)
            lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
            ends = pa.array(np.cumsum([0, *lengths]), pa.int32())
            words = pa.ListArray.from_arrays(ends, table.take(ids.flatten()))
            yield with_columns(batch.drop_columns([ids_col]), **{text_col: pc.binary_join(words, " ")})

    return run


def decode(encoded: DataFrame, tokenizer_path: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its ids in their place: the ids' pieces, special tokens
    included, with a space between any two. No ids, or null, give an empty text."""
    encoded = encoded.drop(text_col)
    tokenizer = Tokenizer.from_str(_read_tokenizer(tokenizer_path))
    pieces = [tokenizer.id_to_token(k) for k in range(tokenizer.get_vocab_size())]
    columns = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in encoded.schema if f.name != ids_col)
    return encoded.mapInArrow(_decoded(pieces, ids_col, text_col), f"{columns}`{text_col}` string")
