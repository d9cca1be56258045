"""Formatting conversations for training, in windows of a token budget.

A window is a run of whole turns. It begins with the conversation's system turn and a
little repeated history, followed by new turns up to the budget. The loss mask covers the
texts of new assistant turns, so every assistant text is a target exactly once however
often it is repeated as history.

A turn is written as ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a line
break. Strings that a model may read as control tokens are changed inside texts, by a
backslash after their first character, and can be restored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

START, END = "<|im_start|>", "<|im_end|>"
# <|...|>, <s>, </s>, <<SYS>>, <</SYS>>, [INST] and [/INST], with any backslashes they have.
_CONTROL = re.compile(r"([<\[])(\\*)(?=\||/?s>|/?SYS>>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(?=\||/?s>|/?SYS>>|/?INST\])")

WINDOW_SCHEMA = ("conv_id {id}, window int, n_repeated int, n_turns int, n_tokens long, text string, "
                 "loss_spans array<struct<start:int,end:int>>")
_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted window."""
    turns = []
    for part in formatted.split(START)[1:]:
        role, _, text = part[:-len(END) - 1].partition("\n")
        turns.append((unescape(role), unescape(text)))
    return turns


def _counted(tokenizer_file):
    def run(batches):
        tokenizer = Tokenizer.from_str(tokenizer_file.value)
        for batch in batches:
            texts = [x or "" for x in batch.column(3).to_pylist()]
            counts = [len(x.ids) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(texts, pa.string()), pa.array(counts, pa.int64())],
                                             names=["conv_id", "turn", "role", "text", "n_tokens"])

    return run


class _Windows:
    """The windows of one conversation at a time. Holds no more turns than a window has."""

    def __init__(self, budget: int, history: int):
        self.budget, self.history = budget, history
        self.begin()

    def begin(self) -> None:
        self.number, self.system, self.turns, self.n_repeated, self.before = 0, None, [], 0, 0
        self.total = 0

    def add(self, role: str, text: str, n_tokens: int) -> Iterator[tuple]:
        """``turns`` has (role, text, tokens, tokens of the conversation before the turn)."""
        system = self.system[2] if self.system and self.number else 0
        if self.total + n_tokens - self.before + system > self.budget and len(self.turns) > self.n_repeated:
            yield self.window()
            self.number += 1
            room = min(self.history, self.budget - n_tokens - (self.system[2] if self.system else 0))
            self.turns = [t for t in self.turns if self.total - t[3] <= room and t is not self.system]
            self.n_repeated = len(self.turns)
            self.before = self.turns[0][3] if self.turns else self.total
        self.turns.append((role, text, n_tokens, self.total))
        self.total += n_tokens
        if role == "system" and len(self.turns) == 1 and not self.number:
            self.system = self.turns[0]

    def window(self) -> tuple:
        again = [self.system] if self.number and self.system else []
        n_repeated, parts, spans, at = len(again) + self.n_repeated, [], [], 0
        turns = again + self.turns
        for k, (role, text, *_) in enumerate(turns):
            head, body = f"{START}{escape(role)}\n", escape(text)
            if role == "assistant" and k >= n_repeated:
                spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
            parts.append(f"{head}{body}{END}\n")
            at += len(parts[-1])
        return self.number, n_repeated, len(turns), sum(t[2] for t in turns), "".join(parts), spans


def _formatted(budget, history):
    def run(batches):
        windows, last, any_turn = _Windows(budget, history), None, False
        for batch in batches:
            rows = []
            for conv, role, text, n in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "n_tokens"))):
                if any_turn and conv != last:
                    rows.append((last, *windows.window()))
                    windows.begin()
                last, any_turn = conv, True
                rows += [(conv, *w) for w in windows.add(role or "", text, n)]
            yield _window_rows(rows, batch.schema.field("conv_id").type)
        if any_turn:
            yield _window_rows([(last, *windows.window())], batch.schema.field("conv_id").type)

    return run


def _window_rows(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    kinds = [id_type, pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.string(), pa.list_(_SPAN)]
    names = ["conv_id", "window", "n_repeated", "n_turns", "n_tokens", "text", "loss_spans"]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names=names)


def format_chats(turns: DataFrame, tokenizer_path: str, budget: int = 2048, history: int = 256) -> DataFrame:
    """Windows of the conversations in ``turns`` (conv_id, turn, role, text): conv_id, window,
    n_repeated (leading turns that earlier windows have had), n_turns, n_tokens, text, and
    loss_spans (start and end, in code points of the text).

    Tokens are counted per turn; running totals decide where a window ends. A turn over the
    budget stays whole and shares its window with repeated turns only. Turns are ordered by
    number, those that repeat a number by role and text; null texts and roles count as
    empty, and rows with a null conv_id are one conversation. Other columns are ignored.
    Conversations are read as a stream, so one of any length needs the memory of a window."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_file = turns.sparkSession.sparkContext.broadcast(file.read())
    kind = turns.schema["conv_id"].dataType.simpleString()
    counted = turns.select("conv_id", F.col("turn").cast("long"), "role", "text").mapInArrow(
        _counted(tokenizer_file), f"conv_id {kind}, turn long, role string, text string, n_tokens long")
    return (counted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(_formatted(budget, history), WINDOW_SCHEMA.format(id=kind)))


def _read_back(batches):
    last, row, any_window = None, None, False

    def done():
        conv, n_turns, all_text, loss_chars, loss, chars = row
        return {"conv_id": conv, "n_turns": n_turns, "turns_sha256": all_text.hexdigest(), "loss_chars": loss_chars,
                "loss_sha256": loss.hexdigest(), "formatted_chars": chars}

    for batch in batches:
        rows = []
        for window in batch.to_pylist():
            if not any_window or window["conv_id"] != last:
                rows += [done()] if any_window else []
                last, any_window = window["conv_id"], True
                row = [last, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            text = window["text"]
            for role, said in parse_turns(text)[window["n_repeated"]:]:
                row[1] += 1
                row[2].update(f"{role}\n{said}\n".encode())
            for span in window["loss_spans"]:
                target = unescape(text[span["start"]:span["end"]])
                row[3] += len(target)
                row[4].update(target.encode())
            row[5] += len(text)
        yield pa.RecordBatch.from_pylist(rows, schema=_digest_schema(batch))
    if any_window:
        yield pa.RecordBatch.from_pylist([done()], schema=_digest_schema(batch))


def _digest_schema(batch: pa.RecordBatch) -> pa.Schema:
    return pa.schema([("conv_id", batch.schema.field("conv_id").type), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                      ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def read_back(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation say: the number and digest of its turns, and
    the length and digest of the text under the loss mask, both without repetition."""
    kind = windows.schema["conv_id"].dataType.simpleString()
    return (windows.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(
        _read_back, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                    "formatted_chars long"))
