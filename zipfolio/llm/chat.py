"""Chat formatting: conversations written in one template, with a mask for the text that a model learns from.

The text of a batch is put together column-wise: numpy works out the length of every segment (header, content,
footer), their offsets, and from which source byte each output byte comes, and fills one preallocated Arrow
buffer.  A long conversation comes out in several parts, so no task holds a conversation whole.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipfolio.llm.texts import read_table, slices

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"
# What chat templates use as control strings.  Inside texts, a backslash follows the first character, and one
# more where backslashes stand there already, so taking one away restores the text.
CONTROL = r"(/?s>|/?INST\]|\|[A-Za-z0-9_]+\|>)"
ESCAPE = (r"([<\[])(\\*)" + CONTROL, r"\1\\\2\3")
UNESCAPE = (r"([<\[])\\(\\*)" + CONTROL, r"\1\2\3")
TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END), re.S)
PART_SCHEMA = "conv_id bigint, n_turns int, formatted string, learned array<struct<start: int, end: int>>"


def unescape(text: str) -> str:
    return re.sub(*UNESCAPE, text)


def _role_line(role: str | None) -> bytes:
    """The header of a turn; line feeds and backslashes of a role are escaped."""
    role = (role or "").replace("\\", "\\\\").replace("\n", "\\n")
    return (START + re.sub(*ESCAPE, role) + "\n").encode()


def _role_of(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line))


def _assemble(ids: pa.Array, roles: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """One row for each run of equal ids."""
    contents = pc.replace_substring_regex(pc.fill_null(texts, ""), ESCAPE[0], ESCAPE[1]).cast(pa.large_string())
    offsets = np.frombuffer(contents.buffers()[1], np.int64)[contents.offset:contents.offset + len(contents) + 1]
    coded = roles.dictionary_encode(null_encoding="encode")
    code = coded.indices.to_numpy(zero_copy_only=False)
    headers = [_role_line(r) for r in coded.dictionary.to_pylist()]
    header_ends = np.cumsum([len(h) for h in headers])
    body = np.frombuffer(contents.buffers()[2] or b"", np.uint8)
    source = np.concatenate([body, np.frombuffer(b"".join(headers) + END.encode(), np.uint8)])
    # Three segments for each turn: where they start in the source, and how long they are.
    header_sizes = np.diff(header_ends, prepend=0)
    begin = np.stack([len(body) + (header_ends - header_sizes)[code], offsets[:-1],
                      np.full(len(code), len(body) + header_ends[-1])], axis=1).ravel()
    length = np.stack([header_sizes[code], np.diff(offsets), np.full(len(code), len(END))], axis=1).ravel()
    ends = np.cumsum(length)
    buffer = pa.allocate_buffer(int(ends[-1]))
    np.take(source, np.repeat(begin - ends + length, length) + np.arange(ends[-1]), out=np.frombuffer(buffer, np.uint8))
    conv = np.stack([pc.fill_null(ids, 0).to_numpy(), pc.is_null(ids).to_numpy(zero_copy_only=False)])
    same = (conv[:, 1:] == conv[:, :-1]).all(0)
    first = np.concatenate(([0], np.flatnonzero(~same) + 1))
    turns = np.diff(first, append=len(ids))
    part_starts = np.concatenate((ends[2::3] - length.reshape(-1, 3).sum(1), ends[-1:]))[np.append(first, len(ids))]
    formatted = pa.StringArray.from_buffers(len(first), pa.py_buffer(part_starts.astype(np.int32)), buffer)
    learned = np.array([r == LEARNED_ROLE for r in coded.dictionary.to_pylist()])[code]
    of_part = np.repeat(part_starts[:-1], turns)
    spans = pa.StructArray.from_arrays([pa.array((x - of_part)[learned].astype(np.int32)) for x in (ends[0::3], ends[1::3])],
                                       ["start", "end"])
    per_part = np.concatenate(([0], np.cumsum(np.add.reduceat(learned, first, dtype=np.int64)))).astype(np.int32)
    return pa.RecordBatch.from_arrays([ids.take(pa.array(first)), pa.array(turns.astype(np.int32)), formatted,
                                       pa.ListArray.from_arrays(pa.array(per_part), spans)],
                                      ["conv_id", "n_turns", "formatted", "learned"])


def _format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start = 0
        for texts in slices(batch["text"]):
            yield _assemble(*[batch[c].slice(start, len(texts)) for c in ("conv_id", "role")], texts)
            start += len(texts)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Conversations in template form: conv_id, n_turns, formatted, learned (byte spans of assistant texts).

    ``turns`` has conv_id, turn, role and text.  Turns follow in order of turn (null first), then role and text; a
    null text or role is empty.  A long conversation has several rows, which follow one another in the same
    partition and are to be read in that order.  Rows without conv_id form one conversation.
    """
    rows = turns.select(F.col("conv_id").cast("bigint"), "turn", "role", "text")
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInArrow(_format_batches, PART_SCHEMA))


class _Reader:
    """What the parts of one conversation say when they are read back."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.n_turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def read(self, part: str, learned: list[dict]) -> None:
        self.chars += len(part)
        for role, text in TURN.findall(part):
            self.n_turns += 1
            self.turns.update(f"{_role_of(role)}\n{unescape(text)}\n".encode())
        raw = part.encode()
        for span in learned:
            text = unescape(raw[span["start"]:span["end"]].decode())
            self.loss_chars += len(text)
            self.loss.update(text.encode())

    def row(self) -> tuple:
        return self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                     ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch_of(readers: list[_Reader]) -> pa.RecordBatch:
        rows = [r.row() for r in readers]
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(DIGESTS)], schema=DIGESTS)

    reader = None
    for batch in batches:
        done = []
        for conv_id, part, learned in zip(*[batch[c] for c in ("conv_id", "formatted", "learned")], strict=True):
            if reader is None or reader.conv_id != conv_id.as_py():
                done += [reader] if reader else []
                reader = _Reader(conv_id.as_py())
            reader.read(part.as_py(), learned.as_py())
        yield batch_of(done)
    if reader:
        yield batch_of([reader])


def read_back(formatted: DataFrame) -> DataFrame:
    """One row for each formatted conversation: number of turns, digest of roles and texts, length and digest of the
    learned text, length of the formatted text.  All of it comes from the formatted text and its mask."""
    return formatted.mapInArrow(_digest_batches, "conv_id bigint, n_turns bigint, turns_sha256 string, "
                                                 "loss_chars bigint, loss_sha256 string, formatted_chars bigint")


def conversation_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format every conversation and read it back."""
    return read_back(format_conversations(read_table(spark, tables_dir, "conversations")))
