"""Turn conversations into training examples, one for each assistant reply.

The example of a reply is the conversation up to and with that reply, and only the reply
is trainable. Every example is written out with all its turns, so the examples of a
conversation grow with the square of its length. They are written by the task that
holds the conversation and are never shuffled.

A turn is written ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a
line break. ``<|`` inside a role or text is written ``<\\|``, and every ``<``, any
number of ``\\`` and ``|`` gets one more ``\\``, so the original can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedwarden.llm.batches import PIECE_CHARS

START, END = "<|im_start|>", "<|im_end|>"
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)
_ESCAPED = re.compile(r"<\\(\\*)\|")
_LINE_BREAK = "<|n|>"  # a line break inside a role


def escape(value: Column) -> Column:
    """Write control strings so that no marker can appear inside a text."""
    return F.regexp_replace(value, r"<(\\*)\|", r"<\\$1|")


def unescape(value: str) -> str:
    return _ESCAPED.sub(r"<\1|", value)


def reply_examples(turns: DataFrame) -> DataFrame:
    """One row for every assistant reply, with all turns before it.

    Columns: ``conv_id``; ``example`` (1, 2, ... in each conversation); ``text``, the
    formatted turns; ``loss_start`` and ``loss_end``, the trainable characters of ``text``.
    Turns that no reply follows belong to no example; they come last, as one row whose
    ``example`` is null and which has nothing to train. The rows of a conversation stand
    together in one partition, in this order.

    Turns follow ``turn``, nulls last, then role and text. Null roles and texts are
    empty; rows with a null ``conv_id`` form one conversation; repeated rows are
    repeated turns.
    """
    role = F.coalesce(F.col("role"), F.lit(""))
    text = F.coalesce(F.col("text"), F.lit(""))
    head = F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit(_LINE_BREAK)), F.lit("\n"))
    ordered = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text")
    segments = ordered.select(
        "conv_id", F.concat(head, escape(text), F.lit(END + "\n")).alias("segment"), F.length(head).alias("head"), (role == "assistant").alias("reply")
    )
    added = StructType.fromDDL("example bigint, text string, loss_start bigint, loss_end bigint")
    schema = StructType([turns.schema["conv_id"], *added.fields])
    tail = len(END) + 1

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: object = write  # no conversation yet
        context, rest, example = "", [], 0
        rows: list[tuple] = []
        size, kind = 0, pa.int64()

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            types = [kind, pa.int64(), pa.string(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names=schema.names)

        for batch in batches:
            kind = batch.schema.field(0).type
            for conv, segment, start, reply in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if conv != current:
                    if rest:
                        rows.append((current, None, "".join(rest), 0, 0))
                    current, context, rest, example = conv, "", [], 0
                rest.append(segment)
                if reply:
                    context, rest, example = "".join([context, *rest]), [], example + 1
                    rows.append((conv, example, context, len(context) - len(segment) + start, len(context) - tail))
                    size += len(context)
                    if size > PIECE_CHARS:
                        yield batch_of(rows)
                        rows, size = [], 0
        if rest:
            rows.append((current, None, "".join(rest), 0, 0))
        if rows:
            yield batch_of(rows)

    return segments.mapInArrow(write, schema)


DIGEST_COLUMNS = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
)


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Read the examples back, in the order ``reply_examples`` gives them, and sum up each conversation.

    Per conversation: number of turns; digest of every role and text as read back;
    characters and digest of all trainable text; characters of all its examples
    together. Each turn is read from the first example that has it.
    """
    rows = examples.select("conv_id", "example", "text", "loss_start", "loss_end")
    names = [c.split()[0] for c in DIGEST_COLUMNS.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: object = run  # no conversation yet
        done: list[tuple] = []
        n = loss = chars = seen = 0
        turns = trained = hashlib.sha256()

        def result() -> tuple:
            return current, n, turns.hexdigest(), loss, trained.hexdigest(), chars

        for batch in batches:
            for conv, example, written, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if conv != current:
                    if current is not run:
                        done.append(result())
                    current, n, loss, chars, seen = conv, 0, 0, 0, 0
                    turns, trained = hashlib.sha256(), hashlib.sha256()
                for role, text in _TURN.findall(written, seen if example is not None else 0):
                    n += 1
                    turns.update(f"{unescape(role.replace(_LINE_BREAK, '\n'))}\n{unescape(text)}\n".encode())
                if example is not None:
                    reply = unescape(written[start:end])
                    loss += len(reply)
                    trained.update(reply.encode())
                    seen = len(written)
                    chars += seen
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names=names)
                done = []
        if current is not run:
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(result(), types)], names=names)

    return rows.mapInArrow(run, DIGEST_COLUMNS)
