"""Chat texts for training, rebuilt from the event log of a chat service.

The log is partitioned by conversation and sorted by message and sequence; streamed
deltas, edits and regenerations are folded into the final messages, one message in memory
at a time.  Each message then becomes a marked turn:

    <turn:role>user<turn:text>Hello!</turn>

The marks begin with ``<turn`` or ``</turn``.  Where a text holds such a string, a
backslash is put behind its ``<`` (one more if there are some already), so marks are
always the template's own and the text can be restored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.llm.ordered import arrange

ROLE, TEXT, END = "<turn:role>", "<turn:text>", "</turn>\n"
# The role whose texts the model learns to write.
LEARNT = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)(/?turn)", r"<\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)(/?turn)", r"<$1$2")


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("conv_id", "turn", "message_id")
    current, role, parts = None, None, []
    for batch in batches:
        done = []
        for *message, kind, said_by, text in zip(*[batch.column(c).to_pylist() for c in (*names, "kind", "role", "text")]):
            if message != current:
                if current is not None:
                    done.append((*current, role, "".join(parts)))
                current, role, parts = message, None, []
            role = said_by if role is None else role
            if kind in ("edit", "regenerate"):
                parts = []
            if kind in ("edit", "delta") and text:
                parts.append(text)
        yield _messages(done, batch.schema)
        schema = batch.schema
    if current is not None:
        yield _messages([(*current, role, "".join(parts))], schema)


def _messages(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    names = ("conv_id", "turn", "message_id", "role", "text")
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_pydict({n: pa.array(c, schema.field(n).type) for n, c in zip(names, columns)})


def final_messages(events: DataFrame) -> DataFrame:
    """(conv_id, turn, message_id, role, text): what each message of the log ended as.

    ``events`` has conv_id, turn, message_id, seq, kind, role and text; further columns are
    ignored, and so is the order of its rows.  By seq, a ``delta`` adds its text to the
    message, an ``edit`` puts its text in place of all before, and a ``regenerate`` drops
    all before; other kinds change nothing.  The first role that isn't null counts.  A
    message without text is empty.  Messages come as ``ordered.arrange`` leaves them, by
    turn (nulls first), then message_id.
    """
    read = arrange(events, "conv_id", "turn", "message_id", "seq").select(
        "conv_id", "turn", "message_id", "kind", "role", "text")
    types = {n: read.schema[n].dataType.simpleString() for n in ("conv_id", "turn", "message_id")}
    return read.mapInArrow(_fold, ", ".join(f"{n} {t}" for n, t in types.items()) + ", role string, text string")


def format_turns(messages: DataFrame) -> DataFrame:
    """``messages`` with ``formatted``, the marked turn, and ``loss_start`` and
    ``loss_end``, the code points in it that the model learns from (null: none).  A
    conversation's text is its turns put together.  Null roles and texts are empty."""
    role, text = (escape(F.coalesce(c, F.lit(""))) for c in ("role", "text"))
    made = messages.withColumn("formatted", F.concat(F.lit(ROLE), role, F.lit(TEXT), text, F.lit(END)))
    learnt = F.col("role") == LEARNT
    end = F.length("formatted") - len(END)
    return made.withColumn("loss_start", F.when(learnt, end - F.length(text))).withColumn("loss_end", F.when(learnt, end))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted text."""
    turns = F.filter(F.split(formatted, END), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(F.substring_index(t, TEXT, 1), ROLE, -1)).alias("role"),
        unescape(F.substring_index(t, TEXT, -1)).alias("text")))
