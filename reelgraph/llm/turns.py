"""Repair of damaged conversations by the cheapest edits.

A sound conversation is empty, or an optional system message followed by pairs of a user
and an assistant message.  Edits keep a message (free), give it another role (3), delete
it (4) or insert an empty one (3); blank and repeated messages have to go, and a message
that breaks off costs 3 where it stays.  Among equally cheap repairs, the one whose
initials come first in ASCII order is taken.

The edits come from a dynamic program over four states with square-root checkpoints: the
costs of what remains are computed from the end, but kept only at every sqrt(n)-th
message; walking forward, each block's costs are computed again.  A conversation takes a
byte a message, not a table of costs, and its texts are only streamed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.llm.ordered import arrange

KEEP, REROLE, DELETE, INSERT = 0, 3, 4, 3
# What a message costs that breaks off and stays.
CUT = 3
_SPACE = " \t\n\v\f\r"

# States: nothing yet, after a system, a user, an assistant message.
_ROLES = {"s": 0, "u": 1, "a": 2}
_NEVER = 1 << 60
_ENDED = (0, 2 * INSERT, INSERT, 0)
# By state: the state after an inserted or renamed message, and that message's role.
_ONWARD = (2, 2, 3, 2)
_NAMES = ("user", "user", "assistant", "user")
# By state and role: the state after a kept message.
_KEPT = ((1, 2, None, None), (None, 2, None, None), (None, None, 3, None), (None, 2, None, None))


def _earlier(costs: tuple[int, ...], code: int) -> tuple[int, ...]:
    """Costs from before a message on, given those from after it on.  A code is the
    role (3: another one) plus 4 if the text breaks off or 8 if the message must go."""
    role, fault = code & 3, code >> 2
    here = []
    for state in range(4):
        least = costs[state] + DELETE
        if fault < 2:
            extra = CUT * fault
            least = min(least, costs[_ONWARD[state]] + REROLE + extra)
            kept = _KEPT[state][role]
            if kept is not None:
                least = min(least, costs[kept] + KEEP + extra)
        here.append(least)
    # Messages inserted before it: one or two are enough.
    start, system, user, assistant = here
    user, assistant = min(user, assistant + INSERT), min(assistant, user + INSERT)
    return min(start, user + INSERT), min(system, user + INSERT), user, assistant


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """The least cost of a repair and its edits' initials (D, I, K, R)."""
    width = math.isqrt(len(codes)) + 1
    marks, costs = {}, _ENDED
    for at in range(len(codes) - 1, -1, -1):
        if (at + 1) % width == 0:
            marks[at + 1] = costs
        costs = _earlier(costs, codes[at])
    total, state, edits = costs[0], 0, []
    for start in range(0, len(codes), width):
        end = min(start + width, len(codes))
        block = [marks.get(end, _ENDED)]
        for at in range(end - 1, start - 1, -1):
            block.append(_earlier(block[-1], codes[at]))
        for at in range(start, end):
            here, after = block[end - at], block[end - at - 1]
            role, extra = codes[at] & 3, CUT * (codes[at] >> 2 & 1)
            while here[state] == here[_ONWARD[state]] + INSERT and here[state] != after[state] + DELETE:
                edits.append("I")
                state = _ONWARD[state]
            if here[state] == after[state] + DELETE:
                edits.append("D")
                continue
            kept = _KEPT[state][role]
            if kept is not None and here[state] == after[kept] + KEEP + extra:
                edits.append("K")
                state = kept
            else:
                edits.append("R")
                state = _ONWARD[state]
    while _ENDED[state]:
        edits.append("I")
        state = _ONWARD[state]
    return total, "".join(edits)


def _placed(rows: DataFrame) -> DataFrame:
    """Messages with the columns that order them within a conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return rows.select(
        "conv_id", F.col("turn").cast("bigint").alias("turn"), role.alias("role"),
        F.xxhash64(text).alias("one"), F.xxhash64(F.lit(1), text).alias("two"), text.alias("text"),
    )


_PLAN = {
    "gaps": pa.int64(), "blank": pa.int64(), "duplicate": pa.int64(), "truncated": pa.int64(),
    "illegal": pa.int64(), "cost": pa.int64(), "audit": pa.string(),
}


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts faults and finds the edits of each conversation.  Its rows come in order;
    one with a null code stands before the first message of each text."""
    done: list[tuple] = []
    kind = pa.int64()

    def result() -> pa.RecordBatch:
        columns = list(zip(*done))
        arrays = {"conv_id": pa.array(columns[0], kind)}
        arrays |= {name: pa.array(values, type_) for (name, type_), values in zip(_PLAN.items(), columns[1:])}
        return pa.RecordBatch.from_pydict(arrays)

    def close() -> None:
        gaps = 0 if least is None else turn - least + 1 - distinct
        done.append((current, gaps, *faults, illegal, *cheapest_edits(bytes(codes))))

    started, current, fresh = False, None, False
    for batch in batches:
        kind = batch.column("conv_id").type
        for conv, at, code in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "turn", "code")]):
            if not started or conv != current:
                if started:
                    close()
                started, current = True, conv
                codes, faults, illegal = bytearray(), [0, 0, 0], 0
                least, turn, distinct, before = None, None, 0, None
            if code is None:
                fresh = True
                continue
            if at is not None and at != turn:
                least, turn, distinct = at if least is None else least, at, distinct + 1
            role, fault = code & 3, code >> 2
            if fault == 2:
                faults[0] += 1
            elif not fresh:
                faults[1] += 1
                fault = 2
            elif fault:
                faults[2] += 1
            fresh = False
            if before is not None and (before, role) not in ((0, 1), (1, 2), (2, 1)):
                illegal += 1
            before = role
            codes.append(role | fault << 2)
        if len(done) >= 10_000:
            yield result()
            done.clear()
    if started:
        close()
        yield result()


def plan_repairs(rows: DataFrame) -> DataFrame:
    """The faults and the cheapest repair of each conversation.

    ``rows`` has conv_id, turn, role and text; further columns are ignored.  Messages
    are read by turn, nulls first, and those of one turn by role and a hash of the text.
    Null texts are blank, null roles are none of the known ones.  Returns per conv_id:
    ``gaps``, the turns missing between the first and the last; ``blank``, ``duplicate``
    (role and text seen earlier) and ``truncated`` (without . ! or ? at the end), each
    message counting for its first fault; ``illegal``, neighbours other than system-user,
    user-assistant and assistant-user; ``cost`` and ``audit``, the edits' initials.
    """
    placed = _placed(rows)
    end = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))
    fault = F.when(end == "", 2).when(end.isin(".", "!", "?"), 0).otherwise(1)
    role = F.coalesce(*[F.when(F.col("role").startswith(initial), code) for initial, code in _ROLES.items()], F.lit(3))
    coded = placed.select("conv_id", "turn", "role", "one", "two", (role + 4 * fault).alias("code"))
    # Marks the first message of each text; a struct keeps null turns, which come first.
    firsts = coded.groupBy("conv_id", "role", "one", "two").agg(F.min(F.struct("turn")).alias("first")).select(
        "conv_id", "first.turn", "role", "one", "two", F.lit(None).cast("int").alias("code"))
    read = arrange(coded.union(firsts), "conv_id", "turn", "role", "one", "two", "code").select("conv_id", "turn", "code")
    kind = rows.schema["conv_id"].dataType.simpleString()
    return read.mapInArrow(_plans, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Applies edits, which come before the messages of their conversation."""
    edits, at, state = "", 0, 0
    for batch in batches:
        made: list[tuple] = []
        for conv, is_plan, role, text in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "is_plan", "role", "text")]):
            if is_plan:
                edits, at, state = text, 0, 0
            else:
                edit, at = edits[at], at + 1
                if edit == "K":
                    state = _KEPT[state][_ROLES[role[0]]]
                    made.append((conv, role, text))
                elif edit == "R":
                    made.append((conv, _NAMES[state], text))
                    state = _ONWARD[state]
            while at < len(edits) and edits[at] == "I":
                made.append((conv, _NAMES[state], ""))
                state, at = _ONWARD[state], at + 1
        convs, roles, texts = zip(*made) if made else ((), (), ())
        yield pa.RecordBatch.from_pydict({
            "conv_id": pa.array(convs, batch.column("conv_id").type),
            "role": pa.array(roles, pa.string()), "text": pa.array(texts, pa.string()),
        })


def repair(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, role, text): the messages of ``rows`` after the edits that
    ``plan_repairs`` found for them, in order, as ``ordered.arrange`` leaves them."""
    texts = _placed(rows).withColumn("is_plan", F.lit(False))
    first = plans.select("conv_id", F.col("audit").alias("text"), F.lit(True).alias("is_plan"))
    read = arrange(texts.unionByName(first, allowMissingColumns=True), "conv_id", F.col("is_plan").desc(), "turn", "role", "one", "two")
    kind = rows.schema["conv_id"].dataType.simpleString()
    return read.select("conv_id", "is_plan", "role", "text").mapInArrow(_apply, f"conv_id {kind}, role string, text string")
