"""Chat texts rebuilt from an event log.  All messages are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from reelgraph.llm.chat import END, final_messages, format_turns, read_turns, unescape
from reelgraph.llm.ordered import digests

SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string, formatted string"
PIECES = ["Hello", " <turn:role>", "</turn>\n", "<\\turn", "<\\\\/turn:", "\\", "<", "turn", "é🙂", "$1", "\n", "", None]


def _log():
    """Events, and the messages that they end in, folded one by one."""
    drawn, events, final = random.Random(4), [], {}
    for message in range(120):
        conv, turn = message // 8, None if message % 8 == 0 else message % 8
        role = drawn.choice(["user", "assistant", "assistant", None, "<turn:text>"])
        text = ""
        for seq in range(drawn.randrange(1, 9)):
            kind, piece = drawn.choice(["delta"] * 5 + ["edit", "regenerate", "shown"]), drawn.choice(PIECES)
            events.append((conv, turn, message, seq * 3, kind, role, piece, "clash"))
            text = {"delta": text + (piece or ""), "edit": piece or "", "regenerate": ""}.get(kind, text)
        final[message] = (role, text)
    long = [(99, 0, 500, k, "delta", "assistant", "word </turn> " * 20, "") for k in range(2_000)]
    final[500] = ("assistant", "word </turn> " * 40_000)
    drawn.shuffle(events)
    return events + long, final


def test_log_folds_formats_and_reads_back(spark):
    events, final = _log()
    made = format_turns(final_messages(spark.createDataFrame(events, SCHEMA).repartition(5)))
    learnt = unescape(F.expr("substring(formatted, loss_start + 1, loss_end - loss_start)"))
    rows = made.select("message_id", "role", "text", read_turns(F.col("formatted")).alias("back"), learnt.alias("learnt")).collect()
    assert {r.message_id: (r.role, r.text) for r in rows} == final
    for r in rows:
        assert [tuple(t) for t in r.back] == [(r.role or "", r.text)]
        assert r.learnt == (r.text if r.role == "assistant" else None)


def test_a_conversation_is_its_turns_put_together(spark):
    events, final = _log()
    made = format_turns(final_messages(spark.createDataFrame(events, SCHEMA)))
    whole = made.where("conv_id = 3").groupBy().agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("message_id", "formatted"))), lambda m: m["formatted"]), "").alias("all"))
    back = whole.select(read_turns(F.col("all"))).first()[0]
    assert [tuple(t) for t in back] == [((final[m][0] or ""), final[m][1]) for m in range(24, 32)]
    assert whole.first()["all"].count(END) == 8


def test_digests_count_code_points_and_rows(spark):
    rows = spark.createDataFrame([(1, "é🙂", None), (1, "b", "c"), (None, None, "d")], "k long, a string, b string")
    found = {r.k: r for r in digests(rows.coalesce(1).sortWithinPartitions("k"), "k", "a", "b").collect()}
    assert (found[1].n_rows, found[1].a_chars, found[1].b_chars) == (2, 3, 1)
    assert (found[None].n_rows, found[None].a_chars, found[None].b_chars) == (1, 0, 1)


def test_empty_log(spark):
    assert format_turns(final_messages(spark.createDataFrame([], SCHEMA))).count() == 0
