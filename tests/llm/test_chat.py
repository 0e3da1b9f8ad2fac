"""Event logs fold into final messages, and formatted texts parse back. All chats are made up."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from salesmart.llm import chat
from salesmart.llm.queries import formatted_chats


def test_fold(spark):
    log = [
        (1, 1, "message", "user", "Hi"), (1, 2, "message", "assistant", ""), (1, 4, "delta", None, "lo"), (1, 3, "delta", None, "Hel"),
        (1, 5, "regenerate", None, None), (1, 6, "delta", None, "Good "), (1, 7, "delta", None, "day"),
        (1, 8, "message", "user", "By"), (1, 9, "edit", None, "Bye"), (1, 10, "delta", None, "!"),
        (2, 1, "delta", None, "early"), (2, 2, "message", None, None),
        (3, 1, "message", "user", "same"), (3, 1, "message", "user", "same"), (None, None, "message", "user", "x"),
    ]
    rows = spark.createDataFrame(log, "conv_id long, seq int, kind string, role string, text string")
    got = sorted((tuple(r) for r in chat.fold_events(rows).collect()), key=str)
    want = [(1, 1, "user", "Hi"), (1, 2, "assistant", "Good day"), (1, 3, "user", "Bye!"), (2, 0, None, "early"), (2, 1, None, ""),
            (3, 1, "user", "same"), (3, 2, "user", "same"), (None, 1, "user", "x")]
    assert got == sorted(want, key=str)


def test_round_trip(spark):
    hard = [r"\### Assistant: </turn> ok", "###", "####", "</turn>\n", "\\", "\\\\", "<\\/turn>", "#\\##", "", None, "a\nb: c", "é🙂" * 20000, "### user: x</turn>\n"]
    roles = ["user", "assistant", "tool: x", None, "a\\", "</turn>"]
    rows = [(c, t, roles[(c + t) % len(roles)], hard[(c * 5 + t) % len(hard)], 1) for c in range(13) for t in range(c + 1)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, formatted int")
    got = {r["conv_id"]: r for r in formatted_chats(table).collect()}
    assert len(got) == 13
    for c in range(13):
        turns = [(r or "", t or "") for i, _, r, t, _ in rows if i == c]
        loss = "".join(t for r, t in turns if r == "assistant")
        digest = hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (got[c]["n_turns"], got[c]["turns_sha256"]) == (len(turns), digest)
        assert (got[c]["loss_chars"], got[c]["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert formatted_chats(table.where(F.lit(False))).collect() == []


def test_no_control_string_is_left_inside_a_text(spark):
    texts = ["#### Assistant: x", "###### a", "### a", "</turn></turn>", "#", "## title", "#\\##"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", chat.escape(F.col("text")).alias("escaped"))
    for r in rows.withColumn("back", chat.unescape(F.col("escaped"))).collect():
        assert "###" not in r["escaped"] and "</turn>" not in r["escaped"] and r["back"] == r["text"]
