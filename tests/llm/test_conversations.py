"""Conversation repair against a search of all edits. The chat turns are made up for these tests."""

import hashlib
import random
from functools import cache

from marketlens.llm.conversations import KINDS, cheapest_repair, conversation_digests, repair_conversations


def searched(kinds):
    """Least cost and then least letters over all edits, three insertions in a row at most."""
    kept = {("s", "-"): "s", ("u", "-"): "u", ("u", "s"): "u", ("u", "a"): "u", ("a", "u"): "a"}

    @cache
    def rest(i, last, inserted):
        due = "a" if last == "u" else "u"
        found = [(0, "")] if i == len(kinds) and last in "-a" else []

        def add(cost, letter, following):
            found.append((cost + following[0], letter + following[1]))

        if inserted < 3:
            add(5, "I", rest(i, due, inserted + 1))
        if i < len(kinds):
            role, fault = divmod(KINDS.index(kinds[i]), 3)
            add(2, "D", rest(i + 1, last, 0))
            if fault < 2:
                add(1 + 5 * fault, "R", rest(i + 1, due, 0))
                if ("sua?"[role], last) in kept:
                    add(5 * fault, "K", rest(i + 1, "sua?"[role], 0))
        return min(found, default=(10**9, ""))

    return rest(0, "-", 0)


def test_cheapest_edits_against_a_search():
    choose = random.Random(5)
    for _ in range(1500):
        kinds = "".join(choose.choices(KINDS, k=choose.randint(1, 14)))
        size = choose.randint(1, 14)
        chunks = [kinds[i : i + size] for i in range(0, len(kinds), size)]
        found = cheapest_repair(chunks, [[1] * len(chunk) for chunk in chunks])
        assert (found.cost, found.audit) == searched(kinds), kinds


def test_repaired_messages_and_digests(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 4, "assistant", "Bye."),
        (2, None, None, None), (2, 3, "user", "Lost"), (None, 0, "system", "Rules."), (None, 1, "user", "So?"), (None, 2, "user", "So."),
    ]
    rows += [(3, i, ("user", "assistant")[i % 2], f"Message {i}." + "x" * (i % 7 == 0) * 9000 + ".") for i in range(400)]
    messages = spark.createDataFrame([(*row, 0, "more") for row in rows], "conv_id long, turn int, role string, text string, place int, `key` string")
    summary, repaired = repair_conversations(messages)
    found = {r.conv_id: tuple(r)[1:] for r in summary.collect()}
    assert found[1] == (2, 0, 1, 0, 2, 4, "KDDK")
    assert found[2] == (0, 1, 0, 1, 1, 4, "DD")
    assert found[None] == (0, 0, 0, 0, 1, 1, "KKR")
    assert found[3] == (0, 0, 0, 0, 0, 0, "K" * 400)
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired).collect()}
    expected = {1: "user:Hi.\nassistant:Bye.", None: "system:Rules.\nuser:So?\nassistant:So.", 3: "\n".join(f"{r[2]}:{r[3]}" for r in rows if r[0] == 3)}
    assert digests == {name: hashlib.sha256(text.encode()).hexdigest() for name, text in expected.items()}


def test_no_messages(spark):
    summary, repaired = repair_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert summary.count() == repaired.count() == conversation_digests(repaired).count() == 0
