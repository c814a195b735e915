"""Conversation repair against a plain search. All messages are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from functools import cache

import pytest

from dealscope.llm.conversations import repair_conversations, repaired_messages, conversation_summaries

ROWS = "conv_id long, turn long, role string, text string, at string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_repair(messages: list[tuple]) -> tuple:
    """Faults, cheapest edits and result of one conversation, tried out one by one."""
    rows = sorted([(t is not None, t or 0, r if r is not None else " ", x if x is not None else " ") for _, t, r, x, _ in messages])
    faults, seen = [], set()
    for _, _, role, text in rows:
        last = re.findall(r"[^ \t-\r]", text)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else None if last[0] in ".!?" else "truncated")
        seen.add((role, text))

    @cache
    def best(i: int, state: str, inserted: int = 0) -> tuple:
        options = [(0, "", ())] if i == len(rows) and state in ("", "a") else []

        def option(cost, letter, message, rest):
            options.append((cost + rest[0], letter + rest[1], message + rest[2]))

        if inserted < 2:
            for new in FOLLOWS[state].replace("s", ""):
                option(5, "I", (("user:" if new == "u" else "assistant:"),), best(i, new, inserted + 1))
        if i < len(rows):
            _, _, role, text = rows[i]
            option(2, "D", (), best(i + 1, state))
            if faults[i] in (None, "truncated"):
                extra = 5 if faults[i] else 0
                if role[:1] and role[:1] in FOLLOWS[state]:
                    option(extra, "K", (f"{role}:{text}",), best(i + 1, role[0]))
                for new in FOLLOWS[state].replace("s", ""):
                    option(extra + 1, "R", ((f"user:{text}" if new == "u" else f"assistant:{text}"),), best(i + 1, new))
        return min(options, default=(10 ** 9, "", ()))

    cost, audit, result = best(0, "")
    turns = [t for has, t, _, _ in rows if has]
    initials = [r[:1] for _, _, r, _ in rows]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, faults.count("blank"), faults.count("duplicate"),
            faults.count("truncated"), sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(result).encode()).hexdigest())


def made_up(rnd: random.Random, conv_id: int, n: int, roles: list) -> list[tuple]:
    texts = ["Hi.", "Hi", "So?", "no end", "", " \n", None, "é! ", "one.\ntwo"]
    return [(conv_id, rnd.choice([None, *range(2 * n)]), rnd.choice(roles), rnd.choice([*texts, f"{rnd.random()}.", f"{rnd.random()}."]), "x")
            for _ in range(n)]


@pytest.mark.parametrize("chunk_log2", [1, 13])
def test_edits_are_the_cheapest_and_first_in_the_alphabet(spark, chunk_log2):
    rnd, rows = random.Random(chunk_log2), []
    for conv_id in range(150):
        roles = rnd.choice([["user", "assistant"], ["system", "user", "assistant", None, "tool", ""], ["user"], ["system", "assistant"]])
        rows += made_up(rnd, conv_id, rnd.randint(1, 12), roles)
    rows += made_up(rnd, 900, 120, ["system", "user", "assistant"])
    rows += [(901, i, "user", "never done", "x") for i in range(60)] + [(902, i, "user", f"cut off {i}", "x") for i in range(60)]
    rows += rows[:40] + [(903, 1, "user", "Again.", "x")] * 50
    messages = spark.createDataFrame(rows, ROWS).repartition(3)
    repaired = repair_conversations(messages, chunk_log2).cache()
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    got = {r[0]: tuple(r[1:]) for r in conversation_summaries(repaired).collect()}
    assert got == {c: plain_repair(m) for c, m in groups.items()}
    lines = defaultdict(list)
    for r in repaired_messages(repaired).orderBy("at", "place").collect():
        lines[r.conv_id].append(f"{r.role}:{r.text}")
    assert {c: hashlib.sha256("\n".join(lines[c]).encode()).hexdigest() for c in groups} == {c: v[-1] for c, v in got.items()}


def test_no_messages(spark):
    repaired = repair_conversations(spark.createDataFrame([], ROWS))
    assert conversation_summaries(repaired).count() == repaired_messages(repaired).count() == 0
