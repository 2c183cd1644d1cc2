"""Conversation repair against a search through all edits. All turns are made up for the tests."""

from __future__ import annotations

import functools
import hashlib
import random
import re

import pytest

from funnelcast.llm.turn_repair import repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, edit string"
rng = random.Random(7)


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, str]:
    """(cost, audit, repaired text) over every way to edit the turns."""
    seen, faulty = set(), []
    for role, text in turns:
        gone = not text.strip(" \t\n\r\v\f") or (role, text) in seen
        seen.add((role, text))
        faulty.append((gone, not gone and text.strip(" \t\n\r\v\f")[-1] not in ".!?"))

    @functools.cache
    def best(i: int, roles: str, inserted: int) -> tuple[int, str, str]:
        """``roles`` holds the initials so far, shortened to what matters."""
        options = []
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            options.append((0, "", ""))
        short = lambda r: r if len(r) < 4 else r[:-2]
        valid = lambda r: re.fullmatch("s?(ua)*u?", r)
        if inserted < 3:
            for role in ("user", "assistant"):
                if valid(roles + role[0]):
                    cost, audit, text = best(i, short(roles + role[0]), inserted + 1)
                    options.append((cost + 5, "I" + audit, f"{role}:\n{text}"))
        if i < len(turns):
            cost, audit, text = best(i + 1, roles, 0)
            options.append((cost + 2, "D" + audit, text))
            if not faulty[i][0]:
                old, said = turns[i]
                for letter, role, extra in (("K", old, 0), ("R", "user", 1), ("R", "assistant", 1)):
                    if role and valid(roles + role[0]):
                        cost, audit, text = best(i + 1, short(roles + role[0]), 0)
                        options.append((cost + extra + 5 * faulty[i][1], letter + audit, f"{role}:{said}\n{text}"))
        return min(options, default=(10**9, "", ""))

    cost, audit, text = best(0, "", 0)
    return cost, audit, text[:-1]


@pytest.fixture(scope="module")
def conversations():
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", "Tell me more. ", "Fine. x", "Äh."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    return {c: [(rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"{rng.random()}.")
                for _ in range(rng.choice([1, 2, 3, 5, 8, 20]))] for c in range(300)}


@pytest.mark.parametrize("piece", [500, 3])
def test_repairs_equal_an_exhaustive_search(spark, conversations, piece):
    rows = [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    found = {r["conv_id"]: r for r in repair_report(spark.createDataFrame(rows, SCHEMA), piece).collect()}
    assert len(found) == len(conversations)
    for c, turns in conversations.items():
        cost, audit, text = cheapest(turns)
        assert (found[c]["cost"], found[c]["audit"]) == (cost, audit), turns
        assert found[c]["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        pairs = [(a[:1] + b[:1]) for (a, _), (b, _) in zip(turns, turns[1:])]
        assert found[c]["illegal"] == sum(p not in ("su", "ua", "au") for p in pairs)


def test_one_long_conversation_is_repaired_in_pieces(spark):
    turns = [("user" if i % 2 == 0 else "assistant", f"{i}.") for i in range(1500)]
    turns[700:701] = []
    df = spark.createDataFrame([(1, i, r, t, "x") for i, (r, t) in enumerate(turns)], SCHEMA)
    row = repair_report(df).first()
    assert (row["cost"], row["audit"]) == (2, "K" * 699 + "D" + "K" * 799)


def test_odd_rows_have_defined_repairs(spark):
    rows = [(None, 0, "user", "Hi.", "x"), (None, 1, "assistant", "Yes.", "x"),
            (1, None, "user", "First.", "x"), (1, 0, "assistant", "Second.", "x"), (1, 5, "assistant", None, "x"),
            (2, 0, None, "Who am I?", "x"), (3, None, None, None, "x"), (4, 1, "user", "Twice.", "x"), (4, 1, "user", "Twice.", "x")]
    df = spark.createDataFrame(rows, SCHEMA)
    found = {r["conv_id"]: r for r in repair_report(df).collect()}
    assert {c: (r["audit"], r["cost"], r["gaps"]) for c, r in found.items()} == {
        None: ("KK", 0, 0), 1: ("KKD", 2, 4), 2: ("D", 2, 0), 3: ("D", 2, 0), 4: ("DD", 4, 0)}
    assert found[3]["repaired_sha256"] == hashlib.sha256(b"").hexdigest()
    edits = repair_conversations(df).where("conv_id = 1").orderBy("piece", "step").collect()
    assert [(r["edit"], r["role"], r["text"]) for r in edits] == [
        ("K", "user", "First."), ("K", "assistant", "Second."), ("D", "assistant", "")]
    assert repair_report(df.limit(0)).count() == 0 and repair_conversations(df.limit(0)).count() == 0
