"""Conversation repair against a search through all edits."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from hirelake.llm import conversations


def by_hand(rows):
    """Facts and cheapest repair of rows (turn, role, text), found by trying every edit, one row after another."""
    rows = sorted((t is not None, t, r or " ", x or (" " if x is None else "")) if t is not None else (False, 0, r or " ", x if x is not None else " ") for t, r, x in rows)
    seen, faults = set(), []
    for _, _, role, text in rows:
        end = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end[-1] in ".!?" else "truncated")
        seen.add((role, text))
    # All reachable (roles so far) with cost, audit and messages; two equal role endings with worse weight never win.
    found = {"": (0, "", ())}

    def insert(found):
        for _ in range(4):
            for state, (cost, audit, out) in list(found.items()):
                for new in "ua":
                    better(found, step(state, new), (cost + 5, audit + "I", (*out, {"u": "user", "a": "assistant"}[new] + ":")))
        return found

    def step(state, new):
        return {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}.get(state, {}).get(new)

    def better(found, state, weight):
        if state is not None and (state not in found or weight < found[state]):
            found[state] = weight

    for (_, _, role, text), fault in zip(rows, faults, strict=True):
        after = {}
        for state, (cost, audit, out) in insert(found).items():
            better(after, state, (cost + 2, audit + "D", out))
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                better(after, step(state, role[:1]), (cost + extra, audit + "K", (*out, f"{role}:{text}")))
                for new, name in (("u", "user"), ("a", "assistant")):
                    better(after, step(state, new), (cost + extra + 1, audit + "R", (*out, f"{name}:{text}")))
        found = after
    cost, audit, out = min(w for s, w in insert(found).items() if s in ("", "a"))
    turns = {t for known, t, _, _ in rows if known}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, sha256("\n".join(out).encode()).hexdigest())


@pytest.mark.parametrize("turns", [512, 3])
def test_repairs_equal_those_of_a_full_search(spark, turns):
    rng, rows = random.Random(4), []
    for conversation in range(250):  # made-up turns, many of them faulty
        for turn in range(rng.randint(1, 9)):
            role = rng.choice(["user", "assistant", "system", "tool", None] if rng.random() < 0.4 else [["user", "assistant"][turn % 2]])
            text = rng.choice(["Yes.", "No!", "cut", "", " \n", None, f"Line {turn}.\n", f"é {turn}? "])
            rows.append((conversation, rng.choice([turn, turn, turn * 2, None]), role, text))
    want = {c: by_hand([r[1:] for r in rows if r[0] == c]) for c in range(250)}
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r[0]: tuple(r)[1:] for r in conversations.repair(frame, turns).collect()}
    wrong = {c: (got.get(c), want[c]) for c in want if got.get(c) != want[c]}
    assert not wrong, list(wrong.items())[:3]
    assert conversations.repair(frame.limit(0)).count() == 0


def test_sound_conversation_is_kept(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So.")]  # made up
    got = conversations.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    assert tuple(got)[1:8] == (0, 0, 0, 0, 0, 0, "KKK") and re.fullmatch("[0-9a-f]{64}", got["repaired_sha256"])
