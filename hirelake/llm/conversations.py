"""Repair of conversations whose turns are lost, empty, repeated, cut off or out of order.

A sound conversation is empty, or an optional system message followed by pairs of a user's and
an assistant's message. Repairs are deductions over items (place, state): the rows before a
place are repaired, and the state tells what the last message kept was. A deduction joins an
item with the next row and an edit, and its weight is a superior function of the item's: the
cost grows or stays, and the audit gets a letter more. So the lightest derivations are found as
Knuth does it, with an agenda from which the item of least (cost, audit) is popped and final,
until the goal is.

Conversations are cut by turn into stretches. Each is derived from every state it may start in,
and the stretches of a conversation are then joined by the same agenda, each as one step. No
task holds more text than a stretch.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turns of a stretch.
TURNS = 512
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLED, DELETED, INSERTED, CUT_OFF = 1, 2, 5, 5
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
#: What may follow a state, named by the initial of the last message; "" is the start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
_NAMES = {"u": "user", "a": "assistant"}
_SPACE = " \t\n\x0b\x0c\r"

Weight = tuple[int, str]
Item = tuple[int, str]


def lightest(start: Item, deduce: Callable[[Item], Iterator[tuple[Item, int, str]]], goals: int) -> dict[Item, tuple[Weight, Item | None]]:
    """Final weight and antecedent of each item, until ``goals`` items without deductions are final.

    ``deduce`` gives (conclusion, cost, letters) of every deduction from a final item. Of equal
    costs the ASCII-least audit counts.
    """
    agenda: list = [((0, ""), start, None)]
    final: dict = {}
    while agenda and goals:
        weight, item, source = heapq.heappop(agenda)
        if item in final:
            continue
        final[item] = weight, source
        end = True
        for conclusion, cost, letters in deduce(item):
            end = False
            if conclusion not in final:
                heapq.heappush(agenda, ((weight[0] + cost, weight[1] + letters), conclusion, item))
        goals -= end
    return final


def edits(rows: list[tuple[str, str]]) -> Callable[[Item], Iterator[tuple[Item, int, str]]]:
    """Deductions over ``rows`` (initial of the role, fault or ''); items past the last row are goals at ``len(rows) + 1``."""

    def deduce(item: Item) -> Iterator[tuple[Item, int, str]]:
        at, state = item
        if at > len(rows):
            return
        for role in FOLLOWS[state]:
            if role != "s":
                yield (at, role), INSERTED, INSERT
        if at == len(rows):
            yield (at + 1, state), 0, ""
            return
        role, fault = rows[at]
        yield (at + 1, state), DELETED, DELETE
        if fault in (BLANK, DUPLICATE):
            return
        extra = CUT_OFF if fault == TRUNCATED else 0
        for new in FOLLOWS[state]:
            if new == role:
                yield (at + 1, new), extra, KEEP
            elif new != "s":
                yield (at + 1, new), extra + REROLED, REROLE

    return deduce


def stretch_repairs(rows: list[tuple[str, str]]) -> list[dict]:
    """The lightest repair of a stretch for each state before and after it."""
    found = []
    for before in FOLLOWS:
        for (at, after), ((cost, audit), _) in lightest((0, before), edits(rows), len(FOLLOWS)).items():
            if at > len(rows):
                found.append({"before": before, "after": after, "cost": cost, "audit": audit})
    return found


def join_stretches(stretches: list[list[dict]]) -> tuple[int, list[tuple[str, str]]]:
    """(cost, (state before, audit) of each stretch) of the lightest sound conversation."""
    n = len(stretches)

    def deduce(item: Item) -> Iterator[tuple[Item, int, str]]:
        at, state = item
        if at == n and state in ("", "a"):
            yield (n + 1, ""), 0, ""
        elif at < n:
            yield from (((at + 1, r["after"]), r["cost"], r["audit"]) for r in stretches[at] if r["before"] == state)
        elif at == n:
            yield item, 0, ""  # not a sound end: leads nowhere

    final = lightest((0, ""), deduce, 1)
    (cost, audit), item = final[n + 1, ""]
    parts = []
    while item != (0, ""):
        (_, upto), source = final[item]
        before = len(final[source][0][1])
        parts.append((source[1], upto[before:]))
        item = source
    return cost, parts[::-1]


def rewrite(rows: list[tuple[str, str]], before: str, audit: str) -> list[str]:
    """``role:text`` of the messages that ``audit`` leaves of ``rows`` (role, text), after the state ``before``."""
    out, at, state = [], 0, before
    for edit in audit:
        if edit in (INSERT, REROLE):
            state = FOLLOWS[state][-1]
            out.append(f"{_NAMES[state]}:{rows[at][1] if edit == REROLE else ''}")
        elif edit == KEEP:
            state = rows[at][0][:1]
            out.append(f"{rows[at][0]}:{rows[at][1]}")
        at += edit != INSERT
    return out


def fault(text: Column, earlier: Column) -> Column:
    """First fault of a message: blank, duplicate (``earlier``), truncated, or ''."""
    end = F.substring(F.rtrim(text, F.lit(_SPACE)), -1, 1)
    return F.when(end == "", BLANK).when(earlier, DUPLICATE).when(~end.isin(".", "!", "?"), TRUNCATED).otherwise("")


def repair(conversations: DataFrame, turns: int = TURNS) -> DataFrame:
    """Faults and the cheapest repair of each conversation in ``conversations`` (conv_id, turn, role, text).

    Rows follow each other by turn, null first, then role and text. Null roles and texts count
    as a space. Returns conv_id; gaps, turns missing between the first and the last; blank,
    duplicate and truncated, messages by their first fault; illegal, neighbours whose roles
    can't follow each other; cost and audit, the edits in order (K keep, R new role, D delete,
    I insert an empty message); and repaired_sha256 of the repaired messages, as role:text
    joined by line ends. Conversations without rows are absent, so an empty table gives none.
    """
    space = F.lit(" ")
    rows = conversations.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    rows = rows.withColumn("fault", fault(F.col("text"), F.row_number().over(same) > 1))
    # A lower bound for null turns keeps them first.
    stretch = F.coalesce(F.floor(F.col("turn") / turns), F.lit(-(1 << 62))).alias("stretch")
    held = F.array_sort(F.collect_list(F.struct(F.coalesce("turn", F.lit(-(1 << 62))).alias("turn"), "role", "text", "fault"))).alias("rows")
    stretches = rows.groupBy("conv_id", stretch).agg(held)

    @F.pandas_udf("array<struct<before:string,after:string,cost:long,audit:string>>")
    def repairs(roles: pd.Series, faults: pd.Series) -> pd.Series:
        return pd.Series([stretch_repairs([(r[:1], f) for r, f in zip(a, b, strict=True)]) for a, b in zip(roles, faults, strict=True)], dtype=object)

    count = lambda name: F.size(F.filter("rows.fault", lambda f: f == name)).cast("long").alias(name)
    legal = lambda a, b: F.concat(F.substring(a, 1, 1), F.substring(b, 1, 1)).isin("su", "ua", "au")
    pairs = F.zip_with(F.slice(F.col("rows.role"), 1, F.size("rows") - 1), F.slice(F.col("rows.role"), 2, F.size("rows")), lambda a, b: ~legal(a, b))
    known = F.array_distinct(F.filter("rows.turn", lambda t: t > -(1 << 62)))
    facts = stretches.select(
        "conv_id", "stretch", *map(count, (BLANK, DUPLICATE, TRUNCATED)), F.size(F.filter(pairs, lambda x: x)).cast("long").alias("illegal"),
        F.size(known).cast("long").alias("turns"), F.array_min(known).alias("low"), F.array_max(known).alias("high"),
        F.element_at("rows.role", 1).alias("opens"), F.element_at("rows.role", -1).alias("closes"), repairs("rows.role", "rows.fault").alias("repairs"),
    )

    @F.pandas_udf("cost long, steps array<struct<before:string,audit:string>>")
    def joined(parts: pd.Series) -> pd.DataFrame:
        found = [join_stretches([p["repairs"] for p in conversation]) for conversation in parts]
        return pd.DataFrame([(cost, [{"before": b, "audit": a} for b, a in steps]) for cost, steps in found], columns=["cost", "steps"])

    parts = facts.groupBy("conv_id").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).cast("long").alias("gaps"),
        *(F.sum(c).alias(c) for c in (BLANK, DUPLICATE, TRUNCATED, "illegal")),
        F.array_sort(F.collect_list(F.struct("stretch", "opens", "closes", "repairs"))).alias("parts"),
    )
    n = F.size("parts")
    seams = F.zip_with(F.slice("parts", 1, n - 1), F.slice("parts", 2, n), lambda a, b: ~legal(a["closes"], b["opens"]))
    whole = parts.withColumn("illegal", F.col("illegal") + F.size(F.filter(seams, lambda x: x))).withColumn("found", joined("parts"))
    whole = whole.select("conv_id", "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "found.*", F.col("parts.stretch").alias("stretches"))
    steps = whole.select("conv_id", F.size("steps").alias("of"), F.explode(F.arrays_zip("stretches", "steps")).alias("s"))
    steps = steps.select("conv_id", "of", F.col("s.stretches").alias("stretch"), "s.steps.*")

    @F.pandas_udf("string")
    def rewritten(roles: pd.Series, texts: pd.Series, before: pd.Series, audit: pd.Series) -> pd.Series:
        cells = zip(roles, texts, before, audit, strict=True)
        return pd.Series(["\n".join(rewrite(list(zip(r, t, strict=True)), b, a)) for r, t, b, a in cells], dtype=object)

    texts = stretches.join(steps, ["conv_id", "stretch"]).select("conv_id", "of", "stretch", rewritten("rows.role", "rows.text", "before", "audit").alias("text"))
    digest = F.sha2(F.col("text").cast("binary"), 256).alias("repaired_sha256")
    short = texts.where("of = 1").select("conv_id", digest)
    long = texts.where("of > 1").select("conv_id", "stretch", "text").repartition("conv_id").sortWithinPartitions("conv_id", "stretch")
    digests = short.unionByName(long.mapInPandas(_digests, short.schema))
    audit = F.array_join("steps.audit", "").alias("audit")
    return whole.select("conv_id", "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", audit).join(digests, "conv_id")


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One digest of the texts of each conversation, whose rows follow each other; empty texts add no line."""
    current, state, lines = None, None, False
    for batch in batches:
        out = []
        for conversation, text in zip(batch["conv_id"], batch["text"], strict=True):
            if state is None or conversation != current:
                if state is not None:
                    out.append((current, state.hexdigest()))
                current, state, lines = conversation, sha256(), False
            if text:
                state.update(("\n" if lines else "").encode() + text.encode())
                lines = True
        yield pd.DataFrame(out, columns=["conv_id", "repaired_sha256"])
    if state is not None:
        yield pd.DataFrame([(current, state.hexdigest())], columns=["conv_id", "repaired_sha256"])
