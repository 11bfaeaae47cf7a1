"""Secrets in texts: all rules are compiled into one automaton and found in one pass over the bytes."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.llm.automaton import Automaton, compile_patterns, scan
from hirelake.llm.ngrams import blocks


@dataclass(frozen=True)
class Rule:
    kind: str
    pattern: bytes
    least: int  # bytes that ``group`` must have
    group: int = 0
    run: int = 1  # bytes in a row, at the end of a long enough match, at which it could end
    fold: bool = False  # letters match in either case


RULES = (
    Rule("assign", rb"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=\-]+)""", 12, 2, 12, True),
    Rule("access", rb"AKIA[A-Z0-9]+", 18, run=14),
    Rule("hex", rb"[0-9a-f]+", 16, run=16),
    Rule("github", rb"gh[pousr]_[A-Za-z0-9]+", 40, run=36),
    Rule("private_key", rb"-----BEGIN [A-Z ]*PRIVATE KEY-----", 1),
)
#: The rules whose spans are reported as the base set.
BASE = ("assign", "access", "hex")
SPANS = "array<struct<kind:string,start:int,end:int>>"


@cache
def _compiled() -> tuple[Automaton, list[re.Pattern]]:
    dfa = compile_patterns([(r.pattern, r.fold) for r in RULES])
    return dfa, [re.compile(r.pattern, re.IGNORECASE if r.fold else 0) for r in RULES]


def _runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edge = np.flatnonzero(np.diff(np.concatenate([[0], marks.view(np.int8), [0]])))
    return edge[::2], edge[1::2]


def find_spans(texts: list[str]) -> list[list[tuple[str, int, int]]]:
    """(kind, start, end) of each text's secrets, in code points, by start and then rule.

    Matches of one rule are the leftmost ones that don't overlap; those that are too short
    are dropped afterwards. The automaton shows where matches end; between the bytes that
    reset it, the rule itself then fixes their bounds.
    """
    dfa, patterns = _compiled()
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for first, end in blocks(texts):
        raw = [t.encode("utf-8", "replace") + b"\n" for t in texts[first:end]]
        block = b"".join(raw)
        data = np.frombuffer(block, np.uint8)
        ends = scan(dfa, data)
        if not ends.any():
            continue
        resets = np.flatnonzero(dfa.resets[data])
        base = np.concatenate([[0], np.cumsum([len(x) for x in raw])])
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        for i, rule in enumerate(RULES):
            a, b = _runs((ends >> i & 1).astype(bool))
            at = a[b - a >= rule.run]
            before = np.searchsorted(resets, at)
            for k in np.unique(before):  # each stretch between two resetting bytes once
                low = int(resets[k - 1]) + 1 if k else 0
                high = int(resets[k]) if k < len(resets) else len(block)
                text = int(np.searchsorted(base, low, side="right")) - 1
                for m in patterns[i].finditer(block, low, high):
                    if m.end(rule.group) - m.start(rule.group) >= rule.least:
                        span = points[[m.start(), m.end()]] - points[base[text]]
                        found[first + text].append((int(span[0]), i, int(span[1])))
    return [[(RULES[i].kind, s, e) for s, i, e in sorted(x)] for x in found]


def secret_spans(text: Column) -> Column:
    """Array of (kind, start, end) of the secrets in the whole text; empty for null."""

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        found = find_spans(texts.fillna("").tolist())
        return pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in x] for x in found], dtype=object)

    return spans(text)


def redact(text: Column, mask: str = "[secret]") -> Column:
    """The text with each secret, or chain of overlapping ones, replaced by ``mask``; null stays null."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        out = texts.tolist()
        for i, spans in enumerate(find_spans(texts.fillna("").tolist())):
            parts, at, until = [], 0, 0
            for _, start, end in spans:
                if start >= until:
                    parts += [out[i][at:start], mask]
                at = until = max(until, end)
            if spans:
                out[i] = "".join(parts) + out[i][at:]
        return pd.Series(out, dtype=object)

    return masked(text)


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
