"""Keyword flags over advert descriptions.

Matching is a case-insensitive substring test, with no word boundaries or negation:
"not remote" counts as remote and "work-from-home" does not match "work from home".
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.functions import as_col

# Phrases that mark an advert as remote or hybrid work.
REMOTE_PHRASES = ("remote", "hybrid", "work from home")

# Default keyword list of the skill-mention report.
DEFAULT_SKILLS = ("sql", "python", "cloud", "dashboards", "stakeholders", "remote", "hybrid", "work from home")


def mentions(text, phrase: str) -> Column:
    """True when ``text`` contains ``phrase``, case ignored; NULL for NULL text."""
    return F.lower(as_col(text)).contains(phrase.lower())


def mentions_any(text, phrases) -> Column:
    """True when ``text`` contains any of ``phrases``, case ignored; NULL for NULL text."""
    lowered = F.lower(as_col(text))
    return reduce(lambda a, b: a | b, [lowered.contains(p.lower()) for p in phrases])


def remote_flag(description) -> Column:
    """Three-valued remote flag: NULL for NULL description."""
    return mentions_any(description, REMOTE_PHRASES)


def work_mode(description) -> Column:
    """``remote``, ``on_site`` or ``unknown`` (NULL description)."""
    d = as_col(description)
    return F.when(d.isNull(), F.lit("unknown")).when(remote_flag(d), F.lit("remote")).otherwise(F.lit("on_site"))
