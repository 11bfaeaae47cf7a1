"""Text clean-up expressions for locations and search labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.functions import as_col


def location_part(location, n: int) -> Column:
    """Field ``n`` (1-based) of a comma-separated location, spaces trimmed.

    A field past the last comma is ``''`` and a NULL location gives NULL. ``trim`` removes
    U+0020 only, so other white space (tabs, non-breaking spaces) is kept.
    """
    return F.trim(F.split_part(as_col(location), F.lit(","), F.lit(n)))


def city(location) -> Column:
    """Text before the first comma of a location."""
    return location_part(location, 1)


def region(location) -> Column:
    """The second comma-separated field of a location; ``''`` when there is no comma."""
    return location_part(location, 2)


#: White space of all of Unicode, no-break spaces and the four separator controls included.
_SPACE = r"(?U)[\s\x1c-\x1f]+"


def strip_whitespace(c) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(as_col(c), rf"^{_SPACE}|{_SPACE}$", "")


def rstrip_whitespace(c) -> Column:
    """Remove trailing white space of any kind."""
    return F.regexp_replace(as_col(c), rf"{_SPACE}$", "")


def envelope_file_name(label, country) -> Column:
    """Envelope file of a search: the label without U+0020 spaces, ``_``, the country, ``.json``."""
    return F.concat(F.replace(as_col(label), F.lit(" "), F.lit("")), F.lit("_"), as_col(country), F.lit(".json"))


def normalized_name(c) -> Column:
    """Name trimmed of surrounding white space and lower-cased, for grouping spelling variants."""
    return F.lower(strip_whitespace(c))
