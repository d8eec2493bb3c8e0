"""String column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what a Java-style trim removes from both ends.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+$"


def strip_control(col: Column) -> Column:
    """Remove characters up to U+0020 (spaces, tabs, line breaks, controls) from both ends."""
    return F.regexp_replace(col, _EDGE_CONTROL, "")


def single_space_tokens(line: Column) -> Column:
    """Split a line on the single space character, as a classic word count does.

    Leading and repeated spaces give empty tokens, which are kept; trailing
    empty tokens are dropped; an empty line gives one empty token and a line
    of only spaces gives none.  No case folding; tabs and punctuation stay
    inside tokens.  A null line gives null (no tokens when exploded).
    """
    trimmed = F.rtrim(line)
    return (F.when(line == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def split_first_tab(line: Column) -> tuple[Column, Column]:
    """Key and value of a ``key<TAB>value`` line; without a tab the value is ``''``."""
    parts = F.split(line, "\t", 2)
    return parts.getItem(0), F.coalesce(F.get(parts, 1), F.lit(""))
