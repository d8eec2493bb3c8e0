"""Byte-string helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(b: Column) -> Column:
    """Decode UTF-8 bytes; each invalid byte sequence becomes U+FFFD instead of failing."""
    return F.make_valid_utf8(b.cast("string"))
