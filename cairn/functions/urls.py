"""URL host extraction and the host-bucket hash that places all URLs of a host together."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME = r"^(?i:https?)://"


def url_host(url: Column) -> Column:
    """Host of an http(s) URL: text after ``//`` up to ``/``, ``?``, ``#`` or the end.

    Any user part up to an ``@`` and a ``:port`` suffix are removed; case and
    underscores are kept; an empty host stays empty.  URLs without an http or
    https scheme (in any case) give null.
    """
    authority = F.regexp_extract(url, _SCHEME + r"([^/?#]*)", 1)
    host = F.regexp_replace(F.regexp_replace(authority, r"^.*@", ""), r":[0-9]*$", "")
    return F.when(url.rlike(_SCHEME), host)


def has_host(url: Column) -> Column:
    """True exactly where :func:`url_host` is not null: a cheap test on the URL itself, for filters."""
    return url.rlike(_SCHEME)


def java_string_hash(s: Column) -> Column:
    """The 32-bit string hash of the JVM: h = 31*h + c over UTF-16 code units, wrapping.

    Code units come from the UTF-16 encoding (four hex digits each), so
    characters outside the Basic Multilingual Plane count as two units.
    """
    hexed = F.hex(F.encode(s, "UTF-16BE"))

    def unit(i: Column) -> Column:
        return F.conv(F.substr(hexed, i, F.lit(4)), 16, 10).cast("bigint")

    folded = F.aggregate(F.sequence(F.lit(1), F.length(hexed), F.lit(4)), F.lit(0).cast("bigint"),
                         lambda acc, i: F.pmod(acc * 31 + unit(i), F.lit(1 << 32)))
    unsigned = F.when(F.length(hexed) == 0, F.lit(0).cast("bigint")).otherwise(folded)
    return F.when(unsigned >= (1 << 31), unsigned - (1 << 32)).otherwise(unsigned).cast("int")


def host_bucket(host: Column, buckets: int) -> Column:
    """Non-negative remainder of the host hash by ``buckets``; a null host goes to bucket 0."""
    return F.coalesce(F.pmod(java_string_hash(host), F.lit(buckets)), F.lit(0))
