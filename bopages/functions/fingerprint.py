"""Page fingerprints: a short SHA-256 prefix and the UTF-8 byte length of the body."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def html_hash(html: Column) -> Column:
    """First 16 lower-case hex digits of SHA-256 of the UTF-8 body; NULL for NULL or empty bodies."""
    return F.when(F.length(html) > 0, F.substring(F.sha2(html, 256), 1, 16))


def content_length(html: Column) -> Column:
    """UTF-8 byte length of the body, 0 when NULL."""
    return F.coalesce(F.octet_length(html), F.lit(0)).cast("int")
