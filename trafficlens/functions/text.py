"""Small string helpers shared by the rule modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(c: Column) -> Column:
    """NULL for the empty string, otherwise the value unchanged (no trimming)."""
    return F.nullif(c, F.lit(""))


def null_to_blank(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def unicode_trim(c: Column) -> Column:
    """Trim every Unicode whitespace character from both ends."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def extract(c: Column, pattern: str, group: int = 0) -> Column:
    """First match of ``pattern`` (a capture group or the whole match); NULL when absent or empty."""
    return blank_to_null(F.regexp_extract(c, pattern, group))


def hash_id(c: Column) -> Column:
    """First 16 bytes of SHA-256 of the UTF-8 text, as a lower-case 8-4-4-4-12 id."""
    h = F.sha2(c, 256)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def utc_date(ts: Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_time(ts: Column) -> Column:
    """UTC ``HH:mm:ss`` of a timestamp, fraction dropped, whatever the session time zone."""
    secs = F.floor(F.pmod(F.unix_micros(ts), F.lit(86_400_000_000)) / F.lit(1_000_000)).cast("int")
    return F.format_string(
        "%02d:%02d:%02d", (secs / 3600).cast("int"), ((secs % 3600) / 60).cast("int"), secs % 60
    )
