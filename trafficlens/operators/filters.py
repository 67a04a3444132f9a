"""Dashboard selections: an inclusive date range and equality filters on seven columns."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.operators.breakdowns import DIMENSIONS


def parse_day(text: str | None) -> dt.date | None:
    """A ``yyyy-MM-dd`` calendar date, or None when absent or invalid."""
    if text is None or len(text) != 10 or text[4] != "-" or text[7] != "-":
        return None
    if not (text[:4].isdigit() and text[5:7].isdigit() and text[8:].isdigit() and text.isascii()):
        return None
    try:
        return dt.date(int(text[:4]), int(text[5:7]), int(text[8:]))
    except ValueError:
        return None


def resolve_range(start: str | None, end: str | None, today: dt.date) -> tuple[dt.date, dt.date]:
    """Both dates when both are valid; otherwise the whole calendar year of ``today``."""
    s, e = parse_day(start), parse_day(end)
    if s is None or e is None:
        return dt.date(today.year, 1, 1), dt.date(today.year, 12, 31)
    return s, e


def filter_dates(views: DataFrame, start: str | None, end: str | None, today: dt.date) -> DataFrame:
    """Views with start <= date <= end (a start after the end keeps nothing).

    The bounds are literals, so on a date-partitioned table the filter prunes
    partitions and on plain Parquet it is pushed into the scan.
    """
    s, e = resolve_range(start, end, today)
    return views.where(F.col("date").between(F.lit(s), F.lit(e)))


def dimension_predicate(filters: Mapping[str, str | None]) -> Column:
    """AND of exact, case-sensitive equality on the known filter columns; other keys are ignored.

    An empty value matches nothing because stored empties are NULL.
    """
    cond = F.lit(True)
    for key, value in filters.items():
        if key in DIMENSIONS and value is not None:
            cond = cond & F.coalesce(F.col(key) == F.lit(value), F.lit(False))
    return cond


def filter_dimensions(views: DataFrame, filters: Mapping[str, str | None]) -> DataFrame:
    return views.where(dimension_predicate(filters))
