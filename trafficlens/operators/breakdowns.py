"""Top-ten breakdowns with an Others row, percentage shares and display labels.

A breakdown counts views (or credits weighted visitors) per non-NULL value of
one column, keeps the ten largest counts (ties by value, ascending) and adds a
last row with a NULL value holding the total of every other non-NULL value,
when that total is positive. NULL source values never count.

The top list is taken with an ordered limit (no global sort) and Others is
the difference of two totals, so no step sorts or joins the full count table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Columns a breakdown or filter may use.
DIMENSIONS = ("host", "path", "query", "ref_domain", "agent", "type", "os")


def _check_dimension(column: str) -> None:
    if column not in DIMENSIONS:
        raise ValueError(f"unknown dimension {column!r}; expected one of {DIMENSIONS}")


def hits_by(views: DataFrame, column: str) -> DataFrame:
    """(value, count): number of views per non-NULL value; ``mult`` is ignored."""
    return (
        views.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def visitors_by(views: DataFrame, column: str, visitor: str = "visitor") -> DataFrame:
    """(value, count): each visitor credited once, to its smallest non-NULL value, with its largest ``mult``.

    The largest ``mult`` is taken over all the visitor's rows, including rows
    where the column is NULL; visitors without any non-NULL value are left out.
    """
    per_visitor = views.groupBy(visitor).agg(F.min(column).alias("value"), F.max("mult").alias("_mult"))
    return (
        per_visitor.where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.sum("_mult").cast("bigint").alias("count"))
    )


def top_with_others(counts: DataFrame, n: int = 10, keys: tuple[str, ...] = ()) -> DataFrame:
    """(rank, value, count): the ``n`` largest counts, then Others at rank ``n + 1`` when positive.

    ``counts`` holds one row per non-NULL ``value``. With ``keys`` the list is
    built separately for every key group (for example per site).

    The top rows come from an ordered limit (per group: a rank filter that Spark
    applies before the shuffle, so each task ships at most ``n`` rows per
    group). Others is the total of all counts minus the total of the top rows,
    one aggregation over the counts and the negated top rows, so the full
    count table is never joined or sorted.
    """
    order = [F.col("count").desc(), F.col("value").asc()]
    if keys:
        w = Window.partitionBy(*keys).orderBy(*order)
        top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    else:
        top = counts.orderBy(*order).limit(n).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    top = top.select(*keys, F.col("rank").cast("int").alias("rank"), "value", F.col("count").cast("bigint").alias("count"))
    rest = counts.select(*keys, F.col("count").cast("bigint").alias("count")).unionByName(
        top.select(*keys, (-F.col("count")).alias("count"))
    )
    others = (
        rest.groupBy(*keys)
        .agg(F.sum("count").alias("count"))
        .where(F.col("count") > 0)
        .select(*keys, F.lit(n + 1).cast("int").alias("rank"), F.lit(None).cast("string").alias("value"), "count")
    )
    return top.unionByName(others)


def outside_top(counts: DataFrame, n: int = 10) -> DataFrame:
    """(value, count) of every non-NULL value that misses the top ``n``; together they make Others."""
    order = [F.col("count").desc(), F.col("value").asc()]
    top = counts.orderBy(*order).limit(n).select("value")
    return counts.join(F.broadcast(top), "value", "left_anti")


def top_hits(views: DataFrame, column: str, n: int = 10) -> DataFrame:
    """Top ``n`` values of ``column`` by views, with Others."""
    _check_dimension(column)
    return top_with_others(hits_by(views, column), n)


def top_visitors(views: DataFrame, column: str, n: int = 10, visitor: str = "visitor") -> DataFrame:
    """Top ``n`` values of ``column`` by weighted visitors, each visitor credited to one value, with Others."""
    _check_dimension(column)
    return top_with_others(visitors_by(views, column, visitor), n)


def format_pattern(value: Column, pattern: str) -> Column:
    """Format a number with a decimal pattern such as ``0.#``, rounding its exact binary value half to even."""
    return F.call_function("format_number", value, F.lit(pattern))


def share_label(share: Column) -> Column:
    """``1.3%`` below 2 (one decimal, half up), otherwise ``12%`` (whole, half to even)."""
    small = F.format_string("%.1f%%", F.round(share * 10) / 10)
    whole = F.concat(format_pattern(share, "0"), F.lit("%"))
    return F.when(share < 2, small).otherwise(whole)


def with_shares(breakdown: DataFrame, keys: tuple[str, ...] = (), drop_empty: bool = False) -> DataFrame:
    """Add ``share`` (percent of the breakdown total, Others included) and its ``label``.

    A zero total counts as 1. With ``drop_empty`` rows with a count of zero or
    less are dropped, as the dashboard does when it draws the table. The
    breakdown has at most eleven rows per key group, so the window total is
    cheap.
    """
    w = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    total = F.sum("count").over(w)
    total = F.when(total == 0, F.lit(1)).otherwise(total)
    share = (F.col("count") * 100.0 / total).alias("share")
    out = breakdown.select("*", share)
    if drop_empty:
        out = out.where(F.col("count") > 0)
    return out.withColumn("label", share_label(F.col("share")))


def compact_count(count: Column) -> Column:
    """Short label of a count: plain below 1,000, then ``K`` and ``M`` with at most one decimal.

    Rounding is to nearest on the exact binary value, ties to even, and a
    trailing ``.0`` is dropped: 1,150 gives ``1.1K`` and 999,999 ``1000K``.
    """
    n = count.cast("double")
    return (
        F.when(count >= 10_000_000, F.concat(format_pattern(n / 1e6, "0"), F.lit("M")))
        .when(count >= 1_000_000, F.concat(format_pattern(n / 1e6, "0.#"), F.lit("M")))
        .when(count >= 10_000, F.concat(format_pattern(n / 1e3, "0"), F.lit("K")))
        .when(count >= 1_000, F.concat(format_pattern(n / 1e3, "0.#"), F.lit("K")))
        .otherwise(count.cast("string"))
    )
