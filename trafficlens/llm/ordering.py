"""Positions of rows in a sorted order, without sorting in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.llm.storage import stored


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """`rows` with `place`, from 0 by `order` within `group`, and `total`, the rows of that group.

    Rows are dealt by ranges, so a group of any size spreads over tasks; each
    range's rows are counted, and only these counts are summed up per group.
    Nulls come first. Rows that are equal in all of `order` get places in any order.
    """
    spread = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    placed = stored(spread.withColumn("_at", F.monotonically_increasing_id()), "numbered")
    placed = placed.withColumn("_range", F.shiftright("_at", 33))
    runs = placed.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_run")).agg(
        F.min("_at").alias("_first"), F.count("*").alias("_rows")
    )
    whole = Window.partitionBy("_group")
    runs = runs.withColumns(
        {"_before": F.sum("_rows").over(whole.orderBy("_run")) - F.col("_rows"), "total": F.sum("_rows").over(whole)}
    )
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_run"))
    return placed.join(runs, same).select(
        *rows.columns, (F.col("_at") - F.col("_first") + F.col("_before")).alias("place"), "total"
    )
