"""Running sums over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sums(df: DataFrame, within: list[str], block: Column, order: str, values: list[str]) -> DataFrame:
    """df with each of values replaced by its sum over the rows up to this one, per group of within.

    order must be unique in a group, and block must not fall as order rises. The
    sums of whole blocks are added up first, so a task sorts one block and not a
    whole group; a group may have as many blocks as one task can sort.
    """
    rows = df.withColumn("_block", block)
    totals = rows.groupBy(*within, "_block").agg(*[F.sum(v).alias(f"_{v}") for v in values])
    earlier = Window.partitionBy(*within).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*within, "_block", *[F.coalesce(F.sum(f"_{v}").over(earlier), F.lit(0)).alias(f"_{v}") for v in values])
    inside = Window.partitionBy(*within, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kept = [F.col(c) for c in df.columns if c not in values]
    return rows.join(before, [*within, "_block"]).select(*kept, *[(F.sum(v).over(inside) + F.col(f"_{v}")).alias(v) for v in values])
