"""Running sums over groups that may be too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_sums_before(df: DataFrame, group: list[str], slice_col: str, order_col: str, sums: dict[str, Column]) -> DataFrame:
    """Add, under each name in ``sums``, the sum of a whole number over all rows
    before a row in its group, by ``slice_col`` and ``order_col``.

    Only the rows of one slice are ordered together; what earlier slices add
    comes from a small table with a row for each slice.
    """
    before = Window.partitionBy(*group).orderBy(slice_col).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(*group, slice_col).agg(*[F.sum(value).alias(f"__{name}") for name, value in sums.items()])
    totals = totals.select(*group, slice_col, *[F.coalesce(F.sum(f"__{name}").over(before), F.lit(0)).alias(f"__{name}") for name in sums])
    within = Window.partitionBy(*group, slice_col).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    joined = df.join(totals, [*group, slice_col])
    added = {name: F.col(f"__{name}") + F.coalesce(F.sum(value).over(within), F.lit(0)) for name, value in sums.items()}
    return joined.withColumns(added).drop(*[f"__{name}" for name in sums]).select(*df.columns, *sums)
