"""Global order over DataFrames of any size: row numbers and the k-th value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnflow.session import materialize

# Rows that are sorted as a whole to find a value; more are narrowed down first.
SORTED_ROWS = 100_000
# Error of the quantile sketches that narrow them down.
SKETCH_ERROR = 0.001


def with_position(df: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """``df`` with each row's number, from 0, in the given order.

    The rows are sorted in ranges, numbered within each range, and moved up by
    the sizes of the ranges before; only those sizes come together in one task.
    """
    ranges = materialize(df.orderBy(*order).withColumn("__at", F.monotonically_increasing_id()), "ordered")
    # The upper bits of the id number the range, the lower 33 the row in it.
    numbered = ranges.withColumn("__range", F.shiftright("__at", 33))
    sizes = numbered.groupBy("__range").agg(F.count("*").alias("__size"))
    before = F.sum("__size").over(Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("__range", F.coalesce(before, F.lit(0)).alias("__before"))
    position = F.col("__before") + F.col("__at").bitwiseAND((1 << 33) - 1)
    return numbered.join(F.broadcast(starts), "__range").withColumn(name, position).drop("__at", "__range", "__before")


def kth_largest(values: DataFrame, k: int, sorted_rows: int = SORTED_ROWS, error: float = SKETCH_ERROR) -> tuple[int, int]:
    """The ``k``-th largest of the integers in the one column of ``values``,
    and how many are larger.

    A quantile sketch brackets the value; exact counts above, within and below
    the bracket then show which of the three holds it, so a sketch that errs
    costs one more step and never the result. Only the last bracket is sorted.
    ``values`` is read several times and should be stored.
    """
    name = values.columns[0]
    value = F.col(name)
    low, high, inside = values.agg(F.min(value), F.max(value), F.count(value)).first()
    if not 1 <= k <= inside:
        raise ValueError(f"there is no {k}-th of {inside} values")
    above = 0
    while low < high and inside > sorted_rows:
        held = values.where(value.between(low, high))
        share = 1 - (k - above) / inside
        first, last = held.approxQuantile(name, [max(0.0, share - 2 * error), min(1.0, share + 2 * error)], error)
        first, last = max(low, int(first)), min(high, int(last))
        if first <= low and last >= high:
            first = (low + high) // 2 + 1
        over, within = held.agg(F.count_if(value > last), F.count_if(value.between(first, last))).first()
        if k <= above + over:
            low, inside = last + 1, over
        elif k <= above + over + within:
            low, high, above, inside = first, last, above + over, within
        else:
            high, above, inside = first - 1, above + over + within, inside - over - within
    if low == high:
        return low, above
    found = [row[0] for row in values.where(value.between(low, high)).orderBy(value.desc()).limit(k - above).collect()]
    return found[-1], above + found.index(found[-1])
