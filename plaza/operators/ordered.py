"""Running values and ranks over one global order, without a single-task window.

Rows are dealt into ranges of the order, one for each partition, and written as
a table. Each range then needs only one value from the ranges before it (their
maximum, or their number of rows), which is carried over. The carried table has
one row for each range, so it stays small however many rows there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaza.session import RoundTables


def in_ranges(rows: DataFrame, order: list[Column], tables: RoundTables) -> DataFrame:
    """``rows`` as a table with column ``range_no``: rows of a smaller number come
    first in ``order``, rows that are equal in it share a number."""
    return tables.keep(rows.repartitionByRange(*order).withColumn("range_no", F.spark_partition_id()))


def _carried(per_range: DataFrame, value: Column, name: str) -> DataFrame:
    """Sum or maximum ``value`` over the ranges before each one."""
    before = Window.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    return per_range.select("range_no", value.over(before).alias(name))


def max_before(rows: DataFrame, order: str, value: str, out: str, tables: RoundTables) -> DataFrame:
    """``(order, out)`` for every distinct ``order``: the largest ``value`` among
    rows with a strictly smaller ``order``, null for the first."""
    steps = in_ranges(rows.groupBy(order).agg(F.max(value).alias("top")), [F.col(order)], tables)
    carried = _carried(steps.groupBy("range_no").agg(F.max("top").alias("top")), F.max("top"), "carried")
    earlier = Window.partitionBy("range_no").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (steps.withColumn("within", F.max("top").over(earlier)).join(F.broadcast(carried), "range_no")
            .select(order, F.greatest("carried", "within").alias(out)))


def global_rank(rows: DataFrame, order: list[Column], out: str, tables: RoundTables) -> DataFrame:
    """``rows`` with their place in ``order``, from 1 without gaps."""
    ranged = in_ranges(rows, order, tables)
    carried = _carried(ranged.groupBy("range_no").agg(F.count("*").alias("n")), F.sum("n"), "carried")
    within = F.row_number().over(Window.partitionBy("range_no").orderBy(*order))
    return (ranged.withColumn(out, within).join(F.broadcast(carried), "range_no")
            .withColumn(out, F.col(out) + F.coalesce("carried", F.lit(0).cast("long"))).drop("range_no", "carried"))
