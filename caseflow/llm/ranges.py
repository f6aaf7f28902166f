"""Running totals within groups of any size, by sorted ranges instead of one task per group.

Rows are range-sorted and stored. A group then lies in one or more consecutive ranges; the part of
it in one range is a run. Totals of whole runs are summed over a small table with a row per run,
and only the rows of one run are summed one by one. So a group that holds most of the rows is
spread over as many tasks as its rows need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.tables import saved

ROWS_BITS = 33  # monotonically_increasing_id keeps the partition above these bits


def running_totals(
    rows: DataFrame, group: str, order: list[str | Column], amount: str, nulls_last: bool = False, facts: DataFrame | None = None
) -> DataFrame:
    """``rows`` with ``before``, ``group_total`` and ``group_number``.

    ``before`` sums ``amount`` over the rows that precede a row in its group by ``order``,
    ``group_total`` over the whole group. Groups are numbered from 0 in ascending order; null is a
    group of its own, the first unless ``nulls_last``. ``facts``, if given, has one row per group
    with further columns to add. Rows that ``order`` leaves tied are taken in any order.
    """
    by_group = F.col(group).asc_nulls_last() if nulls_last else F.col(group).asc_nulls_first()
    placed = rows.repartitionByRange(by_group, *order).sortWithinPartitions(by_group, *order)
    stored = saved(placed.withColumn("_row", F.monotonically_increasing_id()), "sorted")
    # A struct that holds a null equals another one, so the null group needs no special care.
    stored = stored.withColumn("_group", F.struct(group)).withColumn("_range", F.shiftright("_row", ROWS_BITS))
    runs = saved(stored.groupBy("_group", "_range").agg(F.sum(amount).alias("_amount")), "runs")

    in_group = Window.partitionBy("_group").orderBy("_range")
    value = F.col(f"_group.{group}")
    in_range = Window.partitionBy("_range").orderBy(value.asc_nulls_last() if nulls_last else value.asc_nulls_first())
    runs = runs.select(
        "_group", "_range",
        F.coalesce(F.sum("_amount").over(in_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_earlier"),
        F.sum("_amount").over(Window.partitionBy("_group")).alias("group_total"),
        (F.row_number().over(in_group) == 1).cast("long").alias("_opens"),
    ).withColumn("_opened", F.sum("_opens").over(in_range))
    # One row per range: their number is that of the shuffle partitions.
    ranges = runs.groupBy("_range").agg(F.sum("_opens").alias("_opens"))
    opened = F.sum("_opens").over(Window.partitionBy(F.lit(0)).orderBy("_range")) - F.col("_opens")
    runs = runs.drop("_opens").join(ranges.select("_range", opened.alias("_before_range")), "_range")
    if facts is not None:
        runs = runs.join(facts.withColumn("_group", F.struct(group)).drop(group), "_group", "left")

    own = Window.partitionBy("_group", "_range").orderBy("_row")
    return (
        stored.join(runs, ["_group", "_range"])
        .withColumn("before", F.col("_earlier") + F.sum(amount).over(own) - F.col(amount))
        .withColumn("group_number", F.col("_before_range") + F.col("_opened") - 1)
        .drop("_group", "_range", "_row", "_earlier", "_opened", "_before_range")
    )
