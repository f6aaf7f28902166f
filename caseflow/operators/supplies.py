"""Supply results: signed movement vectors, per-item totals, running balances.

A movement's kind decides which of five flow columns receives its count: purchased (cg),
allocated (xb) and donated (jz) add to stock, consumed (xh) and demanded (xq) subtract
from it. Stock ``kc`` is the sum of the five. Counts widen to bigint before negating and
summing, so totals never wrap.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.functions.dates import utc_day
from caseflow.schemas import BALANCE_COLUMNS, FLOW_COLUMNS, KIND_COLUMNS


def movement_route(movements: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Valid movements as signed vectors: ``keep`` columns, name, cg, xb, jz, xh, xq, kc."""
    count = F.col("count").cast("bigint")
    flows = [
        F.when(F.col("kind") == F.lit(kind), count * F.lit(sign)).otherwise(F.lit(0)).cast("bigint").alias(column)
        for kind, column, sign in KIND_COLUMNS
    ]
    routed = movements.select(*keep, "name", *flows)
    return routed.withColumn("kc", sum((F.col(c) for c in FLOW_COLUMNS[1:]), F.col(FLOW_COLUMNS[0])))


def supply_totals(routed: DataFrame) -> DataFrame:
    """Per-item sums of the six balance columns (null name kept as a group).

    On a static DataFrame these are one batch's totals; on a stream the same aggregation
    keeps all-time running balances in the state store, and an item idle in later batches
    keeps its totals. Partial aggregation before the shuffle collapses hot items per task.
    """
    return routed.groupBy("name").agg(*[F.sum(c).alias(c) for c in BALANCE_COLUMNS])


supply_batch_totals = supply_totals
supply_balance = supply_totals


def batch_preview(routed: DataFrame, rows: int = 10) -> DataFrame:
    """The first ``rows`` routed movements by (partition, offset): a bounded top-k."""
    return routed.orderBy("partition", "offset").limit(rows)


def merge_balances(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """The balance table after replacing stored rows by fresh rows with the same name.

    Fresh rows with a null name are refused. Stored rows without a fresh row are kept
    exactly as stored (nulls and a stale kc included); values widen to bigint.
    """
    columns = ["name", *BALANCE_COLUMNS]
    stored = stored.select("name", *[F.col(c).cast("bigint").alias(c) for c in BALANCE_COLUMNS])
    fresh = fresh.where(F.col("name").isNotNull()).select(*columns)
    kept = stored.join(fresh.select("name"), "name", "left_anti")
    return kept.unionByName(fresh)


def stock_audit(stored: DataFrame, replayed: DataFrame) -> DataFrame:
    """How far each item's stored balance is from a replay of all its movements.

    A gap is the replayed minus the stored total, where a side without the item counts as 0;
    it is null where the stored value is. ``balanced`` tells whether the stored stock is the
    sum of the stored flows. Items without a name are left out.
    """
    known = stored.where("name is not null").select(
        F.col("name").alias("_name"), F.lit(True).alias("_stored"), *[F.col(c).cast("bigint").alias(f"_{c}") for c in BALANCE_COLUMNS]
    )
    both = known.join(replayed.where("name is not null"), F.col("_name") == F.col("name"), "full")
    is_stored, is_replayed = F.col("_stored").isNotNull(), F.col("name").isNotNull()
    gaps = [
        (F.coalesce(c, F.lit(0)) - F.when(is_stored, F.col(f"_{c}")).otherwise(F.lit(0))).alias(f"{c}_gap")
        for c in BALANCE_COLUMNS
    ]
    flows = sum((F.col(f"_{c}") for c in FLOW_COLUMNS[1:]), F.col(f"_{FLOW_COLUMNS[0]}"))
    return both.select(
        F.coalesce("_name", "name").alias("name"), is_stored.alias("stored"), is_replayed.alias("replayed"),
        *gaps, (F.col("_kc") == flows).alias("balanced"),
    )


def stock_shortages(routed: DataFrame) -> DataFrame:
    """Every unbroken run of days on which an item's closing stock is below zero.

    ``routed`` needs ``timestamp``, ``name`` and ``kc``. Days are UTC days. Movements are summed
    per item and day first, so the running stock of even the busiest item has one row per day.
    Days without movements keep the stock of the day before. ``recovery_day`` is null while
    the shortage lasts.
    """
    daily = routed.where("name is not null").groupBy("name", utc_day("timestamp").alias("day")).agg(F.sum("kc").alias("change"))
    so_far = Window.partitionBy("name").orderBy("day")
    closing = daily.select("name", "day", F.sum("change").over(so_far).alias("closing"))
    # A run ends with the day of its recovery, so it is numbered by the recovered days before it.
    recovered = F.sum((F.col("closing") >= 0).cast("int")).over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    runs = closing.select("*", F.coalesce(recovered, F.lit(0)).alias("run"), (F.col("closing") < 0).alias("short"))
    return (
        runs.groupBy("name", "run")
        .agg(
            F.min(F.when(F.col("short"), F.col("day"))).alias("start_day"),
            F.max(F.when(~F.col("short"), F.col("day"))).alias("recovery_day"),
            F.min("closing").alias("lowest"),
        )
        .where("start_day is not null").select("name", "start_day", "recovery_day", "lowest")
    )


def burn_rate(routed: DataFrame, patients: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Daily use of each item over the last week, in all and per patient, and the days its stock will last.

    ``routed`` needs ``timestamp``, ``name`` and the balance columns. The last day with a movement is today;
    ``patients`` gives one row with their number for it. Shares by a number that is not positive are null.
    """
    daily = routed.where("name is not null").groupBy("name", utc_day("timestamp").alias("day")).agg(F.sum("kc").alias("kc"), F.sum("xh").alias("xh"))
    today = daily.agg(F.max("day").alias("today"))
    # Both joined sides are single rows.
    known = daily.crossJoin(F.broadcast(today)).groupBy("name").agg(
        F.sum("kc").alias("stock"), (F.coalesce(F.sum(F.when(F.col("day") > F.date_sub("today", 7), -F.col("xh"))), F.lit(0)) / 7).alias("daily_use")
    ).crossJoin(F.broadcast(patients(today)))
    return known.select(
        "name", "stock", "daily_use", F.when(F.col("daily_use") > 0, F.greatest(F.col("stock") / F.col("daily_use"), F.lit(0.0))).alias("days_left"),
        F.when(F.col("patients") > 0, F.col("daily_use") / F.col("patients")).alias("use_per_patient"),
    )


def item_names(names: DataFrame) -> DataFrame:
    """Add the ``item`` that each ``name`` spells.

    Full-width and half-width forms are one, white space at both ends goes, and so does a specification
    after the unit. Spark has no such normal form, so names, once each, pass through Python in batches.
    """

    def run(batches):
        import re
        import unicodedata

        for batch in batches:
            plain = batch["name"].map(lambda name: unicodedata.normalize("NFKC", name).strip())
            yield batch.assign(item=plain.map(lambda name: re.sub(r"(/\S*)\s.*", r"\1", name, count=1, flags=re.DOTALL)))

    return names.mapInPandas(run, T.StructType([*names.schema.fields, T.StructField("item", T.StringType())]))


def merged_stock(totals: DataFrame) -> DataFrame:
    """The balances of each real item over all its ``spellings``, from the ``totals`` per exact name."""
    return item_names(totals.where("name is not null")).groupBy("item").agg(
        F.array_sort(F.collect_list("name")).alias("spellings"), *[F.sum(c).alias(c) for c in BALANCE_COLUMNS]
    )
