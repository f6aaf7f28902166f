"""Mixing sources by a curriculum: weights that change over the course of training.

A source's schedule gives its weight at some points of training time, with straight lines between
them. The area under it is the source's share of the budget. The documents of a source are laid end
to end in a fixed random order, again and again, until they meet its share. The words that lie
before a document are the demand at which its turn comes; inverting the accumulated schedule turns
that demand into a position in training time. Sorted by position, the documents of all sources
mix as the schedules say, at every moment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.ranges import running_totals
from caseflow.llm.tables import read_table, saved

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3
SEED = 11
# Average weights of the sources in order, repeated for further ones.
WEIGHTS = [5.0, 2.0, 1.0]


def word_count(text: Column | str) -> Column:
    """The number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def accumulated(schedule: Column) -> Column:
    """The stretches of ``schedule`` (array of ``time``, ``weight``) with the area before each.

    Times must ascend; negative and null weights count as 0. A single point has no stretch.
    """
    weight = lambda knot: F.greatest(F.coalesce(knot["weight"], F.lit(0.0)), F.lit(0.0))

    def stretch(knot: Column, at: Column) -> Column:
        after = F.get(schedule, at + 1)
        length = after["time"] - knot["time"]
        return F.struct(
            knot["time"].alias("time"), length.alias("length"), weight(knot).alias("first"), weight(after).alias("last"),
            (length * (weight(knot) + weight(after)) / 2).alias("area"),
        )

    stretches = F.filter(F.transform(schedule, stretch), lambda part: part["length"] > 0)
    area = lambda parts: F.aggregate(parts, F.lit(0.0), lambda total, part: total + part["area"])
    return F.transform(stretches, lambda part, at: part.withField("before", area(F.filter(stretches, lambda _, other: other < at))))


def position_of(demand: Column, stretches: Column) -> Column:
    """The time at which the accumulated schedule reaches ``demand``, an area under it."""
    part = F.coalesce(
        F.get(F.filter(stretches, lambda part: part["before"] + part["area"] > demand), F.lit(0)), F.element_at(stretches, -1)
    )
    rest = F.greatest(demand - part["before"], F.lit(0.0))
    slope = (part["last"] - part["first"]) / part["length"]
    # The root of first * t + slope * t^2 / 2 = rest, in the form that also holds for a level line.
    speed = part["first"] + F.sqrt(F.greatest(part["first"] * part["first"] + 2 * slope * rest, F.lit(0.0)))
    return part["time"] + F.when(rest > 0, F.least(2 * rest / speed, part["length"])).otherwise(0.0)


def with_targets(sources: DataFrame, budget: float, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add each source's ``target``: its part of ``budget`` by ``weight``.

    No target exceeds ``max_repeats`` times the ``source_size``; what is left over goes to the other
    sources by weight, until none is above. If all are full, a part of the budget stays unused.
    """
    cap = F.col("source_size") * max_repeats
    level, full_before = 0.0, -1
    while True:
        full = F.col("weight") * level >= cap
        state = sources.agg(
            F.count_if(full).alias("full"), F.sum(F.when(full, cap)).alias("used"), F.sum(F.when(~full, F.col("weight"))).alias("open")
        ).first()
        if state["full"] == full_before or not state["open"]:
            return sources.withColumn("target", F.least(cap.cast("double"), F.col("weight") * level))
        level, full_before = (budget - (state["used"] or 0)) / state["open"], state["full"]


def curriculum(sized: DataFrame, schedules: DataFrame, budget: float | None = None, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """The training order of documents: a row for every time that one is used, by ``position``.

    ``sized`` has ``doc_id``, ``source`` and ``size``; ``schedules`` has ``source`` and ``schedule`` (see
    ``accumulated``), one row per source. The ``budget`` is in the units of ``size``; by default all sizes
    together. A row tells the ``copy`` (from 0), the ``words`` to take of it and the words ``taken`` of the
    document in all. The last document that a source gives is cut where its target ends. Documents that
    are not used come last, once, with a null ``copy`` and ``position``; so do those without words, and
    those of a source without a schedule. Null is a source like any other; repeated rows are
    documents of their own. The same input gives the same order.
    """
    sized = saved(sized.select("doc_id", "source", "size"), "sizes")
    sources = sized.withColumn("key", F.struct("source")).groupBy("key").agg(F.sum("size").alias("source_size"))
    planned = schedules.select(F.struct("source").alias("key"), accumulated(F.col("schedule")).alias("stretches"))
    weight = F.aggregate("stretches", F.lit(0.0), lambda total, part: total + part["area"])
    sources = sources.join(planned, "key", "left").select("key.source", "source_size", "stretches", F.coalesce(weight, F.lit(0.0)).alias("weight"))
    sources = saved(sources, "sources")
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    facts = with_targets(sources, budget, max_repeats)

    laid = running_totals(sized, "source", [F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "size"], "size", facts=facts)
    quota = F.round("target").cast("long")
    left = quota - F.col("before")
    turns = F.when((F.col("size") > 0) & (left > 0), F.sequence(F.lit(0), F.ceil(left / F.col("source_size")).cast("int") - 1))

    def use(copy: Column) -> Column:
        start = F.col("before") + copy * F.col("source_size")
        return F.struct(
            copy.alias("copy"), position_of(start / quota * F.col("weight"), F.col("stretches")).alias("position"),
            F.least("size", quota - start).alias("words"),
        )

    used = laid.withColumn("uses", F.transform(turns, use))
    taken = F.coalesce(F.aggregate("uses", F.lit(0).cast("long"), lambda total, part: total + part["words"]), F.lit(0)).alias("taken")
    each = used.select("doc_id", "source", "size", "source_size", "target", taken, F.explode_outer("uses").alias("use"))
    order = [F.col("position").asc_nulls_last(), "doc_id", "copy"]
    rows = each.select("doc_id", "source", "size", "source_size", "target", "taken", "use.copy", "use.position", F.coalesce("use.words", F.lit(0)).alias("words"))
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def alternating_schedules(sources: DataFrame, weights: list[float] = WEIGHTS) -> DataFrame:
    """A schedule for each row of ``sources``, by the order of their names, null last.

    The ``weights`` are averages, given out in turn. Every other source fades to half of its
    average during training, the ones between grow from half to one and a half.
    """
    numbered = running_totals(sources.select("source", F.lit(1).alias("one")), "source", [], "one", nulls_last=True)
    average = F.element_at(F.array(*map(F.lit, weights)), (F.col("group_number") % len(weights)).cast("int") + 1)
    early = F.when(F.col("group_number") % 2 == 0, 1.5).otherwise(0.5)
    knot = lambda time, share: F.struct(F.lit(time).alias("time"), (average * share).alias("weight"))
    return numbered.select("source", F.array(knot(0.0, early), knot(1.0, 2.0 - early)).alias("schedule"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a curriculum over all documents takes of each, and when its turn comes first."""
    docs = read_table(spark, folder, "documents")
    sized = saved(docs.select("doc_id", "source", word_count("text").alias("size")), "word-counts")
    plan = saved(curriculum(sized, alternating_schedules(sized.select("source").distinct())), "curriculum")
    first = plan.where("copy is null or copy = 0")
    return first.select("doc_id", "size", "source_size", "target", "taken", F.col("position").alias("first_position"))
