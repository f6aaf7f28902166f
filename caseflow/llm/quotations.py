"""Conversations rebuilt from quotations: who answers whom, without the quoted text.

Quoted lines start with ``>``, once for every level. The text of a level is cut into passages
at empty lines, normalised and hashed. A message answers an author of its least deeply quoted
passages. If several earlier messages wrote them, the one counts that agrees with most of the
quotation, with what it quotes itself included, and of equals the latest. Following these links
to their start groups the messages into conversations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.tables import saved

QUOTE_MARKS = r"^\s{0,3}>[>\s]*"
# The line that mail programs put before a quotation, in the languages of the corpus.
ATTRIBUTION = r"^\s*(?:On|Am|Le|El)\s.+(?:wrote|schrieb\b.{0,80}|a écrit|escribió)\s?:\s*$"


def quoted_lines(text: Column | str) -> Column:
    """Every line of ``text`` with its ``level`` (0: not quoted) and its ``line`` without marks."""

    def parsed(line: Column) -> Column:
        marks = F.regexp_extract(line, QUOTE_MARKS, 0)
        return F.struct(
            F.length(F.regexp_replace(marks, "[^>]", "")).alias("level"), F.substr(line, F.length(marks) + 1).alias("line")
        )

    return F.transform(F.split(text, r"\r\n|\n|\r"), parsed)


def _at_level(lines: Column, level: Column) -> Column:
    return F.array_join(F.transform(F.filter(lines, lambda part: part["level"] == level), lambda part: part["line"]), "\n")


def passage_hashes(text: Column) -> Column:
    """Hashes of the passages of ``text``, blind to capitals, white space and punctuation."""
    plain = F.transform(F.split(text, r"\n\s*\n"), lambda part: F.regexp_replace(F.lower(part), r"[^\p{L}\p{N}]+", " "))
    return F.array_distinct(F.transform(F.filter(plain, lambda part: F.trim(part) != ""), lambda part: F.xxhash64(F.trim(part))))


def unquoted(lines: Column) -> Column:
    """The lines of level 0, without those that introduce a quotation."""
    own = F.filter(lines, lambda part: (part["level"] == 0) & ~part["line"].rlike(ATTRIBUTION))
    return F.btrim(F.array_join(F.transform(own, lambda part: part["line"]), "\n"), F.lit(" \t\r\n"))


def _said(parsed: DataFrame) -> DataFrame:
    """A row for every ``place`` and ``level`` of its text, with what stands at this level and below.

    ``features`` are the hashes of all these passages, each with its depth below the level.
    ``keys`` are hashes of single passages and of passages together: neighbours, the whole level,
    the level with one or more levels below it, and each with the whole of the other.
    """
    quoted = F.array_sort(F.array_distinct(F.transform(F.filter("lines", lambda part: part["level"] > 0), lambda part: part["level"])))
    at_level = F.transform(quoted, lambda level: F.struct(level.alias("level"), passage_hashes(_at_level(F.col("lines"), level)).alias("passages")))
    own = F.array(F.struct(F.lit(0).alias("level"), passage_hashes(F.col("own")).alias("passages")))
    levels = parsed.select("place", F.explode(F.array(F.filter(F.concat(own, at_level), lambda part: F.size(part["passages"]) > 0))).alias("levels"))
    each = levels.select("place", "levels", F.explode("levels").alias("top")).select("place", "top.level", F.col("top.passages").alias("here"), "levels")
    from_here = F.transform(
        F.filter("levels", lambda part: part["level"] >= F.col("level")),
        lambda part: F.struct((part["level"] - F.col("level")).alias("depth"), F.array_sort(part["passages"]).alias("passages")),
    )
    each = each.select("place", "level", "here", F.explode(F.array(from_here)).alias("parts"))
    features = F.flatten(F.transform("parts", lambda part: F.transform(part["passages"], lambda passage: F.xxhash64(part["depth"], passage))))
    whole, below = F.get("parts", F.lit(0))["passages"], F.get("parts", F.lit(1))["passages"]
    none = F.array().cast("array<long>")
    keys = F.concat(
        F.transform("here", lambda passage: F.xxhash64(F.lit("passage"), passage)),
        F.transform("here", lambda passage, at: F.xxhash64(F.lit("neighbours"), passage, F.get("here", at + 1))),
        F.transform("parts", lambda part, at: F.xxhash64(F.lit("levels"), F.slice("parts", F.lit(1), at + 1))),
        F.when(below.isNull(), none).otherwise(F.transform("here", lambda passage: F.xxhash64(F.lit("passage over level"), passage, below))),
        F.coalesce(F.transform(below, lambda passage: F.xxhash64(F.lit("level over passage"), whole, passage)), none),
    )
    return each.select("place", "level", features.alias("features"), keys.alias("keys"))


def latest_authors(keys: DataFrame) -> DataFrame:
    """The quotations among ``keys`` (``place``, ``level``, ``key``), each with the ``origin`` of its key.

    This is the latest earlier place that has the key at level 0. Most messages may share one key, so the
    rows are sorted into ranges by key and place. A range looks up its own authors, and the latest one of
    the ranges before it is carried over. Only a key that spans several ranges needs that.
    """
    # At the same place quotations come first, so that no message answers itself.
    order = ["place", F.desc("level")]
    placed = keys.repartitionByRange("key", *order).withColumn("range", F.spark_partition_id())
    stored = saved(placed, "passage-keys")
    author = F.when(F.col("level") == 0, F.col("place"))
    ends = stored.groupBy("key", "range").agg(F.max(author).alias("last"))
    ranges = Window.partitionBy("key").orderBy("range")
    carried = ends.select(
        "key", "range", F.max("last").over(ranges.rowsBetween(Window.unboundedPreceding, -1)).alias("carried")
    ).where("carried is not null")
    so_far = Window.partitionBy("key", "range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = stored.withColumn("own", F.last(author, ignorenulls=True).over(so_far)).where("level > 0")
    return found.join(carried, ["key", "range"], "left").select("place", "level", F.coalesce("own", "carried").alias("origin"))


def reply_links(parsed: DataFrame) -> DataFrame:
    """``message`` and the ``parent`` it answers, for ``parsed`` (``place``, ``lines``, ``own``).

    ``place`` is a struct that orders messages in time and tells them apart. Only earlier
    messages can be answered. Every key of a quotation brings the latest earlier message that has
    the same key as a candidate, so a passage that many wrote and many quote makes one row for
    each quotation, not for each pair.
    """
    said = saved(_said(parsed), "passages")
    keys = said.select("place", "level", F.explode(F.array_distinct("keys")).alias("key"))
    candidates = latest_authors(keys).where("origin is not null").distinct()
    features = said.select("place", "level", F.explode("features").alias("feature")).groupBy("place", "level").agg(F.collect_set("feature").alias("features"))
    authors = features.where("level = 0").select(F.col("place").alias("origin"), F.col("features").alias("written"))
    agreement = F.size(F.array_intersect("features", "written"))
    return (
        candidates.join(features, ["place", "level"]).join(authors, "origin").groupBy(F.col("place").alias("message"))
        .agg(F.max(F.struct(-F.col("level"), agreement, "origin"))["origin"].alias("parent"))
    )


def conversation_roots(links: DataFrame) -> DataFrame:
    """``message``, its first ancestor ``root`` and its ``depth`` below it, for every reply.

    Each step doubles the distance that a link spans, so the number of steps grows with the
    logarithm of the longest chain of replies. Only links that may still go on are joined.
    """
    spans = saved(links.select("message", F.col("parent").alias("root"), F.lit(1).cast("long").alias("depth"), F.lit(True).alias("goes_on")), "replies")
    while not spans.where("goes_on").isEmpty():
        onward = spans.select(
            F.col("message").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"), F.col("goes_on").alias("next_goes_on")
        )
        longer = spans.where("goes_on").join(onward, "root", "left").select(
            "message", F.coalesce("next", "root").alias("root"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.coalesce("next_goes_on", F.lit(False)).alias("goes_on"),
        )
        spans = saved(spans.where("not goes_on").union(longer), "replies")
    return spans.drop("goes_on")


def linked_conversations(messages: DataFrame, key: str = "message_id", sent: str = "sent", text: str = "text") -> DataFrame:
    """``messages`` without quotations, in the order of their conversations.

    Adds ``reply_to`` (null for a first message), ``conversation`` (the key of its first
    message) and ``depth``; columns of these names are replaced. Rows are sorted by conversation,
    depth and time. A null text stays null and a text of quotations alone becomes empty; neither
    can be answered. Rows that repeat a key and time count as one message.
    """
    messages = messages.drop("reply_to", "conversation", "depth")
    place = F.struct(F.col(sent).alias("sent"), F.col(key).alias("key"))
    lines = quoted_lines(text)
    parsed = saved(messages.select(place.alias("place"), lines.alias("lines"), unquoted(lines).alias("own")).where("lines is not null"), "messages")
    links = saved(reply_links(parsed), "links")
    ends = conversation_roots(links).join(links, "message").select("message", "root", "depth", "parent")
    rest = [F.col(f"`{c}`") for c in messages.columns if c != text]
    placed = messages.select(*rest, unquoted(lines).alias(text), place.alias("message")).join(ends, "message", "left")
    ordered = placed.select(
        *rest, text, F.col("parent.key").alias("reply_to"),
        F.coalesce("root", "message")["key"].alias("conversation"), F.coalesce("depth", F.lit(0)).alias("depth"),
    )
    return ordered.repartitionByRange("conversation", "depth", sent, key).sortWithinPartitions("conversation", "depth", sent, key)
