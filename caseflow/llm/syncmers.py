"""Document fingerprints from closed syncmers, with built-in functions only.

A text's units are its words. Of every ``k`` consecutive units, the syncmer rule keeps those
whose smallest inner run of ``s`` units, by hash, stands at an edge. The choice depends on the
``k`` units alone, not on what surrounds them, so two texts that share a passage share its
anchors, wherever the passage stands. Here ``s`` is 1 and ``k`` is 3: a run of three words is
kept unless its middle word has the smallest hash. Two leading blanks let even the first word
of a text begin a run.

A fingerprint holds every anchor with its place. Of two neighbouring runs at least one is kept,
so each change of a word changes an anchor. Two fingerprints are compared by the share of their
anchors that both have, repeated ones counted each time, and by position: which passages both texts
hold, and where.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.llm.tables import read_table

RUN_WORDS = 3
SPACE = r"\s+"


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once instead of anew wherever it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def sketch(text: Column | str) -> Column:
    """The fingerprint of ``text``: every anchor in order, as the place of its last word and its hash.

    A text without words has none; a null text gives null.
    """
    words = F.filter(F.split(text, SPACE), lambda word: word != "")
    padded = F.concat(F.array(F.lit(0).cast("long"), F.lit(0).cast("long")), F.transform(words, lambda word: F.xxhash64(word)))

    def chosen(hashes: Column) -> Column:
        def anchor(last: Column, place: Column) -> Column:
            first, middle = F.get(hashes, place - 2), F.get(hashes, place - 1)
            return F.when(
                (place >= 2) & ((middle >= first) | (middle >= last)), F.struct((place - 2).alias("place"), F.xxhash64(first, middle, last).alias("hash"))
            )

        return F.filter(F.transform(hashes, anchor), lambda found: found.isNotNull())

    return _named(padded, chosen)


def as_text(prints: Column) -> Column:
    """A fingerprint as text: eight hex digits for each anchor, and a dot for each place without one."""

    def written(anchor: Column, at: Column) -> Column:
        gap = anchor["place"] - F.coalesce(F.get(prints, at - 1)["place"], F.lit(-1)) - 1
        return F.concat(F.repeat(F.lit("."), gap), F.right(F.hex(anchor["hash"]), F.lit(8)))

    return F.array_join(F.transform(prints, written), "")


def likeness(one: Column, other: Column, matches: Column | None = None) -> Column:
    """The share, 0 to 1, of the anchors of both fingerprints that are in both.

    An anchor that stands several times in both counts as often as in the text that has it less
    often. Two empty fingerprints are alike (1); an empty and a filled one are not (0). ``matches``
    saves finding the common anchors again (see ``matching_anchors``).
    """
    shared = F.size(matching_anchors(one, other) if matches is None else matches)
    either = F.size(one) + F.size(other) - shared
    return F.when(either == 0, 1.0).otherwise(shared / F.greatest(either, F.lit(1)))


def _starts(items: Column, goes_on: Callable[[Column, Column], Column]) -> Column:
    """The indexes in ``items`` at which a group starts: where an item does not go on from the one before."""
    first = F.transform(items, lambda item, at: F.when((at == 0) | ~goes_on(F.get(items, at - 1), item), at))
    return F.filter(first, lambda at: at.isNotNull())


def matching_anchors(one: Column, other: Column) -> Column:
    """Indexes (``left``, ``right``) of the anchors that both fingerprints have, in the order of ``one``.

    The first anchor of a hash in one is matched with its first in the other, the second with the
    second and so on, so the work does not grow with the square of a repeated passage's count.
    """

    def of_side(prints: Column, side: int) -> Column:
        return F.transform(prints["hash"], lambda value, at: F.struct(value.alias("hash"), F.lit(side).alias("side"), at.alias("at")))

    def matched(sorted_: Column, starts: Column) -> Column:
        def pairs(start: Column, group: Column) -> Column:
            middle = F.get(starts, group + 1)
            end = F.coalesce(F.get(starts, group + 2), F.size(sorted_))
            both = (F.get(sorted_, start)["side"] == 0) & (F.get(sorted_, middle)["hash"] == F.get(sorted_, start)["hash"])
            pair = lambda i: F.struct(F.get(sorted_, start + i)["at"].alias("left"), F.get(sorted_, middle + i)["at"].alias("right"))
            return F.when(both, F.transform(F.sequence(F.lit(0), F.least(middle - start, end - middle) - 1), pair))

        return F.sort_array(F.flatten(F.filter(F.transform(starts, pairs), lambda found: found.isNotNull())))

    same = lambda before, item: (before["hash"] == item["hash"]) & (before["side"] == item["side"])
    both_sides = F.sort_array(F.concat(of_side(one, 0), of_side(other, 1)))
    return _named(both_sides, lambda sorted_: _named(_starts(sorted_, same), lambda starts: matched(sorted_, starts)))


def shared_passages(one: Column, other: Column, matches: Column | None = None) -> Column:
    """The passages that both texts hold, by their fingerprints, in the order of the first text.

    A passage is a row of anchors that follow one another in both texts. It has the ``place`` of
    its first word in the first text, its ``other_place`` in the other, and its number of ``words``.
    """
    follows = lambda before, pair: (pair["left"] == before["left"] + 1) & (pair["right"] == before["right"] + 1)
    first_word = lambda prints, at: F.greatest(F.get(prints, at)["place"] - (RUN_WORDS - 1), F.lit(0))

    def passages(pairs: Column, starts: Column) -> Column:
        def passage(start: Column, number: Column) -> Column:
            first, last = F.get(pairs, start), F.get(pairs, F.coalesce(F.get(starts, number + 1), F.size(pairs)) - 1)
            place = first_word(one, first["left"])
            return F.struct(
                place.alias("place"), first_word(other, first["right"]).alias("other_place"),
                (F.get(one, last["left"])["place"] - place + 1).alias("words"),
            )

        return F.transform(starts, passage)

    matches = matching_anchors(one, other) if matches is None else matches
    return _named(matches, lambda pairs: _named(_starts(pairs, follows), lambda starts: passages(pairs, starts)))


def with_next(docs: DataFrame, key: str, columns: list[str], prefix: str = "next_") -> DataFrame:
    """Add the ``columns`` of the next row by descending ``key``; after the last comes the first.

    The keys are cut into ranges at some of their own values, a few for every shuffle
    partition, and each range is sorted by itself. The row at the top of a range is copied to
    the end of the range above it, where it is the next row. Rows with a null key form the last range
    but are next to no other; which of the rows that repeat a key comes first is not fixed. Columns
    named ``_range`` or ``_copy`` are replaced.
    """
    ranges = 3 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*[F.lit(i / ranges) for i in range(1, ranges + 1)])
    tops = docs.agg(F.percentile_approx(key, shares, 10 * ranges).alias("tops")).first()["tops"] or []
    tops = sorted(set(tops))
    own = F.size(F.filter(F.lit(tops).cast("array<long>"), lambda top: top < F.col(key)))
    above = F.when(own + 1 < len(tops), own + 1).otherwise(0)
    places = F.array(F.struct(own.alias("_range"), F.lit(False).alias("_copy")), F.struct(above.alias("_range"), F.lit(True).alias("_copy")))
    placed = docs.select("*", F.inline(F.when(F.col(key).isin(tops), places).otherwise(F.slice(places, 1, 1))))
    order = Window.partitionBy("_range").orderBy("_copy", F.desc(key))
    following = [F.lead(c).over(order).alias(prefix + c) for c in columns]
    return placed.select(*docs.columns, "_copy", *following).where("not _copy").drop("_copy")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document, and an edited text whose last third comes from the next one.

    ``near_edited`` and ``near_next`` are the likeness of a document's fingerprint to that of
    its edited text and of the next document; ``kept_edited`` and ``kept_next`` are the passages
    that it shares with them.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = F.char_length("text")
    third = F.floor(size / 3).cast("int")
    edited = F.concat(F.left("text", size - third), F.left("next_text", third))
    edits = with_next(docs, "doc_id", ["text"]).select("doc_id", size.cast("long").alias("n_chars"), "text", "next_text", edited.alias("edited"))
    prints = F.struct(sketch("text").alias("own"), sketch("edited").alias("edited"), sketch("next_text").alias("next"))
    # Exploding an array of one keeps the fingerprints, and then their matches, from being made anew for every use.
    compared = edits.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), F.explode(F.array(prints)).alias("prints"))
    own, edited_print, next_print = (F.col(f"prints.{name}") for name in ("own", "edited", "next"))
    matches = F.struct(matching_anchors(own, edited_print).alias("edited"), matching_anchors(own, next_print).alias("next"))
    matched = compared.select("*", F.explode(F.array(matches)).alias("matches"))
    with_edited, with_next_one = F.col("matches.edited"), F.col("matches.next")
    return matched.select(
        "doc_id", "n_chars", "edited_sha256", as_text(own).alias("fingerprint"), as_text(edited_print).alias("edited_fingerprint"),
        likeness(own, edited_print, with_edited).alias("near_edited"), likeness(own, next_print, with_next_one).alias("near_next"),
        shared_passages(own, edited_print, with_edited).alias("kept_edited"), shared_passages(own, next_print, with_next_one).alias("kept_next"),
    )
