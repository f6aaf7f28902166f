"""Licences of files: from their own text, or from a licence file in the nearest directory above.

Licence files and the comments at the head of files are compared whole with licence texts, and
lines and sentences that speak of licences with short templates, by the cosine of their TF-IDF
vectors. Weights come from all such statements of the corpus; each different
statement is compared once. A file without a statement of its own inherits the licence of the
nearest directory, its own or one above, that holds a licence file. All of it is joins and
aggregations over built-in functions.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.tables import saved

MIN_SIMILARITY = 0.7
KEYWORD = r"(?i)licen[sc]|copyleft|public domain"
WORD = r"[\p{L}\p{N}]+(?:\.\p{N}+)*"
LICENSE_FILE = r"(?i)^(?:licen[sc]e|copying|unlicense)(?:[._-].*)?$"

# A comment that opens a file, and the first line of a run of line comments.
BLOCK_COMMENT = r"\A(?:#!.*\R|<\?php)?\s*(?:/\*[\s\S]*?\*/|<!--[\s\S]*?-->|\"\"\"[\s\S]*?\"\"\")"
LINE_COMMENT = r"^\s*(?:#|//|--|;|%|\*)"

# Whole licences, one file for each SPDX identifier.
TEXTS = Path(__file__).with_name("license_texts")

# Usual headings and wordings of a statement, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": ["Apache License Version 2.0", "Licensed under the Apache License, Version 2.0", "This project is released under the Apache 2.0 license"],
    "MIT": ["MIT License", "The MIT License (MIT)", "Released under the MIT License", "This software is licensed under the MIT license"],
    "BSD-3-Clause": ["BSD 3-Clause License", "Licensed under the BSD 3-Clause License", "Use of this source code is governed by a BSD-style license"],
    "GPL-2.0-only": ["GNU General Public License Version 2", "This work is licensed under the GNU General Public License, version 2"],
    "GPL-3.0-only": ["GNU General Public License Version 3", "This work is licensed under the GNU General Public License, version 3"],
    "LGPL-3.0-only": ["GNU Lesser General Public License Version 3", "Licensed under the GNU Lesser General Public License, version 3"],
    "MPL-2.0": ["Mozilla Public License Version 2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Licensed under the Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "ISC": ["ISC License"],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0"],
}


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def statements(text: Column | str) -> Column:
    """The different lines and sentences of ``text`` that speak of licences, as bare words."""
    parts = F.concat(F.split(text, r"\R+"), F.split(text, r"(?<=[.!?])\s+|\R\s*\R"))
    return F.array_distinct(F.transform(F.filter(parts, lambda part: part.rlike(KEYWORD)), lambda part: F.array_join(_words(part), " ")))


def whole_statement(path: Column | str, text: Column | str) -> Column:
    """All words of a licence file, or of the comment at the head of another file; null without any."""
    text = F.col(text) if isinstance(text, str) else text
    lines = F.split(text, r"\R")
    ends = F.filter(F.transform(lines, lambda line, at: F.when(~line.rlike(LINE_COMMENT), at)), lambda at: at.isNotNull())
    run = F.array_join(F.slice(lines, F.lit(1), F.coalesce(F.get(ends, F.lit(0)), F.size(lines))), "\n")
    is_license = F.regexp_extract(path, r"([^/]*)$", 1).rlike(LICENSE_FILE)
    head = F.when(text.rlike(BLOCK_COMMENT), F.regexp_extract(text, BLOCK_COMMENT, 0)).when(text.rlike(rf"\A{LINE_COMMENT[1:]}"), run)
    return F.nullif(F.array_join(_words(F.when(is_license, text).otherwise(head)), " "), F.lit(""))


def _templates(spark: SparkSession) -> DataFrame:
    """Terms of every template (``license``, ``template``, ``term``, ``times``); a fixed, short table."""
    rows = [(name, text) for name, texts in TEMPLATES.items() for text in texts]
    rows += [(file.stem, file.read_text(encoding="utf-8")) for file in sorted(TEXTS.glob("*.txt"))]
    table = spark.range(1).select(F.inline(F.array(*[F.struct(F.lit(n).alias("license"), F.lit(i).alias("template"), F.lit(t).alias("text")) for i, (n, t) in enumerate(rows)])))
    return table.select("license", "template", F.explode(_words(F.col("text"))).alias("term")).groupBy("license", "template", "term").agg(F.count("*").alias("times"))


def match_statements(found: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """The closest licence of every different ``statement`` of ``found``, with its ``similarity``.

    ``statement`` is a digest of the ``words``, which can be a whole text.

    Statements below ``min_similarity`` have no row. Of equally close licences, the first by
    name is taken.
    """
    templates = _templates(found.sparkSession)
    different = found.groupBy("statement").agg(F.count("*").alias("uses"), F.first("words").alias("words"))
    terms = saved(
        different.select("statement", "uses", F.explode(F.split("words", " ")).alias("term"))
        .groupBy("statement", "uses", "term").agg(F.count("*").alias("times")),
        "license-terms",
    )
    total = found.agg(F.count("*").alias("total"))
    # A frequent term is summed before the shuffle; the total is a single row.
    known = terms.groupBy("term").agg(F.sum("uses").alias("uses"))
    weighed = templates.select("term").distinct().join(known, "term", "full").join(F.broadcast(total)).select(
        "term", (F.log((F.col("total") + 1) / (F.coalesce("uses", F.lit(0)) + 1)) + 1).alias("weight")
    )
    weights = saved(weighed, "license-weights")
    vectors = terms.join(weights, "term").select("statement", "term", (F.col("times") * F.col("weight")).alias("value"))
    lengths = templates.join(weights, "term").withColumn("value", F.col("times") * F.col("weight"))
    template_norms = lengths.groupBy("license", "template").agg(F.sqrt(F.sum(F.col("value") ** 2)).alias("template_norm"))
    sides = lengths.select("license", "template", "term", F.col("value").alias("other")).join(F.broadcast(template_norms), ["license", "template"])
    # One array of template entries per term, so that a statement's norm and products need one pass.
    by_term = sides.groupBy("term").agg(F.collect_list(F.struct("license", "template", "other", "template_norm")).alias("entries"))
    vectors = saved(vectors, "license-vectors")
    joined = vectors.join(F.broadcast(by_term), "term")
    norms = vectors.groupBy("statement").agg(F.sqrt(F.sum(F.col("value") ** 2)).alias("norm"))
    products = (
        joined.select("statement", "value", F.inline("entries"))
        .groupBy("statement", "license", "template", "template_norm").agg(F.sum(F.col("value") * F.col("other")).alias("product"))
    )
    scored = products.join(norms, "statement").withColumn("similarity", F.round(F.col("product") / F.col("norm") / F.col("template_norm"), 6))
    best = scored.groupBy("statement").agg(F.max("similarity").alias("similarity"), F.min_by("license", F.struct(-F.col("similarity"), "license")).alias("license"))
    return best.where(F.col("similarity") >= min_similarity)


def scan_licenses(files: DataFrame, path: str = "path", text: str = "text", min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``path``, ``license``, ``similarity`` and ``licensed_by`` for every row of ``files``.

    ``licensed_by`` is the file whose statement counts: the file itself or a licence file above
    it; without either the last three columns are null. Of several statements a whole text
    counts first, then the closest one, then the first licence or path by name. Null texts state nothing, a null path inherits
    nothing. Rows that repeat a path each get the path's result.
    """
    def said(words: Column, whole: bool) -> Column:
        return F.struct(words.alias("words"), F.lit(whole).alias("whole"))

    parts = F.when(F.col(text).rlike(KEYWORD), F.transform(statements(text), lambda words: said(words, False)))
    whole = F.filter(F.array(said(whole_statement(path, text), True)), lambda part: part["words"].isNotNull())
    stated = saved(
        files.select(F.col(path).alias("path"), F.inline(F.concat(F.coalesce(parts, F.slice(whole, 1, 0)), whole)))
        .withColumn("statement", F.md5("words")).dropDuplicates(["path", "statement", "whole"]),
        "license-statements",
    )
    # A whole licence names others in its sentences, so the whole text counts first.
    order = F.struct(~F.col("whole"), -F.col("similarity"), "license")
    own = saved(
        stated.select("path", "statement", "whole").join(match_statements(stated, min_similarity), "statement")
        .groupBy("path").agg(F.min_by(F.struct("license", "similarity"), order).alias("own")).select("path", "own.*"),
        "licenses",
    )
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    granted = (
        own.where(F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENSE_FILE)).withColumn("above", folder).groupBy("above")
        .agg(F.min_by(F.struct("license", "similarity", F.col("path").alias("licensed_by")), F.struct(-F.col("similarity"), "license", "path")).alias("grant"))
    )
    paths = files.select(F.col(path).alias("path"), F.regexp_extract(path, r"^(.*)/[^/]*$", 1).alias("folder"))
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda depth: F.struct(depth.alias("depth"), F.array_join(F.slice(parts, 1, depth), "/").alias("above")))
    nearest = (
        paths.select("folder").where("folder is not null").distinct().select("folder", F.inline(above)).join(granted, "above")
        .groupBy("folder").agg(F.max_by("grant", "depth").alias("grant"))
    )
    both = paths.join(own, "path", "left").join(nearest, "folder", "left")
    return both.select(
        F.col("path").alias(path), F.coalesce("license", "grant.license").alias("license"),
        F.when(F.col("license").isNotNull(), F.col("similarity")).otherwise(F.col("grant.similarity")).alias("similarity"),
        F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("grant.licensed_by")).alias("licensed_by"),
    )
