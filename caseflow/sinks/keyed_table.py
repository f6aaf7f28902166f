"""Keyed Parquet tables that take in only changed rows and show the newest row of every key.

A batch appends its rows to one or several tables, each in a new folder, and is then shown in all of
them at once: by one empty file in their common log that names the batch and its folders. Until then
readers see none of it, so a failure between two tables leaves neither changed. A batch that is
already in the log is not written again.

Reading takes the newest row per key. After every sixteenth batch, the last sixteen are merged into one
folder, after every 256th the last 256, and so on. A row is thus rewritten a few times in all, and a
reader meets few folders however long a stream has run.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow import paths

VERSION = "_version"
FILE = "_file"
MERGED_TOGETHER = 16


class Part(NamedTuple):
    """The rows of the batches ``first`` to ``last``, in the folders called ``rows-<token>``."""

    first: int
    last: int
    token: str
    batch: str = ""
    stream: str = ""

    @property
    def file_name(self) -> str:
        return "_".join(map(str, self))


def _listed(spark: SparkSession, folder: str) -> list[Part]:
    names = [name.split("_", 4) for name in paths.names(spark, folder)]
    return [Part(int(first), int(last), *rest) for first, last, *rest in names]


@dataclass
class KeyedTable:
    """A table at ``path`` keyed on ``keys`` with the columns of ``schema`` (DDL).

    Tables published together have the same ``log``. Each batch is written to ``files`` files. With
    ``filed_by``, these columns name folders, and each folder gets up to ``files`` files, or more where
    those would be larger than Spark's advisory partition size.
    """

    path: str
    keys: list[str]
    schema: str
    files: int = 4
    log: str | None = None
    filed_by: list[str] = field(default_factory=list)
    _made_here: set[str] = field(default_factory=set, repr=False)
    _replaced: list[str] = field(default_factory=list, repr=False)

    @property
    def struct(self) -> T.StructType:
        return T.StructType.fromDDL(self.schema)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.struct.fields]

    @property
    def log_folder(self) -> str:
        return self.log or f"{self.path}/published"

    def _folder(self, part: Part) -> str:
        return f"{self.path}/rows-{part.token}"

    def _parts(self, spark: SparkSession) -> list[Part]:
        """What is shown: merged parts, and the published batches that none of them holds."""
        present = set(paths.names(spark, self.path))
        parts: list[Part] = []
        for part in sorted(_listed(spark, self.log_folder) + _listed(spark, f"{self.path}/merged"), key=lambda p: (p.first, -p.last)):
            if f"rows-{part.token}" in present and (not parts or part.first > parts[-1].last):
                parts.append(part)
        return parts

    def _newest(self, spark: SparkSession, parts: list[Part]) -> DataFrame:
        stored = T.StructType([*self.struct.fields, T.StructField(VERSION, T.LongType())])
        # One by one, since Spark reads the folders of only one root as columns.
        rows = reduce(DataFrame.unionByName, [spark.read.schema(stored).parquet(self._folder(part)) for part in parts])
        if len(parts) == 1:
            return rows.select(*self.columns)
        values = [c for c in self.columns if c not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values, VERSION), VERSION).alias("_newest"))
        return newest.select(*[F.col(c) if c in self.keys else F.col("_newest")[c].alias(c) for c in self.columns])

    def read(self, spark: SparkSession) -> DataFrame:
        """The current table (empty with the declared schema before the first batch)."""
        parts = self._parts(spark)
        return self._newest(spark, parts) if parts else spark.createDataFrame([], self.struct)

    def folders(self, spark: SparkSession) -> list[str]:
        """The folders that hold the shown rows; a single one after ``merge_all``."""
        return [self._folder(part) for part in self._parts(spark)]

    def refused(self, rows: DataFrame) -> DataFrame:
        """Rows the table refuses because a key is null."""
        any_null = F.lit(False)
        for k in self.keys:
            any_null = any_null | F.col(k).isNull()
        return rows.where(any_null)

    def append(self, rows: DataFrame, part: Part) -> None:
        """Write ``rows``, without those that have a null key, as a part that is not shown yet."""
        conformed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.struct.fields]).dropna(subset=self.keys)
        versioned = conformed.withColumn(VERSION, F.lit(part.last).cast("long"))
        if self.filed_by:
            # Spark sorts a task's rows by folder, so the number of tasks has to grow with the rows.
            numbered = versioned.withColumn(FILE, F.pmod(F.hash(*self.keys), F.lit(self.files)))
            dealt = numbered.hint("rebalance", *self.filed_by, FILE).drop(FILE)
        else:
            dealt = versioned.repartition(self.files, *self.keys)
        dealt.write.partitionBy(*self.filed_by).parquet(self._folder(part))
        self._made_here.add(self._folder(part))

    def upsert(self, rows: DataFrame, batch_id: int | None = None, stream_tag: str = "once") -> None:
        """Replace or add each row by key; see :func:`publish`."""
        publish([(self, rows)], batch_id, stream_tag)

    def merge(self, spark: SparkSession, last: int) -> None:
        """Merge the parts of the last 16, 256, ... batches, if so many are complete with batch ``last``."""
        span = 1
        while (last + 1) % (span * MERGED_TOGETHER) == 0:
            span *= MERGED_TOGETHER
        if span > 1:
            self._merge([part for part in self._parts(spark) if part.first > last - span], spark)

    def merge_all(self, spark: SparkSession) -> None:
        """Merge all parts into one."""
        self._merge(self._parts(spark), spark)

    def _merge(self, parts: list[Part], spark: SparkSession) -> None:
        """Write ``parts`` as one, which replaces them as soon as it is complete.

        Parts that this writer made are deleted one merge later, when readers have moved on.
        """
        if len(parts) < 2:
            return
        merged = Part(parts[0].first, parts[-1].last, uuid.uuid4().hex)
        self.append(self._newest(spark, parts), merged)
        paths.touch(spark, f"{self.path}/merged/{merged.file_name}")
        for folder in self._replaced:
            paths.delete_tree(spark, folder)
        self._replaced = [folder for folder in map(self._folder, parts) if folder in self._made_here]


def publish(batches: list[tuple[KeyedTable, DataFrame]], batch_id: int | None = None, stream_tag: str = "once") -> None:
    """Add the rows of one batch to their tables and show them in all tables at once.

    Within a table's rows keys must be unique. ``batch_id`` identifies a micro-batch of the stream named by
    ``stream_tag`` (its query id, which a rebuilt checkpoint does not share); a batch that was published
    before changes nothing. One stream at a time may write to a log.
    """
    spark, log = batches[0][1].sparkSession, batches[0][0].log_folder
    if any(table.log_folder != log for table, _ in batches):
        raise ValueError("tables that are published together need the same log")
    shown, batch = _listed(spark, log), "" if batch_id is None else str(batch_id)
    if batch and any((part.batch, part.stream) == (batch, stream_tag) for part in shown):
        return
    number = max((part.last for part in shown), default=-1) + 1
    part = Part(number, number, uuid.uuid4().hex, batch, stream_tag)
    for table, rows in batches:
        table.append(rows, part)
    paths.touch(spark, f"{log}/{part.file_name}")
    for table, _ in batches:
        table.merge(spark, number)
