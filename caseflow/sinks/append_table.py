"""An append-only Parquet table fed once per micro-batch, exactly once across replays.

Each batch lands in its own ``batch_id=<n>`` folder through a dynamic partition
overwrite, so a replayed batch replaces its own earlier attempt instead of adding rows
twice. Empty batches write nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow import paths

BATCH_COLUMN = "batch_id"


@dataclass
class BatchAppendTable:
    """Append-only table at ``path`` with the columns of ``schema`` (DDL)."""

    path: str
    schema: str

    @property
    def struct(self) -> T.StructType:
        return T.StructType.fromDDL(self.schema)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write ``rows`` as batch ``batch_id``, replacing an earlier attempt of that batch."""
        conformed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.struct.fields])
        (
            conformed.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(self.path)
        )

    def read(self, spark: SparkSession, with_batch: bool = False) -> DataFrame:
        """All rows appended so far (empty with the declared schema before the first write)."""
        if not paths.exists(spark, self.path):
            empty = spark.createDataFrame([], self.struct)
            return empty.withColumn(BATCH_COLUMN, F.lit(None).cast("bigint")) if with_batch else empty
        schema = T.StructType(self.struct.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
        df = spark.read.schema(schema).parquet(self.path)
        columns = [f.name for f in self.struct.fields] + ([BATCH_COLUMN] if with_batch else [])
        return df.select(*columns)
