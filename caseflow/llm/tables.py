"""Reading input tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow import paths


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared working folder and return it read back.

    This cuts the lineage: a lost executor costs no recomputation, and several consumers
    share one evaluation. The files stay until the working folder is cleaned.
    """
    spark = df.sparkSession
    path = paths.new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
