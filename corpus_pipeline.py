"""From raw documents to packed training sequences, in four stages.

Every stage takes (spark, docs, folder) and works on what the one before it kept; ``run``
stores each stage's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm import packing, pii, quality, simhash
from caseflow.llm.bpe import read_tokenizer, tokenizer_path
from caseflow.llm.tables import read_table, saved


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.accepted(docs, quality.fit_quality(spark, folder))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    return simhash.without_near_duplicates(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put surrogates in the place of personal data in the texts."""
    replaced = pii.replace_entities(docs, count="_entities")
    return replaced.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the tokenised documents in sequences of fixed capacity."""
    return packing.pack_documents(docs, read_tokenizer(tokenizer_path()))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_each_group),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents under ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
