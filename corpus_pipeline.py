"""From raw documents to training batches, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
stored and read again as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm.languages import keep_identified
from txnflow.llm.near_duplicates import keep_first
from txnflow.llm.packing import training_batches
from txnflow.llm.quality import keep_good
from txnflow.llm.repeated_text import remove_repeats
from txnflow.session import work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that neither the base rule nor a learned rule rejects."""
    return keep_good(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a learned language."""
    return keep_identified(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_first(docs)


def repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the long strings that an earlier document has."""
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Padded training batches of token ids, by the vocabulary in the folder that
    TOKENIZER_DIR names."""
    return training_batches(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("languages", languages),
    ("near duplicates", near_duplicates),
    ("repeated text", repeated_text),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the last one's result."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
