"""Cleans a folder's ``documents`` for training, stage by stage.

Every stage takes (spark, docs, folder) and returns the documents it keeps. Its
result is written as Parquet and read back before the next one, so a lost
executor never repeats an earlier stage. The last stage adds the token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from courtside.llm import decontamination, pieces, quality_rules, secrets, simhash
from courtside.llm.queries import PIECE_MODEL
from courtside.session import output_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base check and every learned quality rule."""
    rules = quality_rules.learn_rules(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality_rules.judge(docs, rules).where("kept").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that do not hold benchmark passages."""
    return decontamination.decontaminate(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets masked in their text."""
    return secrets.redact_secrets(docs).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with the ids of their SentencePiece tokens."""
    return pieces.with_ids(docs, os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the written result."""
    root = output_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{root}/{number}-{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
