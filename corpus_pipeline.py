"""Prepare the corpus for training, stage by stage.

Each stage takes (spark, docs, source_dir) and returns the documents that the
next one works on; the last returns packed sequences. `run` writes every stage
to the shared checkpoint folder and reads it back, so a lost executor costs one
stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from dialsense.functions.storage import new_work_dir
from dialsense.llm import language_id, mixing, near_duplicates, packing, secret_scan
from dialsense.llm.text import read_table


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop texts in no language that the classifier is at least half sure of."""
    return language_id.keep_known_languages(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Mask passwords, keys and tokens in the texts."""
    return secret_scan.mask_secrets(docs)


def mixed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take each source's share of words, in training order."""
    return mixing.training_order(docs)


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack the token ids into training sequences, stretch by stretch of the training order.

    `docs` are the files that the mix was written to, whose order they keep.
    """
    return packing.pack_documents(docs, packing.default_tokenizer(), in_order=True)


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    path = new_work_dir(spark, "corpus")
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(os.path.join(path, name))
        docs = spark.read.parquet(os.path.join(path, name))
    return docs
